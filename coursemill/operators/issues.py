"""The ``issues`` table: one row per error or warning any stage raises.

Errors are data. A job that finds a problem with a package emits rows here and
carries on; ``rollup_issues`` turns them into one run status per package.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ISSUE_COLUMNS = ["package_id", "stage", "severity", "error_type", "message", "file_path"]
SEVERITIES = ("critical", "error", "warning", "info")


def issue(df: DataFrame, stage: str, severity: str, error_type: str, message: Column,
          file_path: Column | None = None) -> DataFrame:
    """Turn rows of ``df`` (which must hold ``package_id``) into issue rows."""
    return df.select(
        "package_id", F.lit(stage).alias("stage"), F.lit(severity).alias("severity"),
        F.lit(error_type).alias("error_type"), message.cast("string").alias("message"),
        (file_path if file_path is not None else F.lit(None)).cast("string").alias("file_path"))


def union_issues(*frames: DataFrame) -> DataFrame:
    out = None
    for f in frames:
        f = f.select(*ISSUE_COLUMNS)
        out = f if out is None else out.unionByName(f)
    return out


def rollup_issues(packages: DataFrame, issues: DataFrame) -> DataFrame:
    """Run status per package: any critical → failure; any error → partial_failure;
    any warning → success_with_warnings; otherwise success."""
    counts = (issues.groupBy("package_id").agg(
        F.count_if(F.col("severity") == "critical").alias("_crit"),
        F.count_if(F.col("severity").isin("critical", "error")).alias("errors"),
        F.count_if(F.col("severity") == "warning").alias("warnings"),
        F.count_if(F.col("severity") == "info").alias("infos")))
    p = packages.select("package_id").join(counts, "package_id", "left").fillna(
        0, subset=["_crit", "errors", "warnings", "infos"])
    status = (F.when(F.col("_crit") > 0, F.lit("failure"))
              .when(F.col("errors") > 0, F.lit("partial_failure"))
              .when(F.col("warnings") > 0, F.lit("success_with_warnings"))
              .otherwise(F.lit("success")))
    return p.select("package_id", "errors", "warnings", "infos", status.alias("status"))
