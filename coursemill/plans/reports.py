"""Machine-readable report records: one per course for the pre-ingestion audit,
the post-ingestion audit and the migration run, written as JSON files per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.operators import checks as CH


def _checks_per_course(docs: DataFrame, store_listing: DataFrame, cdn: str) -> DataFrame:
    rows = (CH.check_required_fields(docs).select("_id", F.lit("field").alias("kind"), F.col("field").alias("name"),
                                                  "status", "value")
            .unionByName(CH.check_items(docs).select(
                "_id", F.lit("item").alias("kind"),
                F.format_string("%d/%d", "module_pos", "item_pos").alias("name"), "status",
                F.col("rule").alias("value")))
            .unionByName(CH.check_metadata(docs).select("_id", F.lit("metadata").alias("kind"),
                                                        F.col("check").alias("name"), "status",
                                                        F.lit(None).cast("string").alias("value")))
            .unionByName(CH.verify_stored_assets(docs, store_listing, cdn).select(
                "_id", F.lit("asset").alias("kind"), F.col("url").alias("name"), "status",
                F.col("size_bytes").cast("string").alias("value"))))
    return rows.groupBy("_id").agg(F.collect_list(F.struct("kind", "name", "status", "value")).alias("checks"))


def report_records(pre: DataFrame, post: DataFrame, docs: DataFrame, store_listing: DataFrame,
                   run: DataFrame, issues: DataFrame, cdn: str = CH.DEFAULT_CDN) -> DataFrame:
    """``report, course, status, body`` for the three reports.

    A course's record holds all its own checks or issues. These come from one stored document, or from one
    package's members and manifest, so a record is never much larger than what was one row before.
    """
    pre_rows = pre.select(F.lit("pre_audit").alias("report"), F.col("package_id").alias("course"),
                          F.when(F.col("has_issues"), F.lit("issues")).otherwise(F.lit("clean")).alias("status"),
                          F.to_json(F.struct(*pre.columns)).alias("body"))
    checks = _checks_per_course(docs, store_listing, cdn)
    p = post.join(checks, "_id", "left")
    post_rows = p.select(F.lit("post_audit").alias("report"), F.col("_id").alias("course"),
                         F.col("verdict").alias("status"), F.to_json(F.struct(*p.columns)).alias("body"))
    per_pkg = issues.groupBy("package_id").agg(
        F.collect_list(F.struct("stage", "severity", "error_type", "message", "file_path")).alias("issues"))
    r = run.join(per_pkg, "package_id", "left")
    run_rows = r.select(F.lit("run").alias("report"), F.col("package_id").alias("course"),
                        F.col("status"), F.to_json(F.struct(*r.columns)).alias("body"))
    return pre_rows.unionByName(post_rows).unionByName(run_rows)


def write_reports(records: DataFrame, path: str, fmt: str = "json") -> DataFrame:
    """Write the records to a new folder, one folder per report, and return what was written."""
    writer = records.write.partitionBy("report")
    if fmt == "json":
        writer.json(path)
        back = records.sparkSession.read.json(path)
    elif fmt == "csv":
        writer.option("header", True).csv(path)
        back = records.sparkSession.read.option("header", True).csv(path)
    else:
        writer.parquet(path)
        back = records.sparkSession.read.parquet(path)
    return back.select("report", "course", "status", "body")
