"""The pre-ingestion audit: per-package structure gaps, asset grades, module
counts and missing slide covers, plus one corpus summary row.

Composition: scan → locate roots → grade assets → audit modules and find
missing covers → structural gaps → per-package report → corpus summary. Every
per-package figure is a partial aggregate keyed by package, joined back once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.functions.text import file_ext, pct_half_even
from coursemill.functions.vocab import INVENTORY_CLASSES, classify
from coursemill.operators.manifest import MANIFEST, _all_refs
from coursemill.sources.archives import relative_to_root, under_root

GAP_ORDER = ["nested_root", "manifest_missing_or_malformed", "no_course_settings_dir", "no_manifest",
             "no_course_settings_xml", "no_modules", "empty_module", "no_assets"]


def _root_flags(package_files: DataFrame, roots: DataFrame, manifests: DataFrame) -> DataFrame:
    rel = relative_to_root()
    m = (package_files.select("package_id", "rel_path", "is_dir")
         .join(roots, "package_id").filter(under_root()).withColumn("_rel", rel))
    flags = m.groupBy("package_id").agg(
        F.bool_or(F.startswith("_rel", F.lit("course_settings/"))).alias("has_cs_dir"),
        F.bool_or(~F.col("is_dir") & (F.col("_rel") == MANIFEST)).alias("has_manifest"),
        F.bool_or(~F.col("is_dir") & (F.col("_rel") == "course_settings/course_settings.xml")).alias("has_cs_xml"))
    path = F.when(F.col("root") == "", F.lit(MANIFEST)).otherwise(F.concat("root", F.lit("/" + MANIFEST)))
    parsed = (manifests.join(roots.select("package_id", path.alias("listed_path")), ["package_id", "listed_path"])
              .select("package_id", F.col("m.ok").alias("parses")))
    return (roots.join(flags, "package_id", "left").join(parsed, "package_id", "left")
            .fillna(False, subset=["has_cs_dir", "has_manifest", "has_cs_xml"]))


def find_structural_gaps(package_files: DataFrame, roots: DataFrame, manifests: DataFrame,
                         module_status: DataFrame, graded: DataFrame) -> DataFrame:
    """One row per structural problem of a package, in a fixed order:
    ``package_id, gap_pos, gap, detail``."""
    f = _root_flags(package_files, roots, manifests)
    n_mods = module_status.groupBy("package_id").agg(F.count(F.lit(1)).alias("_mods"))
    n_assets = graded.groupBy("package_id").agg(F.count(F.lit(1)).alias("_assets"))
    p = (f.join(n_mods, "package_id", "left").join(n_assets, "package_id", "left")
         .fillna(0, subset=["_mods", "_assets"]))
    conds = [
        (0, "nested_root", F.col("nested")),
        (1, "manifest_missing_or_malformed", ~F.coalesce("parses", F.lit(False))),
        (2, "no_course_settings_dir", ~F.col("has_cs_dir")),
        (3, "no_manifest", ~F.col("has_manifest")),
        (4, "no_course_settings_xml", ~F.col("has_cs_xml")),
        (5, "no_modules", F.col("_mods") == 0),
        (7, "no_assets", F.col("_assets") == 0),
    ]
    fixed = p.select("package_id", F.inline(F.array_compact(F.array(*[
        F.when(c, F.struct(F.lit(k).alias("k"), F.lit(0).alias("o"), F.lit(0).alias("q"),
                           F.lit(name).alias("gap"), F.lit(None).cast("string").alias("detail")))
        for k, name, c in conds]))))
    empty = (module_status.filter(F.col("status") == "warn")
             .select("package_id", F.lit(6).alias("k"), F.col("org_pos").alias("o"),
                     F.col("module_pos").alias("q"), F.lit("empty_module").alias("gap"),
                     F.col("title").alias("detail")))
    rows = fixed.unionByName(empty)
    w = Window.partitionBy("package_id").orderBy("k", "o", "q")
    return rows.select("package_id", (F.row_number().over(w) - 1).cast("int").alias("gap_pos"), "gap", "detail")


def audit_packages(package_files: DataFrame, graded: DataFrame, gaps: DataFrame,
                   missing_covers: DataFrame, module_status: DataFrame) -> DataFrame:
    """One report row per package that has members."""
    pk = package_files.select("package_id").distinct()
    a = graded.groupBy("package_id").agg(
        F.count(F.lit(1)).alias("assets"),
        F.count_if(F.col("status") == "pass").alias("passed"),
        F.count_if(F.col("status") == "fail").alias("failed"),
        F.count_if(F.col("status") == "retry").alias("retried"))
    g = gaps.groupBy("package_id").agg(F.count(F.lit(1)).alias("gaps"))
    c = missing_covers.groupBy("package_id").agg(F.count(F.lit(1)).alias("missing_covers"))
    m = module_status.groupBy("package_id").agg(F.count(F.lit(1)).alias("modules"))
    out = pk
    for df in (a, m, g, c):
        out = out.join(df, "package_id", "left")
    out = out.fillna(0, subset=["assets", "passed", "failed", "retried", "modules", "gaps", "missing_covers"])
    return out.select("package_id", "assets", "passed", "failed", "retried",
                      pct_half_even("passed", "assets").alias("pass_rate"), "modules", "gaps",
                      "missing_covers", ((F.col("gaps") > 0) | (F.col("missing_covers") > 0)).alias("has_issues"))


def summarize_corpus(report: DataFrame) -> DataFrame:
    """One row: courses, assets, courses with and without issues, missing covers."""
    return report.agg(
        F.count(F.lit(1)).alias("courses"), F.coalesce(F.sum("assets"), F.lit(0)).cast("bigint").alias("assets"),
        F.count_if("has_issues").alias("with_issues"), F.count_if(~F.col("has_issues")).alias("without_issues"),
        F.coalesce(F.sum("missing_covers"), F.lit(0)).cast("bigint").alias("missing_covers"))


def inventory_packages(files: DataFrame, manifests: DataFrame, missing: DataFrame,
                       orphans: DataFrame) -> DataFrame:
    """File counts per inventory class, with referenced, missing and orphan totals."""
    cls = classify(file_ext("rel_path"), INVENTORY_CLASSES, default="other_files")
    names = list(INVENTORY_CLASSES) + ["other_files"]
    inv = (files.select("package_id", cls.alias("cls"))
           .groupBy("package_id").agg(*[F.count_if(F.col("cls") == n).alias(n) for n in names]))
    refs = _all_refs(manifests).groupBy("package_id").agg(F.count_distinct("ref").alias("referenced"))
    miss = missing.groupBy("package_id").agg(F.count(F.lit(1)).alias("missing"))
    orph = orphans.groupBy("package_id").agg(
        F.count_if(F.col("ext") == "xml").alias("orphan_xml"),
        F.count_if(F.col("ext").isin("html", "htm")).alias("orphan_html"))
    out = inv.join(refs, "package_id", "left").join(miss, "package_id", "left").join(orph, "package_id", "left")
    return out.fillna(0, subset=["referenced", "missing", "orphan_xml", "orphan_html"])
