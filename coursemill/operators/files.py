"""Per-file jobs of the pre-ingestion audit: grading, descriptions, digests and
per-package counts. All rules are native column expressions; every count is a
partial (map-side) aggregate keyed by package, so one huge package is combined
on many tasks before its single output row is formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.text import (attach_size_label, file_ext, file_name, file_stem,
                                       pct_half_even, report_size_label)
from coursemill.functions.vocab import (AUDIT_CATEGORIES, AUDIT_MIN_BYTES, BREAKDOWN_CLASSES,
                                        THUMBNAIL_WORDS, classify, lookup)
from coursemill.sources.archives import DEFAULT_EXCLUDE, relative_to_root, under_root


def grade_assets(package_files: DataFrame, roots: DataFrame, exclude=DEFAULT_EXCLUDE) -> DataFrame:
    """Audit category and pass/retry/fail grade of every member under the course root.

    Returns ``package_id, rel_path, category, status, size_bytes``.
    """
    members = (package_files.filter(~F.col("is_dir"))
               .select("package_id", "rel_path", "size_bytes")
               .join(roots.select("package_id", "root"), "package_id")
               .filter(under_root())
               .withColumn("_rel", relative_to_root())
               .filter(~F.arrays_overlap(F.split("_rel", "/"), F.array(*[F.lit(x) for x in exclude])))
               .groupBy("package_id", "rel_path")
               .agg(F.max("size_bytes").alias("size_bytes")))
    cat = classify(file_ext("rel_path"), AUDIT_CATEGORIES)
    graded = members.withColumn("category", cat).filter(F.col("category").isNotNull())
    min_bytes = lookup({k: v for k, v in AUDIT_MIN_BYTES.items()}, F.col("category"))
    status = (F.when(F.col("size_bytes") == 0, F.lit("fail"))
              .when(F.col("size_bytes") < min_bytes, F.lit("retry"))
              .otherwise(F.lit("pass")))
    return graded.select("package_id", "rel_path", "category", status.alias("status"), "size_bytes")


def _counts(df: DataFrame) -> list:
    return [F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("status") == "pass").alias("passed"),
            F.count_if(F.col("status") == "fail").alias("failed"),
            F.count_if(F.col("status") == "retry").alias("retried")]


def asset_audit(graded: DataFrame) -> DataFrame:
    """Totals by (package, category), by category, by package and overall, as one cube.

    Returns ``package_id, category, total, passed, failed, retried, pass_rate``.
    """
    return (graded.cube("package_id", "category").agg(*_counts(graded))
            .withColumn("pass_rate", pct_half_even("passed", "total")))


def describe_files(files: DataFrame) -> DataFrame:
    """Name, stem, extension and two human size labels of every member."""
    return files.select(
        "package_id", "rel_path",
        file_name("rel_path").alias("name"),
        file_stem("rel_path").alias("stem"),
        file_ext("rel_path").alias("ext"),
        attach_size_label("size_bytes").alias("attach_label"),
        report_size_label("size_bytes").alias("report_label"))


def fingerprint_content(package_files: DataFrame, algorithm: str = "sha256") -> DataFrame:
    """Hex digest of the bytes of every member that has them (md5, sha1 or sha256)."""
    algo = algorithm.lower()
    if algo == "md5":
        digest = F.md5("content")
    elif algo == "sha1":
        digest = F.sha1("content")
    elif algo == "sha256":
        digest = F.sha2("content", 256)
    else:
        raise ValueError(f"unsupported digest algorithm: {algorithm}")
    # Hash first, de-duplicate after: the shuffle carries 64-character digests, not bytes.
    return (package_files.filter(~F.col("is_dir") & F.col("content").isNotNull())
            .select("package_id", "rel_path", digest.alias("digest"))
            .groupBy("package_id", "rel_path").agg(F.min("digest").alias("digest"))
            .select("package_id", "rel_path", F.lit(algo).alias("algorithm"), "digest"))


def asset_breakdown(package_files: DataFrame) -> DataFrame:
    """One wide row per package counting XML, slide, image, document, video and other files."""
    distinct = (package_files.filter(~F.col("is_dir")).select("package_id", "rel_path")
                .distinct())
    cls = classify(file_ext("rel_path"), BREAKDOWN_CLASSES, default="other")
    with_cls = distinct.withColumn("cls", cls)
    names = list(BREAKDOWN_CLASSES) + ["other"]
    return (with_cls.groupBy("package_id")
            .agg(*[F.count_if(F.col("cls") == n).alias(n) for n in names]))


def structure_snapshot(package_files: DataFrame) -> DataFrame:
    """Expected cartridge folders present, file count and top-level folder count."""
    p = F.col("rel_path")
    first = F.split(p, "/").getItem(0)
    dirs = ["course_settings", "quiz", "web_resources", "wiki_content", "non_cc_assessments"]
    return (package_files.groupBy("package_id").agg(
        F.bool_or(p == "imsmanifest.xml").alias("has_manifest"),
        *[F.bool_or(F.startswith(p, F.lit(d + "/"))).alias(f"has_{d}") for d in dirs],
        F.count_distinct(F.when(~F.col("is_dir"), p)).alias("files"),
        F.count_distinct(F.when((F.instr(p, "/") > 0) & ~F.startswith(first, F.lit(".")), first)).alias("top_dirs")))


def find_missing_thumbnails(graded: DataFrame) -> DataFrame:
    """Slide decks without a cover image; a generic thumbnail image clears a whole package."""
    stem = F.lower(file_stem("rel_path"))
    decks = graded.filter(F.col("category") == "ppt").select("package_id", "rel_path", stem.alias("stem"))
    images = graded.filter(F.col("category") == "images").select(
        "package_id", stem.alias("img_stem"), F.lower(file_name("rel_path")).alias("img_name"))
    generic = F.lit(False)
    for w in THUMBNAIL_WORDS:
        generic = generic | F.contains("img_name", F.lit(w))
    cleared_pkgs = images.filter(generic).select("package_id").distinct()
    cover_keys = (images.select("package_id", F.col("img_stem").alias("stem"))
                  .unionByName(images.filter(F.startswith("img_stem", F.lit("cover_")))
                               .select("package_id", F.expr("substring(img_stem, 7)").alias("stem")))
                  .distinct())
    return (decks.join(cover_keys, ["package_id", "stem"], "left_anti")
            .join(cleared_pkgs, "package_id", "left_anti")
            .select("package_id", "rel_path"))


# DuckDB SQL for the audit jobs above; the tests compare the jobs with it.
_EXT_SQL = "lower(regexp_extract(regexp_extract({p}, '[^/]*$'), '^.+\\.([^.]+)$', 1))"

GRADE_ASSETS_SQL = f"""
WITH c AS (
  SELECT package_id, rel_path, string_split(rel_path, '/') AS parts FROM package_files
  WHERE NOT is_dir AND regexp_extract(rel_path, '[^/]*$') = 'imsmanifest.xml'),
b AS (
  SELECT package_id, regexp_extract(rel_path, '^(.*)/[^/]*$', 1) AS root,
         row_number() OVER (PARTITION BY package_id
                            ORDER BY length(rel_path) - length(replace(rel_path, '/', '')), rel_path) AS rn
  FROM c WHERE NOT list_has_any(list_slice(parts, 1, len(parts) - 1), ['quiz', 'non_cc_assessments'])),
r AS (
  SELECT p.package_id, coalesce(b.root, '') AS root
  FROM (SELECT DISTINCT package_id FROM package_files) p
  LEFT JOIN b ON b.package_id = p.package_id AND b.rn = 1),
m AS (
  SELECT f.package_id, f.rel_path, max(f.size_bytes) AS size_bytes
  FROM package_files f JOIN r USING (package_id)
  WHERE NOT f.is_dir AND (r.root = '' OR starts_with(f.rel_path, r.root || '/'))
    AND NOT list_has_any(string_split(CASE WHEN r.root = '' THEN f.rel_path
                                           ELSE substr(f.rel_path, length(r.root) + 2) END, '/'),
                         ['tutor_lms_output', '.git', '__pycache__', 'lms_output'])
  GROUP BY f.package_id, f.rel_path),
e AS (SELECT *, {_EXT_SQL.format(p="rel_path")} AS ext FROM m),
g AS (
  SELECT *, CASE WHEN ext = 'xml' THEN 'xml'
                 WHEN ext = 'qti' THEN 'qti'
                 WHEN ext IN ('ppt', 'pptx') THEN 'ppt'
                 WHEN ext IN ('png', 'jpg', 'jpeg', 'jfif', 'gif', 'svg', 'webp', 'bmp', 'ico') THEN 'images'
                 WHEN ext IN ('pdf', 'doc', 'docx', 'xls', 'xlsx', 'txt') THEN 'documents'
                 WHEN ext IN ('mp4', 'webm', 'mov', 'avi', 'mkv', 'ogv', 'm4v', 'mp3', 'wav', 'ogg', 'm4a')
                      THEN 'videos'
                 WHEN ext IN ('html', 'htm') THEN 'html'
                 WHEN ext IN ('zip', 'csv', 'ipynb', 'json', 'js', 'css', 'py', 'rb') THEN 'other'
                 WHEN ext = '' THEN 'media' END AS category
  FROM e)
SELECT package_id, rel_path, category,
       CASE WHEN size_bytes = 0 THEN 'fail'
            WHEN size_bytes < CASE WHEN category IN ('qti', 'ppt', 'documents') THEN 512
                                   WHEN category IN ('xml', 'html') THEN 50
                                   WHEN category IN ('images', 'videos') THEN 100
                                   WHEN category = 'media' THEN 1000 ELSE 0 END THEN 'retry'
            ELSE 'pass' END AS status,
       size_bytes
FROM g WHERE category IS NOT NULL
"""

ASSET_AUDIT_SQL = f"""
SELECT package_id, category, count(*) AS total,
       count(*) FILTER (WHERE status = 'pass') AS passed,
       count(*) FILTER (WHERE status = 'fail') AS failed,
       count(*) FILTER (WHERE status = 'retry') AS retried,
       round_even(count(*) FILTER (WHERE status = 'pass') / count(*) * 100.0, 0)::INTEGER AS pass_rate
FROM ({GRADE_ASSETS_SQL}) graded
GROUP BY CUBE (package_id, category)
"""

ASSET_BREAKDOWN_SQL = f"""
WITH d AS (SELECT DISTINCT package_id, rel_path, {_EXT_SQL.format(p="rel_path")} AS ext
           FROM package_files WHERE NOT is_dir),
p AS (SELECT DISTINCT package_id FROM package_files)
SELECT p.package_id,
       count(d.ext) FILTER (WHERE d.ext = 'xml') AS xml,
       count(d.ext) FILTER (WHERE d.ext IN ('ppt', 'pptx')) AS ppt,
       count(d.ext) FILTER (WHERE d.ext IN ('png', 'jpg', 'jpeg', 'gif', 'svg', 'webp', 'bmp', 'ico')) AS images,
       count(d.ext) FILTER (WHERE d.ext IN ('pdf', 'doc', 'docx', 'xls', 'xlsx', 'txt', 'html', 'qti'))
           AS documents,
       count(d.ext) FILTER (WHERE d.ext IN ('mp4', 'webm', 'mov', 'avi', 'mkv')) AS videos,
       count(d.ext) FILTER (WHERE d.ext NOT IN ('xml', 'ppt', 'pptx', 'png', 'jpg', 'jpeg', 'gif', 'svg', 'webp',
                                                'bmp', 'ico', 'pdf', 'doc', 'docx', 'xls', 'xlsx', 'txt', 'html',
                                                'qti', 'mp4', 'webm', 'mov', 'avi', 'mkv')) AS other
FROM p LEFT JOIN d USING (package_id)
GROUP BY p.package_id
"""

STRUCTURE_SNAPSHOT_SQL = """
SELECT package_id,
       bool_or(rel_path = 'imsmanifest.xml') AS has_manifest,
       bool_or(starts_with(rel_path, 'course_settings/')) AS has_course_settings,
       bool_or(starts_with(rel_path, 'quiz/')) AS has_quiz,
       bool_or(starts_with(rel_path, 'web_resources/')) AS has_web_resources,
       bool_or(starts_with(rel_path, 'wiki_content/')) AS has_wiki_content,
       bool_or(starts_with(rel_path, 'non_cc_assessments/')) AS has_non_cc_assessments,
       count(DISTINCT rel_path) FILTER (WHERE NOT is_dir) AS files,
       count(DISTINCT split_part(rel_path, '/', 1))
           FILTER (WHERE contains(rel_path, '/') AND NOT starts_with(rel_path, '.')) AS top_dirs
FROM package_files GROUP BY package_id
"""

FINGERPRINT_SHA256_SQL = """
SELECT package_id, rel_path, 'sha256' AS algorithm, min(sha256(content)) AS digest
FROM package_files WHERE NOT is_dir AND content IS NOT NULL
GROUP BY package_id, rel_path
"""

DESCRIBE_FILES_SQL = f"""
WITH m AS (SELECT package_id, rel_path, max(size_bytes) AS size_bytes
           FROM package_files WHERE NOT is_dir GROUP BY package_id, rel_path),
n AS (SELECT *, regexp_extract(rel_path, '[^/]*$') AS name, {_EXT_SQL.format(p="rel_path")} AS ext FROM m)
SELECT package_id, rel_path, name,
       CASE WHEN ext <> '' THEN regexp_extract(name, '^(.+)\\.[^.]+$', 1) ELSE name END AS stem, ext,
       CASE WHEN size_bytes < 1024 THEN size_bytes::VARCHAR || 'B'
            WHEN size_bytes / 1024.0 < 1024 THEN printf('%.1f', round_even(size_bytes / 1024.0, 1)) || 'KB'
            WHEN size_bytes / 1048576.0 < 1024 THEN printf('%.1f', round_even(size_bytes / 1048576.0, 1)) || 'MB'
            ELSE printf('%.1f', round_even(size_bytes / 1073741824.0, 1)) || 'GB' END AS attach_label,
       CASE WHEN size_bytes < 1024 THEN size_bytes::VARCHAR || '.0 B'
            WHEN size_bytes // 1024 < 1024 THEN (size_bytes // 1024)::VARCHAR || '.0 KB'
            WHEN size_bytes // 1048576 < 1024 THEN (size_bytes // 1048576)::VARCHAR || '.0 MB'
            ELSE (size_bytes // 1073741824)::VARCHAR || '.0 GB' END AS report_label
FROM n
"""
