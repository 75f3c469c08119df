"""Landed archives and their member listings.

``package_files`` holds one row per archive member (already listed on the
executors that opened the archives). The jobs here list, screen, classify and
rebase those members. Member bytes are carried only where a shredder needs
them, and only for the paths it reads, so that shuffles move listings rather
than media.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.text import file_ext, file_name, parent_dir, path_depth
from coursemill.sources.tables import broadcast_if_few

# Folder names whose contents are pipeline output or tooling, never course content.
DEFAULT_EXCLUDE = ("tutor_lms_output", ".git", "__pycache__", "lms_output")

# Archive screening limits.
MAX_ARCHIVE_BYTES = 2 * 1024 * 1024 * 1024  # 2 GiB compressed
MAX_ARCHIVE_ENTRIES = 20_000


def archive_wrappers(package_files: DataFrame) -> DataFrame:
    """Per package, the sole top-level folder (``D/``) that wraps every member, else null."""
    first = F.split(F.col("rel_path"), "/").getItem(0)
    return (package_files
            .groupBy("package_id")
            .agg(F.bool_and(F.instr("rel_path", "/") > 0).alias("_nested"),
                 F.min(first).alias("_dmin"), F.max(first).alias("_dmax"))
            .select("package_id",
                    F.when(F.col("_nested") & (F.col("_dmin") == F.col("_dmax")),
                           F.concat(F.col("_dmin"), F.lit("/"))).alias("wrapper")))


def _rebase(col: str = "rel_path"):
    return (F.when(F.col("wrapper").isNotNull(),
                   F.expr(f"substring({col}, length(wrapper) + 1)"))
            .otherwise(F.col(col)))


def explode_archives(package_files: DataFrame) -> DataFrame:
    """Distinct non-directory members with paths relative to the archive root.

    A package whose members all sit under one top-level folder is rebased on
    that folder. Returns ``package_id, rel_path, size_bytes, has_content``.
    """
    listing = package_files.select("package_id", "rel_path", "size_bytes", "is_dir",
                                   F.col("content").isNotNull().alias("has_content"))
    wrappers = archive_wrappers(package_files.select("package_id", "rel_path"))
    return (listing.filter(~F.col("is_dir"))
            .join(wrappers, "package_id", "left")
            .select("package_id", _rebase().alias("rel_path"), "size_bytes", "has_content")
            .groupBy("package_id", "rel_path")
            .agg(F.max("size_bytes").alias("size_bytes"),
                 F.bool_or("has_content").alias("has_content")))


def member_contents(package_files: DataFrame, path_filter=None, wanted: DataFrame | None = None) -> DataFrame:
    """Rebased members with their bytes, limited to ``path_filter`` (a Column on
    the *listed* path) before any shuffle, and to the rebased paths in ``wanted``
    (``package_id, rel_path``). A member listed twice appears once.

    Returns ``package_id, rel_path, listed_path, size_bytes, content``. The
    de-duplication hashes on (package, path), which also spreads the members of
    one very large package over many parsing tasks.

    ``package_files`` may be a written copy of an earlier result, for many readers of the same members.
    """
    if "listed_path" in package_files.columns:
        members = package_files if path_filter is None else package_files.filter(path_filter)
        return members if wanted is None else \
            members.join(wanted.select("package_id", "rel_path"), ["package_id", "rel_path"], "left_semi")
    members = package_files.filter(~F.col("is_dir") & F.col("content").isNotNull())
    if path_filter is not None:
        members = members.filter(path_filter)
    # Only wrapped packages (a few percent) are joined. Adaptive execution would broadcast them too, but
    # only after it has shuffled all bytes by package, those of a very large package to one task.
    wrappers = broadcast_if_few(archive_wrappers(package_files.select("package_id", "rel_path"))
                                .filter(F.col("wrapper").isNotNull()))
    rebased = (members.select("package_id", "rel_path", "size_bytes", "content")
               .join(wrappers, "package_id", "left")
               .select("package_id", _rebase().alias("rel_path"),
                       F.col("rel_path").alias("listed_path"), "size_bytes", "content"))
    if wanted is not None:
        rebased = rebased.join(wanted.select("package_id", "rel_path"), ["package_id", "rel_path"], "left_semi")
    return rebased.dropDuplicates(["package_id", "rel_path"])


def scan_package_files(package_files: DataFrame, exclude=DEFAULT_EXCLUDE) -> DataFrame:
    """Recursive listing of unpacked packages, minus excluded folders.

    Returns ``package_id, rel_path, size_bytes, depth`` with paths as listed.
    """
    excluded = F.array(*[F.lit(x) for x in exclude])
    return (package_files
            .filter(~F.col("is_dir"))
            .filter(~F.arrays_overlap(F.split("rel_path", "/"), excluded))
            .groupBy("package_id", "rel_path")
            .agg(F.max("size_bytes").alias("size_bytes"))
            .withColumn("depth", path_depth("rel_path")))


def locate_package_roots(package_files: DataFrame) -> DataFrame:
    """The course root of each package: folder of the shallowest manifest not under
    a ``quiz`` or ``non_cc_assessments`` folder. Returns ``package_id, root, nested``.

    A min over ``(depth, rel_path)`` is a partial aggregate, so a package with
    millions of members still combines map-side instead of landing in one task.
    """
    folders = F.slice(F.split("rel_path", "/"), 1, F.size(F.split("rel_path", "/")) - 1)
    candidate = ((~F.col("is_dir")) & (file_name("rel_path") == "imsmanifest.xml")
                 & ~F.arrays_overlap(folders, F.array(F.lit("quiz"), F.lit("non_cc_assessments"))))
    best = (package_files
            .groupBy("package_id")
            .agg(F.min(F.when(candidate, F.struct(path_depth("rel_path").alias("d"),
                                                   F.col("rel_path").alias("p")))).alias("best")))
    root = F.coalesce(parent_dir(F.col("best.p")), F.lit(""))
    return best.select("package_id", root.alias("root"), (root != "").alias("nested"))


def under_root(path_col: str = "rel_path") -> F.Column:
    """Rows whose path lies under ``root`` (a column from locate_package_roots)."""
    return (F.col("root") == "") | F.startswith(F.col(path_col), F.concat(F.col("root"), F.lit("/")))


def relative_to_root(path_col: str = "rel_path") -> F.Column:
    return (F.when(F.col("root") == "", F.col(path_col))
            .otherwise(F.expr(f"substring({path_col}, length(root) + 2)")))


def discover_packages(packages: DataFrame, prefix: str = "", name_filter: str | None = None) -> DataFrame:
    """Landed archives (``.zip`` or ``.imscc``, any case) under a prefix, with an
    optional case-insensitive substring filter on the file name."""
    df = packages.select("package_id", "uri", "size_bytes")
    if prefix:
        df = df.filter(F.startswith(F.col("uri"), F.lit(prefix)))
    low = F.lower("uri")
    df = df.filter(F.endswith(low, F.lit(".zip")) | F.endswith(low, F.lit(".imscc")))
    df = df.withColumn("name", F.regexp_extract("uri", r"[^/]*$", 0))
    if name_filter:
        df = df.filter(F.contains(F.lower("name"), F.lit(name_filter.lower())))
    return (df.groupBy("uri", "name")
            .agg(F.max("size_bytes").alias("size_bytes"),
                 F.array_sort(F.collect_set("package_id")).alias("package_ids")))


def screen_archives(packages: DataFrame, package_files: DataFrame) -> DataFrame:
    """Accept or reject each landed archive: missing, too large, corrupt, too many
    entries or an unsafe member name. Returns ``package_id, is_valid, reason, bad_name``."""
    unsafe = (F.startswith("rel_path", F.lit("/")) | F.startswith("rel_path", F.lit("\\"))
              | F.contains("rel_path", F.lit("..")))
    stats = (package_files.select("package_id", "rel_path")
             .groupBy("package_id")
             .agg(F.count_distinct("rel_path").alias("entries"),
                  F.min(F.when(unsafe, F.col("rel_path"))).alias("bad")))
    p = packages.select("package_id", "size_bytes").join(stats, "package_id", "left")
    reason = (F.when(F.col("entries").isNull() & (F.coalesce(F.col("size_bytes"), F.lit(0)) == 0),
                     F.lit("missing"))
              .when(F.col("size_bytes") > MAX_ARCHIVE_BYTES, F.lit("too_large"))
              .when(F.col("entries").isNull(), F.lit("corrupt"))
              .when(F.col("entries") > MAX_ARCHIVE_ENTRIES, F.lit("too_many_entries"))
              .when(F.col("bad").isNotNull(), F.lit("unsafe_path")))
    return p.select("package_id", reason.isNull().alias("is_valid"), reason.alias("reason"),
                    F.when(reason == "unsafe_path", F.col("bad")).alias("bad_name"))


def detect_formats(packages: DataFrame, files: DataFrame) -> DataFrame:
    """``imscc`` when the root holds imsmanifest.xml, ``native_export`` when it holds
    course_export.json or modules/module_meta.xml, else ``unknown``."""
    flags = (files.groupBy("package_id")
             .agg(F.bool_or(F.col("rel_path") == "imsmanifest.xml").alias("m"),
                  F.bool_or(F.col("rel_path").isin("course_export.json",
                                                   "modules/module_meta.xml")).alias("n")))
    fmt = (F.when(F.coalesce("m", F.lit(False)), F.lit("imscc"))
           .when(F.coalesce("n", F.lit(False)), F.lit("native_export"))
           .otherwise(F.lit("unknown")))
    return packages.select("package_id").join(flags, "package_id", "left").select("package_id", fmt.alias("format"))


def standardize_packages(package_files: DataFrame, packages: DataFrame) -> DataFrame:
    """Members of packages whose manifest sits inside one wrapper folder, with that
    folder lifted to the root, and the repaired archive's name
    (``{lower(code)}_fixed.zip``). Returns ``package_id, rel_path, size_bytes, fixed_name``
    (plus ``content`` and ``is_dir`` for the archive writer)."""
    first = F.split(F.col("rel_path"), "/").getItem(0)
    shape = (package_files.select("package_id", "rel_path", "is_dir")
             .groupBy("package_id")
             .agg(F.bool_or((~F.col("is_dir")) & (F.col("rel_path") == "imsmanifest.xml")).alias("root_manifest"),
                  F.bool_and(F.instr("rel_path", "/") > 0).alias("nested"),
                  F.min(first).alias("dmin"), F.max(first).alias("dmax"))
             .filter(~F.col("root_manifest") & F.col("nested") & (F.col("dmin") == F.col("dmax")))
             .select("package_id", F.concat("dmin", F.lit("/")).alias("wrapper")))
    name = F.regexp_extract("uri", r"[^/]*$", 0)
    code = F.regexp_extract(name, r"^([^_ .]*)", 1)
    fixed = packages.select("package_id", F.concat(F.lower(code), F.lit("_fixed.zip")).alias("fixed_name"))
    lifted = (package_files.join(shape, "package_id")
              .select("package_id", F.expr("substring(rel_path, length(wrapper) + 1)").alias("rel_path"),
                      "size_bytes", "is_dir", "content")
              .filter(F.col("rel_path") != "")
              .dropDuplicates(["package_id", "rel_path"]))
    return lifted.join(fixed, "package_id", "left")


def member_listing(package_files: DataFrame) -> DataFrame:
    """Distinct non-directory members as listed: ``package_id, rel_path, size_bytes, has_content``."""
    return (package_files.filter(~F.col("is_dir"))
            .groupBy("package_id", "rel_path")
            .agg(F.max("size_bytes").alias("size_bytes"),
                 F.bool_or(F.col("content").isNotNull()).alias("has_content")))


__all__ = [
    "DEFAULT_EXCLUDE", "archive_wrappers", "explode_archives", "member_contents",
    "scan_package_files", "locate_package_roots", "under_root", "relative_to_root",
    "discover_packages", "screen_archives", "detect_formats", "standardize_packages",
    "member_listing", "file_ext",
]


# DuckDB SQL over the landed tables for ``discover_packages`` with its default
# parameters (no prefix, no name filter); the tests compare the job with it.
DISCOVER_PACKAGES_SQL = """
SELECT uri, regexp_extract(uri, '[^/]*$') AS name, max(size_bytes) AS size_bytes,
       list_sort(list(package_id)) AS package_ids
FROM packages
WHERE lower(uri) LIKE '%.zip' OR lower(uri) LIKE '%.imscc'
GROUP BY uri
"""

# DuckDB SQL for the member listings above; the tests compare the jobs with it.
EXPLODE_ARCHIVES_SQL = """
WITH w AS (
  SELECT package_id,
         CASE WHEN bool_and(contains(rel_path, '/'))
                   AND min(split_part(rel_path, '/', 1)) = max(split_part(rel_path, '/', 1))
              THEN min(split_part(rel_path, '/', 1)) || '/' END AS wrapper
  FROM package_files GROUP BY package_id)
SELECT DISTINCT f.package_id,
       CASE WHEN w.wrapper IS NULL THEN f.rel_path ELSE substr(f.rel_path, length(w.wrapper) + 1) END AS rel_path,
       f.size_bytes, f.content IS NOT NULL AS has_content
FROM package_files f JOIN w USING (package_id)
WHERE NOT f.is_dir
"""

SCAN_PACKAGE_FILES_SQL = """
SELECT DISTINCT package_id, rel_path, size_bytes,
       (length(rel_path) - length(replace(rel_path, '/', '')))::INTEGER AS depth
FROM package_files
WHERE NOT is_dir
  AND NOT list_has_any(string_split(rel_path, '/'), ['tutor_lms_output', '.git', '__pycache__', 'lms_output'])
"""

PACKAGE_ROOTS_SQL = """
WITH c AS (
  SELECT package_id, rel_path, string_split(rel_path, '/') AS parts FROM package_files
  WHERE NOT is_dir AND regexp_extract(rel_path, '[^/]*$') = 'imsmanifest.xml'),
b AS (
  SELECT package_id, regexp_extract(rel_path, '^(.*)/[^/]*$', 1) AS root,
         row_number() OVER (PARTITION BY package_id
                            ORDER BY length(rel_path) - length(replace(rel_path, '/', '')), rel_path) AS rn
  FROM c WHERE NOT list_has_any(list_slice(parts, 1, len(parts) - 1), ['quiz', 'non_cc_assessments'])),
p AS (SELECT DISTINCT package_id FROM package_files)
SELECT p.package_id, coalesce(b.root, '') AS root, coalesce(b.root, '') <> '' AS nested
FROM p LEFT JOIN b ON b.package_id = p.package_id AND b.rn = 1
"""

SCREEN_ARCHIVES_SQL = """
WITH s AS (
  SELECT package_id, count(DISTINCT rel_path) AS entries,
         min(rel_path) FILTER (WHERE starts_with(rel_path, '/') OR starts_with(rel_path, '\\')
                                     OR contains(rel_path, '..')) AS bad
  FROM package_files GROUP BY package_id),
r AS (
  SELECT p.package_id, s.bad,
         CASE WHEN s.entries IS NULL AND coalesce(p.size_bytes, 0) = 0 THEN 'missing'
              WHEN p.size_bytes > 2147483648 THEN 'too_large'
              WHEN s.entries IS NULL THEN 'corrupt'
              WHEN s.entries > 20000 THEN 'too_many_entries'
              WHEN s.bad IS NOT NULL THEN 'unsafe_path' END AS reason
  FROM packages p LEFT JOIN s USING (package_id))
SELECT package_id, reason IS NULL AS is_valid, reason, CASE WHEN reason = 'unsafe_path' THEN bad END AS bad_name
FROM r
"""

DETECT_FORMATS_SQL = f"""
WITH f AS ({EXPLODE_ARCHIVES_SQL}),
g AS (
  SELECT package_id, bool_or(rel_path = 'imsmanifest.xml') AS m,
         bool_or(rel_path IN ('course_export.json', 'modules/module_meta.xml')) AS n
  FROM f GROUP BY package_id)
SELECT p.package_id,
       CASE WHEN coalesce(g.m, false) THEN 'imscc' WHEN coalesce(g.n, false) THEN 'native_export'
            ELSE 'unknown' END AS format
FROM packages p LEFT JOIN g USING (package_id)
"""

STANDARDIZE_PACKAGES_SQL = """
WITH sh AS (
  SELECT package_id, min(split_part(rel_path, '/', 1)) || '/' AS wrapper
  FROM package_files GROUP BY package_id
  HAVING NOT bool_or(NOT is_dir AND rel_path = 'imsmanifest.xml') AND bool_and(contains(rel_path, '/'))
     AND min(split_part(rel_path, '/', 1)) = max(split_part(rel_path, '/', 1))),
l AS (
  SELECT f.package_id, substr(f.rel_path, length(sh.wrapper) + 1) AS rel_path, f.size_bytes
  FROM package_files f JOIN sh USING (package_id)),
fx AS (
  SELECT package_id, lower(regexp_extract(regexp_extract(uri, '[^/]*$'), '^([^_ .]*)', 1)) || '_fixed.zip'
         AS fixed_name
  FROM packages)
SELECT l.package_id, l.rel_path, max(l.size_bytes) AS size_bytes, fx.fixed_name
FROM l LEFT JOIN fx USING (package_id)
WHERE l.rel_path <> ''
GROUP BY l.package_id, l.rel_path, fx.fixed_name
"""
