"""Jobs over the migration job log, the course catalog and program records.

All per-key choices ("latest", "first", "smallest") are aggregates over structs
ordered by the deciding columns, so they combine map-side and a task id or
university holding a third of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_PROGRAM = "Default Program"


def current_job_status(job_events: DataFrame) -> DataFrame:
    """Current state of each task from its events in seq order (arrival order ignored).

    A re-delivered event is a copy of its first delivery (same seq), so every
    figure but the event count is unchanged by repeats, and the count is of
    distinct seq: the log is never de-duplicated row by row.
    """
    return job_events.groupBy("task_id").agg(
        F.max_by("status", "seq").alias("status"),
        F.max(F.when(F.col("progress").isNotNull(), F.struct("seq", "progress")))["progress"].alias("progress"),
        F.max_by("message", "seq").alias("last_message"),
        F.min("ts").alias("started_at"),
        F.max(F.when(F.col("status") == "completed", F.struct("seq", "ts")))["ts"].alias("completed_at"),
        F.count_distinct("seq").alias("events"))


def _checksum(col) -> F.Column:
    c = F.lower(F.col(col))
    return F.when(c.rlike(r"^[0-9a-f]{64}$"), c)


def find_seen_packages(packages: DataFrame, job_events: DataFrame) -> DataFrame:
    """Packages whose archive checksum matches an earlier task or an earlier package."""
    p = packages.select("package_id", "landed_at", _checksum("checksum").alias("checksum")) \
        .filter(F.col("checksum").isNotNull())
    prior = (job_events.select(_checksum("checksum").alias("checksum"), "ts", "task_id")
             .filter(F.col("checksum").isNotNull())
             .groupBy("checksum").agg(F.min(F.struct("ts", "task_id"))["task_id"].alias("prior_task")))
    earliest = (p.groupBy("checksum")
                .agg(F.min(F.struct("landed_at", "package_id"))["package_id"].alias("first_package")))
    return (p.join(prior, "checksum", "left").join(earliest, "checksum", "left")
            .select("package_id", "checksum", "prior_task", "first_package"))


def program_title(col="program_name") -> F.Column:
    return F.coalesce(F.col(col), F.lit(DEFAULT_PROGRAM))


def resolve_programs(packages: DataFrame, course_catalog: DataFrame) -> DataFrame:
    """Find or create an active program per (university, program title)."""
    existing = (course_catalog
                .filter(F.col("university_id").isNotNull() & (F.col("university_id") != "")
                        & F.col("program_id").isNotNull() & (F.col("program_id") != ""))
                .groupBy("university_id", F.col("program_name").alias("title"))
                .agg(F.min("program_id").alias("_existing")))
    requests = (packages.filter(F.col("university_id").isNotNull())
                .select("university_id", program_title().alias("title")).distinct())
    new_id = F.substring(F.sha2(F.concat_ws("|", "university_id", "title"), 256), 1, 24)
    return (requests.join(existing, ["university_id", "title"], "left")
            .select("university_id", "title", F.coalesce("_existing", new_id).alias("program_id"),
                    F.col("_existing").isNull().alias("created"), F.lit("active").alias("status")))


def _filled(col) -> F.Column:
    return F.col(col).isNotNull() & (F.trim(F.col(col)) != "")


def resolve_catalog_packages(course_catalog: DataFrame) -> DataFrame:
    """Archive key of each requested catalog course, or the first missing field."""
    first = (course_catalog.groupBy("course_id")
             .agg(F.min(F.struct("university_id", "program_id", "course_code")).alias("r"))
             .select("course_id", "r.*"))
    reason = (F.when(~_filled("university_id"), F.lit("university_id"))
              .when(~_filled("program_id"), F.lit("program_id"))
              .when(~_filled("course_code"), F.lit("course_code")))
    key = F.format_string("universities/%s/programs/%s/courses/%s/%s.zip",
                          "university_id", "program_id", "course_id", "course_id")
    return first.select("course_id", reason.isNull().alias("ok"),
                        F.when(reason.isNull(), key).alias("object_key"), reason.alias("reason"))


def find_duplicate_courses(packages: DataFrame, courses: DataFrame, course_docs: DataFrame,
                           programs: DataFrame) -> DataFrame:
    """Stored document matching each incoming course: by university and source id,
    else by university, program and exact title. Two equi-joins, not one OR join."""
    inc = (packages.filter(F.col("university_id").isNotNull())
           .select("package_id", "university_id", program_title().alias("ptitle"), "force")
           .join(courses.select("package_id", "source_course_id", "title"), "package_id")
           .join(programs.select("university_id", F.col("title").alias("ptitle"), "program_id"),
                 ["university_id", "ptitle"], "left"))
    by_source = (course_docs.filter(F.col("source_course_id") != "unknown")
                 .groupBy(F.col("university").alias("university_id"), "source_course_id")
                 .agg(F.min("_id").alias("_by_source")))
    by_title = (course_docs.groupBy(F.col("university").alias("university_id"),
                                    F.col("programId").alias("program_id"), "title")
                .agg(F.min("_id").alias("_by_title")))
    j = (inc.join(by_source, ["university_id", "source_course_id"], "left")
         .join(by_title, ["university_id", "program_id", "title"], "left"))
    existing = F.when(F.col("source_course_id") != "unknown", F.col("_by_source"))
    existing = F.coalesce(existing, F.col("_by_title"))
    return j.select("package_id", existing.alias("existing_id"),
                    (existing.isNotNull() & ~F.coalesce("force", F.lit(False))).alias("skip"))


# DuckDB SQL over the landed tables that states the same results as the jobs
# above; the tests compare the jobs with it.
CURRENT_JOB_STATUS_SQL = """
WITH e AS (SELECT DISTINCT * FROM job_events)
SELECT task_id,
       arg_max(status, seq) AS status,
       arg_max(progress, seq) FILTER (WHERE progress IS NOT NULL) AS progress,
       arg_max(message, seq) AS last_message,
       min(ts) AS started_at,
       arg_max(ts, seq) FILTER (WHERE status = 'completed') AS completed_at,
       count(*) AS events
FROM e GROUP BY task_id
"""

SEEN_PACKAGES_SQL = """
WITH p AS (
  SELECT package_id, lower(checksum) AS checksum, landed_at FROM packages
  WHERE regexp_full_match(lower(checksum), '[0-9a-f]{64}')),
j AS (
  SELECT checksum, task_id FROM (
    SELECT lower(checksum) AS checksum, task_id,
           row_number() OVER (PARTITION BY lower(checksum) ORDER BY ts, task_id) AS rn
    FROM job_events WHERE regexp_full_match(lower(checksum), '[0-9a-f]{64}')) WHERE rn = 1),
f AS (
  SELECT checksum, package_id FROM (
    SELECT checksum, package_id,
           row_number() OVER (PARTITION BY checksum ORDER BY landed_at, package_id) AS rn FROM p) WHERE rn = 1)
SELECT p.package_id, p.checksum, j.task_id AS prior_task, f.package_id AS first_package
FROM p LEFT JOIN j USING (checksum) LEFT JOIN f USING (checksum)
"""

CATALOG_KEYS_SQL = """
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY university_id, program_id) AS rn
                 FROM course_catalog) WHERE rn = 1),
r AS (
  SELECT *, CASE WHEN university_id IS NULL OR trim(university_id) = '' THEN 'university_id'
                 WHEN program_id IS NULL OR trim(program_id) = '' THEN 'program_id'
                 WHEN course_code IS NULL OR trim(course_code) = '' THEN 'course_code' END AS reason
  FROM c)
SELECT course_id, reason IS NULL AS ok,
       CASE WHEN reason IS NULL THEN 'universities/' || university_id || '/programs/' || program_id
                                     || '/courses/' || course_id || '/' || course_id || '.zip' END AS object_key,
       reason
FROM r
"""

PROGRAMS_SQL = """
WITH e AS (
  SELECT university_id, program_name AS title, min(program_id) AS program_id
  FROM course_catalog
  WHERE university_id IS NOT NULL AND university_id <> '' AND program_id IS NOT NULL AND program_id <> ''
  GROUP BY university_id, program_name),
r AS (SELECT DISTINCT university_id, coalesce(program_name, 'Default Program') AS title
      FROM packages WHERE university_id IS NOT NULL)
SELECT r.university_id, r.title,
       coalesce(e.program_id, substr(sha256(r.university_id || '|' || r.title), 1, 24)) AS program_id,
       e.program_id IS NULL AS created, 'active' AS status
FROM r LEFT JOIN e USING (university_id, title)
"""
