"""Jobs over the ledger of migration runs and the assets each run recorded.

"Latest" is an aggregate over structs ordered by the deciding columns, so it
combines map-side however many rows one course or package has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.operators.ordering import number_within


def package_history(packages: DataFrame, migration_runs: DataFrame) -> DataFrame:
    """Every upload of each archive, numbered by landing time, with the runs that handled it.

    An upload without a run has one row with null run columns.
    """
    uploads = packages.select("uri", "package_id", "checksum", "force", "landed_at")
    uploads = number_within(uploads, ["uri"], [F.col("landed_at"), F.col("package_id")], "_position")
    runs = migration_runs.select("package_id", "task_id", F.col("status").alias("run_status"), "started_at", "course_id")
    return (uploads.join(runs, "package_id", "left")
            .select("uri", (F.col("_position") + 1).alias("upload_no"), "package_id", "checksum", "force",
                    "landed_at", "task_id", "run_status", "started_at", "course_id"))


def latest_uploads(packages: DataFrame) -> DataFrame:
    """The last landed package of each archive: ``uri, package_id, university_id``."""
    return (packages.groupBy("uri")
            .agg(F.max(F.struct("landed_at", "package_id", "university_id")).alias("p"))
            .select("uri", "p.package_id", "p.university_id"))


def last_runs(migration_runs: DataFrame) -> DataFrame:
    """The last started run of each package: ``package_id, task_id, run_status, course_id``."""
    return (migration_runs.groupBy("package_id")
            .agg(F.max(F.struct("started_at", "task_id", "status", "course_id")).alias("r"))
            .select("package_id", "r.task_id", F.col("r.status").alias("run_status"), "r.course_id"))


def migration_progress(packages: DataFrame, migration_runs: DataFrame) -> DataFrame:
    """Archives of each university by the state of the last run of their latest upload."""
    state = (F.when(F.col("task_id").isNull(), "waiting")
             .when(F.col("run_status").isin("completed", "skipped", "failed"), F.col("run_status"))
             .otherwise("running"))
    archives = (latest_uploads(packages).join(last_runs(migration_runs), "package_id", "left")
                .select("university_id", state.alias("state")))
    return archives.groupBy("university_id").agg(
        F.count(F.lit(1)).alias("archives"),
        *[F.count_if(F.col("state") == s).alias(s) for s in ("completed", "skipped", "failed", "running", "waiting")])


def check_asset_freshness(store_listing: DataFrame, asset_map: DataFrame, migration_runs: DataFrame) -> DataFrame:
    """Stored objects against the assets that each course's latest completed run recorded.

    ``missing``: recorded but no longer stored; ``changed``: stored with another etag
    than recorded; ``fresh``: as recorded; ``unreferenced``: no course's latest run
    refers to it.
    """
    latest = (migration_runs.filter("status = 'completed' AND course_id IS NOT NULL").groupBy("course_id")
              .agg(F.max(F.struct("finished_at", "task_id"))["task_id"].alias("task_id")))
    recorded = (asset_map.filter(F.col("object_key").isNotNull()).select("task_id", "object_key", "etag")
                .join(latest, "task_id").groupBy("course_id", "object_key")
                .agg(F.collect_set("etag").alias("etags")))
    listed = (store_listing.groupBy("object_key")
              .agg(F.max(F.struct("last_modified", "etag", "size_bytes")).alias("o"))
              .select("object_key", "o.etag", "o.size_bytes", F.lit(True).alias("stored")))
    status = (F.when(F.col("stored").isNull(), "missing")
              .when(F.array_contains("etags", F.col("etag")), "fresh").otherwise("changed"))
    referred = (recorded.join(listed, "object_key", "left")
                .select("course_id", "object_key", status.alias("status"), "etag", "size_bytes"))
    unreferenced = (listed.join(recorded.select("object_key"), "object_key", "left_anti")
                    .select(F.lit(None).cast("string").alias("course_id"), "object_key",
                            F.lit("unreferenced").alias("status"), "etag", "size_bytes"))
    return referred.unionByName(unreferenced)


# DuckDB SQL over the landed tables that states the same results.
PACKAGE_HISTORY_SQL = """
SELECT uri, CAST(upload_no AS INTEGER) AS upload_no, p.package_id, checksum, force, landed_at,
       r.task_id, r.status AS run_status, r.started_at, r.course_id
FROM (SELECT *, row_number() OVER (PARTITION BY uri ORDER BY landed_at, package_id) AS upload_no FROM packages) p
LEFT JOIN migration_runs r ON r.package_id = p.package_id
"""

MIGRATION_PROGRESS_SQL = """
WITH latest AS (
  SELECT package_id, university_id FROM packages
  QUALIFY row_number() OVER (PARTITION BY uri ORDER BY landed_at DESC, package_id DESC) = 1),
last AS (
  SELECT package_id, status FROM migration_runs
  QUALIFY row_number() OVER (PARTITION BY package_id ORDER BY started_at DESC, task_id DESC) = 1)
SELECT university_id, count(*) AS archives,
       count(*) FILTER (l.status = 'completed') AS completed,
       count(*) FILTER (l.status = 'skipped') AS skipped,
       count(*) FILTER (l.status = 'failed') AS failed,
       count(*) FILTER (l.status NOT IN ('completed', 'skipped', 'failed')) AS running,
       count(*) FILTER (l.package_id IS NULL) AS waiting
FROM latest LEFT JOIN last l USING (package_id)
GROUP BY university_id
"""

ASSET_FRESHNESS_SQL = """
WITH latest AS (
  SELECT course_id, task_id FROM migration_runs WHERE status = 'completed' AND course_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY course_id ORDER BY finished_at DESC NULLS LAST, task_id DESC) = 1),
refs AS (
  SELECT DISTINCT course_id, object_key, etag FROM asset_map JOIN latest USING (task_id) WHERE object_key IS NOT NULL),
listed AS (SELECT DISTINCT object_key, etag, size_bytes FROM store_listing)
SELECT r.course_id, r.object_key,
       CASE WHEN any_value(s.object_key) IS NULL THEN 'missing'
            WHEN coalesce(bool_or(r.etag = s.etag), false) THEN 'fresh' ELSE 'changed' END AS status,
       any_value(s.etag) AS etag, any_value(s.size_bytes) AS size_bytes
FROM refs r LEFT JOIN listed s USING (object_key) GROUP BY r.course_id, r.object_key
UNION ALL
SELECT NULL, object_key, 'unreferenced', etag, size_bytes FROM listed
WHERE object_key NOT IN (SELECT object_key FROM refs)
"""
