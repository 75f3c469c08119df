"""Reading the landed tables of a corpus.

A corpus is a folder with one Parquet dataset per table (``packages``,
``package_files``, ``api_*``, ``job_events``, ``store_listing``, ``course_docs``,
``course_catalog``). ``Corpus`` reads them lazily and memoises the derived
tables that many jobs share (rebased member listing, parsed manifests, shredded
content), so that composite jobs build one logical plan instead of re-deriving
the same stage several times.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROJECT_TABLES = (
    "packages", "package_files", "api_courses", "api_modules", "api_wiki_pages",
    "api_assignments", "api_quizzes", "api_questions", "job_events",
    "store_listing", "course_docs", "course_catalog",
    "migration_runs", "asset_map",
)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of the corpus at ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_stream(spark: SparkSession, path: str, schema, options: dict | None = None) -> DataFrame:
    """A file stream over a Parquet table. A table stored as one file is streamed
    from its folder with a glob filter on its name."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


# Most package ids broadcast to every task to restrict a table (16-character ids:
# about 40 MB in memory per executor at the limit).
BROADCAST_IDS = 1_000_000


def broadcast_if_few(rows: DataFrame) -> DataFrame:
    """``rows`` (a key or little more for some packages), broadcast when a count shows that they fit."""
    return F.broadcast(rows) if rows.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else rows


def restrict_to(kept_ids: DataFrame):
    """A function that keeps exactly the rows of a table whose ``package_id`` is in
    ``kept_ids``. The ids are broadcast when a count shows that they fit
    (``BROADCAST_IDS``), so the table's rows aren't shuffled; beyond that they are joined."""
    kept_ids = broadcast_if_few(kept_ids.distinct())
    return lambda df: df.join(kept_ids, "package_id", "left_semi")


class Corpus:
    """Lazily loaded source tables and shared derived stages of one corpus."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def table_if_landed(self, name: str) -> DataFrame | None:
        """A table that not every corpus has."""
        from coursemill.plans.storage import path_exists
        return self.table(name) if path_exists(self.spark, f"{self.base.rstrip('/')}/{name}.parquet") else None

    @classmethod
    def restricted(cls, corpus: "Corpus", packages: DataFrame) -> "Corpus":
        """The same corpus limited to the given packages and their members.

        ``package_files`` carries the member bytes, so it isn't shuffled to apply
        the restriction while the kept ids can be broadcast.
        """
        sub = cls(corpus.spark, corpus.base)
        sub.__dict__["packages"] = packages
        keep = restrict_to(packages.select("package_id"))
        sub.__dict__["package_files"] = keep(corpus.package_files)
        # stages the parent already wrote are filtered, not parsed again
        for name in ("manifests", "files", "roots", "graded"):
            if name in corpus.__dict__:
                sub.__dict__[name] = keep(corpus.__dict__[name])
        return sub

    # -- landed tables -------------------------------------------------------
    @cached_property
    def packages(self) -> DataFrame:
        return self.table("packages")

    @cached_property
    def package_files(self) -> DataFrame:
        return self.table("package_files")

    @cached_property
    def course_docs(self) -> DataFrame:
        return self.table("course_docs")

    @cached_property
    def store_listing(self) -> DataFrame:
        return self.table("store_listing")

    @cached_property
    def job_events(self) -> DataFrame:
        return self.table("job_events")

    @cached_property
    def course_catalog(self) -> DataFrame:
        return self.table("course_catalog")

    # -- shared derived stages ----------------------------------------------
    @cached_property
    def files(self) -> DataFrame:
        """Distinct member listing, rebased on the archive root (no bytes)."""
        from coursemill.sources.archives import explode_archives
        from coursemill.session import materialize
        # no member bytes: small next to the corpus, and read by most stages
        return materialize(explode_archives(self.package_files))

    @cached_property
    def roots(self) -> DataFrame:
        from coursemill.sources.archives import locate_package_roots
        from coursemill.session import materialize
        return materialize(locate_package_roots(self.package_files))

    @cached_property
    def graded(self) -> DataFrame:
        from coursemill.operators.files import grade_assets
        from coursemill.session import materialize
        return materialize(grade_assets(self.package_files, self.roots))

    @cached_property
    def manifests(self) -> DataFrame:
        from coursemill.operators.manifest import parse_manifests
        from coursemill.session import materialize
        return materialize(parse_manifests(self.package_files))

    @cached_property
    def shredded(self):
        from coursemill.plans.shredded import Shredded
        return Shredded(self)
