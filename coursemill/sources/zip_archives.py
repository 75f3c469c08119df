"""ZIP archives of courses, written and read by tasks.

``write_archives`` streams the members of each package into one archive of the shared
store; a task holds one batch of members, never a whole package. ``read_archives``
first reads only the tables of contents, then deals the members out in parts of
bounded size, so that many tasks share a large archive.
"""

from __future__ import annotations

import datetime as dt
import zipfile
from collections.abc import Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.operators.issues import issue
from coursemill.sources.store import ObjectStore, open_input, shared_uri

#: Uncompressed bytes that one task reads from an archive, and that it returns at a time.
PART_BYTES, BATCH_BYTES = 64 << 20, 8 << 20
#: Larger members are listed without their bytes.
MAX_MEMBER_BYTES = 256 << 20


def archive_issues(members: DataFrame) -> DataFrame:
    """One issue for each package of ``members`` that can't be written whole.

    Bytes of a member may not have landed, or its path would leave the folder that the archive is unpacked in.
    """
    missing = ~F.col("is_dir") & F.col("content").isNull() & (F.coalesce("size_bytes", F.lit(0)) > 0)
    unsafe = F.startswith("rel_path", F.lit("/")) | F.array_contains(F.split("rel_path", r"[/\\]"), "..")
    bad = (members.groupBy("package_id")
           .agg(F.count_if(missing).alias("missing"), F.min(F.when(missing, F.col("rel_path"))).alias("first_missing"),
                F.min(F.when(unsafe, F.col("rel_path"))).alias("unsafe"))
           .filter("missing > 0 OR unsafe IS NOT NULL"))
    text = F.when(F.col("unsafe").isNotNull(), F.lit("Archive not written: a member's path leaves the archive")).otherwise(
        F.concat(F.lit("Archive not written: the bytes of "), F.col("missing").cast("string"), F.lit(" members did not land")))
    return issue(bad, "standardize", "error", "ARCHIVE_NOT_WRITTEN", text, F.coalesce("unsafe", "first_missing"))


def write_archives(members: DataFrame, folder: str) -> DataFrame:
    """Write one archive for each package of ``members`` (package_id, rel_path, is_dir, content, archive).

    ``archive`` is the file's name; it lies in a folder of the package. Members are in the order of
    their paths and carry no time, so the same members always give the same bytes. An archive
    appears under its name only when it is whole, and one that is there already is left alone.
    Returns ``package_id, uri, members, written``.
    """
    folder = shared_uri(members.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, done = ObjectStore(folder), []
        now, count, opened = None, 0, ExitStack()
        with opened:
            for batch in batches:
                for package, path, is_dir, content, name in zip(*(batch.column(i) for i in range(5))):
                    if package != now:
                        opened.close()  # the archive before is whole
                        now, count = package, 0
                        key = f"{package.as_py()}/{name.as_py()}"
                        new = not store.exists(key)
                        archive = opened.enter_context(zipfile.ZipFile(opened.enter_context(store.create(key)), "w")) if new else None
                        done.append([package.as_py(), f"{folder}/{key}", 0, new])
                    done[-1][2] += 1
                    if archive:
                        member = zipfile.ZipInfo(path.as_py())  # dated 1980-01-01
                        member.compress_type = zipfile.ZIP_STORED if is_dir.as_py() else zipfile.ZIP_DEFLATED
                        archive.writestr(member, content.as_buffer() if content.is_valid else b"")
        if done:
            yield pa.RecordBatch.from_pydict(dict(zip(("package_id", "uri", "members", "written"), map(list, zip(*done)))))

    return (members.filter("package_id IS NOT NULL").select("package_id", "rel_path", "is_dir", "content", "archive")
            .repartition("package_id").sortWithinPartitions("package_id", "rel_path")
            .mapInArrow(write, "package_id string, uri string, members long, written boolean"))


def read_archives(archives: DataFrame, max_member_bytes: int = MAX_MEMBER_BYTES) -> DataFrame:
    """The members of ``archives`` (package_id, uri), with the columns of a landed listing and ``error``.

    Returns ``package_id, rel_path, size_bytes, is_dir, content, modified_at, error``. Folders and members
    over ``max_member_bytes`` have no content. A member that can't be read has the reason in ``error``; an
    archive that can't be opened has one row with nothing else.
    """
    spark = archives.sparkSession
    root = shared_uri(spark, "/").rstrip("/")  # for uris without a file system

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ranges of members of about PART_BYTES from each table of contents."""
        for batch in batches:
            rows = []
            for package, uri in zip(batch.column("package_id").to_pylist(), batch.column("uri").to_pylist()):
                try:
                    with open_input(uri, root) as file, zipfile.ZipFile(file) as archive:
                        sizes = [m.file_size for m in archive.infolist()]
                except Exception as e:  # missing, damaged, not an archive
                    rows.append((package, uri, 0, 0, f"{type(e).__name__}: {e}"))
                    continue
                first, size = 0, 0
                for i, own in enumerate(sizes):
                    if size and size + own > PART_BYTES:
                        rows.append((package, uri, first, i, None))
                        first, size = i, 0
                    size += own
                if sizes:
                    rows.append((package, uri, first, len(sizes), None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()))], ["package_id", "uri", "first", "last", "error"])

    schema = pa.schema([("package_id", pa.string()), ("rel_path", pa.string()), ("size_bytes", pa.int64()), ("is_dir", pa.bool_()),
                        ("content", pa.binary()), ("modified_at", pa.timestamp("us", "UTC")), ("error", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                if part["error"] is not None:
                    yield pa.RecordBatch.from_pylist([{"package_id": part["package_id"], "error": part["error"]}], schema)
                    continue
                rows, size = [], 0
                with open_input(part["uri"], root) as file, zipfile.ZipFile(file) as archive:
                    for member in archive.infolist()[part["first"]: part["last"]]:
                        content = error = None
                        if not member.is_dir() and member.file_size <= max_member_bytes:
                            try:
                                content = archive.read(member)
                            except Exception as e:  # damaged, encrypted, an unknown compression
                                error = f"{type(e).__name__}: {e}"
                        rows.append({"package_id": part["package_id"], "rel_path": member.filename, "size_bytes": member.file_size,
                                     "is_dir": member.is_dir(), "content": content, "modified_at": _time(member), "error": error})
                        size += len(content or b"")
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    listed = (archives.select(F.col("package_id").cast("string").alias("package_id"), "uri").repartition("uri")
              .mapInArrow(parts, "package_id string, uri string, first long, last long, error string"))
    return (listed.repartition("uri", "first")
            .mapInArrow(read, "package_id string, rel_path string, size_bytes long, is_dir boolean, content binary, "
                              "modified_at timestamp, error string"))


def _time(member: zipfile.ZipInfo) -> dt.datetime | None:
    try:
        return dt.datetime(*member.date_time, tzinfo=dt.timezone.utc)
    except ValueError:  # some writers leave zeros
        return None
