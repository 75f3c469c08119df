"""Small corpora built from rows."""

import datetime as dt

PF_SCHEMA = ("package_id string, rel_path string, size_bytes bigint, is_dir boolean, "
             "content binary, modified_at timestamp")
PK_SCHEMA = ("package_id string, uri string, size_bytes bigint, checksum string, university_id string, "
             "author_id string, program_name string, course_code string, force boolean, landed_at timestamp")
T0 = dt.datetime(2025, 8, 1, 0, 0, 0)


def package_files(spark, members):
    """Build package_files rows from (package_id, rel_path, bytes-or-None) tuples.
    Paths ending in / are directories; a size given as an int stands for bytes not kept."""
    rows = []
    for pkg, path, data in members:
        is_dir = path.endswith("/")
        if isinstance(data, int):
            size, content = data, None
        else:
            content = None if data is None else (data.encode("utf-8") if isinstance(data, str) else data)
            size = 0 if content is None else len(content)
        rows.append((pkg, path, size, is_dir, None if is_dir else content, T0))
    return spark.createDataFrame(rows, PF_SCHEMA)


def packages(spark, ids, **over):
    rows = []
    for pid in ids:
        o = dict(uri=f"s3://bucket/incoming/{pid}.zip", size_bytes=1000, checksum=None,
                 university_id="a" * 24, author_id="b" * 24, program_name=None, course_code=None,
                 force=False, landed_at=T0)
        o.update(over.get(pid, {}))
        rows.append((pid, o["uri"], o["size_bytes"], o["checksum"], o["university_id"], o["author_id"],
                     o["program_name"], o["course_code"], o["force"], o["landed_at"]))
    return spark.createDataFrame(rows, PK_SCHEMA)


class FrameCorpus:
    """A Corpus whose tables are given DataFrames (for tests built from small rows)."""

    def __new__(cls, spark, **tables):
        from coursemill.sources.tables import Corpus
        c = Corpus(spark, "/nonexistent")
        for k, v in tables.items():
            c.__dict__[k] = v
        return c


def rows(df, *cols, order=None):
    d = df.select(*cols) if cols else df
    out = [tuple(r) for r in d.collect()]
    return sorted(out, key=lambda r: tuple("" if x is None else str(x) for x in r))
