"""Archives written by tasks, read back by tasks and by Python's own reader."""

import io
import os
import zipfile

from pyspark.sql import functions as F

from coursemill.plans import jobs
from coursemill.sources import zip_archives
from coursemill.sources.archives import standardize_packages
from coursemill.sources.zip_archives import archive_issues, read_archives, write_archives
from small_corpus import package_files, packages


def test_repaired_archives_read_back_equal(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zip_archives, "PART_BYTES", 5000)
    big = os.urandom(3000)
    members = [("p1", "course/", None), ("p1", "course/imsmanifest.xml", "<manifest/>"), ("p1", "course/empty.txt", b""),
               ("p1", "course/é/page one.html", "<p>é</p>"), *(("p1", f"course/media/{i}.bin", big) for i in range(9)),
               ("p2", "wrap/imsmanifest.xml", "<manifest/>"), ("p2", "wrap/film.mp4", 99_000_000),  # bytes did not land
               ("p3", "imsmanifest.xml", "<manifest/>"),  # nothing to repair
               ("p4", "x/imsmanifest.xml", "<manifest/>"), ("p4", "x/../../evil.sh", "rm")]
    repaired = standardize_packages(package_files(spark, members), packages(spark, ["p1", "p2", "p3", "p4"])).cache()
    issues = archive_issues(repaired)
    assert {(r["package_id"], r["file_path"]) for r in issues.collect()} == {("p2", "film.mp4"), ("p4", "../../evil.sh")}
    whole = repaired.join(issues.select("package_id"), "package_id", "left_anti").withColumn("archive", F.col("fixed_name"))
    written = write_archives(whole, str(tmp_path)).collect()
    assert [(r["package_id"], r["members"], r["written"]) for r in written] == [("p1", 12, True)]
    assert written[0]["uri"] == f"{tmp_path}/p1/p1_fixed.zip"
    bytes_before = open(written[0]["uri"], "rb").read()
    assert zipfile.ZipFile(io.BytesIO(bytes_before)).testzip() is None

    expected = {(r["rel_path"], r["size_bytes"], r["is_dir"], r["content"] and bytes(r["content"])) for r in whole.collect()}
    back = read_archives(spark.createDataFrame(written).select("package_id", "uri")).collect()
    # Empty members come back with empty content.
    assert {(r["rel_path"], r["size_bytes"], r["is_dir"], bytes(r["content"]) if r["content"] else r["content"] and None)
            for r in back if r["size_bytes"]} == {e for e in expected if e[1]}
    assert {r["rel_path"] for r in back} == {e[0] for e in expected} and not any(r["error"] for r in back)

    # Written again, elsewhere: the same bytes. Written again here: left alone.
    other = write_archives(whole, str(tmp_path / "again")).first()["uri"]
    assert open(other, "rb").read() == bytes_before
    assert not write_archives(whole, str(tmp_path)).first()["written"]


def test_damaged_archives_and_members_are_rows(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        archive.writestr("good.txt", "good")
        archive.writestr("bad.txt", "to be damaged")
        archive.writestr("large.txt", "x" * 1000)
    data = (tmp_path / "a.zip").read_bytes()
    (tmp_path / "a.zip").write_bytes(data.replace(b"to be damaged", b"was   damaged"))
    (tmp_path / "b.zip").write_bytes(data[:40])
    uris = [("a", f"{tmp_path}/a.zip"), ("b", f"{tmp_path}/b.zip"), ("c", f"{tmp_path}/none.zip")]
    found = read_archives(spark.createDataFrame(uris, "package_id string, uri string"), max_member_bytes=100).collect()
    assert {(r["package_id"], r["rel_path"], r["size_bytes"], r["content"] and bytes(r["content"]), (r["error"] or "").split(":")[0])
            for r in found} == {("a", "good.txt", 4, b"good", ""), ("a", "bad.txt", 13, None, "BadZipFile"), ("a", "large.txt", 1000, None, ""),
                                ("b", None, None, None, "BadZipFile"), ("c", None, None, None, "FileNotFoundError")}


def test_the_job_writes_an_archive_or_an_issue_for_every_wrapped_package(spark, data_dir):
    from coursemill.session import run_token, work_path
    listed = jobs.standardize_packages(spark, f"{data_dir}/sf0.01")
    ws = work_path(spark, "standardize", run_token(f"{data_dir}/sf0.01"))
    written, issues = (spark.read.parquet(f"{ws}/{name}") for name in ("written", "issues"))
    ids = [r[0] for r in written.select("package_id").unionByName(issues.select("package_id")).collect()]
    assert len(ids) == len(set(ids)) and set(ids) == {r[0] for r in listed.select("package_id").distinct().collect()}
    assert all(zipfile.is_zipfile(r["uri"]) for r in written.collect())
