"""Report records of the audits and of a run."""

import json

from coursemill.operators.checks import audit_courses
from coursemill.plans.reports import report_records, write_reports
from coursemill.sources.tables import read_table


def test_one_record_per_course_and_report(spark, data_dir, tmp_path):
    docs, listing = (read_table(spark, f"{data_dir}/sf0.001", t) for t in ("course_docs", "store_listing"))
    pre = spark.createDataFrame([("p", True), ("q", False)], "package_id string, has_issues boolean")
    run = spark.createDataFrame([("p", "failed"), ("q", "completed")], "package_id string, status string")
    issues = spark.createDataFrame([("p", "shred", "error", "BROKEN", f"message {i}", None) for i in range(3)]
                                   + [("p", "screen", "warning", "ODD", None, "a/b")],
                                   "package_id string, stage string, severity string, error_type string, message string, file_path string")
    post = audit_courses(docs, listing)
    written = write_reports(report_records(pre, post, docs, listing, run, issues), str(tmp_path / "new")).collect()
    found = {}
    for r in written:
        found.setdefault(r["report"], []).append((r["course"], r["status"], json.loads(r["body"])))
    assert {(c, s) for c, s, _ in found["pre_audit"]} == {("p", "issues"), ("q", "clean")}
    assert sorted((c, s) for c, s, _ in found["post_audit"]) == sorted((r["_id"], r["verdict"]) for r in post.collect())
    assert all(len(body["checks"]) >= 9 for _, _, body in found["post_audit"])
    messages = {c: sorted((i["stage"], i.get("message", "")) for i in body.get("issues", [])) for c, _, body in found["run"]}
    assert messages == {"p": [("screen", ""), ("shred", "message 0"), ("shred", "message 1"), ("shred", "message 2")], "q": []}
