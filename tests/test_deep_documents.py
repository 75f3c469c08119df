"""A document nested beyond all measure is an issue of its own package."""

from coursemill.functions import markup
from coursemill.plans.ingest import ingest_packages, read_workspace_table
from small_corpus import FrameCorpus, package_files, packages
from coursemill.sources.tables import Corpus

GOOD = ('<manifest identifier="good"><organizations><organization><item identifier="m"><title>Week 1</title>'
        '<item identifier="i" identifierref="r"><title>Page</title></item></item></organization></organizations>'
        '<resources><resource identifier="r" type="webcontent" href="wiki_content/p.html"><file href="wiki_content/p.html"/></resource>'
        '</resources></manifest>')


def deep(levels):
    items = '<item identifier="x">' * levels + "</item>" * levels
    return f'<manifest identifier="deep"><organizations><organization>{items}</organization></organizations></manifest>'


def test_every_parser_survives_a_deep_document():
    data = deep(100_000).encode()
    for parse in (markup.manifest_record, markup.xml_page_record, markup.assignment_record, markup.quiz_record,
                  markup.discussion_record, markup.weblink_record, markup.orphan_xml_record):
        assert parse(data)["ok"] is False and "levels deep" in parse(data)["error"]
    assert len(markup.manifest_record(deep(400).encode())["nodes"]) == 400


def outcome(spark, data_dir, workspace, members):
    stored = Corpus(spark, f"{data_dir}/sf0.001")
    ids = sorted({m[0] for m in members})
    corpus = FrameCorpus(spark, packages=packages(spark, ids), package_files=package_files(spark, members),
                         course_docs=stored.course_docs.limit(0), course_catalog=stored.course_catalog.limit(0),
                         store_listing=stored.store_listing.limit(0))
    return {r["package_id"]: r for r in ingest_packages(corpus, workspace).collect()}


def test_a_deep_manifest_leaves_other_packages_alone(spark, data_dir, tmp_path):
    good = [("good", "imsmanifest.xml", GOOD), ("good", "wiki_content/p.html", "<html><body><p>Hello</p></body></html>")]
    alone = outcome(spark, data_dir, str(tmp_path / "alone"), good)
    both = outcome(spark, data_dir, str(tmp_path / "both"), good + [("deep", "imsmanifest.xml", deep(100_000))])
    assert both["good"] == alone["good"] and both["good"]["slug"]
    assert both["deep"]["status"] == "failure"
    issues = read_workspace_table(spark, str(tmp_path / "both"), "issues").filter("package_id = 'deep'").collect()
    assert len(issues) == 1 and issues[0]["severity"] == "critical"
