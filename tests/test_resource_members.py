"""Discussions and web links are read whatever their members are called."""

from small_corpus import package_files, rows

from coursemill.operators import content
from coursemill.sources.archives import member_contents


def test_topics_and_links_with_any_file_name(spark):
    files = package_files(spark, [
        ("p", "topic.dat", "<topic><title>Week 1</title><text>Say hello</text></topic>"),
        ("p", "topic.dat", "<topic><title>Week 1</title><text>Say hello</text></topic>"),
        ("p", "link.xml", '<webLink><title>Library</title><url href="https://library.test/"/></webLink>'),
        ("p", "other.dat", "<topic><title>Not referenced</title></topic>")])
    resources = spark.createDataFrame(
        [("p", "d1", "imsdt_xmlv1p1", "topic.dat", []), ("p", "w1", "imswl_xmlv1p1", None, ["link.xml"]),
         ("p", "d2", "imsdt_xmlv1p1", "absent.dat", [])],
        "package_id string, resource_id string, type string, href string, file_hrefs array<string>")
    topics = content.extract_discussions(content.parse_discussions(files, resources)).collect()
    assert [(r.identifier, r.title, r.body) for r in topics] == [("d1", "Week 1", "Say hello")]
    links = content.extract_weblinks(content.parse_weblinks(files, resources)).collect()
    assert [(r.identifier, r.title, r.url) for r in links] == [("w1", "Library", "https://library.test/")]


def test_parsers_read_one_copy_of_their_members(spark):
    page = "<page><title>T</title><body>Some text of a page</body></page>"
    files = package_files(spark, [
        ("p", "course/topic.dat", "<topic><title>Week 1</title><text>Say hello</text></topic>"), ("p", "course/other.dat", "unread"),
        ("p", "course/link.xml", '<webLink><title>Library</title><url href="https://library.test/"/></webLink>'),
        ("p", "course/wiki_content/a.xml", page), ("p", "course/wiki_content/a.xml", page), ("p", "course/wiki_content/b.html", "<p>b</p>"),
        ("q", "wiki_content/c.xml", "<page>"), ("q", "picture.png", b"\x89")])
    resources = spark.createDataFrame(
        [("p", "d1", "imsdt_xmlv1p1", "topic.dat", []), ("p", "w1", "imswl_xmlv1p1", "link.xml", [])],
        "package_id string, resource_id string, type string, href string, file_hrefs array<string>")
    once = content.readable_members(files, resources)
    assert rows(once, "package_id", "rel_path") == [("p", "link.xml"), ("p", "topic.dat"), ("p", "wiki_content/a.xml"),
                                                    ("p", "wiki_content/b.html"), ("q", "wiki_content/c.xml")]
    assert content.readable_members(files, resources.limit(0)).count() == 4
    for parse in (content.parse_xml_pages, content.parse_html_pages):
        assert rows(parse(once)) == rows(parse(files)) != []
    for parse in (content.parse_discussions, content.parse_weblinks):
        assert rows(parse(once, resources)) == rows(parse(files, resources)) != []


def test_bytes_are_shuffled_only_for_who_reads_them(spark):
    files = package_files(spark, [
        ("p", "course/topic.xml", "<topic><title>Week 1</title></topic>"), ("p", "course/link.dat", "<webLink/>"),
        ("p", "course/wiki_content/a.xml", "<page/>"), ("q", "b.html", "<p>b</p>")])
    resources = spark.createDataFrame(
        [("p", "d1", "imsdt_xmlv1p1", "topic.xml", []), ("p", "w1", "imswl_xmlv1p1", "link.dat", [])],
        "package_id string, resource_id string, type string, href string, file_hrefs array<string>")
    once = content.readable_members(files, resources)
    assert rows(once.filter("is_topic"), "rel_path") == [("topic.xml",)]
    assert rows(once.filter("is_link"), "rel_path") == [("link.dat",)]
    # The wrapper folders come to the members: a large package's bytes don't meet in one task.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = member_contents(files)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
