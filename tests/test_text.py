"""Names, keys, labels and HTML helpers: golden cases and odd inputs."""

from pyspark.sql import functions as F

from coursemill.functions import markup
from coursemill.functions.text import (attach_size_label, course_code, department, file_ext, file_stem, one_line,
                                       pct_half_even, report_size_label, slugify, week_label)


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_catalog_keys_golden(spark):
    cases = [
        ("IT-1104-01-25/FA", "it-1104-01-25fa", "IT-1104", "Information Technology"),
        ("CS 101 Intro", "cs-101-intro", "CS-101", "Computer Science"),
        ("Introduction à la logique", "introduction-à-la-logique", "IMPORTED", "INTROD"),
        ("01 - PHI-1114 Logic", "01-phi-1114-logic", "IMPORTED", "Imported"),
        ("  Café²  Plan--  ", "café²-plan", "IMPORTED", "CAF"),
        ("--Café", "café", "IMPORTED", "Imported"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = {r["t"]: (r["s"], r["c"], r["d"]) for r in df.select(
        "t", slugify("t").alias("s"), course_code("t").alias("c"), department("t").alias("d")).collect()}
    for title, slug, code, dept in cases:
        assert got[title] == (slug, code, dept), title


def test_week_labels_golden(spark):
    assert _one(spark, week_label, "Week 1 (9/9) - Introduction") == "Week 1 — Sep 9 — Introduction"
    assert _one(spark, week_label, "Week 2 (09/16) Self-study") == "Week 2 — 09 16 Self — study"
    assert _one(spark, week_label, "Week 3 (13/2)") == "Week 3 — 13 2"


def test_size_labels(spark):
    df = spark.createDataFrame([(49,), (1280,), (1536,), (5 * 1024 * 1024,)], "n bigint")
    got = [(r[0], r[1]) for r in df.select(attach_size_label("n"), report_size_label("n")).collect()]
    assert got == [("49B", "49.0 B"), ("1.2KB", "1.0 KB"), ("1.5KB", "1.0 KB"), ("5.0MB", "5.0 MB")]


def test_extension_and_stem(spark):
    df = spark.createDataFrame([("a/b/Report.PDF",), ("x/.hidden",), ("noext",), ("a..b",), ("t.",)], "p string")
    got = [(r[0], r[1]) for r in df.select(file_ext("p"), file_stem("p")).collect()]
    assert got == [("pdf", "Report"), ("", ".hidden"), ("", "noext"), ("b", "a."), ("", "t.")]


def test_half_even_percent(spark):
    df = spark.createDataFrame([(1, 8), (23, 40), (0, 0), (1, 2)], "p long, t long")
    assert [r[0] for r in df.select(pct_half_even("p", "t")).collect()] == [12, 57, 0, 50]


def test_clean_and_plain_text(spark):
    assert markup.clean("a&nbsp;&amp;lt;\n\nb") == "a &lt; b"
    assert markup.clean(None) == ""
    assert markup.visible_text("<p>a</p><p>b</p><script>x</script>") == "ab"
    assert markup.visible_text("<style>p{}</style>a &amp; b") == "a & b"
    assert markup.visible_text(None) == ""
    for text, line in [("one  two\nthree", "one two three"), (" a\tb \r\n\n \u00a0 c   ", "a\tb c"), ("", ""), (" \n ", "")]:
        assert _one(spark, one_line, text) == line


def test_link_rows_offsets():
    doc = '<p><a href="x.pdf?a=1&amp;b=2">Get it</a><img src=\'i.png\'><video></video><a name="n">t</a></p>'
    rows = markup.link_rows(doc)
    assert [(r["tag"], r["link"], r["text"]) for r in rows] == [("a", "x.pdf?a=1&b=2", "Get it"), ("img", "i.png", None)]
    for r in rows:
        assert doc[r["offset"]:r["offset"] + r["length"]] in ("x.pdf?a=1&amp;b=2", "i.png")


def test_sanitize_keeps_text_and_drops_tags():
    doc = '<div onclick="x()"><script>bad()</script><b>Bold</b><form>in</form><a href="javascript:alert(1)">l</a></div>'
    safe = markup.sanitize(doc)
    assert "<script" not in safe and "<form" not in safe and "onclick" not in safe and "javascript" not in safe
    assert markup.visible_text(safe) == markup.visible_text(doc)
    assert markup.sanitize('<img src="a.png" alt="A" style="x"><p class="c" lang="fr">t</p>') == (
        '<img src="a.png" alt="A"><p lang="fr">t</p>')


def test_text_of_files_of_unknown_kind():
    found = markup.orphan_xml_record(b"<doc><p>last</p><name>N</name><h1> </h1><h1>Head</h1><body>first</body></doc>")
    assert (found["title"], found["body"]) == ("Head", "first last")
    assert markup.orphan_xml_record(b"<doc>only loose text</doc>")["body"] == "<p>only loose text</p>"
    assert markup.orphan_xml_record(b"<doc>short</doc>")["body"] == ""
    assert not markup.orphan_xml_record(b"<doc>")["ok"]
