"""Shredding jobs on small cartridges built here, in plain and namespaced XML."""

import io
import zipfile

import pytest

from coursemill.operators import manifest as M
from coursemill.operators.assets import attach_manifest_files
from coursemill.operators.curriculum import doc_summary
from small_corpus import FrameCorpus, package_files, packages, rows

NS = ' xmlns="http://ns.example/imscp"'


def manifest(ns="", wrapper_title=None):
    wt = f"<title>{wrapper_title}</title>" if wrapper_title else ""
    return f"""<?xml version="1.0"?><manifest identifier="C1"{ns}><metadata><lom><general><title>
    <string> Course  One </string></title></general></lom></metadata><organizations>
    <organization identifier="o"><item identifier="root">{wt}
      <item identifier="m1"><title>Week 1 (9/9) - Start</title>
        <item identifier="i1" identifierref="r_page"><title>intro</title></item>
        <item identifier="i2" identifierref="q1"><title>Quiz One</title>
          <item identifier="i2a"><title>nested</title></item></item>
        <item identifier="Welcome"><title>Welcome</title></item>
        <item identifier="i4" identifierref="r_missing"><title>Lab 10</title></item>
        <item identifier="i5"><title>Lab 1</title></item>
      </item>
      <item identifier="m2"><title>Empty</title></item>
    </item></organization></organizations>
    <resources>
      <resource identifier="r_page" type="webcontent" href="wiki_content/intro.html"><file href="wiki_content/intro.html"/></resource>
      <resource identifier="q1" type="imsqti_xmlv1p2/imscc_xmlv1p1/assessment" href="q1/assessment_meta.xml"/>
      <resource identifier="r_dup" type="webcontent" href="a.html"/>
      <resource identifier="r_dup" type="webcontent" href="b.html"/>
      <resource identifier="r_gone" type="webcontent" href="gone.html"><file href="gone.html"/></resource>
      <resource identifier="r_lab" type="webcontent" href="web_resources/lab10.pdf"/>
      <resource identifier="r_lab2" type="webcontent" href="web_resources/lab10-data.csv"/>
      <resource identifier="r_z" type="webcontent" href="web_resources/zzz.pdf"/>
    </resources></manifest>"""


QUIZ_META = """<quiz{ns}><title>Quiz One</title><description></description><points_possible>0</points_possible>
<allowed_attempts>2</allowed_attempts><time_limit>x</time_limit><shuffle_answers>TRUE</shuffle_answers></quiz>"""
QTI2 = """<assessmentItem{ns} identifier="qa" title="A"><responseDeclaration cardinality="single">
<correctResponse><value>c1</value></correctResponse></responseDeclaration><itemBody><p>Pick &amp; go</p>
<choiceInteraction><simpleChoice identifier="c0">No</simpleChoice><simpleChoice identifier="c1">Yes</simpleChoice>
</choiceInteraction></itemBody><maxScore>2</maxScore></assessmentItem>"""
QTI1 = """<questestinterop{ns}><item ident="qb"><presentation><material><mattext>Why?</mattext></material>
<response_lid><render_choice><response_label ident="x"><material><mattext>X</mattext></material></response_label>
<response_label ident="y"><material><mattext>Y</mattext></material></response_label></render_choice></response_lid>
</presentation><resprocessing><respcondition><conditionvar><varequal>x</varequal></conditionvar>
<setvar>100.0</setvar></respcondition><respcondition><conditionvar><varequal>y</varequal></conditionvar>
<setvar>100</setvar></respcondition></resprocessing></item></questestinterop>"""


def members(pkg, ns=""):
    return [
        (pkg, "imsmanifest.xml", manifest(ns)),
        (pkg, "wiki_content/intro.html", "<html><body><p>Hello&nbsp;there</p></body></html>"),
        (pkg, "wiki_content/notes.xml", f"<page{ns}><title>Notes</title><body><p>a</p>\n <p>b</p></body>"
                                        "<workflow_state>Unpublished</workflow_state></page>"),
        (pkg, "q1/assessment_meta.xml", QUIZ_META.format(ns=ns)),
        (pkg, "q1/qa.xml", QTI2.format(ns=ns)),
        (pkg, "q1/qb.xml", QTI1.format(ns=ns)),
        (pkg, "q2/assessment_meta.xml", f"<quiz{ns}><allowed_attempts>1.0</allowed_attempts></quiz>"),
        (pkg, "hw/assignment_settings.xml", f"<assignment{ns}><title>HW</title><points_possible>ten"
                                            "</points_possible></assignment>"),
        (pkg, "hw2/assignment_settings.xml", f"<assignment{ns}><submission_types>online_url, on_paper"
                                             "</submission_types></assignment>"),
        (pkg, "hw2/b.html", "<html><body>second</body></html>"),
        (pkg, "hw2/a.html", "<html><body>first</body></html>"),
        (pkg, "web_resources/lab10.pdf", b"%PDF" * 200),
        (pkg, "web_resources/lab10-data.csv", b"a,b\n"),
        (pkg, "web_resources/zzz.pdf", b"%PDF" * 200),
        (pkg, "orphan.xml", f"<doc{ns}><h1>Lost page</h1><p>Some recovered text here.</p></doc>"),
    ]


@pytest.fixture(scope="module", params=["plain", "namespaced"])
def corpus(request, spark):
    ns = "" if request.param == "plain" else NS
    pf = package_files(spark, members("p", ns) + [("p", "orphan.xml", members("p", ns)[-1][2])])
    return FrameCorpus(spark, packages=packages(spark, ["p"]), package_files=pf)


def test_course_header_and_unwrap(corpus, spark):
    s = corpus.shredded
    assert rows(s.courses) == [("p", "C1", "Course  One")]
    assert rows(s.modules) == [("p", 0, "m1", "Week 1 (9/9) - Start"), ("p", 1, "m2", "Empty")]
    items = rows(s.items, "module_pos", "item_path", "item_id", "content_ref")
    assert (0, [1, 0], "i2a", None) in [(a, list(b), c, d) for a, b, c, d in items]
    audit = rows(M.audit_modules(corpus.manifests, corpus.roots), "org_pos", "module_pos", "children", "status")
    assert audit == [(0, 0, 2, "pass")]


def test_resources_missing_and_orphans(corpus):
    s = corpus.shredded
    res = {r[1]: r for r in s.resources.collect()}
    assert res["r_dup"]["href"] == "b.html" and res["r_dup"]["resource_ord"] == 2
    assert res["r_page"]["file_exists"] and not res["r_gone"]["file_exists"]
    missing = rows(s.missing, "href")
    assert missing.count(("gone.html",)) == 2
    orphans = [r[0] for r in rows(s.orphans, "rel_path")]
    assert "orphan.xml" in orphans and "imsmanifest.xml" not in orphans and "q1/qa.xml" in orphans


def test_pages_quizzes_questions(corpus):
    s = corpus.shredded
    xml = rows(s.xml_pages, "identifier", "title", "body", "workflow_state")
    assert xml == [("notes", "Notes", "<p>a</p> <p>b</p>", "unpublished")]
    html = rows(s.html_pages, "identifier", "title", "body")
    assert html == [("intro", "Intro", "<p>Hello&nbsp;there</p>")]
    assert rows(s.rekeyed, "old_identifier", "identifier") == [("intro", "r_page"), ("notes", "notes")]
    quizzes = rows(s.quizzes, "identifier", "points_possible", "time_limit", "allowed_attempts", "shuffle_answers")
    assert quizzes == [("q1", 0.0, None, 2, True)]
    q = rows(s.questions, "question_pos", "question_id", "question_type", "prompt", "points_possible")
    assert q == [(0, "qa", "multiple_choice_question", "<p>Pick & go</p> <choiceInteraction>"
                  "<simpleChoice identifier=\"c0\">No</simpleChoice><simpleChoice identifier=\"c1\">Yes"
                  "</simpleChoice> </choiceInteraction>", 2.0),
                 (1, "qb", "essay_question", "Why?", 1.0)]
    answers = rows(s.answers, "question_pos", "answer_id", "text", "weight")
    assert (0, "c1", "Yes", 100.0) in answers and (0, "c0", "No", 0.0) in answers


def test_assignments(corpus):
    s = corpus.shredded
    a = rows(s.assignments, "identifier", "title", "description", "points_possible", "grading_type",
             "submission_types")
    assert a == [("hw2", "Untitled Assignment", "first", 0.0, "points", ["online_url"])]
    errors = [r for r in s.issues.collect() if r["error_type"] == "ASSIGNMENT_PARSE_ERROR"]
    assert len(errors) == 1


def test_curriculum_and_document(corpus):
    s = corpus.shredded
    items = {r["item_id"]: r for r in s.curriculum_items.collect()}
    assert items["i1"]["type"] == "Lesson" and items["i1"]["content"] == "<p>Hello&nbsp;there</p>"
    assert items["i2"]["type"] == "Quiz" and items["i2"]["max_score"] == 100.0 and items["i2"]["time_limit"] == 60
    assert items["i2"]["content"] == "<p>Quiz: Quiz One — 2 question(s)</p>"
    summary = rows(doc_summary(s.course_docs()), "slug", "modules", "items")
    assert summary == [("course-one", 2, 5)]


def test_attachment_tiers(corpus):
    s = corpus.shredded
    att = {r["resource_id"]: (r["tier"], r["module_pos"], r["item_pos"])
           for r in attach_manifest_files(s.resources, corpus.files, s.curriculum_items).collect()}
    assert att["r_lab"] == (2, 0, 3)
    assert att["r_lab2"] == (3, 0, 3) or att["r_lab2"][0] == 3
    assert att["r_z"] == (4, 0, 0)


def test_bad_manifest_is_an_issue_not_a_failure(spark):
    pf = package_files(spark, [("bad", "imsmanifest.xml", "<manifest><organizations>"),
                               ("ok", "imsmanifest.xml", manifest())])
    c = FrameCorpus(spark, packages=packages(spark, ["bad", "ok", "none"]), package_files=pf)
    v = {r[0]: (r[1], r[2]) for r in c.shredded.validation.collect()}
    assert v == {"bad": (False, "well_formed"), "ok": (True, None), "none": (False, "has_members")}
    assert [r[0] for r in rows(c.shredded.courses, "package_id")] == ["ok"]
    crit = [r["package_id"] for r in c.shredded.issues.collect() if r["severity"] == "critical"]
    assert set(crit) == {"bad", "none"}


def test_slide_deck(spark):
    def pptx():
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as z:
            z.writestr("ppt/slides/slide2.xml", '<p:sld xmlns:p="p" xmlns:a="a"><p:sp><p:nvSpPr><p:nvPr>'
                       '<p:ph type="title"/></p:nvPr></p:nvSpPr><p:txBody><a:p><a:r><a:t>Two</a:t></a:r></a:p>'
                       '</p:txBody></p:sp><p:sp><p:txBody><a:p><a:r><a:t>x &lt; y</a:t></a:r></a:p><a:p><a:r>'
                       '<a:t>z</a:t></a:r></a:p></p:txBody></p:sp></p:sld>')
            z.writestr("ppt/slides/slide1.xml", '<p:sld xmlns:p="p" xmlns:a="a"><p:sp><p:txBody><a:p><a:r>'
                       '<a:t>Only body</a:t></a:r></a:p></p:txBody></p:sp></p:sld>')
        return buf.getvalue()
    man = ('<manifest identifier="d"><resources><resource identifier="deck" type="webcontent" '
           'href="web_resources/my_deck.pptx"/><resource identifier="bad" type="webcontent" '
           'href="web_resources/broken.pptx"/></resources></manifest>')
    pf = package_files(spark, [("d", "imsmanifest.xml", man), ("d", "web_resources/my_deck.pptx", pptx()),
                               ("d", "web_resources/broken.pptx", b"not a zip")])
    c = FrameCorpus(spark, packages=packages(spark, ["d"]), package_files=pf)
    slides = rows(c.shredded.slides, "slide_no", "page_title", "title", "body_text")
    assert slides == [(1, "My Deck", "", "Only body"), (2, "My Deck", "Two", "x < y\nz")]
    page = c.shredded.deck_pages.collect()[0]["body"]
    assert page == ("<section><p>Only body</p></section>\n"
                    "<section><h2>Two</h2><p>x &lt; y</p><p>z</p></section>")
    assert any(r["error_type"] == "PPTX_PARSE_ERROR" for r in c.shredded.issues.collect())


def test_size_floor_never_exceeds_the_document(corpus):
    from coursemill.operators.checks import guard_document_size
    from coursemill.operators.curriculum import document_size_floor
    s = corpus.shredded
    docs = s.course_docs()
    floor = {r["package_id"]: r["bytes"] for r in document_size_floor(s.curriculum_items).collect()}
    sized = guard_document_size(docs).join(docs.select("_id", "package_id"), "_id").collect()
    assert floor and sized
    for r in sized:
        assert floor.get(r["package_id"], 0) <= r["bytes"]


def test_oversized_course_is_rejected_before_nesting(spark, monkeypatch, tmp_path):
    from coursemill.operators import checks as CH
    from coursemill.plans.ingest import ingest_packages
    pf = package_files(spark, members("big"))
    base = FrameCorpus(spark, packages=packages(spark, ["big"]), package_files=pf)
    docs = base.shredded.course_docs().drop("package_id").limit(0)
    corpus = FrameCorpus(
        spark, packages=packages(spark, ["big"]), package_files=pf, course_docs=docs,
        course_catalog=spark.createDataFrame([], "course_id string, university_id string, program_id string, "
                                                 "program_name string, course_code string, title string, "
                                                 "author_id string"),
        store_listing=spark.createDataFrame([], "object_key string, size_bytes bigint, "
                                                "last_modified timestamp, etag string"))
    monkeypatch.setattr(CH, "DOC_SIZE_LIMIT", 10)  # any real course is larger than 10 bytes
    ws = str(tmp_path / "ws")
    out = ingest_packages(corpus, workspace=ws).collect()
    assert [(r["package_id"], r["status"], r["slug"]) for r in out] == [("big", "failure", None)]
    batch = [p for p in (tmp_path / "ws" / "batches").iterdir()][0]
    assert spark.read.parquet(str(batch / "documents")).count() == 0
    issues = spark.read.parquet(str(batch / "issues")).filter("error_type = 'DOCUMENT_TOO_LARGE'").collect()
    assert len(issues) == 1
