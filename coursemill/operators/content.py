"""Content shredding: wiki pages, assignments, quizzes, questions, answers,
discussions, web links, slide decks and recovered orphan pages.

Each job selects the members it reads by path *before* any shuffle (so only
those bytes move), parses each member once on the executor that holds it, and
then does defaults, joins and numbering in Spark. A member that does not parse
yields an ``issues`` row, never a failed job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.functions.markup import (clean_bytes_udf, html_fallback_udf, parse_assignment_udf,
                                         parse_deck_udf, parse_discussion_udf, parse_html_page_udf,
                                         parse_orphan_xml_udf, parse_questions_udf, parse_quiz_udf,
                                         parse_weblink_udf, parse_xml_page_udf, title_from_stem_udf,
                                         title_underscore_udf)
from coursemill.functions.text import file_name, file_stem, html_escape, parent_dir, py_strip
from coursemill.functions.vocab import SUBMISSION_TYPES
from coursemill.operators.issues import issue
from coursemill.sources.archives import member_contents

INT_RE = r"^\s*[+-]?[0-9]+\s*$"


def _members(package_files: DataFrame, listed_regex: str, rebased_regex: str) -> DataFrame:
    return (member_contents(package_files, F.col("rel_path").rlike(listed_regex))
            .filter(F.col("rel_path").rlike(rebased_regex)))


def readable_members(package_files: DataFrame, resources: DataFrame) -> DataFrame:
    """Every member that a parser of this module may read, once, as ``member_contents`` gives it.

    Written once and handed to the parsers in place of ``package_files``, it saves each its own pass over
    the bytes of the corpus. Topics and links may have any file name; ``is_topic`` and ``is_link`` mark
    them, so that their parsers shuffle no other member's bytes.
    """
    by_name = F.lower("rel_path").rlike(r"\.(xml|html|htm|pptx)$")
    marks = (_resource_paths(resources, _is_topic()).withColumn("_topic", F.lit(True))
             .unionByName(_resource_paths(resources, _is_link()).withColumn("_topic", F.lit(False)))
             .groupBy("package_id", "rel_path")
             .agg(F.bool_or("_topic").alias("is_topic"), F.bool_or(~F.col("_topic")).alias("is_link")))

    def marked(members):
        return members.join(marks, ["package_id", "rel_path"], "left")

    members = marked(member_contents(package_files, by_name))
    others = marks.filter(~by_name)
    if others.isEmpty():
        return members
    return members.unionByName(marked(member_contents(package_files, ~by_name, wanted=others)))


def _parse_error(df: DataFrame, stage: str, severity: str, error_type: str, what: str) -> DataFrame:
    bad = df.filter(~F.col("p.ok"))
    return issue(bad, stage, severity, error_type,
                 F.concat(F.lit(f"{what}: "), F.coalesce("p.error", F.lit(""))), F.col("rel_path"))


# -- wiki pages ---------------------------------------------------------------
def parse_xml_pages(package_files: DataFrame) -> DataFrame:
    m = _members(package_files, r"wiki_content/[^/]+\.xml$", r"^wiki_content/[^/]+\.xml$")
    return m.select("package_id", "rel_path", parse_xml_page_udf("content").alias("p"))


def extract_xml_pages(parsed: DataFrame) -> DataFrame:
    """``package_id, identifier, title, body, workflow_state`` (plus ``rel_path``)."""
    stem = file_stem("rel_path")
    return parsed.filter(F.col("p.ok")).select(
        "package_id", stem.alias("identifier"), F.coalesce(F.col("p.title"), stem).alias("title"),
        F.col("p.body").alias("body"), F.col("p.state").alias("workflow_state"), "rel_path")


def xml_page_issues(parsed: DataFrame) -> DataFrame:
    return _parse_error(parsed, "shred", "warning", "PAGE_PARSE_ERROR", "Wiki page does not parse")


def parse_html_pages(package_files: DataFrame) -> DataFrame:
    m = _members(package_files, r"wiki_content/[^/]+\.html$", r"^wiki_content/[^/]+\.html$")
    return m.select("package_id", "rel_path", parse_html_page_udf("content").alias("p"))


def extract_html_pages(parsed: DataFrame) -> DataFrame:
    """``package_id, identifier, title, body`` (plus ``rel_path``); body markup is raw."""
    stem = file_stem("rel_path")
    return parsed.filter(F.col("p.ok")).select(
        "package_id", stem.alias("identifier"), title_from_stem_udf(stem).alias("title"),
        F.col("p.body").alias("body"), "rel_path")


def html_page_issues(parsed: DataFrame) -> DataFrame:
    bad = parsed.filter(~F.col("p.ok"))
    return issue(bad, "shred", "warning", "PAGE_ENCODING_ERROR",
                 F.lit("Wiki page is not valid UTF-8"), F.col("rel_path"))


# -- assignments --------------------------------------------------------------
def parse_assignments(package_files: DataFrame) -> DataFrame:
    settings = _members(package_files, r"assignment_settings\.xml$", r"^[^/]+/assignment_settings\.xml$")
    parsed = settings.select("package_id", "rel_path",
                             F.split("rel_path", "/").getItem(0).alias("folder"),
                             parse_assignment_udf("content").alias("p"))
    htmls = (_members(package_files, r"\.html$", r"^[^/]+/[^/]+\.html$")
             .withColumn("folder", F.split("rel_path", "/").getItem(0))
             .join(parsed.select("package_id", "folder"), ["package_id", "folder"], "left_semi"))
    first_html = (htmls.groupBy("package_id", "folder")
                  .agg(F.min_by("content", "rel_path").alias("_html"))
                  .select("package_id", "folder", html_fallback_udf("_html").alias("fallback")))
    return parsed.join(first_html, ["package_id", "folder"], "left")


def extract_assignments(parsed: DataFrame) -> DataFrame:
    """``package_id, identifier, title, description, points_possible, grading_type,
    submission_types, workflow_state``; rows with non-numeric points are dropped."""
    ok = parsed.filter(F.col("p.ok"))
    desc = F.when(F.col("p.description") != "", F.col("p.description")) \
        .otherwise(F.coalesce("fallback", F.lit("")))
    types = F.filter(F.transform(F.split(F.coalesce(F.col("p.submission_types"), F.lit("")), ","),
                                 lambda x: py_strip(x)),
                     lambda x: x.isin(*SUBMISSION_TYPES))
    return (ok.withColumn("_pts", F.when(F.col("p.points_text").isNull(), F.lit(0.0))
                          .otherwise(F.col("p.points_text").try_cast("double")))
            .filter(F.col("_pts").isNotNull())
            .select("package_id", F.col("folder").alias("identifier"),
                    F.coalesce(F.col("p.title"), F.lit("Untitled Assignment")).alias("title"),
                    desc.alias("description"), F.col("_pts").alias("points_possible"),
                    F.coalesce(F.col("p.grading_type"), F.lit("points")).alias("grading_type"),
                    types.alias("submission_types"), F.col("p.state").alias("workflow_state")))


def assignment_issues(parsed: DataFrame) -> DataFrame:
    bad_pts = parsed.filter(F.col("p.ok") & F.col("p.points_text").isNotNull()
                            & F.col("p.points_text").try_cast("double").isNull())
    return (_parse_error(parsed, "shred", "error", "ASSIGNMENT_PARSE_ERROR", "Assignment does not parse")
            .unionByName(issue(bad_pts, "shred", "error", "ASSIGNMENT_PARSE_ERROR",
                               F.concat(F.lit("Non-numeric points: "), F.col("p.points_text")),
                               F.col("rel_path"))))


# -- quizzes ------------------------------------------------------------------
QUIZ_EXCLUDED_DIRS = ["non_cc_assessments", "wiki_content", "web_resources", "course_settings",
                      "lti_resource_links"]


def parse_quizzes(package_files: DataFrame) -> DataFrame:
    """Quiz folders with their metadata file parsed: ``package_id, folder, identifier, rel_path, p``."""
    meta_re = r"^((?:non_cc_assessments/)?[^/]+)/(assessment_meta|assessment|assessment_qti)\.xml$"
    m = (member_contents(package_files, F.col("rel_path").rlike(r"assessment(_meta|_qti)?\.xml$"))
         .filter(F.col("rel_path").rlike(meta_re))
         .withColumn("folder", F.regexp_extract("rel_path", meta_re, 1))
         .withColumn("kind", F.regexp_extract("rel_path", meta_re, 2)))
    under_ncc = F.startswith("folder", F.lit("non_cc_assessments/"))
    picked = (m.groupBy("package_id", "folder").agg(
        F.bool_or(F.col("kind").isin("assessment_meta", "assessment_qti")).alias("_marked"),
        F.min_by(F.struct("rel_path", "content"),
                 F.when(F.col("kind") == "assessment_meta", 0)
                 .when(F.col("kind") == "assessment", 1)).alias("_src"),
        F.min(F.when(F.col("kind") != "assessment_qti", F.lit(1))).alias("_readable")))
    cands = picked.filter((under_ncc | (F.col("_marked") & ~F.col("folder").isin(*QUIZ_EXCLUDED_DIRS)))
                          & F.col("_readable").isNotNull())
    return cands.select("package_id", "folder",
                        F.regexp_extract("folder", r"[^/]*$", 0).alias("identifier"),
                        F.col("_src.rel_path").alias("rel_path"),
                        parse_quiz_udf(F.col("_src.content")).alias("p"))


def _valid_quiz():
    pts_ok = F.col("p.points_text").isNull() | F.col("p.points_text").try_cast("double").isNotNull()
    att_ok = F.col("p.attempts_text").isNull() | F.col("p.attempts_text").rlike(INT_RE)
    return F.col("p.ok") & pts_ok & att_ok


def extract_quizzes(parsed: DataFrame) -> DataFrame:
    """``package_id, identifier, title, description, quiz_type, points_possible,
    time_limit, allowed_attempts, shuffle_answers`` (plus ``folder``, ``show_correct_answers``)."""
    q = parsed.filter(_valid_quiz())
    tl = F.when(F.col("p.time_limit_text").rlike(INT_RE), F.trim(F.col("p.time_limit_text")).try_cast("int"))
    show = F.when(F.lower(F.col("p.show_correct")) == "false", F.lit(False)).otherwise(F.lit(True))
    return q.select(
        "package_id", "identifier",
        F.coalesce(F.col("p.title"), F.col("identifier")).alias("title"),
        F.col("p.description").alias("description"),
        F.coalesce(F.col("p.quiz_type"), F.lit("assignment")).alias("quiz_type"),
        F.coalesce(F.col("p.points_text").try_cast("double"), F.lit(0.0)).alias("points_possible"),
        tl.alias("time_limit"),
        F.coalesce(F.trim(F.col("p.attempts_text")).try_cast("int"), F.lit(1)).alias("allowed_attempts"),
        F.col("p.shuffle").alias("shuffle_answers"),
        show.alias("show_correct_answers"), "folder")


def quiz_issues(parsed: DataFrame) -> DataFrame:
    bad = parsed.filter(F.col("p.ok") & ~_valid_quiz())
    return (_parse_error(parsed, "shred", "error", "QUIZ_PARSE_ERROR", "Quiz metadata does not parse")
            .unionByName(issue(bad, "shred", "error", "QUIZ_PARSE_ERROR",
                               F.lit("Non-numeric points or attempts"), F.col("rel_path"))))


# -- questions and answers ------------------------------------------------------
QUESTION_SKIP = ["assessment_meta.xml", "assessment.xml", "assignment_settings.xml"]


def parse_questions(package_files: DataFrame, quizzes: DataFrame) -> DataFrame:
    """Question files of each kept quiz folder, parsed: one row per file."""
    m = (member_contents(package_files, F.endswith("rel_path", F.lit(".xml")))
         .filter(F.col("rel_path").rlike(r"^(?:non_cc_assessments/)?[^/]+/[^/]+\.xml$"))
         .filter(~file_name("rel_path").isin(*QUESTION_SKIP))
         .withColumn("folder", parent_dir("rel_path")))
    kept = quizzes.select("package_id", "folder", F.col("identifier").alias("quiz_id"))
    return (m.join(kept, ["package_id", "folder"])
            .select("package_id", "quiz_id", "rel_path",
                    parse_questions_udf("content", file_stem("rel_path")).alias("p")))


def question_rows(parsed: DataFrame) -> DataFrame:
    """Every question with its position in the quiz and its parsed answers."""
    q = parsed.filter(F.col("p.ok")).select("package_id", "quiz_id", "rel_path",
                                            F.inline("p.questions"))
    w = Window.partitionBy("package_id", "quiz_id").orderBy("rel_path", "q_ord")
    return q.withColumn("question_pos", (F.row_number().over(w) - 1).cast("int"))


def extract_questions(questions: DataFrame) -> DataFrame:
    return questions.select("package_id", "quiz_id", "question_pos", "question_id", "question_type",
                            "prompt", "points_possible", "feedback")


def question_issues(parsed: DataFrame) -> DataFrame:
    return _parse_error(parsed, "shred", "warning", "QUESTION_PARSE_ERROR", "Question file does not parse")


def extract_answers(questions: DataFrame) -> DataFrame:
    a = questions.select("package_id", "quiz_id", "question_pos", F.inline("answers"))
    return a.select("package_id", "quiz_id", "question_pos", "answer_pos", "answer_id", "text",
                    F.when(F.col("correct"), F.lit(100.0)).otherwise(F.lit(0.0)).alias("weight"))


# -- discussions and web links ------------------------------------------------------
def _is_topic() -> F.Column:
    return F.contains(F.lower("type"), F.lit("discussion")) | F.contains(F.lower("type"), F.lit("imsdt"))


def _is_link() -> F.Column:
    return F.contains(F.lower("type"), F.lit("weblink")) | F.contains(F.lower("type"), F.lit("imswl"))


def _resource_paths(resources: DataFrame, type_cond) -> DataFrame:
    return resources.filter(type_cond).select("package_id", "resource_id",
                                              F.coalesce("href", F.element_at("file_hrefs", 1)).alias("rel_path"))


def _resource_members(package_files: DataFrame, resources: DataFrame, type_cond, mark: str) -> DataFrame:
    r = _resource_paths(resources, type_cond)
    if mark in package_files.columns:
        package_files = package_files.filter(mark)
    m = member_contents(package_files, wanted=r)
    return r.join(m.select("package_id", "rel_path", "content"), ["package_id", "rel_path"])


def parse_discussions(package_files: DataFrame, resources: DataFrame) -> DataFrame:
    m = _resource_members(package_files, resources, _is_topic(), "is_topic")
    return m.select("package_id", "resource_id", "rel_path", parse_discussion_udf("content").alias("p"))


def extract_discussions(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("p.ok")).select(
        "package_id", F.col("resource_id").alias("identifier"),
        F.coalesce(F.col("p.title"), file_stem("rel_path")).alias("title"),
        F.col("p.body").alias("body"), F.col("rel_path").alias("source_file"))


def parse_weblinks(package_files: DataFrame, resources: DataFrame) -> DataFrame:
    m = _resource_members(package_files, resources, _is_link(), "is_link")
    return m.select("package_id", "resource_id", "rel_path", parse_weblink_udf("content").alias("p"))


def extract_weblinks(parsed: DataFrame) -> DataFrame:
    return (parsed.filter(F.col("p.ok") & F.col("p.url").isNotNull())
            .select("package_id", F.col("resource_id").alias("identifier"),
                    F.coalesce(F.col("p.title"), file_stem("rel_path")).alias("title"),
                    F.col("p.url").alias("url")))


def link_issues(parsed: DataFrame, what: str) -> DataFrame:
    return _parse_error(parsed, "shred", "warning", f"{what.upper()}_PARSE_ERROR", f"{what} does not parse")


# -- slide decks ----------------------------------------------------------------------
def parse_decks(package_files: DataFrame, resources: DataFrame) -> DataFrame:
    r = (resources.filter(F.contains(F.lower("type"), F.lit("webcontent"))
                          & F.endswith(F.lower("href"), F.lit(".pptx")))
         .select("package_id", "resource_id", F.col("href").alias("rel_path")))
    m = member_contents(package_files, F.endswith(F.lower("rel_path"), F.lit(".pptx")))
    return (r.join(m.select("package_id", "rel_path", "content"), ["package_id", "rel_path"])
            .select("package_id", "resource_id", "rel_path", parse_deck_udf("content").alias("p")))


def _stem_title_underscores(col) -> F.Column:
    """Stem with ``_`` as spaces, title-cased (hyphens kept)."""
    return title_underscore_udf(file_stem(col))


def extract_slide_decks(parsed: DataFrame) -> DataFrame:
    """One row per slide: ``package_id, resource_id, slide_no, page_title, title, body_text, notes``."""
    return (parsed.filter(F.col("p.ok"))
            .select("package_id", "resource_id", _stem_title_underscores("rel_path").alias("page_title"),
                    F.inline("p.slides"))
            .select("package_id", "resource_id", "slide_no", "page_title", "title", "body_text", "notes"))


def slides_html(slides) -> F.Column:
    """A deck as HTML: a section per slide with its title, a paragraph for each line of text, and the notes."""
    def element(tag, text):
        return F.when(py_strip(text) != "", F.concat(F.lit(f"<{tag}>"), html_escape(py_strip(text)), F.lit(f"</{tag}>")))

    def section(slide):
        lines = F.transform(F.split(slide["body_text"], "\n"), lambda line: element("p", line))
        return F.concat(F.lit("<section>"),
                        F.concat_ws("", element("h2", slide["title"]), lines, element("aside", slide["notes"])),
                        F.lit("</section>"))
    return F.array_join(F.transform(slides, section), "\n")


def deck_pages(parsed: DataFrame) -> DataFrame:
    """One content page per readable deck."""
    return parsed.filter(F.col("p.ok")).select(
        "package_id", F.col("resource_id").alias("identifier"),
        _stem_title_underscores("rel_path").alias("title"), slides_html("p.slides").alias("body"), "rel_path")


def deck_issues(parsed: DataFrame) -> DataFrame:
    return _parse_error(parsed, "shred", "warning", "PPTX_PARSE_ERROR", "Slide deck is not readable")


# -- orphans ----------------------------------------------------------------------------
def recover_orphan_pages(package_files: DataFrame, orphans: DataFrame) -> DataFrame:
    """Unreferenced XML, HTML and slide files as pages: ``package_id, identifier,
    title, body, source_file``."""
    o = orphans.filter(F.col("ext").isin("xml", "html", "htm", "pptx")).select("package_id", "rel_path", "ext")
    m = member_contents(package_files, F.lower("rel_path").rlike(r"\.(xml|html|htm|pptx)$"))
    j = o.join(m.select("package_id", "rel_path", "content"), ["package_id", "rel_path"])
    ident = F.concat(F.lit("orphaned_"), file_stem("rel_path"))
    stem_title = title_from_stem_udf(file_stem("rel_path"))
    xml = (j.filter(F.col("ext") == "xml")
           .select("package_id", "rel_path", parse_orphan_xml_udf("content").alias("p"))
           .filter(F.col("p.ok") & (F.length(F.col("p.body")) >= 10))
           .select("package_id", ident.alias("identifier"),
                   F.coalesce(F.col("p.title"), stem_title).alias("title"),
                   F.col("p.body").alias("body"), F.col("rel_path").alias("source_file")))
    html = (j.filter(F.col("ext").isin("html", "htm"))
            .select("package_id", "rel_path", clean_bytes_udf("content").alias("body"))
            .filter(F.col("body").isNotNull())
            .select("package_id", ident.alias("identifier"), stem_title.alias("title"), "body",
                    F.col("rel_path").alias("source_file")))
    deck = (j.filter(F.col("ext") == "pptx")
            .select("package_id", "rel_path", parse_deck_udf("content").alias("p"))
            .filter(F.col("p.ok"))
            .select("package_id", ident.alias("identifier"),
                    _stem_title_underscores("rel_path").alias("title"),
                    slides_html("p.slides").alias("body"), F.col("rel_path").alias("source_file")))
    return xml.unionByName(html).unionByName(deck)


# -- page identity ------------------------------------------------------------------------
def rekey_pages(pages: DataFrame, resources: DataFrame) -> DataFrame:
    """Map each wiki page's stem id to the id of the last resource with that href stem.
    ``pages`` holds ``package_id, identifier``; returns ``package_id, old_identifier, identifier``."""
    keys = (resources.filter(F.col("href").isNotNull())
            .select("package_id", F.lower(file_stem("href")).alias("_key"), "resource_id", "resource_ord")
            .groupBy("package_id", "_key").agg(F.max_by("resource_id", "resource_ord").alias("_new")))
    p = pages.select("package_id", F.col("identifier").alias("old_identifier")).distinct()
    return (p.withColumn("_key", F.lower("old_identifier"))
            .join(keys, ["package_id", "_key"], "left")
            .select("package_id", "old_identifier", F.coalesce("_new", "old_identifier").alias("identifier")))


def union_pages(xml_pages: DataFrame, html_pages: DataFrame, decks: DataFrame, recovered: DataFrame,
                rekeyed: DataFrame) -> DataFrame:
    """All pages of a package; for one id a later source (xml < html < deck < recovered)
    wins, then the greatest source path. Returns ``package_id, identifier, origin, title, body``."""
    rk = rekeyed.select("package_id", F.col("old_identifier").alias("identifier"),
                        F.col("identifier").alias("_new"))

    def wiki(df, origin, rank):
        return (df.select("package_id", "identifier", "title", "body", "rel_path")
                .join(rk, ["package_id", "identifier"], "left")
                .select("package_id", F.coalesce("_new", "identifier").alias("identifier"),
                        F.lit(origin).alias("origin"), F.lit(rank).alias("rank"), "title", "body",
                        F.col("rel_path").alias("src")))
    parts = [wiki(xml_pages, "xml", 1), wiki(html_pages, "html", 2),
             decks.select("package_id", "identifier", F.lit("deck").alias("origin"), F.lit(3).alias("rank"),
                          "title", "body", F.col("rel_path").alias("src")),
             recovered.select("package_id", "identifier", F.lit("recovered").alias("origin"),
                              F.lit(4).alias("rank"), "title", "body", F.col("source_file").alias("src"))]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return (u.groupBy("package_id", "identifier")
            .agg(F.max_by(F.struct("origin", "title", "body", "src"), F.struct("rank", "src")).alias("w"))
            .select("package_id", "identifier", F.col("w.origin").alias("origin"),
                    F.col("w.title").alias("title"), F.col("w.body").alias("body"),
                    F.col("w.src").alias("source_file")))
