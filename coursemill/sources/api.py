"""Landed LMS API snapshots, normalised into the source tables.

API records arrive as JSON pages that were landed as tables (``api_*``). Paging
overlap repeats rows, re-fetches after an edit add newer versions, and times
come in several text formats. The jobs here de-duplicate, pick the latest
version, parse times strictly and map vocabularies, all with native expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.functions.markup import clean_udf, link_table_udf, sanitize_udf, visible_text_udf
from coursemill.functions.text import DEPARTMENTS, WS_SQL_CLASS, course_code, department, html_escape, one_line, slugify
from coursemill.functions.vocab import QUESTION_LABELS, QUESTION_TYPES, lookup

ISO_Z = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def parse_iso_z(col) -> F.Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` as a UTC timestamp; any other form is null."""
    c = F.col(col) if isinstance(col, str) else col
    ok = c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")
    return F.when(ok, F.try_to_timestamp(c, F.lit(ISO_Z)))


def map_state(col) -> F.Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == "published", F.lit("active")).otherwise(c)


def item_content_type(col) -> F.Column:
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(c.isin("Page", "Assignment", "Quiz", "SubHeader", "File"), F.lower(c))
            .when(c == "DiscussionTopic", F.lit("discussion"))
            .when(c == "ExternalUrl", F.lit("url"))
            .otherwise(F.lit("page")))


def load_api_snapshot(api_courses: DataFrame, api_modules: DataFrame) -> DataFrame:
    """Course outline, one row per module item of a known course."""
    courses = api_courses.select(F.col("id").alias("course_id"), F.col("name").alias("course_title"),
                                 parse_iso_z("created_at").alias("created_at"))
    mods = api_modules.distinct()
    items = mods.select(F.col("course_id"), F.col("id").alias("module_id"),
                        F.col("position").alias("module_pos"),
                        map_state("workflow_state").alias("module_state"),
                        F.explode("items").alias("it"))
    return (items.join(courses, "course_id")
            .select("course_id", "course_title", "created_at", "module_id", "module_pos", "module_state",
                    F.col("it.id").alias("item_id"), F.col("it.position").alias("item_pos"),
                    F.col("it.title").alias("item_title"),
                    item_content_type(F.col("it.type")).alias("content_type"),
                    map_state(F.col("it.workflow_state")).alias("item_state"),
                    F.when(F.col("it.content_ref") == "", F.lit(None))
                    .otherwise(F.col("it.content_ref")).alias("content_ref")))


def normalize_api_pages(api_wiki_pages: DataFrame, api_courses: DataFrame) -> DataFrame:
    """Latest version of each page per (course_id, url)."""
    p = (api_wiki_pages.filter(F.col("url").isNotNull() & (F.col("url") != ""))
         .withColumn("ts", parse_iso_z("updated_at")))
    latest = (p.groupBy("course_id", "url")
              .agg(F.max_by(F.struct("title", "body", "workflow_state", "ts"),
                            F.struct("ts", "body", "title", "workflow_state")).alias("d")))
    known = api_courses.select(F.col("id").alias("course_id"), F.lit(True).alias("in_course")).distinct()
    return (latest.join(known, "course_id", "left")
            .select("course_id", "url", F.col("d.title").alias("title"),
                    F.coalesce(F.col("d.body"), F.lit("")).alias("body"),
                    map_state(F.col("d.workflow_state")).alias("workflow_state"),
                    F.col("d.ts").alias("updated_at"),
                    F.coalesce("in_course", F.lit(False)).alias("in_course")))


def normalize_api_assignments(api_assignments: DataFrame) -> DataFrame:
    cols = ["course_id", "name", "description", "points_possible", "due_at", "published", "workflow_state"]
    d = (api_assignments.groupBy("id")
         .agg(F.max_by(F.struct(*cols), F.struct("description", *[c for c in cols if c != "description"])).alias("d"))
         .select("id", "d.*"))
    return d.select("id", "course_id", "name", F.coalesce("description", F.lit("")).alias("description"),
                    F.coalesce("points_possible", F.lit(0.0)).alias("points_possible"),
                    parse_iso_z("due_at").alias("due_at"), map_state("workflow_state").alias("workflow_state"))


def _one_per_id(df: DataFrame) -> DataFrame:
    cols = [c for c in df.columns if c != "id"]
    return df.groupBy("id").agg(F.max_by(F.struct(*cols), F.struct(*cols)).alias("d")).select("id", "d.*")


def normalize_api_quizzes(api_quizzes: DataFrame) -> DataFrame:
    q = _one_per_id(api_quizzes)
    return q.select("id", "course_id", F.coalesce("title", F.lit("Untitled Quiz")).alias("title"),
                    F.coalesce("description", F.lit("")).alias("description"),
                    F.lit("assignment").alias("quiz_type"), "time_limit",
                    F.coalesce("allowed_attempts", F.lit(1)).alias("allowed_attempts"),
                    F.coalesce("shuffle_answers", F.lit(False)).alias("shuffle_answers"),
                    F.coalesce("show_correct_answers", F.lit(True)).alias("show_correct_answers"))


KNOWN_QUESTION_TYPES = [t + "_question" for t in QUESTION_TYPES]


def normalize_api_questions(api_questions: DataFrame) -> DataFrame:
    q = _one_per_id(api_questions)
    w = Window.partitionBy("quiz_id").orderBy(F.col("position").asc_nulls_last(), F.col("id"))
    qtype = F.when(F.col("question_type").isin(*KNOWN_QUESTION_TYPES), F.col("question_type")) \
        .otherwise(F.lit("multiple_choice_question"))
    return q.select("id", "quiz_id", (F.row_number().over(w) - 1).cast("int").alias("question_pos"),
                    F.coalesce("question_name", F.lit("Question")).alias("title"),
                    qtype.alias("question_type"),
                    F.coalesce("points_possible", F.lit(1.0)).alias("points_possible"),
                    F.coalesce(F.size("answers"), F.lit(0)).cast("int").alias("answers"))


def normalize_api_answers(api_questions: DataFrame) -> DataFrame:
    q = _one_per_id(api_questions.select("id", "answers"))
    a = q.select(F.col("id").alias("question_id"), F.posexplode("answers").alias("answer_pos", "a"))
    text = F.when(F.col("a.text").isNotNull() & (F.col("a.text") != ""), F.col("a.text")) \
        .otherwise(F.coalesce(F.col("a.html"), F.lit("")))
    return a.select("question_id", F.col("answer_pos").cast("int"), F.col("a.id").alias("answer_id"),
                    text.alias("text"), F.coalesce(F.col("a.weight"), F.lit(0.0)).alias("weight"),
                    F.coalesce(F.col("a.comments"), F.lit("")).alias("feedback"))


def map_vocabularies(api_questions: DataFrame) -> DataFrame:
    """Target question label per source question; text-only questions are dropped."""
    q = (api_questions.select("course_id", "quiz_id", "id", "question_type").distinct()
         .filter(F.col("question_type").isNotNull() & (F.col("question_type") != "text_only_question")))
    return q.withColumn("label", lookup(QUESTION_LABELS, F.col("question_type")))


def derive_catalog_keys(titles: DataFrame) -> DataFrame:
    """Slug, course code and department for each distinct title (column ``title``)."""
    t = titles.filter(F.col("title").isNotNull()).distinct()
    return t.select("title", slugify("title").alias("slug"), course_code("title").alias("code"),
                    department("title").alias("department"))


def _page_bodies(api_wiki_pages: DataFrame) -> DataFrame:
    return api_wiki_pages.select("course_id", "url", "body").distinct()


FILEBASE_TOKEN = r"(?:\$|%24)IMS-CC-FILEBASE(?:\$|%24)/"


def expand_filebase_col(col, base: str = "../web_resources/") -> F.Column:
    repl = base.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(col, FILEBASE_TOKEN, repl)


def expand_filebase_tokens(api_wiki_pages: DataFrame, base: str = "../web_resources/") -> DataFrame:
    return _page_bodies(api_wiki_pages).withColumn("expanded", expand_filebase_col(F.col("body"), base))


def normalize_html(api_wiki_pages: DataFrame) -> DataFrame:
    return _page_bodies(api_wiki_pages).withColumn("clean", clean_udf("body"))


def extract_plain_text(api_wiki_pages: DataFrame) -> DataFrame:
    return (_page_bodies(api_wiki_pages).withColumn("text", one_line(visible_text_udf("body")))
            .withColumn("is_empty", F.col("text") == ""))


def extract_link_table(api_wiki_pages: DataFrame) -> DataFrame:
    b = _page_bodies(api_wiki_pages).filter(F.col("body").isNotNull())
    return b.select("course_id", "url", "body", F.inline(link_table_udf("body")))


def sanitize_content(api_wiki_pages: DataFrame) -> DataFrame:
    return _page_bodies(api_wiki_pages).withColumn("safe", sanitize_udf("body"))


def safe_filename(col) -> F.Column:
    """Reserved characters and control characters to ``_``, outer dots and spaces
    removed, capped at 255 characters keeping ``.html``."""
    s = F.regexp_replace(F.coalesce(col, F.lit("")), r'[<>:"/\\|?*\x00-\x1f]', "_")
    s = F.regexp_replace(s, r"^[. ]+|[. ]+$", "")
    s = F.when(s == "", F.lit("untitled")).otherwise(s)
    return F.concat(F.substring(s, 1, 250), F.lit(".html"))


def export_standalone_pages(api_wiki_pages: DataFrame, api_courses: DataFrame) -> DataFrame:
    """Each latest page wrapped in a standalone HTML5 document with a safe file name."""
    pages = normalize_api_pages(api_wiki_pages, api_courses)
    doc = F.concat(
        F.lit('<!DOCTYPE html>\n<html><head><meta charset="utf-8"><title>'), F.coalesce(html_escape("title"), F.lit("")),
        F.lit("</title></head>\n<body>"), F.coalesce("body", F.lit("")), F.lit("</body></html>\n"))
    return pages.select("course_id", "url", safe_filename(F.col("title")).alias("filename"), doc.alias("html"))


def contained_questions(containers: DataFrame) -> DataFrame:
    """The questions inside question groups or banks, normalised like those of quizzes.

    ``containers`` has ``id`` and ``questions`` (structs with the columns of ``api_questions``).
    Returns the columns of ``normalize_api_questions`` and ``container_id``; positions count within
    a container. A container landed several times counts once, as does a question in it.
    """
    rows = _one_per_id(containers.select("id", "questions")).select(F.col("id").alias("container_id"), F.inline("questions"))
    # The same question may be in several containers.
    own = rows.withColumn("quiz_id", F.col("container_id")).withColumn("id", F.struct("container_id", "id")).drop("container_id")
    return normalize_api_questions(own).select("id.id", "id.container_id", F.col("question_pos"), "title", "question_type",
                                               "points_possible", "answers")


def union_questions(api_questions: DataFrame, groups: DataFrame | None = None, banks: DataFrame | None = None) -> DataFrame:
    """All questions of a snapshot in one table, tagged by ``source``: direct, group or bank.

    ``groups`` (``id, quiz_id, pick_count, question_points, questions``) are parts of quizzes that show some of
    their questions, each for the group's points. ``banks`` (``id, questions``) belong to no quiz. A
    question that is in several places is listed for each.
    """
    columns = ["id", "quiz_id", "question_pos", "title", "question_type", "points_possible", "answers"]
    none = F.lit(None).cast("long")
    found = normalize_api_questions(api_questions).select(
        *columns, F.lit("direct").alias("source"), none.alias("container_id"), none.cast("int").alias("pick_count"))
    if groups is not None:
        settings = _one_per_id(groups.select("id", "quiz_id", "pick_count", "question_points")).withColumnRenamed("id", "container_id")
        found = found.unionByName(
            contained_questions(groups).join(settings, "container_id")
            .withColumn("points_possible", F.coalesce("question_points", "points_possible"))
            .select(*columns, F.lit("group").alias("source"), "container_id", "pick_count"))
    if banks is not None:
        found = found.unionByName(
            contained_questions(banks).withColumn("quiz_id", none)
            .select(*columns, F.lit("bank").alias("source"), "container_id", none.cast("int").alias("pick_count")))
    return found


# DuckDB SQL over the landed tables that states the same results as the
# normalisers above; the tests compare the jobs with it.
_ISO_Z_SQL = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z') "
              "THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ') END")

API_OUTLINE_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM api_modules),
i AS (SELECT course_id, id AS module_id, position AS module_pos, workflow_state AS module_state,
             unnest(items) AS it FROM m)
SELECT c.id AS course_id, c.name AS course_title, {_ISO_Z_SQL.format(c="c.created_at")} AS created_at,
       i.module_id, i.module_pos,
       CASE WHEN i.module_state = 'published' THEN 'active' ELSE i.module_state END AS module_state,
       i.it.id AS item_id, i.it.position AS item_pos, i.it.title AS item_title,
       CASE WHEN i.it.type IN ('Page', 'Assignment', 'Quiz', 'SubHeader', 'File') THEN lower(i.it.type)
            WHEN i.it.type = 'DiscussionTopic' THEN 'discussion'
            WHEN i.it.type = 'ExternalUrl' THEN 'url' ELSE 'page' END AS content_type,
       CASE WHEN i.it.workflow_state = 'published' THEN 'active' ELSE i.it.workflow_state END AS item_state,
       nullif(i.it.content_ref, '') AS content_ref
FROM i JOIN api_courses c ON c.id = i.course_id
"""

API_PAGES_SQL = f"""
WITH p AS (SELECT *, {_ISO_Z_SQL.format(c="updated_at")} AS ts FROM api_wiki_pages WHERE url <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY course_id, url
                                   ORDER BY ts DESC NULLS LAST, body DESC NULLS LAST) AS rn FROM p)
SELECT course_id, url, title, coalesce(body, '') AS body,
       CASE WHEN workflow_state = 'published' THEN 'active' ELSE workflow_state END AS workflow_state,
       ts AS updated_at, course_id IN (SELECT id FROM api_courses) AS in_course
FROM r WHERE rn = 1
"""

API_ASSIGNMENTS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY description DESC NULLS LAST) AS rn
           FROM (SELECT DISTINCT * FROM api_assignments))
SELECT id, course_id, name, coalesce(description, '') AS description,
       coalesce(points_possible, 0.0) AS points_possible, {_ISO_Z_SQL.format(c="due_at")} AS due_at,
       CASE WHEN workflow_state = 'published' THEN 'active' ELSE workflow_state END AS workflow_state
FROM r WHERE rn = 1
"""

API_QUIZZES_SQL = """
SELECT DISTINCT id, course_id, coalesce(title, 'Untitled Quiz') AS title, coalesce(description, '') AS description,
       'assignment' AS quiz_type, time_limit, coalesce(allowed_attempts, 1) AS allowed_attempts,
       coalesce(shuffle_answers, false) AS shuffle_answers,
       coalesce(show_correct_answers, true) AS show_correct_answers
FROM api_quizzes
"""

API_QUESTIONS_SQL = """
WITH q AS (SELECT DISTINCT * FROM api_questions)
SELECT id, quiz_id,
       (row_number() OVER (PARTITION BY quiz_id ORDER BY position NULLS LAST, id) - 1)::INTEGER AS question_pos,
       coalesce(question_name, 'Question') AS title,
       CASE WHEN question_type IN ('multiple_choice_question', 'true_false_question', 'short_answer_question',
                                   'fill_in_multiple_blanks_question', 'multiple_answers_question',
                                   'multiple_dropdowns_question', 'matching_question', 'numerical_question',
                                   'calculated_question', 'essay_question', 'file_upload_question',
                                   'text_only_question', 'formula_question', 'categorization_question',
                                   'ordering_question')
            THEN question_type ELSE 'multiple_choice_question' END AS question_type,
       coalesce(points_possible, 1.0) AS points_possible,
       coalesce(len(answers), 0)::INTEGER AS answers
FROM q
"""

API_ANSWERS_SQL = """
WITH q AS (SELECT DISTINCT id, answers FROM api_questions),
e AS (SELECT id, unnest(answers) AS ans, generate_subscripts(answers, 1) AS pos FROM q)
SELECT id AS question_id, (pos - 1)::INTEGER AS answer_pos, ans.id AS answer_id,
       CASE WHEN ans.text <> '' THEN ans.text ELSE coalesce(ans.html, '') END AS text,
       coalesce(ans.weight, 0.0) AS weight, coalesce(ans.comments, '') AS feedback
FROM e
"""

QUESTION_LABELS_SQL = """
SELECT DISTINCT course_id, quiz_id, id, question_type,
       CASE WHEN question_type IN ('multiple_choice_question', 'multiple_answers_question',
                                   'multiple_dropdowns_question') THEN 'multiple_choice'
            WHEN question_type IN ('short_answer_question', 'numerical_question') THEN 'short_answer'
            WHEN question_type IN ('essay_question', 'calculated_question', 'formula_question',
                                   'file_upload_question') THEN 'essay'
            WHEN question_type IN ('matching_question', 'categorization_question') THEN 'matching'
            WHEN question_type = 'fill_in_multiple_blanks_question' THEN 'fill_in_blank'
            WHEN question_type = 'true_false_question' THEN 'true_false'
            WHEN question_type = 'ordering_question' THEN 'ordering' END AS label
FROM api_questions
WHERE question_type IS NOT NULL AND question_type <> 'text_only_question'
"""

_DEPARTMENTS_SQL = ", ".join(f"'{k}': '{v}'" for k, v in DEPARTMENTS.items())
# Python lower-cases a capital sigma that ends a word to the final form.
_FINAL_SIGMA_SQL = "regexp_replace(title, '(\\p{L})Σ(\\P{L}|$)', '\\1ς\\2', 'g')"
_TRIMMED_SQL = f"regexp_replace(title, '^[{WS_SQL_CLASS}]+|[{WS_SQL_CLASS}]+$', '', 'g')"

COURSE_KEYS_SQL = f"""
WITH t AS (SELECT name AS title FROM api_courses UNION SELECT title FROM course_docs),
k AS (
  SELECT title,
         regexp_replace(regexp_replace(regexp_replace(lower({_FINAL_SIGMA_SQL}),
                                                             '[^\\p{{L}}\\p{{N}}_{WS_SQL_CLASS}\\-]', '', 'g'),
                                       '[{WS_SQL_CLASS}\\-]+', '-', 'g'), '^-+|-+$', '', 'g') AS slug,
         regexp_extract({_TRIMMED_SQL}, '^([A-Za-z]{{2,6}}[{WS_SQL_CLASS}\\-]\\d{{3,4}})', 1) AS m,
         upper(regexp_extract({_TRIMMED_SQL}, '^([A-Za-z]{{2,6}})', 1)) AS prefix
  FROM t WHERE title IS NOT NULL)
SELECT title, slug,
       CASE WHEN m <> '' THEN upper(replace(m, ' ', '-')) ELSE 'IMPORTED' END AS code,
       CASE WHEN prefix = '' THEN 'Imported'
            ELSE coalesce(map_extract_value(MAP {{{_DEPARTMENTS_SQL}}}, prefix), prefix) END AS department
FROM k
"""

STANDALONE_PAGES_SQL = f"""
WITH p AS ({API_PAGES_SQL}),
f AS (
  SELECT *, regexp_replace(regexp_replace(coalesce(title, ''), '[<>:"/\\\\|?*\\x00-\\x1f]', '_', 'g'),
                           '^[. ]+|[. ]+$', '', 'g') AS stem
  FROM p)
SELECT course_id, url,
       substr(CASE WHEN stem = '' THEN 'untitled' ELSE stem END, 1, 250) || '.html' AS filename,
       '<!DOCTYPE html>
<html><head><meta charset="utf-8"><title>' || coalesce(replace(replace(replace(replace(replace(title, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
                                         '"', '&quot;'), '''', '&#x27;'), '') || '</title></head>
<body>' || coalesce(body, '') || '</body></html>
' AS html
FROM f
"""
