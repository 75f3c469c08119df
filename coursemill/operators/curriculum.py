"""Building target course documents: headers, curriculum items, nesting and counts.

Tables stay flat (one row per package, module or item, with explicit positions)
until ``assemble_course_docs`` nests them, once, with ordered ``collect_list``s.
A document is bounded by the store's size limit (``guard_document_size``), so
the per-course collect is bounded too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.text import course_code, department, py_strip, slugify
from coursemill.functions.vocab import QUESTION_LABELS

ZERO_ID = "0" * 24
DEFAULT_SUFFIX = " (migrated course)"
PLACEHOLDER_IMAGE = "https://placehold.co/600x400?text=Course+Image"


def build_course_records(courses: DataFrame, packages: DataFrame,
                         short_suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Target course headers from the extracted title and the package options."""
    p = packages.select("package_id", "university_id", "author_id")
    c = courses.join(p, "package_id", "left")
    return c.select(
        "package_id", "title", slugify("title").alias("slug"), slugify("title").alias("course_url"),
        course_code("title").alias("course_code"), department("title").alias("department"),
        F.coalesce("university_id", F.lit(ZERO_ID)).alias("university"),
        F.coalesce("author_id", F.lit(ZERO_ID)).alias("author_id"),
        F.concat(F.lit("Imported Course: "), F.col("title")).alias("description"),
        F.concat(F.col("title"), F.lit(short_suffix)).alias("short_description"),
        F.lit("Published").alias("status"), F.lit(3).alias("credits"),
        "source_course_id")


def content_lookup(pages: DataFrame, assignments: DataFrame, quizzes: DataFrame,
                   discussions: DataFrame, weblinks: DataFrame, question_counts: DataFrame) -> DataFrame:
    """One content row per (package_id, key); a later source wins for a repeated key."""
    def part(df, kind, rank, body, points=None, tl=None, att=None, show=None):
        return df.select("package_id", F.col("identifier").alias("key"), F.lit(kind).alias("kind"),
                         F.lit(rank).alias("rank"), F.col("title").alias("ctitle"), body.alias("body"),
                         (points if points is not None else F.lit(None)).cast("double").alias("points"),
                         (tl if tl is not None else F.lit(None)).cast("int").alias("time_limit"),
                         (att if att is not None else F.lit(None)).cast("int").alias("attempts"),
                         (show if show is not None else F.lit(None)).cast("boolean").alias("show_correct"))
    q = quizzes.join(question_counts, ["package_id", "identifier"], "left") \
        .withColumn("_n", F.coalesce("n_questions", F.lit(0)))
    quiz_body = (F.when(py_strip(F.coalesce("description", F.lit(""))) != "", F.col("description"))
                 .when(F.col("_n") > 0, F.concat(F.lit("<p>Quiz: "), F.col("title"), F.lit(" — "),
                                                 F.col("_n").cast("string"), F.lit(" question(s)</p>")))
                 .otherwise(F.concat(F.lit("<p>Quiz: "), F.col("title"), F.lit("</p>"))))
    link = F.concat(F.lit('<p><a href="'), F.col("url"), F.lit('">'), F.col("title"), F.lit("</a></p>"))
    u = (part(pages, "page", 1, F.col("body"))
         .unionByName(part(assignments, "assignment", 2, F.col("description"), F.col("points_possible")))
         .unionByName(part(q, "quiz", 3, quiz_body, F.col("points_possible"), F.col("time_limit"),
                           F.col("allowed_attempts"), F.col("show_correct_answers")))
         .unionByName(part(discussions, "discussion", 4, F.col("body")))
         .unionByName(part(weblinks, "weblink", 5, link)))
    cols = ["kind", "ctitle", "body", "points", "time_limit", "attempts", "show_correct"]
    return (u.groupBy("package_id", "key").agg(F.max_by(F.struct(*cols), "rank").alias("c"))
            .select("package_id", "key", "c.*"))


def build_curriculum_items(typed_items: DataFrame, lookup: DataFrame) -> DataFrame:
    """Depth-one items joined to their content; returns flat target items with
    ``package_id, module_pos, item_pos, title, type, content, max_score, time_limit,
    attempts`` plus the fields the nested document needs."""
    d1 = (typed_items.filter(F.size("item_path") == 1)
          .withColumn("item_pos", F.element_at("item_path", 1))
          .withColumn("key", F.coalesce("content_ref", "item_id")))
    j = d1.join(lookup, ["package_id", "key"], "left")
    itype = (F.when(F.col("content_type") == "quiz", F.lit("Quiz"))
             .when(F.col("content_type") == "assignment", F.lit("Assignment"))
             .otherwise(F.lit("Lesson")))
    quiz_cfg = (itype == "Quiz") & (F.col("kind") == "quiz")
    asg_cfg = (itype == "Assignment") & (F.col("kind") == "assignment")
    score = F.when(F.col("points").isNull() | (F.col("points") == 0), F.lit(100.0)).otherwise(F.col("points"))
    tl = F.when(F.col("time_limit").isNull() | (F.col("time_limit") == 0), F.lit(60)).otherwise(F.col("time_limit"))
    return j.select(
        "package_id", "module_pos", "item_pos", "title", itype.alias("type"),
        F.coalesce("body", F.lit("")).alias("content"),
        F.when(quiz_cfg | asg_cfg, score).alias("max_score"),
        F.when(quiz_cfg, tl).cast("int").alias("time_limit"),
        F.when(quiz_cfg, F.col("attempts")).cast("int").alias("attempts"),
        F.when(quiz_cfg, F.coalesce("show_correct", F.lit(True))).alias("show_correct"),
        F.col("item_id"), F.col("key").alias("content_ref"))


ATTACHMENT_FIELDS = ["name", "url", "size", "type"]


def assemble_course_docs(headers: DataFrame, modules: DataFrame, items: DataFrame,
                         attachments: DataFrame | None = None, programs: DataFrame | None = None,
                         packages: DataFrame | None = None,
                         featured_image: str = PLACEHOLDER_IMAGE) -> DataFrame:
    """Nest attachments in items, items in modules and modules in courses, in
    source order, keeping empty modules. Returns course_docs columns plus ``package_id``."""
    it = items
    if attachments is not None:
        att = (attachments.groupBy("package_id", "module_pos", "item_pos")
               .agg(F.array_sort(F.collect_list(F.struct("attachment_ord", *ATTACHMENT_FIELDS))).alias("_a")))
        it = it.join(att, ["package_id", "module_pos", "item_pos"], "left")
    else:
        it = it.withColumn("_a", F.lit(None).cast(
            "array<struct<attachment_ord:int,name:string,url:string,size:string,type:string>>"))
    att_arr = F.transform(F.coalesce("_a", F.array()),
                          lambda a: F.struct(*[a[f].alias(f) for f in ATTACHMENT_FIELDS]))
    item_struct = F.struct(
        F.col("title"), slugify(F.col("title")).alias("slug"), F.col("type"), F.col("content"),
        att_arr.alias("attachments"),
        F.when(F.col("type") == "Quiz", F.when(F.col("time_limit").isNotNull(), F.struct(
            F.col("time_limit").alias("timeLimit"), F.col("attempts").alias("attemptsAllowed"),
            F.col("show_correct").alias("showCorrectAnswers"), F.col("max_score").alias("maxScore")))
        ).alias("quizConfig"),
        F.when((F.col("type") == "Assignment") & F.col("max_score").isNotNull(), F.struct(
            F.col("max_score").alias("maxScore"), F.lit(1).alias("fileUploadLimit"))).alias("assignmentConfig"),
        F.col("item_id").alias("_sourceId"), F.col("content_ref").alias("_content_ref"))
    per_module = (it.groupBy("package_id", "module_pos")
                  .agg(F.array_sort(F.collect_list(F.struct("item_pos", item_struct.alias("i")))).alias("_items")))
    mods = (modules.join(per_module, ["package_id", "module_pos"], "left")
            .select("package_id", "module_pos", F.struct(
                F.col("title"), F.lit("").alias("summary"), F.col("module_id").alias("_sourceId"),
                F.transform(F.coalesce("_items", F.array()), lambda x: x["i"]).alias("items")).alias("m")))
    per_course = (mods.groupBy("package_id")
                  .agg(F.array_sort(F.collect_list(F.struct("module_pos", "m"))).alias("_mods")))
    h = headers.join(per_course, "package_id", "left")
    if programs is not None and packages is not None:
        from coursemill.operators.catalog import program_title
        pp = (packages.select("package_id", "university_id", program_title().alias("title"))
              .join(programs.select("university_id", "title", "program_id"), ["university_id", "title"], "left")
              .select("package_id", "program_id"))
        h = h.join(pp, "package_id", "left")
    else:
        h = h.withColumn("program_id", F.lit(None).cast("string"))
    if packages is not None:
        h = h.join(packages.select("package_id", F.date_format("landed_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")
                                   .alias("_ts")), "package_id", "left")
    else:
        h = h.withColumn("_ts", F.lit(None).cast("string"))
    return h.select(
        course_doc_id().alias("_id"),
        F.col("university"), F.col("author_id").alias("authorId"), F.col("title"), F.col("slug"),
        F.col("course_url").alias("courseUrl"), F.col("course_code").alias("courseCode"),
        F.col("department"), F.col("description"), F.col("short_description").alias("shortDescription"),
        F.col("source_course_id"), F.col("program_id").alias("programId"), F.col("status"),
        F.lit(featured_image).alias("featuredImage"), F.col("_ts").alias("createdAt"),
        F.col("_ts").alias("updatedAt"),
        F.transform(F.coalesce("_mods", F.array()), lambda x: x["m"]).alias("curriculum"),
        F.col("package_id"))


def course_doc_id(package_col="package_id") -> F.Column:
    """The stored document id of a package's course (stable across reruns)."""
    return F.substring(F.sha2(F.concat(F.lit("course:"), F.col(package_col)), 256), 1, 24)


def document_size_floor(items: DataFrame, attachments: DataFrame | None = None) -> DataFrame:
    """``package_id, bytes``: a lower bound of each course document's serialised
    size, from the text its items and attachments carry.

    A sum per package, so it combines map-side however large one course is. A
    course whose floor is over the store's limit can be rejected without nesting
    it, so no task ever gathers an oversized document.
    """
    def text_bytes(*cols):
        return sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in cols), F.lit(0)).cast("bigint")

    parts = items.select("package_id", text_bytes("title", "content").alias("b"))
    if attachments is not None:
        parts = parts.unionByName(attachments.select("package_id", text_bytes("name", "url").alias("b")))
    return parts.groupBy("package_id").agg(F.sum("b").alias("bytes"))


def doc_summary(docs: DataFrame) -> DataFrame:
    """``package_id, slug, title, modules, items`` of assembled documents."""
    n_items = F.aggregate(F.col("curriculum"), F.lit(0), lambda acc, m: acc + F.size(m["items"]))
    return docs.select("package_id", "slug", "title", F.size("curriculum").alias("modules"),
                       n_items.alias("items"))


def count_content(courses: DataFrame, modules: DataFrame, pages: DataFrame, assignments: DataFrame,
                  quizzes: DataFrame, questions: DataFrame, resources: DataFrame) -> DataFrame:
    """Per course: modules, distinct pages, assignments, quizzes, questions and question banks."""
    def cnt(df, name, distinct_col=None):
        agg = F.count_distinct(distinct_col) if distinct_col else F.count(F.lit(1))
        return df.groupBy("package_id").agg(agg.alias(name))
    banks = resources.filter(F.contains(F.lower("type"), F.lit("question-bank")))
    out = courses.select("package_id")
    for df in [cnt(modules, "modules"), cnt(pages, "pages", "identifier"), cnt(assignments, "assignments"),
               cnt(quizzes, "quizzes"), cnt(questions, "questions"), cnt(banks, "banks")]:
        out = out.join(df, "package_id", "left")
    names = ["modules", "pages", "assignments", "quizzes", "questions", "banks"]
    return out.fillna(0, subset=names).select("package_id", *[F.col(n).cast("bigint") for n in names])


def reconcile_counts(counts: DataFrame, docs: DataFrame, questions: DataFrame) -> DataFrame:
    """Source and migrated counts side by side per (package, kind)."""
    def n_type(t):
        return F.aggregate(F.col("curriculum"), F.lit(0),
                           lambda acc, m: acc + F.size(F.filter(m["items"], lambda i: i["type"] == t)))
    mapped = (questions.filter(F.col("question_type").isin(*QUESTION_LABELS.keys()))
              .groupBy("package_id").agg(F.count(F.lit(1)).alias("_q")))
    mig = (docs.select("package_id", F.size("curriculum").alias("modules"), n_type("Lesson").alias("pages"),
                       n_type("Assignment").alias("assignments"), n_type("Quiz").alias("quizzes"))
           .join(mapped, "package_id", "left"))
    kinds = ["modules", "pages", "assignments", "quizzes", "questions"]
    src = counts.select("package_id", F.inline(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col(k).cast("bigint").alias("source")) for k in kinds])))
    m = mig.select("package_id", F.inline(F.array(*[
        F.struct(F.lit(k).alias("kind"),
                 F.col("_q" if k == "questions" else k).cast("bigint").alias("migrated")) for k in kinds])))
    return (src.join(m, ["package_id", "kind"], "left")
            .select("package_id", "kind", F.coalesce("source", F.lit(0)).alias("source"),
                    F.coalesce("migrated", F.lit(0)).cast("bigint").alias("migrated")))
