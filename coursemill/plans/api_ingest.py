"""Migrating courses from a landed LMS API snapshot.

The snapshot is normalised (``coursemill.sources.api``), module items are typed
and joined to their content by reference (page url, assignment id or quiz id),
course headers are derived from the course name, and the nested documents are
assembled and upserted exactly as package migrations are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.operators import checks as CH
from coursemill.operators.curriculum import (ZERO_ID, assemble_course_docs, build_course_records,
                                             build_curriculum_items, content_lookup, document_size_floor)
from coursemill.operators.ordering import number_within
from coursemill.plans.snapshots import latest_snapshot, upsert_snapshot
from coursemill.sources import api as API


def api_tables(t) -> dict:
    """Normalised source tables of a snapshot; ``t(name)`` reads a landed table."""
    courses = t("api_courses")
    return {
        "courses": courses,
        "outline": API.load_api_snapshot(courses, t("api_modules")),
        "modules": t("api_modules").distinct(),
        "pages": API.normalize_api_pages(t("api_wiki_pages"), courses),
        "assignments": API.normalize_api_assignments(t("api_assignments")),
        "quizzes": API.normalize_api_quizzes(t("api_quizzes")),
        "questions": API.normalize_api_questions(t("api_questions")),
        "answers": API.normalize_api_answers(t("api_questions")),
    }


def api_course_docs(tables: dict) -> DataFrame:
    """One nested document per API course (``package_id`` holds the course id)."""
    headers, modules, items, packages = api_course_parts(tables)
    return assemble_course_docs(headers, modules, items, packages=packages)


def api_course_parts(tables: dict):
    """Flat parts of the API course documents: ``(headers, modules, items, packages)``,
    keyed by ``package_id`` (the course id as text)."""
    cid = F.col("course_id").cast("string").alias("package_id")
    mods = tables["modules"].select(cid, F.col("id").alias("module_id"), F.col("name").alias("title"),
                                    "position")
    # one course may hold a large share of all modules: number them in slices
    modules = number_within(mods, ["package_id"], [F.col("position").asc_nulls_last(), F.col("module_id")],
                            "module_pos") \
        .select("package_id", "module_pos", F.col("module_id").cast("string").alias("module_id"), "title")
    pos = modules.select("package_id", F.col("module_id"), "module_pos")
    outline = tables["outline"].select(
        cid, F.col("module_id").cast("string").alias("module_id"), "item_id", "item_pos", "item_title",
        "content_type", "content_ref")
    wi = Window.partitionBy("package_id", "module_id").orderBy(F.col("item_pos").asc_nulls_last(), "item_id")
    typed = (outline.join(pos, ["package_id", "module_id"])
             .withColumn("_ipos", (F.row_number().over(wi) - 1).cast("int"))
             .select("package_id", "module_pos", F.array("_ipos").alias("item_path"),
                     F.col("item_id").cast("string").alias("item_id"),
                     F.coalesce("item_title", F.lit("Untitled Item")).alias("title"), "content_ref",
                     F.when(F.col("content_type") == "url", F.lit("weblink"))
                     .otherwise(F.col("content_type")).alias("content_type")))
    pages = tables["pages"].select(cid, F.col("url").alias("identifier"), "title", "body")
    assignments = tables["assignments"].select(cid, F.col("id").cast("string").alias("identifier"),
                                               F.col("name").alias("title"), "description", "points_possible")
    quizzes = tables["quizzes"].select(cid, F.col("id").cast("string").alias("identifier"), "title", "description",
                                       F.lit(None).cast("double").alias("points_possible"), "time_limit",
                                       "allowed_attempts", "show_correct_answers")
    qcounts = (tables["questions"].groupBy(F.col("quiz_id").cast("string").alias("identifier"))
               .agg(F.count(F.lit(1)).alias("n_questions")))
    quiz_course = tables["quizzes"].select(cid, F.col("id").cast("string").alias("identifier"))
    qcounts = quiz_course.join(qcounts, "identifier")
    empty = pages.limit(0)
    lookup = content_lookup(pages, assignments, quizzes,
                            empty.select("package_id", "identifier", "title", "body"),
                            empty.select("package_id", "identifier", "title", F.col("body").alias("url")),
                            qcounts)
    items = build_curriculum_items(typed, lookup)
    courses = tables["courses"].select(F.col("id").cast("string").alias("package_id"),
                                       F.coalesce("name", F.lit("Untitled Course")).alias("title"),
                                       F.col("id").cast("string").alias("source_course_id"))
    packages = courses.select("package_id", F.lit(None).cast("string").alias("university_id"),
                              F.lit(None).cast("string").alias("author_id"),
                              F.lit(None).cast("timestamp").alias("landed_at"))
    headers = build_course_records(courses, packages)
    return headers, modules, items, packages


def ingest_api_courses(t, target: DataFrame, workspace: str) -> DataFrame:
    """Normalise, build, upsert; returns ``course_id, slug, modules, items, quizzes``.

    A course whose document exceeds the store's limit isn't written; ``issues`` in
    the workspace names it."""
    spark = target.sparkSession
    tables = api_tables(t)
    for name in ("questions", "answers", "pages", "assignments", "quizzes"):
        tables[name].write.mode("overwrite").parquet(f"{workspace}/source/{name}")
    headers, modules, items, packages = api_course_parts(tables)
    # counts come from the flat tables; only courses under the store's limit are nested
    floor = document_size_floor(items).filter(F.col("bytes") > CH.DOC_SIZE_LIMIT)
    docs = assemble_course_docs(headers.join(floor, "package_id", "left_anti"), modules,
                                items.join(floor, "package_id", "left_anti"), packages=packages)
    docs.write.mode("overwrite").parquet(f"{workspace}/documents")
    docs = spark.read.parquet(f"{workspace}/documents")
    current = latest_snapshot(spark, f"{workspace}/course_docs")
    guard = CH.guard_document_size(docs)
    incoming = docs.join(guard.filter("accepted").select("_id"), "_id", "left_semi")
    too_large = (guard.join(docs.select("_id", "package_id"), "_id").select("package_id", "bytes", "accepted")
                 .unionByName(floor.select("package_id", "bytes", F.lit(False).alias("accepted"))))
    CH.oversize_issues(too_large).write.mode("overwrite").parquet(f"{workspace}/issues")
    upsert_snapshot(f"{workspace}/course_docs", current or target, incoming.drop("package_id"))
    n_mods = modules.groupBy("package_id").agg(F.count(F.lit(1)).alias("modules"))
    n_items = items.groupBy("package_id").agg(F.count(F.lit(1)).alias("items"),
                                               F.count_if(F.col("type") == "Quiz").alias("quizzes"))
    return (headers.select("package_id", "slug")
            .join(n_mods, "package_id", "left").join(n_items, "package_id", "left")
            .select(F.col("package_id").cast("bigint").alias("course_id"), "slug",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("modules", "items", "quizzes")]))


__all__ = ["api_tables", "api_course_docs", "ingest_api_courses", "ZERO_ID"]
