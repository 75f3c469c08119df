"""Post-ingestion checks of stored course documents.

Every check is a native expression over ``course_docs`` (exploded with explicit
positions where it looks inside the curriculum). Asset checks join the
attachment URLs to a listing of the object store instead of probing the store
once per URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.functions.markup import link_table_udf
from coursemill.functions.text import WS_SQL_CLASS, blank, pct_half_even, py_strip, week_label
from coursemill.functions.vocab import DOWNLOAD_EXTS, PROCTORING_WORDS, UPLOADABLE_EXTS
from coursemill.operators.issues import issue

DEFAULT_CDN = "https://assets.migrated-lms.test/"
REQUIRED_FIELDS = ["title", "slug", "courseUrl", "university", "authorId", "curriculum",
                   "status", "description", "shortDescription"]
DOC_SIZE_LIMIT = 16_252_928  # 15.5 MiB, the store's document limit


def _size(col) -> F.Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def curriculum_modules(docs: DataFrame) -> DataFrame:
    """One row per curriculum entry: ``_id, module_pos, title, items``."""
    return docs.select("_id", F.posexplode("curriculum").alias("module_pos", "m")).select(
        "_id", "module_pos", F.col("m.title").alias("title"), F.col("m.items").alias("items"))


def curriculum_items(docs: DataFrame) -> DataFrame:
    """One row per curriculum item with its module and item positions."""
    mods = curriculum_modules(docs)
    return mods.select("_id", "module_pos", F.posexplode("items").alias("item_pos", "it")).select(
        "_id", "module_pos", "item_pos", "it.*")


def check_required_fields(docs: DataFrame) -> DataFrame:
    """Nine presence checks per document: ``_id, field, status, value``."""
    rows = []
    for f in REQUIRED_FIELDS:
        if f == "curriculum":
            n = _size("curriculum")
            missing = n == 0
            value = F.concat(n.cast("string"), F.lit(" module(s)"))
        else:
            c = F.col(f)
            missing = c.isNull() | (c == "")
            value = F.substring(c, 1, 90)
        rows.append(F.struct(F.lit(f).alias("field"),
                             F.when(missing, F.lit("FAIL")).otherwise(F.lit("PASS")).alias("status"),
                             F.when(missing, F.lit("MISSING")).otherwise(value).alias("value")))
    return docs.select("_id", F.inline(F.array(*rows)))


def check_items(docs: DataFrame) -> DataFrame:
    """Rule checks on every curriculum item: ``_id, module_pos, item_pos, type, status, rule``
    (plus ``title`` for messages)."""
    items = curriculum_items(docs)
    low = F.lower("title")
    proctor = F.lit(False)
    for w in PROCTORING_WORDS:
        proctor = proctor | F.contains(low, F.lit(w))
    download = low.rlike(r"\.(" + "|".join(DOWNLOAD_EXTS) + r")$")
    n_att = _size("attachments")
    rule = (F.when(F.coalesce(proctor, F.lit(False)), F.lit("proctoring"))
            .when(F.coalesce(download, F.lit(False)) & (n_att > 0), F.lit("download"))
            .when(blank("content") & (n_att == 0), F.lit("no_content"))
            .when((F.col("type") == "Quiz") & F.col("quizConfig").isNull(), F.lit("no_quiz_config"))
            .otherwise(F.lit("ok")))
    status = F.when(rule.isin("proctoring", "no_content", "no_quiz_config"), F.lit("WARN")).otherwise(F.lit("PASS"))
    return items.select("_id", "module_pos", "item_pos", "type", status.alias("status"),
                        rule.alias("rule"), "title")


def check_metadata(docs: DataFrame) -> DataFrame:
    """Placeholder image, generic code, generic department, short description."""
    def warn(cond):
        return F.when(cond, F.lit("WARN")).otherwise(F.lit("PASS"))
    img, code, dept = F.col("featuredImage"), F.col("courseCode"), F.col("department")
    checks = [
        ("image", img.isNull() | (img == "") | F.contains(img, F.lit("placehold.co"))),
        ("code", code.isNull() | (code == "") | (code == "IMPORTED")),
        ("department", dept.isNull() | (dept == "") | (dept == "Imported")),
        ("description", F.coalesce(F.length("description"), F.lit(0)) < 30),
    ]
    return docs.select("_id", F.inline(F.array(*[
        F.struct(F.lit(n).alias("check"), warn(F.coalesce(c, F.lit(True))).alias("status"))
        for n, c in checks])))


def verify_stored_assets(docs: DataFrame, store_listing: DataFrame, cdn: str = DEFAULT_CDN) -> DataFrame:
    """Each distinct attachment URL of a course against the store listing:
    ``_id, url, name, status, size_bytes``."""
    items = curriculum_items(docs)
    att = (items.select("_id", "module_pos", "item_pos", F.posexplode("attachments").alias("a_pos", "a"))
           .select("_id", F.col("a.url").alias("url"), F.col("a.name").alias("name"),
                   F.struct("module_pos", "item_pos", "a_pos").alias("o"))
           .filter(F.col("url").isNotNull() & (F.col("url") != "")))
    urls = att.groupBy("_id", "url").agg(F.min_by("name", "o").alias("name"))
    listing = store_listing.groupBy(F.col("object_key").alias("key")).agg(F.max("size_bytes").alias("_size"))
    key = F.when(F.startswith("url", F.lit(cdn)), F.expr(f"substring(url, {len(cdn) + 1})"))
    j = urls.withColumn("key", key).join(listing, "key", "left")
    status = (F.when(F.col("key").isNull(), F.lit("SKIP"))
              .when(F.col("_size").isNull(), F.lit("FAIL"))
              .when(F.col("_size") == 0, F.lit("RETRY"))
              .otherwise(F.lit("PASS")))
    return j.select("_id", "url", "name", status.alias("status"),
                    F.when(F.col("key").isNotNull(), F.col("_size")).alias("size_bytes"))


def _check_statuses(docs, store_listing, cdn):
    return (check_required_fields(docs).select("_id", "status", F.lit("field").alias("kind"))
            .unionByName(check_items(docs).select("_id", "status", F.lit("item").alias("kind")))
            .unionByName(check_metadata(docs).select("_id", "status", F.lit("metadata").alias("kind")))
            .unionByName(verify_stored_assets(docs, store_listing, cdn).select("_id", "status", F.lit("asset").alias("kind"))))


def audit_courses(docs: DataFrame, store_listing: DataFrame, cdn: str = DEFAULT_CDN) -> DataFrame:
    """One verdict per stored course with the counts behind it."""
    counts = (_check_statuses(docs, store_listing, cdn).groupBy("_id").agg(
        F.count_if(F.col("status") == "FAIL").alias("fails"),
        F.count_if(F.col("status") == "WARN").alias("warns"),
        F.count_if(F.col("status") == "RETRY").alias("retries"),
        F.count_if(F.col("status") == "PASS").alias("passes"),
        F.count_if(F.col("status") == "SKIP").alias("skips")))
    sizes = docs.select(
        "_id", _size("curriculum").cast("bigint").alias("modules"),
        F.coalesce(F.aggregate(F.coalesce("curriculum", F.array()), F.lit(0),
                               lambda acc, m: acc + F.when(m["items"].isNull(), 0).otherwise(F.size(m["items"]))),
                   F.lit(0)).cast("bigint").alias("items"))
    j = sizes.join(counts, "_id", "left").fillna(0, subset=["fails", "warns", "retries", "passes", "skips"])
    verdict = (F.when(F.col("fails") > 0, F.lit("FAIL"))
               .when((F.col("warns") > 0) | (F.col("retries") > 0), F.lit("WARN"))
               .otherwise(F.lit("PASS")))
    return j.select("_id", verdict.alias("verdict"), "fails", "warns", "retries", "passes", "skips",
                    "modules", "items")


def course_verdicts(audit: DataFrame) -> DataFrame:
    reason = (F.when(F.col("verdict") == "FAIL", F.lit("failed"))
              .when(F.col("verdict") == "WARN", F.lit("warned")).otherwise(F.lit("clean")))
    return audit.select("_id", "verdict", reason.alias("reason"), "fails", "warns", "retries")


def rollup_module_status(docs: DataFrame) -> DataFrame:
    """Module status from its item checks, with item count and week label."""
    mods = curriculum_modules(docs).select("_id", "module_pos", "title",
                                           _size("items").cast("bigint").alias("items"))
    st = (check_items(docs).groupBy("_id", "module_pos")
          .agg(F.count_if(F.col("status") == "FAIL").alias("_f"),
               F.count_if(F.col("status") == "WARN").alias("_w")))
    j = mods.join(st, ["_id", "module_pos"], "left")
    status = (F.when(F.coalesce("_f", F.lit(0)) > 0, F.lit("FAIL"))
              .when((F.coalesce("_w", F.lit(0)) > 0) | (F.col("items") == 0), F.lit("WARN"))
              .otherwise(F.lit("PASS")))
    return j.select("_id", "module_pos", "title", "items", status.alias("status"),
                    week_label("title").alias("label"))


def mapping_coverage(docs: DataFrame) -> DataFrame:
    """Passing and other items with a rounded percentage per item type and per course."""
    checks = check_items(docs)
    grp = F.when(F.col("type").isin("Lesson", "Quiz", "Assignment"), F.col("type")).otherwise(F.lit("Other"))
    by_type = (checks.groupBy("_id", grp.alias("group"))
               .agg(F.count_if(F.col("status") == "PASS").alias("passed"),
                    F.count_if(F.col("status") != "PASS").alias("other")))
    totals = (checks.groupBy("_id").agg(F.count_if(F.col("status") == "PASS").alias("passed"),
                                        F.count_if(F.col("status") != "PASS").alias("other")))
    all_rows = (docs.select("_id").join(totals, "_id", "left").fillna(0, subset=["passed", "other"])
                .withColumn("group", F.lit("ALL")))
    out = by_type.unionByName(all_rows.select("_id", "group", "passed", "other"))
    return out.withColumn("pct", pct_half_even("passed", F.col("passed") + F.col("other")))


# Follow-up task wording by rule or check.
TASK_TEXT = {
    "proctoring": "Set up the proctoring tool manually for item: ",
    "no_content": "Add content or an attachment to item: ",
    "no_quiz_config": "Configure quiz settings for item: ",
    "FAIL": "Re-upload missing asset: ",
    "RETRY": "Re-upload empty asset: ",
    "image": "Upload a course cover image",
    "code": "Set the course code",
    "department": "Set the department",
    "description": "Write a course description of at least 30 characters",
}


def build_manual_tasks(docs: DataFrame, store_listing: DataFrame, cdn: str = DEFAULT_CDN) -> DataFrame:
    """Numbered follow-up tasks per course: item actions, failing assets, metadata actions."""
    def txt(key_col):
        m = F.create_map(*[F.lit(x) for kv in TASK_TEXT.items() for x in kv])
        return F.element_at(m, key_col)
    items = (check_items(docs).filter(F.col("status") == "WARN")
             .select("_id", F.concat(txt(F.col("rule")), F.coalesce("title", F.lit(""))).alias("text"),
                     F.lit("item").alias("source"),
                     F.struct(F.lit(0).alias("s"), F.col("module_pos").alias("a"),
                              F.col("item_pos").alias("b"), F.lit("").alias("c")).alias("o")))
    assets = (verify_stored_assets(docs, store_listing, cdn).filter(F.col("status").isin("FAIL", "RETRY"))
              .select("_id", F.concat(txt(F.col("status")), F.col("url")).alias("text"),
                      F.lit("asset").alias("source"),
                      F.struct(F.lit(1).alias("s"), F.when(F.col("status") == "FAIL", 0).otherwise(1).alias("a"),
                               F.lit(0).alias("b"), F.col("url").alias("c")).alias("o")))
    order = F.create_map(F.lit("image"), F.lit(0), F.lit("code"), F.lit(1),
                         F.lit("department"), F.lit(2), F.lit("description"), F.lit(3))
    meta = (check_metadata(docs).filter(F.col("status") == "WARN")
            .select("_id", txt(F.col("check")).alias("text"), F.lit("metadata").alias("source"),
                    F.struct(F.lit(2).alias("s"), F.element_at(order, F.col("check")).alias("a"),
                             F.lit(0).alias("b"), F.lit("").alias("c")).alias("o")))
    tasks = (items.unionByName(assets).unionByName(meta)
             .groupBy("_id", "text").agg(F.min(F.struct("o", "source")).alias("first")))
    w = Window.partitionBy("_id").orderBy("first.o")
    return tasks.select("_id", F.row_number().over(w).cast("int").alias("task_no"), "text",
                        F.col("first.source").alias("source"))


def asset_ref_filter(link, cdn: str = DEFAULT_CDN) -> F.Column:
    """Keep references that must be migrated: skip empty, data:, mailto:, # and CDN
    URLs; keep http URLs only with an uploadable extension."""
    path = F.lower(F.regexp_extract(link, r"^([^?]*)", 1))
    ext = F.regexp_extract(path, r"\.([^./]+)$", 1)
    return ((link.isNotNull()) & (link != "")
            & ~F.startswith(link, F.lit("data:")) & ~F.startswith(link, F.lit("mailto:"))
            & ~F.startswith(link, F.lit("#")) & ~F.startswith(link, F.lit(cdn))
            & (~F.startswith(link, F.lit("http")) | ext.isin(*UPLOADABLE_EXTS)))


def select_asset_refs(docs: DataFrame, cdn: str = DEFAULT_CDN) -> DataFrame:
    """References in curriculum HTML that must be migrated: ``_id, module_pos, item_pos, ord, tag, url``."""
    items = curriculum_items(docs).select("_id", "module_pos", "item_pos", "content")
    links = items.filter(F.col("content").isNotNull()).select(
        "_id", "module_pos", "item_pos", F.inline(link_table_udf("content")))
    return (links.filter(asset_ref_filter(F.col("link"), cdn))
            .select("_id", "module_pos", "item_pos", "ord", "tag", F.col("link").alias("url")))


def guard_document_size(docs: DataFrame, limit: int = DOC_SIZE_LIMIT) -> DataFrame:
    """Serialised size of each document and whether the store accepts it."""
    cols = [c for c in docs.columns if c != "package_id"]
    size = F.octet_length(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})).cast("bigint")
    return docs.select("_id", size.alias("bytes")).withColumn("accepted", F.col("bytes") <= limit)


def oversize_issues(guarded: DataFrame) -> DataFrame:
    return issue(guarded.filter(~F.col("accepted")), "export", "error", "DOCUMENT_TOO_LARGE",
                 F.concat(F.lit("Document exceeds the store limit: "), F.col("bytes").cast("string"), F.lit(" bytes")))


def label_modules(titles: DataFrame) -> DataFrame:
    """Readable week labels for distinct module titles (column ``title``)."""
    return titles.filter(F.col("title").isNotNull()).distinct().select("title", week_label("title").alias("label"))


def course_key() -> F.Column:
    """What an upsert matches documents on: university and slug, or ``_id`` where the slug is empty."""
    return (F.when(F.col("slug").isNull() | (F.col("slug") == ""), F.concat(F.lit("#"), F.col("_id")))
            .otherwise(F.concat(F.coalesce("university", F.lit("\u0000")), F.lit("\u0001"), F.col("slug"))))


def upsert_courses(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming documents into a snapshot on (university, slug).

    A replaced document keeps the stored _id (the smallest when several share the
    key); an empty slug keys the row by its own _id; within the incoming batch
    the greatest _id wins. Returns all target columns.
    """
    cols = target.columns
    t = target.withColumn("_k", course_key())
    n = incoming.select(*cols).withColumn("_k", course_key())
    winners = n.groupBy("_k").agg(F.max_by(F.struct(*cols), "_id").alias("d")).select("_k", "d.*")
    stored_ids = t.groupBy("_k").agg(F.min("_id").alias("_tid"))
    replaced = (winners.join(stored_ids, "_k", "left")
                .withColumn("_id", F.coalesce("_tid", "_id")).select(*cols))
    kept = t.join(winners.select("_k"), "_k", "left_anti").select(*cols)
    return kept.unionByName(replaced)


# DuckDB SQL over the stored documents that states the same results as the
# checks above; the tests compare the jobs with it.
REQUIRED_FIELDS_SQL = "\nUNION ALL\n".join(
    f"SELECT _id, '{f}' AS field, "
    f"CASE WHEN {f} IS NULL OR {f} = '' THEN 'FAIL' ELSE 'PASS' END AS status, "
    f"CASE WHEN {f} IS NULL OR {f} = '' THEN 'MISSING' ELSE substr({f}, 1, 90) END AS value FROM course_docs"
    if f != "curriculum" else
    "SELECT _id, 'curriculum' AS field, "
    "CASE WHEN coalesce(len(curriculum), 0) = 0 THEN 'FAIL' ELSE 'PASS' END AS status, "
    "CASE WHEN coalesce(len(curriculum), 0) = 0 THEN 'MISSING' "
    "ELSE len(curriculum)::VARCHAR || ' module(s)' END AS value FROM course_docs"
    for f in REQUIRED_FIELDS)

METADATA_CHECKS_SQL = """
SELECT _id, 'image' AS "check",
       CASE WHEN featuredImage IS NULL OR featuredImage = '' OR contains(featuredImage, 'placehold.co')
            THEN 'WARN' ELSE 'PASS' END AS status FROM course_docs
UNION ALL
SELECT _id, 'code', CASE WHEN courseCode IS NULL OR courseCode IN ('', 'IMPORTED') THEN 'WARN' ELSE 'PASS' END
FROM course_docs
UNION ALL
SELECT _id, 'department', CASE WHEN department IS NULL OR department IN ('', 'Imported') THEN 'WARN' ELSE 'PASS' END
FROM course_docs
UNION ALL
SELECT _id, 'description', CASE WHEN length(coalesce(description, '')) < 30 THEN 'WARN' ELSE 'PASS' END
FROM course_docs
"""

STORED_ASSETS_SQL = f"""
WITH m AS (SELECT _id, unnest(curriculum) AS md, generate_subscripts(curriculum, 1) AS mi FROM course_docs),
i AS (SELECT _id, mi, unnest(md.items) AS it, generate_subscripts(md.items, 1) AS ii FROM m),
a AS (SELECT _id, mi, ii, unnest(it.attachments) AS att, generate_subscripts(it.attachments, 1) AS ai FROM i),
u AS (SELECT _id, att.url AS url, att.name AS name,
             row_number() OVER (PARTITION BY _id, att.url ORDER BY mi, ii, ai) AS rn
      FROM a WHERE att.url <> ''),
s AS (SELECT object_key, max(size_bytes) AS size_bytes FROM store_listing GROUP BY object_key)
SELECT u._id, u.url, u.name,
       CASE WHEN NOT starts_with(u.url, '{DEFAULT_CDN}') THEN 'SKIP'
            WHEN s.object_key IS NULL THEN 'FAIL'
            WHEN s.size_bytes = 0 THEN 'RETRY' ELSE 'PASS' END AS status,
       CASE WHEN starts_with(u.url, '{DEFAULT_CDN}') THEN s.size_bytes END AS size_bytes
FROM u LEFT JOIN s ON starts_with(u.url, '{DEFAULT_CDN}') AND s.object_key = substr(u.url, {len(DEFAULT_CDN) + 1})
WHERE u.rn = 1
"""

# Blank text: only whitespace as Python's str.strip() sees it.
_BLANK_SQL = f"'[{WS_SQL_CLASS}]*'"

ITEM_CHECKS_SQL = f"""
WITH m AS (SELECT _id, unnest(curriculum) AS md, generate_subscripts(curriculum, 1) AS mi FROM course_docs),
i AS (SELECT _id, mi, unnest(md.items) AS it, generate_subscripts(md.items, 1) AS ii FROM m),
r AS (
  SELECT _id, (mi - 1)::INTEGER AS module_pos, (ii - 1)::INTEGER AS item_pos, it.type AS type,
         CASE WHEN contains(lower(it.title), 'respondus') OR contains(lower(it.title), 'lockdown')
                   OR contains(lower(it.title), 'proctored') OR contains(lower(it.title), 'ldb') THEN 'proctoring'
              WHEN regexp_matches(lower(it.title), '\\.(ipynb|csv|zip|txt|rb|py|js|json)$')
                   AND coalesce(len(it.attachments), 0) > 0 THEN 'download'
              WHEN regexp_full_match(coalesce(it.content, ''), {_BLANK_SQL})
                   AND coalesce(len(it.attachments), 0) = 0 THEN 'no_content'
              WHEN it.type = 'Quiz' AND it.quizConfig IS NULL THEN 'no_quiz_config'
              ELSE 'ok' END AS rule
  FROM i)
SELECT _id, module_pos, item_pos, type,
       CASE WHEN rule IN ('proctoring', 'no_content', 'no_quiz_config') THEN 'WARN' ELSE 'PASS' END AS status, rule
FROM r
"""

COURSE_AUDIT_SQL = f"""
WITH r AS (
  SELECT _id, status FROM ({REQUIRED_FIELDS_SQL})
  UNION ALL SELECT _id, status FROM ({ITEM_CHECKS_SQL})
  UNION ALL SELECT _id, status FROM ({METADATA_CHECKS_SQL})
  UNION ALL SELECT _id, status FROM ({STORED_ASSETS_SQL})),
c AS (
  SELECT _id, count(*) FILTER (WHERE status = 'FAIL') AS fails, count(*) FILTER (WHERE status = 'WARN') AS warns,
         count(*) FILTER (WHERE status = 'RETRY') AS retries, count(*) FILTER (WHERE status = 'PASS') AS passes,
         count(*) FILTER (WHERE status = 'SKIP') AS skips
  FROM r GROUP BY _id)
SELECT d._id,
       CASE WHEN coalesce(c.fails, 0) > 0 THEN 'FAIL'
            WHEN coalesce(c.warns, 0) > 0 OR coalesce(c.retries, 0) > 0 THEN 'WARN' ELSE 'PASS' END AS verdict,
       coalesce(c.fails, 0) AS fails, coalesce(c.warns, 0) AS warns, coalesce(c.retries, 0) AS retries,
       coalesce(c.passes, 0) AS passes, coalesce(c.skips, 0) AS skips,
       coalesce(len(d.curriculum), 0)::BIGINT AS modules,
       coalesce(list_sum(list_transform(d.curriculum, lambda m: coalesce(len(m.items), 0))), 0)::BIGINT AS items
FROM course_docs d LEFT JOIN c USING (_id)
"""

COURSE_VERDICTS_SQL = f"""
SELECT _id, verdict,
       CASE verdict WHEN 'FAIL' THEN 'failed' WHEN 'WARN' THEN 'warned' ELSE 'clean' END AS reason,
       fails, warns, retries
FROM ({COURSE_AUDIT_SQL})
"""

MAPPING_COVERAGE_SQL = f"""
WITH g AS (
  SELECT _id, CASE WHEN type IN ('Lesson', 'Quiz', 'Assignment') THEN type ELSE 'Other' END AS grp, status
  FROM ({ITEM_CHECKS_SQL})),
per AS (
  SELECT _id, grp AS "group", count(*) FILTER (WHERE status = 'PASS') AS passed,
         count(*) FILTER (WHERE status <> 'PASS') AS other
  FROM g GROUP BY _id, grp),
whole AS (
  SELECT d._id, 'ALL' AS "group", count(g.status) FILTER (WHERE g.status = 'PASS') AS passed,
         count(g.status) FILTER (WHERE g.status <> 'PASS') AS other
  FROM course_docs d LEFT JOIN g USING (_id) GROUP BY d._id)
SELECT _id, "group", passed, other,
       CASE WHEN passed + other > 0 THEN round_even(passed / (passed + other) * 100.0, 0)::INTEGER ELSE 0 END AS pct
FROM (SELECT * FROM per UNION ALL SELECT * FROM whole)
"""

# ``upsert_courses`` with the stored documents merged into themselves.
SELF_UPSERT_SQL = """
WITH k AS (
  SELECT *, CASE WHEN slug IS NULL OR slug = '' THEN '#' || _id
                 ELSE coalesce(university, chr(0)) || chr(1) || slug END AS _k
  FROM course_docs),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _k ORDER BY _id DESC) AS rn FROM k) WHERE rn = 1),
t AS (SELECT _k, min(_id) AS tid FROM k GROUP BY _k)
SELECT coalesce(t.tid, w._id) AS _id, w.university, w.slug, w.title FROM w LEFT JOIN t USING (_k)
UNION ALL
SELECT _id, university, slug, title FROM k WHERE _k NOT IN (SELECT _k FROM w)
"""


def _week_label_sql(col: str) -> str:
    """DuckDB expression for ``week_label`` (months by number, then spaced dashes)."""
    from coursemill.functions.text import MONTHS
    ws = _BLANK_SQL[1:-2]  # the whitespace class without the trailing '*'
    out = col
    for i, mon in enumerate(MONTHS, start=1):
        out = f"regexp_replace({out}, '\\(({i})/(\\d{{1,2}})\\)', '— {mon} \\2', 'g')"
    out = f"regexp_replace({out}, '\\((\\d{{1,2}})/(\\d{{1,2}})\\)', '— \\1 \\2', 'g')"
    out = f"regexp_replace({out}, '{ws}*-{ws}*', ' — ', 'g')"
    return f"regexp_replace({out}, '^{ws}+|{ws}+$', '', 'g')"


MODULE_LABELS_SQL = f"""
WITH t AS (
  SELECT name AS title FROM api_modules
  UNION SELECT md.title FROM (SELECT unnest(curriculum) AS md FROM course_docs))
SELECT title, {_week_label_sql("title")} AS label FROM t WHERE title IS NOT NULL
"""

MODULE_STATUS_SQL = f"""
WITH m AS (SELECT _id, unnest(curriculum) AS md, generate_subscripts(curriculum, 1) AS mi FROM course_docs),
c AS (
  SELECT _id, module_pos, count(*) FILTER (WHERE status = 'FAIL') AS f, count(*) FILTER (WHERE status = 'WARN') AS w
  FROM ({ITEM_CHECKS_SQL}) GROUP BY _id, module_pos)
SELECT m._id, (m.mi - 1)::INTEGER AS module_pos, m.md.title AS title,
       coalesce(len(m.md.items), 0)::BIGINT AS items,
       CASE WHEN coalesce(c.f, 0) > 0 THEN 'FAIL'
            WHEN coalesce(c.w, 0) > 0 OR coalesce(len(m.md.items), 0) = 0 THEN 'WARN' ELSE 'PASS' END AS status,
       {_week_label_sql("m.md.title")} AS label
FROM m LEFT JOIN c ON c._id = m._id AND c.module_pos = m.mi - 1
"""
