"""End-to-end batch migration of course packages, and the reports around it.

``ingest_packages`` composes the whole migration as Spark jobs:

screen archives → detect formats → validate manifests → shred every source
table → find duplicates of stored courses → resolve and publish assets →
rewrite links and attach files → assemble one document per course → guard its
size → upsert into a new snapshot of the stored documents → audit what was
written → one outcome row per package.

Restart and rerun safety: every table of a batch is written (overwrite) under a
folder named by an order-independent fingerprint of the batch's package ids;
outcomes are written last, and a rerun skips packages that already have an
outcome. Asset copies go to content-derived keys and are skipped when present;
stored documents get a new version per upsert, which writes only the buckets that
changed, never an in-place edit.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.operators import assets as AS
from coursemill.operators import catalog as CA
from coursemill.operators import checks as CH
from coursemill.operators import manifest as MA
from coursemill.operators.curriculum import course_doc_id, document_size_floor
from coursemill.operators.issues import ISSUE_COLUMNS, issue, rollup_issues, union_issues
from coursemill.plans.snapshots import latest_snapshot, read_snapshot, upsert_snapshot
from coursemill.plans.storage import complete, list_dirs
from coursemill.session import run_token, stable_token, work_path
from coursemill.sources import archives as AR
from coursemill.sources.tables import Corpus

SOURCE_TABLES = ["courses", "resources", "modules", "items", "pages", "assignments", "quizzes",
                 "questions", "answers", "discussions", "weblinks"]
OUTCOME_COLUMNS = ["package_id", "status", "skipped", "slug", "errors", "warnings"]


def batch_fingerprint(packages: DataFrame) -> str:
    """Order-independent fingerprint of a set of package ids (one number to the driver)."""
    row = packages.agg(F.count(F.lit(1)).alias("n"),
                       F.sum(F.xxhash64("package_id").cast("decimal(38,0)")).alias("h")).first()
    return stable_token(str(row["n"]), str(row["h"]))


def keep(df: DataFrame, path: str) -> DataFrame:
    """Write a stage that later steps read more than once and continue from the
    written copy: the stage is computed once, and a lost executor never forces
    a recompute from the archives."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# -- the migration ----------------------------------------------------------------------
def ingest_packages(corpus: Corpus, workspace: str | None = None, cdn: str = CH.DEFAULT_CDN) -> DataFrame:
    """Migrate every package of the corpus; returns one outcome per package:
    ``package_id, status, skipped, slug, errors, warnings``."""
    spark = corpus.spark
    ws = workspace or work_path(spark, "ingest", run_token(corpus.base))
    done_paths = [f"{ws}/batches/{b}/outcomes" for b in list_dirs(spark, f"{ws}/batches")
                  if complete(spark, f"{ws}/batches/{b}/outcomes")]
    done = spark.read.parquet(*done_paths).select(*OUTCOME_COLUMNS) if done_paths else None
    todo = corpus.packages if done is None else corpus.packages.join(done.select("package_id"), "package_id", "left_anti")
    if done is not None and todo.isEmpty():
        return done
    batch = f"{ws}/batches/b={batch_fingerprint(todo.select('package_id'))}"
    sub = Corpus.restricted(corpus, todo)
    outcomes = _ingest_batch(sub, corpus, batch, ws, cdn)
    outcomes.write.mode("overwrite").parquet(f"{batch}/outcomes")
    new = spark.read.parquet(f"{batch}/outcomes")
    return new if done is None else done.unionByName(new)


def target_at_start(spark: SparkSession, batch: str, ws: str) -> str | None:
    """The snapshot that a batch starts from. It is recorded once, so a batch that runs
    again after a stop doesn't take the documents it wrote itself for stored ones."""
    note = f"{batch}/target"
    if not complete(spark, note):
        latest = latest_snapshot(spark, f"{ws}/course_docs")
        spark.createDataFrame([(latest,)], "path string").coalesce(1).write.mode("overwrite").parquet(note)
    return spark.read.parquet(note).first()["path"]


def _ingest_batch(sub: Corpus, full: Corpus, batch: str, ws: str, cdn: str, stored: DataFrame | None = None) -> DataFrame:
    """Migrate the packages of ``sub``. Those of courses among ``stored`` (default: the
    documents that the batch starts from) are skipped as duplicates."""
    spark = sub.spark
    # 1. screen every archive; detect and validate only what screening passed; shred
    # only what all three passed. A stopped package is never parsed, so an oversized
    # or corrupt archive costs one aggregate over its listing, and its only issue is
    # the one that stopped it.
    screen = keep(AR.screen_archives(sub.packages, sub.package_files), f"{batch}/stage/screen")
    screened = Corpus.restricted(sub, sub.packages.join(screen.filter("is_valid").select("package_id"),
                                                        "package_id", "left_semi"))
    formats = AR.detect_formats(screened.packages, screened.files)
    validation = screened.shredded.validation
    gate = (sub.packages.select("package_id", "uri").join(screen, "package_id")
            .join(formats, "package_id", "left").join(validation, "package_id", "left"))
    reason = (F.when(~F.col("is_valid"), F.concat(F.lit("archive: "), F.col("reason")))
              .when(F.col("format") == "unknown", F.lit("format: unknown"))
              .when(~F.col("passed"), F.concat(F.lit("validation: "), F.col("failed_check"))))
    gate = gate.withColumn("stop_reason", reason)
    gate.filter(F.col("stop_reason").isNotNull()).select("package_id", "uri", "stop_reason") \
        .write.mode("overwrite").parquet(f"{batch}/quarantine")
    gate = spark.read.parquet(f"{batch}/quarantine")
    go = sub.packages.select("package_id").join(gate.select("package_id"), "package_id", "left_anti")
    unknown = formats.filter(F.col("format") == "unknown")
    stop_issues = union_issues(
        issue(screen.filter(~F.col("is_valid")), "screen", "critical", "ARCHIVE_REJECTED",
              F.concat(F.lit("Archive rejected: "), F.col("reason")), F.col("bad_name")),
        issue(unknown, "detect", "critical", "UNKNOWN_FORMAT", F.lit("Package format is not recognised")),
        MA.validation_issues(validation.join(unknown.select("package_id"), "package_id", "left_anti")))
    gc = Corpus.restricted(screened, sub.packages.join(go, "package_id", "left_semi"))
    s = gc.shredded

    # 2. shredded source tables of the packages that go on.
    s.read_members_once(lambda members: keep(members, f"{batch}/stage/members"))
    for name in SOURCE_TABLES:
        df = getattr(s, name)
        df.join(go, "package_id", "left_semi").write.mode("overwrite").parquet(f"{batch}/source/{name}")

    # 3. duplicates of stored courses.
    target_path = target_at_start(spark, batch, ws)
    target = read_snapshot(spark, target_path) if target_path else full.course_docs
    programs = CA.resolve_programs(sub.packages, full.course_catalog)
    dups = CA.find_duplicate_courses(gc.packages, s.courses, target if stored is None else stored, programs)
    skip = dups.filter("skip").select("package_id")
    proceed = go.join(skip, "package_id", "left_anti")

    # 4. assets: resolve, attach, publish once (reused by reruns), copy idempotently.
    items = keep(s.curriculum_items.join(proceed, "package_id", "left_semi"), f"{batch}/stage/items")
    refs = keep(AS.item_refs(items, cdn), f"{batch}/stage/refs")
    resolved = keep(AS.resolve_local_assets(refs, gc.files), f"{batch}/stage/resolved")
    attached = keep(AS.attach_manifest_files(s.resources, gc.files, items), f"{batch}/stage/attached")
    wanted = (resolved.filter("found").select("package_id", F.col("path").alias("rel_path"))
              .unionByName(attached.select("package_id", "rel_path")))
    amap_root = f"{ws}/asset_map"
    own_map = f"{amap_root}/{os.path.basename(batch)}"
    amap_parts = [p for d in list_dirs(spark, amap_root) if (p := f"{amap_root}/{d}") != own_map and complete(spark, p)]
    digests = keep(AS.member_digests(gc.package_files, wanted), f"{batch}/stage/digests")
    headers = keep(s.headers, f"{batch}/stage/headers")
    fresh = AS.publish_assets(wanted, digests, headers, cdn)
    if amap_parts:
        old = spark.read.parquet(*amap_parts)
        fresh = (fresh.join(old.select("package_id", "rel_path"), ["package_id", "rel_path"], "left_anti")
                 .join(old.select("object_key").distinct().withColumn("_seen", F.lit(True)), "object_key", "left")
                 .withColumn("outcome", F.when(F.col("_seen"), F.lit("skipped")).otherwise(F.col("outcome")))
                 .drop("_seen"))
    if not complete(spark, own_map):  # written once; a run after a stop goes on with it
        fresh.write.mode("overwrite").parquet(own_map)
    amap = spark.read.parquet(*amap_parts, own_map) \
        .select("package_id", "rel_path", "object_key", "url", "content_type", "outcome", "listed_path")
    copies = AS.copy_assets(amap.join(proceed, "package_id", "left_semi"), gc.package_files, f"{ws}/store")
    copies.write.mode("overwrite").parquet(f"{batch}/copies")

    # 5. rewrite links, attach files, assemble and guard the documents.
    items2, link_atts = AS.rewrite_asset_urls(items, refs, resolved, amap)
    file_atts = (AS.manifest_attachments(attached, amap)
                 .join(link_atts.select("package_id", "module_pos", "item_pos", "url"),
                       ["package_id", "module_pos", "item_pos", "url"], "left_anti"))
    atts = keep(link_atts.unionByName(file_atts), f"{batch}/stage/attachments")
    items2 = keep(items2, f"{batch}/stage/rewritten_items")
    # courses whose text alone is over the store's limit are rejected before nesting
    floor = document_size_floor(items2, atts).filter(F.col("bytes") > CH.DOC_SIZE_LIMIT)
    docs = _assemble(headers, s.modules, items2.join(floor, "package_id", "left_anti"), atts, programs,
                     gc.packages)
    docs = docs.join(proceed, "package_id", "left_semi").join(floor, "package_id", "left_anti")
    docs.write.mode("overwrite").parquet(f"{batch}/documents")
    docs = spark.read.parquet(f"{batch}/documents")
    guard = (CH.guard_document_size(docs).join(docs.select("_id", "package_id"), "_id")
             .unionByName(floor.join(proceed, "package_id", "left_semi")
                          .select(course_doc_id().alias("_id"), "bytes", F.lit(False).alias("accepted"),
                                  "package_id")))
    accepted = docs.join(guard.filter("accepted").select("_id"), "_id", "left_semi")

    # 6. upsert into a new snapshot of the stored documents, then audit what was written.
    _, changed = upsert_snapshot(f"{ws}/course_docs", target_path or target, accepted.drop("package_id"))
    written = changed.join(accepted.select("university", "slug"), ["university", "slug"], "left_semi")
    CH.audit_courses(written, full.store_listing, cdn).write.mode("overwrite").parquet(f"{batch}/post_audit")
    CH.build_manual_tasks(written, full.store_listing, cdn).write.mode("overwrite").parquet(f"{batch}/manual_tasks")

    # 7. issues and outcomes.
    all_issues = union_issues(stop_issues, s.issues, CH.oversize_issues(guard))
    all_issues.write.mode("overwrite").parquet(f"{batch}/issues")
    all_issues = spark.read.parquet(f"{batch}/issues")
    roll = rollup_issues(sub.packages, all_issues)
    slugs = accepted.select("package_id", "slug")
    out = (sub.packages.select("package_id").join(roll, "package_id", "left")
           .join(gate.select("package_id", F.lit(True).alias("_stopped")), "package_id", "left")
           .join(skip.withColumn("_skip", F.lit(True)), "package_id", "left")
           .join(guard.filter(~F.col("accepted")).select("package_id", F.lit(True).alias("_big")), "package_id", "left")
           .join(slugs, "package_id", "left"))
    status = (F.when(F.col("_stopped"), F.lit("failure"))
              .when(F.col("_skip"), F.lit("success"))
              .when(F.col("_big"), F.lit("failure"))
              .otherwise(F.col("status")))
    return out.select("package_id", status.alias("status"), F.coalesce("_skip", F.lit(False)).alias("skipped"),
                      F.when(F.col("_stopped").isNull() & F.col("_skip").isNull(), F.col("slug")).alias("slug"),
                      F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"),
                      F.coalesce("warnings", F.lit(0)).cast("bigint").alias("warnings"))


def _assemble(headers, modules, items, attachments, programs, packages):
    from coursemill.operators.curriculum import assemble_course_docs
    return assemble_course_docs(headers, modules, items, attachments, programs, packages)


def summarize_batch(outcomes: DataFrame, asset_map: DataFrame) -> DataFrame:
    """Per package and for the whole batch: successful packages and asset outcomes."""
    ok = outcomes.select("package_id", F.when(F.col("status").isin("success", "success_with_warnings")
                                              | F.col("skipped"), 1).otherwise(0).cast("bigint").alias("ok"))
    a = asset_map.groupBy("package_id").agg(
        F.count_if(F.col("outcome") == "uploaded").alias("uploaded"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped"),
        F.count_if(F.col("outcome") == "failed").alias("failed"))
    per = ok.join(a, "package_id", "left").fillna(0, subset=["uploaded", "skipped", "failed"])
    total = per.agg(*[F.sum(c).cast("bigint").alias(c) for c in ["ok", "uploaded", "skipped", "failed"]]) \
        .select(F.lit(None).cast("string").alias("package_id"), "ok", "uploaded", "skipped", "failed")
    return per.select("package_id", "ok", "uploaded", "skipped", "failed").unionByName(total)


def read_workspace_table(spark: SparkSession, ws: str, name: str) -> DataFrame | None:
    """Union of one table over every completed batch of a workspace."""
    paths = [f"{ws}/batches/{b}/{name}" for b in list_dirs(spark, f"{ws}/batches")
             if complete(spark, f"{ws}/batches/{b}/{name}")]
    return spark.read.parquet(*paths) if paths else None
