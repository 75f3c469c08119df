"""Runnable jobs: each function takes a Spark session and the folder of a corpus
(one Parquet dataset per table) and returns the job's result DataFrame.

These are the entry points a scheduler or notebook calls; the DataFrame-level
building blocks they compose live in ``coursemill.sources`` and
``coursemill.operators``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.operators import assets as AS
from coursemill.operators import catalog as CA
from coursemill.operators import checks as CH
from coursemill.operators import files as FI
from coursemill.operators import manifest as MA
from coursemill.operators import questions as QU
from coursemill.operators import runs as RU
from coursemill.operators.curriculum import doc_summary, reconcile_counts as _reconcile
from coursemill.operators.issues import rollup_issues as _rollup
from coursemill.plans import pre_audit as PA
from coursemill.sources import api as API
from coursemill.session import materialize, run_token, work_path
from coursemill.sources import archives as AR
from coursemill.sources import zip_archives as ZA
from coursemill.sources.tables import Corpus


def _c(spark: SparkSession, base: str) -> Corpus:
    return Corpus(spark, base)


# -- archives and listings ------------------------------------------------------------
def discover_packages(spark, base, prefix: str = "", name_filter: str | None = None) -> DataFrame:
    return AR.discover_packages(_c(spark, base).packages, prefix, name_filter)


def explode_archives(spark, base) -> DataFrame:
    return _c(spark, base).files


def scan_package_files(spark, base) -> DataFrame:
    return AR.scan_package_files(_c(spark, base).package_files)


def locate_package_roots(spark, base) -> DataFrame:
    return _c(spark, base).roots


def screen_archives(spark, base) -> DataFrame:
    c = _c(spark, base)
    return AR.screen_archives(c.packages, c.package_files)


def detect_formats(spark, base) -> DataFrame:
    c = _c(spark, base)
    return AR.detect_formats(c.packages, c.files)


def standardize_packages(spark, base) -> DataFrame:
    """Write a repaired archive of each package that a single folder wraps, and list its members.

    Archives lie in the workspace under ``archives``. ``written`` tells where each is, and
    ``issues`` which packages have none because some of their bytes did not land.
    """
    c = _c(spark, base)
    repaired = AR.standardize_packages(c.package_files, c.packages)
    ws = work_path(spark, "standardize", run_token(c.base))
    ZA.archive_issues(repaired).write.mode("overwrite").parquet(f"{ws}/issues")
    whole = repaired.join(spark.read.parquet(f"{ws}/issues").select("package_id"), "package_id", "left_anti")
    name = F.coalesce("fixed_name", F.concat("package_id", F.lit("_fixed.zip")))
    ZA.write_archives(whole.withColumn("archive", name), f"{ws}/archives").write.mode("overwrite").parquet(f"{ws}/written")
    return repaired.select("package_id", "rel_path", "size_bytes", "fixed_name")


# -- file audits ----------------------------------------------------------------------
def grade_assets(spark, base) -> DataFrame:
    return _c(spark, base).graded


def asset_audit(spark, base) -> DataFrame:
    return FI.asset_audit(_c(spark, base).graded)


def asset_breakdown(spark, base) -> DataFrame:
    return FI.asset_breakdown(_c(spark, base).package_files)


def structure_snapshot(spark, base) -> DataFrame:
    return FI.structure_snapshot(_c(spark, base).package_files)


def describe_files(spark, base) -> DataFrame:
    return FI.describe_files(AR.member_listing(_c(spark, base).package_files))


def fingerprint_content(spark, base, algorithm: str = "sha256") -> DataFrame:
    return FI.fingerprint_content(_c(spark, base).package_files, algorithm)


def find_missing_thumbnails(spark, base) -> DataFrame:
    return FI.find_missing_thumbnails(_c(spark, base).graded)


# -- manifests -------------------------------------------------------------------------
def validate_packages(spark, base) -> DataFrame:
    return _c(spark, base).shredded.validation


def extract_courses(spark, base) -> DataFrame:
    return _c(spark, base).shredded.courses


def extract_resources(spark, base) -> DataFrame:
    return _c(spark, base).shredded.resources


def extract_modules(spark, base) -> DataFrame:
    return _c(spark, base).shredded.modules


def extract_items(spark, base) -> DataFrame:
    return _c(spark, base).shredded.items


def type_items(spark, base) -> DataFrame:
    return _c(spark, base).shredded.typed_items.select(
        "package_id", "module_pos", "item_path", "content_type", "content_file")


def find_missing_files(spark, base) -> DataFrame:
    return _c(spark, base).shredded.missing


def find_orphan_files(spark, base) -> DataFrame:
    return _c(spark, base).shredded.orphans


def audit_modules(spark, base) -> DataFrame:
    c = _c(spark, base)
    return MA.audit_modules(c.manifests, c.roots)


def extract_cartridge_outline(spark, base) -> DataFrame:
    from coursemill.functions.text import utf8_text
    c = _c(spark, base)
    text = (AR.member_contents(c.package_files, F.lower("rel_path").rlike(r"\.(html|htm|xml)$"))
            .select("package_id", "rel_path", utf8_text("content").alias("text")))
    return MA.extract_cartridge_outline(c.manifests, c.shredded.resources, text)


# -- content ------------------------------------------------------------------------------
def extract_xml_pages(spark, base) -> DataFrame:
    return _c(spark, base).shredded.xml_pages.drop("rel_path")


def extract_html_pages(spark, base) -> DataFrame:
    return _c(spark, base).shredded.html_pages.drop("rel_path")


def extract_assignments(spark, base) -> DataFrame:
    return _c(spark, base).shredded.assignments


def extract_quizzes(spark, base) -> DataFrame:
    return _c(spark, base).shredded.quizzes.drop("folder", "show_correct_answers")


def extract_questions(spark, base) -> DataFrame:
    return _c(spark, base).shredded.questions


def extract_answers(spark, base) -> DataFrame:
    return _c(spark, base).shredded.answers


def mark_correct_answers(spark, base) -> DataFrame:
    return _c(spark, base).shredded.answers.select(
        "package_id", "quiz_id", "question_pos", "answer_pos", "weight")


def build_question_bank(spark, base) -> DataFrame:
    """The questions of all packages for the target's question bank; quizzes are also written as nested documents."""
    s = _c(spark, base).shredded
    bank = materialize(QU.build_question_bank(s.questions, s.answers))
    QU.quiz_documents(bank).write.json(work_path(spark, "question_bank", uuid.uuid4().hex, "quizzes"))
    return bank


def audit_quizzes(spark, base) -> DataFrame:
    """Quizzes that can't be graded as they are; broken questions and tasks for empty quizzes are written beside."""
    s = _c(spark, base).shredded
    faults = materialize(QU.question_faults(s.questions, s.answers))
    audited = materialize(QU.audit_quizzes(s.quizzes, faults))
    folder = work_path(spark, "quiz_audit", uuid.uuid4().hex)
    faults.filter(F.size("faults") > 0).write.json(f"{folder}/broken_questions")
    QU.quiz_tasks(audited).write.json(f"{folder}/manual_tasks")
    return audited


def extract_discussions(spark, base) -> DataFrame:
    return _c(spark, base).shredded.discussions


def extract_weblinks(spark, base) -> DataFrame:
    return _c(spark, base).shredded.weblinks


def extract_slide_decks(spark, base) -> DataFrame:
    return _c(spark, base).shredded.slides


def recover_orphan_pages(spark, base) -> DataFrame:
    return _c(spark, base).shredded.recovered


def rekey_pages(spark, base) -> DataFrame:
    return _c(spark, base).shredded.rekeyed


def union_pages(spark, base) -> DataFrame:
    return _c(spark, base).shredded.pages.select("package_id", "identifier", "origin", "title")


def count_content(spark, base) -> DataFrame:
    return _c(spark, base).shredded.counts


# -- curriculum ------------------------------------------------------------------------------
def build_course_records(spark, base) -> DataFrame:
    return _c(spark, base).shredded.headers.drop("source_course_id")


def build_curriculum_items(spark, base) -> DataFrame:
    return _c(spark, base).shredded.curriculum_items.select(
        "package_id", "module_pos", "item_pos", "title", "type", "content", "max_score", "time_limit", "attempts")


def assemble_course_docs(spark, base) -> DataFrame:
    return doc_summary(_c(spark, base).shredded.course_docs()).select(
        "package_id", "slug", "title", F.col("modules").cast("int"), F.col("items").cast("int"))


def reconcile_counts(spark, base) -> DataFrame:
    s = _c(spark, base).shredded
    return _reconcile(s.counts, s.course_docs(), s.questions)


def map_vocabularies(spark, base) -> DataFrame:
    return API.map_vocabularies(_c(spark, base).table("api_questions"))


def rollup_issues(spark, base) -> DataFrame:
    c = _c(spark, base)
    return _rollup(c.packages, c.shredded.issues)


# -- assets ------------------------------------------------------------------------------------
def resolve_local_assets(spark, base) -> DataFrame:
    c = _c(spark, base)
    return AS.resolve_local_assets(c.shredded.item_refs, c.files)


def attach_manifest_files(spark, base) -> DataFrame:
    c = _c(spark, base)
    s = c.shredded
    return AS.attach_manifest_files(s.resources, c.files, s.curriculum_items).drop("rel_path")


def asset_map(c: Corpus) -> DataFrame:
    s = c.shredded
    resolved = AS.resolve_local_assets(c.shredded.item_refs, c.files)
    attached = AS.attach_manifest_files(s.resources, c.files, s.curriculum_items)
    wanted = (resolved.filter("found").select("package_id", F.col("path").alias("rel_path"))
              .unionByName(attached.select("package_id", "rel_path")))
    return AS.publish_assets(wanted, AS.member_digests(c.package_files, wanted), s.headers)


def publish_assets(spark, base) -> DataFrame:
    return asset_map(_c(spark, base)).drop("listed_path")


def rewrite_asset_urls(spark, base) -> DataFrame:
    c = _c(spark, base)
    refs = c.shredded.item_refs
    resolved = AS.resolve_local_assets(refs, c.files)
    items, attachments = AS.rewrite_asset_urls(c.shredded.curriculum_items, refs, resolved, asset_map(c))
    counts = attachments.groupBy("package_id", "module_pos", "item_pos").agg(F.count(F.lit(1)).alias("attachments"))
    return (items.join(counts, ["package_id", "module_pos", "item_pos"], "left")
            .select("package_id", "module_pos", "item_pos", "content",
                    F.coalesce("attachments", F.lit(0)).alias("attachments")))


# -- catalog and jobs ------------------------------------------------------------------------------
def current_job_status(spark, base) -> DataFrame:
    return CA.current_job_status(_c(spark, base).job_events)


def find_seen_packages(spark, base) -> DataFrame:
    c = _c(spark, base)
    return CA.find_seen_packages(c.packages, c.job_events)


def resolve_programs(spark, base) -> DataFrame:
    c = _c(spark, base)
    return CA.resolve_programs(c.packages, c.course_catalog)


def resolve_catalog_packages(spark, base) -> DataFrame:
    return CA.resolve_catalog_packages(_c(spark, base).course_catalog)


def find_duplicate_courses(spark, base) -> DataFrame:
    c = _c(spark, base)
    return CA.find_duplicate_courses(c.packages, c.shredded.courses, c.course_docs,
                                     CA.resolve_programs(c.packages, c.course_catalog))


# -- post-ingestion checks -------------------------------------------------------------------------
def check_required_fields(spark, base) -> DataFrame:
    return CH.check_required_fields(_c(spark, base).course_docs)


def check_items(spark, base) -> DataFrame:
    return CH.check_items(_c(spark, base).course_docs).drop("title")


def check_metadata(spark, base) -> DataFrame:
    return CH.check_metadata(_c(spark, base).course_docs)


def verify_stored_assets(spark, base) -> DataFrame:
    c = _c(spark, base)
    return CH.verify_stored_assets(c.course_docs, c.store_listing)


def audit_courses(spark, base) -> DataFrame:
    c = _c(spark, base)
    return CH.audit_courses(c.course_docs, c.store_listing)


def course_verdicts(spark, base) -> DataFrame:
    c = _c(spark, base)
    return CH.course_verdicts(CH.audit_courses(c.course_docs, c.store_listing))


def rollup_module_status(spark, base) -> DataFrame:
    return CH.rollup_module_status(_c(spark, base).course_docs)


def mapping_coverage(spark, base) -> DataFrame:
    return CH.mapping_coverage(_c(spark, base).course_docs)


def build_manual_tasks(spark, base) -> DataFrame:
    c = _c(spark, base)
    return CH.build_manual_tasks(c.course_docs, c.store_listing)


def select_asset_refs(spark, base) -> DataFrame:
    return CH.select_asset_refs(_c(spark, base).course_docs)


def guard_document_size(spark, base) -> DataFrame:
    return CH.guard_document_size(_c(spark, base).course_docs)


def label_modules(spark, base) -> DataFrame:
    c = _c(spark, base)
    titles = (c.table("api_modules").select(F.col("name").alias("title"))
              .unionByName(CH.curriculum_modules(c.course_docs).select("title")))
    return CH.label_modules(titles)


def upsert_courses(spark, base) -> DataFrame:
    docs = _c(spark, base).course_docs
    return CH.upsert_courses(docs, docs).select("_id", "university", "slug", "title")


# -- pre-ingestion audit ----------------------------------------------------------------------------
def _pre(c: Corpus):
    mods = MA.audit_modules(c.manifests, c.roots)
    gaps = PA.find_structural_gaps(c.package_files, c.roots, c.manifests, mods, c.graded)
    covers = FI.find_missing_thumbnails(c.graded)
    return mods, gaps, covers


def find_structural_gaps(spark, base) -> DataFrame:
    return _pre(_c(spark, base))[1]


def audit_packages(spark, base) -> DataFrame:
    c = _c(spark, base)
    mods, gaps, covers = _pre(c)
    return PA.audit_packages(c.package_files, c.graded, gaps, covers, mods)


def summarize_corpus(spark, base) -> DataFrame:
    return PA.summarize_corpus(audit_packages(spark, base))


def inventory_packages(spark, base) -> DataFrame:
    c = _c(spark, base)
    s = c.shredded
    return PA.inventory_packages(c.files, c.manifests, s.missing, s.orphans)


# -- API snapshot ----------------------------------------------------------------------------------------
def load_api_snapshot(spark, base) -> DataFrame:
    c = _c(spark, base)
    return API.load_api_snapshot(c.table("api_courses"), c.table("api_modules"))


def normalize_api_pages(spark, base) -> DataFrame:
    c = _c(spark, base)
    return API.normalize_api_pages(c.table("api_wiki_pages"), c.table("api_courses"))


def normalize_api_assignments(spark, base) -> DataFrame:
    return API.normalize_api_assignments(_c(spark, base).table("api_assignments"))


def normalize_api_quizzes(spark, base) -> DataFrame:
    return API.normalize_api_quizzes(_c(spark, base).table("api_quizzes"))


def normalize_api_questions(spark, base) -> DataFrame:
    return API.normalize_api_questions(_c(spark, base).table("api_questions"))


def normalize_api_answers(spark, base) -> DataFrame:
    return API.normalize_api_answers(_c(spark, base).table("api_questions"))


def derive_catalog_keys(spark, base) -> DataFrame:
    c = _c(spark, base)
    titles = (c.table("api_courses").select(F.col("name").alias("title"))
              .unionByName(c.course_docs.select("title")))
    return API.derive_catalog_keys(titles)


def expand_filebase_tokens(spark, base, prefix: str = "../web_resources/") -> DataFrame:
    return API.expand_filebase_tokens(_c(spark, base).table("api_wiki_pages"), prefix)


def normalize_html(spark, base) -> DataFrame:
    return API.normalize_html(_c(spark, base).table("api_wiki_pages"))


def extract_plain_text(spark, base) -> DataFrame:
    return API.extract_plain_text(_c(spark, base).table("api_wiki_pages"))


def extract_link_table(spark, base) -> DataFrame:
    return API.extract_link_table(_c(spark, base).table("api_wiki_pages"))


def sanitize_content(spark, base) -> DataFrame:
    return API.sanitize_content(_c(spark, base).table("api_wiki_pages"))


def export_standalone_pages(spark, base) -> DataFrame:
    c = _c(spark, base)
    return API.export_standalone_pages(c.table("api_wiki_pages"), c.table("api_courses"))


# -- migration runs --------------------------------------------------------------------------------------
def package_history(spark, base) -> DataFrame:
    c = _c(spark, base)
    return RU.package_history(c.packages, c.table("migration_runs"))


def migration_progress(spark, base) -> DataFrame:
    c = _c(spark, base)
    return RU.migration_progress(c.packages, c.table("migration_runs"))


def check_asset_freshness(spark, base) -> DataFrame:
    c = _c(spark, base)
    return RU.check_asset_freshness(c.store_listing, c.table("asset_map"), c.table("migration_runs"))


# -- migration -------------------------------------------------------------------------------------------
def ingest_packages(spark, base) -> DataFrame:
    from coursemill.plans.ingest import ingest_packages as run
    return run(_c(spark, base))


def summarize_batch(spark, base) -> DataFrame:
    from coursemill.plans.ingest import ingest_packages as run, summarize_batch as summarize
    c = _c(spark, base)
    outcomes = run(c)
    ws = work_path(spark, "ingest", run_token(c.base))
    amap = spark.read.parquet(f"{ws}/asset_map")
    return summarize(outcomes, amap)


# -- streams ---------------------------------------------------------------------------------------------
def ingest_stream(spark, base) -> DataFrame:
    from coursemill.streaming.ingest import ingest_stream as run
    return run(_c(spark, base))


def job_status_stream(spark, base) -> DataFrame:
    from coursemill.streaming.job_status import job_status_stream as run
    return run(spark, f"{base.rstrip('/')}/job_events.parquet")


# -- reports, other sources, corpus utilities --------------------------------------------------------------
def write_reports(spark, base) -> DataFrame:
    from coursemill.plans.ingest import ingest_packages as run, read_workspace_table
    from coursemill.plans.reports import report_records, write_reports as write
    c = _c(spark, base)
    outcomes = run(c)
    ws = work_path(spark, "ingest", run_token(c.base))
    issues = read_workspace_table(spark, ws, "issues")
    records = report_records(audit_packages(spark, base), CH.audit_courses(c.course_docs, c.store_listing),
                             c.course_docs, c.store_listing, outcomes, issues)
    return write(records, work_path(spark, "reports", uuid.uuid4().hex))


def ingest_api_courses(spark, base) -> DataFrame:
    from coursemill.plans.api_ingest import ingest_api_courses as run
    c = _c(spark, base)
    return run(c.table, c.course_docs, work_path(spark, "api_ingest", run_token(c.base)))


def ingest_catalog_courses(spark, base) -> DataFrame:
    from coursemill.plans.ingest import ingest_packages as run
    c = _c(spark, base)
    resolved = CA.resolve_catalog_packages(c.course_catalog)
    keys = resolved.filter("ok").select("course_id", "object_key")
    # an archive key is the last seven parts of its URI
    matched = (c.packages.withColumn("object_key", F.substring_index("uri", "/", -7)).join(keys, "object_key")
               .select(*c.packages.columns, "course_id"))
    outcomes = run(Corpus.restricted(c, matched.drop("course_id")),
                   work_path(spark, "catalog_ingest", run_token(c.base)))
    return (resolved.join(matched.select("course_id", "package_id"), "course_id", "left")
            .join(outcomes, "package_id", "left")
            .select("course_id", "ok", "object_key", "reason", "package_id", "status", "slug"))


def load_native_export(spark, base) -> DataFrame:
    from coursemill.sources.native import load_native_export as run
    return run(_c(spark, base).package_files)


def union_questions(spark, base) -> DataFrame:
    """Questions of quizzes, and of the question groups and banks where the corpus has such tables."""
    c = _c(spark, base)
    return API.union_questions(c.table("api_questions"), c.table_if_landed("api_question_groups"),
                               c.table_if_landed("api_question_banks"))


def check_xml_conformance(spark, base, xsd_path: str | None = None) -> DataFrame:
    from coursemill.operators.conformance import COURSE_XSD, check_xml_conformance as run
    from coursemill.plans.storage import write_text
    if xsd_path is None:
        xsd_path = write_text(spark, work_path(spark, "xsd", run_token("course"), "course.xsd"), COURSE_XSD)
        return run(_c(spark, base).package_files, xsd_path, ignore_namespaces=True)
    return run(_c(spark, base).package_files, xsd_path)


def rewrite_internal_links(spark, base) -> DataFrame:
    from coursemill.operators.links import item_link_map, page_link_map, rewrite_internal_links as run
    c = _c(spark, base)
    pages = c.table("api_wiki_pages")
    targets = (page_link_map(API.normalize_api_pages(pages, c.table("api_courses")))
               .unionByName(item_link_map(c.table("api_modules"))))
    return run(pages.filter(F.col("body").isNotNull()), targets)


def mirror_remote_assets(spark, base, allowed_hosts=()) -> DataFrame:
    from coursemill.operators.links import mirror_remote_assets as run, remote_asset_urls
    from coursemill.functions.text import utf8_text
    c = _c(spark, base)
    html = (c.table("api_wiki_pages").select(F.col("body").alias("html"))
            .unionByName(AR.member_contents(c.package_files, F.lower("rel_path").rlike(r"\.html?$"))
                         .select(utf8_text("content").alias("html")))
            .filter(F.col("html").isNotNull()))
    return run(remote_asset_urls(html), work_path(spark, "mirror", run_token(c.base)), allowed_hosts)
