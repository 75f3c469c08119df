"""Jobs compared with DuckDB SQL that states the same result over the landed tables.

Runs on the smallest corpus and on the corpus of odd rows (nulls, repeated rows
and repeated keys) when that folder is present.
"""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pytest

from coursemill.operators import catalog, checks, files, runs
from coursemill.plans import jobs
from coursemill.sources import api, archives

CASES = {
    "fingerprint_content": files.FINGERPRINT_SHA256_SQL,
    "describe_files": files.DESCRIBE_FILES_SQL,
    "check_required_fields": checks.REQUIRED_FIELDS_SQL,
    "check_metadata": checks.METADATA_CHECKS_SQL,
    "verify_stored_assets": checks.STORED_ASSETS_SQL,
    "check_items": checks.ITEM_CHECKS_SQL,
    "audit_courses": checks.COURSE_AUDIT_SQL,
    "course_verdicts": checks.COURSE_VERDICTS_SQL,
    "mapping_coverage": checks.MAPPING_COVERAGE_SQL,
    "label_modules": checks.MODULE_LABELS_SQL,
    "rollup_module_status": checks.MODULE_STATUS_SQL,
    "upsert_courses": checks.SELF_UPSERT_SQL,
    "resolve_programs": catalog.PROGRAMS_SQL,
    "explode_archives": archives.EXPLODE_ARCHIVES_SQL,
    "scan_package_files": archives.SCAN_PACKAGE_FILES_SQL,
    "locate_package_roots": archives.PACKAGE_ROOTS_SQL,
    "screen_archives": archives.SCREEN_ARCHIVES_SQL,
    "detect_formats": archives.DETECT_FORMATS_SQL,
    "standardize_packages": archives.STANDARDIZE_PACKAGES_SQL,
    "grade_assets": files.GRADE_ASSETS_SQL,
    "asset_audit": files.ASSET_AUDIT_SQL,
    "asset_breakdown": files.ASSET_BREAKDOWN_SQL,
    "structure_snapshot": files.STRUCTURE_SNAPSHOT_SQL,
    "discover_packages": archives.DISCOVER_PACKAGES_SQL,
    "current_job_status": catalog.CURRENT_JOB_STATUS_SQL,
    "find_seen_packages": catalog.SEEN_PACKAGES_SQL,
    "resolve_catalog_packages": catalog.CATALOG_KEYS_SQL,
    "load_api_snapshot": api.API_OUTLINE_SQL,
    "normalize_api_pages": api.API_PAGES_SQL,
    "normalize_api_assignments": api.API_ASSIGNMENTS_SQL,
    "normalize_api_quizzes": api.API_QUIZZES_SQL,
    "normalize_api_questions": api.API_QUESTIONS_SQL,
    "normalize_api_answers": api.API_ANSWERS_SQL,
    "map_vocabularies": api.QUESTION_LABELS_SQL,
    "derive_catalog_keys": api.COURSE_KEYS_SQL,
    "export_standalone_pages": api.STANDALONE_PAGES_SQL,
    "package_history": runs.PACKAGE_HISTORY_SQL,
    "migration_progress": runs.MIGRATION_PROGRESS_SQL,
    "check_asset_freshness": runs.ASSET_FRESHNESS_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    return v


def _sorted(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((0, "") if x is None else (1, str(x)) for x in r))


def _corpora(data_dir):
    return [d for d in (os.path.join(data_dir, "sf0.001"), os.path.join(data_dir, "odd")) if os.path.isdir(d)]


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for corpus in _corpora(data_dir):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for path in glob.glob(os.path.join(corpus, "*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        cons[corpus] = con
    yield cons
    for con in cons.values():
        con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, duck, name):
    assert duck, "no corpus found under TEST_DATA_DIR"
    for corpus, con in duck.items():
        expected = _sorted(con.execute(CASES[name]).fetchall())
        got = _sorted(getattr(jobs, name)(spark, corpus).collect())
        assert got == expected, f"{name} differs on {os.path.basename(corpus)}"
