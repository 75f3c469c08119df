"""Manifest shredding: course headers, resources, modules, the item tree and the
file-reference checks that hang off them.

Each ``imsmanifest.xml`` is parsed once, on the executor holding it, into a
header, a flat list of organization nodes (with their sibling-position paths)
and a list of resources. Everything after that (unwrapping, typing, joins to
the member listing, numbering) is Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.markup import parse_manifest_udf
from coursemill.functions.text import file_ext, file_name
from coursemill.operators.issues import issue
from coursemill.operators.ordering import number_within
from coursemill.sources.archives import member_contents

MANIFEST = "imsmanifest.xml"


def parse_manifests(package_files: DataFrame) -> DataFrame:
    """Every manifest member parsed: ``package_id, rel_path (rebased), listed_path, m``."""
    members = member_contents(package_files, F.endswith("rel_path", F.lit(MANIFEST)))
    return (members.filter(file_name("rel_path") == MANIFEST)
            .select("package_id", "rel_path", "listed_path",
                    parse_manifest_udf("content").alias("m")))


def root_manifests(manifests: DataFrame) -> DataFrame:
    """The manifest at the archive root of each package (parsed or not)."""
    return manifests.filter(F.col("rel_path") == MANIFEST)


def good_manifests(manifests: DataFrame) -> DataFrame:
    return root_manifests(manifests).filter(F.col("m.ok"))


def manifest_issues(manifests: DataFrame) -> DataFrame:
    """A critical issue per root manifest that does not parse."""
    bad = root_manifests(manifests).filter(~F.col("m.ok"))
    return issue(bad, "shred", "critical", "MANIFEST_PARSE_ERROR",
                 F.concat(F.lit("Manifest does not parse: "), F.coalesce("m.error", F.lit(""))),
                 F.col("rel_path"))


def extract_courses(manifests: DataFrame) -> DataFrame:
    """One course header per parseable root manifest: ``package_id, source_course_id, title``."""
    return good_manifests(manifests).select(
        "package_id",
        F.coalesce(F.col("m.identifier"), F.lit("unknown")).alias("source_course_id"),
        F.coalesce(F.col("m.title"), F.lit("Untitled Course")).alias("title"))


def _resource_rows(manifests: DataFrame) -> DataFrame:
    return (good_manifests(manifests)
            .select("package_id", F.inline("m.resources")))


def extract_resources(manifests: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct non-empty resource ids; the last occurrence's fields at the first one's position."""
    rows = _resource_rows(manifests).filter(F.col("identifier") != "")
    dedup = (rows.groupBy("package_id", F.col("identifier").alias("resource_id"))
             .agg(F.min("ord").alias("resource_ord"),
                  F.max_by(F.struct("type", "href", "file_hrefs"), "ord").alias("last")))
    exists = files.select("package_id", F.col("rel_path").alias("href"),
                          F.lit(True).alias("file_exists"))
    return (dedup.select("package_id", "resource_id", F.col("resource_ord").cast("int"),
                         F.col("last.type").alias("type"), F.col("last.href").alias("href"),
                         F.col("last.file_hrefs").alias("file_hrefs"))
            .join(exists, ["package_id", "href"], "left")
            .select("package_id", "resource_id", "resource_ord", "type", "href", "file_hrefs",
                    F.coalesce("file_exists", F.lit(False)).alias("file_exists")))


def _nodes(manifests: DataFrame, unwrap: str) -> DataFrame:
    """Nodes of the first organization with ``k`` = number of wrapper levels removed."""
    m = good_manifests(manifests)
    if unwrap == "any":
        k = F.when(F.col("m.unwrap_any"), 1).otherwise(0)
    elif unwrap == "untitled":
        k = F.when(F.col("m.unwrap_untitled"), 1).otherwise(0)
    else:
        k = F.lit(0)
    return (m.select("package_id", k.alias("k"), F.inline("m.nodes"))
            .filter(F.col("org_pos") == 0)
            .filter((F.col("k") == 0) | (F.element_at("path", 1) == 0)))


def extract_modules(manifests: DataFrame, unwrap: str = "any") -> DataFrame:
    """Top-level items of the first organization: ``package_id, module_pos, module_id, title``."""
    n = _nodes(manifests, unwrap)
    return (n.filter(F.size("path") == F.col("k") + 1)
            .select("package_id",
                    F.element_at("path", F.col("k") + 1).alias("module_pos"),
                    F.col("identifier").alias("module_id"),
                    F.coalesce("title", F.lit("Untitled Module")).alias("title")))


def module_issues(manifests: DataFrame) -> DataFrame:
    """A warning per parseable manifest without an organization."""
    none = good_manifests(manifests).filter(~F.col("m.has_org"))
    return issue(none, "shred", "warning", "NO_ORGANIZATION",
                 F.lit("Manifest has no organization"), F.col("rel_path"))


def extract_items(manifests: DataFrame, unwrap: str = "any") -> DataFrame:
    """Items below each module at any depth:
    ``package_id, module_pos, item_path, item_id, title, content_ref``."""
    n = _nodes(manifests, unwrap)
    return (n.filter(F.size("path") > F.col("k") + 1)
            .select("package_id",
                    F.element_at("path", F.col("k") + 1).alias("module_pos"),
                    F.expr("slice(path, k + 2, size(path) - k - 1)").alias("item_path"),
                    F.col("identifier").alias("item_id"),
                    F.coalesce("title", F.lit("Untitled Item")).alias("title"),
                    F.col("identifierref").alias("content_ref")))


def content_type_of(rtype) -> F.Column:
    """Item content type from a resource type string (first match wins)."""
    t = F.lower(rtype)
    return (F.when(F.contains(t, F.lit("assessment")), F.lit("quiz"))
            .when(F.contains(t, F.lit("assignment")), F.lit("assignment"))
            .when(F.contains(t, F.lit("webcontent")), F.lit("page"))
            .when(F.contains(t, F.lit("discussion")) | F.contains(t, F.lit("imsdt")), F.lit("discussion"))
            .when(F.contains(t, F.lit("weblink")) | F.contains(t, F.lit("imswl")), F.lit("weblink"))
            .when(F.contains(t, F.lit("associatedcontent")), F.lit("assignment")))


def type_items(items: DataFrame, resources: DataFrame) -> DataFrame:
    """Items with ``content_type`` and ``content_file`` from the referenced resource."""
    r = resources.select("package_id", F.col("resource_id").alias("content_ref"),
                         F.col("type").alias("_rtype"), F.col("href").alias("content_file"))
    return (items.join(r, ["package_id", "content_ref"], "left")
            .withColumn("content_type", content_type_of(F.col("_rtype")))
            .drop("_rtype"))


def _all_refs(manifests: DataFrame) -> DataFrame:
    """Every resource href and nested file href in document order, before de-duplication."""
    rows = _resource_rows(manifests)
    hrefs = rows.select("package_id", "ord", F.lit(0).alias("sub"), F.col("href").alias("ref"),
                        F.col("identifier").alias("resource_id"))
    nested = rows.select("package_id", "ord", F.col("identifier").alias("resource_id"),
                         F.posexplode("file_hrefs").alias("i", "ref")) \
        .select("package_id", "ord", (F.col("i") + 1).alias("sub"), "ref", "resource_id")
    return hrefs.unionByName(nested).filter(F.col("ref").isNotNull() & (F.col("ref") != ""))


def find_missing_files(manifests: DataFrame, files: DataFrame) -> DataFrame:
    """Each href occurrence that names no member: ``package_id, occ, href, resource_id``."""
    present = files.select("package_id", F.col("rel_path").alias("ref"))
    missing = _all_refs(manifests).join(present, ["package_id", "ref"], "left_anti")
    return (number_within(missing, ["package_id"], [F.col("ord"), F.col("sub")], "occ")
            .select("package_id", "occ", F.col("ref").alias("href"), "resource_id"))


def missing_file_issues(missing: DataFrame) -> DataFrame:
    return issue(missing, "validate", "warning", "MISSING_FILE",
                 F.concat(F.lit("Referenced file not found: "), F.col("href")), F.col("href"))


# Member names that are never orphans wherever they sit.
ORPHAN_IGNORED_NAMES = ["imsmanifest.xml", "course_settings.xml", "module_meta.xml",
                        "assignment_settings.xml", "syllabus.html"]


def find_orphan_files(manifests: DataFrame, files: DataFrame) -> DataFrame:
    """Members no resource references: ``package_id, rel_path, ext``."""
    refs = _all_refs(manifests).select("package_id", F.col("ref").alias("rel_path")).distinct()
    return (files.select("package_id", "rel_path")
            .filter(~file_name("rel_path").isin(*ORPHAN_IGNORED_NAMES))
            .filter(~F.contains("rel_path", F.lit("tutor_lms_output")))
            .join(refs, ["package_id", "rel_path"], "left_anti")
            .withColumn("ext", file_ext("rel_path")))


def orphan_issues(orphans: DataFrame) -> DataFrame:
    return issue(orphans, "validate", "info", "ORPHANED_FILE",
                 F.concat(F.lit("File not referenced by the manifest: "), F.col("rel_path")),
                 F.col("rel_path"))


def audit_modules(manifests: DataFrame, roots: DataFrame) -> DataFrame:
    """Direct-child counts of every top-level item in every organization of the
    manifest at the audit root, without unwrapping."""
    path = F.when(F.col("root") == "", F.lit(MANIFEST)).otherwise(F.concat("root", F.lit("/" + MANIFEST)))
    at_root = roots.select("package_id", path.alias("listed_path"))
    m = (manifests.join(at_root, ["package_id", "listed_path"])
         .filter(F.col("m.ok"))
         .select("package_id", F.inline("m.nodes"))
         .filter(F.size("path") == 1))
    return m.select("package_id", "org_pos", F.element_at("path", 1).alias("module_pos"),
                    F.coalesce("title", "identifier").alias("title"),
                    F.col("n_children").cast("bigint").alias("children"),
                    F.when(F.col("n_children") > 0, F.lit("pass")).otherwise(F.lit("warn")).alias("status"))


def validate_packages(packages: DataFrame, package_files: DataFrame, manifests: DataFrame,
                      files: DataFrame) -> DataFrame:
    """Members present, root manifest present, well-formed, root element a manifest.
    Returns ``package_id, passed, failed_check``."""
    members = package_files.groupBy("package_id").agg(F.lit(True).alias("has_members"))
    exists = (files.filter(F.col("rel_path") == MANIFEST)
              .select("package_id", F.lit(True).alias("manifest_exists")).distinct())
    parsed = root_manifests(manifests).select(
        "package_id", F.col("m.ok").alias("well_formed"),
        F.endswith(F.coalesce("m.root_name", F.lit("")), F.lit("manifest")).alias("manifest_root"))
    p = (packages.select("package_id")
         .join(members, "package_id", "left")
         .join(exists, "package_id", "left")
         .join(parsed, "package_id", "left"))
    failed = (F.when(F.col("has_members").isNull(), F.lit("has_members"))
              .when(F.col("manifest_exists").isNull(), F.lit("manifest_exists"))
              .when(~F.coalesce("well_formed", F.lit(False)), F.lit("well_formed"))
              .when(~F.coalesce("manifest_root", F.lit(False)), F.lit("manifest_root")))
    return p.select("package_id", failed.isNull().alias("passed"), failed.alias("failed_check"))


def validation_issues(validation: DataFrame) -> DataFrame:
    """A critical issue for each package that validation stops."""
    stopped = validation.filter(~F.col("passed"))
    return issue(stopped, "validate", "critical", "VALIDATION_FAILED",
                 F.concat(F.lit("Package failed check: "), F.col("failed_check")))


def extract_cartridge_outline(manifests: DataFrame, resources: DataFrame,
                              contents: DataFrame) -> DataFrame:
    """Light outline: only an untitled sole root is unwrapped, items without a
    resource are dropped, lessons carry the raw text of their .html/.htm/.xml file."""
    items = extract_items(manifests, unwrap="untitled")
    r = resources.select("package_id", F.col("resource_id").alias("content_ref"),
                         F.col("type").alias("_rtype"), F.col("href").alias("_href"))
    t = F.lower("_rtype")
    itype = (F.when(F.contains(t, F.lit("assessment")), F.lit("Quiz"))
             .when(F.contains(t, F.lit("assignment")), F.lit("Assignment"))
             .when(F.contains(t, F.lit("discussion")), F.lit("Discussion"))
             .otherwise(F.lit("Lesson")))
    typed = items.join(r, ["package_id", "content_ref"]).withColumn("item_type", itype)
    text = contents.select("package_id", F.col("rel_path").alias("_href"), F.col("text").alias("_text"))
    wants = (F.col("item_type") == "Lesson") & F.lower("_href").rlike(r"\.(html|htm|xml)$")
    return (typed.join(text, ["package_id", "_href"], "left")
            .select("package_id", "module_pos", "item_path", "item_id", "item_type",
                    F.when(wants, F.coalesce("_text", F.lit(""))).otherwise(F.lit("")).alias("content")))
