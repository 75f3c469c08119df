"""Re-hosting course assets: find references, resolve them to package members,
attach manifest files to items, publish under content-derived keys, and rewrite
the links.

Object keys are ``{course slug}/{first 12 hex of SHA-256}_{file name}``, so a
rerun, a retried task or a second package with the same bytes maps to the same
key and copies nothing new. Digests are computed where the bytes are read;
only the 64-character digest crosses a shuffle.
"""

from __future__ import annotations


import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.markup import link_table_udf
from coursemill.functions.text import attach_size_label, file_ext, file_name, file_stem, title_key
from coursemill.functions.vocab import MIME_TYPES, UPLOADABLE_EXTS, lookup
from coursemill.operators.checks import DEFAULT_CDN, asset_ref_filter
from coursemill.sources.api import expand_filebase_col
from coursemill.sources.archives import archive_wrappers
from coursemill.sources.store import ObjectStore, shared_uri

LOCAL_BASE = "web_resources/"


def item_refs(curriculum_items: DataFrame, cdn: str = DEFAULT_CDN) -> DataFrame:
    """Migratable references in item HTML (after file-base expansion):
    ``package_id, module_pos, item_pos, ord, tag, link, text, offset, length``."""
    it = (curriculum_items.select("package_id", "module_pos", "item_pos",
                                  expand_filebase_col(F.col("content"), LOCAL_BASE).alias("html"))
          .filter(F.col("html").isNotNull()))
    links = it.select("package_id", "module_pos", "item_pos", F.inline(link_table_udf("html")))
    return links.filter(asset_ref_filter(F.col("link"), cdn))


def local_path(link) -> F.Column:
    """Percent-decode (a ``+`` and a stray ``%`` stay as they are), cut at ``?``,
    drop leading slashes."""
    guarded = F.regexp_replace(F.regexp_replace(link, r"\+", "%2B"), r"%(?![0-9A-Fa-f]{2})", "%25")
    decoded = F.coalesce(F.try_url_decode(guarded), link)
    return F.regexp_replace(F.regexp_extract(decoded, r"^([^?]*)", 1), r"^/+", "")


def resolve_local_assets(refs: DataFrame, files: DataFrame) -> DataFrame:
    """Relative references resolved to package members:
    ``package_id, module_pos, item_pos, ord, path, found``."""
    local = refs.filter(~F.startswith("link", F.lit("http"))).withColumn("path", local_path(F.col("link")))
    present = files.select("package_id", F.col("rel_path").alias("path"), F.lit(True).alias("_found"))
    return (local.join(present, ["package_id", "path"], "left")
            .select("package_id", "module_pos", "item_pos", "ord", "path",
                    F.coalesce("_found", F.lit(False)).alias("found")))


def attach_manifest_files(resources: DataFrame, files: DataFrame, items: DataFrame) -> DataFrame:
    """Attach each uploadable manifest file to items: by id (tier 1), exact title
    key (2), title-key containment (3) or the course's first item (4).

    Returns ``package_id, resource_id, module_pos, item_pos, tier, name, size_label``
    (plus ``rel_path``). Every tier is an equi-join: tier 3's containment test
    joins on substrings of the keys (see ``_containment_matches``), so no package
    ever pairs all of its resources with all of its items.
    """
    res = (resources.filter(F.col("file_exists") & file_ext("href").isin(*UPLOADABLE_EXTS))
           .join(files.select("package_id", F.col("rel_path").alias("href"), "size_bytes"), ["package_id", "href"])
           .select("package_id", "resource_id", F.col("href").alias("rel_path"), "size_bytes",
                   title_key(file_stem("href")).alias("skey")))
    it = items.select("package_id", "module_pos", "item_pos", "item_id",
                      F.col("content_ref").alias("key"), title_key("title").alias("tkey"))
    # item id or content reference equals the resource id: two equi-joins, the
    # second without the pairs the first already holds
    by_id = res.join(it.withColumnRenamed("item_id", "resource_id"), ["package_id", "resource_id"])
    by_ref = (res.join(it.withColumnRenamed("key", "resource_id"), ["package_id", "resource_id"])
              .filter(~F.coalesce(F.col("item_id") == F.col("resource_id"), F.lit(False))))
    t1 = (by_id.select("package_id", "resource_id", "module_pos", "item_pos")
          .unionByName(by_ref.select("package_id", "resource_id", "module_pos", "item_pos"))
          .withColumn("tier", F.lit(1)))
    rest = res.join(t1.select("package_id", "resource_id").distinct(), ["package_id", "resource_id"], "left_anti")
    by_key = (it.filter(F.col("tkey") != "")
              .groupBy("package_id", F.col("tkey").alias("skey"))
              .agg(F.max(F.struct("module_pos", "item_pos")).alias("pos")))
    t2 = (rest.filter(F.col("skey") != "").join(by_key, ["package_id", "skey"])
          .select("package_id", "resource_id", F.col("pos.module_pos").alias("module_pos"),
                  F.col("pos.item_pos").alias("item_pos"), F.lit(2).alias("tier")))
    rest = rest.join(t2.select("package_id", "resource_id"), ["package_id", "resource_id"], "left_anti")
    keys = (it.filter(F.col("tkey") != "").groupBy("package_id", "tkey")
            .agg(F.min(F.struct("module_pos", "item_pos")).alias("pos")))
    t3 = (_containment_matches(rest.filter(F.col("skey") != ""), keys)
          .groupBy("package_id", "resource_id").agg(F.min("pos").alias("pos"))
          .select("package_id", "resource_id", F.col("pos.module_pos").alias("module_pos"),
                  F.col("pos.item_pos").alias("item_pos"), F.lit(3).alias("tier")))
    rest = rest.join(t3.select("package_id", "resource_id"), ["package_id", "resource_id"], "left_anti")
    first_item = it.groupBy("package_id").agg(F.min(F.struct("module_pos", "item_pos")).alias("pos"))
    t4 = (rest.join(first_item, "package_id")
          .select("package_id", "resource_id", F.col("pos.module_pos").alias("module_pos"),
                  F.col("pos.item_pos").alias("item_pos"), F.lit(4).alias("tier")))
    hits = t1.unionByName(t2).unionByName(t3).unionByName(t4)
    return (hits.join(res.select("package_id", "resource_id", "rel_path", "size_bytes"), ["package_id", "resource_id"])
            .select("package_id", "resource_id", "module_pos", "item_pos", "tier",
                    file_name("rel_path").alias("name"), attach_size_label("size_bytes").alias("size_label"),
                    "rel_path"))


def _occurring(texts: DataFrame, key: str, parts: DataFrame, part_key: str) -> DataFrame:
    """Join ``texts`` with the ``parts`` of their package whose key occurs inside theirs.

    From each place in a key, the pieces that are as long as some part's key are
    joined with the parts. So rows grow with the length of a key, not with its
    square, and none holds more than one piece for each length.
    """
    lengths = parts.groupBy("package_id").agg(F.collect_set(F.length(part_key)).alias("_lengths"))
    places = (texts.join(lengths, "package_id")
              .withColumn("_at", F.explode(F.sequence(F.lit(1), F.length(key))))
              .withColumn("_rest", F.col(key).substr(F.col("_at"), F.array_max("_lengths")))
              .drop(key, "_at"))
    pieces = F.transform(F.filter("_lengths", lambda n: n <= F.length("_rest")),
                         lambda n: F.col("_rest").substr(F.lit(1), n))
    return (places.withColumn(part_key, F.explode(pieces)).drop("_rest", "_lengths")
            .join(parts, ["package_id", part_key]).select("package_id", "resource_id", "pos"))


def _containment_matches(resources: DataFrame, keys: DataFrame) -> DataFrame:
    """(package_id, resource_id, pos) where a resource's key ``skey`` contains an
    item key ``tkey`` of the same package, or is contained in one. A match may repeat."""
    r = resources.select("package_id", "resource_id", "skey").distinct()
    return _occurring(r, "skey", keys, "tkey").unionByName(_occurring(keys, "tkey", r, "skey"))


def _uploadable(package_files: DataFrame) -> DataFrame:
    return package_files.filter(~F.col("is_dir") & F.col("content").isNotNull()
                                & F.lower("rel_path").rlike(r"\.(" + "|".join(UPLOADABLE_EXTS) + r")$"))


def member_digests(package_files: DataFrame, wanted: DataFrame) -> DataFrame:
    """SHA-256 of the bytes of the wanted (package_id, rel_path) members, rebased on
    the archive root. Hashing happens before the shuffle."""
    hashed = (_uploadable(package_files)
              .select("package_id", F.col("rel_path").alias("listed_path"), F.sha2("content", 256).alias("sha256")))
    wrappers = archive_wrappers(package_files.select("package_id", "rel_path"))
    rebased = (hashed.join(wrappers, "package_id", "left")
               .select("package_id", "listed_path", "sha256",
                       F.when(F.col("wrapper").isNotNull(), F.expr("substring(listed_path, length(wrapper) + 1)"))
                       .otherwise(F.col("listed_path")).alias("rel_path")))
    return (rebased.join(wanted.select("package_id", "rel_path").distinct(), ["package_id", "rel_path"])
            .groupBy("package_id", "rel_path").agg(F.min("sha256").alias("sha256"),
                                                   F.min("listed_path").alias("listed_path")))


def publish_assets(assets: DataFrame, digests: DataFrame, headers: DataFrame,
                   base_url: str = DEFAULT_CDN) -> DataFrame:
    """The asset map: ``package_id, rel_path, object_key, url, content_type, outcome``.
    ``assets`` lists (package_id, rel_path); only members with bytes are published."""
    a = (assets.select("package_id", "rel_path").distinct()
         .join(digests, ["package_id", "rel_path"])
         .join(headers.select("package_id", "slug"), "package_id"))
    key = F.concat(F.col("slug"), F.lit("/"), F.substring("sha256", 1, 12), F.lit("_"), file_name("rel_path"))
    a = a.withColumn("object_key", key)
    firsts = a.groupBy("object_key").agg(F.min(F.struct("package_id", "rel_path")).alias("_first"))
    ctype = F.coalesce(lookup(MIME_TYPES, file_ext("rel_path")), F.lit("application/octet-stream"))
    return (a.join(firsts, "object_key")
            .select("package_id", "rel_path", "object_key", F.concat(F.lit(base_url), F.col("object_key")).alias("url"),
                    ctype.alias("content_type"),
                    F.when((F.col("_first.package_id") == F.col("package_id"))
                           & (F.col("_first.rel_path") == F.col("rel_path")), F.lit("uploaded"))
                    .otherwise(F.lit("skipped")).alias("outcome"), "listed_path"))


def copy_assets(asset_map: DataFrame, package_files: DataFrame, store_dir: str) -> DataFrame:
    """Copy each uploaded asset's bytes to ``store_dir/object_key``, idempotently:
    an existing object is left alone, and a copy is written to a temporary name
    and renamed, so a retried task never leaves a partial object. Returns the
    asset map rows with ``copied`` (false when the object already existed)."""
    wanted = asset_map.filter(F.col("outcome") == "uploaded").select("package_id", "listed_path", "object_key")
    members = _uploadable(package_files) \
        .select("package_id", F.col("rel_path").alias("listed_path"), "content")
    # Only the bytes of assets to copy are de-duplicated, after the join.
    todo = members.join(wanted, ["package_id", "listed_path"]).dropDuplicates(["object_key"]).select("object_key", "content")

    store_dir = shared_uri(asset_map.sparkSession, store_dir)

    def copy(batches):
        store = ObjectStore(store_dir)
        for batch in batches:  # only the file being written is a Python object; the others stay Arrow data
            keys, contents = batch.column("object_key"), batch.column("content")
            copied = [store.put(key.as_py(), data.as_py()) for key, data in zip(keys, contents)]
            yield pa.RecordBatch.from_arrays([keys, pa.array(copied, pa.bool_())], ["object_key", "copied"])

    return todo.mapInArrow(copy, "object_key string, copied boolean")


def rewrite_asset_urls(curriculum_items: DataFrame, refs: DataFrame, resolved: DataFrame,
                       asset_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace migrated asset URLs in item HTML and add one attachment per migrated anchor.

    Returns ``(items with rewritten content, attachments)``. Edits are spliced right
    to left by character offset inside the JVM.
    """
    mapped = (resolved.filter("found")
              .join(asset_map.select("package_id", F.col("rel_path").alias("path"), "url"), ["package_id", "path"])
              .select("package_id", "module_pos", "item_pos", "ord", "url"))
    edits = (refs.join(mapped, ["package_id", "module_pos", "item_pos", "ord"])
             .select("package_id", "module_pos", "item_pos", "ord", "tag", "link", "text", "offset", "length", "url"))
    per_item = (edits.groupBy("package_id", "module_pos", "item_pos")
                .agg(F.sort_array(F.collect_list(F.struct("offset", "length", "url")), asc=False).alias("_e")))
    html = expand_filebase_col(F.col("content"), LOCAL_BASE)
    spliced = F.aggregate("_e", html, lambda acc, e: F.overlay(acc, e["url"], e["offset"] + 1, e["length"]))
    items = (curriculum_items.join(per_item, ["package_id", "module_pos", "item_pos"], "left")
             .withColumn("content", F.when(F.col("_e").isNotNull(), spliced).otherwise(F.col("content")))
             .drop("_e"))
    ext = F.upper(file_ext(F.regexp_extract("url", r"^([^?]*)", 1)))
    attachments = (edits.filter(F.col("tag") == "a")
                   .select("package_id", "module_pos", "item_pos", F.col("ord").alias("attachment_ord"),
                           F.coalesce(F.when(F.col("text") != "", F.col("text")),
                                      file_name(F.regexp_extract("url", r"^([^?]*)", 1))).alias("name"),
                           "url", F.lit("0MB").alias("size"),
                           F.when(ext != "", ext).otherwise(F.lit("FILE")).alias("type")))
    return items, attachments


def manifest_attachments(attached: DataFrame, asset_map: DataFrame) -> DataFrame:
    """Attachments from attach_manifest_files with their published URLs."""
    return (attached.join(asset_map.select("package_id", "rel_path", "url"), ["package_id", "rel_path"])
            .select("package_id", "module_pos", "item_pos",
                    (F.lit(1_000_000) + F.col("tier") * 10_000).alias("attachment_ord"),
                    "name", "url", F.col("size_label").alias("size"),
                    F.upper(file_ext("rel_path")).alias("type")))
