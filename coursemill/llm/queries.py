"""The operators applied to the whole tables of a corpus folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.llm.licenses import find_licenses
from coursemill.llm.mixing import mix
from coursemill.llm.packing import pack, token_pieces
from coursemill.llm.quality import score_quality
from coursemill.llm.ranked_search import rank_documents
from coursemill.llm.sharding import shard
from coursemill.llm.shingle_join import join_similar
from coursemill.llm.surrogates import replace_personal_data
from coursemill.llm.token_files import token_digests
from coursemill.llm.top_scores import top_scores
from coursemill.llm.vector_dedup import link_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the corpus's token files."""
    return token_digests(_table(spark, folder, "documents"), _tokenizer(), end_id=2)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return pack(token_pieces(_table(spark, folder, "documents"), _tokenizer(), end_id=0, capacity=2048), 2048)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of one and a half times the corpus takes from every document."""
    return (mix(_table(spark, folder, "documents"), weights=[3, 1, 2], share=1.5)
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in 16 shards of nearly equal bytes."""
    return shard(_table(spark, folder, "documents"), 16).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    return score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every known licence text or notice in the documents."""
    return find_licenses(_table(spark, folder, "documents"))


def pseudonymize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates for personal data."""
    return replace_personal_data(_table(spark, folder, "documents"), key="corpus")


def deduplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings of the same label."""
    return link_vectors(_table(spark, folder, "embeddings"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest scores of every twentieth embedding with all others, over components in steps of 1/64."""
    step = F.transform("embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), None)
                       .otherwise(F.floor(x.cast("double") * 64)))
    return top_scores(_table(spark, folder, "embeddings").select("vec_id", step.alias("vector")),
                      F.col("vec_id") % 20 == 0, 20)


def join_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and classes of documents that share four fifths of their five-word runs."""
    return join_similar(_table(spark, folder, "documents"), 0.8)


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for every benchmark item."""
    return rank_documents(_table(spark, folder, "benchmark"), _table(spark, folder, "documents"), 10)
