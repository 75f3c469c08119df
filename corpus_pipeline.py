"""A training corpus from raw documents: filter, deduplicate, pseudonymize, mix and pack.

Each stage is a function of (spark, docs, folder) that works on all that the stage
before it kept; ``folder`` holds the corpus's other tables. All but the last
return the columns of ``docs``. Tables of ids that grow with the corpus are joined
by merge and never broadcast.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.llm.mixing import mix
from coursemill.llm.packing import pack, token_pieces
from coursemill.llm.quality import accept
from coursemill.llm.shingle_join import join_similar
from coursemill.llm.stages import keep
from coursemill.llm.surrogates import replace_personal_data


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return accept(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id, if any has one.

    Rows are told apart by a number of their own, so texts without a doc_id, or several under one,
    are compared like all others. Texts without words stay, once for each doc_id.
    """
    rows = keep(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    alike = join_similar(rows.select(F.col("_row").alias("doc_id"), "text"), 0.8).select(F.col("doc_id").alias("_row"), "class_id")
    repeated = F.col("doc_id").isNotNull() & ~F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    ids = rows.select("_row", "doc_id", F.when(repeated, F.col("doc_id")).alias("_wordless"))
    chosen = (alike.join(ids.hint("merge"), "_row")
              .groupBy("_wordless", F.when(F.col("_wordless").isNull(), F.col("class_id")).alias("_class"))
              .agg(F.min(F.struct(F.col("doc_id").isNull().alias("_none"), "doc_id", "_row"))["_row"].alias("_row")))
    return rows.join(keep(chosen.select("_row"), "kept").hint("merge"), "_row").select(*docs.columns)


def replace_personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with surrogates for personal data."""
    replaced = replace_personal_data(docs, key="corpus")
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else replaced


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix takes them: one and a half times the words, sources at 3, 1 and 2 in turn."""
    # A text without a doc_id is drawn by its own hash.
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))
    copies = keep(mix(keyed.select(F.col("_key").alias("doc_id"), "source", "text"), weights=[3, 1, 2], share=1.5)
                  .filter("copies > 0").groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"))
                  .agg(F.max("copies").alias("_copies")), "copies")
    return (keyed.join(copies.hint("merge"), (F.col("_key") == F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(*docs.columns))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(token_pieces(docs, tokenizer, end_id=0, capacity=2048), 2048)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", replace_personal),
    ("source mix", mix_by_source),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the corpus's documents; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
