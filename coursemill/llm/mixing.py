"""Mix sources to target weights by Pareto order sampling.

Each source has a target number of words. A document of a source that wants r
times its words is taken floor(r) times for certain. Who is taken once more
depends on length: the chance of a last copy grows with the ``LENGTH_POWER``-th power of
a document's words, as longer texts give more context to learn from, and where it
would reach 1 this copy is certain too. The other documents are ranked by their random
odds divided by their own inclusion odds and taken in this order until the source
has the words it wants. The random odds come from a hash of ``doc_id``, so reruns agree.

No source is ordered as a whole: ranks are counted in ``RANK_RANGES`` ranges
first, and only documents in the range where a source reaches its target are
compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemill.llm.stages import keep

RANK_RANGES = 4096
#: By this power of a text's length, in steps of two times the words, its chance of one more copy grows.
LENGTH_POWER = 0.25
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Parts of a text between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """Targets of all sources: ``source, source_size, target``.

    Sources ordered by code point, null last, get the weights in turn and divide
    ``share`` times all words by weight. A target ends at ``most`` times its
    source's words; the rest goes to the other sources by weight. So target = min(most
    * size, level * weight) for one common level: sources in the order of the level
    at which they are full, it is the first level that no later source ends below.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row a source from here on.
    everywhere = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    full = F.col("source_size") * F.lit(float(most))
    ordered = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everywhere) * share - F.coalesce(F.sum("_full").over(before), F.lit(0.0)))
             / (F.sum("_weight").over(everywhere) - F.coalesce(F.sum("_weight").over(before), F.lit(0))))
    return (sources.withColumn("_weight", weight).withColumn("_full", full)
            .withColumn("_full_at", F.col("_full") / F.col("_weight"))
            .withColumn("_level", level)
            .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_level")))
                        .over(everywhere)["_level"])
            .select("source", "source_size",
                    F.least("_full", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_full"))).alias("target")))


def inclusion_odds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Certain copies and the chance of one more for each source and step of length.

    Returns ``_source, _step, source_size, target, _whole, _chance, _rest``; ``_rest`` are the words that the
    source still wants after all certain copies. Chances are min(1, level * weight) for one level of
    each source, found as in ``source_targets`` among its steps, of which there are at most 64.
    """
    steps = (sized.groupBy("source", length_step(F.col("size")).alias("_step")).agg(F.sum("size").alias("_words"))
             .withColumnRenamed("source", "_source"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.try_divide("target", "source_size"))).otherwise(0)
    weighted = (steps.join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("source")
                .withColumn("_whole", whole)
                .withColumn("_more", F.col("target") - F.col("_whole") * F.col("source_size"))
                .withColumn("_weight", F.pow(F.lit(2.0), F.col("_step") * LENGTH_POWER)))
    own = Window.partitionBy("_source")
    longest_first = own.orderBy(F.desc("_step"))
    longer = F.coalesce(F.sum("_words").over(longest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    from_here = F.sum(F.col("_words") * F.col("_weight")).over(longest_first.rowsBetween(0, Window.unboundedFollowing))
    level = F.try_divide(F.col("_more") - longer, from_here)
    chance = F.least(F.lit(1.0), F.coalesce(F.col("_level") * F.col("_weight"), F.lit(1.0)))
    return (weighted.withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_level") * F.col("_weight") <= 1, F.struct("_step", "_level")))
                        .over(own)["_level"])
            .withColumn("_chance", F.when(F.col("_more") > 0, chance).otherwise(0.0))
            .withColumn("_whole", F.col("_whole") + F.floor("_chance"))
            .withColumn("_chance", F.col("_chance") - F.floor("_chance"))
            .withColumn("_rest", F.col("target") - F.sum(F.col("_whole") * F.col("_words")).over(own))
            .select("_source", "_step", "source_size", "target", "_whole", "_chance", "_rest"))


def length_step(size: Column) -> Column:
    """How often a length can be halved."""
    return F.length(F.bin(size)) - 1


def mix(docs: DataFrame, weights: list[int], share: float, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies``.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; its other columns are not
    read. A null text has no words. Null sources form one source. Rows of one source
    with the same ``doc_id`` have the same rank and are taken together. Each
    source's words come as near to its target as the document at the border
    allows; no document is taken more than ``ceil(most)`` times.
    """
    sized = keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = keep(source_targets(sized, weights, share, most), "targets")
    wanted = keep(inclusion_odds(sized, targets), "odds")
    # 52 random bits: above 0, below 1.
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5) / float(1 << 52)
    odds = random / (1 - random) / (F.col("_chance") / (1 - F.col("_chance")))
    # odds / (1 + odds) has the same order and lies between 0 and 1.
    drawn = (sized.join(wanted, F.col("source").eqNullSafe(F.col("_source")) & (length_step(F.col("size")) == F.col("_step")))
             .withColumn("_rank", F.when(F.col("_chance") > 0, odds / (1 + odds)).otherwise(1.0))
             .withColumn("_range", F.least(F.floor(F.col("_rank") * RANK_RANGES), F.lit(RANK_RANGES - 1))))

    def border(rows: DataFrame, step: str) -> DataFrame:
        """For each source, the first step at which it has the words that it wants."""
        steps = rows.filter("_chance > 0").groupBy("_source", "_rest", step).agg(F.sum("size").alias("_words"))
        until = F.sum("_words").over(Window.partitionBy("_source").orderBy(step))
        return (steps.withColumn("_until", until).filter("_until >= _rest").groupBy("_source", "_rest")
                .agg(F.min(F.struct("_until", step, "_words")).alias("_at")))

    ranges = border(drawn, "_range").select(F.col("_source").alias("_of"), F.col("_at._range").alias("_border"),
                                            (F.col("_at._until") - F.col("_at._words")).alias("_before"))
    ranges = keep(ranges, "ranges")
    close = (drawn.join(ranges, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_range") == F.col("_border")))
             .withColumn("_rest", F.col("_rest") - F.col("_before")))
    cut = border(close, "_rank").select(
        F.col("_source").alias("_of"), F.col("_at._rank").alias("_cut"),
        # The document at the border is taken if the target is nearer with it than without it.
        (F.col("_at._until") - F.col("_rest") <= F.col("_rest") - F.col("_at._until") + F.col("_at._words"))
        .alias("_with"))
    more = ((F.col("_chance") > 0) & (F.col("_cut").isNull() | (F.col("_rank") < F.col("_cut"))
                                      | (F.col("_rank") == F.col("_cut")) & F.col("_with")))
    return (drawn.join(keep(cut, "cuts"), F.col("_source").eqNullSafe(F.col("_of")), "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("_whole") + more.cast("long")).alias("copies")))
