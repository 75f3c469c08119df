"""Histogram sort of documents into shards of nearly equal size.

Documents are ordered by a 64-bit key. The driver looks for the keys that split
all bytes evenly: the cluster counts the exact bytes of each of ``FANOUT`` equal
ranges of keys, and then again within those ranges only in which a split is
still open, until every split is within the tolerance or at a single key. Then
all documents move once, to the place that the splits give them.

Each shard is cut into pieces of bounded size by more splits of the same kind,
so that no task sorts or numbers a whole shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemill.llm.stages import keep

#: Ranges counted at a time for each open split, as a power of two.
FANOUT_BITS = 8
PIECE_BYTES = 256 << 20


def content_key() -> Column:
    """A key that shuffles the corpus and keeps equal texts side by side: 40 bits from
    the text and 24 from ``doc_id``, by which even very many copies can be split."""
    low = F.lit((1 << 24) - 1)
    return F.xxhash64("text").bitwiseAND(F.bitwise_not(low)).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(low))


def find_splits(sizes: DataFrame, goals: list[float], tolerance: float) -> list[tuple[int, int, int]]:
    """For each goal, the key below which nearly so many bytes lie, with the exact bytes and rows below it.

    ``sizes`` has ``key`` (long) and ``size``. The driver gets at most 2 ** FANOUT_BITS
    sums for each goal at a time.
    """
    lowest = -(1 << 63)
    found: dict[int, tuple[int, int, int]] = {}
    # Open ranges: first key to (goals, bytes and rows below the range).
    open_ranges, bits = {lowest: (range(len(goals)), 0, 0)}, 64
    while open_ranges:
        prefix = F.shiftright("key", bits)
        rows = sizes if bits == 64 else sizes.filter(prefix.isin([k >> bits for k in open_ranges]))
        step = max(0, bits - FANOUT_BITS)
        counts = (rows.groupBy(F.shiftright("key", step).alias("at"))
                  .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).orderBy("at").collect())
        next_open: dict[int, tuple[list[int], int, int]] = {}
        for start, (own, size, n) in open_ranges.items():
            edges = [(start, size, n)]
            for r in counts:
                if bits == 64 or (r["at"] << step) >> bits == start >> bits:
                    size, n = size + r["bytes"], n + r["rows"]
                    edges[-1] = (r["at"] << step, *edges[-1][1:])
                    edges.append(((r["at"] + 1) << step, size, n))
            for goal in own:
                after = next((i for i, e in enumerate(edges) if e[1] >= goals[goal]), len(edges) - 1)
                around = edges[max(0, after - 1): after + 1]
                nearest = min(around, key=lambda e: abs(e[1] - goals[goal]))
                single = len(around) < 2 or around[1][2] - around[0][2] <= 1
                if single or step == 0 or abs(nearest[1] - goals[goal]) <= tolerance:
                    found[goal] = nearest
                else:
                    next_open.setdefault(around[0][0], ([], *around[0][1:]))[0].append(goal)
        open_ranges, bits = next_open, step
    return [found[i] for i in range(len(goals))]


def split_of(key: Column, splits: list[int]) -> Column:
    """How many of the sorted splits are at or below the key, found by bisection."""
    depth = len(splits).bit_length()
    bounds = F.lit([*splits, *[(1 << 63) - 1] * ((1 << depth) - len(splits))]) if splits else None
    at = F.lit(0)
    for bit in reversed(range(depth)):
        after = at + (1 << bit)
        at = F.when(F.element_at(bounds, after) <= key, after).otherwise(at)
    return at


def shard(docs: DataFrame, shards: int, key: Column | None = None, tolerance: float = 0.002,
          piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Add ``size`` (bytes of ``text`` and 1), ``shard`` and ``slot`` (place in the shard, from 0).

    Shards are as near to equal in bytes as ``tolerance`` (a part of a shard) asks and
    single documents allow. A null text has no bytes. Rows with equal keys stay in one
    shard; by the default key these are rows that agree in text and doc_id. Own
    columns with these names are replaced. An empty table stays empty.
    """
    keyed = (docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1)
             .withColumn("_key", content_key() if key is None else key))
    sizes = keep(keyed.select(F.col("_key").alias("key"), "size"), "sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    pieces = max(1, -(-total // (shards * piece_bytes)))
    splits = find_splits(sizes, [total * i / (shards * pieces) for i in range(1, shards * pieces)],
                         tolerance * total / (shards * pieces))
    # A split may meet the one before it; rows are then in the later piece.
    rows_before = [0, *(n for _, _, n in splits)]
    in_shard = [n - rows_before[i - i % pieces] for i, n in enumerate(rows_before)]
    placed = keyed.withColumn("_piece", split_of(F.col("_key"), [k for k, _, _ in splits]))
    place = F.row_number().over(Window.partitionBy("_piece").orderBy("_key", "doc_id")) - 1
    return (placed.withColumn("slot", place + F.element_at(F.lit(in_shard), F.col("_piece") + 1))
            .withColumn("slot", F.col("slot").cast("long"))
            .withColumn("shard", F.floor(F.col("_piece") / pieces).cast("int")).drop("_key", "_piece"))
