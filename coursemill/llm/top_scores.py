"""Exact top-k search by inner product: a Voronoi join of queries and data.

Queries and data are grouped by their nearest pivot. For a query q near pivot p,
|q·y - p·y| <= |q - p| |y|. So sums over each group bound all its scores: from the
groups' summaries follows a score that every query of a group surely reaches k
times, and data whose upper bound is below it is not sent to that group. What
is sent meets the queries in blocks, and each block keeps its own k best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemill.llm.blocks import lists
from coursemill.llm.stages import keep

PIVOTS = 8
#: Queries and data rows of a block.
QUERY_BLOCK, DATA_BLOCK = 2048, 8192


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, data ids and scores of each query's k best rows; of equal scores the smaller id is better."""
    order = np.argsort(ids, kind="stable")
    data, ids = data[order], ids[order]
    found = []
    largest = float(np.abs(queries).max()) * float(np.abs(data).max()) * data.shape[1]
    exact = largest < 2**38  # then double precision holds scores and ranks without rounding
    kind = np.float64 if exact else np.int64
    turned = data.T.astype(kind)
    for start in range(0, len(queries), 256):
        own = query_ids[start: start + 256]
        scores = queries[start: start + 256].astype(kind) @ turned
        if exact:
            rank = scores - np.arange(len(ids)) / (len(ids) + 1)
            rank[own[:, None] == ids] = -np.inf
            best = np.argpartition(-rank, min(k, len(ids)) - 1, axis=1)[:, :k]
        else:
            best = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
        row = np.repeat(np.arange(len(own)), best.shape[1])
        at = best.ravel()
        other = own[row] != ids[at]
        found.append((own[row][other], ids[at][other], scores[row, at][other].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found))


def top_scores(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    ``vectors`` has ``vec_id`` and ``vector`` (array of long). Returns ``query_id, rank``
    (from 1), ``vec_id, score``; equal scores go by vec_id. A query with fewer other
    rows gets all. Rows with a null vec_id, null or empty vectors and vectors with null
    components take no part; vectors of different lengths have no product, so a query meets those of its own length.
    Queries that repeat a vec_id count once; no query meets rows with its own vec_id.
    """
    usable = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    points = keep(vectors.filter(usable).select(F.col("vec_id").cast("long").alias("id"), "vector",
                                                F.coalesce(is_query, F.lit(False)).alias("query")), "points")
    length = points.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score long"
    if length is None:
        return vectors.sparkSession.createDataFrame([], schema)
    usual = points.filter(F.size("vector") == length["n"])
    pivots = np.array([r["vector"] for r in usual.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()], float)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            own = np.stack(lists(pa.chunked_array([batch.column("vector")]))).astype(float)
            away = np.linalg.norm(own[:, None] - pivots, axis=2)
            cell = away.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell), pa.array(away.min(1)), pa.array(np.linalg.norm(own, axis=1))],
                [*batch.schema.names, "cell", "away", "norm"])

    # Each less usual length is a cell of its own, which only its own queries meet.
    others = points.filter(F.size("vector") != length["n"]).select(
        "*", (F.size("vector") + PIVOTS).cast("long").alias("cell"), F.lit(0.0).alias("away"), F.lit(0.0).alias("norm"))
    placed = keep(usual.mapInArrow(nearest, "id long, vector array<long>, query boolean, cell long, away double, norm double")
                  .unionByName(others), "cells")
    # One row for each pivot and each less usual length.
    cells = {r["cell"]: r for r in placed.groupBy("cell").agg(
        F.count("*").alias("n"), F.count_if("query").alias("queries"), F.max("away").alias("away"), F.max("norm").alias("norm"),
        F.max(F.when(F.col("query"), F.col("away"))).alias("query_away")).collect()}
    near_pivots = [i for i in cells if i < PIVOTS]
    slack = 1 + 1e-9
    sends = []  # query group, its blocks, data cell, blocks of all data sent to the group
    for i, group in cells.items():
        if not group["queries"]:
            continue
        query_blocks = -(-group["queries"] // QUERY_BLOCK)
        if i >= PIVOTS:
            sends.append((i, query_blocks, i, -(-group["n"] // DATA_BLOCK)))
            continue
        near = np.linalg.norm(pivots[i]) * slack
        bounds = {}
        for j in near_pivots:
            cell = cells[j]
            middle = float(pivots[i] @ pivots[j])
            spread = (group["query_away"] * cell["norm"] + near * cell["away"]) * slack
            bounds[j] = middle - spread, middle + spread
        reached, sure = 0, -np.inf
        for j in sorted(bounds, key=lambda j: -bounds[j][0]):
            reached += cells[j]["n"]
            if reached > k:  # one of them may be the query
                sure = bounds[j][0]
                break
        needed = [j for j in near_pivots if bounds[j][1] >= sure]
        blocks = -(-sum(cells[j]["n"] for j in needed) // DATA_BLOCK)
        sends += [(i, query_blocks, j, blocks) for j in needed]

    sent = vectors.sparkSession.createDataFrame(sends, "group long, query_blocks long, cell long, blocks long")
    data = (placed.join(F.broadcast(sent), "cell")  # at most PIVOTS * PIVOTS rows, and one for each less usual length
            .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
            .select("group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("query_blocks") - 1)).alias("query_block"),
                    "block", "id", "vector"))
    queries = (placed.filter("query").dropDuplicates(["id"])
               .join(F.broadcast(sent.select(F.col("group").alias("cell"), "query_blocks", "blocks").distinct()), "cell")
               .select(F.col("cell").alias("group"), F.pmod(F.xxhash64("id"), F.col("query_blocks")).alias("query_block"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
                       F.col("id").alias("query_id"), F.col("vector").alias("query_vector")))

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(left) or not len(right):
            return pa.table([pa.array([], pa.int64())] * 3, names)
        best = best_of_block(np.stack(lists(left.column("query_vector"))), left.column("query_id").to_numpy(),
                             np.stack(lists(right.column("vector"))), right.column("id").to_numpy(), k)
        return pa.table([pa.array(x) for x in best], names)

    keys = ["group", "query_block", "block"]
    best = queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(solve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
