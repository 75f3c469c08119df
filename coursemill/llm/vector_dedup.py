"""Near-duplicate embeddings by spherical-cap filters.

The filters are directions of a structured random product code: after a random
rotation, a vector is cut into ``PARTS`` parts, and a filter takes one of ``CODES``
random directions for each. A vector belongs to all filters whose inner product
with it exceeds a threshold; they are listed by extending partial sums only while
they can still reach it. Vectors of one label that share a filter are compared
exactly. Two vectors with a cosine of 0.93 share many filters on average, so they
hardly ever miss each other. Equal vectors are one vector with a weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.llm.blocks import compare_in_groups, lists
from coursemill.llm.components import connected_components
from coursemill.llm.stages import keep

PARTS, CODES = 2, 128
#: Part of all filters that holds a vector at random.
SHARE = 0.0015
#: Independent product codes; a vector that few filters of one code hold has others.
TABLES = 3
#: Steps of a component; sums of products of such whole numbers are exact in any order.
STEPS = 1 << 20


class CapFilters:
    """The filters of one code for vectors of ``size`` components.

    They are equal on all executors, and a vector exceeds the same ones whatever
    rows it is computed with, so a task can find a vector's filters again.
    """

    def __init__(self, size: int, table: int):
        random = np.random.default_rng([size, table])
        self.first = table * CODES ** PARTS
        rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
        cuts = np.array_split(np.arange(size), min(PARTS, size))
        codes = [_unit(random.normal(size=(CODES, len(c)))) / np.sqrt(len(cuts)) for c in cuts]
        self.directions = [np.rint(rotation[:, c] @ code.T * STEPS) for c, code in zip(cuts, codes)]
        # Inner products with random vectors, as the filters have them, set the threshold.
        sample = np.rint(_unit(random.normal(size=(2000, size))) * STEPS)
        sums = sum(sample @ d[:, random.integers(0, CODES, 500)] for d in self.directions)
        self.threshold = np.quantile(sums, 1 - SHARE)

    def of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and filters of unit vectors, one entry for each filter that a vector exceeds."""
        whole = np.rint(vectors * STEPS)
        sums = [whole @ d for d in self.directions]
        best = np.array([p.max(1) for p in sums])
        row, chosen, total = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
        for part, own in enumerate(sums):
            still = best[part + 1:].sum(0)
            at, code = np.nonzero(total[:, None] + own[row] + still[row, None] >= self.threshold)
            total = total[at] + own[row[at], code]
            row, chosen = row[at], chosen[at] * CODES + code
        return row, chosen + self.first


_filters: dict[int, list[CapFilters]] = {}


def _filters_of(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and filters, of all codes, of unit vectors of one length."""
    size = vectors.shape[1]
    if size not in _filters:
        _filters[size] = [CapFilters(size, table) for table in range(TABLES)]
    found = [(start + row, chosen) for start, code in product(range(0, len(vectors), 500), _filters[size])
             for row, chosen in [code.of(vectors[start: start + 500])]]
    return np.concatenate([row for row, _ in found]), np.concatenate([chosen for _, chosen in found])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _stacked(vectors: list[np.ndarray]) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.stack(vectors).astype(np.float64)
    return _unit(rows / np.abs(rows).max(1, keepdims=True))  # so that squares stay finite


def link_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Links and components of ``vectors`` (vec_id, embedding, label).

    Vectors of the same label and length are linked if their cosine, in double
    precision, is at least ``threshold``. Returns ``vec_id, n_links, component_id, kept``
    for each row; ``kept`` marks the smallest id of a component. Vectors without a
    label, null or zero vectors and those with null or non-finite components link with
    nothing. Rows that repeat a vec_id count as one vector (the first by its components).
    """
    usable = ((F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull())
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), "label", "embedding")
    single = rows.filter(usable & F.col("id").isNotNull()).groupBy("id").agg(F.min(F.struct("embedding", "label")).alias("_v"))
    # Two hashes with different seeds tell vectors of a label apart; ``space`` tells what may be compared.
    single = keep(single.select("id", "_v.*").select(
        "id", "embedding", F.xxhash64("label", F.size("embedding")).alias("space"),
        F.xxhash64("label", "embedding").alias("same"), F.xxhash64(F.lit(1), "label", "embedding").alias("same_too")), "vectors")
    equal = keep(single.groupBy("same", "same_too").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "equal-vectors")
    distinct = keep(single.select("id", "embedding", "space").join(equal.select("id", "copies"), "id"), "different-vectors")

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = lists(pa.chunked_array([batch.column("embedding")]))
            sizes = np.array([len(v) for v in found])
            for size in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == size)
                for start in range(0, len(at), 2000):
                    now = at[start: start + 2000]
                    row, chosen = _filters_of(_stacked([found[i] for i in now]))
                    own = batch.select(["id", "space", "copies"]).take(pa.array(now[row]))
                    yield pa.RecordBatch.from_arrays([*own.columns, pa.array(chosen.astype(np.int32))],
                                                     ["id", "space", "copies", "filter"])

    # Vectors of one space that exceed a filter are a group.
    members = keep(distinct.mapInArrow(filters, "id long, space long, copies long, filter int")
                   .withColumn("group", F.xxhash64("space", "filter")), "filters")
    sizes = keep(members.groupBy("group").agg(F.count("*").alias("members")).filter("members > 1"), "groups")

    def linked(table: pa.Table) -> np.ndarray:
        vectors, links = lists(table.column("embedding")), np.zeros((len(table), len(table)), bool)
        keys = np.stack([table.column("space").to_numpy(), table.column("filter").to_numpy()])
        # Should two groups have one hash, they are still compared apart.
        for space, here in np.unique(keys, axis=1).T:
            at = np.flatnonzero((keys[0] == space) & (keys[1] == here))
            own = _stacked([vectors[i] for i in at])
            near = own @ own.T >= threshold
            np.fill_diagonal(near, False)
            some = np.flatnonzero(near.any(1))
            if len(some):
                # Two vectors that share several filters count in the first of them.
                row, chosen = _filters_of(own[some])
                before = chosen < here
                filters, column = np.unique(chosen[before], return_inverse=True)
                marks = np.zeros((len(some), len(filters)), np.float32)
                marks[row[before], column] = 1
                links[np.ix_(at[some], at[some])] = near[np.ix_(some, some)] & (marks @ marks.T == 0)
        return links

    found = keep(compare_in_groups(members, sizes, linked, "copies", contents=distinct.select("id", "embedding")), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    of_equal = keep(equal.join(counts, "id", "left").join(components, "id", "left").select(
        "same", "same_too", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "linked-vectors")
    of_vector = single.select("id", "same", "same_too").join(of_equal, ["same", "same_too"]).select("id", "n_links", "component_id")
    return (rows.select("id").join(of_vector, "id", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"),
                    F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept")))
