"""Near-duplicate texts: a Jaccard join on word n-grams by MinHash banding.

Each text becomes the set of its runs of ``WORDS`` words. Equal sets are joined into
one class first. MinHash values, in bands whose number and width follow from the
wanted recall, bring similar sets into one group; within a group, the values of
all bands give an estimate, and pairs far below the threshold part again. The
sets that remain connected are then compared in full, in blocks, so every link
rests on whole n-gram sets and no pair of texts is ever a row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.llm.blocks import compare_in_groups, lists
from coursemill.llm.components import connected_components
from coursemill.llm.stages import keep

WORDS = 5
#: Chance that a pair just at the threshold meets in a band, and the most MinHash values for it.
RECALL, MOST_VALUES = 0.9999, 128

_random = np.random.default_rng(11)
_VALUE = _random.integers(1, 2**63, 256, np.uint64)
_VALUE[[9, 10, 11, 12, 13, 32]] = 0  # white space separates words
_PLACE = _random.integers(1, 2**63, 4096, np.uint64) | np.uint64(1)
_NTH = _random.integers(1, 2**63, WORDS, np.uint64) | np.uint64(1)
_FACTOR = _random.integers(1, 2**63, (2, MOST_VALUES, 1), np.uint64) | np.uint64(1)


def bands(threshold: float, recall: float = RECALL, most: int = MOST_VALUES) -> tuple[int, int]:
    """Number and width of the bands: the widest (most selective) ones that reach the recall."""
    for width in range(most, 0, -1):
        together = threshold ** width
        number = ceil(log(1 - recall) / log(1 - together)) if together < 1 else 1
        if number * width <= most:
            return number, width
    raise ValueError(f"{most} MinHash values can't reach a recall of {recall} at {threshold}")


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the different runs of ``WORDS`` words, in lower case; a
    shorter text is one run; a text without words has none."""
    codes = np.frombuffer((text or "").lower().encode(), np.uint8)
    inside = _VALUE[codes] != 0
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    codes = codes[inside]
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(codes)) - np.repeat(first, lengths)
    words = np.add.reduceat(_VALUE[codes] * _PLACE[place % len(_PLACE)], first)
    words ^= words >> np.uint64(31)
    n = max(1, len(words) - WORDS + 1)
    runs = np.zeros(n, np.uint64)
    for i, factor in enumerate(_NTH[: len(words)]):
        runs += words[i: i + n] * factor
    runs ^= runs >> np.uint64(29)
    return np.unique(runs * np.uint64(0x9E3779B97F4A7C15))


def minhash(runs: np.ndarray, values: int) -> np.ndarray:
    """The smallest value of the set under each of some hash functions."""
    least = np.full(values, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(runs), 1024):
        least = np.minimum(least, (runs[start: start + 1024] * _FACTOR[0, :values] + _FACTOR[1, :values]).min(1))
    return least


def _digest(runs: np.ndarray) -> bytes:
    return hashlib.blake2b(runs.tobytes(), digest_size=16).digest()


def jaccard(sets: list[np.ndarray]) -> np.ndarray:
    """Similarities of all pairs of some sorted sets."""
    sizes = np.array([len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = np.zeros((len(sets), len(sets)), np.float32)
    # Only values of two sets or more can be common.
    shared = count[column] > 1
    rank = np.cumsum(count > 1) - 1
    row, column = row[shared], rank[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(rank[-1]) + 1, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        marks = np.zeros((len(sets), min(4096, int(rank[-1]) + 1 - start)), np.float32)
        marks[row[a:b], column[a:b] - start] = 1
        common += marks @ marks.T
    return common / (sizes[:, None] + sizes - common)


def join_similar(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Links between documents (doc_id, text) whose n-gram sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per row of ``docs``: ``doc_id, n_links`` (other documents linked
    directly), ``class_id`` (the smallest doc_id that links reach) and ``kept`` (whether
    this is its own). Null texts and texts without words link with nothing. Rows with
    the same doc_id count as one document; if their texts differ, one of them stands for it.
    """
    number, width = bands(threshold)
    values = number * width
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mix = _NTH[np.arange(width) % WORDS] + np.arange(width, dtype=np.uint64) * np.uint64(2)
        for batch in batches:
            digests, signatures, keys = [], [], []
            for text in batch.column("text"):
                runs = shingles(text.as_py())
                least = minhash(runs, values)
                digests.append(_digest(runs) if len(runs) else None)
                signatures.append((least >> np.uint64(56)).astype(np.uint8).tobytes())
                keys.append(((least.reshape(number, width) * mix).sum(1) * np.uint64(number)
                             + np.arange(number, dtype=np.uint64)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "digest", "signature", "bands"])

    measured = keep(rows.mapInArrow(measure, "doc_id long, digest binary, signature binary, bands array<long>"), "minhash")

    # One class for each set; its smallest doc_id stands for it.
    of_doc = measured.filter("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("digest").alias("digest"))
    of_doc = keep(of_doc, "texts")
    classes = keep(of_doc.groupBy("digest").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")), "classes")
    sets = keep(measured.join(classes.select("digest", "id"), "digest").filter("doc_id = id")
                .dropDuplicates(["id"]).select("id", "signature", "bands"), "sets")

    chosen = sets.select("id", F.explode("bands").alias("group"))
    sizes = (chosen.groupBy("group").agg(F.count("*").alias("members"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"))
             .filter("members > 1").groupBy("members", "who").agg(F.min("group").alias("group"))  # each set of members once
             .select("group", "members"))
    sizes = keep(sizes, "groups")
    members = keep(chosen.join(sizes.select("group"), "group"), "members").join(sets.select("id", "signature"), "id")
    # Four standard deviations of the estimate below the threshold.
    enough = (threshold - 4 * sqrt(threshold * (1 - threshold) / values)) * values

    def alike(table: pa.Table) -> np.ndarray:
        marks = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(table), values)
        if len(marks) <= 32:
            return (marks[:, None] == marks).sum(2) >= enough
        equal = np.zeros((len(marks), len(marks)), np.uint8)
        for column in marks.T:
            equal += column[:, None] == column
        return equal >= enough

    near = compare_in_groups(members, sizes, alike).select(F.col("id").alias("a"), F.col("root").alias("b"))
    candidates = keep(connected_components(near).join(classes, "id"), "candidates")

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                runs = shingles(text.as_py())
                if _digest(runs) == batch.column("digest")[i].as_py():
                    one = batch.slice(i, 1)
                    yield pa.RecordBatch.from_arrays(
                        [one.column("component"), one.column("id"), one.column("copies"),
                         pa.array([runs.view(np.int64)], pa.list_(pa.int64()))], ["group", "id", "copies", "runs"])

    full = (rows.join(candidates.hint("merge"), F.col("doc_id") == F.col("id")).select("component", "id", "copies", "digest", "text")
            .mapInArrow(whole_sets, "group long, id long, copies long, runs array<long>"))
    if measured.count() > of_doc.count() + measured.filter("digest IS NULL").count():
        full = full.dropDuplicates(["id"])  # repeated rows
    found = keep(compare_in_groups(full, candidates.groupBy(F.col("component").alias("group")).agg(F.count("*").alias("members")),
                                   lambda table: jaccard(lists(table.column("runs"))) >= threshold - 1e-6, "copies"),
                 "text-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    result = (classes.join(links, "id", "left").join(components, "id", "left")
              .select("digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "id").alias("class_id")))
    by_doc = of_doc.join(result, "digest").select("doc_id", "n_links", "class_id")
    return (measured.select("doc_id").join(by_doc, "doc_id", "left")
            .select("doc_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("class_id", "doc_id").alias("class_id"))
            .withColumn("kept", F.col("class_id").eqNullSafe(F.col("doc_id"))))
