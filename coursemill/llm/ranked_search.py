"""Ranked lexical search with hashed max-sketches.

Every query is ranked against every document by a sum of term impacts (weight of
the term times its saturated frequency in the document, all whole numbers).
Most documents need no exact score. The impacts of a document are folded into
``WIDTH`` coordinates by a hash of the term, each holding the largest impact that
meets there. One matrix product looks all queries up in the sketches of many
documents and gives upper bounds of their scores. Documents are then scored exactly
from the highest bound down, until no bound reaches the lowest score still kept.

Texts are read once. What later steps need of them is written as blocks of term
numbers, and only terms of the queries have one.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.llm.stages import keep
from coursemill.llm.tokens import small_batches, spans

#: Coordinates of a sketch, and documents looked up in one matrix product.
WIDTH, DOCUMENTS = 4096, 1000
#: Query texts, and their bytes, that are looked up together; more are searched in several turns.
QUERIES, QUERY_BYTES = 2000, 1 << 20

#: A term is a run of ASCII letters and digits and of all characters beyond ASCII. Other bytes
#: become spaces, and A to Z lower case.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, in order and with repeats."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def rank_documents(queries: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each of the ``queries`` (item_id, text).

    With N documents that have a term, L terms in all of them, n in this one, tf
    occurrences of a term here and df documents with it, a term adds
    ``w * (1000000000 * tf div (1000 * tf + 8 * m))`` for each time that the query has it,
    where ``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and ``m = 25 + 75 * n * N div L``.

    Returns ``item_id, rank`` (from 1), ``doc_id, score``. Only documents with a score above
    0 are ranked; equal scores go by doc_id, null last. Null texts and those without terms
    find nothing and are not found. Rows that repeat an item_id or a doc_id stand for themselves.
    """
    asked = keep(queries.select("item_id", F.col("text").cast("string").alias("text")).filter("text IS NOT NULL"), "queries")
    texts = keep(asked.groupBy("text").agg(F.count("*").alias("items"))
                 .select("text", F.xxhash64("text").alias("query"), F.octet_length("text").alias("bytes")), "query-texts")
    number, size = texts.agg(F.count("*"), F.sum("bytes")).first()
    turns = max(1, math.ceil(number / QUERIES), math.ceil((size or 0) / QUERY_BYTES))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for turn in range(turns):
        # About QUERY_BYTES of texts at most come to the driver, whatever the number of queries.
        own = texts.filter(F.pmod("query", F.lit(turns)) == turn).select("text").toPandas()["text"].tolist()
        best = _search(own, rows, k)
        found = best if found is None else found.unionByName(best)
    return asked.join(found, "text").select("item_id", "rank", "doc_id", "score")


def _search(queries: list[str], docs: DataFrame, k: int) -> DataFrame:
    """The best documents for each text of a bounded list: ``text, rank, doc_id, score``."""
    spark = docs.sparkSession
    split = [terms(q) for q in queries]
    number = {term: i for i, term in enumerate(sorted({t for own in split for t in own}))}
    shared = spark.sparkContext.broadcast(number)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of documents: the terms each has of the queries' ones, and how often."""
        known = shared.value
        for batch in small_batches(batches):
            own = [terms(text) for text in batch.column("text").to_pylist()]
            n = np.array([len(words) for words in own], np.int64)
            at = np.fromiter((known.get(word, -1) for words in own for word in words), np.int64, n.sum())
            pairs = (np.repeat(np.arange(len(own)), n) * len(known) + at)[at >= 0]
            pairs, times = np.unique(pairs, return_counts=True)
            of_doc, term = np.divmod(pairs, max(1, len(known)))
            some = np.flatnonzero(n)
            lengths = np.bincount(of_doc, minlength=len(own))[some]
            ids = batch.column("doc_id").take(pa.array(some))
            yield pa.RecordBatch.from_pydict({
                "docs": pa.array([len(some)]), "words": pa.array([int(n.sum())]),
                "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), ids),
                **{name: pa.array([values.astype(np.int32).tobytes()], pa.binary()) for name, values in
                   (("n", n[some]), ("lengths", lengths), ("terms", term), ("times", times))}})

    blocks = keep(docs.mapInArrow(index, "docs long, words long, doc_ids array<long>, n binary, lengths binary, "
                                         "terms binary, times binary"), "term-blocks")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for own in batch.column("terms"):
                total += np.bincount(np.frombuffer(own.as_buffer(), np.int32), minlength=len(total))
        yield pa.RecordBatch.from_pydict({"term": np.flatnonzero(total), "df": total[total > 0]})

    everything = blocks.agg(F.sum("docs"), F.sum("words")).first()
    n_docs, n_words = (int(x or 0) for x in everything)
    # At most one row for each term of the queries comes to the driver.
    frequency = blocks.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df")).collect()
    weight = np.zeros(len(number), np.int64)
    for term, df in frequency:
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    asked = [np.unique(np.array([number[t] for t in own], np.int64), return_counts=True) for own in split]
    place = np.array([zlib.crc32(term) % WIDTH for term in number], np.int64)
    tables = spark.sparkContext.broadcast((weight, asked, place))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(*tables.value, k)
        for part in _joined(batches):
            ids, n, lengths, term, times = part
            middle = 25 + 75 * n * n_docs // max(1, n_words)
            impact = lookup.weight[term] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(middle, lengths)))
            lookup.add(ids, lengths, term, impact)
        yield lookup.best()

    best = blocks.select("doc_ids", "n", "lengths", "terms", "times").mapInArrow(search, "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(queries)), "query int, text string")
    return keep(best.join(names, "query").select("text", "rank", "doc_id", "score"), "ranked")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """The documents of several blocks at a time, about ``DOCUMENTS`` or those of one block."""
    waiting: list[tuple[np.ndarray, ...]] = []

    def together() -> tuple[np.ndarray, ...]:
        return tuple(np.concatenate(column) for column in zip(*waiting))

    for batch in batches:
        for row in range(len(batch)):
            ids = batch.column("doc_ids")[row].values
            ids = ids.fill_null(Lookup.NO_ID).to_numpy(zero_copy_only=False)
            waiting.append((ids, *(np.frombuffer(batch.column(c)[row].as_buffer(), np.int32).astype(np.int64)
                                   for c in ("n", "lengths", "terms", "times"))))
            if sum(len(w[0]) for w in waiting) >= DOCUMENTS:
                yield together()
                waiting = []
    if waiting:
        yield together()


class Lookup:
    """Keeps the best documents of each query while more are added."""

    #: Stands for a null doc_id, after all others.
    NO_ID = np.iinfo(np.int64).max

    def __init__(self, weight: np.ndarray, asked: list[tuple[np.ndarray, np.ndarray]], place: np.ndarray, k: int):
        # The terms of each query, and how often it has them.
        self.weight, self.asked, self.place, self.k = weight, asked, place, k
        self.by_place = np.zeros((WIDTH, len(asked)), np.float32)
        for i, (own, often) in enumerate(asked):
            np.add.at(self.by_place[:, i], place[own], often)
        self.ids = [np.zeros(0, np.int64) for _ in asked]
        self.scores = [np.zeros(0, np.int64) for _ in asked]
        self.least = np.ones(len(asked))  # the lowest score that would still be kept
        self.often = np.zeros(len(weight), np.int64)

    def bounds(self, lengths: np.ndarray, term: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """Upper bounds of the score of every document for every query."""
        sketch = np.zeros(len(lengths) * WIDTH, np.float32)
        np.maximum.at(sketch, np.repeat(np.arange(len(lengths)), lengths) * WIDTH + self.place[term], impact.astype(np.float32))
        # Single precision rounds; the margin is far above its error.
        return sketch.reshape(-1, WIDTH) @ self.by_place * 1.001

    def add(self, ids: np.ndarray, lengths: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Documents with their ids, numbers of terms, and the terms and impacts of one after the other."""
        for start in range(0, len(ids), DOCUMENTS):
            stop = start + DOCUMENTS
            a, b = lengths[:start].sum(), lengths[:stop].sum()
            self._add(ids[start:stop], lengths[start:stop], term[a:b], impact[a:b])

    def _add(self, ids: np.ndarray, lengths: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        bounds, first = self.bounds(lengths, term, impact), np.cumsum(lengths) - lengths
        for query in np.flatnonzero((bounds >= self.least).any(0)):
            own = bounds[:, query]
            order = np.flatnonzero(own >= self.least[query])
            order = order[np.argsort(-own[order], kind="stable")]
            own_terms, times = self.asked[query]
            self.often[own_terms] = times
            at, step = 0, 2 * self.k
            while at < len(order) and own[order[at]] >= self.least[query]:
                now = order[at: at + step]
                places = spans(first[now], lengths[now])
                until = np.concatenate([[0], np.cumsum(impact[places] * self.often[term[places]])])
                ends = np.cumsum(lengths[now])
                self._keep(query, ids[now], until[ends] - until[ends - lengths[now]])
                at, step = at + step, 2 * step
            self.often[own_terms] = 0

    def _keep(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        some = scores >= self.least[query]
        ids, scores = np.append(self.ids[query], ids[some]), np.append(self.scores[query], scores[some])
        best = np.lexsort((ids, -scores))[: self.k]
        self.ids[query], self.scores[query] = ids[best], scores[best]
        if len(best) == self.k:
            self.least[query] = scores[best[-1]]

    def best(self) -> pa.RecordBatch:
        query = np.repeat(np.arange(len(self.ids)), [len(i) for i in self.ids])
        ids, scores = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (self.ids, self.scores))
        return pa.RecordBatch.from_pydict({"query": query.astype(np.int32), "doc_id": pa.array(ids, mask=ids == self.NO_ID),
                                           "score": scores})
