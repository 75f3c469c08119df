"""A quality classifier: regularised quadratic discriminant over text statistics.

Each class of labelled documents is a Gaussian over transformed statistics of whole
texts. Its covariance is shrunk towards that of both classes and towards a
multiple of the identity. A score is the probability of the good class by the
difference of the two log-densities; the Cholesky factors that they need are
computed once. The moments of the classes are sums over all labelled rows that
Spark adds up, so training needs no sample.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.llm.stages import keep

STATISTICS = ("length", "upper", "punctuation", "digits", "space", "non_ascii", "word_length", "distinct_words",
              "most_common_word", "long_words", "line_length", "doubled_marks")
#: Shares of the pooled covariance and of the identity in that of a class.
TO_POOLED, TO_IDENTITY = 0.1, 0.02

_KIND = np.full(256, 5)  # 0 lower case, 1 upper case, 2 punctuation, 3 digit, 4 white space, 5 not ASCII
for _byte in range(128):
    _c = chr(_byte)
    _KIND[_byte] = 0 if _c.islower() else 1 if _c.isupper() else 3 if _c.isdigit() else 4 if _byte <= 32 else 2


def statistics(text: str | None) -> list[float]:
    """The statistics of a whole text; shares go through a square root, counts through a logarithm."""
    data = (text or "").encode()
    codes = np.frombuffer(data, np.uint8)
    kinds = np.bincount(_KIND[codes], minlength=6)
    n = len(data) + 1
    words = data.split()
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    counts = Counter(words)
    doubled = np.count_nonzero((codes[1:] == codes[:-1]) & (_KIND[codes[1:]] == 2))
    w = len(words) + 1
    return [np.log1p(n), *np.sqrt(kinds[1:6] / n), np.log1p(sizes.mean() if len(words) else 0),
            # Longer texts repeat more words; by this power, ordinary texts of all lengths are alike.
            np.log((len(counts) + 1) / w ** 0.85),
            np.sqrt(max(counts.values(), default=0) / w), np.sqrt(np.count_nonzero(sizes > 20) / w),
            np.log1p(n / (data.count(b"\n") + 1)), np.sqrt(doubled / w)]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``statistics`` (array of doubles) of every row."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([statistics(t.as_py()) for t in batch.column("text")], float).ravel()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1, dtype=np.int32) * len(STATISTICS), pa.array(found))],
                ["doc_id", "statistics"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(measure, "doc_id long, statistics array<double>"))


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log-densities' constant terms of the classes 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> Discriminant:
        """From the number of rows, the sums and the sums of products of each class.

        With fewer than two rows of a class there is nothing to tell the classes apart by: every score
        is then the share of class 1, or a half without any rows.
        """
        if (counts < 2).any():
            shares = (counts + 1e-9) / (counts + 1e-9).sum()
            return cls(np.zeros_like(sums), np.zeros_like(products), np.log(shares))
        means = sums / counts[:, None]
        scatter = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
        own, pooled = scatter / counts[:, None, None], scatter.sum(0) / counts.sum()
        identity = np.diag(np.diag(pooled) + 1e-6)
        covariances = (1 - TO_POOLED - TO_IDENTITY) * own + TO_POOLED * pooled + TO_IDENTITY * identity
        lower = np.linalg.cholesky(covariances)
        constants = np.log(counts / counts.sum()) - np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(1)
        return cls(means, np.linalg.inv(lower), constants)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1."""
        density = [c - 0.5 * np.square((rows - m) @ f.T).sum(1)
                   for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(measured: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit to the rows of ``measured`` that have a label 0 or 1 in ``labels`` (doc_id, label)."""
    d = len(STATISTICS)
    labels = labels.filter(F.col("label").isin(0, 1)).groupBy("doc_id").agg(F.max("label").alias("label"))
    x = [F.col("statistics")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    rows = {r["label"]: r for r in measured.join(labels, "doc_id").groupBy("label").agg(
        F.count("*").alias("n"), F.array(*map(F.sum, x)).alias("sums"),
        F.array(*(F.sum(x[i] * x[j]) for i, j in pairs)).alias("products")).collect()}
    counts, sums, products = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for k, row in rows.items():
        counts[k], sums[k] = row["n"], row["sums"]
        for (i, j), value in zip(pairs, row["products"]):
            products[k, i, j] = products[k, j, i] = value
    return Discriminant.fit(counts, sums, products)


def held_out(doc_id: Column) -> Column:
    """One document in five, by its id, is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def accept(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, judged where they are read.

    Texts and labels count as in ``score_quality``; rows without a doc_id are judged too.
    An empty table stays empty.
    """
    if docs.isEmpty():
        return docs
    model = fit_to_labels(text_statistics(docs), labels)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(t.as_py()) for t in batch.column("text")]).reshape(len(batch), -1)
            if len(rows):
                yield batch.filter(pa.array(model.score(rows) >= threshold))

    return docs.mapInArrow(choose, docs.schema)


def fit_to_labels(measured: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit to ``labels`` (doc_id, quality) but for held-out ids."""
    return fit(measured.filter(~held_out(F.col("doc_id"))), labels.select("doc_id", F.col("quality").alias("label")))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score the whole text of every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, quality) trains the classifier but for held-out ids. Returns
    ``doc_id, held_out, score, predicted``. A null text counts as empty and gets a
    score too; rows with the same doc_id are all scored. Labels that are null or
    for unknown documents are left out; of several for one document, the higher counts.
    Without two labelled documents of each class, every score is the share of class 1 among the labelled
    (a half if there are none).
    """
    measured = keep(text_statistics(docs), "statistics")
    if measured.isEmpty():
        return measured.select("doc_id", F.lit(False).alias("held_out"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    model = fit_to_labels(measured, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("statistics").flatten().to_numpy().reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(rows))], ["doc_id", "score"])

    return (measured.mapInArrow(score, "doc_id long, score double")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
