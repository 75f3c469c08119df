"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words in which words one period apart are equal,
that no neighbouring word extends. Two suffixes of a text that start one period
apart in a run share a long beginning, so runs follow from shared beginnings:

1. Suffixes are sorted by prefix doubling, many texts at a time, and neighbours in
   this order get the number of words that both begin with (LCP).
2. Neighbours are united by descending LCP, as Kruskal unites edges. Each class keeps
   its positions in the text in order.
3. Positions that become neighbours in a class, at a distance that their LCP covers,
   are one period apart. The first such pair of a run gives its start, length and period.

Texts without two equal stretches of the length that a run implies are done after a
hash of each stretch.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.llm.tokens import small_batches, spans

_ODD = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]


def find_runs(docs: DataFrame, min_length: int = 24, min_periods: int = 3) -> DataFrame:
    """The periodic runs of every text (doc_id, text), and the text without its repeats.

    Words are separated by ASCII white space and numbered from 0. A run has the smallest
    period that fits, at least ``min_length`` words and ``min_periods`` (two or more) periods.

    Returns one row per row: ``doc_id``, ``n_words``, ``runs`` (start, length, period; by
    start, then period) and ``collapsed``: the words, joined by spaces, without those that a
    run repeats after its first period. A null text has no words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [(text or b"").split() for text in batch.column("text").cast(pa.binary()).to_pylist()]
            lengths = np.array([len(words) for words in texts], np.int64)
            codes = np.fromiter((hash(word) for words in texts for word in words), np.int64, lengths.sum())
            found = [[] for _ in texts]
            for doc, own in _runs(codes.view(np.uint64), lengths, min_length, min_periods):
                found[doc].append(own)
            for doc, runs in enumerate(found):
                if runs:
                    runs.sort()
                    keep = np.ones(len(texts[doc]), bool)
                    for start, length, period in runs:
                        keep[start + period: start + length] = False
                    texts[doc] = [texts[doc][i] for i in np.flatnonzero(keep)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths),
                 pa.array([[dict(zip(("start", "length", "period"), r)) for r in runs] for runs in found],
                          pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))),
                 pa.array([b" ".join(words) for words in texts], pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])

    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
                             "runs array<struct<start: long, length: long, period: long>>, collapsed string"))


def _runs(words: np.ndarray, lengths: np.ndarray, min_length: int, min_periods: int) -> Iterator[tuple[int, tuple[int, int, int]]]:
    """Text number and (start, length, period) of all runs, from the words of all texts in a row."""
    # The first two periods of a run begin with all of it but one period in common.
    shared = max(1, min_length - min_length // min_periods)
    some = _with_repeats(words, lengths, shared)
    if not len(some):
        return
    first = (np.cumsum(lengths) - lengths)[some]
    lengths = lengths[some]
    words = words[spans(first, lengths)]
    first = np.cumsum(lengths) - lengths
    one, two, common = _common_beginnings(words, lengths, shared)
    order = np.argsort(-common, kind="stable")
    text = words.tolist()
    begins = set(first.tolist())
    for start, period, size in _seeds(zip(common[order].tolist(), one[order].tolist(), two[order].tolist())):
        length = size + period
        if length >= max(min_length, min_periods * period) and (start in begins or text[start - 1] != text[start + period - 1]):
            doc = int(np.searchsorted(first, start, "right")) - 1
            yield int(some[doc]), (start - int(first[doc]), length, period)


def _with_repeats(words: np.ndarray, lengths: np.ndarray, shared: int) -> np.ndarray:
    """Numbers of the texts in which a stretch of ``shared`` words occurs twice."""
    doc = np.repeat(np.arange(len(lengths)), lengths)
    codes, width = (words ^ doc.astype(np.uint64) * _ODD[2]) * _ODD[0], 1
    codes ^= codes >> np.uint64(32)
    while width < shared:
        # The last step overlaps, so that any width is reached.
        step = min(width, shared - width)
        codes = codes[:-step] * _ODD[0] + (codes[step:] ^ codes[step:] >> np.uint64(29)) * _ODD[1] if len(codes) > step else codes[:0]
        codes ^= codes >> np.uint64(32)
        width += step
    codes = codes[doc[: len(codes)] == doc[shared - 1:]] if len(codes) else codes
    inside = np.repeat(np.arange(len(lengths)), np.maximum(lengths - shared + 1, 0))
    ordered = np.sort(codes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.unique(inside[np.isin(codes, twice)]) if len(twice) else inside[:0]


def _common_beginnings(words: np.ndarray, lengths: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of neighbours among the sorted suffixes and how many words both begin with, if at least ``shared``."""
    n = len(words)
    end = np.repeat(np.cumsum(lengths), lengths)
    doc = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    # Suffixes of different texts have no word in common. The rank of a class is the place of its first member.
    key = words ^ doc * _ODD[2]
    active, rank, old = np.argsort(key, kind="stable"), np.zeros(n, np.int64), np.zeros(n, np.int64)
    key, levels = key[active], []
    while True:
        new = np.concatenate([[True], key[1:] != key[:-1]])
        place = np.flatnonzero(new)
        sizes = np.diff(np.append(place, len(active)))
        # ``old`` is where the class that is split now begins, less its place here.
        rank[active] = np.repeat(place, sizes) + old
        levels.append(rank.astype(np.int32 if n < 1 << 31 else np.int64))
        active = active[np.repeat(sizes > 1, sizes)]
        if not len(active):
            break
        width = 1 << len(levels) - 1
        after = active + width
        inside = after < end[active]
        following = np.where(inside, rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[active] * (n + 1) + following
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        own = rank[active]
        begin = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        old = np.repeat(own[begin] - begin, np.diff(np.append(begin, len(own))))
    suffixes = np.zeros(n, np.int64)
    suffixes[rank] = np.arange(n)
    one, two = suffixes[:-1], suffixes[1:]
    common = np.zeros(n - 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = one + common, two + common
        inside = (a < end[one]) & (b < end[two])
        equal = levels[level][np.minimum(a, n - 1)] == levels[level][np.minimum(b, n - 1)]
        common += (inside & equal).astype(np.int64) << level
    some = common >= shared
    return one[some], two[some], common[some]


def _seeds(edges: Iterator[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Pairs that become neighbours in a class and overlap: position, distance, words that both begin with.

    ``edges`` have the common words of two suffixes and their positions, from the most to the fewest words.
    """
    parent: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    following: dict[int, int | None] = {}

    def root(x: int) -> int:
        if x not in parent:
            parent[x], members[x], following[x] = x, [x], None
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for common, level in groupby(edges, itemgetter(0)):
        before: dict[int, int | None] = {}
        for _, one, two in level:
            small, large = root(one), root(two)
            if len(members[small]) > len(members[large]):
                small, large = large, small
            parent[small], own = large, members[large]
            for x in members.pop(small):
                at = bisect(own, x)
                if at:
                    before.setdefault(own[at - 1], following[own[at - 1]])
                    following[own[at - 1]] = x
                before.setdefault(x, following[x])
                following[x] = own[at] if at < len(own) else None
                own.insert(at, x)
        # Only neighbours that the whole level leaves side by side are one period apart.
        for x, last in before.items():
            now = following[x]
            if now is not None and now != last and now - x <= common:
                yield x, now - x, common
