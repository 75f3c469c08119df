"""Ranked lexical search against scores of all documents, term by term."""

import math
import random
import re
from collections import Counter

import pytest

from coursemill.llm import ranked_search
from coursemill.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, QUERIES = "doc_id long, text string, score string", "item_id long, text string, rank string"


def plain_ranking(queries, docs, k):
    def split(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]

    counts = [(i, Counter(split(text))) for i, text, *_ in docs if split(text)]
    n_docs, words = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    result = []
    for item, text, *_ in queries:
        scored = []
        for i, c in counts:
            m = 100 - 75 + 75 * c.total() * n_docs // words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in split(text) if c[t])
            if score > 0:
                scored.append((-score, i))
        result += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(result)


@pytest.mark.parametrize("query_bytes", [4 << 20, 300])
def test_ranking_matches_scores_of_all_documents(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    pick = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Été", "ÉTÉ", "naïve", "日本語", "A1", "a1"]
    text = lambda n: " ".join(pick.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(pick.randint(1, 60)), "") for i in range(400)]
    docs += [(500 + i, docs[7][1], "") for i in range(30)]  # ties
    docs += [(600, None, ""), (601, "", ""), (602, "-- ... !", ""), (603, "w1 " * 30_000, ""), (604, "a_b\x00c`d", "")]
    queries = [(i, text(pick.randint(1, 25)), "") for i in range(25)] + [
        (30, docs[7][1], ""), (31, None, ""), (32, "?!", ""), (33, "nowhere", ""), (34, "b D a", ""), (35, docs[7][1], "")]
    found = rank_documents(spark.createDataFrame(queries, QUERIES), spark.createDataFrame(docs, DOCS)).collect()
    assert sorted((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in found) == plain_ranking(queries, docs, 10)


def test_documents_without_an_id_come_last(spark):
    docs = spark.createDataFrame([(None, "one two", ""), (3, "one two", ""), (3, "one two", ""), (4, "three", "")], DOCS)
    found = rank_documents(spark.createDataFrame([(1, "one", "")], QUERIES), docs).orderBy("rank").collect()
    assert [r["doc_id"] for r in found] == [3, 3, None]


def test_empty_tables_find_nothing(spark):
    docs, queries = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "one", "")], QUERIES)
    assert rank_documents(queries, docs).count() == 0
    assert rank_documents(spark.createDataFrame([], QUERIES), docs).count() == 0
