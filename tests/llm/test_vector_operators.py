"""Operators on embeddings against all pairs."""

import numpy as np
from pyspark.sql import functions as F

from coursemill.llm.top_scores import top_scores
from coursemill.llm.vector_dedup import link_vectors

NAN = float("nan")


def test_links_match_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(60, 32))
    rows = [(i, (centres[i % 60] + random.normal(size=32) * 0.25 * (i % 4)).tolist(), i % 60 % 3) for i in range(600)]
    odd = [(1000, None, 1), (1001, [], 1), (1002, [0.0] * 32, 1), (1003, [NAN] * 32, 1), (1004, [None] + rows[0][1][1:], 0),
           (1005, rows[0][1], None), (1006, [float("inf")] + rows[0][1][1:], 0), (1007, [1.0, 2.0], 1)]
    vectors = np.array([r[1] for r in rows])
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    links = (vectors @ vectors.T >= 0.93) & (label[:, None] == label)
    root = np.arange(600)
    for _ in range(600):
        root = np.array([root[near].min() for near in links])
    found = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    assert [found[i]["n_links"] for i in range(600)] == (links.sum(1) - 1).tolist()
    assert [found[i]["component_id"] for i in range(600)] == root.tolist()
    assert all((found[r[0]]["n_links"], found[r[0]]["component_id"], found[r[0]]["kept"]) == (0, r[0], True) for r in odd)
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_top_scores_match_all_pairs(spark):
    random = np.random.default_rng(4)
    vectors = random.integers(-5, 6, (500, 6))
    vectors[100:250] = vectors[100]  # many ties
    short = random.integers(-5, 6, (40, 2))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None, 1, 1, 1, 1]), (902, []), (950, [1])]
    rows += [(1000 + i, v.tolist()) for i, v in enumerate(short)]
    docs = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = {}
    for r in top_scores(docs, F.col("vec_id") % 50 == 0, 20).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    scores = vectors @ vectors.T
    expected = {q: [(k + 1, i, int(scores[q, i])) for k, i in
                    enumerate(sorted((i for i in range(500) if i != q), key=lambda i: (-scores[q, i], i))[:20])]
                for q in range(0, 500, 50)}
    near = short @ short[0]
    expected[1000] = [(k + 1, 1000 + i, int(near[i])) for k, i in enumerate(sorted(range(1, 40), key=lambda i: (-near[i], i))[:20])]
    assert found == expected


def test_top_scores_of_few_rows(spark):
    schema = "vec_id long, vector array<long>"
    two = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], schema)
    assert [tuple(r) for r in top_scores(two, F.col("vec_id") == 0, 20).collect()] == [(0, 1, 1, 11)]
    assert top_scores(spark.createDataFrame([], schema), F.lit(True), 20).count() == 0
