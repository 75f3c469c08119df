"""Fingerprints against the similarity of whole sets of word runs."""

import random

from pyspark.sql import functions as F

from coursemill.llm.fingerprints import BINS, as_hex, fingerprint, likeness


def runs(text):
    words = text.lower().split()
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def compare(spark, pairs):
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id int, a string, b string")
    rows = rows.select("id", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    return rows.select(as_hex("a"), as_hex("b"), likeness(F.col("a"), F.col("b"))).orderBy("id").collect()


def test_likeness_is_near_the_share_of_common_runs(spark):
    pick = random.Random(2)
    pairs = []
    for n in [12, 40, 130, 400, 3000] * 40:
        words = [str(pick.randint(0, 10**6)) for _ in range(n)]
        cut = pick.randint(0, n)
        pairs.append((" ".join(words), " ".join(words[:cut] + [str(pick.random()) for _ in range(n - cut)])))
    errors = [r[2] - len(runs(a) & runs(b)) / len(runs(a) | runs(b)) for (a, b), r in zip(pairs, compare(spark, pairs))]
    assert abs(sum(errors) / len(errors)) < 0.02  # no bias
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.06 and max(map(abs, errors)) < 0.25


def test_equal_and_odd_texts(spark):
    words = "one two three four five six seven"
    pairs = [(words, "  ONE two\tthree\nfour five six   seven "), (None, ""), ("", " \n"), (None, words), ("a", "a"), ("a", "b"),
             (words * 3000, words * 3000), ("é è x", "é è x")]
    found = compare(spark, pairs)
    assert [round(r[2], 1) for r in found] == [1, 1, 1, 0, 1, 0, 1, 1]
    assert all(r[0] == r[1] for r, equal in zip(found, [1, 1, 1, 0, 1, 0, 1, 1]) if equal)
    assert {len(r[0]) for r in found} == {0, 2 * BINS}
