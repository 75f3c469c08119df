"""Periodic runs against a search over all periods and stretches."""

import random

import pytest

from coursemill.llm.periodic_runs import find_runs

SCHEMA = "doc_id long, text string, runs string"


def plain_runs(words, min_length, min_periods):
    runs = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(min_length, min_periods * period):
                # The smallest period comes first.
                runs.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in runs.items())


def collapsed(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("limits", [(24, 3), (4, 2), (7, 3)])
def test_runs_match_a_search_over_all_periods(spark, limits):
    pick = random.Random(8)
    texts = []
    for i in range(300):
        words = pick.choices("abcdefghijklmnopqrstuvwxyz"[: pick.choice([2, 3, 26])], k=pick.randint(0, 120))
        for _ in range(pick.randint(0, 3)):  # stretches that repeat, also one inside another
            at, period, length = pick.randint(0, len(words)), pick.randint(1, 12), pick.randint(2, 70)
            unit = pick.choices("abxyz", k=period)
            words[at:at] = [unit[j % period] for j in range(length)]
        texts.append(pick.choice([" ", "\n", " \t "]).join(words))
    texts += [None, "", "  ", "x " * 5000, "é é " * 40, " ".join("ab" * 12 + "c" + "ab" * 12)]
    rows = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r for r in find_runs(rows, *limits).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        expected = [(0, 5000, 1)] if words == ["x"] * 5000 else plain_runs(words, *limits)
        assert [tuple(r) for r in found[i]["runs"]] == expected, text
        assert found[i]["n_words"] == len(words) and found[i]["collapsed"] == collapsed(words, expected)


def test_a_long_text_of_long_periods(spark):
    pick = random.Random(9)
    unit = [str(pick.random()) for _ in range(9000)]
    words = ["start"] + unit * 4 + unit[:10] + ["end"]
    row = find_runs(spark.createDataFrame([(None, " ".join(words), ""), (1, "a b", "")], SCHEMA)).filter("n_words > 2").first()
    assert [tuple(r) for r in row["runs"]] == [(1, 36010, 9000)]
    assert row["collapsed"] == " ".join(["start"] + unit + ["end"]) and row["doc_id"] is None


def test_an_empty_table_has_no_runs(spark):
    assert find_runs(spark.createDataFrame([], SCHEMA)).count() == 0
