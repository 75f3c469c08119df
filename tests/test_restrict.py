"""Restricting a corpus to some packages keeps exactly their rows on every path."""

from coursemill.sources import tables


def test_restrict_to_every_path(spark, monkeypatch):
    rows = spark.createDataFrame([(f"p{i % 10}", i) for i in range(50)] + [("unlisted", 99)],
                                 "package_id string, n int")

    def kept(ids):
        keep = tables.restrict_to(spark.createDataFrame([(i,) for i in ids], "package_id string"))
        return sorted(r["n"] for r in keep(rows).collect())

    def expected(ids):
        return sorted(i for i in range(50) if f"p{i % 10}" in ids)

    every = [f"p{i}" for i in range(10)]
    few = ["p1", "p2"]
    most = [f"p{i}" for i in range(10) if i != 3]
    assert kept(every) == expected(every)
    assert kept(few) == expected(few)                # ids broadcast
    assert kept(most) == expected(most)
    monkeypatch.setattr(tables, "BROADCAST_IDS", 0)
    assert kept(few) == expected(few)                # over the limit: plain join
    assert kept(["p1", "p1"]) == expected(["p1"])    # repeated ids count once
