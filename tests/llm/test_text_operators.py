"""Operators on texts against plain Python over small rows."""

import random
from importlib import resources
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from coursemill.llm.licenses import find_licenses
from coursemill.llm.mixing import mix
from coursemill.llm.quality import STATISTICS, accept, score_quality, statistics
from coursemill.llm.sharding import shard
from coursemill.llm.shingle_join import join_similar
from coursemill.llm.surrogates import replace_personal_data

SCHEMA = "doc_id long, source string, text string, size string, shard string, label string"


def documents(spark, rows):
    return spark.createDataFrame([(i, s, t, "", "", "") for i, s, t in rows], SCHEMA)


def words(seed, n, vocabulary=5000):
    r = random.Random(seed)
    return [f"w{r.randrange(vocabulary)}" for _ in range(n)]


def test_similar_texts_match_all_pairs(spark):
    rows, r = [], random.Random(5)
    for base in range(12):
        text = words(base, 60 + 20 * base)
        for copy in range(5):
            changed = text[:]
            for _ in range(copy * (1 + base % 3)):
                changed[r.randrange(len(changed))] = "new"
            rows.append((100 * base + copy, "a", " ".join(changed)))
    rows += [(5000, "a", None), (5001, "a", ""), (5002, "a", "Short text"), (5003, "a", "short  TEXT\n"), (5004, "a", "  "), (None, "a", "x")]
    sets = {}
    for i, _, t in rows:
        w = (t or "").lower().split()
        if w and i is not None:
            sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))}
    links = {i: 0 for i, *_ in rows}
    root = {i: i for i, *_ in rows}
    for a, b in combinations(sets, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    found = {r["doc_id"]: (r["n_links"], r["class_id"]) for r in join_similar(documents(spark, rows)).collect()}
    assert found == {i: (links[i], root[i]) for i, *_ in rows}
    assert join_similar(documents(spark, [])).count() == 0


def test_repeated_rows_are_one_document(spark):
    text = " ".join(words(1, 50))
    found = join_similar(documents(spark, [(2, "a", text)] * 3 + [(1, "a", text)])).collect()
    assert sorted((r["doc_id"], r["n_links"], r["class_id"]) for r in found) == [(1, 1, 1)] + [(2, 1, 1)] * 3


def test_documents_without_an_id_of_their_own_stay(spark):
    texts = [" ".join(words(i, 50)) for i in range(5)]
    rows = [(None, "a", texts[0]), (None, "a", texts[1]), (7, "a", texts[2]), (7, "a", texts[3]), (8, "a", texts[4]),
            (9, "a", texts[4]), (None, "a", texts[4]), (3, None, ""), (3, None, "")]
    once = corpus_pipeline.keep_one_of_each(spark, documents(spark, rows), "")
    expected = {(i, t) for i, _, t in rows[:5] + rows[7:8]}
    assert sorted((r["doc_id"] or 0, r["text"]) for r in once.collect()) == sorted((i or 0, t) for i, t in expected)
    mixed = corpus_pipeline.mix_by_source(spark, documents(spark, rows[:5]), "")
    assert {(r["doc_id"], r["text"]) for r in mixed.collect()} == {(i, t) for i, _, t in rows[:5]}


def test_quality_separates_held_out_texts(spark):
    rows = [(i, "a", " ".join(words(i, 80)) if i % 2 else "BUY!!! NOW!!! " * 40) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2, "") for i in range(400)] + [(None, 1, ""), (9999, None, "")],
                                   "doc_id long, quality int, text string")
    docs = documents(spark, rows + [(1000, "a", None), (1001, "a", "")])
    found = {r["doc_id"]: r for r in score_quality(docs, labels).collect()}
    assert len(found) == 402 and all(0 <= r["score"] <= 1 for r in found.values())
    assert all(found[i]["predicted"] == i % 2 for i in range(400) if found[i]["held_out"])
    assert {r["doc_id"] for r in accept(docs, labels).collect()} == {i for i, r in found.items() if r["predicted"]}
    assert score_quality(documents(spark, []), labels).count() == 0
    for own, score in (("quality = 1", 1), ("quality = 0", 0), ("false", 0.5)):  # nothing to tell classes apart by
        found = score_quality(docs, labels.filter(own)).collect()
        assert len(found) == 402 and {round(r["score"], 6) for r in found} == {score}


def test_most_common_word_is_that_of_the_whole_text():
    text = [f"w{i}" for i in range(200)]
    text[1::40] = ["often"] * 5
    found = statistics(" ".join(text))[STATISTICS.index("most_common_word")]
    assert found == pytest.approx((5 / 201) ** 0.5)


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, ["b", "a", None, "c"][i % 4], " ".join(words(i, 1 + i % 30))) for i in range(2000)] + [(3000, "a", None)]
    docs = documents(spark, rows)
    found = mix(docs, [3, 1, 2], 1.5).collect()
    assert sorted(map(str, found)) == sorted(map(str, mix(docs, [3, 1, 2], 1.5).collect()))
    total = sum(r["size"] for r in found)
    by_source = {}
    for r in found:
        assert 0 <= r["copies"] <= 2
        s = by_source.setdefault(r["source"], [r["source_size"], r["target"], 0])
        s[2] += r["copies"] * r["size"]
    assert sum(t for _, t, _ in by_source.values()) == pytest.approx(1.5 * total)
    for size, target, taken in by_source.values():
        assert target <= 2 * size and abs(taken - target) <= 30
    # a and c are full at twice their words only if their share by weight is larger
    free = {s: t for s, (size, t, _) in by_source.items() if t < 2 * size}
    weight = {"a": 3, "b": 1, "c": 2, None: 3}
    assert len({round(t / weight[s], 3) for s, t in free.items()}) <= 1
    assert mix(documents(spark, []), [3, 1, 2], 1.5).count() == 0


def test_mix_takes_longer_texts_more_often(spark):
    rows = [(i, "a", " ".join(["w"] * (4 if i % 2 else 64))) for i in range(4000)] + [(5000, "b", None), (5001, "b", "")]
    found = mix(documents(spark, rows), [1], 0.5).collect()
    # Half of 136,000 words. Chances are level * weight, and the weights of 4 and 64 words are 1 to 2.
    level = 68000 / (2000 * 4 * 2 ** 0.5 + 2000 * 64 * 2 ** 1.5)
    for size, weight in ((4, 2 ** 0.5), (64, 2 ** 1.5)):
        copies = [r["copies"] for r in found if r["size"] == size]
        assert max(copies) == 1 and sum(copies) / len(copies) == pytest.approx(level * weight, abs=0.04)
    assert [r["copies"] for r in found if r["source"] == "b"] == [0, 0]
    # At 0.9 of all words the longer texts are certain, and only shorter ones are drawn.
    found = mix(documents(spark, [(i, "a", "w " * (4 if i % 2 else 64)) for i in range(100)] + [(200, "a", "w " * 200)]), [1], 0.96).collect()
    assert all(r["copies"] == 1 for r in found if r["size"] == 200)
    assert abs(sum(r["copies"] * r["size"] for r in found) - 0.96 * 3600) <= 32


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(i, "a", "same text" if i % 3 == 0 else " ".join(words(i, 1 + i % 40))) for i in range(4000)] + [(1, "a", None)]
    found = shard(documents(spark, rows), 8, piece_bytes=2000).select("doc_id", "size", "shard", "slot", "text").collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in found) == sorted((i, t or "") for i, _, t in rows)
    total = sum(r["size"] for r in found)
    for k in range(8):
        own = [r for r in found if r["shard"] == k]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 8) < 600
    assert shard(documents(spark, []), 8).count() == 0


def test_licences_are_found_in_any_spelling(spark):
    rows = [(1, "a", "Copyright (c) 2020 Someone\n\nReleased under the MIT Licence\n"), (2, "a", "licensed UNDER the Apache License, version 2.0!"),
            (3, "a", "text\nLicensed under CC BY-NC 4.0."), (4, "a", None), (5, "a", ""), (6, "a", "© x"), (7, "a", "the MIT license is short")]
    found = {(r["doc_id"], r["line"], r["license"]) for r in find_licenses(documents(spark, rows)).collect()}
    assert found == {(1, 0, "MIT"), (1, 3, "MIT"), (2, 0, "Apache-2.0"), (3, 2, "CC-BY-NC-4.0")}


def test_long_licence_texts_and_file_headers_are_found(spark):
    names = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "Unlicense", "CC0-1.0"]
    files = resources.files("coursemill.llm").joinpath("license_texts")
    whole = [files.joinpath(f"{name}.txt").read_text(encoding="utf-8") for name in names]
    names += ["Apache-2.0", "BSD-3-Clause"]  # with other line breaks
    whole += ["\n\n".join(" ".join(p.split()) for p in whole[i].split("\n\n")) for i in (0, 6)]
    apache = """# Copyright 2020 Someone
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0

import os"""
    gnu = """/* This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version
 * 2 of the License, or (at your option) any later version.
 */
int x;"""
    rows = [(i, "a", t) for i, t in enumerate(whole)] + [(100, "a", apache), (101, "a", gnu)]
    found = {(r["doc_id"], r["line"], r["license"]) for r in find_licenses(documents(spark, rows)).collect()}
    assert {x for x in found if x[1] == 0} == {(i, 0, name) for i, name in enumerate(names)}
    assert {x for x in found if x[0] >= 100} == {(100, 3, "Apache-2.0"), (101, 1, "GPL-2.0-or-later")}


def test_surrogates_keep_type_and_identity(spark):
    # All persons, addresses and numbers are made up for this test.
    rows = [(1, "a", "Mr. Smith wrote to jo.doe@mail.example and JO.DOE@MAIL.EXAMPLE from 10.1.2.33."),
            (2, "a", "Call +1 (555) 010-9999, or 555-010-9999; card 4000 1234 5678 9010. Mrs Smith, г-жа Иванова"),
            (3, "a", 'token = "00ff00ff00ff00ff00ff" Mr Smith'), (4, "a", "nothing here 12 + 3"), (5, "a", None), (6, "a", "")]
    new = {r["doc_id"]: r["text"] for r in replace_personal_data(documents(spark, rows), "key").collect()}
    assert (new[4], new[5], new[6]) == (rows[3][2], None, "")
    for secret in ("Smith", "jo.doe", "JO.DOE", "10.1.2.33", "010-9999", "5678", "Иванова", "00ff00ff"):
        assert not any(secret in (t or "") for t in new.values())
    first, second = new[1].split(), new[2].split()
    assert first[4].upper() == first[6] and first[1] == new[3].split()[-1]
    assert second[3].strip(",")[-8:] == second[5].strip(";")[-8:]
    assert first[1].endswith("ldo") and new[2].endswith("нова") and 'token = "' in new[3]


def test_further_mentions_of_a_name_agree(spark):
    # All persons, addresses and numbers are made up for this test.
    rows = [(1, "a", "Mr John Smith came. John Smith sat; Smith's dog and Mr Smith left."), (2, "a", "Dr Weber, Mr J. Q. Miller and Prof. Anna Maria van Berg"),
            (3, "a", "from 2001:db8:0:1::7f or fe80::1, call 030 1234567 or 555.123.4567"), (4, "a", "Smith alone, at 12:30:45, std::vector")]
    new = {r["doc_id"]: r["text"] for r in replace_personal_data(documents(spark, rows), "key").collect()}
    first, last = new[1].split()[1:3]
    last = last.strip(".")
    assert new[1] == f"Mr {first} {last} came. {first} {last} sat; {last}'s dog and Mr {last} left." and "Smith" not in new[1]
    for secret in ("Weber", "Miller", "Anna", "Maria", "Berg", "J. Q.", "0:1::7f", "fe80", "1234567", "555.123"):
        assert secret not in new[2] + new[3]
    assert new[4] == rows[3][2]


def test_ordinary_text_and_code_stay(spark):
    # All credentials, hashes and persons are made up for this test.
    same = ["token = tokenizer.encode(text)", "The secret: always practise", "password: required field", "took 1700000000000 ms",
            'Their "secret: \'never give up\'"', "token = sha256(x1)"]
    changed = ["password: hunter22", 'api_key = "correcthorse"', "pwd=a1b2", "secret: x&y9'z", "commit 3f786850e387550fdab836ed7e6dc881de23001b",
               "card 4000123456789010 and 1219538112535716", "Dr Smith saw me. Mr Smith was late. Prof. Smith and Mrs Smith left."]
    rows = [(i, "a", t) for i, t in enumerate(same + changed)]
    new = [r["text"] for r in replace_personal_data(documents(spark, rows), "key").orderBy("doc_id").collect()]
    assert new[: len(same)] == same
    password, key, short, marks, commit, card, persons = new[len(same):]
    for secret, text in zip(("hunter22", "correcthorse", "a1b2", "x&y9", "3f786850", "40001234", "Smith"), new[len(same):]):
        assert secret not in text
    assert "1219538112535716" not in card
    assert key.startswith('api_key = "') and key.endswith('"') and len(commit) == 47 and int(commit[7:], 16)
    doctor, mister, professor, missis = (persons.split()[i] for i in (1, 5, 9, 12))
    assert doctor == mister == professor != missis


def test_each_address_has_its_own_surrogate(spark):
    rows = [(i, "a", f"from 10.0.{i // 200}.{i % 200} to") for i in range(3000)]
    new = replace_personal_data(documents(spark, rows), "key")
    assert new.select("text").distinct().count() == 3000
    assert new.join(documents(spark, rows).select(F.col("text")), "text").count() == 0
