"""Manifest files attached to items, checked against an all-pairs answer.

The job never pairs every resource of a package with every item; this test
builds small packages where every tier fires (ids, exact title keys, keys
contained in either direction, first item) and compares the job's answer with
one computed by trying all pairs in plain Python.
"""

import random

import regex

from coursemill.operators.assets import attach_manifest_files

RES_SCHEMA = "package_id string, resource_id string, href string, file_exists boolean"
FILES_SCHEMA = "package_id string, rel_path string, size_bytes bigint"
ITEMS_SCHEMA = ("package_id string, module_pos int, item_pos int, item_id string, content_ref string, "
                "title string")
WORDS = ["lab", "intro", "week", "notes", "Lab 2", "Café", "data", "report", "x", "", "slides"]


def _key(s):
    return regex.sub(r"[^\p{L}\p{N}_]", "", (s or "").lower())


def _stem(path):
    name = path.rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[0] if "." in name[1:] else name


def _expected(resources, files, items):
    present = {(p, r): s for p, r, s in files}
    out = set()
    for pkg, rid, href, exists in resources:
        if not exists or href.rsplit(".", 1)[-1].lower() not in ("pdf", "docx", "csv", "png") \
                or (pkg, href) not in present:
            continue
        its = [i for i in items if i[0] == pkg]
        hits = [(1, m, n) for _, m, n, iid, ref, _t in its if iid == rid or ref == rid]
        skey = _key(_stem(href))
        if not hits and skey:
            same = [(m, n) for _, m, n, _i, _r, t in its if _key(t) == skey]
            if same:
                hits = [(2, *max(same))]
        if not hits and skey:
            near = [(m, n) for _, m, n, _i, _r, t in its
                    if _key(t) and (_key(t) in skey or skey in _key(t))]
            if near:
                hits = [(3, *min(near))]
        if not hits and its:
            hits = [(4, *min((m, n) for _, m, n, *_ in its))]
        out.update((pkg, rid, t, m, n) for t, m, n in hits)
    return out


def test_tiers_match_all_pairs_answer(spark):
    rnd = random.Random(7)
    resources, files, items = [], [], []
    for p in range(4):
        pkg = f"p{p}"
        n_items = 60 if p == 0 else 6  # one package much larger than the rest
        for k in range(n_items):
            title = " ".join(rnd.choice(WORDS) for _ in range(rnd.randint(0, 3)))
            ref = f"r{rnd.randint(0, 30)}" if rnd.random() < 0.2 else None
            items.append((pkg, k // 5, k % 5, f"i{k}", ref, title or None))
        for r in range(20):
            stem = "_".join(rnd.choice(WORDS) for _ in range(rnd.randint(1, 2))) or "file"
            href = f"web_resources/{stem}.{rnd.choice(['pdf', 'docx', 'csv', 'png', 'txt2'])}"
            rid = f"r{r}" if rnd.random() < 0.7 else f"i{rnd.randint(0, n_items)}"
            resources.append((pkg, rid, href, rnd.random() < 0.9))
            files.append((pkg, href, rnd.randint(0, 5000)))
    files = sorted(set(files), key=lambda f: (f[0], f[1]))
    dedup = {}
    for p, r, s in files:
        dedup.setdefault((p, r), s)
    files = [(p, r, s) for (p, r), s in dedup.items()]
    got = attach_manifest_files(spark.createDataFrame(resources, RES_SCHEMA),
                                spark.createDataFrame(files, FILES_SCHEMA),
                                spark.createDataFrame(items, ITEMS_SCHEMA)).collect()
    got = {(r["package_id"], r["resource_id"], r["tier"], r["module_pos"], r["item_pos"]) for r in got}
    expected = _expected(resources, files, items)
    assert {t for _, _, t, _, _ in expected} >= {1, 2, 3, 4}
    assert got == expected


def test_very_long_title(spark):
    items = [("p", 0, 0, "i0", None, "start"), ("p", 1, 0, "i1", None, "ab" * 5000 + "syllabus" + "cd" * 5000)]
    files = [("p", "web_resources/Syllabus.pdf", 10)]
    got = attach_manifest_files(spark.createDataFrame([("p", "r", files[0][1], True)], RES_SCHEMA),
                                spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(items, ITEMS_SCHEMA))
    assert [(r["tier"], r["module_pos"]) for r in got.collect()] == [(3, 1)]
