"""Archive screening, roots, grading and covers on hand-built member listings."""

from coursemill.operators.files import asset_audit, find_missing_thumbnails, grade_assets
from coursemill.sources.archives import (explode_archives, locate_package_roots, scan_package_files,
                                         screen_archives)
from small_corpus import package_files, packages, rows


def test_screen_archives(spark):
    members = [("p1", "../x", b"1"), ("p2", "/x", b"1"), ("p3", "a..b.txt", b"1"), ("p4", "ok.txt", b"1"),
               ("p6", "a/", None)]
    members += [("p5", f"f{i}.txt", 1) for i in range(20_001)]
    pf = package_files(spark, members)
    pk = packages(spark, ["p1", "p2", "p3", "p4", "p5", "p6", "p7", "p8"],
                  p7={"size_bytes": 0}, p8={"size_bytes": 3 * 1024 ** 3})
    got = {r[0]: (r[1], r[2], r[3]) for r in screen_archives(pk, pf).collect()}
    assert got["p1"] == (False, "unsafe_path", "../x")
    assert got["p2"] == (False, "unsafe_path", "/x")
    assert got["p3"] == (False, "unsafe_path", "a..b.txt")
    assert got["p4"] == (True, None, None)
    assert got["p5"] == (False, "too_many_entries", None)
    assert got["p6"] == (True, None, None)
    assert got["p7"] == (False, "missing", None)
    assert got["p8"] == (False, "too_large", None)


def test_roots_and_grades(spark):
    m = [("p", "quiz/imsmanifest.xml", b"<manifest/>"), ("p", "a/b/imsmanifest.xml", b"<manifest/>"),
         ("p", "a/b/c/imsmanifest.xml", b"<manifest/>"),
         ("p", "a/b/x.pdf", 0), ("p", "a/b/y.pdf", 511), ("p", "a/b/z.pdf", 512), ("p", "a/b/d.csv", 1),
         ("p", "a/b/clip", 999), ("p", "a/b/a.bin", 50), ("p", "a/b/.git/k.xml", 99), ("p", "outside.pdf", 600),
         ("p", "a/b/z.pdf", 512)]
    pf = package_files(spark, m)
    roots = locate_package_roots(pf)
    assert rows(roots) == [("p", "a/b", True)]
    g = {r[1]: (r[2], r[3]) for r in grade_assets(pf, roots).collect()}
    assert g["a/b/x.pdf"] == ("documents", "fail")
    assert g["a/b/y.pdf"] == ("documents", "retry")
    assert g["a/b/z.pdf"] == ("documents", "pass")
    assert g["a/b/d.csv"] == ("other", "pass")
    assert g["a/b/clip"] == ("media", "retry")
    assert "a/b/a.bin" not in g and "outside.pdf" not in g and "a/b/.git/k.xml" not in g
    audit = {(r[0], r[1]): r[2:] for r in asset_audit(grade_assets(pf, roots)).collect()}
    total = audit[(None, None)]
    assert total[0] == total[1] + total[2] + total[3]


def test_wrapper_folder_is_lifted(spark):
    pf = package_files(spark, [("w", "Course/", None), ("w", "Course/imsmanifest.xml", b"<m/>"),
                               ("w", "Course/a.html", b"x"), ("w", "Course/a.html", b"x"),
                               ("n", "imsmanifest.xml", b"<m/>"), ("n", "web/a.png", b"x")])
    assert rows(explode_archives(pf), "package_id", "rel_path") == [
        ("n", "imsmanifest.xml"), ("n", "web/a.png"), ("w", "a.html"), ("w", "imsmanifest.xml")]
    assert rows(scan_package_files(pf), "rel_path", "depth")[0] == ("Course/a.html", 1)


def test_missing_covers(spark):
    base = [("p", "imsmanifest.xml", b"<m/>"), ("p", "a.pptx", 600), ("p", "b.pptx", 600), ("p", "A.png", 200)]
    pf = package_files(spark, base)
    graded = grade_assets(pf, locate_package_roots(pf))
    assert rows(find_missing_thumbnails(graded)) == [("p", "b.pptx")]
    pf2 = package_files(spark, base + [("p", "discovery.png", 300)])
    assert rows(find_missing_thumbnails(grade_assets(pf2, locate_package_roots(pf2)))) == []
