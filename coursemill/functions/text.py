"""Column expressions for names, keys and labels. All run inside the JVM.

Regular expressions follow Python's notion of a word character and of
whitespace, which differ from Java's defaults: ``\\w`` is ASCII-only in Spark,
and Spark's ``\\s`` misses the no-break space unless the Unicode flag is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.isspace() sees it (Unicode White_Space plus the
# four information separators).
WS = r"(?U)[\s\x1c-\x1f]"
# A word character as Python's re sees it: letters and numbers of any script, and _.
WORD = r"\p{L}\p{N}_"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def py_strip(col) -> Column:
    """Strip leading and trailing whitespace the way Python's str.strip() does."""
    return F.regexp_replace(_c(col), rf"^{WS}+|{WS}+$", "")


def utf8_text(content) -> Column:
    """Text of UTF-8 bytes, null when they are not valid UTF-8."""
    return F.try_validate_utf8(_c(content).cast("string"))


def one_line(col) -> Column:
    """Text without line breaks and runs of spaces: the pieces between them, stripped and joined by one space."""
    pieces = F.transform(F.split(_c(col), r"\R| {2,}"), py_strip)
    return F.array_join(F.filter(pieces, lambda piece: piece != ""), " ")


def file_name(path) -> Column:
    """The last slash-separated component of a path."""
    return F.regexp_extract(_c(path), r"[^/]*$", 0)


def file_ext(path) -> Column:
    """Lower-cased last suffix without the dot; empty for none or a name like ``.hidden``."""
    return F.lower(F.regexp_extract(file_name(path), r"^.+\.([^.]+)$", 1))


def file_stem(path) -> Column:
    """The file name without its last suffix."""
    name = file_name(path)
    return (F.when(F.regexp_extract(name, r"^.+\.([^.]+)$", 1) != "",
                   F.regexp_extract(name, r"^(.+)\.[^.]+$", 1))
            .otherwise(name))


def parent_dir(path) -> Column:
    """The folder part of a path, empty at the top."""
    return F.regexp_extract(_c(path), r"^(.*)/[^/]*$", 1)


def path_depth(path) -> Column:
    """Number of slashes in a path."""
    return (F.length(_c(path)) - F.length(F.regexp_replace(_c(path), "/", ""))).cast("int")


def title_key(col) -> Column:
    """Lower-cased text with every non-word character removed (matching key)."""
    return F.regexp_replace(F.lower(_c(col)), rf"[^{WORD}]", "")


# The same whitespace as ``WS`` (Unicode White_Space plus \x1c-\x1f), written as a
# character class for DuckDB's regular expressions in the SQL statements.
WS_SQL_CLASS = ("\\t\\n\\x0b\\f\\r \\x1c-\\x1f\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}"
                "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}")


def html_escape(col) -> Column:
    """``& < > " '`` as character references, like Python's ``html.escape(quote=True)``."""
    out = _c(col)
    for ch, ref in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(ch), F.lit(ref))
    return out


def slugify(col) -> Column:
    """URL slug: lower-case, drop punctuation, runs of whitespace or hyphens to one hyphen."""
    kept = F.regexp_replace(F.lower(_c(col)), rf"(?U)[^{WORD}\s\x1c-\x1f\-]", "")
    dashed = F.regexp_replace(kept, r"(?U)[\s\x1c-\x1f\-]+", "-")
    return F.regexp_replace(dashed, r"^-+|-+$", "")


# Departments keyed by the leading letters of a course code.
DEPARTMENTS = {
    "IT": "Information Technology",
    "CS": "Computer Science",
    "PHI": "Philosophy",
    "ENT": "Entrepreneurship",
    "BUS": "Business",
    "ENG": "English",
    "MAT": "Mathematics",
    "SCI": "Science",
}


def course_code(title) -> Column:
    """``LETTERS-DIGITS`` or ``LETTERS DIGITS`` at the start of the title, else IMPORTED."""
    m = F.regexp_extract(py_strip(title), r"(?U)^([A-Za-z]{2,6}[\s\x1c-\x1f\-]\d{3,4})", 1)
    return F.when(m != "", F.upper(F.replace(m, F.lit(" "), F.lit("-")))).otherwise(F.lit("IMPORTED"))


def department(title) -> Column:
    """Department named by the 2-6 leading letters of the title, else Imported."""
    prefix = F.upper(F.regexp_extract(py_strip(title), r"^([A-Za-z]{2,6})", 1))
    mapping = F.create_map(*[F.lit(x) for kv in DEPARTMENTS.items() for x in kv])
    return (F.when(prefix == "", F.lit("Imported"))
            .otherwise(F.coalesce(F.element_at(mapping, prefix), prefix)))


# Three-letter English month names, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def week_label(title) -> Column:
    """``Week 1 (9/9) - Intro`` becomes ``Week 1 — Sep 9 — Intro``."""
    out = _c(title)
    for i, mon in enumerate(MONTHS, start=1):
        out = F.regexp_replace(out, rf"\(({i})/(\d{{1,2}})\)", f"— {mon} $2")
    out = F.regexp_replace(out, r"\((\d{1,2})/(\d{1,2})\)", "— $1 $2")
    out = F.regexp_replace(out, rf"{WS}*-{WS}*", " — ")
    return py_strip(out)


def attach_size_label(size) -> Column:
    """Attachment size label: base 1024 by true division, one decimal, no space (``1.2KB``)."""
    s = _c(size).cast("double")
    k = F.lit(1024.0)

    def fmt(v, unit):
        return F.concat(F.format_string("%.1f", F.bround(v, 1)), F.lit(unit))

    return (F.when(s < 1024, F.concat(_c(size).cast("bigint").cast("string"), F.lit("B")))
            .when(s / k < 1024, fmt(s / k, "KB"))
            .when(s / k / k < 1024, fmt(s / k / k, "MB"))
            .when(s / k / k / k < 1024, fmt(s / k / k / k, "GB"))
            .otherwise(fmt(s / k / k / k / k, "TB")))


def report_size_label(size) -> Column:
    """Report size label: floor division to whole units, ``1.0 KB``."""
    n = _c(size).cast("bigint")

    def fmt(v, unit):
        return F.concat(v.cast("string"), F.lit(".0 " + unit))

    return (F.when(n < 1024, fmt(n, "B"))
            .when(F.floor(n / 1024) < 1024, fmt(F.floor(n / 1024), "KB"))
            .when(F.floor(n / 1024 / 1024) < 1024, fmt(F.floor(n / 1024 / 1024), "MB"))
            .when(F.floor(n / 1024 / 1024 / 1024) < 1024, fmt(F.floor(n / 1024 / 1024 / 1024), "GB"))
            .otherwise(fmt(F.floor(n / 1024 / 1024 / 1024 / 1024), "TB")))


def pct_half_even(num, den) -> Column:
    """``round-half-even(num / den * 100)`` as an int, 0 when den is 0."""
    return (F.when(_c(den) > 0,
                   F.bround(_c(num).cast("double") / _c(den).cast("double") * 100.0, 0))
            .otherwise(F.lit(0))).cast("int")


def blank(col) -> Column:
    """Null, empty, or whitespace only."""
    return F.coalesce(py_strip(_c(col)) == "", F.lit(True))
