"""Find known licences by the digest of a canonical text.

A text is in canonical form without its copyright lines, in lower case, with one
spelling for words that are written in several ways and single spaces for all
punctuation and white space. Whole texts, paragraphs and single lines are looked up,
so licence files, the headers of source files and one-line notices are found.
"""

from __future__ import annotations

import re
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Short licence texts and notices, by SPDX identifier. ``license_texts`` has the long ones.
NOTICES = [
    ("MIT", _MIT), ("MIT", "MIT License\n" + _MIT), ("MIT", "The MIT License\n" + _MIT),
    ("MIT", "The MIT License (MIT)\n" + _MIT), ("ISC", _ISC), ("ISC", "ISC License\n" + _ISC),
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
]

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
_GNU_HEADER = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation{}"
#: The paragraph of a standard file header that names the licence.
HEADERS = [
    ("Apache-2.0", _APACHE_HEADER), ("Apache-2.0", _APACHE_HEADER + " http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", _MPL_HEADER), ("MPL-2.0", _MPL_HEADER.replace("http://", "http://www.")),
    *((f"{short}-{number}-{which}", _GNU_HEADER.format(work, name, end.format(number.removesuffix(".0"))))
      for short, name, numbers in (("GPL", "General", ("2.0", "3.0")), ("LGPL", "Lesser General", ("2.1", "3.0")),
                                   ("LGPL", "Library General", ("2.0",)), ("AGPL", "Affero General", ("3.0",)))
      for number in numbers for work in ("program", "library", "software", "file")
      for which, end in (("or-later", "; either version {} of the License, or (at your option) any later version."),
                         ("only", "; version {} of the License."), ("only", "; version {}."))),
]

#: Titles that precede texts which have none of their own.
HEADINGS = {"BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'],
            "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License'],
            "Zlib": ["zlib License", "The zlib License"]}
_ADDRESS = r"51\s+Franklin\s+St(?:reet)?,\s+Fifth\s+Floor,\s+Boston,\s+MA\s+02110-1301"
_FORMER_ADDRESS = "59 Temple Place, Suite 330, Boston, MA 02111-1307"
_LAST_TERM = "END OF TERMS AND CONDITIONS"


def known_texts() -> list[tuple[str, str]]:
    """All built-in texts with their SPDX identifiers.

    Long texts count with and without the advice that follows their terms, and with
    the present and the former address of the Free Software Foundation.
    """
    texts = NOTICES + HEADERS
    for file in resources.files(__package__).joinpath("license_texts").iterdir():
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        forms = [text, *(f"{heading}\n{text}" for heading in HEADINGS.get(name, []))]
        if _LAST_TERM in text:
            forms.append(text[: text.index(_LAST_TERM) + len(_LAST_TERM)])
        texts = texts + [(name, form) for form in dict.fromkeys(forms + [re.sub(_ADDRESS, _FORMER_ADDRESS, f) for f in forms])]
    return texts + [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in texts})]


#: Spellings that count as equal in canonical form: what is written and what stands for it.
SPELLINGS = [("licence", "license"), (" sub license", " sublicense"), (" non infringement", " noninfringement"),
             (" copyright owner", " copyright holder"), (" creative commons attribution ", " cc by "),
             (" https ", " http "), (" version ", " v "), (" v ", " v")]

_COPYRIGHT_MARKS = ("copyright", "(c)", "©", "all rights reserved")
#: A line that names a holder of rights, not one of a sentence about copyright or a list item (c).
_COPYRIGHT_LINE = (r"^[\s*#/;-]*+(?:(?:copyright\b|\(c\))(?![.,;]|\s+(?:notices?|licen[cs]es?|holders?|owners?|laws?|"
                   r"statements?|interests?|and|or|in|on|to|the|you|if|any|an?|is|for|by this)\b)|©|all rights reserved)")


def canonical_line(line: Column) -> Column:
    """One line in canonical form but for spellings, with a space at both ends; empty for a blank or copyright line."""
    low = F.lower(line)
    marked = reduce(Column.__or__, (F.contains(low, F.lit(mark)) for mark in _COPYRIGHT_MARKS))
    text = F.trim(F.regexp_replace(low, r"[^\p{L}\p{N}]++", " "))
    return F.when((marked & low.rlike(_COPYRIGHT_LINE)) | (text == ""), F.lit("")).otherwise(F.concat(F.lit(" "), text, F.lit(" ")))


def _spell(text: Column) -> Column:
    for written, spelling in SPELLINGS:
        text = F.replace(text, F.lit(written), F.lit(spelling))
    return text


def _once(value: Column, use) -> Column:
    """``use(value)``; through an array of one, the value is computed only once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def digests(text: Column) -> Column:
    """``line`` and ``digest`` of the canonical forms of the whole text (line 0) and, where it
    has more than one line, of each line and each paragraph of several lines (by its first line)."""
    def entry(line: Column, canonical: Column) -> Column:
        return F.struct(line.cast("int").alias("line"), F.sha2(canonical, 256).alias("digest"))

    def of(lines: Column) -> Column:
        def filled(i: Column) -> Column:
            return F.coalesce(F.get(lines, i) != "", F.lit(False))

        joined = F.array_join(F.transform(lines, lambda x: F.when(x == "", F.lit("\n")).otherwise(x)), "")
        paragraphs = F.filter(F.split(_spell(F.replace(joined, F.lit("  "), F.lit(" "))), "\n"), lambda x: x != "")
        firsts = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: filled(i) & ~filled(i - 1))

        def all_of(parts: Column) -> Column:
            whole = F.array(entry(F.lit(0), _spell(F.replace(F.array_join(parts, " "), F.lit("  "), F.lit(" ")))))
            several = F.filter(F.zip_with(firsts, parts, lambda i, x: F.struct(i.alias("i"), x.alias("x"))),
                               lambda p: filled(p["i"] + 1))
            return F.when(F.size(lines) > 1, F.concat(
                whole, F.transform(lines, lambda x, i: entry(i + 1, _spell(x))),
                F.transform(several, lambda p: entry(p["i"] + 1, p["x"])))).otherwise(whole)

        return _once(paragraphs, all_of)

    return _once(F.transform(F.split(text, "\n"), canonical_line), of)


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in texts as ``license, text``."""
    rows = F.array(*(F.struct(F.lit(a).alias("license"), F.lit(b).alias("text")) for a, b in known_texts()))
    return spark.range(1).select(F.inline(rows))


def find_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Each known licence text in ``docs`` (doc_id, text): ``doc_id, line, license``.

    ``line`` counts from 1 and is the first one of a paragraph; 0 stands for the whole text (also where
    it is one line). ``known`` has other texts to look for (license, text). Null and empty texts match
    nothing; rows with the same doc_id are all looked up.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    blank = [F.sha2(F.lit(x), 256) for x in ("", " ", "  ")]
    known = (known.filter("text IS NOT NULL").select("license", digests(F.col("text"))[0]["digest"].alias("_digest"))
             .filter(~F.col("_digest").isin(*blank)).groupBy("_digest").agg(F.min("license").alias("license")))
    found = docs.select("doc_id", F.inline(digests(F.col("text"))).alias("line", "_digest")).join(known, "_digest")
    return found.select("doc_id", "line", "license")
