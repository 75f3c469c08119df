r"""Replace personal data in texts by surrogates.

Detected entities are e-mail and IP addresses, phone, card and account numbers,
credentials and names after a title. Each gets a surrogate of its own type that
depends on a secret key: digits stand for digits and letters for letters of the
same case, separators stay, names keep their title and get a name of its gender
and script. Every word of a name has a surrogate of its own, so a name in full and its
surname alone agree; further mentions in the same text, without a title, get it too.

An entity has the same surrogate in all documents, however it is written. No two
entities share a surrogate and no surrogate is an entity of the corpus: where a
draw collides, the later entity draws again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.llm.stages import keep

#: Titles by gender (of a name's ending) and script.
TITLES = {
    ("male", "latin"): ["Mr", "Sir", "Herr", "Herrn", "Señor", "Sr", "Don", "Monsieur"],
    ("female", "latin"): ["Mrs", "Ms", "Miss", "Lady", "Frau", "Señora", "Sra", "Doña", "Madame", "Mme"],
    ("neutral", "latin"): ["Dr", "Prof", "Professor", "Doctor", "Doktor", "Mx", "Rev"],
    ("male", "cyrillic"): ["господин", "г-н"],
    ("female", "cyrillic"): ["госпожа", "г-жа"],
    ("neutral", "cyrillic"): ["доктор", "профессор"],
}
#: Syllables and endings of names by script and gender.
SYLLABLES = {"latin": ["ba", "do", "fi", "ga", "ke", "lu", "mi", "no", "ra", "se", "ti", "vo", "we", "za", "jo", "pe"],
             "cyrillic": ["ба", "до", "фи", "га", "ке", "лу", "ми", "но", "ра", "се", "ти", "во", "ве", "за", "жо", "пе"]}
ENDINGS = {("male", "latin"): "ldo", ("female", "latin"): "lina", ("neutral", "latin"): "ren",
           ("male", "cyrillic"): "нов", ("female", "cyrillic"): "нова", ("neutral", "cyrillic"): "енко"}

_TITLE = "|".join(t for names in TITLES.values() for t in names)
_NAME = r"\p{Lu}[\p{L}’'-]++(?!\p{N})"
_HEX = "[0-9A-Fa-f]{1,4}"
#: Patterns by type, in the order in which they are tried. The first group, where there is one, is kept.
PATTERNS = {
    # The value is in quotes, without spaces, or has a digit and isn't a call: "secret: always" and "token = f(x)" are none.
    "credential": r"""((?i:password|passwd|pwd|token|secret|api[_-]?key)["']?\s{0,3}[=:]\s{0,3}"""
                  r"""(?:["'](?=[^\s"'<>]+(?:["']|$))|(?![\p{L}_][\w.]*\()(?=[^\s"'<>]*\d)))[^\s"'<>]{4,}""",
    "email": r"()[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "ip": r"()(?:\d{1,3}\.){3}\d{1,3}(?![\p{L}\p{N}]|\.\d)",
    "ipv6": rf"()(?=[A-Fa-f:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}}|(?:{_HEX}:){{1,7}}:"
            rf"|:(?::{_HEX}){{1,7}})(?:(?:\.\d{{1,3}}){{3}})?(?![\p{{L}}\p{{N}}:])",
    "phone": r"(\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ -]?\d{3,4}[ -]?\d{3,4}|\d{3}[ .-]\d{3}[ .-]\d{4}"
             r"|0\d{1,4}[ /-]\d{3,4}[ -]?\d{2,4})(?!\d)"
             r"|(\+\d{1,3}[ .-])\d{2,4}(?:[ .-]?\d{2,4}){2,3}(?!\d)",
    # 13 digits from 1 on are a time in milliseconds; cards of that length begin with 4.
    "number": r"()(?:(?!1\d{12}(?!\d))\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{3}-\d{2}-\d{4}"
              r"|[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)(?![\p{L}\p{N}])",
    "secret": r"()(?=[A-Za-z]*\d)(?=\d*[A-Za-z])[A-Za-z0-9]{16,}(?![\p{L}\p{N}])",
    "name": rf"((?:(?:{_TITLE})\.?\s)+)(?:\p{{Lu}}\.\s?)*+{_NAME}"
            rf"(?:\s(?:(?:van|von|der|den|de|del|da|di|la|bin|al)\s)*+(?:\p{{Lu}}\.\s?)*+{_NAME}){{0,4}}",
}
#: One scan finds entities of all types; none starts inside a word or number.
ENTITY = r"(?<![\p{L}\p{N}._%+-])(?:" + "|".join(f"(?:{p})" for p in PATTERNS.values()) + ")"


def _may_hold_entity(text: Column) -> Column:
    """A quick test that every text with an entity passes: a digit, a mark or a title."""
    titles = (F.contains(text, F.lit(t)) for names in TITLES.values() for t in names)
    return reduce(Column.__or__, titles, text.rlike("[0-9@=:]"))


def _typed(surface: Column) -> Column:
    """Type, kept part, and the rest of an entity as written."""
    kind = F.coalesce(*(F.when(surface.rlike(f"^(?:{p})$"), F.lit(t)) for t, p in PATTERNS.items()))
    kept = F.coalesce(*(F.when(kind == t, F.concat(*(F.regexp_extract(surface, f"^(?:{p})$", g)
                                                      for g in range(1, 2 + (t == "phone"))))) for t, p in PATTERNS.items()))
    return F.struct(kind.alias("type"), kept.alias("kept"), F.substr(surface, F.length(kept) + 1).alias("rest"))


def _pick(digest: Column, place: Column, choices: int | Column) -> Column:
    """A number below ``choices`` from a digest of 128 hexadecimal digits; long entities use it again."""
    byte = F.conv(F.substr(digest, (place * 2) % 126 + 1, F.lit(3)), 16, 10).cast("int")
    return byte % choices


def _letter_by_letter(text: Column, digest: Column) -> Column:
    """Another letter or digit for each one. Hexadecimal text stays hexadecimal."""
    letters = F.when(text.rlike("^[0-9a-f]+$"), 6).otherwise(26)

    def other(c: Column, i: Column) -> Column:
        return (F.when(c.rlike("[0-9]"), _pick(digest, i, 10).cast("string"))
                .when(c.rlike(r"\p{L}"), F.char(_pick(digest, i, letters) + 97)).otherwise(c))

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _draw(key: str, attempt: int) -> Column:
    """The surrogate of a canonical entity (type, style, canonical) at the given attempt."""
    digest = F.sha2(F.concat_ws("\0", F.lit(key), "type", "canonical", F.lit(str(attempt))), 512)
    octets = F.concat_ws(".", *((_pick(digest, F.lit(2 * i), 254) + 1).cast("string") for i in range(4)))
    mail = F.concat(_letter_by_letter(F.substring_index("canonical", "@", 1), digest), F.lit("@"),
                    F.substr(digest, F.lit(100), F.lit(8)), F.lit(".example.com"))
    groups = F.concat_ws(":", F.lit("2001:db8"), *(F.substr(digest, F.lit(4 * i + 1), F.lit(4)) for i in range(6)))
    result = F.when(F.col("type") == "ip", octets).when(F.col("type") == "ipv6", groups).when(F.col("type") == "email", mail)
    for (gender, script), ending in ENDINGS.items():
        parts = [F.element_at(F.lit(SYLLABLES[script]), _pick(digest, F.lit(2 * i), 16) + 1) for i in range(4 + attempt)]
        result = result.when(F.col("style") == f"{gender} {script}", F.initcap(F.concat(*parts, F.lit(ending))))
    return result.otherwise(_letter_by_letter(F.col("canonical"), digest))


def _render(rest: Column, surrogate: Column) -> Column:
    """Write the surrogate's letters and digits in the places and the case of the entity's."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def step(done: Column, c: Column) -> Column:
        new = F.substr(surrogate, done["next"], F.lit(1))
        taken = c.rlike(r"[\p{L}\p{N}]")
        return F.struct(F.concat(done["text"], F.when(~taken, c).when(c.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new))
                        .alias("text"), (done["next"] + taken.cast("int")).alias("next"))

    return F.aggregate(F.split(rest, ""), start, step, lambda done: done["text"])


def _change_words(text: Column, new: Column) -> Column:
    """``text`` with its runs of letters replaced by the strings in ``new``, one after the other."""
    return F.array_join(F.flatten(F.zip_with(F.split(text, r"\p{L}+", -1), new,
                                             lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")


def _mentions(text: Column, names: Column) -> Column:
    """``text`` with surrogates for the capitalised words that ``names`` (by lower case) has."""
    def change(word: Column) -> Column:
        new = F.when(word.rlike(r"^\p{Lu}"), F.try_element_at(names, F.lower(word)))
        return F.coalesce(F.when(word == F.upper(word), F.upper(new)).otherwise(new), word)

    return _change_words(text, F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0)), change))


def _first_of(names: str, word: Column) -> Column:
    """The surrogate of the first person of a text with this name, if possible one whose title tells the gender."""
    own = F.filter(names, lambda n: n["word"] == word)
    return F.coalesce(F.get(F.filter(own, lambda n: ~n["neutral"]), F.lit(0)), own[0])["new"]


def draw_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``surface``, its ``surrogate`` and the ``names`` in it (word in lower case, surrogate, whether its title is neutral)
    for the distinct entities in column ``surface``."""
    typed = entities.select("surface", _typed(F.col("surface")).alias("_of")).select("surface", "_of.*")
    is_name = F.col("type") == "name"
    style = F.coalesce(*(F.when(is_name & F.regexp_extract("kept", r"([^.\s]+)\.?\s$", 1).isin(names),
                                F.lit(" ".join(which))) for which, names in TITLES.items()), F.lit(""))
    words = F.when(is_name, F.regexp_extract_all("rest", F.lit(r"\p{L}+"), F.lit(0))).otherwise(F.array("rest"))
    typed = typed.withColumnRenamed("rest", "whole").withColumn("rest", F.col("whole")).withColumn("style", style)
    typed = typed.select("surface", "type", "kept", "whole", "style", F.posexplode(words).alias("_at", "rest"))
    # Persons of one name but another gender are not the same.
    plain = F.when(is_name, F.concat_ws(" ", "style", F.lower("rest"))) \
        .when(F.col("type").isin("email", "ip", "ipv6"), F.lower("rest")) \
        .otherwise(F.lower(F.regexp_replace("rest", r"[^\p{L}\p{N}]", "")))
    typed = keep(typed.withColumn("canonical", plain), "entities")
    # Initials are too few for surrogates of their own, and "van" or "'s" tell nothing.
    short = is_name & ((F.length("rest") == 1) | (F.col("rest") == F.lower("rest")))
    open_ones = typed.filter(~short).groupBy("type", "canonical").agg(F.min("style").alias("style"))
    originals = typed.select("type", F.when(is_name, F.lower("rest")).otherwise(F.col("canonical"))
                             .alias("_low")).distinct()
    drawn, attempt = [], 0
    while attempt == 0 or not open_ones.isEmpty():
        tried = open_ones.withColumn("surrogate", _draw(key, attempt)).withColumn("_low", F.lower("surrogate"))
        used = reduce(DataFrame.unionByName, [d.select("type", F.lower("surrogate").alias("_low")) for d in drawn], originals)
        free = tried.join(used, ["type", "_low"], "left_anti")
        won = (free.groupBy("type", "_low").agg(F.min(F.struct("canonical", "surrogate")).alias("_first"))
               .select("type", "_first.*"))
        drawn.append(keep(won, "surrogates"))
        open_ones = keep(open_ones.join(drawn[-1], ["type", "canonical"], "left_anti"), "collisions")
        attempt += 1
    whole = F.col("type").isin("email", "ip", "ipv6", "name")
    upper = (F.col("rest") == F.upper("rest")) & (F.col("rest") != F.lower("rest"))
    digest = F.sha2(F.concat_ws("\0", F.lit(key), F.lit("initial"), "canonical"), 512)
    initial = F.coalesce(*(F.when(F.col("style").endswith(script), F.upper(F.substr(
        F.element_at(F.lit(syllables), _pick(digest, F.lit(0), 16) + 1), F.lit(1), F.lit(1)))) for script, syllables in SYLLABLES.items()))
    written = F.when(short, F.when(upper, initial).otherwise(F.col("rest"))) \
        .when(whole, F.when(upper, F.upper("surrogate")).otherwise(F.col("surrogate"))) \
        .otherwise(_render(F.col("rest"), F.col("surrogate")))
    name = F.when(is_name & ~short, F.struct(
        F.lower("rest").alias("word"), F.col("surrogate").alias("new"), F.startswith("style", F.lit("neutral")).alias("neutral")))
    parts = (typed.join(reduce(DataFrame.unionByName, drawn), ["type", "canonical"], "left")
             .groupBy("surface", "type", "kept", "whole")
             .agg(F.sort_array(F.collect_list(F.struct("_at", written.alias("written"))))["written"].alias("_parts"),
                  F.collect_list(name).alias("names")))
    return parts.select("surface", F.concat("kept", F.when(is_name, _change_words(F.col("whole"), F.col("_parts")))
                                            .otherwise(F.col("_parts")[0])).alias("surrogate"), "names")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``; all other columns stay as they are.

    Null and empty texts and texts without entities stay too. Repeated rows get the same
    surrogates. Whoever knows ``key`` can test guesses about the originals, so keep it secret.
    """
    found = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    lists = keep(docs.filter(_may_hold_entity(F.col("text"))).select(found.alias("_found")).filter(F.size("_found") > 0)
                 .groupBy(F.sha2(F.array_join("_found", "\0"), 256).alias("_list")).agg(F.first("_found").alias("_found")),
                 "entity-lists")
    each = lists.select("_list", F.posexplode("_found").alias("_place", "surface"))
    surrogates = draw_surrogates(each.select("surface").distinct(), key)
    written = keep(each.join(surrogates, "surface").groupBy("_list")
                   .agg(F.sort_array(F.collect_list(F.struct("_place", "surrogate", "names"))).alias("_all"))
                   .select("_list", F.col("_all.surrogate").alias("_new"),
                           F.array_distinct(F.flatten("_all.names")).alias("_names")), "written")
    # Of persons who share a name, a mention without a title means the first, and one with a neutral title too.
    words = F.array_distinct(F.col("_names.word"))
    names = F.map_from_arrays(words, F.transform(words, lambda w: _first_of("_names", w)))
    doctors = F.filter("_names", lambda n: n["neutral"] & (_first_of("_names", n["word"]) != n["new"]))
    same = F.map_from_arrays(F.transform(doctors, lambda n: F.lower(n["new"])),
                             F.transform(doctors, lambda n: _first_of("_names", n["word"])))
    has = F.coalesce(_may_hold_entity(F.col("text")) & F.col("text").rlike(ENTITY), F.lit(False))
    hits = (docs.filter(has).withColumn("_list", F.sha2(F.array_join(found, "\0"), 256)).join(written.hint("merge"), "_list")
            .withColumn("_between", F.split("text", ENTITY, -1)).withColumn("_map", names).withColumn("_same", same)
            .withColumn("_new", F.when(F.size("_same") > 0, F.transform("_new", lambda x: _mentions(x, F.col("_same"))))
                        .otherwise(F.col("_new")))
            .withColumn("_between", F.when(F.size("_names") > 0, F.transform("_between", lambda x: _mentions(x, F.col("_map"))))
                        .otherwise(F.col("_between")))
            # The parts between entities and the surrogates take turns.
            .withColumn("text", F.array_join(F.flatten(F.zip_with(
                "_between", "_new", lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")))
    return docs.filter(~has).unionByName(hits.select(*docs.columns))
