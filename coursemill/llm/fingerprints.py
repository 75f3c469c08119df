"""Document fingerprints by one-permutation MinHash.

Every run of ``WORDS`` words is hashed once. The upper bits of the hash choose one of
``BINS`` bins, and each bin keeps its smallest hash. An empty bin borrows the value of
a filled one: each empty bin has its own fixed random order of all bins and takes
the first filled one in it (optimal densification), so two texts borrow alike. Only the
low 8 bits of each value are kept, eight bins to a long. Unequal values agree in them
once in 256 times, and ``likeness`` corrects for it.

All of this is built from SQL functions; a text's fingerprint needs no other row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words of a run, and bins of a fingerprint (a power of two). A likeness J is off by about sqrt(J (1 - J) / BINS).
WORDS, BINS = 5, 128
_BIN_BITS = BINS.bit_length() - 1


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column) -> Column:
    """The packed fingerprint of a text, an array of longs.

    Words are separated by ASCII white space, and their case does not count. A text of fewer
    than ``WORDS`` words is one run. A null text, or one without words, has an empty array.
    """
    none = F.array().cast("array<long>")
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \t-\r]+"), lambda w: w != "")
    runs = _with(F.transform(words, lambda w: F.xxhash64(w)), lambda own: F.when(F.size(own) > 0, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(own) - WORDS, F.lit(0))),
        # Places beyond the end are null, which leaves a hash as it is.
        lambda i: F.xxhash64(*(F.get(own, i + k) for k in range(WORDS))))).otherwise(none))

    def bin_of(value: Column) -> Column:
        return F.shiftrightunsigned(value, 64 - _BIN_BITS)

    # In sorted order the hashes of a bin lie together, the smallest first. A filled bin is its number and 8 bits.
    filled = _with(F.sort_array(runs), lambda own: F.transform(
        F.filter(own, lambda value, i: (i == 0) | (bin_of(value) != bin_of(F.get(own, i - 1)))),
        lambda value: F.shiftleft(bin_of(value), 8).bitwiseOR(value.bitwiseAND(F.lit(255)))))
    return _with(filled, lambda own: F.when(F.size(own) > 0, _with(_densified(own), _packed)).otherwise(none))


def _densified(filled: Column) -> Column:
    """The 8 bits of every bin; an empty bin has those of the filled bin that comes first in its own random order."""
    number = F.transform(filled, lambda full: F.shiftright(full, 8))
    empty = F.array_except(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")), number)
    # The lowest bit marks empty bins. Sorted by number, each bin is at its own place.
    every = F.sort_array(F.concat(F.transform(filled, lambda full: F.shiftleft(full, 1)),
                                  F.transform(empty, lambda i: F.shiftleft(i, 9).bitwiseOR(F.lit(1)))))
    values = F.transform(every, lambda x: F.when(x.bitwiseAND(F.lit(1)) == 0, F.shiftright(x, 1).bitwiseAND(F.lit(255))))

    def borrow(own: Column, i: Column) -> Column:
        # The order of a bin begins with the places in two hashes of its number. All others follow by a hash of both.
        def first(seed: int) -> Column:
            return _with(F.xxhash64(i, F.lit(seed)), lambda order: F.coalesce(*(
                F.get(own, F.shiftrightunsigned(order, _BIN_BITS * k).bitwiseAND(F.lit(BINS - 1)).cast("int"))
                for k in range(64 // _BIN_BITS))))
        rest = F.array_min(F.transform(filled, lambda full: F.xxhash64(i, F.shiftright(full, 8))
                                       .bitwiseAND(F.lit(~255)).bitwiseOR(full.bitwiseAND(F.lit(255)))))
        return F.coalesce(first(1), first(2), rest.bitwiseAND(F.lit(255)))

    return _with(values, lambda own: F.transform(own, lambda value, i: F.coalesce(value, borrow(own, i))))


def _packed(bins: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.lit(BINS), F.lit(8)), lambda i: F.reduce(
        F.slice(bins, i, 8), F.lit(0).cast("long"), lambda packed, value: F.shiftleft(packed, 8).bitwiseOR(value.bitwiseAND(F.lit(255)))))


def as_hex(packed: Column) -> Column:
    """A fingerprint as a string of two hexadecimal digits for each bin."""
    return F.lower(F.array_join(F.transform(packed, lambda part: F.lpad(F.hex(part), 16, "0")), ""))


def likeness(one: Column, two: Column) -> Column:
    """The estimated Jaccard similarity (0 to 1) of the word runs of two texts, from their fingerprints.

    Two texts without words are alike (1), one with and one without are not (0).
    """
    def different(a: Column, b: Column) -> Column:
        # The lowest bit of each byte becomes 1 if any bit of the byte differs.
        bits = a.bitwiseXOR(b)
        for shift in (4, 2, 1):
            bits = _or_shifted(bits, shift)
        return F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))

    unequal = F.reduce(F.zip_with(one, two, different), F.lit(0), lambda total, n: total + n)
    by_chance = 1 / 256
    estimate = (1 - unequal / BINS - by_chance) / (1 - by_chance)
    return (F.when((F.size(one) == 0) | (F.size(two) == 0), (F.size(one) == F.size(two)).cast("double"))
            .otherwise(F.greatest(estimate, F.lit(0.0))))


def _or_shifted(bits: Column, shift: int) -> Column:
    return _with(bits, lambda own: own.bitwiseOR(F.shiftrightunsigned(own, shift)))
