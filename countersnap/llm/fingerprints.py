"""Winnowed fingerprints: a sparse, position-keeping choice of a text's k-gram hashes.

Words (cut after eight characters, so that text without blanks works too) are hashed; each
run of ``GRAM`` words gets the value of a polynomial rolling hash; of each ``WINDOW``
neighbouring values the smallest is chosen, the rightmost one on ties. Any passage of
``GRAM + WINDOW - 1`` words that two texts share therefore gives both a common value.

A null text counts as empty. Texts without words have an empty fingerprint; texts with fewer
than ``GRAM`` words have one value. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from countersnap.llm.common import code_points_lower, let

GRAM = 4
WINDOW = 8  # a power of two
PIECE = r"[^\x20\x09-\x0D]{1,8}"

# Values stay below 2^39, so that a value times the base fits a long, and a value with its
# position in the low 24 bits does too.
PRIME = 2**39 - 7
BASE = 8_388_593
PLACES = 1 << 24


def _grams(words: Column) -> Column:
    def value(first: Column, i: Column) -> Column:
        rolled = first
        for ahead in range(1, GRAM):
            rolled = (rolled * BASE + F.coalesce(F.get(words, i + ahead), F.lit(0))) % PRIME
        return rolled * PLACES + (PLACES - 1 - i % PLACES)

    full = F.greatest(F.size(words) - (GRAM - 1), F.least(F.size(words), F.lit(1)))
    return F.slice(F.transform(words, value), F.lit(1), full)


def _lowest(values: Column, width: int) -> Column:
    """The smallest of each WINDOW neighbours, by doubling the width covered."""
    if width == WINDOW:
        full = F.greatest(F.size(values) - (WINDOW - 1), F.least(F.size(values), F.lit(1)))
        return F.array_distinct(F.slice(values, F.lit(1), full))
    wider = F.transform(values, lambda x, i: F.least(x, F.get(values, i + width)))
    return let(wider, lambda v: _lowest(v, width * 2))


def winnow(text: Column) -> Column:
    """The chosen values in text order, each as value * 2^24 + (2^24 - 1 - word position)."""
    words = F.regexp_extract_all(code_points_lower(F.coalesce(text, F.lit(""))), F.lit(PIECE), F.lit(0))
    hashes = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(PRIME)))
    return let(hashes, lambda h: let(_grams(h), lambda g: _lowest(g, 1)))


def places(fingerprint: Column) -> Column:
    """The chosen k-grams as structs of value and word position."""
    return F.transform(
        fingerprint,
        lambda x: F.struct(
            F.floor(x / PLACES).alias("value"), (PLACES - 1 - x % PLACES).alias("word")
        ),
    )


def values(fingerprint: Column) -> Column:
    """The distinct values, without positions."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, 24)))


def likeness(a: Column, b: Column) -> Column:
    """Shared values over all values of two fingerprints; 1 for two empty ones."""
    def share(pair: Column) -> Column:
        x, y = pair["x"], pair["y"]
        common = F.size(F.array_intersect(x, y))
        every = F.size(x) + F.size(y) - common
        return F.when(every == 0, 1.0).otherwise(common / every)

    return let(F.struct(values(a).alias("x"), values(b).alias("y")), share)


def digest(fingerprint: Column) -> Column:
    """A short text that is equal for equal fingerprints."""
    return F.sha2(F.array_join(fingerprint.cast("array<string>"), " ").cast("binary"), 256)
