"""Short fingerprints of documents whose agreement estimates their likeness.

One-permutation MinHash: every five-word shingle is hashed once, the hash's
upper bits choose one of 128 bins, and each bin keeps its smallest hash.  An
empty bin borrows the value of a full one; a hash of the two bins' numbers
decides which, so that documents with the same full bins borrow alike.  Of each
bin only the four lowest bits are stored, as one hexadecimal digit.  Two
unrelated bins agree by chance once in sixteen; `likeness` corrects for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexcat.llm.shingles import with_shingles

BINS = 128
BIN_SHIFT = 64 - (BINS - 1).bit_length()
DIGITS = "0123456789abcdef"

SMALLEST = f"""filter(_sorted, (h, i) -> i = 0
    or shiftrightunsigned(h, {BIN_SHIFT}) != shiftrightunsigned(get(_sorted, i - 1), {BIN_SHIFT}))"""
# Each bin's number is followed by its digit.  An empty bin takes the digit of the full bin with the smallest hash.
FULL = f"transform(_least, h -> shiftrightunsigned(h, {BIN_SHIFT}) * 16 + (h & 15L))"
EMPTY = f"array_except(sequence(0L, {BINS - 1}L), transform(_least, h -> shiftrightunsigned(h, {BIN_SHIFT})))"
BORROWED = f"""transform({EMPTY}, b -> b * 16 + (15L & array_min(
    transform(_least, h -> (xxhash64(b, shiftrightunsigned(h, {BIN_SHIFT})) & -16L) | (h & 15L)))))"""


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """`rows` with `name`, the fingerprint of a text column: 128 hexadecimal digits.

    Equal texts have equal fingerprints.  A null text counts as empty, and
    texts without words have a fingerprint of their own.  Words are runs of
    letters and digits, in lower case.
    """
    return (
        with_shingles(rows, text, "_shingles")
        .withColumn("_sorted", F.sort_array("_shingles"))
        .withColumn("_least", F.expr(SMALLEST))
        .withColumn("_digits", F.expr(f"sort_array(concat({FULL}, {BORROWED}))"))
        .withColumn(name, F.expr(f"array_join(transform(_digits, d -> substr('{DIGITS}', cast(d & 15L as int) + 1, 1)), '')"))
        .drop("_shingles", "_sorted", "_least", "_digits")
    )


def likeness(one: str, other: str) -> Column:
    """Estimated share of common shingles, from 0 to 1, of two fingerprint columns."""
    same = F.expr(f"aggregate(sequence(1, {BINS}), 0, (n, i) -> n + if(substr({one}, i, 1) = substr({other}, i, 1), 1, 0))")
    chance = 1 / len(DIGITS)
    return F.greatest((same / BINS - chance) / (1 - chance), F.lit(0.0))
