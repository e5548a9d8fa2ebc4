"""Hashes of word shingles as DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5
BETWEEN_WORDS = r"[^\p{L}\p{M}\p{N}]+"


def words_of(text: str, between: str = BETWEEN_WORDS) -> Column:
    """The lower-cased words of a text column; none if it is null."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), between), lambda w: w != "")


def with_shingles(rows: DataFrame, text: str, name: str, size: int = WORDS) -> DataFrame:
    """`rows` with `name`: the 64-bit hash of every `size`-word shingle of a text, in text order.

    A text of fewer words has one shingle, its whole sequence, even if that is empty.
    Each word is hashed once; a shingle's hash is that of its words' hashes.
    Spread the column with the outer form of `explode` (it is never empty): the
    plain form adds a filter on its size, for which Spark would compute the
    words once more for every shingle.
    """
    hashed = rows.withColumn("_words", F.transform(words_of(text), lambda w: F.xxhash64(w)))
    n = F.size("_words")
    whole = F.array(F.aggregate("_words", F.lit(0).cast("long"), lambda seen, w: F.xxhash64(seen, w)))
    starts = F.slice("_words", 1, F.greatest(n - (size - 1), F.lit(0)))
    shingles = F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get("_words", i + j) for j in range(1, size)]))
    return hashed.withColumn(name, F.when(n < size, whole).otherwise(shingles)).drop("_words")
