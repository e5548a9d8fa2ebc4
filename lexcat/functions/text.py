"""Text cleansing as Spark column expressions.

Java regular expressions only treat no-break and other Unicode spaces as
white space under the `(?U)` flag, and Spark's `trim` only removes ASCII
spaces, so every rule here goes through `(?U)\\s`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Values that stand for "no value" in stored rows once trimmed and lower-cased.
MISSING_TOKENS = ["", "-", "none"]


def utrim(c: Column) -> Column:
    """Trim Unicode white space (including no-break spaces) from both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def squish(c: Column) -> Column:
    """Collapse every run of Unicode white space to one space and trim."""
    return F.btrim(F.regexp_replace(c, r"(?U)\s+", " "), F.lit(" "))


def is_missing(c: Column) -> Column:
    """NULL, or trimmed and lower-cased one of '', '-', 'none' (one regex)."""
    return c.isNull() | c.rlike(r"(?iU)^\s*(?:-|none)?\s*$")


def is_filled(c: Column) -> Column:
    return ~is_missing(c)


def null_if_missing(c: Column) -> Column:
    """The value unchanged, or NULL when it stands for a missing value."""
    return F.when(is_filled(c), c)


def match_key(c: Column) -> Column:
    """Normalised matching key: trimmed, white space collapsed, lower-cased.

    The results '', '-' and 'none' become NULL.  No accent folding or Unicode
    composition is applied, so only case and spacing are ignored.
    """
    k = F.lower(squish(c))
    return F.when(~k.isin(MISSING_TOKENS), k)


def file_name(path: Column) -> Column:
    """The text after the last '/' of a stored chunk path."""
    return F.substring_index(path, "/", -1)


def blank_or_null(c: Column) -> Column:
    return c.isNull() | (utrim(c) == "")


@F.pandas_udf(T.StringType())
def nfc(s):
    """Unicode NFC composition (Spark SQL has no normalisation function).

    Vectorised over Arrow batches; used on short label columns only.
    """
    import unicodedata

    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))
