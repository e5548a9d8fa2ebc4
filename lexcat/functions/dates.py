"""Date normalisation as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexcat.functions.text import is_missing, utrim

_DMY_SLASH = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_DMY_DASH = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_dmy(c: Column, sep: str = "/") -> Column:
    """The calendar date of text reading as d/m/yyyy (or d-m-yyyy), else NULL.

    Day and month take one or two digits; impossible dates such as 31/02
    give NULL.
    """
    shape = _DMY_SLASH if sep == "/" else _DMY_DASH
    return F.when(c.rlike(shape), F.try_to_date(c, f"d{sep}M{sep}yyyy"))


def law_date(c: Column) -> Column:
    """Law date rule: d/m/yyyy becomes yyyy-MM-dd; other text stays as given."""
    return F.coalesce(F.date_format(parse_dmy(c, "/"), "yyyy-MM-dd"), c)


def directive_date(c: Column) -> Column:
    """Directive date rule: d-m-yyyy becomes yyyy-MM-dd; anything else is NULL."""
    return F.date_format(parse_dmy(c, "-"), "yyyy-MM-dd")


def normalized_law_date(c: Column) -> Column:
    """Stored law date: trimmed, missing as NULL, d/m/yyyy as ISO text."""
    t = utrim(c)
    return F.when(~is_missing(c), law_date(t))


def iso_date(c: Column) -> Column:
    """The date of text that is a valid yyyy-MM-dd date, else NULL."""
    return F.when(c.rlike(_ISO), F.try_to_date(c, "yyyy-MM-dd"))
