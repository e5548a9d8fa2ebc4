"""Keep-last and best-record deduplication.

Both are `row_number() = 1` windows, which Spark plans with a partial
`WindowGroupLimit` before the shuffle: a hot key (for example every law
without an item id) is cut to one row per map task before it is exchanged,
so no single task receives a third of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexcat.functions.text import is_filled, match_key

ORDER = ["batch_seq", "row_seq"]

# Fields counted by the completeness score, and the four that count twice.
SCORE_FIELDS = [
    "doc_code", "title", "doc_type", "issuer", "status", "issued_date",
    "effective_date", "signer_title", "signer", "scope", "item_id", "region_id", "url",
]
BONUS_FIELDS = ["issued_date", "effective_date", "status", "issuer"]


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def keep_last(df: DataFrame, keys: Sequence[str | Column], order: Sequence[str] = ORDER) -> DataFrame:
    """Last row per key by `order` (greatest wins); NULL keys equal each other.

    With no keys the input is returned unchanged.
    """
    if not keys:
        return df
    w = Window.partitionBy(*_cols(keys)).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def item_key(c: str = "item_id") -> Column:
    """Law item id as a grouping key: NULL and '' are one shared value."""
    return F.coalesce(F.col(c), F.lit(""))


def completeness(df: DataFrame) -> DataFrame:
    """Add `score` (0..17) and `len_hint` used to choose the best record."""
    score = sum(
        (F.when(is_filled(F.col(c)), 1).otherwise(0) for c in SCORE_FIELDS + BONUS_FIELDS),
        F.lit(0),
    )
    len_hint = (
        F.length(F.coalesce(F.col("title"), F.lit("-")))
        + F.length(F.coalesce(F.col("issuer"), F.lit("-")))
    )
    return df.withColumn("score", score.cast("int")).withColumn("len_hint", len_hint.cast("int"))


def with_match_keys(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("code_key", match_key(F.col("doc_code")))
        .withColumn("title_key", match_key(F.col("title")))
        .withColumn("matchable", F.col("code_key").isNotNull() & F.col("title_key").isNotNull())
    )


def scored(df: DataFrame) -> DataFrame:
    """Add what `best_record` compares, for rows that are compared many times."""
    return completeness(with_match_keys(df))


def best_record(
    df: DataFrame,
    group: Sequence[str] = ("mode",),
    order: Sequence[str] = ORDER,
) -> DataFrame:
    """Keep the most complete row per (group, normalised code, normalised title).

    Ties go to the greater length hint, then to the later row.  Rows without
    both keys are not grouped and all survive: each forms a group of its own,
    keyed by its (unique) order, so unmatchable rows never share one NULL-key
    partition.  One window pass, no union of two branches of the input.
    Rows that `scored` was applied to keep their keys and scores.
    """
    cols = df.columns
    keyed = df if "matchable" in cols else scored(df)
    matchable = F.col("matchable")
    single = F.when(~matchable, F.struct(*[F.col(c) for c in order]))
    w = Window.partitionBy(
        *group,
        F.when(matchable, F.col("code_key")),
        F.when(matchable, F.col("title_key")),
        single,
    ).orderBy(F.col("score").desc(), F.col("len_hint").desc(), *[F.col(c).desc() for c in order])
    return keyed.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(*cols)
