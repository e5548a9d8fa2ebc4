"""Skew-safe sequential windows: previous row and running counts per key.

A plain `Window.partitionBy(key).orderBy(...)` sends every row of a key to
one task; a key holding a third of the table would then stall the job.
These helpers split each key into ordered sub-buckets (a coarse function of
the order that never decreases along it), do the work inside the
sub-buckets in parallel, and stitch the sub-buckets together with a small
per-bucket summary table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Sequence[str | Column],
    fields: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add `prev_<field>` (the previous row's values within the key) and
    `is_first` (no previous row).

    `bucket` expressions must be non-decreasing along `order` within a key.
    """
    b_names = [f"_b{i}" for i in range(len(bucket))]
    dfb = df.withColumns({n: _c(e) for n, e in zip(b_names, bucket)})
    inner = Window.partitionBy(*keys, *b_names).orderBy(*order)
    local = dfb.withColumns({f"{prefix}{f}": F.lag(f).over(inner) for f in fields}).withColumn(
        "_rn", F.row_number().over(inner)
    )
    # Last row of every (key, bucket): the predecessor of the next bucket's first row.
    ordkey = F.struct(*[F.col(c) for c in order])
    summary = dfb.groupBy(*keys, *b_names).agg(
        F.max_by(F.struct(*[F.col(f) for f in fields]), ordkey).alias("_last")
    )
    outer = Window.partitionBy(*keys).orderBy(*b_names)
    links = summary.withColumn("_prev_last", F.lag("_last").over(outer)).drop("_last")
    joined = local.join(links, [*keys, *b_names], "left")
    first_in_bucket = F.col("_rn") == 1
    out = joined.withColumns(
        {
            f"{prefix}{f}": F.when(first_in_bucket, F.col(f"_prev_last.{f}")).otherwise(F.col(f"{prefix}{f}"))
            for f in fields
        }
    ).withColumn("is_first", first_in_bucket & F.col("_prev_last").isNull())
    return out.drop("_rn", "_prev_last", *b_names)


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Sequence[str | Column],
    flag: Column,
    name: str,
) -> DataFrame:
    """Add `name`: the number of rows with `flag` true up to and including
    this row, in `order`, within the key."""
    b_names = [f"_b{i}" for i in range(len(bucket))]
    dfb = df.withColumns({n: _c(e) for n, e in zip(b_names, bucket)}).withColumn(
        "_flag", F.when(flag, 1).otherwise(0)
    )
    inner = (
        Window.partitionBy(*keys, *b_names)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = dfb.withColumn("_local", F.sum("_flag").over(inner))
    summary = dfb.groupBy(*keys, *b_names).agg(F.sum("_flag").alias("_bsum"))
    outer = Window.partitionBy(*keys).orderBy(*b_names).rowsBetween(Window.unboundedPreceding, -1)
    links = summary.withColumn("_before", F.coalesce(F.sum("_bsum").over(outer), F.lit(0))).drop("_bsum")
    joined = local.join(links, [*keys, *b_names], "left")
    return joined.withColumn(name, (F.col("_local") + F.col("_before")).cast("long")).drop(
        "_flag", "_local", "_before", *b_names
    )
