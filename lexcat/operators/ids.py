"""Gapless serial ids without a global window.

A window over the whole table would pull every row into one task.  Instead
the rows are range-partitioned on the order columns and checkpointed, so the
buckets are fixed; the per-bucket counts (one row per bucket, a bounded
table) give each bucket its offset, and each row adds its position inside
the bucket.  Two passes over the data, no single-task bottleneck.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexcat.session import checkpoint_dir, shuffle_partitions


def serial_ids(
    df: DataFrame,
    order: Sequence[str],
    name: str = "id",
    group: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Replace `name` by 1..N in `order`, restarting per `group` if given.

    `order` must be unique within a group for the numbering to be
    deterministic.  The id column comes first, followed by the other columns.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = buckets or max(1, shuffle_partitions(spark))
    keep = [c for c in df.columns if c != name]
    ranged = (
        df.select(*keep)
        .repartitionByRange(n, *group, *order)
        .sortWithinPartitions(*group, *order)
        .withColumn("_bucket", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # Position inside the bucket: monotonically_increasing_id packs the
    # partition id in the upper bits and the row index in the lower 33 bits.
    ranged = ranged.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_bucket").cast("long"), 33))
    # One row per (group, bucket): the first position and count of each.
    counts = ranged.groupBy(*group, "_bucket").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    numbered = ranged.join(F.broadcast(offsets), [*group, "_bucket"]).withColumn(
        name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long")
    )
    return numbered.select(name, *keep)
