"""Complete runs: harvest or refresh everything, then publish the four tables.

Each run writes its tables, deltas, ledgers and reports below one folder and
ends by publishing a version there.  A run that stopped midway is repeated with
the same arguments and gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lexcat.plans import harvest as hv
from lexcat.plans import publish as pub
from lexcat.plans import refresh as rf

MODES = ["central", "local"]
MODE = StructField("mode", StringType())


def harvest_all(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Harvest both law modes and the directives from captured pages, and publish them.

    Writes each mode's tables and failed urls to `<out_dir>/<mode>`, those of
    directives to `<out_dir>/directive`.  Returns the published version's folder.
    """
    base = out_dir.rstrip("/")
    for mode in MODES:
        hv.run_law_harvest(spark, tables_dir, base, mode)
    hv.run_directive_harvest(spark, tables_dir, base)

    def both(table: str) -> DataFrame:
        central, local = [spark.read.parquet(f"{base}/{mode}/{table}").withColumn("mode", F.lit(mode)) for mode in MODES]
        return central.unionByName(local)

    directives = spark.read.parquet(f"{base}/directive/directive_info")
    return pub.publish(spark, pub.from_modes(both("law_info"), both("law_relation"), both("law_download"), directives), base)


def refresh_all(spark: SparkSession, tables_dir: str, out_dir: str, batch_seq: int | None = None) -> str:
    """Refresh both law modes and the directives on top of earlier refreshes in `out_dir`, and publish them.

    The deltas of all tables carry the same batch id, by default one more than
    any stored one; name it to repeat a run that stopped.  Writes what
    `run_law_refresh` and `run_directive_refresh` write.  Returns the published
    version's folder.
    """
    base = out_dir.rstrip("/")
    if batch_seq is None:
        batch_seq = rf.next_batch(rf.Inputs.read(spark, tables_dir, base))
    rf.run_law_refresh(spark, tables_dir, base, batch_seq)
    rf.run_directive_refresh(spark, tables_dir, base, batch_seq)
    # A table without rows has no files to tell its columns.
    tables = [spark.read.schema(StructType([*schema.fields, MODE])).parquet(f"{base}/{t}") for t, schema in pub.PUBLISHED.items()]
    return pub.publish(spark, pub.from_modes(*tables), base)
