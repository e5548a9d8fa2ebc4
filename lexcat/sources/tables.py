"""Read the input tables with their explicit schemas.

A table is a parquet file or folder `<tables_dir>/<name>.parquet`.  Schemas
are never inferred, so a column that looks numeric in one file cannot turn
into a number and break exact key comparison.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexcat import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(hadoop_conf).exists(jpath))


def replace_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one step: readers find the old text or the new one."""
    jvm, hadoop_conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target, draft = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}")
    fs = target.getFileSystem(hadoop_conf)
    out = fs.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), hadoop_conf).rename(fs.makeQualified(draft), fs.makeQualified(target), options)


def optional_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table that may be missing: a missing table reads as empty."""
    path = table_path(tables_dir, name)
    if path_exists(spark, path):
        return spark.read.schema(schemas.TABLES[name]).parquet(path)
    return spark.createDataFrame([], schemas.TABLES[name])


def by_folder(df: DataFrame, partitions: Sequence[str]) -> DataFrame:
    """`df` for a write partitioned by those columns: the rows of a folder come together first.

    Otherwise every task writes a file of its own into each folder.  Folders
    with many rows are still written by several tasks.
    """
    return df.hint("rebalance", *[F.col(c) for c in partitions])


def written_once(df: DataFrame, path: str) -> DataFrame:
    """`df` as it was first written to `path`; a write that did not end is done again."""
    spark = df.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
