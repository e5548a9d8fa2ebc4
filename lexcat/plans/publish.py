"""Publish the catalogue: four UTF-8 CSV tables with '-' for missing values.

Laws of both modes are consolidated, then combined (local rows replace
central rows of the same law); directives are published as consolidated.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexcat.plans import consolidate as cons
from lexcat.schemas import (
    DIRECTIVE_FIELDS,
    DIRECTIVE_INFO,
    DOWNLOAD_FIELDS,
    LAW_DOWNLOAD,
    LAW_FIELDS,
    LAW_INFO,
    LAW_RELATION,
    RELATION_FIELDS,
)
from lexcat.sources.tables import path_exists, replace_file

# The value written for a missing field in published files.
MISSING = "-"
# Values are written as they are: edge spaces stay, and quotes are doubled as in other CSV tools.
FAITHFUL = {"emptyValue": "", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
PUBLISHED = {"law_info": LAW_INFO, "law_relation": LAW_RELATION, "law_download": LAW_DOWNLOAD, "directive_info": DIRECTIVE_INFO}
# The small file that names the published version's folder.
CURRENT = "current.txt"


@dataclass
class Catalogue:
    """The four published tables, before missing values are written as '-'."""

    law_info: DataFrame
    law_relation: DataFrame
    law_download: DataFrame
    directive_info: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "law_info": self.law_info.select(*LAW_FIELDS),
            "law_relation": self.law_relation.select("id", *RELATION_FIELDS),
            "law_download": self.law_download.select("id", *DOWNLOAD_FIELDS),
            "directive_info": self.directive_info.select(*DIRECTIVE_FIELDS),
        }


def from_stored(law_rows: DataFrame, relation_rows: DataFrame, download_rows: DataFrame, directive_rows: DataFrame) -> Catalogue:
    """The catalogue combined from stored rows of both modes."""
    return Catalogue(
        law_info=cons.combine_info(cons.consolidate_laws_ordered(law_rows)),
        law_relation=cons.combine_relations(cons.consolidate_relations(relation_rows)),
        law_download=cons.combine_downloads(cons.consolidate_downloads(download_rows)),
        directive_info=cons.consolidate_directives(directive_rows),
    )


def from_modes(law_info: DataFrame, law_relation: DataFrame, law_download: DataFrame, directive_info: DataFrame) -> Catalogue:
    """The catalogue combined from consolidated tables of both modes, as harvests and refreshes write them.

    A mode has one row per law there, so no order within a mode is needed.
    """
    return Catalogue(
        law_info=cons.combine_info(law_info, order=[]),
        law_relation=cons.combine_relations(law_relation),
        law_download=cons.combine_downloads(law_download),
        directive_info=directive_info,
    )


def as_published(df: DataFrame) -> DataFrame:
    """Every NULL text value written as '-'; other values unchanged."""
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.fillna(MISSING, subset=strings)


def write_catalogue(catalogue: Catalogue, out_dir: str, mode: str = "overwrite") -> dict[str, str]:
    """Write the four tables as UTF-8 CSV folders with a header.

    An empty table is still written (a header-only file), so readers always
    find all four tables.  Returns the folder of each table.
    """
    paths = {}
    for name, df in catalogue.tables().items():
        path = f"{out_dir.rstrip('/')}/{name}"
        (
            as_published(df)
            .write.mode(mode)
            .option("header", True)
            .option("encoding", "UTF-8")
            .options(**FAITHFUL)
            .csv(path)
        )
        paths[name] = path
    return paths


def publish_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table by name, and whether it was produced."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("produced", F.col("rows") > 0)


def read_published(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a published table back with its schema ('-' stays text)."""
    reader = spark.read.schema(schema).option("header", True).option("encoding", "UTF-8").option("multiLine", True)
    return reader.options(**FAITHFUL).csv(path)


def publish(spark: SparkSession, catalogue: Catalogue, out_dir: str) -> str:
    """Write the four tables and a summary of them to a new folder, then make it the published version.

    Readers follow `current.txt`, which is replaced in one step: they see the
    version before or all of the new one.  A run that stops earlier leaves the
    published version as it was.  Earlier versions stay until their owner
    removes them.  Returns the new version's folder.
    """
    version = f"versions/{uuid.uuid4().hex}"
    folder = f"{out_dir.rstrip('/')}/{version}"
    paths = write_catalogue(catalogue, folder, mode="error")
    written = {name: read_published(spark, path, PUBLISHED[name]) for name, path in paths.items()}
    publish_summary(written).write.parquet(f"{folder}/summary")
    replace_file(spark, f"{out_dir.rstrip('/')}/{CURRENT}", version)
    return folder


def current_folder(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the published version; None before the first."""
    path = f"{out_dir.rstrip('/')}/{CURRENT}"
    return f"{out_dir.rstrip('/')}/{spark.read.text(path).first()[0]}" if path_exists(spark, path) else None


def read_current(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A table of the published version; empty before the first."""
    folder = current_folder(spark, out_dir)
    if folder is None:
        return spark.createDataFrame([], PUBLISHED[table])
    return read_published(spark, f"{folder}/{table}", PUBLISHED[table])
