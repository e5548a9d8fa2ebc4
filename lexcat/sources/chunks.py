"""Read folders of CSV chunk files as stored rows.

Chunk files may list their columns in different orders, so every row is
matched with the header of its own file, by name.  Spark reads each file in
one task and in order; the driver neither lists nor opens any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexcat.schemas import TABLES
from lexcat.sources.tables import path_exists

# Merged outputs repeat rows the chunks already hold.
EXCLUDED = ("merged_result.csv",)
# Cells read of a row at most; catalogue tables have 13 columns.
MOST_CELLS = 64
CSV = {
    "header": False, "multiLine": True, "escape": '"', "encoding": "UTF-8", "ignoreCorruptFiles": True,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "recursiveFileLookup": True, "pathGlobFilter": "*.csv",
}


def read_chunk_folder(
    spark: SparkSession,
    folder: str,
    columns: list[str],
    excluded: tuple[str, ...] = EXCLUDED,
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """All CSV files in and below `folder` as rows with `columns` (text), plus
    `chunk` (the file's place below the folder) and `file_pos` (its row number there).

    An empty field is NULL; all other values are kept exactly.  `rename` maps
    header names to column names (for files written with other labels).
    Columns a file lacks are NULL; extra columns are dropped.  Files with one of
    the `excluded` names, empty ones, and those that cannot be read or whose
    header names none of the columns give no rows, and neither does a missing folder.
    """
    fields = ", ".join([*(f"`{c}` string" for c in columns), "chunk string", "file_pos long"])
    if not path_exists(spark, folder):
        return spark.createDataFrame([], fields)
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    cells = [f"_c{i}" for i in range(MOST_CELLS)]
    read = spark.read.schema(", ".join(f"{c} string" for c in cells)).options(**CSV).csv(folder)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rows = read.filter(~F.col("_metadata.file_name").isin(list(excluded))).select(
        F.array(*cells).alias("cells"), F.substring_index(path, root, -1).alias("chunk"), F.monotonically_increasing_id().alias("read_pos")
    )
    in_file = Window.partitionBy("chunk").orderBy("read_pos")
    names = F.transform(F.first("cells").over(in_file), lambda name: F.btrim(F.ltrim(name, F.lit("﻿"))))
    placed = rows.withColumns({"header": names, "file_pos": F.row_number().over(in_file).cast("long") - 1}).filter("file_pos > 0")
    labels = {column: label for label, column in (rename or {}).items()}
    places = {c: F.array_position("header", F.lit(labels.get(c, c))).cast("int") for c in columns}
    known = F.greatest(*places.values(), F.lit(0)) > 0
    return placed.filter(known).select(
        *[F.nullif(F.get("cells", place - 1), F.lit("")).alias(c) for c, place in places.items()], "chunk", "file_pos"
    )


def read_stored_chunks(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The stored rows of `table` from chunk files at `<folder>/<table>/<batch_seq>/<chunk>`.

    A chunk of a table with modes begins with its mode, as in `central/chunk_tw_0001.csv`.
    `row_seq` orders the rows of a batch by chunk, then by their place in the file.
    """
    names = TABLES[table].fieldNames()
    place = ["row_seq", "batch_seq", "chunk", "mode"]
    rows = read_chunk_folder(spark, f"{folder.rstrip('/')}/{table}", [n for n in names if n not in place])
    chunk = F.regexp_replace("chunk", "^[^/]*/", "")
    written = rows.withColumns({
        "row_seq": F.struct(chunk.alias("chunk"), "file_pos"),
        "batch_seq": F.substring_index("chunk", "/", 1).try_cast("long"),
        "chunk": chunk,
        "mode": F.substring_index(chunk, "/", 1),
    })
    return written.select(*[F.col("id").try_cast("long").alias("id") if n == "id" else F.col(n) for n in names])
