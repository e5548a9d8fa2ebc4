"""Prepare a corpus of documents for training, in five stages.

Each stage is a function of a SparkSession, the documents that the stage before
kept, and the folder of the corpus's other tables.  All but the last return the
columns they were given.  Run it with `run(spark, tables_dir)`.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexcat.llm import decontaminate, packing, quality, secrets, simhash
from lexcat.llm.jobs import TOKENIZER
from lexcat.session import checkpoint_dir
from lexcat.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; `labels` teaches it.

    A null text is judged as an empty one; repeated rows are judged alike.
    """
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(docs, labels)
    return quality.accepted(docs, model)


def keep_first_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that share an id count as one document and stay together; so do rows without an id.
    """
    groups = simhash.near_duplicates(docs, shingle_words=4, max_distance=4)
    surplus = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain an item of `benchmark`.

    All rows that share the id of such a document go; null texts and rows
    without an id stay.
    """
    leaks = decontaminate.benchmark_matches(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace the secrets in all texts by a mark; every row stays, also null texts."""
    return secrets.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 4,096 tokens.

    The tokenizer file lies in the folder that TOKENIZER_DIR names.
    """
    return packing.pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_first_copies),
    ("benchmark decontamination", drop_leaks),
    ("secret scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to `documents`.

    Each stage's result is written to a new folder under the shared checkpoint
    folder and read again, so that a lost executor repeats one stage at most.
    A stage's result is removed once the next one is written; the last stays.
    """
    home = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{home}/{i}")
        if i:
            done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{home}/{i - 1}")
            done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(done, True)
        docs = spark.read.parquet(f"{home}/{i}")
    return docs
