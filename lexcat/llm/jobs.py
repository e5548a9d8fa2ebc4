"""Corpus jobs over a folder of tables.

Each takes a SparkSession and the folder that holds `documents`, `labels`,
`pages`, `benchmark` and `embeddings` as Parquet, applies one operator to a whole table and
returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexcat.llm import collocations, decontaminate, html_text, licenses, packing, pieces, quality, secrets, simhash, toxicity, whitening
from lexcat.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _training_labels(spark: SparkSession, tables_dir: str, name: str, held_out: Column) -> DataFrame:
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return labels.filter(~held_out).select("doc_id", F.col(name).alias("label"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of the ids."""
    docs, held_out = _documents(spark, tables_dir), _fold(3) == 1
    model = toxicity.fit_toxicity(docs, _training_labels(spark, tables_dir, "toxic", held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.ACCEPT_SCORE).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and where it stands."""
    return decontaminate.benchmark_matches(_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: numbers by kind, positions, and a digest of the basic kinds."""
    found = secrets.find_secrets(_documents(spark, tables_dir))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    basic = F.filter("spans", lambda s: s["kind"] != "checked")
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4,096 tokens.

    The tokenizer file lies in the folder that TOKENIZER_DIR names.
    """
    pieces = packing.token_pieces(_documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of the ids."""
    docs, held_out = _documents(spark, tables_dir), _fold(4) == 2
    model = quality.fit_quality(docs, _training_labels(spark, tables_dir, "quality", held_out))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.ACCEPT_SCORE).cast("int").alias("predicted"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, at most four differing bits."""
    return simhash.near_duplicates(_documents(spark, tables_dir), shingle_words=4, max_distance=4)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document."""
    return licenses.find_licenses(_documents(spark, tables_dir))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_text.extract_text(spark.read.parquet(table_path(tables_dir, "pages")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that hold together best, of those that stand 100 times or more."""
    return collocations.collocations(spark.read.parquet(table_path(tables_dir, "documents")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 16 uncorrelated directions of most variance."""
    points = whitening.whole_numbers(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return whitening.whiten(points, whitening.fit_whitening(points))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's sentencepiece ids and of the text that they decode to.

    The model lies in the folder that TOKENIZER_DIR names.  `text_bytes` is where the last piece ends.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return pieces.encode_pieces(_documents(spark, tables_dir), model, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.get("ends", F.size("ends") - 1), F.lit(0)).cast("long").alias("text_bytes"),
    )
