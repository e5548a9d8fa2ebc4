"""Mine phrases whose words stand together more often than chance, by joins of occurrence tables.

An occurrence table says where the phrases of one length stand.  Joined with
itself at neighbouring places, it gives the phrases that are a word longer; only
those that are frequent go into the next table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexcat.session import checkpoint_dir, shuffle_partitions

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A break takes a place of its own, so that the words around it are not neighbours.  No word can be a full stop.
BREAKS, BREAK = r"[.,;:!?\x0A-\x0D]+", "."
UNKNOWN_LANGUAGE = "und"
# Lets tables that are bucketed by text be joined on text and place without a shuffle.
BY_TEXT = "spark.sql.requireAllClusterKeysForCoPartition"
# Bytes of frequent phrases that may go to every executor.
BROADCAST_BYTES = 64 << 20


def text_words(text: str) -> Column:
    """The words of a text with A-Z in lower case, and a full stop for every break between pieces."""
    return F.split(F.regexp_replace(F.translate(text, CAPITALS, CAPITALS.lower()), BREAKS, f" {BREAK} "), "[ \t]+")


class Occurrences:
    """Tables of this run: where phrases stand, and which are frequent."""

    def __init__(self, spark: SparkSession):
        self.spark, self.run, self.names = spark, uuid.uuid4().hex, []
        self.buckets = shuffle_partitions(spark)

    def store(self, rows: DataFrame, name: str, bucketed: bool = False) -> DataFrame:
        writer, name = rows.write, f"{name}_{self.run}"
        self.names.append(name)
        if bucketed:
            writer = writer.bucketBy(self.buckets, "text_id").sortBy("text_id", "place")
        writer.format("parquet").saveAsTable(name)
        return self.spark.table(name)

    def drop(self, *names: str) -> None:
        """Drop the tables of these names, or all that are left."""
        for name in [f"{n}_{self.run}" for n in names] or list(self.names):
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.names.remove(name)

    @contextmanager
    def joined_by_text(self) -> Iterator[None]:
        before = self.spark.conf.get(BY_TEXT)
        self.spark.conf.set(BY_TEXT, "false")
        try:
            yield
        finally:
            self.spark.conf.set(BY_TEXT, before)


def _sent_if_small(phrases: DataFrame) -> DataFrame:
    """`phrases`, to be sent to every executor if it is small.

    Adaptive execution learns that only after it has shuffled the occurrences,
    which are the larger side by far.  Beyond BROADCAST_BYTES they are shuffled.
    """
    size = sum((F.octet_length(F.col(c).cast("string")) + 16 for c in phrases.columns), F.lit(0))
    return F.broadcast(phrases) if (phrases.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES else phrases


def _neighbours(places: DataFrame) -> DataFrame:
    """Every two phrases of `places(text_id, place, phrase_id)` of which the second begins one word later."""
    first, rest = places.alias("first"), places.alias("rest").hint("merge")
    return first.join(
        rest, (F.col("first.text_id") == F.col("rest.text_id")) & (F.col("first.place") + 1 == F.col("rest.place"))
    ).select("first.text_id", "first.place", F.col("first.phrase_id").alias("first_id"), F.col("rest.phrase_id").alias("rest_id"))


def frequent_phrases(docs: DataFrame, tables: Occurrences, min_count: int, max_words: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to `max_words` words that stand `min_count` times or more in their language.

    Returns (lang, n) with the number of words of each language, and the phrases
    (lang, words, phrase, count, first, rest), where first and rest are the phrase
    without its last and its first word.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("text_id"), F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text"
    ).filter("text IS NOT NULL")
    # A text's words stay in one task from here on.
    spread = texts.repartition(tables.buckets, "text_id").sortWithinPartitions("text_id")
    words = spread.select("text_id", "lang", F.posexplode(text_words("text")).alias("place", "word")).filter(~F.col("word").isin("", BREAK))
    places = tables.store(words, "word_places", bucketed=True)
    counts = places.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("count"))
    counted = tables.store(counts, "word_counts")
    totals = counted.groupBy("lang").agg(F.sum("count").alias("n"))

    columns = ["phrase_id", "lang", "words", "phrase", "count", "first", "rest"]
    none = F.lit(None).cast("string")
    frequent = tables.store(counted.filter(F.col("count") >= min_count).select(
        F.monotonically_increasing_id().alias("phrase_id"), "lang", F.lit(1).alias("words"),
        F.col("word").alias("phrase"), "count", none.alias("first"), none.alias("rest"),
    ), "phrases_1")
    found = frequent
    known = _sent_if_small(frequent.select("lang", F.col("phrase").alias("word"), "phrase_id"))
    places = tables.store(places.join(known, ["lang", "word"]).select("text_id", "place", "phrase_id"), "places_1", bucketed=True)
    tables.drop("word_places")
    for size in range(2, max_words + 1):
        with tables.joined_by_text():
            # The longer phrases are joined twice, not stored: most are rare, and they would fill more than all other tables.
            groups = _neighbours(places).groupBy("first_id", "rest_id").agg(F.count(F.lit(1)).alias("count"))
            groups = tables.store(groups.filter(F.col("count") >= min_count), f"pairs_{size}")
        first = frequent.select(F.col("phrase_id").alias("first_id"), "lang", F.col("phrase").alias("first"))
        rest = frequent.select(F.col("phrase_id").alias("rest_id"), F.col("phrase").alias("rest"))
        named = groups.join(first, "first_id").join(rest, "rest_id").select(
            F.monotonically_increasing_id().alias("phrase_id"), "lang", F.lit(size).alias("words"),
            F.concat_ws(" ", "first", F.substring_index("rest", " ", -1)).alias("phrase"), "count", "first", "rest", "first_id", "rest_id",
        )
        named = tables.store(named, f"phrases_{size}")
        frequent = named.select(*columns)
        found = found.unionByName(frequent)
        if size < max_words:
            known = _sent_if_small(named.select("first_id", "rest_id", "phrase_id"))
            with tables.joined_by_text():
                longer = _neighbours(places).join(known, ["first_id", "rest_id"]).select("text_id", "place", "phrase_id")
                places = tables.store(longer, f"places_{size}", bucketed=True)
            tables.drop(f"places_{size - 1}")
    return totals, found.drop("phrase_id")


def collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, per_language: int = 2000) -> DataFrame:
    """The phrases of `docs(lang, text)` that hold together best, ranked in each language.

    Texts are cut at punctuation and line breaks, and phrases do not cross a cut.
    Of each way to cut a phrase in two, with a, l and r the occurrences of the
    phrase and its parts and n those of all words, the score is
    floor(1000 * a * n / (l * r)); the lowest counts, of equal ones the first.
    Phrases that stand only inside one longer phrase are left out.

    A null language is 'und'; null and empty texts have no words; repeated rows
    count each time; other columns are ignored; an empty table gives an empty
    result.  Returns lang, rank (from 1; by score, then a, both falling, then
    phrase), phrase, a, l, r, n and score.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    tables = Occurrences(spark)
    try:
        totals, found = frequent_phrases(docs, tables, min_count, max_words)
        inside = [found.filter("words > 2").select("lang", F.col(part).alias("phrase"), "count") for part in ("first", "rest")]
        whole = found.filter("words > 1").join(inside[0].unionByName(inside[1]), ["lang", "phrase", "count"], "left_anti")
        cuts = whole.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
            "lang", "phrase", "cut", F.col("count").alias("a"),
            F.expr("substring_index(phrase, ' ', cut)").alias("left"), F.expr("substring_index(phrase, ' ', cut - words)").alias("right"),
        )
        left = found.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
        right = found.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
        # 38 digits hold these products for counts far beyond any corpus; a long does not.
        score = F.expr("CAST(1000 * CAST(a AS DECIMAL(16,0)) * CAST(n AS DECIMAL(18,0)) AS DECIMAL(38,0)) "
                       "div CAST(CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)) AS DECIMAL(38,0))")
        scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang").withColumn("score", score)
        lowest = scored.groupBy("lang", "phrase").agg(F.min_by(F.struct("a", "l", "r", "n", "score"), F.struct("score", "cut")).alias("best"))
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = lowest.select("lang", "phrase", "best.*").withColumn("rank", F.row_number().over(order).cast("long"))
        return ranked.filter(F.col("rank") <= per_language).select("lang", "rank", "phrase", "a", "l", "r", "n", "score").checkpoint()
    finally:
        tables.drop()
