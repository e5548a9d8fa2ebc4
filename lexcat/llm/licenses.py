"""Find license notices in documents by diagonal voting.

Every pair of neighbouring words in a document is joined by its hash with the
places it has in short license templates.  Each match votes for the diagonal
"position in the document minus position in the template".  A phrase that
stands in the text word for word puts all its votes on one diagonal; words put
in or left out move the rest to a diagonal close by, so the votes of
neighbouring diagonals are added up.  They only nominate a span: its words are
then compared with the template's, one by one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from lexcat.llm.shingles import words_of
from lexcat.session import checkpoint_dir

# ASCII characters other than digits and letters end a word.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases that name a license family, found only word for word.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Wordings that name a license exactly; small departures are allowed.
NOTICES = {
    "gnu general public license version 3": "gpl-3.0",
    "gnu general public license version 2": "gpl-2.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "apache license version 2 0": "apache-2.0",
    "cc by 4 0": "cc-by-4.0",
    "cc by sa 4 0": "cc-by-sa-4.0",
    "cc by nc 4 0": "cc-by-nc-4.0",
    "creative commons attribution 4 0": "cc-by-4.0",
    "creative commons attribution sharealike 4 0": "cc-by-sa-4.0",
    "creative commons attribution noncommercial 4 0": "cc-by-nc-4.0",
    "mozilla public license version 2 0": "mpl-2.0",
    "bsd 3 clause license": "bsd-3-clause",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
}
# Words that tell one license from another, as numbers do: none may be put in or left out.
DECIDING = {"license", "lesser", "library", "affero", "by", "sa", "nc", "nd", "sharealike", "noncommercial", "noderivatives"}
# Stands before every document's pairs and is matched once, so that documents without a license stay.
ALWAYS = 0
# Up to this number, nominated spans are sent to all executors; beyond it, texts and spans are shuffled.
BROADCAST_SPANS = 500_000
FOUND = StructType().add("labels", ArrayType(StringType())).add("share", DoubleType())


def allowed_departures(n_words: int) -> int:
    """How many words may be put into a notice of `n_words` words or left out of it: one, and one more for every eight."""
    return 1 + n_words // 8


# Departures move a notice's votes by at most so many diagonals.
SLACK = max(allowed_departures(len(text.split())) for text in NOTICES)


def departures(template: Sequence[str], words: Sequence[str]) -> int | None:
    """The fewest words put in or left out where `template` stands in `words`.

    Its first and last word must stand, and all words that decide.  None if
    it stands nowhere.
    """

    def cost(word: str) -> float:
        return math.inf if word in DECIDING or word.isdigit() else 1

    best = math.inf
    # standing[i]: the fewest departures with which the template's first i + 1 words end at the current word or before.
    standing = [math.inf] * len(template)
    for word in words:
        following = [held + cost(word) for held in standing]
        for i, expected in enumerate(template):
            if word == expected:
                following[i] = min(following[i], standing[i - 1] if i else 0)
        if word == template[-1]:
            best = min(best, following[-1])
        for i in range(1, len(template) - 1):
            following[i] = min(following[i], following[i - 1] + cost(template[i]))
        standing = following
    return None if best == math.inf else int(best)


def _pairs(words: str) -> Column:
    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1))
    )


def template_places(spark: SparkSession) -> DataFrame:
    """(pair, template, label, exact, place, pairs, needed): where each word pair stands in the templates.

    `needed` is the number of pairs that stand however the allowed departures
    fall: a word left out breaks two pairs, a word put in breaks one.
    """
    rows = [(text, label, True, 0) for text, label in PHRASES.items()]
    rows += [(text, label, False, allowed_departures(len(text.split()))) for text, label in NOTICES.items()]
    templates = spark.createDataFrame(rows, "template string, label string, exact boolean, allowed int")
    split = templates.withColumn("words", F.split("template", " ")).withColumn("pairs", F.size("words") - 1)
    needed = F.greatest(F.col("pairs") - 2 * F.col("allowed"), F.lit(1))
    placed = split.select("template", "label", "exact", F.posexplode_outer(_pairs("words")).alias("place", "pair"), "pairs", needed.alias("needed"))
    always = spark.range(1).select(
        F.lit("").alias("template"), F.lit(None).cast("string").alias("label"), F.lit(False).alias("exact"),
        F.lit(0).alias("place"), F.lit(ALWAYS).cast("long").alias("pair"), F.lit(0).alias("pairs"), F.lit(2).alias("needed"),
    )
    return placed.unionByName(always)


@F.udf(FOUND, useArrow=True)
def _standing(words: list[str], spans: list[tuple[str, int]]) -> tuple[list[str], float]:
    """The labels of the notices that stand in the nominated spans, and the largest share of a notice's words."""
    labels, share, seen = set(), 0.0, set()
    for template, diagonal in spans:
        wanted = template.split()
        # Wide enough for a notice that other votes of the span begin or end.
        span = tuple(words[max(diagonal - SLACK, 0) : diagonal + len(wanted) + 2 * SLACK])
        if (template, span) in seen:
            continue
        seen.add((template, span))
        found = departures(wanted, span)
        if found is not None and found <= allowed_departures(len(wanted)):
            labels.add(NOTICES[template])
            share = max(share, 1 - found / len(wanted))
    return sorted(labels), share


def find_licenses(docs: DataFrame) -> DataFrame:
    """License mentions of every row of `docs(doc_id, text, ...)`.

    Returns doc_id, n_words, n_base (places of a phrase of PHRASES), first_word
    and last_word (the smallest and largest word number at which one starts,
    from 0; null without one), base_labels, labels (with those of NOTICES; both
    distinct, sorted and joined by commas) and score, the largest share of the
    words of a phrase or notice that stand: 0 if there is none.  A null text
    counts as empty; repeated rows are reported each; an empty table gives no
    rows; other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    # Lower-casing all of Unicode instead of ASCII changes no word's extent and no match: the templates have no k.
    words = words_of("text", BETWEEN)
    digest = F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("digest")
    pairs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", digest, words.alias("words")).select(
        "row", "doc_id", "digest", F.size("words").alias("n_words"), F.concat(F.array(F.lit(ALWAYS).cast("long")), _pairs("words")).alias("pairs")
    )
    document = ["row", "doc_id", "digest", "n_words"]
    hits = pairs.select(*document, F.posexplode_outer("pairs").alias("at", "pair")).join(F.broadcast(template_places(spark)), "pair")
    votes = hits.groupBy(*document, "template", "label", "exact", "pairs", "needed", (F.col("at") - 1 - F.col("place")).alias("diagonal")).agg(
        F.count(F.lit(1)).alias("votes")
    ).checkpoint()

    close = Window.partitionBy("row", "template").orderBy("diagonal").rangeBetween(-SLACK, SLACK)
    nominated = (
        votes.filter(~F.col("exact") & (F.col("pairs") > 0))
        .withColumn("support", F.sum("votes").over(close))
        .filter("support >= needed")
        .groupBy("digest")
        .agg(F.collect_set(F.struct("template", "diagonal")).alias("spans"))
        .checkpoint()
    )
    n_spans = nominated.agg(F.coalesce(F.sum(F.size("spans")), F.lit(0))).first()[0]
    texts = docs.select(digest, "text").join(F.broadcast(nominated) if n_spans <= BROADCAST_SPANS else nominated, "digest")
    verified = texts.select("digest", _standing(words, "spans").alias("found")).groupBy("digest").agg(F.first("found").alias("found"))

    base = F.col("exact") & (F.col("votes") == F.col("pairs"))
    phrases = votes.groupBy(*document).agg(
        F.sum(base.cast("long")).alias("n_base"),
        F.min(F.when(base, F.col("diagonal"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("diagonal"))).cast("long").alias("last_word"),
        F.collect_set(F.when(base, F.col("label"))).alias("families"),
    )
    labels = F.array_union("families", F.coalesce("found.labels", F.array().cast("array<string>")))
    return phrases.join(verified, "digest", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word", "last_word",
        F.array_join(F.sort_array("families"), ",").alias("base_labels"),
        F.array_join(F.sort_array(labels), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("found.share", F.lit(0.0))).alias("score"),
    )
