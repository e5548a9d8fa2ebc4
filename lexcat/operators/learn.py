"""Learned views of the catalogue: document-type prediction and title topics.

Both use Spark ML estimators, trained and applied as distributed jobs on
normalised title keys, so case and spacing never change a result.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IndexToString,
    NGram,
    StringIndexer,
    Tokenizer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexcat.functions.text import match_key, utrim

# Hash buckets for title features, and the classifier's fitting settings.
FEATURES = 1 << 14
MAX_ITER = 60
REG = 1e-3
# Held-out rows: item ids ending with this digit are never trained on.
HELD_OUT_DIGIT = "0"
TOPICS = 12
TOPIC_TERMS = 8


# Leading words of a title, which usually name its document type.
LEADING_WORDS = 3


def _leading(key) -> F.Column:
    """Marked prefixes of one, two and three leading words of a title key."""
    words = F.split(key, " ")
    return F.transform(
        F.sequence(F.lit(1), F.least(F.size(words), F.lit(LEADING_WORDS))),
        lambda n: F.concat(F.lit("^"), F.array_join(F.slice(words, 1, n), " ")),
    )


def _title_features() -> list:
    tok = Tokenizer(inputCol="_key", outputCol="_words")
    bigrams = NGram(n=2, inputCol="_words", outputCol="_bigrams")
    tf_words = HashingTF(inputCol="_words", outputCol="_tf1", numFeatures=FEATURES)
    tf_bigrams = HashingTF(inputCol="_bigrams", outputCol="_tf2", numFeatures=FEATURES)
    tf_lead = HashingTF(inputCol="_lead", outputCol="_tf3", numFeatures=FEATURES)
    return [tok, bigrams, tf_words, tf_bigrams, tf_lead]


def doc_type_classifier(info: DataFrame) -> DataFrame:
    """Predict a document type for every law with a title.

    A multinomial logistic regression over the leading words, words and
    word pairs of the normalised title, trained on laws with a known type
    except the held-out ones (item id ending in 0); predictions are always a
    trained type.
    """
    # Every law with a title gets a prediction; a title whose key is empty
    # ('-', 'none') has no words and gets the model's prior.
    key = F.coalesce(match_key(F.col("title")), F.lit(""))
    base = info.filter(F.col("title").isNotNull()).select(
        "region_id", "item_id",
        key.alias("_key"),
        _leading(key).alias("_lead"),
        F.when(F.col("doc_type").isNotNull(), utrim(F.col("doc_type"))).alias("_type"),
    )
    held_out = F.coalesce(F.col("item_id").endswith(HELD_OUT_DIGIT), F.lit(False))
    train = base.filter(F.col("_type").isNotNull() & (F.col("_key") != "") & ~held_out)
    assemble = VectorAssembler(inputCols=["_tf1", "_tf2", "_tf3"], outputCol="_features")
    features = Pipeline(stages=[*_title_features(), assemble]).fit(train)
    indexer = StringIndexer(inputCol="_type", outputCol="_label").fit(train)
    lr = LogisticRegression(
        featuresCol="_features", labelCol="_label", family="multinomial", maxIter=MAX_ITER, regParam=REG
    )
    model = lr.fit(indexer.transform(features.transform(train)))
    to_type = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=indexer.labels)
    scored = to_type.transform(model.transform(features.transform(base)))
    return scored.select("region_id", "item_id", "predicted_type")


def _telling_words(titles: DataFrame) -> DataFrame:
    """(topic, topic_terms): the TOPIC_TERMS words that are most over-represented in each topic's titles."""
    uses = titles.select("topic", F.explode("_words").alias("term")).groupBy("topic", "term").agg(F.count(F.lit(1)).alias("n"))
    totals = uses.groupBy("term").agg(F.sum("n").alias("all"))
    weight = F.col("n") * F.col("n") / F.col("all")
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(weight.desc(), "term"))
    top = uses.join(totals, "term").withColumn("rank", rank).filter(F.col("rank") <= TOPIC_TERMS)
    return top.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("_t")).select(
        "topic", F.transform("_t", lambda x: x["term"]).alias("topic_terms")
    )


def title_topic_clusters(info: DataFrame, k: int = TOPICS) -> DataFrame:
    """Topic of every law title, from an LDA model over title words.

    Returns (region_id, item_id, title, topic, topic_weight, topic_terms):
    the most likely topic, its weight, and the topic's most telling words.
    """
    base = info.select("region_id", "item_id", "title", match_key(F.col("title")).alias("_key")).filter(
        F.col("_key").isNotNull()
    )
    tok = Tokenizer(inputCol="_key", outputCol="_words")
    counts = HashingTF(inputCol="_words", outputCol="_counts", numFeatures=FEATURES)
    idf = IDF(inputCol="_counts", outputCol="_features")
    # Every round fits on all titles.
    lda = LDA(k=k, maxIter=20, seed=7, optimizer="online", subsamplingRate=1.0, featuresCol="_features",
              topicDistributionCol="_dist")
    model = Pipeline(stages=[tok, counts, idf, lda]).fit(base)
    scored = model.transform(base).withColumn("_p", vector_to_array(F.col("_dist")))
    best = scored.select(
        "region_id", "item_id", "title", "_words",
        (F.array_position(F.col("_p"), F.array_max(F.col("_p"))) - 1).cast("int").alias("topic"),
        F.array_max("_p").alias("topic_weight"),
    )
    return best.join(F.broadcast(_telling_words(best)), "topic", "left").select(
        "region_id", "item_id", "title", "topic", "topic_weight", "topic_terms"
    )
