"""Document quality by a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents.  Every path from a root to a
node is a rule, a conjunction of thresholds on statistics of the text; a
logistic regression with a lasso penalty then gives most rules the weight
zero.  The rules that remain are compiled into one Spark column expression, so
that scoring a corpus is a projection without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexcat.session import checkpoint_dir

# Labelled documents that a model is fitted on; a hash of their ids chooses them when there are more.
SAMPLE_ROWS = 20_000
ACCEPT_SCORE = 0.7
TREES = 24
DEPTH = 3
LASSO = 0.002
SEED = 7


STATISTICS = ("words", "word_length", "distinct_words", "upper", "digit", "symbol")


def unused_name(columns: list[str], name: str) -> str:
    """`name`, with as many underscores behind it as make it new among `columns`."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_statistics(docs: DataFrame, name: str) -> DataFrame:
    """`docs(text, ...)` with a struct `name` of the text's STATISTICS.

    All are defined for every text: a null text counts as empty, and shares of
    an empty text are 0.  `name` must be new; other columns stay as they are.
    """
    text = F.coalesce("text", F.lit(""))
    # ASCII classes: the expressions run over every character of the corpus.
    counted = docs.withColumn(name, F.struct(
        F.filter(F.split(text, r"\s+"), lambda w: w != "").alias("words"),
        F.length(text).alias("chars"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("upper"),
        F.regexp_count(text, F.lit("[0-9]")).alias("digit"),
        F.regexp_count(text, F.lit(r"[#$%&*!|~^_=+<>@/\\{}\[\]]")).alias("odd"),
    ))
    n_words, chars = F.size(f"{name}.words"), F.col(f"{name}.chars")

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(0.0)

    statistics = F.struct(
        F.log1p(n_words).alias("words"),
        share(chars, n_words).alias("word_length"),
        share(F.size(F.array_distinct(f"{name}.words")), n_words).alias("distinct_words"),
        *[share(F.col(f"{name}.{part}"), chars).alias(to) for part, to in (("upper", "upper"), ("digit", "digit"), ("odd", "symbol"))],
    )
    # A filter on the score moves below a projection, which would count anew for every rule, but not below a generator.
    others = [F.col(f"`{c.replace('`', '``')}`") for c in docs.columns]
    return counted.select(*others, F.explode_outer(F.array(statistics)).alias(name))


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, is an upper bound, threshold)."""

    conditions: tuple[tuple[str, bool, float], ...]

    def holds(self, statistics: str) -> Column:
        """Whether it holds for the struct column `statistics`, as 0 or 1."""
        held = F.lit(True)
        for name, below, threshold in self.conditions:
            value = F.col(f"{statistics}.{name}")
            held = held & ((value <= threshold) if below else (value > threshold))
        return held.cast("double")


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules over text statistics."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self, statistics: str) -> Column:
        """The score, from 0 to 1, as an expression over the struct column `statistics`."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + rule.holds(statistics) * weight
        return 1 / (1 + F.exp(-total))


CONDITION = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)")


def tree_rules(description: str, names: Sequence[str]) -> list[Rule]:
    """All paths from a root to another node in the printed form of a tree ensemble."""
    rules, path = {}, []
    for line in description.splitlines():
        if found := CONDITION.match(line):
            indent = len(found[1])
            path = [p for p in path if p[0] < indent]
            path.append((indent, (names[int(found[2])], found[3] == "<=", float(found[4]))))
            rules[Rule(tuple(sorted(condition for _, condition in path)))] = None
    return list(rules)


def fit_rules(labelled: DataFrame) -> RuleModel:
    """Fit on `labelled(label double, statistics struct)`.  With one class or no rows, the score is constant."""
    counts = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleModel(30.0 if counts.get(1.0) else -30.0 if counts else 0.0, ())
    inputs = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(labelled.select("label", "statistics.*"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, minInstancesPerNode=5).fit(inputs)
    rules = tree_rules(forest.toDebugString, STATISTICS)
    if not rules:
        return RuleModel(0.0, ())
    held = labelled.select("label", *[rule.holds("statistics").alias(f"r{i}") for i, rule in enumerate(rules)])
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held)
    lasso = LogisticRegression(regParam=LASSO, elasticNetParam=1.0, standardization=False, maxIter=30, tol=1e-4).fit(held)
    kept = [(rule, float(w)) for rule, w in zip(rules, lasso.coefficients.toArray()) if w]
    return RuleModel(float(lasso.intercept), tuple(kept))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """(text, label) of at most `rows` documents of `labels(doc_id, label)`.

    A hash of the ids chooses them, so the sample is the same in every run.
    Only ids are compared with the corpus; they are at most `rows`, so they are
    broadcast.  Null labels are left out; the largest label of an id counts.
    """
    chosen = (
        labels.filter("doc_id is not null and label is not null")
        .groupBy("doc_id")
        .agg(F.max(F.col("label").cast("double")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def fit_quality(docs: DataFrame, labels: DataFrame) -> RuleModel:
    """Learn from `labels(doc_id, label)`, where 1 marks a good document."""
    checkpoint_dir(docs.sparkSession)
    measured = with_statistics(labelled_sample(docs, labels), "statistics")
    return fit_rules(measured.select("label", "statistics").checkpoint().coalesce(2))


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """`docs` with `score`, from 0 to 1 and higher for better documents.

    Every row gets a score, also null and empty texts and repeated rows; an
    empty table stays empty.  A column named `score` is replaced, and all
    others stay.
    """
    keep = [c for c in docs.columns if c.lower() != "score"]
    name = unused_name(docs.columns, "statistics")
    return with_statistics(docs.select(*[f"`{c}`" for c in keep]), name).withColumn("score", model.score(name)).drop(name)


def accepted(docs: DataFrame, model: RuleModel, score: float = ACCEPT_SCORE) -> DataFrame:
    """The rows of `docs` that reach `score`, with the columns that they had."""
    name = unused_name(docs.columns, "statistics")
    return with_statistics(docs, name).filter(model.score(name) >= score).drop(name)
