"""Score texts for toxicity after undoing obfuscated spelling.

Insults are often disguised: letters replaced by digits and symbols, letters
repeated, or spaces put between them.  Each disguised word is treated as the
output of a noisy channel.  Its possible readings form a lattice, and a Viterbi
search under a character language model, counted over the whole corpus, finds
the likeliest.  A logistic regression over the restored words gives the score.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexcat.session import checkpoint_dir

ACCEPT_SCORE = 0.7
# Labelled documents that the model is fitted on; a hash of their ids chooses them when there are more.
SAMPLE_ROWS = 20_000
# The regression chooses from all words whose toxic documents differ from their expected number by so many standard deviations.
EXCESS = 2.0
PENALTY = 0.000001
# Lengths of a longer word's beginnings that count as features of their own, for insults that share a stem.
STEMS = (4, 6)
# Different tokens whose readings a task keeps at once.
CACHED_TOKENS = 300_000

LETTERS = 27  # a to z, and 0 for everything else
# The letters that a digit or symbol can stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
# Log-probability of a replaced letter, and of a letter that only repeats the one before.
REPLACED, REPEATED = -1.0, -3.0

# Punctuation that stands for no letter, and anything but letters, digits and underscores.
PUNCTUATION, SYMBOLS = re.compile(r"[^\w$@|+]*"), re.compile(r"\W*")
DISGUISED = re.compile(r"(?=.*[^\W\d_])(?:.*[0-9@$!|+]|.*(.)\1\1)", re.DOTALL)
SEPARATED = re.compile(r"(?:\w[^\w\s]){2,}\w")
SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
WORD = re.compile(r"[^\W\d_]+")
DOUBLE = re.compile(r"(.)\1+")


def letter(c: str) -> int:
    return ord(c) - 96 if "a" <= c <= "z" else 0


CODES = np.array([letter(chr(b).lower()) for b in range(128)] + [0] * 128, np.int64)


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probabilities of a letter after two others, shape (27, 27, 27), over all texts.

    Each task sends its counts, at most 27 cubed, and only their sums reach the
    driver.  Texts are separated by a break; every count starts at one.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LETTERS**3, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                texts = batch.column(0).slice(at, 256).to_pylist()
                data = "\n\n".join(["", *(t or "" for t in texts), ""]).encode("utf-8", "replace")
                c = CODES[np.frombuffer(data, np.uint8)]
                counts += np.bincount((c[:-2] * LETTERS + c[1:-1]) * LETTERS + c[2:], minlength=LETTERS**3)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["triple", "n"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(each, "triple long, n long")
    counts = np.ones(LETTERS**3)
    for row in rows.groupBy("triple").agg(F.sum("n").alias("n")).collect():
        counts[row["triple"]] += row["n"]
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def trimmed(token: str) -> str:
    """The token without punctuation around it, nor symbols after a word that end in the same one three times."""
    back = token[::-1]
    symbols = SYMBOLS.match(back).end()
    exclaimed = 3 <= symbols < len(token) and back[:3] == back[0] * 3
    end = len(token) - (symbols if exclaimed else PUNCTUATION.match(back).end())
    return token[PUNCTUATION.match(token).end() : end]


def decode(observed: str, model: list, breaks: bool = False) -> str:
    """The likeliest reading of a disguised word; with `breaks`, of several words.

    A state is the last two letters of a reading, and keeps the best one, as its
    last step and the reading before that.
    """
    states: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    before = None
    for c in observed:
        options = [(c, 0.0)] if c.isalpha() else [(o, REPLACED) for o in LOOKALIKES.get(c, "")]
        following: dict[tuple[int, int], tuple[float, tuple | None]] = {}

        def offer(state: tuple[int, int], score: float, reading: tuple | None) -> None:
            if state not in following or following[state][0] < score:
                following[state] = (score, reading)

        for (a, b), (score, reading) in states.items():
            if c == before or not options:
                offer((a, b), score + REPEATED, reading)
            for option, cost in options:
                k = letter(option)
                offer((b, k), score + cost + model[a][b][k], (reading, option))
                if breaks and reading:
                    offer((0, k), score + cost + model[a][b][0] + model[b][0][k], (reading, f" {option}"))
        states, before = following, c
    reading = max(((score + model[a][b][0], reading) for (a, b), (score, reading) in states.items()), key=lambda end: end[0])[1]
    steps = []
    while reading:
        reading, step = reading
        steps.append(step)
    return "".join(reversed(steps))


def squeezed(word: str) -> str:
    """The word with repeated letters written once, so that readings differ in spelling only."""
    return DOUBLE.sub(r"\1", word)


def features(word: str) -> tuple[str, ...]:
    """A word in squeezed form, and its beginnings marked with a star."""
    word = squeezed(word)
    return (word, *(f"{word[:stem]}*" for stem in STEMS if len(word) > stem))


@dataclass
class Reader:
    """Restores the words of texts; keeps the readings of tokens it has seen."""

    model: list
    known: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def read(self, token: str) -> tuple[str, ...]:
        core = trimmed(token)
        if core.isalpha() and not DISGUISED.match(core):
            return features(core)
        if SEPARATED.fullmatch(core):
            core = core[::2]
        words = WORD.findall(core)
        if DISGUISED.match(core):
            words.append(decode(core, self.model))
        return tuple(feature for word in words for feature in features(word))

    def words(self, text: str | None) -> set[str]:
        """The features of the different words of a text, after restoring them."""
        lowered = (text or "").lower()
        if len(self.known) > CACHED_TOKENS:
            self.known.clear()
        tokens = set(lowered.split())
        for token in tokens.difference(self.known):
            self.known[token] = self.read(token)
        found = {word for token in tokens for word in self.known[token]}
        for run in set(SPACED.findall(lowered)):
            for word in decode(run.replace(" ", ""), self.model, breaks=True).split():
                found.update(features(word))
        return found


@dataclass(frozen=True)
class ToxicityModel:
    """A character model, and the weights of words in restored, squeezed form."""

    characters: np.ndarray
    intercept: float
    weights: dict[str, float]

    def scorer(self) -> Callable[[str | None], float]:
        reader, weights = Reader(self.characters.tolist()), self.weights
        # Of a reading only weighted words matter, so only those are kept.
        read = reader.read
        reader.read = lambda token: tuple(word for word in read(token) if word in weights)
        return lambda text: float(1 / (1 + np.exp(-self.intercept - sum(weights.get(w, 0.0) for w in reader.words(text)))))


def labelled_words(docs: DataFrame, labels: DataFrame, characters: np.ndarray) -> DataFrame:
    """(label, words) of the different texts of at most SAMPLE_ROWS documents of `labels(doc_id, label)`."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(characters.tolist())
        for batch in batches:
            words = [sorted(reader.words(t.as_py())) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.string())), batch.column(2)], ["label", "words", "digest"])

    chosen = (
        labels.filter("doc_id is not null and label is not null")
        .groupBy("doc_id")
        .agg(F.max(F.col("label").cast("double")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(SAMPLE_ROWS)
    )
    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    read = rows.select("label", "text", F.xxhash64("text")).mapInArrow(each, "label double, words array<string>, digest long")
    return read.groupBy("digest", "words").agg((F.avg("label") >= 0.5).cast("double").alias("label")).select("label", "words")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from `labels(doc_id, label)`, where 1 marks a toxic document of `docs(doc_id, text)`.

    Equal texts count once, with the label that most of them have, so that
    copies lend their words no weight.  With one class only, or no
    labelled document, the score is the same for all texts.
    """
    checkpoint_dir(docs.sparkSession)
    characters = character_model(docs)
    rows = labelled_words(docs, labels, characters).checkpoint()
    sizes = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(characters, 30.0 if sizes.get(1.0) else -30.0, {})
    used = rows.select("label", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum(F.col("label")).alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    share = sizes[1.0] / (sizes[0.0] + sizes[1.0])
    expected = (F.col("toxic") + F.col("clean")) * share
    excess = (F.col("toxic") - expected) / F.sqrt(expected * (1 - share) + 1)
    vocabulary = sorted(row["word"] for row in used.filter(F.abs(excess) >= EXCESS).select("word").collect())
    if not vocabulary:
        return ToxicityModel(characters, float(np.log(sizes[1.0] / sizes[0.0])), {})
    counter = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="words", outputCol="features", minTF=1.0)
    regression = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, standardization=False, maxIter=60, tol=1e-4)
    fitted = regression.fit(counter.transform(rows).select("label", "features").coalesce(2))
    weights = {word: float(w) for word, w in zip(vocabulary, fitted.coefficients.toArray()) if w}
    return ToxicityModel(characters, float(fitted.intercept), weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of `docs(doc_id, text, ...)`; the score lies between 0 and 1.

    A null text counts as empty and has the score of a text without known words.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([score(t.as_py()) for t in batch.column(1)], pa.float64())], ["doc_id", "score"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(each, "doc_id long, score double")
