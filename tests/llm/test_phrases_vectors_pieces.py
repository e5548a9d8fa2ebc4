"""Collocations, whitening and sentencepiece encoding against plain versions.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from lexcat.llm import collocations, pieces, whitening


def plain_collocations(rows, min_count: int, max_words: int, top: int) -> list[tuple]:
    """All phrases counted one by one, with every longer phrase looked at."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if a >= min_count and len(p) > 2}
    found = []
    for (lang, *words), a in frequent.items():
        longer = [q for q, b in frequent.items() if q[0] == lang and len(q) > len(words) + 1 and b >= a]
        if any(list(q[i : i + len(words)]) == words for q in longer for i in range(1, len(q) - len(words) + 1)):
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        found.append((lang, " ".join(words), a, left, right, totals[lang], score))
    result = []
    for lang in sorted({f[0] for f in found}):
        own = sorted((f for f in found if f[0] == lang), key=lambda f: (-f[6], -f[2], f[1].encode()))
        result += [(lang, i, *f[1:]) for i, f in enumerate(own[:top], 1)]
    return result


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(7)
    words = ["New", "york", "Äpfel", "äpfel", "a", "b", "c", " ", "x-y", "𝒳"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\r\n", "."]) for _ in range(60))) for _ in range(40)]
    rows += [("en", "new york city hall opens. " * 30)] * 3 + [("en", None), ("de", ""), (None, " .,\n"), ("fr", "la " * 3000)]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("count", F.lit(1)).withColumn("place", F.lit(2))
    got = collocations.collocations(docs, min_count=12, max_words=4, per_language=25)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 12, 4, 25)
    assert not spark.catalog.listTables()
    assert collocations.collocations(docs.limit(0)).count() == 0


def plain_covariance(x: np.ndarray) -> np.ndarray:
    n, size = x.shape
    mean = [Fraction(int(s), n) for s in x.sum(0)]
    return np.array([[float(sum((int(r[i]) - mean[i]) * (int(r[j]) - mean[j]) for r in x) / n) for j in range(size)] for i in range(size)])


def test_whitening_equals_exact_fractions(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(80, 4)) * [1, 2, 0.5, 3] + 1e5).astype(np.float32).tolist()
    odd = [None, [], [1.0, None, 2.0, 3.0], [1.0, float("nan"), 0.0, 0.0], [float("inf"), 0.0, 0.0, 0.0], [1e300, 0.0, 0.0, 0.0], [1.0]]
    rows = list(enumerate(vectors + vectors[:5] + odd))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("x", F.lit("other")).withColumn("component", F.lit(0))
    points = whitening.whole_numbers(df)
    model = whitening.fit_whitening(points, components=3)
    x = np.floor(np.array(vectors) * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    covariance = plain_covariance(distinct)
    assert model.count == len(distinct) and model.sums == distinct.sum(0).tolist() and model.identity_error < 1e-9
    np.testing.assert_allclose(covariance @ model.components.T, model.components.T * model.variances, rtol=1e-9, atol=1e-6)
    got = {(r["vec_id"], r["component"]): r for r in whitening.whiten(points, model).collect()}
    assert len(got) == 85 * 3 and got[0, 1]["whitened"] == got[80, 1]["whitened"]
    n, total = len(distinct), distinct.sum(0)
    assert all(got[i, 1]["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], total)) for i in range(80))
    whitened = np.array([[got[i, c]["whitened"] for c in (1, 2, 3)] for i in np.unique(x, axis=0, return_index=True)[1]])
    np.testing.assert_allclose(np.cov(whitened.T, bias=True), np.eye(3), atol=1e-6)
    assert got[0, 1]["explained"] == pytest.approx(np.linalg.eigvalsh(covariance)[-1] / np.trace(covariance))


def test_whitening_of_large_numbers_and_without_variance(spark):
    rows = [(1, [4e9, 1.0]), (2, [-4e9, 2.0]), (3, [4e9, 1.0]), (4, [5e16, 2.5])]
    points = whitening.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    model = whitening.fit_whitening(points)
    x = np.array([[int(e * 64) + 1_000_000 for e in r[1]] for r in (rows[0], rows[1], rows[3])], object)
    exact = plain_covariance(x)
    assert np.trace(exact) == pytest.approx(model.variances.sum(), rel=1e-12)
    assert {r["deviation"] for r in whitening.whiten(points, model).collect()} == {None}
    same = points.filter("vec_id IN (1, 3)")
    assert whitening.whiten(same, whitening.fit_whitening(same)).count() == 0
    assert whitening.fit_whitening(points.limit(0)) is None and whitening.whiten(points, None).count() == 0


TEXTS = [
    "", " ", "  a  b ", "héllo 𝒳 wörld", "\n\t x\r\n", "▁a ▁", "ﬁ ½ Å é  x　y ", "À é", "\x00a\x07", "<s> </s> <unk> <0x41>", "한국어 Tiếng Việt",
    "´x", "x" * 5000, "ab " * 3000,
]


def library_pieces(model: sentencepiece.SentencePieceProcessor, text: str) -> tuple[list, list]:
    """Ids and byte spans as the library gives them (it counts characters)."""
    found = model.encode(text, return_type="offset_mapping")
    at = np.cumsum([0, *(len(c.encode()) for c in text)])
    return list(found["ids"]), [(int(at[a]), int(at[b])) for a, b in found["offsets"]]


def test_pieces_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [*enumerate(TEXTS), (0, ""), (99, None), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit(1)).withColumn("decoded", F.lit(1))
    got = pieces.decode_pieces(pieces.encode_pieces(docs, path), path).collect()
    assert len(got) == len(rows)
    for row in got:
        text = dict(rows)[row["doc_id"]] or ""
        ids, spans = library_pieces(model, text)
        assert (row["ids"], list(zip(row["starts"], row["ends"]))) == (ids, spans)
        assert row["decoded"] == model.decode(ids)
    assert pieces.encode_pieces(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("name", ["nmt_nfkc", "nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("flags", [(1, 1, 1), (0, 0, 1), (1, 1, 0)])
def test_character_maps_equal_the_library(tmp_path, name, flags):
    """The library's own character maps, put into a model together with each way to treat spaces."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    compiled = (Path(sentencepiece.__file__).parent / "package_data" / f"{name}.bin").read_bytes()
    size = bytes([len(compiled) & 127 | 128, len(compiled) >> 7 & 127 | 128, len(compiled) >> 14])
    spec = bytes([2 << 3 | 2]) + size + compiled + bytes([3 << 3, flags[0], 4 << 3, flags[1], 5 << 3, flags[2]])
    size = bytes([len(spec) & 127 | 128, len(spec) >> 7 & 127 | 128, len(spec) >> 14])
    path = tmp_path / "mapped.model"
    path.write_bytes(model + bytes([3 << 3 | 2]) + size + spec)
    encoder = pieces.PieceEncoder(str(path))
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))
    for text in TEXTS:
        assert encoder.normalize(text)[0].decode() == library.normalize(text)
        ids, starts, ends = next(encoder.encode([text]))
        assert (ids.tolist(), list(zip(starts.tolist(), ends.tolist()))) == library_pieces(library, text)
