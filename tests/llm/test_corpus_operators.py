"""Operators that compare or pack documents, against brute force.  All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexcat.llm import components, decontaminate, fingerprints, packing, simhash

DOCS = "doc_id long, text string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=4)) for _ in range(n)]


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    edges = spark.createDataFrame(chain + [(100, i) for i in range(101, 130)] + [(5, 5)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.smallest_reachable(edges).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 130)}
    assert components.smallest_reachable(edges.limit(0)).count() == 0


def test_fingerprint_of_a_text():
    text = "A b\tc  d\x0be"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c d", "b c d e")]
    assert simhash.text_fingerprint(text, 4) == hashes[0] & hashes[1]
    assert simhash.text_fingerprint("Ä b", 4) == xxhash.xxh64_intdigest("Ä b", 42)
    assert simhash.text_fingerprint(None, 4) == simhash.text_fingerprint(" \n", 4) == 0


def test_components_of_a_random_graph(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    groups = {n: {n} for pair in pairs for n in pair if pair[0] != pair[1]}
    for a, b in pairs:
        if a != b:
            joined = groups[a] | groups[b]
            groups.update(dict.fromkeys(joined, joined))
    got = components.smallest_reachable(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == {n: min(g) for n, g in groups.items()}


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_linked_pairs_equal_all_pairs(spark, distance):
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1}
    for value in list(values)[:40]:
        for _ in range(4):
            values.add(value ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 9))))
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    got = simhash.linked_pairs(spark.createDataFrame([(v,) for v in signed], "bits long"), distance)
    mask = (1 << 64) - 1
    want = {frozenset((x, y)) for x in signed for y in signed if x < y and ((x ^ y) & mask).bit_count() <= distance}
    assert {frozenset(r) for r in got.collect()} == want


def test_near_duplicates(spark):
    long = words(1, 400)
    edited = [*long[:200], "changed", *long[201:]]
    rows = [(7, " ".join(long)), (3, " ".join(long).upper()), (9, " ".join(edited)), (4, ""), (5, None), (8, " ".join(words(2, 50))), (8, " ".join(words(2, 50)))]
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS).withColumn("component_id", F.lit("x"))).collect()
    near = (simhash.text_fingerprint(rows[0][1], 4) ^ simhash.text_fingerprint(rows[2][1], 4)).bit_count() <= 4
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == [(3, 3), (4, 4), (5, 4), (7, 3), (8, 8), (8, 8), (9, 3 if near else 9)]
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_benchmark_matches(spark):
    item, other = words(3, 40), words(4, 20)
    around = words(5, 100)
    rows = [
        (1, " ".join(around[:50] + item + around[50:])), (2, " ".join(around)), (3, " ".join(around[:7] + item[:2] + ["new"] + item[3:])),
        (4, " ".join(item[:20] + around[:30])), (5, None), (6, ""), (7, ", ".join(other).upper()), (8, "two words"), (1, " ".join(item)),
    ]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "two words"), (1, " ".join(item))], "item_id long, text string")
    found = decontaminate.benchmark_matches(spark.createDataFrame(rows, DOCS), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 1), (3, 1), (7, 2), (8, 4)]
    assert {r["doc_id"]: r["start"] for r in found}[3] == 7
    assert decontaminate.benchmark_matches(spark.createDataFrame([], DOCS), benchmark).count() == 0


def test_many_windows_of_one_document_are_not_broadcast(spark, monkeypatch):
    sizes = {}
    bounded = decontaminate._bounded
    monkeypatch.setattr(decontaminate, "_bounded", lambda table, rows: sizes.update({tuple(table.columns): rows}) or bounded(table, rows))
    item = " ".join(words(3, 10))
    docs = spark.createDataFrame([(1, f"{item} " * 50)], DOCS)
    found = decontaminate.benchmark_matches(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(1, 1)]
    assert sizes["doc_id", "windows"] >= 50


def test_benchmark_matches_equal_all_windows(spark):
    rng = np.random.default_rng(8)
    items = {i: [f"w{k}" for k in rng.integers(0, 400, 20 + 10 * i)] for i in range(4)}
    texts = {}
    for doc_id in range(40):
        part = [str(w) for w in items[doc_id % 4]]
        for at in rng.integers(0, len(part), doc_id // 10):
            part[at] = "changed"
        around = [f"w{k}" for k in rng.integers(0, 400, 60)]
        texts[doc_id] = around[:25] + part * (1 + doc_id % 2) + around[25:]

    def counted(found: list[str]) -> Counter:
        return Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))

    expected = {}
    for doc_id, found in texts.items():
        for item_id, item in items.items():
            whole = counted(item)
            for start in range(len(found) - len(item) + 1):
                part = counted(found[start : start + len(item)])
                alike = (whole & part).total() / (whole | part).total()
                if alike >= 0.8 and alike > expected.get((doc_id, item_id), (0, 0))[0]:
                    expected[doc_id, item_id] = (alike, start)
    rows = decontaminate.benchmark_matches(
        spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], DOCS),
        spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string"),
    ).collect()
    got = {(r["doc_id"], r["item_id"]): (r["similarity"], r["start"]) for r in rows}
    assert len(expected) > 10 and got == expected


def test_fingerprints_estimate_likeness(spark):
    base = words(6, 2000)
    rows = [(i, " ".join(base), " ".join(base[:keep] + words(7 + i, 2000 - keep))) for i, keep in enumerate((2000, 1800, 1000, 0))]
    rows += [(4, None, ""), (5, "one two", "One, two"), (6, "", "word")]
    df = spark.createDataFrame(rows, "doc_id long, a string, b string")
    df = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, "a", "fa"), "b", "fb")
    got = {r["doc_id"]: r for r in df.withColumn("near", fingerprints.likeness("fa", "fb")).collect()}
    assert all(len(r["fa"]) == len(r["fb"]) == fingerprints.BINS for r in got.values())
    for i, keep in enumerate((2000, 1800, 1000, 0)):
        assert abs(got[i]["near"] - keep / (4000 - keep)) < 0.15
    assert got[4]["near"] == got[5]["near"] == 1 and got[6]["near"] < 0.3


def test_pieces_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's  a\ttest, isn't it?\n\nÉté été İx ΑΣ 12345", "", None, "<|endoftext|> a<|endoftext|>b", "word " * 5000, "x" * 9000]
    pieces = packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), DOCS), path).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r["start"] for r in own] == list(range(0, len(ids), 4096)) and all(r["length"] == 4096 for r in own[:-1])


def test_cached_words_equal_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words, tokenizer = packing.WordIds(path), Tokenizer.from_file(path)
    # Odd words made up for the test: special tokens, letters that lower-case to two characters, joined punctuation.
    texts = ["a<|endoftext|>b c.. <|startoftext|>.", "don't. it's!! x's' 'ere'", "é. a≠ b….. 12,3. ²!", "ΑΣ. ΣΑΣ İ. \u0301a", "<|endoftext| \t\r\n", ""]
    for _ in range(2):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(texts)]
        assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_a_word_is_learned_once_whatever_its_case_and_marks():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words, tokenizer = packing.WordIds(path), Tokenizer.from_file(path)
    # Made up for the test: marks that run together, letters with accents, a special token in capitals.
    texts = ["Ship ship, SHIP! Ship's ship... (x)", "État, ÉTAT. état»., «état»", "<|ENDOFTEXT|> a.b'S ''s", "a\xa0b\u2026. I\u0307. \u0130."]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(texts)]
    assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [w for w in words.known if "ship" in w.lower()] == ["ship"]


def test_packing_is_gapless_and_tight(spark):
    rng = random.Random(1)
    lengths = [rng.choice([rng.randint(1, 300), rng.randint(300, 1000), 1000]) for _ in range(3000)]
    rows = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long").withColumn("extra", F.lit("x"))
    placed = packing.pack(rows, size=1000, open_bins=32).collect()
    assert sorted(r["doc_id"] for r in placed) == list(range(3000))
    bins: dict[int, list] = {}
    for r in placed:
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for items in bins.values():
        at = 0
        for offset, length in sorted(items):
            assert offset == at
            at += length
        assert at <= 1000
    assert len(bins) <= 1.03 * sum(lengths) / 1000 + 8
    assert packing.pack(rows.limit(0), size=1000).count() == 0
