"""Near-duplicate documents by SimHash, searched with a ring of segments.

A document's fingerprint has 64 bits; a bit is 1 if more than half of the
hashes of the document's word shingles have it set.  Two documents are linked
if their fingerprints differ in at most `max_distance` bits.

The search cuts the 64 bits into `max_distance + 1` segments that lie on a
ring.  If two fingerprints differ in at most `max_distance` bits, then some
segment starts a chain in which the first segment is equal, the first two
differ in at most one bit together, the first three in at most two, and so on.
The first two links of that chain are the join key, the rest is a filter ahead
of the full comparison, and no pair within the distance is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexcat.llm.components import smallest_reachable
from lexcat.session import checkpoint_dir

BITS = 64
HASH_SEED = 42
# Shingles whose bits are counted at once, so that one long text needs no more memory than a short one.
BLOCK = 65536


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The unsigned fingerprint of one text; 0 if it has no words.

    ASCII letters are lower-cased and words end at ASCII white space.  A text
    of fewer words than a shingle has one shingle, the whole sequence.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    digest, seed = xxhash.xxh64_digest, HASH_SEED
    counts, total = np.zeros(BITS, np.int64), len(words) - size + 1
    for start in range(0, total, BLOCK):
        block = b"".join([digest(next(shingles), seed) for _ in range(min(BLOCK, total - start))])
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, BITS)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, bits) for every row; `bits` is the fingerprint as a signed long."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "bits"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(each, "doc_id long, bits long")


def segments(parts: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of each segment; widths differ by one at most."""
    edges = [BITS * i // parts for i in range(parts + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask


def _segment(bits: Column, low: int, width: int) -> Column:
    return F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << width) - 1))


def linked_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (x, y) of different values of `prints(bits)` that differ in at most `max_distance` bits.

    `prints` holds each value once.  A pair may come out more than once.  When
    the second segment of a chain differs, one of the two fingerprints has the
    differing bit set; only that one looks the other up, with the bit cleared.
    """
    if max_distance == 0:
        return prints.select(F.col("bits").alias("x"), F.col("bits").alias("y")).limit(0)
    ring = segments(max_distance + 1)
    bits = F.col("bits")
    starts = F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("start"),
            _segment(bits, *ring[i]).alias("first"),
            _segment(bits, *ring[(i + 1) % len(ring)]).alias("second"),
        )
        for i in range(len(ring))
    ])).alias("s")
    keyed = prints.select("bits", starts).select("bits", "s.*")
    flips = F.explode(F.array(F.lit(0).cast("long"), *[F.lit(1 << b).cast("long") for b in range(max(w for _, w in ring))]))
    lookups = (
        keyed.withColumn("flip", flips)
        .filter(F.col("second").bitwiseAND(F.col("flip")) == F.col("flip"))
        .select(F.col("bits").alias("y"), "start", "first", F.col("second").bitwiseXOR(F.col("flip")).alias("second"), "flip")
    )
    # Both sides grow with the input, so they meet in sorted parts; neither is gathered on the driver for a broadcast.
    found = keyed.withColumnRenamed("bits", "x").join(lookups.hint("merge"), ["start", "first", "second"])
    differing = F.col("x").bitwiseXOR(F.col("y"))
    chain = F.bit_count(differing) <= max_distance
    for length in range(len(ring) - 1, 2, -1):
        masks = []
        for i in range(len(ring)):
            covered = [ring[(i + j) % len(ring)] for j in range(length)]
            masks.append(F.lit(_signed(sum(((1 << w) - 1) << low for low, w in covered))).cast("long"))
        inside = F.element_at(F.array(*masks), F.col("start") + 1)
        chain = (F.bit_count(differing.bitwiseAND(inside)) <= length - 1) & chain
    return found.filter(((F.col("flip") != 0) | (F.col("x") < F.col("y"))) & chain).select("x", "y")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked, directly or through others.

    Takes `docs(doc_id, text, ...)`; other columns are ignored.  Returns one
    row per input row: doc_id, fingerprint (16 hex digits) and component_id,
    the smallest doc_id of the group.  A null text counts as empty.  Empty
    texts share the fingerprint zero and so form a group.  Rows without a
    doc_id get the component of their fingerprint.  An empty table gives an
    empty result.

    Exact copies share a fingerprint and are joined once, as one node, so a
    group of copies costs no more than a single document.  No table that grows
    with the documents is broadcast, so the driver needs no more memory for more of them.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    nodes = marked.groupBy("bits").agg(F.min("doc_id").alias("first_doc"))
    pairs = linked_pairs(marked.select("bits").distinct(), max_distance).distinct()
    edges = (
        pairs.join(nodes.select(F.col("bits").alias("x"), F.col("first_doc").alias("a")).hint("merge"), "x")
        .join(nodes.select(F.col("bits").alias("y"), F.col("first_doc").alias("b")).hint("merge"), "y")
        .filter("a is not null and b is not null")
        .select("a", "b")
    )
    groups = smallest_reachable(edges)
    components = nodes.join(groups.hint("merge"), F.col("first_doc") == F.col("node"), "left").select(
        "bits", F.coalesce("component", "first_doc").alias("component_id")
    )
    return marked.join(components.hint("merge"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
