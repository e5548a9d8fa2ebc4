"""Find documents that contain items of an evaluation benchmark.

An item is compared with the windows of a document that have as many word
shingles as the item.  Only a window that shares a shingle with an item can be
similar to it, so a join on shingles names the windows to look at.  Each gets a
SimHash fingerprint.  An index over blocks of the fingerprints' bits finds, for
every window, all items within a Hamming radius, and the similarity of the
weighted shingles decides.  All steps are DataFrame and SQL operations.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexcat.llm.shingles import with_shingles
from lexcat.session import checkpoint_dir

SIMILARITY = 0.8
# Texts of similarity 0.8 differ in about 10 of 64 bits, with a deviation of 3.
RADIUS = 23
BLOCKS = 8
BLOCK_BITS = 8
# Tables of at most this many short rows are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 500_000

FINGERPRINT = """aggregate(sequence(0, 63), 0L, (seen, b) -> seen | if(
    2 * size(filter({0}, h -> (shiftright(h, b) & 1L) = 1L)) > size({0}), shiftleft(1L, b), 0L))"""
# Shingles count as often as they occur: the sum of the smaller counts over that of the larger ones.
COMMON = """aggregate(array_distinct(w), 0, (n, x) -> n + least(
    size(filter(w, y -> y = x)), size(filter(shingles, y -> y = x))))"""


def _bounded(table: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def block_neighbours(radius: int = RADIUS) -> list[int]:
    """Bit masks that lead from a block's value to every value it must be looked up under.

    If two fingerprints differ in at most `radius` bits, then they differ in at
    most a `BLOCKS`-th of that, rounded down, in some block.
    """
    most = radius // BLOCKS
    return [sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(BLOCK_BITS), n)]


def _blocks(column: str) -> str:
    return ", ".join(f"struct({i} as block, shiftrightunsigned({column}, {BLOCK_BITS * i}) & 255L as value)" for i in range(BLOCKS))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, exactly or nearly.

    Takes `docs(doc_id, text, ...)` and `benchmark(item_id, text)`.  Returns
    doc_id, item_id, similarity (of the best window), and start and shingles:
    the window's first word, counted from 0, and its number of shingles of five
    words.  Words are runs of letters and digits, in lower case.  Null and
    empty texts match nothing; an item of one to four words matches only a
    document that consists of it.  Repeated rows of a document or an item give
    one pair.  Rows without an id are left out.
    """
    checkpoint_dir(docs.sparkSession)
    has_word = F.col("text").rlike(r"[\p{L}\p{N}]")
    items = with_shingles(benchmark.filter(has_word & F.col("item_id").isNotNull()), "text", "shingles")
    items = items.select("item_id", "shingles", F.size("shingles").alias("n")).distinct()
    items = items.withColumn("item_bits", F.expr(FINGERPRINT.format("shingles"))).checkpoint()
    places = items.select("n", F.posexplode_outer("shingles").alias("at", "shingle")).distinct()
    n_places = items.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    texts = docs.select("doc_id", "text").filter(has_word & F.col("doc_id").isNotNull())
    found = with_shingles(texts, "text", "shingles").select("doc_id", F.posexplode_outer("shingles").alias("pos", "shingle"))
    windows = (
        found.join(_bounded(places, n_places), "shingle")
        .select("doc_id", F.struct("n", F.greatest(F.col("pos") - F.col("at"), F.lit(0)).alias("start")).alias("window"))
        .groupBy("doc_id")
        .agg(F.collect_set("window").alias("windows"))
        .checkpoint()
    )
    # A row holds all windows of a document, of which there may be thousands.
    n_windows = windows.agg(F.coalesce(F.sum(F.size("windows")), F.lit(0))).first()[0]
    suspects = with_shingles(texts.join(_bounded(windows, n_windows), "doc_id"), "text", "all")
    prints = (
        suspects.select("doc_id", F.expr("explode_outer(transform(windows, x -> struct(x.n, x.start, slice(all, x.start + 1, x.n) as w))) as x"))
        .select("doc_id", "x.*")
        .withColumn("bits", F.expr(FINGERPRINT.format("w")))
    )
    masks = ", ".join(f"{m}L" for m in block_neighbours())
    index = (
        items.select("item_id", "item_bits", "n", F.expr(f"inline_outer(array({_blocks('item_bits')}))"))
        .select("item_id", "item_bits", "n", "block", "value", F.expr(f"explode_outer(array({masks})) as mask"))
        .select("item_id", "item_bits", "n", "block", F.expr("value ^ mask as value"))
    )
    near = (
        prints.select("*", F.expr(f"inline_outer(array({_blocks('bits')}))"))
        .join(_bounded(index, items.count() * BLOCKS * len(block_neighbours())), ["n", "block", "value"])
        .filter(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
        .dropDuplicates(["doc_id", "item_id", "n", "start"])
    )
    compared = (
        near.join(_bounded(items.select("item_id", "shingles", "n"), n_places), ["item_id", "n"])
        .withColumn("common", F.expr(COMMON))
        .withColumn("similarity", F.expr("common / (size(w) + size(shingles) - common)"))
        .filter(F.col("similarity") >= similarity)
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), F.size("w").alias("n"))).alias("best")
    return compared.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("start"), F.col("best.n").alias("shingles")
    )
