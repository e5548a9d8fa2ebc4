"""The stages of the corpus pipeline on a small folder of made-up documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, scratch):
    good = [(i, " ".join(f"The {w}{i} goes to town {w}{i * 7} and back." for w in ("cat", "dog", "man", "car", "sun")), i % 2) for i in range(60)]
    bad = [(100 + i, f"junk{i} ### $$$ " * 30, 0) for i in range(40)]
    copies = [(200, good[5][1], 0), (201, "Here it is: password = abcdefgh1234 . " + good[7][1].replace("town", "sea"), 0)]
    docs = spark.createDataFrame([(i, t, "en", None, len(t)) for i, t, _ in good + bad + copies], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.select("doc_id", (F.col("doc_id") < 100).cast("int").alias("quality")).filter("doc_id < 200").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, good[9][1])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    seen = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        seen = stage(spark, seen, scratch)
        assert seen.columns == docs.columns
    kept = {r["doc_id"]: r["text"] for r in seen.collect()}
    assert 9 not in kept and 200 not in kept and not any(100 <= i < 200 for i in kept)
    assert kept[5] == good[5][1] and "abcdefgh1234" not in kept[201]
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()} == set(kept)
