"""All stages over a small invented corpus with null, empty, repeated and very long texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(words))


def test_the_pipeline_keeps_good_distinct_clean_documents(spark, tmp_path):
    item, long_text = prose(1, 60), prose(2, 40_000)
    # The password is made up for the test.
    secret = f"{prose(3, 90)} password = abcdefgh12345678 {prose(4, 20)}"
    texts = {
        1: prose(5, 120), 2: prose(5, 120), 3: prose(5, 119), 4: f"{prose(6, 50)} {item} {prose(7, 50)}",
        5: secret, 6: long_text, 7: None, 8: "", 9: prose(8, 100),
    }
    rows = [(i, t, "en", f"site{i % 3}", len(t) if t is not None else None) for i, t in texts.items()]
    rows += [rows[8], (None, prose(9, 70), "en", None, 1), (None, None, None, None, None)]
    columns = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(rows, columns).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i in (1, 5, 6, 9)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == [c.split()[0] for c in columns.split(", ")], name
    kept = {r.doc_id: r.text for r in docs.where("doc_id IS NOT NULL").collect()}
    assert set(kept) == {1, 5, 6, 7, 8, 9} and docs.count() == 8
    assert kept[6] == long_text and kept[7] is None and "abcdefgh12345678" not in kept[5]

    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.count() == 8 and tokens.where(F.col("doc_id") == 6).select(F.size("ids")).head()[0] > 40_000
