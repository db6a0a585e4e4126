"""The whole corpus pipeline on small made-up documents: every stage's decision takes effect."""

from __future__ import annotations

import random

import pyarrow as pa

import corpus_pipeline


def _prose(rnd, n=120):
    words = [f"{rnd.choice('bdfgklmnprst')}{rnd.choice('aeiou')}{rnd.choice('nrst')}{rnd.choice(['', 'e', 'ing', 'ed'])}" for _ in range(n)]
    return ". ".join(" ".join(words[i : i + 9]).capitalize() for i in range(0, n, 9)) + "."


def _junk(rnd):
    return "\n".join("| " + " | ".join(rnd.choice(["%%%", "$$$", "!!", "###"]) for _ in range(12)) + " |" for _ in range(8))


def test_pipeline_keeps_one_clean_copy_of_each_document(spark, scratch):
    rnd = random.Random(2)
    # Made-up documents: prose, junk, near copies, a shared line, odd rows and columns with names that the stages use.
    texts = {i: _prose(rnd) + ("\nSubscribe to our newsletter today" if i < 30 else "") for i in range(60)}
    texts |= {100 + i: texts[i] + " One more." for i in range(40, 50)} | {200 + i: _junk(rnd) for i in range(40)}
    rows = [(i, t, "en", f"s{i % 8}", len(t), i, "x") for i, t in texts.items()]
    rows += [(300, None, None, None, None, None, None), (301, "", "en", "s1", 0, 1, "x"), rows[5], (None, _prose(rnd), "en", "s2", 9, 1, "x")]
    columns = "doc_id long, text string, lang string, source string, n_chars long, mix_slot long, lines_removed string"
    docs = spark.createDataFrame(rows, columns)
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    seen = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, seen, scratch).write.parquet(f"{scratch}/{name}")
        seen = spark.read.parquet(f"{scratch}/{name}")
        assert seen.columns == docs.columns
    kept = {r.doc_id: r for r in seen.collect()}
    assert set(range(60)) <= set(kept) and not any(i in kept for i in range(100, 300))
    assert seen.where("doc_id = 5").count() == 1 and None in kept
    assert [i for i in range(60) if "newsletter" in kept[i].text] == [0]
    assert all(kept[i].mix_slot == i and kept[i].lines_removed == "x" for i in range(60))

    encoded = corpus_pipeline.run(spark, scratch)
    assert encoded.count() == seen.count() and encoded.where("n_tokens > 50").count() >= 61


def test_long_documents_reach_python_in_small_batches(spark, scratch):
    # Made-up long texts, all in one task.
    docs = spark.range(0, 12, 1, 1).selectExpr("id AS doc_id", "repeat('word ', 200000) AS text")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    rows_together = lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows] * b.num_rows}) for b in batches)
    try:
        spark.conf.unset(corpus_pipeline.BATCH_BYTES)
        corpus_pipeline.keep_good_quality(spark, docs, scratch)
        sizes = [r.n for r in docs.select("text").mapInArrow(rows_together, "n long").collect()]
        assert len(sizes) == 12 and max(sizes) <= 5

        spark.conf.set(corpus_pipeline.BATCH_BYTES, "32m")
        corpus_pipeline.keep_good_quality(spark, docs, scratch)
        assert spark.conf.get(corpus_pipeline.BATCH_BYTES) == "32m"
    finally:
        spark.conf.unset(corpus_pipeline.BATCH_BYTES)
