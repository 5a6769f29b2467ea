"""The corpus pipeline on a small folder of documents."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns
        docs = corpus_pipeline.written(kept, "test")
        assert 0.8 * before < docs.count() <= before
    packed = corpus_pipeline.packed(spark, docs, small)
    assert packed.select("doc_id").distinct().count() == docs.count() < before


def test_one_row_of_each_group_stays_whatever_its_id(spark, small):
    text = "one two three four five six seven eight"
    rows = [(1, text), (1, text), (2, text), (3, "another text of more than five words"), (None, "a text without any id at all"),
            (None, "and one more without an id of its own"), (4, ""), (4, ""), (5, None), (None, text)]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), small).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[0], *rows[3:7], rows[8]]))


def test_benchmark_items_go_whatever_their_id(spark, small):
    item = spark.read.parquet(os.path.join(small, "benchmark.parquet")).where("length(text) > 80").first().text
    rows = [(1, "a clean text"), (1, f"before {item} after"), (None, item), (None, "another clean text"), (2, None), (3, item.upper())]
    kept = corpus_pipeline.without_benchmark_items(spark, spark.createDataFrame(rows, "doc_id long, text string"), small).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[0], rows[3], rows[4]]))
