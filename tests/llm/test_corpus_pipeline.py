"""The stages of the corpus pipeline on whole and on odd tables."""

import os

import corpus_pipeline
from martkit.llm.mixing import word_count


def test_every_stage_works_on_what_the_last_one_kept(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    first = docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sizes = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data_dir)
        if name != "write_tokens":
            assert docs.columns == first.columns
            docs = spark.createDataFrame(docs.collect(), first.schema)
        sizes.append(docs.count())
    assert first.count() >= sizes[0] > sizes[1] > sizes[2] > 0 and sizes[4] == sizes[3]
    assert docs.where("n_tokens <> size(ids) or ids[n_tokens - 1] <> 1").count() == 0


def test_odd_documents(spark, scratch_dir):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text, "en", "a", 1), (1, text, "en", "a", 1), (2, text, None, None, None), (3, None, "en", "a", 0), (4, "", "en", None, 0),
            (None, "some words", "en", "a", 3), (5, "other words here", None, "b", None), (6, "x " + text[:60] + " y", "de", "b", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, table in (("full", docs), ("empty", docs.limit(0))):
        folder = os.path.join(scratch_dir, name)
        table.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(1, text[:60]), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        result = corpus_pipeline.run(spark, folder)
        ids = {r.doc_id for r in result.collect()}
        assert ids <= {None, 5} and result.columns == ["doc_id", "start", "n_tokens", "ids"]
        assert bool(ids) == (name == "full")
    assert docs.select(word_count(docs.text).alias("n")).groupBy().sum("n").first()[0] > 0
