import os

import numpy as np
from pyspark.sql import functions as F

from martkit.llm.quality_ranking import learned_ranking, quality_scores, run_document_quality

DOC, LABEL = "doc_id long, text string, score double, mark int", "doc_id long, quality int, text string"


def test_weights_solve_the_pairwise_loss():
    """With one feature and wins on both sides, the chance of a win must match the pairs' record."""
    draw = np.random.default_rng(0)
    good = np.arange(800) < 400
    ranking = learned_ranking(draw.normal(good[:, None], 1), good)
    # Between normal values one apart with a spread of 1, the log-odds grow by 1 per unit.
    assert abs(ranking.weights[0] / ranking.spread[0] - 1) < 0.25


def test_told_by_text_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scores = run_document_quality(spark, folder)
    assert scores.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    marked = scores.join(spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null"), "doc_id").where("held_out")
    right = marked.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()
    assert len(right) == 2 and min(r.right for r in right) >= 0.9


def test_odd_rows_and_labels(spark):
    docs = [(i, ("calm words in a row " if i % 2 else "LOUD!! ") * (i % 5 + 1), 9.0, 9) for i in range(40)]
    docs += [(100, None, None, None), (101, "", None, None), (102, "calm words " * 50_000, None, None), (None, "calm words", None, None), (1, docs[1][1], 9.0, 9)]
    labels = [(i, i % 2, "clash") for i in range(30)] + [(None, 1, None), (5, None, None), (999, 0, None), (1, 1, None)]
    rows = quality_scores(spark.createDataFrame(docs, DOC), spark.createDataFrame(labels, LABEL), F.col("doc_id") < 20).collect()
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 for r in rows)
    found = {r.id: r.score for r in rows}
    assert all((found[i] >= 0.5) == (i % 2 == 1) for i in range(40))
    assert found[100] == found[101]


def test_without_examples_all_are_even(spark):
    docs, labels = spark.createDataFrame([(1, "a", None, None), (2, None, None, None)], DOC), spark.createDataFrame([(1, 1, None)], LABEL)
    for marks in (labels, labels.limit(0)):
        assert {r.score for r in quality_scores(docs, marks, F.lit(True)).collect()} == {0.5}
    assert quality_scores(docs.limit(0), labels, F.lit(True)).collect() == []
