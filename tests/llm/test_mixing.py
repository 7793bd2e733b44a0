"""Mixing to target weights against targets reshared step by step, and sampled sizes."""

import random
import re

import pytest
from pyspark.sql import functions as F

from martkit.llm.mixing import cyclic_weights, mix_copies, mixed_documents, run_document_mix


def plain_targets(sizes, cycle=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: cycle[i % len(cycle)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        rest = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / rest for s in names}
        over = {s for s in names if target[s] > most * sizes[s]} - full
        if not over:
            return target
        full |= over


def check(rows, texts):
    sizes = {}
    for source, text in texts.values():
        sizes[source] = sizes.get(source, 0) + len(re.findall("[^\x20\x09-\x0D]+", text or ""))
    targets, taken, largest = plain_targets(sizes), {}, {}
    for r in rows:
        source, text = texts[r.doc_id]
        assert r.size == len(re.findall("[^\x20\x09-\x0D]+", text or "")) and r.source_size == sizes[source]
        assert r.target == pytest.approx(targets[source]) and r.taken <= 3 * r.size
        taken[source] = taken.get(source, 0) + r.taken
        largest[source] = max(largest.get(source, 0), r.size)
    for source, words in taken.items():
        assert abs(words - targets[source]) <= largest[source] + sizes[source] / 500
    return taken


def test_documents(spark, data_root):
    for name in ("sf0.001", "sf0.01"):
        docs = spark.read.parquet(f"{data_root}/{name}/documents.parquet")
        texts = {r.doc_id: (r.source, r.text) for r in docs.collect()}
        rows = run_document_mix(spark, f"{data_root}/{name}").collect()
        assert len(rows) == len(texts)
        check(rows, texts)
        assert sorted(map(tuple, rows)) == sorted(map(tuple, run_document_mix(spark, f"{data_root}/{name}").collect()))


def test_factors_shift_the_chances_but_not_the_size(spark):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randrange(1, 9), "ab"[i % 2], 9.0 if i % 4 < 2 else 1.0) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size double")
    mix = mix_copies(docs, cyclic_weights(docs, "source", (1, 3)), odds_col="size").select("row.doc_id", "row.source", "copies", "size", "target").collect()
    for source in "ab":
        own = [r for r in mix if r.source == source]
        assert sum(r.copies * r["size"] for r in own) == pytest.approx(own[0].target, rel=0.01)
        likely, others = ([r.copies for r in own if (r.doc_id % 4 < 2) is kind] for kind in (True, False))
        assert sum(likely) / len(likely) > sum(others) / len(others) + 0.3


def test_odd_rows(spark):
    rows = [(1, "a b c", None), (2, None, "x"), (3, "", "y"), (None, "a b", "x"), (5, "w " * 90000, "z"), (5, "w " * 90000, "z"), (6, "a b \x1fc", "x")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, copies int")
    weights = cyclic_weights(docs, "source", (5, 2, 1))
    got = mix_copies(docs, weights).select("row.doc_id", "size", "copies").collect()
    assert len(got) == 7 and all(0 <= r.copies <= 3 for r in got)
    assert {r.doc_id: r["size"] for r in got} == {1: 3, 2: 0, 3: 0, None: 2, 5: 90000, 6: 2}
    taken = mixed_documents(docs, weights)
    assert taken.columns == docs.columns and taken.count() == sum(r.copies for r in got)
    assert mixed_documents(docs.limit(0), weights.limit(0)).count() == 0


def test_scale_of_the_odds_doesnt_matter(spark):
    rows = [(i, "one two", "s" if i % 2 else "t", 1.0 + i % 7) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, odds double")
    weights = spark.createDataFrame([("s", 3.0), ("t", 1.0)], "source string, weight double")
    for scale in (1e-6, 1.0, 5000.0):
        mix = mix_copies(docs.withColumn("odds", F.col("odds") * scale), weights, odds_col="odds")
        found = mix.groupBy("row.source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
                                              F.corr("row.odds", "copies").alias("pull")).collect()
        assert all(abs(r.taken - r.target) < 0.01 * r.target and r.pull > 0.1 for r in found) and len(found) == 2
