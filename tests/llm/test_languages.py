"""Language field: held-out accuracy, code-switched words and forward-backward by enumeration."""

import zlib
from itertools import product

import numpy as np
import pytest

from martkit.llm.languages import (chain_probabilities, fit_field, held_out, learn_languages, predict_languages,
                                   run_document_languages, with_language)


def test_forward_backward_equals_enumeration():
    draw = np.random.default_rng(1)
    emissions, moves = draw.normal(size=(7, 3)), draw.normal(size=(3, 3))
    expected = []
    for part in (emissions[:5], emissions[5:]):
        held = np.zeros_like(part)
        for path in product(range(3), repeat=len(part)):
            weight = np.exp(sum(part[i, k] for i, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            for i, k in enumerate(path):
                held[i, k] += weight
        expected.append(held / held.sum(axis=1, keepdims=True))
    assert np.allclose(chain_probabilities(emissions, moves, [5, 0, 2]), np.concatenate(expected))


@pytest.mark.parametrize("texts", [[1000], [128, 129, 0, 700, 5, 256]])
def test_long_texts_show_no_cuts(texts):
    """Words that say little about their label, so that far neighbours count."""
    draw = np.random.default_rng(2)
    emissions, moves = draw.normal(size=(sum(texts), 3)) * 0.05, np.eye(3) * 5 + draw.normal(size=(3, 3)) * 0.1
    expected = []
    for part in np.split(emissions, np.cumsum(texts)[:-1]):
        ahead, back = np.ones((2, len(part), 3))
        for t in range(1, len(part)):
            ahead[t] = (ahead[t - 1] * np.exp(part[t - 1])) @ np.exp(moves)
            ahead[t] /= ahead[t].sum()
        for t in range(len(part) - 1, 0, -1):
            back[t - 1] = np.exp(moves) @ (back[t] * np.exp(part[t]))
            back[t - 1] /= back[t - 1].sum()
        both = ahead * np.exp(part) * back
        expected.append(both / both.sum(axis=1, keepdims=True))
    assert np.abs(chain_probabilities(emissions, moves, texts) - np.concatenate(expected)).max() < 1e-4


def test_held_out_accuracy(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    rows = run_document_languages(spark, data_dir).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in truth}
    unseen = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in unseen) >= 0.97 * len(unseen) > 100
    assert all(0 <= r.score <= 1 for r in rows)


def test_code_switched_words_are_labelled_one_by_one(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    field = learn_languages(docs, ~held_out("doc_id"))
    text = {r.lang: " ".join(r.text.split()[:30]) for r in docs.where("length(text) > 800 and text = lower(text) or doc_id % 7 = 3").collect() if r.text}
    words = field.label_words(text["de"] + " " + text["fr"])
    half = len(field.label_words(text["de"]))
    assert np.mean([label == "de" for _, label in words[:half]]) > 0.8 and np.mean([label == "fr" for _, label in words[half:]]) > 0.8


def test_odd_rows(spark):
    field = fit_field([("the of and with thing", "en"), ("der und nicht schon", "de")] * 20)
    rows = [(1, None), (2, ""), (3, "12 — !?"), (4, "THE thing"), (None, "nicht"), (4, "THE thing"), (5, "the thing " * 250000), (6, "É")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, language string")
    got = {r.id: (r.language, r.score) for r in predict_languages(docs, field).collect()}
    assert [got[i][0] for i in (1, 2, 3, 4, None, 5)] == ["und", "und", "und", "en", "de", "en"] and got[6][0] in ("en", "de")
    assert got[1][1] == 0 and got[5][1] == pytest.approx(1, abs=0.2)
    kept = with_language(docs, field)
    assert kept.schema == docs.schema and sorted(str(r.doc_id) for r in kept.collect()) == ["4", "4", "5", "6", "None"]
    assert with_language(docs.limit(0), field).count() == 0
    nothing = learn_languages(docs.withColumn("lang", docs.language).limit(0), docs.doc_id > 0)
    assert {r.language for r in predict_languages(docs, nothing).collect()} == {"und"}
