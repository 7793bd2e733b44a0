"""Masked model: gradient, sums over whole texts and better scores for text of one language."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from martkit.llm.masked_model import MEMBERS, WORDS, Units, WindowNetwork, count_words, learn_network, learn_vocabulary, learned_weights, masked_words, read_units, run_document_scores, score_documents


def test_gradient():
    flat = WindowNetwork.fresh(40).flat.astype(np.float64)
    network = WindowNetwork(40, flat + np.random.default_rng(1).normal(0, 0.1, len(flat)))
    around, truth = np.array([[0, 1, 2, 40], [40, 40, 33, 3], [6, 5, 4, 0]]), np.array([1, 36, 2])
    assert sum(np.exp(network.log_chances(around[:1], np.array([unit])))[0] for unit in range(40)) == pytest.approx(1)
    value = lambda: network.log_chances(around, truth).mean()
    slope, before = network.slope(around, truth), value()
    for i in range(0, len(network.flat), 41):
        network.flat[i] += 1e-5
        assert (value() - before) / 1e-5 == pytest.approx(slope[i], abs=1e-4)
        network.flat[i] -= 1e-5


def test_unseen_text_scores_higher_than_words_of_all_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    vocabulary, network = learn_network(docs.where("doc_id % 3 > 0"))
    # The network's part alone: a word's share of its unit doesn't depend on the words around it.
    units, only_units = vocabulary.units, replace(vocabulary, share=np.zeros(len(vocabulary)))
    unseen = [(r.doc_id, r.text) for r in docs.where("doc_id % 3 = 0 and length(text) > 2000").collect()]
    draw = random.Random(1)
    words = [w for _, text in unseen for w in text.split()]
    mixed = [(i, " ".join(draw.choices(words, k=len(text.split())))) for i, text in unseen]
    score = lambda rows: {r.id: r.per_word for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string"), only_units, network).collect()}
    real, others = score(unseen), score(mixed)
    assert np.mean([real[i] > others[i] for i in real]) > 0.8 and np.mean(list(real.values())) > -np.log(len(units)) + 0.5


def test_odd_rows_and_long_texts(spark):
    text = " ".join(random.Random(2).choices(["the", "a", "running", "É", "x1"], k=30000))
    rows = [(1, text), (2, None), (3, " "), (None, "the a"), (4, "the a"), (4, "the a")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_words int")
    vocabulary, network = learn_network(docs, rounds=1)
    got = {r.id: r for r in score_documents(docs, vocabulary, network).collect()}
    ids = read_units(Units(vocabulary.units), text)
    padded = np.pad(ids, 2, constant_values=network.size)
    around = np.stack([padded[s:s + len(ids)] for s in (0, 1, 3, 4)], axis=1)
    whole = network.log_chances(around, ids).sum()
    assert got[1].log_likelihood == pytest.approx(whole, rel=1e-4) and got[1].n_words == 30000
    assert (got[2].n_words, got[2].log_likelihood, got[2].per_word) == (0, 0, None) == (got[3].n_words, got[3].log_likelihood, got[3].per_word)
    assert got[None].log_likelihood == pytest.approx(got[4].log_likelihood)
    assert score_documents(docs.limit(0), *learn_network(docs.limit(0))).count() == 0


def test_every_word_has_its_own_probability(spark):
    frequent = [f"w{i}" for i in range(WORDS)] * 9
    texts = [" ".join(frequent), "walking walking walking talking jumping ~ng odd"]
    counts = count_words(spark.createDataFrame([(t,) for t in texts], "text string"), "text")
    for most in (100, 1, 0):
        vocabulary = learn_vocabulary(counts, most)
        chance = lambda word: np.exp(vocabulary.share[vocabulary.entries()[word]])
        # "ing" words make one unit; one unseen word has a share too, and all shares add up to 1.
        shares = [chance(w) for w in ("walking", "talking", "jumping", "~ng", "unseening")]
        assert sum(shares) == pytest.approx(1) and chance("w7") == 1
        assert (shares[0] > 2 * shares[1]) == (most > 0) and shares[1] == pytest.approx(shares[2])


def test_garbled_words_score_lower(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    vocabulary, network = learn_network(docs)
    texts = [(r.doc_id, r.text) for r in docs.where("length(text) > 2000").limit(50).collect()]
    draw, units = random.Random(4), vocabulary.units
    # Made up for the test: words without a unit of their own get random letters before the same ending.
    garble = lambda w: w if w.lower() in units or len(w) < 4 else "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=len(w) - 2)) + w[-2:]
    score = lambda rows: {r.id: r.per_word for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary, network).collect()}
    real, garbled = score(texts), score([(i, " ".join(map(garble, t.split()))) for i, t in texts])
    assert all(real[i] > garbled[i] + 0.3 for i in real)


def test_every_word_is_learned_from_once(spark):
    texts = [np.arange(n, dtype=np.int32) for n in (0, 1, 5, 20000, 3, 8192)]
    slices = list(masked_words(texts, -1))
    places, truth, around = (np.concatenate(part) for part in zip(*slices))
    assert np.array_equal(truth, np.concatenate(texts)) and np.array_equal(np.bincount(places), [len(t) for t in texts])
    for place, t, near in zip(places.tolist(), truth.tolist(), around.tolist()):
        assert near == [t + s if 0 <= t + s < len(texts[place]) else -1 for s in (-2, -1, 1, 2)]

    docs = spark.createDataFrame([(f"{'the word ' * n}{n}",) for n in range(40)], "text string")
    units = {"the": 1, "word": 2}
    seen = [learned_weights(docs, units, WindowNetwork.fresh(3), turn, 3).where("place = 0").groupBy().sum("seen").first()[0] for turn in range(3)]
    assert sum(seen) == sum(2 * n + 1 for n in range(40)) and min(seen) > 0


def test_documents_equal_a_plain_sum(spark, data_root):
    """The registered scores against single words scored one by one with the same model."""
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    vocabulary, network = learn_network(docs)
    texts = [(r.doc_id, (r.text or "").lower().split()) for r in docs.collect()]
    counts = Counter(w for _, words in texts for w in words)
    number = lambda w: vocabulary.units.get(w, vocabulary.units.get(" " + w[-2:], 0))
    rest = Counter()
    for word, n in counts.items():
        rest[number(word)] += n
    softmax = lambda x: np.exp(x - x.max()) / np.exp(x - x.max()).sum()

    def chance(words, at):
        near = [number(words[i]) if 0 <= i < len(words) else network.size for i in (at - 2, at - 1, at + 1, at + 2)]
        hidden = np.tanh(np.concatenate([network.vectors[u] for u in near]) @ network.inner + network.bias)
        group, member = divmod(number(words[at]), MEMBERS)
        unit = softmax(hidden @ network.to_group + network.group_base)[group] * softmax(hidden @ network.outer[group] + network.base[group])[member]
        return unit * (1 if words[at] in vocabulary.units else counts[words[at]] / (rest[number(words[at])] + 1))

    got = {r.doc_id: r for r in run_document_scores(spark, folder).collect()}
    assert len(got) == len(texts)
    for doc, words in [t for t in texts if len(t[1]) < 300][:60]:
        assert got[doc].n_words == len(words)
        assert got[doc].log_likelihood == pytest.approx(sum(np.log(chance(words, at)) for at in range(len(words))), rel=1e-3)
