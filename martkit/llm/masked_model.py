"""Scores of documents under a masked language model trained on the same corpus.

Each word is predicted from the two words on either side.  The sum of the logarithms of
these probabilities is the document's pseudo-likelihood.  A small network tells units
apart: frequent words stand for themselves and others for their ending.  It predicts in two
steps, first a group of units and then the unit in its group, which costs little more for many
units than for few.  A word's probability is that of its unit times the word's share of the
unit, as counted over all documents.  The network learns from every word of every document once: each round takes
a part of the documents, each task trains on its own, and the averaged weights start the
next round.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.components import stored
from martkit.sources.tables import table_path

WORDS, ENDINGS = 320, 191
# Units of a group.
MEMBERS = 32
# At most so many words keep their own count, the most frequent ones; tasks hold them in memory.
COUNTED_WORDS = 1_000_000
SIDE = 2
VECTOR, HIDDEN = 16, 32
ROUNDS = 3
SLICE = 8192


class Units(dict):
    """Numbers of words: their own, else that of their last two letters after a space, else 0."""

    def __init__(self, known: dict[str, int]):
        super().__init__(known)
        self.fixed = len(known)

    def __missing__(self, word: str) -> int:
        if len(self) > self.fixed + 500_000:
            known = dict(islice(self.items(), self.fixed))
            self.clear()
            self.update(known)
        self[word] = number = self.get(" " + word[-2:], 0)
        return number


@dataclass
class Vocabulary:
    """Units, and the words counted one by one.

    Entries are numbered: first the units, whose entry stands for all their words without
    a count of their own, then the words of ``counted``.
    """

    units: dict[str, int]
    counted: str  # separated by spaces
    unit: np.ndarray  # of each entry
    share: np.ndarray  # logarithm of each entry's share of its unit, for a single word

    def __len__(self) -> int:
        return len(self.unit)

    def entries(self) -> Units:
        return Units(self.units | {w: i for i, w in enumerate(self.counted.split(), len(self.units) + 1)})


def read_units(units: Units, text: str | None) -> np.ndarray:
    words = text.lower().split() if text else []
    return np.fromiter(map(units.__getitem__, words), dtype=np.int32, count=len(words))


class WindowNetwork:
    """Weights of the network, as one flat array with named parts.

    ``unit_step`` and ``group_step`` hold the weights of the hidden layer and, last, those of a constant 1.
    Scores have a column for each word, which makes sums over them fast; layers have a row.
    """

    def __init__(self, size: int, flat: np.ndarray | None = None):
        """``size`` is the number of units; the number after the last one stands beyond a text's ends."""
        self.size, self.groups = size, -(-size // MEMBERS)
        self.shapes = self._shapes()
        self.ends = np.cumsum([math.prod(s) for s in self.shapes]).tolist()
        self.flat = np.zeros(self.ends[-1], np.float32) if flat is None else flat
        self.vectors, self.inner, self.bias, self.unit_step, self.group_step = self._parts(self.flat)
        self.outer, self.base = self.unit_step[:, :HIDDEN], self.unit_step[:, HIDDEN]
        self.to_group, self.group_base = self.group_step[:HIDDEN], self.group_step[HIDDEN]
        self.cells = np.arange((size + 1) * VECTOR).reshape(-1, VECTOR)  # places of the vectors' components

    @classmethod
    def fresh(cls, size: int) -> WindowNetwork:
        network = cls(size)
        draw = np.random.default_rng(0)
        for part in (network.vectors, network.inner):
            part[:] = draw.normal(0, 0.3, part.shape)
        network.base[-1, size - MEMBERS * (network.groups - 1):] = -30  # the last group's places without a unit
        return network

    def _shapes(self) -> list[tuple[int, ...]]:
        return [(self.size + 1, VECTOR), (2 * SIDE * VECTOR, HIDDEN), (HIDDEN,), (self.groups, HIDDEN + 1, MEMBERS), (HIDDEN + 1, self.groups)]

    def _parts(self, flat: np.ndarray) -> list[np.ndarray]:
        return [flat[a:b].reshape(s) for a, b, s in zip([0, *self.ends], self.ends, self.shapes)]

    def scores(self, around: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]], list[tuple[int, slice]]]:
        """Input and hidden layer, for both steps the scores, at most 0, and the place of the truth, and each group's rows.

        The steps choose among all groups, and among the units of the truth's group.  ``truth``
        is in ascending order, so that the rows of a group lie together.
        """
        seen = self.vectors.take(around, axis=0).reshape(len(truth), -1)
        hidden = np.ones((len(truth), HIDDEN + 1), self.flat.dtype)
        np.tanh(seen @ self.inner + self.bias, out=hidden[:, :HIDDEN])
        group, member = np.divmod(truth, MEMBERS)
        ends = np.searchsorted(group, np.arange(self.groups + 1)).tolist()
        own = [(g, slice(a, b)) for g, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
        units = np.empty((len(truth), MEMBERS), self.flat.dtype)
        for g, held in own:
            np.dot(hidden[held], self.unit_step[g], out=units[held])
        steps = [(self.group_step.T @ hidden.T, group), (units.T.copy(), member)]
        for scores, _ in steps:
            scores -= scores.max(axis=0)
        return seen, hidden, steps, own

    def log_chances(self, around: np.ndarray, truth: np.ndarray) -> np.ndarray:
        """Log-probability of each unit of ``truth`` given the units ``around`` it."""
        order, rows = np.argsort(truth), np.arange(len(truth))
        found = np.zeros(len(truth))
        for scores, place in self.scores(around[order], truth[order])[2]:
            found[order] += scores[place, rows] - np.log(np.exp(scores).sum(axis=0))
        return found

    def slope(self, around: np.ndarray, truth: np.ndarray) -> np.ndarray:
        """Gradient of the mean log-probability of ``truth``."""
        order, rows = np.argsort(truth), np.arange(len(truth))
        around = around[order]
        seen, hidden, steps, own = self.scores(around, truth[order])
        for miss, place in steps:
            np.exp(miss, out=miss)
            miss *= -1 / (len(truth) * miss.sum(axis=0))
            miss[place, rows] += 1 / len(truth)
        groups, units = (miss.T.copy() for miss, _ in steps)
        below = np.empty((len(truth), HIDDEN), self.flat.dtype)
        out = np.zeros_like(self.flat)
        d_vectors, d_inner, d_bias, d_unit_step, d_group_step = self._parts(out)
        for g, held in own:
            np.dot(units[held], self.outer[g].T, out=below[held])
            np.dot(hidden[held].T, units[held], out=d_unit_step[g])
        below += groups @ self.to_group.T
        below *= 1 - hidden[:, :HIDDEN]**2
        d_vectors[:] = np.bincount(self.cells.take(around, axis=0).ravel(), (below @ self.inner.T).ravel(), d_vectors.size).reshape(d_vectors.shape)
        np.dot(seen.T, below, out=d_inner)
        np.dot(hidden.T, groups, out=d_group_step)
        d_bias[:] = below.sum(axis=0)
        return out

    def learn(self, around: np.ndarray, truth: np.ndarray, power: np.ndarray, rate: float = 0.05, batch: int = 512) -> None:
        """Follow the gradient; ``power`` adds up its squares and goes on from call to call."""
        for start in range(0, len(truth), batch):
            step = self.slope(around[start:start + batch], truth[start:start + batch])
            power += step * step
            step /= np.sqrt(power)
            step *= rate
            self.flat += step


def masked_words(texts: Iterable[np.ndarray], beyond: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every unit of the texts once, in slices: the text's place, the unit and those around it."""
    places, pieces, held = [], [], 0

    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        line, sizes = np.concatenate(pieces), np.array([len(p) - 2 * SIDE for p in pieces])
        at = np.arange(sizes.sum()) + SIDE + 2 * SIDE * np.repeat(np.arange(len(pieces)), sizes)
        return np.repeat(places, sizes), line[at], np.stack([line[at + s] for s in range(-SIDE, SIDE + 1) if s], axis=1)

    end = np.full(SIDE, beyond, np.int32)
    for place, units in enumerate(texts):
        padded = np.concatenate([end, units, end])
        start = 0
        while start < len(units):
            piece = padded[start:start + SLICE - held + 2 * SIDE]
            places.append(place)
            pieces.append(piece)
            start += len(piece) - 2 * SIDE
            held += len(piece) - 2 * SIDE
            if held == SLICE:
                yield joined()
                places, pieces, held = [], [], 0
    if pieces:
        yield joined()


def count_words(docs: DataFrame, text_col: str) -> DataFrame:
    """``(word, n)`` over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch.column(0):
                counts.update((text.as_py() or "").lower().split())
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_vocabulary(counts: DataFrame, most: int = COUNTED_WORDS) -> Vocabulary:
    """Units and shares from ``(word, n)``.

    Words too rare to be among the ``most`` frequent share their unit's remaining count
    equally, together with one word that was never seen, which counts as seen once.
    """
    top = lambda counts, n: [r.word for r in counts.orderBy(F.desc("n"), "word").limit(n).collect()]
    words = top(counts, WORDS)
    others = counts.where(~F.col("word").isin(words)).withColumn("ending", F.concat(F.lit(" "), F.right("word", F.lit(2))))
    endings = top(others.groupBy(F.col("ending").alias("word")).agg(F.sum("n").alias("n")), ENDINGS)
    units = {w: i for i, w in enumerate([*words, *endings], 1)}
    least, held = None, 0
    for r in others.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        held += r.words
        if held > most:
            break
        least = r.n
    counted = others.where(F.col("n") >= F.lit(least)).select("word", "n").toArrow()
    rest = others.where(F.coalesce(F.col("n") < F.lit(least), F.lit(True))).groupBy(F.when(F.col("ending").isin(endings), F.col("ending")).alias("ending"))
    left, kinds = np.ones(len(units) + 1), np.ones(len(units) + 1)
    for r in rest.agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        left[units.get(r.ending, 0)] += r.n
        kinds[units.get(r.ending, 0)] += r.words
    names, n = counted["word"].to_pylist(), counted["n"].to_numpy()
    unit = np.fromiter((units.get(" " + w[-2:], 0) for w in names), np.int64, len(names))
    total = left + np.bincount(unit, n, len(left))
    own = np.log(left / kinds / total)
    own[1:len(words) + 1] = 0
    return Vocabulary(units, " ".join(names), np.concatenate([np.arange(len(left)), unit]).astype(np.int32), np.concatenate([own, np.log(n / total[unit])]))


def learned_weights(texts: DataFrame, units: dict[str, int], network: WindowNetwork, turn: int = 0, rounds: int = 1) -> DataFrame:
    """``(place, total, seen)``: each task's weights times the words it learned from.

    In each of the ``rounds`` turns another part of the texts is learned from, every word once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen, known = WindowNetwork(network.size, network.flat.copy()), 0, Units(units)
        draw, power = np.random.default_rng([turn, TaskContext.get().partitionId()]), np.full_like(network.flat, 1e-8)
        for batch in batches:
            for _, truth, around in masked_words((read_units(known, t.as_py()) for t in batch.column(0)), network.size):
                order = draw.permutation(len(truth))
                own.learn(around[order], truth[order], power)
                seen += len(truth)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(own.flat), dtype=np.int32)), pa.array(own.flat.astype(np.float64) * seen),
                                              pa.array(np.full(len(own.flat), seen, np.int64))], ["place", "total", "seen"])

    part = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn)
    return part.mapInArrow(run, "place int, total double, seen long")


def learn_network(docs: DataFrame, text_col: str = "text", rounds: int = ROUNDS) -> tuple[Vocabulary, WindowNetwork]:
    """Vocabulary and network for the documents; only these reach the driver."""
    vocabulary = learn_vocabulary(stored(count_words(docs, text_col), "word_counts"))
    network = WindowNetwork.fresh(len(vocabulary.units) + 1)
    texts = docs.select(F.col(text_col).alias("text"))
    for turn in range(rounds):
        learned = learned_weights(texts, vocabulary.units, network, turn, rounds)
        means = learned.groupBy("place").agg((F.sum("total") / F.sum("seen")).alias("mean")).toPandas()
        if len(means):
            network = WindowNetwork(network.size, means.sort_values("place")["mean"].to_numpy(np.float32))
    return vocabulary, network


def score_documents(docs: DataFrame, vocabulary: Vocabulary, network: WindowNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, log_likelihood, per_word)`` of every row.

    ``log_likelihood`` sums each word's log-probability given its neighbours, over the whole
    text.  Null and empty texts have no words, a sum of 0 and no mean.  Repeated rows are
    scored alike, and other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.entries()
        for batch in batches:
            sums, sizes = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)

            def units() -> Iterator[np.ndarray]:
                for i, text in enumerate(batch.column(1)):
                    entries = read_units(known, text.as_py())
                    sizes[i] = len(entries)
                    sums[i] += vocabulary.share[entries].sum()
                    yield vocabulary.unit[entries]

            for places, truth, around in masked_words(units(), network.size):
                sums += np.bincount(places, network.log_chances(around, truth), batch.num_rows)
            mean = pa.array(sums / np.maximum(sizes, 1), mask=sizes == 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(sums), mean], ["id", "n_words", "log_likelihood", "per_word"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, log_likelihood double, per_word double")


def run_document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a masked model of the corpus."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return score_documents(docs, *learn_network(docs)).withColumnRenamed("id", "doc_id")
