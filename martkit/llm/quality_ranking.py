"""Document quality learned from preferences between documents.

In each pair a document marked good is preferred to one marked bad.  The Bradley-Terry model
gives every document a strength, here a weighted sum of its features, and learns the weights
by logistic loss on the pairs' feature differences.  A quantile of the strengths is the
threshold, and a document's score is the chance that it is preferred to one at the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.components import stored
from martkit.sources.tables import table_path

# The ranking is fitted on at most so many documents of each mark; the driver holds their features.
FITTED_DOCUMENTS = 5000
# Opponents drawn for each fitted document.
OPPONENTS = 8
# Penalty on the squared weights, against chance differences in small samples.
PENALTY = 0.003
STEPS = 12
# Pairs whose differences are held at a time.
BLOCK = 2048


def text_features(text: bytes) -> np.ndarray:
    """How often a text holds each ASCII character, and counts of its words and lines.

    Each count enters as its logarithm and per word.  Counted are words, distinct words,
    words that repeat the one before, words in capitals, repeated lines, lines and bytes.
    """
    words, lines = text.split(), text.split(b"\n")
    counts = np.concatenate([np.bincount(np.frombuffer(text, np.uint8), minlength=128)[:128],
                             [len(words), len({*words}), sum(map(bytes.__eq__, words, words[1:])), sum(map(bytes.isupper, words)),
                              len(lines) - len({*lines}), len(lines), len(text)]])
    return np.concatenate([np.log1p(counts), counts / max(len(words), 1)])


def with_features(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with ``features`` in place of the text; a null text is an empty one."""
    kept = [c for c in docs.columns if c != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(text or b"") for text in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.list_(pa.float64()))], [*kept, "features"])

    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in kept)
    return docs.select(*kept, F.col(text_col).cast("binary")).mapInArrow(run, f"{schema}features array<double>")


class Ranking:
    """Strengths of documents from their features: each is scaled by its mean and spread, and weighted."""

    def __init__(self, features: np.ndarray):
        self.mean, self.spread = features.mean(axis=0), features.std(axis=0) + 1e-6
        self.weights = np.zeros(features.shape[1])

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.spread, -5, 5)

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return self.scaled(features) @ self.weights

    def learn(self, features: np.ndarray, winners: np.ndarray, losers: np.ndarray) -> None:
        """Fit the weights to pairs of rows of ``features`` by Newton's method, a block of pairs at a time."""
        rows = self.scaled(features)
        for _ in range(STEPS):
            slope, bend = -PENALTY * self.weights, PENALTY * np.eye(len(self.weights))
            for start in range(0, len(winners), BLOCK):
                gaps = rows[winners[start:start + BLOCK]] - rows[losers[start:start + BLOCK]]
                wrong = 1 / (1 + np.exp(gaps @ self.weights))
                slope += gaps.T @ wrong / len(winners)
                bend += (gaps * (wrong * (1 - wrong))[:, None]).T @ gaps / len(winners)
            self.weights = self.weights + np.linalg.solve(bend, slope)


def learned_ranking(features: np.ndarray, good: np.ndarray) -> Ranking:
    """The ranking from a row of ``features`` per document and whether it is ``good``.

    Without both kinds all documents are equally strong.
    """
    ranking, kinds = Ranking(features), [np.flatnonzero(good), np.flatnonzero(~good)]
    if all(map(len, kinds)):
        draw, sizes = np.random.default_rng(0), [OPPONENTS * len(kind) for kind in kinds]
        winners = np.concatenate([np.repeat(kinds[0], OPPONENTS), draw.choice(kinds[0], sizes[1])])
        losers = np.concatenate([draw.choice(kinds[1], sizes[0]), np.repeat(kinds[1], OPPONENTS)])
        ranking.learn(features, winners, losers)
    return ranking


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """``(id, score)`` per row: from 0 to 1, and at least 0.5 for documents told good.

    ``labels`` marks documents good (1) or bad (0) by id.  Only ids for which ``learn_from``
    holds are learned from: the weights from a bounded number of them, and the threshold from
    all, so that as large a share of them is told bad as is marked bad.

    A null text is scored as an empty one, and repeated rows alike.  Labels that are null,
    without an id or without a document are ignored, an id marked both ways counts as both.
    Without good and bad examples every score is 0.5.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marks = labels.where(learn_from & F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("mark")).distinct()
    drawn = lambda mark: marks.where(F.col("mark") == mark).orderBy(F.xxhash64("id"), "id").limit(FITTED_DOCUMENTS)
    chosen = F.broadcast(stored(drawn(1).unionByName(drawn(0)), "fitted_marks"))  # bounded by the two limits
    sample = with_features(rows.join(chosen, "id"), "text").orderBy(F.xxhash64("id"), "id", "features").limit(2 * FITTED_DOCUMENTS).toArrow()
    if not sample.num_rows:
        return rows.select("id", F.lit(0.5).alias("score"))
    features = sample["features"].combine_chunks().flatten().to_numpy().reshape(sample.num_rows, -1)
    ranking = learned_ranking(features, sample["mark"].to_numpy() == 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                found = np.stack([text_features(text or b"") for text in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ranking.strengths(found))], ["id", "strength"])

    id_type = rows.schema["id"].dataType.simpleString()
    strengths = stored(rows.select("id", F.col("text").cast("binary")).mapInArrow(run, f"id {id_type}, strength double"), "strengths")
    marked = strengths.join(marks, "id")
    share = marked.agg(F.count("*").alias("n"), F.count_if(F.col("mark") == 0).alias("bad")).first()
    places = [share.bad / share.n, min((share.bad + 1) / share.n, 1.0)]
    threshold = sum(marked.agg(F.percentile_approx("strength", places, 100_000)).first()[0]) / 2
    return strengths.select("id", (1 / (1 + F.exp(threshold - F.col("strength")))).alias("score"))


def run_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; documents whose id's CRC-32 leaves 1 modulo 3 are never learned from."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    held_out = lambda column: F.crc32(F.col(column).cast("string")) % 3 == 1
    scores = quality_scores(docs, labels, ~held_out("doc_id"))
    return scores.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
