"""Language of documents from a linear-chain conditional random field over their words.

Each word gets a score per language from its byte n-grams, its first and last three bytes
and, if it is in the lexicon of the training words, from itself.  Learned transition
scores tie neighbouring words together, and forward-backward gives every word's
probabilities, so that text that switches language is labelled word by word.  A
document's language is the one that holds most of its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.batches import memory_returned
from martkit.sources.tables import table_path

UNDETERMINED = "und"
# The field is fitted on at most this many documents, shared evenly among the languages,
# with an excerpt of so many characters from a random place of each.
SAMPLE_DOCS = 4000
EXCERPT_CHARS = 600
# Words per chain; a longer text is several chains, which hand on to each other what they know.
CHAIN_WORDS = 128
# A chain runs again if what it starts from changes by more than this probability.
SETTLED = 1e-5
PIECE_BYTES = 1 << 20

GRAMS, AFFIXES = 1 << 16, 1 << 14
LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
POWERS = np.cumprod(np.full(64, 1099511628211, dtype=np.uint64), dtype=np.uint64)


def _bucket(a: np.ndarray, b: np.ndarray, c: np.ndarray, size: int) -> np.ndarray:
    joined = a.astype(np.uint32) << np.uint32(16) | b.astype(np.uint32) << np.uint32(8) | c
    return joined * np.uint32(2654435761) >> np.uint32(33 - size.bit_length())


@dataclass
class Words:
    """The words of a text in numbers: n-gram buckets, where each word's begin, affix buckets and a hash."""

    grams: np.ndarray
    begins: np.ndarray
    heads: np.ndarray
    tails: np.ndarray
    hashes: np.ndarray
    places: np.ndarray  # first byte of each word in the text

    @classmethod
    def of(cls, text: bytes) -> Words:
        data = np.frombuffer(b"   " + text.translate(LETTERS) + b"   ", dtype=np.uint8)
        inside = data != 32
        at = np.flatnonzero(inside)
        begins = np.flatnonzero(~inside[at - 1])
        first = at[begins]
        last = at[np.append(begins[1:], len(at)) - 1] if len(at) else first
        size = last - first + 1
        blank = lambda shift, at: np.where(size > shift, data[at], 32)
        depth = np.minimum(at - np.repeat(first, size), 63)
        return cls(_bucket(data[at - 1], data[at], data[at + 1], GRAMS), begins,
                   _bucket(data[first], blank(1, first + 1), blank(2, first + 2), AFFIXES),
                   _bucket(data[last], blank(1, last - 1), blank(2, last - 2), AFFIXES),
                   np.add.reduceat((data[at] + np.uint64(1)) * POWERS[depth], begins) if len(at) else np.zeros(0, np.uint64), first - 3)


@dataclass
class LanguageField:
    """A fitted field: feature weights and transition scores for each of ``labels``."""

    labels: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def known(self, words: Words) -> np.ndarray:
        """Weight row of each word itself; the last row stands for words outside the lexicon."""
        place = np.minimum(np.searchsorted(self.lexicon, words.hashes), max(len(self.lexicon) - 1, 0))
        inside = self.lexicon[place] == words.hashes if len(self.lexicon) else np.zeros(len(place), bool)
        return GRAMS + 2 * AFFIXES + np.where(inside, place, len(self.lexicon))

    def emissions(self, words: Words) -> np.ndarray:
        w = self.weights
        return (np.add.reduceat(w[words.grams], words.begins, axis=0) + w[GRAMS + words.heads]
                + w[GRAMS + AFFIXES + words.tails] + w[self.known(words)])

    def label_words(self, text: str) -> list[tuple[str, str]]:
        """Every word of ``text``, lower-cased, with its most probable language."""
        data = text.lower().encode()
        words = Words.of(data)
        if not len(words.places):
            return []
        best = chain_probabilities(self.emissions(words), self.transitions, [len(words.places)]).argmax(axis=1)
        return list(zip((w.decode("utf-8", "replace") for w in data.translate(LETTERS).split()), (self.labels[i] for i in best)))


def messages(likely: np.ndarray, there: np.ndarray, moves: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """What the words before each word say about its label, by step and chain.

    ``follows`` marks the chains that go on from the one before.  All chains run side by side;
    those whose start then turns out to be another run again, until no start changes.
    """
    into, todo = np.empty_like(likely), np.arange(likely.shape[1])
    start = np.full(likely.shape[1:], 1 / likely.shape[2], dtype=likely.dtype)
    while len(todo):
        now, own, real, told = start[todo], likely[:, todo], there[:, todo, None], np.empty((len(likely), len(todo), likely.shape[2]), likely.dtype)
        for t in range(len(likely)):
            told[t] = now
            after = (now * own[t]) @ moves
            now = np.where(real[t], after / after.sum(axis=1, keepdims=True), now)
        into[:, todo] = told
        heirs = np.minimum(todo + 1, len(follows) - 1)
        new = follows[heirs] & (todo + 1 < len(follows)) & (np.abs(now - start[heirs]).max(axis=1) > SETTLED)
        todo = heirs[new]
        start[todo] = now[new]
    return into


def chain_probabilities(emissions: np.ndarray, transitions: np.ndarray, texts: Iterable[int],
                        pairs: np.ndarray | None = None) -> np.ndarray:
    """Each word's label probabilities by forward-backward; ``texts`` are the texts' numbers of words.

    A long text is worked on as several chains that hand their messages on, so the cuts don't
    show in the result.  ``pairs`` receives the expected transitions within chains.
    """
    texts = np.asarray(texts, dtype=np.int64)
    chains = -(-texts // CHAIN_WORDS)
    place = np.arange(chains.sum()) - np.repeat(np.cumsum(chains) - chains, chains)
    first = np.repeat(np.cumsum(texts) - texts, chains) + CHAIN_WORDS * place
    size = np.minimum(np.repeat(np.cumsum(texts), chains) - first, CHAIN_WORDS)
    steps = np.arange(size.max())
    there = steps[:, None] < size
    at = np.where(there, first + steps[:, None], 0)
    likely = np.exp(emissions - emissions.max(axis=1, keepdims=True))[at]
    moves, follows = np.exp(transitions), place > 0
    ahead = messages(likely, there, moves, follows) * likely
    back = messages(likely[::-1, ::-1], there[::-1, ::-1], moves.T, np.append(False, follows[:0:-1]))[::-1, ::-1]
    if pairs is not None:
        for t in steps[1:]:
            both = ahead[t - 1][:, :, None] * moves * (likely[t] * back[t])[:, None, :]
            pairs += (both / both.sum(axis=(1, 2), keepdims=True))[there[t]].sum(axis=0)
    both = (ahead * back)[there]
    out = np.empty_like(emissions)
    out[at[there]] = both / both.sum(axis=1, keepdims=True)
    return out


def fit_field(samples: list[tuple[str, str]], rounds: int = 25, rate: float = 0.3, seed: int = 0) -> LanguageField:
    """Fit the field on ``(text, language)`` pairs by gradient ascent with adaptive steps.

    The texts are cut into stretches of some words and shuffled, so that the chains switch
    language and the transitions can be learned.
    """
    labels = sorted({language for _, language in samples})
    draw = np.random.default_rng(seed)
    stretches = []
    for text, language in samples:
        words, start = text.lower().encode().translate(LETTERS).split(), 0
        while start < len(words):
            end = start + int(draw.integers(5, 40))
            stretches.append((words[start:end], labels.index(language)))
            start = end
    order = draw.permutation(len(stretches))
    text = [w for i in order for w in stretches[i][0]]
    truth = np.repeat([stretches[i][1] for i in order], [len(stretches[i][0]) for i in order]).astype(np.int64)
    # Scores and slopes are worked out once for each distinct word.
    place = {w: i for i, w in enumerate(dict.fromkeys(text))}
    at = np.fromiter(map(place.get, text), dtype=np.int64, count=len(text))
    words = Words.of(b" ".join(place))
    lexicon = np.unique(words.hashes[np.bincount(at, minlength=len(place)) >= 3])
    k = len(labels)
    field = LanguageField(labels, lexicon, np.zeros((GRAMS + 2 * AFFIXES + len(lexicon) + 1, k), np.float32), np.zeros((k, k), np.float32))
    if not text:
        return field
    count = np.diff(np.append(words.begins, len(words.grams)))
    features = np.concatenate([words.grams, GRAMS + words.heads, GRAMS + AFFIXES + words.tails, field.known(words)])
    owner = np.concatenate([np.repeat(np.arange(len(place)), count), *[np.arange(len(place))] * 3])
    target, wanted = np.eye(k, dtype=np.float32)[truth], np.zeros((k, k))
    inner = np.arange(1, len(truth)) % CHAIN_WORDS > 0
    np.add.at(wanted, (truth[:-1][inner], truth[1:][inner]), 1)
    power = [np.full_like(field.weights, 1e-6), np.full((k, k), 1e-6)]
    for _ in range(rounds):
        pairs = np.zeros((k, k))
        miss = target - chain_probabilities(field.emissions(words)[at], field.transitions, [len(truth)], pairs)
        by_word = [np.bincount(at, miss[:, i], len(place)) for i in range(k)]
        slope = np.stack([np.bincount(features, m[owner], len(field.weights)) for m in by_word], axis=1) - 0.1 * field.weights
        for value, step, sums in ((field.weights, slope, power[0]), (field.transitions, wanted - pairs - 0.1 * field.transitions, power[1])):
            sums += step**2
            value += (rate * step / np.sqrt(sums)).astype(np.float32)
    return field


def learn_languages(docs: DataFrame, learnable: Column, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang", sample_docs: int = SAMPLE_DOCS, excerpt_chars: int = EXCERPT_CHARS) -> LanguageField:
    """Fit the field on a bounded sample of the rows that have a text, a language and ``learnable``.

    The sample has at most ``sample_docs`` rows, with ``excerpt_chars`` characters from a random
    place of each text, or the whole text if that is shorter.  Texts are labelled as a whole.
    """
    rows = docs.where(learnable & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(F.col(lang_col).alias("lang")).count().collect()}
    if not counts:
        return fit_field([])
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, 1.2 * sample_docs / len(counts) / n)])
    place = F.xxhash64(F.col(id_col), F.lit("sample"))
    start = 1 + F.pmod(F.xxhash64(F.col(id_col), F.lit("excerpt")), F.greatest(F.length(text_col) - excerpt_chars, F.lit(1))).cast("int")
    sample = (rows.where(F.pmod(place, F.lit(1 << 30)) / (1 << 30) < F.element_at(share, F.col(lang_col)))
              .select(F.substring(F.col(text_col), start, F.lit(excerpt_chars)).alias("text"), F.col(lang_col).alias("lang"), place.alias("place"))
              .orderBy("place", "text").limit(sample_docs))
    return fit_field([(r.text, r.lang) for r in sample.collect()])


def _judge(field: LanguageField, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, share of the words in it and number of language switches of each text."""
    held, switches = np.zeros((len(texts), max(len(field.labels), 1))), np.zeros(len(texts), np.int64)
    pieces: list[tuple[int, bytes]] = []

    def settle() -> None:
        words = Words.of(b" ".join(piece for _, piece in pieces))
        ends = np.cumsum([len(piece) + 1 for _, piece in pieces])
        counts = np.diff(np.searchsorted(words.places, ends), prepend=0)
        if len(words.places):
            chances = chain_probabilities(field.emissions(words), field.transitions, counts)
            owner = np.repeat([i for i, _ in pieces], counts)
            for k in range(chances.shape[1]):
                held[:, k] += np.bincount(owner, chances[:, k], len(texts))
            best = chances.argmax(axis=1)
            switches[:] += np.bincount(owner[1:][(best[1:] != best[:-1]) & (owner[1:] == owner[:-1])], minlength=len(texts))
        pieces.clear()

    size = 0
    for i, text in enumerate(t.as_py() for t in texts):
        if not field.labels or not text or not any(map(str.isalpha, text)):
            continue
        data = text.lower().encode()
        while data:
            cut = len(data) if len(data) <= PIECE_BYTES else data.rfind(b" ", 1, PIECE_BYTES)
            cut = PIECE_BYTES if cut < 0 else cut
            pieces.append((i, data[:cut]))
            data, size = data[cut:], size + cut
            if size >= PIECE_BYTES:
                settle()
                size = 0
    if pieces:
        settle()
    total = held.sum(axis=1)
    best = held.argmax(axis=1)
    return ([field.labels[k] if n else UNDETERMINED for k, n in zip(best, total)],
            np.minimum(held.max(axis=1) / np.maximum(total, 1e-9), 1.0), switches)


def predict_languages(docs: DataFrame, field: LanguageField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, language, score, switches)`` per row, from the text alone.

    ``score`` is the share of the words that ``language`` holds and ``switches`` how often
    the most probable language changes between words.  A text that is null or has no
    letter is ``und`` with score 0, and so is every text if the field knows no language.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, score, switches = _judge(field, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(score), pa.array(switches)],
                                             ["id", "language", "score", "switches"])

    return rows.mapInArrow(memory_returned(run), f"id {rows.schema['id'].dataType.simpleString()}, language string, score double, switches long")


def with_language(docs: DataFrame, field: LanguageField, accept: Callable[[str, float], bool] = lambda language, _: language != UNDETERMINED,
                  text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language and score ``accept`` takes: by default all that have a language."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, score, _ = _judge(field, batch.column(place))
            yield batch.filter(pa.array([bool(accept(*x)) for x in zip(found, score.tolist())], pa.bool_()))

    return docs.mapInArrow(memory_returned(run), docs.schema)


def held_out(id_col: str) -> Column:
    """A quarter of the documents, by id, that the field never learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that aren't held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = predict_languages(docs, learn_languages(docs, ~held_out("doc_id")))
    return found.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), F.col("language").alias("lang_pred"), "score", "switches")
