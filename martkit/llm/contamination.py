"""Benchmark passages inside training documents, found with suffix arrays.

Every batch of documents is a shard with a suffix array of its own over words.  Each
suffix of a benchmark item that is at least a window long is looked up in it by binary
search, which gives all places where the window occurs; the match is then followed word
by word to its full length.  A document never leaves its row, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.batches import memory_returned
from martkit.llm.components import stored
from martkit.sources.tables import table_path

WINDOW_WORDS = 10
# Words of benchmark text that a task holds at a time; a larger benchmark takes more passes.
BLOCK_WORDS = 500_000

# Words are runs of digits, letters a-z and everything beyond ASCII, after lower-casing A-Z.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split(b" ") if text else []


@dataclass
class ItemBlock:
    """Benchmark items as numbers: words count from 1, and 0 ends an item."""

    numbers: dict[bytes, int]
    words: np.ndarray
    starts: np.ndarray  # of the windows in ``words``
    lengths: np.ndarray  # of the windows
    items: np.ndarray  # of the windows, as places in ``names``
    names: list[list[str]]  # ids of the items that have the same words

    @classmethod
    def build(cls, items: Iterable[tuple[object, list[bytes]]], window: int) -> ItemBlock:
        names: dict[tuple[bytes, ...], list[str]] = {}
        for item, words in items:
            names.setdefault(tuple(words), []).extend([] if item is None else [str(item)])
        numbers = {word: i for i, word in enumerate(sorted({w for words in names for w in words}), 1)}
        text, starts, lengths, owners = [], [], [], []
        for i, words in enumerate(names):
            length = min(window, len(words))
            first = range(len(text), len(text) + len(words) - length + 1)
            starts += first
            lengths += [length] * len(first)
            owners += [i] * len(first)
            text += [numbers[w] for w in words] + [0]
        return cls(numbers, np.array([*text, 0], dtype=np.int64), *(np.array(x, dtype=np.int64) for x in (starts, lengths, owners)),
                   list(names.values()))


def item_blocks(benchmark: DataFrame, item_col: str, text_col: str, window: int, block_words: int) -> Iterator[ItemBlock]:
    """The benchmark in blocks of at most ``block_words`` words, or one longer item; at least one block."""
    block, size, built = [], 0, False
    rows = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).cast("binary").alias("text")).where("text is not null")
    for row in rows.toLocalIterator():
        words = [w for w in words_of(bytes(row.text)) if w]
        if block and size + len(words) > block_words:
            yield ItemBlock.build(block, window)
            block, size, built = [], 0, True
        if words:
            block.append((row.item, words))
            size += len(words)
    if block or not built:
        yield ItemBlock.build(block, window)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Places in ``words`` in the order of the ``depth`` words from there on, by prefix doubling."""
    rank, known = np.unique(words, return_inverse=True)[1], 1
    while known < depth and len(words) and rank.max() < len(words) - 1:
        following = np.zeros(len(words), dtype=np.int64)
        following[:-known] = rank[known:] + 1
        rank = np.unique(rank * (len(words) + 1) + following, return_inverse=True)[1]
        known *= 2
    return np.argsort(rank, kind="stable")


def common_length(a: np.ndarray, at_a: np.ndarray, b: np.ndarray, at_b: np.ndarray) -> np.ndarray:
    """How many words agree from each pair of places on; a 0 agrees with nothing and ends both arrays."""
    length, going = np.zeros(len(at_a), dtype=np.int64), np.arange(len(at_a))
    while len(going):
        x = a[at_a[going] + length[going]]
        going = going[(x > 0) & (x == b[at_b[going] + length[going]])]
        length[going] += 1
    return length


def first_place(block: ItemBlock, asked: np.ndarray, text: np.ndarray, order: np.ndarray, after: bool) -> np.ndarray:
    """For each asked window, where in ``order`` its occurrences begin, or end if ``after``."""
    low, high = np.zeros(len(asked), dtype=np.int64), np.full(len(asked), len(order))
    start, width = block.starts[asked], block.lengths[asked]
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        place = order[middle]
        same = np.minimum(common_length(block.words, start[open_], text, place), width[open_])
        whole = same == width[open_]
        before = np.where(whole, after, text[place + same] < block.words[start[open_] + same])
        low[open_] = np.where(before, middle + 1, low[open_])
        high[open_] = np.where(before, high[open_], middle)
    return low


def find_items(block: ItemBlock, texts: Iterable[bytes | None]) -> tuple[np.ndarray, dict[int, dict]]:
    """Number of words per text, and what was found in those with an occurrence.

    Found are ``items`` (ids), ``ranges`` (first and end word of each hit stretch) and
    ``longest`` (words of the longest verbatim match).
    """
    parts, counts = [np.zeros(0, dtype=np.int32)], []
    for text in texts:
        words = [w for w in words_of(text) if w]
        counts.append(len(words))
        parts += np.fromiter(map(block.numbers.get, words, repeat(0)), dtype=np.int32, count=len(words)), [0]
    counts = np.array(counts, dtype=np.int64)
    if not len(block.starts):
        return counts, {}
    every = np.concatenate(parts).astype(np.int64)
    begins = np.cumsum(counts + 1) - counts - 1
    # Only stretches of benchmark words that are long enough for a window can hold one.
    edges = np.flatnonzero(np.diff(np.concatenate([[0], every > 0, [0]]).astype(np.int8)))
    first, end = edges[::2], edges[1::2]
    long = end - first >= block.lengths.min()
    size = end[long] - first[long] + 1
    at = np.repeat(first[long] - np.cumsum(size) + size, size) + np.arange(size.sum())
    text = np.concatenate([every[at], [0]])
    order = suffix_array(text, int(np.diff(np.flatnonzero(block.words == 0), prepend=-1).max()))
    asked = np.arange(len(block.starts))
    low = first_place(block, asked, text, order, after=False)
    asked = asked[low < len(order)]
    low = low[asked]
    met = common_length(block.words, block.starts[asked], text, order[low]) >= block.lengths[asked]
    asked, low = asked[met], low[met]
    times = first_place(block, asked, text, order, after=True) - low
    asked = np.repeat(asked, times)
    places = order[np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())]
    matched = common_length(block.words, block.starts[asked], text, places)
    hit = np.cumsum(np.bincount(places, minlength=len(text) + 1) - np.bincount(places + block.lengths[asked], minlength=len(text) + 1)) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8)))
    found: dict[int, dict] = {}
    owner = lambda places: np.searchsorted(begins, at[places], side="right") - 1
    for doc, a, b in zip((docs := owner(edges[::2])).tolist(), (at[edges[::2]] - begins[docs]).tolist(), (edges[1::2] - edges[::2]).tolist()):
        found.setdefault(doc, {"items": set(), "ranges": [], "longest": 0})["ranges"].append((a, a + b))
    for doc, item, length in np.unique(np.stack([owner(places), block.items[asked], matched]), axis=1).T.tolist():
        found[doc]["items"].update(block.names[item])
        found[doc]["longest"] = max(found[doc]["longest"], length)
    return counts, found


def merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS,
                      block_words: int = BLOCK_WORDS) -> DataFrame:
    """Verbatim benchmark passages of each document: one row per row of ``docs``.

    ``items`` are the ids (as sorted strings) of the items of which ``window``
    consecutive words occur; a shorter item must occur whole.  ``ranges`` are the hit
    stretches as first and end word, ``n_hit`` their words, and ``longest`` the length of
    the longest verbatim match.

    Null and empty texts have no words and match nothing; items without words are never
    found, and items without an id hit words but aren't named.  Repeated rows and ids are
    judged row by row, and other columns are ignored.
    """
    found = "n_words long, items array<string>, ranges array<struct<first:int,end:int>>, longest int"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    previous = None
    for block in item_blocks(benchmark, item_col, item_text_col, window, block_words):
        if previous is not None:  # another block of items: the texts travel on with what was found so far
            rows = stored(previous, "partly_matched")
        previous = rows.mapInArrow(memory_returned(_search(block)), f"id {id_type}, text binary, {found}")
    return previous.select("id", "n_words", F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"]).alias("n_hit"),
                           "items", "ranges", "longest")


def _search(block: ItemBlock):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = find_items(block, (t.as_py() for t in batch.column("text")))
            earlier = batch.select(["items", "ranges", "longest"]).to_pylist() if "items" in batch.schema.names else None
            items, ranges, longest = [[]] * len(counts), [[]] * len(counts), [0] * len(counts)
            for i in range(len(counts)) if earlier else found:
                new, old = found.get(i, {"items": (), "ranges": (), "longest": 0}), earlier[i] if earlier else {"items": (), "ranges": (), "longest": 0}
                items[i] = sorted({*new["items"], *old["items"]})
                ranges[i] = [{"first": a, "end": b} for a, b in merged([*new["ranges"], *((r["first"], r["end"]) for r in old["ranges"])])]
                longest[i] = max(new["longest"], old["longest"])
            span = pa.struct([("first", pa.int32()), ("end", pa.int32())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text"), pa.array(counts), pa.array(items, pa.list_(pa.string())),
                 pa.array(ranges, pa.list_(span)), pa.array(longest, pa.int32())],
                ["id", "text", "n_words", "items", "ranges", "longest"])

    return run


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` without the rows in which a benchmark window occurs; all columns and other rows stay.

    Null and empty texts hold no window.  A benchmark of several blocks is searched for block by
    block, and what is left is written in between, so that only one block is held at a time.
    """
    place = docs.columns.index(text_col)

    def keep(block: ItemBlock):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, found = find_items(block, (t.as_py() for t in batch.column(place).cast(pa.binary())))
                yield batch.filter(pa.array([i not in found for i in range(batch.num_rows)], pa.bool_()))

        return run

    for number, block in enumerate(item_blocks(benchmark, item_col, item_text_col, window, block_words)):
        docs = (stored(docs, "without_benchmark") if number else docs).mapInArrow(memory_returned(keep(block)), docs.schema)
    return docs


def run_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words they cover."""
    docs, benchmark = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark"))
    return benchmark_matches(docs, benchmark).select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "longest")
