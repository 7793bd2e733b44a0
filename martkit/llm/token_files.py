"""Token ids of documents in ORC files, ordered by document.

ORC stores the integers run-length encoded, in stripes that are read in parallel, with
row indexes and Bloom filters on the document id, so that a lookup by id skips the rest.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from martkit.llm.batches import memory_returned, parts_by_size
from martkit.sources.store import new_table_dir
from martkit.sources.tables import table_path

STRIPE_BYTES = 32 << 20
# Characters of distinct words after which a task forgets those it hasn't met since the last time.
REMEMBERED_CHARS = 4_000_000
MARK = "\x00"
# Letters, then marks other than the apostrophe, which may belong to what follows.
PLAIN_WORD = re.compile(r"([A-Za-z]+)([!-&(-/:-@\[-`{-~]*)")


def _bytes(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


class WordIds:
    """Ids of words, remembered from text to text, for tokenizers that work word by word.

    Such a tokenizer lower-cases text, drops white space, never joins what that parts, and
    parts letters from marks.  So distinct words can be encoded once, and plain ones go
    straight to the tokenizer's model.  Words and ids are remembered in arrays, which take a
    fraction of a dictionary's memory.
    """

    def __init__(self, model: Tokenizer):
        self.model, self.letters = model, model.model
        self.mark = _bytes(model.encode(MARK, add_special_tokens=False).ids)
        self.words = pa.array([], pa.large_string())
        self.ids, self.sizes = np.zeros(0, "<i4"), np.zeros(0, np.int64)  # all words' ids in a row, and how many each has
        self.met, self.new_chars = np.zeros(0, bool), 0  # since words were last forgotten

    def _whole(self, words: list[str]) -> list[bytes]:
        """Few calls for many words: they stand in one text, parted by a mark that none of them holds."""
        if len(self.mark) != 4 or any(MARK in w for w in words):
            return [_bytes(e.ids) for e in self.model.encode_batch_fast(words, add_special_tokens=False)]
        found = []
        joined = [f" {MARK} ".join(words[i:i + 100]) for i in range(0, len(words), 100)]
        for encoded in self.model.encode_batch_fast(joined, add_special_tokens=False):
            ids = _bytes(encoded.ids)
            ends = (4 * np.flatnonzero(np.frombuffer(ids, "<i4") == np.frombuffer(self.mark, "<i4")[0])).tolist()
            found += [ids[a:b] for a, b in zip([0, *(e + 4 for e in ends)], [*ends, len(ids)])]
        return found

    def _encode(self, words: list[str]) -> list[bytes]:
        plain, others = [], []
        for word in words:
            match = PLAIN_WORD.fullmatch(word)
            if match:
                plain.append((word, match[1].lower(), match[2]))
            else:
                others.append(word)
        others += {tail for *_, tail in plain}
        known = dict(zip(others, self._whole(others)))
        for word, letters, tail in plain:
            if letters not in known:
                known[letters] = _bytes(token.id for token in self.letters.tokenize(letters))
            known[word] = known[letters] + known[tail]
        return [known[w] for w in words]

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Places of distinct words among the remembered ones, to which those that are new are added."""
        if self.new_chars > REMEMBERED_CHARS:
            self.words, self.ids = self.words.filter(pa.array(self.met)), self.ids[np.repeat(self.met, self.sizes)]
            self.sizes = self.sizes[self.met]
            self.met, self.new_chars = np.zeros(len(self.sizes), bool), 0
        words = words.cast(pa.large_string())
        places = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy().copy()
        unmet = np.flatnonzero(places < 0)
        if len(unmet):
            new = words.take(pa.array(unmet))
            coded = self._encode(new.to_pylist())
            places[unmet] = len(self.words) + np.arange(len(unmet))
            self.words = pa.concat_arrays([self.words, new])
            self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(coded), "<i4")])
            self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, coded), np.int64, len(coded)) // 4])
            self.met = np.append(self.met, np.ones(len(unmet), bool))
            self.new_chars += pc.sum(pc.utf8_length(new)).as_py()
        self.met[places] = True
        return places

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has."""
        parts = pc.ascii_split_whitespace(texts)
        coded = parts.flatten().dictionary_encode()
        places = self.look_up(coded.dictionary)[coded.indices.to_numpy()]
        own = self.sizes[places]
        ends = np.concatenate([[0], np.cumsum(own)])
        at = np.repeat((np.cumsum(self.sizes) - self.sizes)[places] - ends[:-1], own) + np.arange(ends[-1])
        return self.ids[at], np.diff(ends[parts.offsets.to_numpy()])


@lru_cache(maxsize=2)
def text_encoder(tokenizer: str, by_word: bool = False, names_are_text: bool = False) -> Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]:
    """Function from texts to their ids in a row and how many each has.

    ``tokenizer`` is the content of a ``tokenizers`` file.  ``by_word`` gives the same ids in
    a fraction of the time for tokenizers that ``WordIds`` describes.  Names of special tokens
    inside a text stand for these tokens, or with ``names_are_text`` for nothing but themselves.
    The encoder outlives a task, so that the next one in the same worker starts with its words.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    model = Tokenizer.from_str(tokenizer)
    model.encode_special_tokens = names_are_text
    if by_word:
        return WordIds(model).encode

    def whole(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        ids = [_bytes(e.ids) for e in model.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        return np.frombuffer(b"".join(ids), "<i4"), np.array([len(x) // 4 for x in ids], dtype=np.int64)

    return whole


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", by_word: bool = False, names_are_text: bool = False) -> None:
    """Encode every text, append ``end_id`` and write the ids to ORC files in ascending id order.

    Rows are ``doc_id``, ``n_tokens``, ``shard`` (files in order), ``shard_start`` (ids before
    the document in its shard) and ``ids``.  A null text is encoded as an empty one.
    Null ids come first, rows with equal ids lie together in the order of their texts, and
    other columns are ignored.  The texts, not the longer ids, are what is shuffled.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, start = text_encoder(tokenizer, by_word, names_are_text), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in parts_by_size(batch, 1):
                ids, counts = encode(part.column(1))
                ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
                ends = np.cumsum(counts)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts), pa.array(np.full(len(counts), shard, np.int32)), pa.array(start + ends - counts), lists],
                    ["doc_id", "n_tokens", "shard", "shard_start", "ids"])
                start += int(ends[-1])

    (rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
     .mapInArrow(memory_returned(run), f"doc_id {id_type}, n_tokens long, shard int, shard_start long, ids array<int>")
     .write.option("orc.stripe.size", STRIPE_BYTES).option("orc.create.index", "true")
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01").orc(path))


def read_token_files(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` from token files; ``start`` counts the ids of all documents before.

    Filters on ``doc_id`` reach the files' statistics and Bloom filters, and the ids are
    only read if they are selected.
    """
    files = spark.read.schema(f"doc_id {id_type}, n_tokens long, shard int, shard_start long, ids array<int>").orc(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    shards = (files.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
              .select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before")))
    return files.join(F.broadcast(shards), "shard").select("doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids")


def id_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids`` replaced by the CRC-32 of the ids as little-endian 32-bit integers."""
    kept = [c for c in tokens.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            values, ends = lists.values.to_numpy().astype("<i4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sums, pa.int64())], [*kept, "ids_crc32"])

    schema = ", ".join(f"{c} {tokens.schema[c].dataType.simpleString()}" for c in kept)
    return tokens.select(*kept, "ids").mapInArrow(run, f"{schema}, ids_crc32 long")


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int, path: str | None = None, by_word: bool = False,
              names_are_text: bool = False) -> DataFrame:
    """Write the token files of ``docs`` to ``path`` (or a fresh shared folder) and read them back."""
    spark = docs.sparkSession
    path = path or new_table_dir(spark, "llm/token_files")
    write_token_files(docs, path, tokenizer_file, end_id, by_word=by_word, names_are_text=names_are_text)
    return read_token_files(spark, path, docs.schema["doc_id"].dataType.simpleString())


def run_document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token files of all documents, and from them each document's place, length and checksum."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return id_checksums(tokenized(docs, file, end_id=1, by_word=True))
