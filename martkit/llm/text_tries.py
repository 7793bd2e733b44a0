"""Exact duplicate texts, found by compressed tries over ranges of text.

Texts are dealt to tasks by a prefix, which is longer where many texts begin alike, so that
no beginning that documents share lands in one task.  Each task inserts its whole texts
into a trie whose terminals hold the smallest document id, and reads the flags off it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.components import stored

# Bytes of the shortest prefix; where it parts too little, it grows by the factor.
PREFIX_BYTES, PREFIX_GROWTH = 16, 4
# Bytes of distinct texts after which a task forgets those it hasn't met since the last time.
REMEMBERED_BYTES = 16 << 20


class Node:
    """A trie node: the bytes that lead to it, what follows, and the least id of a text ending here."""

    __slots__ = ("label", "after", "least")

    def __init__(self, label: bytes, least: int | None = None):
        self.label, self.after, self.least = label, None, least


def shared_length(a: bytes, b: bytes) -> int:
    """Length of the longest common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """Compressed trie of whole texts; a chain of single children is one node."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, text: bytes, number: int) -> Node:
        """Add a text and return its terminal, which stays valid when later texts split the way to it."""
        node, at = self.root, 0
        while at < len(text):
            if node.after is None:
                node.after = {}
            child = node.after.get(text[at])
            if child is None:
                child = node.after[text[at]] = Node(text[at:], number)
                return child
            if not text.startswith(child.label, at):
                shared = shared_length(child.label, text[at:at + len(child.label)])
                fork = node.after[text[at]] = Node(child.label[:shared])
                child.label = child.label[shared:]
                fork.after = {child.label[0]: child}
                child = fork
            node, at = child, at + len(child.label)
        node.least = number if node.least is None else min(node.least, number)
        return node


def _settled_copies(docs: DataFrame) -> DataFrame:
    """``docs`` (``id``, ``text``, others) without the texts of rows that a task knows to be copies.

    Of many copies in a task only those travel on that may be the first of all; ``copy`` is
    true for the rest.  What a task remembers is bounded and doesn't change the outcome.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        earlier: dict[bytes, int] = {}
        size = 0
        for batch in batches:
            texts, copy = batch.column("text").to_pylist(), []
            for i, (number, text) in enumerate(zip(batch.column("id").to_pylist(), texts)):
                least = None
                if number is not None:
                    if size > REMEMBERED_BYTES:
                        known, earlier, size = {}, known, 0
                    least = known.get(text)
                    if least is None:
                        least = earlier.get(text)
                        size += len(text)
                        known[text] = number if least is None else min(least, number)
                    elif number < least:
                        known[text] = number
                copy.append(least is not None and least < number)
                if copy[-1] or number is None:
                    texts[i] = None
            columns = [pa.array(texts, pa.binary()) if name == "text" else batch.column(name) for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(copy, pa.bool_())], [*batch.schema.names, "copy"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, copy boolean")


def parting_prefix(texts: DataFrame, most: int) -> Column:
    """Hash of the shortest prefix of ``text`` that less than one in ``most`` texts have in common.

    Prefixes held by more are looked at again at a greater length, unless one text alone
    holds them.  There are fewer than ``most`` of them at a length, so they fit the driver.
    """
    of_length = lambda n: F.xxhash64(F.substring("text", 1, n))
    rows, length, busy = texts.where("text is not null"), PREFIX_BYTES, []
    limit = rows.count() / most
    while True:
        whole = F.xxhash64("text")
        counts = rows.groupBy(of_length(length).alias("prefix")).agg(F.count("*").alias("n"), F.min(whole).alias("low"), F.max(whole).alias("high"))
        found = [r.prefix for r in counts.where((F.col("n") > limit) & (F.col("low") < F.col("high"))).select("prefix").collect()]
        if not found:
            break
        busy.append((length, found))
        rows = rows.where(of_length(length).isin(found))
        length *= PREFIX_GROWTH
    key = of_length(length)
    for length, found in reversed(busy):
        key = F.when(of_length(length).isin(found), key).otherwise(of_length(length))
    return key


def duplicate_flags(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", others: Sequence[str] = ()) -> DataFrame:
    """``(id, *others, duplicate)`` per row: whether a row with a smaller id has exactly the same text.

    A null text is the empty one.  Rows without an id are no duplicates and make none, and
    neither do rows with the same id.  Columns not named are ignored.
    """
    names = [f"other{i}" for i in range(len(others))]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), *[F.col(c).alias(n) for c, n in zip(others, names)],
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    rows = stored(_settled_copies(rows), "first_copies")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.when(F.col("text").isNull(), F.xxhash64("id", F.rand(0))).otherwise(parting_prefix(rows, 2 * partitions))
    dealt = rows.withColumn("key", key).repartitionByRange(F.substring("text", 1, PREFIX_BYTES), "key").drop("key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held = TextTrie(), []
        for batch in batches:
            ends = [None if text is None else trie.insert(text, number)
                    for number, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist())]
            held.append((batch.select(["id", *names, "copy"]), ends))
        for batch, ends in held:
            ids = batch.column("id").to_pylist()
            found = np.array([end is not None and end.least < number for number, end in zip(ids, ends)], dtype=bool)
            found |= batch.column("copy").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found)], ["id", *names, "duplicate"])

    schema = "".join(f"{n} {rows.schema[n].dataType.simpleString()}, " for n in names)
    flags = dealt.mapInArrow(run, f"id long, {schema}duplicate boolean")
    return flags.select("id", *[F.col(n).alias(c) for c, n in zip(others, names)], "duplicate")
