"""Near-copies of documents by SimHash fingerprints, compared exactly in tiles.

Every document gets a 64-bit fingerprint; two documents are linked when their
fingerprints differ in at most ``radius`` bits.  The distinct fingerprints are dealt
into tiles by the number of ones in each quarter, and numpy compares whole tiles with
exclusive-or and bit counts.  The counts of two fingerprints within the radius can't
differ by more than the radius in total, so all other pairs of tiles are skipped
without losing a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.batches import memory_returned
from martkit.llm.components import connected_components, spanning_links, stored
from martkit.sources.tables import table_path

HASH_SEED = 42
QUARTERS = 4
# Fingerprints in a tile; two tiles travel together in one row of about 8 KB.
TILE_SIZE = 256


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: a bit is 1 if over half of the shingles' hashes have it.

    A-Z are lower-cased and words end at ASCII white space.  Repeated shingles count
    each time, a text of fewer words is one shingle, and one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def document_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(id, fingerprint)`` of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(text.as_py() or b"", shingle_words) for text in batch.column(1)),
                                dtype=np.uint64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(memory_returned(run), "id long, fingerprint long")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``(id, fingerprint, component)`` per row: the class of near-copies each document is in.

    ``component`` is the smallest id reachable over links.  Copies share a fingerprint
    and are settled by it, so a group of any size enters the comparison once.

    Empty and null texts share fingerprint 0, repeated rows come back repeated, and an
    empty table gives an empty result.  A row with a null id gets the component of the
    documents with its very fingerprint, or null; it links nothing itself.  Other
    columns are ignored, whatever their names.
    """
    marks = stored(document_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    known = marks.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    known = stored(known, "distinct_fingerprints")
    components = connected_components(near_links(known, "first_id", "fingerprint", radius))
    classes = stored(
        known.join(components, known.first_id == components.node, "left")
        .select("fingerprint", F.coalesce("component", "first_id").alias("component")), "fingerprint_classes")
    return marks.join(classes, "fingerprint", "left").select("id", "fingerprint", "component")


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each class of near-copies, the one with the smallest id.

    Rows that share an id are one document, of which one row stays.  Rows without an id
    all stay.
    """
    classes = near_copies(docs, id_col, text_col, shingle_words, radius).where("id is not null")
    fate = classes.groupBy("id").agg(F.min("component").alias("component"), F.count("*").alias("n_rows"))
    fate = stored(fate.where("id <> component or n_rows > 1"), "copied_ids")
    by_id = lambda ids: docs[id_col].cast("long") == ids["id"]
    repeated = fate.where("id = component")
    return docs.join(fate, by_id(fate), "left_anti").unionByName(
        docs.join(repeated, by_id(repeated), "left_semi").dropDuplicates([id_col]))


def near_links(marks: DataFrame, id_col: str, mark_col: str, radius: int) -> DataFrame:
    """Links ``(a, b)`` that join exactly the ids whose 64-bit marks chain within ``radius`` bits.

    ``marks`` holds each mark once.  Of the links inside a pair of tiles, only as many
    as hold its ids together are returned.
    """
    part = 64 // QUARTERS
    ones = [F.bit_count(F.shiftrightunsigned(mark_col, i * part).bitwiseAND((1 << part) - 1)) for i in range(QUARTERS)]
    # A cell is a vector of counts written as one number; offsets reach the cells around it.
    base = part + 2 * radius + 1
    cell = sum((count.cast("long") * base**i for i, count in enumerate(ones)), F.lit(radius * sum(base**i for i in range(QUARTERS))).cast("long"))
    steps = [sum(s * base**i for i, s in enumerate(step)) for step in product(range(-radius, radius + 1), repeat=QUARTERS)
             if sum(map(abs, step)) <= radius]
    rows = marks.select(F.col(id_col).alias("id"), F.col(mark_col).alias("mark"), cell.alias("cell"))
    # At most 17 ** 4 cells exist, so their counts are safe to broadcast.
    cells = stored(rows.groupBy("cell").agg(F.ceil(F.count("*") / TILE_SIZE).alias("n_tiles")), "cells")
    tiles = stored(
        rows.join(F.broadcast(cells), "cell")
        .groupBy("cell", F.pmod(F.xxhash64("mark"), "n_tiles").alias("tile"))
        .agg(F.collect_list(F.struct("id", "mark")).alias("rows"))
        .select("cell", "tile", F.col("rows.id").alias("ids"), F.col("rows.mark").alias("marks")), "tiles")
    near = F.explode(F.array(*[F.lit(s).cast("long") for s in sorted(steps) if s >= 0]))
    left = (tiles.withColumn("step", near).withColumn("other_cell", F.col("cell") + F.col("step"))
            .join(F.broadcast(cells.select(F.col("cell").alias("other_cell"))), "other_cell", "left_semi")
            .select("other_cell", "step", F.col("tile").alias("own_tile"), F.col("ids").alias("own_ids"),
                    F.col("marks").alias("own_marks")))
    pairs = left.join(tiles, (F.col("other_cell") == F.col("cell")) & ((F.col("step") > 0) | (F.col("own_tile") <= F.col("tile"))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found_a, found_b = [], []
            for ids_a, marks_a, ids_b, marks_b in zip(*batch.columns):
                xor = marks_a.values.to_numpy()[:, None] ^ marks_b.values.to_numpy()[None, :]
                a, b = np.nonzero(np.bitwise_count(xor.view(np.uint64)) <= radius)
                ids = ids_a.values.to_numpy()[a], ids_b.values.to_numpy()[b]
                apart = ids[0] != ids[1]
                if apart.any():
                    a, b = spanning_links(ids[0][apart], ids[1][apart])
                    found_a.append(a)
                    found_b.append(b)
            if found_a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (found_a, found_b)], ["a", "b"])

    return pairs.select("own_ids", "own_marks", "ids", "marks").mapInArrow(compare, "a long, b long")


def run_document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy class of every document: three-word shingles, two bits apart at most."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return near_copies(docs, shingle_words=3, radius=2).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"))
