"""Token files: exact round trips against whole texts encoded one by one."""

import gc
import glob
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.orc as orc
from tokenizers import Tokenizer

from martkit.llm import token_files
from martkit.llm.token_files import parts_by_size, read_token_files, run_document_token_files, text_encoder, tokenized, write_token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain(rows):
    model, out, start = Tokenizer.from_file(FILE), [], 0
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 1]
        out.append((doc, start, len(ids), ids))
        start += len(ids)
    return out


def test_words_and_whole_texts_give_the_same_ids():
    with open(FILE, encoding="utf-8") as file:
        content = file.read()
    texts = ["", " ", "a \x00 b\x00c d", "It's  we'll\tGO\n\nÉté á", "a\x1cb c d\x85e\u2028f", "e \u0301x", "x1234 $$$ 's 's", "ΑΣ ΑΣ. ǅ", "a" * 5000, "don't. 'tis' a.b, C++ _x_ (y) z'",
             "<|endoftext|>", "a<|endoftext|>b", "<|startoftext|> <|EndOfText|> <|endoftext |>", "I\u0307 \u0130 ﬁ K"]
    draw = random.Random(5)
    texts += ["".join(draw.choices("abYZé.,'!<|>s\t 12_-\u0301", k=draw.randrange(60))) for _ in range(3000)]
    model = Tokenizer.from_file(FILE)
    for names_are_text in (False, True):
        model.encode_special_tokens = names_are_text
        want = [model.encode(text, add_special_tokens=False).ids for text in texts]
        for by_word in (True, False):
            ids, counts = text_encoder(content, by_word, names_are_text)(pa.array(texts))
            assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == want


def test_parts_cover_the_batch_in_order():
    batch = pa.RecordBatch.from_pydict({"n": list(range(9)), "text": ["a" * n for n in (0, 3, 50, 0, 4, 4, 4, 12, 0)]})
    parts = list(parts_by_size(batch, 1, 10))
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict() and 3 < len(parts) < 9
    assert not list(parts_by_size(batch.slice(0, 0), 1))


def test_forgotten_words_get_the_same_ids_again(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_CHARS", 40)
    words = token_files.WordIds(model := Tokenizer.from_file(FILE))
    draw = random.Random(6)
    for _ in range(60):
        texts = [" ".join(draw.choices(["river", "stone,", "Night", "x1y2", "...", "unlikeliest", "don't", "é"], k=draw.randrange(6))) for _ in range(3)]
        ids, counts = words.encode(pa.array(texts))
        want = [model.encode(text, add_special_tokens=False).ids for text in texts]
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == want
        monkeypatch.setattr(token_files, "REMEMBERED_CHARS", draw.choice([0, 5, 40]))


def test_remembered_words_take_little_memory():
    # Made-up words, all distinct.
    texts = pa.array([" ".join(f"w{i:x}q{n}" for i in range(10_000)) for n in range(5)])
    with open(FILE, encoding="utf-8") as file:
        encode = text_encoder(file.read() + " ", by_word=True)  # the blank makes it an encoder of its own
    encode(pa.array(["first"]))
    gc.collect()
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encode(texts)
        gc.collect()
        held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    finally:
        tracemalloc.stop()
    assert held < 100 * 50_000


def test_round_trip_of_odd_rows(spark, scratch_dir):
    rows = [(5, "Some text"), (None, "no id"), (2, None), (7, ""), (3, "long words " * 30000), (5, "Some text"), (5, "A first text"), (-4, "x\ny"), (8, "<|endoftext|> hi")]
    docs = spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, ids string")
    for by_word in (True, False):
        got = [tuple(r) for r in tokenized(docs, FILE, 1, by_word=by_word).orderBy("start").collect()]
        assert got == plain(rows)
    assert tokenized(docs.limit(0), FILE, 1).count() == 0


def test_files_are_sorted_and_have_bloom_filters(spark, scratch_dir):
    docs = spark.range(5000).selectExpr("(id * 37) % 5000 as doc_id", "concat('word ', id) as text")
    write_token_files(docs, f"{scratch_dir}/tokens", FILE, 1, by_word=True)
    files = sorted(glob.glob(f"{scratch_dir}/tokens/*.orc"))
    ids = [i for f in files for i in orc.ORCFile(f).read(["doc_id"]).column(0).to_pylist()]
    assert ids == list(range(5000))
    one = read_token_files(spark, f"{scratch_dir}/tokens").where("doc_id = 77")
    assert one.count() == 1
    assert "EqualTo(doc_id,77)" in one._jdf.queryExecution().toString()


def test_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()]
    expected = [(d, s, n, zlib.crc32(np.array(ids, "<u4").tobytes())) for d, s, n, ids in plain(rows)]
    assert sorted(tuple(r) for r in run_document_token_files(spark, data_dir).collect()) == sorted(expected)
