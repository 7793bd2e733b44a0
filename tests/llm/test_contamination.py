"""Benchmark passages against a plain search for every window in every document."""

import hashlib
import random
import re

from martkit.llm.contamination import benchmark_matches, run_benchmark_contamination, without_benchmark

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(docs, items, window=10):
    out = []
    windows = [(item, tuple(words[i:i + window])) for item, text in items if (words := split(text))
               for i in range(max(1, len(words) - window + 1))]
    for doc, text in docs:
        words, hit, found = split(text), set(), set()
        at = {}
        for i, word in enumerate(words):
            at.setdefault(word, []).append(i)
        for item, run in windows:
            for i in at.get(run[0], ()):
                if tuple(words[i:i + len(run)]) == run:
                    hit.update(range(i, i + len(run)))
                    found.add(item)
        out.append((doc, len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(out, key=str)


def test_small_alphabet_in_one_and_many_blocks(spark):
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choice(["a", "B", "c", "É", "9"]) for _ in range(n))
    items = [(i, text(draw.choice([2, 3, 5, 8, 12]))) for i in range(40)] + [(40, None), (41, " ... "), (None, "c c a"), (3, "a a a"), (50, "a a a")]
    docs = [(i % 50, text(draw.randrange(60))) for i in range(90)] + [(None, "a a a"), (91, None), (92, ""), (93, text(30000))]
    d = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, items string")
    b = spark.createDataFrame(items, "item_id long, text string")
    expected = plain(docs, items, window=5)
    for block_words in (10**6, 60):
        rows = benchmark_matches(d, b, window=5, block_words=block_words).collect()
        assert sorted(((r.id, r.n_words, r.n_hit, r["items"]) for r in rows), key=str) == expected
        assert all(sum(s.end - s.first for s in r.ranges) == r.n_hit and (r.longest > 0) == (r.n_hit > 0) for r in rows)
        kept = without_benchmark(d, b, window=5, block_words=block_words)
        assert kept.schema == d.schema
        assert sorted((str(r.doc_id) for r in kept.collect())) == sorted(str(r[0]) for r in expected if not r[2])


def test_longest_match_goes_beyond_the_window(spark):
    words = [f"w{i}" for i in range(40)]
    d = spark.createDataFrame([(1, " ".join(["x", *words[3:30], "y"]))], "doc_id long, text string")
    b = spark.createDataFrame([("q", " ".join(words))], "item_id string, text string")
    row = benchmark_matches(d, b).first()
    assert (row.longest, row.n_hit, row["items"], row.ranges[0].first) == (27, 27, ["q"], 1)


def test_empty_tables(spark):
    d = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    b = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert [r.n_hit for r in benchmark_matches(d, b.limit(0)).collect()] == [0]
    assert benchmark_matches(d.limit(0), b).count() == 0 and without_benchmark(d, b.limit(0)).count() == 1


def test_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    read = lambda name: [tuple(r)[:2] for r in spark.read.parquet(f"{data_dir}/{name}.parquet").collect()]
    expected = [(d, n, hit, len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), hit > 0)
                for d, n, hit, items in plain(read("documents"), read("benchmark"))]
    rows = run_benchmark_contamination(spark, data_dir).collect()
    assert sorted((tuple(r)[:6] for r in rows), key=str) == expected and any(r.contaminated for r in rows)
