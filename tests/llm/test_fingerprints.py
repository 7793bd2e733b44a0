"""Near-copies by SimHash against a plain comparison of all pairs."""

import random

import pytest
import xxhash

from martkit.llm.components import connected_components
from martkit.llm.fingerprints import fingerprint, near_copies, near_links, run_document_near_copies, without_near_copies


def plain_components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def plain_fingerprint(text, k):
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_follows_its_definition():
    for text in ["", " \n", "One", "one TWO", "a b c a b c a b c", "Éa B c d\x0be f", "x " * 70000]:
        assert fingerprint(text.encode(), 3) == plain_fingerprint(text, 3)


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(200)],
    [(0, i) for i in range(1, 150)] + [(500, 400), (400, 450), (450, 500), (500, 500), (400, 500)],
    [],
])
def test_components_are_named_by_their_smallest_node(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {n for link in links for n in link}
    assert {r.node: r.component for r in rows} == plain_components(nodes, links) and len(rows) == len(nodes)


def test_tiles_lose_no_link(spark):
    draw = random.Random(3)
    marks = {draw.getrandbits(64) for _ in range(300)} | {0, 2**64 - 1}
    for mark in list(marks):
        for _ in range(draw.randrange(4)):
            marks.add(mark ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)))
    marks = dict(enumerate(sorted(marks)))
    signed = [(i, m - 2**64 if m >> 63 else m) for i, m in marks.items()]
    links = near_links(spark.createDataFrame(signed, "id long, mark long"), "id", "mark", 2).collect()
    near = [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 2]
    assert plain_components(marks, links) == plain_components(marks, near)
    assert all((marks[a] ^ marks[b]).bit_count() <= 4 for a, b in links)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(1, None, "x"), (2, "", "x"), (3, "Some Text here", None), (3, "some text HERE", "x"), (None, "some text here", "y"),
            (7, text, "x"), (5, text + " more", "x"), (8, "long " * 50000, "x"), (None, "alone it stands", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted(((r.id, r.component) for r in near_copies(docs).collect()), key=str)
    near = (plain_fingerprint(text, 3) ^ plain_fingerprint(text + " more", 3)).bit_count() <= 2
    assert got == sorted([(1, 1), (2, 1), (3, 3), (3, 3), (None, 3), (7, 5 if near else 7), (5, 5), (8, 8), (None, None)], key=str)
    assert near_copies(docs.limit(0)).count() == 0
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["1", "3", "5", "8", "None", "None"] + ([] if near else ["7"]))
    assert without_near_copies(docs.limit(0)).count() == 0


def test_documents_against_all_pairs(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    marks = {i: plain_fingerprint(t or "", 3) for i, t in texts.items()}
    near = [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 2]
    rows = run_document_near_copies(spark, data_dir).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{m:016x}" for i, m in marks.items()}
    assert {r.doc_id: r.component_id for r in rows} == plain_components(marks, near)
