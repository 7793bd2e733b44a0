"""Archives: exact round trips, also of payloads full of line ends and larger than a chunk."""

import glob
import gzip
import hashlib
import random

from martkit.llm.web_archive import read_archives, run_page_archives, write_archives


def plain(pages):
    first = {}
    for page, _, html in pages:
        data = (html or "").encode()
        if len(data) >= 100 and page is not None:
            first[data] = min(page, first.get(data, page))
    out = []
    for page, _, html in pages:
        data = (html or "").encode()
        other = first.get(data, page)
        revisit = page is not None and other != page
        out.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", other if revisit else None))
    return sorted(out, key=str)


def test_round_trip_of_odd_pages(spark, scratch_dir):
    draw = random.Random(4)
    ends = lambda n: "".join(draw.choice(["\r", "\n", "\r\n", "\r\n\r\n", "é", "x"]) for _ in range(n))
    pages = [(i, f"http://a/{i}", ends(draw.randrange(300))) for i in range(60)]
    pages += [(100, "u", ends(90000)), (101, None, None), (102, "a b\r\nWARC-Type: x", ""), (None, "n", "é" * 400), (104, "v", "é" * 400), (103, "v", "é" * 400),
              (103, "v", "é" * 400), (105, "v", "short"), (106, "v", "short"), (107, "w", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 9 + "\r\n")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    write_archives(table, f"{scratch_dir}/w", chunk_bytes=1000)
    rows = read_archives(spark, f"{scratch_dir}/w").collect()
    done = [r for r in rows if r.last]
    number = lambda x: None if x is None else int(x)
    assert sorted(((number(r.record_id), r.payload_bytes, r.payload_digest, r.record_type, number(r.refers_to)) for r in done), key=str) == plain(pages)
    assert all(r.intact for r in rows) and max(len(r.payload) for r in rows) == 1000
    chunks = sorted((r.chunk_no, bytes(r.payload)) for r in rows if r.record_id == "100")
    assert b"".join(c for _, c in chunks) == pages[60][2].encode() and len(chunks) > 90


def test_archives_are_plain_warc(spark, scratch_dir):
    write_archives(spark.createDataFrame([(1, "http://a/", "<p>")], "page_id long, url string, html string"), f"{scratch_dir}/w", date="2024-01-01T00:00:00Z")
    data = b"".join(gzip.open(f).read() for f in glob.glob(f"{scratch_dir}/w/*.gz"))
    head, _, block = data.partition(b"\r\n\r\n")
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and b"WARC-Date: 2024-01-01T00:00:00Z" in head
    assert block.endswith(b"\r\n\r\n<p>\r\n\r\n") and f"Content-Length: {len(block) - 4}".encode() in head


def test_no_pages(spark, scratch_dir):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch_dir}/w")
    assert read_archives(spark, f"{scratch_dir}/w").count() == 0


def test_pages(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    pages = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{data_dir}/pages.parquet").collect()]
    rows = run_page_archives(spark, data_dir).collect()
    assert sorted((tuple(r)[:5] for r in rows), key=str) == plain(pages) and all(r.intact for r in rows)
