"""WARC archives of web pages, written and read as a table of payload chunks.

A payload is cut into chunks of bounded size, one row per record and chunk number, and
every chunk is a WARC record: the first of a page a ``response``, the next ones its
``continuation`` segments.  Reading streams the archives the same way, with a digest that
grows chunk by chunk, so neither side holds more than a chunk of an archive's record.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.components import stored
from martkit.sources.store import new_table_dir
from martkit.sources.tables import table_path

CHUNK_BYTES = 64 << 10
# Smaller payloads are always stored, as a reference would save nothing.
LEAST_REVISIT_BYTES = 100
# Ends a record's header as well as its block, so Spark's text writer and reader can use it.
END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(record: Column, chunk: Column | None = None) -> Column:
    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.url_encode(record.cast("string")), F.lit("")))
    return F.concat(name, F.lit(">")) if chunk is None else F.concat(name, F.lit(":"), chunk + 1, F.lit(">"))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   date: str | None = None, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write a WARC record per page to gzipped archives below ``path``.

    Of equal payloads of at least 100 bytes only that of the smallest id is written, and
    the other pages become ``revisit`` records of it.  ``date`` is the capture time, by
    default now.

    Null payloads are written as empty ones and null URLs left out; blanks and control
    characters in a URL become ``%20``.  Pages without an id are stored but never referred
    to, repeated rows give repeated records, and other columns are ignored.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).select(
        "*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("size"))
    copies = stored(
        rows.where((F.col("size") >= LEAST_REVISIT_BYTES) & F.col("id").isNotNull()).groupBy(F.unhex("digest").alias("copied"))
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "copied_payloads")
    rows = rows.join(copies, F.unhex("digest") == F.col("copied"), "left").withColumn(
        "revisit", F.coalesce(F.col("first_id") != F.col("id"), F.lit(False)))
    chunks = rows.withColumn("chunks", F.when(F.col("revisit"), 1).otherwise(F.greatest(F.lit(1), F.ceil(F.col("size") / chunk_bytes))).cast("int"))
    chunks = chunks.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    first, long = F.col("chunk") == 0, F.col("chunks") > 1
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(END)).cast("binary")
    part = F.when(F.col("revisit"), F.lit(b"")).otherwise(F.substring("payload", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)))
    block = F.when(first, F.concat(http, part)).otherwise(part)
    own = _record_id(F.col("id"))
    stamp = F.lit(date) if date else F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        field("WARC-Type", F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        field("WARC-Record-ID", F.when(first, own).otherwise(_record_id(F.col("id"), F.col("chunk")))),
        field("WARC-Date", stamp),
        field("WARC-Target-URI", F.regexp_replace("url", "[\\x00-\\x20\\x7F]+", "%20")),
        F.when(first, field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest")))),
        F.when(F.col("revisit"), field("WARC-Refers-To", _record_id(F.col("first_id")))),
        F.when(F.col("revisit"), field("WARC-Profile", F.lit(PROFILE))),
        F.when(long, field("WARC-Segment-Number", F.col("chunk") + 1)),
        F.when(~first, field("WARC-Segment-Origin-ID", own)),
        F.when(long & (F.col("chunk") == F.col("chunks") - 1), field("WARC-Segment-Total-Length", F.col("size") + F.octet_length(http))),
        F.when(first, F.lit("Content-Type: application/http;msgtype=response")),
        field("Content-Length", F.octet_length("block")))
    (chunks.withColumn("block", block).select(F.concat(header.cast("binary"), F.lit(END.encode()), F.col("block")).cast("string"))
     .write.option("lineSep", END).option("compression", "gzip").text(path))


class ArchiveReader:
    """Cuts a stream of WARC bytes into rows, one per record block."""

    def __init__(self, with_payload: bool):
        self.with_payload = with_payload
        self.head, self.left, self.fields = b"", -1, {}
        self.http: bytes | None = None
        self.page: dict = {}

    def feed(self, data: bytes) -> Iterator[dict]:
        while data:
            if self.left < 0:  # inside a header, or the line ends before it
                self.head = (self.head + data).lstrip(b"\r\n")
                head, found, data = self.head.partition(END.encode())
                if not found:
                    return
                self.head = b""
                self._begin(dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:]))
                if self.left:
                    continue
                part = b""
            else:
                part, data = data[:self.left], data[self.left:]
                self.left -= len(part)
                self._take(part)
            if self.left == 0:
                yield self._row()
                self.left = -1

    def _begin(self, fields: dict[str, str]) -> None:
        self.fields, self.left, self.parts = fields, int(fields["Content-Length"]), []
        if fields["WARC-Type"] == "continuation":
            self.page["chunk_no"] += 1
            return
        self.http = b""
        name = lambda key: unquote_plus(fields[key].removeprefix("<urn:page:").removesuffix(">")) or None if key in fields else None
        self.page = {"record_id": name("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
                     "refers_to": name("WARC-Refers-To"), "chunk_no": 0}
        self.digest, self.size, self.stated = hashlib.sha256(), 0, fields["WARC-Payload-Digest"].removeprefix("sha256:")

    def _take(self, part: bytes) -> None:
        if self.http is not None:  # the page's HTTP header comes before its payload
            self.http, found, part = (self.http + part).partition(END.encode())
            if not found:
                return
            self.total = int(self.http.rpartition(b": ")[2])
            self.http = None
        self.digest.update(part)
        self.size += len(part)
        if self.with_payload:
            self.parts.append(part)

    def _row(self) -> dict:
        revisit = self.page["record_type"] == "revisit"
        size, digest = (self.total, self.stated) if revisit else (self.size, self.digest.hexdigest())
        last = size == self.total
        return self.page | {"payload": b"".join(self.parts), "payload_bytes": size, "payload_digest": digest, "last": last,
                            "intact": not last or digest == self.stated}


ROW = pa.schema([("record_id", pa.string()), ("chunk_no", pa.int32()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                 ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_()), ("intact", pa.bool_())])


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The chunks of archives written by :func:`write_archives`, in one row each.

    ``payload_bytes`` and ``payload_digest`` (SHA-256) cover the payload up to and with the
    chunk; in the row marked ``last`` they are those of the whole payload, and ``intact``
    tells whether it has the digest that the archive states.  A revisit has one row with
    the figures of the payload it refers to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ArchiveReader(with_payload)
        for batch in batches:
            rows, held = [], 0
            for piece in batch.column(0):
                for row in reader.feed(piece.as_py() + END.encode()):
                    rows.append(row)
                    held += len(row["payload"])
                if len(rows) >= 5000 or held > 16 << 20:
                    yield pa.RecordBatch.from_pylist(rows, ROW)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, ROW)

    # A gzipped file is read whole by one task, from its start.
    pieces = spark.read.option("lineSep", END).text(path).select(F.col("value").cast("binary"))
    return pieces.mapInArrow(run, "record_id string, chunk_no int, url string, record_type string, refers_to string, payload binary, "
                                  "payload_bytes long, payload_digest string, last boolean, intact boolean")


def run_page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and return each page's record."""
    path = new_table_dir(spark, "llm/page_archives")
    write_archives(spark.read.parquet(table_path(data_dir, "pages")), path)
    return read_archives(spark, path, with_payload=False).where("last").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), (F.col("chunk_no") + 1).alias("n_chunks"), "intact")
