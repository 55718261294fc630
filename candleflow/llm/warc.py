"""Writing pages to WARC archives and finding them again through a two-level capture index.

Pages are ordered by a sortable URL key, the host reversed and the path after
it, and range-partitioned, so every task writes one archive of records in key
order. The index follows the same order: captures lie in compressed blocks of
lines, and a sparse directory keeps the first key and the place of each block.
A lookup searches the directory, reads one block by its byte range, searches
that, and reads the record by its range. Since records and blocks share their
order, reading everything back takes one range per block.

Of pages with equal payloads of at least ``least`` bytes only the one with the
greatest id is stored; the others become revisit records that refer to it.

Files go to the cluster's shared folder under names that no other attempt of a
task uses, and only the directory of finished tasks names them, so a lost or
repeated task leaves at most an unused file. Defined results: a null payload is
empty; a null URL has an empty key; pages of equal id and payload are all
stored; pages without an id are never the one referred to by pages with one.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from bisect import bisect_right
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.config import run_folder
from candleflow.llm.storage import stored
from candleflow.sources import fs

LEAST_BYTES = 1000
BLOCK_CAPTURES = 500
BLOCK_BYTES = 8_000_000  # of archived records that one block covers
DATE = "1970-01-01T00:00:00Z"

DIRECTORY = "first_key string, last_key string, archive string, record_start bigint, record_bytes bigint, index string, start bigint, bytes bigint"
CAPTURES = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def url_key(url):
    """A column expression: ``https://a.example.com/x`` becomes ``com,example,a)/x``."""
    bare = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(bare, r"^[^/?#]*", 0))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(bare, r"^[^/?#]*", ""))


def _record(page_id, url, payload: bytes | None, size: int, digest: str, refers_to) -> bytes:
    """One gzip member with a response, or with a revisit when there is no payload."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if payload is not None else 'revisit'}",
        f"WARC-Record-ID: {name(page_id)}",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {quote(url or '', safe=';/?:@&=+$,#%[]!*()~')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if payload is None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {name(refers_to)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], bytes, int]:
    """The headers and payload of the gzip member at the start of ``data``, and how many bytes it takes."""
    unpacker = zlib.decompressobj(31)
    text = unpacker.decompress(data)
    head, _, rest = text.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    headers |= {f"HTTP {k}": v for k, v in (line.split(": ", 1) for line in http.decode().split("\r\n")[1:])}
    return headers, payload, len(data) - len(unpacker.unused_data)


def _read(path: str, start: int, size: int) -> bytes:
    store, name = pyarrow.fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as f:
        return f.read_at(size, start)


def _writer(folder: str):
    def write(tables):
        name = f"{folder}/{uuid.uuid4().hex}"
        store, path = pyarrow.fs.FileSystem.from_uri(name)
        archive = index = None
        lines, first, last, begin, at, index_at = [], "", "", 0, 0, 0

        def close_block():
            nonlocal lines, begin, index_at
            data = zlib.compress("\n".join(lines).encode())
            index.write(data)
            row = (first, last, f"{name}.warc.gz", begin, at - begin, f"{name}.cdx", index_at, len(data))
            lines, begin, index_at = [], at, index_at + len(data)
            return pa.RecordBatch.from_pydict({c.split()[0]: [v] for c, v in zip(DIRECTORY.split(", "), row)})

        for table in tables:
            for key, page_id, url, html, size, digest, refers_to, again in zip(*(c.to_pylist() for c in table.columns)):
                if archive is None:
                    archive, index = store.open_output_stream(f"{path}.warc.gz", compression=None), store.open_output_stream(f"{path}.cdx", compression=None)
                data = _record(page_id, url, None if again else (html or "").encode(), size, digest, refers_to)
                archive.write(data)
                key = key.replace("\n", "%0A")
                first, last = key if not lines else first, key
                lines.append(f"{key}\n{at - begin} {len(data)}")
                at += len(data)
                if len(lines) >= BLOCK_CAPTURES or at - begin >= BLOCK_BYTES:
                    yield close_block()
        if archive is not None:
            if lines:
                yield close_block()
            archive.close()
            index.close()

    return write


def write_archives(pages: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """Archive all pages; returns the directory of index blocks."""
    spark = pages.sparkSession
    folder = run_folder(spark, "archives")
    fs.mkdirs(spark, folder)
    folder = folder if ":/" in folder else f"file://{folder}"
    html = F.encode(F.coalesce(pages["html"], F.lit("")), "UTF-8")
    size = F.octet_length(html).cast("long")
    plain = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].alias("url"), pages["html"].alias("html"), size.alias("size"), F.sha1(html).alias("digest"))
    copies = plain.where(F.col("size") >= least).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Written, its size is known to the planner, which then need not shuffle the payloads to join a short table.
    copies = stored(copies, "archive-copies")
    known = plain.join(copies, "digest", "left")
    again = F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to"))
    rows = known.select(url_key(F.col("url")).alias("key"), "page_id", "url", F.when(~again, F.col("html")).alias("html"), "size", "digest", "refers_to", again.alias("again"))
    ordered = rows.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return stored(ordered.mapInArrow(_writer(folder), DIRECTORY), "capture-directory")


def _captures(block: dict) -> list[tuple[str, int, int]]:
    """Key, offset and size of the captures in one index block."""
    text = zlib.decompress(_read(block["index"], block["start"], block["bytes"])).decode().split("\n")
    return [(key, *map(int, place.split())) for key, place in zip(text[::2], text[1::2])]


def _capture(headers: dict[str, str], payload: bytes) -> dict:
    """What a record says; a response's size and digest are taken from the payload itself."""
    number = lambda name: int(name[10:-1]) if name[10:-1] else None
    full = headers["WARC-Type"] == "response"
    return {
        "page_id": number(headers["WARC-Record-ID"]),
        "url": headers["WARC-Target-URI"],
        "payload_bytes": len(payload) if full else int(headers["HTTP Content-Length"]),
        "payload_digest": hashlib.sha1(payload).hexdigest() if full else headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": headers["WARC-Type"],
        "refers_to": None if full else number(headers["WARC-Refers-To"]),
    }


def read_archives(directory: DataFrame) -> DataFrame:
    """Every archived record, read through the index: one range of captures and one of records per block."""

    def read(tables):
        for table in tables:
            for block in table.to_pylist():
                data = memoryview(_read(block["archive"], block["record_start"], block["record_bytes"]))
                found = [_capture(*parse_record(data[at : at + size])[:2]) for _, at, size in _captures(block)]
                yield pa.RecordBatch.from_pylist(found, schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    spread = directory.repartition(directory.sparkSession.sparkContext.defaultParallelism * 4, "archive", "record_start")
    return spread.mapInArrow(read, CAPTURES)


def find(spark: SparkSession, directory: DataFrame, url: str) -> list[tuple[dict[str, str], bytes]]:
    """Headers and payloads of all records of one URL, by binary search and range reads."""
    key = spark.range(1).select(url_key(F.lit(url))).first()[0].replace("\n", "%0A")
    out = []
    for row in directory.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).toLocalIterator():
        captures = _captures(row.asDict())
        at = bisect_right(captures, key, key=lambda c: c[0])
        while at and captures[at - 1][0] == key:
            at -= 1
            _, start, size = captures[at]
            out.append(parse_record(_read(row["archive"], row["record_start"] + start, size))[:2])
    return out
