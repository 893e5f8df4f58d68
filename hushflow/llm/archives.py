"""Web archives: writing pages as WARC records, and reading archives back.

A page is one record with its HTTP response, whose body is sent in chunks.  A long
one is cut into segments, a first record and its continuations.  A page whose body
another page has too is written as a revisit of that page.

Reading takes any number of archives at once.  Records come from all files by the
lengths that they state.  Segments are grouped by the record that they continue, put
in order and checked against the total length; then the chunks are joined.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushflow.llm.texts import given_id, joined_on_doc, keyed, text_bytes
from hushflow.session import run_dir

_END = b"\r\n"


def _cuts(data: bytes, size: int) -> Iterator[bytes]:
    """Parts of about ``size`` bytes that don't divide a character."""
    at = 0
    while at < len(data):
        end = min(at + size, len(data))
        while end < len(data) and end > at + 1 and data[end] & 0xC0 == 0x80:
            end -= 1
        yield data[at:end]
        at = end


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = 32_768) -> bytes:
    return b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in _cuts(payload, size)) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        line = body.index(_END, at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        if len(parts[-1]) != size or body[line + 2 + size:line + 4 + size] != _END:
            raise ValueError("a chunk doesn't have its stated length")
        at = line + 4 + size


def _record(headers: dict, block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n"


def page_records(page: int, row: int, payload: bytes, origin: int | None, segment: int) -> Iterator[bytes]:
    """The records of one page, each without its last line end.  ``row`` tells rows of one page id apart."""
    name = f"<urn:page:{page}:{row:x}>"
    head = {"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": f"urn:page:{page}",
            "Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": f"sha1:{digest(payload)}"}
    answer = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if origin is not None:
        yield _record(head | {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{origin}>",
                              "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"},
                      answer + b"X-Payload-Length: %d\r\n\r\n" % len(payload))
        return
    block = answer + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment:
        yield _record(head, block)
        return
    parts = list(_cuts(block, segment))
    for k, part in enumerate(parts, 1):
        more = {"WARC-Segment-Number": k}
        if k > 1:
            more |= {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page}:{row:x}:{k}>", "WARC-Segment-Origin-ID": name,
                     "WARC-Payload-Digest": None, "Content-Type": None}
        if k == len(parts):
            more["WARC-Segment-Total-Length"] = len(block)
        yield _record(head | more, part)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", html_col: str = "html", least_bytes: int = 0,
                   segment_bytes: int = 65_536, records: int = 4_096) -> None:
    """Write every page below ``path``, in compressed archives of at most ``records`` records.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest id is the response and the
    others revisit it.  A null page is empty.  Each row gets a record, also where ids repeat.
    """
    pages = keyed(pages, id_col, html_col).withColumn("text", F.coalesce("text", F.lit("")))
    sums = pages.select("doc", F.sha1(F.col("text").cast("binary")).alias("sum"), F.octet_length("text").alias("size")).where(F.col("size") >= least_bytes)
    several = sums.groupBy("sum", "size").agg(F.max("doc").alias("origin"), F.min("doc").alias("least")).where("least < origin")
    revisits = sums.join(several, ["sum", "size"]).where("doc < origin").groupBy("doc").agg(F.max("origin").alias("origin"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column("text"))
            held, size = [], 0
            for k, (doc, row, origin) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("doc", "row", "origin")), strict=True)):
                for record in page_records(doc, row, data[at[k]:at[k + 1]].tobytes(), origin, segment_bytes):
                    held.append(record)
                    size += len(record)
                if size > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(held, pa.string())], ["value"])
                    held, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.string())], ["value"])

    (joined_on_doc(pages, revisits).withColumn("row", F.monotonically_increasing_id()).mapInArrow(write, "value string")
     .write.option("lineSep", "\r\n").option("compression", "gzip").option("maxRecordsPerFile", records).text(path))


def parse_records(archive: bytes) -> Iterator[tuple[dict, bytes]]:
    """Headers, by lower-case name, and block of every record in one archive."""
    data = gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive
    at = 0
    while at < len(data):
        if not data.startswith(b"WARC/", at):
            raise ValueError(f"no record at byte {at}")
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        stop = end + 4 + int(headers["content-length"])
        if stop > len(data):
            raise ValueError("the archive ends inside a record")
        yield headers, data[end + 4:stop]
        at = stop + 4


def payload_of(block: bytes) -> tuple[dict, bytes]:
    """Headers and body of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("latin-1").split("\r\n")[1:])}
    return headers, unchunked(body) if headers.get("transfer-encoding", "").lower() == "chunked" else body


RECORDS = "record string, target string, kind string, refers string, stated string, number int, total long, block binary, size long, digest string, payload binary"


def _read(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch.column("content"):
            rows = []
            for head, block in parse_records(archive.as_py()):
                kind, number = head["warc-type"], head.get("warc-segment-number")
                if kind not in ("response", "revisit", "continuation"):
                    continue
                row = {"record": head.get("warc-segment-origin-id", head["warc-record-id"]), "target": head.get("warc-target-uri"), "kind": kind,
                       "refers": head.get("warc-refers-to"), "stated": head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                       "number": int(number) if number else None, "total": int(head.get("warc-segment-total-length", -1))}
                rows.append(row | (_whole(block, row, payloads) if not number else {"block": block}))
            yield _rows(rows, RECORDS)


def _whole(block: bytes, row: dict, payloads: bool) -> dict:
    headers, payload = payload_of(block)
    if row["kind"] == "revisit":
        return {"size": int(headers.get("x-payload-length", -1)), "digest": row["stated"]}
    found = digest(payload)
    if row["stated"] not in (None, found):
        raise ValueError(f"{row['record']}: the payload doesn't have its stated digest")
    return {"size": len(payload), "digest": found} | ({"payload": payload} if payloads else {})


def _rows(rows: list[dict], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.RecordBatch.from_pylist(rows, pa.schema([(n, kinds[t]) for n, t in (f.split() for f in schema.split(", "))]))


def _assemble(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    """Join segments in order; records that came whole pass."""
    for batch in batches:
        out = []
        for k in range(batch.num_rows):
            parts = sorted(batch.column("parts")[k].as_py(), key=lambda p: p["number"] or 0)
            row = parts[0]
            if row["number"]:
                block = b"".join(p["block"] for p in parts)
                if [p["number"] for p in parts] != list(range(1, len(parts) + 1)) or parts[-1]["total"] != len(block):
                    raise ValueError(f"{batch.column('record')[k]}: segments are missing")
                row |= _whole(block, row | {"record": batch.column("record")[k].as_py()}, payloads)
            out.append({"record": batch.column("record")[k].as_py()} | {c: row[c] for c in ("target", "kind", "refers", "size", "digest", "payload")})
        yield _rows(out, READ)


READ = "record string, target string, kind string, refers string, size long, digest string, payload binary"


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row for each page record in the archives below ``path``: ``record``, ``target``, ``kind`` (response or revisit),
    ``refers`` (what a revisit refers to), ``size`` and ``digest`` of the payload and, on request, ``payload`` itself.

    Each archive is read as a whole, so it should hold no more than a task can keep.  A record with missing segments,
    or a payload that doesn't match its digest, is an error.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.gz").load(path).select("content")
    names = [f.split()[0] for f in RECORDS.split(", ")][1:]
    # whole records are down to a few short columns here, unless payloads are asked for
    return (files.mapInArrow(lambda b: _read(b, payloads), RECORDS)
            .groupBy("record").agg(F.collect_list(F.struct(*names)).alias("parts")).mapInArrow(lambda b: _assemble(b, payloads), READ))


def archive_pages(pages: DataFrame, path: str | None = None, **options) -> DataFrame:
    """Write ``pages`` as archives, below the shared checkpoint folder unless ``path`` is given, and report what they hold:
    ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    path = path or run_dir(pages.sparkSession, "archives")
    write_archives(pages, path, **options)
    number = lambda c: given_id(F.regexp_extract(c, r"urn:page:(-?\d+)", 1).try_cast("long"))
    return read_archives(pages.sparkSession, path, payloads=False).select(
        number("target").alias("page_id"), F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("kind").alias("record_type"), number("refers").alias("refers_to"))
