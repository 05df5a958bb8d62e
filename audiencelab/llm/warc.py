"""Write web pages as WARC archives and read such archives back.

A page whose payload an earlier one has already is written as a revisit without
payload.  Long records are cut into segments: the first names its number, and
continuation records name the first one's identifier, their own number and, in
the last, the length of all.  Reading puts the segments together again, checks that
length and undoes the chunked framing of the HTTP response.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Longest content of one record, and of one chunk of an HTTP response.
SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 16 << 10
#: Records are written in blocks of about this size, and so many blocks to a file at
#: most: a file is read by one task as a whole.
BLOCK_BYTES = 1 << 20
BLOCKS_PER_FILE = 64
#: Parts that a payload shared by many pages is spread over when these look up the first of them.
SALTS = 16
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"


def with_originals(pages: DataFrame) -> DataFrame:
    """(page_id, url, html, digest, original) per row; original is the smallest page_id with an equal payload."""
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumns({"digest": F.sha1("html"), "size": F.octet_length("html")})
    payload = ["digest", "size"]
    shared = rows.groupBy(*payload).agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    shared = shared.select(*payload, "original", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
    joined = salted.join(shared, [*payload, "salt"], "left")
    return joined.select("page_id", "url", "html", "digest", F.coalesce("original", "page_id").alias("original"))


def pieces(data: bytes, size: int) -> Iterator[bytes]:
    """Cut UTF-8 bytes into parts of at most ``size`` bytes without cutting a character."""
    start = 0
    while start < len(data):
        stop = min(start + size, len(data))
        while stop < len(data) and data[stop] & 0xC0 == 0x80:
            stop -= 1
        yield data[start:stop]
        start = stop


def record(kind: str, block: bytes, fields: dict[str, object]) -> bytes:
    """One record without the two line ends that close it; fields that are None are left out."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}"]
    lines += [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def new_id() -> str:
    return f"<urn:uuid:{uuid.uuid4()}>"


def page_records(page: dict, date: str, segment: int) -> Iterator[bytes]:
    """The records of one page: a response and its continuations, or a revisit."""
    url = page["url"] and page["url"].replace("\r", "%0D").replace("\n", "%0A")
    payload = page["html"].encode()
    first = new_id()
    fields = {
        "WARC-Record-ID": first,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if page["page_id"] != page["original"]:
        seen = {"WARC-Profile": IDENTICAL, "Refers-To-Page-ID": page["original"], "Payload-Length": len(payload)}
        yield record("revisit", head, fields | seen)
        return
    chunks = [b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in pieces(payload, CHUNK_BYTES)]
    block = b"".join([head, *chunks, b"0\r\n\r\n"])
    if len(block) <= segment:
        yield record("response", block, fields)
        return
    parts = list(pieces(block, segment))
    yield record("response", parts[0], fields | {"WARC-Segment-Number": 1})
    for number, part in enumerate(parts[1:], 2):
        more = {"WARC-Record-ID": new_id(), "WARC-Date": date, "WARC-Segment-Origin-ID": first, "WARC-Segment-Number": number}
        yield record("continuation", part, more | {"WARC-Segment-Total-Length": len(block) if number == len(parts) else None})


def write_archives(pages: DataFrame, path: str, *, segment: int = SEGMENT_BYTES) -> None:
    """Write every row of (page_id, url, html) to compressed archives in the new folder ``path``.

    Of pages with equal payloads, the one with the smallest page_id is a response
    and the others revisit it.  Rows that repeat both page_id and html are responses
    each; so are all pages without an id whose payload no page with an id has.  A
    null html is an empty payload, a null url is left out.  An empty table gives no
    records.  Other columns aren't read.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at in range(batch.num_rows):
                page = {name: batch[name][at].as_py() for name in batch.schema.names}
                for one in page_records(page, date, segment):
                    held.append(one)
                    size += len(one)
                    if size > BLOCK_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array([END.join(held).decode()])], ["block"])
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([END.join(held).decode()])], ["block"])

    # The line ends that close a record stand between the blocks of a file and behind the last.
    blocks = with_originals(pages).mapInArrow(write, "block string")
    options = {"lineSep": END.decode(), "maxRecordsPerFile": BLOCKS_PER_FILE, "compression": "gzip"}
    blocks.write.mode("append").options(**options).text(path)


def parse(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields (names in lower case) and content of each record of a file, compressed or not."""
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no record begins with {version[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def payload_of(block: bytes) -> bytes:
    """Body of an HTTP message, without chunked framing; other content is its own payload."""
    if not block.startswith(b"HTTP/"):
        return block
    head, _, body = block.partition(b"\r\n\r\n")
    coding = [line.split(b":", 1)[1] for line in head.lower().split(b"\r\n") if line.startswith(b"transfer-encoding:")]
    if not coding or b"chunked" not in coding[-1]:
        return body
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder, its segments put together.

    Columns: record_id, record_type, target_uri, fields (all header fields, names
    in lower case), payload, payload_bytes, payload_digest (base32 SHA-1) and
    complete.  A revisit has no payload, but the digest and length of the one it
    leaves out.  Where segments are missing, repeated or of another length than their last
    one says, ``complete`` is false and the payload null.  Only segments are
    shuffled, by the identifier of their first record.  A file is held by one task.
    """
    names = ["record_id", "record_type", "target_uri", "fields", "payload", "payload_bytes", "payload_digest", "complete"]
    kinds = [pa.string()] * 3 + [pa.map_(pa.string(), pa.string()), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    schema = (
        "record_id string, record_type string, target_uri string, fields map<string, string>, "
        "payload binary, payload_bytes long, payload_digest string, complete boolean"
    )

    def row(fields: dict[str, str], block: bytes | None) -> tuple:
        kind = fields.get("warc-type")
        payload = payload_of(block) if block is not None and kind != "revisit" else None
        size, digest = fields.get("payload-length"), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if payload is not None:
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), list(fields.items()),
            payload, size and int(size), digest, block is not None,
        )

    def batched(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for one in rows:
            held.append(one)
            size += len(one[4] or b"")
            if size > 4 << 20 or len(held) == 5000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kinds)], names)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kinds)], names)

    def unsegmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (content.as_py() for batch in batches for content in batch["content"])
        found = (one for content in files for one in parse(content))
        return batched(row(fields, block) for fields, block in found if "warc-segment-number" not in fields)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                for fields, block in parse(content.as_py()):
                    if "warc-segment-number" in fields:
                        origin = fields.get("warc-segment-origin-id", fields.get("warc-record-id"))
                        columns = [[origin], [int(fields["warc-segment-number"])], [list(fields.items())], [block]]
                        types = [pa.string(), pa.int64(), kinds[3], pa.binary()]
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["origin", "number", "fields", "block"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by origin and number."""

        def series() -> Iterator[tuple]:
            origin, held = None, []
            for batch in batches:
                for one in zip(*(batch[c] for c in ("origin", "number", "fields", "block"))):
                    if one[0].as_py() != origin and held:
                        yield whole(held)
                        held = []
                    origin = one[0].as_py()
                    held.append((one[1].as_py(), dict(one[2].as_py()), one[3].as_py()))
            if held:
                yield whole(held)

        return batched(series())

    def whole(held: list[tuple[int, dict[str, str], bytes]]) -> tuple:
        block = b"".join(part for _, _, part in held)
        right = [number for number, _, _ in held] == list(range(1, len(held) + 1))
        total = held[-1][1].get("warc-segment-total-length")
        return row(held[0][1], block if right and total == str(len(block)) else None)

    files = spark.read.format("binaryFile").load(path).select("content")
    parts = files.mapInArrow(segments, "origin string, number long, fields map<string, string>, block binary")
    joined = parts.repartition("origin").sortWithinPartitions("origin", "number").mapInArrow(assemble, schema)
    return files.mapInArrow(unsegmented, schema).unionByName(joined)
