"""Web archives (WARC 1.0) written and read as a table of record chunks.

A payload is cut into chunks, each a row of record, chunk number and data, and
a chunk is one archive record: the first a response, the others continuations
of it. So Python holds no more than two chunks of a payload, in writing as in
reading, and digests are carried from chunk to chunk when archives are read.

A file is compressed as a whole, not record by record, so it can be read from
its start only.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import job_folder, ship_package
from tessera.sources.tables import read_table

CHUNK_BYTES = 64 * 1024
#: Chunks are handed on in batches of about this size.
BATCH_BYTES = 4 * 1024 * 1024
#: Groups of equal payloads up to this many are sent to every executor.
MAX_BROADCAST_GROUPS = 500_000
END = "\r\n\r\n"
#: Between two records. It never occurs in a chunk: a payload that holds it is cut there.
BETWEEN = END + "WARC/1.0\r\n"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def base32_digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _chunk_end(data: bytes, size: int) -> int:
    """Where the first chunk of ``data`` ends: between two characters, and within ``BETWEEN``."""
    end, between = min(size, len(data)), BETWEEN.encode()
    while 4 < end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    held = data.find(between, 0, end + len(between) - 1)
    return min(end, held + len(END) + 1) if held >= 0 else end


def payload_chunks(parts: Iterable[bytes], size: int = CHUNK_BYTES) -> Iterator[bytes]:
    """The payload that ``parts`` make up, in chunks of at most ``size`` bytes; at least one."""
    data, ahead = b"", len(BETWEEN)
    for part in parts:
        data += part
        while len(data) > size + ahead:
            end = _chunk_end(data, size)
            yield data[:end]
            data = data[end:]
    while True:
        end = _chunk_end(data, size)
        yield data[:end]
        data = data[end:]
        if not data:
            return


def _header(fields: dict[str, object]) -> bytes:
    clean = lambda v: " ".join(str(v).split())
    return ("WARC/1.0\r\n" + "".join(f"{k}: {clean(v)}\r\n" for k, v in fields.items() if v is not None) + "\r\n").encode("utf-8", "replace")


def _records(record: str, url: str | None, digest: str, n_bytes: int, refers_to: str | None, parts: Iterable[bytes], date: str) -> Iterator[bytes]:
    """The archive records of one payload."""
    uri = lambda name: f"<urn:record:{name}>"
    common = {"WARC-Date": date, "WARC-Target-URI": url}
    whole = {"WARC-Record-ID": uri(record), **common, "WARC-Payload-Digest": f"sha1:{base32_digest(bytes.fromhex(digest))}", "X-Payload-Length": n_bytes}
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
        yield _header({"WARC-Type": "revisit", **whole, "WARC-Profile": profile, "WARC-Refers-To": uri(refers_to), "Content-Length": 0})
        return
    chunks = payload_chunks(parts)
    chunk, number = next(chunks), 1
    while chunk is not None:
        following = next(chunks, None)
        if number == 1:
            block = HTTP + chunk
            fields = {"WARC-Type": "response", **whole, "Content-Type": "application/http;msgtype=response"}
            if following is not None:
                fields["WARC-Segment-Number"] = 1
        else:
            block = chunk
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": uri(f"{record}/{number}"), **common, "WARC-Segment-Origin-ID": uri(record), "WARC-Segment-Number": number}
            if following is None:
                fields["WARC-Segment-Total-Length"] = len(HTTP) + n_bytes
        yield _header({**fields, "Content-Length": len(block)}) + block
        chunk, number = following, number + 1


def _archive_rows(date: str):
    def part_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in zip(*batch.columns):
                yield tuple(v.as_py() for v in row)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, held = [], 0
        for head, parts in groupby(part_rows(batches), key=lambda row: row[:5]):
            for record in _records(*head, (row[5] for row in parts), date):
                ready.append(record)
                held += len(record)
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(ready, pa.binary())], ["value"])
                    ready, held = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(ready, pa.binary())], ["value"])

    return rows


def write_archives(pages: DataFrame, path: str, *, key: str = "page_id", url: str = "url", payload: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record for each row to gzip-compressed archives under ``path``.

    Of rows with equal payloads the one with the largest key is written as a
    response, the others as revisits that refer to it; rows that tie for the
    largest key are all responses. A null payload is empty.
    """
    ship_package(pages.sparkSession)
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(key).alias("key"),
        F.concat_ws(":", F.coalesce(F.col(key).cast("string"), F.lit("-")), F.monotonically_increasing_id().cast("string")).alias("record"),
        F.col(url).alias("url"),
        body.alias("payload"),
        F.sha1(body).alias("digest"),
    )
    first = F.max(F.struct("key", "record")).alias("first")
    groups = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), first).where("n > 1").select("digest", "first").checkpoint()
    if groups.count() <= MAX_BROADCAST_GROUPS:
        groups = F.broadcast(groups)
    later = F.col("first.key").isNotNull() & ~F.col("key").eqNullSafe(F.col("first.key"))
    n_bytes = F.octet_length("payload").cast("long")
    # A revisit has no payload of its own, and an empty payload still is one part.
    last = F.when(later, F.lit(0)).otherwise(F.floor(F.greatest(n_bytes - 1, F.lit(0)) / CHUNK_BYTES).cast("int"))
    records = rows.join(groups, "digest", "left").withColumn("part", F.explode(F.sequence(F.lit(0), last)))
    part = F.substring("payload", F.col("part") * CHUNK_BYTES + 1, F.when(later, F.lit(0)).otherwise(F.lit(CHUNK_BYTES)))
    parts = records.select("record", "url", "digest", n_bytes.alias("n_bytes"), F.when(later, F.col("first.record")).alias("refers_to"), part.alias("data"))
    lines = parts.mapInArrow(_archive_rows(date), "value binary").select(F.col("value").cast("string"))
    lines.write.option("lineSep", END).option("compression", "gzip").text(path)


_CHUNK = pa.schema(
    [("record", pa.string()), ("chunk", pa.int64()), ("type", pa.string()), ("refers_to", pa.string()), ("n_bytes", pa.int64()), ("digest", pa.string()), ("data", pa.binary())]
)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bare = lambda uri: uri and uri.removeprefix("<urn:record:").removesuffix(">")
    for batch in batches:
        rows = []
        for value in batch.column("value"):
            head, _, block = value.as_py().removeprefix(b"WARC/1.0\r\n").partition(END.encode())
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
            block = block[: int(fields["Content-Length"])]
            kind = fields["WARC-Type"]
            if kind == "response":
                block = block.partition(END.encode())[2]
            length, digest = fields.get("X-Payload-Length"), fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
            rows.append(
                {
                    "record": bare(fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"])),
                    "chunk": int(fields.get("WARC-Segment-Number", 1)),
                    "type": kind,
                    "refers_to": bare(fields.get("WARC-Refers-To")),
                    "n_bytes": length and int(length),
                    "digest": digest or None,
                    "data": block,
                }
            )
        yield pa.RecordBatch.from_pylist(rows, _CHUNK)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of archives: ``record``, ``chunk`` (from 1), ``type``,
    ``refers_to``, ``n_bytes`` and ``digest`` of the whole payload as its first chunk
    states them, and the chunk's ``data``."""
    ship_package(spark)
    lines = spark.read.option("lineSep", BETWEEN).schema("value string").text(path).select(F.col("value").cast("binary"))
    return lines.mapInArrow(_parse, "record string, chunk long, type string, refers_to string, n_bytes long, digest string, data binary")


def _digest_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold sorted chunks to one row for each record, carrying length and digest."""
    record, row, sha1, size = None, None, None, 0

    def done() -> dict:
        full = row["type"] == "response"
        return {
            "record": record,
            "record_type": row["type"],
            "refers_to": row["refers_to"],
            "payload_bytes": size if full else row["n_bytes"],
            "payload_digest": base32_digest(sha1.digest()) if full else row["digest"],
        }

    for batch in batches:
        ended = []
        for i in range(batch.num_rows):
            now = {name: batch.column(name)[i].as_py() for name in _CHUNK.names}
            if now["record"] != record:
                if record is not None:
                    ended.append(done())
                record, row, sha1, size = now["record"], now, hashlib.sha1(), 0
            sha1.update(now["data"])
            size += len(now["data"])
        yield pa.RecordBatch.from_pylist(ended, _RECORD)
    if record is not None:
        yield pa.RecordBatch.from_pylist([done()], _RECORD)


_RECORD = pa.schema([("record", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record with its length and digest, computed from the
    chunks read (revisits have no payload; they state the original's)."""
    chunks = read_chunks(spark, path)
    return chunks.repartition("record").sortWithinPartitions("record", "chunk").mapInArrow(
        _digest_part, "record string, record_type string, refers_to string, payload_bytes long, payload_digest string"
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read them back and list their records."""
    path = job_folder(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), path)
    page = lambda c: F.expr(f"try_cast(split_part({c}, ':', 1) as bigint)")
    return read_records(spark, path).select(
        page("record").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
