"""Web archives: WARC files written, read, and assembled into captures.

A crawl stores what it sent, what it received and what it noted as separate
records, tied together by WARC-Concurrent-To headers.  ``assemble_captures``
follows these ties and makes one nested row of each capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.llm.files import open_store, spread, whole_file

CAPTURES = ("response", "revisit", "resource")
RECORD = ("record_id string, warc_type string, target_uri string, date string, concurrent_to array<string>, refers_to string, "
          "payload_digest string, payload_bytes long, head string, payload binary")
_RECORD_TYPE = pa.schema([
    ("record_id", pa.string()), ("warc_type", pa.string()), ("target_uri", pa.string()), ("date", pa.string()),
    ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("head", pa.string()), ("payload", pa.binary())])
BATCH_BYTES = 8_000_000


def base32_digest(sha1_hex: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def _write(batches: Iterator[pa.RecordBatch], folder: str, level: int) -> Iterator[pa.RecordBatch]:
    path, written = f"{folder}/part-{TaskContext.get().partitionId():05d}.warc.gz", 0
    with whole_file(path) as out:
        for batch in batches:
            for headers, block in zip(batch.column("headers"), batch.column("block")):
                block = block.as_py() or b""
                lines = [f"{h['name']}: {h['value']}" for h in headers.as_py() if h["value"] is not None]
                head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
                out.write(gzip.compress(head.encode("utf-8") + block + b"\r\n\r\n", level, mtime=0))
                written += 1
    yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([written])], ["path", "records"])


def write_warc(records: DataFrame, folder: str, level: int = 4) -> int:
    """Write one gzipped WARC file per partition and return the number of records.

    ``records`` has ``headers``, an array of (name, value) structs in which
    null values are left out, and ``block``, the bytes that follow.
    """
    files = records.select("headers", "block").mapInArrow(lambda b: _write(b, folder, level), "path string, records long")
    return files.agg(F.sum("records")).first()[0] or 0


def _fields(lines: bytes) -> list[tuple[str, str]]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return [(name.strip().lower(), value.strip()) for name, colon, value in pairs if colon]


def _parse(headers: list[tuple[str, str]], block: bytes) -> dict:
    get = dict(reversed(headers)).get
    kind, (head, gap, payload) = get("warc-type"), block.partition(b"\r\n\r\n")
    if not get("content-type", "").startswith("application/http"):
        head, gap, payload = b"", b"", block
    digest, size = get("warc-payload-digest"), len(payload)
    if kind == "revisit":
        # The payload is that of an earlier capture; its length is in the HTTP header.
        length = dict(_fields(head)).get("content-length", "")
        size = int(length) if length.isdecimal() else None
    else:
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {"record_id": get("warc-record-id"), "warc_type": kind, "target_uri": get("warc-target-uri"), "date": get("warc-date"),
            "concurrent_to": [v for n, v in headers if n == "warc-concurrent-to"], "refers_to": get("warc-refers-to"),
            "payload_digest": digest.removeprefix("sha1:") if digest else None, "payload_bytes": size,
            "head": head.decode("utf-8", "replace"), "payload": payload}


def _read(batches: Iterator[pa.RecordBatch], with_payload: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, inner = open_store(path)
            rows, size = [], 0
            with store.open_input_stream(inner, compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
                while line := file.readline():
                    if not line.strip():
                        continue  # blank lines after a record
                    head = []
                    while (line := file.readline()).strip():
                        head.append(line)
                    headers = _fields(b"".join(head))
                    row = _parse(headers, file.read(int(dict(headers)["content-length"])))
                    if not with_payload and row["warc_type"] in CAPTURES:
                        row["payload"] = None
                    rows.append(row)
                    size += len(row["payload"] or b"") + 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_TYPE)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORD_TYPE)


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Records of all gzipped WARC files in a folder, one row each.

    Lengths and SHA-1 digests are those of the stored payload.  For a revisit
    they come from the headers, as the payload is stored elsewhere.  Without
    ``with_payload``, the payload of captures is null.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length")
    return spread(files, "length").mapInArrow(lambda b: _read(b, with_payload), RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: the response or revisit with its ``request`` and an array ``metadata``.

    A record belongs to the capture that it is concurrent to, or that is
    concurrent to it, directly or through one other record.  A capture without
    request has a null ``request``; of several, the least record id counts.
    Requests and metadata without a capture are left out, as are records
    without an id.  ``records`` is read several times; store it first if it is
    costly.  Further columns of ``records`` are ignored.
    """
    records = records.select(*[c.split()[0] for c in RECORD.split(", ")]).where("record_id is not null")
    is_capture = F.col("warc_type").isin(*CAPTURES)
    ties = records.select("record_id", F.explode("concurrent_to").alias("other"))
    ties = ties.union(ties.select("other", "record_id")).distinct()
    captures = records.where(is_capture)
    direct = (ties.join(captures.select(F.col("record_id").alias("other")), "other", "left_semi")
              .join(captures.select("record_id"), "record_id", "left_anti")
              .groupBy("record_id").agg(F.min("other").alias("capture")))
    through = (ties.join(direct.select("record_id"), "record_id", "left_anti")
               .join(captures.select("record_id"), "record_id", "left_anti")
               .join(direct.select(F.col("record_id").alias("other"), "capture"), "other")
               .groupBy("record_id").agg(F.min("capture").alias("capture")))
    part = F.struct("record_id", "date", "head", "payload")
    parts = (records.where(~is_capture).join(direct.union(through), "record_id")
             .groupBy("capture").agg(F.min(F.when(F.col("warc_type") == "request", part)).alias("request"),
                                     F.sort_array(F.collect_list(F.when(F.col("warc_type") == "metadata", part))).alias("metadata")))
    return (captures.join(parts.withColumnRenamed("capture", "record_id"), "record_id", "left")
            .withColumn("metadata", F.coalesce("metadata", F.array())))
