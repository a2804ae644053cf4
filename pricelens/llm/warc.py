"""A deterministic, sharded WARC writer and its reader.

Records are sorted by id over range partitions; every task rolls its files by
compressed size, under temporary names that become final when a file is
complete. A manifest, committed by Spark after all tasks, names the files that
count, so leftovers of lost or repeated tasks are never read.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 64 << 20
REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URN = "urn:page:"
# Characters that may stand in a URI; others are percent-encoded.
URI_SAFE = "!#$%&'()*+,/:;=?@[]~"
BATCH_BYTES = 8 << 20


def record(row: dict, date: str) -> bytes:
    """One WARC record with headers made anew from the page; a revisit has no payload."""
    revisit = row["refers_to"] is not None
    payload = b"" if revisit else row["html"].encode()
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode() + payload
    urn = f"<{RECORD_URN}{row['id']}>"
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: {urn}", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(row['url'], URI_SAFE) if row['url'] else urn[1:-1]}",
            f"WARC-Payload-Digest: sha1:{row['payload_digest']}",
            f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{RECORD_URN}{row['refers_to']}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _described(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """All pages with payload facts, and a marker row before each repeat of a larger id's payload.

    A marker has the repeat's id and digest and, in ``refers_to``, the larger id.
    Repeats are found on ids and digests alone, so the pages are shuffled only
    once, to sort them.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        html.alias("html"), F.octet_length(html).cast("long").alias("payload_bytes"),
                        F.sha1(html.cast("binary")).alias("payload_digest"))
    long = rows.filter(F.col("payload_bytes") >= REVISIT_BYTES).select("id", "payload_digest")
    newest = (long.groupBy("payload_digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("oldest"))
              .filter("refers_to > oldest").drop("oldest"))
    repeats = long.join(newest, "payload_digest").filter("refers_to > id")
    return rows.unionByName(repeats, allowMissingColumns=True)


def write_warc(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per page below ``folder`` (a new folder all executors share).

    ``date`` is the WARC-Date of the records, e.g. 2025-01-06T00:00:00Z. The
    same pages give the same records in the same order. Null html is an empty
    payload, a null url is replaced by the record's own name. Of equal payloads
    of 1000 bytes or more, the one with the largest id is a response and the
    others revisit it. Returns the manifest: file, records, bytes.
    """
    rows = _described(pages, id_col, url_col, html_col)
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(partitions, "id").sortWithinPartitions(
        "id", F.desc_nulls_last("refers_to"), "url", "payload_digest")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        state: dict = {"out": None, "files": 0}
        repeats: dict = {}
        part = TaskContext.get().partitionId()

        def close() -> pa.RecordBatch:
            state["out"].close()
            name = f"pages-{part:06d}-{state['files']:06d}.warc.gz"
            store.move(state["path"], f"{root}/{name}")
            state.update(out=None, files=state["files"] + 1)
            return pa.RecordBatch.from_pylist([{"file": name, "records": state["records"],
                                                "bytes": state["bytes"]}])

        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                key = row["id"], row["payload_digest"]
                if row["refers_to"] is not None:
                    repeats = {key: row["refers_to"]} | {k: v for k, v in repeats.items() if k[0] == row["id"]}
                    continue
                row["refers_to"] = repeats.get(key)
                if state["out"] is None:
                    path = f"{root}/.writing-{uuid.uuid4().hex}"
                    state.update(out=store.open_output_stream(path, compression=None), path=path,
                                 records=0, bytes=0)
                member = gzip.compress(record(row, date), 6, mtime=0)
                state["out"].write(member)
                state["records"] += 1
                state["bytes"] += len(member)
                if state["bytes"] >= file_bytes:
                    yield close()
        if state["out"] is not None:
            yield close()

    manifest = f"{folder.rstrip('/')}/manifest"
    rows.mapInArrow(work, "file string, records bigint, bytes bigint").write.parquet(manifest)
    return pages.sparkSession.read.parquet(manifest)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def parse_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of an uncompressed WARC stream, each with its payload checked."""
    while stream.readline():
        head = _headers(stream)
        block = stream.read(int(head["content-length"]))
        stream.read(4)
        http = io.BytesIO(block)
        http.readline()
        size = int(_headers(http)["content-length"])
        payload = http.read()
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        revisit = head["warc-type"] == "revisit"
        if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"damaged record {head['warc-record-id']}")
        refers = head.get("warc-refers-to")
        yield {"id": int(head["warc-record-id"].strip("<>").removeprefix(RECORD_URN)),
               "url": head["warc-target-uri"], "record_type": head["warc-type"],
               "refers_to": int(refers.strip("<>").removeprefix(RECORD_URN)) if refers else None,
               "payload_bytes": size, "payload_digest": digest,
               "payload": None if revisit else payload.decode()}


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read back the records of every file in the manifest, checking each digest.

    Returns id, url, record_type, refers_to, payload_bytes, payload_digest and,
    if asked for, payload (null for revisits).
    """
    fields = [("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
              ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    fields += [("payload", pa.string())] * payloads
    schema = pa.schema(fields)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["file"].to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw:
                    rows, size = [], 0
                    for row in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=raw))):
                        rows.append({n: row[n] for n in schema.names})
                        size += 200 + len(row["payload"] or "") * payloads
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    names = {"int64": "bigint", "string": "string"}
    files = spark.read.parquet(f"{folder.rstrip('/')}/manifest").select("file")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(parts, "file").mapInArrow(
        work, ", ".join(f"{n} {names[str(t)]}" for n, t in fields))
