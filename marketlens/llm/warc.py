"""Web archives (WARC 1.1) with an index beside them.

Each task writes its pages to a file of its own, every record compressed by itself,
and notes offset, length, URL and digest of each record in an index table. Readers
select records in the index first, then fetch only their byte ranges, in the order of
the file and with neighbouring ranges joined into one read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.files import located, new_folder
from marketlens.llm.text import slices

_PAGE = "urn:page:"

#: Bytes between two wanted records that are read along rather than skipped.
GAP_BYTES = 64 << 10

#: Bytes fetched by one read at most, unless a single record is longer.
READ_BYTES = 8 << 20

INDEX = "file string, offset long, length long, url string, payload_digest string, record_type string"


def _record(page: str, url: str | None, digest: str, payload: bytes, first: str | None) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http if first is not None else http + payload
    head = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{_PAGE}{page}>",
        "WARC-Date": "1970-01-01T00:00:00Z",  # pages carry no time of their own
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if first is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": None if first is None else f"<{_PAGE}{first}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n", 1, mtime=0)


def _parsed(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    named = [dict(line.split(": ", 1) for line in x.decode().split("\r\n")[1:]) for x in (head, rest.partition(b"\r\n\r\n")[0])]
    body = rest[: int(named[0]["Content-Length"])]
    return *named, body.partition(b"\r\n\r\n")[2]


def write_archives(
    pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url",
    payload_col: str = "html", min_revisit_bytes: int = 0,
) -> str:
    """Write one record per page; returns the folder with the archives and ``index``.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one
    with the smallest id is stored and the others refer to it. NULL payload counts as empty; a
    page without URL gets a record without one. Pages without an id are
    stored whole. Rows that repeat the smallest id are stored whole too.
    """
    folder = folder or new_folder(pages.sparkSession, "warc")
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(payload_col, F.lit("")).alias("payload"))
    key = F.when(F.octet_length("payload") >= min_revisit_bytes, F.sha1(F.col("payload").cast("binary")))
    rows = rows.withColumn("key", key)
    # Only payloads that repeat take part in the join, with one row each.
    shared = rows.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1 and key is not null").drop("n")
    rows = rows.join(shared, "key", "left").select("id", "url", "payload", F.when(F.col("id") > F.col("first"), F.col("first")).alias("first"))
    kind = rows.schema["id"].dataType.simpleString()

    def write(batches):
        fs, root = located(folder)
        name, at, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for part in slices(batch, "payload"):
                out = out or fs.open_output_stream(f"{root}/{name}", compression=None)
                found = []
                for r in part.to_pylist():
                    payload = r["payload"].encode()
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    first = None if r["first"] is None else str(r["first"])
                    data = _record("" if r["id"] is None else str(r["id"]), r["url"], digest, payload, first)
                    out.write(data)
                    found.append((name, at, len(data), r["url"], digest, "response" if first is None else "revisit"))
                    at += len(data)
                types = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part["id"], *(pa.array(c, t) for c, t in zip(zip(*found), types))],
                    ["id", "file", "offset", "length", "url", "payload_digest", "record_type"])
        if out:
            out.close()

    rows.mapInArrow(write, f"id {kind}, {INDEX}").withColumnRenamed("id", id_col).write.parquet(f"{folder}/index")
    return folder


def read_records(spark, folder: str, selected: DataFrame | None = None, id_col: str = "page_id") -> DataFrame:
    """The records that ``selected`` (rows of the index; default all) names, read from the archives.

    One row each: id, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``payload`` (NULL for a revisit, whose payload the record in ``refers_to`` holds).
    """
    index = spark.read.parquet(f"{folder}/index") if selected is None else selected
    kind = index.schema[id_col].dataType.simpleString()

    def read(batches):
        fs, root = located(folder)
        for batch in batches:
            rows = sorted(zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))))
            a = 0
            while a < len(rows):
                name, begin, size = rows[a]
                b, end = a + 1, begin + size
                while b < len(rows) and rows[b][0] == name and rows[b][1] <= end + GAP_BYTES and rows[b][1] + rows[b][2] - begin <= READ_BYTES:
                    end, b = max(end, rows[b][1] + rows[b][2]), b + 1
                with fs.open_input_file(f"{root}/{name}") as f:
                    data = f.read_at(end - begin, begin)
                found = []
                for _, at, size in rows[a:b]:
                    head, http, payload = _parsed(data[at - begin : at - begin + size])
                    page, first = (head.get(k, "")[len(_PAGE) + 1 : -1] or None for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    found.append((
                        page, head.get("WARC-Target-URI"), int(http["Content-Length"]), head["WARC-Payload-Digest"][5:],
                        head["WARC-Type"], first, payload.decode() if head["WARC-Type"] == "response" else None))
                types = (pa.string(), pa.string(), pa.int64(), *[pa.string()] * 4)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), types)],
                    ["id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])
                a = b

    return index.select("file", "offset", "length").mapInArrow(
        read, "id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload string",
    ).withColumns({"id": F.col("id").cast(kind), "refers_to": F.col("refers_to").cast(kind)}).withColumnRenamed("id", id_col)
