"""WARC archives: one gzip member per record, written and read in parallel.

The reader splits files at any byte.  A task looks for gzip magic bytes in its
range, accepts a candidate only if the bytes there inflate to a WARC header,
and owns every record that starts inside the range, so each record is read
exactly once however files are cut.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 18
RECORD = "urn:page:"
READ_SCHEMA = (
    "record_id string, record_type string, target_uri string, payload binary, payload_bytes long, "
    "payload_digest string, refers_to string"
)


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a shared folder, given as a URI or an absolute path."""
    return pafs.FileSystem.from_uri("file://" + uri[5:] if uri.startswith("file:/") and uri[6:7] != "/" else uri)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that only names the response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD}{page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <{RECORD}{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def plan_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` plus refers_to: of equal payloads of at least ``min_bytes``, all but the largest page_id name that page.

    Payloads are compared by digest and only ids and digests are grouped; the
    pages themselves move once, by page_id, so a payload that many pages share
    never gathers in one task.
    """
    body = F.coalesce("html", F.lit(""))
    keys = pages.select("page_id", F.sha1(body.cast("binary")).alias("_digest"), F.octet_length(body).alias("_bytes"))
    keys = keys.where(F.col("_bytes") >= min_bytes).distinct()
    last = keys.groupBy("_digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    repeats = keys.join(last, "_digest").where("page_id < refers_to").select("page_id", "_digest", "refers_to")
    marked = pages.select("page_id", "url", "html").withColumn("_digest", F.sha1(body.cast("binary")))
    return marked.join(repeats, ["page_id", "_digest"], "left").select("page_id", "url", "html", "refers_to")


def write_archives(pages: DataFrame, folder: str) -> int:
    """Write each row (page_id, url, html, refers_to) as a record, one archive per task; returns the number of records.

    An archive appears under its final name only when complete, so a task that
    is run again replaces its own file and leaves no partial one behind.  A
    missing html is an empty payload; rows without page_id are left out.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        name = f"{path}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        draft, n = f"{name}.{uuid.uuid4().hex}", 0
        with store.open_output_stream(draft, compression=None) as out:
            for frame in frames:
                for page_id, url, html, refers_to in frame.itertuples(index=False):
                    payload = (html or "").encode("utf-8", "surrogatepass")
                    out.write(record(int(page_id), url, payload, None if pd.isna(refers_to) else int(refers_to)))
                    n += 1
        store.move(draft, name)
        yield pd.DataFrame({"records": [n]})

    rows = pages.where(F.col("page_id").isNotNull()).select("page_id", "url", "html", "refers_to")
    return rows.mapInPandas(write, "records long").agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]


def find_member(source, at: int, end: int) -> int | None:
    """Where the first WARC record at or after ``at`` and before ``end`` starts."""
    while at < end:
        block = source.read_at(CHUNK, at)
        spot = block.find(MAGIC)
        if spot < 0:
            if len(block) < CHUNK:
                return None
            at += len(block) - len(MAGIC) + 1
            continue
        at += spot
        if at >= end:
            return None
        try:
            if zlib.decompressobj(31).decompress(source.read_at(4096, at), 5) == b"WARC/":
                return at
        except zlib.error:
            pass
        at += 1
    return None


def members(source, start: int, end: int) -> Iterator[bytes]:
    """The content of every record that starts in [start, end)."""
    while (at := find_member(source, start, end)) is not None:
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            block = source.read_at(CHUNK, at)
            if not block:
                raise EOFError("an archive ends inside a record")
            parts.append(inflate.decompress(block))
            at += len(block)
        start = at - len(inflate.unused_data)
        yield b"".join(parts)


def _headers(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in lines}


def parse_record(content: bytes) -> tuple:
    """A record's columns in the order of READ_SCHEMA; the payload of a revisit is null."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _headers(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    stated = fields["warc-payload-digest"].removeprefix("sha1:")
    full = fields["warc-type"] == "response"
    if full and digest(payload) != stated:
        raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
    return (
        fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"), payload if full else None,
        len(payload) if full else int(_headers(http)["content-length"]), stated, fields.get("warc-refers-to", "").strip("<>") or None,
    )


def read_archives(spark: SparkSession, folder: str, split_bytes: int = 32 << 20) -> DataFrame:
    """Every record of the ``.warc.gz`` files in ``folder``, read in ranges of ``split_bytes``."""
    store, path = open_store(folder)
    files = [(f.path, f.size) for f in store.get_file_info(pafs.FileSelector(path)) if f.path.endswith(".warc.gz")]
    ranges = (
        spark.createDataFrame(files, "path string, size long")
        .select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), "size", F.lit(split_bytes).cast("long"))).alias("start"))
        .where("start < size")
    )
    tasks = max(1, sum(-(-size // split_bytes) for _, size in files))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, _, start in frame.itertuples(index=False):
                with open_store(folder)[0].open_input_file(name) as source:
                    rows, held = [], 0
                    for content in members(source, start, start + split_bytes):
                        rows.append(parse_record(content))
                        held += len(content)
                        if held > 16 << 20:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=names)

    names = [field.split()[0] for field in READ_SCHEMA.split(", ")]
    return ranges.repartition(tasks).mapInPandas(read, READ_SCHEMA)
