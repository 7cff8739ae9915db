"""WARC archives in which a payload that several pages share is stored once.

The page with the smallest id keeps the payload as a response record. Every
other page becomes a revisit record that refers to it. Only headers (id, digest
and length) are shuffled by digest, and no group of equal pages is gathered.

Archives are gzip files with one member for each record. Tasks name their files
at random and list them in a manifest table, so files of failed attempts are
never read. Readers stream records and hold one at a time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.hashtables import filesystem, run_folder

FILE_BYTES = 64 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_RECORD = "page_id long, url string, record_type string, record_id string, refers_to_id string, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}')}>"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: datetime | None = None) -> DataFrame:
    """Write a record for every page under ``folder`` and return the manifest (path, records).

    Payloads shorter than ``least_bytes`` are always stored in full. A null
    html is an empty payload; a null url becomes ``about:blank``. Ids must be
    distinct integers.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    headers = pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("size")).where(F.col("size") >= least_bytes)
    first = headers.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = headers.join(first, "digest").where("page_id > first").select("page_id", "first")
    records = pages.select("page_id", "url", html.alias("payload")).join(revisits, "page_id", "left")
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = filesystem(folder)
        system.create_dir(root, recursive=True)
        out, name, records, size = None, "", 0, 0
        done = []
        for batch in batches:
            for page, url, payload, first in zip(*batch.columns, strict=True):
                if out is None:
                    name, records, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                member = gzip.compress(_record(page.as_py(), url.as_py(), payload.as_py(), first.as_py(), stamp), 1, mtime=0)
                out.write(member)
                records, size = records + 1, size + len(member)
                if size >= FILE_BYTES:
                    out.close()
                    done.append((f"{folder}/{name}", records))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", records))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done]), pa.array([x[1] for x in done], pa.int64())], names=["path", "records"])

    records.select("page_id", "url", "payload", "first").mapInArrow(write, "path string, records long").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _record(page: int, url: str | None, payload: bytes, first: int | None, stamp: str) -> bytes:
    """One record with fresh headers; a revisit keeps the HTTP header and leaves the payload out."""
    address = (url or "about:blank").replace("\r", "%0D").replace("\n", "%0A")
    body = _HTTP if first is not None else _HTTP + payload
    fields = [("WARC-Type", "response" if first is None else "revisit"), ("WARC-Record-ID", record_id(page)), ("WARC-Date", stamp),
              ("WARC-Target-URI", address), ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"), ("Page-ID", page)]
    if first is not None:
        fields += [("WARC-Refers-To", record_id(first)), ("WARC-Profile", REVISIT_PROFILE)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(body))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) != size:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        yield headers, block


def read_archives(manifest: DataFrame) -> DataFrame:
    """Every record of the listed archives; ``payload`` is null for revisits.

    Fails if a stored payload doesn't match the digest in its header.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for uri in (uri for batch in batches for uri in batch.path):
            system, path = filesystem(uri)
            rows, size = [], 0
            with system.open_input_stream(path, compression=None) as raw, gzip.open(raw) as stream:
                for headers, block in parse_records(stream):
                    payload = block.partition(b"\r\n\r\n")[2] if headers["warc-type"] == "response" else None
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    if payload is not None and payload_digest(payload) != digest:
                        raise ValueError(f"payload of {headers['warc-record-id']} doesn't match its digest")
                    rows.append((int(headers["page-id"]), headers["warc-target-uri"], headers["warc-type"], headers["warc-record-id"],
                                 headers.get("warc-refers-to"), digest, payload))
                    size += len(block)
                    if size > 1 << 23:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)

    columns = [field.split()[0] for field in _RECORD.split(", ")]
    return manifest.select("path").repartition("path").mapInPandas(read, _RECORD)


def resolve_revisits(records: DataFrame, folder: str) -> DataFrame:
    """Return (page_id, payload_bytes, payload_digest, record_type, refers_to), with revisits joined to their responses.

    The headers are first written to ``folder``. So archives are read once, and
    Spark knows how large both sides of the join are.
    """
    records.select("page_id", "record_type", "record_id", "refers_to_id", "payload_digest",
                   F.octet_length("payload").cast("long").alias("size")).write.parquet(f"{folder}/headers")
    own = records.sparkSession.read.parquet(f"{folder}/headers")
    responses = own.where("record_type = 'response'")
    originals = responses.select(F.col("record_id").alias("refers_to_id"), F.col("page_id").alias("refers_to"), F.col("size").alias("payload_bytes"))
    revisits = own.where("record_type = 'revisit'").join(originals, "refers_to_id", "left")
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return responses.withColumns({"payload_bytes": F.col("size"), "refers_to": F.lit(None).cast("long")}).select(*columns).union(revisits.select(*columns))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to archives in the shared folder, read them back and describe each page's record."""
    folder = run_folder(pages.sparkSession, "warc")
    records = read_archives(write_archives(pages, folder))
    return resolve_revisits(records, folder)
