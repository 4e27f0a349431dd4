"""Web archives: write pages as WARC records, and read them back from damaged files."""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.1\r\n"
END = b"\r\n\r\n"
PAGE = "urn:page:"
# A gzip member without content.  Between two records it changes nothing, so
# Spark's text writer can put it where it needs a line separator.
NOTHING = gzip.compress(b"", mtime=0)
# A file is read whole by one task, so it holds so many records at most.
FILE_RECORDS = 2_000

_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_PIECE = 1 << 16


def write_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                payload_col: str = "html", min_bytes: int = 100) -> None:
    """Write one record per row of ``pages`` to gzipped WARC files in the new folder ``path``.

    Of the pages with an equal payload of ``min_bytes`` or more, the one with the
    smallest id is a response and the others are revisits that refer to it.  Every
    other page is a response.  Null payloads count as empty, null ids never refer
    or are referred to, rows that repeat an id and a payload are both responses,
    and other columns are ignored.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        payload.cast("binary").alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    firsts = rows.where(F.octet_length("payload") >= min_bytes).groupBy("digest") \
        .agg(F.min("page_id").alias("refers_to"), F.count("page_id").alias("n")).where("n > 1").drop("n")
    rows = rows.join(firsts, "digest", "left") \
        .withColumn("refers_to", F.when(F.col("page_id") != F.col("refers_to"), F.col("refers_to")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    @F.pandas_udf("binary")
    def record(page_id: pd.Series, url: pd.Series, body: pd.Series, digest: pd.Series,
               refers_to: pd.Series) -> pd.Series:
        out = []
        for page, link, data, sha, first in zip(page_id, url, body, digest, refers_to):
            head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(data)}"
            block = head.encode() + END + (data if pd.isna(first) else b"")
            fields = {"WARC-Type": "response" if pd.isna(first) else "revisit", "WARC-Date": date,
                      "WARC-Record-ID": f"<{PAGE}{'' if pd.isna(page) else int(page)}>",
                      "WARC-Target-URI": re.sub(r"\s", "%20", link or ""),
                      "WARC-Payload-Digest": f"sha256:{sha}",
                      "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
                      "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
            if not pd.isna(first):
                fields["WARC-Refers-To"] = f"<{PAGE}{int(first)}>"
                fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            text = "\r\n".join(f"{k}: {v}" for k, v in fields.items())
            out.append(gzip.compress(VERSION + text.encode() + END + block + END, compresslevel=3, mtime=0))
        return pd.Series(out, dtype=object)

    members = rows.select(record(F.col("page_id").cast("string"), "url", "payload", "digest",
                                 F.col("refers_to").cast("string")).cast("string").alias("value"))
    members.write.option("encoding", "ISO-8859-1").option("lineSep", NOTHING.decode("latin-1")) \
        .option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _inflate(data: memoryview, at: int) -> tuple[bytes, int]:
    """Content of the gzip member at ``at`` and where it ends."""
    member, out = zlib.decompressobj(31), []
    while not member.eof:
        piece = data[at:at + _PIECE]
        if not piece:
            raise ValueError("the member does not end")
        out.append(member.decompress(piece))
        at += len(piece)
    return b"".join(out), at - len(member.unused_data)


def _record(data: bytes, at: int) -> tuple[dict, int]:
    """The record whose version line is at ``at``, checked, and where it ends."""
    if not _START.match(data, at) or data[at:at + 1] != b"W":
        raise ValueError("no version line")
    body = data.index(END, at) + len(END)
    lines = data[at:body].decode("utf-8").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines if x)}
    end = body + int(fields["content-length"])
    block = data[body:end]
    if data[end:end + len(END)] != END:
        raise ValueError("the record does not end where it says")
    known = fields.get("warc-block-digest")
    if known and known != f"sha256:{hashlib.sha256(block).hexdigest()}":
        raise ValueError("the digest differs")
    return fields | {"block": block}, end + len(END)


def salvage(data: bytes):
    """Yield (start, end, record) of a file's records, and (start, end, None) for every
    gap of bytes that holds none.

    Where a check fails, reading goes on at the next gzip member or version line
    that passes all checks.
    """
    view, at, lost = memoryview(data), 0, None
    while at < len(data):
        try:
            if view[at:at + 2] == b"\x1f\x8b":
                content, end = _inflate(view, at)
                found = [(at, end, r) for _, _, r in salvage(content)] if content else []
            else:
                one, end = _record(data, at)
                found = [(at, end, one)]
        except (ValueError, KeyError, zlib.error):
            lost = at if lost is None else lost
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if lost is not None:
            yield lost, at, None
            lost = None
        yield from found
        at = end
    if lost is not None:
        yield lost, len(data), None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in ``path``, gzipped by record or plain.

    ``file``, ``start`` and ``end`` say where a record is; ``type``, ``record_id``,
    ``refers_to``, ``url`` and ``payload_digest`` are its fields, ``payload_bytes`` the
    length of the full payload and ``payload`` its bytes, null for revisits.  A gap of
    bytes without a valid record is a row of type ``quarantined``.
    """
    def parse(batches):
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                rows = []
                for start, end, record in salvage(content):
                    if record is None:
                        rows.append((file, start, end, "quarantined") + (None,) * 6)
                        continue
                    kind = record.get("warc-type")
                    head, split, payload = record["block"].partition(END)
                    if not record.get("content-type", "").startswith("application/http"):
                        head, split, payload = b"", b"", record["block"]
                    said = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", head)
                    size = int(said[1]) if kind == "revisit" and said else len(payload)
                    digest = record.get("warc-payload-digest", "").removeprefix("sha256:") \
                        if kind == "revisit" else hashlib.sha256(payload).hexdigest()
                    rows.append((file, start, end, kind, record.get("warc-record-id"),
                                 record.get("warc-refers-to"), record.get("warc-target-uri"), digest, size,
                                 None if kind == "revisit" else payload))
                yield pd.DataFrame(rows, columns=["file", "start", "end", "type", "record_id", "refers_to",
                                                  "url", "payload_digest", "payload_bytes", "payload"]) \
                    .astype({"payload_bytes": "Int64"})

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(
        parse, "file string, start long, end long, type string, record_id string, refers_to string, "
               "url string, payload_digest string, payload_bytes long, payload binary")


def page_number(record_id) -> F.Column:
    """The page id in a record id that ``write_pages`` made; null if it has none."""
    return F.nullif(F.regexp_extract(record_id, f"<{PAGE}(-?[0-9]*)>", 1), F.lit("")).cast("long")
