import gzip
import hashlib
import os

from pyspark.sql import functions as F

from ledgerlens.llm.warc import page_number, read_archives, salvage, write_pages

BIG = "<p>" + "x" * 200
PAGES = [(3, "http://a", BIG), (1, "http://b c", BIG), (2, None, "<p>"), (4, "u", "<p>"), (5, "u", None), (6, "u", ""),
         (7, "u", "line\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" + "é😀\0" * 50), (None, "u", BIG), (8, "u", BIG + "\n"),
         (9, "u", "long " * 100_000), (1, "http://b c", BIG)]


def write(spark, path, pages=PAGES):
    write_pages(spark.createDataFrame([(*p, "x", 1) for p in pages],
                                      "page_id long, url string, html string, digest string, n int"), path)


def test_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "archive")
    write(spark, path)
    rows = read_archives(spark, path).select("*", page_number(F.col("record_id")).alias("page"),
                                             page_number(F.col("refers_to")).alias("first")).collect()
    want = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        first = 1 if html == BIG and page not in (1, None) else None
        want.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if first else "response", first))
    got = [(r["page"], r["payload_bytes"], r["payload_digest"], r["type"], r["first"]) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {r["payload"].decode() for r in rows if r["payload"]} == {p[2] for p in PAGES if p[2]}


def test_empty_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "archive")
    write(spark, path, [])
    assert read_archives(spark, path).count() == 0


def record(n, text="payload"):
    block = f"{text} {n}".encode()
    return (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{n}>\r\nContent-Length: {len(block)}\r\n"
            f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}\r\n\r\n").encode() + block + b"\r\n\r\n"


def ids(data):
    return [r["warc-record-id"][10:-1] if r else (start, end) for start, end, r in salvage(data)]


def test_salvage_after_damage():
    """The archives are damaged on purpose."""
    for pack in (bytes, gzip.compress):
        parts = [pack(record(n)) for n in range(5)]
        ends = [sum(map(len, parts[:i])) for i in range(6)]
        assert ids(b"".join(parts)) == list("01234")
        hurt = bytearray(b"".join(parts))
        hurt[ends[2] + len(parts[2]) // 2 + 20] ^= 255
        assert ids(bytes(hurt)) == ["0", "1", (ends[2], ends[3]), "3", "4"]
        cut = b"".join(parts)[:-9]
        assert ids(cut) == ["0", "1", "2", "3", (ends[4], len(cut))]
        assert ids(b"junk" + b"".join(parts)) == [(0, 4), *"01234"]
    assert ids(record(1) + gzip.compress(record(2)) + b"?" + record(3)) == ["1", "2", (len(record(1)) + len(gzip.compress(record(2))), len(record(1)) + len(gzip.compress(record(2))) + 1), "3"]
    assert ids(b"") == []
