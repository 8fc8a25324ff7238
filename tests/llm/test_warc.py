"""Pages written to archives and read back; damaged archives are made up here."""

import base64
import hashlib
import tempfile

import pytest
import zstandard as zstd
from pyspark.sql import functions as F

from tillroll.llm import warc

SCHEMA = "page_id bigint, url string, html string, payload string, refers_to string, key string"


def made_pages():
    body = "<p>words of a made-up page</p>"
    htmls = [None, "", body, body, "é 日本 \r\n\r\n WARC/1.1\r\n", warc.SEPARATOR * 3, "x" * 3_000_000, *[f"<b>{i}</b>{body * (i % 9)}" for i in range(300)], body, ""]
    urls = [None, "", "http://a.example/ä b\r\nX: y"]
    return {i: (urls[i % 3], html) for i, html in enumerate(htmls)}


def test_pages_come_back_from_archives(spark):
    pages = made_pages()
    rows = [(i, url, html, "a", "b", "c") for i, (url, html) in pages.items()]
    path = tempfile.mkdtemp(prefix="tillroll-warc-") + "/archives"
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), path)
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert found.keys() == pages.keys()
    first = {}
    for i, (url, html) in sorted(pages.items()):
        payload = (html or "").encode()
        original = first.setdefault(payload, i)
        r = found[i]
        assert (r.record_type, r.refers_to) == (("response", None) if original == i else ("revisit", original))
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload == (payload if original == i else None)
        assert r.url == (url and "http://a.example/%C3%A4%20b%0D%0AX:%20y")


def test_small_payloads_can_stay_whole(spark):
    pages = spark.createDataFrame([(1, None, "ab"), (2, None, "ab"), (3, None, "abc"), (4, None, "abc"), (4, None, "abc")], "page_id bigint, url string, html string")
    found = warc.with_originals(pages, least_bytes=3).select("page_id", "refers_to").collect()
    assert sorted((r.page_id, r.refers_to or 0) for r in found) == [(1, 0), (2, 0), (3, 0), (4, 3), (4, 3)]


def test_no_pages_give_no_records(spark):
    path = tempfile.mkdtemp(prefix="tillroll-warc-") + "/archives"
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


def records(count=50):
    return [warc.page_record(i, None, f"page {i} ".encode() * 40, None, "2024-01-01T00:00:00Z") for i in range(count)]


def test_archives_of_other_writers():
    """A compressed dictionary, frames without a stated length or checksum, and
    an archive without a dictionary."""
    dictionary = zstd.train_dictionary(4096, records(400), k=64, d=8)
    packed = zstd.ZstdCompressor().compress(dictionary.as_bytes())
    start = warc.DICTIONARY_MAGIC.to_bytes(4, "little") + len(packed).to_bytes(4, "little") + packed
    plain = zstd.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_checksum=False)
    assert list(warc.archive_records(memoryview(start + b"".join(map(plain.compress, records()))))) == records()
    assert list(warc.archive_records(memoryview(b"".join(map(zstd.compress, records()))))) == records()
    assert list(warc.archive_records(memoryview(b""))) == []


def test_damaged_archives_fail():
    whole = b"".join(warc.archive_frames(iter(records(400))))
    assert list(warc.archive_records(memoryview(whole))) == records(400)
    for damaged in (whole[:-5], whole[:1000], whole[:40_000], whole + b"junk and more of it", b"\0" * 20):
        with pytest.raises(warc.DamagedArchive):
            list(warc.archive_records(memoryview(damaged)))
    good = records(1)[0]
    assert warc.read_record(good)[0] == 0
    for damaged in (good[:-4], good[:-10] + good[-9:], good.replace(b"page 0", b"page 1", 1), good.replace(b"WARC-Date", b"WARC-Data"), good.replace(b"WARC/1.1", b"HTTP/1.1", 1)):
        with pytest.raises(warc.DamagedArchive):
            warc.read_record(damaged)
