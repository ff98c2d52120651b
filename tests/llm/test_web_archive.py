"""Archived pages come back byte by byte, from pages made up for the test."""

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from obsrelay.llm.web_archive import read_archive, restore_records, write_archive
from obsrelay.session import run_path

PAGES = "page_id long, url string, html string, address string, uses int"


def pages_made_up():
    same = "<p>copied</p>" * 20
    rows = [(i, f"http://site/{i}", same) for i in range(40, 0, -1)]
    rows += [(50 + i, f"http://site/é {i}\r\nX: y", f"<p>Grüße {i}</p>") for i in range(9)]
    rows += [(70, None, None), (71, "http://site/empty", ""), (72, "http://site/long", "x" * 2_000_000)]
    # Repeated rows, and rows without an id.
    return rows + [(1, "http://site/1", same), (None, "u", same), (None, "u", "alone"), (None, "v", "alone")]


@pytest.mark.parametrize("least", [0, 100])
def test_records_and_payloads_come_back(spark, least):
    rows = pages_made_up()
    path = run_path(spark, "test-archive")
    write_archive(spark.createDataFrame([(*r, "x", 1) for r in rows], PAGES).repartition(4), path, least)
    assert spark.read.parquet(f"{path}/payloads").count() == len({html or "" for *_, html in rows})

    firsts = {}
    for page_id, _, html in rows:
        if page_id is not None:
            firsts[html or ""] = min(firsts.get(html or "", page_id), page_id)
    want = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first = firsts.get(html or "")
        revisit = len(payload) >= least and first != page_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((page_id, len(payload), digest, "revisit" if revisit else "response", first if revisit else None))
    got = read_archive(spark, path)
    assert sorted((tuple(r)[:5] for r in got.collect()), key=repr) == sorted(want, key=repr)

    texts = {(page_id, url): (html or "").encode() for page_id, url, html in rows if page_id is not None}
    urls = {page_id: url for page_id, url in texts}
    restored = restore_records(spark, path).collect()
    assert len(restored) == len(rows)
    for page_id, record in restored:
        warc, http, rest = bytes(record).split(b"\r\n\r\n", 2)
        fields = dict(line.split(b": ", 1) for line in warc.split(b"\r\n")[1:])
        assert int(fields[b"Content-Length"]) == len(http) + 4 + len(rest) - 4
        assert rest.endswith(b"\r\n\r\n")
        if page_id is not None:
            payload = texts[page_id, urls[page_id]]
            assert rest[:-4] == (payload if fields[b"WARC-Type"] == b"response" else b"")
            assert (b"WARC-Target-URI" in fields) == (urls[page_id] is not None)


def test_a_damaged_payload_is_noticed(spark):
    path = run_path(spark, "test-archive")
    write_archive(spark.createDataFrame([(1, "u", "text", "x", 1)], PAGES), path)
    damaged = f"{path}-damaged"
    spark.read.parquet(f"{path}/payloads").withColumn("payload", F.lit("other").cast("binary")).write.parquet(f"{damaged}/payloads")
    spark.read.parquet(f"{path}/records").write.parquet(f"{damaged}/records")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, damaged).collect()


def test_no_pages(spark):
    path = run_path(spark, "test-archive")
    write_archive(spark.createDataFrame([], PAGES), path)
    assert read_archive(spark, path).count() == restore_records(spark, path).count() == 0
