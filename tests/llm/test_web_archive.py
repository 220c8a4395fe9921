"""Archives read back, and merged runs against a plain sort."""

import base64
import hashlib
import random
from datetime import datetime

from pyspark.sql import functions as F

from larder.llm.web_archive import archived_pages, capture_index, merge_runs

SCHEMA = "page_id long, url string, html string, captured timestamp, digest string"


def test_pages_come_back(spark, tmp_path):
    """Made-up pages with equal, empty, missing and record-like payloads."""
    texts = [None, "", "<p>é</p>", "<p>é</p>", "<p>é</p>", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "x" * 99999]
    urls = ["http://b.org/", None, "https://www.a.com/x?q=1", "bad\r\nurl: [", "http://[", "http://a.com/x", ""]
    rows = [(i, u, t, datetime(2020, 1, 1 + i % 3), "own") for i, (t, u) in enumerate(zip(texts, urls))]
    folder = str(tmp_path / "archives")
    got = {r.page_id: r for r in archived_pages(spark.createDataFrame(rows, SCHEMA), folder).collect()}
    for i, text in enumerate(texts):
        payload = (text or "").encode()
        last = max(j for j, t in enumerate(texts) if (t or "") == (text or ""))
        assert got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == last else ("revisit", last))
    order = [(r.url_key, r.captured, r.page_id) for r in capture_index(spark, folder, 3).collect()]
    assert order == sorted(order) and len(order) == len(rows)


def test_addresses_stay_apart_and_times_are_utc(spark, tmp_path):
    rows = [(1, "http://a.org/x y", "a", datetime(2020, 1, 1, 12), ""), (2, "http://a.org/x_y\t\x01", "b", datetime(2020, 1, 1, 12), "")]
    pages = spark.createDataFrame(rows, SCHEMA).withColumn("captured", F.timestamp_seconds(F.lit(1_577_880_000)))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        archived_pages(pages, str(tmp_path / "archives")).count()
        index = capture_index(spark, str(tmp_path / "archives"), 1).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {r.captured for r in index} == {"2020-01-01T12:00:00Z"}
    assert len({r.url_key for r in index}) == 2 and any("x%20y" in r.url_key for r in index)


def test_no_pages(spark, tmp_path):
    assert archived_pages(spark.createDataFrame([], SCHEMA), str(tmp_path / "none")).count() == 0


def test_loser_tree_sorts():
    rng = random.Random(2)
    for runs in (0, 1, 2, 3, 7, 8, 20):
        parts = [sorted((rng.randint(0, 30),) for _ in range(rng.randint(0, 40))) for _ in range(runs)]
        assert list(merge_runs(parts)) == sorted(sum(parts, []))
