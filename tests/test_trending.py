"""Fading counts of typed texts against a plain count over collected rows. The
short requests are made up for the test."""

import datetime as dt

import pytest
from placeloom.streaming.trending import trending_texts, typed_texts_stream

DAY = dt.timedelta(days=1)


def _plain(requests):
    """Expected rows from (request_id, requested_at, text)."""
    newest = max(at for _, at, _ in requests)
    want = {}
    for _, at, text in set(requests):
        if text and newest - at < 7 * DAY:
            score, n, last = want.get(text, (0.0, 0, at))
            want[text] = (score + 0.5 ** ((newest - at) / DAY), n + 1, max(last, at))
    return want


def _check(spark, sink, requests):
    want = _plain(requests)
    got = {r.text: (r.score, r.requests, r.last_requested_at) for r in trending_texts(spark, sink).collect()}
    assert got.keys() == want.keys()
    for text, (score, *rest) in want.items():
        assert got[text][0] == pytest.approx(score) and list(got[text][1:]) == rest


def test_texts_fade_and_are_forgotten(spark, scratch):
    start = dt.datetime(2024, 3, 1, 12)
    parts = [
        [(1, start, "mill"), (2, start + DAY, "port"), (1, start, "mill")],
        # A late request, a repeated delivery, and a wordless request that tells how late it is.
        [(3, start + DAY / 2, "port"), (2, start + DAY, "port"), (4, start + 7 * DAY, None)],
        [(5, start - 3 * DAY, "mill"), (6, start + 8 * DAY, "hill"), (3, start + DAY / 2, "port")],
    ]
    seen = []
    for part in parts:
        spark.createDataFrame(part, "request_id long, requested_at timestamp, query_text string").coalesce(1).write.mode(
            "append").parquet(f"{scratch}/in")
        typed_texts_stream(spark, f"{scratch}/in", spark.read.parquet(f"{scratch}/in").schema, f"{scratch}/out", f"{scratch}/ckpt")
        seen += part
        _check(spark, f"{scratch}/out", seen)
    assert [r.text for r in trending_texts(spark, f"{scratch}/out").collect()] == ["hill"]


def test_no_requests(spark, scratch):
    none = spark.createDataFrame([], "request_id long, requested_at timestamp, query_text string")
    none.write.parquet(f"{scratch}/in")
    typed_texts_stream(spark, f"{scratch}/in", none.schema, f"{scratch}/out", f"{scratch}/ckpt")
    assert trending_texts(spark, f"{scratch}/out").isEmpty()
