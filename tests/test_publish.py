"""The continuous run that publishes both topics, however the messages fall into batches."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.errors import StreamingQueryException

from cardstream import jobs
from cardstream.operators import transactions
from cardstream.schemas import ENVELOPE
from cardstream.streaming import publish
from cardstream.streaming.publish import published, run_publish_stream
from cardstream.streaming.runner import growing_archive
from conftest import data_dir

T0 = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)


def _message(offset, seconds, merchant, amount=-1, partition=0, pin="A"):
    return "k", f'{{"ClientPin":"{pin}","ReqAmt":{amount},"Merchant":"{merchant}"}}', partition, offset, T0 + dt.timedelta(seconds=seconds)


def _run(spark, batches, folder, **options):
    """One run for each batch, so that each follows a stop."""
    for rows in batches:
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(f"{folder}/feed")
        run_publish_stream(spark, f"{folder}/feed", f"{folder}/out", **options)
    return published(spark, f"{folder}/out").collect()


# made-up messages: two copies, a late row, pairs whose cafe visits arrive days later, and a second partition that starts last
MESSAGES = [
    _message(0, 0, "E-Commerce", -4),
    _message(1, 5, "E-Commerce", -2),
    _message(1, 5, "E-Commerce", -2),
    _message(2, 100, "Supermarkets"),
    _message(3, 900, "E-Commerce", -8),
    _message(4, 6, "E-Commerce", -100),
    ("k", "[]", 0, 5, T0),
    _message(6, 4 * 86400, "E-Commerce", -16),
    _message(7, 2800, "Cafe&Restaraunt"),
    _message(8, 2801, "Cafe&Restaraunt"),
    _message(0, 7, "E-Commerce", -6, partition=1),
    _message(1, 2800, "Cafe&Restaraunt", partition=1),
]


@pytest.mark.parametrize("cuts", [[], [2, 5, 8, 10]], ids=["one_batch", "five"])
def test_batches_and_stops_change_nothing(spark, scratch, monkeypatch, cuts):
    monkeypatch.setattr(publish, "MERGED_BATCHES", 2)
    batches = [MESSAGES[i:j] for i, j in zip([0, *cuts], [*cuts, len(MESSAGES)], strict=True)]
    got = _run(spark, batches, scratch)
    averages = {(r.window_start.timestamp() - T0.timestamp(), r.avg_req_amt) for r in got if r.topic == "analytics"}
    assert averages == {(0, -4.0), (900, -8.0), (4 * 86400, -16.0)}
    pairs = sorted((r.supermarket_offset, r.cafe_partition, r.cafe_offset, r.msg_key, r.client_pin) for r in got if r.topic == "coupons")
    assert pairs == [(2, 0, 7, "A", "xxxxxx"), (2, 1, 1, "A", "xxxxxx")]
    if cuts:
        # the fifth batch opens one folder instead of four, which holds each window once
        assert publish._Tables(spark, f"{scratch}/out", 4)._folders("averages", 0, 4) == [f"{scratch}/out/merged/averages/batches=0-4"]
        assert spark.read.parquet(f"{scratch}/out/merged/averages/batches=0-4").count() == 3
    assert [r.reject_reason for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()] == ["malformed"]
    lines = spark.read.text(f"{scratch}/out/log").count()
    assert lines == spark.read.json(f"{scratch}/out/topics/analytics").count() + 2


def test_a_bad_message_stops_the_run_before_it_publishes(spark, scratch):
    with pytest.raises(StreamingQueryException, match="0/5 rejected: malformed"):
        _run(spark, [MESSAGES[:3], MESSAGES[3:]], scratch, on_invalid="fail")
    assert {r.avg_req_amt for r in published(spark, f"{scratch}/out").collect()} == {-3.0}


def test_a_batch_is_decoded_once(spark, scratch, monkeypatch):
    parse, parsed = transactions.parse_members, []
    monkeypatch.setattr(transactions, "parse_members", lambda value: parsed.append(1) or parse(value))
    # made-up messages, some of them odd: no body, no pin, no merchant, no amount, a category written with an escape, a copy
    bodies = [
        None,
        '{"ReqAmt":-1,"Merchant":"E-Commerce"}',
        '{"ClientPin":"A","ReqAmt":-1}',
        '{"ClientPin":"A","Merchant":"Supermarkets"}',
        '{"ClientPin":"A","ReqAmt":-3,"Merchant":"\\u0045-Commerce"}',
        '{"ClientPin":"A","ReqAmt":0,"Merchant":"Supermarkets"}',
        '{"CLIENTPIN":"A","REQAMT":"-2","MERCHANT":"Cafe&Restaraunt"}',
        '{"Merchant":"E-Commerce","ReqAmt":5}',
    ]
    rows = [(None, body, 0, i, T0) for i, body in enumerate(bodies)]
    got = _run(spark, [[*rows, rows[1]]], scratch)
    assert len(parsed) == 1
    assert [r.avg_req_amt for r in got if r.topic == "analytics"] == [-3.0]
    assert [(r.supermarket_offset, r.cafe_offset, r.cafe_req_amt) for r in got if r.topic == "coupons"] == [(5, 6, -2.0)]
    rejected = {r.msg_offset: (r.msg_value, r.reject_reason) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert rejected == dict(enumerate(zip(bodies, ["null_message", "null_pin", "null_merchant", "null_amount"])))


def test_topics_equal_the_batch_jobs(spark):
    base = data_dir("sf0.001")
    got = jobs.publish_topics_stream(spark, base).collect()
    want = {(r.pin_key, r.window_start): r.avg_req_amt for r in jobs.ecommerce_window_average(spark, base).collect()}
    averages = {(r.msg_key, r.window_start): r.avg_req_amt for r in got if r.topic == "analytics"}
    assert averages == pytest.approx(want)
    pairs = jobs.coupon_correlation(spark, base)
    columns = [c for c in pairs.columns if c != "pin_key"]
    assert sorted(str([r.msg_key, *[r[c] for c in columns]]) for r in got if r.topic == "coupons") == sorted(str([r.pin_key, *[r[c] for c in columns]]) for r in pairs.collect())


def test_the_run_copies_little(spark, scratch):
    """Archives arrive in slices that keep their order, without a shuffle, and a log of like lines takes a fraction of its length."""
    # made-up messages
    rows = [_message(i, i, "E-Commerce", pin=f"{i:05}") for i in range(4000)]
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(f"{scratch}/feed")
    for i, arrived in enumerate(growing_archive(spark, f"{scratch}/feed", f"{scratch}/replay", slices=2)):
        stored = spark.read.parquet(f"{scratch}/replay/slice-{i:03}").collect()
        assert [r.msg_offset for r in stored] == list(range(2000 * i, 2000 * i + 2000))
        run_publish_stream(spark, arrived, f"{scratch}/out")
    assert published(spark, f"{scratch}/out").count() == 4000
    length = sum(len(r.value) + 1 for r in spark.read.text(f"{scratch}/out/log").collect())
    assert sum(map(os.path.getsize, glob.glob(f"{scratch}/out/log/*/part-*"))) < length / 4
