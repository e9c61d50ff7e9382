"""Streaming jobs over a folder of archive files, with stops and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardstream import jobs
from cardstream.schemas import ENVELOPE
from cardstream.sources.feed import read_feed, table_path
from cardstream.streaming import jobs as streaming
from cardstream.streaming.runner import _in_slices, replay_in_arrival_order
from conftest import data_dir

T0 = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)


def _split_feed(spark, base, folder, parts):
    """Write the whole feed as ``parts`` files by offset range, with some rows in two files."""
    feed = read_feed(spark, table_path(base, "txn_feed"))
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        chunk = feed.where(f"pmod(msg_offset, {parts}) = {i} OR pmod(msg_offset, 97) = {i}")
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"chunk={i}"))


def test_landing_stream_survives_restarts(spark, scratch, monkeypatch):
    monkeypatch.setattr(streaming, "LANDED_BLOCK", 500)
    base = data_dir("sf0.001")
    staging = os.path.join(scratch, "staging")
    _split_feed(spark, base, staging, 3)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    out = os.path.join(scratch, "landing")
    files = sorted(
        os.path.join(root, f) for root, _, names in os.walk(staging) for f in names if f.endswith(".parquet")
    )
    # deliver the files one at a time, restarting the stream after each delivery
    for i, f in enumerate(files):
        os.link(f, os.path.join(inbox, f"part-{i}.parquet"))
        streaming.run_landing_stream(spark, inbox, folder=out, max_files_per_trigger=1)
    # a run with nothing new changes nothing
    streaming.run_landing_stream(spark, inbox, folder=out)
    landed = streaming.landed_table(spark, os.path.join(out, "transactions"))
    want = jobs.land_transactions(spark, base)
    assert landed.count() == landed.dropDuplicates(["msg_partition", "msg_offset"]).count()
    assert sorted(map(tuple, landed.collect())) == sorted(map(tuple, want.select(*landed.columns).collect()))


@pytest.mark.parametrize("bodies", [['{"ReqAmt":-1}', "[]"], ["[]", '{"ReqAmt":-1}']], ids=["good_first", "bad_first"])
def test_landing_stream_with_one_kind_of_message_in_its_first_batch(spark, scratch, bodies):
    for i, body in enumerate(bodies):
        spark.createDataFrame([("k", body, 0, i, T0)], ENVELOPE).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        _, landed, quarantine = streaming.run_landing_stream(spark, f"{scratch}/feed", folder=f"{scratch}/out")
        assert streaming.landed_table(spark, landed).count() == sum(b != "[]" for b in bodies[: i + 1])
    assert [r.reject_reason for r in spark.read.parquet(quarantine).collect()] == ["malformed"]


def test_landing_keeps_only_bad_bodies(spark, scratch):
    # made-up messages: a good one twice, one with null fields, and bad ones
    bodies = ['{"ClientPin":"A","ReqAmt":-1}', '{"Merchant":null}', None, "", '{"ReqAmt":"N/A"}']
    rows = [(None, body, 0, i, T0) for i, body in enumerate(bodies)]
    feed = spark.createDataFrame([*rows, rows[0], rows[3]], ENVELOPE)
    held = {r.msg_offset: r.msg_value for r in streaming.landing_rows(feed).collect()}
    assert held == {0: None, 1: None, 2: None, 3: "", 4: '{"ReqAmt":"N/A"}'}
    feed.write.parquet(f"{scratch}/feed")
    _, landed, quarantine = streaming.run_landing_stream(spark, f"{scratch}/feed", folder=f"{scratch}/out")
    assert sorted((r.msg_offset, r.client_pin, r.req_amt) for r in streaming.landed_table(spark, landed).collect()) == [(0, "A", -1.0), (1, None, None)]
    rejected = sorted((r.msg_offset, r.msg_value, r.reject_reason) for r in spark.read.parquet(quarantine).collect())
    assert rejected == [(2, None, "null_message"), (3, "", "malformed"), (4, '{"ReqAmt":"N/A"}', "malformed")]


def test_coupon_stream_equals_batch(spark):
    base = data_dir("sf0.001")
    stream = jobs.coupon_correlation_stream(spark, base)
    batch = jobs.coupon_correlation(spark, base)
    assert sorted(map(tuple, stream.select(*batch.columns).collect())) == sorted(map(tuple, batch.collect()))


def test_window_stream_drops_late_rows_and_publishes(spark, scratch):
    # made-up messages: the last one arrives hours after its window closed
    times = [0, 10, 7200, 7210, 14400, 5]
    rows = [("k", f'{{"ClientPin":"A","ReqAmt":-{i + 1},"Merchant":"E-Commerce"}}', 0, i, T0 + dt.timedelta(seconds=s)) for i, s in enumerate(times)]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{scratch}/feed")
    stream = replay_in_arrival_order(spark, f"{scratch}/feed", f"{scratch}/replay", slices=6, files=1)
    _, changelog = streaming.run_window_average_stream(spark, stream, f"{scratch}/out")
    got = {(r.txn_count, r.amt_sum) for r in streaming.latest_revisions(spark, changelog).collect()}
    assert got == {(2, -3.0), (2, -7.0), (1, -5.0)}
    assert spark.read.json(f"{scratch}/out/analytics").count() == spark.read.text(f"{scratch}/out/log").count() == spark.read.parquet(changelog).count()


def test_slices_of_a_large_archive_are_cut_without_a_shuffle(spark):
    # an archive too large for Spark to broadcast by itself
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        feed = spark.read.schema(ENVELOPE).parquet(f"{data_dir('sf0.001')}/txn_feed.parquet")
        plan = _in_slices(feed, 4)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_registered_window_stream_drops_late_rows(spark):
    base = data_dir("sf0.001")
    stream = {(r.pin_key, r.window_start): r.txn_count for r in jobs.ecommerce_window_average_stream(spark, base).collect()}
    counts = {(r.pin_key, r.window_start): r.txn_count for r in jobs.keyed_count_sum(spark, base).collect()}
    assert all(n <= counts[k] for k, n in stream.items())
    assert 0 < sum(stream.values()) < sum(counts.values())


def test_rewritten_file_is_read_again(spark, scratch):
    path = f"{scratch}/txn_feed.parquet"
    row = lambda i: pa.table({"msg_key": ["k"] * i, "msg_value": ['{"ReqAmt":-1}'] * i, "msg_partition": pa.array([0] * i, pa.int32()), "msg_offset": list(range(i)), "msg_ts": pa.array([T0] * i, pa.timestamp("us", "UTC"))})
    for n in (3, 5):
        pq.write_table(row(n), path)
        assert jobs.land_transactions_stream(spark, scratch).count() == n


def test_window_stream_over_many_batches_equals_batch_when_nothing_is_late(spark, scratch):
    from pyspark.sql import functions as F

    base = data_dir("sf0.001")
    feed = read_feed(spark, table_path(base, "txn_feed"))
    # files in record-time order, so no row arrives after its window closed
    inbox = os.path.join(scratch, "inbox")
    bounds = feed.agg(F.min("msg_ts"), F.max("msg_ts")).first()
    step = (bounds[1] - bounds[0]) / 4
    for i in range(4):
        lo, hi = bounds[0] + step * i, bounds[0] + step * (i + 1)
        cond = (F.col("msg_ts") >= F.lit(lo)) & ((F.col("msg_ts") < F.lit(hi)) if i < 3 else F.lit(True))
        feed.where(cond).coalesce(1).write.parquet(os.path.join(scratch, "staging", f"t{i}"))
        src = next(
            os.path.join(root, f)
            for root, _, names in os.walk(os.path.join(scratch, "staging", f"t{i}"))
            for f in names
            if f.endswith(".parquet")
        )
        os.makedirs(inbox, exist_ok=True)
        os.link(src, os.path.join(inbox, f"part-{i}.parquet"))
    _, changelog = streaming.run_window_average_stream(
        spark, inbox, folder=os.path.join(scratch, "avg"), max_files_per_trigger=1
    )
    assert spark.read.parquet(changelog).select("batch_id").distinct().count() >= 4
    stream = {(r.pin_key, r.window_start): (r.txn_count, round(r.amt_sum, 6)) for r in streaming.latest_revisions(spark, changelog).collect()}
    batch = {(r.pin_key, r.window_start): (r.txn_count, round(r.amt_sum, 6)) for r in jobs.keyed_count_sum(spark, base).collect()}
    assert stream == batch
