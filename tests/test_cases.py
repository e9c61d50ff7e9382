"""Hand-worked cases on small feeds that each test builds.

All pins, amounts and bodies below are made up for the tests.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import json
import os

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from cardstream import runs
from cardstream.functions.event_time import payload_timestamp
from cardstream.operators import transactions as tx
from cardstream.operators.scan import running_max
from cardstream.plans import coupons, window_average
from cardstream.schemas import COUPON_LEDGER, ENVELOPE
from cardstream.sinks import topics

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def ts(ms: int) -> dt.datetime:
    return T0 + dt.timedelta(milliseconds=ms)


def body(pin, amt, merchant, utime="2024-01-01 00:00:00"):
    return json.dumps({"ClientPin": pin, "ReqAmt": amt, "Merchant": merchant, "UTime": utime})


def feed_of(spark, rows, partition=0):
    """rows: (ms, pin, amount, merchant); offsets follow the list order."""
    data = [(r[1], body(*r[1:]), partition, i, ts(r[0])) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, ENVELOPE)


def test_window_edges_zero_credit_case_and_null_key(spark):
    feed = feed_of(
        spark,
        [
            (0, "A", -10, "E-Commerce"),
            (19999, "A", -30, "E-Commerce"),
            (20000, "A", -5, "E-Commerce"),
            (21000, "A", 0, "E-Commerce"),
            (22000, "A", 100, "E-Commerce"),
            (23000, "A", -7, "e-commerce"),
            (24000, "B", -8, "E-Commerce"),
            (25000, None, -9, "E-Commerce"),
        ],
    )
    got = {
        (r.pin_key, int((r.window_start - T0.replace(tzinfo=None)).total_seconds() * 1000)): (
            r.txn_count,
            r.amt_sum,
            r.avg_req_amt,
            r.client_pin,
        )
        for r in window_average.window_average(feed).collect()
    }
    assert got == {
        ("A", 0): (2, -40.0, -20.0, "xxxxxx"),
        ("A", 20000): (2, -5.0, -2.5, "xxxxxx"),
        ("B", 20000): (1, -8.0, -8.0, "xxxxxx"),
    }
    revisions = window_average.changelog(feed).orderBy("msg_offset").collect()
    assert [(r.pin_key, r.avg_req_amt) for r in revisions] == [
        ("A", -10.0),
        ("A", -20.0),
        ("A", -5.0),
        ("A", -2.5),
        ("B", -8.0),
    ]


def test_coupon_bounds_order_and_many_to_many(spark):
    rows = [
        (3600000, "A", -100, "Supermarkets"),
        (900000, "A", -1, "Cafe&Restaraunt"),
        (899999, "A", -2, "Cafe&Restaraunt"),
        (6300000, "A", -3, "Cafe&Restaraunt"),
        (6300001, "A", -4, "Cafe&Restaraunt"),
        (3600000, "B", -5, "Cafe&Restaraunt"),
        (3600000, "A", 6, "Cafe&Restaraunt"),
        (3600000, "A", -7, "Cafe&Restaurant"),
        (6000000, "A", -200, "Supermarkets"),
    ]
    pairs = coupons.coupon_correlation(feed_of(spark, rows)).collect()
    got = sorted((r.supermarket_offset + 1, r.cafe_offset + 1) for r in pairs)
    assert got == [(1, 2), (1, 4), (9, 4), (9, 5)]
    assert {r.client_pin for r in pairs} == {"xxxxxx"} and {r.pin_key for r in pairs} == {"A"}


def test_late_rows_per_partition_in_offset_order(spark):
    rows = [
        (0, "A", -10, "E-Commerce"),
        (19999, "A", -30, "E-Commerce"),
        (899999, "B", -1, "E-Commerce"),
        (899999, "B", -1, "E-Commerce"),
        (1000, "A", -50, "E-Commerce"),
        (900000, "C", -1, "E-Commerce"),
        (2000, "A", -70, "E-Commerce"),
        (3000, "A", -90, "E-Commerce"),
    ]
    feed = feed_of(spark, rows)
    late = sorted(r.msg_offset for r in window_average.late_rows(feed).collect())
    assert late == [6, 7]
    a = [r for r in window_average.window_average(feed).collect() if r.pin_key == "A"]
    assert [(r.txn_count, r.avg_req_amt) for r in a] == [(3, -30.0)]


def test_decoding_rules(spark):
    cases = [
        ('{"ReqAmt":-1.5}', "ok", -1.5),
        ('{"REQAMT":-1.5}', "ok", -1.5),
        ('{"ReqAmt":-1.5,"extra":{"a":[1]}}', "ok", -1.5),
        ('{"ReqAmt":"-2"}', "ok", -2.0),
        ('{"ReqAmt":-1,"REQAMT":-3}', "ok", -3.0),
        ('{"REQAMT":-2,"ReqAmt":null}', "ok", None),
        ('{"reqamt":-1}', "ok", None),
        ("{}", "ok", None),
        (' \n{"ReqAmt":-4}\n', "ok", -4.0),
        ('{"ReqAmt":-0.0}', "ok", -0.0),
        ('{"ReqAmt":"abc"}', "error", None),
        ('{"REQAMT":"N/A","ReqAmt":-1}', "error", None),
        ('[{"ReqAmt":-1}]', "error", None),
        ("{'ReqAmt':-1}", "error", None),
        ("{bad", "error", None),
        ('{"ReqAmt":NaN}', "error", None),
        ("", "error", None),
        (None, "null", None),
        # repeated members: the last one counts, but every amount has to be a number
        ('{"ReqAmt":-1,"ReqAmt":-2}', "ok", -2.0),
        ('{"ReqAmt":-1,"REQAMT":-2,"ReqAmt":-3}', "ok", -3.0),
        ('{"ReqAmt":-2,"ReqAmt":"x"}', "error", None),
        ('{"ReqAmt":"x","ReqAmt":-2}', "error", None),
        # what follows a complete object is ignored
        ('{"ReqAmt":-1}{"ReqAmt":-2}', "ok", -1.0),
        ('{"ReqAmt":-1} junk', "ok", -1.0),
        ('{"ReqAmt":-1', "error", None),
        # texts that only some number parsers accept
        *[(f'{{"ReqAmt":"{text}"}}', "error", None) for text in ("NaN", "Infinity", "12f", "12.5d", "0x1p3", "")],
        ('{"ReqAmt":" -1.5e1 "}', "ok", -15.0),
    ]
    data = [("k", v, 0, i, ts(i)) for i, (v, _, _) in enumerate(cases)]
    got = {r.msg_offset: r for r in tx.decode(spark.createDataFrame(data, ENVELOPE)).collect()}
    for i, (v, status, amt) in enumerate(cases):
        assert got[i].status == status, v
        assert got[i].req_amt == amt, v
    assert str(got[9].req_amt) == "-0.0"


def test_field_spellings_and_escapes(spark):
    values = [
        '{"CLIENTPIN":"p1","ClientPin":"p2","UTIME":null}',
        '{"ClientPin":"Caf\\u00e9","Merchant":" E-Commerce "}',
    ]
    data = [("k", v, 0, i, ts(i)) for i, v in enumerate(values)]
    feed = spark.createDataFrame(data, ENVELOPE)
    names = {r.msg_offset: r for r in tx.field_spellings(feed).collect()}
    assert (names[0].pin_name, names[0].utime_name, names[0].amt_name) == ("ClientPin", "UTIME", None)
    decoded = {r.msg_offset: r for r in tx.decode(feed).collect()}
    assert decoded[0].client_pin == "p2" and decoded[0].utime is None
    assert decoded[1].client_pin == "Café" and decoded[1].merchant == " E-Commerce "


def test_payload_time_forms(spark):
    cases = [
        ("2024-01-01 10:00:00", dt.datetime(2024, 1, 1, 10)),
        ("2024-1-1 1:2:3", dt.datetime(2024, 1, 1, 1, 2, 3)),
        ("2024-01-01 10:00:00.123456789", dt.datetime(2024, 1, 1, 10, 0, 0, 123000)),
        ("2026-3-2 9:5:7.123456", dt.datetime(2026, 3, 2, 9, 5, 7, 123000)),
        ("2024-01-01T10:00:00", None),
        ("2024-01-01", None),
        ("2024-02-30 00:00:00", None),
        ("2024-01-01 25:00:00", None),
        (" 2024-01-01 10:00:00", None),
        ("2024-01-01 10:00:00\n", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "u string").select(payload_timestamp(F.col("u")).alias("p"))
    assert [r.p for r in df.collect()] == [w for _, w in cases]


def test_log_text_and_messages(spark):
    df = spark.createDataFrame(
        [("A", "xxxxxx", -20.0), ("B", "xxxxxx", 1e7), ("C", "xxxxxx", -0.0)],
        "pin_key string, client_pin string, avg_req_amt double",
    )
    lines = [r.line for r in topics.average_log(df).collect()]
    assert lines == [
        '[aggregated KStream]: A, {"CLIENTPIN":"xxxxxx","AVGREQAMT":-20.0}',
        '[aggregated KStream]: B, {"CLIENTPIN":"xxxxxx","AVGREQAMT":1.0E7}',
        '[aggregated KStream]: C, {"CLIENTPIN":"xxxxxx","AVGREQAMT":-0.0}',
    ]
    msgs = topics.average_messages(df).collect()
    assert json.loads(msgs[0].msg_value) == {"ClientPin": "xxxxxx", "AvgReqAmt": -20.0}
    txn = spark.createDataFrame(
        [(0, 0, None, -12.5, "Café", None)],
        "msg_partition int, msg_offset long, client_pin string, req_amt double, merchant string, utime string",
    )
    assert topics.transaction_log_lines(txn).first().line == (
        '{"CLIENTPIN":"null","REQAMT":-12.5,"MERCHANT":"Café","UTIME":"null"}'
    )
    encoded = json.loads(topics.transaction_messages(txn).first().msg_value)
    assert encoded == {"ClientPin": None, "ReqAmt": -12.5, "Merchant": "Café", "UTime": None}


def test_branches_are_disjoint_and_mask_hides_pin(spark):
    rows = [(i * 1000, f"P{i % 3}", -1, m) for i, m in enumerate(["Supermarkets", "Cafe&Restaraunt", "Cafe&Restaurant", None, "SUPERMARKETS"])]
    feed = feed_of(spark, rows)
    routed = tx.branch_first_match(tx.mask_client_pin(tx.decoded_ok(feed)))
    got = {r.msg_offset: (r.branch, r.client_pin, r.pin_key) for r in routed.collect()}
    assert got == {0: ("supermarket", "xxxxxx", "P0"), 1: ("cafe", "xxxxxx", "P1")}


def test_block_scan_matches_a_plain_window(spark):
    # made-up record times that go back and forth, in three partitions
    data = [
        ("k", "{}", p, o, ts(((o * 7919) % 1000) * 1000 + p))
        for p in range(3)
        for o in range(60)
    ]
    df = spark.createDataFrame(data + data[:10], ENVELOPE)
    w = Window.partitionBy("msg_partition").orderBy("msg_offset")
    want = df.dropDuplicates(["msg_partition", "msg_offset"]).withColumns(
        {
            "inc": F.max("msg_ts").over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "exc": F.max("msg_ts").over(w.rowsBetween(Window.unboundedPreceding, -1)),
        }
    )
    want = {(r.msg_partition, r.msg_offset): (r.inc, r.exc) for r in want.collect()}
    for block in (1, 7, 1 << 20):
        inc = running_max(df, "msg_ts", "inc", block_size=block, distinct=True)
        both = running_max(inc, "msg_ts", "exc", inclusive=False, block_size=block)
        got = {(r.msg_partition, r.msg_offset): (r.inc, r.exc) for r in both.collect()}
        assert got == want, block


def test_fail_mode_raises_and_quarantine_sets_aside(spark, scratch):
    rows = [("A", body("A", -1, "E-Commerce"), 0, 0, ts(0)), ("A", "{bad", 0, 1, ts(1)), (None, None, 0, 2, ts(2))]
    path = os.path.join(scratch, "feed")
    spark.createDataFrame(rows, ENVELOPE).write.parquet(path)
    with pytest.raises(tx.RejectedMessageError):
        runs.run_window_average(spark, path, os.path.join(scratch, "fail"), on_invalid="fail")
    out = runs.run_window_average(spark, path, os.path.join(scratch, "ok"), on_invalid="quarantine")
    q = {r.msg_offset: r.reject_reason for r in spark.read.parquet(out["quarantine"]).collect()}
    assert q == {1: "malformed", 2: "null_message"}
    assert spark.read.parquet(out["averages"]).count() == 1
    assert spark.read.text(out["log"]).first().value.startswith("[aggregated KStream]: A, ")
    assert json.loads(spark.read.json(out["analytics"]).first().msg_value)["ClientPin"] == "xxxxxx"


def test_resume_runs_are_idempotent(spark, scratch):
    rows = [(0, "A", -10, "E-Commerce"), (1000, "A", -20, "E-Commerce"), (2000, "B", -5, "E-Commerce")]
    feed_path = os.path.join(scratch, "feed")
    feed_of(spark, rows).write.parquet(feed_path)
    commits_path = os.path.join(scratch, "commits")
    spark.createDataFrame(
        [("window-avg-app", 0, 1, ts(5000), None)],
        "group_id string, msg_partition int, next_offset long, commit_ts timestamp, commit_meta string",
    ).write.parquet(commits_path)
    totals_path = os.path.join(scratch, "totals")
    spark.createDataFrame(
        [("A", ts(0), ts(20000), 1, -10.0, "xxxxxx", ts(4000))],
        "client_pin string, window_start timestamp, window_end timestamp, txn_count long, amt_sum double, "
        "masked_pin string, updated_ts timestamp",
    ).write.parquet(totals_path)
    merged = {(r.pin_key, r.txn_count, r.amt_sum) for r in runs.run_resume_window_totals(
        spark, feed_path, commits_path, totals_path, run_ts=ts(10000)).collect()}
    assert merged == {("A", 2, -30.0), ("B", 1, -5.0)}
    n_totals, n_commits = spark.read.parquet(totals_path).count(), spark.read.parquet(commits_path).count()
    again = {(r.pin_key, r.txn_count, r.amt_sum) for r in runs.run_resume_window_totals(
        spark, feed_path, commits_path, totals_path, run_ts=ts(20000)).collect()}
    assert again == merged
    assert spark.read.parquet(totals_path).count() == n_totals
    assert spark.read.parquet(commits_path).count() == n_commits


@pytest.mark.parametrize("writes_done", range(7))
def test_resume_run_stopped_between_writes(spark, scratch, monkeypatch, writes_done):
    """Wherever a run stops, the next one leaves the totals of an undisturbed run."""
    feed_path, commits_path, totals_path = (os.path.join(scratch, n) for n in ("feed", "commits", "totals"))
    feed_of(spark, [(0, "A", -10, "E-Commerce"), (1000, "A", -20, "E-Commerce"), (2000, "B", -5, "E-Commerce")]).write.parquet(feed_path)
    # partition 3 has a commit ahead of the stored feed, which must stay
    spark.createDataFrame(
        [("window-avg-app", 0, 1, ts(5000), None), ("window-avg-app", 3, 10, ts(5000), None)],
        "group_id string, msg_partition int, next_offset long, commit_ts timestamp, commit_meta string",
    ).write.parquet(commits_path)
    spark.createDataFrame(
        [("A", ts(0), ts(20000), 1, -10.0, "xxxxxx", ts(4000))],
        "client_pin string, window_start timestamp, window_end timestamp, txn_count long, amt_sum double, "
        "masked_pin string, updated_ts timestamp",
    ).write.parquet(totals_path)
    write, left = DataFrameWriter.parquet, [writes_done]

    def stopping(self, path, *args, **kwargs):
        if not left[0]:
            raise KeyboardInterrupt
        left[0] -= 1
        return write(self, path, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(DataFrameWriter, "parquet", stopping)
        with contextlib.suppress(KeyboardInterrupt):
            runs.run_resume_window_totals(spark, feed_path, commits_path, totals_path, run_ts=ts(10000))
    got = runs.run_resume_window_totals(spark, feed_path, commits_path, totals_path, run_ts=ts(20000)).collect()
    assert {(r.pin_key, r.txn_count, r.amt_sum) for r in got} == {("A", 2, -30.0), ("B", 1, -5.0)}
    commits = spark.read.parquet(commits_path).where("commit_ts > timestamp_millis(1704067205000)").collect()
    assert [(c.msg_partition, c.next_offset) for c in commits] == [(0, 3)]
    assert spark.read.parquet(totals_path).count() == 3


def test_payload_time_run_quarantines_bad_time_text(spark, scratch):
    rows = [
        ("A", body("A", -1, "E-Commerce", "2024-01-01 00:00:01"), 0, 0, ts(0)),
        ("A", body("A", -2, "E-Commerce", "2024-01-01T00:00:02"), 0, 1, ts(1)),
        ("A", body("A", -3, "E-Commerce", None), 0, 2, ts(2)),
    ]
    path = os.path.join(scratch, "feed")
    spark.createDataFrame(rows, ENVELOPE).write.parquet(path)
    out = runs.run_window_average(spark, path, os.path.join(scratch, "out"), time_source="payload")
    q = {r.msg_offset: r.reject_reason for r in spark.read.parquet(out["quarantine"]).collect()}
    assert q == {1: "bad_utime", 2: "bad_utime"}
    assert [r.txn_count for r in spark.read.parquet(out["averages"]).collect()] == [1]
    revisions = spark.read.json(runs.run_analytics_changelog(spark, path, os.path.join(scratch, "rev")))
    assert revisions.count() == 3


def test_coupon_ledger_restart_issues_each_coupon_once(spark, scratch):
    rows = [
        (0, "A", -10, "Supermarkets"),
        (60000, "A", -2, "Cafe&Restaraunt"),
        (120000, "A", -3, "Cafe&Restaraunt"),
    ]
    feed_path = os.path.join(scratch, "feed")
    feed_of(spark, rows).write.parquet(feed_path)
    commits_path = os.path.join(scratch, "commits")
    spark.createDataFrame(
        [("coupon-app", 0, 2, ts(5000), None)],
        "group_id string, msg_partition int, next_offset long, commit_ts timestamp, commit_meta string",
    ).write.parquet(commits_path)
    ledger_path = os.path.join(scratch, "ledger")
    # one coupon issued twice by an earlier run (made-up rows)
    issued = ("A", "xxxxxx", -2.0, -10.0, "Cafe&Restaraunt", "Supermarkets", "u", "u", 0, 0, 0, 1, ts(9000))
    spark.createDataFrame([issued, issued], COUPON_LEDGER).write.parquet(
        ledger_path
    )
    first = runs.run_coupon_ledger_upsert(spark, feed_path, commits_path, ledger_path, run_ts=ts(10000))
    assert sorted((r.cafe_offset, r.issued_ts.year) for r in first.collect()) == [(1, 2024), (2, 2024)]
    n_ledger = spark.read.parquet(ledger_path).count()
    assert n_ledger == 3
    runs.run_coupon_ledger_upsert(spark, feed_path, commits_path, ledger_path, run_ts=ts(20000))
    assert spark.read.parquet(ledger_path).count() == n_ledger
