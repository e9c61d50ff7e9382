"""Each job on one small feed, with the expected rows written out by hand.

All pins, amounts and bodies are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cardstream import jobs
from cardstream.schemas import COMMITS, COUPON_LEDGER, ENVELOPE, WINDOW_TOTALS

T0 = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def utc(seconds: float) -> dt.datetime:
    """The same time as Spark returns it in a UTC session."""
    return at(seconds).replace(tzinfo=None)


def body(pin, amount, merchant, utime="2026-03-02 10:00:00"):
    return json.dumps({"ClientPin": pin, "ReqAmt": amount, "Merchant": merchant, "UTime": utime})


FEED = [
    ("k0", body("A", -10, "E-Commerce"), 0, 0, at(0)),
    ("k1", body("A", -20, "E-Commerce"), 0, 1, at(19)),
    ("k1", body("A", -20, "E-Commerce"), 0, 1, at(19)),  # stored twice
    ("k2", body("A", 5, "E-Commerce"), 0, 2, at(20)),  # a credit
    ("k3", body("B", 0, "E-Commerce"), 0, 3, at(21)),
    ("k4", body("A", -7.5, "Supermarkets", "2026-03-02 10:01:00"), 1, 0, at(60)),
    ("k5", body("A", None, "Cafe&Restaraunt"), 1, 1, at(120)),
    ("k6", body("A", -3, "Cafe&Restaraunt", "2026-03-02 13:46:00"), 1, 2, at(60 + 2700)),  # 45 minutes later
    ("k7", body("A", -4, "Cafe&Restaraunt"), 1, 3, at(60 + 2701)),  # too late
    ("k8", body("A", 9, "Cafe&Restaraunt"), 1, 4, at(30)),  # a credit pairs in the plain join only
    ("k9", body(None, -1, "Pharmacy"), 2, 0, at(0)),
    (None, None, 2, 1, at(1)),
    ("k11", "{broken", 2, 2, at(2)),
    (None, "retried", 3, 0, at(3)),
    (None, "other", 3, 1, at(3)),
    (None, "retried", 3, 2, at(3)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    ledger = {f.name: None for f in COUPON_LEDGER.fields} | {"msg_key": "A", "client_pin": "xxxxxx", "cafe_req_amt": -3.0, "supermarket_req_amt": -7.5, "supermarket_partition": 1, "supermarket_offset": 0, "cafe_partition": 1, "issued_ts": at(9000)}
    tables = {
        "txn_feed": (FEED, ENVELOPE),
        "feed_commits": ([("window-avg-app", 0, 2, at(5000), None), ("window-avg-app", 0, 2, at(5000), None), ("window-avg-app", 0, 3, at(4000), None), ("coupon-app", 1, 4, at(5000), None)], COMMITS),
        "window_totals": ([("A", at(0), at(20), 1, -10.0, "xxxxxx", at(100)), ("A", at(0), at(20), 2, -30.0, "xxxxxx", at(200)), ("A", at(0), at(20), 2, -30.0, "xxxxxx", at(200))], WINDOW_TOTALS),
        "coupon_ledger": ([tuple((ledger | {"cafe_offset": o})[f.name] for f in COUPON_LEDGER.fields) for o in (2, 2, 3)], COUPON_LEDGER),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    return base


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


ID = ("msg_partition", "msg_offset")
DEBITS = [(0, 0), (0, 1), (0, 3), (1, 0), (1, 2), (1, 3), (2, 0)]
CASES = {
    "source_messages": (ID, [(0, 0), (0, 1), (0, 2), (0, 3), (1, 0), (1, 1), (1, 2), (1, 3), (1, 4), (2, 0), (2, 1), (2, 2), (3, 0), (3, 1), (3, 2)]),
    "filter_debits": (ID, DEBITS),
    "keyed_average": (("pin_key", "window_start", "avg_req_amt"), [("A", utc(0), -15.0), ("B", utc(20), 0.0)]),
    "keyed_count_sum": (("pin_key", "window_start", "txn_count", "amt_sum"), [("A", utc(0), 2, -30.0), ("B", utc(20), 1, 0.0)]),
    "interval_join": (("supermarket_offset", "cafe_offset"), [(0, 1), (0, 2), (0, 4)]),
    "coupon_counts_per_client": (("pin_key", "pairs", "supermarket_msgs", "cafe_msgs", "first_pair_ts"), [("A", 1, 1, 1, utc(60))]),
    "resume_offsets": (("group_id", "msg_partition", "next_offset"), [("coupon-app", 1, 4), ("window-avg-app", 0, 2)]),
    "consumer_lag": (
        ("group_id", "msg_partition", "pending", "oldest_pending_ts"),
        [("coupon-app", 0, 4, utc(0)), ("coupon-app", 1, 1, utc(30)), ("coupon-app", 2, 3, utc(0)), ("coupon-app", 3, 3, utc(3)), ("window-avg-app", 0, 2, utc(20)), ("window-avg-app", 1, 5, utc(30)), ("window-avg-app", 2, 3, utc(0)), ("window-avg-app", 3, 3, utc(3))],
    ),
    "resume_incremental": (ID, [(0, 2), (0, 3), (1, 0), (1, 1), (1, 2), (1, 3), (1, 4), (2, 0), (2, 1), (2, 2), (3, 0), (3, 1), (3, 2)]),
    "commit_resets": (("msg_partition", "previous_offset", "next_offset", "reprocessed"), [(0, 3, 2, 1)]),
    "compact_window_totals": (("client_pin", "txn_count", "amt_sum", "revisions"), [("A", 2, -30.0, 2)]),
    "compact_coupon_ledger": (("supermarket_offset", "cafe_offset", "issues"), [(0, 2, 1), (0, 3, 1)]),
    "ledger_unmatched_coupons": (("supermarket_offset", "cafe_offset"), [(0, 3)]),
    "retried_messages": (("msg_partition", "copies", "first_offset", "last_offset"), [(3, 2, 0, 2)]),
    "rekey_by_client": (("old_key", "pin_key"), [("k0", "A"), ("k1", "A"), ("k3", "B"), ("k4", "A"), ("k6", "A"), ("k7", "A"), ("k9", None)]),
    "mask_client_pin": (("pin_key", "client_pin", "req_amt"), [("A", "xxxxxx", a) for a in (-10.0, -20.0, -7.5, -3.0, -4.0)] + [("B", "xxxxxx", 0.0)]),
    "shopping_trips": (
        ("pin_key", "trip_start", "trip_end", "txn_count", "amt_sum", "merchants"),
        [("A", utc(0), utc(2761), 5, -44.5, 3), ("B", utc(21), utc(21), 1, 0.0, 1)],
    ),
}


@pytest.mark.parametrize("job", CASES)
def test_rows(spark, folder, job):
    columns, want = CASES[job]
    assert rows(getattr(jobs, job)(spark, folder), *columns) == sorted(want, key=str)


def test_project_pair_writes_missing_amounts_as_zero(spark, folder):
    got = rows(jobs.project_pair(spark, folder), "supermarket_req_amt", "cafe_req_amt", "client_pin")
    assert got == sorted([(-7.5, 0.0, "xxxxxx"), (-7.5, -3.0, "xxxxxx"), (-7.5, 9.0, "xxxxxx")], key=str)


def test_topic_messages_and_log_lines(spark, folder):
    messages = [(r.topic, r.msg_key, json.loads(r.msg_value)) for r in jobs.sink_messages(spark, folder).collect()]
    assert [(k, v["AvgReqAmt"]) for t, k, v in sorted(messages, key=str) if t == "analytics"] == [("A", -15.0), ("B", 0.0)]
    assert [k for t, k, v in messages if t != "analytics"] == ["A"]
    lines = sorted(str(r[-1] if len(r) > 1 else r[0]) for r in jobs.sink_labelled_log(spark, folder).collect())
    assert len(lines) == 3 and sum('"AVGREQAMT":-15.0' in x for x in lines) == 1 and sum('"CAFEREQAMT":-3.0' in x for x in lines) == 1
