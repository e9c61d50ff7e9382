"""Refunds, known averages, return visits and rows lost after stops against plain Python, on whole small tables."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cardstream import jobs
from cardstream.plans import batches, visits
from cardstream.schemas import ENVELOPE
from cardstream.sources.feed import table_path
from conftest import data_dir
from model import Feed, micros


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(request):
    base = data_dir(request.param)
    return base, Feed(table_path(base, "txn_feed"))


def _table(base, name):
    utc = lambda v: micros(v.replace(tzinfo=dt.timezone.utc)) if isinstance(v, dt.datetime) else v
    return [{k: utc(v) for k, v in row.items()} for row in pq.read_table(table_path(base, name)).to_pylist()]


def _utc(ts):
    return None if ts is None else micros(ts.astimezone(dt.timezone.utc))


def _id(row):
    return row["msg_partition"], row["msg_offset"]


@pytest.mark.parametrize("stretch", [visits.STRETCH_SECONDS, 600])
def test_compare_with_average(spark, case, stretch):
    base, model = case
    saved, want = defaultdict(list), {}
    for row in _table(base, "window_totals"):
        if row["updated_ts"] is not None:
            saved[row["client_pin"]].append((row["updated_ts"], row["window_start"], row["txn_count"], row["amt_sum"]))
    for row in model.window_candidates():
        at = micros(row["msg_ts"])
        updated, start, count, amount = max((s for s in saved[row["client_pin"]] if s[0] <= at), default=(None,) * 4)
        average = amount / count if count else None
        want[_id(row)] = (start, updated, average and pytest.approx(average), pytest.approx(row["req_amt"] / average) if average else None)
    got = visits.compare_with_average(jobs.feed(spark, base), jobs.totals(spark, base), stretch).collect()
    assert len(got) == len(want)
    assert {_id(r): (_utc(r.avg_window_start), _utc(r.avg_updated_ts), r.avg_req_amt, r.times_average) for r in got} == want


@pytest.mark.parametrize("stretch", [visits.STRETCH_SECONDS, 600])
def test_coupon_return_visits(spark, case, stretch):
    base, model = case
    seen, issued = defaultdict(list), {}
    for m in model.ok():
        if m["req_amt"] is not None and m["req_amt"] <= 0 and m["client_pin"] is not None:
            seen[m["client_pin"], m["merchant"]].append(micros(m["msg_ts"]))
    for row in _table(base, "coupon_ledger"):
        pair = tuple(row[c] for c in ("supermarket_partition", "supermarket_offset", "cafe_partition", "cafe_offset"))
        issued[pair] = min(issued.get(pair, (row["issued_ts"], row["msg_key"])), (row["issued_ts"], row["msg_key"]))
    after = lambda pin, merchant, at: min((t for t in seen[pin, merchant] if t > at), default=None)
    want = {pair: (pin, at, after(pin, "Supermarkets", at), after(pin, "Cafe&Restaraunt", at)) for pair, (at, pin) in issued.items()}
    got = visits.coupon_return_visits(jobs.feed(spark, base), jobs.ledger(spark, base), stretch).collect()
    assert len(got) == len(want)
    assert {tuple(r)[1:5]: (r.msg_key, *map(_utc, (r.issued_ts, r.next_supermarket_ts, r.next_cafe_ts))) for r in got} == want


def _refunds(messages):
    """Each refund's purchase, by a stack for every client, merchant and amount."""
    stacks, want = defaultdict(list), {}
    for _, partition, offset, pin, merchant, amount in sorted(messages, key=lambda m: m[:3]):
        stack = stacks[pin, merchant, abs(amount)] if None not in (pin, merchant) else []
        if amount < 0:
            stack.append((partition, offset))
        elif amount > 0:
            want[partition, offset] = stack.pop() if stack else (None, None)
    return want


def _found(df):
    return {_id(r): (r.purchase_partition, r.purchase_offset) for r in df.collect()}


def test_match_refunds(spark, case):
    base, model = case
    bodies = {(r["msg_partition"], r["msg_offset"]): (r["msg_partition"], r["msg_key"], r["msg_value"], r["msg_ts"]) for r in pq.read_table(table_path(base, "txn_feed")).to_pylist()}
    first = {}
    for m in sorted(model.ok(), key=_id):
        if m["req_amt"] is not None:
            first.setdefault(bodies[_id(m)], (micros(m["msg_ts"]), *_id(m), m["client_pin"], m["merchant"], m["req_amt"]))
    assert _found(jobs.match_refunds(spark, base)) == _refunds(first.values())


def test_refunds_of_mixed_purchases(spark):
    # made-up messages in which refunds nest, follow each other, come first or lack a client
    rng = random.Random(3)
    messages = [(rng.randrange(200), i % 3, i, rng.choice(["A", "B", None]), rng.choice(["x", "y"]), rng.choice([-5, -5, 5, 7, -7])) for i in range(400)]
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(f"k{o}", json.dumps({"ClientPin": pin, "ReqAmt": amount, "Merchant": merchant, "UTime": str(o)}), p, o, start + dt.timedelta(seconds=t)) for t, p, o, pin, merchant, amount in messages]
    want = _refunds(messages)
    assert sum(p != (None, None) for p in want.values()) > 50
    assert _found(visits.match_refunds(spark.createDataFrame(rows, ENVELOPE))) == want


@pytest.mark.parametrize("stop", [0, 300])
def test_late_after_restart(spark, case, stop):
    base, model = case
    reads = defaultdict(set)
    for row in _table(base, "feed_batches"):
        reads[row["msg_partition"]].add((row["batch_ts"], row["next_offset"]))
    late = {_id(r) for r in model.window_average()[1]}
    rows = []
    for r in model.window_candidates():
        own = sorted(reads[r["msg_partition"]])
        at = next((ts for ts, end in own if end > r["msg_offset"]), None)
        if at is not None:
            rows.append((r, at, max((ts for ts, _ in own if ts < at), default=None)))
    times = sorted({ts for own in reads.values() for ts, _ in own})
    two_before = dict(zip(times[2:], times, strict=False))
    newest, latest, known = defaultdict(int), 0, {}
    for r, at, _ in rows:
        newest[at] = max(newest[at], r["event_us"])
    for ts in times:
        latest = known[ts] = max(latest, newest[ts])
    want = {}
    for r, at, previous in rows:
        behind = known.get(two_before.get(at), 0) - (r["window_start"] + 20_000_000)
        if _id(r) not in late and behind >= 880_000_000 and previous is not None and at - previous > stop * 1_000_000:
            want[_id(r)] = (at, previous, behind // 1000)
    got = batches.late_after_restart(jobs.feed(spark, base), jobs.read_history(spark, base), stop, 64).collect()
    assert {_id(r): (_utc(r.batch_ts), _utc(r.previous_batch_ts), r.late_ms) for r in got} == want
