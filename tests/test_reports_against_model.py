"""Reports on continuous runs, merchants, quarantined messages and missed coupons against plain Python, on whole small tables."""

from __future__ import annotations

import ast
import datetime as dt
import json
import os
import random
import re
import shutil
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardstream import jobs, runs
from cardstream.functions.log_text import number_text
from cardstream.operators.scan import DEFAULT_BLOCK_SIZE
from cardstream.plans import batches, trips
from cardstream.plans.quarantine import recover, rejected
from cardstream.schemas import ENVELOPE, PAIR_ID
from cardstream.sources.feed import table_path
from conftest import data_dir
from model import Feed, micros

HOUR, GAP = 3_600_000_000, 2_700_000_000


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(request):
    base = data_dir(request.param)
    model = Feed(table_path(base, "txn_feed"))
    model.batches = sorted({(micros(r["batch_ts"].replace(tzinfo=dt.timezone.utc)), r["msg_partition"], r["next_offset"]) for r in pq.read_table(table_path(base, "feed_batches")).to_pylist()})
    return base, model


def _utc(ts):
    return micros(ts.astimezone(dt.timezone.utc))


def _read_at(model):
    """The batch of a message: the first of its partition that read past it."""
    ends = defaultdict(list)
    for ts, partition, end in model.batches:
        ends[partition].append((ts, end))
    return lambda m: next((ts for ts, end in ends[m["msg_partition"]] if end > m["msg_offset"]), None)


def _debits(model):
    return [m for m in model.ok() if m["req_amt"] is not None and m["req_amt"] <= 0 and m["client_pin"] is not None]


@pytest.mark.parametrize("block_size", [DEFAULT_BLOCK_SIZE, 64])
def test_watermark_gap(spark, case, block_size):
    base, model = case
    read_at = _read_at(model)
    late = {(r["msg_partition"], r["msg_offset"]) for r in model.window_average()[1]}
    rows = [dict(r, batch=read_at(r)) for r in model.window_candidates()]
    rows = [r for r in rows if r["batch"] is not None]
    newest, watermark, seen = defaultdict(int), {}, [0, 0]
    for r in rows:
        newest[r["batch"]] = max(newest[r["batch"]], r["event_us"])
    for ts in sorted({b[0] for b in model.batches}):
        watermark[ts] = seen[0] - 880_000_000
        seen = [seen[1], max(seen[1], newest[ts])]
    windows = defaultdict(list)
    for r in rows:
        kept = (r["msg_partition"], r["msg_offset"]) not in late, r["window_start"] + 20_000_000 > watermark[r["batch"]]
        windows[r["client_pin"], r["window_start"]].append((*kept, r["req_amt"]))
    want = {}
    for key, own in windows.items():
        if any(a != b for a, b, _ in own):
            sides = [[x[2] for x in own if x[i]] for i in (0, 1)]
            want[key] = [len(s) for s in sides] + [pytest.approx(sum(s) / len(s)) if s else None for s in sides]
    found = batches.window_average_watermark_gap(jobs.feed(spark, base), jobs.read_history(spark, base), block_size)
    assert {(r.pin_key, _utc(r.window_start)): list(r)[2:] for r in found.collect()} == want


def test_coupon_state_size(spark, case):
    base, model = case
    read_at = _read_at(model)
    held = [(read_at(m), micros(m["msg_ts"]), m["client_pin"], m["merchant"]) for m in _debits(model) if m["merchant"] in ("Supermarkets", "Cafe&Restaraunt")]
    held = sorted(h for h in held if h[0] is not None)
    want, last, at, known, newest = defaultdict(lambda: [0, 0]), model.batches[-1][0] // HOUR, 0, [], 0
    for hour in range(-(-held[0][0] // HOUR), last + 1):
        while at < len(held) and held[at][0] <= hour * HOUR:
            known.append(held[at])
            newest, at = max(newest, held[at][1]), at + 1
        known = [h for h in known if h[1] >= newest - 24 * HOUR]
        for _, _, pin, merchant in known:
            want[pin, hour * HOUR][merchant != "Supermarkets"] += 1
    assert {(r.pin_key, _utc(r.hour_ts)): list(r)[2:] for r in jobs.coupon_state_size(spark, base).collect()} == want


def test_merchant_affinity(spark, case):
    base, model = case
    by_client, want = defaultdict(list), defaultdict(lambda: [0, set()])
    for m in _debits(model):
        if m["merchant"] is not None:
            by_client[m["client_pin"]].append((micros(m["msg_ts"]), m["merchant"]))
    for pin, own in by_client.items():
        own.sort()
        for i, (t, a) in enumerate(own):
            for u, b in own[i + 1 :]:
                if u - t > GAP:
                    break
                if a != b:
                    pair = want[min(a, b), max(a, b)]
                    pair[0] += 1
                    pair[1].add(pin)
    got = {(r.merchant_a, r.merchant_b): (r.matches, r.clients) for r in jobs.merchant_affinity(spark, base).collect()}
    assert got == {k: (n, len(pins)) for k, (n, pins) in want.items()}
    assert got["Cafe&Restaraunt", "Supermarkets"] == (jobs.coupon_correlation(spark, base).count(), jobs.coupon_counts_per_client(spark, base).count())


def _body(members):
    return "{" + ", ".join(f"'{k}': {v}" for k, v in members) + "}"


def test_lenient_reading(spark):
    # made-up bodies that the strict reader rejects
    good = [
        _body([("ClientPin", "'A'"), ("ReqAmt", "-1.5"), ("Merchant", "'M'"), ("UTime", "'t'")]),
        '[{"CLIENTPIN":"A","reqamt":7,"ReqAmt":"-1.5","merchant":"M","utime":"t"}]',
        ' [ {"clientpin":"A","REQAMT":1,"reqamt":-1.5,"MerchanT":"M","UTime":"t"} ] ',
    ]
    bad = [None, "", "[]", "[1]", '[{"ReqAmt":1},{"ReqAmt":2}]', '{"ReqAmt":-1', '{"reqamt":"N/A"}', "{'reqamt':-1,'merchant':null}"]
    feed = spark.createDataFrame([("k", b, 0, i, dt.datetime(2026, 3, 2)) for i, b in enumerate(good + bad)], ENVELOPE)
    held = rejected(feed)
    assert held.count() == len(good + bad)
    assert sorted((r.msg_offset, r.reject_reason, r.client_pin, r.req_amt, r.merchant, r.utime) for r in recover(held).collect()) == [(i, "malformed", "A", -1.5, "M", "t") for i in range(len(good))]


def test_recovery_is_complete_and_runs_once(spark, case, scratch):
    base, model = case
    reasons, recovered = model.reject_reasons(), {r[:2]: r.reject_reason for r in jobs.recover_quarantine(spark, base).collect()}
    assert recovered and all(reasons[k] == v for k, v in recovered.items())
    for m in model.messages:
        at = (m["msg_partition"], m["msg_offset"])
        if at in reasons and at not in recovered and reasons[at] == "malformed":
            # none of the rest is an object with an amount in any quotes or case
            try:
                body = ast.literal_eval(re.sub(r"\bnull\b", "None", m["msg_value"].strip()))
                body = body[0] if isinstance(body, list) and len(body) == 1 else body
                amounts = [v for k, v in body.items() if k.lower() == "reqamt"]
                assert not amounts or not re.fullmatch(r"-?[0-9.]+", str(amounts[-1])) or None in body.values() or len(body) < 4, m["msg_value"]
            except (SyntaxError, ValueError, AttributeError):
                pass
    paths = runs.run_landing(spark, table_path(base, "txn_feed"), scratch)
    before = spark.read.parquet(paths["transactions"]).count()
    added = []
    for i in range(2):
        found = runs.run_quarantine_recovery(spark, paths["quarantine"], paths["transactions"], f"{scratch}/rest{i}").count()
        added.append(spark.read.parquet(paths["transactions"]).count() - before)
    assert added == [found, found] and found > 0
    assert spark.read.parquet(f"{scratch}/rest1").count() == spark.read.parquet(paths["quarantine"]).count() - found


def test_missed_coupons_complete_the_ledger(spark, case, scratch):
    base, _ = case
    pairs = {tuple(r) for r in jobs.coupon_correlation(spark, base).select(*PAIR_ID).collect()}
    issued = {tuple(r) for r in jobs.ledger(spark, base).select(*PAIR_ID).collect()}
    upserted = {tuple(r) for r in jobs.coupon_ledger_upsert(spark, base).select(*PAIR_ID).collect()} - issued
    missed = [tuple(r) for r in jobs.backfill_missed_coupons(spark, base).select(*PAIR_ID).collect()]
    assert len(missed) == len(set(missed)) and not set(missed) & upserted
    assert pairs - issued == upserted | set(missed)
    ledger_path = os.path.join(scratch, "ledger.parquet")
    os.mkdir(ledger_path)
    shutil.copy(table_path(base, "coupon_ledger"), f"{ledger_path}/part-0.parquet")
    run = lambda: runs.run_coupon_backfill(spark, table_path(base, "txn_feed"), table_path(base, "feed_commits"), ledger_path, scratch).count()
    assert [run(), run()] == [len(missed), 0]


def test_trips_in_stretches_equal_whole_ones(spark, case):
    base, model = case
    by_client, want = defaultdict(list), []
    for m in _debits(model):
        by_client[m["client_pin"]].append((micros(m["msg_ts"]), m["merchant"]))
    for pin, own in by_client.items():
        own.sort(key=lambda x: x[0])
        trip = []
        for t, merchant in [*own, (own[-1][0] + 2 * GAP, None)]:
            if trip and t - trip[-1][0] > GAP:
                want.append((pin, trip[0][0], trip[-1][0], len(trip), len({x[1] for x in trip} - {None})))
                trip = []
            trip.append((t, merchant))
    for stretch in (trips.STRETCH_SECONDS, 1000):
        got = trips.shopping_trips(jobs.feed(spark, base), stretch_seconds=stretch).collect()
        assert sorted((r.pin_key, _utc(r.trip_start), _utc(r.trip_end), r.txn_count, r.merchants) for r in got) == sorted(want)


def test_only_messages_near_new_ones_are_paired_again(spark, case):
    plan = jobs.coupon_ledger_upsert(spark, case[0])._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(msg_ts," in plan


def test_numbers_in_log_text_are_shortest(spark):
    rng = random.Random(7)
    numbers = [2e23, -2e23, 8.41e21, 5e-324, 1e23, 1.7976931348623157e308, 9.999999999999999e22, -20.0, 0.0, 1e7]
    numbers += [float(f"{rng.randint(1, 10 ** rng.randint(1, 17))}e{rng.randint(-40, 40)}") for _ in range(20000)]
    digits = lambda t: re.sub(r"[eE].*", "", t).replace(".", "").strip("-0")
    got = spark.createDataFrame([(x,) for x in numbers], "x double").select("x", number_text(F.col("x")).alias("t")).collect()
    assert got[0].t == "2.0E23" and got[7].t == "-20.0"
    assert all(float(r.t) == r.x for r in got)
    longer = [(r.x, r.t) for r in got if len(digits(r.t)) > max(2, len(digits(json.dumps(r.x))))]
    assert not longer
