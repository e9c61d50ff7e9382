"""The Spark jobs against the plain-Python model, on whole small tables.

``odd`` holds nulls, repeated rows and repeated keys; ``sf0.001`` is clean
generator output. Every row of both is compared.
"""

from __future__ import annotations

import math

import pytest

from cardstream import jobs
from cardstream.sources.feed import table_path
from model import Feed, micros
from conftest import data_dir

TABLES = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=TABLES)
def case(request):
    base = data_dir(request.param)
    return base, Feed(table_path(base, "txn_feed"))


def _close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_decode_messages(spark, case):
    base, model = case
    got = {(r.msg_partition, r.msg_offset): r for r in jobs.decode_messages(spark, base).collect()}
    assert len(got) == len(model.messages)
    for m in model.messages:
        r = got[(m["msg_partition"], m["msg_offset"])]
        assert r.status == m["status"], (m["msg_value"], r)
        assert r.client_pin == m["client_pin"]
        assert r.merchant == m["merchant"]
        assert r.utime == m["utime"]
        assert _close(r.req_amt, m["req_amt"]), (m["msg_value"], r.req_amt)


def test_field_spellings(spark, case):
    base, model = case
    got = {(r.msg_partition, r.msg_offset): r for r in jobs.normalize_field_aliases(spark, base).collect()}
    ok = model.ok()
    assert len(got) == len(ok)
    for m in ok:
        r = got[(m["msg_partition"], m["msg_offset"])]
        n = m["names"]
        assert (r.pin_name, r.amt_name, r.merchant_name, r.utime_name) == (
            n["client_pin"], n["req_amt"], n["merchant"], n["utime"]
        ), m["msg_value"]


def test_validate_messages(spark, case):
    base, model = case
    got = {(r.msg_partition, r.msg_offset): r.reject_reason for r in jobs.validate_messages(spark, base).collect()}
    assert got == model.reject_reasons()


def test_payload_event_time(spark, case):
    base, model = case
    from model import payload_ts

    got = {(r.msg_partition, r.msg_offset): r.payload_ts for r in jobs.payload_event_time(spark, base).collect()}
    for m in model.ok():
        want = payload_ts(m["utime"])
        g = got[(m["msg_partition"], m["msg_offset"])]
        if want is None:
            assert g is None, m["utime"]
        else:
            assert g is not None and micros(g.replace(tzinfo=want.tzinfo)) == micros(want), m["utime"]


@pytest.mark.parametrize("time_source", ["record", "payload"])
def test_window_average(spark, case, time_source):
    base, model = case
    want, _ = model.window_average(time_source)
    job = jobs.ecommerce_window_average if time_source == "record" else jobs.ecommerce_window_average_payload_time
    rows = job(spark, base).collect()
    got = {(r.pin_key, micros(r.window_start.replace(tzinfo=None).replace(tzinfo=__import__("datetime").timezone.utc))): r for r in rows}
    assert set(got) == set(want)
    for k, (n, s) in want.items():
        r = got[k]
        assert r.txn_count == n and _close(r.amt_sum, s) and _close(r.avg_req_amt, s / n)
        assert r.client_pin == "xxxxxx"


def test_late_data_cutoff(spark, case):
    base, model = case
    _, late = model.window_average()
    got = {(r.msg_partition, r.msg_offset) for r in jobs.late_data_cutoff(spark, base).collect()}
    assert got == {(r["msg_partition"], r["msg_offset"]) for r in late}


@pytest.mark.parametrize("time_source", ["record", "payload"])
def test_coupon_correlation(spark, case, time_source):
    base, model = case
    want = {
        (s["msg_partition"], s["msg_offset"], c["msg_partition"], c["msg_offset"]): (pin, s, c)
        for pin, s, c in model.coupon_pairs(time_source)
    }
    job = jobs.coupon_correlation if time_source == "record" else jobs.coupon_correlation_payload_time
    rows = job(spark, base).collect()
    got = {(r.supermarket_partition, r.supermarket_offset, r.cafe_partition, r.cafe_offset): r for r in rows}
    assert len(rows) == len(got) == len(want)
    for k, (pin, s, c) in want.items():
        r = got[k]
        assert r.pin_key == pin and r.client_pin == "xxxxxx"
        assert (r.cafe_utime, r.supermarket_utime) == (c["utime"], s["utime"])
        assert _close(r.cafe_req_amt, c["req_amt"]) and _close(r.supermarket_req_amt, s["req_amt"])


def test_join_out_of_order(spark, case):
    base, model = case
    late = model.late_ms()
    want = {}
    for pin, s, c in model.coupon_pairs():
        ks, kc = (s["msg_partition"], s["msg_offset"]), (c["msg_partition"], c["msg_offset"])
        if late[ks] > 0 or late[kc] > 0:
            want[ks + kc] = (late[ks], late[kc])
    got = {
        (r.supermarket_partition, r.supermarket_offset, r.cafe_partition, r.cafe_offset): (
            r.supermarket_late_ms,
            r.cafe_late_ms,
        )
        for r in jobs.join_out_of_order(spark, base).collect()
    }
    assert got == want


def test_lateness_profile(spark, case):
    base, model = case
    late = model.late_ms()
    per = {}
    for (p, _), v in late.items():
        a = per.setdefault(p, [0, 0, 0])
        a[0] += 1
        a[1] += v > 0
        a[2] = max(a[2], v)
    got = {r.msg_partition: (r.messages, r.late, r.max_late_ms) for r in jobs.lateness_profile(spark, base).collect()}
    assert got == {p: tuple(v) for p, v in per.items()}


def test_client_skew_profile(spark, case):
    base, model = case
    from collections import Counter, defaultdict

    msgs, pins = Counter(), defaultdict(Counter)
    for m in model.ok():
        msgs[m["msg_partition"]] += 1
        if m["client_pin"] is not None:
            pins[m["msg_partition"]][m["client_pin"]] += 1
    got = {r.msg_partition: r for r in jobs.client_skew_profile(spark, base).collect()}
    assert set(got) == set(msgs)
    for p, n in msgs.items():
        r = got[p]
        top = max(((c, pin) for pin, c in pins[p].items()), default=(0, None))
        assert (r.messages, r.distinct_pins, r.top_pin_messages, r.top_pin) == (n, len(pins[p]), top[0], top[1])


def test_hourly_volume(spark, case):
    base, model = case
    import datetime as dt
    from collections import defaultdict

    want = defaultdict(lambda: [0, 0, set()])
    for m in model.messages:
        hour = m["msg_ts"].replace(minute=0, second=0, microsecond=0).astimezone(dt.timezone.utc).replace(tzinfo=None)
        w = want[(m["msg_partition"], hour)]
        w[0] += 1
        w[1] += m["status"] == "ok"
        if m["status"] == "ok" and m["client_pin"] is not None:
            w[2].add(m["client_pin"])
    got = {(r.msg_partition, r.hour): (r.messages, r.decodable, r.distinct_pins) for r in jobs.hourly_volume(spark, base).collect()}
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in want.items()}
