"""A slow, obviously-correct Python model of the jobs' rules, for tests.

It reads the small tables into memory and applies each rule row by row, so
the Spark plans can be compared against an independent implementation.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

SPELLINGS = {
    "client_pin": ("ClientPin", "CLIENTPIN"),
    "req_amt": ("ReqAmt", "REQAMT"),
    "merchant": ("Merchant", "MERCHANT"),
    "utime": ("UTime", "UTIME"),
}
NUMERIC = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
UTIME = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d{1,9})?$", re.ASCII)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class _Obj(list):
    pass


def _raise(_):
    raise ValueError("non-numeric literal")


def decode(value):
    """(status, fields, names) of one message body."""
    empty = {k: None for k in SPELLINGS}
    if value is None:
        return "null", empty, empty
    try:
        # what follows the first value is ignored
        members, _ = json.JSONDecoder(object_pairs_hook=_Obj, parse_constant=_raise).raw_decode(value.lstrip(" \t\r\n"))
    except ValueError:
        return "error", empty, empty
    if not isinstance(members, _Obj):
        return "error", empty, empty
    fields, names = {}, {}
    for col, spellings in SPELLINGS.items():
        hits = [(k, v) for k, v in members if k in spellings]
        if col == "req_amt":
            for _, v in hits:
                if v is not None and not _is_number(v):
                    return "error", empty, empty
        names[col] = hits[-1][0] if hits else None
        v = hits[-1][1] if hits else None
        if col == "req_amt":
            fields[col] = None if v is None else float(v)
        else:
            fields[col] = v if (v is None or isinstance(v, str)) else json.dumps(v)
    return "ok", fields, names


def _is_number(v) -> bool:
    if isinstance(v, bool):
        return False
    if isinstance(v, (int, float)):
        return True
    return isinstance(v, str) and bool(NUMERIC.match(v))


def payload_ts(utime):
    if utime is None:
        return None
    m = UTIME.match(utime)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = (m.group(7) or ".")[1:]
    ms = int((frac + "000")[:3])
    try:
        return dt.datetime(y, mo, d, h, mi, s, ms * 1000, tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def micros(ts: dt.datetime) -> int:
    return (ts - EPOCH) // dt.timedelta(microseconds=1)


class Feed:
    """The distinct messages of a ``txn_feed`` table, decoded."""

    def __init__(self, path: str):
        t = pq.read_table(path).to_pylist()
        seen = {}
        for r in t:
            ts = r["msg_ts"]
            if ts.tzinfo is None:
                ts = ts.replace(tzinfo=dt.timezone.utc)
            r["msg_ts"] = ts
            seen[(r["msg_partition"], r["msg_offset"])] = r
        self.messages = [seen[k] for k in sorted(seen)]
        for r in self.messages:
            r["status"], f, n = decode(r["msg_value"])
            r.update(f)
            r["names"] = n

    def ok(self):
        return [r for r in self.messages if r["status"] == "ok"]

    def reject_reasons(self):
        out = {}
        for r in self.messages:
            s, a = r["status"], r["req_amt"]
            reason = None
            if s == "null":
                reason = "null_message"
            elif s == "error":
                reason = "malformed"
            elif a is None:
                reason = "null_amount"
            elif a <= 0 and r["merchant"] is None:
                reason = "null_merchant"
            elif a <= 0 and r["client_pin"] is None:
                reason = "null_pin"
            if reason:
                out[(r["msg_partition"], r["msg_offset"])] = reason
        return out

    def window_candidates(self, time_source="record", category="E-Commerce"):
        rows = []
        for r in self.ok():
            if r["req_amt"] is None or r["req_amt"] > 0 or r["client_pin"] is None or r["merchant"] != category:
                continue
            t = r["msg_ts"] if time_source == "record" else payload_ts(r["utime"])
            if t is None:
                continue
            start = micros(t) // 20_000_000 * 20_000_000
            rows.append(dict(r, event_us=micros(t), window_start=start))
        return rows

    def window_average(self, time_source="record"):
        """{(pin, window_start_us): (count, sum)} after the lateness rule, and the late rows."""
        rows = self.window_candidates(time_source)
        by_part = defaultdict(list)
        for r in rows:
            by_part[r["msg_partition"]].append(r)
        kept, late = [], []
        for part_rows in by_part.values():
            part_rows.sort(key=lambda r: r["msg_offset"])
            top = None
            for r in part_rows:
                top = r["event_us"] if top is None else max(top, r["event_us"])
                (late if top >= r["window_start"] + 900_000_000 else kept).append(dict(r, stream_us=top))
        agg = defaultdict(lambda: [0, 0.0])
        for r in kept:
            a = agg[(r["client_pin"], r["window_start"])]
            a[0] += 1
            a[1] += r["req_amt"]
        return {k: tuple(v) for k, v in agg.items()}, late

    def coupon_pairs(self, time_source="record", gap_us=45 * 60 * 1_000_000):
        side = {"Supermarkets": defaultdict(list), "Cafe&Restaraunt": defaultdict(list)}
        for r in self.ok():
            if r["req_amt"] is None or r["req_amt"] > 0 or r["client_pin"] is None:
                continue
            if r["merchant"] in side:
                t = r["msg_ts"] if time_source == "record" else payload_ts(r["utime"])
                if t is not None:
                    side[r["merchant"]][r["client_pin"]].append((micros(t), r))
        pairs = []
        for pin, sms in side["Supermarkets"].items():
            for ts_s, s in sms:
                for ts_c, c in side["Cafe&Restaraunt"].get(pin, []):
                    if abs(ts_c - ts_s) <= gap_us:
                        pairs.append((pin, s, c))
        return pairs

    def late_ms(self):
        out = {}
        by_part = defaultdict(list)
        for r in self.messages:
            by_part[r["msg_partition"]].append(r)
        for rows in by_part.values():
            rows.sort(key=lambda r: r["msg_offset"])
            top = None
            for r in rows:
                us = micros(r["msg_ts"])
                out[(r["msg_partition"], r["msg_offset"])] = 0 if top is None else max(0, (top - us) // 1000)
                top = us if top is None else max(top, us)
        return out
