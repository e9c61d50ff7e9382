"""The report on members of message bodies: by hand, and against plain Python on whole small tables."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from cardstream import jobs
from cardstream.plans.body_schema import message_schema
from cardstream.schemas import ENVELOPE
from cardstream.sources.feed import table_path
from conftest import data_dir


def _at(minute):
    return dt.datetime(2026, 3, 2, 10, minute)


def test_members_by_hand(spark):
    # bodies made up for the test
    bodies = [
        '{"ReqAmt":-1,"reqamt":"2","Terminal":{"Id":"T1","Geo":[1.5,null,[true]]}}',
        ' {"reqamt":"x","ReqAmt":"not a number"} trailing',
        '{"a/b":{"~":{}},"a/b":7,"":[]}',
        '{"n":' + "9" * 900 + ',"\\ud800":1}',
        "{'ReqAmt':1}",
        "[1]",
        '{"ReqAmt":',
        "",
        None,
    ]
    rows = [("k", body, 0, i, _at(i)) for i, body in enumerate(bodies)]
    rows += [rows[0], ("k", bodies[0], 0, 50, _at(50))]  # a stored copy, and the message sent again
    columns = ["msg_key", "msg_value", "msg_partition", "msg_offset", "msg_ts"]
    feed = spark.createDataFrame(rows, "msg_key string, msg_value string, msg_partition int, msg_offset long, msg_ts timestamp")
    got = {(r.path, r.json_type): (r.messages, r.first_ts.minute, r.last_ts.minute) for r in message_schema(feed.select(*columns)).collect()}
    sent_twice = (2, 0, 50)
    assert got == {
        ("/ReqAmt", "number"): sent_twice,
        ("/reqamt", "string"): (3, 0, 50),
        ("/Terminal", "object"): sent_twice,
        ("/Terminal/Id", "string"): sent_twice,
        ("/Terminal/Geo", "array"): sent_twice,
        ("/Terminal/Geo/~*", "number"): sent_twice,
        ("/Terminal/Geo/~*", "null"): sent_twice,
        ("/Terminal/Geo/~*", "array"): sent_twice,
        ("/Terminal/Geo/~*/~*", "boolean"): sent_twice,
        ("/ReqAmt", "string"): (1, 1, 1),
        ("/a~1b", "object"): (1, 2, 2),
        ("/a~1b/~0", "object"): (1, 2, 2),
        ("/a~1b", "number"): (1, 2, 2),
        ("/", "array"): (1, 2, 2),
        ("/n", "number"): (1, 3, 3),
        ("/?", "number"): (1, 3, 3),
    }


def test_no_messages(spark):
    assert message_schema(spark.createDataFrame([], ENVELOPE)).collect() == []


def _members(value, path=""):
    if isinstance(value, dict):
        for name, inner in value.items():
            for one in inner:
                yield from _member(one, f"{path}/{name.replace('~', '~0').replace('/', '~1')}")
    if isinstance(value, list):
        for inner in value:
            yield from _member(inner, f"{path}/~*")


def _member(value, path):
    kinds = [(dict, "object"), (list, "array"), (str, "string"), (bool, "boolean"), ((int, float), "number"), (type(None), "null")]
    yield path, next(name for kind, name in kinds if isinstance(value, kind))
    yield from _members(value, path)


def _listed(pairs):
    """An object as a dict from each name to all values it has."""
    out = {}
    for name, value in pairs:
        out.setdefault(name, []).append(value)
    return out


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_whole_tables(spark, tables):
    messages = {(r["msg_partition"], r["msg_offset"]): r for r in pq.read_table(table_path(data_dir(tables), "txn_feed")).to_pylist()}
    want = {}
    for row in messages.values():
        try:
            body, _ = json.JSONDecoder(object_pairs_hook=_listed).raw_decode((row["msg_value"] or "").lstrip(" \t\r\n"))
        except ValueError:
            continue
        if isinstance(body, dict):
            for key in set(_members(body)):
                want.setdefault(key, []).append(row["msg_ts"].replace(tzinfo=None))
    got = {(r.path, r.json_type): (r.messages, r.first_ts, r.last_ts) for r in jobs.message_schema(spark, data_dir(tables)).collect()}
    assert got == {key: (len(times), min(times), max(times)) for key, times in want.items()}
