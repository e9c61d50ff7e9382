"""Shared tables tell clients apart without their pins."""

from __future__ import annotations

import hashlib
import hmac

import pytest

from cardstream import jobs, runs
from cardstream.functions.pin_token import pin_token
from cardstream.sources.feed import table_path
from conftest import data_dir
from pyspark.sql import functions as F


@pytest.mark.parametrize("secret", ["short", "x" * 64, "long é" * 30])  # made up for the test
def test_tokens_are_keyed_digests(spark, secret):
    pins = ["1234", " 1234", "ab", "AB", "", "é😀", None]
    got = spark.createDataFrame([(p,) for p in pins], "pin string").select("pin", pin_token(F.col("pin"), secret)).collect()
    assert [r[1] for r in got] == [None if p is None else hmac.new(secret.encode(), p.encode(), hashlib.sha256).hexdigest() for p in pins]


def test_a_secret_is_needed():
    with pytest.raises(ValueError):
        pin_token(None, "")


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_all_tables_share_tokens(spark, name, scratch):
    base, secret = data_dir(name), "made up for the test"
    paths = runs.run_share_without_pins(spark, *[table_path(base, t) for t in ("txn_feed", "window_totals", "coupon_ledger")], scratch, secret)
    token = lambda pin: pin and hmac.new(secret.encode(), pin.encode(), hashlib.sha256).hexdigest()
    raw = {"transactions": (jobs.land_transactions(spark, base), "client_pin"), "window_totals": (jobs.totals(spark, base), "client_pin"), "coupon_ledger": (jobs.ledger(spark, base), "msg_key")}
    for table, (df, pin) in raw.items():
        shared = spark.read.parquet(paths[table])
        assert sorted(r[0] or "" for r in shared.select("client_token").collect()) == sorted(token(r[0]) or "" for r in df.select(pin).collect())
        assert not {"msg_key", *([pin] if pin == "client_pin" else [])} & set(shared.columns)
    job = jobs.share_without_pins(spark, base, secret)
    assert sorted(job.collect(), key=str) == sorted(spark.read.parquet(paths["transactions"]).select(*job.columns).collect(), key=str)
