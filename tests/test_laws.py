"""Relations between the jobs that must hold on any feed, checked on ``odd``."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardstream import jobs
from cardstream.operators import transactions as tx
from cardstream.plans import window_average
from cardstream.schemas import ENVELOPE
from cardstream.sources.feed import read_feed, table_path
from conftest import data_dir

BASE = data_dir("odd")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_hopping_with_advance_equal_to_size_is_tumbling(spark):
    feed = read_feed(spark, table_path(BASE, "txn_feed"))
    hop = window_average.hopping_average(feed, size_seconds=20, advance_seconds=20)
    cols = ["pin_key", "window_start", "window_end", "txn_count", "amt_sum"]
    assert _rows(hop, cols) == _rows(jobs.keyed_count_sum(spark, BASE), cols)
    four = jobs.hopping_window(spark, BASE).agg(F.sum("txn_count")).first()[0]
    assert four == 4 * jobs.tumbling_window(spark, BASE).count()


def test_category_average_contains_ecommerce_totals(spark):
    cat = jobs.category_window_average(spark, BASE).where(F.col("merchant") == "E-Commerce")
    cols = ["pin_key", "window_start", "txn_count", "amt_sum"]
    assert _rows(cat, cols) == _rows(jobs.keyed_count_sum(spark, BASE), cols)


def test_last_revision_is_the_final_average(spark):
    log = jobs.aggregate_changelog(spark, BASE)
    last = log.groupBy("pin_key", "window_start").agg(F.max(F.struct("txn_count", "amt_sum")).alias("r"))
    got = {(r.pin_key, r.window_start): (r.r.txn_count, round(r.r.amt_sum, 6)) for r in last.collect()}
    final = {
        (r.pin_key, r.window_start): (r.txn_count, round(r.amt_sum, 6))
        for r in jobs.ecommerce_window_average(spark, BASE).collect()
    }
    assert got == final
    msgs = jobs.analytics_changelog_messages(spark, BASE)
    assert msgs.count() == log.count()


def test_late_rows_plus_counted_rows_are_all_windowed_rows(spark):
    late = {(r.msg_partition, r.msg_offset) for r in jobs.late_data_cutoff(spark, BASE).collect()}
    counted = {
        (r.msg_partition, r.msg_offset)
        for r in jobs.aggregate_changelog(spark, BASE).select("msg_partition", "msg_offset").collect()
    }
    every = {(r.msg_partition, r.msg_offset) for r in jobs.tumbling_window(spark, BASE).collect()}
    assert late.isdisjoint(counted) and late | counted == every


def test_encoding_round_trips_through_decoding(spark):
    enc = jobs.encode_messages(spark, BASE)
    as_feed = enc.select(
        F.col("msg_key"),
        F.col("msg_value"),
        "msg_partition",
        "msg_offset",
        F.lit(None).cast("timestamp").alias("msg_ts"),
    )
    back = tx.decode(spark.createDataFrame(as_feed.rdd, ENVELOPE))
    cols = ["msg_partition", "msg_offset", "client_pin", "req_amt", "merchant", "utime"]
    assert {r.status for r in back.select("status").distinct().collect()} == {"ok"}
    assert _rows(back, cols) == _rows(jobs.land_transactions(spark, BASE), cols)


def test_swapping_join_sides_gives_the_same_pairs(spark):
    from cardstream.operators.interval_join import interval_join_sides
    from cardstream.plans.coupons import routed_debits

    routed = routed_debits(read_feed(spark, table_path(BASE, "txn_feed")))
    ab = interval_join_sides(routed, "branch", "supermarket", "cafe", left_prefix="l_", right_prefix="r_")
    ba = interval_join_sides(routed, "branch", "cafe", "supermarket", left_prefix="r_", right_prefix="l_")
    cols = ["pin_key", "l_partition", "l_offset", "r_partition", "r_offset"]
    assert _rows(ab, cols) == _rows(ba, cols)


def test_masked_pin_is_constant_and_debits_are_not_positive(spark):
    assert {r.client_pin for r in jobs.mask_client_pin(spark, BASE).select("client_pin").distinct().collect()} == {"xxxxxx"}
    assert jobs.filter_debits(spark, BASE).where(F.col("req_amt") > 0).count() == 0
    branches = jobs.branch_first_match(spark, BASE)
    assert branches.count() == branches.dropDuplicates(["msg_partition", "msg_offset"]).count()


def test_two_input_interval_join_agrees_with_the_shared_shuffle_one(spark):
    from pyspark.sql import functions as F

    from cardstream.operators.interval_join import interval_join, interval_join_sides
    from cardstream.plans.coupons import routed_debits

    routed = routed_debits(read_feed(spark, table_path(BASE, "txn_feed")))
    shared = interval_join_sides(routed, "branch", "supermarket", "cafe")
    two = interval_join(
        routed.where(F.col("branch") == "supermarket"), routed.where(F.col("branch") == "cafe"), distinct=True
    )
    cols = ["pin_key", "supermarket_partition", "supermarket_offset", "cafe_partition", "cafe_offset"]
    assert _rows(shared, cols) == _rows(two, cols)


def test_landing_run_writes_the_typed_table_and_its_quarantine(spark, scratch):
    from cardstream import runs

    out = runs.run_landing(spark, table_path(BASE, "txn_feed"), scratch)
    landed = spark.read.parquet(out["transactions"])
    want = jobs.land_transactions(spark, BASE)
    assert _rows(landed, want.columns) == _rows(want, want.columns)
    status = jobs.decode_messages(spark, BASE).groupBy("status").count()
    bad = sum(r["count"] for r in status.collect() if r.status != "ok")
    assert spark.read.parquet(out["quarantine"]).count() == bad


def test_kafka_columns_map_onto_the_envelope(spark):
    from cardstream.sources.feed import from_kafka

    # a made-up Kafka record with binary key and value
    kafka = spark.createDataFrame(
        [(bytearray(b"A"), bytearray(b'{"ClientPin":"A"}'), "t", 3, 7, None, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    row = from_kafka(kafka).first()
    assert (row.msg_key, row.msg_value, row.msg_partition, row.msg_offset) == ("A", '{"ClientPin":"A"}', 3, 7)
    assert from_kafka(kafka).schema == ENVELOPE


def test_raw_text_pre_test_changes_no_result(spark):
    from cardstream.sources.feed import distinct_messages

    feed = read_feed(spark, table_path(BASE, "txn_feed"))
    plain = distinct_messages(tx.filter_merchant(tx.decoded_ok(feed)).select(*jobs.DECODED_OUT))
    got = jobs.filter_merchant(spark, BASE)
    assert _rows(got, got.columns) == _rows(plain, got.columns)
    routed = tx.branch_first_match(tx.filter_debits(tx.decoded_ok(feed)).where(F.col("client_pin").isNotNull()))
    plain = distinct_messages(routed.select("msg_partition", "msg_offset", "branch", *jobs.DECODED_OUT[2:]))
    got = jobs.branch_first_match(spark, BASE)
    assert _rows(got, got.columns) == _rows(plain, got.columns)
