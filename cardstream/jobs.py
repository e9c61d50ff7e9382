"""Named jobs over a folder of tables, each ``(spark, base_dir) -> DataFrame``.

``base_dir`` holds ``txn_feed.parquet``, ``feed_commits.parquet``, ``feed_batches.parquet``,
``window_totals.parquet`` and ``coupon_ledger.parquet``. Every job reads the
whole tables it needs and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.functions.event_time import payload_timestamp
from cardstream.functions.json_codec import may_hold_string
from cardstream.functions.pin_token import pin_token
from cardstream.operators import transactions as tx
from cardstream.plans import affinity, batches, body_schema, coupons, feed_quality, offsets, quarantine, state, trips, visits, window_average
from cardstream.schemas import CAFE, COUPON_GROUP, ECOMMERCE, ENVELOPE_COLUMNS, SUPERMARKETS, WINDOW_GROUP
from cardstream.sinks import topics
from cardstream.sources.feed import (
    distinct_messages,
    read_batches,
    read_commits,
    read_coupon_ledger,
    read_feed,
    read_window_totals,
    table_path,
)

DECODED_OUT = ["msg_partition", "msg_offset", "msg_ts", "client_pin", "req_amt", "merchant", "utime"]
REPLAY_SINCE = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)


def feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, table_path(base_dir, "txn_feed"))


def commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_commits(spark, table_path(base_dir, "feed_commits"))


def read_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_batches(spark, table_path(base_dir, "feed_batches"))


def totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_window_totals(spark, table_path(base_dir, "window_totals"))


def ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_coupon_ledger(spark, table_path(base_dir, "coupon_ledger"))


# --- messages and codecs ---------------------------------------------------


SOURCE_MESSAGES_SQL = """
SELECT DISTINCT msg_key, msg_value, msg_partition, msg_offset, msg_ts FROM txn_feed
"""


def source_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic from its earliest offset, one envelope row per message."""
    return distinct_messages(feed(spark, base_dir).select(*ENVELOPE_COLUMNS))


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message with its decode status and typed transaction fields."""
    d = tx.decode(feed(spark, base_dir))
    return distinct_messages(d).select(
        "msg_partition", "msg_offset", "msg_key", "msg_ts", "status", "client_pin", "req_amt", "merchant", "utime"
    )


def normalize_field_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which declared spelling supplied each field of each decodable message."""
    return distinct_messages(tx.field_spellings(feed(spark, base_dir)))


def validate_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that would stop a job, with the first reason that applies."""
    return feed_quality.rejected_messages(feed(spark, base_dir))


def encode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decodable transactions as canonical JSON keyed by client pin."""
    return topics.transaction_messages(distinct_messages(tx.decoded_ok(feed(spark, base_dir))))


def render_log_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decodable transactions as fixed-order log text."""
    return topics.transaction_log_lines(distinct_messages(tx.decoded_ok(feed(spark, base_dir))))


def payload_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device time text of each decodable transaction parsed to a UTC timestamp."""
    d = distinct_messages(tx.decoded_ok(feed(spark, base_dir)).select("msg_partition", "msg_offset", "utime"))
    return d.withColumn("payload_ts", payload_timestamp(F.col("utime")))


def land_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed transaction table: every decodable message, nothing cleaned."""
    d = tx.decoded_ok(feed(spark, base_dir))
    return distinct_messages(d).select(
        "msg_partition", "msg_offset", "msg_key", "msg_ts", "client_pin", "req_amt", "merchant", "utime"
    )


def share_without_pins(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """The typed transaction table with a token for each client instead of the pin.

    The secret is ``CARDSTREAM_PIN_SECRET`` of the environment if none is given. Without either
    it is a new one, whose tokens can't be compared with those of other runs.
    """
    secret = secret or os.environ.get("CARDSTREAM_PIN_SECRET") or secrets.token_hex()
    token = pin_token(F.col("client_pin"), secret).alias("client_token")
    return land_transactions(spark, base_dir).select("msg_partition", "msg_offset", token, "msg_ts", "req_amt", "merchant", "utime")


# --- routing ---------------------------------------------------------------


def filter_debits(spark: SparkSession, base_dir: str) -> DataFrame:
    d = tx.filter_debits(tx.decoded_ok(feed(spark, base_dir)))
    return distinct_messages(d.select(*DECODED_OUT))


def filter_merchant(spark: SparkSession, base_dir: str, category: str = ECOMMERCE) -> DataFrame:
    f = feed(spark, base_dir).where(may_hold_string(F.col("msg_value"), [category]))
    d = tx.filter_merchant(tx.decoded_ok(f), category)
    return distinct_messages(d.select(*DECODED_OUT))


def branch_first_match(spark: SparkSession, base_dir: str) -> DataFrame:
    f = feed(spark, base_dir).where(may_hold_string(F.col("msg_value"), [SUPERMARKETS, CAFE]))
    d = tx.filter_debits(tx.decoded_ok(f)).where(F.col("client_pin").isNotNull())
    routed = tx.branch_first_match(d)
    return distinct_messages(routed.select("msg_partition", "msg_offset", "branch", *DECODED_OUT[2:]))


def rekey_by_client(spark: SparkSession, base_dir: str) -> DataFrame:
    d = tx.rekey_by_client(tx.filter_debits(tx.decoded_ok(feed(spark, base_dir))))
    return distinct_messages(
        d.select("msg_partition", "msg_offset", "old_key", "pin_key", "msg_ts", "req_amt", "merchant", "utime")
    )


def mask_client_pin(spark: SparkSession, base_dir: str) -> DataFrame:
    d = tx.mask_client_pin(tx.filter_debits(tx.decoded_ok(feed(spark, base_dir))))
    return distinct_messages(
        d.select("msg_partition", "msg_offset", "pin_key", "client_pin", "msg_ts", "req_amt", "merchant", "utime")
    )


# --- windowed average ------------------------------------------------------


def ecommerce_window_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean E-Commerce debit per client and 20 s window after the lateness rule."""
    return window_average.window_average(feed(spark, base_dir))


def ecommerce_window_average_payload_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_average.window_average(feed(spark, base_dir), time_source="payload")


def tumbling_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_average.tumbling_windows(feed(spark, base_dir))


def keyed_count_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    t = window_average.window_count_sum(feed(spark, base_dir))
    return t.select("pin_key", "window_start", "window_end", "txn_count", "amt_sum", "client_pin")


def keyed_average(spark: SparkSession, base_dir: str) -> DataFrame:
    t = window_average.window_count_sum(feed(spark, base_dir))
    return t.select("pin_key", "window_start", "client_pin", (F.col("amt_sum") / F.col("txn_count")).alias("avg_req_amt"))


def hopping_window(spark: SparkSession, base_dir: str) -> DataFrame:
    t = window_average.hopping_average(feed(spark, base_dir))
    return t.select("pin_key", "window_start", "window_end", "txn_count", "amt_sum", "avg_req_amt", "client_pin")


def category_window_average(spark: SparkSession, base_dir: str) -> DataFrame:
    t = window_average.window_count_sum(feed(spark, base_dir), category=None)
    return t.select(
        "merchant",
        "pin_key",
        "window_start",
        "window_end",
        "txn_count",
        "amt_sum",
        (F.col("amt_sum") / F.col("txn_count")).alias("avg_req_amt"),
        "client_pin",
    )


def late_data_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_average.late_rows(feed(spark, base_dir))


def aggregate_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    r = window_average.changelog(feed(spark, base_dir))
    return r.select(
        "msg_partition", "msg_offset", "pin_key", "window_start", "txn_count", "amt_sum", "avg_req_amt", "client_pin"
    )


def analytics_changelog_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return topics.revision_messages(window_average.changelog(feed(spark, base_dir)))


# --- coupons ---------------------------------------------------------------


def coupon_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every supermarket x cafe debit pair of one client within 45 minutes."""
    return coupons.coupon_correlation(feed(spark, base_dir))


def coupon_correlation_payload_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return coupons.coupon_correlation(feed(spark, base_dir), time_source="payload")


def interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    j = coupons.merchant_join(feed(spark, base_dir))
    return j.select(
        "pin_key",
        "supermarket_partition",
        "supermarket_offset",
        "supermarket_ts",
        "cafe_partition",
        "cafe_offset",
        "cafe_ts",
    )


def project_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    return coupons.project_pair(coupons.merchant_join(feed(spark, base_dir))).drop("pin_key")


def join_out_of_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coupon pairs in which a message arrived behind later-stamped messages.

    Arrival lateness is scanned on record times alone (no body parsing); only
    the messages that are late at all (a small share) meet the pairs.
    """
    f = feed(spark, base_dir)
    late = (
        coupons.with_arrival_lateness(f.select("msg_partition", "msg_offset", "msg_ts"))
        .where(F.col("late_ms") > 0)
        .select("msg_partition", "msg_offset", "late_ms")
    )

    def side(prefix: str) -> DataFrame:
        return late.select(
            F.col("msg_partition").alias(f"{prefix}_partition"),
            F.col("msg_offset").alias(f"{prefix}_offset"),
            F.col("late_ms").alias(f"{prefix}_late_ms"),
        )

    pairs = coupons.coupon_pairs(f)
    joined = pairs.join(side("supermarket"), ["supermarket_partition", "supermarket_offset"], "left").join(
        side("cafe"), ["cafe_partition", "cafe_offset"], "left"
    )
    zero = F.lit(0).cast("long")
    return joined.where(F.col("supermarket_late_ms").isNotNull() | F.col("cafe_late_ms").isNotNull()).select(
        "pin_key",
        "supermarket_partition",
        "supermarket_offset",
        "cafe_partition",
        "cafe_offset",
        F.coalesce(F.col("supermarket_late_ms"), zero).alias("supermarket_late_ms"),
        F.coalesce(F.col("cafe_late_ms"), zero).alias("cafe_late_ms"),
    )


def coupon_display_time_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    p = coupons.coupon_correlation(feed(spark, base_dir))
    s_ts = payload_timestamp(F.col("supermarket_utime"))
    c_ts = payload_timestamp(F.col("cafe_utime"))
    gap = F.abs(F.unix_millis(c_ts) - F.unix_millis(s_ts))
    return (
        p.withColumn("gap_ms", gap)
        .where(F.col("gap_ms").isNull() | (F.col("gap_ms") > 2_700_000))
        .select(
            "pin_key",
            "supermarket_partition",
            "supermarket_offset",
            "cafe_partition",
            "cafe_offset",
            "cafe_utime",
            "supermarket_utime",
            "gap_ms",
        )
    )


def coupon_counts_per_client(spark: SparkSession, base_dir: str) -> DataFrame:
    p = coupons.coupon_pairs(feed(spark, base_dir))
    return p.groupBy("pin_key").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.countDistinct("supermarket_partition", "supermarket_offset").alias("supermarket_msgs"),
        F.countDistinct("cafe_partition", "cafe_offset").alias("cafe_msgs"),
        F.least(F.min("supermarket_msg_ts"), F.min("cafe_msg_ts")).alias("first_pair_ts"),
    )


def shopping_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each client's debits grouped into trips that end after 45 minutes without a purchase."""
    return trips.shopping_trips(feed(spark, base_dir))


def merchant_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches and clients of every two merchant categories visited within 45 minutes."""
    return affinity.merchant_affinity(feed(spark, base_dir))


def message_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every member of the message bodies with its types, to find unread fields and new spellings."""
    return body_schema.message_schema(feed(spark, base_dir))


# --- publishing ------------------------------------------------------------


def sink_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    f = feed(spark, base_dir)
    return topics.topic_messages(window_average.window_average(f), coupons.coupon_correlation(f))


def sink_labelled_log(spark: SparkSession, base_dir: str) -> DataFrame:
    f = feed(spark, base_dir)
    return topics.labelled_log(window_average.window_average(f), coupons.coupon_correlation(f))


# --- feed quality ----------------------------------------------------------


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_quality.reject_summary(feed(spark, base_dir))


def retried_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_quality.retried_messages(feed(spark, base_dir))


def lateness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_quality.lateness_profile(feed(spark, base_dir))


def clock_skew_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_quality.clock_skew_profile(feed(spark, base_dir))


def hourly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition and hour: messages, decodable messages and distinct pins."""
    return feed_quality.hourly_volume(feed(spark, base_dir))


def client_skew_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition: decodable messages, distinct pins and the busiest pin's share."""
    return feed_quality.client_skew_profile(feed(spark, base_dir))


def recover_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected messages that pass when they are read more leniently."""
    return quarantine.recover(quarantine.rejected(feed(spark, base_dir)))


def compare_with_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-Commerce debits beside the client's average known at that moment."""
    return visits.compare_with_average(feed(spark, base_dir), totals(spark, base_dir))


def coupon_return_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The client's next supermarket and cafe visits after each issued coupon."""
    return visits.coupon_return_visits(feed(spark, base_dir), ledger(spark, base_dir))


def match_refunds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refunds and the purchases that they reverse."""
    return visits.match_refunds(feed(spark, base_dir))


# --- consumer progress -----------------------------------------------------


def resume_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return offsets.resume_offsets(commits(spark, base_dir))


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return offsets.consumer_lag(feed(spark, base_dir), commits(spark, base_dir))


def commit_resets(spark: SparkSession, base_dir: str) -> DataFrame:
    return offsets.commit_resets(commits(spark, base_dir))


def resume_incremental(spark: SparkSession, base_dir: str, group: str = WINDOW_GROUP) -> DataFrame:
    return offsets.resume_incremental(feed(spark, base_dir), commits(spark, base_dir), group)


def replay_from_timestamp(spark: SparkSession, base_dir: str, since=REPLAY_SINCE) -> DataFrame:
    return offsets.replay_from_timestamp(feed(spark, base_dir), since)


# --- saved state -----------------------------------------------------------


def compact_window_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return state.compact_window_totals(totals(spark, base_dir))


def compact_coupon_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return state.compact_coupon_ledger(ledger(spark, base_dir))


def encode_window_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return state.encode_window_state(totals(spark, base_dir))


def resume_window_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return state.resume_window_totals(feed(spark, base_dir), commits(spark, base_dir), totals(spark, base_dir))


def coupon_ledger_upsert(spark: SparkSession, base_dir: str, issued_ts=None) -> DataFrame:
    when = issued_ts or dt.datetime.now(dt.timezone.utc)
    return state.coupon_ledger_upsert(
        feed(spark, base_dir), commits(spark, base_dir), ledger(spark, base_dir), when, COUPON_GROUP
    )


def ledger_unmatched_coupons(spark: SparkSession, base_dir: str) -> DataFrame:
    return state.ledger_unmatched_coupons(feed(spark, base_dir), ledger(spark, base_dir))


def backfill_missed_coupons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coupons earned before the coupon job's last stop that were never issued."""
    return state.missed_coupons(feed(spark, base_dir), commits(spark, base_dir), ledger(spark, base_dir))


# --- what continuous runs knew ----------------------------------------------


def window_average_watermark_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows whose average depends on how lateness is judged: per partition, or by one watermark."""
    return batches.window_average_watermark_gap(feed(spark, base_dir), read_history(spark, base_dir))


def coupon_state_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debits that the continuous coupon job holds per client and hour."""
    return batches.coupon_state_size(feed(spark, base_dir), read_history(spark, base_dir))


def late_after_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that the continuous windowed average drops only because it had stopped."""
    return batches.late_after_restart(feed(spark, base_dir), read_history(spark, base_dir))


# --- streaming -------------------------------------------------------------


def ecommerce_window_average_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The windowed average run as a stream to the end of the feed, late rows dropped; its current state."""
    from cardstream.streaming import jobs as streaming
    from cardstream.streaming.runner import job_folder, replay_in_arrival_order

    path = table_path(base_dir, "txn_feed")
    folder = job_folder(spark, "window_average", path)
    replayed = replay_in_arrival_order(spark, path, f"{folder}/replay")
    _, changelog = streaming.run_window_average_stream(spark, replayed, folder)
    return streaming.latest_revisions(spark, changelog)


def coupon_correlation_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The coupon pairing run as a stream-stream join to the end of the feed."""
    from cardstream.streaming import jobs as streaming

    _, table = streaming.run_coupon_stream(spark, table_path(base_dir, "txn_feed"))
    return spark.read.parquet(table).drop("batch_id")


def land_transactions_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed transaction table landed by a resumable stream."""
    from cardstream.streaming import jobs as streaming

    _, landed, _ = streaming.run_landing_stream(spark, table_path(base_dir, "txn_feed"))
    return streaming.landed_table(spark, landed)


def publish_topics_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both output topics after a continuous run over the feed, its bad messages in quarantine."""
    from cardstream.streaming.publish import published, run_publish_stream
    from cardstream.streaming.runner import growing_archive, job_folder

    path = table_path(base_dir, "txn_feed")
    folder = job_folder(spark, "publish", path)
    for arrived in growing_archive(spark, path, f"{folder}/replay", slices=4):
        run_publish_stream(spark, arrived, folder)
    return published(spark, folder)
