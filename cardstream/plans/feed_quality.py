"""Feed-quality reports: rejects, producer retries, lateness and clock skew.

These watch the raw topic so that operators can choose the jobs' lateness
and buffering limits and the event-time source from measurements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.functions.event_time import payload_timestamp
from cardstream.operators.transactions import decode, with_reject_reason
from cardstream.plans.coupons import with_arrival_lateness
from cardstream.schemas import MESSAGE_ID
from cardstream.sources.feed import distinct_messages


def rejected_messages(feed: DataFrame) -> DataFrame:
    """Messages that would stop either job, with the first reason that applies."""
    tagged = with_reject_reason(decode(feed, MESSAGE_ID))
    rejected = tagged.where(F.col("reject_reason").isNotNull()).select(*MESSAGE_ID, "reject_reason")
    return distinct_messages(rejected)


def reject_summary(feed: DataFrame) -> DataFrame:
    """Rejected messages per partition and reason, with the offset range."""
    return rejected_messages(feed).groupBy("msg_partition", "reject_reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def retried_messages(feed: DataFrame) -> DataFrame:
    """Messages delivered at several offsets of one partition: equal key, body and record time.

    Groups on a digest of the exact text, so that no body is shuffled; archive copies share an offset and count once.
    """
    return (
        feed.where(F.col("msg_value").isNotNull())
        .groupBy("msg_partition", "msg_key", F.sha2(F.col("msg_value"), 256), "msg_ts")
        .agg(
            F.countDistinct("msg_offset").alias("copies"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        .where(F.col("copies") > 1)
        .select("msg_partition", "msg_key", "msg_ts", "copies", "first_offset", "last_offset")
    )


def lateness_profile(feed: DataFrame, block_size: int | None = None) -> DataFrame:
    """Per partition: how far messages arrive behind the partition's record time."""
    kw = {} if block_size is None else {"block_size": block_size}
    msgs = with_arrival_lateness(feed.select("msg_partition", "msg_offset", "msg_ts"), **kw)
    late = F.col("late_ms")
    return msgs.groupBy("msg_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(late > 0, 1)).alias("late"),
        F.count(F.when(late > 880_000, 1)).alias("late_over_880s"),
        F.count(F.when(late > 83_700_000, 1)).alias("late_over_1395min"),
        F.max(late).alias("max_late_ms"),
        F.min("msg_ts").alias("min_ts"),
        F.max("msg_ts").alias("max_ts"),
    )


def clock_skew_profile(feed: DataFrame) -> DataFrame:
    """Per partition: device time text against record time, for decodable messages."""
    d = decode(feed, ["msg_partition", "msg_offset", "msg_ts"]).where(F.col("status") == "ok")
    d = distinct_messages(d.select("msg_partition", "msg_offset", "msg_ts", "utime"))
    payload = payload_timestamp(F.col("utime"))
    skew = F.unix_millis(payload) - F.unix_millis(F.col("msg_ts"))
    rows = d.select("msg_partition", payload.alias("payload_ts"), skew.alias("skew_ms"))
    s = F.abs(F.col("skew_ms"))
    return rows.groupBy("msg_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("payload_ts").isNull(), 1)).alias("unparsed"),
        F.count(F.when(s > 60_000, 1)).alias("over_1min"),
        F.count(F.when(s > 2_700_000, 1)).alias("over_45min"),
        F.min("skew_ms").alias("min_skew_ms"),
        F.max("skew_ms").alias("max_skew_ms"),
    )


# The same results stated in SQL (DuckDB dialect, tables registered as views under
# their names), used by the tests to check the reports above on whole tables.

RETRIED_MESSAGES_SQL = """
SELECT msg_partition, msg_key, msg_ts,
       count(DISTINCT msg_offset) AS copies, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM txn_feed
WHERE msg_value IS NOT NULL
GROUP BY msg_partition, msg_key, msg_value, msg_ts
HAVING count(DISTINCT msg_offset) > 1
"""

LATENESS_PROFILE_SQL = """
WITH m AS (SELECT DISTINCT msg_partition, msg_offset, msg_ts FROM txn_feed),
l AS (
    SELECT *, max(msg_ts) OVER (
        PARTITION BY msg_partition ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_ts
    FROM m
),
k AS (
    SELECT *, greatest(0, coalesce((epoch_us(prev_ts) - epoch_us(msg_ts)) // 1000, 0)) AS late_ms FROM l
)
SELECT msg_partition, count(*) AS messages,
       count(*) FILTER (WHERE late_ms > 0) AS late,
       count(*) FILTER (WHERE late_ms > 880000) AS late_over_880s,
       count(*) FILTER (WHERE late_ms > 83700000) AS late_over_1395min,
       max(late_ms) AS max_late_ms, min(msg_ts) AS min_ts, max(msg_ts) AS max_ts
FROM k GROUP BY msg_partition
"""


def client_skew_profile(feed: DataFrame) -> DataFrame:
    """Per partition: decodable messages, distinct client pins and the busiest pin.

    The jobs group and join on the client pin, so one very busy client makes
    its shuffle groups large; this report shows how large, per partition.
    Two aggregations, both combined map-side: per (partition, pin), then per
    partition, taking the busiest pin with ``max`` over (count, pin).
    """
    d = decode(feed, ["msg_partition", "msg_offset"]).where(F.col("status") == "ok")
    d = distinct_messages(d.select("msg_partition", "msg_offset", "client_pin"))
    per_pin = d.where(F.col("client_pin").isNotNull()).groupBy("msg_partition", "client_pin").agg(
        F.count(F.lit(1)).alias("n")
    )
    pins = per_pin.groupBy("msg_partition").agg(
        F.count(F.lit(1)).alias("distinct_pins"),
        F.max(F.struct("n", "client_pin")).alias("top"),
    )
    totals = d.groupBy("msg_partition").agg(F.count(F.lit(1)).alias("messages"))
    return totals.join(pins, "msg_partition", "left").select(
        "msg_partition",
        "messages",
        F.coalesce(F.col("distinct_pins"), F.lit(0).cast("long")).alias("distinct_pins"),
        F.col("top.client_pin").alias("top_pin"),
        F.coalesce(F.col("top.n"), F.lit(0).cast("long")).alias("top_pin_messages"),
        (F.coalesce(F.col("top.n"), F.lit(0)) / F.col("messages")).alias("top_pin_share"),
    )


def hourly_volume(feed: DataFrame) -> DataFrame:
    """Per partition and hour of record time: messages, decodable ones and distinct pins.

    Sizes shuffle partitions and streaming triggers for peak hours. Both
    counts combine map-side; the distinct pins are counted per (partition,
    hour) group, which a single busy client cannot make larger than the
    number of clients active in that hour.
    """
    d = decode(feed, ["msg_partition", "msg_offset", "msg_ts"])
    d = distinct_messages(d.select("msg_partition", "msg_offset", "msg_ts", "status", "client_pin"))
    # epoch-aligned hours, whatever the session time zone
    hour = F.window("msg_ts", "1 hour").start.alias("hour")
    return d.groupBy("msg_partition", hour).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("status") == "ok", 1)).alias("decodable"),
        F.countDistinct("client_pin").alias("distinct_pins"),
    )
