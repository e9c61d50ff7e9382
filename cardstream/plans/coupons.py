"""Coupon job: pair a client's supermarket and cafe debits made close in time.

Plan: decode -> keep debits with a pin -> mask the pin -> route by merchant
(supermarket first, then cafe; others dropped) -> interval join on the raw pin
within the gap (both bounds included, either visit first, every m x n
combination) -> flatten into the coupon record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.functions.event_time import payload_timestamp
from cardstream.functions.json_codec import may_hold_string
from cardstream.operators.interval_join import interval_join_sides
from cardstream.operators.scan import DEFAULT_BLOCK_SIZE, running_max
from cardstream.operators.transactions import (
    ENVELOPE_KEEP,
    branch_first_match,
    decoded_ok,
    decoded_with_string,
    is_debit,
    mask_client_pin,
)
from cardstream.schemas import CAFE, PAIR_GAP_SECONDS, PIN_MASK, SUPERMARKETS

PAIR_COLUMNS = [
    "pin_key",
    "client_pin",
    "cafe_req_amt",
    "cafe_merchant",
    "cafe_utime",
    "supermarket_req_amt",
    "supermarket_merchant",
    "supermarket_utime",
    "supermarket_partition",
    "supermarket_offset",
    "cafe_partition",
    "cafe_offset",
]
SIDE_VALUES = ["req_amt", "merchant", "utime"]


def routed_debits(feed: DataFrame, keep_extra: tuple[str, ...] = ()) -> DataFrame:
    """Masked debits with a pin, tagged ``branch`` = 'supermarket' or 'cafe'.

    Bodies that cannot hold either category text are skipped before parsing.
    ``feed`` may be decoded already.
    """
    txns = decoded_with_string(feed, [SUPERMARKETS, CAFE], ENVELOPE_KEEP + list(keep_extra))
    debits = mask_client_pin(txns.where(is_debit() & F.col("client_pin").isNotNull()))
    return branch_first_match(debits)


def project_pair(joined: DataFrame, mask: str = PIN_MASK) -> DataFrame:
    """Flatten a joined pair into the coupon record; null amounts become 0.0."""
    return joined.select(
        "pin_key",
        F.lit(mask).alias("client_pin"),
        F.coalesce(F.col("cafe_req_amt"), F.lit(0.0)).alias("cafe_req_amt"),
        "cafe_merchant",
        "cafe_utime",
        F.coalesce(F.col("supermarket_req_amt"), F.lit(0.0)).alias("supermarket_req_amt"),
        "supermarket_merchant",
        "supermarket_utime",
        "supermarket_partition",
        "supermarket_offset",
        "cafe_partition",
        "cafe_offset",
    )


def pair_sides(
    routed: DataFrame,
    time_col: str = "msg_ts",
    gap_seconds: int = PAIR_GAP_SECONDS,
    carry: tuple[str, ...] = tuple(SIDE_VALUES),
) -> DataFrame:
    """Join the supermarket branch with the cafe branch of ``routed``."""
    return interval_join_sides(
        routed, "branch", "supermarket", "cafe", time_col=time_col, gap_seconds=gap_seconds, carry=carry
    )


def coupon_pairs(
    feed: DataFrame,
    time_source: str = "record",
    gap_seconds: int = PAIR_GAP_SECONDS,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Joined pairs before projection: pin, both sides' coordinates, times and values."""
    routed = routed_debits(feed, tuple(extra))
    if time_source == "record":
        routed = routed.withColumn("event_ts", F.col("msg_ts"))
    elif time_source == "payload":
        routed = routed.withColumn("event_ts", payload_timestamp(F.col("utime"))).where(
            F.col("event_ts").isNotNull()
        )
    else:
        raise ValueError("time_source must be 'record' or 'payload'")
    return pair_sides(routed, "event_ts", gap_seconds, tuple(SIDE_VALUES) + ("msg_ts",) + tuple(extra))


def coupon_correlation(feed: DataFrame, time_source: str = "record") -> DataFrame:
    """Every coupon: one row per matching supermarket x cafe debit pair."""
    return project_pair(coupon_pairs(feed, time_source)).select(*PAIR_COLUMNS)


def merchant_join(feed: DataFrame, gap_seconds: int = PAIR_GAP_SECONDS) -> DataFrame:
    """Supermarket x cafe transactions of one client within the gap, any amount."""
    feed = feed.where(may_hold_string(F.col("msg_value"), [SUPERMARKETS, CAFE]))
    txns = decoded_ok(feed).where(F.col("client_pin").isNotNull()).withColumn("pin_key", F.col("client_pin"))
    routed = branch_first_match(txns)
    return interval_join_sides(
        routed, "branch", "supermarket", "cafe", gap_seconds=gap_seconds, carry=tuple(SIDE_VALUES)
    )


def with_arrival_lateness(msgs: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """One row per message with ``late_ms``: how far its record time trails the
    largest record time at smaller offsets of its partition (0 if none).

    ``msgs`` must cover every message of the partitions (the maximum runs over
    all of them); project it to the columns needed later, since they are
    shuffled once by the scan.
    """
    scanned = running_max(msgs, "msg_ts", "__prev_max", inclusive=False, block_size=block_size, distinct=True)
    late = F.greatest(
        F.lit(0).cast("long"),
        F.coalesce(F.unix_millis("__prev_max") - F.unix_millis("msg_ts"), F.lit(0).cast("long")),
    )
    return scanned.withColumn("late_ms", late).drop("__prev_max")
