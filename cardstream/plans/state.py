"""Saved job state: compaction, incremental restarts and audits.

The windowed job stores appended revisions of per-window totals and the
coupon job an append-only ledger of issued coupons. These plans reduce them
to their current state, merge in what arrived after the committed offsets
(upserts keyed by client and window, or by the coupon's source messages),
and audit earlier issues against the current rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.functions.json_codec import record_json
from cardstream.functions.log_text import accumulator_line
from cardstream.operators.transactions import decode, is_debit
from cardstream.plans import coupons, window_average
from cardstream.plans.offsets import after_resume_point, broadcast_if_small, resume_points
from cardstream.schemas import (
    CAFE,
    COUPON_GROUP,
    PAIR_GAP_SECONDS,
    PAIR_ID,
    PIN_MASK,
    SUPERMARKETS,
    WINDOW_GROUP,
    WINDOW_SIZE_SECONDS,
)
from cardstream.sources.feed import distinct_messages

TOTALS_COLUMNS = ["client_pin", "window_start", "window_end", "txn_count", "amt_sum", "masked_pin", "updated_ts"]
LEDGER_COLUMNS = [
    "msg_key",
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
    "issued_ts",
]


def compact_window_totals(totals: DataFrame) -> DataFrame:
    """Current revision per ``(client_pin, window_start)`` with its revision count."""
    rest = [c for c in TOTALS_COLUMNS if c not in ("client_pin", "window_start", "updated_ts")]
    latest = totals.groupBy("client_pin", "window_start").agg(
        F.max(F.struct("updated_ts", *rest)).alias("r"),
        F.countDistinct("updated_ts").alias("revisions"),
    )
    return latest.select(
        "client_pin",
        "window_start",
        "r.window_end",
        "r.txn_count",
        "r.amt_sum",
        "r.masked_pin",
        "r.updated_ts",
        "revisions",
        (F.col("r.amt_sum") / F.col("r.txn_count")).alias("avg_req_amt"),
    )


def compact_coupon_ledger(ledger: DataFrame) -> DataFrame:
    """One coupon per source pair: the earliest issue, with the number of issues."""
    rest = [c for c in LEDGER_COLUMNS if c not in PAIR_ID and c != "issued_ts"]
    first = ledger.groupBy(*PAIR_ID).agg(
        F.min(F.struct("issued_ts", *rest)).alias("r"),
        F.countDistinct("issued_ts").alias("issues"),
    )
    cols = [F.col(f"r.{c}").alias(c) if c not in PAIR_ID else F.col(c) for c in LEDGER_COLUMNS]
    return first.select(*cols, "issues")


def resume_window_totals(
    feed: DataFrame,
    commits: DataFrame,
    totals: DataFrame,
    group: str = WINDOW_GROUP,
    size_seconds: int = WINDOW_SIZE_SECONDS,
    mask: str = PIN_MASK,
) -> DataFrame:
    """Saved window totals plus the counted rows after the group's resume point.

    The lateness rule is judged over the whole partition (as the job saw it);
    only the rows at or after the committed offset are added.
    """
    state = compact_window_totals(totals).select(
        F.col("client_pin").alias("pin_key"), "window_start", "txn_count", "amt_sum"
    )
    new_rows = after_resume_point(window_average.counted_rows(feed), commits, group)
    new = new_rows.groupBy("pin_key", "window_start").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("req_amt").alias("amt_sum")
    )
    merged = state.unionByName(new).groupBy("pin_key", "window_start").agg(
        F.sum("txn_count").alias("txn_count"), F.sum("amt_sum").alias("amt_sum")
    )
    return merged.select(
        "pin_key",
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {int(size_seconds)} SECONDS")).alias("window_end"),
        "txn_count",
        "amt_sum",
        F.lit(mask).alias("client_pin"),
        (F.col("amt_sum") / F.col("txn_count")).alias("avg_req_amt"),
    )


def new_coupons_since_commit(feed: DataFrame, commits: DataFrame, group: str = COUPON_GROUP) -> DataFrame:
    """Coupon pairs in which at least one message lies at or after its resume point.

    Only messages within the gap of the new ones' record times are read again, so the cost
    does not grow with the history.
    """
    new = after_resume_point(feed.select("msg_partition", "msg_offset", "msg_ts"), commits, group)
    gap = F.expr(f"INTERVAL {PAIR_GAP_SECONDS} SECONDS")
    first, last = new.agg(F.min("msg_ts") - gap, F.max("msg_ts") + gap).first()
    pairs = coupons.coupon_correlation(feed.where(F.col("msg_ts").between(F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp"))))
    points = resume_points(commits, group)
    s = points.select(F.col("msg_partition").alias("supermarket_partition"), F.col("resume_offset").alias("__s"))
    c = points.select(F.col("msg_partition").alias("cafe_partition"), F.col("resume_offset").alias("__c"))
    joined = pairs.join(broadcast_if_small(s), "supermarket_partition", "left").join(
        broadcast_if_small(c), "cafe_partition", "left"
    )
    s_new = F.col("__s").isNull() | (F.col("supermarket_offset") >= F.col("__s"))
    c_new = F.col("__c").isNull() | (F.col("cafe_offset") >= F.col("__c"))
    return joined.where(s_new | c_new).drop("__s", "__c")


def fresh_coupons(feed: DataFrame, commits: DataFrame, ledger: DataFrame, issued_ts, group: str = COUPON_GROUP) -> DataFrame:
    """New pairs since the commit whose source coordinates are not in the ledger."""
    new = new_coupons_since_commit(feed, commits, group)
    return new.join(ledger.select(*PAIR_ID), PAIR_ID, "left_anti").select(
        F.col("pin_key").alias("msg_key"),
        *[c for c in LEDGER_COLUMNS if c not in ("msg_key", "issued_ts")],
        F.lit(issued_ts).cast("timestamp").alias("issued_ts"),
    )


def missed_coupons(feed: DataFrame, commits: DataFrame, ledger: DataFrame, group: str = COUPON_GROUP) -> DataFrame:
    """Pairs of messages that the group had processed before it stopped, but that the ledger lacks.

    In a partition without a commit nothing was processed. Only processed messages are decoded and paired.
    """
    points = broadcast_if_small(resume_points(commits, group))
    processed = feed.join(points, "msg_partition").where(F.col("msg_offset") < F.col("resume_offset")).drop("resume_offset")
    pairs = coupons.coupon_correlation(processed).join(ledger.select(*PAIR_ID).distinct(), PAIR_ID, "left_anti")
    return pairs.select(F.col("pin_key").alias("msg_key"), *[c for c in LEDGER_COLUMNS if c not in ("msg_key", "issued_ts")])


def coupon_ledger_upsert(feed: DataFrame, commits: DataFrame, ledger: DataFrame, issued_ts, group: str = COUPON_GROUP) -> DataFrame:
    """The reduced ledger plus new coupons not yet issued (ledger rows win)."""
    current = compact_coupon_ledger(ledger).drop("issues")
    return current.select(*LEDGER_COLUMNS).unionByName(fresh_coupons(feed, commits, ledger, issued_ts, group))


def ledger_unmatched_coupons(feed: DataFrame, ledger: DataFrame, gap_seconds: int = PAIR_GAP_SECONDS) -> DataFrame:
    """Ledger coupons the current pairing rule would not issue, with the reason.

    Each coupon's two source messages are looked up by their coordinates and
    the pairing rule is re-checked on them, instead of re-running the whole
    pairing over the feed. Only messages that the ledger names are decoded.
    """
    book = compact_coupon_ledger(ledger).select("msg_key", *PAIR_ID, "issued_ts")
    source = lambda side: ledger.select(F.col(f"{side}_partition").alias("msg_partition"), F.col(f"{side}_offset").alias("msg_offset"))
    named = feed.join(source("supermarket").union(source("cafe")), ["msg_partition", "msg_offset"], "left_semi")
    msgs = distinct_messages(decode(named, ["msg_partition", "msg_offset", "msg_ts"]))

    def side(prefix: str) -> DataFrame:
        return msgs.select(
            F.col("msg_partition").alias(f"{prefix}_partition"),
            F.col("msg_offset").alias(f"{prefix}_offset"),
            F.lit(True).alias(f"{prefix}_stored"),
            *[F.col(c).alias(f"{prefix}_{c}") for c in ("status", "msg_ts", "client_pin", "req_amt", "merchant")],
        )

    j = book.join(side("supermarket"), ["supermarket_partition", "supermarket_offset"], "left").join(
        side("cafe"), ["cafe_partition", "cafe_offset"], "left"
    )

    def s(name: str):
        return F.col(f"supermarket_{name}")

    def c(name: str):
        return F.col(f"cafe_{name}")

    gap = F.abs(F.unix_micros(c("msg_ts")) - F.unix_micros(s("msg_ts"))) <= F.lit(int(gap_seconds) * 1_000_000)
    is_pair = (
        (s("status") == "ok")
        & (c("status") == "ok")
        & (s("merchant") == F.lit(SUPERMARKETS))
        & (c("merchant") == F.lit(CAFE))
        & is_debit(s("req_amt"))
        & is_debit(c("req_amt"))
        & s("client_pin").isNotNull()
        & (s("client_pin") == c("client_pin"))
        & gap
    )
    missing = s("stored").isNull() | c("stored").isNull()
    reason = F.when(missing, F.lit("missing_message")).otherwise(F.lit("not_a_pair"))
    return j.where(missing | ~F.coalesce(is_pair, F.lit(False))).select(
        "msg_key", *PAIR_ID, "issued_ts", reason.alias("reason")
    )


def encode_window_state(totals: DataFrame) -> DataFrame:
    """Current window state as keyed accumulator messages and log text."""
    state = compact_window_totals(totals)
    return state.select(
        F.col("client_pin").alias("msg_key"),
        "window_start",
        "window_end",
        record_json(
            ClientPin=F.col("masked_pin"), count=F.col("txn_count"), sum=F.col("amt_sum")
        ).alias("msg_value"),
        accumulator_line(F.col("masked_pin"), F.col("txn_count"), F.col("amt_sum")).alias("line"),
    )


# The same results stated in SQL (DuckDB dialect, tables registered as views under
# their names), used by the tests to check the compactions above on whole tables.

COMPACT_WINDOW_TOTALS_SQL = """
WITH n AS (
    SELECT client_pin, window_start, count(DISTINCT updated_ts) AS revisions
    FROM window_totals GROUP BY client_pin, window_start
),
l AS (
    SELECT *, row_number() OVER (PARTITION BY client_pin, window_start ORDER BY updated_ts DESC) AS rn
    FROM window_totals
)
SELECT l.client_pin, l.window_start, l.window_end, l.txn_count, l.amt_sum, l.masked_pin, l.updated_ts,
       n.revisions, l.amt_sum / l.txn_count AS avg_req_amt
FROM l JOIN n ON n.client_pin = l.client_pin AND n.window_start = l.window_start
WHERE l.rn = 1
"""

COMPACT_COUPON_LEDGER_SQL = """
WITH n AS (
    SELECT supermarket_partition, supermarket_offset, cafe_partition, cafe_offset,
           count(DISTINCT issued_ts) AS issues
    FROM coupon_ledger GROUP BY ALL
),
f AS (
    SELECT *, row_number() OVER (
        PARTITION BY supermarket_partition, supermarket_offset, cafe_partition, cafe_offset
        ORDER BY issued_ts) AS rn
    FROM coupon_ledger
)
SELECT f.msg_key, f.client_pin, f.cafe_req_amt, f.cafe_merchant, f.cafe_utime,
       f.supermarket_req_amt, f.supermarket_merchant, f.supermarket_utime,
       f.supermarket_partition, f.supermarket_offset, f.cafe_partition, f.cafe_offset,
       f.issued_ts, n.issues
FROM f JOIN n USING (supermarket_partition, supermarket_offset, cafe_partition, cafe_offset)
WHERE f.rn = 1
"""
