"""Merchant categories that clients combine within a short time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardstream.operators.transactions import decoded_ok, filter_debits
from cardstream.schemas import MESSAGE_ID, PAIR_GAP_SECONDS

#: Length of a stretch of a client's time line, in gaps.
STRETCH_GAPS = 4


def merchant_affinity(feed: DataFrame, gap_seconds: int = PAIR_GAP_SECONDS) -> DataFrame:
    """Matches and clients for every two categories with debits of one client at most ``gap_seconds`` apart.

    m debits of one category near n of another are m x n matches, which are counted but never
    formed. Time lines are cut into stretches, so that a busy client's is spread over tasks; a
    debit within the gap of a neighbouring stretch is also part of that one. In a stretch each
    other category has a running count of its debits. For a debit at t its matches are that count
    at t + gap less the count just before t - gap.
    """
    gap, stretch = int(gap_seconds) * 1_000_000, int(gap_seconds) * 1_000_000 * STRETCH_GAPS
    txns = filter_debits(decoded_ok(feed, [*MESSAGE_ID, "msg_ts"])).where(F.col("client_pin").isNotNull() & F.col("merchant").isNotNull())
    debits = txns.dropDuplicates(MESSAGE_ID).groupBy("client_pin", "merchant", F.unix_micros("msg_ts").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    at = F.col("at")
    near = debits.withColumn("stretch", F.explode(F.sequence(F.floor((at - gap) / stretch), F.floor((at + gap) / stretch))))
    line = ["client_pin", "stretch"]
    categories = near.select(*line, F.col("merchant").alias("other")).distinct()
    asking = debits.withColumn("stretch", F.floor(at / stretch)).join(categories, line).where(F.col("merchant") < F.col("other"))

    points = near.select(*line, F.col("merchant").alias("other"), "at", F.lit(1).alias("turn"), "n", F.lit(None).cast("string").alias("merchant"), F.lit(0).cast("long").alias("weight"))
    ask = lambda time, turn, weight: asking.select(*line, "other", time.alias("at"), F.lit(turn).alias("turn"), F.lit(0).cast("long").alias("n"), "merchant", (weight * F.col("n")).alias("weight"))
    events = points.unionByName(ask(at - gap, 0, -1)).unionByName(ask(at + gap, 2, 1))
    so_far = Window.partitionBy(*line, "other").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = events.withColumn("count", F.sum("n").over(so_far)).where(F.col("merchant").isNotNull())
    of_client = counted.groupBy("client_pin", "merchant", "other").agg(F.sum(F.col("count") * F.col("weight")).alias("matches")).where(F.col("matches") > 0)
    return of_client.groupBy(F.col("merchant").alias("merchant_a"), F.col("other").alias("merchant_b")).agg(F.sum("matches").alias("matches"), F.count(F.lit(1)).alias("clients"))
