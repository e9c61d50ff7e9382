"""Debits in the light of what came before or after them: refunds, known averages, coupons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardstream.operators.scan import running_max
from cardstream.operators.transactions import ENVELOPE_KEEP, decoded_ok
from cardstream.plans.coupons import routed_debits
from cardstream.plans.state import compact_coupon_ledger
from cardstream.plans.window_average import window_rows
from cardstream.schemas import MESSAGE_ID, PAIR_ID

#: Length of the stretches into which a client's time is cut, so that tasks share it.
STRETCH_SECONDS = 24 * 3600


def compare_with_average(feed: DataFrame, totals: DataFrame, stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """Each E-Commerce debit beside the client's window average last saved at that moment, and how many times that it is.

    Later revisions of ``totals`` are never used. Without an earlier one the average is null.
    """
    debits = window_rows(feed).select(*MESSAGE_ID, "pin_key", "msg_ts", "req_amt").dropDuplicates(MESSAGE_ID)
    state = F.struct("updated_ts", "window_start", "txn_count", "amt_sum")
    saved = totals.select(F.col("client_pin").alias("pin_key"), (2 * F.unix_micros("updated_ts")).alias("__place"), state.alias("__saved"))
    # a debit comes after all that was saved at the same moment
    placed = debits.withColumn("__place", 2 * F.unix_micros("msg_ts") + 1).unionByName(saved, allowMissingColumns=True)
    known = running_max(placed, "__saved", "__known", partition="pin_key", order="__place", block_size=2_000_000 * int(stretch_seconds))
    average = F.try_divide("__known.amt_sum", "__known.txn_count")
    return known.where(F.col("msg_offset").isNotNull()).select(
        *MESSAGE_ID,
        "pin_key",
        "msg_ts",
        "req_amt",
        average.alias("avg_req_amt"),
        F.col("__known.window_start").alias("avg_window_start"),
        F.col("__known.updated_ts").alias("avg_updated_ts"),
        F.try_divide(F.col("req_amt"), average).alias("times_average"),
    )


def coupon_return_visits(feed: DataFrame, ledger: DataFrame, stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """When the client of each issued coupon next buys at a supermarket and at a cafe, null if never.

    Time runs backwards here: the last visit met before a coupon is the first one after it.
    """
    who = lambda pin: F.struct(F.col(pin).alias("pin"), "branch").alias("__who")
    visits = routed_debits(feed).select(who("pin_key"), (-2 * F.unix_micros("msg_ts")).alias("__place"), (-F.unix_micros("msg_ts")).alias("__visit"))
    issued = compact_coupon_ledger(ledger).select("*", F.explode(F.array(F.lit("supermarket"), F.lit("cafe"))).alias("branch"))
    # a visit at the very moment of issue comes after the coupon; a coupon without a time comes before all
    place = F.coalesce(-2 * F.unix_micros("issued_ts") - 1, F.lit(-(1 << 62)))
    asking = issued.select(who("msg_key"), place.alias("__place"), F.struct("msg_key", *PAIR_ID, "issued_ts").alias("coupon"))
    placed = visits.unionByName(asking, allowMissingColumns=True)
    met = running_max(placed, "__visit", "__next", partition="__who", order="__place", block_size=2_000_000 * int(stretch_seconds))
    after = lambda branch: F.timestamp_micros(-F.max(F.when(F.col("__who.branch") == branch, F.col("__next"))))
    returns = met.where(F.col("coupon").isNotNull()).groupBy("coupon")
    return returns.agg(after("supermarket").alias("next_supermarket_ts"), after("cafe").alias("next_cafe_ts")).select("coupon.*", "next_supermarket_ts", "next_cafe_ts")


def match_refunds(feed: DataFrame) -> DataFrame:
    """Each refund with the purchase that it reverses: the client's latest one before it at the same
    merchant with the opposite amount that no earlier refund has reversed. Producer retries count once.

    Purchases raise a level and refunds lower it. Between two levels ups and downs alternate, so
    a refund reverses what last raised the level that it lowers. Equal amounts of one client at one
    merchant are ordered in one task.
    """
    bodies = feed.withColumn("__body", F.sha2(F.col("msg_value"), 256))
    amount, refund = F.col("req_amt"), F.col("req_amt") > 0
    moved = decoded_ok(bodies, [*ENVELOPE_KEEP, "__body"]).where((amount != 0) & ~F.isnan(amount))
    once = moved.groupBy("msg_partition", "msg_key", "msg_ts", "__body", "client_pin", "merchant", "req_amt").agg(F.min("msg_offset").alias("msg_offset"))
    # without a client or merchant a message stands alone
    alone = F.when(F.col("client_pin").isNull() | F.col("merchant").isNull(), F.struct(*MESSAGE_ID))
    line = [F.col("client_pin"), F.col("merchant"), F.abs(amount), alone]
    order = ["msg_ts", *MESSAGE_ID]
    height = F.sum(F.when(refund, -1).otherwise(1)).over(Window.partitionBy(*line).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    levels = once.withColumn("__level", height + refund.cast("int"))
    raised = F.lag(F.struct(*MESSAGE_ID, "msg_ts")).over(Window.partitionBy(*line, "__level").orderBy(*order))
    return levels.withColumn("__purchase", raised).where(refund).select(
        *MESSAGE_ID,
        "client_pin",
        "merchant",
        "req_amt",
        "msg_ts",
        F.col("__purchase.msg_partition").alias("purchase_partition"),
        F.col("__purchase.msg_offset").alias("purchase_offset"),
        F.col("__purchase.msg_ts").alias("purchase_ts"),
    )
