"""Shopping trips: a client's debits with no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardstream.operators.transactions import decoded_ok, filter_debits
from cardstream.schemas import MESSAGE_ID, PAIR_GAP_SECONDS, PIN_MASK

#: Length of the stretches into which a client's time is cut.
STRETCH_SECONDS = 6 * 3600


def shopping_trips(feed: DataFrame, gap_seconds: int = PAIR_GAP_SECONDS, mask: str = PIN_MASK, stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """One row per client and trip: its time span, number and sum of debits, and merchants.

    A debit joins the trip of the one before it if at most ``gap_seconds`` lie between them.
    Trips are first built within stretches of a client's time, which tasks share out, and then
    joined where they meet. A client has few of these parts however many the debits are, since
    there is a pause or the end of a stretch between two of them.
    """
    debits = filter_debits(decoded_ok(feed, [*MESSAGE_ID, "msg_ts"])).where(F.col("client_pin").isNotNull()).dropDuplicates(MESSAGE_ID)
    stretch = F.floor(F.unix_micros("msg_ts") / (int(stretch_seconds) * 1_000_000))
    # a session ends just before start + gap; one microsecond more lets the bound itself count
    session = F.session_window("msg_ts", f"{int(gap_seconds)} seconds 1 microsecond")
    parts = debits.groupBy(F.col("client_pin").alias("pin_key"), stretch.alias("stretch"), session).agg(
        F.min("msg_ts").alias("trip_start"),
        F.max("msg_ts").alias("trip_end"),
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("req_amt").alias("amt_sum"),
        F.collect_set("merchant").alias("merchants"),
    )
    along = Window.partitionBy("pin_key").orderBy("trip_start")
    pause = F.unix_micros("trip_start") - F.unix_micros(F.lag("trip_end").over(along))
    begins = parts.withColumn("begins", F.coalesce(pause > int(gap_seconds) * 1_000_000, F.lit(True)).cast("int"))
    trips = begins.withColumn("trip", F.sum("begins").over(along)).groupBy("pin_key", "trip").agg(
        F.min("trip_start").alias("trip_start"),
        F.max("trip_end").alias("trip_end"),
        F.sum("txn_count").alias("txn_count"),
        F.sum("amt_sum").alias("amt_sum"),
        F.size(F.array_distinct(F.flatten(F.collect_list("merchants")))).cast("long").alias("merchants"),
    )
    return trips.drop("trip").withColumn("client_pin", F.lit(mask))
