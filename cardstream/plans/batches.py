"""What a continuous run knew at the time, rebuilt from a record of how far each batch had read.

``batches(batch_ts, msg_partition, next_offset)`` has a row per batch and topic partition
with new messages. A message belongs to the first batch of its partition that read past it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardstream.operators.scan import DEFAULT_BLOCK_SIZE, running_max
from cardstream.plans.coupons import routed_debits
from cardstream.plans.offsets import broadcast_if_small
from cardstream.plans.window_average import late_marked_rows
from cardstream.schemas import JOIN_RETENTION_SECONDS, MESSAGE_ID, WINDOW_RETENTION_SECONDS, WINDOW_SIZE_SECONDS

_HOUR = 3600 * 1_000_000


def with_batch(rows: DataFrame, batches: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """One row per message of ``rows`` with the ``batch_ts`` that read it, null if none did.

    Batches take part in the scan as marks at the last offset that they read, from the
    highest offset down: the earliest mark so far is the batch. So no partition has to be in one task.
    """
    marks = batches.select("msg_partition", (1 - 2 * F.col("next_offset")).alias("__place"), (-F.unix_micros("batch_ts")).alias("__read"))
    # at the same offset a mark comes before the message
    placed = rows.withColumn("__place", -2 * F.col("msg_offset")).unionByName(marks, allowMissingColumns=True)
    found = running_max(placed, "__read", "__first", order="__place", block_size=2 * block_size, distinct=True)
    return found.where(F.col("msg_offset").isNotNull()).withColumn("batch_ts", F.timestamp_micros(-F.col("__first"))).drop("__place", "__read", "__first")


def topic_watermarks(rows: DataFrame, batches: DataFrame, delay_seconds: int) -> DataFrame:
    """(batch_ts, watermark) per batch: the latest ``event_ts`` of any partition two batches before or earlier, less the delay.

    Windows run within a day of batches. What earlier days had reached comes from a table of
    a row per day, which is summed up on the driver.
    """
    latest = rows.groupBy("batch_ts").agg(F.max(F.unix_micros("event_ts")).alias("latest"))
    along = Window.partitionBy("day").orderBy("batch_ts")
    calendar = batches.select("batch_ts").distinct().join(latest, "batch_ts", "left").withColumn("day", F.unix_date(F.to_date("batch_ts")))
    calendar = calendar.select(
        "*",
        F.row_number().over(along).alias("n"),
        F.lead("batch_ts").over(along).isNull().alias("ends"),
        F.max("latest").over(along.rowsBetween(Window.unboundedPreceding, -2)).alias("today"),
    )
    days = calendar.groupBy("day").agg(F.max("latest").alias("all"), F.max(F.when(~F.col("ends"), F.col("latest"))).alias("but_last"))
    reached, but_last, before = None, None, []
    for day in sorted(days.collect()):
        before.append((day["day"], reached, but_last))
        highest = lambda *values: max((v for v in values if v is not None), default=None)
        reached, but_last = highest(reached, day["all"]), highest(reached, day["but_last"])
    earlier = F.broadcast(batches.sparkSession.createDataFrame(before, "day int, reached long, but_last long"))
    # the batch just before the first one of a day was the last one of an earlier day
    highest = F.greatest("today", F.when(F.col("n") == 1, F.col("but_last")).otherwise(F.col("reached")))
    return calendar.join(earlier, "day").select("batch_ts", F.timestamp_micros(highest - int(delay_seconds) * 1_000_000).alias("watermark"))


def _judged_rows(feed: DataFrame, batches: DataFrame, block_size: int) -> DataFrame:
    """Candidate rows that a batch read, with its ``watermark`` and whether lateness by partition and by topic keeps them."""
    marked = late_marked_rows(feed, block_size=block_size, carry=("pin_key", "window_end", "req_amt"))
    rows = with_batch(marked, batches, block_size).where(F.col("batch_ts").isNotNull())
    watermarks = topic_watermarks(rows, batches, WINDOW_RETENTION_SECONDS - WINDOW_SIZE_SECONDS)
    seen = rows.join(broadcast_if_small(watermarks), "batch_ts")
    by_topic = F.coalesce(F.col("window_end") > F.col("watermark"), F.lit(True))
    return seen.select("*", (~F.col("is_late")).alias("by_partition"), by_topic.alias("by_topic"))


def window_average_watermark_gap(feed: DataFrame, batches: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Windows whose rows differ between lateness per partition and one watermark for the topic.

    ``batch_*`` is the average with lateness per partition, ``stream_*`` that of a continuous run.
    Messages that no batch read count in neither.
    """
    seen, by_partition, by_topic = _judged_rows(feed, batches, block_size), F.col("by_partition"), F.col("by_topic")
    compared = seen.groupBy("pin_key", "window_start").agg(
        F.count_if(by_partition).alias("batch_count"),
        F.count_if(by_topic).alias("stream_count"),
        F.avg(F.when(by_partition, F.col("req_amt"))).alias("batch_avg"),
        F.avg(F.when(by_topic, F.col("req_amt"))).alias("stream_avg"),
        F.max(by_partition != by_topic).alias("__differs"),
    )
    return compared.where("__differs").drop("__differs")


def late_after_restart(feed: DataFrame, batches: DataFrame, stop_seconds: int = 300, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Rows that a continuous run drops after a stop of more than ``stop_seconds``, although they are in time in their partition.

    ``late_ms`` is how far the latest record time known was past the end of the row's window:
    a longer watermark delay would have kept the row. A partition without news counts as stopped.
    """
    reads = batches.select("msg_partition", "batch_ts", F.unix_micros("batch_ts").alias("__at")).distinct()
    reads = running_max(reads, "batch_ts", "previous_batch_ts", order="__at", inclusive=False, block_size=24 * _HOUR)
    stops = reads.where(F.col("__at") - F.unix_micros("previous_batch_ts") > int(stop_seconds) * 1_000_000).drop("__at")
    dropped = _judged_rows(feed, batches, block_size).where(F.col("by_partition") & ~F.col("by_topic"))
    behind = F.unix_micros("watermark") - F.unix_micros("window_end")
    late = F.floor(behind / 1000).cast("long") + 1000 * (WINDOW_RETENTION_SECONDS - WINDOW_SIZE_SECONDS)
    return dropped.join(broadcast_if_small(stops), ["msg_partition", "batch_ts"]).select(
        *MESSAGE_ID, "pin_key", F.col("event_ts").alias("msg_ts"), "window_start", "batch_ts", "previous_batch_ts", late.alias("late_ms")
    )


def _leaving(read: DataFrame, last_hour: int, retention_micros: int) -> DataFrame:
    """(bucket, from, to, leaves): a debit with a record time ``at`` in [from, to) is dropped at the hour ``leaves``.

    The latest record time known only rises from hour to hour, so the ranges are disjoint and hold
    every debit of ``read(at, hour)``. They are cut at whole hours, by which debits find theirs. The driver
    gets a row per hour.
    """
    hours = sorted(read.groupBy("hour").agg(F.max("at").alias("latest"), F.min("at").alias("first")).collect())
    at, latest, ranges = min((h["first"] for h in hours), default=0), 0, []
    for hour in hours:
        latest = max(latest, hour["latest"])
        if latest - retention_micros > at:
            ranges.append((at, latest - retention_micros, hour["hour"]))
            at = latest - retention_micros
    ranges.append((at, latest + 1, last_hour + 1))  # stays to the end
    found = read.sparkSession.createDataFrame(ranges, "from long, to long, leaves long")
    return found.withColumn("bucket", F.explode(F.sequence(F.floor(F.col("from") / _HOUR), F.floor((F.col("to") - 1) / _HOUR))))


def coupon_state_size(
    feed: DataFrame, batches: DataFrame, retention_seconds: int = JOIN_RETENTION_SECONDS, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Supermarket and cafe debits that the continuous coupon job holds per client at each hour.

    A debit enters at the first hour after it was read and leaves once the latest one known
    is more than ``retention_seconds`` ahead. Only these two moments are counted per client;
    their running sum holds until the next one, however long that is.
    """
    debits = with_batch(routed_debits(feed).select(*MESSAGE_ID, "pin_key", "branch", "msg_ts"), batches, block_size)
    last = batches.agg(F.floor(F.unix_micros(F.max("batch_ts")) / _HOUR)).first()[0] or 0
    hour = F.ceil(F.unix_micros("batch_ts") / _HOUR)
    read = debits.select("pin_key", "branch", F.unix_micros("msg_ts").alias("at"), hour.alias("hour")).where(F.col("hour") <= last)
    ranges = broadcast_if_small(_leaving(read, last, int(retention_seconds) * 1_000_000))
    held = read.withColumn("bucket", F.floor(F.col("at") / _HOUR)).join(ranges, "bucket")
    held = held.where((F.col("at") >= F.col("from")) & (F.col("at") < F.col("to")) & (F.col("leaves") > F.col("hour")))
    moment = F.explode(F.array(F.struct(F.col("hour"), F.lit(1).alias("n")), F.struct(F.col("leaves").alias("hour"), F.lit(-1).alias("n"))))
    moments = held.select("pin_key", "branch", moment.alias("m")).groupBy("pin_key", "m.hour")
    count = lambda name: F.sum(F.when(F.col("branch") == name, F.col("m.n")).otherwise(0))
    moments = moments.agg(count("supermarket").alias("supermarket"), count("cafe").alias("cafe"))
    along = Window.partitionBy("pin_key").orderBy("hour")
    until = F.lead("hour", 1, last + 1).over(along)
    sizes = moments.select("pin_key", "hour", until.alias("until"), *[F.sum(c).over(along).alias(f"{c}_debits") for c in ("supermarket", "cafe")])
    present = sizes.where(((F.col("supermarket_debits") > 0) | (F.col("cafe_debits") > 0)) & (F.col("hour") <= last))
    each = present.withColumn("hour", F.explode(F.sequence("hour", F.col("until") - 1)))
    return each.select("pin_key", F.timestamp_micros(F.col("hour") * _HOUR).alias("hour_ts"), "supermarket_debits", "cafe_debits")
