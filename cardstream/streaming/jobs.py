"""The two jobs and the landing of typed transactions as streaming queries.

* windowed average: watermark of 880 s (a window is kept for 15 minutes from
  its start, and a 20 s window ends 20 s after it starts), ``update`` output;
  each micro-batch's revised windows are appended to a changelog table keyed
  by batch id, so a retried batch overwrites its own output;
* coupons: stream-stream interval join, both sides buffered for a day less the
  gap (watermark of 1395 minutes), ``append`` output, a table folder per batch;
* landing: every decodable message into a typed table, written per batch with
  an anti-join against what is already landed, so copies and retries never
  produce a second row.

Unlike the batch plans, lateness here follows Spark's global watermark rather
than the per-partition rule, and archive copies are removed within the
watermark delay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardstream.operators.transactions import decode
from cardstream.plans.coupons import SIDE_VALUES, project_pair, routed_debits
from cardstream.plans.window_average import category_debits
from cardstream.schemas import (
    ANALYTICS_TOPIC,
    COUPONS_TOPIC,
    DECODED_COLUMNS,
    ECOMMERCE,
    ENVELOPE,
    JOIN_RETENTION_SECONDS,
    MESSAGE_ID,
    PAIR_GAP_SECONDS,
    PIN_MASK,
    WINDOW_RETENTION_SECONDS,
    WINDOW_SIZE_SECONDS,
)
from cardstream.sinks import topics
from cardstream.streaming.runner import _exists, job_folder, stream_source, trigger

#: Offsets of a partition whose landed messages share a folder.
LANDED_BLOCK = 10_000_000
LANDED_COLUMNS = [*MESSAGE_ID, "msg_key", "msg_ts", *DECODED_COLUMNS]
LANDED = T.StructType(
    [f for f in ENVELOPE.fields if f.name in LANDED_COLUMNS]
    + [T.StructField(c, T.DoubleType() if c == "req_amt" else T.StringType()) for c in DECODED_COLUMNS]
)


def window_average_updates(
    stream: DataFrame,
    category: str = ECOMMERCE,
    size_seconds: int = WINDOW_SIZE_SECONDS,
    retention_seconds: int = WINDOW_RETENTION_SECONDS,
) -> DataFrame:
    """Streaming aggregate of the windowed average (use ``update`` output mode)."""
    delay = int(retention_seconds) - int(size_seconds)
    rows = category_debits(stream, category).withWatermark("msg_ts", f"{delay} seconds")
    rows = rows.dropDuplicatesWithinWatermark(["msg_partition", "msg_offset"])
    agg = rows.groupBy("pin_key", F.window("msg_ts", f"{int(size_seconds)} seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("req_amt").alias("amt_sum")
    )
    return agg.select(
        "pin_key",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "txn_count",
        "amt_sum",
        F.lit(PIN_MASK).alias("client_pin"),
        (F.col("amt_sum") / F.col("txn_count")).alias("avg_req_amt"),
    )


def _publish(messages: DataFrame, lines: DataFrame, folder: str, topic: str, batch_id: int) -> None:
    topics.write_topic(messages, os.path.join(folder, topic, f"batch_id={batch_id}"), topic)
    topics.write_log(lines, os.path.join(folder, "log", f"batch_id={batch_id}"))


def run_window_average_stream(
    spark: SparkSession,
    source: str | DataFrame,
    folder: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start the windowed average stream; returns the query and the changelog path.

    Each batch also publishes its revised averages as topic messages and log lines, in
    ``analytics`` and ``log`` beside the changelog. A repeated batch replaces its own output.
    """
    folder = folder or job_folder(spark, "window_average", source)
    changelog = os.path.join(folder, "changelog")

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = os.path.join(changelog, f"batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(out)
        written = spark.read.parquet(out)
        _publish(topics.average_messages(written), topics.average_log(written), folder, ANALYTICS_TOPIC, batch_id)

    updates = window_average_updates(stream_source(spark, source, max_files_per_trigger))
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .foreachBatch(publish)
    )
    return trigger(writer, available_now, processing_time), changelog


def latest_revisions(spark: SparkSession, changelog: str) -> DataFrame:
    """Current value per ``(pin_key, window_start)`` from the changelog table."""
    log = spark.read.parquet(changelog)
    w = Window.partitionBy("pin_key", "window_start").orderBy(F.col("batch_id").desc())
    return log.withColumn("__n", F.row_number().over(w)).where("__n = 1").drop("__n", "batch_id")


def coupon_pairs_stream(
    stream: DataFrame,
    gap_seconds: int = PAIR_GAP_SECONDS,
    retention_seconds: int = JOIN_RETENTION_SECONDS,
) -> DataFrame:
    """Stream-stream interval join of supermarket and cafe debits (append mode).

    Debits meet by client and by stretches of time as long as the gap, the supermarket
    ones in the neighbouring stretches too. So what is held of a busy client's day is
    spread over tasks.
    """
    delay = int(retention_seconds) - int(gap_seconds)
    routed = routed_debits(stream).withWatermark("msg_ts", f"{delay} seconds")
    routed = routed.dropDuplicatesWithinWatermark(["msg_partition", "msg_offset"])
    s = routed.where(F.col("branch") == "supermarket")
    c = routed.where(F.col("branch") == "cafe")

    def side(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            F.col("pin_key").alias(f"{prefix}pin"),
            F.col("msg_partition").alias(f"{prefix}partition"),
            F.col("msg_offset").alias(f"{prefix}offset"),
            F.col("msg_ts").alias(f"{prefix}ts"),
            *[F.col(v).alias(f"{prefix}{v}") for v in SIDE_VALUES],
        )

    l, r = side(s, "supermarket_"), side(c, "cafe_")
    stretch = lambda ts: F.floor(F.unix_micros(ts) / (int(gap_seconds) * 1_000_000))
    l = l.withColumn("stretch", F.explode(F.sequence(stretch("supermarket_ts") - 1, stretch("supermarket_ts") + 1)))
    r = r.withColumn("cafe_stretch", stretch("cafe_ts"))
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    cond = (
        (F.col("supermarket_pin") == F.col("cafe_pin"))
        & (F.col("stretch") == F.col("cafe_stretch"))
        & (F.col("cafe_ts") >= F.col("supermarket_ts") - gap)
        & (F.col("cafe_ts") <= F.col("supermarket_ts") + gap)
    )
    joined = l.join(r, cond, "inner").withColumnRenamed("supermarket_pin", "pin_key").drop("cafe_pin", "stretch", "cafe_stretch")
    return project_pair(joined)


def run_coupon_stream(
    spark: SparkSession,
    source: str | DataFrame,
    folder: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
):
    folder = folder or job_folder(spark, "coupons", source)
    table = os.path.join(folder, "coupons")

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = os.path.join(table, f"batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(out)
        written = spark.read.parquet(out)
        _publish(topics.coupon_messages(written), topics.coupon_log(written), folder, f"{COUPONS_TOPIC}_topic", batch_id)

    writer = (
        coupon_pairs_stream(stream_source(spark, source, max_files_per_trigger))
        .writeStream.outputMode("append")
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .foreachBatch(publish)
    )
    return trigger(writer, available_now, processing_time), table


def landing_rows(batch: DataFrame) -> DataFrame:
    """Each message of ``batch`` once, decoded. Only bad ones keep their body, so that the others' aren't cached."""
    decoded = decode(batch.dropDuplicates(MESSAGE_ID), [*MESSAGE_ID, "msg_key", "msg_ts", "msg_value"])
    return decoded.withColumn("msg_value", F.when(F.col("status") != "ok", F.col("msg_value")))


def run_landing_stream(
    spark: SparkSession,
    source: str | DataFrame,
    folder: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Land decodable messages into a typed table; null and malformed ones into a quarantine.

    Each micro-batch removes archive copies within itself and then anti-joins
    against the landed rows of the same partitions and offset range, so the
    table holds each message once whatever the batch boundaries, restarts or
    retries (a retried batch finds its own rows already landed). The tables lie in
    folders by offset, so that a batch opens only those near its own offsets.
    """
    folder = folder or job_folder(spark, "landing", source)
    landed = os.path.join(folder, "transactions")
    quarantine = os.path.join(folder, "quarantine")
    coordinates = T.StructType([f for f in ENVELOPE.fields if f.name in MESSAGE_ID] + [T.StructField("offset_block", T.LongType())])
    block = F.floor(F.col("msg_offset") / LANDED_BLOCK)

    def land(batch: DataFrame, batch_id: int) -> None:
        # both tables and their offset bounds are made from one decode of the batch
        decoded = landing_rows(batch).persist()
        ok = decoded.where(F.col("status") == "ok").select(*LANDED_COLUMNS)
        bad = decoded.where(F.col("status") != "ok").select(
            "msg_key", "msg_value", "msg_partition", "msg_offset", "msg_ts",
            F.when(F.col("status") == "null", "null_message").otherwise("malformed").alias("reject_reason"),
        )
        for rows, path in ((ok, landed), (bad, quarantine)):
            if _exists(spark, path):
                first, last = rows.agg(F.min(block), F.max(block)).first()
                have = spark.read.schema(coordinates).parquet(path).where(F.col("offset_block").between(F.lit(first), F.lit(last)))
                rows = rows.join(have.drop("offset_block"), MESSAGE_ID, "left_anti")
            rows.withColumn("offset_block", block).write.mode("append").partitionBy("offset_block", "msg_partition").parquet(path)
        decoded.unpersist()

    writer = (
        stream_source(spark, source, max_files_per_trigger)
        .writeStream.option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .foreachBatch(land)
    )
    return trigger(writer, available_now, processing_time), landed, quarantine


def landed_table(spark: SparkSession, path: str) -> DataFrame:
    """The landed transactions; none if every message so far was bad."""
    return spark.read.schema(LANDED).parquet(path).select(*LANDED_COLUMNS)
