"""Both jobs as one continuous run that publishes what the batch jobs would compute.

Spark's own stream state knows one watermark for the whole topic and forgets join partners
after a while. Here each micro-batch meets tables that earlier ones left behind, keyed as
the jobs need them:

* ``progress``: per topic partition, the next offset and the latest record time of its
  E-Commerce debits, by which lateness is judged;
* ``averages``: the totals of each client's windows, a revision per batch that changes them;
* ``debits``: all supermarket and cafe debits, by day, so that a pair is found however far
  apart its two messages arrive. Only the days around a batch's own debits are read.

A batch writes its share of each table, topic and log under its number and reads only what
earlier numbers wrote. So a repeated batch replaces what it had written, and the result
depends neither on how messages fall into batches nor on stops. A partition's messages
have to arrive in offset order, as a topic delivers them.

So that a batch opens few folders however long the run has lasted, every ``MERGED_BATCHES``
batches are copied into one folder, every ``MERGED_BATCHES`` of those into a larger one, and
so on. What was merged stays where it is.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardstream.operators.transactions import decode, enforce_valid, reject_reason
from cardstream.plans.coupons import SIDE_VALUES, pair_sides, project_pair, routed_debits
from cardstream.plans.offsets import broadcast_if_small
from cardstream.plans.window_average import late_marked_rows
from cardstream.schemas import (
    ANALYTICS_TOPIC,
    COUPONS_TOPIC,
    ENVELOPE_COLUMNS,
    MESSAGE_ID,
    PAIR_GAP_SECONDS,
    PAIR_ID,
    PIN_MASK,
    WINDOW_RETENTION_SECONDS,
)
from cardstream.sinks import topics
from cardstream.streaming.runner import _exists, stream_source, trigger

#: Folders of a table that are merged into one.
MERGED_BATCHES = 16

PROGRESS = "msg_partition int, next_offset long, stream_ts timestamp"
AVERAGES = "pin_key string, window_start timestamp, txn_count long, amt_sum double"
DEBITS = "branch string, pin_key string, msg_partition int, msg_offset long, msg_ts timestamp, req_amt double, merchant string, utime string"
COUPONS = (
    "pin_key string, client_pin string, cafe_req_amt double, cafe_merchant string, cafe_utime string, supermarket_req_amt double,"
    " supermarket_merchant string, supermarket_utime string, supermarket_partition int, supermarket_offset long, cafe_partition int, cafe_offset long"
)
MESSAGE_COLUMNS = [
    "topic", "msg_key", "window_start", *PAIR_ID, "client_pin", "avg_req_amt",
    *[f"{side}_{value}" for side in ("cafe", "supermarket") for value in SIDE_VALUES],
]


class _Tables:
    """What the batches of one run have written, a folder per batch in each table."""

    def __init__(self, spark: SparkSession, folder: str, batch_id: int):
        self.spark, self.folder, self.batch_id = spark, folder, batch_id

    def write(self, rows: DataFrame, name: str, schema: str, by_day_of: str | None = None, distinct: bool = False) -> DataFrame:
        """``distinct`` keeps one row per message of a table by day."""
        path = os.path.join(self.folder, name, f"batch_id={self.batch_id}")
        self._write(rows, path, by_day_of, distinct)
        return self.spark.read.schema(schema).parquet(path)

    def _write(self, rows: DataFrame, path: str, by_day_of: str | None, distinct: bool = False) -> None:
        if by_day_of:
            # a day's rows in few files
            share = F.pmod(F.xxhash64("pin_key"), F.lit(8))
            rows = rows.withColumns({"day": _day(by_day_of), "share": share}).repartition("day", "share")
            # copies of a message meet there, so that they need no shuffle of their own
            rows = (rows.dropDuplicates(["day", "share", *MESSAGE_ID]) if distinct else rows).drop("share")
        out = rows.write.mode("overwrite")
        (out.partitionBy("day") if by_day_of else out).parquet(path)

    def _folders(self, name: str, first: int, n: int) -> list[str]:
        """What holds the ``n`` batches from ``first`` on: one folder if they were merged."""
        if n == 1:
            path = os.path.join(self.folder, name, f"batch_id={first}")
            return [path] if _exists(self.spark, path) else []
        merged = self._merged(name, first, n)
        if _exists(self.spark, f"{merged}/_SUCCESS"):
            return [merged]
        part = n // MERGED_BATCHES
        return [path for i in range(first, first + n, part) for path in self._folders(name, i, part)]

    def _merged(self, name: str, first: int, n: int) -> str:
        return os.path.join(self.folder, "merged", name, f"batches={first}-{n}")

    def _read(self, name: str, schema: str, folders: list[str]) -> DataFrame:
        rows = self.spark.createDataFrame([], f"{schema}, day date")
        for base in (os.path.join(self.folder, name), os.path.join(self.folder, "merged", name)):
            if own := [path for path in folders if os.path.dirname(path) == base]:
                found = self.spark.read.schema(f"{schema}, day date").option("basePath", base).parquet(*own)
                rows = rows.unionByName(found.select(*rows.columns))
        return rows

    def merge(self, name: str, schema: str, by_day_of: str, reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Merges the folders that the batch before this one completed; ``reduce`` may leave out rows that later ones replace."""
        n = MERGED_BATCHES
        while self.batch_id and self.batch_id % n == 0:
            first = self.batch_id - n
            folders, merged = self._folders(name, first, n), self._merged(name, first, n)
            if folders != [merged]:
                self._write(reduce(self._read(name, schema, folders).drop("day")), merged, by_day_of)
            n *= MERGED_BATCHES

    def earlier(self, name: str, schema: str, first_ts, last_ts) -> DataFrame:
        """Rows that earlier batches wrote for the days from ``first_ts`` to ``last_ts``."""
        folders, first = [], 0
        while first < self.batch_id:
            n = 1
            while first % (n * MERGED_BATCHES) == 0 and first + n * MERGED_BATCHES <= self.batch_id:
                n *= MERGED_BATCHES
            folders += self._folders(name, first, n)
            first += n
        return self._read(name, schema, folders).where(F.col("day").between(_day(F.lit(first_ts)), _day(F.lit(last_ts))))

    def progress(self) -> DataFrame:
        """Where the batch before this one ended."""
        return self._read("progress", PROGRESS, self._folders("progress", self.batch_id - 1, 1)).drop("day")


def _day(ts) -> Column:
    """The day in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def _bounds(rows: DataFrame, ts: str, margin_seconds: int = 0) -> tuple:
    margin = F.expr(f"INTERVAL {margin_seconds} SECONDS")
    return tuple(rows.agg(F.min(ts) - margin, F.max(ts) + margin).first())


def _counted(marked: DataFrame, progress: DataFrame) -> DataFrame:
    """Count and sum per client and window of the E-Commerce debits that are in time, also after those of earlier batches."""
    closes = F.col("window_start") + F.expr(f"INTERVAL {WINDOW_RETENTION_SECONDS} SECONDS")
    before = progress.select("msg_partition", F.col("stream_ts").alias("__before"))
    counted = marked.join(before, "msg_partition", "left").where(F.greatest("stream_ts", "__before") < closes)
    return counted.groupBy("pin_key", "window_start").agg(F.count(F.lit(1)).alias("txn_count"), F.sum("req_amt").alias("amt_sum"))


def _latest_totals(revisions: DataFrame) -> DataFrame:
    """Each window's latest revision, which is the one with the most transactions, since totals only grow."""
    latest = revisions.groupBy("pin_key", "window_start").agg(F.max_by(F.struct("txn_count", "amt_sum"), "txn_count").alias("t"))
    return latest.select("pin_key", "window_start", "t.*")


def _changed_averages(tables: _Tables, added: DataFrame) -> DataFrame:
    """New totals of the windows that ``added`` adds to."""
    first, last = _bounds(added, "window_start")
    if first is not None:
        stored = tables.earlier("averages", AVERAGES, first, last).join(added.select("pin_key", "window_start"), ["pin_key", "window_start"], "left_semi")
        both = added.unionByName(_latest_totals(stored))
        totals = both.groupBy("pin_key", "window_start").agg(F.sum("txn_count").alias("txn_count"), F.sum("amt_sum").alias("amt_sum"))
    else:
        totals = added
    return tables.write(totals, "averages", AVERAGES, by_day_of="window_start")


def _new_coupons(tables: _Tables, fresh: DataFrame) -> DataFrame:
    """Pairs with at least one debit in ``fresh``, decoded messages."""
    debits = routed_debits(fresh).select("branch", "pin_key", *MESSAGE_ID, "msg_ts", *SIDE_VALUES)
    new = tables.write(debits, "debits", DEBITS, by_day_of="msg_ts", distinct=True)
    first, last = _bounds(new, "msg_ts", PAIR_GAP_SECONDS)
    rows = new.drop("day").withColumn("is_new", F.lit(True))
    if first is not None:
        old = tables.earlier("debits", DEBITS, first, last).where(F.col("msg_ts").between(F.lit(first), F.lit(last)))
        rows = rows.unionByName(old.drop("day").withColumn("is_new", F.lit(False)))
    # new and old debits share one shuffle
    pairs = pair_sides(rows, carry=(*SIDE_VALUES, "is_new")).where(F.col("supermarket_is_new") | F.col("cafe_is_new"))
    return tables.write(project_pair(pairs), "coupons", COUPONS)


def _with_average(totals: DataFrame) -> DataFrame:
    return totals.withColumns({"client_pin": F.lit(PIN_MASK), "avg_req_amt": F.col("amt_sum") / F.col("txn_count")})


def run_publish_stream(
    spark: SparkSession,
    source: str | DataFrame,
    folder: str,
    on_invalid: str = "quarantine",
    kafka_servers: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Publish every changed window average and every new coupon as messages arrive.

    Messages go to the topics ``analytics`` and ``coupons`` of ``kafka_servers``, which gets them
    again if a batch is repeated, or to folders of these names in ``folder``; a log line per
    message goes to ``log``. ``on_invalid="fail"`` stops the run before it publishes anything of a
    batch with a message that would stop a job; ``"quarantine"`` writes such messages, with the
    reason, to ``quarantine``. The checkpoint lies in ``folder``, and the next run resumes there.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        tables = _Tables(spark, folder, batch_id)
        tables.merge("averages", AVERAGES, "window_start", _latest_totals)
        tables.merge("debits", DEBITS, "msg_ts")
        progress = broadcast_if_small(tables.progress())
        # copies of a message may come a batch later
        reached = F.coalesce("next_offset", F.lit(0))
        fresh = batch.join(progress, "msg_partition", "left").where(F.col("msg_offset") >= reached).select(*ENVELOPE_COLUMNS)
        # both jobs and the quarantine share one decode, which keeps only the bodies of rejected messages
        decoded = decode(fresh, ENVELOPE_COLUMNS).withColumn("msg_value", F.when(reject_reason().isNotNull(), F.col("msg_value"))).persist()
        accepted, rejected = enforce_valid(decoded, on_invalid)
        rejected = rejected.select(*ENVELOPE_COLUMNS, "reject_reason").dropDuplicates(MESSAGE_ID)
        rejected.write.mode("overwrite").parquet(os.path.join(folder, "quarantine", f"batch_id={batch_id}"))
        marked = late_marked_rows(accepted).persist()
        added = _counted(marked, progress).persist()
        averages, coupons = _with_average(_changed_averages(tables, added)), _new_coupons(tables, accepted)
        for topic, messages in ((ANALYTICS_TOPIC, topics.average_messages(averages)), (COUPONS_TOPIC, topics.coupon_messages(coupons))):
            target = kafka_servers or os.path.join(folder, "topics", topic, f"batch_id={batch_id}")
            topics.write_topic(messages, target, topic, kafka=kafka_servers is not None)
        topics.write_log(topics.labelled_log(averages, coupons), os.path.join(folder, "log", f"batch_id={batch_id}"))
        ends = decoded.groupBy("msg_partition").agg((F.max("msg_offset") + 1).alias("next_offset"))
        seen = marked.groupBy("msg_partition").agg(F.max("event_ts").alias("stream_ts"))
        every = progress.unionByName(ends, allowMissingColumns=True).unionByName(seen, allowMissingColumns=True)
        tables.write(every.groupBy("msg_partition").agg(F.max("next_offset").alias("next_offset"), F.max("stream_ts").alias("stream_ts")), "progress", PROGRESS)
        for cached in (decoded, marked, added):
            cached.unpersist()

    writer = stream_source(spark, source, max_files_per_trigger).writeStream.option("checkpointLocation", os.path.join(folder, "checkpoint")).foreachBatch(publish)
    return trigger(writer, available_now, processing_time)


def published(spark: SparkSession, folder: str) -> DataFrame:
    """What both topics hold, with the window or the source messages that a body doesn't name: the latest average of each window, and all coupons."""
    read = lambda name, schema: spark.read.schema(f"{schema}, batch_id int").parquet(os.path.join(folder, name))
    latest = Window.partitionBy("pin_key", "window_start").orderBy(F.desc("batch_id"))
    totals = read("averages", AVERAGES).withColumn("__n", F.row_number().over(latest)).where("__n = 1")
    averages = _with_average(totals).select(F.lit(ANALYTICS_TOPIC).alias("topic"), F.col("pin_key").alias("msg_key"), "window_start", "client_pin", "avg_req_amt")
    coupons = read("coupons", COUPONS).drop("batch_id").withColumn("topic", F.lit(COUPONS_TOPIC)).withColumnRenamed("pin_key", "msg_key")
    return averages.unionByName(coupons, allowMissingColumns=True).select(*MESSAGE_COLUMNS)
