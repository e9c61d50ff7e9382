"""Batch runs of the jobs with all their outputs.

Each run reads the topic archive with the envelope schema, sets aside (or
fails on) the messages that would stop the job, and writes its result table,
its output topic (keyed by the raw pin), the labelled text log and the
quarantine under ``out_dir``. The restart runs also upsert the saved state
and commit the consumer group's offsets, so that running them again with no
new messages changes nothing.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.functions.event_time import payload_timestamp
from cardstream.functions.pin_token import pin_token
from cardstream.operators.transactions import decode, decoded_ok, enforce_valid, with_reject_reason
from cardstream.plans import coupons, quarantine, state, window_average
from cardstream.plans.offsets import resume_offsets
from cardstream.schemas import (
    ANALYTICS_TOPIC,
    COUPON_GROUP,
    COUPONS_TOPIC,
    DECODED_COLUMNS,
    ENVELOPE_COLUMNS,
    MESSAGE_ID,
    PIN_MASK,
    WINDOW_GROUP,
)
from cardstream.sinks import topics
from cardstream.streaming.runner import checkpoint_root
from cardstream.sources.feed import (
    distinct_messages,
    read_commits,
    read_coupon_ledger,
    read_feed,
    read_window_totals,
)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute ``df`` into the shared checkpoint folder (cuts its lineage)."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def quarantine_or_fail(
    feed: DataFrame, on_invalid: str, require_pin: bool, time_source: str = "record"
) -> DataFrame:
    """Rejected messages with their envelope and reason; raises in fail mode.

    With ``time_source='payload'`` a decodable message whose time text is
    null or does not parse is also set aside, with reason ``bad_utime``.
    """
    decoded = decode(feed, ENVELOPE_COLUMNS)
    enforce_valid(decoded, on_invalid, require_pin)
    tagged = with_reject_reason(decoded, require_pin)
    if time_source == "payload":
        untimed = (F.col("status") == "ok") & payload_timestamp(F.col("utime")).isNull()
        tagged = tagged.withColumn("reject_reason", F.coalesce("reject_reason", F.when(untimed, F.lit("bad_utime"))))
    return distinct_messages(tagged.where(F.col("reject_reason").isNotNull()).select(*ENVELOPE_COLUMNS, "reject_reason"))


def run_window_average(
    spark: SparkSession,
    feed_path: str,
    out_dir: str,
    on_invalid: str = "quarantine",
    time_source: str = "record",
) -> dict[str, str]:
    """The windowed average job: result table, analytics topic, log and quarantine."""
    feed = read_feed(spark, feed_path)
    paths = {k: os.path.join(out_dir, k) for k in ("averages", ANALYTICS_TOPIC, "log", "quarantine")}
    # null pins are dropped as null keys by this job, so they are not rejects here
    topics.write_table(quarantine_or_fail(feed, on_invalid, False, time_source), paths["quarantine"])
    averages = window_average.window_average(feed, time_source)
    topics.write_table(averages, paths["averages"])
    written = spark.read.parquet(paths["averages"])
    topics.write_topic(topics.average_messages(written), paths[ANALYTICS_TOPIC], ANALYTICS_TOPIC)
    topics.write_log(topics.average_log(written), paths["log"])
    return paths


def run_coupon_correlation(
    spark: SparkSession,
    feed_path: str,
    out_dir: str,
    on_invalid: str = "quarantine",
    time_source: str = "record",
) -> dict[str, str]:
    """The coupon job: result table, coupons topic, log and quarantine."""
    feed = read_feed(spark, feed_path)
    paths = {k: os.path.join(out_dir, k) for k in ("coupons", COUPONS_TOPIC + "_topic", "log", "quarantine")}
    topics.write_table(quarantine_or_fail(feed, on_invalid, True, time_source), paths["quarantine"])
    pairs = coupons.coupon_correlation(feed, time_source)
    topics.write_table(pairs, paths["coupons"])
    written = spark.read.parquet(paths["coupons"])
    topics.write_topic(topics.coupon_messages(written), paths[COUPONS_TOPIC + "_topic"], COUPONS_TOPIC)
    topics.write_log(topics.coupon_log(written), paths["log"])
    return paths


def run_analytics_changelog(spark: SparkSession, feed_path: str, out_dir: str) -> str:
    """Publish every revision of each window's average, keyed by the raw pin."""
    revisions = topics.revision_messages(window_average.changelog(read_feed(spark, feed_path)))
    path = os.path.join(out_dir, ANALYTICS_TOPIC + "_revisions")
    revisions.write.mode("overwrite").json(path)
    return path


def run_landing(spark: SparkSession, feed_path: str, out_dir: str) -> dict[str, str]:
    """The typed transaction table plus a quarantine of null and malformed messages."""
    feed = read_feed(spark, feed_path)
    decoded = decode(feed, ENVELOPE_COLUMNS)
    paths = {"transactions": os.path.join(out_dir, "transactions"), "quarantine": os.path.join(out_dir, "quarantine")}
    ok = distinct_messages(decoded.where(F.col("status") == "ok").drop("status", "msg_value"))
    bad = distinct_messages(
        decoded.where(F.col("status") != "ok").select(
            *ENVELOPE_COLUMNS,
            F.when(F.col("status") == "null", "null_message").otherwise("malformed").alias("reject_reason"),
        )
    )
    topics.write_table(ok, paths["transactions"], partition_by=["msg_partition"])
    topics.write_table(bad, paths["quarantine"])
    return paths


def run_share_without_pins(
    spark: SparkSession, feed_path: str, totals_path: str, ledger_path: str, out_dir: str, secret: str
) -> dict[str, str]:
    """Writes the transactions, window totals and coupons with ``client_token`` in place of each raw pin.

    A client has the same token in all three tables and in later runs with the same secret.
    """
    transactions = distinct_messages(decoded_ok(read_feed(spark, feed_path))).drop("msg_key")
    tables = {
        "transactions": (transactions, "client_pin"),
        "window_totals": (read_window_totals(spark, totals_path), "client_pin"),
        "coupon_ledger": (read_coupon_ledger(spark, ledger_path), "msg_key"),
    }
    paths = {name: f"{out_dir}/{name}" for name in tables}
    for name, (table, pin) in tables.items():
        columns = [pin_token(F.col(c), secret).alias("client_token") if c == pin else c for c in table.columns]
        table.select(*columns).write.parquet(paths[name])
    return paths


def _commit_after_read(feed: DataFrame, commits: DataFrame, group: str, run_ts) -> DataFrame:
    """New commit rows: per partition with a message at or after the commit in
    force, the offset after the last one. Partitions without new messages keep their commit."""
    ends = feed.groupBy("msg_partition").agg((F.max("msg_offset") + 1).alias("next_offset"))
    current = resume_offsets(commits.where(F.col("group_id") == F.lit(group))).select(
        "msg_partition", F.col("next_offset").alias("__current")
    )
    fresh = ends.join(current, "msg_partition", "left").where(
        F.col("__current").isNull() | (F.col("next_offset") > F.col("__current"))
    )
    return fresh.select(
        F.lit(group).alias("group_id"),
        "msg_partition",
        "next_offset",
        F.lit(run_ts).cast("timestamp").alias("commit_ts"),
        F.lit(None).cast("string").alias("commit_meta"),
    )


def _append_missing(spark: SparkSession, rows: DataFrame, path: str, key: list[str]) -> None:
    """Append those of ``rows`` that the table does not have yet."""
    stored = spark.read.schema(rows.schema).parquet(path).select(*key)
    rows.join(stored, key, "left_anti").write.mode("append").parquet(path)


def _finish(spark: SparkSession, run: str, totals_path: str, commits_path: str) -> None:
    """Bring a recorded run's revisions and commits into their tables, each once."""
    for name, path, key in (
        ("revisions", totals_path, ["client_pin", "window_start", "updated_ts"]),
        ("commits", commits_path, ["group_id", "msg_partition", "commit_ts"]),
    ):
        _append_missing(spark, spark.read.parquet(f"{run}/{name}"), path, key)
    spark.range(1).write.parquet(f"{run}/done")


def _unfinished_runs(spark: SparkSession, journal: str) -> list[str]:
    """Runs that were recorded completely but not finished, oldest first."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(journal)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    has = lambda run, name: files.exists(jvm.org.apache.hadoop.fs.Path(f"{run}/{name}/_SUCCESS"))
    runs = sorted(f.getPath().toString() for f in files.listStatus(path))
    return [r for r in runs if has(r, "commits") and not has(r, "done")]


def run_resume_window_totals(
    spark: SparkSession,
    feed_path: str,
    commits_path: str,
    totals_path: str,
    group: str = WINDOW_GROUP,
    run_ts=None,
) -> DataFrame:
    """Restart the windowed job: upsert merged totals and commit offsets.

    ``totals_path`` and ``commits_path`` are appended to (revisions and commit
    rows are append-only histories). Only windows whose totals changed get a
    new revision, and only moved offsets get a commit, so a second run with no
    new messages appends nothing. Returns the merged totals.

    The two tables have to change together, or messages would count twice. So a
    run first records both changes in ``<totals_path>_runs``. If it stops before it
    has applied them, the next run does so before it reads the tables; a run that
    stops earlier has changed nothing.
    """
    run_ts, journal = run_ts or _now(), totals_path.rstrip("/") + "_runs"
    for run in _unfinished_runs(spark, journal):
        _finish(spark, run, totals_path, commits_path)
    feed = read_feed(spark, feed_path)
    commits = read_commits(spark, commits_path)
    totals = read_window_totals(spark, totals_path)
    merged = state.resume_window_totals(feed, commits, totals, group)
    current = state.compact_window_totals(totals).select(
        F.col("client_pin").alias("pin_key"), "window_start", F.col("txn_count").alias("__n"), F.col("amt_sum").alias("__s")
    )
    changed = merged.join(current, ["pin_key", "window_start"], "left").where(
        F.col("__n").isNull() | (F.col("__n") != F.col("txn_count")) | (F.col("__s") != F.col("amt_sum"))
    )
    revisions = changed.select(
        F.col("pin_key").alias("client_pin"),
        "window_start",
        "window_end",
        "txn_count",
        "amt_sum",
        F.lit(PIN_MASK).alias("masked_pin"),
        F.lit(run_ts).cast("timestamp").alias("updated_ts"),
    )
    new_commits = _commit_after_read(feed, commits, group, run_ts)
    # the result is read from the tables that change below
    merged = _materialize(spark, merged)
    run = f"{journal}/{run_ts:%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    revisions.write.parquet(f"{run}/revisions")
    new_commits.write.parquet(f"{run}/commits")
    _finish(spark, run, totals_path, commits_path)
    return merged


def run_coupon_ledger_upsert(
    spark: SparkSession,
    feed_path: str,
    commits_path: str,
    ledger_path: str,
    group: str = COUPON_GROUP,
    run_ts=None,
) -> DataFrame:
    """Restart the coupon job: add coupons not yet issued and commit offsets.

    New coupons are appended to ``ledger_path`` keyed by their source
    coordinates; a coupon already in the ledger is never issued again.
    Returns the upserted ledger (the ledger reduced to one row per coupon).
    """
    run_ts = run_ts or _now()
    feed = read_feed(spark, feed_path)
    commits = read_commits(spark, commits_path)
    ledger = read_coupon_ledger(spark, ledger_path)
    upserted = state.coupon_ledger_upsert(feed, commits, ledger, run_ts, group)
    fresh = state.fresh_coupons(feed, commits, ledger, run_ts, group).select(*[f.name for f in ledger.schema.fields])
    new_commits = _commit_after_read(feed, commits, group, run_ts)
    fresh = _materialize(spark, fresh)
    new_commits = _materialize(spark, new_commits)
    fresh.write.mode("append").parquet(ledger_path)
    new_commits.write.mode("append").parquet(commits_path)
    return upserted


def run_quarantine_recovery(spark: SparkSession, quarantine_path: str, transactions_path: str, rest_path: str) -> DataFrame:
    """Read a quarantine more leniently: what passes now goes to the typed transactions, the rest to ``rest_path``.

    A message that the transactions already have is not added again, so a repeated run changes
    nothing. Returns the recovered messages.
    """
    held = spark.read.parquet(quarantine_path)
    found = _materialize(spark, quarantine.recover(held))
    rows = found.select(*MESSAGE_ID, "msg_key", "msg_ts", *DECODED_COLUMNS)
    stored = spark.read.schema(rows.select(*MESSAGE_ID).schema).parquet(transactions_path)
    rows.join(stored, MESSAGE_ID, "left_anti").write.mode("append").partitionBy("msg_partition").parquet(transactions_path)
    topics.write_table(held.join(found.select(*MESSAGE_ID), MESSAGE_ID, "left_anti"), rest_path)
    return found


def run_coupon_backfill(
    spark: SparkSession,
    feed_path: str,
    commits_path: str,
    ledger_path: str,
    out_dir: str,
    group: str = COUPON_GROUP,
    run_ts=None,
) -> DataFrame:
    """Publish the coupons that were earned but never issued, then enter them in the ledger.

    A run that stops in between publishes them again; once they are in the ledger, later runs find none.
    Returns the coupons issued.
    """
    run_ts = run_ts or _now()
    ledger = read_coupon_ledger(spark, ledger_path)
    # the ledger that they are sought in changes below
    missed = _materialize(spark, state.missed_coupons(read_feed(spark, feed_path), read_commits(spark, commits_path), ledger, group))
    messages = topics.coupon_messages(missed.withColumnRenamed("msg_key", "pin_key"))
    topics.write_topic(messages, os.path.join(out_dir, COUPONS_TOPIC, f"run={run_ts:%Y%m%dT%H%M%S}"), COUPONS_TOPIC)
    entries = missed.withColumn("issued_ts", F.lit(run_ts).cast("timestamp"))
    entries.select(*[f.name for f in ledger.schema.fields]).write.mode("append").parquet(ledger_path)
    return missed
