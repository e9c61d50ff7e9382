"""Consumer-group progress: resume points, lag, resets, incremental reads, replay.

Per-partition lookup tables here (one row per group and partition, or per
partition) are tiny next to the feed. They are broadcast to the feed scan
only after their row count has been checked; beyond the limit the join falls
back to a shuffle, so the plan stays valid for any topic size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardstream.schemas import ENVELOPE_COLUMNS, WINDOW_GROUP
from cardstream.sources.feed import distinct_messages

# Largest lookup table (rows) shipped to every task instead of shuffling the feed.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when ``df`` is known to hold at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def resume_offsets(commits: DataFrame) -> DataFrame:
    """The commit in force per group and partition: the latest by ``commit_ts``.

    Identical duplicate commits count once; among different commits at the
    same latest time the larger offset wins. A backwards reset stays in force
    when it is the latest.
    """
    latest = commits.groupBy("group_id", "msg_partition").agg(
        F.max(F.struct("commit_ts", "next_offset")).alias("c")
    )
    return latest.select("group_id", "msg_partition", "c.next_offset", "c.commit_ts")


def resume_points(commits: DataFrame, group: str) -> DataFrame:
    """``(msg_partition, resume_offset)`` for one group; absent partitions start at the beginning."""
    r = resume_offsets(commits.where(F.col("group_id") == F.lit(group)))
    return r.select("msg_partition", F.col("next_offset").alias("resume_offset"))


def after_resume_point(rows: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Rows at or after the group's resume point in their partition."""
    points = broadcast_if_small(resume_points(commits, group))
    joined = rows.join(points, "msg_partition", "left")
    keep = F.col("resume_offset").isNull() | (F.col("msg_offset") >= F.col("resume_offset"))
    return joined.where(keep).drop("resume_offset")


def resume_incremental(feed: DataFrame, commits: DataFrame, group: str = WINDOW_GROUP) -> DataFrame:
    """Messages a stopped group still has to process, envelope as stored."""
    kept = after_resume_point(feed.select(*ENVELOPE_COLUMNS), commits, group).select(*ENVELOPE_COLUMNS)
    return distinct_messages(kept)


def consumer_lag(feed: DataFrame, commits: DataFrame) -> DataFrame:
    """Unprocessed messages and the oldest of them, per group and partition.

    Each message is placed once between the committed offsets of its partition;
    the counts of these ranges, a few rows per partition, are then summed up for
    each group. The report has one row for every group and
    every partition; that product is formed only between two small
    aggregates: the groups and the per-partition totals.
    """
    msgs = distinct_messages(feed.select("msg_partition", "msg_offset", "msg_ts"))
    points = resume_offsets(commits).select(
        "group_id", "msg_partition", F.col("next_offset").alias("committed_offset")
    )
    small_points = broadcast_if_small(points)
    bounds = points.groupBy("msg_partition").agg(F.collect_set("committed_offset").alias("__bounds"))
    reached = F.array_max(F.filter("__bounds", lambda bound: bound <= F.col("msg_offset")))
    ranges = (
        msgs.join(broadcast_if_small(bounds), "msg_partition", "left")
        .groupBy("msg_partition", reached.alias("__reached"))
        .agg(F.count(F.lit(1)).alias("__n"), F.min("msg_ts").alias("__first"), F.max("msg_offset").alias("__last"))
    )
    after_commit = (
        ranges.join(small_points, "msg_partition")
        .where(F.col("__reached") >= F.col("committed_offset"))
        .groupBy("group_id", "msg_partition")
        .agg(F.sum("__n").alias("__pending"), F.min("__first").alias("__oldest"))
    )
    per_partition = ranges.groupBy("msg_partition").agg(
        (F.max("__last") + 1).alias("end_offset"),
        F.sum("__n").alias("__all"),
        F.min("__first").alias("__first_ts"),
    )
    groups = broadcast_if_small(commits.select("group_id").distinct())
    every = broadcast_if_small(per_partition).crossJoin(groups)
    lag = every.join(small_points, ["group_id", "msg_partition"], "left").join(
        after_commit, ["group_id", "msg_partition"], "left"
    )
    never = F.col("committed_offset").isNull()
    return lag.select(
        "group_id",
        "msg_partition",
        "committed_offset",
        "end_offset",
        F.when(never, F.col("__all")).otherwise(F.coalesce(F.col("__pending"), F.lit(0).cast("long"))).alias("pending"),
        F.when(never, F.col("__first_ts")).otherwise(F.col("__oldest")).alias("oldest_pending_ts"),
    )


def commit_resets(commits: DataFrame) -> DataFrame:
    """Commits that moved a group's offset backwards, with how much is reprocessed."""
    c = commits.select("group_id", "msg_partition", "commit_ts", "next_offset").distinct()
    w = Window.partitionBy("group_id", "msg_partition").orderBy("commit_ts", "next_offset")
    prev = c.withColumn("previous_offset", F.lag("next_offset").over(w))
    return prev.where(F.col("next_offset") < F.col("previous_offset")).withColumn(
        "reprocessed", F.col("previous_offset") - F.col("next_offset")
    )


def replay_from_timestamp(feed: DataFrame, since) -> DataFrame:
    """Every partition from its first message stamped at or after ``since``."""
    msgs = feed.select(*ENVELOPE_COLUMNS)
    starts = msgs.where(F.col("msg_ts") >= F.lit(since)).groupBy("msg_partition").agg(
        F.min("msg_offset").alias("__start")
    ).persist()  # a row per partition, counted before it is joined
    joined = msgs.join(broadcast_if_small(starts), "msg_partition", "inner")
    kept = joined.where(F.col("msg_offset") >= F.col("__start")).select(*ENVELOPE_COLUMNS)
    return distinct_messages(kept)


# The same results stated in SQL (DuckDB dialect, tables registered as views under
# their names), used by the tests to check the plans above on whole tables.

RESUME_OFFSETS_SQL = """
SELECT group_id, msg_partition, next_offset, commit_ts
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY group_id, msg_partition ORDER BY commit_ts DESC, next_offset DESC) AS rn
    FROM feed_commits
) WHERE rn = 1
"""

COMMIT_RESETS_SQL = """
WITH c AS (SELECT DISTINCT group_id, msg_partition, commit_ts, next_offset FROM feed_commits),
p AS (
    SELECT *, lag(next_offset) OVER (
        PARTITION BY group_id, msg_partition ORDER BY commit_ts, next_offset) AS previous_offset
    FROM c
)
SELECT group_id, msg_partition, commit_ts, next_offset, previous_offset,
       previous_offset - next_offset AS reprocessed
FROM p WHERE next_offset < previous_offset
"""

CONSUMER_LAG_SQL = """
WITH m AS (SELECT DISTINCT msg_partition, msg_offset, msg_ts FROM txn_feed),
g AS (SELECT DISTINCT group_id FROM feed_commits),
r AS (
    SELECT group_id, msg_partition, next_offset FROM (
        SELECT *, row_number() OVER (
            PARTITION BY group_id, msg_partition ORDER BY commit_ts DESC, next_offset DESC) AS rn
        FROM feed_commits
    ) WHERE rn = 1
)
SELECT g.group_id, m.msg_partition,
       max(r.next_offset) AS committed_offset,
       max(m.msg_offset) + 1 AS end_offset,
       count(*) FILTER (WHERE r.next_offset IS NULL OR m.msg_offset >= r.next_offset) AS pending,
       min(m.msg_ts) FILTER (WHERE r.next_offset IS NULL OR m.msg_offset >= r.next_offset) AS oldest_pending_ts
FROM m CROSS JOIN g
LEFT JOIN r ON r.group_id = g.group_id AND r.msg_partition = m.msg_partition
GROUP BY g.group_id, m.msg_partition
"""

RESUME_INCREMENTAL_SQL = """
WITH r AS (
    SELECT msg_partition, next_offset FROM (
        SELECT *, row_number() OVER (
            PARTITION BY group_id, msg_partition ORDER BY commit_ts DESC, next_offset DESC) AS rn
        FROM feed_commits WHERE group_id = 'window-avg-app'
    ) WHERE rn = 1
)
SELECT DISTINCT f.msg_key, f.msg_value, f.msg_partition, f.msg_offset, f.msg_ts
FROM txn_feed f LEFT JOIN r ON r.msg_partition = f.msg_partition
WHERE r.next_offset IS NULL OR f.msg_offset >= r.next_offset
"""

REPLAY_FROM_TIMESTAMP_SQL = """
WITH s AS (
    SELECT msg_partition, min(msg_offset) AS start_offset FROM txn_feed
    WHERE msg_ts >= TIMESTAMPTZ '2026-03-09 00:00:00+00' GROUP BY msg_partition
)
SELECT DISTINCT f.msg_key, f.msg_value, f.msg_partition, f.msg_offset, f.msg_ts
FROM txn_feed f JOIN s ON s.msg_partition = f.msg_partition
WHERE f.msg_offset >= s.start_offset
"""
