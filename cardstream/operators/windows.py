"""Time windows and per-client window aggregates.

Windows are epoch-aligned ``[start, start + size)`` on an event-time column.
Aggregates group by ``(pin_key, window)``: Spark combines map-side first, so
a very busy client costs one partial row per task and window, not one
shuffled row per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardstream.operators.scan import DEFAULT_BLOCK_SIZE, running_max
from cardstream.schemas import PIN_MASK, WINDOW_RETENTION_SECONDS, WINDOW_SIZE_SECONDS


def _interval(seconds: int) -> str:
    return f"{int(seconds)} seconds"


def assign_tumbling_window(
    df: DataFrame, time_col: str = "msg_ts", size_seconds: int = WINDOW_SIZE_SECONDS
) -> DataFrame:
    """Add ``window_start`` / ``window_end``: the one window holding ``time_col``."""
    w = F.window(time_col, _interval(size_seconds))
    return df.withColumn("__w", w).withColumns(
        {"window_start": F.col("__w.start"), "window_end": F.col("__w.end")}
    ).drop("__w")


def assign_hopping_windows(
    df: DataFrame,
    time_col: str = "msg_ts",
    size_seconds: int = WINDOW_SIZE_SECONDS,
    advance_seconds: int = 5,
) -> DataFrame:
    """One row per (row, window) for every window containing ``time_col``.

    Window starts are whole multiples of the advance since the epoch, so each
    row falls in ``size / advance`` windows.
    """
    w = F.window(time_col, _interval(size_seconds), _interval(advance_seconds))
    return df.withColumn("__w", w).withColumns(
        {"window_start": F.col("__w.start"), "window_end": F.col("__w.end")}
    ).drop("__w")


def keyed_count_sum(windowed: DataFrame, keys: tuple[str, ...] = ("pin_key",), mask: str = PIN_MASK) -> DataFrame:
    """Count and signed sum per key and window; the sum starts from 0.0."""
    return windowed.groupBy(*keys, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("req_amt").alias("amt_sum"),
    ).withColumn("client_pin", F.lit(mask))


def with_average(totals: DataFrame) -> DataFrame:
    """``avg_req_amt = amt_sum / txn_count`` (unrounded; counts are >= 1)."""
    return totals.withColumn("avg_req_amt", F.col("amt_sum") / F.col("txn_count"))


def mark_late(
    windowed: DataFrame,
    time_col: str = "msg_ts",
    retention_seconds: int = WINDOW_RETENTION_SECONDS,
    block_size: int = DEFAULT_BLOCK_SIZE,
    distinct: bool = False,
) -> DataFrame:
    """Add ``stream_ts`` and ``is_late`` following the window retention rule.

    Within each topic partition, in offset order, ``stream_ts`` is the largest
    event time among the given rows up to and including the row. A row is late
    when its window has been retained for ``retention_seconds`` from its start
    by then: ``stream_ts >= window_start + retention``. Only the rows passed in
    advance stream time, so filter to the job's candidate rows first.
    ``distinct=True`` also keeps one row per message (archive copies).
    """
    scanned = running_max(windowed, time_col, "stream_ts", inclusive=True, block_size=block_size, distinct=distinct)
    limit = F.col("window_start") + F.expr(f"INTERVAL {int(retention_seconds)} SECONDS")
    return scanned.withColumn("is_late", F.col("stream_ts") >= limit)


def running_revisions(counted: DataFrame, mask: str = PIN_MASK) -> DataFrame:
    """Every revision of each window's aggregate, replayed in event-time order.

    Rows of one ``(pin_key, window_start)`` are ordered by ``msg_ts``, then
    partition and offset; each row gets the running count, sum and average of
    its window up to and including itself.
    """
    w = (
        Window.partitionBy("pin_key", "window_start")
        .orderBy("msg_ts", "msg_partition", "msg_offset")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        counted.withColumn("txn_count", F.count(F.lit(1)).over(w))
        .withColumn("amt_sum", F.sum("req_amt").over(w))
        .withColumn("avg_req_amt", F.col("amt_sum") / F.col("txn_count"))
        .withColumn("client_pin", F.lit(mask))
    )
