"""Windowed average job: mean debit per client and 20-second window.

Plan: decode -> keep debits of one category with a pin -> mask the pin (the
raw pin becomes ``pin_key``) -> assign windows -> drop rows whose window was
already closed when they arrived -> count and sum per ``(pin_key, window)``
-> average. The same transforms drive the streaming job
(:mod:`cardstream.streaming.window_average`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.functions.event_time import payload_timestamp
from cardstream.operators.scan import DEFAULT_BLOCK_SIZE
from cardstream.operators.transactions import decoded_ok, decoded_with_string, is_debit, mask_client_pin
from cardstream.operators.windows import (
    assign_hopping_windows,
    assign_tumbling_window,
    keyed_count_sum,
    mark_late,
    running_revisions,
    with_average,
)
from cardstream.schemas import ECOMMERCE, WINDOW_RETENTION_SECONDS, WINDOW_SIZE_SECONDS

AVERAGE_COLUMNS = ["pin_key", "window_start", "window_end", "txn_count", "amt_sum", "client_pin", "avg_req_amt"]
ROW_COLUMNS = ["msg_partition", "msg_offset", "msg_ts", "pin_key", "client_pin", "req_amt", "merchant", "utime"]


def category_debits(feed: DataFrame, category: str | None = ECOMMERCE) -> DataFrame:
    """Decoded debits with a pin (masked, raw pin in ``pin_key``).

    ``category`` keeps one exact merchant text; ``None`` keeps every non-null
    merchant. Rows are not yet de-duplicated. Bodies that cannot hold the
    category text are skipped before parsing (an exact pre-test). With a
    category, ``feed`` may be decoded already.
    """
    txns = decoded_ok(feed) if category is None else decoded_with_string(feed, [category])
    cond = is_debit() & F.col("client_pin").isNotNull()
    cond = cond & (F.col("merchant") == F.lit(category) if category is not None else F.col("merchant").isNotNull())
    return mask_client_pin(txns.where(cond)).select(*ROW_COLUMNS)


def with_payload_time(rows: DataFrame, time_col: str = "event_ts") -> DataFrame:
    """Use the transaction's own time text as event time; unparsable rows drop out."""
    return rows.withColumn(time_col, payload_timestamp(F.col("utime"))).where(F.col(time_col).isNotNull())


def window_rows(
    feed: DataFrame,
    time_source: str = "record",
    category: str | None = ECOMMERCE,
    size_seconds: int = WINDOW_SIZE_SECONDS,
) -> DataFrame:
    """Candidate rows with ``event_ts`` and their tumbling window (before lateness)."""
    rows = category_debits(feed, category)
    if time_source == "record":
        rows = rows.withColumn("event_ts", F.col("msg_ts"))
    elif time_source == "payload":
        rows = with_payload_time(rows)
    else:
        raise ValueError("time_source must be 'record' or 'payload'")
    return assign_tumbling_window(rows, "event_ts", size_seconds)


def late_marked_rows(
    feed: DataFrame,
    time_source: str = "record",
    retention_seconds: int = WINDOW_RETENTION_SECONDS,
    block_size: int = DEFAULT_BLOCK_SIZE,
    carry: tuple[str, ...] = ("pin_key", "req_amt"),
) -> DataFrame:
    """One row per candidate message with ``stream_ts``, ``is_late`` and the columns ``carry``.

    Name only columns that are used later, so that the lateness scan reads the feed once.
    """
    rows = window_rows(feed, time_source).select("msg_partition", "msg_offset", "event_ts", "window_start", *carry)
    return mark_late(rows, "event_ts", retention_seconds, block_size, distinct=True)


def counted_rows(
    feed: DataFrame,
    time_source: str = "record",
    block_size: int = DEFAULT_BLOCK_SIZE,
    carry: tuple[str, ...] = ("pin_key", "req_amt"),
) -> DataFrame:
    """Rows the windowed average counts: candidates that were not late."""
    return late_marked_rows(feed, time_source, block_size=block_size, carry=carry).where(~F.col("is_late"))


def window_average(feed: DataFrame, time_source: str = "record", block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Final state of the windowed average, one row per ``(pin_key, window_start)``."""
    kept = counted_rows(feed, time_source, block_size, carry=("pin_key", "window_end", "req_amt"))
    return with_average(keyed_count_sum(kept)).select(*AVERAGE_COLUMNS)


def late_rows(feed: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Candidate rows the windowed average drops as late."""
    return (
        late_marked_rows(feed, block_size=block_size, carry=("pin_key",))
        .where(F.col("is_late"))
        .select("msg_partition", "msg_offset", "pin_key", F.col("event_ts").alias("msg_ts"), "window_start", "stream_ts")
    )


def tumbling_windows(feed: DataFrame, size_seconds: int = WINDOW_SIZE_SECONDS) -> DataFrame:
    """Each candidate message with its window (no lateness rule)."""
    rows = window_rows(feed, size_seconds=size_seconds).dropDuplicates(["msg_partition", "msg_offset"])
    return rows.select("msg_partition", "msg_offset", "pin_key", "msg_ts", "window_start", "window_end")


def window_count_sum(feed: DataFrame, category: str | None = ECOMMERCE) -> DataFrame:
    """Count and sum per client and window, every candidate counted (no lateness)."""
    rows = window_rows(feed, category=category).dropDuplicates(["msg_partition", "msg_offset"])
    keys = ("merchant", "pin_key") if category is None else ("pin_key",)
    return keyed_count_sum(rows, keys)


def hopping_average(feed: DataFrame, size_seconds: int = WINDOW_SIZE_SECONDS, advance_seconds: int = 5) -> DataFrame:
    rows = category_debits(feed).dropDuplicates(["msg_partition", "msg_offset"])
    windowed = assign_hopping_windows(rows, "msg_ts", size_seconds, advance_seconds)
    return with_average(keyed_count_sum(windowed))


def changelog(feed: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Every revision of the windowed average, one per counted row."""
    return running_revisions(counted_rows(feed, block_size=block_size).withColumnRenamed("event_ts", "msg_ts"))
