"""Interval join of two transaction sets on client and record-time proximity.

Joining on the client alone would compare every supermarket visit of a busy
client with every cafe visit of that client. Instead both sides carry a time
bucket of the gap's width: a left row at bucket ``b`` can only meet right rows
in buckets ``b-1``, ``b`` and ``b+1``, so the left side is replicated into
those three buckets and the join is an equi-join on ``(client, bucket)``
followed by the exact ``|dt| <= gap`` test. Each matching pair is found
exactly once (the right row has one bucket), and a hot client is spread over
as many join groups as it has active gap-wide periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.schemas import PAIR_GAP_SECONDS


def _bucket(ts_col: str, gap_micros: int):
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(gap_micros))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str = "pin_key",
    time_col: str = "msg_ts",
    gap_seconds: int = PAIR_GAP_SECONDS,
    left_prefix: str = "supermarket_",
    right_prefix: str = "cafe_",
    carry: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """All pairs with equal ``key`` and ``|right.time - left.time| <= gap`` (bounds included).

    Output columns: ``key``, then for each side ``<prefix>partition``,
    ``<prefix>offset``, ``<prefix>ts`` and ``<prefix><c>`` for each ``c`` in
    ``carry``. Rows with a null time or key take part in no pair.
    ``distinct=True`` first keeps one row per message on each side (archive
    copies), inside the join's own shuffle.
    """
    gap_micros = int(gap_seconds) * 1_000_000

    def side(df: DataFrame, prefix: str) -> DataFrame:
        cols = [F.col(key).alias(key)]
        cols += [
            F.col("msg_partition").alias(f"{prefix}partition"),
            F.col("msg_offset").alias(f"{prefix}offset"),
            F.col(time_col).alias(f"{prefix}ts"),
        ]
        cols += [F.col(c).alias(f"{prefix}{c}") for c in carry]
        return df.where(F.col(key).isNotNull() & F.col(time_col).isNotNull()).select(*cols)

    lt, rt = f"{left_prefix}ts", f"{right_prefix}ts"
    l = side(left, left_prefix).withColumn(
        "__bucket", F.explode(F.sequence(_bucket(lt, gap_micros) - 1, _bucket(lt, gap_micros) + 1))
    )
    r = side(right, right_prefix).withColumn("__bucket", _bucket(rt, gap_micros))
    if distinct:
        l = l.repartition(key, "__bucket").dropDuplicates(
            [key, "__bucket", f"{left_prefix}partition", f"{left_prefix}offset"]
        )
        r = r.repartition(key, "__bucket").dropDuplicates(
            [key, "__bucket", f"{right_prefix}partition", f"{right_prefix}offset"]
        )
    diff = F.unix_micros(F.col(rt)) - F.unix_micros(F.col(lt))
    joined = l.join(r, [key, "__bucket"], "inner").where(F.abs(diff) <= F.lit(gap_micros))
    return joined.drop("__bucket")


def interval_join_sides(
    rows: DataFrame,
    side: str,
    left_name: str,
    right_name: str,
    key: str = "pin_key",
    time_col: str = "msg_ts",
    gap_seconds: int = PAIR_GAP_SECONDS,
    left_prefix: str = "supermarket_",
    right_prefix: str = "cafe_",
    carry: Sequence[str] = (),
) -> DataFrame:
    """:func:`interval_join` of the rows tagged ``left_name`` with those tagged
    ``right_name`` in column ``side`` of one DataFrame, one row per message.

    Both sides go through a single shuffle on ``(key, bucket)`` (the left rows
    replicated into the neighbouring buckets), where archive copies are also
    dropped; the join then reads that shuffle output twice instead of reading
    and decoding its input once per side.
    """
    gap_micros = int(gap_seconds) * 1_000_000
    t = F.col(time_col)
    b = _bucket(time_col, gap_micros)
    tagged = rows.where(
        F.col(key).isNotNull() & t.isNotNull() & F.col(side).isin(left_name, right_name)
    ).select(key, side, "msg_partition", "msg_offset", time_col, *carry)
    buckets = F.when(F.col(side) == left_name, F.sequence(b - 1, b + 1)).otherwise(F.array(b))
    shared = (
        tagged.withColumn("__bucket", F.explode(buckets))
        .repartition(key, "__bucket")
        .dropDuplicates([key, "__bucket", "msg_partition", "msg_offset"])
    )

    def pick(name: str, prefix: str) -> DataFrame:
        return shared.where(F.col(side) == name).select(
            key,
            "__bucket",
            F.col("msg_partition").alias(f"{prefix}partition"),
            F.col("msg_offset").alias(f"{prefix}offset"),
            F.col(time_col).alias(f"{prefix}ts"),
            *[F.col(c).alias(f"{prefix}{c}") for c in carry],
        )

    l, r = pick(left_name, left_prefix), pick(right_name, right_prefix)
    diff = F.unix_micros(F.col(f"{right_prefix}ts")) - F.unix_micros(F.col(f"{left_prefix}ts"))
    return l.join(r, [key, "__bucket"], "inner").where(F.abs(diff) <= F.lit(gap_micros)).drop("__bucket")
