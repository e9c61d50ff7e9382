"""Running maximum along a topic partition, computed as a distributed scan.

Lateness rules need, for every message, the largest record time seen so far
in its partition in offset order. A window over a whole topic partition would
put that partition into one task; instead the scan has two levels:

1. rows are grouped into offset blocks of ``block_size`` offsets; a window
   over ``(partition, block)`` gives the running maximum inside a block;
2. the per-block maxima (one row per block, so tiny) get an exclusive prefix
   maximum over the blocks of the partition;
3. the two are joined back on ``(partition, block)``.

The rows are hash-partitioned once on ``(partition, block)``. The window, the
optional de-duplication, the block maxima and the join all read that one shuffle,
so the input is read and decoded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1 << 20


def running_max(
    df: DataFrame,
    value: str,
    out: str,
    partition: str = "msg_partition",
    order: str = "msg_offset",
    inclusive: bool = True,
    block_size: int = DEFAULT_BLOCK_SIZE,
    distinct: bool = False,
) -> DataFrame:
    """Add ``out``: max of ``value`` over rows of the same ``partition`` whose
    ``order`` is <= (``inclusive``) or < the row's own. Null when there is none.

    Rows without a partition or ``order`` are left out. Rows sharing an ``order`` value must be identical copies (as archive copies
    of one message are); ``distinct=True`` keeps one of them. Pass only columns that
    are used later: the shuffle is shared as long as both of its readers need all of them.
    """
    blk = "__blk"
    placed = df.where(F.col(partition).isNotNull() & F.col(order).isNotNull())
    rows = placed.withColumn(blk, F.floor(F.col(order) / F.lit(block_size))).repartition(partition, blk)
    # the maximum of whole rows: without the other columns Spark would plan a second, narrower shuffle
    others = [c for c in rows.columns if c not in (partition, blk, value)]
    blocks = rows.groupBy(partition, blk).agg(F.max(F.struct(value, *others))[value].alias("__bmax"))
    if distinct:
        rows = rows.dropDuplicates([partition, blk, order])
    before = Window.partitionBy(partition).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(partition, blk, F.max("__bmax").over(before).alias("__prefix"))

    by_block = Window.partitionBy(partition, blk).orderBy(order)
    if inclusive:
        in_block = by_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        # strictly smaller offsets: a range frame also skips copies of the row itself
        in_block = by_block.rangeBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("__local", F.max(value).over(in_block))
    joined = local.join(blocks, [partition, blk], "left")
    return joined.withColumn(out, F.greatest(F.col("__local"), F.col("__prefix"))).drop(
        blk, "__local", "__prefix"
    )
