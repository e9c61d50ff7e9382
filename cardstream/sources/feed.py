"""Readers for the transaction topic archive and the jobs' saved state.

Every reader applies an explicit schema, so a file with an unexpected column
type fails loudly instead of being silently inferred. Column pruning and
predicate pushdown reach the Parquet scan because each reader is a plain
``spark.read`` with a ``select``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.schemas import (
    BATCHES,
    COMMITS,
    COUPON_LEDGER,
    ENVELOPE,
    MESSAGE_ID,
    WINDOW_TOTALS,
)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Raw messages of the transaction topic, starting at the earliest stored offset.

    Returns every stored row, including archive copies; call
    :func:`distinct_messages` where one row per message is needed.
    """
    return _read(spark, path, ENVELOPE)


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, COMMITS)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, BATCHES)


def read_window_totals(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, WINDOW_TOTALS)


def read_coupon_ledger(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, COUPON_LEDGER)


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message (partition, offset).

    Archive copies of a message are identical in every column, so keeping any
    one of them is exact. Call this after filters and projections: the
    shuffle then moves only the columns and rows still needed.
    """
    return df.dropDuplicates(MESSAGE_ID)


def from_kafka(df: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns onto the message envelope."""
    return df.select(
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("partition").cast("int").alias("msg_partition"),
        F.col("offset").cast("long").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
    )
