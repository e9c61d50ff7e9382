"""Output messages of the two jobs and the writers that publish them.

A topic message is ``(msg_key, msg_value)``: the raw client pin as key and a
JSON value whose client pin is masked. Note that the raw pin therefore does
reach the output topics and the log as the key; sinks that must not expose
it can drop the key column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.functions.json_codec import record_json, transaction_json
from cardstream.functions.log_text import average_line, labelled, pair_line, transaction_line
from cardstream.schemas import AGGREGATE_LABEL, ANALYTICS_TOPIC, COUPONS_TOPIC, JOIN_LABEL


def average_messages(averages: DataFrame) -> DataFrame:
    """Analytics messages: key = raw pin, value = ``{ClientPin, AvgReqAmt}`` (no window)."""
    return averages.select(
        F.col("pin_key").alias("msg_key"),
        record_json(ClientPin=F.col("client_pin"), AvgReqAmt=F.col("avg_req_amt")).alias("msg_value"),
    )


def coupon_messages(pairs: DataFrame) -> DataFrame:
    """Coupon messages: key = raw pin, value = the seven coupon members."""
    return pairs.select(
        F.col("pin_key").alias("msg_key"),
        record_json(
            ClientPin=F.col("client_pin"),
            cafeReqAmt=F.col("cafe_req_amt"),
            cafeMerchant=F.col("cafe_merchant"),
            cafeUTime=F.col("cafe_utime"),
            supermarketReqAmt=F.col("supermarket_req_amt"),
            supermarketMerchant=F.col("supermarket_merchant"),
            supermarketUTime=F.col("supermarket_utime"),
        ).alias("msg_value"),
    )


def topic_messages(averages: DataFrame, pairs: DataFrame) -> DataFrame:
    """Both output topics as one table ``(topic, msg_key, msg_value)``."""
    a = average_messages(averages).select(F.lit(ANALYTICS_TOPIC).alias("topic"), "msg_key", "msg_value")
    c = coupon_messages(pairs).select(F.lit(COUPONS_TOPIC).alias("topic"), "msg_key", "msg_value")
    return a.unionByName(c)


def average_log(averages: DataFrame) -> DataFrame:
    return averages.select(
        labelled(AGGREGATE_LABEL, F.col("pin_key"), average_line(F.col("client_pin"), F.col("avg_req_amt"))).alias(
            "line"
        )
    )


def coupon_log(pairs: DataFrame) -> DataFrame:
    text = pair_line(
        F.col("client_pin"),
        F.col("cafe_req_amt"),
        F.col("cafe_merchant"),
        F.col("cafe_utime"),
        F.col("supermarket_req_amt"),
        F.col("supermarket_merchant"),
        F.col("supermarket_utime"),
    )
    return pairs.select(labelled(JOIN_LABEL, F.col("pin_key"), text).alias("line"))


def labelled_log(averages: DataFrame, pairs: DataFrame) -> DataFrame:
    """The labelled text log of both jobs: one line per average and per coupon."""
    return average_log(averages).unionByName(coupon_log(pairs))


def transaction_messages(txns: DataFrame) -> DataFrame:
    """Decoded transactions re-published as canonical JSON keyed by client pin."""
    return txns.select(
        "msg_partition",
        "msg_offset",
        F.col("client_pin").alias("msg_key"),
        transaction_json(F.col("client_pin"), F.col("req_amt"), F.col("merchant"), F.col("utime")).alias(
            "msg_value"
        ),
    )


def transaction_log_lines(txns: DataFrame) -> DataFrame:
    return txns.select(
        "msg_partition",
        "msg_offset",
        transaction_line(F.col("client_pin"), F.col("req_amt"), F.col("merchant"), F.col("utime")).alias("line"),
    )


def revision_messages(revisions: DataFrame) -> DataFrame:
    """Every revision of a window's average as an analytics message, numbered."""
    return revisions.select(
        F.col("pin_key").alias("msg_key"),
        "window_start",
        F.col("txn_count").alias("revision"),
        record_json(ClientPin=F.col("client_pin"), AvgReqAmt=F.col("avg_req_amt")).alias("msg_value"),
    )


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write a result table as Parquet (the file commit protocol makes it atomic per job)."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_topic(messages: DataFrame, path_or_servers: str, topic: str, kafka: bool = False) -> None:
    """Publish ``(msg_key, msg_value)`` to a Kafka topic or, for files, a folder of gzipped JSON lines."""
    if kafka:
        (
            messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", path_or_servers)
            .option("topic", topic)
            .save()
        )
    else:
        messages.select("msg_key", "msg_value").write.mode("overwrite").json(path_or_servers, compression="gzip")


def write_log(lines: DataFrame, path: str) -> None:
    """Write the log as gzipped text: its lines repeat most of their words."""
    lines.select("line").write.mode("overwrite").text(path, compression="gzip")
