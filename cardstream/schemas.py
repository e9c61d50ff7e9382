"""Schemas, JSON member names and job defaults.

Everything here is declared, never inferred: the message envelope is the
shape a Kafka consumer hands over (key, value, partition, offset, record
time), and the transaction record is the fixed JSON object the payment
terminals produce.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Message envelope of the transaction topic, as stored or as read from Kafka.
ENVELOPE = T.StructType(
    [
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
MESSAGE_ID = ["msg_partition", "msg_offset"]

# Consumer-group offset commits.
COMMITS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("commit_ts", T.TimestampType()),
        T.StructField("commit_meta", T.StringType()),
    ]
)

# How far each batch of a continuous run had read.
BATCHES = T.StructType(
    [
        T.StructField("batch_ts", T.TimestampType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
    ]
)

# Appended revisions of per-client window totals (state of the windowed job).
WINDOW_TOTALS = T.StructType(
    [
        T.StructField("client_pin", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("txn_count", T.LongType()),
        T.StructField("amt_sum", T.DoubleType()),
        T.StructField("masked_pin", T.StringType()),
        T.StructField("updated_ts", T.TimestampType()),
    ]
)

# Issued coupons (state of the coupon job).
COUPON_LEDGER = T.StructType(
    [
        T.StructField("msg_key", T.StringType()),
        T.StructField("client_pin", T.StringType()),
        T.StructField("cafe_req_amt", T.DoubleType()),
        T.StructField("supermarket_req_amt", T.DoubleType()),
        T.StructField("cafe_merchant", T.StringType()),
        T.StructField("supermarket_merchant", T.StringType()),
        T.StructField("cafe_utime", T.StringType()),
        T.StructField("supermarket_utime", T.StringType()),
        T.StructField("supermarket_partition", T.IntegerType()),
        T.StructField("supermarket_offset", T.LongType()),
        T.StructField("cafe_partition", T.IntegerType()),
        T.StructField("cafe_offset", T.LongType()),
        T.StructField("issued_ts", T.TimestampType()),
    ]
)
PAIR_ID = ["supermarket_partition", "supermarket_offset", "cafe_partition", "cafe_offset"]

# Transaction fields: our column, then the two JSON spellings a producer may use.
# A field takes the value of the last member named by either spelling.
TRANSACTION_FIELDS = (
    ("client_pin", "ClientPin", "CLIENTPIN"),
    ("req_amt", "ReqAmt", "REQAMT"),
    ("merchant", "Merchant", "MERCHANT"),
    ("utime", "UTime", "UTIME"),
)
DECODED_COLUMNS = ["client_pin", "req_amt", "merchant", "utime"]

# Merchant categories the jobs route on, spelled exactly as the producers do
# (the cafe category carries its historical misspelling).
ECOMMERCE = "E-Commerce"
SUPERMARKETS = "Supermarkets"
CAFE = "Cafe&Restaraunt"

# The text that replaces a client pin inside published values.
PIN_MASK = "xxxxxx"

# Windowed average: 20 s tumbling windows, kept open for 15 minutes from their start.
WINDOW_SIZE_SECONDS = 20
WINDOW_RETENTION_SECONDS = 900
# Coupon pairing: visits at most 45 minutes apart, partners buffered for a day.
PAIR_GAP_SECONDS = 45 * 60
JOIN_RETENTION_SECONDS = 24 * 3600

# Consumer groups of the two jobs.
WINDOW_GROUP = "window-avg-app"
COUPON_GROUP = "coupon-app"

# Labels of the printed result logs.
AGGREGATE_LABEL = "aggregated KStream"
JOIN_LABEL = "joined KStream"

# Output topics.
ANALYTICS_TOPIC = "analytics"
COUPONS_TOPIC = "coupons"
