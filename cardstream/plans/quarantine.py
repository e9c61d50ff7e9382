"""A second reading of rejected messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.operators.transactions import decode, with_reject_reason
from cardstream.schemas import DECODED_COLUMNS, ENVELOPE_COLUMNS, MESSAGE_ID

RECOVERED_COLUMNS = [*MESSAGE_ID, "reject_reason", "msg_key", "msg_ts", *DECODED_COLUMNS]


def rejected(feed: DataFrame) -> DataFrame:
    """Messages of the feed that would stop a job, as a quarantine holds them: the envelope and ``reject_reason``."""
    tagged = with_reject_reason(decode(feed, ENVELOPE_COLUMNS)).where(F.col("reject_reason").isNotNull())
    return tagged.select(*ENVELOPE_COLUMNS, "reject_reason").dropDuplicates(MESSAGE_ID)


def recover(quarantined: DataFrame) -> DataFrame:
    """Those messages of a quarantine that pass every check when they are read more leniently.

    Single quotes, an object alone in a list and field names in any case are accepted; nothing is
    repaired. ``reject_reason`` stays that of the first reading.
    """
    again = decode(quarantined.withColumnRenamed("reject_reason", "first_reason"), [*MESSAGE_ID, "first_reason", "msg_key", "msg_ts"], lenient=True)
    passing = with_reject_reason(again).where(F.col("reject_reason").isNull()).drop("reject_reason")
    return passing.withColumnRenamed("first_reason", "reject_reason").select(*RECOVERED_COLUMNS).dropDuplicates(MESSAGE_ID)
