"""Decoding, routing and validation of transaction messages.

All operators here are narrow (no shuffle): they work row by row on the
message envelope and can run on a batch table or a stream alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardstream.functions.json_codec import last_member, may_hold_string, parse_members, parse_members_leniently, status_column
from cardstream.schemas import (
    CAFE,
    DECODED_COLUMNS,
    ECOMMERCE,
    PIN_MASK,
    SUPERMARKETS,
)

ENVELOPE_KEEP = ["msg_partition", "msg_offset", "msg_key", "msg_ts"]


def decode(feed: DataFrame, keep: Sequence[str] = ENVELOPE_KEEP, with_names: bool = False, lenient: bool = False) -> DataFrame:
    """Decode each message body: ``status`` plus the four transaction fields.

    ``with_names`` adds ``<field>__name``, the spelling that supplied each field.
    ``lenient`` also reads single quotes, an object alone in a list, and member names in any case.

    The body is parsed exactly once per row: the parsed map comes out of a
    one-row ``explode``, a generator that the optimizer cannot inline into
    the expressions (and pushed-down filters) that read it. The status and the
    fields come out of a second one, for the same reason.
    """
    value, members = F.col("msg_value"), F.col("__members")
    parsed = feed.select(
        *[F.col(c) for c in keep if c != "msg_value"],
        value,
        F.explode(F.array(parse_members_leniently(value) if lenient else parse_members(value))).alias("__members"),
    )
    fields = [last_member(members, c, lenient).alias(c) for c in DECODED_COLUMNS]
    read = F.struct(status_column(value, members, lenient).alias("status"), *fields)
    staged = parsed.select(*[F.col(c) for c in keep], F.explode(F.array(read)).alias("__read"))
    ok = F.col("__read.status") == "ok"

    def field(column: str) -> Column:
        text = F.when(ok, F.col(f"__read.{column}.value"))
        return text.try_cast("double") if column == "req_amt" else text

    out = [F.col(c) for c in keep] + [F.col("__read.status")] + [field(c).alias(c) for c in DECODED_COLUMNS]
    if with_names:
        out += [F.when(ok, F.col(f"__read.{c}.key")).alias(f"{c}__name") for c in DECODED_COLUMNS]
    return staged.select(*out)


def decoded_ok(feed: DataFrame, keep: Sequence[str] = ENVELOPE_KEEP) -> DataFrame:
    """Decodable messages only (status 'ok'), without the status column."""
    return decode(feed, keep).where(F.col("status") == "ok").drop("status")


def decoded_with_string(feed: DataFrame, texts: Sequence[str], keep: Sequence[str] = ENVELOPE_KEEP) -> DataFrame:
    """As :func:`decoded_ok`, without bodies that cannot hold one of ``texts``; those are skipped before parsing.

    ``feed`` may also be what :func:`decode` returned, so that several jobs share one decode. Nothing is skipped then.
    """
    if "status" in feed.columns:
        return feed.where(F.col("status") == "ok").select(*keep, *DECODED_COLUMNS)
    return decoded_ok(feed.where(may_hold_string(F.col("msg_value"), texts)), keep)


def field_spellings(feed: DataFrame) -> DataFrame:
    """For decodable messages, the spelling that supplied each field (or null)."""
    names = {"client_pin": "pin_name", "req_amt": "amt_name", "merchant": "merchant_name", "utime": "utime_name"}
    d = decode(feed, ["msg_partition", "msg_offset"], with_names=True).where(F.col("status") == "ok")
    return d.select("msg_partition", "msg_offset", *[F.col(f"{c}__name").alias(n) for c, n in names.items()])


def is_debit(amount: Column | None = None) -> Column:
    """Debits are spends: amounts at or below zero (zero included)."""
    return (F.col("req_amt") if amount is None else amount) <= 0


def filter_debits(txns: DataFrame) -> DataFrame:
    return txns.where(is_debit())


def filter_merchant(txns: DataFrame, category: str = ECOMMERCE) -> DataFrame:
    """Exact, case- and space-sensitive merchant match; null never matches."""
    return txns.where(F.col("merchant") == F.lit(category))


def branch_first_match(
    txns: DataFrame,
    branches: Sequence[tuple[str, Column]] | None = None,
    column: str = "branch",
) -> DataFrame:
    """Route rows by ordered predicates: the first match wins, no match drops the row.

    The default routes exact ``Supermarkets`` to 'supermarket', then exact
    ``Cafe&Restaraunt`` to 'cafe'.
    """
    if branches is None:
        branches = (
            ("supermarket", F.col("merchant") == F.lit(SUPERMARKETS)),
            ("cafe", F.col("merchant") == F.lit(CAFE)),
        )
    expr = None
    for name, predicate in branches:
        expr = F.when(predicate, F.lit(name)) if expr is None else expr.when(predicate, F.lit(name))
    return txns.withColumn(column, expr).where(F.col(column).isNotNull())


def rekey_by_client(txns: DataFrame) -> DataFrame:
    """Replace the message key by the raw client pin (kept as ``pin_key``)."""
    return txns.withColumnRenamed("msg_key", "old_key").withColumn("pin_key", F.col("client_pin"))


def mask_client_pin(txns: DataFrame, mask: str = PIN_MASK) -> DataFrame:
    """Keep the raw pin as ``pin_key`` and replace it by ``mask`` in the value.

    Rows with a null pin cannot be masked; they are rejects (see
    :func:`reject_reason`) and are left out here.
    """
    return (
        txns.where(F.col("client_pin").isNotNull())
        .withColumn("pin_key", F.col("client_pin"))
        .withColumn("client_pin", F.lit(mask))
    )


def reject_reason(require_pin: bool = True) -> Column:
    """First reason a decoded message would stop a job, or null when it passes.

    Order: null body, malformed body, null amount, debit with null merchant,
    debit with null pin. Credits with null pin or merchant are filtered out
    by the jobs before they could fail, so they pass.
    """
    status = F.col("status")
    amt = F.col("req_amt")
    reason = (
        F.when(status == "null", F.lit("null_message"))
        .when(status == "error", F.lit("malformed"))
        .when(amt.isNull(), F.lit("null_amount"))
        .when(is_debit(amt) & F.col("merchant").isNull(), F.lit("null_merchant"))
    )
    if require_pin:
        reason = reason.when(is_debit(amt) & F.col("client_pin").isNull(), F.lit("null_pin"))
    return reason


def with_reject_reason(decoded: DataFrame, require_pin: bool = True) -> DataFrame:
    return decoded.withColumn("reject_reason", reject_reason(require_pin))


class RejectedMessageError(RuntimeError):
    """Raised in fail mode when the feed holds a message that would stop a job."""


def enforce_valid(decoded: DataFrame, on_invalid: str = "fail", require_pin: bool = True):
    """Split decoded messages into (accepted, rejected).

    ``on_invalid='fail'`` raises :class:`RejectedMessageError` when any message
    is rejected (one small distributed probe, not a collect of the data);
    ``'quarantine'`` returns the rejects with their reason for a side table.
    """
    if on_invalid not in ("fail", "quarantine"):
        raise ValueError(f"on_invalid must be 'fail' or 'quarantine', not {on_invalid!r}")
    tagged = with_reject_reason(decoded, require_pin)
    rejected = tagged.where(F.col("reject_reason").isNotNull())
    accepted = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    if on_invalid == "fail":
        first = rejected.select("msg_partition", "msg_offset", "reject_reason").take(1)
        if first:
            r = first[0]
            raise RejectedMessageError(
                f"message {r.msg_partition}/{r.msg_offset} rejected: {r.reject_reason}"
            )
    return accepted, rejected
