"""Which members message bodies hold, with their JSON types, how often and since when."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.functions.json_codec import parse_members
from cardstream.schemas import MESSAGE_ID
from cardstream.sources.feed import distinct_messages

_TYPES = {tuple: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}
# Objects become tuples of (name, value), which keeps repeated names; numbers of any length become floats.
_PARSER = json.JSONDecoder(object_pairs_hook=tuple, parse_int=float)


def body_shape(body: str) -> list[tuple[str, str]]:
    """The distinct (JSON Pointer, type) of all members and list elements of the object that ``body`` starts with, in order.

    All elements of a list share the segment ``~*``, which no member name can give.
    """
    found: set[tuple[str, str]] = set()
    open_values = [("", _PARSER.raw_decode(body.lstrip(" \t\r\n"))[0])]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, tuple):
            inner = [(f"{path}/{name.replace('~', '~0').replace('/', '~1')}", v) for name, v in value]
        else:
            inner = [(f"{path}/~*", v) for v in value]
        found.update((p, _TYPES[type(v)]) for p, v in inner)
        open_values += [(p, v) for p, v in inner if isinstance(v, (tuple, list))]
    # half of a surrogate pair can't be stored; it becomes a question mark, as in decoded fields
    return sorted({(p.encode("utf-8", "replace").decode(), t) for p, t in found})


def message_schema(feed: DataFrame) -> DataFrame:
    """Per member path and JSON type: the messages that hold it, and the first and last record time.

    Covers every body that starts with an object, whatever its amount says. Producers' bodies
    have few shapes, so messages are counted per shape first, and only shapes are taken apart.
    """
    shape = F.udf(body_shape, "array<struct<path:string,json_type:string>>", useArrow=True)
    readable = feed.where(parse_members(F.col("msg_value")).isNotNull())
    messages = distinct_messages(readable.select(*MESSAGE_ID, "msg_ts", shape("msg_value").alias("shape")))
    shapes = messages.groupBy("shape").agg(F.count(F.lit(1)).alias("n"), F.min("msg_ts").alias("first"), F.max("msg_ts").alias("last"))
    members = shapes.select(F.inline("shape"), "n", "first", "last")
    return members.groupBy("path", "json_type").agg(
        F.sum("n").alias("messages"),
        F.min("first").alias("first_ts"),
        F.max("last").alias("last_ts"),
    )
