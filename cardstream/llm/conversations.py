"""Repairs the structure of conversations with the fewest changes.

A repaired conversation is empty, or an optional system message followed by turns of user
and assistant. Blank and repeated messages go. The rest may be kept, get the other role, or
go, and empty messages may be put between them; each of these has a cost.

What a message costs depends on those around it only through the four places that a
conversation can be at, so the cheapest edits are a shortest path (Viterbi), computed from
the end: four costs of finishing from each place. A conversation can be of any length.
Its messages are sorted over all tasks and cut into pieces; each piece starts from a guess
of the costs behind it. Costs soon differ from the right ones only by a constant, which
changes no decision. Where they do not, passes repeat the pieces concerned with the costs
that their neighbour found, and pieces remember what they have computed. Texts take no part in this:
a message is a role, a digest and whether it ends in a full stop.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cardstream.llm.storage import saved

#: Costs of giving a message the other role, deleting it, inserting an empty one, and leaving one that breaks off.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: Places in a conversation: its start, after the system message, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = (USER, USER, ASSISTANT, USER)
#: What it costs to finish from each place when no message is left.
_END = (0, 2 * INSERT, INSERT, 0)
_INITIALS = "sua"

_SPACE = " \t\n\x0b\x0c\r"
_KEYS = ["conv_id", "turn", "role", "key", "key2"]
_FINE, _BREAKS_OFF, _BLANK = range(3)
#: Differs from every conversation's id.
_NO_MORE = object()


@cache
def step(after: tuple[int, ...], symbol: int) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """From the costs behind a message those before it, less the smallest, and for each place
    the edits there (of equally cheap ones the first by ASCII) with the place that they lead to.

    A symbol is twice the place of the role's initial in ``sua``, 3 for others, plus 1 if the message breaks off.
    """
    role, left = symbol // 2, TRUNCATED * (symbol % 2)
    options = []
    for at in range(4):
        own = [(DELETE + after[at], "D", at), (REROLE + left + after[_NEXT[at]], "R", _NEXT[at])]
        if role + 1 == _NEXT[at] or (role, at) == (0, START):
            own.append((left + after[role + 1], "K", role + 1))
        options.append(own)
    least = [min(own)[0] for own in options]
    for _ in range(2):  # after two inserted messages a conversation is where it was
        least = [min(cost, INSERT + least[_NEXT[at]]) for at, cost in enumerate(least)]

    def edits(at: int) -> tuple[str, int]:
        found = [(edit, to) for cost, edit, to in options[at] if cost == least[at]]
        if INSERT + least[_NEXT[at]] == least[at] and min(found, default=("K",))[0] > "I":
            more, to = edits(_NEXT[at])
            return "I" + more, to
        return min(found)

    low = min(least)
    return tuple(cost - low for cost in least), tuple(edits(at) for at in range(4))


def backward(symbols: bytes, after: tuple[int, ...]) -> tuple[tuple[int, ...], list]:
    """The costs before a piece from those behind it, and the decisions at its messages, last first."""
    decisions = []
    for symbol in reversed(symbols):
        after, choice = step(after, symbol)
        decisions.append(choice)
    return after, decisions


def trace(decisions: list, at: int) -> tuple[list[str], int]:
    """The edits of a piece that is entered at a place, and the place that it ends at."""
    out = []
    for choice in reversed(decisions):
        edit, at = choice[at]
        out.append(edit)
    return out, at


def _messages(rows: DataFrame) -> DataFrame:
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    bare = F.rtrim("text", F.lit(_SPACE))
    state = F.when(bare == "", _BLANK).when(F.right(bare, F.lit(1)).isin(*".!?"), _FINE).otherwise(_BREAKS_OFF)
    return rows.select("conv_id", "turn", "role", F.xxhash64("role", "text").alias("key"), F.xxhash64(F.lit(1), "text", "role").alias("key2"), state.alias("state"), "text")


def _pieces(messages: DataFrame) -> DataFrame:
    """The first of each group of equal messages that aren't blank, in order, as (conv_id, piece, symbols, and a list of each key)."""
    first = messages.filter(F.col("state") != _BLANK).groupBy("conv_id", "role", "key", "key2", "state").agg(F.min("turn").alias("turn"), F.max(F.col("turn").isNull()).alias("unplaced"))
    first = first.withColumn("turn", F.when(~F.col("unplaced"), F.col("turn")))
    place = F.instr(F.lit(_INITIALS), F.left("role", F.lit(1)))
    symbol = 2 * F.when((place > 0) & (F.col("role") != ""), place - 1).otherwise(3) + F.when(F.col("state") == _BREAKS_OFF, 1).otherwise(0)
    dealt = first.select(*_KEYS, symbol.cast("tinyint").alias("symbol")).repartitionByRange(*_KEYS).sortWithinPartitions(*_KEYS)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, batch in enumerate(batches):
            if batch.num_rows:
                ids = batch.column("conv_id").dictionary_encode(null_encoding="encode").indices.to_numpy()
                cuts = np.concatenate(([0], np.flatnonzero(np.diff(ids)) + 1, [len(ids)]))
                lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), batch.column(c)) for c in _KEYS[1:]]
                symbols = batch.column("symbol").to_numpy().tobytes()
                piece = (TaskContext.get().partitionId() << 32) + n
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id").take(pa.array(cuts[:-1])), pa.array([piece] * len(lists[0])), pa.array([symbols[i:j] for i, j in zip(cuts, cuts[1:], strict=False)], pa.binary()), *lists],
                    ["conv_id", "piece", "symbols", *_KEYS[1:]],
                )

    kind = messages.schema["conv_id"].dataType.simpleString()
    return saved(dealt.mapInArrow(cut, f"conv_id {kind}, piece long, symbols binary, turn array<long>, role array<string>, key array<long>, key2 array<long>"), "pieces")


def _stitched(pieces: DataFrame) -> DataFrame | None:
    """(conv_id, piece, after, at) for conversations of several pieces: the costs behind each piece and the place where it begins."""
    kind = pieces.schema["conv_id"].dataType.simpleString()
    several = pieces.groupBy("conv_id").agg(F.count("*").alias("n")).filter("n > 1").select("conv_id")
    long = saved(pieces.select("conv_id", "piece", "symbols").join(several, "conv_id", "left_semi"), "long")
    if long.isEmpty():
        return None

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, ends = [], []
            for symbols, after in zip(batch.column("symbols").to_pylist(), batch.column("after").to_pylist(), strict=True):
                costs, decisions = backward(symbols, tuple(after))
                before.append(costs)
                ends.append([trace(decisions, at)[1] for at in range(4)])
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (before, ends)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("piece"), batch.column("after"), *lists], ["conv_id", "piece", "after", "before", "ends"])

    def stitch(table: pa.Table) -> pa.Table:
        """Follows the costs from the last piece to the first; a piece that hasn't seen its own yet lends those it has found."""
        seen: dict[int, dict] = {}
        for piece, after, before, ends in zip(*[table[c].to_pylist() for c in ("piece", "after", "before", "ends")], strict=True):
            seen.setdefault(piece, {})[tuple(after)] = tuple(before), ends
        order, costs, behind, new = sorted(seen), _END, {}, []
        for piece in reversed(order):
            behind[piece] = costs
            new.append(costs not in seen[piece])
            costs = seen[piece].get(costs, next(iter(seen[piece].values())))[0]
        at, starts = START, []
        for piece in order:
            starts.append(at)
            at = seen[piece].get(behind[piece], next(iter(seen[piece].values())))[1][at]
        return pa.table({"conv_id": table["conv_id"].slice(0, 1).take(pa.array([0] * len(order))), "piece": order, "after": pa.array([behind[p] for p in order], pa.list_(pa.int32())), "at": pa.array(starts, pa.int32()), "new": new[::-1]})

    wanted = long.withColumn("after", F.array(*map(F.lit, _END)))
    runs = None
    while True:
        done = saved(wanted.mapInArrow(run, f"conv_id {kind}, piece long, after array<int>, before array<int>, ends array<int>"), "runs")
        runs = done if runs is None else runs.union(done)
        found = saved(runs.groupBy("conv_id").applyInArrow(stitch, f"conv_id {kind}, piece long, after array<int>, at int, new boolean"), "stitched")
        if found.filter("new").isEmpty():
            return found.drop("new")
        wanted = long.join(found.filter("new").select("conv_id", "piece", "after"), ["conv_id", "piece"])


def _edited(rows: DataFrame) -> DataFrame:
    """All messages in order, a conversation in one partition; before each one that isn't blank or a repetition comes a row with its edits."""
    messages = _messages(rows)
    pieces = _pieces(messages)
    kind = messages.schema["conv_id"].dataType.simpleString()
    found = _stitched(pieces)
    whole = F.array(*map(F.lit, _END)), F.lit(START)
    if found is None:
        pieces = pieces.withColumns({"after": whole[0], "at": whole[1]})
    else:
        pieces = pieces.join(found, ["conv_id", "piece"], "left").withColumns({"after": F.coalesce("after", whole[0]), "at": F.coalesce("at", whole[1])})

    def decide(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits = []
            for symbols, after, at in zip(*[batch.column(c).to_pylist() for c in ("symbols", "after", "at")], strict=True):
                edits += trace(backward(symbols, tuple(after))[1], at)[0]
            lists = [batch.column(c) for c in _KEYS[1:]]
            ids = batch.column("conv_id").take(pc.list_parent_indices(lists[0]))
            yield pa.RecordBatch.from_arrays([ids, *[x.flatten() for x in lists], pa.array(edits, pa.string())], [*_KEYS, "edits"])

    edits = pieces.mapInArrow(decide, f"conv_id {kind}, turn long, role string, key long, key2 long, edits string")
    both = messages.withColumn("edits", F.lit(None).cast("string")).unionByName(edits, allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions(*_KEYS, F.col("edits").isNull())


def _followed(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, turn, old role, state, repeated, edit, new role, text) for each message of whole conversations.

    Inserted messages have no old role, deleted ones no new role.
    """
    conv, at, edits = None, None, None

    def inserted() -> tuple:
        return conv, None, None, _FINE, False, "I", "assistant" if at == "u" else "user", ""

    for batch in chain(batches, [None]):
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "state", "text", "edits")] if batch else [[_NO_MORE], *[[None]] * 5]
        for new_conv, turn, role, state, text, mine in zip(*columns, strict=True):
            if new_conv != conv:
                while at in ("s", "u"):
                    yield inserted()
                    at = "a" if at == "u" else "u"
                conv, at = new_conv, None
            if mine is not None:
                edits = mine  # of the next row
            elif role is not None:
                repeated = edits is None and state != _BLANK
                for edit in edits or "D":
                    if edit == "I":
                        message = inserted()
                    else:
                        new = role if edit == "K" else None if edit == "D" else "assistant" if at == "u" else "user"
                        message = conv, turn, role, state, repeated, edit, new, text
                    at = message[6][0] if message[6] else at
                    yield message
                edits = None


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of a size that long texts fit in."""
    for some in batched(rows, 1000):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)


def repair(rows: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, edit) of the repaired conversations' messages, in order within a conversation.

    ``edit`` is K for kept, R for those with a new role, and I for inserted ones, which have no turn. Messages count
    in order of their turns, null ones first, and within a turn in order of their roles, then in a fixed order of their
    texts. Null roles and texts count as one space, so that such texts are blank. Other columns are ignored.
    """
    schema = rows.select("conv_id").schema.add("turn", "long").add("role", "string").add("text", "string").add("edit", "string")
    kinds = to_arrow_schema(schema)

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = ((conv, turn, role, text, edit) for conv, turn, _, _, _, edit, role, text in _followed(batches) if role is not None)
        return _batches(left, kinds)

    return _edited(rows).mapInArrow(each, schema)


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _summary(messages: Iterable[tuple]) -> tuple:
    """COUNTS, edits and digest of one conversation's messages."""
    audit, digest, written = bytearray(), hashlib.sha256(), False
    turns = blank = duplicate = truncated = illegal = cost = 0
    lowest = highest = previous = None
    for _, turn, old, state, repeated, edit, role, text in messages:
        audit += edit.encode()
        broken = state == _BREAKS_OFF and not repeated
        cost += {"D": DELETE, "I": INSERT, "R": REROLE, "K": 0}[edit] + TRUNCATED * (broken and edit != "D")
        if old is not None:
            if turn is not None and turn != highest:
                lowest, highest, turns = turn if lowest is None else lowest, turn, turns + 1
            blank, duplicate, truncated = blank + (state == _BLANK), duplicate + repeated, truncated + broken
            illegal += previous is not None and previous + old[:1] not in ("su", "ua", "au")
            previous = old[:1]
        if role is not None:
            digest.update(("\n" * written + f"{role}:{text}").encode())
            written = True
    gaps = highest - lowest + 1 - turns if turns else 0
    return gaps, blank, duplicate, truncated, illegal, cost, audit.decode(), digest.hexdigest()


def report(rows: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """What was wrong with each conversation and what its repair changes.

    Per conversation: ``gaps`` (turns missing between the first and the last), messages that are ``blank``,
    else ``duplicate``, else ``truncated``, neighbours of ``illegal`` roles, the ``cost`` of the repair, its edits in
    order as ``audit`` (D for deleted), and ``repaired_sha256`` of the repaired messages as ``role:text`` lines.
    With ``ids(conv_id)`` those without a message get a row of zeros too. Messages are taken as by :func:`repair`.
    A conversation passes through one task, as its digest has to, but no more than some of its messages are held.
    """
    schema = rows.select("conv_id").schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    schema = schema.add("audit", "string").add("repaired_sha256", "string")
    kinds = to_arrow_schema(schema)

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((conv, *_summary(messages)) for conv, messages in groupby(_followed(batches), itemgetter(0))), kinds)

    found = _edited(rows).mapInArrow(each, schema)
    if ids is None:
        return found
    every, (*counts, audit, digest) = ids.select(F.col("conv_id").alias("id")).distinct(), _summary([])
    empty = dict(zip([*COUNTS, "audit", "repaired_sha256"], [*counts, audit, digest], strict=True))
    return every.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(x)).alias(c) for c, x in empty.items()])
