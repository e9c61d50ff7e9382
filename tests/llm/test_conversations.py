"""Repairs of made-up conversations against a plain search over all edits."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import cache

import pytest

from cardstream.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def _cheapest(rows):
    """(cost, audit, repaired rows) by trying every edit of every row; a place is the role initials so far, as far as they matter."""
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @cache
    def best(i, last, inserted):
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        follows = "assistant" if last == "u" else "user"
        add = lambda cost, edit, row, rest: (cost + rest[0], edit + rest[1], (*row, *rest[2]))
        if inserted < 2:
            options.append(add(5, "I", [f"{follows}:"], best(i, follows[0], inserted + 1)))
        if i < len(rows):
            _, role, text = rows[i]
            options.append(add(2, "D", [], best(i + 1, last, 0)))
            if faults[i] not in ("blank", "duplicate"):
                left = 5 * (faults[i] == "truncated")
                options.append(add(1 + left, "R", [f"{follows}:{text}"], best(i + 1, follows[0], 0)))
                if role[:1] == follows[0] or (last == "" and role[:1] == "s"):
                    options.append(add(left, "K", [f"{role}:{text}"], best(i + 1, role[0], 0)))
        return min(options, default=(10**9, "", ()))

    cost, audit, repaired = best(0, "", 0)
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return max(turns) - min(turns) + 1 - len(turns) if turns else 0, *counts, illegal, cost, audit, hashlib.sha256("\n".join(repaired).encode()).hexdigest()


def _made_up(rng, n, roles=("user", "assistant"), weights=(1, 1)):
    texts = ["Yes.", "No!", "and then", "", " \n", "Why? ", "I see", "Well."]
    return [(turn, rng.choices(roles, weights)[0], rng.choice(texts) if rng.random() < 0.5 else f"Message {rng.random()}{rng.choice(['.', '.', ' and'])}") for turn in sorted(rng.sample(range(2 * n), n))]


@pytest.mark.parametrize("per_batch", [10_000, 3])
def test_repairs_equal_plain_search(spark, per_batch):
    rng = random.Random(13)
    every = ("system", "user", "assistant", "tool", "", " ")
    made = {i: _made_up(rng, rng.randint(1, 14), every, (1, 4, 4, 1, 0.2, 0.2)) for i in range(150)}
    made |= {200: _made_up(rng, 90), 201: _made_up(rng, 60, ("user",), (1,)), 202: [(i, "user", f"{i} and") for i in range(40)], 203: [(None, "user", "Hi.")], 204: [(i, "user", "Hi.") for i in range(40)]}
    rows = spark.createDataFrame([(i, *r) for i, own in made.items() for r in own], SCHEMA).repartition(5)
    # small batches make many pieces
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", per_batch)
    try:
        got = {r[0]: r[1:] for r in conversations.report(rows).collect()}
        repaired = defaultdict(list)
        for r in conversations.repair(rows).collect():
            repaired[r.conv_id].append(f"{r.role}:{r.text}")
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {i: _cheapest(own) for i, own in made.items()}
    for i, own in repaired.items():
        assert re.fullmatch("s?(ua)+", "".join(m[0] for m in own))
        assert hashlib.sha256("\n".join(own).encode()).hexdigest() == got[i][-1]


def test_odd_rows(spark):
    rows = [(1, None, None, None, "x"), (1, None, "user", "Hi.", "x"), (1, 3, "assistant", "Ho.", "x"), (1, 3, "assistant", "Ho.", "x"), (1, 5, "user", None, "x"), (None, 1, "user", "Hi.", "x")]
    df = spark.createDataFrame(rows, SCHEMA + ", edits string")
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:-1] for r in conversations.report(df, ids).collect()}
    assert got == {1: (1, 2, 1, 0, 2, 6, "DKKDD"), 2: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 2, "D")}
    assert conversations.report(df.limit(0)).count() == conversations.repair(df.limit(0)).count() == 0
