from __future__ import annotations

import random

import numpy as np

from cardstream.llm import simhash
from cardstream.llm.components import connected_components


def test_values_one_bit_apart_share_a_codeword():
    values = np.random.default_rng(1).integers(0, 1 << 23, 5000)
    nearest = simhash.nearest_codeword(values)
    for bit in range(23):
        near, counts = simhash.near_codewords(values ^ (1 << bit))
        row = np.repeat(np.arange(len(values)), counts)
        assert np.bincount(row, near == nearest[row]).all()


def test_links_equal_all_pairs(spark):
    rng = random.Random(2)
    prints = [rng.getrandbits(64) for _ in range(200)]
    for p in prints[:100]:
        for bits in (1, 2, 3, 4):
            prints.append(p ^ sum(1 << b for b in rng.sample(range(64), bits)))
    longs = np.array(prints, np.uint64).view(np.int64).tolist()
    got = {(r.a, r.b) for r in simhash.close_fingerprints(spark.createDataFrame([(x,) for x in longs], "fingerprint long")).collect()}
    want = {(min(a, b), max(a, b)) for a in longs for b in longs if a != b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert got == want


def test_entries_are_not_broadcast(spark):
    links = simhash.close_fingerprints(spark.range(1000).selectExpr("xxhash64(id) AS fingerprint"))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_follow_chains_of_links(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 200), (200, 150), (7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {100: 100, 150: 100, 200: 100}


def test_fingerprint_of_short_texts():
    assert simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"One  TWO") == simhash.fingerprint(b"one two") != 0
