"""Line rules and centroid clustering against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cardstream.llm import centroids, line_rules, queries


def _lloyd(rows, k, rounds):
    """Plain clustering of {id: whole-number vector}."""
    order = sorted(rows, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    middle = [rows[i] for i in order[:k]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    nearest = lambda v: min(range(len(middle)), key=lambda c: (apart(v, middle[c]), c))
    for _ in range(rounds):
        groups = {i: nearest(v) for i, v in rows.items()}
        for c in range(len(middle)):
            own = [rows[i] for i, g in groups.items() if g == c]
            if own:
                middle[c] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return {i: (nearest(v), apart(v, middle[nearest(v)])) for i, v in rows.items()}, middle


def test_clusters_equal_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(centroids, "CHUNK", 64)
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(300, 64)) / 8, 2)
    vectors[100:200] = vectors[100]  # a third are copies
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    odd = [(900, None), (901, [1.0]), (902, [None] * 64), (903, [float("nan")] * 64), (904, [float("inf")] * 64)]
    got = centroids.cluster(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), k=7, rounds=3).collect()
    want, middle = _lloyd({i: [int(np.floor(256 * x)) for x in v] for i, v in rows}, 7, 3)
    assert {r.id: (r.cluster, r.distance) for r in got} == want
    inertia = Counter()
    for c, d in want.values():
        inertia[c] += d
    assert all((r.cluster_inertia, r.inertia, r.centroid) == (inertia[r.cluster], inertia.total(), middle[r.cluster]) for r in got)


def test_encoding_loses_nothing_and_copies_share_wide_blocks():
    vectors = np.random.default_rng(5).integers(-99, 99, (500, 12))
    blocks = centroids.encode(vectors)
    assert (np.hstack([v[c] for v, c in blocks]) == vectors).all()
    assert len(centroids.encode(np.repeat(vectors[:10, :8], 50, axis=0))) == 1


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, [0.5] * 64)], [(3, [0.5] * 64), (3, [0.5] * 64)]])
def test_few_vectors(spark, rows):
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, cluster string")
    assert [r.distance for r in centroids.cluster(df).collect()] == ([0, 0] if len(rows) == 2 else [])


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines, seen, again = text.split("\n"), set(), 0
    for line in lines:
        again += bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in seen
        seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, repeated = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            repeated |= set(range(i, i + 8))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(repeated)


def test_counts_equal_plain_search():
    rng = random.Random(6)
    texts = ["".join(rng.choices(["a", "é", "😀", " ", " ", "\n", "\n", "#", "|", "\x1c", "\r", "\x0b", "a b c "], k=rng.randint(0, 80))) for _ in range(800)] + [None, "", "x " * 20]
    got = line_rules.judge(pa.array(texts))
    assert list(zip(*[got[c].to_pylist() for c in line_rules.COUNTS], strict=True)) == [_counts(t or "") for t in texts]


def test_lines():
    prose = ["They walked home. It was late", 'She said "no."', "Wer ist da?", "The shop sets cookies on a tray each morning, and by noon the children of the street have eaten all of them but the burnt one at the end.", ""]
    # made-up page furniture
    other = ["Home | News | Sport | More.", "All rights reserved.", "Contact", "BUY!! NOW!! IT!! IS!! CHEAP!!", "one### two$$$ three."]
    assert line_rules.passing(pa.array(prose)).all()
    assert not line_rules.passing(pa.array(other)).any()
    assert line_rules.judge(pa.array(["\n".join([prose[0], other[0], prose[1]])]))["cleaned"].to_pylist() == ["\n".join(prose[:2])]


def test_documents_of_little_prose_are_rejected(spark):
    sentence = "The river rose in the night and took the old bridge with it."
    texts = [" ".join([f"{sentence} {i}" for i in "ab"]) + ".\nHome", f"{sentence} Then it fell again by noon.\n" + "\n".join(f"Item number {i} of the long list" for i in range(20)), None]
    df = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    assert {r.id: (r.base_failed, r.kept) for r in line_rules.clean(df).collect()} == {0: (True, False), 1: (False, False), 2: (True, False)}


def test_digests(spark, tmp_path):
    spark.createDataFrame([(5, [0.5] * 64)], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    row = queries.vector_clusters(spark, str(tmp_path)).first()
    assert tuple(row) == (5, 0, 0, 0, 0, hashlib.sha256(",".join(["128"] * 64).encode()).hexdigest())
