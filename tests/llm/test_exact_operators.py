"""Search, encoding, token files, language model and passages against brute force."""

from __future__ import annotations

import heapq
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardstream.llm import byte_bpe, kneser_ney, substring_dedup, token_files, top_k
from cardstream.llm.storage import shared_folder


def test_top_k_equals_all_scores(spark, monkeypatch):
    monkeypatch.setattr(top_k, "GROUP_CANDIDATES", 200)
    monkeypatch.setattr(top_k, "GROUP_QUERIES", 10)
    monkeypatch.setattr(top_k, "BLOCK", 16)
    rng = np.random.default_rng(8)
    vectors = np.round(rng.normal(size=(600, 6)), 1)  # coarse, so that scores tie
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    odd = [(1000, None), (1050, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (1100, [float("nan")] * 6), (1150, [float("inf")] * 6), (1200, [1.0, 2.0]), (0, rows[0][1])]
    got = top_k.top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(256 * vectors).astype(int)
    want = set()
    for q in range(0, 600, 50):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want


def test_top_k_sends_queries_to_few_cells(spark, monkeypatch):
    monkeypatch.setattr(top_k, "GROUP_CANDIDATES", 50)
    monkeypatch.setattr(top_k, "GROUP_QUERIES", 10)
    sent = []
    visits = top_k.visits
    monkeypatch.setattr(top_k, "visits", lambda queries, cells, scale: sent.append((visits(queries, cells, scale), cells)) or sent[-1][0])
    rng = np.random.default_rng(3)
    # twelve far-apart clusters, one with a third of all rows
    cluster = np.where(rng.random(3000) < 0.33, 0, rng.integers(0, 12, 3000))
    vectors = rng.normal(size=(12, 16))[cluster] * 4 + rng.normal(size=(3000, 16)) * 0.1
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    got = {tuple(r) for r in top_k.top_k(table, F.col("vec_id") % 20 == 0).collect()}
    whole = np.floor(256 * vectors).astype(int)
    want = set()
    for q in range(0, 3000, 20):
        scores = whole @ whole[q]
        want |= {(q, rank, i, int(scores[i])) for rank, i in enumerate([i for i in np.lexsort((np.arange(3000), -scores))[:6].tolist() if i != q][:5], 1)}
    assert got == want
    second, cells = sent[1]
    assert second.count() < 0.3 * 150 * len(cells.value[16][0])


def test_top_k_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, score string, cell string, length string"
    assert top_k.top_k(spark.createDataFrame([], schema), F.col("vec_id") % 2 == 0).collect() == []
    rows = [(0, [], "x", "x", "x"), (2, [], "x", "x", "x"), (4, [1.0], "x", "x", "x"), (4, [1.0], "x", "x", "x"), (5, [-2.0], "x", "x", "x"), (None, [1.0], "x", "x", "x"), (6, [1.0, 1.0], "x", "x", "x")]
    got = {tuple(r) for r in top_k.top_k(spark.createDataFrame(rows, schema), F.col("vec_id") % 2 == 0).collect()}
    assert got == {(0, 1, 2, 0), (2, 1, 0, 0), (4, 1, 5, -2 * 256 * 256)}


def test_encoding_equals_the_library_and_decodes():
    rng = random.Random(9)
    texts = ["".join(rng.choices([" ", " ", "\n", "a", "b", "the", "1", ".", "'s", "é", "日", "\x1c", "　", "😀", "<|endoftext|>"], k=rng.randint(0, 14))) for _ in range(3000)]
    file = byte_bpe.vocabulary_file()
    encoder, decoder = byte_bpe.Encoder(file), byte_bpe.Decoder(file)
    ids, starts = encoder.encode(pa.array(texts))
    for i, text in enumerate(texts):
        own = ids[starts[i] : starts[i + 1]]
        assert own.tolist() == encoder.library.encode(text, add_special_tokens=False).ids
        assert decoder.decode(own) == text.encode()
        begins, ends = decoder.offsets(own)
        assert all(text[b:e].encode().find(decoder.decode(own[k : k + 1])) >= 0 for k, (b, e) in enumerate(zip(begins, ends, strict=True)))


def _huffman_cost(counts):
    heap, cost = list(counts), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    return cost


def test_code_lengths():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55])
    assert (token_files.code_lengths(counts, 17) * counts).sum() == _huffman_cost(counts.tolist())
    short = token_files.code_lengths(counts, 4)
    assert short.max() == 4 and (0.5**short).sum() == 1
    with pytest.raises(ValueError):
        token_files.code_lengths(counts, 3)


def test_token_files_keep_ids_and_order(spark):
    rng = np.random.default_rng(10)
    rows = {i: (rng.zipf(1.3, rng.integers(0, 3000)) % 5000).astype("<u4") for i in range(200)}
    folder = shared_folder(spark, "test-tokens")
    token_files.write_tokens(spark.createDataFrame([(i, bytearray(x.tobytes())) for i, x in rows.items()], "doc_id long, ids binary").repartition(7), folder)
    got = token_files.read_tokens(spark, folder).orderBy("start", "doc_id").collect()
    start = 0
    for (i, ids), row in zip(rows.items(), got, strict=True):
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (i, start, len(ids), ids.tobytes())
        start += len(ids)


@pytest.mark.parametrize(("shard_bytes", "shard_tokens"), [(kneser_ney.SHARD_BYTES, kneser_ney.SHARD_TOKENS), (100, 20)])
def test_language_model_equals_its_formula(spark, monkeypatch, shard_bytes, shard_tokens):
    # the second case has many shards, and most words are frequent enough for several
    monkeypatch.setattr(kneser_ney, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(kneser_ney, "SHARD_TOKENS", shard_tokens)
    rng = random.Random(11)
    texts = [" ".join(rng.choices("abcdefghij", weights=range(1, 11), k=rng.randint(0, 30))) for _ in range(60)]
    model = kneser_ney.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    pairs, words = Counter(), Counter()
    for t in texts:
        tokens = [*t.split(), "</s>"]
        pairs.update(zip(["<s>", *tokens], tokens, strict=False))
        words.update(tokens)
    total, followers, contexts = Counter(), defaultdict(list), Counter()
    for (a, b), n in pairs.items():
        total[a] += n
        followers[a].append(n)
        contexts[b] += 1
    take, take_word = kneser_ney.discounts(*[sum(n == i for n in pairs.values()) for i in (1, 2, 3, 4)]), kneser_ney.discounts(*[sum(n == i for n in contexts.values()) for i in (1, 2, 3, 4)])
    freed = sum(take_word[min(n, 3)] for n in contexts.values()) / len(pairs)

    def chance(a, b):
        word = max(0, contexts[b] - take_word[min(contexts[b], 3)]) / len(pairs) + freed / (len(words) + 1)
        if not total[a]:
            return word
        return (pairs[a, b] - take[min(pairs[a, b], 3)]) / total[a] + sum(take[min(n, 3)] for n in followers[a]) / total[a] * word

    for a in ["<s>", "a", "j", "unknown"]:
        assert sum(chance(a, b) for b in [*words, "unseen"]) == pytest.approx(1)
    new = ["", "a b c", "j j new j", None]
    for text, size, known, base, score in zip(new, *kneser_ney.score_texts(pa.array(new), model), strict=True):
        tokens = [*(text or "").split(), "</s>"]
        assert (size, known) == (len(tokens), sum(t in words for t in tokens))
        assert base == pytest.approx(sum(math.log10((words[t] + 0.1) / (words.total() + 0.1 * (len(words) + 1))) for t in tokens))
        assert score == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip(["<s>", *tokens], tokens, strict=False)))


def test_pairs_of_a_frequent_word_are_dealt_to_many_shards(spark):
    folder = shared_folder(spark, "test-pairs")
    first, second = np.arange(100, 10_100, dtype=np.uint64), np.full(10_000, 7, np.uint64)
    kneser_ney._put_columns(f"{folder}/frequent", np.array([7], np.uint64), np.array([[50]]))
    rows = list(kneser_ney._packed_pairs(first, second, 64, folder))
    assert sum(len(r["first"]) for r in rows) == 7 * 10_000
    assert max(len(r["first"]) for r in rows) < 7 * 1_500


def test_passages_of_documents_in_tasks_of_their_own(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    other = " ".join(f"v{i}" for i in range(20))
    docs = spark.createDataFrame([(1, passage), (2, other), (3, passage)], "doc_id long, text string").repartitionByRange(3, "doc_id")
    assert docs.rdd.glom().map(len).collect() == [1, 1, 1]
    assert {r.id: r.n_removed for r in substring_dedup.remove_repeats(docs).collect()} == {1: 0, 2: 0, 3: 20}


def test_a_frequent_line_is_dealt_to_many_shards():
    line = " ".join(f"same{i}" for i in range(8))
    texts = pa.array([f"{line} " + " ".join(f"w{d}x{i}" for i in range(12)) for d in range(100)])
    s = substring_dedup.Stretches(texts)
    anchors, counts = np.unique(s.anchor, return_counts=True)
    before = s.size.sum()
    s.split(np.flatnonzero(np.isin(s.anchor, anchors[counts >= 15])))
    assert s.size.sum() == before
    assert np.unique(substring_dedup._shard(s.route, 64), return_counts=True)[1].max() < 0.1 * len(s.route)


@pytest.mark.parametrize("frequent", [substring_dedup.FREQUENT, 20])
def test_passages_equal_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(substring_dedup, "FREQUENT", frequent)
    rng = random.Random(12)
    passages = [rng.choices("abcdefgh", k=rng.randint(10, 40)) for _ in range(12)]
    docs = {}
    for i in range(300):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(passages)[rng.randint(0, 3) :] if rng.random() < 0.6 else rng.choices("abcdefgh", k=15)
        docs[i] = words
    docs[300] = ["same"] * 500
    docs[301] = ["same"] * 40
    got = {r.id: r for r in substring_dedup.remove_repeats(spark.createDataFrame([(i, "  ".join(w)) for i, w in docs.items()], "doc_id long, text string").repartition(5)).collect()}
    first = {}
    for i, words in docs.items():
        gone = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                gone |= set(range(k, k + 13))
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
