"""Log probabilities of texts under an interpolated modified Kneser-Ney bigram model.

Spark counts the word pairs of a corpus. A task packs the distinct pairs of its texts by
shards of the second word, so that hundreds of millions of pairs travel as a few thousand
rows. Frequent second words are counted beforehand and their pairs spread over several shards
by the first word. The task of a shard adds the pairs up, writes them as a sorted array of hashes to the shared
folder and passes on what each first word needs to know about its followers. Scoring tasks
memory-map these arrays and look up whole batches of sorted hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.llm.storage import mapped_file, put_file, shared_folder
from cardstream.llm.text import Words, join_hashes, mix, slices

#: Text per shard of the counts, which bounds a task's memory.
SHARD_BYTES = 16 << 20
#: Occurrences from which on a second word's pairs are spread over several shards.
SHARD_TOKENS = 1 << 21
#: Words that a task gathers before it packs their pairs.
_GATHERED = 4_000_000
#: Files that a worker keeps mapped.
_FILES = 8_192
#: Bytes kept of a word's hash.
_KEY = 7
_MASK = np.uint64((1 << 8 * _KEY) - 1)
BEGIN, END = np.uint64(1), np.uint64(2)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the lower-cased words of all texts, END after each text's, and where each text's begin."""
    words = Words(texts, lower=True)
    return np.insert(words.hashes() & _MASK, words.starts[1:], END), words.starts + np.arange(len(texts) + 1)


def before(keys: np.ndarray) -> np.ndarray:
    """The word before each of ``tokens``'s keys."""
    previous = np.concatenate(([END], keys))[: len(keys)]
    return np.where(previous == END, BEGIN, previous)


def _narrow(keys: np.ndarray) -> bytes:
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY].tobytes()


def _wide(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // _KEY, 8), np.uint8)
    out[:, :_KEY] = np.frombuffer(data, np.uint8).reshape(-1, _KEY)
    return out.reshape(-1).view("<u8")


def _spread(keys: np.ndarray) -> np.ndarray:
    """32 evenly spread bits of each key."""
    return keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each key, which grows with ``_spread``."""
    return _spread(keys) * np.uint64(shards) >> np.uint64(32)


def _small(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on, each in as many bytes as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _from_small(data: np.ndarray | bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``_small`` wrote."""
    return np.frombuffer(data, f"<u{len(data) // n if n else 1}")


def _heads(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))[: len(ordered)])


def _place(first: np.ndarray, second: np.ndarray, folder: str) -> np.ndarray:
    """Key that decides a pair's shard: the second word, or for a frequent one a part of it that the first word chooses."""
    frequent, parts = _mapped(folder, "frequent", 1)
    if not len(frequent):
        return second
    at = np.minimum(np.searchsorted(frequent, second), len(frequent) - 1)
    parts = np.where(frequent[at] == second, parts[0, at], 1).astype(np.uint64)
    return second ^ mix(mix(first) % parts)


def _packed_pairs(first: np.ndarray, second: np.ndarray, shards: int, folder: str) -> Iterator[dict]:
    """Distinct pairs and their counts, one row per shard; a second word is written once for its pairs there."""
    place = _spread(_place(first, second, folder))
    order = np.argsort(place << np.uint64(32) | first & np.uint64(0xFFFFFFFF))
    first, second, place = first[order], second[order], place[order]
    new = np.flatnonzero(np.concatenate(([True], (first[1:] != first[:-1]) | (second[1:] != second[:-1]))))
    counts = np.diff(np.append(new, len(first)))
    first, second = first[new], second[new]
    cuts = np.searchsorted(place[new] * np.uint64(shards) >> np.uint64(32), np.arange(shards + 1))
    for shard, (i, j) in enumerate(zip(cuts, cuts[1:], strict=False)):
        if j > i:
            heads = _heads(second[i:j])
            runs = np.diff(np.append(heads, j - i))
            yield {"shard": shard, "second": _narrow(second[i:j][heads]), "runs": _small(runs), "first": _narrow(first[i:j]), "counts": _small(counts[i:j])}


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sum of each value over a key's rows."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = _heads(keys)
    return keys[new], *[np.add.reduceat(v[order].astype(np.int64), new) if len(new) else np.zeros(0, np.int64) for v in values]


def _count_of_counts(counts: np.ndarray) -> list[int]:
    return [int((counts == i).sum()) for i in (1, 2, 3, 4)]


def discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, by how many counts of 1 to 4 there are; 0.5, 1 and 1.5 where too few tell."""
    out = np.array([0, 0.5, 1.0, 1.5])
    if ones and twos and threes and fours:
        y = ones / (ones + 2 * twos)
        fitted = np.array([0, 1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes])
        if (fitted[1:] > 0).all():
            out = fitted
    return out


@dataclass(frozen=True)
class Model:
    """Where the counts are, and what holds for the whole corpus: numbers of tokens, distinct words and distinct
    pairs, discounts of both, and the share of the words' probability that discounting frees for unknown ones."""

    folder: str
    shards: int
    tokens: int
    words: int
    pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    freed: float


def train(docs: DataFrame, text_column: str = "text") -> Model:
    """Counts the word pairs of all texts. A null text counts as empty, which is an END after a BEGIN; without rows every text scores as unknown words."""
    spark = docs.sparkSession
    texts = docs.select(F.col(text_column).alias("text"))
    size, folder = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0, shared_folder(spark, "ngrams")
    shards = size // SHARD_BYTES + 1

    def gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        parts, total = [], 0
        for batch in slices(batches):
            parts.append(tokens(batch.column("text"))[0])
            total += len(parts[-1])
            if total > _GATHERED:
                yield np.concatenate(parts)
                parts, total = [], 0
        if parts:
            yield np.concatenate(parts)

    def frequent_here(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a word left out everywhere occurs less often than a shard has tokens
        for keys in gathered(batches):
            words, times = np.unique(keys, return_counts=True)
            often = times * shards >= len(keys)
            yield pa.RecordBatch.from_arrays([pa.array(words[often].view(np.int64)), pa.array(times[often])], ["word", "times"])

    counted = texts.mapInArrow(frequent_here, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
    # one word at most for each SHARD_TOKENS tokens of the corpus
    frequent = np.array(sorted((r["word"], r["times"] // SHARD_TOKENS + 1) for r in counted.filter(F.col("times") >= SHARD_TOKENS).collect()), np.int64).reshape(-1, 2)
    _put_columns(f"{folder}/frequent", frequent[:, 0].view(np.uint64), frequent[:, 1:].T)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in gathered(batches):
            for row in _packed_pairs(before(keys), keys, shards, folder):
                yield pa.RecordBatch.from_pylist([row], pair_schema)

    pair_schema = pa.schema([("shard", pa.int32()), *[(c, pa.binary()) for c in ("second", "runs", "first", "counts")]])
    packed = texts.mapInArrow(pack, "shard int, second binary, runs binary, first binary, counts binary")

    def add_up(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        first, second, counts = [], [], []
        for row in table.select(["second", "runs", "first", "counts"]).to_batches():
            for s, r, f, c in zip(*[column.to_pylist() for column in row.columns], strict=True):
                first.append(_wide(f))
                second.append(np.repeat(_wide(s), _from_small(r, len(s) // _KEY)))
                counts.append(_from_small(c, len(first[-1])).astype(np.int64))
        first, second, counts = map(np.concatenate, (first, second, counts))
        pair = join_hashes(first, second)
        order = np.argsort(pair)
        new = _heads(pair[order])
        counts, order = np.add.reduceat(counts[order], new), order[new]
        first, second = first[order], second[order]
        _put_columns(f"{folder}/pairs-{shard}", pair[order], counts[None])
        # how often each second word occurs here, and after how many different words
        words, times, contexts = _sums(second, counts, np.ones(len(counts), np.int64))
        followers = _sums(first, counts == 1, counts == 2, counts > 2)
        zero = lambda like: np.zeros(len(like), np.int64)
        keys = np.concatenate((words, followers[0]))
        columns = [np.concatenate((times, zero(followers[0]))), np.concatenate((contexts, zero(followers[0]))), *[np.concatenate((zero(words), c)) for c in followers[1:]]]
        part = _shard(keys, shards)
        out = [{"shard": -1, "keys": b"", "values": np.array([*_count_of_counts(counts), len(counts)], "<i8").tobytes()}]
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(shards + 1))
        for i, j in zip(cuts, cuts[1:], strict=False):
            if j > i:
                own = order[i:j]
                out.append({"shard": int(part[own[0]]), "keys": _narrow(keys[own]), "values": _small(np.stack([c[own] for c in columns]))})
        return pa.Table.from_pylist(out, pa.schema([("shard", pa.int32()), ("keys", pa.binary()), ("values", pa.binary())]))

    def finish(table: pa.Table) -> pa.Table:
        shard, keys, values = table["shard"][0].as_py(), table["keys"].to_pylist(), table["values"].to_pylist()
        if shard < 0:
            ones, twos, threes, fours, pairs = np.sum([np.frombuffer(v, "<i8") for v in values], axis=0).tolist()
            return pa.table({"kind": ["pairs"], "ones": [ones], "twos": [twos], "threes": [threes], "fours": [fours], "n": [pairs], "tokens": [0]})
        columns = np.concatenate([_from_small(v, 5 * len(k) // _KEY).reshape(5, -1).astype(np.int64) for k, v in zip(keys, values, strict=True)], axis=1)
        words, *columns = _sums(np.concatenate([_wide(k) for k in keys]), *columns)
        _put_columns(f"{folder}/words-{shard}", words, np.stack(columns))
        ones, twos, threes, fours = _count_of_counts(columns[1])
        return pa.table({"kind": ["words"], "ones": [ones], "twos": [twos], "threes": [threes], "fours": [fours], "n": [int((columns[0] > 0).sum())], "tokens": [int(columns[0].sum())]})

    partial = packed.groupBy("shard").applyInArrow(add_up, "shard int, keys binary, values binary")
    figures = partial.groupBy("shard").applyInArrow(finish, "kind string, ones long, twos long, threes long, fours long, n long, tokens long")
    total = {r["kind"]: r for r in figures.groupBy("kind").agg(*[F.sum(c).alias(c) for c in ("ones", "twos", "threes", "fours", "n", "tokens")]).collect()}
    if not total:
        return Model(folder, 0, 0, 0, 0, discounts(0, 0, 0, 0), discounts(0, 0, 0, 0), 1.0)
    fit = lambda r: discounts(r["ones"], r["twos"], r["threes"], r["fours"])
    words, pairs = total["words"], total["pairs"]
    taken = fit(words)
    freed = np.dot(taken[1:], [words["ones"], words["twos"], words["n"] - words["ones"] - words["twos"]]) / pairs["n"]
    return Model(folder, shards, words["tokens"], words["n"], pairs["n"], fit(pairs), taken, float(freed))


def _put_columns(path: str, keys: np.ndarray, columns: np.ndarray) -> None:
    """Writes the number of ascending keys, the keys, and each one's numbers by column."""
    put_file(path, np.array([len(keys)], "<u8").tobytes() + keys.astype("<u8").tobytes() + _small(columns))


@lru_cache(_FILES)
def _mapped(folder: str, name: str, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and columns of a file that ``_put_columns`` wrote."""
    try:
        data = mapped_file(f"{folder}/{name}")
    except FileNotFoundError:  # a shard without words
        data = np.zeros(8, np.uint8)
    n = int(data[:8].view("<u8")[0])
    return data[8 : 8 * n + 8].view("<u8"), _from_small(data[8 * n + 8 :], n * columns).reshape(columns, n)


def _look_up(model: Model, kind: str, keys: np.ndarray, shard: np.ndarray, columns: int) -> np.ndarray:
    """The columns of each of the ascending ``keys``, zeros for unknown ones."""
    out = np.zeros((columns, len(keys)), np.int64)
    order = np.argsort(shard.astype(np.min_scalar_type(model.shards)), kind="stable")  # the keys are sorted already
    cuts = np.searchsorted(shard[order], np.arange(model.shards + 1))
    for s, (i, j) in enumerate(zip(cuts, cuts[1:], strict=False)):
        if j > i:
            known, values = _mapped(model.folder, f"{kind}-{s}", columns)
            if len(known):
                own = order[i:j]
                at = np.minimum(np.searchsorted(known, keys[own]), len(known) - 1)
                out[:, own] = np.where(known[at] == keys[own], values[:, at], 0)
    return out


def score_texts(texts: pa.Array, model: Model) -> tuple[np.ndarray, ...]:
    """For each text: tokens, known tokens, log10 probability by smoothed word counts alone, and by the model."""
    keys, starts = tokens(texts)
    first = before(keys)
    words, at = np.unique(np.concatenate((keys, first, [END])), return_inverse=True)
    times, contexts, *followers = _look_up(model, "words", words, _shard(words, max(1, model.shards)), 5)
    total = times.copy()
    total[words == BEGIN] = times[words == END]  # as many texts begin as end
    word_chance = np.full(len(words), model.freed / (model.words + 1))
    if model.pairs:
        word_chance += np.maximum(contexts - model.word_discounts[np.minimum(contexts, 3)], 0) / model.pairs
    second, first = at[: len(keys)], at[len(keys) : -1]
    pairs, of = np.unique(join_hashes(words[first], words[second]), return_inverse=True)
    shard = np.zeros(len(pairs), np.uint64)
    shard[of] = _shard(_place(words[first], words[second], model.folder), max(1, model.shards))
    count = _look_up(model, "pairs", pairs, shard, 1)[0][of]
    freed = sum(d * n for d, n in zip(model.pair_discounts[1:], followers, strict=True))
    seen = np.maximum(total, 1)
    chance = np.where(total[first] > 0, (count - model.pair_discounts[np.minimum(count, 3)]) / seen[first] + (freed / seen)[first] * word_chance[second], word_chance[second])
    base = np.log10((times + 0.1) / (model.tokens + 0.1 * (model.words + 1)))[second]
    add = lambda x: np.add.reduceat(x, starts[:-1]) if len(x) else x
    return np.diff(starts), add((times[second] > 0).astype(np.int64)), add(base), add(np.log10(chance))


def score(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """``docs`` without its texts, with n_tokens, n_known, base_score and score of each whole text, which replace columns of these names."""
    new = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
    kept = [c for c in docs.columns if c.lower() not in new and c != text_column]

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            found = score_texts(batch.column(text_column), model)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *map(pa.array, found)], [*kept, *new])

    schema = docs.select(*[F.col(f"`{c}`") for c in kept]).schema
    for name, kind in new.items():
        schema = schema.add(name, kind)
    return docs.mapInArrow(each, schema)
