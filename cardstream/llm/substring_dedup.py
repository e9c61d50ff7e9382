"""Passages that an earlier document already has, found with sharded FM-indexes and removed.

A passage counts from ``WINDOW`` words on. Each window of that many words has an anchor:
the group of ``ANCHOR`` words in it whose hash is smallest. Equal windows have equal anchors,
so the stretches of text around an anchor can be compared apart from all other text, and
anchors that occur in one document only need no comparison. The rest is dealt into shards by
anchor. A shard indexes its distinct stretches, streams them through backward search, and
writes down the earliest document that has each window. Documents then look their stretches up.
A line that much of the corpus has would bring all that surrounds it into one shard; the
stretches of such an anchor are cut into single windows, each dealt by its own words.

Lists of anchors and of results lie in the shared folder as sorted arrays, which tasks memory-map.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.llm.fm_index import Index
from cardstream.llm.storage import mapped_file, put_file, shared_folder
from cardstream.llm.text import Words, mix, slices, windows, within

WINDOW = 13
ANCHOR = 4
#: Text per shard, which bounds a task's memory.
SHARD_BYTES = 16 << 20
#: Stretches that a task gathers before it passes on the distinct ones.
_GATHERED = 500_000
#: Stretches of one anchor from which they are dealt by single windows.
FREQUENT = 100_000
#: Files that a worker keeps mapped, far below what systems allow.
_OPEN_FILES = 20_000
#: Bytes that tell words apart within the stretches of one anchor.
_WORD = 5
_LAST = np.iinfo(np.int64).max


class Stretches:
    """Stretches of consecutive windows with one anchor, of a slice of texts.

    ``anchor`` and ``key`` (a hash of the words) tell them apart; ``text`` is the
    text they are in, ``first`` their first window and word, ``size`` their number of windows.
    ``route`` says which shard compares them.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        self.words, self.starts = words.hashes(), words.starts
        at = np.flatnonzero(within(self.starts, WINDOW)) if self.starts[-1] >= WINDOW else np.zeros(0, np.int64)
        least, width, groups = windows(self.words, ANCHOR), 1, WINDOW - ANCHOR + 1
        while width < groups:
            step = min(width, groups - width)
            least, width = np.minimum(least[: max(0, len(least) - step)], least[step:]), width + step
        anchors, whole = least[at], windows(self.words, WINDOW)[at]
        text = np.searchsorted(self.starts, at, "right") - 1
        heads = np.flatnonzero(np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])))) if len(at) else at
        self.anchor, self.text, self.first, self.size = anchors[heads], text[heads], at[heads], np.diff(np.append(heads, len(at)))
        place = np.arange(len(at)) - np.repeat(heads, self.size)
        self.key = np.add.reduceat(mix(whole + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), heads) if len(at) else whole
        self.route = self.anchor

    def split(self, frequent: np.ndarray) -> None:
        """Cuts the stretches at these places into single windows, which go by their own words."""
        if not len(frequent):
            return
        at = _ranges(self.first[frequent], self.size[frequent])
        key = mix(windows(self.words, WINDOW)[at])
        rest = np.ones(len(self.key), bool)
        rest[frequent] = False
        joined = lambda old, new: np.concatenate((old[rest], new))
        self.route, self.key = joined(self.route, key), joined(self.key, key)
        self.anchor, self.text = [joined(c, np.repeat(c[frequent], self.size[frequent])) for c in (self.anchor, self.text)]
        self.first, self.size = joined(self.first, at), joined(self.size, np.ones(len(at), np.int64))


def _shard(anchors: np.ndarray, shards: int) -> np.ndarray:
    # anchors are smallest hashes, so their high bits are uneven
    return (mix(anchors) >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)


def _ids(batch: pa.RecordBatch, null: int) -> np.ndarray:
    return batch.column("id").fill_null(null).to_numpy()


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each range, joined."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


@lru_cache(_OPEN_FILES)
def _mapped(path: str) -> tuple[np.ndarray, np.ndarray]:
    """A file's sorted keys, and the numbers that follow them."""
    try:
        data = mapped_file(path)
    except FileNotFoundError:  # a shard without rows
        data = np.zeros(8, np.uint8)
    n = int(data[:8].view("<i8")[0])
    return data[8 : 8 + 8 * n].view("<u8"), data[8 + 8 * n :].view("<i8")


def _found(path: Callable[[int], str], keys: np.ndarray, shard: np.ndarray, shards: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each shard: which of ``keys`` its file has, where, the file's keys and what follows them."""
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    for s, (i, j) in enumerate(zip(cuts, cuts[1:], strict=False)):
        known, rest = _mapped(path(s)) if j > i else (keys[:0], keys[:0])
        if len(known):
            own = order[i:j][np.argsort(keys[order[i:j]])]
            at = np.minimum(np.searchsorted(known, keys[own]), len(known) - 1)
            hit = known[at] == keys[own]
            yield own[hit], at[hit], known, rest


def _write_keys(path: str, keys: np.ndarray, rest: bytes = b"") -> None:
    put_file(path, np.int64(len(keys)).tobytes() + keys.astype("<u8").tobytes() + rest)


def _earliest(table: pa.Table, path: str) -> int:
    """Indexes a shard's stretches and writes, for each of their windows, the smallest id that has it."""
    read = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in table[name].to_pylist()])
    keys, ids, sizes = read("keys", "<u8"), read("ids", "<i8"), read("sizes", "<u4").astype(np.int64)
    packed = read("words", np.uint8).reshape(-1, _WORD)
    # one of each stretch, with the smallest id that has it
    order = np.lexsort((ids, keys))
    chosen = order[np.concatenate(([True], keys[order][1:] != keys[order][:-1]))]
    lengths = sizes + WINDOW - 1
    flat = np.zeros((int(lengths[chosen].sum()), 8), np.uint8)
    flat[:, :_WORD] = packed[_ranges((np.cumsum(lengths) - lengths)[chosen], lengths[chosen])]
    keys, ids, sizes, lengths = keys[chosen], ids[chosen], sizes[chosen], lengths[chosen]
    symbols = np.unique(flat.reshape(-1).view("<u8"), return_inverse=True)[1] + 1
    ends = np.cumsum(lengths)
    text = np.insert(symbols, ends, 0)  # a separator after each stretch
    starts = ends - lengths + np.arange(len(ends))
    index = Index(text, WINDOW)
    repeated, low, high = index.search(text, _ranges(starts, sizes), WINDOW)
    owner = np.repeat(ids, lengths + 1)[index.suffixes]
    # suffixes of equal windows are neighbours, so the intervals are disjoint or equal
    heads, which = np.unique(low, return_inverse=True)
    tails = np.zeros(len(heads), np.int64)
    tails[which] = high
    least = np.repeat(ids, sizes)
    if len(heads):
        least[repeated] = np.minimum.reduceat(np.append(owner, _LAST), np.stack((heads, tails), axis=1).ravel())[::2][which]
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    _write_keys(path, keys, offsets.astype("<i8").tobytes() + least.astype("<i8").tobytes())
    return len(keys)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, n_removed, kept) per row of ``docs``.

    A word goes if a window of ``WINDOW`` words over it also starts in a document of
    smaller id; windows are judged on the whole input. ``kept`` has the remaining words with
    single spaces. Null and empty texts have no words. Rows without an id, and repeated
    rows of one id, take nothing from each other.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    shards = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES + 1
    folder = shared_folder(spark, "passages")
    anchors_file, frequent_file, found_file = [lambda s, name=name: f"{folder}/{name}-{s}" for name in ("anchors", "frequent", "found")]

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, total, done = [], 0, 0
        for batch in slices(batches):
            s = Stretches(batch.column("text"))
            gathered.append((s.anchor, s.text + done))
            total, done = total + len(s.anchor), done + batch.num_rows
            if total > _GATHERED:
                yield distinct(*map(np.concatenate, zip(*gathered, strict=True)))
                gathered, total = [], 0
        if total:
            yield distinct(*map(np.concatenate, zip(*gathered, strict=True)))

    def distinct(anchor: np.ndarray, text: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(anchor, kind="stable")
        anchor, text = anchor[order], text[order]
        heads = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
        several = np.maximum.reduceat(text, heads) > np.minimum.reduceat(text, heads)
        # a byte tells how many stretches there are, rounded up to a power of two, and whether several documents have them
        size = np.ceil(np.log2(np.diff(np.append(heads, len(order))))).astype(np.uint8) | several.astype(np.uint8) << 7
        anchor = anchor[heads]
        shard = _shard(anchor, shards)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(shards + 1)).tolist()
        lists = [[c[order[i:j]].tobytes() for i, j in zip(cuts, cuts[1:], strict=False)] for c in (anchor, size)]
        return pa.RecordBatch.from_arrays([pa.array(range(shards), pa.int32()), *[pa.array(c, pa.binary()) for c in lists]], ["shard", "anchors", "sizes"])

    def repeated(table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in table[name].to_pylist()])
        anchor, size = read("anchors", "<u8"), read("sizes", np.uint8)
        order = np.argsort(anchor)
        anchor, size = anchor[order], size[order]
        heads = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1]))) if len(anchor) else order
        documents = np.add.reduceat(1 + (size >> 7).astype(np.int64), heads) if len(heads) else heads
        stretches = np.add.reduceat(np.int64(1) << (size & 127).astype(np.int64), heads) if len(heads) else heads
        shard, keys = table["shard"][0].as_py(), anchor[heads]
        _write_keys(anchors_file(shard), keys[documents > 1])
        if (frequent := (documents > 1) & (stretches >= FREQUENT)).any():
            _write_keys(frequent_file(shard), keys[frequent])
        return pa.table({"frequent": [int(frequent.sum())]})

    listed = rows.select("text").mapInArrow(anchors, "shard int, anchors binary, sizes binary").groupBy("shard").applyInArrow(repeated, "frequent long")
    any_frequent = bool(listed.agg(F.sum("frequent")).first()[0])

    def dealt_stretches(texts: pa.Array) -> Stretches:
        s = Stretches(texts)
        if any_frequent:
            found = [own for own, *_ in _found(frequent_file, s.anchor, _shard(s.anchor, shards), shards)]
            s.split(np.concatenate(found) if found else np.zeros(0, np.int64))
        return s

    def stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            s = dealt_stretches(batch.column("text"))
            shared = [own for own, *_ in _found(anchors_file, s.anchor, _shard(s.anchor, shards), shards)]
            own = np.concatenate(shared) if shared else np.zeros(0, np.int64)
            if not len(own):
                continue
            ids, shard = _ids(batch, _LAST), _shard(s.route, shards)
            own = own[np.lexsort((ids[s.text[own]], s.key[own], shard[own]))]
            own = own[np.concatenate(([True], s.key[own][1:] != s.key[own][:-1]))]
            cuts = np.flatnonzero(np.concatenate(([True], shard[own][1:] != shard[own][:-1], [True])))
            parts = [own[i:j] for i, j in zip(cuts, cuts[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([int(shard[p[0]]) for p in parts], pa.int32()),
                    pa.array([s.key[p].tobytes() for p in parts], pa.binary()),
                    pa.array([ids[s.text[p]].tobytes() for p in parts], pa.binary()),
                    pa.array([s.size[p].astype("<u4").tobytes() for p in parts], pa.binary()),
                    pa.array([s.words[_ranges(s.first[p], s.size[p] + WINDOW - 1)].view(np.uint8).reshape(-1, 8)[:, :_WORD].tobytes() for p in parts], pa.binary()),
                ],
                ["shard", "keys", "ids", "sizes", "words"],
            )

    def index(table: pa.Table) -> pa.Table:
        return pa.table({"n": [_earliest(table, found_file(table["shard"][0].as_py()))]})

    dealt = rows.mapInArrow(stretches, "shard int, keys binary, ids binary, sizes binary, words binary")
    dealt.groupBy("shard").applyInArrow(index, "n long").agg(F.sum("n")).collect()

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            s, ids = dealt_stretches(batch.column("text")), _ids(batch, -_LAST)
            change = np.zeros(len(s.words) + 1, np.int64)
            for own, at, known, rest in _found(found_file, s.key, _shard(s.route, shards), shards):
                offsets, least = rest[: len(known) + 1], rest[len(known) + 1 :]
                size = s.size[own]
                window = _ranges(s.first[own], size)[least[_ranges(offsets[at], size)] < np.repeat(ids[s.text[own]], size)]
                change[window] += 1
                change[window + WINDOW] -= 1
            keep = np.cumsum(change[:-1]) == 0
            n_words, left = np.diff(s.starts), np.concatenate(([0], np.cumsum(keep)))
            n_left, texts = left[s.starts[1:]] - left[s.starts[:-1]], []
            for i, (text, n, m) in enumerate(zip(batch.column("text").to_pylist(), n_words.tolist(), n_left.tolist(), strict=True)):
                words = (text or "").encode().split()
                texts.append(b" ".join(words if n == m else compress(words, keep[s.starts[i] : s.starts[i + 1]].tolist())))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n_words), pa.array(n_words - n_left), pa.array(texts, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])

    return rows.mapInArrow(remove, "id long, n_words long, n_removed long, kept string")
