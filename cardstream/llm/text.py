"""Words of Arrow string columns as arrays of hashes.

A word is a run of characters other than ASCII white space. The helpers work
on slices of a few megabytes, so a task's memory doesn't depend on how many
long texts meet in one Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(start, end - start)


class Words:
    """Words of a slice of texts; ``starts[i]:starts[i + 1]`` are those of text i."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts, "")
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        parent, flat = pc.list_parent_indices(split), pc.list_flatten(split)
        full = pc.not_equal(flat, "")
        flat, parent = flat.filter(full), parent.filter(full).to_numpy()
        coded = flat.dictionary_encode()
        self.distinct = coded.dictionary
        self.codes = coded.indices.to_numpy()
        self.starts = np.searchsorted(parent, np.arange(len(texts) + 1))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """XXH64 of each word."""
        each = self.distinct.cast(pa.binary()).to_pylist()
        of = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in each), np.uint64, len(each))
        return of[self.codes]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence from the hash of all but its last item and that of its last."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each ``n`` consecutive items, text borders ignored; empty if there are fewer."""
    out = hashes[: max(0, len(hashes) - n + 1)]
    for i in range(1, n):
        out = join_hashes(out, hashes[i : i + len(out)])
    return out


def within(starts: np.ndarray, n: int) -> np.ndarray:
    """For each window of ``windows``: whether it lies in one text."""
    total = int(starts[-1])
    inside = np.ones(max(0, total - n + 1), bool)
    for i in range(1, n):
        border = starts[1:-1] - i
        inside[border[(border >= 0) & (border < len(inside))]] = False
    return inside


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values as Spark's longs."""
    return x.view(np.int64)
