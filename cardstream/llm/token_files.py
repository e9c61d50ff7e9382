"""Token ids in files: canonical length-limited Huffman codes from the ids' global counts.

``write_tokens`` leaves two Parquet tables in a folder. ``code`` has the number of bits of
each id; the codes follow from these (canonical form). ``tokens`` has one row per document
in ascending order of id over all its files: the document's position in the stream of all
ids, its coded ids, and the bit at which every ``EVERY``-th id begins. Each stretch between
these checkpoints can be decoded on its own, so the reader decodes thousands at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.llm.storage import saved
from cardstream.llm.text import slices

#: Longest code; at least log2 of the vocabulary's size. The decoding table has two to this power entries.
MAX_BITS = 17
EVERY = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each symbol's code, at most ``max_bits``, for the least total (package-merge). ``counts`` are positive."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols don't fit codes of {max_bits} bits")
    order = np.argsort(counts, kind="stable")
    symbols = counts[order].astype(np.int64)
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(max_bits):
        both = np.concatenate((symbols, packages))
        ranks = np.argsort(both, kind="stable")
        levels.append(ranks < n)
        merged = both[ranks]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    bits, take = np.zeros(n, np.int64), 2 * n - 2
    for is_symbol in reversed(levels):
        own = int(is_symbol[:take].sum())
        bits[:own] += 1
        take = 2 * (take - own)
    out = np.zeros(n, np.int64)
    out[order] = bits
    return out


class Code:
    """Canonical code of ``ids`` (ascending) with the given lengths."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        size = int(ids[-1]) + 1 if len(ids) else 0
        self.longest = int(bits.max(initial=1))
        self.bits, self.codes = np.zeros(size, np.int64), np.zeros(size, np.int64)
        order = np.lexsort((ids, bits))
        # a code is the sum of what all codes before it take of the space of the longest
        space = 1 << (self.longest - bits[order])
        begins = np.cumsum(space) - space
        self.bits[ids] = bits
        self.codes[ids[order]] = begins >> (self.longest - bits[order])
        self.table = np.repeat(ids[order], space).astype(np.int32)

    def encode(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Coded bytes of several documents, where each one's begin, and the bit of each id in its document."""
        bits = self.bits[ids]
        ends = np.concatenate(([0], np.cumsum(bits)))
        size = (ends[starts[1:]] - ends[starts[:-1]] + 15) // 16
        first = np.concatenate(([0], np.cumsum(size)))
        own = ends[:-1] - np.repeat(ends[starts[:-1]], np.diff(starts))
        at = own + np.repeat(first[:-1] * 16, np.diff(starts))
        # a code lies within two neighbouring 16-bit words; codes share no bits, so the words add up
        both, word = self.codes[ids] << (32 - bits - (at & 15)), at >> 4
        out = np.bincount(word, both >> 16, int(first[-1]) + 1) + np.bincount(word + 1, both & 0xFFFF, int(first[-1]) + 1)
        return out[:-1].astype(">u2").view(np.uint8), first * 2, own

    def decode(self, data: np.ndarray, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of stretches that begin at the bits ``at`` of ``data``, ``counts`` ids each, one id of all stretches at a time."""
        padded = np.concatenate((data, np.zeros(8, np.uint8)))
        window = np.ndarray(len(padded) - 3, ">u4", padded.data, strides=(1,))
        order = np.argsort(-counts, kind="stable")
        at, left = at[order], counts[order]
        to = (np.cumsum(counts) - counts)[order]
        out = np.zeros(int(counts.sum()), np.uint32)
        lengths = self.bits
        active = len(left) - np.searchsorted(left[::-1], np.arange(int(left.max(initial=0))), "right")
        for step, n in enumerate(active.tolist()):
            at = at[:n]
            word = window[at >> 3].astype(np.int64) << (at & 7) & 0xFFFFFFFF
            ids = self.table[word >> (32 - self.longest)]
            out[to[:n] + step] = ids
            at = at + lengths[ids]
        return out


def _ragged(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Values of a binary column's rows, joined, and where each row's begin."""
    rows = column.to_pylist()
    size = np.fromiter((len(r) if r else 0 for r in rows), np.int64, len(rows)) // np.dtype(kind).itemsize
    return np.frombuffer(b"".join(r for r in rows if r), kind), np.concatenate(([0], np.cumsum(size)))


def write_tokens(encoded: DataFrame, folder: str, id_column: str = "doc_id", ids_column: str = "ids", end_id: int | None = None) -> None:
    """Writes the packed 32-bit ids of ``encoded`` to the new folder ``folder``, each document's followed by ``end_id`` if one is given.

    Documents without an id come first. An empty table gives empty files.
    """
    spark = encoded.sparkSession
    end = b"" if end_id is None else end_id.to_bytes(4, "little")
    ids = F.coalesce(ids_column, F.lit(b""))
    rows = saved(encoded.select(F.col(id_column).alias("doc_id"), F.concat(ids, F.lit(end)).alias("ids")).withColumn("n", (F.octet_length("ids") / 4).cast("long")), "ids")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in slices(batches, "ids"):
            own = np.bincount(_ragged(batch.column("ids"), "<u4")[0], minlength=len(total))
            own[: len(total)] += total
            total = own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    counts = rows.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow().sort_by("id")
    symbols, bits = counts["id"].to_numpy(), code_lengths(counts["n"].to_numpy())
    spark.createDataFrame(pa.table({"id": symbols, "bits": bits}), "id long, bits long").coalesce(1).write.parquet(f"{folder}/code")
    sent = spark.sparkContext.broadcast(Code(symbols, bits))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            ids, starts = _ragged(batch.column("ids"), "<u4")
            data, first, own = sent.value.encode(ids, starts)
            coded = [data[i:j].tobytes() for i, j in zip(first.tolist(), first[1:].tolist(), strict=False)]
            marks = [own[i:j:EVERY] for i, j in zip(starts.tolist(), starts[1:].tolist(), strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(starts)), pa.array(marks, pa.list_(pa.int64())), pa.array(coded, pa.binary())], ["doc_id", "n_tokens", "checkpoints", "coded"])

    parts = max(1, -(-int(counts["n"].to_numpy().sum()) // (16 << 20)), spark.sparkContext.defaultParallelism)
    edges = [e for e in rows.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)] if rows.take(1) else []
    part = F.coalesce(sum((F.col("doc_id") > e).cast("int") for e in map(int, sorted(set(edges)))) if edges else F.lit(0), F.lit(0))
    kind = rows.schema["doc_id"].dataType.simpleString()
    totals = dict(rows.groupBy(part.alias("part")).agg(F.sum("n")).toArrow().to_pandas().itertuples(index=False, name=None))
    bases = spark.sparkContext.broadcast(dict(zip(sorted(totals), accumulate([0, *[totals[p] for p in sorted(totals)]]), strict=False)))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            if batch.num_rows:
                n = batch.column("n_tokens").to_numpy()
                at = bases.value[batch.column("part")[0].as_py()] if at is None else at
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("doc_id", "n_tokens", "checkpoints", "coded")], pa.array(at + np.cumsum(n) - n)], ["doc_id", "n_tokens", "checkpoints", "coded", "start"])
                at += int(n.sum())

    coded = rows.drop("n").mapInArrow(encode, f"doc_id {kind}, n_tokens long, checkpoints array<long>, coded binary")
    dealt = coded.withColumn("part", part).repartitionById(len(set(edges)) + 1, F.col("part")).sortWithinPartitions("part", "doc_id")
    dealt.mapInArrow(place, f"doc_id {kind}, n_tokens long, checkpoints array<long>, coded binary, start long").write.parquet(f"{folder}/tokens")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of the documents in ``folder``; start counts the ids of all documents before."""
    table = spark.read.parquet(f"{folder}/code").toArrow()
    sent = spark.sparkContext.broadcast(Code(table["id"].to_numpy(), table["bits"].to_numpy()))
    rows = spark.read.parquet(f"{folder}/tokens").select("doc_id", "start", "n_tokens", "checkpoints", "coded")

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "coded"):
            data, first = _ragged(batch.column("coded"), "u1")
            n = batch.column("n_tokens").to_numpy()
            stretches = -(-n // EVERY)
            marks = batch.column("checkpoints").flatten().to_numpy() + np.repeat(first[:-1] * 8, stretches)
            counts = np.full(len(marks), EVERY)
            counts[(np.cumsum(stretches) - 1)[n > 0]] = ((n - 1) % EVERY + 1)[n > 0]
            ids, ends = sent.value.decode(data, marks, counts).astype("<u4").tobytes(), np.cumsum(n) * 4
            each = [ids[i:j] for i, j in zip((ends - n * 4).tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("doc_id", "start", "n_tokens")], pa.array(each, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, start long, n_tokens long, ids binary")
