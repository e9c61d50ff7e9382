"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

A fingerprint holds 64 majority votes over the hashes of a text's word
shingles, so near-equal texts differ in few bits. To find fingerprints at most
three bits apart without comparing all of them, each is cut into segments of
23, 23 and 18 bits. Three errors leave two segments with at most one error each.
A segment is decoded with the perfect binary Golay code (23, 12, 7): every
23-bit value lies within three bits of one codeword, so a value one bit away
lies within four bits of that same codeword. One side of the join therefore
looks up the codeword nearest to each segment, the other is filed under all
codewords within four bits (one or six), and a pair of segment keys brings
every pair of close fingerprints together. The bit distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardstream.llm.components import connected_components
from cardstream.llm.storage import saved
from cardstream.llm.text import slices

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

#: Lowest bit and width of each segment of a fingerprint.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: Generator polynomial of the binary Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY = 0b110001110101


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text; 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(line[i:j], HASH_SEED) for i, j in spans], ">u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, text_hash, fingerprint long) per row; a null text counts as empty, whose fingerprint is 0."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [fingerprint((t or "").encode(), shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_hash"), pa.array(np.array(found, np.uint64).view(np.int64))], ["id", "text_hash", "fingerprint"])

    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    return rows.mapInArrow(each, f"id {rows.schema['id'].dataType.simpleString()}, text_hash long, fingerprint long")


@cache
def _golay() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of the 23 single bits; by syndrome, the error pattern of up to
    three bits; all patterns of up to four bits in order of syndrome, and where each syndrome's start."""
    bits = []
    for i in range(23):
        rest = 1 << i
        for k in range(i, 10, -1):
            if rest >> k & 1:
                rest ^= GOLAY << (k - 11)
        bits.append(rest)
    patterns, syndromes = [], []
    for weight in range(5):
        for chosen in combinations(range(23), weight):
            patterns.append(sum(1 << i for i in chosen))
            syndrome = 0
            for i in chosen:
                syndrome ^= bits[i]
            syndromes.append(syndrome)
    patterns, syndromes = np.array(patterns), np.array(syndromes)
    order = np.argsort(syndromes, kind="stable")  # patterns stay in order of weight, the lightest first
    starts = np.searchsorted(syndromes[order], np.arange(2049))
    return np.array(bits), patterns[order][starts[:-1]], patterns[order], starts


def nearest_codeword(values: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword within three bits of each 23-bit value."""
    bits, nearest, _, _ = _golay()
    return (values ^ nearest[_syndromes(values, bits)]) >> 11


def near_codewords(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all codewords within four bits of each value, and how many each has."""
    bits, _, patterns, starts = _golay()
    syndromes = _syndromes(values, bits)
    counts = starts[syndromes + 1] - starts[syndromes]
    at = np.arange(counts.sum()) + np.repeat(starts[syndromes] - np.cumsum(counts) + counts, counts)
    return (np.repeat(values, counts) ^ patterns[at]) >> 11, counts


def _syndromes(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values), np.int64)
    for i, syndrome in enumerate(bits.tolist()):
        out ^= (values >> i & 1) * syndrome
    return out


def _segments(prints: np.ndarray) -> list[np.ndarray]:
    return [(prints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]


def _lookups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        near = [nearest_codeword(s) for s in _segments(prints)]
        for pair, (i, j) in enumerate(combinations(range(3), 2)):
            yield pa.RecordBatch.from_arrays([pa.array((pair << 24 | near[i] << 12 | near[j]).astype(np.int32)), batch.column(0)], ["key", "a"])


def _entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        near = [near_codewords(s) for s in _segments(prints)]
        for pair, (i, j) in enumerate(combinations(range(3), 2)):
            (left, n), (right, m) = near[i], near[j]
            # each of a row's n left keys meets each of its m right keys
            row = np.repeat(np.arange(len(prints)), n)
            times = m[row]
            begins = (np.cumsum(m) - m)[row]
            at = np.arange(times.sum()) + np.repeat(begins - np.cumsum(times) + times, times)
            key = pair << 24 | np.repeat(left, times) << 12 | right[at]
            yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int32)), pa.array(np.repeat(prints, n * m).view(np.int64))], ["key", "b"])


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b, bits) between distinct fingerprints of ``prints(fingerprint long)`` at most ``max_bits`` (up to 3) apart."""
    if not 0 <= max_bits <= 3:
        raise ValueError("three segments find fingerprints up to 3 bits apart")
    distinct = prints.select("fingerprint").distinct()
    lookups = distinct.mapInArrow(_lookups, "key int, a long")
    # a fingerprint has some eighty entries, which Spark's estimate of their size doesn't know: they must not be broadcast
    entries = distinct.mapInArrow(_entries, "key int, b long").hint("merge")
    bits = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return lookups.join(entries, "key").filter((F.col("a") < F.col("b")) & (bits <= max_bits)).select("a", "b", bits.alias("bits")).distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, text_hash, fingerprint, root, component_id, n_links) per row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included; ``root`` is the group's smallest fingerprint and ``n_links`` counts the other fingerprints within ``max_bits``.
    Rows of equal fingerprint are one node of the graph, so large groups of
    copies cost one row each. Null and empty texts share fingerprint 0. A null
    id gets the component of its fingerprint, null if no row in it has an id.
    """
    each = saved(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    nodes = each.groupBy("fingerprint").agg(F.min("id").alias("least"))
    links = saved(close_fingerprints(each, max_bits), "close")
    roots = connected_components(links)
    degree = links.select("a").union(links.select("b")).groupBy("a").agg(F.count("*").alias("n_links"))
    nodes = saved(
        nodes.join(roots, nodes.fingerprint == roots.node, "left")
        .join(degree, F.col("fingerprint") == F.col("a"), "left")
        .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links")),
        "nodes",
    )
    least = nodes.groupBy("root").agg(F.min("least").alias("component_id"))
    return each.join(nodes.join(least, "root").select("fingerprint", "root", "component_id", "n_links"), "fingerprint").select("id", "text_hash", "fingerprint", "root", "component_id", "n_links")


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row left of each group of near-duplicates, the one of smallest id.

    Rows without an id stay only if no row of their group has one, then all of
    them do. If the kept id occurs in several rows, one of these stays.
    """
    groups = saved(near_duplicates(docs, id_column, text_column, shingle_words, max_bits), "groups")
    kept = groups.filter(F.col("id").eqNullSafe(F.col("component_id"))).select(F.col("id").alias("_kept"), F.col("text_hash").alias("_hash"), F.col("root").alias("_root"))
    kept = kept.withColumn("_rows", F.count("*").over(Window.partitionBy("_kept", "_root"))).distinct()
    # the rows travel whole, so that their columns may have any names
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_column).alias("_id"), F.xxhash64(text_column).alias("_text"))
    rows = rows.join(kept, F.col("_id").eqNullSafe(F.col("_kept")) & (F.col("_text") == F.col("_hash")))
    alone = F.col("_kept").isNull() | (F.col("_rows") == 1)
    return rows.filter(alone).union(rows.filter(~alone).dropDuplicates(["_kept", "_root"])).select("row.*")
