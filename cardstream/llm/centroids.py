"""Lloyd's clustering in whole numbers, over vectors stored as codes of their parts.

The components are cut into blocks. A few thousand vectors at a time, each block's distinct
subvectors are listed once and the vectors keep their places in that list, which loses
nothing. A round computes the squared distances of the listed subvectors to the centroids,
and a vector's distance is the sum of those that its codes name. Blocks are as wide as lets
few subvectors stand for many vectors, so copies of a vector share nearly everything.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.llm.storage import saved

#: Vectors with lists of their own, and how many of them a subvector has to stand for on average for a block to widen.
CHUNK, SHARED_BY = 1 << 14, 8


def encode(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Blocks of neighbouring components as (distinct subvectors, each vector's place among them)."""
    blocks = [np.unique(c, return_inverse=True) for c in vectors.T]
    blocks = [(values[:, None], codes) for values, codes in blocks]
    joined = True
    while joined:
        joined, out = False, []
        for block in blocks:
            if out:
                (left, a), (right, b) = out[-1], block
                if left.shape[1] == right.shape[1]:
                    both, codes = np.unique(a * len(right) + b, return_inverse=True)
                    if len(both) * SHARED_BY <= len(vectors):
                        out[-1], joined = (np.hstack((left[both // len(right)], right[both % len(right)])), codes), True
                        continue
            out.append(block)
        blocks = out
    return blocks


def distances(blocks: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to each centroid."""
    total, at = 0, 0
    for values, codes in blocks:
        part = centroids[:, at : at + values.shape[1]]
        total = total + ((values[:, None] - part) ** 2).sum(2)[codes]
        at += values.shape[1]
    return total


def sums(blocks: list[tuple[np.ndarray, np.ndarray]], cluster: np.ndarray, k: int) -> np.ndarray:
    """Sum of each cluster's vectors, from how often it has each subvector."""
    out = [np.bincount(cluster * len(values) + codes, minlength=k * len(values)).reshape(k, -1) @ values for values, codes in blocks]
    return np.hstack(out)


def _packed(blocks: list[tuple[np.ndarray, np.ndarray]]) -> dict[str, bytes]:
    shapes = np.array([values.shape for values, _ in blocks], "<i8")
    return {"shapes": shapes.tobytes(), "subvectors": b"".join(v.astype("<i8").tobytes() for v, _ in blocks), "codes": b"".join(c.astype("<u2").tobytes() for _, c in blocks)}


def _unpacked(shapes: bytes, subvectors: bytes, codes: bytes) -> list[tuple[np.ndarray, np.ndarray]]:
    sizes = np.frombuffer(shapes, "<i8").reshape(-1, 2)
    values = np.split(np.frombuffer(subvectors, "<i8"), np.cumsum(sizes.prod(1))[:-1])
    return [(v.reshape(n, width), c) for v, (n, width), c in zip(values, sizes, np.frombuffer(codes, "<u2").reshape(len(sizes), -1).astype(np.int64), strict=True)]


def _whole(vectors: pa.Array, scale: float, length: int) -> np.ndarray:
    numbers = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(-1, length)
    if np.abs(numbers).max(initial=0) >= (2**62 / length) ** 0.5 / 2:
        raise ValueError("components are so large that squared distances don't fit a long")
    return numbers.astype(np.int64)


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, length: int = 64, seed: str = "2", scale: float = 256.0, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid) per vector of ``length`` finite components.

    Components count as floor(``scale`` * x). Clusters start at the ``k`` vectors (all, if there
    are fewer) whose ids have the smallest SHA-256 after ``seed``. A round moves each centroid to
    the floor of its vectors' mean; ties go to the smaller cluster, and one without vectors
    stays. ``distance`` is squared, and the inertias are its sums over the cluster and over all.
    Other vectors, null ones included, get no row. Repeated rows count as often as they occur,
    and rows without an id belong to clusters but start none.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter((F.size("vector") == length) & finite)
    first = rows.filter("id is not null").orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), "vector").limit(k).collect()
    centroids = _whole(pa.array([r["vector"] for r in first], pa.list_(pa.float64())), scale, length)
    k = len(centroids)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                packed = _packed(encode(_whole(part.column("vector"), scale, length)))
                ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("id"))
                yield pa.RecordBatch.from_pydict({"ids": ids, **{c: pa.array([x], pa.binary()) for c, x in packed.items()}})

    kind = rows.schema["id"].dataType.simpleString()
    encoded = saved(rows.mapInArrow(pack, f"ids array<{kind}>, shapes binary, subvectors binary, codes binary"), "vectors")
    codes = encoded.select("shapes", "subvectors", "codes")

    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield batch.slice(i, 1), _unpacked(*[batch.column(c)[i].as_py() for c in ("shapes", "subvectors", "codes")])

    def totals(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Size, inertia and sum of vectors of each cluster; a task passes on one row for each."""

        def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((k, length + 2), np.int64)
            for _, blocks in chunks(batches):
                apart = distances(blocks, centroids)
                nearest = apart.argmin(1)
                total[:, 0] += np.bincount(nearest, minlength=k)
                np.add.at(total[:, 1], nearest, apart.min(1))
                total[:, 2:] += sums(blocks, nearest, k)
            yield pa.RecordBatch.from_pydict({"cluster": pa.array(range(k), pa.int32()), "total": pa.array(total.tolist(), pa.list_(pa.int64()))})

        added = codes.mapInArrow(each, "cluster int, total array<long>").groupBy("cluster").agg(*[F.sum(F.col("total")[i]) for i in range(length + 2)])
        out = np.zeros((k, length + 2), np.int64)
        for row in added.collect():
            out[row["cluster"]] = row[1:]
        return out[:, 0], out[:, 1], out[:, 2:]

    for _ in range(rounds if k else 0):
        size, _, total = totals(centroids)
        centroids = np.where(size[:, None] > 0, total // np.maximum(size, 1)[:, None], centroids)
    inertia = totals(centroids)[1] if k else np.zeros(0, np.int64)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, blocks in chunks(batches):
            apart = distances(blocks, centroids)
            yield pa.RecordBatch.from_pydict({"id": row.column("ids").flatten(), "cluster": pa.array(apart.argmin(1).astype(np.int32)), "distance": pa.array(apart.min(1))})

    clusters = vectors.sparkSession.createDataFrame(
        [(i, n, sum(inertia.tolist()), c) for i, (n, c) in enumerate(zip(inertia.tolist(), centroids.tolist(), strict=True))],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    # k rows
    return encoded.mapInArrow(assign, f"id {kind}, cluster int, distance long").join(F.broadcast(clusters), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
