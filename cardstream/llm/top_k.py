"""Exact top-k search by inner product, with whole blocks of candidates pruned.

Each candidate goes to the cell of the nearest pivot. A cell keeps the largest and smallest
value of each component; their products with a query's components sum to a bound that no
vector of the cell exceeds. A query first visits the cell of its highest bound, which gives a
k-th best score to beat, and is then sent only to cells whose bounds reach that score. Within
a cell, blocks of similar vectors have bounds of the same kind: a query visits them in order
of falling bounds and stops when the next one is below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardstream.llm.storage import saved

#: Candidates and queries that meet in one task, and candidates in a block.
GROUP_CANDIDATES, GROUP_QUERIES, BLOCK = 8_192, 8_192, 128
_PIVOTS = 32
#: Pairs of a query and a cell that a task looks at together.
_PAIRS = 1 << 16
_CELL = ["length", "cell"]


def _matrix(rows: pa.Table, scale: float) -> np.ndarray:
    """Vectors of equal length as whole numbers, floor(scale * x)."""
    flat = rows["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return np.floor(scale * flat).reshape(rows.num_rows, -1)


def _exact(vectors: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both in a type that adds their products exactly."""
    largest = np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * max(1, vectors.shape[1])
    return (vectors, queries) if largest < 2**53 else (vectors.astype(np.int64), queries.astype(np.int64))


def _bounds(queries: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """For each query (row) and box (column), the score that no vector in the box exceeds."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, score) of each query's ``k`` best among ``vectors``, its own id left out, ties to the smaller id."""
    vectors, queries = _exact(vectors, queries)
    near = (vectors @ vectors[:: max(1, len(vectors) // _PIVOTS)].T).argmax(1)
    order = np.lexsort((ids, near))
    ids, vectors = ids[order], vectors[order]
    cuts = np.arange(0, len(ids), BLOCK)
    high, low = np.maximum.reduceat(vectors, cuts), np.minimum.reduceat(vectors, cuts)
    bounds = _bounds(queries, high, low)
    found: list[tuple] = []
    for q, (query_id, query) in enumerate(zip(query_ids, queries, strict=True)):
        blocks = np.argsort(-bounds[q], kind="stable")
        best_ids, best = ids[:0], vectors[:0, :1].ravel()
        at, step = 0, 1
        while at < len(blocks) and (len(best) < k or bounds[q, blocks[at]] >= best[-1]):
            rows = (cuts[blocks[at : at + step], None] + np.arange(BLOCK)).ravel()
            rows = rows[rows < len(ids)]
            rows = rows[ids[rows] != query_id]
            best_ids, best = np.concatenate((best_ids, ids[rows])), np.concatenate((best, vectors[rows] @ query))
            if len(best) > k:
                enough = best >= np.partition(best, len(best) - k)[len(best) - k]
                best_ids, best = best_ids[enough], best[enough]
            first = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[first], best[first]
            at, step = at + step, step * 2
        found.append((np.full(len(best), query_id), best_ids, best))
    return tuple(np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True))


def into_cells(rows: DataFrame, total: int, scale: float) -> tuple[DataFrame, Broadcast]:
    """``rows`` (id, vector, length, asks) saved with their cells, and what is known of the cells of each length:
    their numbers, parts of bounded size, and largest and smallest components.

    About ``total`` / GROUP_CANDIDATES rows serve as pivots, or its square root if that is less, which bounds what is broadcast.
    """
    spark = rows.sparkSession
    wanted = max(1, min(total // GROUP_CANDIDATES, isqrt(total)))
    chosen = rows.filter(F.pmod(F.xxhash64("id"), F.lit(max(1, total // wanted))) == 0).dropDuplicates(["id"]).select("length", "vector")
    pivots: dict[int, list] = {}
    for length, vector in chosen.collect() if wanted > 1 else []:
        pivots.setdefault(length, []).append(vector)
    shared = spark.sparkContext.broadcast({length: np.array(v) for length, v in pivots.items()})

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, cell = batch.column("length").to_numpy(), np.zeros(batch.num_rows, np.int32)
            for length in np.unique(lengths):
                own, near = np.flatnonzero(lengths == length), shared.value.get(int(length))
                if near is not None and length:
                    vectors = batch.column("vector").take(pa.array(own)).flatten().to_numpy().reshape(-1, length)
                    cell[own] = (vectors @ near.T - (near**2).sum(1) / 2).argmax(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], [*batch.schema.names, "cell"])

    # saved, so that a repeated task can't place a vector elsewhere than its cell's bounds say
    placed = saved(rows.dropDuplicates(["id"]).mapInArrow(place, "id long, vector array<double>, length int, asks boolean, cell int"), "vectors")
    sides = placed.select(*_CELL, F.posexplode_outer("vector")).groupBy(*_CELL, "pos").agg(F.count("*").alias("n"), F.max("col").alias("high"), F.min("col").alias("low"))
    boxes = sides.groupBy(*_CELL).agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("pos", "high", "low"))).alias("sides")).orderBy(*_CELL).collect()
    known: dict[int, list] = {}
    for box in boxes:
        known.setdefault(box["length"], []).append((box["cell"], -(-box["n"] // GROUP_CANDIDATES), [s["high"] for s in box["sides"][: box["length"]]], [s["low"] for s in box["sides"][: box["length"]]]))
    cells = {}
    for length, found in known.items():
        numbers, parts, high, low = zip(*found, strict=True)
        corner = lambda side: np.floor(scale * np.array(side, np.float64)).reshape(len(found), -1)
        cells[length] = np.array(numbers, np.int32), np.array(parts, np.int32), corner(high), corner(low)
    return placed, spark.sparkContext.broadcast(cells)


def visits(queries: DataFrame, cells: Broadcast, scale: float) -> DataFrame:
    """The cells that each query (id, vector, length, least) has to visit: all whose bounds reach ``least``, or the one of highest bound where that is null."""

    def aim(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths):
                numbers, parts, high, low = cells.value[int(length)]
                own = np.flatnonzero(lengths == length)
                for at in range(0, len(own), step := max(1, _PAIRS // len(numbers))):
                    some = batch.take(pa.array(own[at : at + step]))
                    corners, vectors = _exact(np.concatenate((high, low)), _matrix(pa.Table.from_batches([some]), scale))
                    bounds = _bounds(vectors, *np.split(corners, 2))
                    least = some.column("least")
                    reached = bounds >= least.fill_null(0).to_numpy()[:, None]
                    first = np.arange(len(numbers)) == bounds.argmax(1)[:, None]
                    query, cell = np.nonzero(np.where(least.is_null().to_numpy(zero_copy_only=False)[:, None], first, reached))
                    sent = some.select(["id", "vector", "length"]).take(pa.array(query))
                    yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(numbers[cell]), pa.array(parts[cell])], [*sent.schema.names, "cell", "parts"])

    return queries.select("id", "vector", "length", "least").mapInArrow(aim, "id long, vector array<double>, length int, cell int, parts int")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score) of the ``k`` best other vectors for each row where ``is_query`` holds.

    The score is the inner product of floor(``scale`` * x) over the components; it has to
    fit a long. Rows with a null id or vector, or with a null or non-finite component, take
    no part, and only vectors of equal length are compared. Repeated rows count once.
    """
    ids, vector = F.col(id_column).cast("long"), F.col(vector_column).cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.filter(ids.isNotNull() & vector.isNotNull() & ~bad).select(ids.alias("id"), vector.alias("vector"), F.size(vector).alias("length"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    placed, cells = into_cells(rows, vectors.count(), scale)
    sizes = [(length, int(cell), int(n)) for length, (numbers, parts, *_) in cells.value.items() for cell, n in zip(numbers, parts, strict=True)]
    sizes = vectors.sparkSession.createDataFrame(sizes, "length int, cell int, parts int")
    part = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    candidates = placed.drop("asks").join(F.broadcast(sizes), _CELL).withColumn("part", part(F.col("parts"))).drop("parts")
    queries = placed.filter("asks").drop("asks", "cell")
    # queries of a cell are split as well, and its vectors go only where some wait
    slices = -(-queries.count() // GROUP_QUERIES) or 1
    keys = [*_CELL, "part", "slice"]

    def best(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if candidates.num_rows and queries.num_rows:
            found = search(candidates["id"].to_numpy(), _matrix(candidates, scale), queries["id"].to_numpy(), _matrix(queries, scale), k)
        return pa.table(dict(zip(("query_id", "id", "score"), found, strict=True)))

    def meet(asked: DataFrame) -> DataFrame:
        asked = asked.withColumn("slice", part(F.lit(slices)))
        waiting = candidates.join(asked.select(*[F.col(c).alias(c) for c in keys]).distinct(), keys[:3])
        return waiting.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(best, "query_id long, id long, score long")

    first = meet(visits(queries.withColumn("least", F.lit(None).cast("long")), cells, scale).withColumn("part", F.lit(0)))
    # the least of k scores can't be above the k-th best; with fewer, every cell may hold some of the best
    least = F.when(F.count("*") >= k, F.min("score")).otherwise(F.lit(-(2**63)))
    beaten = queries.join(first.groupBy(F.col("query_id").alias("id")).agg(least.alias("least")), "id", "left").fillna(-(2**63), ["least"])
    found = meet(visits(beaten, cells, scale).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
