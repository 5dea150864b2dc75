"""Exact search for the vectors of largest inner product.

The index keys each vector by its nearest pivot and its distance from it. One more
component makes all vectors equally long, so that the largest inner product is the
smallest distance. A query first looks at the ring of its nearest pivot in which it lies
itself. The distance of the k-th best there bounds the search: by the triangle inequality
only rings that reach into it can hold better ones, and only these are looked at then.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sanitas.session import cut_lineage

#: Vectors, or queries, that one task multiplies at a time.
BLOCK = 4096
#: Vectors that pivots and rings are drawn from.
SAMPLE = 4096
#: Above this an inner product may not be exact in double precision.
_EXACT = float(1 << 53)


@dataclass
class PivotIndex:
    """``rings[p]``: the inner borders of the rings around pivot p, outwards."""

    pivots: np.ndarray
    rings: np.ndarray
    norm2: float

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.norm2 - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def distances(self, lifted: np.ndarray) -> np.ndarray:
        square = (lifted ** 2).sum(axis=1)[:, None] + (self.pivots ** 2).sum(axis=1) - 2 * lifted @ self.pivots.T
        return np.sqrt(np.maximum(square, 0))

    def cells(self, distances: np.ndarray) -> np.ndarray:
        nearest = distances.argmin(axis=1)
        least = distances[np.arange(len(distances)), nearest]
        return nearest * self.rings.shape[1] + (self.rings[nearest] <= least[:, None]).sum(axis=1) - 1


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < _EXACT:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _built(sample: np.ndarray, norm2: float, pivots: int, rings: int) -> PivotIndex:
    index = PivotIndex(np.empty((0, sample.shape[1] + 1)), np.zeros((0, rings)), norm2)
    lifted = np.unique(index.lifted(sample), axis=0)
    index.pivots = lifted[np.random.default_rng(5).permutation(len(lifted))[:pivots]]
    distances = index.distances(lifted)
    nearest, least = distances.argmin(axis=1), distances.min(axis=1)
    index.rings = np.array([[0.0, *np.quantile(least[nearest == p], np.arange(1, rings) / rings)] for p in range(len(index.pivots))])
    return index


def _best(k: int):
    """The k best vectors of one block for each query of another."""
    def run(key, vectors: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not vectors.num_rows or not queries.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        order = np.argsort(ids := vectors["vec_id"].to_numpy(), kind="stable")
        ids, own = ids[order], queries["query_id"].to_numpy()
        scores = _inner(_matrix(queries["v"].combine_chunks()), _matrix(vectors["v"].combine_chunks())[order])
        out = []
        for q, row in zip(own.tolist(), scores):
            open_ = np.flatnonzero(ids != q)
            if len(open_) > k:
                limit = np.partition(row[open_], len(open_) - k)[len(open_) - k]
                open_ = open_[row[open_] >= limit]
            top = open_[np.argsort(-row[open_], kind="stable")[:k]]  # ties: smaller ids first
            out.append((np.full(len(top), q), ids[top], row[top]))
        return pa.table(dict(zip(names, (pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out)))))
    return run


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, k: int = 20, every: int = 20, scale: int = 64, pivots: int = 32, rings: int = 8) -> DataFrame:
    """The k vectors with the largest inner product for each query: query_id, rank (from
    1), vec_id and score; ties go to the smaller vec_id.

    ``vectors`` has vec_id and embedding; others are ignored. Component x counts as
    floor(scale * x). Rows whose vec_id is divisible by ``every`` are queries; candidates
    are all rows but those with the query's own vec_id. Rows with a null vec_id, a null
    vector, or null or non-finite components take no part. A shorter vector counts as
    continued by zeros. Rows that repeat one vec_id are one candidate, the one of smallest
    components; empty vectors score 0."""
    spark = vectors.sparkSession
    dims = vectors.agg(F.max(F.size("embedding"))).first()[0]
    dims = max(dims or 0, 1)

    def packed(batches):
        for batch in batches:
            ids, out = [], []
            for i, v in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
                x = v.values.to_numpy(zero_copy_only=False).astype(np.float64) if v.is_valid and not v.values.null_count else np.array([np.nan])
                if i is not None and np.isfinite(x).all():
                    ids.append(i)
                    out.append(np.pad(np.floor(scale * x), (0, dims - len(x))) + 0.0)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([x.tobytes() for x in out], pa.binary()),
                                              pa.array([float(x @ x) for x in out], pa.float64())], ["vec_id", "v", "norm2"])

    rows = vectors.select("vec_id", "embedding").mapInArrow(packed, "vec_id long, v binary, norm2 double")
    rows = cut_lineage(rows.groupBy("vec_id").agg(F.min("v").alias("v"), F.max("norm2").alias("norm2")), "search")
    count, norm2 = rows.agg(F.count(F.lit(1)), F.max("norm2")).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= (1 << 30) * min(1.0, SAMPLE / count)).select("v").limit(2 * SAMPLE).collect()
    sample = np.array([np.frombuffer(r.v, np.float64) for r in sample]) if sample else np.zeros((1, dims))
    index = spark.sparkContext.broadcast(_built(sample, norm2, pivots, rings))

    def keyed(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array((d := index.value.distances(index.value.lifted(_matrix(batch.column("v"))))).min(axis=1)),
                                                  pa.array(index.value.cells(d).astype(np.int32))], ["vec_id", "v", "far", "cell"])

    # Of equal vectors only the k + 1 smallest ids can be among the best.
    same = Window.partitionBy("v").orderBy("vec_id")
    placed = (rows.select("vec_id", "v").withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")
              .mapInArrow(keyed, "vec_id long, v binary, far double, cell int"))
    placed = cut_lineage(placed, "search")
    sizes = {r["cell"]: r for r in placed.groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"), F.min("far").alias("near"), F.max("far").alias("far")).collect()}  # pivots x rings at most
    parts = F.create_map(*[F.lit(int(x)) for c, r in sizes.items() for x in (c, -(-r["n"] // BLOCK))])
    placed = placed.withColumn("part", F.pmod(F.hash("vec_id"), parts[F.col("cell")]))
    borders = spark.sparkContext.broadcast({c: (r["near"], r["far"]) for c, r in sizes.items()})

    asked = rows.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), "v")
    blocks = -(-asked.count() // BLOCK) or 1
    asked = asked.withColumn("block", F.pmod(F.hash("query_id"), F.lit(blocks)))

    def rings_to_see(first: bool):
        def run(batches):
            cells, (near, far) = np.array(sorted(borders.value)), np.array([borders.value[c] for c in sorted(borders.value)]).T
            of = cells // index.value.rings.shape[1]
            for batch in batches:
                if not batch.num_rows:
                    continue
                v = _matrix(batch.column("v"))
                lifted = np.column_stack([v, np.zeros(len(v))])
                d = index.value.distances(lifted)[:, of]
                least = np.maximum(np.maximum(near - d, d - far), 0)
                home = least.argmin(axis=1)
                if first:
                    q, c = np.arange(len(v)), home
                else:
                    score = batch.column("bound").to_numpy(zero_copy_only=False)  # NaN if fewer than k were found
                    reach = np.sqrt(np.maximum((v ** 2).sum(axis=1) + index.value.norm2 - 2 * score, 0)) * (1 + 1e-9) + 1e-4
                    see = ~(least > reach[:, None])
                    see[np.arange(len(v)), home] = False
                    q, c = np.nonzero(see)
                yield pa.RecordBatch.from_arrays([batch.column(n).take(pa.array(q)) for n in ("query_id", "v", "block")] + [pa.array(cells[c].astype(np.int32))],
                                                 ["query_id", "v", "block", "cell"])
        return run

    def searched(queries: DataFrame, first: bool) -> DataFrame:
        wanted = queries.mapInArrow(rings_to_see(first), "query_id long, v binary, block int, cell int")
        wanted = cut_lineage(wanted.withColumn("part", F.explode(F.sequence(F.lit(0), parts[F.col("cell")] - 1))), "search")
        key = ["cell", "part", "block"]
        # Renamed, or the two sides would share columns.
        seen = wanted.select(key).distinct().toDF("c", "p", "b")
        ring = placed.join(seen, (F.col("cell") == F.col("c")) & (F.col("part") == F.col("p"))).select(
            F.col("c").alias("cell"), F.col("p").alias("part"), F.col("b").alias("block"), "vec_id", "v")
        return ring.groupBy(key).cogroup(wanted.groupBy(key)).applyInArrow(_best(k), "query_id long, vec_id long, score long")

    near = cut_lineage(_top(searched(asked, True), k), "search")
    bound = near.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("bound"))
    rest = searched(asked.join(bound, "query_id", "left"), False)
    return _top(near.drop("rank").unionByName(rest), k).select("query_id", "rank", "vec_id", "score")
