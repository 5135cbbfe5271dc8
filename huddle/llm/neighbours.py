"""Nearest neighbours by multiprobe p-stable hashing.

Gaussian projections, cut into steps of ``WIDTH``, give each vector a bucket per table. A query
visits its own bucket and those next to it in the order in which they are likely to hold near
vectors. What the tables find is merged and ranked by the exact distance. The settings suit unit
vectors without much structure, where a search must visit most buckets to find nine in ten of the
true neighbours; clustered vectors allow smaller steps and fewer probes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from huddle.session import ship_package

TABLES, HASHES, WIDTH, PROBES = 4, 4, 1.5, 20
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 2_000


def perturbations(places: np.ndarray, most: int) -> list[np.ndarray]:
    """Up to ``most`` buckets around a query's places on the projections, the likeliest first."""
    floor = np.floor(places)
    low = places - floor
    cost = np.concatenate([low**2, (1 - low) ** 2])
    order = np.argsort(cost)
    cost, n, out = cost[order], len(places), [floor]
    heap = [(float(cost[0]), (0,))]
    while heap and len(out) < most:
        score, chosen = heapq.heappop(heap)
        last = chosen[-1]
        if last + 1 < 2 * n:
            heapq.heappush(heap, (score + cost[last + 1], (*chosen, last + 1)))
            heapq.heappush(heap, (score - cost[last] + cost[last + 1], (*chosen[:-1], last + 1)))
        moved = [int(order[i]) for i in chosen]
        if len({i % n for i in moved}) == len(moved):  # no projection moves both ways
            bucket = floor.copy()
            for i in moved:
                bucket[i % n] += -1 if i < n else 1
            out.append(bucket)
    return out


def hashed(vectors: DataFrame, dimensions: int, probes: int, seed: int = 5) -> DataFrame:
    """``id``, ``vector`` and a row per table and visited bucket, named by ``bucket``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = np.random.default_rng(seed)
        lines = drawn.standard_normal((dimensions, TABLES * HASHES)) / WIDTH
        shift = drawn.uniform(0, 1, TABLES * HASHES)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                values = part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
                places = (values @ lines + shift).reshape(-1, TABLES, HASHES)
                rows, names = [], []
                for i, of_row in enumerate(places):
                    for table, own in enumerate(of_row):
                        for bucket in perturbations(own, probes) if probes > 1 else [np.floor(own)]:
                            rows.append(i)
                            names.append(f"{table}:" + ",".join(str(int(b)) for b in bucket))
                taken = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([taken["id"], taken["vector"], pa.array(names)], ["id", "vector", "bucket"])

    return vectors.mapInArrow(run, "id long, vector array<double>, bucket string")


def _best(queries: pa.Table, found: pa.Table, k: int) -> pa.Table:
    """Each query's k nearest of ``found`` but itself, by exact distance, ties to the smaller id."""
    out: tuple[list, list, list] = ([], [], [])
    if queries.num_rows and found.num_rows:
        q, v = (t["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(t.num_rows, -1) for t in (queries, found))
        ids, length = found["id"].to_numpy(), np.einsum("ij,ij->i", v, v)
        for at in range(0, len(q), 64):
            some = q[at : at + 64]
            squares = length - 2 * some @ v.T + np.einsum("ij,ij->i", some, some)[:, None]
            for own, values, row in zip(queries["id"][at : at + 64].to_pylist(), some, squares, strict=True):
                row[ids == own] = np.inf
                limit = np.partition(row, k - 1)[k - 1] if len(row) > k else np.inf
                near = np.flatnonzero((row <= limit + 1e-9 * (1 + abs(limit))) & (ids != own))
                exact = np.sqrt(((v[near] - values) ** 2).sum(axis=1))
                first = np.lexsort((ids[near], exact))[:k]
                out[0].extend([own] * len(first))
                out[1].extend(ids[near][first].tolist())
                out[2].extend(exact[first].tolist())
    return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()), "score": pa.array(out[2], pa.float64())})


def _search(queries: DataFrame, vectors: DataFrame, k: int, rows: int, asked: int) -> DataFrame:
    """Compares rows of equal ``bucket``, in blocks of both sides so that no task holds a large bucket."""
    parts, sides = max(1, -(-rows // (8 * BLOCK_VECTORS))), max(1, -(-asked // (8 * BLOCK_QUERIES)))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    left = queries.withColumn("side", F.pmod(F.xxhash64("id"), F.lit(sides))).withColumn("part", every(parts))
    right = vectors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn("side", every(sides))
    keys = ["bucket", "part", "side"]
    pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(lambda a, b: _best(a, b, k), "query_id long, vec_id long, score double")
    best = W.partitionBy("query_id").orderBy("score", "vec_id")
    return pairs.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the k nearest found for each query, by Euclidean distance.

    Both tables have ``vec_id`` and ``embedding``. Rows whose vector is null, zero, of another length
    than most, or has null or non-finite components take no part. Of equal vectors only the k + 1
    smallest ids can be among the nearest, so no more are kept. A query for which the probes find
    fewer than k is compared with all vectors.
    """
    ship_package(vectors.sparkSession)
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(value, lambda x: x != 0)
    plain, asked = (t.where(finite).select(F.col("vec_id").alias("id"), value.alias("vector")) for t in (vectors, queries))
    sizes = plain.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimensions = sizes["n"] if sizes else 1
    same = F.size("vector") == dimensions
    copies = W.partitionBy("vector").orderBy("id")
    plain = plain.where(same).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy").checkpoint()
    asked = asked.where(same).checkpoint()
    rows, count = plain.count(), asked.count()
    found = _search(hashed(asked, dimensions, PROBES), hashed(plain, dimensions, 1), k, rows, count).checkpoint()
    enough = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = asked.join(enough, "id", "left_anti").withColumn("bucket", F.lit("all"))
    number = short.count()
    if number:
        rest = _search(short, plain.withColumn("bucket", F.lit("all")), k, 8 * rows, number)
        found = found.join(enough.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(rest)
    return found.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, among all embeddings."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
