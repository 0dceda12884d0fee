"""Exact top-k search by inner product with segment statistics.

Vectors are cut into segments. From the segments' means and deviations follows the least distance that two
vectors can have, where distance is the negative inner product. Candidates whose least distance is above the
k-th best distance known are dropped, first with few segments, then with more; the rest are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Numbers of segments, coarse to fine.
RESOLUTIONS = (4, 16)
#: Queries that are compared together.
QUERY_GROUP = 32
#: Vectors in a block of queries, in one of candidates, and in all blocks of candidates that one task searches for a block of queries.
QUERY_BLOCK, CANDIDATE_BLOCK, PART = 1024, 2048, 16_384
#: Candidates whose exact scores give every query a k-th best score to start from.
SAMPLE = 2048
#: Most tasks of a search. More parts share tasks.
TASKS = 20_000


def segment_features(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose inner products are at least those of ``vectors``: scaled segment means, then deviations."""
    parts = np.array_split(vectors.astype(np.float64), min(segments, max(1, vectors.shape[1])), axis=1)
    means = [p.mean(1) * p.shape[1] ** 0.5 if p.shape[1] else np.zeros(len(p)) for p in parts]
    return np.stack(means + [p.std(1) * p.shape[1] ** 0.5 if p.shape[1] else np.zeros(len(p)) for p in parts], 1)


def exact_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; in floating point, which is faster, where that is exact."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * max(1, queries.shape[1])
    if most < 2**53:
        return (queries.astype(np.float64) @ candidates.astype(np.float64).T).astype(np.int64)
    return queries @ candidates.T


def best_in_block(ids: np.ndarray, queries: np.ndarray, others: np.ndarray, candidates: np.ndarray, k: int,
                  floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's best candidates of a block: query places, candidate places and scores.

    ``floor`` holds each query's k-th best score so far and is raised here. A query's own id is no candidate.
    Queries go in small groups; a candidate is dropped when no query of the group can want it.
    """
    features = [(segment_features(queries, n), segment_features(candidates, n)) for n in RESOLUTIONS]
    found = []
    for start in range(0, len(ids), QUERY_GROUP):
        own = slice(start, start + QUERY_GROUP)
        left = np.arange(len(others))
        for of_queries, of_candidates in features:
            most = of_queries[own] @ of_candidates[left].T
            slack = 1e-9 * (1 + np.abs(most).max(initial=0))  # for rounding
            left = left[(most + slack >= floor[own, None]).any(0)]
        scores = exact_scores(queries[own], candidates[left])
        allowed = ids[own, None] != others[None, left]
        if len(left) > k:  # one more than k, as the query itself may be among them
            least = np.partition(scores, -k - 1, axis=1)[:, -k - 1]
            allowed &= scores >= np.maximum(least, floor[own])[:, None]
        q, c = np.nonzero(allowed)
        score = scores[q, c]
        order = np.lexsort((others[left[c]], -score, q))
        q, c, score = q[order] + start, left[c[order]], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        floor[q[place == k - 1]] = np.maximum(floor[q[place == k - 1]], score[place == k - 1])
        found.append((q[place < k], c[place < k], score[place < k]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _first_floor(ids: np.ndarray, queries: np.ndarray, sample: tuple[np.ndarray, np.ndarray], k: int) -> np.ndarray:
    """Each query's k-th best score among the sampled candidates, which its k-th best of all can't be below."""
    others, vectors = sample
    floor = np.full(len(ids), -np.inf)
    if len(others) > k:
        scores = np.where(ids[:, None] == others, -np.inf, exact_scores(queries, vectors))
        floor = np.partition(scores, -k, axis=1)[:, -k]
    return floor


def top_k(vectors: DataFrame, key: str, vector: str, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vector`` holds arrays of whole numbers and ``is_query`` marks the queries among the rows; each is
    compared with every row of another key and as many components. Ties go to the smaller key. Fewer rows come back if
    there are fewer candidates. Null keys, null vectors and vectors with null components take no part. If several rows
    have a query's key, the smallest vector is the query; other repeated rows are candidates of their own, so a
    neighbour can come more than once. Sums must fit 64 bits. Each block of queries meets each part of the candidates in
    one task, a block at a time; the number of these meetings grows with both. The driver gets two counts and ``SAMPLE``
    vectors, from which the search starts.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & ~F.exists(vector, F.isnull)).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v"), F.size(vector).alias("n"),
        F.coalesce(is_query, F.lit(False)).alias("q"))
    total, asked = rows.agg(F.count("*"), F.count_if("q")).first()
    blocks, parts = -(-asked // QUERY_BLOCK) or 1, -(-total // PART) or 1
    sample: dict[int, list] = {}
    for r in rows.select("id", "v", "n").limit(SAMPLE).collect():
        sample.setdefault(r.n, []).append((r.id, r.v))
    shared = spark.sparkContext.broadcast({n: (np.array([i for i, _ in own]), np.array([v for _, v in own], np.int64).reshape(len(own), n))
                                           for n, own in sample.items()})

    def every(name: str, count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    queries = rows.where("q").groupBy("id", "n").agg(F.min("v").alias("v"))
    queries = (queries.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "n")
               .agg(F.collect_list(F.struct("id", "v")).alias("own"))
               .select("block", "n", F.lit(0).alias("kind"), F.col("own.id").alias("ids"), F.flatten("own.v").alias("vectors"), every("part", parts)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in batch.column("n").unique().to_pylist():
                own = batch.filter(pa.compute.equal(batch.column("n"), size))
                for at in range(0, len(own), CANDIDATE_BLOCK):
                    part = own.slice(at, CANDIDATE_BLOCK)
                    yield pa.RecordBatch.from_pydict({
                        "n": pa.array([size], pa.int32()), "ids": pa.array([part.column("id")], pa.list_(pa.int64())),
                        "vectors": pa.array([part.column("v").flatten()], pa.list_(pa.int64()))})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meeting = None
        for batch in batches:
            for i in range(len(batch)):
                block, n, part, kind = (batch.column(name)[i].as_py() for name in ("block", "n", "part", "kind"))
                ids = batch.column("ids")[i].values.to_numpy()
                found = batch.column("vectors")[i].values.to_numpy().reshape(len(ids), n)
                if kind == 0:
                    # Queries with their largest mean in the same segment want similar candidates.
                    means = segment_features(found, RESOLUTIONS[0])[:, : min(RESOLUTIONS[0], max(1, n))]
                    order = np.lexsort((ids, means.max(1), means.argmax(1)))
                    meeting, asking, queries = (block, n, part), ids[order], found[order]
                    floor = _first_floor(asking, queries, shared.value[n], k) if n in shared.value else np.full(len(ids), -np.inf)
                elif meeting == (block, n, part):
                    q, c, score = best_in_block(asking, queries, ids, found, k, floor)
                    yield pa.RecordBatch.from_pydict({"query_id": asking[q], "vec_id": ids[c], "score": score})

    packed = rows.select("id", "v", "n").mapInArrow(pack, "n int, ids array<long>, vectors array<long>")
    packed = packed.select("n", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int").alias("part"), F.lit(1).alias("kind"), "ids", "vectors", every("block", blocks))
    meetings = queries.unionByName(packed).repartition(min(blocks * parts, TASKS), "block", "n", "part")
    meetings = meetings.sortWithinPartitions("block", "n", "part", "kind")
    found = meetings.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """For every hundredth embedding, the ``k`` others with the highest inner product.

    Components are turned into whole numbers, floor(1024 x), first. Vectors with null or non-finite components
    take no part.
    """
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    unusable = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    vectors = vectors.where(~F.exists("embedding", unusable))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    return top_k(vectors.withColumn("embedding", whole), "vec_id", "embedding", F.col("vec_id") % 100 == 0, k)
