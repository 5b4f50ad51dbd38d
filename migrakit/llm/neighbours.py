"""Nearest neighbours of vectors by multi-index hashing.

A rotation learned on a sample turns each vector into a binary code whose bits are the signs of
the rotated components. Codes are cut into 8-bit substrings and every substring is indexed. Two
codes that differ in at most r bits have a substring that differs in at most r // substrings
bits, so looking up that ball around each substring of a query finds every code within r bits.
Those are ranked by their exact distance.

The queries are searched in blocks of bounded size, each sent to all tasks; every task keeps the
k best of its own rows per query, and only those are shuffled. A block's results are written to the
shared folder before the next one is read, so the driver holds one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from migrakit.session import scratch_dir

# Masks of 8 bits in order of their number of ones, and how many have at most d ones.
_MASKS = np.array(sorted(range(256), key=lambda m: (m.bit_count(), m)), np.uint8)
_BALL = np.cumsum(np.bincount(np.bitwise_count(_MASKS)))


@dataclass(frozen=True)
class BinaryCodes:
    """Sign codes of rotated vectors, and the radius within which neighbours lie."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes per vector."""
        return np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)


def fit_codes(sample: np.ndarray, k: int, recall: float = 0.97, rounds: int = 30) -> BinaryCodes:
    """Learn a rotation that moves the sample's components away from zero, and a radius.

    The radius covers the share ``recall`` of the k nearest neighbours, among all sample rows, of
    up to 256 sample rows drawn at random. With more rows neighbours get closer, so on the whole
    table it covers at least as many.
    """
    dims = sample.shape[1]
    bits = min(64, -(-dims // 8) * 8)
    mean = sample.mean(0)
    centred = sample - mean
    axes = np.linalg.svd(centred.T @ centred)[0][:, :bits]
    axes = np.pad(axes, ((0, 0), (0, bits - axes.shape[1])))
    projected = centred @ axes
    turn = np.linalg.qr(np.random.default_rng(7).normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
        turn = (left @ right).T
    codes = BinaryCodes(mean, axes @ turn, bits)
    drawn = np.random.default_rng(11).permutation(len(sample))[:256]
    trial = sample[drawn]
    squares = (sample**2).sum(1)
    distance = squares[drawn, None] + squares - 2 * trial @ sample.T
    distance[np.arange(len(drawn)), drawn] = np.inf
    nearest = np.argsort(distance, axis=1)[:, : min(k, len(sample) - 1)]
    if not nearest.size:
        return codes
    packed = codes.encode(sample)
    apart = np.bitwise_count(packed[drawn, None] ^ packed[nearest]).sum(2)
    return BinaryCodes(mean, axes @ turn, int(np.quantile(apart, recall, method="higher")))


class MultiIndex:
    """The codes of some vectors, indexed by each of their substrings."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = np.stack(
            [np.searchsorted(codes[self.order[:, j], j], np.arange(257)) for j in range(codes.shape[1])]
        )

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Positions of all codes that differ from ``code`` in at most ``radius`` bits."""
        near = np.zeros(len(self.codes), bool)
        ball = _MASKS[: _BALL[min(8, radius // len(code))]]
        for j, value in enumerate(code):
            values = (ball ^ value).astype(np.intp)
            first, count = self.starts[j, values], self.starts[j, values + 1] - self.starts[j, values]
            skip = np.repeat(first - np.cumsum(count) + count, count)
            near[self.order[skip + np.arange(len(skip)), j]] = True
        found = np.flatnonzero(near)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(1) <= radius]


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows with an id and a vector that is neither zero nor holds NULL or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    vector = F.col(vector_col).cast("array<double>")
    return vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    )


def _matrix(batch: pa.RecordBatch, dims: int) -> tuple[np.ndarray, np.ndarray]:
    ids = batch.column("id").to_numpy(zero_copy_only=False)
    return ids, batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_rows: int = 8192,
    block_rows: int = 4096,
) -> DataFrame:
    """The k nearest rows of ``vectors`` for each row of ``queries``, by Euclidean distance.

    Returns query_id, rank (from 1), vec_id and score (the distance), ties to the smaller
    vec_id. A row is no neighbour of a query with its own id; equal vectors under other ids are.
    With k candidates or fewer, all are returned. Vectors that are NULL, zero, hold NULL or
    non-finite components, or have another length than the rest, take no part. The rotation is
    learned on about ``sample_rows`` rows picked by a hash of the id; every row is indexed.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors, id_col, vector_col)
    wanted = _usable(queries, id_col, vector_col)
    result = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lengths = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if lengths is None:
        return result
    dims, total = lengths
    rows, wanted = (df.where(F.size("vector") == dims) for df in (rows, wanted))
    share = min(1.0, sample_rows / total)
    picked = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000) + 1))
    sample = picked.limit(2 * sample_rows).toArrow().combine_chunks()
    if not len(sample):
        sample = rows.limit(1).toArrow().combine_chunks()
    codes = fit_codes(_matrix(sample.to_batches()[0], dims)[1], k)

    blocks = max(1, -(-wanted.count() // block_rows))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    path, searched = scratch_dir(spark, "neighbours"), False
    for b in range(blocks):
        block = wanted.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).toArrow().combine_chunks()
        if not len(block):
            continue
        ids, points = _matrix(block.to_batches()[0], dims)
        shipped = spark.sparkContext.broadcast((ids, points, codes.encode(points)))
        ranked = _search_block(rows, shipped, codes, k, dims).withColumn("rank", F.row_number().over(order))
        ranked.where(F.col("rank") <= k).write.mode("append").parquet(path)
        shipped.destroy()
        searched = True
    return spark.read.parquet(path).select(*result.columns) if searched else result


def _search_block(rows: DataFrame, shipped: Broadcast, codes: BinaryCodes, k: int, dims: int) -> DataFrame:
    """The k best rows of each task for every query of one block: its ids, vectors and codes."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, points, packed = shipped.value
        best = [(np.empty(0), np.empty(0, np.int64))] * len(ids)
        for batch in batches:
            if not batch.num_rows:
                continue
            own_ids, own = _matrix(batch, dims)
            index = MultiIndex(codes.encode(own))
            for q, (query, point, code) in enumerate(zip(ids, points, packed)):
                near = index.within(code, codes.radius)
                if len(near) <= k:  # too few within the radius: all rows of the batch are candidates
                    near = np.arange(len(own))
                near = near[own_ids[near] != query]
                distance = np.concatenate([best[q][0], np.sqrt(((own[near] - point) ** 2).sum(1))])
                owner = np.concatenate([best[q][1], own_ids[near]])
                if len(owner) > k:
                    close = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
                    close = close[np.lexsort((owner[close], distance[close]))[:k]]
                    distance, owner = distance[close], owner[close]
                best[q] = distance, owner
        for start in range(0, len(ids), 1024):
            part = best[start : start + 1024]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(ids[start : start + 1024], [len(o) for _, o in part]), pa.int64()),
                    pa.array(np.concatenate([o for _, o in part]), pa.int64()),
                    pa.array(np.concatenate([d for d, _ in part]), pa.float64()),
                ],
                ["query_id", "vec_id", "score"],
            )

    return rows.mapInArrow(search, "query_id long, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
