"""Clusters of vectors around centroids, in whole numbers and with Spark's own functions only.

Every component becomes a whole number first, so distances and centroids are exact and equal
whatever the order in which Spark adds them up. The squared distance to a centroid is
``|v|^2 - 2 v*c + |c|^2``; only the product in the middle is worked out per vector and centroid.
The driver holds nothing but the centroids.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from migrakit.session import ensure_checkpoint_dir

# Up to this size of the components, squared distances of 64 of them fit a 64-bit integer.
LARGEST = 2**27


def whole_numbers(vector: str, scale: int) -> Column:
    """The components times ``scale``, rounded down; stops with an error beyond ``LARGEST``."""

    def whole(x: Column) -> Column:
        scaled = F.floor(x.cast("double") * scale)
        return F.when(F.abs(scaled) < LARGEST, scaled).otherwise(F.raise_error(F.lit("vector component too large")))

    return F.transform(vector, whole)


def _product(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)


def _literal(numbers: list[int]) -> Column:
    """An array literal; as one text it is built much faster than number by number."""
    return F.expr(f"array({', '.join(f'{x}L' for x in numbers)})")


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """Struct of the squared distance to the nearest centroid, less ``|v|^2``, and its number."""
    return F.array_min(
        F.array(
            *[
                F.struct(
                    (F.lit(sum(x * x for x in c)) - 2 * _product(vector, _literal(c))).alias("distance"),
                    F.lit(number).alias("cluster"),
                )
                for number, c in enumerate(centroids)
            ]
        )
    )


def centroid_clusters(
    vectors: DataFrame,
    *,
    dimensions: int = 64,
    clusters: int = 40,
    rounds: int = 5,
    scale: int = 256,
    seed: int = 2,
) -> DataFrame:
    """The cluster of every vector of ``embedding`` with exactly ``dimensions`` finite components.

    Other vectors take no part. The first centroids are the vectors whose ``seed:vec_id`` has the
    smallest SHA-256 (rows that share it: the smaller vector first). Each round moves a centroid to
    the rounded-down mean of its vectors; one without vectors stays. Ties go to the smaller number.
    Fewer vectors than ``clusters`` make as many clusters; none give no rows. Repeated rows each
    count, and a NULL vec_id is hashed as an empty text.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.where((F.size("embedding") == dimensions) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole_numbers("embedding", scale).alias("vector")
    )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = [list(r["vector"]) for r in kept.orderBy(digest, "vector").limit(clusters).collect()]
    if not centroids:
        return spark.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    for _ in range(rounds):
        sums = [F.sum(F.col("vector")[i]) for i in range(dimensions)]
        moved = kept.groupBy(nearest(F.col("vector"), centroids)["cluster"].alias("cluster")).agg(F.count(F.lit(1)), *sums)
        for number, count, *totals in moved.collect():
            centroids[number] = [total // count for total in totals]

    found = kept.select("vec_id", _product(F.col("vector"), F.col("vector")).alias("norm"), nearest(F.col("vector"), centroids).alias("near"))
    ensure_checkpoint_dir(spark)
    assigned = found.select(
        "vec_id", "near.cluster", (F.col("norm") + F.col("near.distance")).alias("distance")
    ).checkpoint()
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per cluster
    digests = {n: hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest() for n in inertia}
    per_cluster = spark.createDataFrame(
        [(n, within, sum(inertia.values()), digests[n]) for n, within in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(per_cluster), "cluster").select("vec_id", "cluster", "distance", *per_cluster.columns[1:])


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of all embeddings."""
    return centroid_clusters(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
