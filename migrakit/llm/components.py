"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migrakit.session import ensure_checkpoint_dir


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours to its smallest one: the larger neighbours, or the smaller and itself."""
    both = links.union(links.select("b", "a")) if large else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node that has links to the smallest node it can reach: (node, root).

    ``links`` has two columns of integers, in any order and number of repeats. Neighbours are
    gathered around their smallest node by turns from above and from below until the links form
    stars; the number of turns grows with the logarithm of the longest path. Each turn is
    checkpointed to the shared folder. No links give no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    # Every link leads from the larger node to the smaller.
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    before = None
    while True:
        links = _stars(_stars(links, large=True), large=False).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()
            )
        before = state
