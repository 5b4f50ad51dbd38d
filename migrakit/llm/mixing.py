"""Mix the sources of a corpus to target weights by repeating or thinning their documents.

The words of each source are summed and its repetition rate derived from its target. Every
document is taken floor(rate) times, and once more with a probability equal to the fraction of
the rate, drawn from a hash of the document. Several hash seeds are tried for each source in the
same pass over the sizes, and the one whose draw comes nearest to the target is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from migrakit.llm.common import read_documents
from migrakit.operators.ids import assign_ids
from migrakit.operators.joins import skew_join, within_rows

_SEEDS = 32
_MAX_BROADCAST_SOURCES = 100_000


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _source_key() -> Column:
    """A source as a join key that is never NULL."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def _draw(seed: Column | int) -> Column:
    """A number in [0, 1) that depends on the document and the seed alone."""
    mixed = F.xxhash64("draw_key", seed if isinstance(seed, Column) else F.lit(seed))
    return F.shiftrightunsigned(mixed, 11) / F.lit(float(2**53))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: source, key, source_size, target.

    ``weights`` go to the sources in code-point order, NULL last, over and over. Together the
    sources give ``share`` times all words, by weight; none gives more than ``most`` times its
    own, and what it can't give is shared among the others by weight.
    """
    if not share <= most:
        raise ValueError("the sources can't give more than `most` times all their words")
    ranked = assign_ids(sizes, [F.col("source").asc_nulls_last()], 0, "place", partitions=8)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int") + 1)
    ranked = ranked.withColumn("weight", weight)
    limit = F.lit(float(most)) * F.col("source_size")
    total = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    # Words per unit of weight: raised until no further source reaches its limit.
    level, full = 0.0, -1
    while True:
        at_limit = F.col("weight") * level >= limit
        given, open_weight, now_full = ranked.agg(
            F.sum(F.when(at_limit, limit)), F.sum(F.when(~at_limit, F.col("weight"))), F.count(F.when(at_limit, 1))
        ).first()
        if now_full == full or not open_weight:
            break
        level, full = (total - (given or 0.0)) / open_weight, now_full
    target = F.least(F.col("weight") * level, limit) if total else F.lit(0.0)
    return ranked.select("source", "key", "source_size", target.cast("double").alias("target"))


def mixing_rates(docs: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source: key, source_size, target, whole copies, fraction and seed of the draw."""
    draw_key = F.xxhash64("doc_id", "text").alias("draw_key")
    sized = docs.select("source", _source_key().alias("key"), word_count("text").alias("size"), draw_key)
    sizes = sized.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = targets.withColumn("copies", F.floor(rate)).withColumn("fraction", rate - F.floor(rate))
    drawn = _join_sources(sized, rates.select("key", "copies", "fraction"))
    taken = [
        F.sum(F.when(_draw(seed) < F.col("fraction"), F.col("size")).otherwise(F.lit(0))).alias(f"taken{seed}")
        for seed in range(_SEEDS)
    ]
    missing = F.col("target") - F.col("copies") * F.col("source_size")
    misses = F.array(*[F.struct(F.abs(F.col(f"taken{s}") - missing).alias("off"), F.lit(s).alias("seed")) for s in range(_SEEDS)])
    best = drawn.groupBy("key").agg(*taken)
    return rates.join(best, "key").select(
        "key", "source_size", "target", "copies", "fraction", F.array_min(misses)["seed"].alias("seed")
    )


def _join_sources(docs: DataFrame, by_source: DataFrame) -> DataFrame:
    """Join rows to what is known of their source: by broadcast up to a number of sources."""
    if within_rows(by_source, _MAX_BROADCAST_SOURCES):
        return docs.join(F.broadcast(by_source), "key")
    renamed = by_source.withColumnRenamed("key", "source_key")
    return skew_join(docs, renamed, "key", "source_key", salt_by=["draw_key"]).drop("source_key")


def take_by_source(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, into: str = "mix"
) -> DataFrame:
    """Add to each document its source's ``source_size`` and ``target``, and the ``times`` it is taken.

    The three columns stand in one struct column ``into``; the others stay as they are. The same
    input gives the same draw again. Rows without text have size 0; NULL is a source of its own;
    equal rows share their draw.
    """
    rates = mixing_rates(docs, weights, share, most)
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own")
    keyed = docs.select(own, _source_key().alias("key"), F.xxhash64("doc_id", "text").alias("draw_key"))
    more = F.when(_draw(F.col("seed")) < F.col("fraction"), 1).otherwise(0)
    mix = F.struct("source_size", "target", (F.col("copies") + more).cast("int").alias("times")).alias(into)
    return _join_sources(keyed, rates).select("own.*", mix)


def repeat_by_source(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns."""
    taken = take_by_source(docs, into="__mix")
    own = [F.col(f"`{c}`") for c in docs.columns]
    copies = taken.select(*own, F.explode(F.array_repeat(F.lit(0), F.col("__mix.times"))).alias("__copy"))
    return copies.drop("__copy")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    mixed = take_by_source(read_documents(spark, data_dir).select("doc_id", "text", "source"))
    taken = mixed.select("doc_id", word_count("text").alias("size"), "mix.*")
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
