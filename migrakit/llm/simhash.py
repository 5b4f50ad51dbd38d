"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Of 64 bits cut into three segments, up to four differing bits leave one segment with at most one.
So each fingerprint is indexed under the variants of its segments that leave out one bit: two
fingerprints that near share a variant. An equality join on the variants finds the candidates,
and their whole fingerprints decide.

Equal fingerprints are one node from the start. Under each variant the fingerprint with the most
documents is the hub: those near it are linked to it alone, and only the others are compared
with all. That keeps every group connected without listing all pairs of a large one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from migrakit.llm.common import giving_back_memory, read_documents, utf8
from migrakit.llm.components import connected_components
from migrakit.session import ensure_checkpoint_dir

_HASHES_AT_ONCE = 1 << 16


def simhash_of(text: bytes, shingle_words: int = 4) -> int:
    """Fingerprint of a text: the bits set in over half the hashes of its word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    ends = ends[shingle_words - 1 :] if len(words) >= shingle_words else ends[-1:]
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[i : i + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: str | Column, shingle_words: int = 4) -> Column:
    """The 64 bits of a text's fingerprint as a long.

    A-Z count as lower case, and words end at ASCII white space. A text of fewer words than a
    shingle is one shingle; NULL and texts without words have fingerprint 0.
    """

    @F.arrow_udf("long")
    @giving_back_memory
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array((simhash_of(t.as_py(), shingle_words) for t in texts), pa.int64())

    return compute(utf8(text))


@dataclass(frozen=True)
class _Cut:
    """Segments of a fingerprint such that one has at most one of ``distance`` differing bits."""

    distance: int

    def bounds(self) -> list[tuple[int, int]]:
        segments = self.distance // 2 + 1
        cuts = [64 * i // segments for i in range(segments + 1)]
        return list(zip(cuts, cuts[1:]))

    def variants(self, bits: str) -> Column:
        """One key per bit of the fingerprint: the bit's place, and its segment without it."""
        keys = []
        for low, high in self.bounds():
            for place in range(low, high):
                mask = ((1 << high) - (1 << low)) & ~(1 << place)
                signed = mask - (1 << 64) if mask >> 63 else mask
                keys.append(F.struct(F.lit(place).alias("place"), F.col(bits).bitwiseAND(F.lit(signed)).alias("rest")))
        return F.array(*keys)


    def first_shared(self, differing: Column) -> Column:
        """Whether ``place`` is the first variant shared by two fingerprints with these differing bits."""
        first, lower = F.lit(False), F.lit(True)
        for low, high in self.bounds():
            mask = (1 << high) - (1 << low)
            inside = differing.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))
            # Equal segments share all their variants, others that of the one differing bit.
            here = F.col("place").between(low, high - 1) & ((inside != 0) | (F.col("place") == low))
            first = first | (lower & here)
            lower = lower & (F.bit_count(inside) > 1)
        return first


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits, directly or by others.

    ``prints`` has distinct ``bits`` and the number of documents ``n`` with them.
    """
    cut = _Cut(distance)
    indexed = prints.select("bits", "n", F.explode(cut.variants("bits")).alias("variant"))
    most_documents = Window.partitionBy("place", "rest").orderBy(F.desc("n"), "bits")
    indexed = indexed.select("bits", "n", "variant.place", "variant.rest").withColumn(
        "hub", F.first("bits").over(most_documents)
    )
    to_hub = F.bit_count(F.col("bits").bitwiseXOR(F.col("hub")))
    linked = indexed.where((F.col("bits") != F.col("hub")) & (to_hub <= distance)).select("bits", "hub")
    far = indexed.where(to_hub > distance).select("place", "rest", F.col("bits").alias("other"))
    differing = F.col("bits").bitwiseXOR(F.col("other"))
    once = (to_hub <= distance) | (F.col("bits") < F.col("other"))
    near = (F.bit_count(differing) <= distance) & (differing != 0) & once & cut.first_shared(differing)
    beside = far.join(indexed, ["place", "rest"]).where(near).select("other", "bits")
    return linked.union(beside).toDF("a", "b")


def near_groups(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> tuple[DataFrame, DataFrame]:
    """Fingerprints of all documents, and the group of each distinct fingerprint.

    The first table has doc_id and ``bits`` for every row; the second ``bits``, the ``root`` that
    names its group and ``first``, the smallest doc_id of those ``bits`` (NULL without any).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = docs.select("doc_id", simhash("text", shingle_words).alias("bits")).checkpoint()
    prints = hashed.groupBy("bits").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    roots = connected_components(near_links(prints.select("bits", "n"), distance)).withColumnRenamed("node", "bits")
    return hashed, prints.join(roots, "bits", "left").select("bits", F.coalesce("root", "bits").alias("root"), "first")


def group_near_copies(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """The group of near copies of each document: doc_id, fingerprint, component_id.

    Documents are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest doc_id that links lead to. One row per input row. Texts
    without words are equal to each other.
    """
    hashed, groups = near_groups(docs, shingle_words, distance)
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    members = groups.join(smallest, "root").select("bits", "component_id")
    printed = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return hashed.join(members, "bits").select("doc_id", printed, "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest doc_id; columns unchanged."""
    _, groups = near_groups(docs, shingle_words, distance)
    order = F.struct(F.col("first").isNull(), F.col("first"), F.col("bits"))
    kept = groups.groupBy("root").agg(F.min_by(F.struct("bits", "first"), order).alias("kept")).select(
        F.col("kept.bits").alias("__bits"), F.col("kept.first").alias("__first")
    )
    hashed = docs.withColumn("__bits", simhash("text", shingle_words))
    chosen = hashed.join(kept, "__bits").where(F.col("doc_id").eqNullSafe(F.col("__first")))
    return chosen.dropDuplicates(["__bits"]).select(*[F.col(f"`{c}`") for c in docs.columns])


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return group_near_copies(read_documents(spark, data_dir))
