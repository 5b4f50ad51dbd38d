"""Fingerprints of documents as multisets of paragraphs.

Each paragraph hashes to a wide vector, and a document's fingerprint is the sum of the vectors of
its paragraphs, every component modulo a power of two. So the order of paragraphs does not
matter, and a paragraph is inserted or deleted by adding or subtracting its vector.

A vector has two parts. Eight components modulo 2**64 hold a digest of the paragraph; equal sums
mean equal multisets of paragraphs. 128 components modulo 2**32 hold its word triples, each
adding +1 or -1 to one component; the squared length of the difference of two such sums
estimates how many triples the documents do not share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migrakit.llm.common import read_documents, utf8
from migrakit.llm.ordering import range_of, range_starts, sort_key

_DIGEST, _SKETCH = 8, 128
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class Fingerprint:
    """The sum of the vectors of some paragraphs."""

    def __init__(self, digest: np.ndarray | None = None, sketch: np.ndarray | None = None):
        self.digest = np.zeros(_DIGEST, np.uint64) if digest is None else digest
        self.sketch = np.zeros(_SKETCH, np.uint32) if sketch is None else sketch

    @classmethod
    def of(cls, paragraphs: Iterable[str]) -> Fingerprint:
        """Fingerprint of the paragraphs; no paragraphs give the zero vector."""
        encoded = [p.encode() for p in paragraphs]
        if not encoded:
            return cls()
        digests = np.frombuffer(b"".join([blake2b(p).digest() for p in encoded]), "<u8")
        words: list[int] = []
        for paragraph in encoded:
            words += map(crc32, paragraph.split())
            words += (0, 0)  # triples do not reach into the next paragraph
        hashed = np.array(words, np.uint64)
        triples = hashed[:-2] * _MIX[0] + hashed[1:-1] * _MIX[1] + hashed[2:] * _MIX[2]
        triples = triples[hashed[:-2] > 0]
        triples = (triples ^ (triples >> np.uint64(29))) * _MIX[1]
        place = (triples >> np.uint64(56)).astype(np.intp)  # 7 bits of component, 1 of sign
        counts = np.bincount(place, minlength=2 * _SKETCH)
        sketch = (counts[:_SKETCH] - counts[_SKETCH:]).astype(np.uint32)
        return cls(digests.reshape(-1, _DIGEST).sum(0, dtype=np.uint64), sketch)

    @classmethod
    def parse(cls, text: str) -> Fingerprint:
        data = bytes.fromhex(text)
        return cls(np.frombuffer(data[: 8 * _DIGEST], "<u8"), np.frombuffer(data[8 * _DIGEST :], "<u4"))

    def __str__(self) -> str:
        return self.digest.astype("<u8").tobytes().hex() + self.sketch.astype("<u4").tobytes().hex()

    def __add__(self, other: Fingerprint) -> Fingerprint:
        """Insert the other's paragraphs."""
        return Fingerprint(self.digest + other.digest, self.sketch + other.sketch)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        """Delete the other's paragraphs."""
        return Fingerprint(self.digest - other.digest, self.sketch - other.sketch)

    def likeness(self, other: Fingerprint) -> float:
        """About the share of word triples in common: 1 for equal fingerprints, near 0 for unrelated texts."""
        if np.array_equal(self.digest, other.digest):
            return 1.0
        square = lambda x: float((x.astype(np.int32).astype(np.float64) ** 2).sum())
        total = square(self.sketch) + square(other.sketch)
        return min(1.0, max(0.0, 1 - square(self.sketch - other.sketch) / total)) if total else 0.0


def fingerprint(text: str) -> Fingerprint:
    """Fingerprint of a text whose paragraphs end at line breaks."""
    return Fingerprint.of(text.split("\n"))


_EDITED_DDL = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
_TYPES = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
_EDITED = pa.schema([(name, _TYPES[kind]) for name, kind in map(str.split, _EDITED_DDL.split(","))])


def _compared(doc_id: int, text: str, own: Fingerprint, next_text: str, next_own: Fingerprint) -> dict:
    """A document beside the next one, and beside its own text half replaced by that."""
    half = len(text) // 2
    edited_text = text[: len(text) - half] + next_text[:half]
    edited = fingerprint(edited_text)
    return {
        "doc_id": doc_id,
        "n_chars": len(text),
        "edited_sha256": sha256(edited_text.encode()).hexdigest(),
        "fingerprint": str(own),
        "edited_fingerprint": str(edited),
        "near_edited": own.likeness(edited),
        "near_next": own.likeness(next_own),
    }


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the one behind it and with a text half made of that."""
    last = None
    for batch in batches:
        rows = []
        for guest, doc_id, raw in zip(*(c.to_pylist() for c in batch.columns)):
            if last and last[0]:
                break
            text = raw.decode("utf-8", "replace")
            own = fingerprint(text)
            if last:
                rows.append(_compared(*last[1:], text, own))
            last = guest, doc_id, text, own
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _EDITED)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, and how near it is to the next one and to an edited text.

    The edited text replaces the last half of the code points by the first as many of the next
    document, in order of doc_id (then text); the last document is followed by the first, a
    single one by itself. One row per input row; NULL texts count as empty, and rows without
    doc_id come last.
    """
    key = sort_key("doc_id")
    starts = range_starts(docs, key)
    if not starts:
        return docs.sparkSession.createDataFrame([], _EDITED_DDL)
    # The first document of each range also goes, as a guest, behind the rows of the range before.
    home = F.struct("range.place", F.lit(False).alias("guest"))
    before = F.struct(F.pmod(F.col("range.place") - 1, F.lit(len(starts))).alias("place"), F.lit(True).alias("guest"))
    spread = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"), key.alias("key"))
        .withColumn("range", range_of(F.col("key"), starts))
        .withColumn("at", F.explode(F.when(F.col("range.first"), F.array(home, before)).otherwise(F.array(home))))
        .select("at.place", "at.guest", "key", "doc_id", "text")
        .repartitionById(len(starts), F.col("place"))
        .sortWithinPartitions("place", "guest", "key", "text")
    )
    return spread.select("guest", "doc_id", "text").mapInArrow(_with_next, _EDITED_DDL)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to edited texts."""
    return compare_with_next(read_documents(spark, data_dir))
