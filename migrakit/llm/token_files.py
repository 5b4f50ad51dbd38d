"""Write the token ids of a corpus in order to packed files, and read them back.

Ids are packed in blocks by patched frames of reference: a block stores its smallest id, the
differences from it in as many bits as most of them need, and the few larger ones as exceptions.
Each row of the files is a chunk of consecutive documents: their blocks, where each block starts,
and where each document ends. Spark's Parquet writer holds the rows, so the files commit whole,
survive lost executors and can lie on any storage that Spark reads.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from migrakit.llm.common import read_documents, tokenizer_file, utf8
from migrakit.llm.ordering import range_of, range_starts, sort_key
from migrakit.session import scratch_dir

BLOCK_IDS = 1024
CHUNK_IDS = 1 << 16
_HEADER = struct.Struct("<IHHB")  # smallest id, ids, exceptions, bits of a difference

# Distinct parts of words that a Python worker remembers, and bytes of text encoded at once.
_REMEMBERED = 500_000
_AT_ONCE = 4_000_000

# Words of Western European letters and printable ASCII, without the marks that open special tokens and
# contractions; their parts; and the parts that are only letters or digits, or only other marks.
_PLAIN = "^[!-&(-;=-~À-ÖØ-öø-ÿ]+$"
_PARTS = "([a-zÀ-ÖØ-öø-ÿ]+|[0-9]|[^a-z0-9À-ÖØ-öø-ÿ]+)"
_PART = re.compile("[a-zÀ-ÖØ-öø-ÿ]+|[0-9]|[!-&(-/:;=-@[-`{-~]+")

# The printable character that byte-level tokenizers write for each byte.
_BYTES = {b: chr(b) for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
_BYTES |= {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - _BYTES.keys()))}


def pack_block(ids: np.ndarray, covered: float = 0.98) -> bytes:
    """Pack up to 65,535 ids; the width holds the share ``covered`` of the differences."""
    least = int(ids.min())
    over = ids.astype(np.int64) - least
    width = int(np.quantile(over, covered, method="higher")).bit_length()
    exceptions = np.flatnonzero(over >> width)
    bits = (over[:, None] >> np.arange(width)).astype(np.uint8) & 1
    return b"".join(
        [
            _HEADER.pack(least, len(ids), len(exceptions), width),
            np.packbits(bits, bitorder="little").tobytes(),
            exceptions.astype("<u2").tobytes(),
            over[exceptions].astype("<u4").tobytes(),
        ]
    )


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that starts at this byte."""
    least, n, n_exceptions, width = _HEADER.unpack_from(data, start)
    start += _HEADER.size
    size = (n * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, start), count=n * width, bitorder="little")
    over = bits.reshape(n, width) @ (1 << np.arange(width, dtype=np.int64))
    start += size
    places = np.frombuffer(data, "<u2", n_exceptions, start)
    over[places] = np.frombuffer(data, "<u4", n_exceptions, start + 2 * n_exceptions)
    return (over + least).astype("<u4")


def pack(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """Blocks of the ids one behind the other, and the byte at which each starts."""
    blocks = [pack_block(ids[i : i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
    return b"".join(blocks), [0, *np.cumsum([len(b) for b in blocks[:-1]]).tolist()] if blocks else []


def unpack(data: bytes, block_starts: list[int], first: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from ``first`` up to ``end``, reading only the blocks that hold them."""
    low = first // BLOCK_IDS
    high = len(block_starts) if end is None else -(-end // BLOCK_IDS)
    blocks = [unpack_block(data, start) for start in block_starts[low:high]]
    ids = np.concatenate(blocks) if blocks else np.empty(0, "<u4")
    return ids[first - low * BLOCK_IDS : None if end is None else end - low * BLOCK_IDS]


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, each distinct part of their words once.

    Such a tokenizer never joins what white space parts, so a text's ids are those of its words.
    Arrow cuts the texts, finds what is distinct and puts the ids together.
    """

    def __init__(self, tokenizer: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.known: dict[bytes, bytes] = {}
        # Whether the tokenizer ignores case and cuts plain words as _PARTS does, so that their parts
        # can go to its model as they are.
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.plain = bool(normalizer and cutter) and (
            normalizer.normalize_str("Ab12,.CÀ!") == "ab12,.cà!"
            and [part for part, _ in cutter.pre_tokenize_str("ab12,.cà!")] == ["ab", "1", "2", ",.", "cÃł", "!"]
        )

    def _cut(self, words: pa.Array) -> pa.Array:
        """The parts of each word that can be encoded by themselves."""
        if self.plain:
            parts = pc.replace_substring_regex(pc.ascii_lower(words), _PARTS, r"\1 ")
            words = pc.if_else(pc.match_substring_regex(words, _PLAIN), parts, words)
        return pc.ascii_split_whitespace(words)

    def _ids(self, parts: list[bytes]) -> Iterator[bytes]:
        """Ids of distinct parts."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        rest = []
        for part in parts:
            if part not in self.known:
                text = part.decode("utf-8", "replace")
                if self.plain and _PART.fullmatch(text):
                    letters = text if text.isascii() else text.lower().encode().decode("latin-1").translate(_BYTES)
                    self.known[part] = array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()
                else:
                    rest.append((part, text))
        encoded = self.tokenizer.encode_batch_fast([text for _, text in rest], add_special_tokens=False)
        self.known.update((part, array("I", e.ids).tobytes()) for (part, _), e in zip(rest, encoded))
        return map(self.known.__getitem__, parts)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each text."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).view(pa.large_string()))
        words = split.values.dictionary_encode()
        cut = self._cut(words.dictionary)
        parts = cut.values.dictionary_encode()
        ids = pa.array(self._ids(parts.dictionary.cast(pa.large_binary()).to_pylist()), pa.large_binary())
        ids, ends = _joined(ids.take(parts.indices), cut.offsets)
        ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cut), [None, pa.py_buffer(ends), ids])
        ids, ends = _joined(ids.take(words.indices), split.offsets)
        return np.split(np.frombuffer(ids, "<u4", ends[-1] // 4), ends[1:-1] // 4) if texts else []


def _joined(values: pa.Array, offsets: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """The bytes of all values one behind the other, and where those of each list with these offsets end."""
    _, ends, data = values.buffers()
    return data or pa.py_buffer(b""), np.frombuffer(ends, np.int64, len(values) + 1)[offsets.to_numpy()]


@lru_cache(maxsize=2)
def _encoder(tokenizer: bytes) -> WordEncoder:
    """The encoder that a Python worker keeps from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return WordEncoder(tokenizer)


_CHUNK = pa.schema(
    [
        ("place", pa.int32()),
        ("first_id", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_ends", pa.list_(pa.int64())),
        ("block_starts", pa.list_(pa.int64())),
        ("blocks", pa.binary()),
    ]
)
_CHUNK_DDL = (
    "place int, first_id long, doc_ids array<long>, doc_ends array<long>, block_starts array<long>, blocks binary"
)


def write_token_files(docs: DataFrame, path: str, tokenizer: bytes, end_id: int = 1) -> None:
    """Encode all texts and write their ids, each document's followed by ``end_id``.

    Files, and rows in them, follow doc_id, then text; rows without doc_id come last. NULL and
    empty texts have only the end id. No documents give files without rows. ``path`` must not
    exist yet.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, written, size, place = _encoder(tokenizer), 0, 0, None
        doc_ids: list[int | None] = []
        parts: list[np.ndarray] = []

        def chunk() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            data, block_starts = pack(ids)
            row = {
                "place": place, "first_id": written, "doc_ids": doc_ids,
                "doc_ends": np.cumsum([len(p) for p in parts]), "block_starts": block_starts, "blocks": data,
            }
            return pa.RecordBatch.from_pylist([row], _CHUNK)

        for batch in batches:
            group = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64) // _AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                place = part.column("place")[0].as_py()
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text").to_pylist())):
                    doc_ids.append(doc_id)
                    parts.append(np.append(ids, np.uint32(end_id)))
                    size += len(parts[-1])
                    if size >= CHUNK_IDS:
                        yield chunk()
                        written, size, doc_ids, parts = written + size, 0, [], []
        if parts:
            yield chunk()

    key = sort_key("doc_id")
    starts = range_starts(docs, key)
    if not starts:
        docs.sparkSession.createDataFrame([], _CHUNK_DDL).write.parquet(path)
        return
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"), key.alias("key"))
    ordered = (
        rows.withColumn("place", range_of(F.col("key"), starts)["place"])
        .repartitionById(len(starts), F.col("place"))
        .sortWithinPartitions("key", "text")
    )
    ordered.select("place", "doc_id", "text").mapInArrow(chunks, _CHUNK_DDL).write.parquet(path)


_READ_DDL = "place int, doc_id long, first_id long, ids binary"
_READ = pa.schema([("place", pa.int32()), ("doc_id", pa.int64()), ("first_id", pa.int64()), ("ids", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ids back: doc_id, start and ids, little-endian unsigned 32-bit integers.

    ``start`` is the number of ids of all documents before this one.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = unpack(row["blocks"], row["block_starts"])
                ends = row["doc_ends"]
                first = [0, *ends[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["place"]] * len(ends), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array([row["first_id"] + a for a in first], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
                    ],
                    schema=_READ,
                )

    chunks = spark.read.schema(_CHUNK_DDL).parquet(path)
    size = F.max(F.col("first_id") + F.element_at("doc_ends", -1))
    sizes = sorted(tuple(r) for r in chunks.groupBy("place").agg(size).collect())  # a row for each file
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    offsets = spark.createDataFrame([(p, b) for (p, _), b in zip(sizes, before)], "place int, before long")
    read = chunks.mapInArrow(documents, _READ_DDL).join(F.broadcast(offsets), "place")
    return read.select("doc_id", (F.col("before") + F.col("first_id")).alias("start"), "ids")


def packed_token_ids(
    spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json", end_id: int = 1
) -> DataFrame:
    """Place, number and checksum of every document's ids, read from files written for it."""
    path = scratch_dir(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), path, tokenizer_file(tokenizer), end_id)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
