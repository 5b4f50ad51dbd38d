"""Count the tokens of documents with a SentencePiece model, splitting very long ones.

A long text is encoded in overlapping chunks, with the offsets of the pieces. Neighbouring chunks
are spliced at a boundary that both have and that any encoding must have: before a space that
follows another character, given that no piece of the vocabulary holds a space behind such a
character. If an overlap has no such place, it is widened, to the whole text in the end.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from migrakit.llm.common import read_documents, tokenizer_file, utf8

_SPACE_MARK = "▁"
_MARK_BYTES = _SPACE_MARK.encode()


class TokenCounter:
    """Counts tokens as the library does for a whole text, without begin, end or special tokens."""

    def __init__(self, model: bytes, chunk: int = 16_384, overlap: int = 256):
        self.model = SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        keeps_text = self.model.normalize("a  ﬁ é ") in ("a  ﬁ é ", "▁a▁▁ﬁ▁é▁")
        self.splits = keeps_text and not any(_SPACE_MARK in p.lstrip(_SPACE_MARK) for p in pieces)

    def count(self, texts: list[bytes]) -> list[int]:
        """Tokens of each text."""
        long = {i for i, t in enumerate(texts) if len(t) > 2 * self.chunk and self.splits}
        rest = [t.decode("utf-8", "replace") for i, t in enumerate(texts) if i not in long]
        short = iter(self.model.encode(rest, num_threads=1))
        return [self.count_long(t) if i in long else len(next(short)) for i, t in enumerate(texts)]

    def count_long(self, text: bytes) -> int:
        """Tokens of a text, encoded chunk by chunk."""
        text = text.decode("utf-8", "replace").encode()
        total = start = kept_from = 0
        end, overlap = self._cut(text, self.chunk), self.overlap
        pieces = self._pieces(text, start, end)
        while end < len(text):
            after = self._cut(text, end - overlap)
            if after > start:
                after_end = self._cut(text, after + self.chunk + overlap)
                following = self._pieces(text, after, after_end)
                splice = self._splice(text, pieces, following, max(after, kept_from))
                if splice:
                    total += sum(kept_from <= at < splice for at in pieces)
                    start, end, pieces, kept_from, overlap = after, after_end, following, splice, self.overlap
                    continue
            else:  # the overlap has outgrown the chunk: lengthen the chunk
                end = self._cut(text, end + overlap)
                pieces = self._pieces(text, start, end)
            overlap *= 4
        return total + sum(at >= kept_from for at in pieces)

    @staticmethod
    def _cut(text: bytes, at: int) -> int:
        """The place itself, or the start of the character that it would cut."""
        at = min(max(at, 0), len(text))
        while 0 < at < len(text) and text[at] & 0xC0 == 0x80:
            at -= 1
        return at

    def _pieces(self, text: bytes, start: int, end: int) -> list[int]:
        """The byte of the text at which each piece of the chunk starts."""
        encoded = self.model.encode(text[start:end].decode("utf-8", "replace"), return_type="proto")
        return [start + p.begin for p in encoded.pieces]

    @staticmethod
    def _splice(text: bytes, before: list[int], after: list[int], low: int) -> int | None:
        """The first place behind ``low`` that starts a piece in both chunks and follows a word."""
        known = set(before)
        for at in after:
            if at > before[-1]:
                return None
            if at > low and at in known and text[at] == 0x20 and text[at - 1] != 0x20 and text[at - 3 : at] != _MARK_BYTES:
                return at
        return None


@lru_cache(maxsize=2)
def _counter(model: bytes) -> TokenCounter:
    """The counter that a Python worker keeps from task to task."""
    return TokenCounter(model)


def token_count(text: str | Column, model: bytes) -> Column:
    """Number of tokens of a text; 0 for NULL and empty texts."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(model).count(texts.to_pylist()), pa.int64())

    return count(utf8(text))


def document_token_counts(
    spark: SparkSession, data_dir: str, model_file: str = "piece_bpe_32k.model", limit: int = 4096
) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than ``limit``."""
    n_tokens = token_count("text", tokenizer_file(model_file))
    counted = read_documents(spark, data_dir).select("doc_id", F.length(utf8("text")).cast("long").alias("n_bytes"), n_tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
