"""Byte-level BPE encoding and decoding by replaying the merges over many words at once.

A text is cut into words by the tokenizer's split pattern, and each distinct word of a batch is
encoded once. The words lie in one array of tokens, beside the rank of the merge that each adjacent
pair allows. Every step applies each word's next merge, in all words together, and looks up only
the pairs beside a merged one anew. Very long words take one step per merge; for them an index leads
from each merge to the places where it applies.
"""

from __future__ import annotations

import base64
import heapq
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from migrakit.llm.common import give_back_memory, read_documents, tokenizer_file, utf8

# The split pattern of the rank files.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# White space as the pattern's \s has it; Python's own \s also takes U+001C to U+001F.
_SPACE = "\t-\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
_SPLIT = regex.compile(PATTERN.replace(r"[^\s", f"[^{_SPACE}").replace(r"\s", f"[{_SPACE}]").replace(r"\S", f"[^{_SPACE}]"))
_GAP = re.compile(f"([{_SPACE}]{{2,}}|[{_SPACE.replace(' ', '')}])")

# More than any token id, to make one number of a pair of ids.
_PAIR = 1 << 24

# The rank of pairs that don't merge, bits for a place in an array of tokens, and bytes of a very long word.
_NO_MERGE = 1 << 30
_PLACE_BITS = 32
_LONG = 256

# Distinct text chunks that a Python worker remembers during a task, and characters encoded at once.
_REMEMBERED = 150_000
_AT_ONCE = 400_000


class MergeReplay:
    """Encodes words by a table from token bytes to ranks; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        merges = (
            number
            for piece, rank in ranks.items()
            for i in range(1, len(piece))
            if piece[:i] in ranks and piece[i:] in ranks
            for number in (ranks[piece[:i]] * _PAIR + ranks[piece[i:]], rank)
        )
        pairs, merged = np.fromiter(merges, np.int64).reshape(-1, 2).T
        order = np.argsort(pairs)
        self.pairs = pairs[order]  # left id * _PAIR + right id
        self.merged = np.append(merged[order], _NO_MERGE)

    @cached_property
    def pieces(self) -> dict[int, bytes]:
        """The bytes of each token; only decoding needs them."""
        return {rank: piece for piece, rank in self.ranks.items()}

    @cached_property
    def pair_ranks(self) -> dict[int, int]:
        """The rank of each pair's merge; only very long words need it as a dictionary."""
        return dict(zip(self.pairs.tolist(), self.merged.tolist()))

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, 32 bits each; a word that is a token itself is that token."""
        out = [self.ranks.get(w) for w in words]
        out = [b"" if i is None else i.to_bytes(4, "little") for i in out]
        rest = [i for i, ids in enumerate(out) if not ids and words[i]]
        short = [i for i in rest if len(words[i]) <= _LONG]
        for i, ids in zip(short, self._merge_short([words[i] for i in short])):
            out[i] = ids
        long = [i for i in rest if len(words[i]) > _LONG]
        data = np.frombuffer(b"".join(words[i] for i in long), np.uint8)
        ends = np.cumsum([len(words[i]) for i in long]).tolist()
        tokens = np.array(self._merge_long(data, ends), np.int64)
        for i, start, end in zip(long, [0, *ends], ends):
            ids = tokens[start:end]
            out[i] = ids[ids >= 0].astype("<u4").tobytes()
        return out

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge that each pair of tokens allows."""
        pairs = left * _PAIR + right
        place = np.searchsorted(self.pairs, pairs)
        place[self.pairs[np.minimum(place, len(self.pairs) - 1)] != pairs] = -1
        return self.merged[place]

    def _merge_short(self, words: list[bytes]) -> list[bytes]:
        """Ids of words after all merges, one merge of every word at a time."""
        out = [b""] * len(words)
        tokens = self.single[np.frombuffer(b"".join(words), np.uint8)]
        sizes, numbers = np.array([len(w) for w in words], np.int64), np.arange(len(words))
        word = np.repeat(numbers, sizes)
        ranks = np.full(len(tokens), _NO_MERGE)
        inside = np.flatnonzero(word[:-1] == word[1:])
        ranks[inside] = self._ranks_of(tokens[inside], tokens[inside + 1])
        while len(numbers):
            starts = np.cumsum(sizes) - sizes
            # The lowest rank of each word, and of equal ones the first.
            first = np.minimum.reduceat(ranks << _PLACE_BITS | np.arange(len(ranks)), starts)
            done = first >> _PLACE_BITS == _NO_MERGE
            if done.any():
                ids = tokens.astype("<u4").tobytes()
                for number, start, size in zip(numbers[done].tolist(), starts[done].tolist(), sizes[done].tolist()):
                    out[number] = ids[4 * start : 4 * (start + size)]
            at = first[~done] & ((1 << _PLACE_BITS) - 1)
            tokens[at] = ranks[at]
            left = np.repeat(~done, sizes)
            left[at + 1] = False
            numbers, sizes = numbers[~done], sizes[~done] - 1
            at = (np.cumsum(left) - 1)[at]
            tokens, ranks = tokens[left], ranks[left]
            ends = np.cumsum(sizes)
            ranks[at] = _NO_MERGE
            behind = at[at + 1 < ends]
            ranks[behind] = self._ranks_of(tokens[behind], tokens[behind + 1])
            ahead = at[at > ends - sizes]
            ranks[ahead - 1] = self._ranks_of(tokens[ahead - 1], tokens[ahead])
        return out

    def _merge_long(self, data: np.ndarray, ends: list[int]) -> list[int]:
        """Tokens after all merges; a place whose token went into the one before it holds -1."""
        if not len(data):
            return []
        tokens = self.single[data].tolist()
        after = np.arange(1, len(data) + 1)
        before = np.arange(-1, len(data) - 1)
        after[np.array(ends) - 1] = -1
        before[[0, *ends[:-1]]] = -1
        firsts = np.append(self._ranks_of(self.single[data[:-1]], self.single[data[1:]]), _NO_MERGE)
        firsts[(after < 0) | (firsts == _NO_MERGE)] = -1
        places = np.argsort(firsts, kind="stable")
        places = places[np.searchsorted(firsts[places], 0) :]
        found, starts = np.unique(firsts[places], return_index=True)
        index = dict(zip(found.tolist(), (p.tolist() for p in np.split(places, starts[1:]))))
        queue = list(index)
        heapq.heapify(queue)
        after, before = after.tolist(), before.tolist()
        ranks = self.pair_ranks
        while queue:
            rank = heapq.heappop(queue)
            held = 0
            for at in sorted(index.pop(rank, ())):
                if at < held:  # a merge of lower rank has come up in this word and goes first
                    index.setdefault(rank, []).append(at)
                    continue
                right = after[at]
                if tokens[at] < 0 or right < 0:
                    continue
                pair = tokens[at] * _PAIR + tokens[right]
                if ranks.get(pair) != rank:
                    continue
                tokens[at], tokens[right] = rank, -1
                beyond = after[at] = after[right]
                if beyond >= 0:
                    before[beyond] = at
                    pair = rank * _PAIR + tokens[beyond]
                    new = ranks.get(pair, -1)
                    if new >= 0:
                        if new not in index:
                            index[new] = []
                            heapq.heappush(queue, new)
                        index[new].append(at)
                        if new < rank:
                            held = ends[bisect_right(ends, at)]
                left = before[at]
                if left >= 0:
                    pair = tokens[left] * _PAIR + rank
                    new = ranks.get(pair, -1)
                    if new >= 0:
                        if new not in index:
                            index[new] = []
                            heapq.heappush(queue, new)
                        index[new].append(left)
                        if new < rank:
                            held = ends[bisect_right(ends, at)]
            if rank in index:
                heapq.heappush(queue, rank)
        return tokens


@lru_cache(maxsize=2)
def _merge_replay(rank_file: bytes) -> MergeReplay:
    """The tables that a Python worker keeps from task to task."""
    return MergeReplay({base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())})


class Encoder:
    """Encodes texts, remembering the chunks between single spaces seen before."""

    def __init__(self, rank_file: bytes):
        self.replay = _merge_replay(rank_file)
        self.known: dict[str, bytes] = {"": b""}
        self.known_spaced: dict[str, bytes] = {}

    def _chunks(self, text: str) -> list[tuple[bool, list[str]]]:
        """The text in pieces whose words the pattern never joins: (follows a space, chunks)."""
        parts = _GAP.split(text)
        chunks = []
        for i in range(0, len(parts), 2):
            first, *rest = parts[i].split(" ")
            gap = parts[i - 1] if i else ""
            if not parts[i]:
                chunks.append((False, [gap]))
            elif gap.endswith(" "):  # the last space of a gap belongs to the word behind it
                chunks.append((False, [gap[:-1]]))
                chunks.append((True, [first]))
            else:
                chunks.append((False, [gap[:-1], gap[-1:], first]))
            if rest:
                chunks.append((True, rest))
        return chunks

    def _learn(self, known: dict[str, bytes], prefix: str, new: set[str]) -> None:
        if len(known) > _REMEMBERED:
            known.clear()
            known[""] = self._ids([prefix])[0] if prefix else b""
        new = list(new - known.keys())
        known.update(zip(new, self._ids([prefix + chunk for chunk in new])))

    def _ids(self, chunks: list[str]) -> list[bytes]:
        words = [[w.encode() for w in _SPLIT.findall(chunk)] for chunk in chunks]
        distinct = list({w for ws in words for w in ws})
        ids = dict(zip(distinct, self.replay.encode(distinct)))
        return [b"".join([ids[w] for w in ws]) for ws in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self._chunks(t) for t in texts]
        self._learn(self.known, "", {c for cs in cut for spaced, part in cs if not spaced for c in part})
        self._learn(self.known_spaced, " ", {c for cs in cut for spaced, part in cs if spaced for c in part})
        tables = self.known, self.known_spaced
        return [b"".join([i for spaced, part in cs for i in map(tables[spaced].__getitem__, part)]) for cs in cut]

def encode_text(text: str | Column, rank_file: bytes) -> Column:
    """Token ids of a text, as a binary column of little-endian unsigned 32-bit integers.

    No special tokens: their strings are ordinary text. NULL and empty texts have no tokens.
    """

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(rank_file)  # what it remembers goes when the task ends
        for texts in batches:
            part, size = [], 0
            ids, ends = bytearray(), [0]  # the column's own layout, as ids often outweigh their texts
            for number, text in enumerate(texts, 1):
                part.append(text.as_py().decode("utf-8", "replace"))
                size += len(part[-1])
                if size >= _AT_ONCE or number == len(texts):
                    for found in encoder.encode(part):
                        ids += found
                        ends.append(len(ids))
                    part, size = [], 0
            buffers = [None, pa.py_buffer(np.array(ends, np.int32)), pa.py_buffer(ids)]
            yield pa.Array.from_buffers(pa.binary(), len(texts), buffers)
        del encoder
        give_back_memory()

    # Spark would run the encoder again for every use of its column if it could move it there.
    return encode.asNondeterministic()(utf8(text))


def decode_ids(ids: str | Column, rank_file: bytes) -> Column:
    """The UTF-8 bytes that the ids of ``encode_text`` stand for; NULL ids give no bytes."""

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        replay = _merge_replay(rank_file)
        return pa.array((replay.decode(i.as_py() or b"") for i in column), pa.binary())

    return decode(F.col(ids) if isinstance(ids, str) else ids)


def bpe_round_trip(spark: SparkSession, data_dir: str, rank_file: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = tokenizer_file(rank_file)
    encoded = read_documents(spark, data_dir).select("doc_id", encode_text("text", ranks).alias("ids"))
    return encoded.withColumn("decoded", decode_ids("ids", ranks)).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
