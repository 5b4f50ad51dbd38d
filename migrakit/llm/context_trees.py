"""Probability of texts by context-tree weighting over their bytes.

Each byte is a path of eight binary choices. For every choice and every context of the last 0 to 5
bytes, training texts give the number of zeros and ones, and with them the Krichevsky-Trofimov
estimate. A context's weight mixes its own estimate with the product of its longer contexts, so
the prediction averages over all depths by how well each of them codes the training texts.

A byte's probability depends on the six bytes that end with it. So distinct six-byte pieces are
counted over the corpus, worked out once where all contexts with the same last two bytes lie
together, and brought back to the texts that hold them (see ``parts``). Only the tables for contexts
of one byte and none, which cannot grow beyond 65,280 entries, pass through the driver.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from migrakit.llm.common import give_back_memory, read_documents, utf8
from migrakit.llm.parts import PART, hashed_parts, work_through
from migrakit.session import scratch_dir

DEPTH = 5
_END = b"\xff"  # never part of UTF-8: stands for the end of a text, and for what lies before its start
_AT_ONCE = 1 << 20  # bytes, or pieces, worked on at once
_PART_BYTES = 48 << 20
_GATHERED = 1_000_000  # distinct words that a task holds before it hands them on; later ones may repeat them
_LN2 = np.log(2)


def pieces_of(texts: list[bytes]) -> np.ndarray:
    """For every byte of the texts and the end of each, that byte and the five before it as one number."""
    gap = _END * DEPTH
    data = np.frombuffer(gap + gap.join(texts) + gap, np.uint8).astype(np.int64)
    pieces = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        pieces |= data[DEPTH - back : -back] << (8 * back)
    ends = np.cumsum([len(t) + DEPTH for t in texts]) - DEPTH  # of a gap only the first byte is an end
    kept = np.ones(len(pieces), bool)
    for further in range(1, DEPTH):
        kept[ends + further] = False
    return pieces[kept]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, eight steps further up where it is exact to the last digits."""
    below = np.prod([x + i for i in range(8)], axis=0)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(below)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class _Level:
    """The choices of one depth: counts, weight, and how much the depth's own estimate counts."""

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray | None):
        self.keys, self.zeros, self.ones = keys, zeros, ones
        own = _log_estimate(zeros, ones)
        self.weight = own if deeper is None else np.logaddexp(own, deeper) - _LN2
        self.share = np.exp(own - _LN2 - self.weight) if deeper is not None else np.ones(len(keys))
        self.one = (ones + 0.5) / (zeros + ones + 1.0)

    def above(self, keys: np.ndarray) -> tuple[_Level, np.ndarray]:
        """The next shorter contexts, given the key of each choice there, and where each choice went."""
        found, place = np.unique(keys, return_inverse=True)
        zeros, ones, deeper = (np.bincount(place, v, len(found)) for v in (self.zeros, self.ones, self.weight))
        return _Level(found, zeros, ones, deeper), place

    def mix(self, place: np.ndarray, bit: np.ndarray, deeper: np.ndarray) -> np.ndarray:
        """Probability of the bits, from that of the longer contexts."""
        own = np.where(bit, self.one[place], 1 - self.one[place])
        return self.share[place] * own + (1 - self.share[place]) * deeper


def _choices(pieces: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, _Level, np.ndarray]]:
    """For each of the eight choices: the bits, their probability by contexts of two to five bytes,
    and the choices at two bytes with the place of each piece among them.

    All pieces with the same last two bytes of context must be there.
    """
    last, context = pieces & 255, pieces >> 8
    for k in range(8):
        choice, bit = (1 << k) | (last >> (8 - k)), (last >> (7 - k)) & 1
        keys, place = np.unique(context << 8 | choice, return_inverse=True)
        level = _Level(keys, np.bincount(place, counts * (1 - bit), len(keys)), np.bincount(place, counts * bit, len(keys)), None)
        probability = np.where(bit, level.one[place], 1 - level.one[place])
        for depth in range(DEPTH - 1, 1, -1):
            level, up = level.above(level.keys & ((1 << 8 * (depth + 1)) - 1))
            place = up[place]
            probability = level.mix(place, bit, probability)
        yield bit, probability, level, place


def _whole_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(pieces, counts) in stretches that never part the pieces of one two-byte context."""
    held: list[np.ndarray] = []
    size = 0
    for batch in batches:
        held.append(np.array([batch.column("piece"), batch.column("n")], np.int64))
        size += batch.num_rows
        if size >= _AT_ONCE:
            rows = np.concatenate(held, axis=1)
            context = rows[0] >> 8 & 0xFFFF
            cut = np.searchsorted(-(context != context[-1]).astype(int), 0)
            if cut:
                yield rows[0, :cut], rows[1, :cut]
            held, size = [rows[:, cut:]], rows.shape[1] - cut
    if size:
        rows = np.concatenate(held, axis=1)
        yield rows[0], rows[1]
    held = rows = None
    give_back_memory()


def piece_scores(counts: DataFrame) -> DataFrame:
    """(piece, score): log10 of the probability of each piece's last byte after the five before it.

    ``counts`` holds every piece once with its number ``n`` in the training texts, 0 for others.
    """
    context = F.shiftright("piece", 8).bitwiseAND(0xFFFF)
    ordered = counts.withColumn("context", context).repartition("context").sortWithinPartitions("context")

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces, n in _whole_contexts(batches):
            for _, _, level, _ in _choices(pieces, n):
                keys, place = np.unique(level.keys & 0xFFFF, return_inverse=True)
                sums = [np.bincount(place, v, len(keys)) for v in (level.zeros, level.ones, level.weight)]
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in (keys, *sums)], ["choice", "zeros", "ones", "deeper"])

    sums = ordered.mapInArrow(sum_up, "choice long, zeros double, ones double, deeper double")
    rows = sums.groupBy("choice").agg(F.sum("zeros"), F.sum("ones"), F.sum("deeper")).collect()  # 65,280 at most
    keys, zeros, ones, deeper = np.array(sorted(map(tuple, rows)), float).reshape(-1, 4).T
    one_byte = _Level(keys.astype(np.int64), zeros, ones, deeper)
    no_context, up = one_byte.above(one_byte.keys & 255)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces, n in _whole_contexts(batches):
            total = np.zeros(len(pieces))
            for bit, probability, level, place in _choices(pieces, n):
                higher = np.searchsorted(one_byte.keys, level.keys & 0xFFFF)[place]
                probability = one_byte.mix(higher, bit, probability)
                total += np.log10(no_context.mix(up[higher], bit, probability))
            yield pa.RecordBatch.from_arrays([pa.array(pieces), pa.array(total)], ["piece", "score"])

    return ordered.mapInArrow(score, "piece long, score double")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words and pieces of each part with their numbers in training texts; parts come one by one."""
    words: dict[int, Counter] = defaultdict(Counter)
    pieces: dict[int, list] = defaultdict(list)

    def merged(found: list) -> tuple[np.ndarray, np.ndarray]:
        distinct, place = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
        return distinct, np.bincount(place, np.concatenate([n for _, n in found])).astype(np.int64)

    def counted() -> Iterator[pa.RecordBatch]:
        names = [PART, "word", "piece", "n"]
        for part, found in words.items():
            columns = [pa.array([part] * len(found), pa.int32()), pa.array(found, pa.binary()), pa.nulls(len(found), pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found.values(), pa.int64())], names)
            distinct, n = merged(pieces[part])
            columns = [pa.array([part] * len(n), pa.int32()), pa.nulls(len(n), pa.binary()), pa.array(distinct)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n)], names)
        words.clear()
        pieces.clear()
        give_back_memory()

    few = (batch.slice(start, 256) for batch in batches for start in range(0, batch.num_rows, 256))
    for rows in few:
        texts = defaultdict(list)
        for part, learn, text in zip(*(rows.column(c).to_pylist() for c in (PART, "learn", "text"))):
            texts[part, learn].append(text.lower())  # of bytes: A-Z only
        for (part, learn), group in texts.items():
            if words and part not in words:
                yield from counted()
            for text in group:
                found = text.split()
                found.append(_END)
                words[part].update(found if learn else dict.fromkeys(found, 0))
            for some in _slices(group):
                distinct, n = np.unique(pieces_of(some), return_counts=True)
                pieces[part].append((distinct, n * learn))
            if len(pieces[part]) > 4:
                pieces[part] = [merged(pieces[part])]
        if sum(map(len, words.values())) > _GATHERED:
            yield from counted()
    yield from counted()


def _slices(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """The texts in groups of about ``_AT_ONCE`` bytes."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size >= _AT_ONCE:
            yield some
            some, size = [], 0
    if some:
        yield some


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Scores of every row's ``text``, after learning from the rows where ``learn`` holds.

    Letters A-Z are lower-cased. ``score`` is log10 of the probability of the bytes and the end of the
    text, ``bits_per_byte`` the code length it stands for. For comparison, ``base_score`` is that of
    the words (parted by ASCII white space) and one end, each on its own, with one added to every
    count. ``n_known`` counts the tokens that training texts hold. NULL and empty texts have only an
    end. Repeated rows are scored, and learnt from, each. Without training texts every bit has
    probability 1/2. Rows without doc_id are kept.
    """
    rows = docs.select("doc_id", utf8("text").alias("text"), F.coalesce(learn, F.lit(True)).alias("learn"))
    parted = hashed_parts(rows, "text", _PART_BYTES)
    path = scratch_dir(docs.sparkSession, "text-counts")
    parted.sortWithinPartitions(PART).mapInArrow(_count, f"{PART} int, word binary, piece long, n long").write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    words, pieces = counts.where("word IS NOT NULL").drop("piece"), counts.where("piece IS NOT NULL").drop("word")

    totals = words.groupBy("word").agg(F.sum("n").alias("n")).agg(F.sum("n"), F.count_if(F.col("n") > 0)).first()
    train_tokens, known_words = totals[0] or 0, totals[1]
    scores = piece_scores(pieces.groupBy("piece").agg(F.sum("n").alias("n")))
    values = words.select(PART, "word", F.sum("n").over(Window.partitionBy("word")).alias("n")).unionByName(
        pieces.select(PART, "piece").join(scores, "piece"), allowMissingColumns=True
    )
    per_token = np.log10(train_tokens + known_words + 1)

    def add_up(part: pa.Table, own: pa.Table) -> pa.Table:
        is_word = own["word"].is_valid()
        mine, others = own.filter(is_word), own.filter(pc.invert(is_word))
        number = {word: i for i, word in enumerate(mine["word"].to_pylist())}
        seen = mine["n"].to_numpy()
        distinct, first = np.unique(others["piece"].to_numpy(), return_index=True)
        log_seen, index, piece_score = np.log10(seen + 1.0), pd.Index(distinct), others["score"].to_numpy()[first]
        n_tokens, n_known, base, score, bits = [], [], [], [], []
        for some in _slices(text.as_py() for text in part["text"]):
            some = [t.lower() for t in some]
            for text in some:
                tokens = text.split()
                tokens.append(_END)
                at = np.fromiter(map(number.__getitem__, tokens), np.int64, len(tokens))
                n_tokens.append(len(tokens))
                n_known.append(np.count_nonzero(seen[at]))
                base.append(log_seen[at].sum() - len(tokens) * per_token)
            lengths = np.array([len(t) + 1 for t in some])
            found = np.add.reduceat(piece_score[index.get_indexer(pieces_of(some))], np.cumsum(lengths) - lengths)
            score.extend(found)
            bits.extend(-found * np.log2(10) / lengths)
        del number, index, piece_score, mine, others
        give_back_memory()
        return pa.table(
            {
                "doc_id": part["doc_id"], "held_out": pc.invert(part["learn"]), "n_tokens": pa.array(n_tokens, pa.int64()),
                "n_known": pa.array(n_known, pa.int64()), "train_tokens": pa.array([train_tokens] * len(score), pa.int64()),
                "base_score": pa.array(base, pa.float64()), "score": pa.array(score, pa.float64()), "bits_per_byte": pa.array(bits, pa.float64()),
            }
        )

    layout = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double, bits_per_byte double"
    )
    return work_through(parted, values, add_up, layout)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, a seventh of which is held out from learning."""
    return score_texts(
        read_documents(spark, data_dir), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    )
