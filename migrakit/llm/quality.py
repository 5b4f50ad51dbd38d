"""Tell clean prose from junk without labelled texts.

A few rules of thumb each vote for good or bad, or abstain. How far each can be trusted is
estimated by expectation maximisation from how the votes of all documents agree; only the number
of documents with each combination of votes is needed for that. The resulting probabilities
label a bounded sample of documents, on which a linear scorer over hashed character triples is
trained. The scorer then rates every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from migrakit.llm.common import giving_back_memory, read_documents, utf8

GOOD, BAD, ABSTAIN = 1, 0, -1
_FEATURES = 1 << 13
_REPEATS = _FEATURES - 1  # the feature for words that repeat the one before

_LETTERS = bytes(c for c in range(256) if c >= 0x80 or chr(c).isalpha())
_CAPITALS = bytes(range(65, 91))
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"()-?")


def _fault(value: float, limit: float) -> int:
    return BAD if value > limit else ABSTAIN


def _share(text: bytes, of: bytes) -> float:
    return 1 - len(text.translate(None, of)) / max(1, len(text))


def _repeated(items: list[bytes]) -> float:
    return 1 - len(set(items)) / max(1, len(items))


def _stutter(words: list[bytes]) -> float:
    """Share of words that equal the one before."""
    return sum(map(bytes.__eq__, words, words[1:])) / max(1, len(words))


def _reads_like_prose(text: bytes, words: list[bytes]) -> int:
    """Good if sentences have a usual length and most words are not repeated at once."""
    sentences = text.count(b". ") + text.count(b".\n") + text.endswith(b".")
    return GOOD if 2 <= len(words) / max(1, sentences) <= 40 and _stutter(words) < 0.05 else ABSTAIN


# Each rule looks at the text and its words; all but the last look for a fault of their own.
RULES = {
    "marks": lambda text, words: _fault(_share(text, _MARKS), 0.03),
    "few_letters": lambda text, words: _fault(1 - _share(text, _LETTERS + b" .,\n"), 0.1),
    "capitals": lambda text, words: _fault(_share(text, _CAPITALS), 0.3),
    "marked_words": lambda text, words: _fault(sum(w[-1] in _MARKS for w in words) / max(1, len(words)), 0.1),
    "stutter": lambda text, words: _fault(_stutter(words), 0.1),
    "few_words": lambda text, words: _fault(_repeated(words), 0.9) if len(words) > 30 else ABSTAIN,
    "repeated_lines": lambda text, words: _fault(_repeated(text.split(b"\n")), 0.4),
    "no_words": lambda text, words: ABSTAIN if words else BAD,
    "prose": _reads_like_prose,
}


def rule_votes(text: str | Column) -> Column:
    """The vote of every rule, as an array in the order of ``RULES``."""

    @F.arrow_udf("array<int>")
    @giving_back_memory
    def votes(texts: pa.Array) -> pa.Array:
        rows = []
        for raw in texts.to_pylist():
            words = raw.split()
            rows.append([rule(raw, words) for rule in RULES.values()])
        return pa.array(rows, pa.list_(pa.int32()))

    return votes(utf8(text))


def label_probabilities(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that documents with each combination of votes are good.

    Each rule has an accuracy, the chance that its vote is right. Accuracies and probabilities
    are estimated by turns, from accuracies of 0.8. Votes are taken as independent given the
    truth, and an abstention as no evidence.
    """
    votes = np.array(list(counts), int)
    weight = np.array(list(counts.values()), float)[:, None]
    cast, sign = votes != ABSTAIN, np.where(votes == GOOD, 1, -1)
    accuracy, share = np.full(votes.shape[1], 0.8), 0.5
    for _ in range(rounds):
        trust = np.log(accuracy / (1 - accuracy))
        odds = np.log(share / (1 - share)) + (cast * sign * trust).sum(1)
        good = 1 / (1 + np.exp(-odds))[:, None]
        right = np.where(votes == GOOD, good, 1 - good)
        accuracy = ((weight * cast * right).sum(0) + 4) / ((weight * cast).sum(0) + 5)
        share = ((weight * good).sum() + 1) / (weight.sum() + 2)
    return dict(zip(counts, good[:, 0].tolist()))


def hashed_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's features: its character triples and repeated words, hashed."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    triples = data[:-2] * 65_537 + data[1:-1] * 257 + data[2:]
    counts = np.bincount((triples * np.uint32(2_654_435_761)) >> np.uint32(19), minlength=_FEATURES)
    words = text.split()
    counts[_REPEATS] = 8 * sum(map(bytes.__eq__, words, words[1:]))
    places = np.flatnonzero(counts)
    values = np.sqrt(counts[places])
    return places.astype(np.uint16), (values / max(1.0, np.sqrt((values**2).sum()))).astype(np.float32)


@dataclass(frozen=True)
class LinearScorer:
    """Logistic regression over hashed features."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, features: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, steps: int = 150) -> LinearScorer:
        """Gradient descent on the probabilities ``good``; both classes weigh the same."""
        rows = np.repeat(np.arange(len(features)), [len(p) for p, _ in features])
        places = np.concatenate([p for p, _ in features]).astype(np.intp)
        values = np.concatenate([v for _, v in features])
        balance = good / max(good.sum(), 1e-9) + (1 - good) / max((1 - good).sum(), 1e-9)
        weights, bias, speed, bias_speed = np.zeros(_FEATURES), 0.0, np.zeros(_FEATURES), 0.0
        for _ in range(steps):
            score = np.bincount(rows, values * weights[places], len(features)) + bias
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - good) * balance
            speed = 0.9 * speed - 4.0 * (np.bincount(places, values * error[rows], _FEATURES) + 1e-5 * weights)
            bias_speed = 0.9 * bias_speed - 1.0 * error.sum()
            weights, bias = weights + speed, bias + bias_speed
        return cls(weights.astype(np.float32), float(bias))

    def score(self, text: bytes) -> float:
        places, values = hashed_features(text)
        return float(1 / (1 + np.exp(-np.clip(self.weights[places] @ values + self.bias, -30, 30))))


def train_quality_model(docs: DataFrame, sample_rows: int = 4000) -> LinearScorer | None:
    """Estimate the rules' accuracies on all documents, then fit the scorer on a sample.

    About ``sample_rows`` different texts are picked by a hash, copies count once; their features,
    not the texts, reach the driver. None for no documents.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("pick", F.xxhash64("text"))
    voted = (
        texts.select("pick", rule_votes("text").alias("votes"))
        .groupBy("votes")
        .agg(F.count("*").alias("count"), F.approx_count_distinct("pick").alias("different"))
        .collect()
    )
    if not voted:
        return None
    good = label_probabilities({tuple(r["votes"]): r["count"] for r in voted})
    share = min(1.0, sample_rows / max(1, sum(r["different"] for r in voted)))

    @F.arrow_udf("places binary, values binary")
    @giving_back_memory
    def features(texts: pa.Array) -> pa.Array:
        found = [hashed_features(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([x[i].tobytes() for x in found], pa.binary()) for i in (0, 1)], ["places", "values"]
        )

    chosen = (
        texts.where(F.pmod("pick", F.lit(1_000_000)) < int(share * 1_000_000) + 1)
        .groupBy("pick")
        .agg(F.min("text").alias("text"))
    )
    sample = chosen.select(rule_votes("text").alias("votes"), features(utf8("text")).alias("found")).select("votes", "found.*")
    rows = sample.limit(2 * sample_rows).toArrow().to_pylist()
    if not rows:
        return LinearScorer(np.zeros(_FEATURES, np.float32), 0.0)
    vectors = [(np.frombuffer(r["places"], np.uint16), np.frombuffer(r["values"], np.float32)) for r in rows]
    return LinearScorer.fit(vectors, np.array([good.get(tuple(r["votes"]), 0.5) for r in rows]))


def quality(text: str | Column, model: LinearScorer | None) -> Column:
    """Score of a text from 0 (junk) to 1 (clean prose); 0 for NULL and texts without words."""

    @F.arrow_udf("double")
    @giving_back_memory
    def score(texts: pa.Array) -> pa.Array:
        return pa.array((model.score(t) if model and t.strip() else 0.0 for t in texts.to_pylist()), pa.float64())

    return score(utf8(text))


def document_quality(spark: SparkSession, data_dir: str, least: float = 0.3) -> DataFrame:
    """Quality score of every document, and whether it is worth keeping."""
    docs = read_documents(spark, data_dir)
    scored = docs.select("doc_id", quality("text", train_quality_model(docs)).alias("score"))
    return scored.withColumn("keep", F.col("score") >= least)
