"""Context-tree weighting against its definition, and base scores against plain counting."""

import math
import random
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import functions as F

from migrakit.llm import context_trees
from migrakit.llm.context_trees import DEPTH, piece_scores, pieces_of, score_texts
from migrakit.llm.parts import PART


def log_estimate(zeros, ones):
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)


def log_weight(events, choice, context=b""):
    """Log weight of a context for one choice, straight from the recursion; events are (before, byte)."""
    here = [(b, x) for b, x in events if b.endswith(context)]
    bits = Counter((x | 256) >> (8 - choice.bit_length()) & 1 for _, x in here if (x | 256) >> (9 - choice.bit_length()) == choice)
    own = log_estimate(bits[0], bits[1])
    if len(context) == DEPTH or not here:
        return own
    longer = {b[-len(context) - 1 :] for b, _ in here}
    deeper = sum(log_weight(here, choice, c) for c in longer)
    return math.log(0.5) + max(own, deeper) + math.log1p(math.exp(-abs(own - deeper)))


def events_of(texts):
    gap = b"\xff" * DEPTH
    return [((gap + t)[i : i + DEPTH], (t + b"\xff")[i]) for t in texts for i in range(len(t) + 1)]


def test_predictions_follow_the_recursion(spark):
    texts = [b"abcabcabd", b"abab", b"", b"bcab\xc3\xa9"]
    learnt = Counter(pieces_of(texts).tolist())
    queries = pieces_of([b"abcz", b"xab", b"\xc3\xa9b"]).tolist()
    rows = [(p, learnt[p]) for p in {*learnt, *queries}]
    scores = dict(piece_scores(spark.createDataFrame(rows, "piece long, n long")).collect())
    events = events_of(texts)
    assert sum(learnt.values()) == len(events)
    before = lru_cache(None)(lambda choice: log_weight(events, choice))
    for piece in queries:
        *context, byte = piece.to_bytes(DEPTH + 1, "big")
        now = [*events, (bytes(context), byte)]
        choices = [(byte | 256) >> (8 - k) for k in range(8)]
        expected = sum(log_weight(now, c) - before(c) for c in choices) / math.log(10)
        assert abs(scores[piece] - expected) < 1e-9, piece


def test_next_bytes_have_probability_one(spark):
    learnt = Counter(pieces_of([b"the cat sat on the mat"]).tolist())
    context = int.from_bytes(b"on the "[-DEPTH:], "big") << 8
    rows = {context + b: 0 for b in range(256)} | dict(learnt)
    scores = dict(piece_scores(spark.createDataFrame(list(rows.items()), "piece long, n long")).collect())
    assert abs(sum(10 ** scores[context + b] for b in range(256)) - 1) < 1e-9


def test_counts_handed_on_early_add_up():
    rows = pa.RecordBatch.from_pylist([{PART: 1, "learn": True, "text": b"a b c"}])
    gathered, context_trees._GATHERED = context_trees._GATHERED, 1
    try:
        found = [r for batch in context_trees._count(iter([rows, rows])) for r in batch.to_pylist()]
    finally:
        context_trees._GATHERED = gathered
    assert sum(r["n"] for r in found if r["word"] == b"a") == 2
    assert sum(r["n"] for r in found if r["piece"] is not None) == 12


def test_scores_of_texts(spark):
    rng = random.Random(7)
    syllables = ["ka", "to", "Mi", "ren", "sol"]
    texts = ["".join(rng.choices([*syllables, " ", " "], k=rng.randint(1, 60))) for _ in range(200)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(900, None, 0), (901, "", 0), (902, " \x0b\n", 0), (None, "é Ünïc", 0), (3, texts[3], 0),
                                                      (903, "".join(rng.choices("qxjzvw", k=80)), 0), (904, texts[0], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word int")
    learn = F.col("doc_id") < 903
    got = score_texts(docs, learn).collect()
    assert len(got) == len(rows)
    tokens = {i: [*(t or "").encode().lower().split(), b"end"] for i, t, _ in rows}
    seen = Counter(w for i, t, _ in rows if i is None or i < 903 for w in tokens[i])
    total, kinds = sum(seen.values()), len(seen)
    for r in got:
        own = tokens[r.doc_id]
        base = sum(math.log10((seen[w] + 1) / (total + kinds + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(seen[w] > 0 for w in own), total)
        assert abs(r.base_score - base) < 1e-9
        assert r.held_out == (r.doc_id is not None and r.doc_id >= 903)
    per_byte = {r.doc_id: r.bits_per_byte for r in got}
    assert per_byte[903] > 3 * per_byte[904]
    assert score_texts(docs.limit(0), learn).count() == 0
    assert {round(r.bits_per_byte, 6) for r in score_texts(docs, F.lit(False)).collect()} == {8.0}
