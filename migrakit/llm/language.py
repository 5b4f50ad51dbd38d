"""Tell the language of texts with a small recurrent network over their bytes.

Two gated recurrent layers read a text, one forward and one backward. At every byte their states
give a probability for each language, and a document's probabilities are the means over all its
bytes. The network is trained in numpy by backpropagation through time on a bounded sample of
labelled texts; prediction reads whole texts in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from migrakit.llm.common import giving_back_memory, read_documents, utf8

UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_WINDOW = 128  # bytes that a layer reads before it starts afresh
_WINDOWS_AT_ONCE = 2048


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class ByteNetwork:
    """A bidirectional gated recurrent network that labels every byte of a text.

    Arrays have the state's components first and the texts of a batch last. For each direction
    there is a table of inputs by byte and a matrix for the state, both with the parts update
    gate, reset gate and new state.
    """

    def __init__(self, labels: list[str], size: int = 12, seed: int = 1):
        random = np.random.default_rng(seed)
        self.labels, self.size = labels, size
        self.weights = {
            "input": random.normal(0, 0.3, (2, 3 * size, 256)),
            "state": random.normal(0, size**-0.5, (2, 3 * size, size)),
            "out": random.normal(0, 0.1, (len(labels), 2 * size)),
            "bias": np.zeros((len(labels), 1)),
        }
        self.weights = {k: w.astype(np.float32) for k, w in self.weights.items()}

    def _read(self, data: np.ndarray, way: int, trace: list | None = None) -> np.ndarray:
        """States of one direction behind each byte of ``data`` (places, texts)."""
        size, table, matrix = self.size, self.weights["input"][way], self.weights["state"][way]
        states = np.empty((len(data), size, data.shape[1]), np.float32)
        state = np.zeros(states.shape[1:], np.float32)
        for at in range(len(data))[:: -1 if way else 1]:
            given = table.take(data[at], axis=1)
            carried = matrix @ state
            gates = given[: 2 * size]
            gates += carried[: 2 * size]
            update, reset = np.split(_sigmoid(gates), 2)
            fresh = given[2 * size :]
            fresh += reset * carried[2 * size :]
            np.tanh(fresh, out=fresh)
            if trace is not None:
                trace.append((at, state, update, reset, fresh, carried[2 * size :]))
            state = np.subtract(state, fresh, out=states[at])
            state *= update
            state += fresh
        return states

    def _probabilities(self, both: np.ndarray) -> np.ndarray:
        """Probability of each label, from the joined states of both directions."""
        scores = self.weights["out"] @ both + self.weights["bias"]
        scores -= scores.max(axis=-2, keepdims=True)
        np.exp(scores, out=scores)
        return scores / scores.sum(axis=-2, keepdims=True)

    def label_bytes(self, data: np.ndarray) -> np.ndarray:
        """Probabilities (places, labels, texts) for the bytes of ``data`` (places, texts)."""
        return self._probabilities(np.concatenate([self._read(data, 0), self._read(data, 1)], axis=1))

    def gradients(self, data: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean loss over all bytes, where ``wanted`` has each text's label."""
        traces: tuple[list, list] = ([], [])
        both = np.concatenate([self._read(data, way, traces[way]) for way in (0, 1)], axis=1)
        error = self._probabilities(both)
        error[:, wanted, np.arange(len(wanted))] -= 1
        error /= data.size
        size, slopes = self.size, {k: np.zeros_like(w) for k, w in self.weights.items()}
        slopes["out"] = np.einsum("plt,pst->ls", error, both, optimize=True)
        slopes["bias"] = error.sum(axis=(0, 2))[:, None]
        into_states = self.weights["out"].T @ error
        for way in (0, 1):
            matrix = self.weights["state"][way]
            inputs = np.empty((3 * size, *data.shape), np.float32)
            back = np.zeros((size, data.shape[1]), np.float32)
            for at, state, update, reset, fresh, carried in reversed(traces[way]):
                back = back + into_states[at, way * size : (way + 1) * size]
                new = back * (1 - update) * (1 - fresh**2)
                inputs[:, at] = np.concatenate(
                    [back * (state - fresh) * update * (1 - update), new * carried * reset * (1 - reset), new]
                )
                into = inputs[:, at].copy()
                into[2 * size :] *= reset
                slopes["state"][way] += into @ state.T
                back = back * update + matrix.T @ into
            for i, row in enumerate(inputs):
                slopes["input"][way, i] = np.bincount(data.ravel(), row.ravel(), 256)
        return slopes

    def fit(self, texts: list[bytes], wanted: np.ndarray, steps: int, batch: int = 256, places: int = 48) -> None:
        """Train on random stretches of the texts, as many of each label, by Adam."""
        random = np.random.default_rng(2)
        groups = [np.flatnonzero(wanted == i) for i in range(len(self.labels))]
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            rows = [random.choice(groups[i % len(groups)]) for i in range(batch)]
            starts = [random.integers(max(1, len(texts[r]) - places + 1)) for r in rows]
            parts = [texts[r][a : a + places].ljust(places) for r, a in zip(rows, starts)]
            data = np.frombuffer(b"".join(parts), np.uint8).reshape(batch, places).T
            rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
            for name, slope in self.gradients(data, wanted[rows]).items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                self.weights[name] -= (
                    rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
                ).astype(np.float32)

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities (texts, labels) over all bytes of each text; zero for empty ones."""
        sums = np.zeros((len(texts), len(self.labels)))
        for owners, data, lengths in _windows(texts):
            found = self.label_bytes(data)
            found *= (np.arange(_WINDOW)[:, None] < lengths)[:, None]
            np.add.at(sums, owners, found.sum(0).T)
        return sums / np.maximum(1, [len(t) for t in texts])[:, None]


def _windows(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The texts cut into windows: which text each is of, its bytes (places, windows), its length."""
    owners, parts = [], []
    for i, text in enumerate(texts):
        for start in range(0, len(text), _WINDOW):
            owners.append(i)
            parts.append(text[start : start + _WINDOW])
            if len(parts) == _WINDOWS_AT_ONCE:
                yield _stacked(owners, parts)
                owners, parts = [], []
    if parts:
        yield _stacked(owners, parts)


def _stacked(owners: list[int], parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join([p.ljust(_WINDOW) for p in parts]), np.uint8).reshape(-1, _WINDOW)
    return np.array(owners), np.ascontiguousarray(data.T), np.array([len(p) for p in parts])


def train_language_model(labelled: DataFrame, texts_per_language: int = 400, steps: int = 250) -> ByteNetwork | None:
    """Train on up to ``texts_per_language`` different texts of each value of ``lang``.

    The texts are picked by a hash, copies count once, and up to 2,000 characters from a place in
    each reach the driver. NULL languages and texts are left out; None if nothing is left.
    """
    place = F.col("pick").bitwiseAND(F.lit(2**31 - 1)) % F.greatest(F.length("text") - 1999, F.lit(1)) + 1
    texts = (
        labelled.select("text", "lang")
        .where("lang IS NOT NULL AND trim(text) <> ''")
        .withColumn("pick", F.xxhash64("text"))
    )
    # Only hashes are shuffled to find the picks; the texts behind them are read in a second pass.
    # Ranking within shares of each language first leaves the last ranking few rows, however common it is.
    chosen = texts.select("lang", "pick").distinct()
    for share in (F.pmod("pick", F.lit(16)), F.lit(0)):
        rank = F.row_number().over(Window.partitionBy("lang", share).orderBy("pick"))
        chosen = chosen.withColumn("rank", rank).where(F.col("rank") <= texts_per_language).drop("rank")
    picked = (
        texts.join(F.broadcast(chosen), ["lang", "pick"], "left_semi")
        .groupBy("lang", "pick")
        .agg(F.min(F.col("text").substr(place.cast("int"), F.lit(2000))).alias("part"))
        .orderBy("lang", "pick")
        .select("lang", "part")
        .collect()
    )
    labels = sorted({r["lang"] for r in picked})
    if not labels:
        return None
    network = ByteNetwork(labels)
    network.fit([r["part"].encode() for r in picked], np.array([labels.index(r["lang"]) for r in picked]), steps)
    return network


def language(text: str | Column, model: ByteNetwork | None) -> Column:
    """Struct column ``lang_pred`` and ``score``, the mean probability of that language.

    A NULL text, one without any letter, and every text if there is no model, is ``und`` with
    score 0.
    """

    @F.arrow_udf("lang_pred string, score double")
    @giving_back_memory
    def predict(texts: pa.Array) -> pa.Array:
        raw = texts.to_pylist()
        known = [i for i, t in enumerate(raw) if model and _LETTER.search(t.decode("utf-8", "replace"))]
        names, scores = [UNDETERMINED] * len(raw), [0.0] * len(raw)
        if known:
            means = model.predict([raw[i] for i in known])
            for i, best, score in zip(known, means.argmax(1).tolist(), means.max(1).tolist()):
                names[i], scores[i] = model.labels[best], min(1.0, score)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return predict(utf8(text))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from training."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language("text", model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
