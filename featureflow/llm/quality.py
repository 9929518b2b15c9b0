"""Text quality scored by a factorisation machine.

A document's features are its hashed words, statistics of its structure, and its recorded
length.  Every pair of features interacts through the product of two short vectors, so pairs
never seen together in training still get a weight.  With the sum-of-squares identity the
sum over all pairs takes one pass over the features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.common import held_out, read_table

WORDS = 4096
RANK = 8
SAMPLE_PER_LABEL = 2000
GOOD = 0.7
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_UPPER = (np.arange(256) >= 65) & (np.arange(256) < 91)
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) < 58)
_MARK = (np.arange(256) < 128) & ~_SPACE & ~_DIGIT & np.array([not chr(i).isalpha() for i in range(256)])
_BLOCK = 1 << 20
_ODD = 0x9E3779B97F4A7C15
with np.errstate(over="ignore"):
    _POWERS = np.cumprod(np.full(_BLOCK + 1, _ODD, np.uint64))
    _INVERSE = np.cumprod(np.full(_BLOCK + 1, pow(_ODD, -1, 1 << 64), np.uint64))


def _blocks(data: bytes):
    """Pieces of at most a block, cut at white space unless a word is longer."""
    at = 0
    while at < len(data):
        end = min(at + _BLOCK, len(data))
        if end < len(data):
            cut = max(data.rfind(b" ", at, end), data.rfind(b"\n", at, end))
            end = cut if cut > at else end
        yield np.frombuffer(data[at:end], np.uint8)
        at = end


def features(text: str | None, n_chars: int | None) -> np.ndarray:
    """Word shares (square roots, so that they have length one) followed by the statistics."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, classes, again, length = np.zeros(WORDS), np.zeros(3), 0, 0.0
    for b in _blocks(data):
        space = _SPACE[b]
        edge = np.diff(np.concatenate([[True], space, [True]]).astype(np.int8))
        start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        if not len(start):
            continue
        # The hash of a word is a difference of running sums, shifted back to the word's start.
        total = np.concatenate([[0], np.cumsum((b | 32).astype(np.uint64) * _POWERS[: len(b)])]).astype(np.uint64)
        key = (total[end] - total[start]) * _INVERSE[start]
        key = (key ^ key >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)
        again += int((key[1:] == key[:-1]).sum())
        words += np.bincount((key % np.uint64(WORDS)).astype(np.int64), minlength=WORDS)
        classes += [_UPPER[b].sum(), _DIGIT[b].sum(), _MARK[b].sum()]
        length += float((end - start).sum())
    n, size = max(words.sum(), 1), max(len(data), 1)
    lines = data.count(b"\n") + 1
    upper, digit, mark = classes / size
    statistics = [
        upper, digit, mark, again / n, length / n / 10, np.sqrt((words / n) @ (words / n)), data.count(b"|") / n,
        np.log1p(n) / 10, np.log1p(lines) / 5, np.log1p(size / lines) / 10, float(words.sum() == 0),
        np.log1p(max(n_chars or 0, 0)) / 10,
    ]
    return np.concatenate([np.sqrt(words / n), statistics]).astype(np.float32)


@dataclass
class FactorisationMachine:
    mean: np.ndarray
    scale: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        x = (x - self.mean) * self.scale
        pairs = (x @ self.factors) ** 2 - x**2 @ self.factors**2
        return self.bias + x @ self.weights + pairs.sum(axis=1) / 2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, rank: int = RANK, steps: int = 300, rate: float = 0.02, decay: float = 1e-3, seed: int = 0) -> FactorisationMachine:
    """Minimise the logistic loss, both labels weighing the same, by Adam over the whole sample."""
    mean, spread = np.zeros(x.shape[1]), np.ones(x.shape[1])
    mean[WORDS:], spread[WORDS:] = x[:, WORDS:].mean(axis=0), np.maximum(x[:, WORDS:].std(axis=0), 0.02)
    model = FactorisationMachine(mean, 1 / spread, 0.0, np.zeros(x.shape[1]), np.random.default_rng(seed).normal(0, 0.01, (x.shape[1], rank)))
    z = (x - mean) * model.scale
    squares = z**2
    balance = np.where(y == 1, 0.5 / max((y == 1).sum(), 1), 0.5 / max((y == 0).sum(), 1))
    state = [np.zeros_like(p, dtype=float) for p in (np.zeros(1), model.weights, model.factors) for _ in range(2)]
    for t in range(1, steps + 1):
        error = (model.score(x) - y) * balance
        gradients = [
            np.array([error.sum()]),
            z.T @ error + decay * model.weights,
            z.T @ (error[:, None] * (z @ model.factors)) - (squares.T @ error)[:, None] * model.factors + decay * model.factors,
        ]
        moves = []
        for i, g in enumerate(gradients):
            state[2 * i] = 0.9 * state[2 * i] + 0.1 * g
            state[2 * i + 1] = 0.999 * state[2 * i + 1] + 0.001 * g**2
            moves.append(rate * (state[2 * i] / (1 - 0.9**t)) / (np.sqrt(state[2 * i + 1] / (1 - 0.999**t)) + 1e-8))
        model.bias -= float(moves[0][0])
        model.weights -= moves[1]
        model.factors -= moves[2]
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_LABEL) -> FactorisationMachine | None:
    """Fit on about ``sample`` of ``docs`` (doc_id, text, n_chars) for each label in ``labels`` (doc_id, quality).

    Labels are chosen by a hash of their ids before any text is read; a NULL label doesn't
    count, and a repeated one counts each time.  Unless both labels occur there is no model.
    """
    rows = labels.select("doc_id", "quality").where("quality in (0, 1)")
    sizes = {r["quality"]: r["count"] for r in rows.groupBy("quality").count().collect()}
    if len(sizes) < 2:
        return None
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("quality") == 1, sample / sizes[1]).otherwise(sample / sizes[0])

    def learn(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.stack([features(t, None if pd.isna(n) else int(n)) for t, n in zip(pdf["text"], pdf["n_chars"])])
        m = fit(x, pdf["quality"].to_numpy())
        return pd.DataFrame({"mean": [m.mean], "scale": [m.scale], "bias": [m.bias], "weights": [m.weights], "factors": [m.factors.ravel()]})

    numbers = "array<double>"
    # The limit only proves that the list is short enough for every task; the hash chooses far fewer.
    chosen = F.broadcast(rows.where(draw < share).limit(8 * sample))
    picked = docs.join(chosen, "doc_id").select("text", F.col("n_chars").cast("long"), "quality", F.lit(0).alias("sample"))
    found = picked.groupBy("sample").applyInPandas(
        learn, f"mean {numbers}, scale {numbers}, bias double, weights {numbers}, factors {numbers}"
    ).first()
    if found is None:
        return None
    mean, scale, weights, factors = (np.array(found[k]) for k in ("mean", "scale", "weights", "factors"))
    return FactorisationMachine(mean, scale, found["bias"], weights, factors.reshape(len(weights), -1))


def quality_score(text: Column, n_chars: Column, model: FactorisationMachine | None) -> Column:
    """The likelihood of label 1 for whole texts; a NULL text is empty.  Without a model it is 0.5."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(texts: pa.Array, sizes: pa.Array) -> pa.Array:
        result = [np.empty(0)]
        for i in range(0, len(texts), 256):
            rows = zip(texts[i : i + 256], sizes[i : i + 256])
            result.append(model.score(np.stack([features(t.as_py(), n.as_py()) for t, n in rows])))
        return pa.array(np.concatenate(result), pa.float64())

    return score(text, n_chars.cast("long"))


def documents_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    model = train(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), F.col("n_chars"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
