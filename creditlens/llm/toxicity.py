"""Toxicity categories by a chain of linear models.

Categories often go together. The chain predicts them one after another; each
model also gets the earlier categories' probabilities. Were those taken from
models that saw the same rows in training, they would be too good, and later
models would trust them too much. So each row's earlier probabilities come, in
training, from models fitted without its fold.

Features say which short byte strings occur in a text: pieces of words tell abuse
in every inflection. Of all strings each model uses those most associated with its
category, so that a long text gathers no noise from thousands of neutral ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.llm.textblocks import _VALUE, BASES, _blocks, _powers, text_bytes

GRAM_BYTES = (5, 8)
BUCKET_BITS = 22
FOLDS = 3


def gram_buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Buckets of all lower-case byte strings, some megabytes at a time.

    Yields for each size of string the buckets, in the order of their first bytes; the
    rows' bounds among these bytes; and the size. Strings that begin in one row and end in the
    next are among them; ``within`` tells these apart.
    """
    data, bounds = text_bytes(column)
    for at, to in _blocks(data, bounds, 32):
        part = data[at:to]
        up, down = _powers(BASES[0], max(20, int(len(part) - 1).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUE[part] * up[:len(part)], out=sums[1:])
        for size in GRAM_BYTES:
            n = max(0, len(part) - size + 1)
            rolled = (sums[size:size + n] - sums[:n]) * down[:n]
            yield (rolled >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), bounds - at, size


def within(at: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The row in which each string begins, and whether it ends there too."""
    row = np.searchsorted(bounds, at, "right") - 1
    return row, at + size <= bounds[row + 1]


def text_buckets(text: pa.Array) -> np.ndarray:
    """Sorted distinct buckets of an array that holds one text."""
    found = [np.empty(0, np.int32)]
    for buckets, bounds, size in gram_buckets(text):
        found.append(np.unique(buckets[max(0, bounds[0]):max(0, bounds[1] - size + 1)]).astype(np.int32))
    return np.unique(np.concatenate(found))


@dataclass
class Linear:
    """Logistic model over chosen buckets and the earlier categories' log odds."""

    buckets: np.ndarray
    weights: np.ndarray
    chain: np.ndarray
    bias: float

    def log_odds(self, present: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """``present``: rows by the model's buckets; ``earlier``: rows by earlier categories."""
        return np.clip(present @ self.weights + earlier @ self.chain + self.bias, -30, 30)


def presence(texts: list[np.ndarray], buckets: np.ndarray) -> np.ndarray:
    """Which texts (rows), each given by its distinct buckets, have which of the buckets (columns)."""
    slot = np.full(1 << BUCKET_BITS, -1, np.int32)
    slot[buckets] = np.arange(len(buckets))
    out = np.zeros((len(texts), len(buckets)), np.float32)
    for row, own in zip(out, texts, strict=True):
        found = slot[own]
        row[found[found >= 0]] = 1
    return out


def fit(texts: list[np.ndarray], truth: np.ndarray, earlier: np.ndarray, features: int = 600,
        steps: int = 300, penalty: float = 1e-4) -> Linear:
    """Logistic regression on the buckets most associated with the category, by gradient descent."""
    every, yes = np.zeros(1 << BUCKET_BITS, np.int32), np.zeros(1 << BUCKET_BITS, np.int32)
    for own, has in zip(texts, truth, strict=True):
        every[own] += 1
        if has:
            yes[own] += 1
    share = truth.mean()
    # standard deviations by which a bucket's texts have the category more (or less) often than all
    seen = np.flatnonzero(every > 3)
    z = np.abs(yes[seen] - every[seen] * share) / np.sqrt(every[seen] * share * (1 - share) + 1)
    strongest = np.argsort(-z, kind="stable")[:features]
    chosen = np.sort(seen[strongest[z[strongest] > 3]])
    x = np.hstack([presence(texts, chosen), earlier / 10, np.ones((len(texts), 1))]).astype(np.float32)
    start = np.ones(x.shape[1], np.float32)
    for _ in range(8):  # towards the largest eigenvalue, which bounds the step
        start = x.T @ (x @ (start / np.linalg.norm(start)))
    rate = 2 * len(x) / float(np.linalg.norm(start))
    w, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    w[-1] = np.log((share + 1e-3) / (1 - share + 1e-3))
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ w.astype(np.float32), -30, 30))) - truth
        speed = 0.95 * speed - rate * (x.T @ error.astype(np.float32) / len(x) + penalty * np.append(w[:-1], 0))
        w = w + speed
    k = len(chosen)
    return Linear(chosen, w[:k], w[k:-1] / 10, float(w[-1]))


def fit_chain(texts: list[np.ndarray], truths: np.ndarray) -> list[Linear]:
    """One model for each column of ``truths`` (0 or 1), each fed by those before it."""
    fold = np.arange(len(texts)) % FOLDS
    earlier, models = np.zeros((len(texts), 0)), []
    for k, truth in enumerate(truths.T):
        models.append(fit(texts, truth, earlier))
        if k + 1 < truths.shape[1]:
            held_out = np.zeros(len(texts))
            for f in range(FOLDS):
                learn, rest = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
                own = fit([texts[i] for i in learn], truth[learn], earlier[learn]) if len(learn) else models[-1]
                held_out[rest] = own.log_odds(presence([texts[i] for i in rest], own.buckets), earlier[rest])
            earlier = np.column_stack([earlier, held_out])
    return models


def predict(texts: pa.Array, models: list[Linear]) -> np.ndarray:
    """Probability of each category (columns) for each text (rows)."""
    buckets = np.unique(np.concatenate([m.buckets for m in models]))
    slot = np.full(1 << BUCKET_BITS, -1, np.int32)
    slot[buckets] = np.arange(len(buckets))
    hits = [np.empty(0, np.int64)]
    for own, bounds, size in gram_buckets(texts):
        at = np.flatnonzero(slot[own] >= 0)
        row, whole = within(at, bounds, size)
        hits.append(np.unique((row * len(buckets) + slot[own[at]])[whole]))
    hits = np.unique(np.concatenate(hits))
    row, column = np.divmod(hits, max(1, len(buckets)))
    earlier = np.zeros((len(texts), 0))
    for m in models:
        weight = np.zeros(len(buckets))
        weight[slot[m.buckets]] = m.weights
        own = np.bincount(row, weight[column], len(texts)) + earlier @ m.chain + m.bias
        earlier = np.column_stack([earlier, np.clip(own, -30, 30)])
    return 1 / (1 + np.exp(-earlier))


def learn(labelled: DataFrame, categories: list[str], max_rows: int = 3000, max_chars: int = 20_000_000,
          text: str = "text") -> list[Linear]:
    """Fit a chain over ``categories``, columns with 0 or 1, in their order.

    Fitted on a bounded sample: different texts in the order of their hash, whole and of any length, until
    there are ``max_rows`` of them or ``max_chars`` characters in all. The driver gets no text, only the
    buckets of each. Copies with the same labels count once. Rows with a null in the text or a category are
    left out. If none are left, nothing is known to have a category, and all texts get a probability near 0.
    """
    truths = [f"c{i}" for i in range(len(categories))]
    known = labelled.select(F.col(text).alias("text"), *(F.col(c).cast("double").alias(t)
                                                         for c, t in zip(categories, truths, strict=True))).dropna()
    known = known.withColumn("h", F.xxhash64("text"))
    first = known.select("h", *truths, F.length("text").alias("n")).distinct().orderBy("h", *truths).limit(max_rows).toPandas()
    first = first[first["n"].cumsum() - first["n"] < max_chars]
    if not len(first):
        return [Linear(np.empty(0, np.int64), np.empty(0), np.zeros(k), -30.0) for k in range(len(categories))]
    # the sample is all that comes before its last hash
    sample = known.filter(F.col("h") <= int(first["h"].iloc[-1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for i, h in enumerate(batch["h"].to_pylist()):
                key = (h, *(batch[t][i].as_py() for t in truths))
                if key not in seen:
                    seen.add(key)
                    buckets = pa.array([text_buckets(batch["text"].slice(i, 1)).tobytes()], pa.binary())
                    yield pa.RecordBatch.from_arrays([*(batch[c].slice(i, 1) for c in ("h", *truths)), buckets],
                                                     ["h", *truths, "buckets"])

    found = (sample.mapInArrow(run, ", ".join(["h long", *(f"{t} double" for t in truths), "buckets binary"]))
             .groupBy("h", *truths).agg(F.first("buckets").alias("buckets")).toArrow())
    found = found.sort_by([(c, "ascending") for c in ("h", *truths)])
    texts = [np.frombuffer(b.as_buffer(), np.int32) for b in found["buckets"]]
    return fit_chain(texts, np.column_stack([found[t].to_numpy() for t in truths]))


def score(docs: DataFrame, models: list[Linear], names: list[str], text: str = "text") -> DataFrame:
    """Adds a column of each of ``names``: the probability of that category for every whole text.

    A null or empty text shows nothing and gets the chain's base rates. All rows and
    other columns stay; columns that already have these names are replaced.
    """
    base = docs.drop(*names)
    schema = T.StructType([*base.schema.fields, *(T.StructField(n, T.DoubleType()) for n in names)])
    model = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = predict(batch[text], model.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found.T)], schema.names)

    return base.mapInArrow(run, schema)
