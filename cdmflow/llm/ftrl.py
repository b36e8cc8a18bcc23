"""Toxicity by sparse logistic regression, learned with FTRL-proximal."""

from __future__ import annotations

import string
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cdmflow.llm.shared import stage

#: Weights are kept for 2**BITS hashed features.
BITS = 20
#: Bytes of a word's beginning.
BEGINNING = 4
SPACED = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def features(text: str | None) -> np.ndarray:
    """Hashes of a text's words, word beginnings, neighbouring pairs and pairs with one word between, repeats included.

    Beginnings let a word count that was never seen in just this form.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().translate(SPACED).split()
    h = np.fromiter(map(crc32, words), np.uint64, len(words))
    begins = np.fromiter((crc32(w[:BEGINNING], 1) for w in words), np.uint64, len(words))
    pairs = [h, begins, h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:], h[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]]
    return ((np.concatenate(pairs) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BITS)).astype(np.int64)


def learn(rows: list[tuple[int, np.ndarray]], alpha: float, beta: float, l1: float, l2: float, epochs: int) -> tuple[np.ndarray, float]:
    """Per-coordinate FTRL-proximal over (label, distinct features); returns all weights and the intercept."""
    z, n, bias = np.zeros(1 << BITS), np.zeros(1 << BITS), 0.0

    def weights(at):
        return np.where(np.abs(z[at]) > l1, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            label, at = rows[k]
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - label
            root = np.sqrt(n[at])
            n[at] += g * g
            z[at] += g - (np.sqrt(n[at]) - root) / alpha * w
            bias -= 0.02 * g
    return weights(slice(None)), bias


def fit(docs: DataFrame, labels: DataFrame, label: str, per_class: int = 8000, alpha: float = 1.0, beta: float = 1.0, l1: float = 4.0, l2: float = 1.0, epochs: int = 3, id_col: str = "doc_id", text_col: str = "text") -> pd.DataFrame:
    """Learn from a sample of at most ``per_class`` labelled documents of each class, chosen by a hash of the id.

    The updates depend on each other, so one task makes them all, from the numbers
    of the features alone; the sample's bound keeps it as small on any corpus. The intercept is set right for the
    classes' shares among all labelled documents. Returns the weights that L1 left
    above zero as (feature, weight); feature -1 is the intercept. Rows without a
    label or id are left out; without any labelled text, no weights come back.
    """
    y = labels.select(F.col(id_col).alias("of"), F.col(label).cast("int").alias("y")).where("of is not null").distinct()
    usable = stage(docs.select(F.col(id_col).alias("id")).join(y, F.col("id") == F.col("of")).select("of", "y"), "labelled")
    n = {r.y: r["count"] for r in usable.where(F.col("y").isin(0, 1)).groupBy("y").count().collect()}
    odds = lambda most: np.log(min(n[1], most) / min(n[0], most)) if len(n) == 2 else 0.0
    shift = float(odds(np.inf) - odds(per_class))
    chosen = [usable.where(F.col("y") == c).orderBy(F.xxhash64("of"), "of").limit(per_class) for c in (0, 1)]
    chosen = stage(chosen[0].union(chosen[1]), "labelled-sample")
    distinct = arrow_udf(lambda texts: pa.array([np.unique(features(t.as_py())).astype(np.int32) for t in texts], pa.list_(pa.int32())), "array<int>")
    sample = docs.join(chosen, F.col(id_col) == F.col("of")).select("of", "y", distinct(F.col(text_col)).alias("features"))

    def in_one_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(i.as_py(), y.as_py(), x.values.to_numpy()) for b in batches for i, y, x in zip(*b.columns)]
        rows = [(y, x) for _, y, x in sorted(rows, key=lambda r: r[0])]
        w, bias = learn(rows, alpha, beta, l1, l2, epochs)
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(w[at], bias + shift))], ["feature", "weight"])

    return sample.repartition(1).mapInArrow(in_one_task, "feature long, weight double").toPandas()


def score(text: Column, model: pd.DataFrame) -> Column:
    """Probability of label 1 for a whole text; null and empty texts get the intercept's."""
    at, weight = model.feature.to_numpy(np.int64), model.weight.to_numpy(np.float64)

    @arrow_udf("double")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros(1 << BITS)
        table[at[at >= 0]] = weight[at >= 0]
        bias = weight[at < 0].sum()
        for texts in batches:
            total = np.empty(len(texts))
            for k, text in enumerate(texts):
                found = features(text.as_py())
                total[k] = table[np.unique(found[table[found] != 0])].sum()
            yield pa.array(1 / (1 + np.exp(-np.clip(total + bias, -35, 35))))

    return of(text)
