"""Text quality by quadratic discriminant analysis of document statistics."""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

UPPER = string.ascii_uppercase.encode()
DIGITS = string.digits.encode()
STOPS = b".,;:?"
SYMBOLS = bytes(set(string.punctuation.encode()) - set(STOPS + b"'\"()-"))
N_STATISTICS = 10


def statistics(text: str | None) -> list[float]:
    """Size, variety, repetition and character mix of a whole text; shares are square-rooted. Null counts as empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words, lines = raw.split(), raw.split(b"\n")
    n, size = max(len(words), 1), max(len(raw), 1)

    def share(chars: bytes) -> float:
        return math.sqrt((len(raw) - len(raw.translate(None, chars))) / size)

    return [
        math.log1p(len(words)),
        math.log1p(len(set(words))) / math.log1p(n),
        math.log1p(size / n),
        math.sqrt(sum(map(eq, words, words[1:])) / n),
        math.sqrt(1 - len(set(lines)) / len(lines)),
        share(SYMBOLS),
        share(b"|"),
        share(UPPER),
        share(DIGITS),
        share(STOPS),
    ]


@dataclass
class Discriminant:
    """Two Gaussians: means, inverse Cholesky factors of the covariances, and log weights with log determinants."""

    mean: np.ndarray
    whiten: np.ndarray
    level: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Of class 1, from the difference of the log densities."""
        distance = np.stack([(((x - m) @ w.T) ** 2).sum(axis=1) for m, w in zip(self.mean, self.whiten)])
        odds = (self.level[1] - distance[1] / 2) - (self.level[0] - distance[0] / 2)
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit(docs: DataFrame, labels: DataFrame, label: str, shrinkage: float = 0.05, id_col: str = "doc_id", text_col: str = "text") -> Discriminant | None:
    """Fit on all documents that have a label of 0 or 1.

    Counts, sums and products come from one aggregation, so the driver gets two
    rows at any size. Each covariance is drawn towards the diagonal of the
    pooled one by ``shrinkage``, which keeps it invertible when a class has few
    or equal rows. Rows without a label or id are left out. If a class has no
    rows there is nothing to tell apart: the result is None.
    """
    stats = arrow_udf(lambda texts: pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64())), "array<double>")
    x = docs.select(F.col(id_col).alias("id"), stats(F.col(text_col)).alias("x"))
    y = labels.select(F.col(id_col).alias("of"), F.col(label).cast("int").alias("y")).where("y in (0, 1)").distinct()
    d = range(N_STATISTICS)
    sums = [F.sum(F.get("x", i)).alias(f"s{i}") for i in d] + [F.sum(F.get("x", i) * F.get("x", j)).alias(f"p{i}_{j}") for i in d for j in d if i <= j]
    rows = {r.y: r for r in x.join(y, F.col("id") == F.col("of")).groupBy("y").agg(F.count("*").alias("n"), *sums).collect()}
    if len(rows) < 2:
        return None
    n = np.array([rows[c].n for c in (0, 1)], float)
    mean = np.array([[rows[c][f"s{i}"] for i in d] for c in (0, 1)]) / n[:, None]
    square = np.array([[[rows[c][f"p{min(i, j)}_{max(i, j)}"] for j in d] for i in d] for c in (0, 1)]) / n[:, None, None]
    cov = square - mean[:, :, None] * mean[:, None, :]
    pooled = np.diag(np.diag((cov * n[:, None, None]).sum(axis=0) / n.sum()) + 1e-4)
    root = np.linalg.cholesky((1 - shrinkage) * cov + shrinkage * pooled)
    log_det = 2 * np.log(np.diagonal(root, axis1=1, axis2=2)).sum(axis=1)
    return Discriminant(mean, np.linalg.inv(root), np.log(n / n.sum()) - log_det / 2)


def score(text: Column, model: Discriminant | None) -> Column:
    """Probability of class 1 for a whole text, 0.5 without a model."""

    @arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        if model is None or not len(texts):
            return pa.array(np.full(len(texts), 0.5))
        return pa.array(model.probability(np.array([statistics(t.as_py()) for t in texts])))

    return of(text)
