"""Hard negatives for training embeddings, by a secondary sort of scored pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdmflow.llm.shared import new_folder, stage

#: Anchors that a task compares with its rows in one pass.
ANCHORS = 8192
#: Pairs that a task scores at once, and those it holds before it drops all but the best.
PAIRS_AT_ONCE, HELD = 1 << 20, 1 << 20
#: Components are multiplied by this and rounded down, so that scores are exact integers.
SCALE = 256


def _scaled(vectors: pa.Array) -> np.ndarray:
    return np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1) * SCALE)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of all rows; beyond a long they stay at its limits."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if largest < 2**24:
        return (a.astype(np.float32) @ b.astype(np.float32).T).astype(np.int64)
    if largest < 2**53:
        return (a @ b.T).astype(np.int64)
    exact = lambda x: np.array([[int(v) for v in row] for row in x], object).reshape(x.shape)
    return np.clip(exact(a) @ exact(b).T, -(2**63), 2**63 - 1).astype(np.int64)


def _best(group: np.ndarray, score: np.ndarray, other: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``k`` rows of each group by falling score, then id; rows with the same group, score and id count once."""
    order = np.lexsort((other, ~score, group))
    group, score, other = group[order], score[order], other[order]
    new = np.ones(len(group), bool)
    new[1:] = (group[1:] != group[:-1]) | (score[1:] != score[:-1]) | (other[1:] != other[:-1])
    group, score, other = group[new], score[new], other[new]
    first = np.arange(len(group)) - np.searchsorted(group, group) < k
    return group[first], score[first], other[first]


def _candidates(anchors: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]], low: np.ndarray, high: np.ndarray, same_label: bool, k: int):
    """The best ``k`` rows of this task for each window of scores of each anchor.

    ``anchors`` has for each vector size the places, ids, labels and vectors;
    ``low`` and ``high`` have one row an anchor and one column a window.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            length = batch.column("size").to_numpy()
            for d in np.intersect1d(length, list(anchors)):
                at, ids, labels, vectors = anchors[d]
                rows = batch.filter(pa.array(length == d))
                step = max(1, PAIRS_AT_ONCE // len(at))
                for start in range(0, rows.num_rows, step):
                    part = rows.slice(start, step)
                    other, label = part.column("id").to_numpy(), part.column("label").to_numpy()
                    score = _scores(vectors, _scaled(part.column("v")))
                    fits = ((labels[:, None] == label) == same_label) & (ids[:, None] != other)
                    for w in range(low.shape[1]):
                        a, b = np.nonzero(fits & (score >= low[at, w][:, None]) & (score <= high[at, w][:, None]))
                        found = _best(at[a] * low.shape[1] + w, score[a, b], other[b], k)
                        held.append(found)
                        size += len(found[0])
                    if size > HELD:
                        held = [_best(*(np.concatenate(c) for c in zip(*held)), k)]
                        size = len(held[0][0])
        if held:
            group, score, other = _best(*(np.concatenate(c) for c in zip(*held)), k)
            yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(score), pa.array(other)], ["window", "score", "id"])

    return find


def _emit(low: int, high: int, k: int):
    """Go once through pairs sorted by anchor and falling score: positives open windows, negatives fall into them."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, last, windows = None, None, []
        for batch in batches:
            out = []
            for of, down, negative, other in zip(*(batch.column(c).to_pylist() for c in ("anchor", "down", "negative", "id"))):
                score = ~down
                if of != anchor:
                    anchor, windows = of, []
                elif (down, negative, other) == last:
                    continue
                last = (down, negative, other)
                if not negative:
                    windows.append([other, score, 0])
                    continue
                for w in windows:
                    if w[2] < k and low * w[1] <= 100 * score <= high * w[1]:
                        w[2] += 1
                        out.append((of, w[0], w[2], other, w[1], score))
                windows = [w for w in windows if w[2] < k]
            columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6, [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()])]
            yield pa.RecordBatch.from_arrays(columns, MINED)

    return emit


MINED = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def mine(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3, low: int = 50, high: int = 95, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product with the anchor, of components scaled to
    integers. An anchor's positives are its ``n_positives`` best others of the same
    label. For each, the best ``n_negatives`` vectors of another label are
    returned that score ``low`` to ``high`` percent of it. Equal scores go by id.

    Every anchor is compared with every row. Tasks keep only pairs that can be
    in the result; these are sorted by anchor and falling score, and one pass
    over them finds the negatives of all positives, with a few open windows in
    memory. Anchors are taken ``ANCHORS`` at a time, so what tasks hold doesn't
    grow with the table.

    Rows without id or label, and null, empty or non-finite vectors take no part.
    Vectors of different sizes aren't compared. Repeated rows count once; of
    anchors with the same id only one counts. Other columns are ignored.
    """
    v = F.col(vector_col)
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    columns = [F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(label_col)).alias("label"), F.size(v).alias("size"), v.cast("array<double>").alias("v")]
    rows = vectors.where(usable).select(*columns)
    anchors = vectors.where(usable & is_anchor).select(*columns).groupBy("id").agg(F.min(F.struct("size", "label", "v")).alias("a"))
    anchors = stage(anchors.select("id", "a.*", F.pmod(F.xxhash64("id"), F.lit(1 << 20)).alias("place")), "anchors")
    parts, spark = -(-anchors.count() // ANCHORS), vectors.sparkSession
    spec, folder = "window long, score long, id long", new_folder(spark, "pairs")
    empty = spark.createDataFrame([], "anchor long, down long, negative boolean, id long")
    empty.write.parquet(f"{folder}/none")
    for k in range(parts):
        chunk = anchors.where(F.col("place") % parts == k).orderBy("id").toArrow().combine_chunks()
        if not chunk.num_rows:
            continue
        ids, labels, size = (chunk[c].to_numpy() for c in ("id", "label", "size"))
        held = {}
        for d in np.unique(size):
            at = np.flatnonzero(size == d)
            held[int(d)] = (at, ids[at], labels[at], _scaled(chunk["v"].combine_chunks().take(pa.array(at))))
        every = np.iinfo(np.int64)
        one = lambda x: np.full((len(ids), 1), x)
        found = rows.mapInArrow(_candidates(held, one(every.min), one(every.max), True, n_positives), spec).toArrow()
        group, score, other = _best(*(found[c].to_numpy() for c in ("window", "score", "id")), n_positives)
        window = np.arange(len(group)) - np.searchsorted(group, group)
        bottom, top = np.ones((len(ids), n_positives), np.int64), np.zeros((len(ids), n_positives), np.int64)
        bottom[group, window] = [-(-low * int(s) // 100) for s in score]
        top[group, window] = [high * int(s) // 100 for s in score]
        pairs = rows.mapInArrow(_candidates(held, bottom, top, False, n_negatives), spec)
        named = spark.createDataFrame(pa.table({"at": np.arange(len(ids)), "anchor": ids}))
        negatives = pairs.join(F.broadcast(named), F.floor(F.col("window") / n_positives) == F.col("at"))
        negatives = negatives.select("anchor", F.bitwise_not("score").alias("down"), F.lit(True).alias("negative"), "id")
        positives = spark.createDataFrame(pa.table({"anchor": ids[group], "down": ~score, "negative": np.zeros(len(group), bool), "id": other}))
        negatives.unionByName(positives).write.parquet(f"{folder}/{k}")
    pairs = spark.read.schema(empty.schema).option("recursiveFileLookup", True).parquet(folder)
    ordered = pairs.repartition("anchor").sortWithinPartitions("anchor", "down", "negative", "id")
    return ordered.mapInArrow(_emit(low, high, n_negatives), "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
