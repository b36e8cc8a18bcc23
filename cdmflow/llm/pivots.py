"""Near-duplicate embeddings by an index of pivot permutations."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmflow.llm.components import connected_components, stars
from cdmflow.llm.shared import run_ids, runs, same, split_hot, stage

#: Largest number of vectors of one list that a task compares with as many others.
PART_ROWS = 1024
#: Vectors of one size among which pivots are sought.
CANDIDATES = 4096


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows scaled to length 1 in double precision; all have the same number of components."""
    v = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _apart(candidates: np.ndarray, n_pivots: int, least: float) -> np.ndarray:
    """The first ``n_pivots`` candidates that lie apart.

    Several pivots in one group of near copies would be the nearest ones of all
    its members, in an order that is mere noise. So each group gets one: two
    vectors linked to the same third one have at least the cosine 2 least^2 - 1.
    """
    limit, chosen = 2 * least**2 - 1, candidates[:1]
    for v in candidates[1:]:
        if len(chosen) == n_pivots:
            break
        if (chosen @ v).max() < limit:
            chosen = np.vstack([chosen, v])
    return chosen


def _post(pivots: dict[int, np.ndarray], prefix: int):
    """Describe vectors by their nearest pivots in order, and post each to the list of every two of them."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy()
            for d in np.unique(size):
                rows = batch.filter(pa.array(size == d))
                for k in range(0, rows.num_rows, 4096):
                    part = rows.slice(k, 4096)
                    near = np.argsort(-(_unit(part.column("v")) @ pivots[d].T), axis=1, kind="stable")[:, :prefix].astype(np.int32)
                    pairs = list(combinations(range(near.shape[1]), 2)) or [(0, 0)]
                    low = np.stack([np.minimum(near[:, a], near[:, b]) for a, b in pairs], axis=1)
                    high = np.stack([np.maximum(near[:, a], near[:, b]) for a, b in pairs], axis=1)
                    lists = pa.ListArray.from_arrays(np.arange(0, low.size + 1, low.shape[1], dtype=np.int32), (low * 65536 + high).ravel())
                    yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "lists"])

    return post


def _verify(keys: list[str], least: float):
    """Count the links of each vector with others of its list, and connect them.

    Two vectors meet in the list of every two pivots that they share. A link
    counts only in the first of these, so it counts once.
    """

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, keys):
            run = run_ids([rows[k].to_numpy() for k in keys])
            ids, copies, part, at = (rows[k].to_numpy() for k in ("id", "n", "part", "list"))
            low, high = rows["low"].to_numpy(), rows["high"].to_numpy()
            vectors, lists = rows["v"].combine_chunks(), rows["lists"].combine_chunks()
            found = []
            for one in np.split(np.arange(len(run)), np.flatnonzero(np.diff(run)) + 1):
                if len(one) < 2:
                    continue
                v = _unit(vectors.slice(one[0], len(one)))
                a, b = np.nonzero(np.triu(v @ v.T >= least, 1))
                if low[one[0]] != high[one[0]]:
                    apart = part[one][a] != part[one][b]
                    a, b = a[apart], b[apart]
                if not len(a):
                    continue
                own = lists.slice(one[0], len(one)).flatten().to_numpy().reshape(len(one), -1)
                for k in range(0, len(a), 1 << 16):
                    x, y = a[k : k + (1 << 16)], b[k : k + (1 << 16)]
                    shared = np.where((own[x][:, :, None] == own[y][:, None, :]).any(axis=2), own[x], np.iinfo(np.int32).max).min(axis=1)
                    first = shared == at[one[0]]
                    found.append((one[x[first]], one[y[first]]))
            if not found:
                continue
            a, b = (np.concatenate(side) for side in zip(*found))
            ends = np.concatenate([a, b])
            nodes, where = np.unique(ids[ends], return_inverse=True)
            links = np.bincount(where, np.concatenate([copies[b], copies[a]])).astype(np.int64)
            child, root = stars(ids[a], ids[b])
            up = nodes.copy()
            up[np.searchsorted(nodes, child)] = root
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links), pa.array(up)], ["node", "links", "root"])

    return verify


def near_duplicates(vectors: DataFrame, least: float = 0.93, n_pivots: int = 128, prefix: int = 6, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Return (id, n_links, component_id) for every row of ``vectors``.

    Two rows with the same label are linked if the cosine of their vectors is at
    least ``least``. Candidates share two of their ``prefix`` nearest pivots, out
    of ``n_pivots`` vectors chosen by a hash, none near another: at a cosine of 0.93 that finds 99 %
    of the links between random directions, and more at higher ones. All
    vectors are indexed. Equal vectors are one entry with a count. Rows without
    a label, and null, empty, zero or non-finite vectors, link with nothing.
    Rows without an id get links but name no component. Other columns are
    ignored.
    """
    v, label = F.col(vector_col), F.col(label_col)
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = label.isNotNull() & F.forall(v, number) & F.exists(v, lambda x: x != 0)
    key = [F.xxhash64(label, v).alias("key"), F.xxhash64(F.lit(1), v, label).alias("check")]
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.when(F.coalesce(usable, F.lit(False)), v.cast("array<float>" if "float" in dict(vectors.dtypes)[vector_col] else "array<double>")).alias("v"), label.alias("label"), *key)
    valid = rows.where("v is not null and id is not null")
    groups = stage(valid.groupBy("key", "check").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.first("v").alias("v"), F.first(F.xxhash64("label")).alias("label")).withColumn("size", F.size("v")), "vectors")

    sizes = [r["size"] for r in groups.select("size").distinct().collect()]  # one for each embedding model
    candidates = lambda d: groups.where(F.col("size") == d).orderBy(F.xxhash64("key"), "check").limit(max(CANDIDATES, n_pivots)).select("v").toArrow()["v"]
    pivots = {d: _apart(_unit(candidates(d).combine_chunks()), n_pivots, least) for d in sizes}
    posted = groups.select("id", "n", "label", "size", "v")
    posted = posted.mapInArrow(_post(pivots, prefix), posted.schema.simpleString()[7:-1].replace(":", " ").replace(",", ", ") + ", lists array<int>")
    posted = split_hot(posted.withColumn("list", F.explode("lists")), ["label", "size", "list"], "id", PART_ROWS)
    keys = ["label", "size", "list", "low", "high"]
    found = stage(posted.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_verify(keys, least), "node long, links long, root long"), "links")

    linked = connected_components(found.where("node <> root").select("node", "root"))
    counts = found.groupBy(F.col("node").alias("counted")).agg(F.sum("links").alias("links"))
    known = groups.select("key", "check", "id", "n").join(counts, same("id", "counted"), "left").join(linked, same("id", "node"), "left")
    known = stage(known.where("n > 1 or links > 0").select(F.col("key").alias("of"), F.col("check").alias("of_check"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")), "known")
    joined = rows.select("id", "key", "check", F.col("v").isNotNull().alias("valid")).join(known, same("key", "of") & (F.col("check") == F.col("of_check")) & F.col("valid"), "left")
    return joined.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id"))
