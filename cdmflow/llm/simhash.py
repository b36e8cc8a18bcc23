"""Near-duplicate texts by SimHash fingerprints and a hierarchical index in Gray order."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cdmflow.llm.components import STAR, connected_components, stars
from cdmflow.llm.shared import run_ids, runs, same, split_hot, stage

#: Children of an index node.
FAN = 16
#: Largest number of fingerprints of one upper node that a task compares with as many others.
PART_ROWS = 1024
#: Row pairs that are compared at once.
PAIRS_AT_ONCE = 1 << 18


def simhash(text: str | None, shingle: int) -> int:
    """64 majority bits over the XXH64 hashes (seed 42) of a text's word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    last = ends[shingle - 1 :] - 1 if len(words) > shingle else ends[-1:] - 1
    first = np.concatenate([[0], ends])[: len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first.tolist(), last.tolist())], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    @arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(t.as_py(), shingle) for t in texts), pa.int64(), size=len(texts))

    return of(text)


def gray_rank(fp: Column) -> Column:
    """Place of a bit pattern in Gray order, where neighbours differ in few bits."""
    for shift in (1, 2, 4, 8, 16, 32):
        fp = fp.bitwiseXOR(F.shiftrightunsigned(fp, shift))
    return fp


def close_pairs(run: np.ndarray, fp: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs in the same run that differ in at most ``max_bits`` bits, some at a time.

    Rows come sorted by run and Gray rank. Every ``FAN`` neighbours get an upper
    node with the bits that all of them share, and so on up to one root a run.
    The search goes down from pairs of roots and drops a pair of nodes, with
    all that is below it, once their shared bits differ in too many places. It
    goes into depth first, so that it never holds many pairs.
    """
    levels = [(np.arange(len(fp) + 1), run, fp, fp)]
    while True:
        _, r, ones, some = levels[-1]
        start = np.flatnonzero((np.arange(len(r)) - np.searchsorted(r, r)) % FAN == 0)
        levels.append((np.append(start, len(r)), r[start], np.bitwise_and.reduceat(ones, start), np.bitwise_or.reduceat(some, start)))
        if len(np.unique(r)) == len(start):
            break
    roots = np.arange(len(levels[-1][1]))
    todo = [(len(levels) - 1, roots, roots)]
    while todo:
        level, a, b = todo.pop()
        if level == 0:
            yield a[a < b], b[a < b]
            continue
        most = PAIRS_AT_ONCE // FAN**2
        if len(a) > most:
            todo += [(level, a[most:], b[most:]), (level, a[:most], b[:most])]
            continue
        start, (_, _, ones, some) = levels[level][0], levels[level - 1]
        wide, high = start[b + 1] - start[b], start[a + 1] - start[a]
        n = wide * high
        pair = np.repeat(np.arange(len(a)), n)
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        i, j = start[a][pair] + place // wide[pair], start[b][pair] + place % wide[pair]
        ahead = i <= j
        i, j = i[ahead], j[ahead]
        shared = ~(ones[i] ^ some[i]) & ~(ones[j] ^ some[j])
        near = np.bitwise_count((ones[i] ^ ones[j]) & shared) <= max_bits
        todo.append((level - 1, i[near], j[near]))


def _link(max_bits: int):
    keys = ["node", "pattern", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, keys):
            ids, fp = rows["id"].to_numpy(), rows["fp"].to_numpy().view(np.uint64)
            for a, b in close_pairs(run_ids([rows[k].to_numpy() for k in keys]), fp, max_bits):
                child, root = stars(ids[a], ids[b])
                yield pa.RecordBatch.from_arrays([pa.array(child), pa.array(root)], ["child", "root"])

    return link


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Connect all rows (id long, fp long) whose fingerprints differ in at most ``max_bits`` bits.

    Bits are split into ``max_bits + 2`` blocks. Two fingerprints that are close
    agree in two whole blocks at least, so they share one of the upper nodes
    "these two blocks have this pattern". Nodes are dealt out to tasks; a node
    with many rows is cut into parts, and each two parts meet in a task of
    their own. Returns links (child, root) with the same connected components.
    """
    edge = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edge, edge[1:])]
    masks = [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(blocks, 2)]
    upper = F.explode(F.array(*[F.struct(F.lit(n).alias("node"), F.col("fp").bitwiseAND(F.lit(m)).alias("pattern")) for n, m in enumerate(masks)]))
    rows = prints.select("id", "fp", upper.alias("up")).select("id", "fp", "up.node", "up.pattern")
    rows = split_hot(rows, ["node", "pattern"], "fp", PART_ROWS).drop("part")
    keys = ["node", "pattern", "low", "high"]
    return rows.repartition(*keys).sortWithinPartitions(*keys, gray_rank(F.col("fp"))).mapInArrow(_link(max_bits), STAR)


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, fingerprint, component_id, text_hash) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links between
    fingerprints that differ in at most ``max_bits`` bits. Null and empty texts
    have fingerprint 0 and link like any other. Repeated rows stay, each with
    the same component. A row without an id belongs to its group but never
    names it. ``text_hash`` tells rows with the same id apart; it is Spark's
    ``xxhash64`` of the text. Other columns are ignored. The search is exact: no close pair is
    missed, and copies are reduced to one row a fingerprint before it.
    """
    prints = stage(docs.select(F.col(id_col).cast("long").alias("id"), fingerprint(F.col(text_col), shingle).alias("fp"), F.xxhash64(text_col).alias("text_hash")), "fingerprints")
    groups = stage(prints.groupBy("fp").agg(F.min("id").alias("first"), F.count("*").alias("n")), "groups")
    linked = connected_components(link_fingerprints(groups.where("first is not null").select(F.col("first").alias("id"), "fp"), max_bits))
    # Only copies and linked groups need a look-up; any other row is its own component.
    named = groups.join(linked, same("first", "node"), "left").where("n > 1 or component is not null")
    named = stage(named.select(F.col("fp").alias("of"), F.coalesce("component", "first").alias("component")), "named")
    return prints.join(named, same("fp", "of"), "left").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.coalesce("component", "id").alias("component_id"), "text_hash"
    )
