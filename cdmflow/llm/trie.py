"""Prefix trie of conversations, read from their sorted order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmflow.llm.shared import stage

#: Bytes of a prefix's digest.
WIDTH = 16
ROOT = bytes(WIDTH)
NODE = "prefix binary, depth int, place long, conv_id long, n_convs long, n_children long, n_leaves long, saved long, parent binary, parent_conv_id long, open boolean, ends array<long>"


def _with_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each prefix, from those of its turns: equal digests stand for equal prefixes."""
    for batch in batches:
        for k in range(0, batch.num_rows, 1024):
            part, keys = batch.slice(k, 1024), []
            for turns in part.column("turns"):
                digest, key = b"", []
                for turn in turns.as_py():
                    digest = hashlib.blake2b(digest + turn, digest_size=WIDTH).digest()
                    key.append(digest)
                keys.append(b"".join(key))
            yield pa.RecordBatch.from_arrays([part.column("conv_id"), pa.array(keys, pa.binary()), part.column("sizes")], ["conv_id", "key", "sizes"])


def _prefixes(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The digests of all keys in a row, as two numbers each, and how many each key has."""
    length = np.array([len(k.as_py()) // WIDTH for k in keys], np.int64)
    return np.frombuffer(b"".join(k.as_py() for k in keys), np.uint64).reshape(-1, 2), length


def _common(flat: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many turns each key but the first shares with the one before it."""
    start = np.cumsum(length) - length
    n = np.minimum(length[1:], length[:-1])
    pair = np.repeat(np.arange(len(n)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    equal = (flat[start[pair] + at] == flat[start[pair + 1] + at]).all(axis=1)
    return np.bincount(pair[equal], minlength=len(n))


class RangeMinimum:
    """Minima of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            half, last = 1 << (len(self.levels) - 1), self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum from ``first`` to ``last``, both included."""
        level, out = np.frexp(last - first + 1)[1] - 1, np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            of = level == k
            out[of] = np.minimum(self.levels[k][first[of]], self.levels[k][last[of] + 1 - (1 << k)])
        return out

    def reach(self, at: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How far one can go from ``at`` to the right (step 1) or left (-1) over values of at least ``least``.

        A binary search: the longest range first, then half of it, and so on.
        Returns the last such place; to the right, ``at`` itself doesn't count.
        """
        at = at + 1 if step > 0 else at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            first = at if step > 0 else at + 1 - (1 << k)
            inside = (first >= 0) & (first < len(self.levels[k]))
            inside[inside] = self.levels[k][first[inside]] >= least[inside]
            at = at + step * (inside << k)
        return at - 1 if step > 0 else at


def _block(convs: np.ndarray, flat: np.ndarray, length: np.ndarray, sizes: np.ndarray, before: int, after: int, place: int) -> pa.RecordBatch:
    """All nodes of a block of sorted conversations.

    ``before`` and ``after`` are the turns shared with the conversations around
    the block, -1 at the ends of the table. A node whose members go on there is
    open: its numbers hold for this block.
    """
    n, start = len(convs), np.cumsum(length) - length
    shared = np.concatenate([[before], _common(flat, length), [after]])
    low = shared[:-1].copy()
    low[0] = -1
    count = length - low
    first_node = np.cumsum(count) - count
    row = np.repeat(np.arange(n), count)
    depth = np.arange(count.sum()) - first_node[row] + low[row] + 1
    node = lambda r, d: first_node[r] + d - low[r] - 1
    running = np.append(0, np.cumsum(sizes))
    size = lambda r, d: running[start[r] + np.maximum(d, 0)] - running[start[r]]

    # Members of a node: the conversations around this one that share ``depth`` turns with their neighbours.
    table = RangeMinimum(shared)
    last = table.reach(row, depth, 1)
    left, right = shared[row] >= depth, last == n
    last = np.minimum(last, n - 1)
    up = np.maximum(table.reach(row, depth - 1, -1), 0)
    top = depth == 0
    parent = np.where(top, 0, node(np.where(top, 0, up), depth - 1))

    rows = np.arange(n)
    own = node(np.maximum(table.reach(rows, length, -1), 0), length)
    leaf = np.append(0, np.cumsum(shared[1:] < length))
    twice = size(rows, shared[:-1])
    total = np.append(0, np.cumsum(twice))
    saved = total[last + 1] - total[row + 1] - (last - row) * size(row, depth - 1) + np.where(left, twice[row] - size(row, depth - 1), 0)
    conv = RangeMinimum(convs).least(row, last)
    is_open = left | right
    prefix = lambda r, d: [ROOT if top else flat[at].tobytes() for top, at in zip((d <= 0).tolist(), (start[r] + d - 1).tolist())]

    ended = np.bincount(own, minlength=len(row))
    ends = pa.ListArray.from_arrays(np.append(0, np.cumsum(ended)).astype(np.int32), convs[np.argsort(own, kind="stable")])
    columns = {
        "prefix": pa.array(prefix(row, depth), pa.binary()),
        "depth": pa.array(depth.astype(np.int32)),
        "place": pa.array(place + row),
        "conv_id": pa.array(conv),
        "n_convs": pa.array(last - row + 1),
        "n_children": pa.array(np.bincount(parent[~left & ~top], minlength=len(row))),
        "n_leaves": pa.array(leaf[last + 1] - leaf[row]),
        "saved": pa.array(saved),
        "parent": pa.array(prefix(row, depth - 1), pa.binary()),
        "parent_conv_id": pa.array(conv[parent], mask=top | is_open[parent]),
        "open": pa.array(is_open),
        "ends": ends,
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _shared_turns(a: pa.Scalar, b: pa.Scalar) -> int:
    return int(_common(*_prefixes([a, b]))[0])


def _between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that each part's first conversation shares with the last one of the part before."""
    last = None
    for batch in batches:
        for part, first, end in zip(*(batch.column(c) for c in ("part", "first", "last"))):
            yield pa.RecordBatch.from_arrays([pa.array([part.as_py()]), pa.array([-1 if last is None else _shared_turns(last, first)])], ["part", "shared"])
            last = end


def _nodes(parts: dict[int, tuple[int, int, int]]):
    """Nodes of one sorted part after the other; ``parts`` has the turns shared before and after, and the first place."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before, place = None, 0, 0

        def done(after):
            flat, length = _prefixes(held.column("key"))
            sizes = held.column("sizes").flatten().to_numpy()
            return _block(held.column("conv_id").to_numpy(), flat, length, sizes, before, after, place)

        for batch in batches:
            part = batch.column("part").to_numpy()
            for rows in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
                if not len(rows):
                    continue
                block = batch.slice(rows[0], len(rows))
                if held is not None and held.column("part")[0] == block.column("part")[0]:
                    between = _shared_turns(held.column("key")[-1], block.column("key")[0])
                    yield done(between)
                    before, place = between, place + held.num_rows
                else:
                    if held is not None:
                        yield done(parts[held.column("part")[0].as_py()][1])
                    before, _, place = parts[int(part[rows[0]])]
                held = block
        if held is not None:
            yield done(parts[held.column("part")[0].as_py()][1])

    return blocks


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Return the nodes of the trie over all conversations, and which conversations end where.

    A node is a distinct sequence of first turns (role, text); the root has
    none. Its members are the conversations that begin with it. In sorted order
    they are neighbours, from ``place`` on. ``nodes`` has prefix (a digest that
    names the node), depth, place, conv_id (its smallest member), parent_conv_id
    (that of the parent), n_convs, n_children, n_leaves (nodes without children
    in its subtree) and saved: the characters of all repeats of turns in its
    subtree, its own last turn included. ``ends`` has, for nodes where
    conversations end, their ids in rising order, in rows by rising ``place``.

    Turns are ordered by ``turn_col``, null first, and equal ones by content;
    repeated rows are turns of their own. Null roles and texts count as empty.
    Rows without a conversation are left out. ``conversations`` may name ids
    without turns, which end at the root. No conversations give no nodes. Other
    columns are ignored. Digests of one conversation's turns must fit in a task,
    its texts need not.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)), 1, WIDTH)
    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.struct(F.col(turn_col).alias("turn"), digest.alias("digest"), F.length(text).cast("long").alias("size")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv_col).cast("long").alias("conv_id")), allowMissingColumns=True)
    held = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    held = held.select("conv_id", F.col("t.digest").alias("turns"), F.col("t.size").alias("sizes"))
    keyed = stage(held.mapInArrow(_with_prefixes, "conv_id long, key binary, sizes array<long>"), "conversations")

    order = ["key", "conv_id"]
    ranged = stage(keyed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()), "sorted-conversations")
    edges = ranged.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"), F.count("*").alias("n"))
    edges = stage(edges, "edges")
    shared = edges.select("part", "first", "last").repartition(1).sortWithinPartitions("part").mapInArrow(_between, "part long, shared long")
    found = edges.select("part", "n").join(shared, "part").orderBy("part").collect()  # three numbers a part
    parts, place = {}, 0
    for r, after in zip(found, [*(r.shared for r in found[1:]), -1]):
        parts[r.part] = (r.shared, after, place)
        place += r.n

    dealt = ranged.repartitionById(max(parts, default=0) + 1, F.col("part")).sortWithinPartitions("part", *order)
    pieces = stage(dealt.mapInArrow(_nodes(parts), NODE), "trie")
    whole = pieces.where("not open").drop("ends", "open")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    joined = pieces.where("open").groupBy("prefix", "depth").agg(F.min("place").alias("place"), F.min("conv_id").alias("conv_id"), *sums, F.min("parent").alias("parent"), F.min("parent_conv_id").alias("parent_conv_id"))
    joined = stage(joined, "open-nodes")
    above = joined.select(F.col("prefix").alias("above"), F.col("conv_id").alias("above_conv_id"))
    known = F.col("parent_conv_id").isNotNull() | (F.col("depth") == 0)
    nodes = whole.unionByName(joined)
    rest = nodes.where(~known).join(above, F.col("parent") == F.col("above")).withColumn("parent_conv_id", F.col("above_conv_id"))
    nodes = nodes.where(known).unionByName(rest.drop("above", "above_conv_id")).drop("parent")
    return nodes, pieces.where("size(ends) > 0").select("prefix", "place", "ends")
