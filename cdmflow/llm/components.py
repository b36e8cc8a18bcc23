"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmflow.llm.shared import same, stage

STAR = "child long, root long"


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links to one per node: each node with the smallest node that these links connect it to."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while True:
        li, lj = label[i], label[j]
        apart = li != lj
        if not apart.any():
            break
        li, lj = li[apart], lj[apart]
        np.minimum.at(label, np.maximum(li, lj), np.minimum(li, lj))
        while (label != label[label]).any():
            label = label[label]
    child = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[child], nodes[label[child]]


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        child, root = stars(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(child), pa.array(root)], ["child", "root"])


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node that is not the smallest of its component.

    ``links`` has two long columns without nulls; order, repeats and self-links
    don't matter. Nodes that are missing from the result are their own
    component. Each round moves links to the smallest known neighbour of either
    end, so the number of rounds grows with the logarithm of a component's
    width. Groupings are pre-aggregated and joins can be split, so one
    component may hold a third of all nodes.
    """
    tree = stage(links.mapInArrow(_reduce, STAR).distinct(), "links")
    while not _settled(tree):
        up = tree.groupBy(F.col("child").alias("node")).agg(F.min("root").alias("low"))
        lifted = tree.join(up, same("root", "node"), "left").select("child", F.coalesce("low", "root").alias("root")).distinct()
        lifted = stage(lifted, "lifted")
        up = lifted.groupBy(F.col("child").alias("node")).agg(F.min("root").alias("low"))
        moved = lifted.join(up, same("child", "node")).where("root <> low").select(F.col("root").alias("child"), F.col("low").alias("root"))
        tree = stage(up.select(F.col("node").alias("child"), F.col("low").alias("root")).union(moved).distinct(), "links")
    return tree.select(F.col("child").alias("node"), F.col("root").alias("component"))


def _settled(tree: DataFrame) -> bool:
    """Whether each child has one root and no root is a child."""
    ends = tree.select(F.col("child").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(tree.select("root", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty()
