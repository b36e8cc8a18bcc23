"""Helpers that several text operators use: written stages, hot-key joins and runs of sorted rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmflow.session import shared_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for new files under the folder that all executors share."""
    return f"{shared_dir(spark)}/cdmflow-llm/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts lineage, so a lost executor costs a re-read, and gives the
    planner the true size: it broadcasts a side only when that is small.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def same(a: str, b: str) -> Column:
    """Equality of two long columns that makes a join deal out both sides anew.

    A side that was just grouped by its key would otherwise keep that layout,
    and adaptive execution can split a hot key only where both sides have a
    shuffle of their own.
    """
    return F.bitwise_not(a) == F.bitwise_not(b)


def split_hot(rows: DataFrame, keys: list[str], row: str, part_rows: int) -> DataFrame:
    """Add low, high and part, so that all pairs of a key's rows meet in groups of bounded size.

    A key with more than ``part_rows`` rows is cut into parts by a hash of
    ``row``. Each row goes to a group for every other part, and two rows meet in
    the one group (low, high) of their parts.
    """
    rows = rows.withColumn("key", F.xxhash64(*keys))
    hot = rows.groupBy("key").count().where(F.col("count") > part_rows).select(F.col("key").alias("hot"), F.ceil(F.col("count") / part_rows).cast("int").alias("parts"))
    rows = rows.join(stage(hot, "hot-keys"), same("key", "hot"), "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("part", F.pmod(F.xxhash64(row), "parts").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return rows.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("key", "hot", "parts", "other")


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no run of equal ``keys`` is cut in two.

    Memory holds one batch and the longest run, never the whole partition.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        differs = np.zeros(batch.num_rows, bool)
        for k in keys:
            column = batch.column(k).to_numpy(zero_copy_only=False)
            differs |= column != column[-1]
        before = np.flatnonzero(differs)
        cut = int(before[-1]) + 1 if len(before) else 0
        first = {k: batch.column(k)[0].as_py() for k in keys}
        if held and any(held[-1].column(k)[held[-1].num_rows - 1].as_py() != v for k, v in first.items()):
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def run_ids(columns: list[np.ndarray]) -> np.ndarray:
    """Number the runs of equal rows in sorted columns from 0."""
    new = np.zeros(len(columns[0]), bool)
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.cumsum(new)
