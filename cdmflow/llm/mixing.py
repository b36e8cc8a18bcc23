"""Mix sources to target weights by budgets that flow down a tree."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdmflow.llm.shared import stage

#: Ranges that an epoch's order is cut into; only the one where the budget ends is sorted.
RANGES = 4096


def count_tokens(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("long")


def share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its rows by ``weight``, none above its ``supply``.

    What a short row leaves goes to its siblings by weight. Rows fill up in the
    order of supply to weight, so running sums tell which ones are short.
    """
    w = Window.partitionBy(*parent).orderBy(F.col("supply") / F.col("weight"), "name")
    before, after = w.rowsBetween(Window.unboundedPreceding, -1), w.rowsBetween(0, Window.unboundedFollowing)
    rows = nodes.withColumn("spent", F.coalesce(F.sum("supply").over(before), F.lit(0.0))).withColumn("rest", F.sum("weight").over(after))
    short = F.col("spent") + F.col("supply") * F.col("rest") / F.col("weight") <= F.col("budget")
    rows = rows.withColumn("short", short)
    whole = Window.partitionBy(*parent)
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("short"), F.col("supply"))).over(whole), F.lit(0.0))
    weight = F.sum(F.when(~F.col("short"), F.col("weight"))).over(whole)
    return rows.withColumn("budget", F.when(F.col("short"), F.col("supply")).otherwise(F.col("weight") * left / weight)).drop("spent", "rest", "short", "weight")


def budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], total: float | None, max_epochs: int) -> DataFrame:
    """Add ``budget`` to leaves (``levels``, tokens): their part of ``total`` tokens, or of as many as there are.

    ``weights`` maps a node's path, such as ("web", "en"), to its weight among
    its siblings; others weigh 1. A leaf can give its tokens ``max_epochs``
    times. A shortage is made up by siblings first; only what a whole branch
    lacks goes to the branches beside it.
    """
    spark = leaves.sparkSession
    given = [(list(map(str, path)), float(w)) for path, w in weights.items()]
    given = spark.createDataFrame(given, "given array<string>, weight double")
    supply = leaves.withColumn("supply", F.col("tokens") * float(max_epochs))
    plan = supply.agg(F.sum("supply").alias("supply"), F.sum("tokens").alias("tokens"))
    plan = plan.select(F.least("supply", F.lit(total) if total is not None else F.col("tokens")).cast("double").alias("budget"), F.lit(0).alias("l_0"))
    for depth in range(1, len(levels) + 1):
        path = list(levels[:depth])
        nodes = supply.groupBy(*path).agg(F.sum("supply").alias("supply")).select(F.lit(0).alias("l_0"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"l_{i}") for i, c in enumerate(path, 1)], "supply")
        above = [f"l_{i}" for i in range(depth)]
        nodes = nodes.groupBy(*above, f"l_{depth}").agg(F.sum("supply").alias("supply")).where("supply > 0")
        nodes = nodes.withColumn("path", F.array(*[f"l_{i}" for i in range(1, depth + 1)])).join(given, F.col("path") == F.col("given"), "left")
        nodes = nodes.select(*above, f"l_{depth}", "supply", F.coalesce("weight", F.lit(1.0)).alias("weight"), F.col(f"l_{depth}").alias("name")).where("weight > 0")
        plan = share_out(nodes.join(plan, above), above).drop("supply", "name")
    return plan.drop("l_0")


def mix(docs: DataFrame, levels: Mapping[str, str], weights: Mapping[tuple, float], total: float | None = None, max_epochs: int = 4, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return the chosen rows of ``docs`` with ``copies``: how often each is to be read.

    ``levels`` names the tree's levels from the top and has the SQL that gets
    each from a row. A leaf whose budget exceeds its tokens gives whole epochs first.
    Of the next epoch it gives the longest prefix that fits, in an order that
    depends on ``seed``, the epoch and the id. That prefix ends at one value of
    the order, found by summing tokens over ranges of it and sorting only the
    last range, so no leaf is ever gathered or sorted whole.

    Null levels form a source of their own (named ""). Rows without tokens are
    not chosen. Repeated rows are chosen together. Columns of ``docs`` stay as
    they are, but for an earlier ``copies``.
    """
    docs = docs.drop("copies")
    names = [f"l_{i}" for i in range(1, len(levels) + 1)]
    leaf = [F.coalesce(F.expr(c).cast("string"), F.lit("")).alias(n) for n, c in zip(names, levels.values())]
    sizes = stage(docs.select(*leaf, F.col(id_col).alias("id"), count_tokens(F.col(text_col)).alias("tokens")).where("tokens > 0"), "sizes")
    leaves = stage(sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "leaves")
    plan = leaves.join(budgets(leaves, names, weights, total, max_epochs), names)
    plan = stage(plan.withColumn("epochs", F.floor(F.col("budget") / F.col("tokens") + 1e-9)).withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("epochs") * F.col("tokens"))).drop("tokens"), "plan")

    def place(key: str) -> Column:
        return F.xxhash64(F.lit(seed), F.col("epochs"), F.col(key).cast("string"))

    ordered = sizes.join(plan, names).withColumn("place", place("id")).withColumn("range", F.floor(F.shiftright("place", 32) / (2**32 // RANGES)))
    upto = Window.partitionBy(*names).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ordered.groupBy(*names, "range", "rest").agg(F.sum("tokens").alias("tokens")).withColumn("before", F.coalesce(F.sum("tokens").over(upto), F.lit(0)))
    last = ranges.where("before <= rest and before + tokens > rest").select(*names, "range", "before")
    tied = ordered.join(last, [*names, "range"]).groupBy(*names, "range", "rest", "before", "place").agg(F.sum("tokens").alias("tokens"))
    upto = Window.partitionBy(*names, "range").orderBy("place")
    ends = tied.withColumn("after", F.col("before") + F.sum("tokens").over(upto)).groupBy(*names).agg(F.min(F.when(F.col("after") > F.col("rest"), F.col("place"))).alias("end"))
    plan = stage(plan.join(ends, names, "left").select(*[F.col(n).alias(f"_{n}") for n in names], "epochs", "end"), "prefixes")

    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *leaf, F.col(id_col).alias("id"), (count_tokens(F.col(text_col)) > 0).alias("any"))
    found = row.where("any").join(plan, [F.col(n) == F.col(f"_{n}") for n in names])
    copies = F.col("epochs") + F.when(F.col("end").isNull() | (place("id") < F.col("end")), 1).otherwise(0)
    return found.withColumn("copies", copies.cast("int")).where("copies > 0").select("row.*", "copies")
