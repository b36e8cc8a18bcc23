"""Derived tables: observation periods, ingredient roll-up and eras.

Eras are gaps and islands per key: in order of start, a row opens a new
island when it is first or its start is more than ``gap`` days after the
greatest end of *all* earlier rows (a framed running ``max``, not ``lag``, so
that an enclosing long interval keeps later short ones inside).  A running
sum of the opening flags numbers the islands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdmflow.operators.mappers import surrogate_key

PERIOD_TYPE_CONCEPT = 32882
ERA_GAP_DAYS = 30


def collapse_intervals(df: DataFrame, keys: list[str], start: str, end: str, gap: int) -> DataFrame:
    """Merge intervals per key into islands.

    Returns ``keys, island_start, island_end, rows, covered_days`` where
    ``covered_days`` sums each row's inclusive length.

    Rows that start on the same day share an island, so they are combined
    first, within each task before any shuffle.  The windows then see at most
    one row per key and calendar day, however many rows a key has.
    """
    days = df.groupBy(*keys, start).agg(
        F.max(end).alias("_end"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.datediff(end, start) + 1).alias("_covered"),
    )
    ordered = Window.partitionBy(*keys).orderBy(start)
    earlier_end = F.max("_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(earlier_end.isNull() | (F.col(start) > F.date_add(earlier_end, gap)), 1).otherwise(0)
    numbered = days.withColumn("_opens", opens).withColumn(
        "_island", F.sum("_opens").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*keys, "_island").agg(
        F.min(start).alias("island_start"),
        F.max("_end").alias("island_end"),
        F.sum("_rows").alias("rows"),
        F.sum("_covered").alias("covered_days"),
    ).drop("_island")


def observation_period(event_frames: list[DataFrame]) -> DataFrame:
    """Per person, the earliest to the latest non-null event date.

    Each input frame has ``person_source_value, start_date, end_date``.
    Aggregation is partial per input partition before the shuffle, so the hot
    patient costs one combined row per task.
    """
    events = event_frames[0]
    for f in event_frames[1:]:
        events = events.unionByName(f)
    lo = F.least("start_date", "end_date")
    hi = F.greatest("start_date", "end_date")
    periods = events.where(F.col("person_source_value").isNotNull()).groupBy("person_source_value").agg(
        F.min(lo).alias("observation_period_start_date"), F.max(hi).alias("observation_period_end_date")
    )
    periods = periods.where(F.col("observation_period_start_date").isNotNull())
    return periods.select(
        surrogate_key(F.lit("observation_period"), F.col("person_source_value")).alias("observation_period_id"),
        "person_source_value",
        "observation_period_start_date",
        "observation_period_end_date",
        F.lit(PERIOD_TYPE_CONCEPT).alias("period_type_concept_id"),
    )


def ingredient_rollup(exposures: DataFrame, concept: DataFrame, ancestor: DataFrame) -> DataFrame:
    """Each exposure paired with every standard ingredient above its concept.

    The closure is first cut to ingredient ancestors (a vocabulary-sized
    frame); exposures then meet it on the descendant id.  Combination drugs
    give one row per ingredient; concepts with no ingredient above them
    (vaccines, concept 0) give none.
    """
    ingredients = concept.where((F.col("concept_class_id") == "Ingredient") & (F.col("standard_concept") == "S")).select(
        F.col("concept_id").alias("ingredient_concept_id")
    )
    closure = ancestor.select(
        F.col("ancestor_concept_id").alias("ingredient_concept_id"), F.col("descendant_concept_id").alias("concept_id")
    ).join(ingredients, "ingredient_concept_id", "left_semi")
    closure = closure.dropDuplicates(["ingredient_concept_id", "concept_id"])
    drugs = exposures.where(F.col("concept_id") != 0)
    return drugs.join(closure, "concept_id").select(
        "person_source_value",
        "source_id",
        F.col("ingredient_concept_id").cast("long"),
        "start_date",
        "end_date",
    )


def drug_era(rollup: DataFrame, gap: int = ERA_GAP_DAYS) -> DataFrame:
    """Eras of ingredient exposure per person, with exposure counts and uncovered days."""
    rows = rollup.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    islands = collapse_intervals(rows, ["person_source_value", "ingredient_concept_id"], "start_date", "end_date", gap)
    span = F.datediff("island_end", "island_start") + 1
    return islands.select(
        surrogate_key(F.lit("drug_era"), "person_source_value", "ingredient_concept_id", "island_start").alias("drug_era_id"),
        "person_source_value",
        F.col("ingredient_concept_id").alias("drug_concept_id"),
        F.col("island_start").alias("drug_era_start_date"),
        F.col("island_end").alias("drug_era_end_date"),
        F.col("rows").cast("int").alias("drug_exposure_count"),
        F.greatest(F.lit(0), span - F.col("covered_days")).cast("int").alias("gap_days"),
    )


def condition_era(conditions: DataFrame, gap: int = ERA_GAP_DAYS) -> DataFrame:
    """Eras of a condition concept per person; an open end counts as the start day."""
    rows = conditions.where((F.col("concept_id") != 0) & F.col("start_date").isNotNull()).select(
        "person_source_value",
        "concept_id",
        "start_date",
        F.coalesce(F.col("end_date"), F.col("start_date")).alias("end_date"),
    )
    islands = collapse_intervals(rows, ["person_source_value", "concept_id"], "start_date", "end_date", gap)
    return islands.select(
        surrogate_key(F.lit("condition_era"), "person_source_value", "concept_id", "island_start").alias("condition_era_id"),
        "person_source_value",
        F.col("concept_id").alias("condition_concept_id"),
        F.col("island_start").alias("condition_era_start_date"),
        F.col("island_end").alias("condition_era_end_date"),
        F.col("rows").cast("int").alias("condition_occurrence_count"),
    )
