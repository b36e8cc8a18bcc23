"""Cohort building blocks.

A cohort definition is a chain of DataFrame operators keyed on the person:

    concept_set -> condition_entry | drug_entry -> [first_occurrence]
    -> [age_at_entry] -> require_observation -> limit_events
    -> [apply_inclusion_rules -> limit_events] -> cohort_exit -> collapse_cohort

Events carry ``person_source_value, source_id, start_date, end_date``.
``first_occurrence`` keeps the first-ever event *before* the observation test;
``limit_events`` keeps the first *qualifying* event after it, so the two give
different cohorts on the same data.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdmflow.operators.derived import collapse_intervals

EVENT_COLUMNS = ["person_source_value", "source_id", "start_date", "end_date"]


def condition_entry(conditions: DataFrame, concepts: DataFrame) -> DataFrame:
    """Conditions whose concept is in the set; end = end ?? start + 1 day."""
    cs = concepts.select("concept_id").distinct()
    hits = conditions.join(cs, "concept_id", "left_semi")
    return hits.select(
        "person_source_value",
        "source_id",
        "start_date",
        F.coalesce(F.col("end_date"), F.date_add("start_date", 1)).alias("end_date"),
    )


def drug_entry(drugs: DataFrame, concepts: DataFrame) -> DataFrame:
    """Exposures in the set; end = end ?? start + days supply ?? start + 1 day."""
    cs = concepts.select("concept_id").distinct()
    hits = drugs.join(cs, "concept_id", "left_semi")
    supply = F.col("days_supply") if "days_supply" in drugs.columns else F.lit(None).cast("int")
    return hits.select(
        "person_source_value",
        "source_id",
        "start_date",
        F.coalesce(F.col("end_date"), F.date_add("start_date", supply), F.date_add("start_date", 1)).alias("end_date"),
    )


def _first_per_person(events: DataFrame) -> DataFrame:
    """The event with the least (start_date, source_id nulls last) per person.

    ``min_by`` combines map-side, so a person with a large share of the
    events costs one partial row per task rather than one oversized window.
    """
    others = [c for c in events.columns if c != "person_source_value"]
    order = F.struct(F.col("start_date"), F.col("source_id").isNull(), F.col("source_id"))
    first = events.groupBy("person_source_value").agg(F.min_by(F.struct(*others), order).alias("_e"))
    return first.select("person_source_value", *[F.col(f"_e.{c}").alias(c) for c in others])


def first_occurrence(events: DataFrame) -> DataFrame:
    """Each person's first-ever entry event, by start then id."""
    return _first_per_person(events)


def age_at_entry(events: DataFrame, persons: DataFrame, min_age: int) -> DataFrame:
    """Events where year(start) - year_of_birth >= min_age."""
    years = persons.select("person_source_value", "year_of_birth")
    joined = events.join(years, "person_source_value")
    return joined.where(F.year("start_date") - F.col("year_of_birth") >= min_age).drop("year_of_birth")


def require_observation(events: DataFrame, periods: DataFrame, prior_days: int, post_days: int) -> DataFrame:
    """Events inside a period with ``prior_days`` before and ``post_days`` after.

    An equi-join on the person plus a range predicate; adds ``op_start_date``
    and ``op_end_date`` for the exit rule.
    """
    p = periods.select(
        "person_source_value",
        F.col("observation_period_start_date").alias("op_start_date"),
        F.col("observation_period_end_date").alias("op_end_date"),
    )
    joined = events.join(p, "person_source_value")
    return joined.where(
        (F.date_add("op_start_date", prior_days) <= F.col("start_date"))
        & (F.date_add("start_date", post_days) <= F.col("op_end_date"))
    )


def limit_events(events: DataFrame) -> DataFrame:
    """Each person's first qualifying event by date, then id."""
    return _first_per_person(events)


def cohort_exit(events: DataFrame) -> DataFrame:
    """End each row at the earliest candidate end on or after its start.

    The only candidate is the observation period's end, so the exit is that
    end (never before the start, which ``require_observation`` guarantees).
    """
    end = F.when(F.col("op_end_date") >= F.col("start_date"), F.col("op_end_date"))
    return events.select("person_source_value", "source_id", "start_date", end.alias("end_date"))


def collapse_cohort(rows: DataFrame, pad_days: int = 0) -> DataFrame:
    """Merge a person's overlapping rows after padding ends by ``pad_days``."""
    islands = collapse_intervals(rows, ["person_source_value"], "start_date", "end_date", pad_days)
    return islands.select(
        "person_source_value", F.col("island_start").alias("cohort_start_date"), F.col("island_end").alias("cohort_end_date")
    )


# ------------------------------------------------------------ inclusion rules


@dataclass(frozen=True)
class InclusionRule:
    """A named test an entry event may meet.

    ``hits`` receives the qualified events (with ``event_id``) and returns the
    ``person_source_value, event_id`` pairs that meet the rule.
    """

    name: str
    hits: Callable[[DataFrame], DataFrame]


def within_days(events: DataFrame, others: DataFrame, other_date: str, days: int, before: bool, least: int = 1) -> DataFrame:
    """Events with at least ``least`` other rows of the same person within ``days`` of their start.

    ``before=True`` counts other dates in [start - days, start);
    ``before=False`` those in [start, start + days].  The number in a span is
    the number up to its last day less the number up to the day before its
    first, and one running count per person gives both.  Other rows are counted
    per day and events asked about once per start day, so a person has a few
    rows per calendar day in the window, however many records they have.
    """
    first, last = (-days, -1) if before else (0, days)
    person = "person_source_value"
    counted = others.where(F.col(other_date).isNotNull()).groupBy(person, F.col(other_date).cast("date").alias("_d")).agg(F.count(F.lit(1)).alias("_n"))
    ends = F.array(
        F.struct(F.date_add("start_date", last).alias("_d"), F.lit(1).alias("_sign")),
        F.struct(F.date_add("start_date", first - 1).alias("_d"), F.lit(-1).alias("_sign")),
    )
    asked = events.select(person, "start_date").distinct().select(person, "start_date", F.inline(ends))
    stream = counted.unionByName(asked, allowMissingColumns=True)
    so_far = F.coalesce(F.sum("_n").over(Window.partitionBy(person).orderBy("_d").rangeBetween(Window.unboundedPreceding, 0)), F.lit(0))
    spans = stream.withColumn("_so_far", so_far).where("_sign is not null").groupBy(person, "start_date").agg(F.sum(F.col("_sign") * F.col("_so_far")).alias("_within"))
    return events.join(spans.where(F.col("_within") >= least), [person, "start_date"], "left_semi")


def with_event_id(events: DataFrame) -> DataFrame:
    """Give each qualified event a stable id: a 63-bit hash of its identity (no per-person window)."""
    ident = F.xxhash64("person_source_value", "source_id", "start_date", "end_date")
    return events.withColumn("event_id", ident.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)))


def rule_hits(events: DataFrame, rules: list[InclusionRule]) -> DataFrame:
    """``person_source_value, event_id, rule_id`` for every rule an event meets."""
    parts = [
        rule.hits(events).select("person_source_value", "event_id").distinct().withColumn("rule_id", F.lit(i))
        for i, rule in enumerate(rules)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_masks(events: DataFrame, hits: DataFrame) -> DataFrame:
    """Each event with the bitmask of rules it meets and their count and least id."""
    agg = hits.groupBy("person_source_value", "event_id").agg(
        F.bit_or(F.expr("shiftleft(1L, rule_id)")).alias("inclusion_rule_mask"),
        F.count_distinct("rule_id").alias("rule_count"),
        F.min("rule_id").alias("min_rule_id"),
    )
    joined = events.join(agg, ["person_source_value", "event_id"], "left")
    return joined.select(
        *events.columns,
        F.coalesce("inclusion_rule_mask", F.lit(0).cast("long")).alias("inclusion_rule_mask"),
        F.coalesce("rule_count", F.lit(0).cast("long")).alias("rule_count"),
        F.coalesce("min_rule_id", F.lit(0)).alias("min_rule_id"),
    )


def apply_inclusion_rules(events: DataFrame, hits: DataFrame, n_rules: int) -> DataFrame:
    """Keep events meeting every rule; with no rules every event passes."""
    masked = rule_masks(events, hits)
    full = (1 << n_rules) - 1
    return masked.where(F.col("inclusion_rule_mask") == full)


def best_event(events: DataFrame, hits: DataFrame) -> DataFrame:
    """Per person, the event meeting most rules, then lowest rule id, then earliest."""
    masked = rule_masks(events, hits)
    others = [c for c in masked.columns if c != "person_source_value"]
    order = F.struct(-F.col("rule_count"), "min_rule_id", F.col("start_date"), F.col("event_id"))
    best = masked.groupBy("person_source_value").agg(F.min_by(F.struct(*others), order).alias("_e"))
    return best.select("person_source_value", "_e.*").select(*masked.columns)


def inclusion_stats(events: DataFrame, hits: DataFrame, rule_names: list[str]) -> DataFrame:
    """Inclusion impact for all events (mode 0) and best events (mode 1).

    Rows of kind ``mask`` count events per rule mask; ``rule`` rows give, per
    rule, the events passing it, the gain (events failing only that rule) and
    the total; ``summary`` gives base and final counts.  Per-rule figures are
    one aggregate over the masked events (a bit test per rule), so no join
    to the rule list is needed.
    """
    n = len(rule_names)
    full = (1 << n) - 1
    mask = F.col("inclusion_rule_mask")
    out = []
    for mode, frame in ((0, rule_masks(events, hits)), (1, best_event(events, hits))):
        out.append(frame.groupBy("inclusion_rule_mask").agg(F.count(F.lit(1)).alias("events")).select(
            F.lit(mode).alias("mode_id"), F.lit("mask").alias("kind"), F.lit(None).cast("int").alias("rule_id"),
            F.lit(None).cast("string").alias("rule_name"), mask.cast("long").alias("inclusion_rule_mask"),
            F.col("events").cast("long").alias("count"), F.lit(None).cast("long").alias("gain"),
            F.lit(None).cast("long").alias("total"),
        ))
        aggs = [F.count(F.lit(1)).alias("total"), F.count_if(mask == full).alias("final")]
        for i in range(n):
            aggs.append(F.count_if(mask.bitwiseAND(F.lit(1 << i)) != 0).alias(f"pass{i}"))
            aggs.append(F.count_if(mask == full - (1 << i)).alias(f"gain{i}"))
        row = frame.agg(*aggs)
        rules = ", ".join(f"{i}, '{name}', pass{i}, gain{i}" for i, name in enumerate(rule_names))
        per_rule = row.selectExpr(f"stack({n}, {rules}) as (rule_id, rule_name, passing, gain)", "total")
        out.append(per_rule.select(
            F.lit(mode).alias("mode_id"), F.lit("rule").alias("kind"), F.col("rule_id").cast("int"), "rule_name",
            F.lit(None).cast("long").alias("inclusion_rule_mask"), F.col("passing").cast("long").alias("count"),
            F.col("gain").cast("long"), F.col("total").cast("long"),
        ))
        out.append(row.select(
            F.lit(mode).alias("mode_id"), F.lit("summary").alias("kind"), F.lit(None).cast("int").alias("rule_id"),
            F.lit(None).cast("string").alias("rule_name"), F.lit(None).cast("long").alias("inclusion_rule_mask"),
            F.col("final").cast("long").alias("count"), F.lit(None).cast("long").alias("gain"),
            F.col("total").cast("long"),
        ))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res


# ------------------------------------------------------------ definitions


@dataclass(frozen=True)
class CohortDefinition:
    """Parameters of one cohort: entry domain, seeds and the windows around entry."""

    cohort_definition_id: int
    name: str
    seeds: tuple[int, ...]
    entry: str  # "condition" or "drug"
    first_ever: bool = False
    min_age: int | None = None
    prior_days: int = 365
    post_days: int = 0
    collapse_pad_days: int = 0


HYPERTENSION_ADULTS = CohortDefinition(1, "hypertension_adults", (316866,), "condition", min_age=18)
T2DM_ANY = CohortDefinition(2, "t2dm_any", (201826,), "condition")
HCTZ_NEW_USERS = CohortDefinition(3, "hctz_new_users", (974166,), "drug", first_ever=True)
STUDY_COHORTS = [HYPERTENSION_ADULTS, T2DM_ANY, HCTZ_NEW_USERS]


def qualified_events(
    definition: CohortDefinition, concepts: DataFrame, conditions: DataFrame, drugs: DataFrame,
    persons: DataFrame, periods: DataFrame,
) -> DataFrame:
    """Entry events that pass the entry rules and the observation test, first per person."""
    if definition.entry == "condition":
        events = condition_entry(conditions, concepts)
    else:
        events = drug_entry(drugs, concepts)
    if definition.first_ever:
        events = first_occurrence(events)
    if definition.min_age is not None:
        events = age_at_entry(events, persons, definition.min_age)
    events = require_observation(events, periods, definition.prior_days, definition.post_days)
    return limit_events(events)


def generate_cohort(
    definition: CohortDefinition, concepts: DataFrame, conditions: DataFrame, drugs: DataFrame,
    persons: DataFrame, periods: DataFrame, rules: list[InclusionRule] | None = None,
) -> DataFrame:
    """Cohort rows ``cohort_definition_id, person_source_value, cohort_start_date, cohort_end_date``."""
    events = qualified_events(definition, concepts, conditions, drugs, persons, periods)
    if rules:
        events = with_event_id(events)
        hits = rule_hits(events, rules)
        events = limit_events(apply_inclusion_rules(events, hits, len(rules)).select(*events.columns))
    exited = cohort_exit(events)
    # limit_events leaves one row per person, so the collapse step has nothing
    # to merge and is skipped; collapse_cohort serves multi-row cohorts.
    collapsed = exited.select(
        "person_source_value", F.col("start_date").alias("cohort_start_date"), F.col("end_date").alias("cohort_end_date")
    )
    return collapsed.select(F.lit(definition.cohort_definition_id).cast("long").alias("cohort_definition_id"), "*")


def cohort_counts(cohort: DataFrame) -> DataFrame:
    """Rows and distinct persons per cohort definition."""
    return cohort.groupBy("cohort_definition_id").agg(
        F.count(F.lit(1)).alias("cohort_entries"), F.count_distinct("subject_id").alias("cohort_subjects")
    )


COHORT_ROW_SCHEMA = "person_source_value string, subject_id long, cohort_start_date date, cohort_end_date date"


def write_cohort(cohort_rows: DataFrame, cohort_table_path: str, cohort_definition_id: int) -> str:
    """Replace one definition's rows in a cohort table.

    The table is append-only: each write adds a new generation folder for
    the definition and a line to the table's generation log, and readers
    (``read_cohort``) take each definition's latest generation.  An empty
    result therefore also clears the definition's earlier rows, other
    definitions are untouched, and no earlier file is ever deleted.
    Returns the generation folder.
    """
    import datetime as dt
    import uuid

    spark = cohort_rows.sparkSession
    generation = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    base = cohort_table_path.rstrip("/")
    part = f"{base}/cohort_definition_id={cohort_definition_id}/generation={generation}"
    rows = cohort_rows.where(F.col("cohort_definition_id") == cohort_definition_id)
    typed = [
        (F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c)
        for c, t in (x.split() for x in COHORT_ROW_SCHEMA.split(", "))
    ]
    rows.select(*typed).write.mode("errorifexists").parquet(part)
    log = spark.createDataFrame([(cohort_definition_id, generation)], "cohort_definition_id long, generation string")
    log.write.mode("errorifexists").json(f"{base}/_generations/{cohort_definition_id}-{generation}")
    return part


def read_cohort(spark, cohort_table_path: str) -> DataFrame:
    """The current cohort table: each definition's latest generation."""
    base = cohort_table_path.rstrip("/")
    log = spark.read.schema("cohort_definition_id long, generation string").json(f"{base}/_generations/*")
    latest = log.groupBy("cohort_definition_id").agg(F.max("generation").alias("generation"))
    rows = spark.read.schema(COHORT_ROW_SCHEMA + ", cohort_definition_id long, generation string").option(
        "basePath", base
    ).parquet(f"{base}/cohort_definition_id=*/generation=*")
    return rows.join(F.broadcast(latest), ["cohort_definition_id", "generation"]).drop("generation")
