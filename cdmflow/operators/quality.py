"""Data-quality audit of the research tables.

``quality_checks`` runs 36 conformance (C), completeness (K) and
plausibility (P) checks, each a violation count; zero passes.  Checks that
are a predicate over one table are fused into one aggregate per table, so
each table is scanned once for all of them.  The overlap check counts
overlapping era pairs with a sweep over start and end events instead of a
self-join, so a person with many eras never produces a quadratic pair list.

``threshold_checks`` is the table-driven suite: a rule table of check types
over tables and fields, each failing when its violating *percentage* exceeds
the rule's threshold; ``override_thresholds`` rewrites rules with a recorded
reason.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAX_PLAUSIBLE_AGE = 120


@dataclass(frozen=True)
class Check:
    name: str
    category: str  # conformance, completeness, plausibility
    description: str  # what is counted as a violation
    table: str | None = None
    predicate: Callable[[], Column] | None = None
    custom: Callable[[dict, DataFrame, dt.date], DataFrame] | None = None


def _c(name):
    return F.col(name)


def _counted(rows: DataFrame, *cols) -> DataFrame:
    """Rows per value of ``cols`` as ``_n``, so that a join meets each value once however frequent it is."""
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))


def _violations(bad: Column | None = None) -> Column:
    """The number of counted rows, or of those for which ``bad`` holds."""
    n = F.col("_n") if bad is None else F.when(bad, F.col("_n"))
    return F.coalesce(F.sum(n), F.lit(0)).alias("violations")


def _anti(left: str, lcol: str, right: str, rcol: str, where: Callable[[], Column] | None = None):
    def run(t, concept, as_of):
        l = t[left]
        if where is not None:
            l = l.where(where())
        r = t[right].select(F.col(rcol).alias("_k"))
        return _counted(l, lcol).join(r, F.col(lcol) == F.col("_k"), "left_anti").agg(_violations())

    return run


def _concept_join(table: str, col: str, predicate: Callable[[DataFrame], Column]):
    def run(t, concept, as_of):
        c = concept.select(
            F.col("concept_id").alias("_cid"), F.col("domain_id").alias("_domain"),
            F.col("standard_concept").alias("_std"), F.col("concept_class_id").alias("_class"),
        )
        j = _counted(t[table], F.col(col).alias("_v")).join(c, F.col("_v") == F.col("_cid"))
        return j.agg(_violations(predicate(j)))

    return run


def _domain(table: str, col: str, domain: str):
    return _concept_join(table, col, lambda j: (F.col("_v") != 0) & (F.col("_domain") != domain))


def _person_id_unique(t, concept, as_of):
    dup = t["person"].groupBy("person_id").count().where(F.col("count") > 1)
    return dup.agg(F.count(F.lit(1)).alias("violations"))


def _condition_before_birth(t, concept, as_of):
    p = t["person"].select("person_id", "year_of_birth")
    j = _counted(t["condition_occurrence"], "person_id", F.year("condition_start_date").alias("_year")).join(p, "person_id")
    return j.agg(_violations(F.col("_year") < F.col("year_of_birth")))


def _events_within_period(t, concept, as_of):
    op = t["observation_period"].select("person_id", "observation_period_start_date", "observation_period_end_date")
    j = _counted(t["condition_occurrence"], "person_id", "condition_start_date").join(op, "person_id")
    bad = (F.col("condition_start_date") < F.col("observation_period_start_date")) | (
        F.col("condition_start_date") > F.col("observation_period_end_date")
    )
    return j.agg(_violations(bad))


def _event_concepts_standard(t, concept, as_of):
    ids = (
        t["measurement"].select(F.col("measurement_concept_id").alias("cid"))
        .unionByName(t["observation"].select(F.col("observation_concept_id").alias("cid")))
        .unionByName(t["drug_exposure"].select(F.col("drug_concept_id").alias("cid")))
        .unionByName(t["condition_occurrence"].select(F.col("condition_concept_id").alias("cid")))
    )
    c = concept.select(F.col("concept_id").alias("cid"), "standard_concept")
    j = _counted(ids.where(F.col("cid") != 0), "cid").join(c, "cid")
    return j.agg(_violations(~F.col("standard_concept").eqNullSafe(F.lit("S"))))


def _type_concepts_standard(t, concept, as_of):
    cols = [
        ("condition_occurrence", "condition_type_concept_id"), ("measurement", "measurement_type_concept_id"),
        ("observation", "observation_type_concept_id"), ("drug_exposure", "drug_type_concept_id"),
        ("visit_occurrence", "visit_type_concept_id"), ("procedure_occurrence", "procedure_type_concept_id"),
        ("observation_period", "period_type_concept_id"),
    ]
    ids = None
    for table, col in cols:
        part = t[table].select(F.col(col).alias("cid"))
        ids = part if ids is None else ids.unionByName(part)
    c = concept.select(F.col("concept_id").alias("cid"), "standard_concept")
    return _counted(ids, "cid").join(c, "cid").agg(_violations(~F.col("standard_concept").eqNullSafe(F.lit("S"))))


def overlapping_pairs(df: DataFrame, keys: list[str], start: str, end: str, order_id: str) -> DataFrame:
    """Number of pairs of rows with the same keys whose closed intervals share a day.

    For each row b, the rows a ordered before it by (start, id) that are
    still open at b's start are the starts so far minus the rows that ended
    before b's start.  A single window over a stream of start and end events
    computes both counts per key, so no pair is ever materialised.
    """
    starts = df.select(*keys, F.col(start).alias("_d"), F.lit(1).alias("_kind"), F.col(order_id).alias("_id"))
    ends = df.select(*keys, F.date_add(F.col(end), 1).alias("_d"), F.lit(0).alias("_kind"), F.col(order_id).alias("_id"))
    stream = starts.unionByName(ends)
    w = Window.partitionBy(*keys).orderBy("_d", "_kind", "_id").rowsBetween(Window.unboundedPreceding, -1)
    counted = stream.select(
        "_kind",
        F.coalesce(F.sum(F.when(F.col("_kind") == 1, 1)).over(w), F.lit(0)).alias("_starts_before"),
        F.coalesce(F.sum(F.when(F.col("_kind") == 0, 1)).over(w), F.lit(0)).alias("_ends_before"),
    )
    return counted.where(F.col("_kind") == 1).agg(
        F.coalesce(F.sum(F.col("_starts_before") - F.col("_ends_before")), F.lit(0)).cast("long").alias("violations")
    )


def _eras_overlap(t, concept, as_of):
    return overlapping_pairs(t["drug_era"], ["person_id", "drug_concept_id"], "drug_era_start_date", "drug_era_end_date", "drug_era_id")


def _era_person_fk(t, concept, as_of):
    e = t["drug_era"].select("person_id").unionByName(t["condition_era"].select("person_id"))
    p = t["person"].select(F.col("person_id").alias("_k"))
    return _counted(e, "person_id").join(p, F.col("person_id") == F.col("_k"), "left_anti").agg(_violations())


def _provenance(t, concept, as_of):
    prov = t["_etl_provenance"].where(F.col("cdm_table") == "person").select(F.col("cdm_pk").alias("_k"))
    return t["person"].join(prov, F.col("person_id") == F.col("_k"), "left_anti").agg(F.count(F.lit(1)).alias("violations"))


def _year_plausible(t, concept, as_of):
    y = as_of.year
    bad = (F.col("year_of_birth") > y) | (F.col("year_of_birth") < y - MAX_PLAUSIBLE_AGE)
    return t["person"].agg(F.count_if(bad).alias("violations"))


def _gender_valid(t, concept, as_of):
    c = concept.select(F.col("concept_id").alias("_k"))
    genders = _counted(t["person"], "gender_concept_id")
    return genders.join(c, F.col("gender_concept_id") == F.col("_k"), "left_anti").agg(_violations())


CHECKS: list[Check] = [
    Check("person_id_unique", "conformance", "ids given to more than one person", custom=_person_id_unique),
    Check("gender_concept_id_valid", "conformance", "persons whose gender concept the vocabulary lacks",
          custom=_gender_valid),
    Check("gender_concept_in_gender_domain", "conformance", "persons whose gender concept means something else than a gender",
          custom=_domain("person", "gender_concept_id", "Gender")),
    Check("year_of_birth_present", "completeness", "persons without a birth year", "person",
          lambda: _c("year_of_birth").isNull()),
    Check("year_of_birth_plausible", "plausibility", "persons born in a later year, or too long ago to be alive",
          custom=_year_plausible),
    Check("month_of_birth_plausible", "plausibility", "persons whose birth month no calendar has", "person",
          lambda: _c("month_of_birth").isNotNull() & ~_c("month_of_birth").between(1, 12)),
    Check("day_of_birth_plausible", "plausibility", "persons whose birth day no month has", "person",
          lambda: _c("day_of_birth").isNotNull() & ~_c("day_of_birth").between(1, 31)),
    Check("condition_person_fk", "conformance", "conditions of nobody in the person table",
          custom=_anti("condition_occurrence", "person_id", "person", "person_id")),
    Check("condition_concept_is_standard", "conformance", "mapped conditions that kept a source concept",
          custom=_concept_join("condition_occurrence", "condition_concept_id",
                               lambda j: (F.col("_v") != 0) & ~F.col("_std").eqNullSafe(F.lit("S")))),
    Check("condition_concept_in_condition_domain", "conformance", "mapped conditions that belong in another table",
          custom=_domain("condition_occurrence", "condition_concept_id", "Condition")),
    Check("condition_end_after_start", "plausibility", "conditions that end before they begin", "condition_occurrence",
          lambda: _c("condition_end_date") < _c("condition_start_date")),
    Check("condition_start_after_birth", "plausibility", "conditions from years before the person's birth",
          custom=_condition_before_birth),
    Check("every_person_has_observation_period", "completeness", "persons never under observation",
          custom=_anti("person", "person_id", "observation_period", "person_id")),
    Check("observation_period_end_after_start", "plausibility", "observation periods that end before they begin", "observation_period",
          lambda: _c("observation_period_end_date") < _c("observation_period_start_date")),
    Check("events_within_observation_period", "plausibility", "conditions that begin while their person wasn't observed",
          custom=_events_within_period),
    Check("visit_end_after_start", "plausibility", "visits that end before they begin", "visit_occurrence",
          lambda: _c("visit_end_date") < _c("visit_start_date")),
    Check("measurement_person_fk", "conformance", "measurements of nobody in the person table",
          custom=_anti("measurement", "person_id", "person", "person_id")),
    Check("measurement_concept_in_measurement_domain", "conformance", "mapped measurements that belong in another table",
          custom=_domain("measurement", "measurement_concept_id", "Measurement")),
    Check("drug_person_fk", "conformance", "drug exposures of nobody in the person table",
          custom=_anti("drug_exposure", "person_id", "person", "person_id")),
    Check("visit_fk_resolves", "conformance", "measurements that name a missing visit",
          custom=_anti("measurement", "visit_occurrence_id", "visit_occurrence", "visit_occurrence_id",
                       lambda: _c("visit_occurrence_id").isNotNull())),
    Check("drug_concept_in_drug_domain", "conformance", "mapped drug exposures whose concept isn't a drug",
          custom=_domain("drug_exposure", "drug_concept_id", "Drug")),
    Check("observation_concept_in_observation_domain", "conformance", "mapped observations that belong in another table",
          custom=_domain("observation", "observation_concept_id", "Observation")),
    Check("all_event_concepts_are_standard", "conformance", "mapped facts of the four main tables that kept a source concept",
          custom=_event_concepts_standard),
    Check("visit_fk_resolves_conditions", "conformance", "conditions that name a missing visit",
          custom=_anti("condition_occurrence", "visit_occurrence_id", "visit_occurrence", "visit_occurrence_id",
                       lambda: _c("visit_occurrence_id").isNotNull())),
    Check("drug_end_not_before_start", "plausibility", "drug exposures that end before they begin", "drug_exposure",
          lambda: _c("drug_exposure_end_date") < _c("drug_exposure_start_date")),
    Check("drug_era_end_after_start", "plausibility", "drug eras that end before they begin", "drug_era",
          lambda: _c("drug_era_end_date") < _c("drug_era_start_date")),
    Check("condition_era_end_after_start", "plausibility", "condition eras that end before they begin", "condition_era",
          lambda: _c("condition_era_end_date") < _c("condition_era_start_date")),
    Check("drug_era_concept_is_ingredient", "conformance", "drug eras of products or groups instead of one ingredient",
          custom=_concept_join("drug_era", "drug_concept_id", lambda j: ~F.col("_class").eqNullSafe(F.lit("Ingredient")))),
    Check("eras_do_not_overlap", "conformance", "pairs of eras that should have been one, as they share a day",
          custom=_eras_overlap),
    Check("era_person_fk", "conformance", "eras of nobody in the person table", custom=_era_person_fk),
    Check("all_type_concepts_are_standard", "conformance", "rows whose record type is no standard concept", custom=_type_concepts_standard),
    Check("birth_datetime_matches_birth_date_parts", "conformance", "persons with two different birth dates", "person",
          lambda: _c("birth_datetime").isNotNull() & (
              (F.year("birth_datetime") != _c("year_of_birth"))
              | ~F.month("birth_datetime").eqNullSafe(_c("month_of_birth"))
              | ~F.dayofmonth("birth_datetime").eqNullSafe(_c("day_of_birth")))),
    Check("procedure_person_fk", "conformance", "procedures of nobody in the person table",
          custom=_anti("procedure_occurrence", "person_id", "person", "person_id")),
    Check("procedure_concept_in_procedure_domain", "conformance", "mapped procedures that belong in another table",
          custom=_domain("procedure_occurrence", "procedure_concept_id", "Procedure")),
    Check("procedure_end_not_before_start", "plausibility", "procedures that end before they begin", "procedure_occurrence",
          lambda: _c("procedure_end_date").isNotNull() & (_c("procedure_end_date") < _c("procedure_date"))),
    Check("every_person_has_provenance", "completeness", "persons that can't be traced to a record they came from", custom=_provenance),
]


def quality_checks(tables: dict[str, DataFrame], concept: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per check: check_id, check_name, category, description, violations, passed."""
    spark = concept.sparkSession
    parts = []
    by_table: dict[str, list[tuple[int, Check]]] = {}
    for i, chk in enumerate(CHECKS, start=1):
        if chk.custom is not None:
            parts.append(chk.custom(tables, concept, as_of).select(F.lit(i).alias("check_id"), F.col("violations").cast("long")))
        else:
            by_table.setdefault(chk.table, []).append((i, chk))
    for table, checks in by_table.items():
        agg = tables[table].agg(*[F.count_if(chk.predicate()).alias(f"c{i}") for i, chk in checks])
        stack = ", ".join(f"{i}, c{i}" for i, _ in checks)
        parts.append(agg.selectExpr(f"stack({len(checks)}, {stack}) as (check_id, violations)").select(
            F.col("check_id").cast("int"), F.col("violations").cast("long")))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    meta = spark.createDataFrame(
        [(i, c.name, c.category, c.description) for i, c in enumerate(CHECKS, start=1)],
        "check_id int, check_name string, category string, description string",
    )
    return F.broadcast(meta).join(counts, "check_id").select(
        "check_id", "check_name", "category", "description", "violations", (F.col("violations") == 0).alias("passed")
    )


UNMAPPED_FIELDS = [
    ("person", "gender_concept_id"), ("person", "race_concept_id"), ("person", "ethnicity_concept_id"),
    ("condition_occurrence", "condition_concept_id"), ("measurement", "measurement_concept_id"),
    ("observation", "observation_concept_id"), ("drug_exposure", "drug_concept_id"),
    ("visit_occurrence", "visit_concept_id"), ("procedure_occurrence", "procedure_concept_id"),
]


def unmapped_rates(tables: dict[str, DataFrame]) -> DataFrame:
    """Count, total and percent of rows at concept 0 per mapped field; empty gives 0.0."""
    parts = []
    for table, col in UNMAPPED_FIELDS:
        parts.append(
            tables[table].agg(F.count_if(F.col(col) == 0).alias("unmapped"), F.count(F.lit(1)).alias("total")).select(
                F.lit(f"{table}.{col}").alias("field"), F.col("unmapped").cast("long"), F.col("total").cast("long")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    pct = F.coalesce(F.try_divide(F.col("unmapped") * 100.0, F.col("total")), F.lit(0.0))
    return out.withColumn("percent", pct.cast("double"))


BIRTH_DATED = {
    "condition_occurrence": "condition_start_date", "drug_exposure": "drug_exposure_start_date",
    "procedure_occurrence": "procedure_date", "measurement": "measurement_date",
    "observation": "observation_date", "visit_occurrence": "visit_start_date",
    "device_exposure": "device_exposure_start_date",
}


def _birth_date() -> Column:
    """Birth date of a person row; an unknown month and day count as June 1."""
    day = F.when(F.col("month_of_birth").isNull(), F.lit(1)).otherwise(F.coalesce(F.col("day_of_birth"), F.lit(1)))
    return F.coalesce(F.col("birth_datetime").cast("date"), F.make_date("year_of_birth", F.coalesce("month_of_birth", F.lit(6)), day))


def event_before_birth(tables: dict[str, DataFrame]) -> DataFrame:
    """Facts dated before birth, per table; unknown month and day count as June 1."""
    births = tables["person"].select("person_id", _birth_date().alias("birth_date"))
    parts = []
    for table, col in BIRTH_DATED.items():
        j = _counted(tables[table], "person_id", F.col(col).alias("d")).join(births, "person_id")
        parts.append(j.agg(_violations(F.col("d") < F.col("birth_date")), F.coalesce(F.sum("_n"), F.lit(0)).alias("rows")).select(
            F.lit(table).alias("cdm_table"), F.lit(col).alias("date_field"), F.col("violations").cast("long"), F.col("rows").cast("long")))
    return reduce(DataFrame.unionByName, parts)


# ----------------------------------------------------------- threshold suite

RULE_SCHEMA = (
    "check_name string, check_type string, category string, cdm_table string, cdm_field string, "
    "threshold double, parameter string, reason string"
)

# Date columns checked against an earliest plausible date.
DATE_FIELDS = {
    "person": ["birth_datetime"],
    "visit_occurrence": ["visit_start_date", "visit_end_date"],
    "condition_occurrence": ["condition_start_date", "condition_end_date"],
    "drug_exposure": ["drug_exposure_start_date", "drug_exposure_end_date"],
    "procedure_occurrence": ["procedure_date"],
    "measurement": ["measurement_date"],
    "observation": ["observation_date"],
    "device_exposure": ["device_exposure_start_date"],
    "observation_period": ["observation_period_start_date", "observation_period_end_date"],
}
PERSON_TABLES = [
    "visit_occurrence", "condition_occurrence", "drug_exposure", "procedure_occurrence", "measurement",
    "observation", "observation_period",
]
CONCEPT_FIELDS = {
    "person": "gender_concept_id", "visit_occurrence": "visit_concept_id",
    "condition_occurrence": "condition_concept_id", "drug_exposure": "drug_concept_id",
    "procedure_occurrence": "procedure_concept_id", "measurement": "measurement_concept_id",
    "observation": "observation_concept_id", "device_exposure": "device_concept_id",
}
EXPECTED_DOMAIN = {
    "condition_occurrence": "Condition", "drug_exposure": "Drug", "procedure_occurrence": "Procedure",
    "measurement": "Measurement", "observation": "Observation", "device_exposure": "Device",
    "person": "Gender", "visit_occurrence": "Visit",
}
PRIMARY_KEYS = {
    "person": "person_id", "visit_occurrence": "visit_occurrence_id", "condition_occurrence": "condition_occurrence_id",
    "drug_exposure": "drug_exposure_id", "procedure_occurrence": "procedure_occurrence_id",
    "measurement": "measurement_id", "observation": "observation_id", "device_exposure": "device_exposure_id",
    "observation_period": "observation_period_id", "location": "location_id", "care_site": "care_site_id",
    "provider": "provider_id", "drug_era": "drug_era_id", "condition_era": "condition_era_id",
}
DATE_ORDER = {
    "visit_occurrence": ("visit_start_date", "visit_end_date"),
    "condition_occurrence": ("condition_start_date", "condition_end_date"),
    "drug_exposure": ("drug_exposure_start_date", "drug_exposure_end_date"),
    "procedure_occurrence": ("procedure_date", "procedure_end_date"),
    "observation_period": ("observation_period_start_date", "observation_period_end_date"),
    "drug_era": ("drug_era_start_date", "drug_era_end_date"),
    "condition_era": ("condition_era_start_date", "condition_era_end_date"),
}


def default_rules(spark: SparkSession, tables: dict[str, DataFrame], earliest_date: str = "1950-01-01") -> DataFrame:
    """The rule table: every check type applied across every table and field it fits."""
    from cdmflow import schemas

    rows = []
    for table, schema in schemas.CDM.items():
        if table not in tables:
            continue
        for f in schema.fields:
            if not f.nullable:
                rows.append((f"isRequired.{table}.{f.name}", "isRequired", "conformance", table, f.name, 0.0, None, None))
        if table in PRIMARY_KEYS:
            k = PRIMARY_KEYS[table]
            rows.append((f"isPrimaryKey.{table}.{k}", "isPrimaryKey", "conformance", table, k, 0.0, None, None))
        if table in PERSON_TABLES + ["drug_era", "condition_era", "device_exposure"]:
            rows.append((f"isForeignKey.{table}.person_id", "isForeignKey", "conformance", table, "person_id", 0.0, "person", None))
        if table in CONCEPT_FIELDS:
            col = CONCEPT_FIELDS[table]
            rows.append((f"fkDomain.{table}.{col}", "fkDomain", "conformance", table, col, 0.0, EXPECTED_DOMAIN[table], None))
            rows.append((f"isStandardValidConcept.{table}.{col}", "isStandardValidConcept", "conformance", table, col, 0.0, None, None))
            rows.append((f"standardConceptRecordCompleteness.{table}.{col}", "standardConceptRecordCompleteness",
                         "completeness", table, col, 5.0, None, None))
        for col in DATE_FIELDS.get(table, []):
            rows.append((f"plausibleValueLow.{table}.{col}", "plausibleValueLow", "plausibility", table, col, 1.0, earliest_date, None))
            rows.append((f"plausibleValueHigh.{table}.{col}", "plausibleValueHigh", "plausibility", table, col, 1.0, "as_of", None))
        if table in DATE_ORDER:
            s, e = DATE_ORDER[table]
            rows.append((f"plausibleStartBeforeEnd.{table}.{e}", "plausibleStartBeforeEnd", "plausibility", table, e, 1.0, s, None))
        if table in PERSON_TABLES:
            rows.append((f"measurePersonCompleteness.{table}", "measurePersonCompleteness", "completeness", table, None, 95.0, None, None))
    rows.append(("plausibleAfterBirth.all", "plausibleAfterBirth", "plausibility", "person", None, 1.0, None, None))
    return spark.createDataFrame(rows, RULE_SCHEMA)


def repeated_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """How many ids each table gives to more than one row: cdm_table, repeated.

    Row ids are 63-bit hashes, so two rows of a very large table can meet in
    one.  All tables are counted in one pass.
    """
    ids = [tables[t].select(F.lit(t).alias("cdm_table"), F.col(k).cast("long").alias("id")) for t, k in PRIMARY_KEYS.items() if t in tables]
    every = reduce(DataFrame.unionByName, ids).groupBy("cdm_table", "id").count()
    return every.groupBy("cdm_table").agg(F.count_if(F.col("count") > 1).alias("repeated"))


def override_thresholds(rules: DataFrame, overrides: DataFrame) -> DataFrame:
    """Rewrite matching rules with new thresholds or parameters and keep the reason.

    ``overrides`` has ``check_type, cdm_table, cdm_field`` (null matches any),
    ``threshold``, ``parameter`` and ``reason``.  The first matching override
    (most specific first) wins.
    """
    o = overrides.select(
        F.col("check_type").alias("o_type"), F.col("cdm_table").alias("o_table"), F.col("cdm_field").alias("o_field"),
        F.col("threshold").alias("o_threshold"), F.col("parameter").alias("o_parameter"), F.col("reason").alias("o_reason"),
    )
    cond = (
        (F.col("check_type") == F.col("o_type"))
        & (F.col("o_table").isNull() | (F.col("cdm_table") == F.col("o_table")))
        & (F.col("o_field").isNull() | F.col("cdm_field").eqNullSafe(F.col("o_field")))
    )
    joined = rules.join(F.broadcast(o), cond, "left")
    specificity = F.col("o_table").isNotNull().cast("int") + F.col("o_field").isNotNull().cast("int")
    w = Window.partitionBy("check_name").orderBy(specificity.desc_nulls_last())
    best = joined.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
    return best.select(
        "check_name", "check_type", "category", "cdm_table", "cdm_field",
        F.coalesce("o_threshold", "threshold").alias("threshold"),
        F.coalesce("o_parameter", "parameter").alias("parameter"),
        F.coalesce("o_reason", "reason").alias("reason"),
    )


# What a rule reads of the value profile: how a column's values are looked up.
ROLES = {
    "isPrimaryKey": "key", "isForeignKey": "person", "measurePersonCompleteness": "person",
    "fkDomain": "concept", "isStandardValidConcept": "concept", "plausibleAfterBirth": "dated",
}


def _profiled(rule) -> list[tuple]:
    """(check_name, check_type, parameter, cdm_table, role, cdm_field) for each column that a rule needs."""
    name, ctype, _, table, field, _, param, _ = rule
    if ctype not in ROLES:
        raise ValueError(f"unknown check type {ctype}")
    if ctype == "plausibleAfterBirth":
        columns = list(BIRTH_DATED.items())
    elif ctype == "measurePersonCompleteness":
        columns = [(table, "person_id"), ("person", "person_id")]
    else:
        columns = [(table, field)]
    return [(name, ctype, param, t, ROLES[ctype], f) for t, f in columns]


def value_profile(columns: set[tuple[str, str, str]], tables: dict[str, DataFrame], concept: DataFrame) -> DataFrame:
    """What columns of the research tables hold, from one scan per table.

    ``columns`` are (cdm_table, role, cdm_field). The role says what a value
    is: a ``key`` of its own table, a ``person``, a ``concept``, or for
    ``dated`` the person of a row with that date. Rows are counted per value
    before values are looked up, so a concept or person that most rows share is
    looked up once. The result has a few rows per column: ``found`` (the value
    exists), ``domain_id`` and ``usable`` (standard and valid) of concepts,
    with the number of ``rows`` and different ``values``, the rows whose value
    is ``repeated`` and those dated before birth (``early``).
    """
    held = []
    for table in sorted({t for t, _, _ in columns}):
        cells = [
            F.struct(
                F.lit(role).alias("role"), F.lit(field).alias("cdm_field"),
                F.col("person_id" if role == "dated" else field).cast("long").alias("value"),
                (F.col(field) if role == "dated" else F.lit(None)).cast("date").alias("day"),
            )
            for t, role, field in sorted(columns) if t == table
        ]
        held.append(tables[table].select(F.lit(table).alias("cdm_table"), F.inline(F.array(*cells))))
    held = reduce(DataFrame.unionByName, held).where("role <> 'concept' or value <> 0")
    held = _counted(held, "cdm_table", "role", "cdm_field", "value", "day")

    usable = F.col("standard_concept").eqNullSafe(F.lit("S")) & F.col("invalid_reason").isNull()
    known = concept.select(F.lit("concept").alias("role"), F.col("concept_id").cast("long").alias("value"), "domain_id", usable.alias("usable"))
    persons = tables["person"].select(F.explode(F.array(F.lit("person"), F.lit("dated"))).alias("role"), F.col("person_id").alias("value"), _birth_date().alias("birth"))
    known = known.unionByName(persons, allowMissingColumns=True).withColumn("found", F.lit(True))

    looked_up = held.join(known, ["role", "value"], "left").withColumn("found", F.coalesce("found", F.lit(False)))
    return looked_up.groupBy("cdm_table", "role", "cdm_field", "found", "domain_id", "usable").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("values"),
        F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias("repeated"),
        F.sum(F.when(F.col("day") < F.col("birth"), F.col("_n")).otherwise(0)).alias("early"),
    )


def _profiled_rules(rules: list[tuple], tables: dict[str, DataFrame], concept: DataFrame) -> DataFrame:
    """check_name, violating and total of the rules that look values up."""
    needs = [n for rule in rules for n in _profiled(rule) if n[3] in tables]
    profile = value_profile({n[3:] for n in needs}, tables, concept)
    needs = concept.sparkSession.createDataFrame(needs, "check_name string, check_type string, parameter string, cdm_table string, role string, cdm_field string")
    rows, found = F.col("rows"), F.col("found")
    is_type = lambda *types: F.col("check_type").isin(*types)
    everyone = F.when(F.col("cdm_table") == "person", F.col("values"))
    violating = (
        F.when(is_type("isPrimaryKey"), F.col("repeated"))
        .when(is_type("isForeignKey"), F.when(~found, rows))
        .when(is_type("fkDomain"), F.when(~found | (F.col("domain_id") != F.col("parameter")), rows))
        .when(is_type("isStandardValidConcept"), F.when(~F.coalesce("usable", F.lit(False)), rows))
        .when(is_type("plausibleAfterBirth"), F.col("early"))
        .otherwise(F.coalesce(everyone, F.when(found, -F.col("values"))))
    )
    total = F.when(is_type("measurePersonCompleteness"), everyone).when(is_type("plausibleAfterBirth"), F.when(found, rows)).otherwise(rows)
    measured = needs.join(profile, ["cdm_table", "role", "cdm_field"], "left").groupBy("check_name")
    return measured.agg(F.coalesce(F.sum(violating), F.lit(0)).alias("violating"), F.coalesce(F.sum(total), F.lit(0)).alias("total"))


SIMPLE_TYPES = {
    "isRequired", "standardConceptRecordCompleteness", "plausibleValueLow", "plausibleValueHigh",
    "plausibleStartBeforeEnd",
}


def _simple_rule(rule, as_of: dt.date) -> tuple[Column, Column]:
    """(violating, denominator) predicates of a single-table rule."""
    _, ctype, _, _, field, _, param, _ = rule
    col = F.col(field)
    if ctype == "isRequired":
        return col.isNull(), F.lit(True)
    if ctype == "standardConceptRecordCompleteness":
        return col == 0, F.lit(True)
    if ctype == "plausibleValueLow":
        return col.cast("date") < F.lit(param).cast("date"), col.isNotNull()
    if ctype == "plausibleValueHigh":
        return col.cast("date") > F.lit(as_of), col.isNotNull()
    return col < F.col(param), col.isNotNull()


def threshold_checks(rules: DataFrame, tables: dict[str, DataFrame], concept: DataFrame, as_of: dt.date) -> DataFrame:
    """Run every rule; a rule fails when 100 * violating / total exceeds its threshold.

    The rule table is small and is read on the driver to plan the checks.
    Single-table predicate rules are fused into one aggregate per table; all
    others read one profile of values (``value_profile``).  A rule whose table
    is unknown is reported as errored.
    """
    spark = concept.sparkSession
    rule_rows = [tuple(r) for r in rules.collect()]
    parts, errored = [], []
    simple: dict[str, list[tuple]] = {}
    looked_up = []
    for rule in rule_rows:
        name, ctype, _, table, *_ = rule
        if table not in tables:
            errored.append(name)
        elif ctype in SIMPLE_TYPES:
            simple.setdefault(table, []).append(rule)
        else:
            looked_up.append(rule)
    if looked_up:
        parts.append(_profiled_rules(looked_up, tables, concept))
    for table, rs in simple.items():
        aggs = []
        for k, rule in enumerate(rs):
            bad, denom = _simple_rule(rule, as_of)
            aggs += [F.count_if(bad).alias(f"v{k}"), F.count_if(denom).alias(f"t{k}")]
        row = tables[table].agg(*aggs)
        stack = ", ".join(f"'{rule[0]}', v{k}, t{k}" for k, rule in enumerate(rs))
        parts.append(row.selectExpr(f"stack({len(rs)}, {stack}) as (check_name, violating, total)").select(
            "check_name", F.col("violating").cast("long"), F.col("total").cast("long")))
    measured = parts[0]
    for p in parts[1:]:
        measured = measured.unionByName(p)
    if errored:
        measured = measured.unionByName(spark.createDataFrame([(n, None, None) for n in errored],
                                                              "check_name string, violating long, total long"))
    pct = F.coalesce(F.try_divide(F.col("violating") * 100.0, F.col("total")), F.lit(0.0))
    out = rules.join(measured, "check_name", "left").withColumn("pct_violated", pct.cast("double"))
    status = (
        F.when(F.col("violating").isNull(), F.lit("error"))
        .when(F.col("pct_violated") > F.col("threshold"), F.lit("fail"))
        .otherwise(F.lit("pass"))
    )
    return out.withColumn("status", status)


def quality_summary(results: DataFrame, top: int = 15) -> dict[str, DataFrame]:
    """Passed / failed / errored counts, failures by category and the most failing check types."""
    overall = results.agg(
        F.count_if(F.col("status") == "pass").alias("passed"),
        F.count_if(F.col("status") == "fail").alias("failed"),
        F.count_if(F.col("status") == "error").alias("errored"),
        F.count(F.lit(1)).alias("total"),
    )
    by_category = results.where(F.col("status") == "fail").groupBy("category").agg(F.count(F.lit(1)).alias("failed"))
    by_type = (
        results.where(F.col("status") == "fail").groupBy("check_type").agg(F.count(F.lit(1)).alias("failed"))
        .orderBy(F.desc("failed"), F.asc("check_type")).limit(top)
    )
    return {"overall": overall, "by_category": by_category, "top_check_types": by_type}
