"""Number rows in order, without one task that sees a whole table or group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdmflow.operators import mappers as M
from cdmflow.plans.stage import scratch


def number_rows(rows: DataFrame, group: list[str], order: list[str], name: str = "row_id") -> DataFrame:
    """Add ``name``: 1, 2, 3 ... within each ``group``, by ``order``.

    Rows are dealt out to tasks in sorted ranges.  A row's number is its place in
    the range plus the rows of its group in earlier ranges, so a group of any
    size is numbered by many tasks.  ``order`` should name each row of a group;
    equal rows get their numbers in any order.
    """
    by = [*group, *order]
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_place", F.monotonically_increasing_id())
    placed = scratch(placed, "placed").withColumn("_range", F.shiftright("_place", 33))
    ranges = placed.groupBy(*[F.col(c).alias(f"_{c}") for c in group], F.col("_range").alias("_r")).agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(*[f"_{c}" for c in group]).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    same = [placed[c].eqNullSafe(ranges[f"_{c}"]) for c in group] + [placed["_range"] == ranges["_r"]]
    numbered = placed.join(ranges, same).withColumn(name, F.col("_place") - F.col("_first") + F.col("_before") + 1)
    return numbered.select(*rows.columns, name)


DRUG_ORDER = {"MedicationRequest": 0, "Immunization": 1, "MedicationAdministration": 2}
LINKS = {"person_id": ("person", "person_key"), "visit_occurrence_id": ("visit_occurrence", "visit_key"), "care_site_id": ("care_site", "site_key"), "provider_id": ("provider", "provider_key")}


def assign_ids(persons: DataFrame, visits: DataFrame, providers: DataFrame, care_sites: DataFrame, facts: DataFrame) -> DataFrame:
    """Dense ids of all rows of the research tables, and their links as such ids.

    Takes accepted rows with their ``file_name`` and ``position``.  Ids follow
    the order of files and positions; in a file, drug exposures are ordered by
    type first.  Facts that another type's mapper sent to a table
    (``rerouted``) come after all others, so that these keep their ids whatever
    the vocabulary says about the rest.
    """
    f, none = F.col, F.lit(None).cast("string")

    def part(df, table, key, person=none, visit=none, site=none, provider=none, rank=F.lit(0), rerouted=F.lit(False), rtype=none):
        columns = {"table_name": table, "rerouted": rerouted, "file_name": f("file_name"), "type_order": rank, "position": f("position"), "resource_type": rtype, "key": key, "person_key": person, "visit_key": visit, "site_key": site, "provider_key": provider}
        return df.select(*[c.alias(n) for n, c in columns.items()])

    t = f("resource_type")
    rows = reduce(DataFrame.unionByName, [
        part(persons, F.lit("person"), f("person_source_value")),
        part(visits, F.lit("visit_occurrence"), f("encounter_id"), f("person_source_value"), none, f("care_site_org_id"), f("provider_practitioner_id")),
        part(providers, F.lit("provider"), f("provider_source_value")),
        part(care_sites, F.lit("care_site"), f("care_site_source_value")),
        part(facts, f("target_table"), f("source_id"), f("person_source_value"), f("visit_key"), rank=F.coalesce(M._by_type(t, DRUG_ORDER), F.lit(0)),
             rerouted=(f("target_table") == "drug_exposure") & ~t.isin(*DRUG_ORDER), rtype=t),
    ])
    ids = scratch(number_rows(rows, ["table_name"], ["rerouted", "file_name", "type_order", "position"]), "ids")
    out = ids
    for column, (table, key) in LINKS.items():
        to = ids.where(f("table_name") == table).select(f("key").alias("_to"), f("row_id").alias(column))
        out = out.join(to, f(key) == f("_to"), "left").drop("_to")
    return out


def observed_values(observations: DataFrame, concept: DataFrame) -> DataFrame:
    """Spread of values (concept_id, unit_concept_id, person_source_value, value) per concept and unit.

    A percentile is the recorded value at its rank, which is found by numbering
    all values, so a concept with a third of them is no single task's work.
    """
    group = ["concept_id", "unit_concept_id"]
    numbered = scratch(number_rows(observations, group, ["value"], "rank"), "ranks")
    people = numbered.select(*group, "person_source_value").distinct().groupBy(*group).agg(F.count("person_source_value").alias("persons"))
    count = numbered.groupBy(*group).agg(F.count("*").alias("records"))
    marks = {"minimum": F.lit(1).cast("long"), "p05": 5, "median": 50, "p95": 95, "maximum": F.col("records")}
    at = {n: m if isinstance(m, F.Column) else F.expr(f"(records * {m} + 99) div 100") for n, m in marks.items()}
    sought = count.select(*group, F.explode(F.array_distinct(F.array(*at.values()))).alias("rank"))
    values = numbered.select(*group, "rank", "value").join(sought, [*group, "rank"]).groupBy(*group).agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))
    names = concept.select("concept_id", "concept_name")
    joined = count.join(people, group).join(values, group).join(names, "concept_id", "left")
    return joined.select(*group, "concept_name", "records", "persons", *[F.element_at("at", r).alias(n) for n, r in at.items()])
