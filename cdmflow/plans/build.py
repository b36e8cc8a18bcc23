"""The load plan: raw inputs -> OMOP CDM tables, rejects, issues and lineage.

``CdmBuild`` exposes every stage as a DataFrame, so a job asks for what it
needs and Spark plans only that.

Persons, visits and routed facts are staged (see ``stage``), keyed by the
input fingerprint, so the jobs built on them share one computation.

Stage graph::

    fhir_ndjson + fhir_bundles -> corpus (VARIANT, parsed once)
      -> persons, visits, providers, care sites, locations
      -> fact rows (8 types, one projection) -> linked -> resolved + routed
      -> CDM tables -> observation periods, eras -> audit
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmflow import schemas
from cdmflow.operators import derived as D
from cdmflow.operators import linking as L
from cdmflow.operators import mappers as M
from cdmflow.operators import vocabulary as V
from cdmflow.plans.inputs import Inputs

FACT_TABLES = [
    "condition_occurrence", "observation", "measurement", "drug_exposure", "procedure_occurrence", "device_exposure",
]
LINEAGE_TABLES = ["person", "visit_occurrence", *FACT_TABLES, "provider", "care_site"]
DRUG_TYPES = ["MedicationRequest", "Immunization", "MedicationAdministration"]


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project onto a CDM table's exact columns; absent columns are typed nulls."""
    cols = []
    for f in schemas.CDM[table].fields:
        src = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def empty_table(spark, table: str) -> DataFrame:
    return spark.createDataFrame([], schemas.CDM[table])


def person_key(psv) -> F.Column:
    return F.when(psv.isNotNull(), M.surrogate_key(F.lit("Patient"), psv))


def visit_key(enc) -> F.Column:
    return F.when(enc.isNotNull(), M.surrogate_key(F.lit("Encounter"), enc))


def provider_key(pid) -> F.Column:
    return F.when(pid.isNotNull(), M.surrogate_key(F.lit("Practitioner"), pid))


def care_site_key(oid) -> F.Column:
    return F.when(oid.isNotNull(), M.surrogate_key(F.lit("Organization"), oid))


def location_key(cols) -> F.Column:
    return M.surrogate_key(F.lit("location"), F.to_json(F.struct(*cols)))


class CdmBuild:
    """Every stage of one load over an ``Inputs`` folder."""

    def __init__(self, inputs: Inputs, as_of: dt.date | None = None, loaded_at: dt.datetime | None = None):
        self.inputs = inputs
        self.spark = inputs.spark
        self.as_of = as_of or dt.date.today()
        self.loaded_at = loaded_at or dt.datetime.now().replace(microsecond=0)

    # ---------------------------------------------------------- shared stages
    @property
    def concept(self) -> DataFrame:
        return self.inputs.concept

    @property
    def corpus(self) -> DataFrame:
        return self.inputs.corpus

    @cached_property
    def persons(self) -> DataFrame:
        """Person candidates (accepted and rejected), staged."""
        return self.inputs.stages.get("persons", lambda: M.map_person(self.corpus, self.concept))

    @cached_property
    def visits(self) -> DataFrame:
        """Visit candidates (accepted and rejected), staged."""
        return self.inputs.stages.get("visits", lambda: M.map_visit(self.corpus, self.persons))

    @property
    def known_visits(self) -> DataFrame:
        """The visits that facts may name."""
        return self.visits

    @cached_property
    def fact_rows(self) -> DataFrame:
        """Deduplicated fact projections of the eight fact types, staged.

        All copies are written first, as deduplication reads them more than once.
        """
        copies = self.inputs.stages.get("fact-copies", lambda: M.fact_copies(self.corpus))
        later = self.inputs.stages.get("later-copies", lambda: L.later_copies(copies))
        return self.inputs.stages.get("fact-rows", lambda: L.without_copies(copies, later), cluster_by=["resource_type"])

    @cached_property
    def providers(self) -> DataFrame:
        """Provider rows of the winning Practitioners (with file, position and issues), staged."""
        return self.inputs.stages.get("providers", lambda: M.map_provider(self.corpus, self.concept))

    @cached_property
    def care_sites(self) -> DataFrame:
        """Care-site rows of the winning Organizations (with file and position), staged."""
        return self.inputs.stages.get("care-sites", lambda: M.map_care_site(self.corpus))

    @cached_property
    def resolution(self) -> DataFrame:
        """Resolution of the distinct codes the facts use, staged."""
        return self.inputs.stages.get(
            "resolution",
            lambda: V.resolve(self.fact_rows.select("vocabulary_id", "code"), self.concept, self.inputs.concept_relationship),
        )

    @cached_property
    def units(self) -> DataFrame:
        """Unit concepts of the distinct observation unit codes, staged."""
        return self.inputs.stages.get(
            "units", lambda: V.resolve_units(self.corpus, self.concept, self.inputs.concept_relationship)
        )

    @cached_property
    def routed_facts(self) -> DataFrame:
        """All deduplicated facts with routing, concepts, ``reject_reason`` and ``issues``, staged."""

        def build():
            linked = M.linked_facts(self.fact_rows, self.persons, self.known_visits)
            return M.route(linked, self.resolution, self.units)

        return self.inputs.stages.get("facts", build, cluster_by=["target_table"])

    @property
    def accepted_facts(self) -> DataFrame:
        return self.routed_facts.where(F.col("reject_reason").isNull())

    def facts_of(self, *types: str) -> DataFrame:
        return self.accepted_facts.where(F.col("resource_type").isin(*types))

    @property
    def drug_exposures(self) -> DataFrame:
        """Accepted rows of the three drug mappers."""
        return self.facts_of(*DRUG_TYPES)

    # ---------------------------------------------------------- CDM tables
    def _facts_for(self, table: str) -> DataFrame:
        f = self.accepted_facts.where(F.col("target_table") == table)
        return f.withColumn("_pk", M.row_key(F.col("resource_type"), F.col("source_id"), F.col("file_name"), F.col("position"))).withColumn(
            "person_id", person_key(F.col("person_source_value"))
        ).withColumn("visit_occurrence_id", visit_key(F.col("visit_key")))

    STAGED_TABLES = (
        "person", "visit_occurrence", *FACT_TABLES, "location", "care_site", "provider",
        "observation_period", "drug_era", "condition_era",
    )

    def cdm_table(self, table: str) -> DataFrame:
        """One research table; the loaded and derived ones are staged once per input."""
        if table in self.STAGED_TABLES:
            return self.inputs.stages.get(f"cdm-{table}", lambda: self._cdm_table(table), schema=schemas.CDM[table])
        return self._cdm_table(table)

    def _cdm_table(self, table: str) -> DataFrame:
        f = F.col
        if table == "person":
            p = M.accepted_persons(self.persons)
            return conform(p.withColumn("person_id", person_key(f("person_source_value"))), "person")
        if table == "visit_occurrence":
            v = M.accepted_visits(self.visits)
            return conform(
                v.withColumn("visit_occurrence_id", visit_key(f("encounter_id")))
                .withColumn("person_id", person_key(f("person_source_value")))
                .withColumn("provider_id", provider_key(f("provider_practitioner_id")))
                .withColumn("care_site_id", care_site_key(f("care_site_org_id"))),
                "visit_occurrence",
            )
        if table == "condition_occurrence":
            x = self._facts_for(table)
            return conform(x.select(
                f("_pk").alias("condition_occurrence_id"), "person_id", f("concept_id").alias("condition_concept_id"),
                f("start_date").alias("condition_start_date"), f("end_date").alias("condition_end_date"),
                f("type_concept_id").alias("condition_type_concept_id"), F.lit(None).cast("long").alias("visit_occurrence_id"),
                f("code").alias("condition_source_value"), f("source_concept_id").alias("condition_source_concept_id"),
                f("condition_status_source_value"),
            ), table)
        if table == "observation":
            x = self._facts_for(table)
            return conform(x.select(
                f("_pk").alias("observation_id"), "person_id", f("concept_id").alias("observation_concept_id"),
                f("start_date").alias("observation_date"), f("type_concept_id").alias("observation_type_concept_id"),
                "value_as_number", "value_as_string", "unit_concept_id", "visit_occurrence_id",
                f("code").alias("observation_source_value"), f("source_concept_id").alias("observation_source_concept_id"),
                "unit_source_value", "value_source_value",
            ), table)
        if table == "measurement":
            x = self._facts_for(table)
            return conform(x.select(
                f("_pk").alias("measurement_id"), "person_id", f("concept_id").alias("measurement_concept_id"),
                f("start_date").alias("measurement_date"), f("type_concept_id").alias("measurement_type_concept_id"),
                "value_as_number", "unit_concept_id", "visit_occurrence_id",
                f("code").alias("measurement_source_value"), f("source_concept_id").alias("measurement_source_concept_id"),
                "unit_source_value", "value_source_value",
            ), table)
        if table == "drug_exposure":
            x = self._facts_for(table)
            return conform(x.select(
                f("_pk").alias("drug_exposure_id"), "person_id", f("concept_id").alias("drug_concept_id"),
                f("start_date").alias("drug_exposure_start_date"), f("end_date").alias("drug_exposure_end_date"),
                f("type_concept_id").alias("drug_type_concept_id"), "stop_reason", "lot_number", "visit_occurrence_id",
                f("code").alias("drug_source_value"), f("source_concept_id").alias("drug_source_concept_id"),
            ), table)
        if table == "procedure_occurrence":
            x = self._facts_for(table)
            return conform(x.select(
                f("_pk").alias("procedure_occurrence_id"), "person_id", f("concept_id").alias("procedure_concept_id"),
                f("start_date").alias("procedure_date"), f("end_date").alias("procedure_end_date"),
                f("type_concept_id").alias("procedure_type_concept_id"), "visit_occurrence_id",
                f("code").alias("procedure_source_value"), f("source_concept_id").alias("procedure_source_concept_id"),
            ), table)
        if table == "device_exposure":
            x = self._facts_for(table)
            return conform(x.select(
                f("_pk").alias("device_exposure_id"), "person_id", f("concept_id").alias("device_concept_id"),
                f("start_date").alias("device_exposure_start_date"), f("end_date").alias("device_exposure_end_date"),
                f("type_concept_id").alias("device_type_concept_id"), "unique_device_id",
                f("code").alias("device_source_value"), f("source_concept_id").alias("device_source_concept_id"),
            ), table)
        if table == "location":
            loc = M.map_location(self.corpus)
            return conform(loc.withColumn("location_id", location_key([f(c) for c in M.ADDRESS_PARTS])), table)
        if table == "care_site":
            cs = self.care_sites
            has = F.coalesce(*[F.when(f(c).isNotNull(), F.lit(True)) for c in M.ADDRESS_PARTS], F.lit(False))
            return conform(
                cs.withColumn("care_site_id", care_site_key(f("care_site_source_value")))
                .withColumn("location_id", F.when(has, location_key([f(c) for c in M.ADDRESS_PARTS]))),
                table,
            )
        if table == "provider":
            pr = self.providers
            return conform(pr.withColumn("provider_id", provider_key(f("provider_source_value"))), table)
        if table == "observation_period":
            return conform(self._with_person_id(self.observation_period), table)
        if table == "drug_era":
            return conform(self._with_person_id(D.drug_era(self.ingredient_rollup_cdm)), table)
        if table == "condition_era":
            return conform(self._with_person_id(D.condition_era(self.condition_rows)), table)
        if table == "cohort":
            return empty_table(self.spark, table)
        if table == "cdm_source":
            from cdmflow.operators.metadata import cdm_source

            return conform(cdm_source(self.inputs.vocabulary, "FHIR source", "FHIR", "unknown", self.as_of), table)
        if table == "_etl_provenance":
            return self.provenance
        if table in schemas.EMPTY_TABLES:
            return empty_table(self.spark, table)
        raise KeyError(table)

    @staticmethod
    def _with_person_id(df: DataFrame) -> DataFrame:
        return df.withColumn("person_id", person_key(F.col("person_source_value")))

    def tables(self, threads: int = 8, staged: bool = True) -> dict[str, DataFrame]:
        """All 32 research tables.

        The shared stages are built first; the table stages depend only on
        them, so they are then built side by side from a small thread pool.
        Without ``staged``, tables are left to be written by the caller.
        """
        from concurrent.futures import ThreadPoolExecutor

        _ = (self.persons, self.visits, self.fact_rows, self.resolution, self.units, self.routed_facts,
             self.providers, self.care_sites)
        names = list(schemas.CDM)
        with ThreadPoolExecutor(max_workers=threads) as pool:
            frames = list(pool.map(self.cdm_table if staged else self._cdm_table, names))
        return dict(zip(names, frames))

    # ---------------------------------------------------------- derived
    @property
    def condition_rows(self) -> DataFrame:
        """Condition-table facts as ``person_source_value, source_id, concept_id, start_date, end_date``."""
        return self.accepted_facts.where(F.col("target_table") == "condition_occurrence").select(
            "person_source_value", "source_id", "concept_id", "start_date", "end_date"
        )

    @property
    def drug_rows(self) -> DataFrame:
        return self.accepted_facts.where(F.col("target_table") == "drug_exposure").select(
            "person_source_value", "source_id", "concept_id", "start_date", "end_date"
        )

    @property
    def observation_period(self) -> DataFrame:
        """Periods over visits, conditions, measurements, observations and drugs."""
        visits = M.accepted_visits(self.visits).select(
            "person_source_value", F.col("visit_start_date").alias("start_date"), F.col("visit_end_date").alias("end_date")
        )
        facts = self.accepted_facts.where(
            F.col("target_table").isin("condition_occurrence", "measurement", "observation", "drug_exposure")
        ).select("person_source_value", "start_date", "end_date")
        return D.observation_period([visits, facts])

    @property
    def ingredient_rollup(self) -> DataFrame:
        """Roll-up of the drug mappers' rows."""
        return D.ingredient_rollup(
            self.drug_exposures.select("person_source_value", "source_id", "concept_id", "start_date", "end_date"),
            self.concept, self.inputs.concept_ancestor,
        )

    @property
    def ingredient_rollup_cdm(self) -> DataFrame:
        """Roll-up of every drug_exposure row (rerouted conditions included)."""
        return D.ingredient_rollup(self.drug_rows, self.concept, self.inputs.concept_ancestor)

    # ---------------------------------------------------------- audit frames
    @property
    def rejects(self) -> DataFrame:
        """Every rejected resource and unreadable input: where, what and why."""
        cols = ["file_name", "position", "resource_type", "resource_id", "reason"]
        p = self.persons.where(F.col("reject_reason").isNotNull()).select(
            "file_name", "position", F.lit("Patient").alias("resource_type"),
            F.col("person_source_value").alias("resource_id"), F.col("reject_reason").alias("reason"))
        v = self.visits.where(F.col("reject_reason").isNotNull()).select(
            "file_name", "position", F.lit("Encounter").alias("resource_type"),
            F.col("encounter_id").alias("resource_id"), F.col("reject_reason").alias("reason"))
        fa = self.routed_facts.where(F.col("reject_reason").isNotNull()).select(
            "file_name", "position", "resource_type", F.col("source_id").alias("resource_id"), F.col("reject_reason").alias("reason"))
        inp = self.inputs.quarantine.select(
            "file_name", F.col("line_no").cast("int").alias("position"), F.lit(None).cast("string").alias("resource_type"),
            F.lit(None).cast("string").alias("resource_id"), "reason")
        return p.unionByName(v).unionByName(fa).unionByName(inp).select(*cols)

    @property
    def issues(self) -> DataFrame:
        """Non-fatal issues of accepted rows: ``resource_type, source_id, issue_code``."""
        p = M.accepted_persons(self.persons).select(F.lit("Patient").alias("resource_type"),
                                                    F.col("person_source_value").alias("source_id"), "issues")
        v = M.accepted_visits(self.visits).select(F.lit("Encounter").alias("resource_type"),
                                                  F.col("encounter_id").alias("source_id"), "issues")
        fa = self.accepted_facts.select("resource_type", "source_id", "issues")
        pr = self.providers.select(F.lit("Practitioner").alias("resource_type"),
                                                              F.col("provider_source_value").alias("source_id"), "issues")
        allrows = p.unionByName(v).unionByName(fa).unionByName(pr)
        return allrows.select("resource_type", "source_id", F.explode("issues").alias("issue_code"))

    @property
    def provenance(self) -> DataFrame:
        """One lineage row per row of the ten tables loaded from resources."""
        f = F.col
        base = F.substring_index(f("file_name"), "/", -1)
        loaded = F.lit(self.loaded_at).cast("timestamp_ntz")

        def lineage(df, table, pk, rtype, sid):
            return df.select(
                F.lit(table).alias("cdm_table"), pk.alias("cdm_pk"), base.alias("source_file"),
                rtype.alias("source_resource"), F.coalesce(sid, F.lit("<no id>")).alias("source_id"),
                loaded.alias("loaded_at"),
            )

        parts = [
            lineage(M.accepted_persons(self.persons), "person", person_key(f("person_source_value")), F.lit("Patient"), f("person_source_value")),
            lineage(M.accepted_visits(self.visits), "visit_occurrence", visit_key(f("encounter_id")), F.lit("Encounter"), f("encounter_id")),
            lineage(self.providers, "provider", provider_key(f("provider_source_value")), F.lit("Practitioner"), f("provider_source_value")),
            lineage(self.care_sites, "care_site", care_site_key(f("care_site_source_value")), F.lit("Organization"), f("care_site_source_value")),
        ]
        facts = self.accepted_facts
        parts.append(facts.select(
            f("target_table").alias("cdm_table"),
            M.row_key(f("resource_type"), f("source_id"), f("file_name"), f("position")).alias("cdm_pk"),
            base.alias("source_file"), f("resource_type").alias("source_resource"),
            F.coalesce(f("source_id"), F.lit("<no id>")).alias("source_id"), loaded.alias("loaded_at"),
        ))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return conform(out, "_etl_provenance")
