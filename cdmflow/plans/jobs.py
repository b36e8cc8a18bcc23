"""Jobs over a folder of input tables: each takes ``(spark, input_dir)``.

A job reads the folder's tables (see ``inputs``), runs operators and returns
a DataFrame; jobs that produce files (full load, cohort table, vocabulary
merge, quality reports, stream ingestion) write them under the shared work
folder and return a report of what they wrote.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmflow import schemas
from cdmflow.operators import analytics as A
from cdmflow.operators import audit as AU
from cdmflow.operators import cohorts as C
from cdmflow.operators import derived as D
from cdmflow.operators import exports as E
from cdmflow.operators import linking as L
from cdmflow.operators import mappers as M
from cdmflow.operators import numbering as N
from cdmflow.operators import profile as P
from cdmflow.operators import quality as Q
from cdmflow.operators import vocabulary as V
from cdmflow.operators.metadata import cdm_source as _cdm_source
from cdmflow.plans import versions
from cdmflow.plans.build import CdmBuild, LINEAGE_TABLES
from cdmflow.plans.inputs import Inputs
from cdmflow.plans.stage import is_folder
from cdmflow.plans.write import write_all
from cdmflow.session import shared_dir
from cdmflow.sources import raw
from cdmflow.sources import vocabulary_files as VF
from cdmflow.streaming import ingest as S

HYPERTENSION = 316866
T2DM = 201826
HCTZ = 974166


def _build(spark: SparkSession, input_dir: str, vocabulary_dir: str | None = None) -> CdmBuild:
    return CdmBuild(Inputs(spark, input_dir, vocabulary_dir))


def _run_dir(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/cdmflow-runs/{name}-{uuid.uuid4().hex[:12]}"


# ------------------------------------------------------------------ sources


def read_ndjson(spark: SparkSession, input_dir: str) -> DataFrame:
    """NDJSON lines holding one JSON object, one row each; malformed lines are written to a rejects table."""
    i = Inputs(spark, input_dir)
    i.keep_rejects("malformed_line")
    return raw.read_ndjson(spark, i.ndjson).drop("resource")


def read_bundles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resources of whole JSON documents: Bundle entries or the document itself; unparsable files are written to a rejects table."""
    i = Inputs(spark, input_dir)
    i.keep_rejects("malformed_file")
    return raw.read_bundles(spark, i.bundles).select(
        "file_name", "position", "resource_type", "resource_id", F.to_json("resource").alias("json")
    )


def rejected_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unreadable input: malformed NDJSON lines and unparsable .json files (from the parsed stage)."""
    return Inputs(spark, input_dir).quarantine


def resource_census(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resources per type across both input shapes."""
    return AU.resource_census(Inputs(spark, input_dir).corpus)


def profile_source(spark: SparkSession, input_dir: str) -> DataFrame:
    """Which fields the raw records carry, per resource type."""
    return P.profile_source(Inputs(spark, input_dir).corpus)


def reference_edges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every resource's references as (field, item, target id) edges."""
    return L.reference_edges(Inputs(spark, input_dir).corpus)


def dedupe_entities(spark: SparkSession, input_dir: str) -> DataFrame:
    """One Organization and one Practitioner per id; first in file order wins."""
    return L.dedupe_entities(Inputs(spark, input_dir).corpus)


def missing_references(spark: SparkSession, input_dir: str) -> DataFrame:
    """Referenced practitioners, organizations, locations, medications the corpus lacks."""
    return L.missing_references(Inputs(spark, input_dir).corpus)


def reconcile_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Manifest counts against lines received, error files and empty manifests."""
    i = Inputs(spark, input_dir)
    return AU.reconcile_export(i.table("export_manifest"), i.ndjson)


def merge_exports(spark: SparkSession, input_dir: str) -> DataFrame:
    """The current copy of every resource over all bulk exports, also written as a table that the loader reads.

    Exports are folded into the table that earlier runs over the same folder left.
    """
    merged = E.fold_exports(spark, versions.output_folder(spark, "exports", input_dir), Inputs(spark, input_dir).ndjson)
    return spark.read.parquet(f"{merged}/fhir_ndjson.parquet").drop("line")


def ingest_ndjson_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the NDJSON line table through quarantine into a resources table.

    The output and its checkpoint belong to the source's path, so a later run
    goes on where the last one stopped and reads only files that are new.
    """
    source, pattern = Inputs(spark, input_dir).path("fhir_ndjson"), "*.parquet"
    out = f"{shared_dir(spark)}/cdmflow-ingest/{hashlib.sha256(source.encode()).hexdigest()[:24]}"
    if not is_folder(spark, source):
        source, pattern = input_dir, "fhir_ndjson*.parquet"
    S.ingest(spark, source, out, pattern=pattern)
    return S.running_counts(spark, out)


# ------------------------------------------------------------------ linking and mapping


def map_location(spark: SparkSession, input_dir: str) -> DataFrame:
    """One location per distinct address of the winning Organizations."""
    return M.map_location(Inputs(spark, input_dir).corpus)


def map_care_site(spark: SparkSession, input_dir: str) -> DataFrame:
    """Winning Organizations as care sites with their address key."""
    return M.map_care_site(Inputs(spark, input_dir).corpus).drop("file_name", "position")


def map_provider(spark: SparkSession, input_dir: str) -> DataFrame:
    """Winning Practitioners as providers."""
    i = Inputs(spark, input_dir)
    return M.map_provider(i.corpus, i.concept).drop("file_name", "position", "issues")


def map_person(spark: SparkSession, input_dir: str) -> DataFrame:
    """Accepted person rows."""
    p = _build(spark, input_dir).persons
    return M.accepted_persons(p).select(
        "person_source_value", "year_of_birth", "month_of_birth", "day_of_birth", "birth_datetime",
        "gender_concept_id", "gender_source_value", "race_source_value", "ethnicity_source_value",
        "race_concept_id", "ethnicity_concept_id",
    )


def resolve_gender(spark: SparkSession, input_dir: str) -> DataFrame:
    """Gender concept of each accepted person."""
    p = _build(spark, input_dir).persons
    return M.accepted_persons(p).select("person_source_value", "gender_source_value", "gender_concept_id")


def map_visit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Accepted visit rows."""
    v = _build(spark, input_dir).visits
    return M.accepted_visits(v).drop("file_name", "position", "reject_reason", "issues", "service_key", "participant_key")


def link_provider_site(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each Encounter's care site and provider ids."""
    c = Inputs(spark, input_dir).corpus
    return M.link_provider_site(c).where("resource_id is not null").select(
        F.col("resource_id").alias("encounter_id"), "care_site_org_id", "provider_practitioner_id"
    )


def orphan_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Facts whose patient reference names no accepted person."""
    b = _build(spark, input_dir)
    return M.orphan_facts(b.fact_rows, b.persons).select(
        "file_name", "position", "resource_type", "resource_id", "patient_key"
    )


def link_visit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Accepted facts with the visit their encounter reference names (null if none)."""
    b = _build(spark, input_dir)
    linked = M.linked_facts(b.fact_rows, b.persons, b.visits).where(F.col("reject_reason").isNull())
    return linked.select(
        "file_name", "position", "resource_type", F.col("resource_id").alias("source_id"),
        F.col("patient_key").alias("person_source_value"), F.col("visit_ref").alias("encounter_ref"), "visit_key",
    )


def extract_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """System, code and vocabulary of every fact's first coding."""
    return V.extract_codes(Inputs(spark, input_dir).corpus)


FACT_OUTPUT = ["source_id", "person_source_value", "concept_id", "source_concept_id", "source_value", "start_date", "end_date", "type_concept_id"]


def _mapped(spark, input_dir, rtype: str) -> DataFrame:
    b = _build(spark, input_dir)
    return b.facts_of(rtype).withColumn("source_value", F.col("code"))


def map_prescription(spark: SparkSession, input_dir: str) -> DataFrame:
    """MedicationRequests as drug exposures ending on their start day."""
    return _mapped(spark, input_dir, "MedicationRequest").select(*FACT_OUTPUT, "stop_reason", "visit_key")


def map_immunization(spark: SparkSession, input_dir: str) -> DataFrame:
    """Immunizations as drug exposures with lot numbers."""
    return _mapped(spark, input_dir, "Immunization").select(*FACT_OUTPUT, "lot_number", "visit_key")


def map_administration(spark: SparkSession, input_dir: str) -> DataFrame:
    """MedicationAdministrations as drug exposures."""
    return _mapped(spark, input_dir, "MedicationAdministration").select(*FACT_OUTPUT, "visit_key")


def map_allergy(spark: SparkSession, input_dir: str) -> DataFrame:
    """AllergyIntolerances as observations with criticality as value."""
    return _mapped(spark, input_dir, "AllergyIntolerance").select(*FACT_OUTPUT, "value_as_string", "value_source_value")


def map_device(spark: SparkSession, input_dir: str) -> DataFrame:
    """Devices as device exposures dated by manufacture."""
    return _mapped(spark, input_dir, "Device").select(*FACT_OUTPUT, "unique_device_id")


ROUTED_OUTPUT = [
    "source_id", "person_source_value", "target_table", "concept_id", "resolved_concept_id", "source_concept_id",
    "source_value", "domain_id", "outcome", "start_date", "end_date", "type_concept_id", "visit_key",
]


def map_condition(spark: SparkSession, input_dir: str) -> DataFrame:
    """Conditions routed by their concept's domain."""
    return _mapped(spark, input_dir, "Condition").select(*ROUTED_OUTPUT, "condition_status_source_value")


def map_observation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Observations routed to measurement or observation, with values and units."""
    return _mapped(spark, input_dir, "Observation").select(
        *ROUTED_OUTPUT, "value_as_number", "value_as_string", "value_source_value", "unit_source_value", "unit_concept_id"
    )


def map_procedure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Procedures routed to procedure, measurement or observation."""
    return _mapped(spark, input_dir, "Procedure").select(*ROUTED_OUTPUT)


def map_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """The parts of panel observations as rows of their own."""
    b = _build(spark, input_dir)
    return M.map_components(b.corpus, b.facts_of("Observation"), b.concept, b.inputs.concept_relationship)


def value_distributions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Spread of measured values per concept and unit."""
    b = _build(spark, input_dir)
    values = b.facts_of("Observation").where("resolved_concept_id <> 0 and value_as_number is not null")
    return N.observed_values(values.select(F.col("resolved_concept_id").alias("concept_id"), "unit_concept_id", "person_source_value", F.col("value_as_number").alias("value")), b.concept)


def assign_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dense ids of persons, visits, drug exposures, providers and care sites, and the links between them.

    All other research tables are numbered alike, in the written table of ids.
    """
    b = _build(spark, input_dir)
    ids = N.assign_ids(M.accepted_persons(b.persons), M.accepted_visits(b.visits), b.providers, b.care_sites, b.accepted_facts)
    shown = F.col("table_name").isin("person", "visit_occurrence", "drug_exposure", "provider", "care_site") & ~F.col("rerouted")
    return ids.where(shown).select("table_name", "row_id", "file_name", "position", *N.LINKS)


def route_by_domain(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every accepted fact with its resolved domain, target table and kept concept."""
    b = _build(spark, input_dir)
    return b.accepted_facts.select(
        "resource_type", "source_id", "domain_id", "target_table", "resolved_concept_id", "concept_id",
        (F.col("resolved_concept_id") != F.col("concept_id")).alias("concept_zeroed"),
    )


def guard_domain(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drug, allergy and device facts: resolved concept, its domain and the guarded concept."""
    b = _build(spark, input_dir)
    expected = M._by_type(F.col("resource_type"), M.GUARDED_DOMAIN)
    return b.facts_of(*M.GUARDED_DOMAIN).select(
        "resource_type", "source_id", "resolved_concept_id", "domain_id", expected.alias("expected_domain"),
        "concept_id", "source_concept_id",
    )


# ------------------------------------------------------------------ vocabulary


def lookup_concepts(spark: SparkSession, input_dir: str) -> DataFrame:
    """The concept a code lookup returns, with its number of candidates."""
    return V.lookup_concepts(Inputs(spark, input_dir).concept)


def resolve_to_standard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every distinct source code of the facts resolved to a standard concept."""
    i = Inputs(spark, input_dir)
    return V.resolve_to_standard(i.corpus, i.concept, i.concept_relationship)


def resolve_units(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unit concept of each observation unit code."""
    i = Inputs(spark, input_dir)
    return V.resolve_units(i.corpus, i.concept, i.concept_relationship)


def vocabulary_census(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 15 largest vocabularies."""
    return V.vocabulary_census(Inputs(spark, input_dir).concept)


def code_system_census(spark: SparkSession, input_dir: str) -> DataFrame:
    """Code systems used by facts against the concepts loaded per vocabulary."""
    i = Inputs(spark, input_dir)
    return V.code_system_census(V.extract_codes(i.corpus), i.concept)


def unmapped_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Source codes resolving to no standard concept, by facts and patients."""
    i = Inputs(spark, input_dir)
    return V.unmapped_codes(V.extract_codes(i.corpus, with_patient=True), i.concept, i.concept_relationship)


def concept_set(spark: SparkSession, input_dir: str) -> DataFrame:
    """The three study concept sets."""
    i = Inputs(spark, input_dir)
    return V.concept_set(i.concept, i.concept_ancestor, [HYPERTENSION, T2DM, HCTZ])


def concept_hierarchy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Descendants of the hypertension concept with their levels."""
    i = Inputs(spark, input_dir)
    return V.concept_hierarchy(i.concept, i.concept_ancestor, HYPERTENSION, "down")


def load_vocabulary(spark: SparkSession, input_dir: str, onto: str | None = None) -> DataFrame:
    """Fold the tab-separated top-up into the typed vocabulary; rows added per table.

    The merged tables are published under the shared folder, where
    ``merged_vocabulary`` finds them; those of the input folder are never
    modified. ``onto`` names an earlier result to add to instead.
    """
    i = Inputs(spark, input_dir)
    release = VF.release_tables(i.table("vocab_tsv"))
    existing = {t: i.table(t) if onto is None else spark.read.parquet(f"{onto}/{t}.parquet") for t in schemas.VOCABULARY}
    merged, added = VF.merge_vocabulary(existing, release)
    out = versions.new_version(versions.output_folder(spark, "merged-vocabulary", input_dir))
    write_all({f"{t}.parquet": df for t, df in merged.items()}, out)
    versions.publish(spark, out)
    rows = [df.agg(F.count(F.lit(1)).cast("long").alias("rows_added")).select(F.lit(t).alias("table_name"), "rows_added")
            for t, df in added.items()]
    report = rows[0]
    for r in rows[1:]:
        report = report.unionByName(r)
    return report


def merged_vocabulary(spark: SparkSession, input_dir: str) -> str | None:
    """The folder of the newest result of ``load_vocabulary``; loads can read it as their vocabulary."""
    return versions.current(spark, versions.output_folder(spark, "merged-vocabulary", input_dir))


def install_vocabulary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build all eight vocabulary tables from a full release, in place of those installed before; rows per table."""
    release = VF.release_tables(Inputs(spark, input_dir).table("vocab_tsv"), schemas.RELEASE, blank_lines=True)
    version = versions.new_version(versions.output_folder(spark, "vocabulary", input_dir))
    write_all({f"{t}.parquet": df for t, df in release.items()}, version)
    VF.require_text_codes(spark.read.parquet(f"{version}/concept.parquet"))
    versions.publish(spark, version)
    rows = [
        spark.read.parquet(f"{version}/{t}.parquet").agg(F.count(F.lit(1)).alias("rows_loaded")) if t in release
        else spark.range(1).select(F.lit(None).cast("long").alias("rows_loaded"))
        for t in schemas.RELEASE
    ]
    return reduce(DataFrame.unionByName, [r.select(F.lit(t).alias("table_name"), "rows_loaded") for t, r in zip(schemas.RELEASE, rows)])


def installed_vocabulary(spark: SparkSession, input_dir: str) -> str | None:
    """The folder of the newest result of ``install_vocabulary``."""
    return versions.current(spark, versions.output_folder(spark, "vocabulary", input_dir))


def cdm_source(spark: SparkSession, input_dir: str) -> DataFrame:
    """The one-row metadata table."""
    return _cdm_source(Inputs(spark, input_dir).vocabulary, "Synthetic FHIR exchange", "FHIR", "Data team", dt.date.today())


# ------------------------------------------------------------------ CDM, derived, audit


def conform_to_cdm(spark: SparkSession, input_dir: str) -> DataFrame:
    """All 32 research tables projected to their exact schema: columns and rows each."""
    b = _build(spark, input_dir)
    parts = []
    for name, df in b.tables().items():
        parts.append(df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(len(df.columns)).alias("columns"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def provenance(spark: SparkSession, input_dir: str) -> DataFrame:
    """One lineage row per row loaded from a resource."""
    return _build(spark, input_dir).provenance


def issue_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Issues of accepted rows by code, most frequent first, top ten."""
    iss = _build(spark, input_dir).issues
    return iss.groupBy("issue_code").agg(F.count(F.lit(1)).cast("long").alias("count")).orderBy(
        F.desc("count"), F.asc("issue_code")
    ).limit(10)


def load_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Files read, resources per type, rows per table, derived rows and rejects by reason."""
    b = _build(spark, input_dir)
    i = b.inputs
    files = i.ndjson.select("file_name").union(i.bundles.select("file_name")).distinct().agg(
        F.count(F.lit(1)).alias("n")).select(F.lit("files").alias("section"), F.lit("files_read").alias("item"), "n")
    seen = b.corpus.groupBy("resource_type").count().select(
        F.lit("resources_seen").alias("section"), F.coalesce("resource_type", F.lit("<none>")).alias("item"), F.col("count").alias("n"))
    tables = b.tables()
    per_table = None
    for t in [*LINEAGE_TABLES, "location", "observation_period", "drug_era", "condition_era"]:
        part = tables[t].agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("derived_rows" if t in ("observation_period", "drug_era", "condition_era") else "table_rows").alias("section"),
            F.lit(t).alias("item"), "n")
        per_table = part if per_table is None else per_table.unionByName(part)
    rejects = b.rejects.groupBy("reason").count().select(
        F.lit("rejects").alias("section"), F.col("reason").alias("item"), F.col("count").alias("n"))
    return files.unionByName(seen).unionByName(per_table).unionByName(rejects).select(
        "section", "item", F.col("n").cast("long").alias("count"))


def observation_period(spark: SparkSession, input_dir: str) -> DataFrame:
    """One observation period per person."""
    return _build(spark, input_dir).observation_period


def ingredient_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drug exposures rolled up to every standard ingredient above them."""
    return _build(spark, input_dir).ingredient_rollup


def drug_era(spark: SparkSession, input_dir: str) -> DataFrame:
    """Eras of ingredient exposure per person."""
    return D.drug_era(_build(spark, input_dir).ingredient_rollup)


def condition_era(spark: SparkSession, input_dir: str) -> DataFrame:
    """Eras of condition occurrence per person and concept."""
    return D.condition_era(_build(spark, input_dir).condition_rows)


def era_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per ingredient: eras, exposures, mean and longest era."""
    b = _build(spark, input_dir)
    return A.era_summary(D.drug_era(b.ingredient_rollup), b.concept)


def routing_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows per (resource type, target table)."""
    return A.routing_summary(_build(spark, input_dir).accepted_facts)


def quality_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 36 built-in checks with their violation counts."""
    b = _build(spark, input_dir)
    return Q.quality_checks(b.tables(), b.concept, b.as_of)


def unmapped_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows at concept 0 per mapped field."""
    return Q.unmapped_rates(_build(spark, input_dir).tables())


def event_before_birth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Facts dated before birth, per table."""
    return Q.event_before_birth(_build(spark, input_dir).tables())


# The earliest plausible date moves from 1950 to 1850 in every date field: the
# corpus holds people born before 1950 whose records are real.
DATE_FLOOR_OVERRIDE = [
    ("plausibleValueLow", None, None, 1.0, "1850-01-01", "people born before 1950 are real; earliest plausible date moved to 1850"),
]


def _overrides(spark):
    return spark.createDataFrame(
        DATE_FLOOR_OVERRIDE, "check_type string, cdm_table string, cdm_field string, threshold double, parameter string, reason string"
    )


def override_thresholds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each rewritten rule with its reason, and its result over the loaded tables before and after."""
    b = _build(spark, input_dir)
    t = b.tables()
    rules = Q.default_rules(spark, t)
    rewritten = Q.override_thresholds(rules, _overrides(spark)).where("reason is not null")
    before = Q.threshold_checks(rules.join(rewritten.select("check_name"), "check_name", "left_semi"), t, b.concept, b.as_of)
    old = before.select("check_name", *[F.col(c).alias(f"{c}_before") for c in ("threshold", "parameter", "violating", "pct_violated", "status")])
    return Q.threshold_checks(rewritten, t, b.concept, b.as_of).join(old, "check_name")


def threshold_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every rule's violating percentage against its threshold."""
    b = _build(spark, input_dir)
    t = b.tables()
    rules = Q.override_thresholds(Q.default_rules(spark, t), _overrides(spark))
    return Q.threshold_checks(rules, t, b.concept, b.as_of)


def _summary_frame(parts: dict[str, DataFrame]) -> DataFrame:
    o = parts["overall"].select(F.lit("overall").alias("section"), F.lit(None).cast("string").alias("item"),
                                F.col("passed").cast("long").alias("passed"), F.col("failed").cast("long").alias("failed"),
                                F.col("errored").cast("long").alias("errored"))
    c = parts["by_category"].select(F.lit("category").alias("section"), F.col("category").alias("item"),
                                    F.lit(None).cast("long").alias("passed"), F.col("failed").cast("long"),
                                    F.lit(None).cast("long").alias("errored"))
    t = parts["top_check_types"].select(F.lit("check_type").alias("section"), F.col("check_type").alias("item"),
                                        F.lit(None).cast("long").alias("passed"), F.col("failed").cast("long"),
                                        F.lit(None).cast("long").alias("errored"))
    return o.unionByName(c).unionByName(t)


def quality_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Passed, failed, errored; failures by category; the 15 most failing check types; also written as JSON and CSV."""
    out = _run_dir(spark, "quality-summary")
    summary = _summary_frame(Q.quality_summary(threshold_checks(spark, input_dir)))
    summary.write.json(f"{out}/json")
    written = spark.read.schema(summary.schema).json(f"{out}/json")
    written.coalesce(1).write.option("header", True).csv(f"{out}/csv")
    return written


def quality_dashboard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the rule suite with overrides and write results and summary as JSON and CSV."""
    results = threshold_checks(spark, input_dir)
    out = _run_dir(spark, "quality")
    results.write.json(f"{out}/results_json")
    results.write.option("header", True).csv(f"{out}/results_csv")
    summary = _summary_frame(Q.quality_summary(spark.read.json(f"{out}/results_json")))
    summary.write.json(f"{out}/summary_json")
    summary.write.option("header", True).csv(f"{out}/summary_csv")
    return spark.read.json(f"{out}/results_json")


class FailedAudit(RuntimeError):
    """A loaded research table violates a built-in check."""


def audit_load(spark: SparkSession, input_dir: str, strict: bool = False) -> DataFrame:
    """Checks, repeated row ids, unmapped rates, rejects and issues in one written report, with the run status.

    Reads the newest full load of the folder, and makes one only if there is none.
    With ``strict`` any violation raises ``FailedAudit`` once the report is
    written, so that a pipeline stops there.
    """
    if versions.current(spark, versions.output_folder(spark, "cdm", input_dir)) is None:
        load_cdm(spark, input_dir)
    t = loaded_cdm(spark, input_dir)
    rejects, issues = t.pop("_rejects"), t.pop("_issues")
    checks = Q.quality_checks(t, Inputs(spark, input_dir).concept, dt.date.today()).select(
        F.lit("check").alias("section"), F.col("check_name").alias("item"), F.col("violations").cast("double").alias("value"))
    ids = Q.repeated_ids(t).select(F.lit("check"), F.concat("cdm_table", F.lit("_ids_are_unique")), F.col("repeated").cast("double"))
    checks = checks.union(ids)
    rates = Q.unmapped_rates(t).select(F.lit("unmapped_percent").alias("section"), F.col("field").alias("item"), F.col("percent").alias("value"))
    rej = rejects.groupBy("reason").count().select(F.lit("rejects").alias("section"), F.col("reason").alias("item"), F.col("count").cast("double").alias("value"))
    iss = issues.groupBy("issue_code").count().select(F.lit("issues").alias("section"), F.col("issue_code").alias("item"), F.col("count").cast("double").alias("value"))
    report = checks.unionByName(rates).unionByName(rej).unionByName(iss)
    failed = checks.agg(F.count_if(F.col("value") > 0).alias("n"))
    status = failed.select(F.lit("run").alias("section"), F.lit("failed_checks").alias("item"), F.col("n").cast("double").alias("value"))
    out = _run_dir(spark, "audit")
    report.unionByName(status).write.parquet(out)
    report = spark.read.parquet(out)
    violated = report.where("section = 'check' and value > 0").select("item").collect() if strict else []
    if violated:
        raise FailedAudit(f"{len(violated)} checks are violated, see {out}: " + ", ".join(sorted(r["item"] for r in violated)))
    return report


def load_cdm(spark: SparkSession, input_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Full load: write all 32 research tables, rejects, issues and lineage; rows per table.

    ``vocabulary_dir`` names another folder with the vocabulary, such as
    ``merged_vocabulary`` or ``installed_vocabulary``.

    The load takes the place of the last one from the same folder once all of
    it is written; ``loaded_cdm`` reads the current one.
    """
    b = _build(spark, input_dir, vocabulary_dir)
    out = versions.new_version(versions.output_folder(spark, "cdm", input_dir))
    frames = b.tables(staged=False)
    frames["_rejects"] = b.rejects
    frames["_issues"] = b.issues
    written = write_all(frames, out)
    versions.publish(spark, out)
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, p in written.items()]
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res


def loaded_cdm(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """The research tables of the newest full load of a folder, with its ``_rejects`` and ``_issues``."""
    version = versions.current(spark, versions.output_folder(spark, "cdm", input_dir))
    if version is None:
        raise FileNotFoundError(f"no full load of {input_dir} yet")
    tables = {t: spark.read.schema(s).parquet(f"{version}/{t}") for t, s in schemas.CDM.items()}
    return tables | {t: spark.read.parquet(f"{version}/{t}") for t in ("_rejects", "_issues")}


# ------------------------------------------------------------------ cohorts


def _cohort_inputs(b: CdmBuild):
    """Condition-table rows, drug-mapper exposures, accepted persons and periods.

    Drug entry events come from the three drug mappers (prescriptions,
    immunizations, administrations), as ``drug_entry`` defines them.
    """
    persons = M.accepted_persons(b.persons)
    drugs = b.drug_exposures.select("person_source_value", "source_id", "concept_id", "start_date", "end_date")
    return b.condition_rows, drugs, persons, b.observation_period


def _concepts(b: CdmBuild, seed: int) -> DataFrame:
    return V.concept_set(b.concept, b.inputs.concept_ancestor, [seed])


def _cohort(spark, input_dir, definition: C.CohortDefinition) -> DataFrame:
    b = _build(spark, input_dir)
    cond, drugs, persons, periods = _cohort_inputs(b)
    return C.generate_cohort(definition, _concepts(b, definition.seeds[0]), cond, drugs, persons, periods)


def cohort_hypertension_adults(spark: SparkSession, input_dir: str) -> DataFrame:
    """Adults with a first qualifying hypertension diagnosis after a year of observation."""
    return _cohort(spark, input_dir, C.HYPERTENSION_ADULTS)


def cohort_t2dm_any(spark: SparkSession, input_dir: str) -> DataFrame:
    """People with a first qualifying type 2 diabetes diagnosis after a year of observation."""
    return _cohort(spark, input_dir, C.T2DM_ANY)


def cohort_hctz_new_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """New users of the ingredient: first-ever exposure with a year of prior observation."""
    return _cohort(spark, input_dir, C.HCTZ_NEW_USERS)


def condition_entry(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hypertension condition occurrences as entry events."""
    b = _build(spark, input_dir)
    return C.condition_entry(b.condition_rows, _concepts(b, HYPERTENSION))


def drug_entry(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exposures in the new-users ingredient set as entry events."""
    b = _build(spark, input_dir)
    rows = b.drug_exposures.select("person_source_value", "source_id", "concept_id", "start_date", "end_date")
    return C.drug_entry(rows, _concepts(b, HCTZ))


def first_occurrence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each person's first-ever new-user entry event."""
    return C.first_occurrence(drug_entry(spark, input_dir))


def age_at_entry(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hypertension entry events of adults (calendar-year age of at least 18)."""
    b = _build(spark, input_dir)
    events = C.condition_entry(b.condition_rows, _concepts(b, HYPERTENSION))
    return C.age_at_entry(events, M.accepted_persons(b.persons), 18)


def require_observation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Adult hypertension entry events with a year of prior observation."""
    b = _build(spark, input_dir)
    return C.require_observation(age_at_entry(spark, input_dir), b.observation_period, 365, 0)


def limit_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each person's first qualifying hypertension event."""
    return C.limit_events(require_observation(spark, input_dir))


def cohort_exit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Qualifying hypertension events ending at their observation period's end."""
    return C.cohort_exit(limit_events(spark, input_dir))


def collapse_cohort(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hypertension cohort rows merged per person."""
    return C.collapse_cohort(cohort_exit(spark, input_dir), 0)


def _study_rules(b: CdmBuild) -> list[C.InclusionRule]:
    """Inclusion rules over the research tables, used for the impact analysis.

    0: a visit in the 365 days before entry; 1: a measurement within 30 days
    after entry; 2: no drug exposure before entry.
    """
    visits = M.accepted_visits(b.visits).select("person_source_value", "visit_start_date")
    meas = b.accepted_facts.where(F.col("target_table") == "measurement").select("person_source_value", F.col("start_date").alias("m_date"))
    drugs = b.drug_rows.select("person_source_value", F.col("start_date").alias("d_date"))

    def prior_visit(ev):
        return C.within_days(ev, visits, "visit_start_date", 365, before=True)

    def followup_measurement(ev):
        return C.within_days(ev, meas, "m_date", 30, before=False)

    def drug_naive(ev):
        first_drug = drugs.groupBy("person_source_value").agg(F.min("d_date").alias("first_drug"))
        j = ev.join(first_drug, "person_source_value", "left")
        return j.where(F.col("first_drug").isNull() | (F.col("first_drug") >= F.col("start_date")))

    return [
        C.InclusionRule("visit in prior year", prior_visit),
        C.InclusionRule("measurement within 30 days", followup_measurement),
        C.InclusionRule("no earlier drug exposure", drug_naive),
    ]


def _rule_inputs(spark, input_dir):
    b = _build(spark, input_dir)
    cond, drugs, persons, periods = _cohort_inputs(b)
    ev = C.condition_entry(cond, _concepts(b, HYPERTENSION))
    ev = C.age_at_entry(ev, persons, 18)
    ev = C.with_event_id(C.require_observation(ev, periods, 365, 0))
    rules = _study_rules(b)
    return ev, C.rule_hits(ev, rules), rules


def apply_inclusion_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Adult hypertension events with their rule mask, keeping those meeting all rules."""
    ev, hits, rules = _rule_inputs(spark, input_dir)
    return C.apply_inclusion_rules(ev, hits, len(rules)).select(
        "person_source_value", "source_id", "event_id", "start_date", "end_date", "inclusion_rule_mask")


def best_event(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per person, the event meeting most rules, then lowest rule id, then earliest."""
    ev, hits, rules = _rule_inputs(spark, input_dir)
    return C.best_event(ev, hits).select(
        "person_source_value", "source_id", "event_id", "start_date", "inclusion_rule_mask", "rule_count", "min_rule_id")


def inclusion_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Inclusion impact for all events and best events."""
    ev, hits, rules = _rule_inputs(spark, input_dir)
    return C.inclusion_stats(ev, hits, [r.name for r in rules])


def _cohort_table(spark, input_dir, path: str | None = None) -> tuple[str, DataFrame]:
    """Write the study cohorts to a cohort table, in place of their earlier rows."""
    b = _build(spark, input_dir)
    cond, drugs, persons, periods = _cohort_inputs(b)
    path = path or versions.output_folder(spark, "cohort", input_dir)
    for d in C.STUDY_COHORTS:
        rows = C.generate_cohort(d, _concepts(b, d.seeds[0]), cond, drugs, persons, periods)
        rows = rows.withColumn("subject_id", M.surrogate_key(F.lit("Patient"), F.col("person_source_value")))
        C.write_cohort(rows, path, d.cohort_definition_id)
    return path, C.read_cohort(spark, path)


def write_cohort(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the three cohorts into a cohort table, then replace one with an empty result."""
    path, _ = _cohort_table(spark, input_dir, f"{_run_dir(spark, 'cohort')}/cohort")
    empty = spark.createDataFrame([], "cohort_definition_id long, person_source_value string, cohort_start_date date, cohort_end_date date, subject_id long")
    C.write_cohort(empty, path, C.T2DM_ANY.cohort_definition_id)
    return C.read_cohort(spark, path).select(
        F.col("cohort_definition_id").cast("long"), "subject_id", "person_source_value", "cohort_start_date", "cohort_end_date")


def build_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Generate the three study cohorts into the cohort table and report their sizes."""
    _, table = _cohort_table(spark, input_dir)
    names = spark.createDataFrame([(d.cohort_definition_id, d.name) for d in C.STUDY_COHORTS], "cohort_definition_id long, cohort_name string")
    counts = C.cohort_counts(table.withColumn("cohort_definition_id", F.col("cohort_definition_id").cast("long")))
    return names.join(counts, "cohort_definition_id", "left").select(
        "cohort_definition_id", "cohort_name", F.coalesce("cohort_entries", F.lit(0)).cast("long").alias("cohort_entries"),
        F.coalesce("cohort_subjects", F.lit(0)).cast("long").alias("cohort_subjects"))


def cohort_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows and distinct persons per cohort definition in the cohort table."""
    _, table = _cohort_table(spark, input_dir)
    return C.cohort_counts(table.withColumn("cohort_definition_id", F.col("cohort_definition_id").cast("long")))


# ------------------------------------------------------------------ analyses


def prevalence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of people with hypertension or type 2 diabetes, overall and among the observed."""
    b = _build(spark, input_dir)
    sets = {"hypertension": _concepts(b, HYPERTENSION), "type 2 diabetes": _concepts(b, T2DM)}
    return A.prevalence(M.accepted_persons(b.persons), b.observation_period, b.condition_rows, sets)


def observation_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean years observed, shortest span and people observed under a year."""
    return A.observation_summary(_build(spark, input_dir).observation_period)


def index_date_cohort(spark: SparkSession, input_dir: str) -> DataFrame:
    """Adults at their earliest hypertension diagnosis, observed across a year boundary."""
    b = _build(spark, input_dir)
    return A.index_date_cohort(b.condition_rows, _concepts(b, HYPERTENSION), M.accepted_persons(b.persons), b.observation_period)


def _study_cohorts(b: CdmBuild, *definitions: C.CohortDefinition) -> DataFrame:
    """Members of study cohorts as ``cohort, person_source_value, cohort_start_date, cohort_end_date``."""
    cond, drugs, persons, periods = _cohort_inputs(b)
    return reduce(DataFrame.unionByName, [
        C.generate_cohort(d, _concepts(b, d.seeds[0]), cond, drugs, persons, periods).select(
            F.lit(f"cohort_{d.name}").alias("cohort"), "person_source_value", "cohort_start_date", "cohort_end_date")
        for d in definitions
    ])


def cohort_characteristics(spark: SparkSession, input_dir: str) -> DataFrame:
    """What the members of each study cohort have on record in the year before entry."""
    b = _build(spark, input_dir)
    return A.cohort_characteristics(_study_cohorts(b, *C.STUDY_COHORTS), b.accepted_facts, b.concept)


def concept_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """How often each concept occurs in the loaded records, alone and with its descendants."""
    b = _build(spark, input_dir)
    return A.concept_usage(b.accepted_facts, b.concept, b.inputs.concept_ancestor)


def incidence_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """New diagnoses of hypertension and type 2 diabetes per 1,000 person-years, by year and gender."""
    b = _build(spark, input_dir)
    conditions = b.facts_of("Condition").where(F.col("target_table") == "condition_occurrence")
    seeds = [HYPERTENSION, T2DM]
    diagnoses = [conditions.join(_concepts(b, s).select("concept_id"), "concept_id", "left_semi").select(
        F.lit(s).cast("long").alias("seed_id"), "person_source_value", "start_date") for s in seeds]
    return A.incidence_rates(M.accepted_persons(b.persons), b.observation_period, reduce(DataFrame.unionByName, diagnoses), seeds)


def treatment_pathways(spark: SparkSession, input_dir: str) -> DataFrame:
    """Which drugs people start after a diagnosis of hypertension or type 2 diabetes, and in what order."""
    b = _build(spark, input_dir)
    exposures = b.ingredient_rollup.where("start_date is not null and end_date is not null")
    return A.treatment_pathways(_study_cohorts(b, C.HYPERTENSION_ADULTS, C.T2DM_ANY), exposures)
