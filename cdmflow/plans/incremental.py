"""Loads that are kept up to date: an export of changes rewrites only the people it touches.

A load lives in one folder.  ``exports`` holds the current copy of every
resource (see ``operators.exports``), ``loads`` whole versions of the research
tables, together with the mapped persons, visits and facts that they came from.
From these an update knows, without reading any record again, where each
person's records are and what refers to what:

* whose patient, visit or fact has another current copy, or none any more;
* whose facts name a visit that changed, or one of a patient that changed;
* whose visits name an organization or practitioner that appeared or went.

Only these people's records are parsed and mapped.  All other rows are carried
over as they are.  Providers, care sites and locations are made anew from the
few records behind them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmflow import schemas
from cdmflow.operators import mappers as M
from cdmflow.operators import vocabulary as V
from cdmflow.operators.exports import fold_exports
from cdmflow.plans import versions
from cdmflow.plans.build import CdmBuild, DRUG_TYPES, person_key
from cdmflow.plans.inputs import Inputs
from cdmflow.plans.stage import StageStore, scratch
from cdmflow.plans.write import write_all
from cdmflow.sources import raw

#: Tables whose rows belong to a person.
PERSON_TABLES = [t for t, s in schemas.CDM.items() if "person_id" in s.fieldNames() and t not in (*schemas.EMPTY_TABLES, "cohort")]
ENTITIES = ["Organization", "Practitioner"]
STATE = ["persons", "visits", "facts"]
PLACE = ["file_name", "position"]


class Selected(Inputs):
    """Some lines of an export as the input of a load, with the vocabulary of a folder."""

    def __init__(self, spark: SparkSession, vocabulary: str, lines: DataFrame):
        super().__init__(spark, vocabulary)
        self.lines = lines
        self.stages = StageStore(spark, f"update-{uuid.uuid4().hex}")

    @property
    def ndjson(self) -> DataFrame:
        return self.lines

    @property
    def bundles(self) -> DataFrame:
        return self.spark.createDataFrame([], "file_name string, body string")


class PeopleBuild(CdmBuild):
    """Maps the records of some people; their facts may name visits of others."""

    def __init__(self, inputs: Inputs, other_visits: DataFrame | None, **kwargs):
        super().__init__(inputs, **kwargs)
        self.other_visits = other_visits

    @property
    def known_visits(self) -> DataFrame:
        return self.visits if self.other_visits is None else self.visits.unionByName(self.other_visits)



def _of(df: DataFrame, people: DataFrame, how: str) -> DataFrame:
    """Rows of these people (``left_semi``) or of all others (``left_anti``); naming nobody counts as a person."""
    p = people.select(F.col("person").alias("_person"))
    return df.join(p, F.coalesce(F.concat(F.lit("="), "person_source_value"), F.lit("")) == F.coalesce(F.concat(F.lit("="), "_person"), F.lit("")), how)


def changed_lines(before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Places and text hashes of current copies that came, and of those that went, between two states of the folded exports."""
    a, b = [df.select("file_name", "line_no", F.xxhash64("line").alias("text_hash")) for df in (before, after)]
    key = a.columns
    return b.join(a, key, "left_anti"), a.join(b, key, "left_anti")


def lines_at(lines: DataFrame, places: DataFrame) -> DataFrame:
    """The lines at some places (``file_name, line_no``), which are written first: a small table then goes to the lines, not their text through a shuffle."""
    p = scratch(places.select(F.col("file_name").alias("_file"), F.col("line_no").alias("_no")).distinct(), "places")
    return lines.join(p, (F.col("file_name") == F.col("_file")) & F.col("line_no").eqNullSafe(F.col("_no")), "left_semi")


def touched_people(spark: SparkSession, old: dict[str, DataFrame], before: DataFrame, after: DataFrame, came: DataFrame, went: DataFrame) -> DataFrame:
    """Everyone whose rows an update may change, as ``person``; null stands for facts that name nobody."""
    corpus = raw.corpus(spark, came, spark.createDataFrame([], "file_name string, body string"))
    gone = went.select("file_name", F.col("line_no").cast("int").alias("position"))
    encounters = M.encounter_rows(corpus)
    patients = corpus.where("resource_type = 'Patient'").select(F.col("resource_id").alias("person"))
    lost = {n: old[n].join(gone, PLACE, "left_semi") for n in STATE}
    patients = patients.union(lost["persons"].select("person_source_value"))

    ids = encounters.select(F.col("resource_id").alias("visit_ref")).union(lost["visits"].select("encounter_id"))
    theirs = old["visits"].join(patients.distinct(), F.col("person_source_value") == F.col("person"), "left_semi").select("encounter_id")
    ids = ids.union(theirs).where("visit_ref is not null").distinct()
    naming = old["facts"].join(ids, "visit_ref", "left_semi").select("person_source_value")

    known = lambda df: df.where(F.col("resource_type").isin(ENTITIES) & F.col("resource_id").isNotNull()).select("resource_type", "resource_id").distinct()
    entities = known(before).unionByName(known(after)).groupBy("resource_type", "resource_id").count().where("count = 1")
    of = lambda t: entities.where(F.col("resource_type") == t).select(F.col("resource_id").alias("entity"))
    served = [old["visits"].join(of(t), F.col(c) == F.col("entity"), "left_semi").select("person_source_value") for t, c in zip(ENTITIES, ("service_key", "participant_key"))]

    people = [patients, encounters.select("subject_key"), V.extract_codes(corpus, with_patient=True).select("patient_key"), lost["visits"].select("person_source_value"), lost["facts"].select("person_source_value"), naming, *served]
    return reduce(DataFrame.union, people).distinct()


def _signature(*columns) -> F.Column:
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in columns])


def person_rows(persons: DataFrame, visits: DataFrame, facts: DataFrame) -> DataFrame:
    """Everything loaded for each person, as ``person, kind, row``, where ``row`` is a hash of the row.

    Of conditions, observations and procedures, also rejected ones, only the
    place of the copy counts, and whether it has a visit.
    """
    skip = {*PLACE, "reject_reason", "issues", "service_key", "participant_key"}
    rows = lambda df, kind, *cols: df.select(F.col("person_source_value").alias("person"), F.lit(kind).alias("kind"), _signature(*cols).alias("row"))
    by_copy = F.col("resource_type").isin("Condition", "Observation", "Procedure")
    values = ["resource_type", "source_id", "concept_id", "source_concept_id", "code", "start_date", "end_date", "stop_reason", "lot_number", "visit_key", "value_as_string", "value_source_value", "unique_device_id"]
    mapped = facts.where(~by_copy & F.col("reject_reason").isNull())
    return (
        rows(M.accepted_persons(persons), "person", *[c for c in persons.columns if c not in skip])
        .union(rows(M.accepted_visits(visits), "visit", *[c for c in visits.columns if c not in skip]))
        .union(rows(mapped.where(F.col("resource_type").isin(DRUG_TYPES)), "drug", *values))
        .union(rows(mapped.where(~F.col("resource_type").isin(DRUG_TYPES)), "other", *values))
        .union(rows(facts.where(by_copy).withColumn("linked", F.col("visit_key").isNotNull()), "copy", *PLACE, "linked"))
    )


def _changes(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """One row per person accepted before or now: what happened to them, and their visits and drug exposures now."""
    side = lambda df, n: df.select("person", "kind", "row", F.lit(n).alias("side"))
    rows = side(new, 1) if old is None else side(new, 1).union(side(old, -1))
    each = rows.groupBy("person", "kind", "row").agg(F.sum("side").alias("more"), F.count_if(F.col("side") > 0).alias("now"), F.count_if(F.col("side") < 0).alias("then"))
    of = lambda kind, n: F.sum(F.when(F.col("kind") == kind, F.col(n)).otherwise(0))
    people = each.groupBy("person").agg(
        F.max(F.col("more") != 0).alias("differs"), of("person", "now").alias("is_now"), of("person", "then").alias("was_then"), of("visit", "now").alias("visits"), of("drug", "now").alias("drug_exposures")
    ).where("is_now + was_then > 0")
    change = F.when(F.col("was_then") == 0, "new").when(F.col("is_now") == 0, "removed").when(F.col("differs"), "changed").otherwise("unchanged")
    return people.select(F.col("person").alias("person_source_value"), change.alias("change"), "visits", "drug_exposures")


def current_load(spark: SparkSession, base: str) -> str | None:
    """The newest whole load in the folder ``base``."""
    return versions.current(spark, f"{base}/loads")


def load_changes(spark: SparkSession, base: str, vocabulary: str, lines: DataFrame) -> DataFrame:
    """Fold export ``lines`` (file_name, line_no, line) into the load at ``base`` and report what it did to each person.

    The first call loads everything.  ``vocabulary`` is the folder of the
    vocabulary tables.  A file that arrives again takes the place of its earlier
    lines, so file names should include their export.  The new version of all
    tables equals a full load of all current copies.  It is published when it is
    complete; a run that was interrupted can simply be repeated, and loading the
    same lines twice changes nothing.

    Returns person_source_value, change (new, removed, changed or unchanged),
    visits and drug_exposures.
    """
    last = current_load(spark, base)
    exports = fold_exports(spark, f"{base}/exports", lines)
    after = spark.read.parquet(f"{exports}/fhir_ndjson.parquet")
    if last is None:
        return _publish(spark, base, exports, PeopleBuild(Selected(spark, vocabulary, after), None), None, None)
    before = spark.read.parquet(f"{spark.read.text(f'{last}/exports').first().value}/fhir_ndjson.parquet")
    old = {n: spark.read.parquet(f"{last}/state/{n}") for n in STATE}
    work = StageStore(spark, f"update-{uuid.uuid4().hex}")
    came, went = changed_lines(before, after)
    came, went = work.get("came", lambda: lines_at(after, came)), work.get("went", lambda: went.select("file_name", "line_no"))
    people = work.get("people", lambda: touched_people(spark, old, before, after, came, went))
    return _remap(spark, base, exports, vocabulary, after, old, people, came.select("file_name", "line_no"), last)


def remap_codes(spark: SparkSession, base: str, vocabulary: str, codes: DataFrame) -> DataFrame:
    """Load again only the people with a fact of one of these ``codes`` (vocabulary_id, code), with another vocabulary.

    For use after a vocabulary top-up, with the codes that it resolves
    differently.  Returns the same report as ``load_changes``.
    """
    last = current_load(spark, base)
    if last is None:
        raise FileNotFoundError(f"no load in {base} yet")
    exports = spark.read.text(f"{last}/exports").first().value
    old = {n: spark.read.parquet(f"{last}/state/{n}") for n in STATE}
    same = F.col("vocabulary_id").eqNullSafe(F.col("_v")) & (F.col("code") == F.col("_c"))
    facts = old["facts"].join(codes.select(F.col("vocabulary_id").alias("_v"), F.col("code").alias("_c")), same, "left_semi")
    work = StageStore(spark, f"update-{uuid.uuid4().hex}")
    people = work.get("people", lambda: facts.select(F.col("person_source_value").alias("person")).distinct())
    after = spark.read.parquet(f"{exports}/fhir_ndjson.parquet")
    return _remap(spark, base, exports, vocabulary, after, old, people, spark.createDataFrame([], "file_name string, line_no long"), last)


def _remap(spark, base, exports, vocabulary, after, old, people, came, last) -> DataFrame:
    """Map all records of ``people`` and the lines that ``came``, and carry over everyone else's rows."""
    places = reduce(DataFrame.union, [_of(old[n], people, "left_semi").select("file_name", F.col("position").cast("long").alias("line_no")) for n in STATE])
    is_entity = F.coalesce(F.col("resource_type").isin(ENTITIES), F.lit(False))
    lines = lines_at(after.where(~is_entity), places.union(came)).unionByName(after.where(is_entity))
    build = PeopleBuild(Selected(spark, vocabulary, lines.select("file_name", "line_no", "line")), _of(old["visits"], people, "left_anti"))
    return _publish(spark, base, exports, build, old, people, last)


def _publish(spark, base, exports, build, old, people, last=None) -> DataFrame:
    """Write a whole new version of the load and the report on its people."""
    version = versions.new_version(f"{base}/loads")
    mapped = {"persons": build.persons, "visits": build.visits, "facts": build.routed_facts}
    state = mapped if old is None else {n: _of(old[n], people, "left_anti").unionByName(mapped[n]) for n in STATE}
    write_all(state, f"{version}/state")
    state = {n: spark.read.schema(mapped[n].schema).parquet(f"{version}/state/{n}") for n in STATE}

    tables = build.tables(staged=False)
    if old is not None:
        ids = people.where("person is not null").select(person_key(F.col("person")).alias("person_id"))
        for t in PERSON_TABLES:
            rows = spark.read.schema(schemas.CDM[t]).parquet(f"{last}/{t}")
            tables[t] = rows.join(ids, "person_id", "left_anti").select(*rows.columns).unionByName(tables[t])
    whole = CdmBuild(build.inputs, loaded_at=build.loaded_at)
    whole.persons, whole.visits, whole.routed_facts = (state[n] for n in STATE)
    whole.providers, whole.care_sites = build.providers, build.care_sites
    unreadable = spark.read.parquet(f"{exports}/rejects").select("file_name", F.col("line_no").cast("int").alias("position"), F.lit(None).cast("string").alias("resource_type"), F.lit(None).cast("string").alias("resource_id"), "reason")
    tables |= {"_etl_provenance": whole.provenance, "_rejects": whole.rejects.unionByName(unreadable), "_issues": whole.issues}
    write_all(tables, version)

    report = _changes(None if old is None else person_rows(*[old[n] for n in STATE]), person_rows(*[state[n] for n in STATE]))
    report.write.parquet(f"{version}/changes")
    spark.createDataFrame([(exports,)], "value string").coalesce(1).write.text(f"{version}/exports")
    versions.publish(spark, version)
    return spark.read.schema(report.schema).parquet(f"{version}/changes")
