"""Map FHIR resources to OMOP rows.

Every mapper is a projection of the parsed corpus followed by joins; there is
no per-row Python.  The eight clinical fact types share one *fact frame*: each
is projected to the same narrow columns in a single pass over the corpus,
deduplicated, linked to persons and visits, resolved against the vocabulary
once and routed by the resolved concept's domain.  CDM tables, rejects,
issues and lineage are then filters of that one frame.

Rules shared by all mappers:

* ``a ?? b`` takes the first value that is neither null nor empty.
* A start date is the first ten characters of the source value, as a real
  ``yyyy-MM-dd`` day; without one the resource is rejected.
* Status lists deny; a missing status passes.
* A fact whose patient matches no accepted person is rejected before any
  status or date test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdmflow.functions import json as J
from cdmflow.functions.dates import fhir_date, strict_date
from cdmflow.functions.references import add_keys, key_of_text, reference_text
from cdmflow.operators import vocabulary as V
from cdmflow.operators.linking import FACT_TYPES, PATIENT_FIELD_TYPES, first_copy
from cdmflow.plans.stage import scratch

RACE_URL = "http://hl7.org/fhir/us/core/StructureDefinition/us-core-race"
ETHNICITY_URL = "http://hl7.org/fhir/us/core/StructureDefinition/us-core-ethnicity"
NPI_SYSTEM = "http://hl7.org/fhir/sid/us-npi"

# Encounter class code -> visit concept (inpatient 9201, outpatient 9202, emergency 9203).
VISIT_CLASS = {
    "IMP": 9201, "ACUTE": 9201, "NONAC": 9201,
    "AMB": 9202, "OBSENC": 9202, "VR": 9202, "HH": 9202,
    "EMER": 9203,
}
VISIT_DENIED = ["cancelled", "entered-in-error", "planned"]
VISIT_TYPE_CONCEPT = 32817

# Denied statuses per fact type.  Condition and AllergyIntolerance read the
# first code of verificationStatus; the others read ``status``.
FACT_DENIED = {
    "Condition": ["refuted", "entered-in-error"],
    "Observation": ["entered-in-error", "cancelled"],
    "Procedure": ["entered-in-error", "not-done", "stopped"],
    "MedicationRequest": ["entered-in-error", "draft", "cancelled"],
    "Immunization": ["entered-in-error", "not-done"],
    "MedicationAdministration": ["entered-in-error", "not-done", "cancelled"],
    "AllergyIntolerance": ["refuted", "entered-in-error"],
    "Device": ["entered-in-error"],
}

# Type concept per fact type: 32817 EHR, 32838 prescription, 32818 administration record.
FACT_TYPE_CONCEPT = {
    "Condition": 32817, "Observation": 32817, "Procedure": 32817, "MedicationRequest": 32838,
    "Immunization": 32817, "MedicationAdministration": 32818, "AllergyIntolerance": 32817, "Device": 32817,
}

# The table each fact type lands in when routing does not move it.
HOME_TABLE = {
    "Condition": "condition_occurrence", "Observation": "observation", "Procedure": "procedure_occurrence",
    "MedicationRequest": "drug_exposure", "Immunization": "drug_exposure",
    "MedicationAdministration": "drug_exposure", "AllergyIntolerance": "observation",
    "Device": "device_exposure",
}

# Concept domain -> research table, for the types routed by domain.
DOMAIN_TABLE = {
    "Condition": "condition_occurrence", "Observation": "observation", "Measurement": "measurement",
    "Procedure": "procedure_occurrence", "Drug": "drug_exposure",
}

# Types that always land in their home table, keeping the concept only when
# its domain is the expected one.
GUARDED_DOMAIN = {
    "MedicationRequest": "Drug", "Immunization": "Drug", "MedicationAdministration": "Drug",
    "AllergyIntolerance": "Observation", "Device": "Device",
}


def _by_type(t: Column, values: dict, default=None) -> Column:
    expr = None
    for k, v in values.items():
        val = v if isinstance(v, Column) else F.lit(v)
        expr = F.when(t == k, val) if expr is None else expr.when(t == k, val)
    return expr.otherwise(default if default is None or isinstance(default, Column) else F.lit(default))


def surrogate_key(*parts: Column) -> Column:
    """A non-negative 63-bit key from natural key parts (hash, no global sort)."""
    return F.xxhash64(*parts).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def row_key(resource_type: Column, source_id: Column, file_name: Column, position: Column) -> Column:
    """Surrogate key of a mapped row: its type and id, or its place when id-less."""
    natural = F.coalesce(F.concat(F.lit("id:"), source_id), F.concat_ws("#", F.lit("at:"), file_name, position.cast("string")))
    return surrogate_key(resource_type, natural)


# ---------------------------------------------------------------- persons


def _us_core_text(extensions: Column, url: str) -> Column:
    """First 'text' or 'ombCategory' sub-extension value of a US Core extension."""
    ext = F.get(F.filter(extensions, lambda e: J.text(e, "$.url") == url), 0)
    subs = F.filter(J.array(ext, "$.extension"), lambda s: J.text(s, "$.url").isin("text", "ombCategory"))
    first = F.get(subs, 0)
    return F.when(J.text(first, "$.url") == "text", J.text(first, "$.valueString")).otherwise(
        J.text(first, "$.valueCoding.display")
    )


def patient_rows(corpus: DataFrame) -> DataFrame:
    """Deduplicated Patient resources, projected to the fields a person needs."""
    r = F.col("resource")
    pats = corpus.where(F.col("resource_type") == "Patient").select(
        "file_name",
        "position",
        "resource_type",
        "resource_id",
        J.text(r, "$.birthDate").alias("birth_date"),
        J.text(r, "$.gender").alias("gender"),
        _us_core_text(J.array(r, "$.extension"), RACE_URL).alias("race_source_value"),
        _us_core_text(J.array(r, "$.extension"), ETHNICITY_URL).alias("ethnicity_source_value"),
    )
    return first_copy(pats)


def map_person(corpus: DataFrame, concept: DataFrame) -> DataFrame:
    """Patients -> person candidates, with ``reject_reason`` and ``issues``.

    Accepted rows have a null ``reject_reason``.  Birth parts follow the
    precision given: month and day stay null for ``yyyy`` and ``yyyy-MM``.
    """
    p = V.with_gender(patient_rows(corpus), "gender", concept)
    bd = F.col("birth_date")
    year_ok = bd.rlike("^[0-9]{4}")
    month_txt = F.substring(bd, 6, 2)
    full = strict_date(bd)
    reason = F.when(F.col("resource_id").isNull(), F.lit("no_id")).when(~F.coalesce(year_ok, F.lit(False)), F.lit("no_birth_year"))
    cand = F.when(F.lower(F.col("gender")) == "male", F.lit(V.MALE_CONCEPT)).when(
        F.lower(F.col("gender")) == "female", F.lit(V.FEMALE_CONCEPT)
    )
    issues = F.array_compact(
        F.array(
            F.when(F.col("gender").isNull(), F.lit("gender_absent")),
            F.when(F.col("gender").isNotNull() & cand.isNull(), F.lit("gender_unmapped")),
            F.when(cand.isNotNull() & (F.col("gender_concept_id") == 0), F.lit("gender_not_in_vocabulary")),
            F.when(F.length(bd) == 4, F.lit("birth_year_only")),
            F.when(year_ok & full.isNull(), F.lit("birth_day_unknown")),
            F.when(F.col("race_source_value").isNull(), F.lit("race_absent")),
            F.when(F.col("ethnicity_source_value").isNull(), F.lit("ethnicity_absent")),
        )
    )
    return p.select(
        "file_name",
        "position",
        F.col("resource_id").alias("person_source_value"),
        F.when(year_ok, F.substring(bd, 1, 4).cast("int")).alias("year_of_birth"),
        F.when((F.length(bd) >= 7) & month_txt.rlike("^(0[1-9]|1[0-2])$"), month_txt.cast("int")).alias("month_of_birth"),
        F.when(full.isNotNull(), F.substring(bd, 9, 2).cast("int")).alias("day_of_birth"),
        F.when(full.isNotNull(), full.cast("timestamp_ntz")).alias("birth_datetime"),
        F.col("gender_concept_id").cast("int"),
        F.col("gender").alias("gender_source_value"),
        "race_source_value",
        "ethnicity_source_value",
        F.lit(0).alias("race_concept_id"),
        F.lit(0).alias("ethnicity_concept_id"),
        reason.alias("reject_reason"),
        issues.alias("issues"),
    )


def accepted_persons(persons: DataFrame) -> DataFrame:
    return persons.where(F.col("reject_reason").isNull())


# ---------------------------------------------------------------- entities


def entity_ids(corpus: DataFrame, resource_type: str) -> DataFrame:
    """Distinct ids of one resource type anywhere in the corpus."""
    return corpus.where((F.col("resource_type") == resource_type) & F.col("resource_id").isNotNull()).select(
        F.col("resource_id").alias("entity_id")
    ).distinct()


def encounter_rows(corpus: DataFrame) -> DataFrame:
    """Deduplicated Encounters projected to the fields a visit needs."""
    r = F.col("resource")
    enc = corpus.where(F.col("resource_type") == "Encounter")
    enc = add_keys(enc, {
        "subject_key": J.field(r, "$.subject"),
        "service_key": J.field(r, "$.serviceProvider"),
        "participant_key": J.field(F.get(J.array(r, "$.participant"), 0), "$.individual"),
    })
    enc = enc.select(
        "file_name",
        "position",
        "resource_type",
        "resource_id",
        J.text(r, "$.status").alias("status"),
        J.text(r, "$.class.code").alias("class_code"),
        "subject_key",
        J.text(r, "$.period.start").alias("start_raw"),
        J.text(r, "$.period.end").alias("end_raw"),
        "service_key",
        "participant_key",
    )
    return first_copy(enc)


def link_provider_site(corpus: DataFrame, encounters: DataFrame | None = None) -> DataFrame:
    """Each Encounter's care site (serviceProvider) and provider (participant[0]).

    Keys that name no Organization / Practitioner of the corpus become null.
    Small id sets are broadcast.  Otherwise both sides are dealt out anew by an
    expression over the key, because adaptive execution can split a hot
    organisation only where neither side keeps the layout of a grouping.
    """
    enc = encounters if encounters is not None else encounter_rows(corpus)
    orgs = entity_ids(corpus, "Organization").withColumnRenamed("entity_id", "care_site_org_id")
    pracs = entity_ids(corpus, "Practitioner").withColumnRenamed("entity_id", "provider_practitioner_id")
    anew = lambda key: F.concat(F.lit("="), key)
    out = enc.join(orgs, anew(enc["service_key"]) == anew(orgs["care_site_org_id"]), "left")
    return out.join(pracs, anew(out["participant_key"]) == anew(pracs["provider_practitioner_id"]), "left")


def map_visit(corpus: DataFrame, persons: DataFrame) -> DataFrame:
    """Encounters -> visit candidates with ``reject_reason`` and ``issues``."""
    enc = link_provider_site(corpus)
    ids = accepted_persons(persons).select(F.col("person_source_value").alias("_pid"))
    enc = enc.join(ids, enc["subject_key"] == ids["_pid"], "left")
    start = fhir_date(F.col("start_raw"))
    end_given = J.non_empty(F.col("end_raw"))
    end = F.coalesce(fhir_date(end_given), start)
    cls = F.try_element_at(
        F.create_map(*[x for k, v in VISIT_CLASS.items() for x in (F.lit(k), F.lit(v))]), F.col("class_code")
    )
    denied = F.coalesce(F.col("status").isin(*VISIT_DENIED), F.lit(False))
    reason = (
        F.when(F.col("resource_id").isNull(), F.lit("no_id"))
        .when(F.col("_pid").isNull(), F.lit("orphan"))
        .when(denied, F.lit("status_denied"))
        .when(start.isNull(), F.lit("no_start_date"))
    )
    issues = F.array_compact(
        F.array(
            F.when(end_given.isNull(), F.lit("visit_without_end")),
            F.when(end_given.isNotNull() & fhir_date(end_given).isNull(), F.lit("bad_end_date")),
            F.when(cls.isNull(), F.lit("unknown_visit_class")),
        )
    )
    return enc.select(
        "file_name",
        "position",
        F.col("resource_id").alias("encounter_id"),
        F.col("subject_key").alias("person_source_value"),
        F.coalesce(cls, F.lit(0)).cast("int").alias("visit_concept_id"),
        start.alias("visit_start_date"),
        end.alias("visit_end_date"),
        F.lit(VISIT_TYPE_CONCEPT).alias("visit_type_concept_id"),
        F.col("class_code").alias("visit_source_value"),
        "care_site_org_id",
        "provider_practitioner_id",
        "service_key",
        "participant_key",
        reason.alias("reject_reason"),
        issues.alias("issues"),
    )


def accepted_visits(visits: DataFrame) -> DataFrame:
    return visits.where(F.col("reject_reason").isNull())


ADDRESS_PARTS = ["address_1", "city", "state", "zip", "country_source_value"]


def _address(resource: Column) -> list[Column]:
    a = F.get(J.array(resource, "$.address"), 0)
    return [
        J.text(F.get(J.array(a, "$.line"), 0)).alias("address_1"),
        J.text(a, "$.city").alias("city"),
        J.text(a, "$.state").alias("state"),
        J.text(a, "$.postalCode").alias("zip"),
        J.text(a, "$.country").alias("country_source_value"),
    ]


def _has_address() -> Column:
    return F.coalesce(*[F.when(J.non_empty(F.col(c)).isNotNull(), F.lit(True)) for c in ADDRESS_PARTS], F.lit(False))


def organization_rows(corpus: DataFrame) -> DataFrame:
    r = F.col("resource")
    orgs = corpus.where((F.col("resource_type") == "Organization") & F.col("resource_id").isNotNull()).select(
        "file_name",
        "position",
        "resource_type",
        "resource_id",
        J.text(r, "$.name").alias("name"),
        J.text(first_coding_of(F.get(J.array(r, "$.type"), 0)), "$.code").alias("pos_code"),
        *_address(r),
    )
    return first_copy(orgs)


def first_coding_of(cc: Column) -> Column:
    return F.get(J.array(cc, "$.coding"), 0)


def map_location(corpus: DataFrame) -> DataFrame:
    """One location per distinct address of the winning Organizations."""
    orgs = organization_rows(corpus).where(_has_address())
    locs = orgs.select(*ADDRESS_PARTS).dropDuplicates(ADDRESS_PARTS)
    src = F.concat_ws(" ", *[J.non_empty(F.col(c)) for c in ["address_1", "city", "state", "zip"]])
    return locs.select(*ADDRESS_PARTS, F.when(src != "", src).otherwise(F.lit("<no address>")).alias("location_source_value"))


def map_care_site(corpus: DataFrame) -> DataFrame:
    """Winning Organizations -> care sites, with their address key."""
    orgs = organization_rows(corpus)
    usable = _has_address()
    return orgs.select(
        F.col("resource_id").alias("care_site_source_value"),
        F.col("name").alias("care_site_name"),
        F.col("pos_code").alias("place_of_service_source_value"),
        F.lit(0).alias("place_of_service_concept_id"),
        *[F.when(usable, F.col(c)).alias(c) for c in ADDRESS_PARTS],
        "file_name",
        "position",
    )


def map_provider(corpus: DataFrame, concept: DataFrame) -> DataFrame:
    """Winning Practitioners -> providers: display name, NPI, gender concept."""
    r = F.col("resource")
    name0 = F.get(J.array(r, "$.name"), 0)
    prefix = J.text(F.get(J.array(name0, "$.prefix"), 0))
    givens = F.transform(J.array(name0, "$.given"), lambda g: J.text(g))
    parts = F.concat(F.array(prefix), F.coalesce(givens, F.array().cast("array<string>")), F.array(J.text(name0, "$.family")))
    kept = F.filter(parts, lambda x: x.isNotNull() & (x != ""))
    name = F.when(F.array_size(kept) > 0, F.array_join(kept, " "))
    npi_ident = F.get(F.filter(J.array(r, "$.identifier"), lambda i: J.text(i, "$.system") == NPI_SYSTEM), 0)
    pracs = corpus.where((F.col("resource_type") == "Practitioner") & F.col("resource_id").isNotNull()).select(
        "file_name",
        "position",
        "resource_type",
        "resource_id",
        name.alias("provider_name"),
        J.text(npi_ident, "$.value").alias("npi"),
        J.text(r, "$.gender").alias("gender_source_value"),
    )
    winners = V.with_gender(first_copy(pracs), "gender_source_value", concept)
    return winners.select(
        F.col("resource_id").alias("provider_source_value"),
        "provider_name",
        "npi",
        "gender_source_value",
        F.col("gender_concept_id").cast("int"),
        F.array_compact(
            F.array(F.when(F.col("gender_concept_id") == 0, F.lit("practitioner_gender_unresolved")))
        ).alias("issues"),
        "file_name",
        "position",
    )


# ---------------------------------------------------------------- facts


def _start_raw(t: Column, r: Column) -> Column:
    return _by_type(
        t,
        {
            "Condition": J.first_present(J.text(r, "$.onsetDateTime"), J.text(r, "$.recordedDate")),
            "Observation": J.first_present(J.text(r, "$.effectiveDateTime"), J.text(r, "$.issued")),
            "Procedure": J.first_present(J.text(r, "$.performedPeriod.start"), J.text(r, "$.performedDateTime")),
            "MedicationRequest": J.non_empty(J.text(r, "$.authoredOn")),
            "Immunization": J.non_empty(J.text(r, "$.occurrenceDateTime")),
            "MedicationAdministration": J.first_present(
                J.text(r, "$.effectiveDateTime"), J.text(r, "$.effectivePeriod.start")
            ),
            "AllergyIntolerance": J.first_present(J.text(r, "$.recordedDate"), J.text(r, "$.onsetDateTime")),
            "Device": J.non_empty(J.text(r, "$.manufactureDate")),
        },
    )


def _end_raw(t: Column, r: Column) -> Column:
    return _by_type(
        t,
        {
            "Condition": J.non_empty(J.text(r, "$.abatementDateTime")),
            "Procedure": J.non_empty(J.text(r, "$.performedPeriod.end")),
        },
    )


def _status(t: Column, r: Column) -> Column:
    verification = J.text(first_coding_of(J.field(r, "$.verificationStatus")), "$.code")
    return F.when(t.isin("Condition", "AllergyIntolerance"), verification).otherwise(J.text(r, "$.status"))


def _denied(t: Column, status: Column) -> Column:
    cond = F.lit(False)
    for rtype, statuses in FACT_DENIED.items():
        cond = cond | ((t == rtype) & F.coalesce(status.isin(*statuses), F.lit(False)))
    return cond


FACT_COLUMNS = [
    "patient_ref", "encounter_ref", "context_ref", "has_context", "status", "start_raw", "end_raw", "onset_fallback", "system", "code",
    "value_as_number", "unit_source_value", "unit_code", "value_text", "criticality", "lot_number",
    "unique_device_id", "condition_status_source_value",
]


def _fact_projection(rtype: str, r: Column) -> dict[str, Column]:
    """Columns of one fact type; columns it does not have are null."""
    t = F.lit(rtype)
    coding = f"$.{V.CODE_FIELD[rtype]}.coding[0]"
    patient_field = "patient" if rtype in PATIENT_FIELD_TYPES else "subject"
    cols = {
        "patient_ref": reference_text(J.field(r, f"$.{patient_field}")),
        "encounter_ref": reference_text(J.field(r, "$.encounter")),
        "context_ref": reference_text(J.field(r, "$.context")),
        "has_context": J.field(r, "$.context").isNotNull(),
        "status": _status(t, r),
        "start_raw": _start_raw(t, r),
        "end_raw": _end_raw(t, r),
        "system": J.text(r, f"{coding}.system"),
        "code": J.text(r, f"{coding}.code"),
    }
    if rtype == "Condition":
        cols["onset_fallback"] = J.non_empty(J.text(r, "$.onsetDateTime")).isNull() & J.non_empty(
            J.text(r, "$.recordedDate")
        ).isNotNull()
        cols["condition_status_source_value"] = J.text(first_coding_of(J.field(r, "$.clinicalStatus")), "$.code")
    if rtype == "Observation":
        value = J.number(r, "$.valueQuantity.value")
        cols["value_as_number"] = value
        cols["unit_source_value"] = J.text(r, "$.valueQuantity.unit")
        cols["unit_code"] = J.text(r, "$.valueQuantity.code")
        cols["value_text"] = F.when(
            value.isNull(),
            J.first_present(J.text(r, "$.valueCodeableConcept.coding[0].code"), J.text(r, "$.valueString")),
        )
    if rtype == "AllergyIntolerance":
        cols["criticality"] = J.text(r, "$.criticality")
    if rtype == "Immunization":
        cols["lot_number"] = J.text(r, "$.lotNumber")
    if rtype == "Device":
        cols["unique_device_id"] = J.text(F.get(J.array(r, "$.udiCarrier"), 0), "$.deviceIdentifier")
    return cols


_FACT_TYPES_OF = {
    "onset_fallback": "boolean", "value_as_number": "double", "has_context": "boolean",
}


def fact_copies(corpus: DataFrame) -> DataFrame:
    """The eight fact types projected to one narrow schema, repeated resources included.

    Each type is a projection of its own corpus partition (the staged corpus
    is partitioned by type), so every projection stays small enough for
    whole-stage code generation; the eight are then unioned.
    """
    parts = []
    for rtype in FACT_TYPES:
        r = F.col("resource")
        cols = _fact_projection(rtype, r)
        sel = [F.col(c) for c in ("file_name", "position", "resource_type", "resource_id")]
        for name in FACT_COLUMNS:
            typ = _FACT_TYPES_OF.get(name, "string")
            sel.append((cols[name] if name in cols else F.lit(None)).cast(typ).alias(name))
        parts.append(corpus.where(F.col("resource_type") == rtype).select(*sel))
    facts = parts[0]
    for p in parts[1:]:
        facts = facts.unionByName(p)
    t = F.col("resource_type")
    keyed = facts.select(
        *[c for c in facts.columns if c not in ("patient_ref", "encounter_ref", "context_ref", "has_context")],
        key_of_text(F.col("patient_ref")).alias("patient_key"),
        key_of_text(F.col("encounter_ref")).alias("encounter_key"),
        key_of_text(F.col("context_ref")).alias("context_key"),
        "has_context",
    )
    visit_ref = (
        F.when(t.isin("Observation", "Procedure", "MedicationRequest", "Immunization"), F.col("encounter_key"))
        .when(t == "MedicationAdministration", F.when(F.col("has_context"), F.col("context_key")).otherwise(F.col("encounter_key")))
    )
    facts = keyed.withColumn("visit_ref", visit_ref).drop("encounter_key", "context_key", "has_context")
    facts = facts.withColumn("denied", _denied(t, F.col("status"))).withColumn(
        "onset_fallback", F.coalesce(F.col("onset_fallback"), F.lit(False))
    )
    return facts.withColumn("vocabulary_id", V.vocabulary_for(F.col("system")))


def fact_rows(corpus: DataFrame) -> DataFrame:
    """The eight fact types projected to one narrow schema, deduplicated."""
    return first_copy(fact_copies(corpus))


def orphan_facts(facts: DataFrame, persons: DataFrame) -> DataFrame:
    """Facts whose patient key is null or names no accepted person."""
    ids = accepted_persons(persons).select(F.col("person_source_value").alias("patient_key"))
    return facts.join(ids, "patient_key", "left_anti")


def linked_facts(facts: DataFrame, persons: DataFrame, visits: DataFrame) -> DataFrame:
    """Attach person and visit; classify each fact as accepted or rejected.

    ``visit_key`` is the encounter id when the reference names an accepted
    visit (of any person), else null.  Facts without a visit reference (all
    Conditions, allergies and devices) bypass the visit join, so their null
    keys never gather in one shuffle partition.
    """
    vids = accepted_visits(visits).select(F.col("encounter_id").alias("visit_key"))
    with_ref = facts.where(F.col("visit_ref").isNotNull())
    with_ref = with_ref.join(vids, with_ref["visit_ref"] == vids["visit_key"], "left")
    without_ref = facts.where(F.col("visit_ref").isNull()).withColumn("visit_key", F.lit(None).cast("string"))
    f = with_ref.unionByName(without_ref)
    ids = accepted_persons(persons).select(F.col("person_source_value").alias("_pid"))
    keyed = f.where(F.col("patient_key").isNotNull())
    keyed = keyed.join(ids, keyed["patient_key"] == ids["_pid"], "left")
    f = keyed.unionByName(f.where(F.col("patient_key").isNull()).withColumn("_pid", F.lit(None).cast("string")))
    start = fhir_date(F.col("start_raw"))
    reason = (
        F.when(F.col("_pid").isNull(), F.lit("orphan"))
        .when(F.col("denied"), F.lit("status_denied"))
        .when(start.isNull(), F.lit("no_start_date"))
    )
    return f.withColumn("start_date", start).withColumn("reject_reason", reason).drop("_pid")


def route(facts: DataFrame, resolution: DataFrame, units: DataFrame) -> DataFrame:
    """Resolve each fact's code and send it to the table its concept's domain names.

    Routing matrix (``/0`` keeps the row but sets the concept to 0):

    * Condition: unmapped -> condition/0; Condition, Observation, Measurement,
      Procedure, Drug -> that table; any other domain -> rejected.
    * Observation: Measurement -> measurement; Observation or unmapped ->
      observation; other domains -> observation/0.
    * Procedure: Observation, Measurement, Procedure -> that table; unmapped
      and other domains -> procedure/0.
    * Drug types -> drug_exposure, AllergyIntolerance -> observation, Device ->
      device_exposure, each keeping the concept only in its expected domain.
    """
    res = resolution.select(
        F.col("vocabulary_id").alias("_rv"),
        F.col("code").alias("_rc"),
        F.col("concept_id").alias("resolved_concept_id"),
        "source_concept_id",
        "outcome",
        "domain_id",
    )
    f = facts.join(
        res, facts["vocabulary_id"].eqNullSafe(res["_rv"]) & facts["code"].eqNullSafe(res["_rc"]), "left"
    ).drop("_rv", "_rc")
    u = units.select(F.col("unit_code").alias("_uc"), "unit_concept_id")
    f = f.join(u, f["unit_code"].eqNullSafe(u["_uc"]), "left").drop("_uc")
    t = F.col("resource_type")
    c = F.coalesce(F.col("resolved_concept_id"), F.lit(0))
    mapped = c != 0
    d = F.col("domain_id")
    domain_table = F.try_element_at(
        F.create_map(*[x for k, v in DOMAIN_TABLE.items() for x in (F.lit(k), F.lit(v))]), d
    )
    target = (
        F.when(t == "Condition", F.when(~mapped, F.lit("condition_occurrence")).otherwise(domain_table))
        .when(t == "Observation", F.when(mapped & (d == "Measurement"), F.lit("measurement")).otherwise(F.lit("observation")))
        .when(
            t == "Procedure",
            F.when(mapped & d.isin("Observation", "Measurement", "Procedure"), domain_table).otherwise(
                F.lit("procedure_occurrence")
            ),
        )
        .otherwise(_by_type(t, HOME_TABLE))
    )
    keep = (
        F.when(t == "Condition", F.lit(True))
        .when(t == "Observation", ~mapped | d.isin("Observation", "Measurement"))
        .when(t == "Procedure", ~mapped | d.isin("Observation", "Measurement", "Procedure"))
        .otherwise(F.coalesce(d == _by_type(t, GUARDED_DOMAIN), F.lit(False)))
    )
    f = f.withColumn("target_table", target).withColumn("concept_id", F.when(keep, c).otherwise(F.lit(0)).cast("long"))
    f = f.withColumn("source_concept_id", F.coalesce(F.col("source_concept_id"), F.lit(0)).cast("long"))
    f = f.withColumn("outcome", F.coalesce(F.col("outcome"), F.lit("unknown_system")))
    f = f.withColumn("unit_concept_id", F.when(t == "Observation", F.coalesce(F.col("unit_concept_id"), F.lit(0))))
    reason = F.coalesce(
        F.col("reject_reason"),
        F.when(F.col("target_table").isNull(), F.lit("unroutable_domain")),
    )
    f = f.withColumn("reject_reason", reason)
    home = _by_type(t, HOME_TABLE)
    end_date = fhir_date(F.col("end_raw"))
    tt = F.col("target_table")
    f = f.withColumn(
        "end_date",
        F.when(t.isin("MedicationRequest", "Immunization", "MedicationAdministration"), F.col("start_date"))
        .when((t == "Condition") & (tt == "condition_occurrence"), end_date)
        .when((t == "Condition") & (tt == "drug_exposure"), F.coalesce(end_date, F.col("start_date")))
        .when((t == "Condition") & (tt == "procedure_occurrence"), end_date)
        .when((t == "Procedure") & (tt == "procedure_occurrence"), end_date),
    )
    outcome_issue = F.when(F.col("outcome") != "standard", F.col("outcome"))
    issues = F.array_compact(
        F.array(
            outcome_issue,
            F.when(F.col("onset_fallback"), F.lit("onset_fallback")),
            F.when(tt.isNotNull() & (tt != home), F.lit("rerouted")),
            F.when(mapped & ~keep, F.lit("concept_zeroed")),
            F.when(t == "MedicationRequest", F.lit("no_duration")),
            F.when(t == "Device", F.lit("manufacture_date_used")),
            F.when(F.col("end_raw").isNotNull() & end_date.isNull(), F.lit("bad_end_date")),
        )
    )
    value_as_string = F.when(t == "AllergyIntolerance", F.col("criticality")).when(
        (t == "Observation") & (tt == "observation"), F.col("value_text")
    )
    value_source_value = F.when(t == "AllergyIntolerance", F.col("criticality")).when(t == "Observation", F.col("value_text"))
    return f.select(
        "file_name",
        "position",
        "resource_type",
        F.col("resource_id").alias("source_id"),
        F.col("patient_key").alias("person_source_value"),
        "visit_ref",
        "visit_key",
        "start_date",
        "end_date",
        _by_type(t, FACT_TYPE_CONCEPT).cast("int").alias("type_concept_id"),
        "system",
        "code",
        "vocabulary_id",
        "concept_id",
        F.coalesce(F.col("resolved_concept_id"), F.lit(0)).cast("long").alias("resolved_concept_id"),
        "source_concept_id",
        "outcome",
        "domain_id",
        "target_table",
        "value_as_number",
        value_as_string.alias("value_as_string"),
        value_source_value.alias("value_source_value"),
        "unit_source_value",
        F.col("unit_concept_id").cast("long").alias("unit_concept_id"),
        F.when((t == "MedicationRequest") & (F.col("status") == "stopped"), F.lit("stopped")).alias("stop_reason"),
        "lot_number",
        "unique_device_id",
        "condition_status_source_value",
        "reject_reason",
        F.when(F.col("reject_reason").isNull(), issues).otherwise(F.array().cast("array<string>")).alias("issues"),
    )


def map_components(corpus: DataFrame, observations: DataFrame, concept: DataFrame, relationship: DataFrame) -> DataFrame:
    """The parts of panel observations, such as both values of a blood pressure, as rows of their own.

    ``observations`` are the accepted ones, linked to persons and visits.  A part
    goes to ``measurement`` or ``observation`` by its own concept's domain; a
    concept of any other domain becomes 0.
    """
    parts = F.posexplode(J.array(F.col("resource"), "$.component"))
    rows = corpus.where(F.col("resource_type") == "Observation").select("file_name", "position", parts.alias("component", "part")).where(J.is_object(F.col("part")))
    p, coding = F.col("part"), V.first_coding(J.field(F.col("part"), "$.code"))
    rows = rows.select(
        "file_name", "position", "component",
        V.vocabulary_for(J.text(coding, "$.system")).alias("vocabulary_id"), J.text(coding, "$.code").alias("code"),
        J.number(p, "$.valueQuantity.value").alias("value_as_number"),
        J.text(p, "$.valueQuantity.unit").alias("unit_source_value"), J.text(p, "$.valueQuantity.code").alias("unit_code"),
    )
    rows = rows.join(observations.select("file_name", "position", "source_id", "person_source_value", "start_date", "visit_key"), ["file_name", "position"])
    rows = scratch(rows, "components")
    codes = rows.select("vocabulary_id", "code").union(rows.select(F.lit("UCUM"), "unit_code"))
    found = scratch(V.resolve(codes, concept, relationship).where("source_concept_id <> 0"), "component-codes")
    of = lambda name, *more: found.select(F.col("vocabulary_id").alias("_v"), F.col("code").alias("_c"), F.col("concept_id").alias(name), *more)
    rows = rows.join(of("resolved", "source_concept_id", "domain_id"), (F.col("vocabulary_id") == F.col("_v")) & (F.col("code") == F.col("_c")), "left").drop("_v", "_c")
    rows = rows.join(of("unit").where("_v = 'UCUM'"), F.col("unit_code") == F.col("_c"), "left")
    zero = F.lit(0).cast("long")
    return rows.select(
        "source_id",
        "component",
        "person_source_value",
        F.when(F.col("domain_id") == "Measurement", "measurement").otherwise("observation").alias("target_table"),
        F.when(F.col("domain_id").isin("Measurement", "Observation"), F.col("resolved")).otherwise(zero).alias("concept_id"),
        F.coalesce("source_concept_id", zero).alias("source_concept_id"),
        F.col("code").alias("source_value"),
        "start_date",
        "value_as_number",
        F.coalesce("unit", zero).alias("unit_concept_id"),
        "unit_source_value",
        "visit_key",
    )
