"""Code extraction and resolution against the OMOP vocabulary.

Resolution works on *distinct* codes: a corpus of billions of facts carries
a few thousand to a few million distinct (vocabulary, code) pairs, so the
pairs are resolved once against ``concept`` and ``concept_relationship`` and
joined back.  Adaptive execution broadcasts that result when its runtime size
is small and falls back to a shuffle join (with skew splitting) when not.
The full vocabulary is never broadcast.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdmflow.functions import json as J
from cdmflow.operators.linking import patient_ref
from cdmflow.functions.references import key_of_text, reference_text
from cdmflow.plans.stage import scratch

# FHIR code-system URI -> OMOP vocabulary_id (trailing '/' on the URI ignored).
SYSTEM_TO_VOCABULARY = {
    "http://snomed.info/sct": "SNOMED",
    "http://snomed.info/sct/32506021000036107": "SNOMED",
    "http://loinc.org": "LOINC",
    "http://www.nlm.nih.gov/research/umls/rxnorm": "RxNorm",
    "http://hl7.org/fhir/sid/icd-10": "ICD10",
    "http://hl7.org/fhir/sid/icd-10-cm": "ICD10CM",
    "http://hl7.org/fhir/sid/cvx": "CVX",
    "http://unitsofmeasure.org": "UCUM",
}

# The CodeableConcept field that carries each fact type's code.
CODE_FIELD = {
    "Condition": "code",
    "Observation": "code",
    "Procedure": "code",
    "AllergyIntolerance": "code",
    "MedicationRequest": "medicationCodeableConcept",
    "MedicationAdministration": "medicationCodeableConcept",
    "Immunization": "vaccineCode",
    "Device": "type",
}

MALE_CONCEPT = 8507
FEMALE_CONCEPT = 8532


def vocabulary_for(system: Column) -> Column:
    """OMOP vocabulary of a FHIR system URI, null when unknown."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(SYSTEM_TO_VOCABULARY.items())])
    return F.try_element_at(lookup, F.regexp_replace(system, "/+$", ""))


def code_concept(resource_type: Column, resource: Column) -> Column:
    """The CodeableConcept VARIANT holding a fact's code."""
    expr = None
    for rtype, fld in CODE_FIELD.items():
        cond = resource_type == rtype
        val = J.field(resource, f"$.{fld}")
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def first_coding(cc: Column) -> Column:
    return F.get(J.array(cc, "$.coding"), 0)


def extract_codes(corpus: DataFrame, with_patient: bool = False) -> DataFrame:
    """System, code and vocabulary of the first coding of every fact."""
    facts = corpus.where(F.col("resource_type").isin(*CODE_FIELD))
    coding = first_coding(code_concept(F.col("resource_type"), F.col("resource")))
    cols = [
        "file_name",
        "position",
        "resource_type",
        J.text(coding, "$.system").alias("system"),
        J.text(coding, "$.code").alias("code"),
    ]
    if with_patient:
        cols.append(reference_text(patient_ref(F.col("resource_type"), F.col("resource"))).alias("_patient_ref"))
    out = facts.select(*cols)
    if with_patient:
        out = out.withColumn("patient_key", key_of_text(F.col("_patient_ref"))).drop("_patient_ref")
    return out.withColumn("vocabulary_id", vocabulary_for(F.col("system")))


def _best_match(pairs: DataFrame, concept: DataFrame) -> DataFrame:
    """Per (vocabulary_id, code): the standard concept first, then the lowest id."""
    c = concept.select(
        F.col("concept_code").alias("code"),
        "vocabulary_id",
        "concept_id",
        "standard_concept",
        "domain_id",
        "concept_name",
    )
    matched = pairs.join(c, ["vocabulary_id", "code"], "inner")
    order = F.struct(F.coalesce(F.col("standard_concept") != "S", F.lit(True)), F.col("concept_id"))
    return matched.groupBy("vocabulary_id", "code").agg(
        F.min_by(F.struct("concept_id", "standard_concept", "domain_id", "concept_name"), order).alias("m"),
        F.count(F.lit(1)).alias("candidates"),
    )


def lookup_concepts(concept: DataFrame) -> DataFrame:
    """Every (concept_code, vocabulary_id): the concept a lookup returns and its candidates."""
    order = F.struct(F.coalesce(F.col("standard_concept") != "S", F.lit(True)), F.col("concept_id"))
    best = concept.groupBy(F.col("concept_code").alias("code"), "vocabulary_id").agg(
        F.min_by(F.struct("concept_id", "concept_name"), order).alias("m"),
        F.count(F.lit(1)).alias("candidates"),
    )
    return best.select(
        F.col("code").alias("concept_code"),
        "vocabulary_id",
        F.col("m.concept_id").cast("long").alias("concept_id"),
        F.col("m.concept_name").alias("concept_name"),
        F.col("candidates").cast("long").alias("candidates"),
    )


def resolve(pairs: DataFrame, concept: DataFrame, relationship: DataFrame) -> DataFrame:
    """Resolve distinct (vocabulary_id, code) pairs to standard concepts.

    Outcomes: ``unknown_system`` (no vocabulary or no code: 0, 0),
    ``code_absent`` (0, 0), ``standard`` (id, id), ``remapped`` (lowest
    standard ``Maps to`` target, match) and ``no_target`` (0, match).
    Validity dates and ``invalid_reason`` play no part.  Output adds
    ``domain_id`` of the resolved concept (null for concept 0).
    """
    pairs = pairs.select("vocabulary_id", "code").distinct()
    known = pairs.where(F.col("vocabulary_id").isNotNull() & F.col("code").isNotNull())
    best = _best_match(known, concept).select(
        "vocabulary_id",
        "code",
        F.col("m.concept_id").alias("match_id"),
        (F.col("m.standard_concept") == "S").alias("match_standard"),
        F.col("m.domain_id").alias("match_domain"),
    )
    nonstandard = best.where(~F.coalesce(F.col("match_standard"), F.lit(False))).select(
        "vocabulary_id", "code", "match_id"
    )
    maps_to = relationship.where(F.col("relationship_id") == "Maps to").select(
        F.col("concept_id_1").alias("match_id"), F.col("concept_id_2").alias("target_id")
    )
    standard_targets = concept.where(F.col("standard_concept") == "S").select(
        F.col("concept_id").alias("target_id"), F.col("domain_id").alias("target_domain")
    )
    targets = (
        nonstandard.join(maps_to, "match_id")
        .join(standard_targets, "target_id")
        .groupBy("vocabulary_id", "code")
        .agg(F.min_by(F.struct("target_id", "target_domain"), F.col("target_id")).alias("t"))
    )
    joined = pairs.join(best, ["vocabulary_id", "code"], "left").join(targets, ["vocabulary_id", "code"], "left")
    unknown = F.col("vocabulary_id").isNull() | F.col("code").isNull()
    outcome = (
        F.when(unknown, F.lit("unknown_system"))
        .when(F.col("match_id").isNull(), F.lit("code_absent"))
        .when(F.col("match_standard"), F.lit("standard"))
        .when(F.col("t").isNotNull(), F.lit("remapped"))
        .otherwise(F.lit("no_target"))
    )
    resolved = joined.withColumn("outcome", outcome)
    o = F.col("outcome")
    return resolved.select(
        "vocabulary_id",
        "code",
        F.when(o == "standard", F.col("match_id"))
        .when(o == "remapped", F.col("t.target_id"))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("concept_id"),
        F.when(o.isin("standard", "remapped", "no_target"), F.col("match_id"))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("source_concept_id"),
        "outcome",
        F.when(o == "standard", F.col("match_domain"))
        .when(o == "remapped", F.col("t.target_domain"))
        .alias("domain_id"),
    )


def changed_codes(codes: DataFrame, old: DataFrame, new: DataFrame, relationship: DataFrame) -> DataFrame:
    """Codes (vocabulary_id, code) that two ``concept`` tables resolve differently, with both pairs of ids."""
    pairs = codes.select("vocabulary_id", "code").where("vocabulary_id is not null and code is not null").distinct()
    pairs = scratch(pairs, "codes")  # each resolution reads them twice
    ids = lambda concept, age: resolve(pairs, concept, relationship).select(
        "vocabulary_id", "code", F.col("concept_id").alias(f"{age}_concept_id"), F.col("source_concept_id").alias(f"{age}_source_concept_id"))
    both = ids(old, "old").join(ids(new, "new"), ["vocabulary_id", "code"])
    return both.where("old_concept_id <> new_concept_id or old_source_concept_id <> new_source_concept_id")


def resolve_to_standard(corpus: DataFrame, concept: DataFrame, relationship: DataFrame) -> DataFrame:
    """Resolution of every distinct (vocabulary_id, code) the facts use."""
    pairs = extract_codes(corpus).select("vocabulary_id", "code")
    return resolve(pairs, concept, relationship).drop("domain_id")


def unit_codes(corpus: DataFrame) -> DataFrame:
    """Distinct ``valueQuantity.code`` strings of Observations (null included)."""
    obs = corpus.where(F.col("resource_type") == "Observation")
    return obs.select(J.text(F.col("resource"), "$.valueQuantity.code").alias("unit_code")).distinct()


def resolve_units(corpus: DataFrame, concept: DataFrame, relationship: DataFrame) -> DataFrame:
    """Unit concept of each observation unit code, read as UCUM; no unit gives 0."""
    codes = unit_codes(corpus)
    pairs = codes.select(F.lit("UCUM").alias("vocabulary_id"), F.col("unit_code").alias("code"))
    res = resolve(pairs, concept, relationship)
    return res.select(
        F.col("code").alias("unit_code"), F.coalesce(F.col("concept_id"), F.lit(0)).alias("unit_concept_id")
    )


def gender_concepts(concept: DataFrame) -> DataFrame:
    """The male and female concepts present in the vocabulary (at most two rows)."""
    return concept.where(F.col("concept_id").isin(MALE_CONCEPT, FEMALE_CONCEPT)).select(
        F.col("concept_id").alias("gender_id")
    ).distinct()


def gender_concept(gender: Column) -> Column:
    """Candidate gender concept of a raw FHIR gender (case-insensitive, untrimmed)."""
    g = F.lower(gender)
    return F.when(g == "male", F.lit(MALE_CONCEPT)).when(g == "female", F.lit(FEMALE_CONCEPT))


def with_gender(df: DataFrame, gender_col: str, concept: DataFrame, out: str = "gender_concept_id") -> DataFrame:
    """Add the gender concept, 0 when unmappable or absent from the vocabulary.

    The right side is the male/female rows of ``concept``: at most two rows,
    so the broadcast is bounded by construction.
    """
    present = F.broadcast(gender_concepts(concept))
    cand = df.withColumn("_gender_cand", gender_concept(F.col(gender_col)).cast("long"))
    joined = cand.join(present, cand["_gender_cand"] == present["gender_id"], "left")
    return joined.withColumn(out, F.coalesce(F.col("gender_id"), F.lit(0)).cast("int")).drop("gender_id")


def vocabulary_census(concept: DataFrame, top: int = 15) -> DataFrame:
    """The largest vocabularies by concept count, with total and standard counts.

    Counts are aggregated per vocabulary first (partial aggregation before the
    shuffle); the totals are then window sums over that small per-vocabulary
    frame.
    """
    from pyspark.sql import Window

    per = concept.groupBy("vocabulary_id").agg(
        F.count(F.lit(1)).alias("concepts"), F.count_if(F.col("standard_concept") == "S").alias("standard")
    )
    everything = Window.partitionBy()
    ranked = per.select(
        F.row_number().over(Window.orderBy(F.desc("concepts"), F.asc("vocabulary_id"))).cast("int").alias("rank"),
        "vocabulary_id",
        F.col("concepts").cast("long"),
        F.sum("concepts").over(everything).cast("long").alias("all_concepts"),
        F.sum("standard").over(everything).cast("long").alias("all_standard"),
    )
    return ranked.where(F.col("rank") <= top)


def code_system_census(codes: DataFrame, concept: DataFrame) -> DataFrame:
    """Code systems the facts use against the concept counts loaded per vocabulary."""
    per_system = codes.groupBy("system").agg(F.count(F.lit(1)).alias("facts"))
    per_system = per_system.withColumn("vocabulary_id", vocabulary_for(F.col("system")))
    loaded = concept.groupBy("vocabulary_id").agg(F.count(F.lit(1)).alias("concepts_loaded"))
    return per_system.join(loaded, "vocabulary_id", "left").select(
        "system",
        F.col("facts").cast("long"),
        "vocabulary_id",
        F.coalesce(F.col("concepts_loaded"), F.lit(0)).cast("long").alias("concepts_loaded"),
    )


def unmapped_codes(codes: DataFrame, concept: DataFrame, relationship: DataFrame) -> DataFrame:
    """Source codes resolving to concept 0, by facts and distinct patients."""
    res = resolve(codes.select("vocabulary_id", "code"), concept, relationship)
    per_code = codes.groupBy("system", "code").agg(
        F.count(F.lit(1)).alias("facts"), F.count_distinct("patient_key").alias("patients")
    )
    per_code = per_code.withColumn("vocabulary_id", vocabulary_for(F.col("system")))
    joined = per_code.join(
        res,
        per_code["vocabulary_id"].eqNullSafe(res["vocabulary_id"]) & per_code["code"].eqNullSafe(res["code"]),
        "left",
    )
    return joined.where(F.coalesce(res["concept_id"], F.lit(0)) == 0).select(
        per_code["system"],
        per_code["code"],
        per_code["vocabulary_id"],
        F.coalesce(res["outcome"], F.lit("unknown_system")).alias("outcome"),
        F.col("facts").cast("long"),
        F.col("patients").cast("long"),
    )


def concept_set(concept: DataFrame, ancestor: DataFrame, seeds: list[int]) -> DataFrame:
    """Seeds present in ``concept`` plus their valid descendants from the closure."""
    seed_df = concept.where(F.col("concept_id").isin(*seeds)).select(
        F.col("concept_id").alias("seed_id"), F.col("concept_id")
    )
    valid = concept.where(F.col("invalid_reason").isNull()).select("concept_id")
    desc = (
        ancestor.where(F.col("ancestor_concept_id").isin(*seeds))
        .select(F.col("ancestor_concept_id").alias("seed_id"), F.col("descendant_concept_id").alias("concept_id"))
        .join(valid, "concept_id", "left_semi")
    )
    return seed_df.unionByName(desc).distinct().select(F.col("seed_id").cast("long"), F.col("concept_id").cast("long"))


def concept_hierarchy(concept: DataFrame, ancestor: DataFrame, concept_id: int, direction: str = "down") -> DataFrame:
    """Ancestors (``up``) or descendants (``down``) of a concept with their levels."""
    if direction not in ("up", "down"):
        raise ValueError("direction must be 'up' or 'down'")
    anchor, other = (
        ("ancestor_concept_id", "descendant_concept_id") if direction == "down" else ("descendant_concept_id", "ancestor_concept_id")
    )
    rows = ancestor.where(F.col(anchor) == concept_id).select(
        F.col(other).alias("related_id"),
        F.col("min_levels_of_separation").alias("min_level"),
        F.col("max_levels_of_separation").alias("max_level"),
    )
    names = concept.select(F.col("concept_id").alias("related_id"), "concept_name", "domain_id", "standard_concept")
    return rows.join(names, "related_id", "left").select(
        F.col("related_id").cast("long"),
        "concept_name",
        "domain_id",
        "standard_concept",
        F.col("min_level").cast("int"),
        F.col("max_level").cast("int"),
    )
