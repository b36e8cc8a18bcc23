"""Deduplication and reference linking.

Resources repeat across exports and files.  ``first_copy`` keeps one copy per
key, the least ``(file_name, position)``; rows without an id are never merged,
and they bypass the window entirely so that id-less rows cannot pile up in one
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdmflow.functions import json as J
from cdmflow.functions.references import has_identifier, key_of_text, reference_text

FACT_TYPES = [
    "Condition", "Observation", "Procedure", "MedicationRequest",
    "MedicationAdministration", "Immunization", "AllergyIntolerance", "Device",
]
# Types whose patient field is ``patient`` rather than ``subject``.
PATIENT_FIELD_TYPES = ["Immunization", "AllergyIntolerance", "Device"]
MAPPED_TYPES = ["Patient", "Encounter", *FACT_TYPES, "Practitioner", "Organization"]


def first_copy(df: DataFrame, keys=("resource_type", "resource_id"), with_copies: bool = False) -> DataFrame:
    """One row per non-null ``keys``, the least (file_name, position) wins.

    Two phases keep a hot key (one id repeated across a large share of the
    rows) from landing in one task: a partial aggregate picks each key's
    winning (file_name, position) with map-side combining, and the rows are
    then matched to their winner on key *and* position, a join key that
    spreads evenly.  Rows whose id is null are all kept (without
    ``with_copies``) and never enter either shuffle.  With ``with_copies`` a
    ``copies`` column counts the rows that shared the key.
    """
    keys = list(keys)
    has_key = F.col(keys[-1]).isNotNull()
    keyed = df.where(has_key)
    winners = keyed.groupBy(*keys).agg(
        F.min(F.struct("file_name", "position")).alias("_w"), F.count(F.lit(1)).alias("_copies")
    ).select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_w.file_name").alias("_wf"),
             F.col("_w.position").alias("_wp"), "_copies")
    cond = [keyed[k].eqNullSafe(winners[f"_k_{k}"]) for k in keys] + [
        keyed["file_name"] == winners["_wf"], keyed["position"] == winners["_wp"]]
    matched = keyed.join(winners, cond, "inner")
    if with_copies:
        return matched.withColumn("copies", F.col("_copies")).drop(*[f"_k_{k}" for k in keys], "_wf", "_wp", "_copies")
    return matched.drop(*[f"_k_{k}" for k in keys], "_wf", "_wp", "_copies").unionByName(df.where(~has_key))


def later_copies(df: DataFrame, keys=("resource_type", "resource_id")) -> DataFrame:
    """Keys and place of the rows that ``first_copy`` leaves out because an earlier row has the same key."""
    keys = list(keys)
    places = df.where(F.col(keys[-1]).isNotNull()).select(*keys, "file_name", "position")
    place = F.struct("file_name", "position")
    repeated = places.groupBy(*keys).agg(F.min(place).alias("_first"), F.max(place).alias("_last")).where("not _first <=> _last")
    repeated = repeated.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_first")
    same_key = [places[k].eqNullSafe(repeated[f"_k_{k}"]) for k in keys]
    return places.join(repeated, same_key).where(~place.eqNullSafe(F.col("_first"))).select(*places.columns)


def without_copies(df: DataFrame, later: DataFrame, keys=("resource_type", "resource_id")) -> DataFrame:
    """The rows of ``first_copy``, given ``later_copies`` as a written table.

    Few resources come twice, so that table is small and goes to the rows,
    where a join with the winners would send all rows through a shuffle.
    """
    keyed, cols = F.col(keys[-1]).isNotNull(), [*keys, "file_name", "position"]
    same = [df[c].eqNullSafe(later[c]) for c in cols]
    return df.join(later, same, "left_anti").where(~keyed | (F.col("file_name").isNotNull() & F.col("position").isNotNull()))


def dedupe_entities(corpus: DataFrame) -> DataFrame:
    """One Organization and one Practitioner per id, with the number of copies."""
    ents = corpus.where(F.col("resource_type").isin("Organization", "Practitioner") & F.col("resource_id").isNotNull())
    winners = first_copy(ents.select("resource_type", "resource_id", "file_name", "position"), with_copies=True)
    return winners.select("resource_type", "resource_id", "file_name", "position", F.col("copies").cast("long"))


def patient_ref(resource_type: Column, resource: Column) -> Column:
    """The Reference object naming a fact's patient."""
    return F.when(resource_type.isin(*PATIENT_FIELD_TYPES), J.field(resource, "$.patient")).otherwise(
        J.field(resource, "$.subject")
    )


def reference_edges(corpus: DataFrame) -> DataFrame:
    """Every resource's references as edges: field, item, target id, logical flag."""
    r = F.col("resource")
    single = [
        F.struct(F.lit(name).alias("field"), F.lit(0).alias("item"), J.field(r, f"$.{name}").alias("ref"))
        for name in ["subject", "patient", "encounter", "context", "serviceProvider"]
    ]
    participants = F.transform(
        J.array(r, "$.participant"),
        lambda p, i: F.struct(
            F.lit("participant.individual").alias("field"), i.alias("item"), J.field(p, "$.individual").alias("ref")
        ),
    )
    refs = F.when(participants.isNull(), F.array(*single)).otherwise(F.concat(F.array(*single), participants))
    edges = corpus.select("file_name", "position", "resource_type", F.explode(refs).alias("e")).where(
        J.is_object(F.col("e.ref"))
    )
    raw = edges.select(
        "file_name",
        "position",
        "resource_type",
        F.col("e.field").alias("field"),
        F.col("e.item").cast("int").alias("item"),
        reference_text(F.col("e.ref")).alias("_raw"),
        has_identifier(F.col("e.ref")).alias("_has_identifier"),
    )
    keyed = raw.withColumn("target_id", key_of_text(F.col("_raw")))
    return keyed.select(
        "file_name", "position", "resource_type", "field", "item", "target_id",
        (F.col("_has_identifier") & F.col("target_id").isNull()).alias("identifier_only"),
    )


WANTED_TYPES = ["Practitioner", "Organization", "Location", "Medication"]


def missing_references(corpus: DataFrame) -> DataFrame:
    """Practitioner, Organization, Location and Medication targets the corpus lacks.

    Every ``"reference": "<string>"`` at any depth is a candidate; the scan
    runs over the JSON text with a regular expression, so nested references
    (contained resources, extensions) are found without a schema.
    """
    pattern = r'"reference"\s*:\s*"((?:[^"\\]|\\.)*)"'
    found = corpus.select(F.explode(F.regexp_extract_all(F.to_json("resource"), F.lit(pattern), 1)).alias("raw"))
    # JSON string escapes: decode through the parser so the text compares exactly.
    decoded = found.select(J.text(F.try_parse_json(F.concat(F.lit('"'), F.col("raw"), F.lit('"')))).alias("ref"))
    cand = decoded.where(
        F.col("ref").contains("/") & ~F.col("ref").startswith("urn:") & ~F.col("ref").startswith("#")
    )
    cut = F.substring_index(F.col("ref"), "/_history/", 1)
    last_two = F.concat_ws("/", F.substring_index(F.substring_index(cut, "/", -2), "/", 1), F.substring_index(cut, "/", -1))
    target = F.when(cut.startswith("http"), last_two).otherwise(cut)
    wanted = cand.select(target.alias("target")).withColumn("target_type", F.substring_index("target", "/", 1))
    wanted = wanted.where(F.col("target_type").isin(*WANTED_TYPES)).distinct()
    present = corpus.where(F.col("resource_id").isNotNull() & F.col("resource_type").isin(*WANTED_TYPES)).select(
        F.concat_ws("/", "resource_type", "resource_id").alias("target")
    ).where(F.col("target").isNotNull())
    return wanted.join(present, "target", "left_anti").select("target", "target_type")


__all__ = [
    "first_copy", "dedupe_entities", "reference_edges", "missing_references", "patient_ref",
    "FACT_TYPES", "MAPPED_TYPES",
]
