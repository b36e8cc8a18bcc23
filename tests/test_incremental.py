"""Updates of a load against full loads, on made-up records."""
import json

from cdmflow import schemas
from cdmflow.plans import incremental
from conftest import concepts, relationships

SNOMED = "http://snomed.info/sct"


def coded(rtype, rid, patient, day, code="c1", **more):
    return {"resourceType": rtype, "id": rid, "subject": {"reference": f"Patient/{patient}"}, "code": {"coding": [{"system": SNOMED, "code": code}]}} | {
        "Condition": {"onsetDateTime": day}, "Procedure": {"performedDateTime": day}}[rtype] | more


def patient(rid, **more):
    return {"resourceType": "Patient", "id": rid, "birthDate": "1970-01-02", "gender": "male"} | more


def visit(rid, who, org=None, **more):
    service = {"serviceProvider": {"reference": f"Organization/{org}"}} if org else {}
    return {"resourceType": "Encounter", "id": rid, "subject": {"reference": f"Patient/{who}"}, "period": {"start": "2020-01-05"}} | service | more


FIRST = [
    patient("quiet"), visit("v-quiet", "quiet"), coded("Condition", "c-quiet", "quiet", "2020-01-05"), coded("Condition", None, "quiet", "2020-02-05"),
    patient("moved"), coded("Procedure", "p-moved", "moved", "2020-01-05", encounter={"reference": "Encounter/v-other"}),
    patient("other"), visit("v-other", "other"),
    patient("served"), visit("v-served", "served", org="late-org"),
    patient("leaves"), visit("v-leaves", "leaves"),
    patient("guest"), coded("Procedure", "p-guest", "guest", "2020-03-05", encounter={"reference": "Encounter/v-leaves"}),
    coded("Condition", "c-orphan", "late", "2020-01-05"),
    {"resourceType": "MedicationRequest", "id": "m1", "subject": {"reference": "Patient/quiet"}, "authoredOn": "2020-01-05", "medicationCodeableConcept": {"coding": [{"system": SNOMED, "code": "c2"}]}},
    "{broken",
]
LATER = [
    visit("v-other", "other", status="cancelled"),  # another person's procedure names this visit
    {"resourceType": "Organization", "id": "late-org", "name": "Clinic", "address": [{"city": "Town"}]},
    patient("leaves", birthDate=None),  # no longer accepted, so the visit goes, and with it a guest's link
    patient("late"),
    coded("Condition", None, "late", "2021-01-05"),
]


def lines(spark, name, resources, updated):
    text = lambda r: r if isinstance(r, str) else json.dumps({k: v for k, v in r.items() if v is not None} | {"meta": {"lastUpdated": updated}})
    return spark.createDataFrame([(name, n, text(r)) for n, r in enumerate(resources, 1)], "file_name string, line_no long, line string")


def vocabulary(spark, folder, codes):
    concepts(spark, [(8507, "Gender", "Gender", "Gender", "S", "M"), *codes]).write.parquet(f"{folder}/concept.parquet")
    relationships(spark, []).write.parquet(f"{folder}/concept_relationship.parquet")
    spark.createDataFrame([], schemas.VOCABULARY["concept_ancestor"]).write.parquet(f"{folder}/concept_ancestor.parquet")
    spark.createDataFrame([("None", "x", None, "v1", 0)], schemas.VOCABULARY["vocabulary"]).write.parquet(f"{folder}/vocabulary.parquet")
    return str(folder)


def tables(spark, base):
    """All rows of the current load but for the time of loading."""
    version = incremental.current_load(spark, base)
    read = {t: spark.read.parquet(f"{version}/{t}").drop("loaded_at") for t in [*schemas.CDM, "_rejects", "_issues"]}
    return {t: sorted(map(repr, df.collect())) for t, df in read.items()}


def changes(report):
    return {r.person_source_value: r.change for r in report.collect()}


def test_an_update_equals_a_full_load_and_maps_only_touched_people(spark, tmp_path):
    vocab = vocabulary(spark, tmp_path / "old", [(1, "Condition", "SNOMED", "x", "S", "c1")])
    first, later = lines(spark, "a/All.ndjson", FIRST, "2024-01-01T00:00:00Z"), lines(spark, "b/All.ndjson", LATER, "2024-02-01T00:00:00Z")
    updated, full = str(tmp_path / "updated"), str(tmp_path / "full")
    assert set(changes(incremental.load_changes(spark, updated, vocab, first)).values()) == {"new"}
    report = incremental.load_changes(spark, updated, vocab, later)
    assert changes(report) == {"quiet": "unchanged", "moved": "changed", "other": "changed", "served": "changed", "leaves": "removed", "guest": "changed", "late": "new"}
    assert {r.person_source_value: (r.visits, r.drug_exposures) for r in report.collect()}["quiet"] == (1, 1)
    incremental.load_changes(spark, full, vocab, first.union(later))
    assert tables(spark, updated) == tables(spark, full)

    # A vocabulary that now knows one more code touches only the person with that code.
    more = vocabulary(spark, tmp_path / "new", [(1, "Condition", "SNOMED", "x", "S", "c1"), (2, "Drug", "SNOMED", "x", "S", "c2")])
    codes = spark.createDataFrame([("SNOMED", "c2")], "vocabulary_id string, code string")
    assert {p: c for p, c in changes(incremental.remap_codes(spark, updated, more, codes)).items() if c != "unchanged"} == {"quiet": "changed"}
    drugs = [r.drug_concept_id for r in spark.read.parquet(f"{incremental.current_load(spark, updated)}/drug_exposure").collect()]
    assert drugs == [2]
