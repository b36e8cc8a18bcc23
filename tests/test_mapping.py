"""Mappers, resolution, routing and the domain guard on small made-up resources."""
import datetime as dt

from cdmflow.operators import mappers as M
from cdmflow.operators import vocabulary as V
from cdmflow.sources import raw
from conftest import concepts, ndjson, no_files, relationships


def corpus(spark, *res):
    return raw.corpus(spark, ndjson(spark, *res), no_files(spark))


def vocab(spark):
    c = concepts(spark, [
        (0, "Metadata", "None", "Undefined", None, "0"),
        (8507, "Gender", "Gender", "Gender", "S", "M"),
        (8532, "Gender", "Gender", "Gender", "S", "F"),
        (100, "Condition", "SNOMED", "Clinical Finding", "S", "100"),
        (101, "Observation", "SNOMED", "Clinical Finding", "S", "101"),
        (102, "Measurement", "LOINC", "Lab Test", "S", "102"),
        (103, "Procedure", "SNOMED", "Procedure", "S", "103"),
        (104, "Drug", "RxNorm", "Clinical Drug", "S", "104"),
        (105, "Device", "SNOMED", "Physical Object", "S", "105"),
        (106, "Note", "LOINC", "Doc", "S", "106"),
        (200, "Condition", "ICD10CM", "Diagnosis", None, "I10"),
        (201, "Condition", "ICD10CM", "Diagnosis", None, "E11"),
        (202, "Condition", "ICD10CM", "Diagnosis", None, "Z99"),
        (300, "Condition", "SNOMED", "Clinical Finding", None, "08"),
        (301, "Condition", "SNOMED", "Clinical Finding", "S", "08"),
    ])
    r = relationships(spark, [(200, 100, "Maps to"), (201, 101, "Maps to"), (201, 100, "Maps to"), (202, 999, "Maps to")])
    return c, r


def test_resolution_outcomes(spark):
    c, r = vocab(spark)
    pairs = spark.createDataFrame([("ICD10CM", "I10"), ("ICD10CM", "E11"), ("ICD10CM", "Z99"), ("ICD10CM", "XXX"),
                                   (None, "1"), ("SNOMED", "100"), ("SNOMED", "08"), ("SNOMED", "8")],
                                  "vocabulary_id string, code string")
    got = {(x.vocabulary_id, x.code): (x.concept_id, x.source_concept_id, x.outcome) for x in V.resolve(pairs, c, r).collect()}
    assert got[("ICD10CM", "I10")] == (100, 200, "remapped")
    assert got[("ICD10CM", "E11")] == (100, 201, "remapped")  # lowest standard target
    assert got[("ICD10CM", "Z99")] == (0, 202, "no_target")  # target missing from concept
    assert got[("ICD10CM", "XXX")] == (0, 0, "code_absent")
    assert got[(None, "1")] == (0, 0, "unknown_system")
    assert got[("SNOMED", "100")] == (100, 100, "standard")
    assert got[("SNOMED", "08")] == (301, 301, "standard")  # standard preferred over lower id
    assert got[("SNOMED", "8")] == (0, 0, "code_absent")  # codes are text


def test_person_birth_precision_and_gender(spark):
    # Made-up patients for the test.
    c, _ = vocab(spark)
    res = [
        {"resourceType": "Patient", "id": "a", "birthDate": "1985-03-14", "gender": "Female"},
        {"resourceType": "Patient", "id": "b", "birthDate": "1985-03", "gender": "other"},
        {"resourceType": "Patient", "id": "c", "birthDate": "1985", "gender": "MALE"},
        {"resourceType": "Patient", "id": "d", "gender": "male"},
        {"resourceType": "Patient", "birthDate": "1990-01-01"},
        {"resourceType": "Patient", "id": "e", "birthDate": "1985-02-30"},
        {"resourceType": "Patient", "id": "a", "birthDate": "1900-01-01"},
    ]
    p = {x.person_source_value: x for x in M.map_person(corpus(spark, *res), c).collect()}
    assert p["a"].year_of_birth == 1985 and p["a"].month_of_birth == 3 and p["a"].day_of_birth == 14
    assert p["a"].birth_datetime == dt.datetime(1985, 3, 14) and p["a"].gender_concept_id == 8532
    assert (p["b"].month_of_birth, p["b"].day_of_birth, p["b"].gender_concept_id) == (3, None, 0)
    assert (p["c"].month_of_birth, p["c"].gender_concept_id) == (None, 8507)
    assert p["d"].reject_reason == "no_birth_year"
    assert p[None].reject_reason == "no_id"
    assert p["e"].day_of_birth is None and p["e"].birth_datetime is None and p["e"].month_of_birth == 2
    assert "birth_year_only" in p["c"].issues


def test_gender_zero_without_gender_vocabulary(spark):
    c = concepts(spark, [(1, "Condition", "SNOMED", "x", "S", "1")])
    p = M.map_person(corpus(spark, {"resourceType": "Patient", "id": "a", "birthDate": "1980", "gender": "male"}), c).first()
    assert p.gender_concept_id == 0 and "gender_not_in_vocabulary" in p.issues


def _facts(spark, *res):
    c, r = vocab(spark)
    cor = corpus(spark, {"resourceType": "Patient", "id": "p", "birthDate": "1970-01-01"},
                 {"resourceType": "Encounter", "id": "e", "subject": {"reference": "Patient/p"},
                  "period": {"start": "2015-03-02T09:00:00+11:00"}, "class": {"code": "AMB"}},
                 *res)
    persons = M.map_person(cor, c)
    visits = M.map_visit(cor, persons)
    facts = M.fact_rows(cor)
    linked = M.linked_facts(facts, persons, visits)
    res_ = V.resolve(facts.select("vocabulary_id", "code"), c, r)
    units = V.resolve_units(cor, c, r)
    return {x.source_id: x for x in M.route(linked, res_, units).collect()}


def coded(system, code):
    return {"coding": [{"system": system, "code": code}]}


SCT, LNC, RX = "http://snomed.info/sct", "http://loinc.org", "http://www.nlm.nih.gov/research/umls/rxnorm"


def test_routing_matrix(spark):
    subj = {"reference": "Patient/p"}
    f = _facts(
        spark,
        {"resourceType": "Condition", "id": "c-obs", "subject": subj, "code": coded(SCT, "101"), "onsetDateTime": "2016-01-01"},
        {"resourceType": "Condition", "id": "c-dev", "subject": subj, "code": coded(SCT, "105"), "onsetDateTime": "2016-01-01"},
        {"resourceType": "Condition", "id": "c-none", "subject": subj, "code": coded("http://x", "1"), "recordedDate": "2016-01-01"},
        {"resourceType": "Observation", "id": "o-note", "subject": subj, "code": coded(LNC, "106"), "effectiveDateTime": "2016-01-01"},
        {"resourceType": "Observation", "id": "o-meas", "subject": subj, "code": coded(LNC, "102"), "effectiveDateTime": "2016-01-01",
         "encounter": {"reference": "Encounter/e"}, "valueQuantity": {"value": 0, "unit": "mg", "code": "mg"}},
        {"resourceType": "Procedure", "id": "p-meas", "subject": subj, "code": coded(LNC, "102"),
         "performedPeriod": {"start": "2016-01-01", "end": "2016-01-02"}},
        {"resourceType": "Procedure", "id": "p-drug", "subject": subj, "code": coded(RX, "104"), "performedDateTime": "2016-01-01"},
        {"resourceType": "MedicationRequest", "id": "m-dev", "subject": subj, "medicationCodeableConcept": coded(SCT, "105"),
         "authoredOn": "2016-01-01", "status": "stopped"},
        {"resourceType": "MedicationRequest", "id": "m-draft", "subject": subj, "medicationCodeableConcept": coded(RX, "104"),
         "authoredOn": "2016-01-01", "status": "draft"},
        {"resourceType": "Immunization", "id": "i-subj", "subject": subj, "vaccineCode": coded(RX, "104"), "occurrenceDateTime": "2016-01-01"},
        {"resourceType": "Observation", "id": "o-orphan", "subject": {"reference": "Patient/zz"}, "status": "cancelled"},
    )
    assert (f["c-obs"].target_table, f["c-obs"].concept_id) == ("observation", 101)
    assert f["c-dev"].reject_reason == "unroutable_domain"
    assert (f["c-none"].target_table, f["c-none"].concept_id, f["c-none"].outcome) == ("condition_occurrence", 0, "unknown_system")
    assert "onset_fallback" in f["c-none"].issues
    assert (f["o-note"].target_table, f["o-note"].concept_id, f["o-note"].source_concept_id) == ("observation", 0, 106)
    assert (f["o-meas"].target_table, f["o-meas"].value_as_number, f["o-meas"].visit_key) == ("measurement", 0.0, "e")
    assert (f["p-meas"].target_table, f["p-meas"].end_date) == ("measurement", None)
    assert (f["p-drug"].target_table, f["p-drug"].concept_id) == ("procedure_occurrence", 0)
    assert (f["m-dev"].target_table, f["m-dev"].concept_id, f["m-dev"].source_concept_id, f["m-dev"].stop_reason) == (
        "drug_exposure", 0, 105, "stopped")
    assert f["m-dev"].end_date == f["m-dev"].start_date
    assert f["m-draft"].reject_reason == "status_denied"
    assert f["i-subj"].reject_reason == "orphan"  # Immunization reads `patient`, not `subject`
    assert f["o-orphan"].reject_reason == "orphan"  # orphan test precedes the status test


def test_visit_rules(spark):
    c, _ = vocab(spark)
    cor = corpus(spark, {"resourceType": "Patient", "id": "p", "birthDate": "1970"},
                 {"resourceType": "Encounter", "id": "e1", "subject": {"reference": "Patient/p"},
                  "period": {"start": "2015-03-02T23:30:00-05:00"}, "class": {"code": "EMER"}},
                 {"resourceType": "Encounter", "id": "e2", "subject": {"reference": "Patient/p"}, "period": {"end": "2015-01-01"}},
                 {"resourceType": "Encounter", "id": "e3", "subject": {"reference": "Patient/p"}, "status": "planned",
                  "period": {"start": "2015-01-01"}},
                 {"resourceType": "Encounter", "id": "e4", "subject": {"reference": "Patient/p"},
                  "period": {"start": "2015-01-01", "end": ""}, "class": {"code": "xyz"}})
    v = {x.encounter_id: x for x in M.map_visit(cor, M.map_person(cor, c)).collect()}
    assert (v["e1"].visit_start_date, v["e1"].visit_end_date, v["e1"].visit_concept_id) == (dt.date(2015, 3, 2), dt.date(2015, 3, 2), 9203)
    assert v["e2"].reject_reason == "no_start_date"
    assert v["e3"].reject_reason == "status_denied"
    assert (v["e4"].visit_end_date, v["e4"].visit_concept_id) == (dt.date(2015, 1, 1), 0)


def test_dedupe_first_in_file_order(spark):
    lines = spark.createDataFrame([
        ("b/Organization.ndjson", 1, '{"resourceType":"Organization","id":"o1","name":"late"}'),
        ("a/Organization.ndjson", 2, '{"resourceType":"Organization","id":"o1","name":"early"}'),
        ("a/Organization.ndjson", 3, '{"resourceType":"Organization","name":"no id"}'),
    ], "file_name string, line_no long, line string")
    from cdmflow.operators.linking import dedupe_entities

    cor = raw.corpus(spark, lines, no_files(spark))
    d = dedupe_entities(cor).collect()
    assert [(x.resource_id, x.file_name, x.position, x.copies) for x in d] == [("o1", "a/Organization.ndjson", 2, 2)]
    sites = M.map_care_site(cor).collect()
    assert [(s.care_site_source_value, s.care_site_name) for s in sites] == [("o1", "early")]


def test_provider_name_and_npi(spark):
    # Made-up practitioners and NPI values for the test.
    c, _ = vocab(spark)
    cor = corpus(spark, {"resourceType": "Practitioner", "id": "d1", "gender": "female",
                         "name": [{"prefix": ["Dr.", "Prof."], "given": ["Zoë", ""], "family": "Ångström"}],
                         "identifier": [{"system": "other", "value": "1"}, {"system": "http://hl7.org/fhir/sid/us-npi", "value": "999"}]},
                 {"resourceType": "Practitioner", "id": "d2", "name": []})
    p = {x.provider_source_value: x for x in M.map_provider(cor, c).collect()}
    assert (p["d1"].provider_name, p["d1"].npi, p["d1"].gender_concept_id) == ("Dr. Zoë Ångström", "999", 8532)
    assert p["d2"].provider_name is None and p["d2"].npi is None


def test_location_address_identity(spark):
    org = lambda i, a: {"resourceType": "Organization", "id": i, "address": [a]}
    cor = corpus(spark, org("o1", {"line": ["1 Main"], "city": "X"}), org("o2", {"line": ["1 Main"], "city": "X"}),
                 org("o3", {"line": ["1 main"], "city": "X"}), org("o4", {"city": ""}),
                 org("o5", {"line": ["1 Main"], "city": "X", "state": ""}))
    locs = sorted(((l.address_1, l.city, l.state, l.location_source_value) for l in M.map_location(cor).collect()),
                  key=lambda t: tuple(str(x) for x in t))
    assert locs == [("1 Main", "X", "", "1 Main X"), ("1 Main", "X", None, "1 Main X"), ("1 main", "X", None, "1 main X")]


def test_codes_are_read_by_one_path(spark):
    coded = lambda rid, coding: {"resourceType": "Observation", "id": rid, "code": {"coding": coding}}
    one = {"system": "http://loinc.org", "code": "a"}
    cor = raw.corpus(spark, ndjson(spark, coded("list", [one, {"code": "b"}]), coded("object", one), coded("number", [{"code": 1}]), coded("none", [])), no_files(spark))
    codes = M.fact_copies(cor).where("resource_type = 'Observation'").select("resource_id", "system", "code")
    assert {r.resource_id: (r.system, r.code) for r in codes.collect()} == {"list": ("http://loinc.org", "a"), "object": (None, None), "number": (None, None), "none": (None, None)}
    assert "$.code.coding[0].code" in codes._jdf.queryExecution().optimizedPlan().toString()
