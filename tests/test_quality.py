"""Quality checks: planted violations fire, clean tables pass, the overlap sweep matches pairs."""
import datetime as dt
import random

from pyspark.sql import functions as F

from cdmflow import schemas
from cdmflow.operators import quality as Q
from conftest import concepts

D0 = dt.date(2020, 1, 1)


def d(n):
    return D0 + dt.timedelta(days=n)


def empty(spark, t):
    return spark.createDataFrame([], schemas.CDM[t])


def table(spark, t, rows):
    """Rows given as dicts; missing columns are null."""
    names = [f.name for f in schemas.CDM[t].fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.CDM[t])


def base_tables(spark):
    t = {name: empty(spark, name) for name in schemas.CDM}
    t["person"] = table(spark, "person", [
        {"person_id": 1, "gender_concept_id": 8507, "year_of_birth": 1980, "race_concept_id": 0, "ethnicity_concept_id": 0},
        {"person_id": 2, "gender_concept_id": 8532, "year_of_birth": 1990, "month_of_birth": 13, "race_concept_id": 0,
         "ethnicity_concept_id": 0, "birth_datetime": dt.datetime(1991, 1, 1)},
    ])
    t["observation_period"] = table(spark, "observation_period", [
        {"observation_period_id": 1, "person_id": 1, "observation_period_start_date": d(0), "observation_period_end_date": d(100),
         "period_type_concept_id": 32882}])
    t["condition_occurrence"] = table(spark, "condition_occurrence", [
        {"condition_occurrence_id": 1, "person_id": 1, "condition_concept_id": 100, "condition_start_date": d(200),
         "condition_end_date": d(150), "condition_type_concept_id": 32817},
        {"condition_occurrence_id": 2, "person_id": 3, "condition_concept_id": 300, "condition_start_date": d(5),
         "condition_type_concept_id": 32817, "visit_occurrence_id": 77}])
    t["drug_era"] = table(spark, "drug_era", [
        {"drug_era_id": 1, "person_id": 1, "drug_concept_id": 5, "drug_era_start_date": d(0), "drug_era_end_date": d(10)},
        {"drug_era_id": 2, "person_id": 1, "drug_concept_id": 5, "drug_era_start_date": d(10), "drug_era_end_date": d(20)},
        {"drug_era_id": 3, "person_id": 1, "drug_concept_id": 5, "drug_era_start_date": d(5), "drug_era_end_date": d(6)}])
    t["_etl_provenance"] = spark.createDataFrame([("person", 1, "f", "Patient", "a", None)], schemas.CDM["_etl_provenance"])
    return t


def test_planted_violations(spark):
    c = concepts(spark, [(8507, "Gender", "Gender", "Gender", "S", "M"), (8532, "Gender", "Gender", "Gender", "S", "F"),
                         (100, "Condition", "SNOMED", "x", "S", "100"), (300, "Observation", "SNOMED", "x", None, "300"),
                         (5, "Drug", "RxNorm", "Clinical Drug", "S", "5"), (32817, "Type Concept", "Type Concept", "Type", "S", "32817"),
                         (32882, "Type Concept", "Type Concept", "Type", "S", "32882")])
    res = {r.check_name: r.violations for r in Q.quality_checks(base_tables(spark), c, dt.date(2025, 1, 1)).collect()}
    assert len(res) == 36
    expected = {
        "month_of_birth_plausible": 1, "birth_datetime_matches_birth_date_parts": 1, "condition_person_fk": 1,
        "condition_concept_is_standard": 1, "condition_concept_in_condition_domain": 1, "condition_end_after_start": 1,
        "every_person_has_observation_period": 1, "events_within_observation_period": 1,
        "visit_fk_resolves_conditions": 1, "drug_era_concept_is_ingredient": 3, "eras_do_not_overlap": 2,
        "every_person_has_provenance": 1, "all_event_concepts_are_standard": 1,
    }
    for name, n in expected.items():
        assert res[name] == n, name
    assert all(v == 0 for k, v in res.items() if k not in expected)


def test_overlap_sweep_matches_pairwise_count(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        s = rng.randint(0, 300)
        rows.append((i, rng.randint(1, 3), 7, d(s), d(s + rng.choice([0, 1, 4, 20]))))
    df = spark.createDataFrame(rows, "drug_era_id long, person_id long, drug_concept_id long, drug_era_start_date date, drug_era_end_date date")
    got = Q.overlapping_pairs(df, ["person_id", "drug_concept_id"], "drug_era_start_date", "drug_era_end_date", "drug_era_id").first()[0]
    brute = sum(1 for a in rows for b in rows if a[1] == b[1] and a[0] < b[0] and a[4] >= b[3] and a[3] <= b[4])
    assert got == brute


def test_unmapped_rates_empty_table_is_zero(spark):
    t = {name: empty(spark, name) for name in schemas.CDM}
    rates = {r.field: (r.unmapped, r.total, r.percent) for r in Q.unmapped_rates(t).collect()}
    assert rates["condition_occurrence.condition_concept_id"] == (0, 0, 0.0)


def test_threshold_override_moves_date_floor(spark):
    t = {name: empty(spark, name) for name in schemas.CDM}
    t["person"] = table(spark, "person", [
        {"person_id": i, "gender_concept_id": 0, "year_of_birth": 1900 + i, "race_concept_id": 0, "ethnicity_concept_id": 0,
         "birth_datetime": dt.datetime(1900 + i, 1, 1)} for i in range(1, 11)])
    c = concepts(spark, [(0, "Metadata", "None", "x", None, "0")])
    rules = Q.default_rules(spark, t)
    low = "plausibleValueLow.person.birth_datetime"
    before = {r.check_name: r for r in Q.threshold_checks(rules, t, c, dt.date(2025, 1, 1)).collect()}
    assert before[low].status == "fail" and before[low].pct_violated == 100.0
    over = spark.createDataFrame([("plausibleValueLow", "person", "birth_datetime", 1.0, "1850-01-01", "older records are real")],
                                 "check_type string, cdm_table string, cdm_field string, threshold double, parameter string, reason string")
    rules2 = Q.override_thresholds(rules, over)
    after = {r.check_name: r for r in Q.threshold_checks(rules2, t, c, dt.date(2025, 1, 1)).collect()}
    assert after[low].status == "pass" and after[low].reason == "older records are real"
    summary = Q.quality_summary(Q.threshold_checks(rules2, t, c, dt.date(2025, 1, 1)))["overall"].first()
    assert summary.passed + summary.failed + summary.errored == summary.total


def test_every_threshold_check_type_counts_violations(spark):
    t = base_tables(spark)
    t["condition_occurrence"] = t["condition_occurrence"].union(t["condition_occurrence"].where("condition_occurrence_id = 1"))
    t["person"] = t["person"].union(table(spark, "person", [{"person_id": 4, "gender_concept_id": 0, "year_of_birth": 2030, "race_concept_id": 0, "ethnicity_concept_id": 0,
                                                             "birth_datetime": dt.datetime(2030, 1, 1)}]))
    t["person"] = t["person"].withColumn("race_concept_id", F.expr("if(person_id = 4, null, race_concept_id)"))
    c = concepts(spark, [(8507, "Gender", "Gender", "Gender", "S", "M"), (8532, "Gender", "Gender", "Gender", None, "F"),
                         (100, "Condition", "SNOMED", "x", "S", "100"), (300, "Observation", "SNOMED", "x", None, "300")])
    rules = Q.default_rules(spark, t, earliest_date="1995-01-01")
    got = {r.check_name: (r.violating, r.total) for r in Q.threshold_checks(rules, t, c, dt.date(2025, 1, 1)).collect()}
    expected = {
        "isRequired.person.race_concept_id": (1, 3),
        "isPrimaryKey.condition_occurrence.condition_occurrence_id": (2, 3),
        "isForeignKey.condition_occurrence.person_id": (1, 3),
        "fkDomain.condition_occurrence.condition_concept_id": (1, 3),
        "isStandardValidConcept.person.gender_concept_id": (1, 2),
        "standardConceptRecordCompleteness.person.gender_concept_id": (1, 3),
        "plausibleValueLow.person.birth_datetime": (1, 2),
        "plausibleValueHigh.person.birth_datetime": (1, 2),
        "plausibleStartBeforeEnd.condition_occurrence.condition_end_date": (2, 2),
        "measurePersonCompleteness.condition_occurrence": (2, 3),
    }
    assert {k: got[k] for k in expected} == expected
    assert got["plausibleAfterBirth.all"][0] == 0
    assert {r.check_type for r in rules.collect()} == {k.split(".")[0] for k in expected} | {"plausibleAfterBirth"}
    late = [r for r in Q.event_before_birth(t).collect() if r.violations]
    assert late == []
    t["condition_occurrence"] = t["condition_occurrence"].withColumn("condition_start_date", F.expr("if(person_id = 1, date'1979-12-31', condition_start_date)"))
    before = Q.threshold_checks(rules.where("check_type = 'plausibleAfterBirth'"), t, c, dt.date(2025, 1, 1)).first()
    assert (before.violating, before.total, before.status) == (2, 2, "fail")
    assert {r.cdm_table: (r.violations, r.rows) for r in Q.event_before_birth(t).collect() if r.rows} == {"condition_occurrence": (2, 2)}
    repeated = {r.cdm_table: r.repeated for r in Q.repeated_ids(t).collect()}
    assert repeated == {"condition_occurrence": 1, "person": 0, "observation_period": 0, "drug_era": 0}
