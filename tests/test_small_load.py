"""Load jobs over a made-up folder whose tables can be counted by hand."""
import pytest

from cdmflow import schemas
from cdmflow.plans import jobs
from conftest import ndjson, no_files
from test_incremental import coded, patient, visit, vocabulary

HYPERTENSION = (316866, "Condition", "SNOMED", "Disorder", "S", "c1")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """One accepted person with two visits and two diagnoses, one of them unmapped; a person without a birth date."""
    base = tmp_path_factory.mktemp("exchange")
    vocabulary(spark, base, [HYPERTENSION])
    ndjson(
        spark, patient("p"), {"resourceType": "Patient", "id": "unborn"}, visit("v1", "p", period={"start": "2018-01-05"}), visit("v2", "p", period={"start": "2020-06-01"}),
        coded("Condition", "known", "p", "2020-01-05"), coded("Condition", "unmapped", "p", "2020-01-06", code="zz"), coded("Condition", "orphan", "nobody", "2020-01-05"), "{broken",
    ).write.parquet(f"{base}/fhir_ndjson.parquet")
    no_files(spark).write.parquet(f"{base}/fhir_bundles.parquet")
    return str(base)


def test_load_writes_every_table(spark, folder):
    rows = {r.table_name: r.rows for r in jobs.load_cdm(spark, folder).collect()}
    filled = {t: n for t, n in rows.items() if n and not t.startswith("_")}
    assert filled == {"person": 1, "visit_occurrence": 2, "condition_occurrence": 2, "observation_period": 1, "condition_era": 1, "cdm_source": 1}
    loaded = jobs.loaded_cdm(spark, folder)
    assert set(rows) == set(loaded) and rows["_etl_provenance"] == 5
    assert all(loaded[t].dtypes == [(f.name, f.dataType.simpleString()) for f in s.fields] for t, s in schemas.CDM.items())
    shapes = {r.table_name: (r.columns, r.rows) for r in jobs.conform_to_cdm(spark, folder).collect()}
    assert shapes == {t: (len(s.fields), rows[t]) for t, s in schemas.CDM.items()}


def test_reports_count_what_was_loaded_and_left_out(spark, folder):
    report = {(r.section, r.item): r["count"] for r in jobs.load_report(spark, folder).collect() if r["count"]}
    assert report["files", "files_read"] == 1
    assert {k[1]: n for k, n in report.items() if k[0] == "resources_seen"} == {"Patient": 2, "Encounter": 2, "Condition": 3}
    assert {k[1]: n for k, n in report.items() if k[0] == "derived_rows"} == {"observation_period": 1, "condition_era": 1}
    assert sum(n for k, n in report.items() if k[0] == "rejects") == 3
    issues = {r.issue_code: r["count"] for r in jobs.issue_counts(spark, folder).collect()}
    assert issues == {"unknown_visit_class": 2, "visit_without_end": 2, "code_absent": 1, "race_absent": 1, "ethnicity_absent": 1}


def test_cohorts_and_dashboard_of_a_small_load(spark, folder):
    sizes = {r.cohort_name: (r.cohort_entries, r.cohort_subjects) for r in jobs.build_cohorts(spark, folder).collect()}
    assert sizes == {"hypertension_adults": (1, 1), "t2dm_any": (0, 0), "hctz_new_users": (0, 0)}
    results = {r.check_name: (r.violating, r.total, r.status) for r in jobs.quality_dashboard(spark, folder).collect()}
    assert results["standardConceptRecordCompleteness.condition_occurrence.condition_concept_id"] == (1, 2, "fail")
    assert results["isForeignKey.condition_occurrence.person_id"] == (0, 2, "pass")
    assert results["measurePersonCompleteness.measurement"] == (1, 1, "fail")


def test_install_replaces_the_vocabulary_and_keeps_every_line(spark, tmp_path):
    files = {
        "CONCEPT": ["concept_id\tconcept_code", "1\t007", "", "1\t007"], "CONCEPT_RELATIONSHIP": ["concept_id_1\tconcept_id_2\trelationship_id"], "DOMAIN": ["domain_id", "Drug"],
    }
    rows = [(f"release/{name}.csv", n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{tmp_path}/vocab_tsv.parquet")
    for _ in range(2):
        loaded = {r.table_name: r.rows_loaded for r in jobs.install_vocabulary(spark, str(tmp_path)).collect()}
        assert loaded == {t: None for t in schemas.RELEASE} | {"concept": 3, "concept_relationship": 0, "domain": 1}
    installed = spark.read.parquet(f"{jobs.installed_vocabulary(spark, str(tmp_path))}/concept.parquet")
    assert sorted((r.concept_id, r.concept_code) for r in installed.collect() if r.concept_id) == [(1, "007"), (1, "007")]
