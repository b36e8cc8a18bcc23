"""Jobs over the shared test tables, compared with reference SQL in DuckDB."""
import pytest

from cdmflow.plans import jobs
from cdmflow.plans.compare import compare, duckdb_result
from cdmflow.plans.reference_sql import ORACLE_SQL, ORACLE_SQL_WITHOUT_IDS


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    ok, msg = compare(getattr(jobs, name)(spark, folder), duckdb_result(folder, ORACLE_SQL[name]))
    assert ok, msg


@pytest.mark.parametrize("name", sorted(ORACLE_SQL_WITHOUT_IDS))
def test_job_matches_reference_sql_apart_from_ids(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    sql, ids = ORACLE_SQL_WITHOUT_IDS[name]
    df = getattr(jobs, name)(spark, folder)
    assert df.select(*ids).distinct().count() == df.count()
    ok, msg = compare(df.drop(*ids), duckdb_result(folder, sql))
    assert ok, msg


def test_stream_ingest_resumes_without_double_counting(spark, data_dir, tmp_path):
    from cdmflow.streaming import ingest as S

    folder = f"{data_dir}/sf0.001"
    out = str(tmp_path / "run")
    S.ingest(spark, folder, out, pattern="fhir_ndjson*.parquet")
    first = sorted(tuple(r) for r in S.running_counts(spark, out).collect())
    S.ingest(spark, folder, out, pattern="fhir_ndjson*.parquet")
    assert sorted(tuple(r) for r in S.running_counts(spark, out).collect()) == first
    census = {r.resource_type: r.resources for r in jobs.resource_census(spark, folder).collect()}
    lines = {r[0]: r[1] for r in first}
    assert lines["Patient"] <= census["Patient"]


def test_resources_seen_equal_accepted_plus_rejected(spark, data_dir):
    from pyspark.sql import functions as F
    b = jobs._build(spark, f"{data_dir}/sf0.01")
    facts = b.routed_facts
    total = b.fact_rows.count()
    assert facts.count() == total
    assert facts.where(F.col("reject_reason").isNull()).count() + facts.where(F.col("reject_reason").isNotNull()).count() == total


def test_every_loaded_row_has_one_lineage_row(spark, data_dir):
    b = jobs._build(spark, f"{data_dir}/sf0.01")
    t = b.tables()
    loaded = sum(t[n].count() for n in ["person", "visit_occurrence", "condition_occurrence", "observation", "measurement",
                                         "drug_exposure", "procedure_occurrence", "device_exposure", "provider", "care_site"])
    prov = t["_etl_provenance"]
    assert prov.count() == loaded
    assert prov.select("cdm_table", "cdm_pk").distinct().count() == loaded
