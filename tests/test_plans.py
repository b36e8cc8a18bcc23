"""Plan shape: no Python UDFs, no cartesian products, filters reach the scan."""
import pytest

from cdmflow.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "map_condition", "map_visit", "drug_era", "condition_era", "observation_period", "cohort_hypertension_adults",
    "resolve_to_standard", "reference_edges", "quality_checks", "unmapped_codes", "vocabulary_census", "prevalence",
    "inclusion_stats", "threshold_checks", "load_report",
])
def test_no_python_udf_or_cartesian_product(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_type_filter_is_pushed_to_the_staged_scan(spark, data_dir):
    from cdmflow.plans.inputs import Inputs
    from pyspark.sql import functions as F

    df = Inputs(spark, f"{data_dir}/sf0.001").corpus.where(F.col("resource_type") == "Encounter").select("resource_id")
    plan = _plan(df)
    assert "PushedFilters" in plan and "resource_type" in plan
