"""Analyses over small made-up people with known answers."""
import datetime as dt

from cdmflow.operators import analytics as A
from cdmflow.operators import cohorts as C


def day(text):
    return dt.date.fromisoformat(text)


def people(spark):
    persons = spark.createDataFrame([("a", 1950), ("b", 2003), ("c", 1990), ("d", 1960)], "person_source_value string, year_of_birth int")
    periods = spark.createDataFrame(
        [("a", day("2019-01-01"), day("2020-01-01")), ("b", day("2019-01-01"), day("2019-12-31")), ("c", day("2019-12-31"), day("2020-01-01"))],
        "person_source_value string, observation_period_start_date date, observation_period_end_date date")
    conditions = spark.createDataFrame(
        [("a", 1, day("2019-05-01")), ("a", 1, day("2019-03-01")), ("b", 1, day("2019-06-01")), ("c", 2, day("2019-12-31")), ("d", 1, day("2019-06-01"))],
        "person_source_value string, concept_id long, start_date date")
    return persons, periods, conditions


def concept_ids(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "concept_id long")


def test_prevalence_and_summary_agree_on_a_year(spark):
    persons, periods, conditions = people(spark)
    shares = A.prevalence(persons, periods, conditions, {"one": concept_ids(spark, 1, 1), "two": concept_ids(spark, 2), "none": concept_ids(spark, 9)})
    assert {tuple(r) for r in shares.collect()} == {("one", 3, 4, 75.0, 1, 1, 100.0), ("two", 1, 4, 25.0, 0, 1, 0.0), ("none", 0, 4, 0.0, 0, 1, 0.0)}
    summary = A.observation_summary(periods).first()
    assert (summary.persons, summary.min_days_observed, summary.persons_under_one_year) == (3, 2, 2)
    assert abs(summary.mean_years_observed - (366 + 365 + 2) / 3 / 365.25) < 1e-12
    assert tuple(A.observation_summary(periods.limit(0)).first()) == (0, None, None, 0)


def test_index_date_cohort_keeps_adults_observed_over_new_year(spark):
    persons, periods, conditions = people(spark)
    found = A.index_date_cohort(conditions, concept_ids(spark, 1, 2), persons, periods).collect()
    # b is a minor whose observation ends with the year, d was never observed.
    assert {(r.person_source_value, r.index_date, r.age_at_index) for r in found} == {("a", day("2019-03-01"), 69), ("c", day("2019-12-31"), 29)}


def test_cohort_counts_tell_rows_from_people(spark):
    rows = spark.createDataFrame([(1, 7), (1, 7), (1, 8), (2, 7)], "cohort_definition_id long, subject_id long")
    assert {tuple(r) for r in C.cohort_counts(rows).collect()} == {(1, 3, 2), (2, 1, 1)}
