"""Cohort building blocks and the first-ever / first-qualifying ordering."""
import datetime as dt

from cdmflow.operators import cohorts as C

D0 = dt.date(2010, 1, 1)


def d(n):
    return D0 + dt.timedelta(days=n)


def frames(spark):
    periods = spark.createDataFrame([("p", d(0), d(1000)), ("q", d(0), d(200))],
                                    "person_source_value string, observation_period_start_date date, observation_period_end_date date")
    persons = spark.createDataFrame([("p", 1950), ("q", 2000)], "person_source_value string, year_of_birth int")
    return periods, persons


def test_first_occurrence_differs_from_limit_events(spark):
    periods, persons = frames(spark)
    ev = spark.createDataFrame([("p", "e1", d(100), d(101)), ("p", "e2", d(500), d(501))],
                               "person_source_value string, source_id string, start_date date, end_date date")
    first_then_qualify = C.require_observation(C.first_occurrence(ev), periods, 365, 0)
    qualify_then_first = C.limit_events(C.require_observation(ev, periods, 365, 0))
    assert first_then_qualify.count() == 0
    assert [r.source_id for r in qualify_then_first.collect()] == ["e2"]


def test_entry_on_exactly_day_365(spark):
    periods, _ = frames(spark)
    ev = spark.createDataFrame([("p", "a", d(365), d(365)), ("p", "b", d(364), d(364))],
                               "person_source_value string, source_id string, start_date date, end_date date")
    assert [r.source_id for r in C.require_observation(ev, periods, 365, 0).collect()] == ["a"]


def test_age_exit_and_collapse(spark):
    periods, persons = frames(spark)
    ev = spark.createDataFrame([("p", "a", d(400), d(401)), ("q", "b", d(100), d(101))],
                               "person_source_value string, source_id string, start_date date, end_date date")
    adults = C.age_at_entry(ev, persons, 18)
    assert [r.person_source_value for r in adults.collect()] == ["p"]
    out = C.cohort_exit(C.require_observation(adults, periods, 365, 0))
    assert [(r.start_date, r.end_date) for r in out.collect()] == [(d(400), d(1000))]
    rows = spark.createDataFrame([("p", "x", d(0), d(10)), ("p", "y", d(10), d(20)), ("p", "z", d(21), d(30))],
                                 "person_source_value string, source_id string, start_date date, end_date date")
    got = sorted((r.cohort_start_date, r.cohort_end_date) for r in C.collapse_cohort(rows, 0).collect())
    assert got == [(d(0), d(20)), (d(21), d(30))]


def test_condition_entry_end_defaults(spark):
    cs = spark.createDataFrame([(1,)], "concept_id long")
    cond = spark.createDataFrame([("p", "a", 1, d(0), None), ("p", "b", 2, d(0), None), ("p", "c", 1, d(5), d(9))],
                                 "person_source_value string, source_id string, concept_id long, start_date date, end_date date")
    got = sorted((r.source_id, r.end_date) for r in C.condition_entry(cond, cs).collect())
    assert got == [("a", d(1)), ("c", d(9))]


def test_inclusion_rules_masks_best_event_and_stats(spark):
    ev = spark.createDataFrame([("p", "a", d(0), d(0), 1), ("p", "b", d(5), d(5), 2), ("q", "c", d(0), d(0), 1)],
                               "person_source_value string, source_id string, start_date date, end_date date, event_id long")
    hits = spark.createDataFrame([("p", 1, 0), ("p", 2, 0), ("p", 2, 1), ("q", 1, 1)],
                                 "person_source_value string, event_id long, rule_id int")
    kept = C.apply_inclusion_rules(ev, hits, 2)
    assert [(r.source_id, r.inclusion_rule_mask) for r in kept.collect()] == [("b", 3)]
    best = sorted((r.person_source_value, r.source_id) for r in C.best_event(ev, hits).collect())
    assert best == [("p", "b"), ("q", "c")]
    stats = {(r.mode_id, r.kind, r.rule_id, r.inclusion_rule_mask): (r["count"], r.gain, r.total)
             for r in C.inclusion_stats(ev, hits, ["r0", "r1"]).collect()}
    assert stats[(0, "mask", None, 1)][0] == 1 and stats[(0, "mask", None, 3)][0] == 1 and stats[(0, "mask", None, 2)][0] == 1
    assert stats[(0, "rule", 0, None)] == (2, 1, 3)   # rule 0: passed by a, b; gain = events failing only rule 0 (c)
    assert stats[(0, "summary", None, None)] == (1, None, 3)
    assert stats[(1, "summary", None, None)] == (1, None, 2)


def test_write_cohort_replaces_one_definition(spark, tmp_path):
    rows = spark.createDataFrame([(1, "p", d(0), d(5)), (2, "q", d(0), d(5))],
                                 "cohort_definition_id long, person_source_value string, cohort_start_date date, cohort_end_date date")
    path = str(tmp_path / "cohort")
    C.write_cohort(rows, path, 1)
    C.write_cohort(rows, path, 2)
    assert sorted(r.person_source_value for r in C.read_cohort(spark, path).collect()) == ["p", "q"]
    C.write_cohort(rows.limit(0), path, 2)
    got = [(r.cohort_definition_id, r.person_source_value) for r in C.read_cohort(spark, path).collect()]
    assert got == [(1, "p")]


def test_within_days_matches_pairwise_check(spark):
    import random

    rng = random.Random(5)
    ev = spark.createDataFrame([(f"p{i % 3}", str(i), d(rng.randint(300, 900)), d(0), i) for i in range(60)],
                               "person_source_value string, source_id string, start_date date, end_date date, event_id long")
    others = [(f"p{rng.randint(0, 2)}", d(rng.randint(0, 1000))) for _ in range(200)]
    od = spark.createDataFrame(others, "person_source_value string, x date")
    evs = ev.collect()
    for before, days, least in ((True, 365, 1), (False, 30, 1), (True, 1, 1), (False, 0, 1), (True, 730, 40), (False, 600, 25), (True, 20, 2)):
        got = sorted(r.event_id for r in C.within_days(ev, od, "x", days, before, least).collect())
        want = sorted(e.event_id for e in evs if least <= sum(
            p == e.person_source_value and ((e.start_date - dt.timedelta(days=days) <= x < e.start_date) if before
                                           else (e.start_date <= x <= e.start_date + dt.timedelta(days=days)))
            for p, x in others))
        assert got == want, (before, days, least)
        assert least == 1 or 0 < len(got) < len(evs)
