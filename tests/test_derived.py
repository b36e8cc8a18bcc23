"""Eras, observation periods and the ingredient roll-up, with a brute-force era model."""
import datetime as dt
import random

from cdmflow.operators import derived as D
from conftest import concepts

D0 = dt.date(2020, 1, 1)


def d(n):
    return D0 + dt.timedelta(days=n)


def exposures(spark, rows):
    return spark.createDataFrame(rows, "person_source_value string, source_id string, ingredient_concept_id long, start_date date, end_date date")


def brute_force_eras(rows, gap=30):
    """Reference model: sweep each key's intervals in (start, end) order."""
    out = []
    by_key = {}
    for p, _, c, s, e in rows:
        by_key.setdefault((p, c), []).append((s, e))
    for (p, c), ivs in by_key.items():
        ivs.sort()
        cur = None
        for s, e in ivs:
            if cur is None or s > cur["max_end"] + dt.timedelta(days=gap):
                if cur:
                    out.append(cur)
                cur = {"p": p, "c": c, "start": s, "max_end": e, "n": 0, "cover": 0}
            cur["max_end"] = max(cur["max_end"], e)
            cur["n"] += 1
            cur["cover"] += (e - s).days + 1
        out.append(cur)
    return sorted((o["p"], o["c"], o["start"], o["max_end"], o["n"], max(0, (o["max_end"] - o["start"]).days + 1 - o["cover"])) for o in out)


def eras_of(spark, rows):
    got = D.drug_era(exposures(spark, rows)).collect()
    return sorted((g.person_source_value, g.drug_concept_id, g.drug_era_start_date, g.drug_era_end_date, g.drug_exposure_count, g.gap_days) for g in got)


def test_thirty_day_boundary_and_enclosure(spark):
    rows = [
        ("a", "1", 1, d(0), d(0)), ("a", "2", 1, d(30), d(30)),      # exactly 30 days: merge
        ("b", "3", 1, d(0), d(0)), ("b", "4", 1, d(31), d(31)),      # 31 days: split
        ("c", "5", 1, d(0), d(365)), ("c", "6", 1, d(10), d(12)), ("c", "7", 1, d(300), d(301)),  # enclosed
        ("e", "8", 1, d(0), d(9)), ("e", "9", 1, d(10), d(19)),      # gap days 0
        ("f", "10", 1, d(0), d(0)), ("f", "11", 1, d(20), d(20)),    # gap days 19
    ]
    got = eras_of(spark, rows)
    assert got == brute_force_eras(rows)
    assert [g for g in got if g[0] == "c"] == [("c", 1, d(0), d(365), 3, 0)]
    assert [g[5] for g in got if g[0] == "f"] == [19]


def test_random_intervals_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        s = rng.randint(0, 400)
        rows.append((f"p{rng.randint(0, 5)}", str(i), rng.randint(1, 3), d(s), d(s + rng.choice([0, 0, 1, 5, 29, 30, 31, 90]))))
    assert eras_of(spark, rows) == brute_force_eras(rows)


def test_rollup_fans_out_and_drops_vaccines(spark):
    c = concepts(spark, [
        (1, "Drug", "RxNorm", "Ingredient", "S", "1"), (2, "Drug", "RxNorm", "Ingredient", "S", "2"),
        (10, "Drug", "RxNorm", "Clinical Drug", "S", "10"), (11, "Drug", "RxNorm", "Clinical Drug", "S", "11"),
        (12, "Drug", "RxNorm", "Clinical Drug", "S", "12"), (20, "Drug", "CVX", "CVX", "S", "20"),
    ])
    anc = spark.createDataFrame([(1, 1, 0, 0), (2, 2, 0, 0), (1, 10, 1, 1), (1, 11, 1, 1), (1, 12, 1, 1), (2, 12, 1, 1)],
                                "ancestor_concept_id long, descendant_concept_id long, min_levels_of_separation int, max_levels_of_separation int")
    ex = spark.createDataFrame([("p", "a", 10, d(0), d(0)), ("p", "b", 11, d(5), d(5)), ("p", "c", 12, d(100), d(100)),
                                ("p", "v", 20, d(0), d(0)), ("p", "z", 0, d(0), d(0)), ("p", "i", 1, d(200), d(200))],
                               "person_source_value string, source_id string, concept_id long, start_date date, end_date date")
    roll = D.ingredient_rollup(ex, c, anc)
    got = sorted((r.source_id, r.ingredient_concept_id) for r in roll.collect())
    assert got == [("a", 1), ("b", 1), ("c", 1), ("c", 2), ("i", 1)]
    eras = sorted((e.drug_concept_id, e.drug_era_start_date, e.drug_exposure_count) for e in D.drug_era(roll).collect())
    assert eras == [(1, d(0), 2), (1, d(100), 1), (1, d(200), 1), (2, d(100), 1)]


def test_observation_period_span_and_nulls(spark):
    ev = spark.createDataFrame([("a", d(5), None), ("a", d(1), d(3)), ("b", d(2), d(2)), ("c", None, None)],
                               "person_source_value string, start_date date, end_date date")
    got = sorted((r.person_source_value, r.observation_period_start_date, r.observation_period_end_date, r.period_type_concept_id)
                 for r in D.observation_period([ev]).collect())
    assert got == [("a", d(1), d(5), 32882), ("b", d(2), d(2), 32882)]


def test_condition_era_open_end_is_start(spark):
    rows = spark.createDataFrame([("a", "1", 5, d(0), None), ("a", "2", 5, d(31), None), ("a", "3", 0, d(0), d(1))],
                                 "person_source_value string, source_id string, concept_id long, start_date date, end_date date")
    got = sorted((r.condition_concept_id, r.condition_era_start_date, r.condition_era_end_date) for r in D.condition_era(rows).collect())
    assert got == [(5, d(0), d(0)), (5, d(31), d(31))]


def test_many_rows_on_the_same_days_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        s = 7 * rng.randint(0, 70)
        rows.append((f"p{rng.randint(0, 2)}", str(i), 1, d(s), d(s + rng.choice([0, 0, 0, 3, 10]))))
    rows = [r for r in rows if not 100 < (r[3] - D0).days < 150]
    assert eras_of(spark, rows) == brute_force_eras(rows)


def test_eras_read_their_input_once(spark, tmp_path):
    exposures(spark, [("a", "1", 1, d(0), d(3))]).write.parquet(str(tmp_path / "rows"))
    plan = D.drug_era(spark.read.parquet(str(tmp_path / "rows")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
