"""Numbering, value spreads, search checks and codes that resolve anew, on small made-up rows."""
import random

from cdmflow.operators import audit, numbering
from cdmflow.operators import vocabulary as V
from conftest import concepts, relationships

RNG = random.Random(3)


def test_numbers_are_dense_in_every_group_whatever_its_size(spark):
    rows = [(RNG.choice(["hot"] * 8 + ["b", None]), RNG.random(), i) for i in range(900)]
    df = spark.createDataFrame(rows, "g string, x double, i int").repartition(7)
    got = numbering.number_rows(df, ["g"], ["x"]).collect()
    want = {i: n for g in ("hot", "b", None) for n, (_, i) in enumerate(sorted((x, i) for h, x, i in rows if h == g), 1)}
    assert {r.i: r.row_id for r in got} == want and len(got) == 900
    assert numbering.number_rows(df.where("false"), ["g"], ["x"]).count() == 0


def test_percentiles_are_recorded_values(spark):
    rows = [(RNG.choice([1, 1, 1, 2]), RNG.choice([0, 9]), f"p{RNG.randint(0, 5)}", float(RNG.randint(-3, 12))) for _ in range(300)] + [(3, 0, None, 7.5)]
    df = spark.createDataFrame(rows, "concept_id long, unit_concept_id long, person_source_value string, value double")
    for r in numbering.observed_values(df, concepts(spark, [(1, "Measurement", "LOINC", "x", "S", "a")])).collect():
        mine = [(p, v) for c, u, p, v in rows if (c, u) == (r.concept_id, r.unit_concept_id)]
        values = sorted(v for _, v in mine)
        least = lambda share: next(v for v in values if sum(w <= v for w in values) * 100 >= share * len(values))
        assert (r.minimum, r.p05, r.median, r.p95, r.maximum) == (values[0], least(5), least(50), least(95), values[-1])
        assert (r.records, r.persons) == (len(values), len({p for p, _ in mine if p}))
        assert r.concept_name == ("c1" if r.concept_id == 1 else None)


def test_searches_are_followed_page_by_page(spark):
    def search(name, pages, lost=(), total=None):
        """Made-up result pages of three matches each."""
        url = lambda n: f"{name}?page={n}"
        return [(name, url(n), url(n + 1) if n < pages else None, (total or 3 * pages) if n == 1 else None, 3) for n in range(1, pages + 1) if n not in lost]

    rows = search("whole", 40) + search("one", 1) + search("cut", 9, lost=[5]) + search("end", 6, lost=[6]) + search("wrong", 2, total=9) + search("headless", 3, lost=[1])
    rows += [("circle", "a", "b", None, 3), ("circle", "b", "a", None, 3)]
    RNG.shuffle(rows)
    df = spark.createDataFrame(rows, "search string, url string, next_url string, total long, matches long")
    got = {r.search: tuple(r)[1:] for r in audit.reconcile_searches(df, ["search"]).collect()}
    assert got == {
        "whole": (120, 120, None, True), "one": (3, 3, None, True), "cut": (27, 12, 5, False), "end": (18, 15, 6, False),
        "wrong": (9, 6, None, False), "headless": (None, 0, None, False), "circle": (None, 0, None, False),
    }


def test_only_codes_that_resolve_differently_are_named(spark):
    old = concepts(spark, [(1, "Drug", "A", "x", "S", "same"), (2, "Drug", "A", "x", None, "mapped")])
    new = old.union(concepts(spark, [(3, "Drug", "B", "x", "S", "new"), (4, "Drug", "B", "x", "S", "target")]))
    codes = spark.createDataFrame([("A", "same"), ("A", "mapped"), ("B", "new"), ("B", "new"), ("B", None), (None, "new"), ("B", "absent")], "vocabulary_id string, code string")
    got = V.changed_codes(codes, old, new, relationships(spark, [(2, 4, "Maps to")])).collect()
    assert {tuple(r) for r in got} == {("A", "mapped", 0, 2, 4, 2), ("B", "new", 0, 0, 3, 3)}
