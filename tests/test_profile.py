"""Profiles of raw records against counts by hand."""
from cdmflow.operators import profile as P
from cdmflow.sources import raw
from conftest import ndjson, no_files


def profile(spark, *records):
    rows = P.profile_source(raw.corpus(spark, ndjson(spark, *records), no_files(spark))).collect()
    return {(r.resource_type, r.path): tuple(r)[2:] for r in rows}


def test_profile_counts_values_at_any_depth(spark):
    # Made-up records: lists in lists, empty and null values, names with dots, repeated names, a long number.
    got = profile(
        spark,
        {"resourceType": "A", "x": [[1, "b"], {"y": "b"}, "a", None, {}, []], "": True, "z": None},
        {"resourceType": "A", "x": ["b", "a", ""], "x.y": "c", "w": {"": {"v": "é"}}},
        '{"resourceType": "A", "k": "lost", "k": ' + "9" * 300 + "}",
        {"resourceType": 5, "x": 1.5},
    )
    assert got == {
        ("A", "resourceType"): (3, 3, 0, 1, "A", 3),
        ("A", "x"): (2, 6, 1, 3, "a", 2),
        ("A", "x.y"): (2, 2, 0, 2, "b", 1),
        ("A", ""): (1, 1, 0, 0, None, 0),
        ("A", "w..v"): (1, 1, 0, 1, "é", 1),
        ("A", "k"): (1, 1, 1, 0, None, 0),
        (None, "resourceType"): (1, 1, 1, 0, None, 0),
        (None, "x"): (1, 1, 1, 0, None, 0),
    }


def test_partial_counts_add_up(spark, monkeypatch):
    records = [{"resourceType": "A", "id": str(i), "s": "same"} for i in range(50)]
    whole = profile(spark, *records)
    monkeypatch.setattr(P, "HELD_COUNTS", 7)
    assert profile(spark, *records) == whole
    assert whole["A", "s"] == (50, 50, 0, 1, "same", 50) and whole["A", "id"] == (50, 50, 0, 50, "0", 1)
    assert profile(spark) == {}
