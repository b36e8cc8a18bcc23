"""The reference key rule."""
import pytest
from pyspark.sql import functions as F

from cdmflow.functions.references import PLAIN_REFERENCE, key_of_text
from cdmflow.operators import linking as L

CASES = [
    ("Patient/7", "7"), ("Patient/7/_history/2", "7"), ("https://h/a/Patient/7", "7"), ("urn:uuid:7", "7"),
    ("urn:oid:7", "7"), ("7", "7"), ("  Patient/7  ", "7"), ("#x", None), ("", None), ("   ", None), (None, None),
    ("Patient/", None), ("urn:uuid:", None), ("http://host", None), ("http://host/Patient/AbC", "AbC"),
    ("Encounter/e1/_history/3/extra", "e1"),
]


@pytest.mark.parametrize("ref,expected", CASES)
def test_reference_key(spark, ref, expected):
    df = spark.createDataFrame([(ref,)], "r string")
    assert df.select(key_of_text(F.col("r"))).first()[0] == expected


def test_only_the_usual_form_skips_the_other_rules(spark):
    refs = {"Patient/7": True, "Observation/a-1.b": True, "Patient/7\n": False, " Patient/7": False, "Patient/7/_history/2": False, "http://h/7": False, "urn:oid/7": False, "#x/7": False, "Patient/": False}
    df = spark.createDataFrame([(r,) for r in refs], "r string")
    rows = df.select("r", F.col("r").rlike(PLAIN_REFERENCE), key_of_text(F.col("r"))).collect()
    assert {r[0]: r[1] for r in rows} == refs
    assert {r[0]: r[2] for r in rows if r[0].strip() in ("Patient/7", "Observation/a-1.b")} == {"Patient/7": "7", "Observation/a-1.b": "a-1.b", "Patient/7\n": "7", " Patient/7": "7"}


def test_non_string_and_identifier_only_references(spark):
    import json
    from cdmflow.operators.linking import reference_edges
    from cdmflow.sources import raw
    from conftest import ndjson, no_files

    lines = ndjson(spark,
                   {"resourceType": "Condition", "id": "c1", "subject": {"reference": 1234}},
                   {"resourceType": "Condition", "id": "c2", "subject": {"identifier": {"system": "mrn", "value": "9"}}},
                   {"resourceType": "Encounter", "id": "e1", "participant": [{"individual": {"reference": "Practitioner/a"}},
                                                                         {"individual": {"reference": "Practitioner/b"}}]})
    edges = reference_edges(raw.corpus(spark, lines, no_files(spark)))
    got = sorted((r.resource_type, r.field, r.item, r.target_id, r.identifier_only) for r in edges.collect())
    assert got == [
        ("Condition", "subject", 0, None, False),
        ("Condition", "subject", 0, None, True),
        ("Encounter", "participant.individual", 0, "a", False),
        ("Encounter", "participant.individual", 1, "b", False),
    ]


def test_facts_without_their_later_copies(spark):
    # Made-up rows for the test: b comes three times, once in two equal rows; rows without an id are never copies.
    rows = [("f1", 1, "T", "a"), ("f1", 2, "T", "b"), ("f1", 2, "T", "b"), ("f1", 3, "T", "b"), ("f2", 1, "T", "b"),
            ("f2", 1, "U", "b"), ("f1", 4, "T", None), ("f1", 5, "T", None), ("f1", None, "T", "c")]
    df = spark.createDataFrame(rows, "file_name string, position int, resource_type string, resource_id string")
    later = L.later_copies(df)
    assert sorted((r.file_name, r.position) for r in later.collect()) == [("f1", 3), ("f2", 1)]
    kept = lambda x: sorted(map(str, x.collect()))
    assert kept(L.without_copies(df, later)) == kept(L.first_copy(df).select(*df.columns))
