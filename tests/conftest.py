import json
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from cdmflow.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(app="cdmflow-tests", cores=4, shuffle_partitions=4)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set")
    return d


def ndjson(spark, *resources, file_name="x/Type.000.ndjson"):
    """A line table from resources (dicts are dumped, strings kept as raw lines)."""
    rows = []
    for i, r in enumerate(resources, start=1):
        rows.append((file_name, i, r if isinstance(r, str) else json.dumps(r)))
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def no_files(spark):
    return spark.createDataFrame([], "file_name string, body string")


VOCAB_SCHEMA = (
    "concept_id long, concept_name string, domain_id string, vocabulary_id string, concept_class_id string, "
    "standard_concept string, concept_code string, valid_start_date date, valid_end_date date, invalid_reason string"
)


def concepts(spark, rows):
    """Concept rows from (id, domain, vocabulary, class, standard, code[, invalid_reason])."""
    import datetime as dt

    full = []
    for r in rows:
        cid, dom, voc, cls, std, code = r[:6]
        inv = r[6] if len(r) > 6 else None
        full.append((cid, f"c{cid}", dom, voc, cls, std, code, dt.date(2000, 1, 1), dt.date(2099, 12, 31), inv))
    return spark.createDataFrame(full, VOCAB_SCHEMA)


def relationships(spark, rows):
    import datetime as dt

    return spark.createDataFrame(
        [(a, b, rel, dt.date(2000, 1, 1), dt.date(2099, 12, 31), None) for a, b, rel in rows],
        "concept_id_1 long, concept_id_2 long, relationship_id string, valid_start_date date, valid_end_date date, invalid_reason string",
    )
