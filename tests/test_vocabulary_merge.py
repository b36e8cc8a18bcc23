"""Insert-only vocabulary top-up."""
import datetime as dt

import pytest

from cdmflow import schemas
from cdmflow.sources import vocabulary_files as VF
from conftest import concepts


def release(spark, with_relationship=True):
    rows = [
        ("rel/CONCEPT.csv", 1, "concept_id\tconcept_name\tdomain_id\tvocabulary_id\tconcept_class_id\tstandard_concept\tconcept_code\tvalid_start_date\tvalid_end_date\tinvalid_reason"),
        ("rel/CONCEPT.csv", 2, '1\tchanged "name"\tCondition\tSNOMED\tx\tS\t1\t20000101\t20991231\t'),
        ("rel/CONCEPT.csv", 3, "5\tnew\tDrug\tRxNorm\tIngredient\tS\t007\t20200102\t20991231\t"),
        ("rel/CONCEPT.csv", 4, "5\tnew\tDrug\tRxNorm\tIngredient\tS\t007\t20200102\t20991231\t"),
        ("rel/readme.txt", 1, "notes"),
    ]
    if with_relationship:
        rows += [("rel/concept_relationship.csv", 1, "concept_id_1\tconcept_id_2\trelationship_id\tvalid_start_date\tvalid_end_date\tinvalid_reason"),
                 ("rel/concept_relationship.csv", 2, "5\t5\tMaps to\t20200101\t20991231\t")]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_merge_is_insert_only_and_idempotent(spark):
    existing = {"concept": concepts(spark, [(1, "Condition", "SNOMED", "x", "S", "1")]),
                "concept_relationship": spark.createDataFrame([], "concept_id_1 long, concept_id_2 long, relationship_id string, valid_start_date date, valid_end_date date, invalid_reason string")}
    rel = VF.release_tables(release(spark))
    merged, added = VF.merge_vocabulary(existing, rel)
    assert {t: df.count() for t, df in added.items()} == {"concept": 2, "concept_relationship": 1}
    c = {r.concept_id: r for r in merged["concept"].collect() if r.concept_id == 1}
    assert c[1].concept_name == "c1"  # existing row unchanged
    new = [r for r in merged["concept"].collect() if r.concept_id == 5][0]
    assert new.concept_code == "007" and new.valid_start_date == dt.date(2020, 1, 2) and new.invalid_reason is None
    with pytest.raises(TypeError):
        VF.require_text_codes(merged["concept"].withColumn("concept_code", merged["concept"].concept_code.cast("long")))
    merged_local = {t: spark.createDataFrame(df.collect(), df.schema) for t, df in merged.items()}
    _, again = VF.merge_vocabulary(merged_local, rel)
    assert {t: df.count() for t, df in again.items()} == {"concept": 0, "concept_relationship": 0}


def test_missing_required_file_fails(spark):
    with pytest.raises(FileNotFoundError):
        VF.release_tables(release(spark, with_relationship=False))


def test_full_release_keeps_repeats_and_optional_tables(spark):
    domains = spark.createDataFrame([("rel/DOMAIN.csv", 1, "domain_id\tdomain_name\tdomain_concept_id"), ("rel/DOMAIN.csv", 2, "Drug\tDrug\t13")], "file_name string, line_no long, line string")
    tables = VF.release_tables(release(spark).union(domains), schemas.RELEASE)
    assert {t: df.count() for t, df in tables.items()} == {"concept": 3, "concept_relationship": 1, "domain": 1}
