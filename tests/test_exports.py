"""Folding bulk exports together, and outputs in whole versions. All resources are made up."""
import json

from pyspark.sql import functions as F

from cdmflow.operators import exports as E
from cdmflow.plans import versions


def patient(id_, updated=None, **more):
    meta = {"meta": {"lastUpdated": updated}} if updated else {}
    return json.dumps({"resourceType": "Patient", "id": id_, **meta, **more})


def export(spark, file_name, *lines):
    return spark.createDataFrame([(file_name, i, line) for i, line in enumerate(lines, 1)], "file_name string, line_no long, line string")


def merged(spark, base, *exports):
    for lines in exports:
        version = E.fold_exports(spark, base, lines)
    assert versions.current(spark, base) == version
    rows = spark.read.parquet(f"{version}/fhir_ndjson.parquet").collect()
    rejects = spark.read.parquet(f"{version}/rejects").collect()
    return sorted((r.file_name, r.line_no, r.resource_id, r.copies) for r in rows if r.line), sorted((r.file_name, r.line_no) for r in rejects)


def test_exports_merge_the_same_in_any_order_and_again(spark, tmp_path):
    first = export(
        spark, "a/Patient.ndjson",
        patient("1", "2024-01-01T10:00:00+02:00"), patient("2", "2024-01-01T00:00:00Z"), patient("3", "2024-01-01"), patient("4"), '{"resourceType":"Patient"}', "{broken",
    )
    second = export(
        spark, "b/Patient.ndjson",
        patient("1", "2024-01-01T09:00:00Z"),  # an hour later than the first copy, though its clock reads less
        patient("2", "2023-12-31T23:59:59.9999999Z"), patient("3", "2000-01-01T00:00:00.1Z"), patient("4"), patient("4"), '{"resourceType":"Patient"}',
    )
    expected = (
        [("a/Patient.ndjson", 2, "2", 2), ("a/Patient.ndjson", 4, "4", 3), ("a/Patient.ndjson", 5, None, 1),
         ("b/Patient.ndjson", 1, "1", 2), ("b/Patient.ndjson", 3, "3", 2), ("b/Patient.ndjson", 6, None, 1)],
        [("a/Patient.ndjson", 6)],
    )
    key = lambda result: (sorted(result[0], key=str), result[1])
    assert key(merged(spark, str(tmp_path / "together"), first.union(second))) == key(expected)
    assert key(merged(spark, str(tmp_path / "one-by-one"), second, first, second)) == key(expected)


def test_readers_see_only_the_newest_published_version(spark, tmp_path):
    base = str(tmp_path / "out")
    assert versions.current(spark, base) is None
    old, new, unfinished = (versions.new_version(base) for _ in range(3))
    for version in (old, new, unfinished):
        spark.range(1).write.parquet(f"{version}/t")
    versions.publish(spark, old)
    versions.publish(spark, new)
    assert versions.current(spark, base) == new


def test_texts_are_not_shuffled_to_find_current_copies(spark, tmp_path):
    lines = export(spark, "a/Patient.ndjson", patient("1", "2024-01-01T00:00:00Z"), patient("1", "2024-01-02T00:00:00Z"), patient("2"))
    E.identified_lines(lines).withColumn("line_id", F.monotonically_increasing_id()).write.parquet(str(tmp_path / "lines"))
    current = E.current_copies(spark.read.parquet(str(tmp_path / "lines")))
    assert "hashpartitioning" not in current._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.line_no, r.copies) for r in current.collect()) == [(2, 2), (3, 1)]
