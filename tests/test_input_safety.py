"""Nothing of the input is lost or silently replaced."""
import os
import shutil

import pytest
from pyspark.sql import functions as F

from cdmflow.operators import mappers as M
from cdmflow.operators import vocabulary as V
from cdmflow.plans import jobs, versions
from cdmflow.plans.inputs import Inputs
from cdmflow.plans.write import write_all
from cdmflow.sources import raw
from conftest import concepts, ndjson, no_files


def test_a_bundle_above_the_variant_limit_keeps_all_its_resources(spark):
    # A made-up Bundle of 140 resources of 1 MB each.
    entry = "concat('{\"resource\":{\"resourceType\":\"Observation\",\"id\":\"o', i, '\",\"note\":\"', repeat('x', 1000000), '\"}}')"
    body = f"concat('{{\"resourceType\":\"Bundle\",\"entry\":[', array_join(transform(sequence(1, 140), i -> {entry}), ','), ']}}')"
    files = spark.range(1).selectExpr("'big.json' as file_name", f"{body} as body")
    rows = raw.read_bundles(spark, files).select("position", "resource_type", "resource_id").collect()
    assert sorted(tuple(r) for r in rows) == [(i, "Observation", f"o{i + 1}") for i in range(140)]
    assert raw.bundle_rejects(spark, files).count() == 0


def test_entries_are_split_only_from_whole_bundles(spark):
    # Made-up documents: a Bundle, one without entries, one with trailing text, one cut short, another type.
    texts = ['{"resourceType":"Bundle","entry":[{"resource":{"id":"a","id":"b"}},{}]}', '{"resourceType":"Bundle"}', '{"resourceType":"Bundle","entry":[]}} x', '{"resourceType":"Bundle","entry":[', '{"resourceType":"Patient"}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.e for r in df.select("i", raw.split_entries(F.col("t")).alias("e")).orderBy("i").collect()]
    assert got == [['{"id":"a","id":"b"}', None], [], None, None, None]


def test_text_that_closes_early_is_malformed(spark):
    # Made-up malformed lines.
    lines = ndjson(spark, '{"id": "x"}] junk }', '{"id": "x"}, {"id": "y"}', '{"id": "z"}')
    assert [r.line_no for r in raw.read_ndjson(spark, lines).collect()] == [3]
    assert sorted(r.line_no for r in raw.ndjson_rejects(spark, lines).collect()) == [1, 2]


def test_a_missing_vocabulary_table_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        Inputs(spark, str(tmp_path)).concept


def test_readers_write_their_rejects(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    inputs = Inputs(spark, folder)
    jobs.read_ndjson(spark, folder)
    jobs.read_bundles(spark, folder)
    for reason, lost in (("malformed_line", raw.ndjson_rejects(spark, inputs.ndjson)), ("malformed_file", raw.bundle_rejects(spark, inputs.bundles))):
        written = spark.read.parquet(f"{inputs.stages.base}/rejects-{reason}")
        assert sorted(map(tuple, written.collect()), key=str) == sorted(map(tuple, lost.collect()), key=str)


def test_an_encounter_without_an_id_is_rejected_with_a_reason(spark):
    lines = ndjson(spark, {"resourceType": "Patient", "id": "p", "birthDate": "1980"}, {"resourceType": "Encounter", "subject": {"reference": "Patient/p"}, "period": {"start": "2020-01-01"}})
    corpus = raw.corpus(spark, lines, no_files(spark))
    persons = M.map_person(corpus, concepts(spark, [(8507, "Gender", "Gender", "Gender", "S", "M")]))
    assert [r.reject_reason for r in M.map_visit(corpus, persons).collect()] == ["no_id"]


def test_descendants_count_even_if_the_seed_is_not_in_the_vocabulary(spark):
    concept = concepts(spark, [(2, "Condition", "SNOMED", "Disorder", "S", "b")])
    ancestor = spark.createDataFrame([(1, 2), (1, 3)], "ancestor_concept_id long, descendant_concept_id long")
    assert [tuple(r) for r in V.concept_set(concept, ancestor, [1]).collect()] == [(1, 2)]


def test_the_stream_goes_on_where_it_stopped(spark, tmp_path):
    folder = tmp_path / "in"
    table = folder / "fhir_ndjson.parquet"
    first = ndjson(spark, {"resourceType": "Patient", "id": "a"}, "{", file_name="x/1.ndjson")
    first.coalesce(1).write.parquet(str(table))
    counts = lambda: {r.resource_type: (r.lines, r.distinct_ids, r.quarantined) for r in jobs.ingest_ndjson_stream(spark, str(folder)).collect()}
    assert counts() == {"Patient": (1, 1, 0), "<malformed>": (1, 0, 1)}
    ndjson(spark, {"resourceType": "Patient", "id": "b"}, file_name="x/2.ndjson").coalesce(1).write.parquet(str(tmp_path / "more"))
    part = next(f for f in os.listdir(tmp_path / "more") if f.startswith("part"))
    shutil.copy(tmp_path / "more" / part, table / part)
    assert counts() == {"Patient": (2, 2, 0), "<malformed>": (1, 0, 1)}
    assert counts() == {"Patient": (2, 2, 0), "<malformed>": (1, 0, 1)}


def test_quality_jobs_report_from_the_data_and_can_stop_a_run(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    moved = jobs.override_thresholds(spark, folder).collect()
    assert len(moved) == 13 and {(r.parameter_before, r.parameter) for r in moved} == {("1950-01-01", "1850-01-01")}
    assert all(r.violating <= r.violating_before for r in moved)
    report = jobs.audit_load(spark, folder)
    failed = report.where("section = 'run'").first()["value"]
    if failed:
        with pytest.raises(jobs.FailedAudit):
            jobs.audit_load(spark, folder, strict=True)

    # The audit reads what was loaded: a load in which a person stands twice fails it.
    loaded = jobs.loaded_cdm(spark, folder)
    version = versions.new_version(versions.output_folder(spark, "cdm", folder))
    write_all(loaded | {"person": loaded["person"].union(loaded["person"])}, version)
    versions.publish(spark, version)
    failed = {r["item"]: r["value"] for r in jobs.audit_load(spark, folder).where("section = 'check'").collect()}
    assert failed["person_ids_are_unique"] > 0


def test_a_vocabulary_top_up_adds_nothing_the_second_time(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert sum(r.rows_added for r in jobs.load_vocabulary(spark, folder).collect()) > 0
    assert {r.rows_added for r in jobs.load_vocabulary(spark, folder, onto=jobs.merged_vocabulary(spark, folder)).collect()} == {0}
    more = Inputs(spark, folder, jobs.merged_vocabulary(spark, folder))
    assert more.concept.count() > Inputs(spark, folder).concept.count() and more.ndjson.count() == Inputs(spark, folder).ndjson.count()


def test_an_installed_vocabulary_can_be_loaded_with(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = {r.table_name: r.rows_loaded for r in jobs.install_vocabulary(spark, folder).collect()}
    installed = Inputs(spark, folder, jobs.installed_vocabulary(spark, folder))
    assert installed.concept.count() == rows["concept"] > 0
    assert {r.table_name: r.rows for r in jobs.load_cdm(spark, folder, installed.vocabulary_dir).collect()}["person"] > 0


def test_stream_batches_are_dealt_out_by_their_text(spark):
    from cdmflow.streaming.ingest import dealt_out

    lines = spark.range(1000).coalesce(1).selectExpr("'f' file_name", "id line_no", "repeat('x', 100) line")
    assert dealt_out(lines, 5000).rdd.getNumPartitions() == 20
    assert dealt_out(lines.limit(0)).count() == 0
