"""Reading NDJSON lines and whole JSON documents."""
import json

from pyspark.sql import functions as F

from cdmflow.sources import raw
from conftest import ndjson


def test_ndjson_classifies_lines(spark):
    # Made-up lines for the test: valid, blank, cut short, BOM, single quotes, array, repeated key, trailing junk.
    lines = ndjson(
        spark,
        {"resourceType": "Patient", "id": "p1"},
        "   \t ",
        '{"resourceType": "Patient", "id": "p2"',
        '﻿{"resourceType": "Patient", "id": "p3"}',
        "{'resourceType': 'Patient'}",
        "[1, 2]",
        '{"resourceType": "Patient", "id": "a", "id": "b"}',
        '{"resourceType": "Patient", "id": "p4"} extra',
        '{"resourceType": "Patient", "id": 12}',
        '  {"resourceType": "Patient", "id": "p5"}  ',
    )
    ok = {r["line_no"]: r for r in raw.read_ndjson(spark, lines).collect()}
    assert sorted(ok) == [1, 7, 9, 10]
    assert ok[7]["resource_id"] == "b"  # last repeated key wins
    assert ok[9]["resource_id"] is None  # a numeric id is not an id
    assert ok[10]["json"] == '  {"resourceType": "Patient", "id": "p5"}  '
    bad = sorted(r["line_no"] for r in raw.ndjson_rejects(spark, lines).collect())
    assert bad == [3, 4, 5, 6, 8]


def test_bundles_explode_entries_and_reject_bad_files(spark):
    bundle = {"resourceType": "Bundle", "entry": [
        {"resource": {"resourceType": "Patient", "id": "p1"}},
        {"fullUrl": "urn:uuid:x"},
        {"resource": {"resourceType": "Encounter", "id": "e1"}},
    ]}
    # Made-up files for the test, including a deliberately corrupt binary one.
    files = spark.createDataFrame([
        ("f/a.json", json.dumps(bundle, indent=2)),
        ("f/._junk.json", "\x00\x05 binary"),
        ("f/summary.json", '{"patients": 3}'),
        ("f/notes.txt", "not json"),
        ("f/b.json", '{"resourceType": "Bundle"}'),
    ], "file_name string, body string")
    rows = sorted((r["file_name"], r["position"], r["resource_type"]) for r in raw.read_bundles(spark, files).collect())
    assert rows == [("f/a.json", 0, "Patient"), ("f/a.json", 2, "Encounter"), ("f/summary.json", 0, None)]
    rej = [(r["file_name"], r["reason"]) for r in raw.bundle_rejects(spark, files).collect()]
    assert rej == [("f/._junk.json", "malformed_file")]


def test_corpus_is_the_same_for_both_shapes(spark):
    res = [{"resourceType": "Patient", "id": "p1", "birthDate": "1980-01-02"},
           {"resourceType": "Condition", "id": "c1", "subject": {"reference": "Patient/p1"}}]
    lines = ndjson(spark, *res)
    files = spark.createDataFrame([("b.json", json.dumps({"resourceType": "Bundle", "entry": [{"resource": r} for r in res]}))],
                                  "file_name string, body string")
    a = raw.corpus(spark, lines, spark.createDataFrame([], "file_name string, body string"))
    b = raw.corpus(spark, spark.createDataFrame([], "file_name string, line_no long, line string"), files)
    key = lambda df: sorted((r.resource_type, r.resource_id, r.j) for r in df.select("resource_type", "resource_id", F.to_json("resource").alias("j")).collect())
    assert key(a) == key(b)


def test_select_resources_and_publish_views(spark, data_dir):
    from cdmflow.plans.inputs import Inputs, publish_vocabulary

    i = Inputs(spark, f"{data_dir}/sf0.001")
    enc = raw.select_resources(i.corpus, "Encounter")
    assert enc.count() > 0 and {r.resource_type for r in enc.select("resource_type").distinct().collect()} == {"Encounter"}
    names = publish_vocabulary(i)
    assert "concept" in names
    assert spark.sql("SELECT count(*) FROM concept").first()[0] == i.concept.count()


def test_files_are_read_in_splits_with_exact_line_numbers(spark, tmp_path):
    files = {"x/a.ndjson": [f"a{i}" * (i % 40) for i in range(3000)], "x/y/b.ndjson": ["b0", "", "b2"], "c.ndjson": ["c0\r", "c1"]}
    for name, lines in files.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\n".join(lines).encode())
    whole = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read = raw.lines_from_files(spark, str(tmp_path))
        got = {(r.file_name, r.line_no): r.line for r in read.collect()}
        assert read.count() == len(got)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", whole)
    assert got == {(name, i): line.rstrip("\r") for name, lines in files.items() for i, line in enumerate(lines, 1)}


def test_a_bundle_of_many_short_values_keeps_all_its_entries(spark):
    """57 MiB of made-up values that take more than Spark's limit for one parsed document."""
    numbers = "[" + ",".join(["1"] * 150_000) + "]"
    entries = ",".join('{"resource":{"resourceType":"Basic","id":"%d","n":%s}}' % (i, numbers) for i in range(200))
    files = spark.createDataFrame([("large.json", '{"resourceType":"Bundle","entry":[%s]}' % entries), ("cut.json", '{"resourceType":"Bundle","entry":[{')], "file_name string, body string")
    got = raw.classify_documents(files).groupBy("file_name", "status").agg(F.count_distinct("position").alias("n")).collect()
    assert {tuple(r) for r in got} == {("large.json", "resource", 200), ("cut.json", "malformed_file", 0)}


def test_large_bundle_files_are_read_in_splits(spark, tmp_path):
    """Made-up Bundles whose strings hold braces, quotes and escapes, cut into splits of a few hundred bytes."""
    odd = ['}', '{"a":[', 'x\\', '"resourceType":"Bundle","entry":[{', "é}}\n{", ""]
    entries = [{"fullUrl": odd[i % 6], "resource": {"resourceType": "Patient", "id": str(i), "name": [{"text": odd[i % 5] * (i % 7)}], "x": {"y": {}}}} for i in range(60)]
    entries[7] = {"request": {}}
    bundle = {"meta": {"tag": [{"a": 1}, {"b": 2}], "z": {"y": {}}}, "link": [{"url": "}"}, {"url": "]"}], "resourceType": "Bundle", "entry": entries, "signature": {"who": {}}}
    texts = {
        "compact.json": json.dumps(bundle, separators=(",", ":")), "indented.json": json.dumps(bundle, indent=2, ensure_ascii=False) + "\n",
        "last.json": json.dumps({"entry": entries, "total": 3, "resourceType": "Bundle"}), "none.json": json.dumps({"resourceType": "Bundle", "link": [{"url": "a" * 900}]}),
        "cut.json": json.dumps(bundle)[:-1], "cut_in_string.json": json.dumps(bundle)[:2001], "list.json": json.dumps({"resourceType": "List", "entry": entries}),
        "small.json": json.dumps({"resourceType": "Bundle", "entry": entries[:2]}),
    }
    (tmp_path / "in").mkdir()
    for name, text in texts.items():
        (tmp_path / "in" / name).write_text(text, encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        files = raw.documents_from_files(spark, str(tmp_path / "in"), large=600)
        read = lambda df: sorted(((r.file_name, r.position, r.j) for r in df.selectExpr("file_name", "position", "to_json(resource) j").collect()), key=str)
        got = read(raw.read_bundles(spark, files))
        bad = {r.file_name for r in raw.bundle_rejects(spark, files).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    whole = raw.documents_from_files(spark, str(tmp_path / "in"))
    assert got == [r for r in read(raw.read_bundles(spark, whole)) if r[0] != "list.json"]
    assert len(got) == 3 * 59 + 2
    assert bad == {"cut.json", "cut_in_string.json", "list.json"}


def test_each_text_is_parsed_once(spark):
    lines = ndjson(spark, {"resourceType": "Patient", "id": "p1"})
    plan = raw.classify_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_entries_of_a_bundle_do_not_carry_the_whole_document(spark):
    # A made-up Bundle for the test; its second entry holds no resource.
    files = spark.createDataFrame([("a.json", '{"resourceType": "Bundle", "entry": [{"resource": {"id": "p1"}}, {"resource": 3}]}')], "file_name string, body string")
    rows = raw.classify_documents(files)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    carried = plan.split("], false, [item#")[0].rsplit("[", 1)[1]
    assert "file_name#" in carried and "doc#" not in carried
    assert [(r.position, r.status) for r in rows.select("position", "status").collect()] == [(0, "resource")]
