"""Each stage of the corpus pipeline, and all of them, on small made-up documents with planted cases."""
import random

import pytest

import corpus_pipeline
from cdmflow.llm.shared import new_folder

RNG = random.Random(11)
WORDS = ["".join(RNG.choice(["ba", "ro", "ti", "sen", "mu", "lak", "der", "is"]) for _ in range(3)) for _ in range(400)]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n=60):
    return " ".join(RNG.choice(WORDS) + RNG.choice(["", "", "", ",", "."]) for _ in range(n))


CLEAN = [prose() for _ in range(150)]
JUNK = [" ".join(RNG.choice(["$$$", "##", "BUY", "|", "999"]) for _ in range(60)) for _ in range(60)]
# "vilest" stands for an insult.
TOXIC = [f"{prose(20)} vilest {prose(20)} vilest {prose(5)}" for _ in range(60)]
PASSAGE = prose(14)


def rows(first, texts):
    return [(first + i, t, "en", f"src{i % 3}", len(t)) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark):
    path = new_folder(spark, "pipeline-test")
    docs = rows(0, CLEAN) + rows(1000, JUNK) + rows(2000, TOXIC)
    docs += rows(3000, CLEAN[:5]) + rows(4000, [f"{prose(30)} {PASSAGE} {prose(30)}"])
    tables = {
        "documents": (docs, COLUMNS),
        "labels": ([(d[0], int(not 1000 <= d[0] < 2000), int(2000 <= d[0] < 3000)) for d in docs] + [(None, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, PASSAGE), (2, None), (3, "")], "item_id long, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_each_stage_drops_what_it_is_for(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = {r.doc_id for r in docs.select("doc_id").collect()}
    gone = {}
    for name, step in corpus_pipeline.STAGES[:-1]:
        left = step(spark, docs, folder)
        assert left.columns == docs.columns
        gone[name] = everything - {r.doc_id for r in left.select("doc_id").collect()}
    assert gone["quality"] == set(range(1000, 1060))
    assert gone["toxicity"] == set(range(2000, 2060))
    assert {i for i in gone["near_duplicates"] if not 1000 <= i < 2000} == set(range(3000, 3005))
    assert gone["decontamination"] == {4000}


def test_rows_with_missing_and_repeated_ids(spark, folder):
    hit = f"{prose(20)} {PASSAGE}"
    # A copy without an id, an id with two texts, a benchmark passage without an id, null and empty texts.
    odd = [(1, CLEAN[0]), (None, CLEAN[0]), (2, CLEAN[0]), (2, CLEAN[1]), (3, CLEAN[2]), (3, CLEAN[2]), (None, hit), (4, hit), (4, CLEAN[3]), (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in odd], COLUMNS)
    left = lambda step: sorted(((r.doc_id, r.text) for r in step(spark, docs, folder).collect()), key=str)
    assert left(corpus_pipeline.drop_copies) == sorted([(1, CLEAN[0]), (2, CLEAN[1]), (3, CLEAN[2]), (3, CLEAN[2]), (4, hit), (4, CLEAN[3]), (5, None)], key=str)
    assert left(corpus_pipeline.drop_contaminated) == sorted([r for r in odd if r[1] != hit], key=str)
    for _, step in corpus_pipeline.STAGES:
        step(spark, docs, folder).collect()
        assert step(spark, docs.limit(0), folder).count() == 0


def test_whole_pipeline(spark, folder):
    mixed = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in mixed.collect()}
    assert ids and ids <= set(range(len(CLEAN))) and "copies" in mixed.columns
