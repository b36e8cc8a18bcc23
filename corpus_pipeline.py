"""From raw documents to a training mixture: the stages in order, and a function that runs them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmflow.llm import discriminant, ftrl, jobs, mixing, simhash, winnowing
from cdmflow.llm.shared import stage, table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = discriminant.fit(docs, table(spark, sf_dir, "labels"), "quality")
    return docs.where(discriminant.score(F.col("text"), model) >= jobs.QUALITY)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier flags."""
    model = ftrl.fit(docs, table(spark, sf_dir, "labels"), "toxic")
    return docs.where(ftrl.score(F.col("text"), model) < jobs.TOXICITY)


def without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't in ``found`` (doc_id, text_hash); ids may be missing or repeated."""
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.xxhash64("d.text") == F.col("f.text_hash"))
    return docs.alias("d").join(stage(found.distinct(), "dropped").alias("f"), same, "left_anti")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows that repeat this id stay with it. A document without an id goes if its group has one with an id.
    """
    groups = simhash.near_duplicates(docs, shingle=4, max_bits=4)
    return without(docs, groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id", "text_hash"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"), "text")
    found = winnowing.find_passages(texts, table(spark, sf_dir, "benchmark"), span=10, id_col="doc")
    return without(docs, found.where("n_hit > 0").select("doc.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents by the target shares of domains, languages and sources; ``copies`` says how often to read each."""
    return mixing.mix(docs, jobs.LEVELS, jobs.SHARES)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name)
    return docs
