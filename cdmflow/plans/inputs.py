"""The input tables of a load, read from one folder of Parquet files.

Expected tables (each ``<name>.parquet`` under the folder):

* ``fhir_ndjson``  – ``file_name, line_no, line``: lines of bulk-export files.
* ``fhir_bundles`` – ``file_name, body``: whole JSON documents.
* ``export_manifest`` – ``export_id, fetched_at, body``: bulk-export manifests.
* ``concept``, ``concept_relationship``, ``concept_ancestor``, ``vocabulary``:
  the typed vocabulary.
* ``vocab_tsv`` – ``file_name, line_no, line``: a tab-separated vocabulary top-up.

A missing table fails the job: with an empty vocabulary in its place, every
code would silently map to concept 0.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmflow import schemas
from cdmflow.plans.stage import StageStore, fingerprint
from cdmflow.sources import raw

INPUT_TABLES = [
    "fhir_ndjson", "fhir_bundles", "export_manifest", "concept", "concept_relationship",
    "concept_ancestor", "vocabulary", "vocab_tsv",
]


class Inputs:
    """Lazy access to the input tables of one folder; the vocabulary may come from another."""

    def __init__(self, spark: SparkSession, folder: str, vocabulary_dir: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.vocabulary_dir = (vocabulary_dir or folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.vocabulary_dir if name in schemas.VOCABULARY else self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def ndjson(self) -> DataFrame:
        return self.table("fhir_ndjson")

    @property
    def bundles(self) -> DataFrame:
        return self.table("fhir_bundles")

    @property
    def concept(self) -> DataFrame:
        return self.table("concept")

    @property
    def concept_relationship(self) -> DataFrame:
        return self.table("concept_relationship")

    @property
    def concept_ancestor(self) -> DataFrame:
        return self.table("concept_ancestor")

    @property
    def vocabulary(self) -> DataFrame:
        return self.table("vocabulary")

    @cached_property
    def stages(self) -> StageStore:
        """Stage store keyed by a fingerprint of this folder's input files."""
        return StageStore(self.spark, fingerprint(self.spark, [self.path(n) for n in INPUT_TABLES]))

    @property
    def raw_corpus(self) -> DataFrame:
        """The corpus as a lazy plan over the raw text (parses on every use)."""
        return raw.corpus(self.spark, self.ndjson, self.bundles)

    @cached_property
    def parsed(self) -> DataFrame:
        """Parsed input and quarantine, staged once and clustered by resource type.

        Jobs that read one type (``where resource_type = 'Encounter'``) push
        that filter into the Parquet scan and skip other types' row groups.
        """
        built = raw.parsed_inputs(self.spark, self.ndjson, self.bundles)
        return self.stages.get("parsed", lambda: built, cluster_by=["resource_type"], schema=built.schema)

    @property
    def corpus(self) -> DataFrame:
        """Readable resources of both input shapes (``raw.CORPUS_COLUMNS``)."""
        return self.parsed.where(F.col("status") == "resource").select(*raw.CORPUS_COLUMNS)

    @property
    def quarantine(self) -> DataFrame:
        """Unreadable input: ``file_name, line_no, reason``."""
        return self.parsed.where(F.col("status") != "resource").select("file_name", "line_no", F.col("status").alias("reason"))

    def keep_rejects(self, reason: str) -> DataFrame:
        """Write the unreadable input with this reason to a rejects table, once for the same input."""
        return self.stages.get(f"rejects-{reason}", lambda: self.quarantine.where(F.col("reason") == reason))


def publish_vocabulary(inputs: "Inputs", tables: dict[str, DataFrame] | None = None) -> list[str]:
    """Register the vocabulary tables (and optionally CDM tables) as temporary views.

    Analysts can then query research tables and vocabulary side by side with
    ``spark.sql``; the views read the input files, nothing is copied.
    Returns the view names.
    """
    names = []
    for name in schemas.VOCABULARY:
        inputs.table(name).createOrReplaceTempView(name)
        names.append(name)
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return names
