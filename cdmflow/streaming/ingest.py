"""Stream bulk-export NDJSON lines into a resources table and a quarantine.

``readStream`` watches a folder of line tables (Parquet with ``file_name,
line_no, line``); each micro-batch is classified with the batch readers'
rules and written by ``foreachBatch`` into a folder per batch id, replaced on
replay.  Structured Streaming's checkpoint records which files each batch
consumed, so a restart after a stop resumes where it left off, and a
replayed batch overwrites its own folder instead of appending twice.
Running counts per resource type are then an aggregate over the two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmflow.functions import json as J
from cdmflow.sources.raw import classify_lines

LINE_SCHEMA = "file_name string, line_no long, line string"


#: Bytes of text that one task parses and keeps.
TASK_TEXT = 64 << 20


def dealt_out(batch: DataFrame, task_text: int = TASK_TEXT) -> DataFrame:
    """Deal out a batch so that tasks hold about ``task_text`` bytes of lines each, however large its files are."""
    size = batch.agg(F.sum(F.octet_length("line"))).first()[0] or 0
    return batch.repartition(max(batch.sparkSession.sparkContext.defaultParallelism, -(-size // task_text)))


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Kept while both tables are written, so that each line is parsed once.
        lines = classify_lines(dealt_out(batch), dealt_out=True).where(F.col("status") != "blank").select(
            "file_name", "line_no", "status",
            J.text(F.col("resource"), "$.resourceType").alias("resource_type"),
            J.text(F.col("resource"), "$.id").alias("resource_id"),
            F.col("line").alias("json"),
        ).persist()
        resources = lines.where(F.col("status") == "resource").drop("status")
        quarantined = lines.where(F.col("status") == "malformed").select("file_name", "line_no", F.lit("malformed_line").alias("reason"))
        resources.write.mode("overwrite").parquet(f"{out_dir}/resources/batch_id={batch_id}")
        quarantined.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        lines.unpersist()

    return write


def ingest(spark: SparkSession, source: str, out_dir: str, files_per_batch: int = 1000, pattern: str = "*.parquet") -> None:
    """Process every file under the ``source`` folder matching ``pattern`` and stop.

    A restart with the same ``out_dir`` resumes from its checkpoint. A batch takes
    up to ``files_per_batch`` new files, all at once.
    """
    J.allow_repeated_keys(spark)
    stream = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", pattern)
        .parquet(source)
    )
    query = (
        stream.writeStream.foreachBatch(_write_batch(out_dir))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def running_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines, distinct ids and quarantined lines per resource type so far."""
    res = spark.read.schema("file_name string, line_no long, resource_type string, resource_id string, batch_id long").parquet(
        f"{out_dir}/resources"
    )
    bad = spark.read.schema("file_name string, line_no long, reason string, batch_id long").parquet(f"{out_dir}/quarantine")
    per_type = res.groupBy("resource_type").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("resource_id").alias("distinct_ids")
    ).select("resource_type", F.col("lines").cast("long"), F.col("distinct_ids").cast("long"), F.lit(0).cast("long").alias("quarantined"))
    malformed = bad.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("<malformed>").alias("resource_type"), F.col("n").cast("long").alias("lines"),
        F.lit(0).cast("long").alias("distinct_ids"), F.col("n").cast("long").alias("quarantined"),
    )
    return per_type.unionByName(malformed)
