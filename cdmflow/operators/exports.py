"""Fold successive bulk exports into one current copy of every resource.

The table keeps the lines of all files with what identifies their resources.  A
file that arrives again replaces its earlier rows.  So exports can be folded in
one by one, in any order and repeatedly, and give the same table as all at once.

Texts are by far the largest part of an export.  Current copies are found by
what identifies the lines, and the few lines that share a resource are then
looked up among all, so texts are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmflow.functions import json as J
from cdmflow.plans import versions
from cdmflow.plans.stage import scratch
from cdmflow.sources.raw import classify_lines

FULL_INSTANT = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.(\d+))?(Z|[+-]\d\d:\d\d)$"
LINE_COLUMNS = ["file_name", "status", "resource_type", "resource_id", "line_no", "last_updated", "instant", "line", "copies"]


def instant(text: Column) -> Column:
    """Seconds since 1970 of a date-time with an offset, with its whole fraction; null for anything else."""
    part = lambda n: F.regexp_extract(text, FULL_INSTANT, n)
    seconds = F.unix_seconds(F.concat(part(1), part(3)).try_cast("timestamp"))
    fraction = F.concat(F.lit("0."), F.substring(part(2), 1, 18), F.lit("0"))
    return F.when(text.rlike(FULL_INSTANT), seconds.cast("decimal(20,0)") + fraction.try_cast("decimal(18,18)"))


def _newest() -> Column:
    """Sorts the current copy first: latest instant, then least file and line; no instant counts as oldest."""
    return F.struct(F.col("instant").isNull(), -F.col("instant"), "file_name", "line_no")


def identified_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``status`` and its resource's type, id and time of update (``LINE_COLUMNS``)."""
    J.allow_repeated_keys(lines.sparkSession)
    read = classify_lines(lines).select(
        "file_name", "line_no", "line", "status",
        J.text(F.col("resource"), "$.resourceType").alias("resource_type"),
        J.text(F.col("resource"), "$.id").alias("resource_id"),
        J.text(F.col("resource"), "$.meta.lastUpdated").alias("last_updated"),
        F.lit(1).cast("long").alias("copies"),
    )
    return read.withColumn("instant", instant(F.col("last_updated"))).select(*LINE_COLUMNS)


def shared_resources(lines: DataFrame) -> DataFrame:
    """The lines whose resource other lines hold too: ``line_id, all_copies``, which is null for all but the current copy.

    Lines without a type or id can't be matched and stay single.
    """
    own_line = F.when(F.col("resource_type").isNull() | F.col("resource_id").isNull(), F.col("line_no"))
    own_file = F.when(own_line.isNotNull(), F.col("file_name"))
    keys = ["resource_type", "resource_id", "own_file", "own_line"]
    places = lines.select("resource_type", "resource_id", own_file.alias("own_file"), own_line.alias("own_line"), "line_id", "copies", _newest().alias("age"))
    shared = places.groupBy(*keys).agg(F.min(F.struct("age", "line_id")).alias("first"), F.sum("copies").alias("all_copies"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = shared.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("first.line_id").alias("current"), "all_copies")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return places.join(shared, same).select("line_id", F.when(F.col("line_id") == F.col("current"), F.col("all_copies")).alias("all_copies"))


def current_copies(lines: DataFrame) -> DataFrame:
    """One row per resource over all files: its current copy, and in ``copies`` the number of its lines.

    ``lines`` is a written table in which ``line_id`` is unique.
    """
    shared = scratch(shared_resources(lines), "shared-resources").withColumnRenamed("line_id", "_id")
    current = lines.join(shared, F.col("line_id") == F.col("_id"), "left").where("_id is null or all_copies is not null")
    return current.select("file_name", "line_no", "resource_type", "resource_id", "last_updated", F.coalesce("all_copies", "copies").alias("copies"), "line")


def fold_exports(spark: SparkSession, base: str, lines: DataFrame) -> str:
    """Fold export lines (``file_name, line_no, line``) into the table at ``base``; returns its new version.

    The version holds ``fhir_ndjson.parquet``, the current resources as the
    loader reads them, and ``rejects``, the malformed lines.
    """
    held = identified_lines(lines)
    before = versions.current(spark, base)
    if before:
        held = scratch(held, "arrived-lines")
        arrived = scratch(held.select("file_name").distinct(), "arrived-files")
        held = spark.read.parquet(f"{before}/copies").select(*LINE_COLUMNS).join(arrived, "file_name", "left_anti").unionByName(held)
    version = versions.new_version(base)
    held = held.where("status <> 'blank'").withColumn("line_id", F.monotonically_increasing_id())
    held.write.parquet(f"{version}/copies")
    held = spark.read.schema(held.schema).parquet(f"{version}/copies")
    current_copies(held.where("status = 'resource'")).write.parquet(f"{version}/fhir_ndjson.parquet")
    rejects = held.where("status = 'malformed'").select("file_name", "line_no").distinct()
    rejects.withColumn("reason", F.lit("malformed_line")).write.parquet(f"{version}/rejects")
    versions.publish(spark, version)
    return version
