"""Input audits: resource census, and checks of bulk exports and paged searches for missing parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmflow.functions import json as J
from cdmflow.operators.linking import MAPPED_TYPES
from cdmflow.plans.stage import scratch

MANIFEST_SCHEMA = (
    "transactionTime string, request string, "
    "output array<struct<type: string, url: string, count: long>>, "
    "error array<struct<type: string, url: string>>"
)


def resource_census(corpus: DataFrame) -> DataFrame:
    """Resources per type across both input shapes, with ids, files and a mapped flag."""
    per = corpus.groupBy("resource_type").agg(
        F.count(F.lit(1)).alias("resources"),
        F.count_distinct("resource_id").alias("distinct_ids"),
        F.count_distinct("file_name").alias("files"),
    )
    mapped = F.coalesce(F.col("resource_type").isin(*MAPPED_TYPES), F.lit(False))
    return per.select(
        "resource_type", F.col("resources").cast("long"), F.col("distinct_ids").cast("long"),
        F.col("files").cast("long"), mapped.alias("mapped"),
    )


def _last_two(url):
    return F.concat_ws("/", F.substring_index(F.substring_index(url, "/", -2), "/", 1), F.substring_index(url, "/", -1))


def reconcile_export(manifests: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each manifest's stated counts with the non-blank lines received.

    Kinds: ``ok`` and ``mismatch`` per listed output file, ``error_file`` per
    listed error file, ``no_output`` for a manifest without outputs.  Files
    delivered but not listed are not reported.
    """
    m = manifests.select("export_id", F.from_json("body", MANIFEST_SCHEMA).alias("m"))
    outputs = m.select("export_id", F.explode("m.output").alias("o")).select(
        "export_id", _last_two(F.col("o.url")).alias("file"), F.col("o.type").alias("resource_type"),
        F.col("o.count").alias("stated"),
    )
    received = lines.where(~J.is_blank(F.col("line"))).groupBy(F.col("file_name").alias("file")).agg(
        F.count(F.lit(1)).alias("received")
    )
    out = outputs.join(received, "file", "left").select(
        "export_id",
        F.when(F.col("stated").isNotNull() & (F.col("stated") != F.coalesce("received", F.lit(0))), F.lit("mismatch"))
        .otherwise(F.lit("ok")).alias("kind"),
        "file", "resource_type", F.col("stated").cast("long"),
        F.coalesce("received", F.lit(0)).cast("long").alias("received"),
    )
    errors = m.select("export_id", F.explode("m.error").alias("e")).select(
        "export_id", F.lit("error_file").alias("kind"), _last_two(F.col("e.url")).alias("file"),
        F.col("e.type").alias("resource_type"), F.lit(None).cast("long").alias("stated"), F.lit(None).cast("long").alias("received"),
    )
    empty = m.where(F.coalesce(F.array_size("m.output"), F.lit(0)) == 0).select(
        "export_id", F.lit("no_output").alias("kind"), F.lit(None).cast("string").alias("file"),
        F.lit(None).cast("string").alias("resource_type"), F.lit(None).cast("long").alias("stated"),
        F.lit(None).cast("long").alias("received"),
    )
    return out.unionByName(errors).unionByName(empty)


def reached_pages(pages: DataFrame) -> DataFrame:
    """Pages that one gets to from a first page (with a ``total``) by following the links, as ``url, first``.

    Each page learns which page names it, then which one names that, and so on:
    every round doubles the distance, so a search of a million pages takes
    twenty.  Pages in a circle are never reached.
    """
    links = pages.where("next_url is not null").select(F.col("next_url").alias("of"), F.col("url").alias("back")).dropDuplicates(["of"])
    ends = pages.select("url", F.col("total").isNotNull().alias("is_first")).join(links, F.col("url") == F.col("of"), "left").drop("of")
    ends = scratch(ends.select("url", F.when(F.col("is_first"), F.col("url")).alias("first"), F.when(~F.col("is_first"), F.col("back")).alias("back")), "pages")
    for _ in range(max(1, pages.count()).bit_length()):
        if ends.where("back is not null").isEmpty():
            break
        before = ends.select(F.col("url").alias("of"), F.col("first").alias("their_first"), F.col("back").alias("their_back"))
        further = ends.join(before, F.col("back") == F.col("of"), "left")
        ends = scratch(further.select("url", F.coalesce("first", "their_first").alias("first"), F.col("their_back").alias("back")), "pages")
    return ends.where("first is not null").select("url", "first")


def reconcile_searches(pages: DataFrame, search: list[str]) -> DataFrame:
    """Compare what the pages of each search hold with the total that the server stated.

    ``pages`` has the columns in ``search``, url, next_url (null on the last
    page), total (on the first page) and matches.  Returns stated, received (on
    pages that the links reach), missing_page (the number of the page at which
    the links end too early) and complete.
    """
    reached = pages.join(reached_pages(pages).withColumnRenamed("url", "at"), F.col("url") == F.col("at"), "left")
    found = F.col("first").isNotNull()
    there = pages.select(F.col("url").alias("target"))
    reached = reached.join(there.distinct(), F.col("next_url") == F.col("target"), "left")
    lost = found & F.col("next_url").isNotNull() & F.col("target").isNull()
    sums = reached.groupBy(*search).agg(
        F.max("total").cast("long").alias("stated"), F.coalesce(F.sum(F.when(found, F.col("matches"))), F.lit(0)).cast("long").alias("received"),
        F.count_if(found).alias("n"), F.max(lost).alias("lost"),
    )
    missing = F.when(F.coalesce("lost", F.lit(False)), F.col("n") + 1).cast("int")
    return sums.select(*search, "stated", "received", missing.alias("missing_page"), F.coalesce(F.col("received") == F.col("stated"), F.lit(False)).alias("complete"))
