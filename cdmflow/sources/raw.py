"""Read bulk-export NDJSON lines and whole JSON documents into resources.

Both readers take a DataFrame of raw text, so they work the same over
``spark.read.text`` of a folder (``lines_from_files`` / ``documents_from_files``)
or over tables that already hold the text.  Each resource is parsed once into
a VARIANT column ``resource``; malformed input is classified, never dropped
silently, and lands in the rejects frame.

Corpus columns: ``file_name, position, resource_type, resource_id, resource``.
``position`` is the 1-based line number for NDJSON and the 0-based entry
index for Bundles (0 for a bare document).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdmflow.functions import json as J
from cdmflow.session import shared_dir

CORPUS_COLUMNS = ["file_name", "position", "resource_type", "resource_id", "resource"]


def lines_from_files(spark: SparkSession, folder: str, pattern: str = "*.ndjson") -> DataFrame:
    """NDJSON files of a folder as ``file_name, line_no, line``.

    ``file_name`` is the path relative to ``folder``.  Files of any size are
    read in splits.  A first pass counts the lines of each split; a line's
    number is its place in the split plus the lines of the file's earlier
    splits.  A byte order mark at the start of a file is not part of its first
    line.
    """
    base = folder.rstrip("/") + "/"
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=pattern).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("path", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("path", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    rel = F.regexp_replace(F.col("path"), "^(file:(//)?)?" + _regex_escape(base), "")
    return lines.join(splits, ["path", "block"]).select(
        rel.alias("file_name"), (F.col("place") + F.col("shift")).alias("line_no"), F.regexp_replace("line", "\r$", "").alias("line")
    )


#: Files above this size are read in splits; smaller ones whole, by one task each.
LARGE_FILE = 256 << 20


def documents_from_files(spark: SparkSession, folder: str, large: int = LARGE_FILE) -> DataFrame:
    """Every file of a folder, recursively, as ``file_name, first_position, body``.

    A Bundle in a file of more than ``large`` bytes gives a Bundle for each of
    its entries, with the entry's index as ``first_position``, so a file of any
    size is read by many tasks. See ``split_bundles``.
    """
    size = F.col("_metadata.file_size")
    whole = spark.read.text(folder, wholetext=True, recursiveFileLookup=True).where(size <= large)
    docs = whole.select(F.col("_metadata.file_path").alias("path"), F.lit(0).alias("first_position"), F.col("value").alias("body"))
    pieces = spark.read.text(folder, lineSep="}", recursiveFileLookup=True).where(size > large).select(
        F.col("_metadata.file_path").alias("path"), size.alias("size"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("text"),
    )
    if not pieces.isEmpty():
        docs = docs.unionByName(split_bundles(pieces))
    rel = F.regexp_replace(F.col("path"), "^(file:(//)?)?" + _regex_escape(folder.rstrip("/") + "/"), "")
    return docs.select(rel.alias("file_name"), "first_position", "body")


def _add_sum_before(pieces: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier pieces of a file as ``name``, and write the result.

    Each split is summed on its own; only the totals of splits are put in the order of the whole file.
    """
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    totals = pieces.groupBy("path", "block").agg(F.sum(value).alias("total"))
    totals = totals.select("path", "block", F.coalesce(F.sum("total").over(before("path").orderBy("block")), F.lit(0)).alias("earlier"))
    within = F.coalesce(F.sum(value).over(before("path", "block").orderBy("place")), F.lit(0))
    summed = pieces.withColumn(name, within).join(totals, ["path", "block"]).withColumn(name, F.col(name) + F.col("earlier")).drop("earlier")
    folder = f"{shared_dir(pieces.sparkSession)}/cdmflow-runs/pieces-{uuid.uuid4().hex}"
    summed.write.parquet(folder)
    return pieces.sparkSession.read.schema(summed.schema).parquet(folder)


def _between_quotes(text: Column) -> Column:
    """A text cut at the quotation marks that delimit strings; masked escapes keep its length."""
    return F.split(F.regexp_replace(text, r"(?s)\\.", "__"), '"', -1)


def split_bundles(pieces: DataFrame) -> DataFrame:
    """Cut Bundles at their entries: ``path, first_position, body``, a Bundle of one entry each.

    ``pieces`` are the texts between the closing braces of a file (``path,
    size, block, place, text``), in order of split and place. The quotation
    marks before a piece tell whether it starts within a string, and the brackets
    outside strings how deep it lies. An item ends with a brace that leads back
    to a value of the document itself; the items of ``entry`` are the entries.

    An entry that isn't valid JSON gives a body that can't be parsed. A document
    that is cut off or isn't a Bundle gives one row without a body. Elements of
    ``entry`` that aren't objects are not counted.
    """
    pieces = _add_sum_before(pieces.withColumn("bytes", F.octet_length("text")), F.size(_between_quotes(F.col("text"))) - 1, "quotes")
    parts = _between_quotes(F.col("text"))
    outside = F.array_join(F.filter(parts, lambda _, i: (i + F.col("quotes")) % 2 == 0), " ")
    closes = (F.col("quotes") + F.size(parts)) % 2 == 1
    brackets = lambda kind: F.length("outside") - F.length(F.translate("outside", kind, ""))
    pieces = pieces.select("*", outside.alias("outside"), closes.alias("closes"))
    pieces = pieces.withColumn("change", brackets("{[") - brackets("}]") - F.col("closes").cast("int")).drop("outside", "quotes")
    pieces = _add_sum_before(pieces, F.col("change"), "depth")
    pieces = _add_sum_before(pieces, (F.col("closes") & (F.col("depth") + F.col("change") <= 2)).cast("int"), "item")

    heads = _heads(pieces)
    entry = heads.where("name = 'entry'").groupBy("path").agg(F.max_by(F.struct("item", "until", "cut"), "item").alias("head"))
    # Every piece was taken to have a brace behind it, which the last one of a file may lack.
    files = pieces.groupBy("path").agg((F.sum("change") == F.max("size") - F.sum(F.col("bytes") + 1)).alias("complete"))
    files = files.join(heads.groupBy("path").agg(F.max("is_bundle").alias("is_bundle")), "path").join(entry, "path", "left")
    readable = F.col("complete") & F.col("is_bundle")

    first, until = F.col("head.item"), F.coalesce("head.until", F.lit(1 << 62))
    entries = pieces.join(files.where(readable), "path").where((F.col("item") >= first) & (F.col("item") < until))
    in_order = F.array_sort(F.collect_list(F.struct("block", "place", "text")))
    entries = entries.groupBy("path", "head", "item").agg(F.array_join(F.transform(in_order, lambda p: p["text"]), "}").alias("text"))
    one = F.when(F.col("item") == first, F.substr("text", F.col("head.cut"))).otherwise(F.ltrim("text", F.lit(J.JSON_WS + ",")))
    bundle = F.concat(F.lit('{"resourceType":"Bundle","entry":['), one, F.lit("}]}"))
    entries = entries.select("path", (F.col("item") - first).cast("int").alias("first_position"), bundle.alias("body"))
    return entries.unionByName(files.where(~readable).select("path", F.lit(None).cast("int").alias("first_position"), F.lit(None).cast("string").alias("body")))


def _heads(pieces: DataFrame) -> DataFrame:
    """Items that hold the name of a value of the document itself: ``path, item, until, name, is_bundle, cut``.

    These start at the document's own level or leave an array for it. ``name`` is
    set if an array of objects follows, whose first one starts at ``cut``;
    the items before ``until`` belong to the same value.
    """
    starts = pieces.groupBy("path", "item").agg(F.min_by(F.struct("depth", "text"), F.struct("block", "place")).alias("start")).select("path", "item", "start.*")
    starts = starts.where((F.col("depth") <= 1) | F.ltrim("text", F.lit(J.JSON_WS)).startswith("]"))
    skipped = F.when(F.col("depth") == 0, F.instr("text", "{")).otherwise(0)
    starts = starts.withColumn("skipped", skipped).withColumn("parts", _between_quotes(F.substr("text", F.col("skipped") + 1)))
    opens = F.array_position(F.transform("parts", lambda p, i: (i % 2 == 0) & p.contains("{")), True).cast("int")
    starts = starts.withColumn("opens", opens)
    head = F.array_join(F.when(F.col("opens") > 0, F.slice("parts", 1, F.col("opens") - 1)).otherwise(F.col("parts")), '"')
    opening = F.get("parts", F.col("opens") - 1)
    return starts.select(
        "path", "item", F.lead("item").over(Window.partitionBy("path").orderBy("item")).alias("until"),
        F.when(opening.rlike(r"^\s*:\s*\[[^{\]]*\{"), F.get("parts", F.col("opens") - 2)).alias("name"),
        head.rlike(r'"resourceType"\s*:\s*"Bundle"').alias("is_bundle"),
        (F.col("skipped") + F.length(head) + 1 + F.instr(opening, "{")).alias("cut"),
    )


def _regex_escape(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in s)


def spread(df: DataFrame) -> DataFrame:
    """Give parsing at least one task per core.

    A large input already arrives in many splits and is left alone; a small
    file of one row group would otherwise be parsed by a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def classify_lines(lines: DataFrame, dealt_out: bool = False) -> DataFrame:
    """Tag each NDJSON line as ``blank``, ``malformed`` or ``resource``.

    Lines that are already ``dealt_out`` stay in their partitions.

    The parse sits in a generator: filters on its result can't be moved below
    it, where they would parse every line a second time.
    """
    parsed = (lines if dealt_out else spread(lines)).select("file_name", "line_no", "line", F.explode(F.array(J.parse_object(F.col("line")))).alias("resource"))
    status = (
        F.when(J.is_blank(F.col("line")), F.lit("blank"))
        .when(F.col("resource").isNull(), F.lit("malformed"))
        .otherwise(F.lit("resource"))
    )
    return parsed.withColumn("status", status)


def read_ndjson(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """One row per NDJSON line holding one JSON object.

    Columns: file_name, line_no, resource_type, resource_id, json (the line
    unchanged), resource (VARIANT).  Blank lines give nothing; malformed lines
    are left to ``ndjson_rejects``.
    """
    J.allow_repeated_keys(spark)
    ok = classify_lines(lines).where(F.col("status") == "resource")
    return ok.select(
        "file_name",
        "line_no",
        J.text(F.col("resource"), "$.resourceType").alias("resource_type"),
        J.text(F.col("resource"), "$.id").alias("resource_id"),
        F.col("line").alias("json"),
        "resource",
    )


def ndjson_rejects(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Malformed NDJSON lines: file_name, line_no, reason 'malformed_line'."""
    J.allow_repeated_keys(spark)
    bad = classify_lines(lines).where(F.col("status") == "malformed")
    return bad.select("file_name", F.col("line_no").cast("long"), F.lit("malformed_line").alias("reason"))


def _json_files(files: DataFrame) -> DataFrame:
    """Files ending in .json, hidden names included; others are ignored."""
    return files.where(F.col("file_name").endswith(".json"))


# A VARIANT holds at most 128 MiB, which a document of many short values can fill with half as much text.
# So a Bundle that can't be parsed whole is parsed entry by entry.
LARGE_BUNDLE = "v struct<resourceType string, entry array<struct<resource string>>>, whole boolean"


def split_entries(body: Column) -> Column:
    """The entries of a Bundle as text, without parsing what is in them; null if it isn't one.

    A mark after the text is read only if the text is one complete value.
    """
    read = F.from_json(F.concat(F.lit('{"v":'), body, F.lit(',"whole":true}')), LARGE_BUNDLE, {"allowSingleQuotes": "false"})
    return F.when(read["whole"] & (read["v"]["resourceType"] == "Bundle"), F.coalesce(read["v"]["entry"]["resource"], F.array().cast("array<string>")))


def classify_documents(files: DataFrame) -> DataFrame:
    """Every resource of each .json file, and a row for whatever can't be read, from one parse of the file.

    Columns: file_name, position, status, resource (VARIANT).  A Bundle gives
    one row per ``entry`` element holding an object under ``resource``
    (position = entry index); entries without one give nothing.  Any other
    document gives one row at position 0.  ``status`` is ``resource``,
    ``malformed_file`` for a body that isn't valid JSON, or
    ``resource_too_large``, once for each resource too large to parse on its own.
    Entries are counted from ``first_position`` if ``files`` has that column.
    """
    J.allow_repeated_keys(files.sparkSession)
    # As for lines, the generator keeps later filters from repeating the parse.
    first = F.col("first_position") if "first_position" in files.columns else F.lit(0)
    docs = spread(_json_files(files)).select("file_name", first.alias("first"), "body", F.explode(F.array(J.parse_document(F.col("body")))).alias("doc"))
    doc = F.col("doc")
    docs = docs.select("file_name", "first", "doc", F.when(doc.isNull(), split_entries(F.col("body"))).alias("entries"))

    def item(position: Column, resource: Column, status: Column = F.lit("resource")) -> Column:
        return F.struct(position.cast("int").alias("position"), status.alias("status"), resource.alias("resource"))

    def text_item(read: Column, position: Column) -> Column:
        # The whole text is valid, so an object that can't be parsed is too large.
        too_large = read["resource"].isNull() & F.ltrim(read["text"]).startswith("{")
        return item(position, read["resource"], F.when(too_large, F.lit("resource_too_large")).otherwise(F.lit("resource")))

    def with_resource(entries: Column) -> Column:
        # Entries are chosen before they become rows: a filter on rows would carry the whole document along with each entry.
        return F.filter(entries, lambda e: (e["status"] != "resource") | J.is_object(e["resource"]))

    read_entries = F.transform("entries", lambda e: F.struct(e.alias("text"), J.parse_object(e).alias("resource")))

    items = (
        F.when(F.col("entries").isNotNull(), with_resource(F.transform(read_entries, text_item)))
        .when(doc.isNull(), F.array(item(F.lit(None), doc, F.lit("malformed_file"))))
        .when(J.text(doc, "$.resourceType") == "Bundle", with_resource(F.transform(J.array(doc, "$.entry"), lambda e, i: item(i, J.field(e, "$.resource")))))
        .otherwise(F.array(item(F.lit(0), doc)))
    )
    rows = docs.select("file_name", "first", F.explode(items).alias("item")).select("file_name", "first", "item.*")
    return rows.withColumn("position", F.col("position") + F.col("first")).drop("first")


def read_bundles(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Resources of whole JSON documents: file_name, position, resource_type, resource_id, resource (VARIANT)."""
    return _with_identity(classify_documents(files).where(F.col("status") == "resource"))


def bundle_rejects(spark: SparkSession, files: DataFrame) -> DataFrame:
    """What can't be read in .json files: file_name, line_no null, reason."""
    bad = classify_documents(files).where(F.col("status") != "resource")
    return bad.select("file_name", F.lit(None).cast("long").alias("line_no"), F.col("status").alias("reason"))


PARSED_COLUMNS = ["file_name", "position", "line_no", "status", "resource_type", "resource_id", "resource"]


def parsed_inputs(spark: SparkSession, lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every non-blank input line and every .json document, parsed once.

    ``status`` is ``resource`` for a readable resource, ``malformed_line`` or
    ``malformed_file`` for quarantined input (``resource`` null).  The corpus
    and the quarantine are both filters of this one frame.
    """
    J.allow_repeated_keys(spark)
    nd = classify_lines(lines).where(F.col("status") != "blank").select(
        "file_name",
        F.col("line_no").cast("int").alias("position"),
        F.col("line_no").cast("long").alias("line_no"),
        F.when(F.col("status") == "resource", F.lit("resource")).otherwise(F.lit("malformed_line")).alias("status"),
        J.text(F.col("resource"), "$.resourceType").alias("resource_type"),
        J.text(F.col("resource"), "$.id").alias("resource_id"),
        "resource",
    )
    readable = F.col("status") == "resource"
    docs = classify_documents(files).select(
        "file_name", F.when(readable, F.col("position")).alias("position"), F.lit(None).cast("long").alias("line_no"), "status",
        J.text(F.col("resource"), "$.resourceType").alias("resource_type"),
        J.text(F.col("resource"), "$.id").alias("resource_id"),
        "resource",
    )
    return nd.unionByName(docs)


def corpus(spark: SparkSession, lines: DataFrame, files: DataFrame) -> DataFrame:
    """All resources of both input shapes, one schema: CORPUS_COLUMNS."""
    nd = read_ndjson(spark, lines).select(
        "file_name", F.col("line_no").cast("int").alias("position"), "resource_type", "resource_id", "resource"
    )
    return nd.unionByName(read_bundles(spark, files))


def rejected_inputs(spark: SparkSession, lines: DataFrame, files: DataFrame) -> DataFrame:
    """Quarantine of unreadable input from both shapes."""
    return ndjson_rejects(spark, lines).unionByName(bundle_rejects(spark, files))


def _with_identity(rows: DataFrame) -> DataFrame:
    return rows.select(
        "file_name",
        "position",
        J.text(F.col("resource"), "$.resourceType").alias("resource_type"),
        J.text(F.col("resource"), "$.id").alias("resource_id"),
        "resource",
    )


def select_resources(corpus_df: DataFrame, resource_type: str) -> DataFrame:
    """The corpus rows of one resource type (exact, case-sensitive).

    Over a staged corpus this filter reaches the Parquet scan, so only that
    type's row groups are read.
    """
    return corpus_df.where(F.col("resource_type") == resource_type)
