"""Vocabulary release files: tab-separated tables folded into the typed vocabulary.

A release folder holds ``CONCEPT.csv``, ``CONCEPT_RELATIONSHIP.csv`` and
friends: line 1 a tab-separated header, then one row per line, no quoting
(a double quote is literal text), empty field = null, dates ``yyyyMMdd``.
Files are matched by their upper-cased base name; other files are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdmflow import schemas

REQUIRED_FILES = ["CONCEPT", "CONCEPT_RELATIONSHIP"]


def lines_from_release(spark: SparkSession, folder: str) -> DataFrame:
    """A release folder's ``.csv`` files as ``file_name, line_no, line``."""
    from cdmflow.sources.raw import lines_from_files

    return lines_from_files(spark, folder, pattern="*.csv")


def _table_of(file_name):
    base = F.upper(F.regexp_replace(F.substring_index(file_name, "/", -1), r"\.[^.]*$", ""))
    return F.when(file_name.endswith(".csv"), F.lower(base))


def release_tables(lines: DataFrame, tables: dict[str, T.StructType] = schemas.VOCABULARY, blank_lines: bool = False) -> dict[str, DataFrame]:
    """Typed DataFrames of those of ``tables`` that the release has.

    With ``blank_lines`` an empty line is a row without values, so that rows can
    be checked against the files' line counts; else it is skipped.
    Header lines are tiny (one per file) and are read on the driver to learn
    each file's column order; the data lines stay distributed.
    """
    tagged = lines.withColumn("table_name", _table_of(F.col("file_name"))).where(
        F.col("table_name").isin(*tables)
    )
    headers = tagged.where(F.col("line_no") == 1).select("table_name", "file_name", "line").collect()
    found = {h["table_name"].upper() for h in headers}
    missing = [r for r in REQUIRED_FILES if r not in found]
    if missing:
        raise FileNotFoundError(f"vocabulary release lacks required file(s): {', '.join(missing)}")
    out: dict[str, DataFrame] = {}
    for h in headers:
        table = h["table_name"]
        names = [n.strip() for n in h["line"].split("\t")]
        rows = tagged.where((F.col("file_name") == h["file_name"]) & (F.col("line_no") > 1) & (F.lit(blank_lines) | (F.col("line") != "")))
        fields = F.split(F.col("line"), "\t", -1)
        cols = []
        for f in tables[table].fields:
            if f.name in names:
                raw = F.nullif(F.get(fields, names.index(f.name)), F.lit(""))
            else:
                raw = F.lit(None).cast("string")
            if isinstance(f.dataType, T.DateType):
                val = F.to_date(raw, "yyyyMMdd")
            else:
                val = raw.cast(f.dataType)
            cols.append(val.alias(f.name))
        typed = rows.select(*cols)
        out[table] = typed if table not in out else out[table].unionByName(typed)
    return out


def require_text_codes(concept: DataFrame) -> None:
    """Fail if codes are not text: as numbers, they have lost their leading zeros."""
    if concept.schema["concept_code"].dataType != T.StringType():
        raise TypeError("concept_code must be text")


def merge_vocabulary(existing: dict[str, DataFrame], release: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Insert-only top-up: rows whose key already exists are skipped.

    Returns ``(merged, added)`` per table; ``merged`` has all existing tables,
    ``added`` those of the release.  Existing rows are never changed; repeats
    inside the release are all inserted; merging the same release again adds
    nothing.
    """
    require_text_codes(existing["concept"])
    merged, added = dict(existing), {}
    for table, new_rows in release.items():
        keys = schemas.VOCABULARY_KEYS[table]
        target = existing[table]
        fresh = new_rows.join(target.select(*keys).distinct(), keys, "left_anti")
        added[table] = fresh
        merged[table] = target.unionByName(fresh.select(*target.columns))
    return merged, added
