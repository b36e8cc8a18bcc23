"""Which fields raw records carry, at any depth."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Different counts, and characters of their texts, that a task holds before it passes them on.
HELD_COUNTS = 200_000
HELD_CHARACTERS = 1 << 25

COUNTS = "resource_type string, path string, text string, resources long, occurrences long, numbers long"


def _values(record: dict) -> Iterator[tuple[str, str | int | bool]]:
    """Every string, number and boolean of a record with its path; elements of a list share the list's path."""
    open_values = [("", record)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            open_values.extend((f"{path}.{name}" if path or value is not record else name, v) for name, v in value.items())
        elif isinstance(value, list):
            open_values.extend((path, v) for v in value)
        elif value is not None:
            yield path, value


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts: a row without text per type and path, and one for each of its texts."""
    paths: dict[tuple, list[int]] = {}
    texts: Counter = Counter()
    characters = 0

    def counted() -> pa.RecordBatch:
        rows = [(t, p, None, *n) for (t, p), n in paths.items()] + [(t, p, text, 0, n, 0) for (t, p, text), n in texts.items()]
        paths.clear()
        texts.clear()
        kinds = [pa.string()] * 3 + [pa.int64()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [c.split()[0] for c in COUNTS.split(", ")])

    for batch in batches:
        for rtype, record in zip(batch.column(0).to_pylist(), batch.column(1)):
            # Numbers are only counted, so they aren't converted.
            seen = set()
            for path, value in _values(json.loads(record.as_py(), parse_int=lambda _: 0, parse_float=lambda _: 0)):
                n = paths.setdefault((rtype, path), [0, 0, 0])
                n[0] += path not in seen
                n[1] += 1
                n[2] += type(value) is int
                seen.add(path)
                if isinstance(value, str):
                    texts[rtype, path, value] += 1
                    characters += len(value)
            if len(texts) + len(paths) >= HELD_COUNTS or characters >= HELD_CHARACTERS:
                yield counted()
                characters = 0
    if paths:
        yield counted()


def profile_source(corpus: DataFrame) -> DataFrame:
    """One row per resource type and path that holds a value in some record.

    A path is the field names from the top, joined by dots; all elements of a
    list share one. Values are strings, numbers and booleans. ``resources``
    counts the records with a value there, ``occurrences`` the values and
    ``numbers`` those that are numbers; ``distinct_texts`` counts the different
    strings, of which ``top_text`` is the most frequent (of equals, the least)
    with ``top_count`` occurrences.

    Tasks count the values of their own records first, so a text that most
    records share reaches the shuffle once per task.
    """
    records = corpus.select("resource_type", F.to_json("resource").alias("record"))
    counts = records.mapInArrow(_count, COUNTS)
    per_text = counts.groupBy("resource_type", "path", "text").agg(*[F.sum(c).alias(c) for c in ("resources", "occurrences", "numbers")])
    is_text = F.col("text").isNotNull()
    top = F.min(F.when(is_text, F.struct((-F.col("occurrences")).alias("n"), "text")))
    total = lambda c: F.sum(F.when(~is_text, F.col(c))).alias(c)
    profile = per_text.groupBy("resource_type", "path").agg(total("resources"), total("occurrences"), total("numbers"), F.count("text").alias("distinct_texts"), top.alias("top"))
    return profile.select("resource_type", "path", "resources", "occurrences", "numbers", "distinct_texts", F.col("top.text").alias("top_text"), F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_count"))
