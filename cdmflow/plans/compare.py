"""Compare a job's result with DuckDB reference SQL over the same input tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = [
    "fhir_ndjson", "fhir_bundles", "export_manifest", "concept", "concept_relationship", "concept_ancestor",
    "vocabulary", "vocab_tsv",
]


def duckdb_result(input_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{input_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return int(v) if v.is_integer() and abs(v) < 2**53 else round(v, 6)
    if hasattr(v, "isoformat"):
        text = str(v)[:19]
        return text[:10] if text.endswith(" 00:00:00") else text
    if isinstance(v, (bool,)):
        return bool(v)
    try:
        import numpy as np

        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    if isinstance(v, int):
        return v
    return str(v)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def compare(spark_df, expected: pd.DataFrame) -> tuple[bool, str]:
    """True when both hold the same multiset of rows over the job's columns."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    missing = [c for c in cols if c not in expected.columns]
    if missing:
        return False, f"reference lacks columns {missing}"
    a, b = rows_of(got, cols), rows_of(expected, cols)
    if a == b:
        return True, f"{len(a)} rows match"
    sa, sb = set(a), set(b)
    return False, f"spark {len(a)} rows, reference {len(b)}; only spark: {list(sa - sb)[:3]}; only reference: {list(sb - sa)[:3]}"
