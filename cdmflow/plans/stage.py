"""Written intermediate tables in the shared work folder.

Stages cut lineage: a frame that many outputs share (the parsed corpus, the
routed facts) is computed once, written as Parquet under
``spark.checkpoint.dir`` and read back, so later jobs neither re-parse JSON
nor recompute shuffles, and a lost executor costs a re-read instead of a
re-run.  A stage is keyed by a fingerprint of its input files (names, sizes,
modification times) and of the library source, so a changed input or a
changed library gives a new stage and an unchanged one is reused.  Writes go to a temporary folder
that is renamed into place, so a half-written stage is never read.
"""

from __future__ import annotations

import hashlib
import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

import cdmflow
from cdmflow.session import shared_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def _code_hash() -> str:
    """Hash of this package's source, so a changed library never reads stages of an older one."""
    import pathlib

    h = hashlib.sha256(cdmflow.__version__.encode())
    root = pathlib.Path(cdmflow.__file__).parent
    for f in sorted(root.rglob("*.py")):
        h.update(str(f.relative_to(root)).encode())
        h.update(f.read_bytes())
    return h.hexdigest()


CODE_HASH = _code_hash()


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the library source and of the files under ``paths`` (names, sizes, mtimes)."""
    h = hashlib.sha256(CODE_HASH.encode())
    for path in sorted(paths):
        p, fs = _fs(spark, path)
        if not fs.exists(p):
            h.update(f"missing:{path}".encode())
            continue
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:24]


def scratch(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back: for steps inside an operator that are read more than once."""
    path = f"{shared_dir(df.sparkSession)}/cdmflow-scratch/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StageStore:
    """Named stages under ``<shared dir>/cdmflow-stages/<key>``."""

    def __init__(self, spark: SparkSession, key: str):
        self.spark = spark
        self.base = f"{shared_dir(spark)}/cdmflow-stages/{key}"

    def get(self, name: str, build: Callable[[], DataFrame], cluster_by: list[str] | None = None, schema=None) -> DataFrame:
        """The stage ``name``, built and written on first use.

        ``cluster_by`` sorts each task's rows by those columns before writing
        (no shuffle), so Parquet row-group statistics let a filtered read skip
        the other values; partitioning the folder by value instead would
        write one file per task and value.
        """
        path = f"{self.base}/{name}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            tmp = f"{self.base}/_tmp-{name}-{uuid.uuid4().hex}"
            df = build()
            if cluster_by:
                df = df.sortWithinPartitions(*cluster_by)
            df.write.mode("overwrite").parquet(tmp)
            src, fs = _fs(self.spark, tmp)
            dst, _ = _fs(self.spark, path)
            if not fs.exists(dst):
                fs.rename(src, dst)
            else:
                fs.delete(src, True)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
