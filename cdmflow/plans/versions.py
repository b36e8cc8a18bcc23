"""Output folders that readers see in whole versions.

A job writes all its files into a new version and publishes it last.
``current`` then names the newest published one, so a reader never sees half a
load, or two loads at once.  Earlier versions stay until somebody deletes them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import SparkSession

from cdmflow.plans.stage import _fs
from cdmflow.session import shared_dir

PUBLISHED = "_PUBLISHED"


def output_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder in the shared work folder for the output ``name`` of an input folder, the same for each run."""
    return f"{shared_dir(spark)}/cdmflow-output/{name}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:24]}"


def new_version(base: str) -> str:
    """A path below ``base`` for a version to be written."""
    return f"{base}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, version: str) -> None:
    """Let readers see a version whose files are all written."""
    mark, fs = _fs(spark, f"{version}/{PUBLISHED}")
    fs.create(mark).close()


def current(spark: SparkSession, base: str) -> str | None:
    """The newest published version below ``base``, or None before the first."""
    marks, fs = _fs(spark, f"{base}/*/{PUBLISHED}")
    names = [status.getPath().getParent().getName() for status in fs.globStatus(marks) or []]
    return f"{base}/{max(names)}" if names else None
