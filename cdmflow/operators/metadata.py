"""The one-row ``cdm_source`` metadata table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CDM_VERSION = "CDM v5.4"
CDM_VERSION_CONCEPT = 798878


def cdm_source(vocabulary: DataFrame, source_name: str, source_abbreviation: str, holder: str, as_of: dt.date) -> DataFrame:
    """Names, release dates, model version and the vocabulary release label.

    The release label is the greatest ``vocabulary_version`` of the
    vocabulary whose id is ``None`` (the CDM's own release row), else
    ``unknown``.
    """
    release = vocabulary.where(F.col("vocabulary_id") == "None").agg(
        F.coalesce(F.max("vocabulary_version"), F.lit("unknown")).alias("vocabulary_version")
    )
    return release.select(
        F.lit(source_name).alias("cdm_source_name"),
        F.lit(source_abbreviation).alias("cdm_source_abbreviation"),
        F.lit(holder).alias("cdm_holder"),
        F.lit(None).cast("string").alias("source_description"),
        F.lit(None).cast("string").alias("source_documentation_reference"),
        F.lit(None).cast("string").alias("cdm_etl_reference"),
        F.lit(as_of).alias("source_release_date"),
        F.lit(as_of).alias("cdm_release_date"),
        F.lit(CDM_VERSION).alias("cdm_version"),
        F.lit(CDM_VERSION_CONCEPT).cast("int").alias("cdm_version_concept_id"),
        "vocabulary_version",
    )
