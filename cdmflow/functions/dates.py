"""FHIR date handling.

Event dates are the first ten characters of the source value, so a local
date-time keeps its local day (no time-zone shift).  Partial dates
(``2015``, ``2015-03``) and impossible days (``2015-02-30``) give null
instead of an invented day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_date(s: Column) -> Column:
    """A ``yyyy-MM-dd`` string as a DATE, null unless it is a real day."""
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def fhir_date(s: Column) -> Column:
    """Local date of a FHIR date or date-time: its first ten characters."""
    return strict_date(F.substring(s, 1, 10))
