"""cdmflow: turn FHIR R4 exchange data into OMOP CDM 5.4 research tables on Spark.

The package is a set of DataFrame-in, DataFrame-out operators:

* ``sources``   – read NDJSON lines, whole JSON documents and vocabulary releases.
* ``functions`` – Column helpers (JSON field access, reference keys, FHIR dates).
* ``operators`` – linking, vocabulary resolution, mappers, derived tables,
  quality checks, cohorts and analyses.
* ``plans``     – jobs that wire the operators over a folder of input tables.
* ``streaming`` – incremental ingestion of bulk-export NDJSON.
"""

__version__ = "0.1.0"
