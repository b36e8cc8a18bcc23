"""FHIR Reference -> bare target id.

Rules, in order: an absent, non-string or blank ``reference`` gives null;
``#fragment`` (contained resource) gives null; ``urn:uuid:`` and ``urn:oid:``
give their remainder; a version suffix from ``/_history/`` on is cut; an
absolute ``http(s)`` URL loses scheme and host; the last ``/`` segment is the
id, null when empty.  The key carries no resource type and keeps its case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cdmflow.functions import json as J


# The usual form, ``Patient/some-id``, in which no other rule can apply.
PLAIN_REFERENCE = r"^[A-Za-z]+/[A-Za-z0-9.-]+\z"


def key_of_text(raw_ref: Column) -> Column:
    """Target id of a reference string (null when absent or not a string).

    Pass a column reference (not a deep expression): the rule reads its input
    several times.  The usual form is told by one match; only other texts go
    through all rules.
    """
    s = F.nullif(J.strip(raw_ref), F.lit(""))
    is_urn = s.startswith("urn:uuid:") | s.startswith("urn:oid:")
    urn_rest = F.regexp_extract(s, r"^urn:(?:uuid|oid):(.*)$", 1)
    unversioned = F.substring_index(s, "/_history/", 1)
    path = F.regexp_replace(unversioned, r"^https?://[^/]*/?", "")
    last = F.substring_index(path, "/", -1)
    return (
        F.when(raw_ref.rlike(PLAIN_REFERENCE), F.substring_index(raw_ref, "/", -1))
        .when(s.isNull() | s.startswith("#"), F.lit(None).cast("string"))
        .when(is_urn, F.nullif(urn_rest, F.lit("")))
        .otherwise(F.nullif(last, F.lit("")))
    )


def reference_text(ref: Column) -> Column:
    """The ``reference`` string of a Reference object, null unless it is a string."""
    return J.text(ref, "$.reference")


def reference_key(ref: Column) -> Column:
    """Target id of a Reference object held as a VARIANT (for light use; see ``add_keys``)."""
    return key_of_text(reference_text(ref))


def add_keys(df, refs: dict) -> "DataFrame":
    """Add one key column per Reference expression, reading each reference once.

    The reference strings are projected first and the key rule then runs on
    those columns, which keeps the plan and the generated code small.
    """
    tmp = {k: f"_ref_{k}" for k in refs}
    staged = df.select("*", *[reference_text(v).alias(tmp[k]) for k, v in refs.items()])
    return staged.select(*df.columns, *[key_of_text(F.col(tmp[k])).alias(k) for k in refs])


def has_identifier(ref: Column) -> Column:
    """True when the Reference carries a non-empty ``identifier``."""
    js = F.to_json(J.field(ref, "$.identifier"))
    return F.coalesce(~js.isin("null", "{}", "[]", '""'), F.lit(False))


def identifier_only(ref: Column) -> Column:
    """A logical reference: an identifier but no resolvable key."""
    return has_identifier(ref) & reference_key(ref).isNull()
