"""JSON access on Spark's VARIANT type.

Every resource is parsed once into a VARIANT; fields are then read with
``variant_get`` inside whole-stage code generation, with no Python in the
row path.  FHIR values keep their JSON type: ``text`` only returns a value
that is a JSON string, so a numeric ``id`` or ``reference`` reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# RFC 8259 insignificant white space.
JSON_WS = " \t\n\r"

# Follows a value that is parsed as exactly one; no input is expected to hold it.
END_MARK = "\u2403 end of value"

# White space as Python's str.strip() understands it: Unicode White_Space plus
# the four ASCII information separators.
STRIP_WS = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let the VARIANT parser accept repeated object keys; the last one wins."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _one_value(text: Column) -> Column:
    """Parse ``text`` as exactly one JSON value, else null.

    ``try_parse_json`` stops after the first value, so the text is put into an
    array in front of an end mark.  Trailing content then breaks the array
    syntax, closes the array before the mark, or makes it longer than two.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))

    def only_value(items: Column) -> Column:
        whole = (F.try_variant_get(items, "$[1]", "string") == END_MARK) & F.try_variant_get(items, "$[2]", "variant").isNull()
        return F.when(whole, F.try_variant_get(items, "$[0]", "variant"))

    # A name for the parsed array: an expression repeated within a condition would parse the text each time.
    return F.get(F.transform(F.array(wrapped), only_value), 0)


def parse_object(text: Column) -> Column:
    """VARIANT of a text that is exactly one JSON object, else null."""
    looks_like_object = F.ltrim(text, F.lit(JSON_WS)).startswith("{") & F.rtrim(text, F.lit(JSON_WS)).endswith("}")
    return F.when(looks_like_object, _one_value(text))


def parse_document(text: Column) -> Column:
    """VARIANT of a text that is exactly one JSON value of any kind, else null."""
    core = F.btrim(text, F.lit(JSON_WS))
    balanced = (
        (core.startswith("{") & core.endswith("}"))
        | (core.startswith("[") & core.endswith("]"))
        | ~(core.startswith("{") | core.startswith("["))
    )
    return F.when(balanced, _one_value(text))


def is_blank(text: Column) -> Column:
    """True when the text is empty after stripping white space."""
    return F.length(F.ltrim(text, F.lit(STRIP_WS))) == 0


def strip(text: Column) -> Column:
    """Strip leading and trailing white space (Python ``str.strip`` rules)."""
    return F.btrim(text, F.lit(STRIP_WS))


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b[0]``), null when absent."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """JSON kind of a VARIANT: OBJECT, ARRAY, STRING, BIGINT, ... or VOID."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def text(v: Column, path: str = "$") -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    sub = field(v, path)
    return F.when(F.schema_of_variant(sub) == "STRING", F.try_variant_get(sub, "$", "string"))


def number(v: Column, path: str) -> Column:
    """The value at ``path`` as a double when it is a JSON number, else null."""
    sub = field(v, path)
    numeric = F.schema_of_variant(sub).rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)")
    return F.when(numeric, F.try_variant_get(sub, "$", "double"))


def array(v: Column, path: str = "$") -> Column:
    """The value at ``path`` as an array of VARIANTs when it is a JSON array."""
    return F.try_variant_get(v, path, "array<variant>")


def is_object(v: Column) -> Column:
    """True when the VARIANT holds a JSON object; looks at its own fields only, not at what is in them."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def first_text(v: Column, path: str) -> Column:
    """Text at ``path`` inside the first element of the array at ``v``."""
    return text(F.get(v, 0), path)


def non_empty(c: Column) -> Column:
    """Null for empty strings, so that ``coalesce`` skips them."""
    return F.nullif(c, F.lit(""))


def first_present(*cols: Column) -> Column:
    """First value that is neither null nor the empty string."""
    return F.coalesce(*[non_empty(c) for c in cols])
