"""Column helpers for JSON text parsed into Spark's VARIANT type."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# schema_of_variant names of JSON numbers (integers and decimals alike).
NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def json_type(v: Column) -> Column:
    """JSON type family of a variant value: string, number, boolean, object or array.

    NULL for SQL NULL and for JSON null.
    """
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s.isin(*NUMBER_TYPES) | s.startswith("DECIMAL"), "number")
    )


def json_number(doc: Column, path: str) -> Column:
    """The value at ``path`` as double when it is a JSON number, else NULL."""
    v = F.try_variant_get(doc, path, "variant")
    return F.when(json_type(v) == "number", F.try_variant_get(v, "$", "double"))


def has_key(doc: Column, path: str) -> Column:
    """True when ``path`` exists in the document (its value may be JSON null)."""
    return F.try_variant_get(doc, path, "variant").isNotNull()


def is_json_object(text: Column, doc: Column) -> Column:
    """The text parsed and its top level is an object."""
    return doc.isNotNull() & text.rlike(r"^\s*\{")


def parse_document(text: Column) -> Column:
    """The text as one JSON document, else NULL; of a repeated key the last value counts.

    The parser stops at the end of the first document, so the text is read as the
    first of two list items, before its own checksum. A text that closes the list
    early, to hide what follows, or that holds further items is not followed by
    that checksum.

    Repeated keys need ``spark.sql.variant.allowDuplicateKeys``, which this
    switches on for the session.
    """
    SparkSession.getActiveSession().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = F.md5(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), checksum, F.lit('"]')))

    def document(read: Column) -> Column:
        whole = F.try_variant_get(read["listed"], "$[1]", "string") == read["checksum"]
        return F.when(whole, F.try_variant_get(read["listed"], "$[0]", "variant"))

    # The lambda's argument is worked out once, however often the lambda names it.
    return F.transform(F.array(F.struct(listed.alias("listed"), checksum.alias("checksum"))), document)[0]
