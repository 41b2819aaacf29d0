"""Lenient JSON coercion as column expressions over ``VARIANT`` values.

Feed payloads are schemaless and often dirty: numbers arrive as strings, decimals
where integers are expected, ``null`` or whole objects where a scalar belongs.
These helpers read one value at a dotted path of a parsed payload and coerce it
the way the ingest rules require, never producing NULL:

=====================  ====================  ======================
JSON value at path     as INT / BIGINT       as text
=====================  ====================  ======================
``42``                 42                    ``42``
``67234.99``           67234 (toward zero)   ``67234.99``
``" 12 "``, ``"1.9"``  12, 1 (trimmed)       the string unchanged
``"abc"``              0                     ``abc``
``true`` / ``false``   1 / 0                 ``true`` / ``false``
``null``               0                     ``null``
object or array        0                     empty string
missing path           0                     empty string
out of range           0                     -
=====================  ====================  ======================

Everything is a native Spark expression (``try_variant_get`` and casts), so it
stays in the JVM and never goes through a Python UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def variant_path(dotted: str) -> str:
    """Turn a dotted payload path such as ``bitcoin.usd`` into a variant path."""
    if dotted in ("", "$"):
        return "$"
    parts = []
    for key in dotted.split("."):
        if _IDENT.match(key):
            parts.append("." + key)
        else:
            parts.append("['" + key.replace("'", "\\'") + "']")
    return "$" + "".join(parts)


_NUMBER = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|true|false)\s*$"


def json_value(variant: Column, path: str) -> Column:
    """The variant at ``path``; SQL NULL when the path is missing, variant null for JSON null."""
    return F.variant_get(variant, variant_path(path), "variant")


def _is_number(variant: Column, path: str) -> Column:
    """Whether the value reads as a decimal number or boolean; casts alone also take ``12d`` or ``0x1p4``."""
    return F.try_variant_get(variant, path, "string").rlike(_NUMBER)


def json_number(variant: Column, path: str, spark_type: str) -> Column:
    """Coerce the value at ``path`` to ``INT`` or ``BIGINT``; unusable values give 0.

    Integers and booleans convert directly; decimals, doubles and numeric strings
    go through a wide DECIMAL, which keeps every digit of long block heights, and
    are truncated toward zero; a value outside the target range gives 0 rather
    than wrapping.
    """
    p = variant_path(path)
    zero = F.lit(0).cast(spark_type)
    direct = F.try_variant_get(variant, p, spark_type)
    via_decimal = F.try_variant_get(variant, p, "decimal(38,18)").try_cast(spark_type)
    return F.when(_is_number(variant, p), F.coalesce(direct, via_decimal, zero)).otherwise(zero)


def json_int(variant: Column, path: str) -> Column:
    return json_number(variant, path, "int")


def json_long(variant: Column, path: str) -> Column:
    return json_number(variant, path, "bigint")


def json_double(variant: Column, path: str) -> Column:
    """Coerce to DOUBLE keeping fractions and large values; unusable values give 0.0."""
    d = F.try_variant_get(variant, variant_path(path), "double")
    finite = _is_number(variant, variant_path(path)) & d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    return F.when(finite, d).otherwise(F.lit(0.0))


def json_text(variant: Column, path: str) -> Column:
    """Coerce to text: strings as they are, scalars as JSON text, ``null`` as the word null,
    containers and missing paths as the empty string."""
    v = json_value(variant, path)
    kind = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(""))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(""))
        .otherwise(F.coalesce(F.try_variant_get(v, "$", "string"), F.lit("")))
    )
