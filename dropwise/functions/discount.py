"""Parsing of lottery discount JSON into category, value and type.

A discount looks like ``{"discountInMinor":80,"type":"local"}``.  The
category is the first key other than ``type`` in text order, the value is
that key's value when it is a JSON number, and the type is the string value
of ``type``.  Text that is not a JSON object gives nulls.  Parsing uses
Spark's JSON and variant functions, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def discount_parts(c) -> tuple[Column, Column, Column]:
    """Return (category, value as decimal(18,4), type) expressions."""
    c = _col(c)
    keys = F.json_object_keys(c)
    category = F.try_element_at(F.filter(keys, lambda k: k != F.lit("type")), F.lit(1))
    fields = F.try_variant_get(F.try_parse_json(c), "$", "map<string,variant>")
    value_v = F.try_element_at(fields, category)
    type_v = F.try_element_at(fields, F.lit("type"))
    value = F.when(F.schema_of_variant(value_v).rlike(_NUMERIC_VARIANT),
                   F.try_variant_get(value_v, "$", "decimal(18,4)"))
    kind = F.when(F.schema_of_variant(type_v) == "STRING", F.try_variant_get(type_v, "$", "string"))
    is_object = keys.isNotNull() & fields.isNotNull()
    return (F.when(is_object, category), F.when(is_object, value), F.when(is_object, kind))
