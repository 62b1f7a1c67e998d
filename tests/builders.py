"""Small input tables built inside tests, with the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fishwork.sources.schemas import SCHEMAS


def _convert(value, dtype):
    name = dtype.typeName()
    if value is None:
        return None
    if name == "decimal":
        return Decimal(str(value))
    if name == "date" and isinstance(value, str):
        return dt.date.fromisoformat(value)
    if name == "timestamp_ntz" and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    if name == "array":
        return [_convert_struct(v, dtype.elementType) for v in value]
    return value


def _convert_struct(value, dtype):
    if isinstance(value, dict):
        return tuple(_convert(value.get(f.name), f.dataType) for f in dtype.fields)
    return value


def table(spark, name: str, rows: list[dict]):
    """A DataFrame of table ``name``; columns missing from a row are null."""
    schema = SCHEMAS[name]
    data = [tuple(_convert(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
