"""Loading the input tables with their declared schemas.

A table is one Parquet dataset (a file or a directory of part files) named
after the table, or a JDBC table.  Each load checks the stored schema against
the declared one and keeps only the declared columns, so a misspelt or
retyped column fails at the boundary instead of deep inside a report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fishwork.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or stores it with another type."""


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    """Types equal up to nullability, also inside arrays and structs."""
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return _same_type(a.elementType, b.elementType)
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        fa = {f.name: f.dataType for f in a.fields}
        return all(n in fa and _same_type(fa[n], f.dataType) for n, f in ((f.name, f) for f in b.fields))
    return a == b


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Raise :class:`SchemaMismatch` unless ``df`` has every declared column and type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif not _same_type(actual[f.name], f.dataType):
            problems.append(f"{f.name} is {actual[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: ``<name>.parquet`` if present, else ``<name>``."""
    candidate = f"{base.rstrip('/')}/{name}.parquet"
    if "://" in base or os.path.exists(candidate):
        return candidate
    return f"{base.rstrip('/')}/{name}"


def load_table(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table after checking its stored schema against the declared one."""
    return check_schema(spark.read.parquet(table_path(base, name)), schema or SCHEMAS[name], name)


def load_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table over JDBC, split on a numeric column when one is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return check_schema(reader.load(), SCHEMAS[name], name)


class Tables:
    """The input tables of one run, loaded once each from a directory."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.base, name)
        return self._cache[name]
