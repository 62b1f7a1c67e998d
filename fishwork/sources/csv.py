"""Semicolon CSV in and out, the dialect of the work-plan files.

The dialect: ";" between fields, a decimal comma in numbers, a header row,
no row names, and ``NA`` for a missing value.  A report is one file named
``<yyyyMMdd_HHmmss>_<report>.csv``.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fishwork.functions.expressions import number_text
from fishwork.operators.relational import with_ordinal

# Text is written and read back exactly: Spark's writer would otherwise trim
# leading and trailing spaces, and padded keys must survive a round trip.
CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_semicolon_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a semicolon CSV: every field as text first, then numbers with a decimal comma."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = spark.read.options(**CSV_OPTIONS).schema(text_schema).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            cols.append(c)
        else:
            if isinstance(f.dataType, (T.DecimalType, T.DoubleType, T.FloatType)):
                c = F.translate(c, ",", ".")
            cols.append(F.trim(c).try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def _report_column(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.translate(number_text(c), ".", ",").alias(field.name)
    if isinstance(field.dataType, T.DecimalType):
        return F.translate(c.cast("string"), ".", ",").alias(field.name)
    return c


def report_name(name: str, at: float | None = None) -> str:
    """``<yyyyMMdd_HHmmss>_<name>.csv`` for the given (or current) time."""
    stamp = time.strftime("%Y%m%d_%H%M%S", time.localtime(at if at is not None else time.time()))
    return f"{stamp}_{name}.csv"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def write_report(df: DataFrame, directory: str, name: str, at: float | None = None, single_file: bool = True) -> str:
    """Write one report as ``<directory>/<yyyyMMdd_HHmmss>_<name>.csv`` and return its path.

    A report has a few rows per template stock, so by default it is written
    as a single part file into a scratch folder of its own beside the target,
    and that part file is then moved to the report name with the Hadoop file
    system of the target (local disk, HDFS or an object store).  Only the
    scratch folder made here is removed.  Row order is kept, so a sorted
    report stays sorted.  A result that grows with the data (an extract)
    takes ``single_file=False``: it is written in parallel as a folder of
    that name holding one part file per partition, in partition order.
    """
    spark = df.sparkSession
    target = f"{directory.rstrip('/')}/{report_name(name, at)}"
    out = df.select(*[_report_column(f) for f in df.schema.fields])
    if not single_file:
        out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(target)
        return target
    scratch = f"{directory.rstrip('/')}/_writing_{name}_{uuid.uuid4().hex}"
    # Neither the session's row limit per file nor anything else may split the report.
    out.coalesce(1).write.mode("errorifexists").options(**CSV_OPTIONS, maxRecordsPerFile=0).csv(scratch)
    fs, scratch_path = _hadoop_fs(spark, scratch)
    _, target_path = _hadoop_fs(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    parts = [st.getPath() for st in fs.listStatus(scratch_path) if st.getPath().getName().startswith("part-")]
    if len(parts) > 1:
        raise OSError(f"the report was written in {len(parts)} parts, left in {scratch}")
    if parts:
        if not fs.rename(parts[0], target_path):
            raise OSError(f"could not move the report to {target}")
    else:
        stream = fs.create(target_path, False)
        stream.write(bytearray((";".join(df.columns) + "\n").encode("utf-8")))
        stream.close()
    fs.delete(scratch_path, True)
    return target


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a report written by :func:`write_report`."""
    return read_semicolon_csv(spark, path, schema)


TEMPLATE_COLUMNS = ("region", "rfmo", "species", "area")


def read_stock_template(spark: SparkSession, path: str) -> DataFrame:
    """The stock template from its semicolon CSV file (Region;RFMO;Species;Area, with a header).

    Columns are taken by position and kept as text; ``template_row`` numbers
    the rows from 1 in file order, which Table 2.1 follows.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in TEMPLATE_COLUMNS])
    raw = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
    return with_ordinal(raw, "template_row").select("template_row", *TEMPLATE_COLUMNS)
