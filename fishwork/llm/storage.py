"""Intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fishwork.session import run_dir

# Rows of a written table that a join may send whole to every executor.
_SENT_ROWS = 1 << 16


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table below the shared folder and read it back.

    Later steps then start from the written rows: they neither repeat the work
    nor depend on the disks of executors that may be lost.
    """
    path = f"{run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def to_join(table: DataFrame) -> DataFrame:
    """A written ``table``, to be merged rather than sent whole to every executor if it has many rows.

    Spark decides by the size of the files.  Those are compressed: numbers that
    repeat or follow each other take up many times as much memory on the
    driver, which gathers every table that is sent.
    """
    return table.hint("merge") if table.count() > _SENT_ROWS else table
