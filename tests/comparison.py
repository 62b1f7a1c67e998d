"""Compare a Spark result with the rows DuckDB returns for the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "catch_statistics", "stock_template", "logbook_vessels", "landing_trips", "landing_lots",
    "port_lengths", "observer_vessels", "observer_trips", "seine_lengths", "longline_catches",
    "workplan_stocks", "workplan_variables",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v else "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, tables_dir: str, sql: str, check_order: bool = False) -> int:
    cols, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    actual = [tuple(r) for r in spark_df.collect()]
    a, e = normalise(actual), normalise(expected)
    if a != e:
        only_a = list((a - e).elements())[:5]
        only_e = list((e - a).elements())[:5]
        raise AssertionError(
            f"{len(actual)} vs {len(expected)} rows; only in Spark: {only_a}; only in reference: {only_e}"
        )
    if check_order:
        assert [tuple(_norm(v) for v in r) for r in actual] == [tuple(_norm(v) for v in r) for r in expected]
    return len(actual)
