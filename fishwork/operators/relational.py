"""Relational building blocks with the null rules the work plan needs.

Spreadsheet-style joins treat a missing value as equal to another missing
value, so the joins here use null-safe equality; Spark still plans them as
hash or sort-merge equi-joins.  None of these operators collects data on the
driver or forms all pairs of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def flag_exists(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    name: str,
    yes: str | None = "Y",
    no: str | None = "N",
    other_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Add column ``name``: ``yes`` when the row's key occurs in ``other``, else ``no``.

    ``other`` is reduced to its distinct keys first, so the join never
    multiplies rows of ``df``.  Keys compare null-safely.
    """
    other_keys = list(other_keys or keys)
    marker = "__present"
    renamed = [f"__k{i}" for i in range(len(keys))]
    right = (
        other.select(*[F.col(k).alias(r) for k, r in zip(other_keys, renamed)])
        .distinct()
        .withColumn(marker, F.lit(True))
    )
    cond = None
    for k, r in zip(keys, renamed):
        c = df[k].eqNullSafe(right[r])
        cond = c if cond is None else cond & c
    joined = df.join(right, cond, "left")
    flag = F.when(F.col(marker), F.lit(yes)).otherwise(F.lit(no))
    cols = [c for c in df.columns if c != name]
    out = joined.select(*[df[c] for c in cols], flag.alias(name))
    if name in df.columns:
        out = out.select(*df.columns)
    return out


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_flag: str = "in_left",
    right_flag: str = "in_right",
) -> DataFrame:
    """Full outer join on ``keys`` (null-safe) with a presence marker per side.

    Key columns take whichever side has them; the markers tell a row that is
    absent from one side apart from a row whose cells there are blank.
    """
    l_m, r_m = "__l_present", "__r_present"
    lk = left.withColumn(l_m, F.lit(True))
    rr = right.select(
        *[F.col(k).alias(f"__r_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    ).withColumn(r_m, F.lit(True))
    cond = None
    for k in keys:
        c = lk[k].eqNullSafe(rr[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = lk.join(rr, cond, "full")
    cols = []
    for c in left.columns:
        if c in keys:
            cols.append(F.when(F.col(l_m), lk[c]).otherwise(rr[f"__r_{c}"]).alias(c))
        else:
            cols.append(lk[c])
    cols += [rr[c] for c in right.columns if c not in keys]
    cols += [
        F.coalesce(F.col(l_m), F.lit(False)).alias(left_flag),
        F.coalesce(F.col(r_m), F.lit(False)).alias(right_flag),
    ]
    return joined.select(*cols)


def frequency(df: DataFrame, col: str, name: str = "n", per: Sequence[str] = ()) -> DataFrame:
    """One-way counts of the non-null values of ``col``, for each value of the ``per`` columns."""
    return df.where(F.col(col).isNotNull()).groupBy(*per, col).agg(F.count(F.lit(1)).alias(name))


def contingency_per(df: DataFrame, row: str, col: str, per: Sequence[str], name: str = "n") -> DataFrame:
    """:func:`contingency` for each value of the ``per`` columns, over the levels that occur there.

    A group's levels are laid out from two small arrays; pass columns with few levels a group.
    """
    pairs = df.where(F.col(row).isNotNull() & F.col(col).isNotNull()).groupBy(*per, row, col).agg(F.count(F.lit(1)).alias("__n"))
    levels = df.groupBy(*per).agg(F.collect_set(row).alias("__rows"), F.collect_set(col).alias("__cols"))
    grid = levels.select(*per, F.explode("__rows").alias(row), "__cols").select(*per, row, F.explode("__cols").alias(col))
    return grid.join(pairs, [*per, row, col], "left").select(
        *per, row, col, F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias(name)
    )


def contingency(df: DataFrame, row: str, col: str, name: str = "n") -> DataFrame:
    """Two-way counts over every pair of non-null levels, empty cells as 0.

    The levels of each column are its distinct non-null values over all rows
    (a row whose other column is null still contributes its level), as a
    cross-tabulation does.  Pair counts are aggregated in parallel, and the
    grid is laid out per row level, which stays distributed: only the set of
    ``col`` levels, one small array, reaches the tasks, through a scalar
    subquery.  Pass the column with fewer levels (a Y/N flag) as ``col``.
    """
    pairs = (
        df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
        .groupBy(row, col)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    col_levels = df.where(F.col(col).isNotNull()).agg(F.array_sort(F.collect_set(col))).scalar()
    grid = df.where(F.col(row).isNotNull()).select(row).distinct().select(row, F.explode(col_levels).alias(col))
    return grid.join(pairs, [row, col], "left").select(
        row, col, F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias(name)
    )


def count_distinct_with_null(col: str) -> Column:
    """Distinct values of ``col`` in a group, a null counting as one more value."""
    return F.count_distinct(F.col(col)) + F.max(F.when(F.col(col).isNull(), 1).otherwise(0))


_POSITION_BITS = 33


def with_ordinal(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Add ``name``, a consecutive ordinal in the current row order (file order right after a read).

    Computed in parallel: ``monotonically_increasing_id`` holds each row's
    partition in its upper bits and its position within the partition in the
    lower bits.  Each partition's offset is a running total over the
    per-partition row counts, one row per partition, broadcast back to the
    rows; no data moves to a single task.
    """
    tagged = df.withColumn("__id", F.monotonically_increasing_id())
    part = F.shiftright(F.col("__id"), _POSITION_BITS)
    position = F.col("__id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    # One row per input partition: a bounded side, safe to broadcast.
    joined = tagged.join(F.broadcast(offsets), part == offsets["__part"])
    ordinal = (F.col("__offset") + position + F.lit(start)).alias(name)
    return joined.select(*[tagged[c] for c in df.columns], ordinal)
