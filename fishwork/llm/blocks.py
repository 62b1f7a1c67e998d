"""Comparing the rows that share a key, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meeting_blocks(rows: DataFrame, key: list[str], member: str, block: int, needs: F.Column | None = None) -> DataFrame:
    """``rows`` whose ``key`` occurs more than once, laid out so that every two of a key meet in a small group.

    The rows of a key are cut into blocks of about ``block`` rows, and each
    row is repeated once for every block of its key; ``low`` and ``high`` name
    the two blocks that meet, ``own`` the row's.  A key with few rows has one group.  Grouping
    by ``key``, ``low`` and ``high`` thus compares all pairs of a key without
    ever holding more than two blocks.  With ``needs``, keys are left out
    unless it is true for one of their rows.

    Keys are counted before their rows move, and only rows of shared keys are
    laid out, so a very common key is split over tasks like any other.  The
    two are merged: ``rows`` often come from a much smaller table, whose size
    Spark takes for theirs, and would else be sent whole to every executor.
    """
    needed = F.lit(True) if needs is None else F.max(needs)
    shared = rows.groupBy(*key).agg(F.count("*").alias("size"), needed.alias("needed")).where("size > 1 and needed")
    blocks = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64(member), blocks).cast("int")
    return (
        rows.join(shared.hint("merge"), key)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(*rows.columns, "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )


def grouped(rows: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` with equal keys side by side in one partition."""
    return rows.repartition(*key).sortWithinPartitions(*key)


def whole_groups(batches: Iterator[pd.DataFrame], key: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Frames of complete groups with each row's group number, from batches in which equal keys are side by side."""
    held = None
    for rows in batches:
        if held is not None:
            rows = pd.concat([held, rows], ignore_index=True)
        if not len(rows):
            continue
        keys = rows[key].to_numpy()
        group = np.concatenate(([0], np.cumsum((keys[1:] != keys[:-1]).any(axis=1))))
        # The last group may go on in the next batch.
        last = int(np.searchsorted(group, group[-1]))
        held = rows[last:]
        if last:
            yield rows[:last], group[:last]
    if held is not None and len(held):
        yield held, np.zeros(len(held), int)
