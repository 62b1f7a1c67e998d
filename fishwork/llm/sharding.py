"""Shuffling a corpus into shards of exact sizes.

The rows are numbered and cut into runs.  How many rows each run sends to each
shard is a matrix whose lines add up to the runs and whose columns add up to
the shards; drawn from the hypergeometric distribution, it is what a uniform
shuffle of all rows would give.  Each run shuffles its rows, deals them out
by its line of the matrix, and each shard shuffles what it receives.

No task needs the whole matrix.  The counts of all rows are split between two
halves of the runs, each half's between its own halves, and so on; every split
has its own random numbers, so a task finds the line of a run by itself, by
the few splits that lead there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fishwork.llm.storage import stored
from fishwork.operators.relational import with_ordinal

# Rows of a run, and about as many of a cell of a shard that one task shuffles.
_RUN_ROWS = 1 << 16
# numpy draws hypergeometric counts from fewer than a billion rows.
_EXACT_ROWS = 10**9


def shard_sizes(rows: int, shards: int) -> np.ndarray:
    """Rows of each shard, at most one apart."""
    return rows // shards + (np.arange(shards) < rows % shards)


def _split(counts: np.ndarray, rows: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``counts`` are among ``rows`` of them picked at random."""
    taken, total = np.zeros_like(counts), int(counts.sum())
    for i, count in enumerate(counts.tolist()):
        rest = total - count
        if total < _EXACT_ROWS:
            taken[i] = rng.hypergeometric(count, rest, rows) if count and rows else 0
        else:
            # Among so many rows, the normal distribution gives the same counts but for a few in the tails.
            share = count / total
            spread = np.sqrt(rows * share * (1 - share) * (total - rows) / (total - 1))
            taken[i] = min(max(round(rng.normal(rows * share, spread)), rows - rest, 0), count, rows)
        rows, total = rows - int(taken[i]), rest
    return taken


def run_counts(run: int, rows: int, shards: int, seed: int, run_rows: int = _RUN_ROWS) -> np.ndarray:
    """How many rows run number ``run`` sends to each shard."""
    first, last, counts = 0, -(-rows // run_rows), shard_sizes(rows, shards)
    while last - first > 1:
        middle = (first + last) // 2
        left = _split(counts, (middle - first) * run_rows, np.random.default_rng((seed, first, last)))
        if run < middle:
            last, counts = middle, left
        else:
            first, counts = middle, counts - left
    return counts


def dealt(numbers: np.ndarray, rows: int, shards: int, seed: int, run_rows: int = _RUN_ROWS) -> np.ndarray:
    """The shard of each of the row ``numbers``, out of ``rows``."""
    runs, places = np.divmod(numbers, run_rows)
    found = np.empty(len(numbers), np.int32)
    for run in np.unique(runs).tolist():
        order = np.repeat(np.arange(shards, dtype=np.int32), run_counts(run, rows, shards, seed, run_rows))
        np.random.default_rng((seed, run)).shuffle(order)
        mine = runs == run
        found[mine] = order[places[mine]]
    return found


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 1, run_rows: int = _RUN_ROWS) -> DataFrame:
    """``rows`` with the ``shard`` each goes to and its ``slot`` there, counted from 0 without gaps.

    Shards differ by one row at most.  Columns named ``shard`` and ``slot``
    are replaced; values play no part, so nulls, ties and repeated rows are
    rows like any other, and shards of a table with fewer rows than shards
    hold one row or none.  An empty table gives an empty result.

    The rows are written once, which fixes their numbers: a task that is run
    again deals its rows out as before.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    row = stored(rows.select(F.struct(*[F.col(c) for c in columns]).alias("row")), "numbered_rows")
    n = row.count()

    @F.pandas_udf("int")
    def shard(numbers: pd.Series) -> pd.Series:
        return pd.Series(dealt(numbers.to_numpy(), n, shards, seed, run_rows))

    key = F.xxhash64(F.lit(seed), "number")
    cells = max(1, n // shards // run_rows)
    sent = with_ordinal(row, "number", start=0).select("row", "number", shard("number").alias("shard"), F.pmod(key, F.lit(cells)).alias("cell"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sent.groupBy("shard", "cell").count().select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy(key, "number"))
    slots = sent.withColumn("place", place).join(firsts, ["shard", "cell"])
    return slots.select(*[F.col("row")[c].alias(c) for c in columns], "shard", (F.col("first") + F.col("place") - 1).alias("slot"))
