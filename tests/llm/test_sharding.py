"""Uniform shuffles into shards of exact sizes."""

from collections import Counter

import numpy as np
import pytest

from fishwork.llm.sharding import dealt, run_counts, shard_sizes, shuffle_into_shards


@pytest.mark.parametrize("rows, shards, run_rows", [(1, 3, 4), (100, 7, 8), (64, 4, 8), (1000, 16, 10)])
def test_lines_and_columns_of_the_matrix_add_up(rows, shards, run_rows):
    matrix = np.array([run_counts(run, rows, shards, 5, run_rows) for run in range(-(-rows // run_rows))])
    assert (matrix >= 0).all()
    assert matrix.sum(axis=0).tolist() == shard_sizes(rows, shards).tolist()
    assert matrix.sum(axis=1).tolist() == [min(run_rows, rows - at) for at in range(0, rows, run_rows)]


def test_counts_add_up_beyond_a_billion_rows():
    rows, run_rows = 6 * 10**9 + 5, 10**9
    matrix = np.array([run_counts(run, rows, 16, 5, run_rows) for run in range(7)])
    assert matrix.sum(axis=0).tolist() == shard_sizes(rows, 16).tolist()
    assert matrix.sum(axis=1).tolist() == [run_rows] * 6 + [5]


def test_every_pair_of_rows_meets_in_a_shard_as_often():
    shards = np.array([dealt(np.arange(8), 8, 2, seed, run_rows=3) for seed in range(4000)])
    same = (shards[:, :, None] == shards[:, None, :]).mean(axis=0)[np.triu_indices(8, 1)]
    # Of 7 others, 3 share a row's shard.
    assert same == pytest.approx(np.full(28, 3 / 7), abs=0.04)


def test_shuffled_table(spark):
    rows = spark.range(5003, numPartitions=7).selectExpr("id", "if(id % 3 = 0, null, 'same') as text", "'old' as shard")
    found = shuffle_into_shards(rows, shards=5, run_rows=100).collect()
    assert sorted(r.id for r in found) == list(range(5003))
    assert sorted((r.shard, r.slot) for r in found) == [(s, i) for s in range(5) for i in range(1001 - (s > 2))]
    # Neighbours don't stay together.
    place = {r.id: (r.shard, r.slot) for r in found}
    assert sum(place[i][0] == place[i + 1][0] and abs(place[i][1] - place[i + 1][1]) < 50 for i in range(5002)) < 200


def test_repeated_few_and_no_rows(spark):
    rows = spark.createDataFrame([(1,), (1,), (None,)], "id long")
    found = shuffle_into_shards(rows, shards=5).collect()
    assert Counter(r.id for r in found) == {1: 2, None: 1}
    assert sorted((r.shard, r.slot) for r in found) == [(0, 0), (1, 0), (2, 0)]
    assert shuffle_into_shards(rows.limit(0)).count() == 0
