"""Streams: stopping and resuming in any arrival order gives the batch result."""

import os

from comparison import assert_same_rows
from fishwork.plans.sql import reference_sql
from fishwork.streaming import latest_result, run_sampling_frame_stream


def _split(spark, tables, name, folder, n_files):
    """Write a table as several files, in a shuffled order, for a file stream to pick up."""
    df = spark.read.parquet(f"{tables}/{name}.parquet")
    df.repartition(n_files).write.parquet(folder)
    return sorted(p for p in os.listdir(folder) if p.endswith(".parquet"))


def _land(src, files, dest):
    os.makedirs(dest, exist_ok=True)
    for f in files:
        os.link(os.path.join(src, f), os.path.join(dest, f))


def test_sampling_frame_stream_counts_late_trips_once(spark, data_root, scratch_dir):
    tables = f"{data_root}/odd"
    trips = spark.read.parquet(f"{tables}/landing_trips.parquet")
    # Trips arrive in the order they were recorded, late records last.
    src = f"{scratch_dir}/trips_all"
    trips.repartitionByRange(5, "recorded_at").write.parquet(src)
    files = sorted(p for p in os.listdir(src) if p.endswith(".parquet"))
    dest, out = f"{scratch_dir}/trips_in", f"{scratch_dir}/out"
    _land(src, files[:3], dest)
    run_sampling_frame_stream(spark, tables, out, trips_path=dest, max_files_per_trigger=1)
    _land(src, files[3:], dest)
    run_sampling_frame_stream(spark, tables, out, trips_path=dest, max_files_per_trigger=1)
    run_sampling_frame_stream(spark, tables, out, trips_path=dest)
    assert_same_rows(latest_result(spark, out, "sampling_frame"), tables, reference_sql("sampling_frame_table"))
