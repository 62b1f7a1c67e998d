"""Structured Streaming versions of the sample counts, of Table 2.5 and of length quantiles.

Measurements and landing trips arrive as files; the trip and vessel tables
are read as static tables and joined to each micro-batch.  Each stream keeps
a stateful aggregate of re-aggregatable parts (sums, null counts, gates)
whose checkpoint lives in the shared folder, so a stopped query resumes
without losing or counting a row twice.  Every micro-batch writes a new
version of the result table from the complete aggregate, so it always equals
the batch report over everything that has arrived, whatever the arrival
order or batch sizes.  No watermark is set: trips recorded years after
landing still count.
"""

from fishwork.streaming.jobs import (
    latest_result,
    length_quantiles_stream,
    run_length_quantiles_stream,
    run_sample_counts_stream,
    run_sampling_frame_stream,
    sample_counts_stream,
    sampling_frame_stream,
)

__all__ = [
    "latest_result",
    "length_quantiles_stream",
    "run_length_quantiles_stream",
    "run_sample_counts_stream",
    "run_sampling_frame_stream",
    "sample_counts_stream",
    "sampling_frame_stream",
]
