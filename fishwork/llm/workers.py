"""Memory of the executors' Python workers."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import SparkSession

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def release_memory() -> None:
    """Give memory that this process has freed back to the system.

    A Python worker serves one task after another, so what it keeps for later
    is missing elsewhere on its machine.
    """
    pa.default_memory_pool().release_unused()
    # Only some C libraries have this call.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def send_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send rows to the Python workers in batches of ``rows``, unless the session already names a size.

    Spark's default of 10,000 whole texts fills tens of MB several times over:
    in the executor, in the worker, and as the worker's own strings.
    """
    if spark.conf.get(_BATCH_ROWS, None) is None:
        spark.conf.set(_BATCH_ROWS, rows)
