"""Streaming jobs: sample counts and the sampling frame kept current as data arrives."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishwork.config import DEFAULT_PLAN, WorkPlan
from fishwork.functions.expressions import in_years, trip_rfmo, vessel_type_label
from fishwork.plans import observer
from fishwork.plans.estimates import measured_fish
from fishwork.session import run_dir
from fishwork.sources.schemas import SCHEMAS
from fishwork.sources.tables import Tables, table_path


def stream_source(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of table ``name``: a folder that files land in, or a single file.

    A single file is given to the file source as a one-file glob.
    """
    if os.path.isfile(path):
        head, tail = os.path.split(path)
        path = f"{head}/{tail[:-1]}[{tail[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(query_writer, checkpoint: str, once: bool):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if once:
        q.awaitTermination()
    return q


def _publish(result: DataFrame, output_dir: str, name: str, batch_id: int) -> None:
    """Write a result table as the version of its batch; a repeated batch replaces its own version only."""
    result.write.mode("overwrite").parquet(f"{output_dir}/{name}/batch_{batch_id:012d}")


def latest_result(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """The newest complete version of result table ``name`` (``sample_counts``, ``length_quantiles`` or ``sampling_frame``).

    Earlier versions stay, so those who read one while the next is written keep a whole table.
    """
    written = spark._jvm.org.apache.hadoop.fs.Path(f"{output_dir}/{name}/batch_*/_SUCCESS")
    found = written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(written)
    if not found:
        raise FileNotFoundError(f"no complete version of {name} in {output_dir}")
    return spark.read.parquet(max(f.getPath().getParent().toString() for f in found))


# --------------------------------------------------------------------------
# Sample counts
# --------------------------------------------------------------------------

PART_KEYS = ["source", "year", "ocean_code", "specie_name"]


def sample_count_parts(seine: DataFrame, longline: DataFrame, trips: DataFrame, plan: WorkPlan) -> DataFrame:
    """Per-row parts of both measurement streams, keyed by source, year, ocean and species."""
    seine_parts = observer.seine_row_parts(plan)
    ll_parts = observer.longline_row_parts(plan)
    s = (
        observer.seine_rows(seine, plan)
        .join(trips, "trip_id")
        .select(
            F.col("sample_kind").alias("source"),
            F.year("route_date").alias("year"),
            "ocean_code",
            F.col("species_name").alias("specie_name"),
            *[c.alias(n) for n, c in seine_parts.items()],
        )
    )
    catches = longline.where(in_years("hauling_end_at", plan.reference_years, kind="timestamp"))
    ll = (
        observer.profiled_catches(catches, plan)
        .join(trips, "trip_id")
        .select(
            F.lit("longline").alias("source"),
            F.year("setting_end_at").alias("year"),
            "ocean_code",
            F.col("species_name").alias("specie_name"),
            *[c.alias(n) for n, c in ll_parts.items()],
        )
    )
    return s.unionByName(ll).where(F.col("specie_name").isNotNull() & F.col("year").isNotNull())


def counts_from_parts(parts: DataFrame, plan: WorkPlan) -> DataFrame:
    """Sample counts from the aggregated parts: open variables per source, then the strict merge."""
    rows = observer.parts_to_rows(parts, PART_KEYS, zero_gate="source = 'longline'")
    return observer.merge_counts(rows.drop("source"), plan)


def run_sample_counts_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str,
    plan: WorkPlan = DEFAULT_PLAN,
    seine_path: str | None = None,
    longline_path: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
):
    """Start (or resume) the sample-count stream; :func:`latest_result` reads ``sample_counts`` from ``output_dir``.

    Returns the streaming query; with ``once`` it has already processed all
    available input and stopped.
    """
    t = Tables(spark, tables_dir)
    trips = observer.national_observer_trips(t["observer_trips"], t["observer_vessels"], plan).where(
        F.col("ocean_code").isNotNull()
    )
    seine = stream_source(spark, seine_path or table_path(tables_dir, "seine_lengths"), "seine_lengths", max_files_per_trigger)
    longline = stream_source(
        spark, longline_path or table_path(tables_dir, "longline_catches"), "longline_catches", max_files_per_trigger
    )
    state = sample_count_parts(seine, longline, trips, plan).groupBy(*PART_KEYS).agg(*observer.part_aggregates())

    def publish(batch: DataFrame, batch_id: int) -> None:
        _publish(counts_from_parts(batch, plan), output_dir, "sample_counts", batch_id)

    writer = state.writeStream.outputMode("complete").foreachBatch(publish)
    return _run(writer, f"{output_dir}/_checkpoint_sample_counts", once)


def sample_counts_stream(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Run the sample-count stream over the tables as they stand and return its result table."""
    out = run_dir(spark, "sample_counts_stream")
    run_sample_counts_stream(spark, tables_dir, out, plan)
    return latest_result(spark, out, "sample_counts")


# --------------------------------------------------------------------------
# Length quantiles
# --------------------------------------------------------------------------

QUANTILES = {"p05": 5, "p50": 50, "p95": 95}


def length_quantiles(counted: DataFrame, keys: list[str]) -> DataFrame:
    """Number of fish and exact length quantiles per ``keys``, from the fish of each whole ``length``."""
    in_order = F.array_sort(F.collect_list(F.struct("length", "fish")))
    groups = counted.groupBy(*keys).agg(F.sum("fish").alias("n_fish"), in_order.alias("lengths"))

    def quantile(percent: int) -> F.Column:
        # The first length that so many of the fish don't exceed.
        start = F.struct(F.lit(0).cast("long").alias("fish"), F.lit(None).cast("int").alias("length"))
        enough = F.col("n_fish") * percent

        def step(seen: F.Column, at: F.Column) -> F.Column:
            fish = seen.fish + at.fish
            reached = seen.length.isNull() & (fish * 100 >= enough)
            return F.struct(fish.alias("fish"), F.when(reached, at.length).otherwise(seen.length).alias("length"))

        return F.aggregate("lengths", start, step, lambda seen: seen.length).cast("double")

    return groups.select(*keys, "n_fish", *[quantile(percent).alias(name) for name, percent in QUANTILES.items()])


def run_length_quantiles_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str,
    plan: WorkPlan = DEFAULT_PLAN,
    seine_path: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
):
    """Start (or resume) the length stream; :func:`latest_result` reads ``length_quantiles`` from ``output_dir``.

    Lengths are whole centimetres, so the state counts the fish of each
    length: it stays small however many fish arrive, and the quantiles are exact.
    """
    t = Tables(spark, tables_dir)
    trips = observer.national_observer_trips(t["observer_trips"], t["observer_vessels"], plan).where(
        F.col("ocean_code").isNotNull()
    )
    seine = stream_source(spark, seine_path or table_path(tables_dir, "seine_lengths"), "seine_lengths", max_files_per_trigger)
    keys = ["sampling_year", "ocean_code", "specie_name"]
    state = measured_fish(seine, plan).join(trips, "trip_id").groupBy(*keys, "length").agg(F.sum("count").alias("fish"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _publish(length_quantiles(batch, keys), output_dir, "length_quantiles", batch_id)

    writer = state.writeStream.outputMode("complete").foreachBatch(publish)
    return _run(writer, f"{output_dir}/_checkpoint_length_quantiles", once)


def length_quantiles_stream(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Run the length stream over the tables as they stand and return its result table."""
    out = run_dir(spark, "length_quantiles_stream")
    run_length_quantiles_stream(spark, tables_dir, out, plan)
    return latest_result(spark, out, "length_quantiles")


# --------------------------------------------------------------------------
# Sampling frame (Table 2.5)
# --------------------------------------------------------------------------

def frame_trips(trips: DataFrame, vessels: DataFrame, plan: WorkPlan) -> DataFrame:
    """Landing trips of the frame: national vessels of types 1 and 2, reference years, with RFMO."""
    national = vessels.where(
        F.col("flag_country_code").isin(list(plan.countries))
        & F.col("simple_type_code").isin([k for k, _ in plan.vessel_type_labels])
    ).select("vessel_id", F.col("simple_type_code").alias("vessel_type_code"))
    return (
        trips.where(in_years("landing_date", plan.reference_years))
        .join(national, "vessel_id")
        .select(trip_rfmo("harbour_ocean_code", "harbour_name", plan).alias("rfmo"), "vessel_type_code")
    )


def run_sampling_frame_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str,
    plan: WorkPlan = DEFAULT_PLAN,
    trips_path: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
):
    """Start (or resume) the Table 2.5 stream; :func:`latest_result` reads ``sampling_frame`` from ``output_dir``."""
    t = Tables(spark, tables_dir)
    trips = stream_source(spark, trips_path or table_path(tables_dir, "landing_trips"), "landing_trips", max_files_per_trigger)
    state = frame_trips(trips, t["logbook_vessels"], plan).groupBy("rfmo", "vessel_type_code").agg(
        F.count(F.lit(1)).alias("n_trips")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        frame = batch.select(
            "rfmo",
            (F.col("n_trips") / F.lit(float(plan.n_years))).alias("avg_psu"),
            vessel_type_label("vessel_type_code", plan).alias("vessel_type"),
        )
        _publish(frame, output_dir, "sampling_frame", batch_id)

    writer = state.writeStream.outputMode("complete").foreachBatch(publish)
    return _run(writer, f"{output_dir}/_checkpoint_sampling_frame", once)


def sampling_frame_stream(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Run the Table 2.5 stream over the tables as they stand and return its result table."""
    out = run_dir(spark, "sampling_frame_stream")
    run_sampling_frame_stream(spark, tables_dir, out, plan)
    return latest_result(spark, out, "sampling_frame")
