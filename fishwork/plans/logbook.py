"""Logbook data: landings, port length samples and landing trips.

Landing trips and vessels are dimension tables; lots and length records are
the facts.  Facts that are only counted are reduced per trip before they meet
the trip table, so a trip carrying a large share of the records does not
become one oversized join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishwork.config import WorkPlan
from fishwork.functions.expressions import (
    finish_strict,
    in_years,
    null_count,
    ocean_rfmo,
    trip_rfmo,
    vessel_type_label,
)


def national_landing_trips(landing_trips: DataFrame, logbook_vessels: DataFrame, plan: WorkPlan, years=None) -> DataFrame:
    """Landing trips of the period whose vessel flies one of the plan's countries."""
    years = years or plan.reference_years
    vessels = logbook_vessels.where(F.col("flag_country_code").isin(list(plan.countries)))
    trips = landing_trips.where(in_years("landing_date", years))
    return trips.join(vessels.select("vessel_id", "simple_type_code", "simple_type_label", "vessel_name"), "vessel_id")


# --------------------------------------------------------------------------
# Landings
# --------------------------------------------------------------------------

def landings_detail(landing_lots, landing_trips, logbook_vessels, plan: WorkPlan) -> DataFrame:
    """Every national landing lot of the period, sorted by year, species code and name."""
    trips = national_landing_trips(landing_trips, logbook_vessels, plan).select(
        "trip_id", F.year("landing_date").alias("landing_year"),
        F.col("harbour_ocean_code").alias("ocean_code"), F.col("harbour_name").alias("label1"),
    )
    return (
        landing_lots.join(trips, "trip_id")
        .select(
            "lot_id", "landing_year", "ocean_code", "label1",
            F.col("species_code").alias("specie_code"), F.col("species_name").alias("specie_name"), "weight_t",
        )
        .orderBy("landing_year", "specie_code", "specie_name", "lot_id")
    )


# --------------------------------------------------------------------------
# Port length samples
# --------------------------------------------------------------------------

def _port_trips(landing_trips, logbook_vessels, plan: WorkPlan) -> DataFrame:
    return (
        national_landing_trips(landing_trips, logbook_vessels, plan)
        .where(F.col("harbour_ocean_code").isNotNull())
        .select("trip_id", F.year("landing_date").alias("landing_year"), F.col("harbour_ocean_code").alias("ocean_code"))
    )


def port_length_samples(port_lengths, landing_trips, logbook_vessels, plan: WorkPlan) -> DataFrame:
    """Length-frequency records of national landings in the period, one per input row."""
    return port_lengths.join(_port_trips(landing_trips, logbook_vessels, plan), "trip_id").select(
        "landing_year",
        "ocean_code",
        F.col("species_code").alias("specie_code"),
        F.col("species_name").alias("specie_name"),
        "length_class",
        F.col("number").alias("count"),
    )


def port_length_totals(port_lengths, landing_trips, logbook_vessels, plan: WorkPlan) -> DataFrame:
    """Fish measured in port per landing year, ocean and species (strict sum).

    Records are summed per trip and species first; only those partial sums
    are joined to the trips and summed again.
    """
    per_trip = port_lengths.groupBy("trip_id", F.col("species_name").alias("specie_name")).agg(
        F.sum(F.col("number").cast("long")).alias("__n"), null_count("number").alias("__nulls")
    )
    return (
        per_trip.join(_port_trips(landing_trips, logbook_vessels, plan), "trip_id")
        .groupBy("landing_year", "ocean_code", "specie_name")
        .agg(finish_strict(F.sum("__n"), F.sum("__nulls"), strict=not plan.skip_nulls).alias("n_measured"))
    )


def covered_in_port(port_totals: DataFrame, plan: WorkPlan) -> DataFrame:
    """Ocean and species with port samples in at least ``min_coverage_years`` landing years."""
    return (
        port_totals.groupBy("ocean_code", "specie_name")
        .agg(F.count_distinct("landing_year").alias("__years"))
        .where(F.col("__years") >= plan.min_coverage_years)
        .select("ocean_code", ocean_rfmo("ocean_code", plan).alias("rfmo"), F.col("specie_name").alias("species"))
    )


# --------------------------------------------------------------------------
# Landing trips and the sampling frame (Table 2.5)
# --------------------------------------------------------------------------

def landing_trips_extract(landing_trips, logbook_vessels, plan: WorkPlan) -> DataFrame:
    """National landing trips of the period with harbour, ocean and simple vessel type."""
    return (
        national_landing_trips(landing_trips, logbook_vessels, plan)
        .where(F.col("simple_type_code").isNotNull())
        .select(
            "trip_id",
            F.year("landing_date").alias("landing_year"),
            F.col("harbour_ocean_code").alias("ocean_code"),
            "harbour_name",
            F.col("simple_type_code").alias("vessel_type_code"),
            F.col("simple_type_label").alias("vessel_type_name"),
        )
    )


def trip_rfmo_assignment(trips_extract: DataFrame, plan: WorkPlan) -> DataFrame:
    """RFMO of each trip, from its harbour's ocean or else the harbour's name."""
    return trips_extract.select(
        "trip_id", "landing_year", trip_rfmo("ocean_code", "harbour_name", plan).alias("rfmo"), "vessel_type_code"
    )


def _frame_trips(assigned: DataFrame, plan: WorkPlan) -> DataFrame:
    return assigned.where(F.col("vessel_type_code").isin([k for k, _ in plan.vessel_type_labels]))


def annual_trip_counts(assigned: DataFrame, plan: WorkPlan) -> DataFrame:
    """Trips per RFMO, vessel type and reference year, 0 for a year without trips.

    One aggregate counts every year at once; the year rows are then generated
    from the counts, so no group is invented and none is lost.
    """
    years = sorted(plan.reference_years)
    counted = _frame_trips(assigned, plan).groupBy("rfmo", "vessel_type_code").agg(
        *[F.count_if(F.col("landing_year") == y).alias(f"__y{y}") for y in years]
    )
    entries = F.array(*[F.struct(F.lit(y).alias("year"), F.col(f"__y{y}").alias("n_trips")) for y in years])
    return counted.select("rfmo", "vessel_type_code", F.inline(entries))


def sampling_frame_table(assigned: DataFrame, plan: WorkPlan) -> DataFrame:
    """Table 2.5: average trips a year (primary sampling units) per RFMO and vessel type."""
    return (
        _frame_trips(assigned, plan)
        .groupBy("rfmo", "vessel_type_code")
        .agg((F.count(F.lit(1)) / F.lit(float(plan.n_years))).alias("avg_psu"))
        .select("rfmo", "avg_psu", vessel_type_label("vessel_type_code", plan).alias("vessel_type"))
    )


def vessels_by_year(landing_trips, logbook_vessels, plan: WorkPlan) -> DataFrame:
    """Distinct landing years and names of national purse seiners.

    Trips are first reduced to distinct (vessel, year) pairs, which is all the
    vessel join needs.
    """
    vessel_years = (
        landing_trips.where(in_years("landing_date", plan.vessel_list_years))
        .select("vessel_id", F.year("landing_date").alias("landing_year"))
        .distinct()
    )
    vessels = logbook_vessels.where(
        (F.col("simple_type_code") == plan.purse_seiner_type) & F.col("flag_country_code").isin(list(plan.countries))
    ).select("vessel_id", "vessel_name")
    return vessel_years.join(vessels, "vessel_id").select("landing_year", "vessel_name").distinct()
