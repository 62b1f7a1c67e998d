"""Figures that are estimated: what late records will add, how precise means are, what the landed fish measured."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fishwork.config import WorkPlan
from fishwork.functions.expressions import round_half_away, trip_rfmo
from fishwork.plans import logbook, observer


def late_trip_estimates(landing_trips: DataFrame, logbook_vessels: DataFrame, plan: WorkPlan, years: range = range(2015, 2024)) -> DataFrame:
    """Trips known by the end of the last of ``years``, per RFMO, vessel type and landing year, and how many to expect.

    Earlier years tell by which factor the trips recorded within so many
    years of landing grow in the year after; a landing year's known trips are
    raised by the factors still ahead of it.  One aggregate counts all that
    is needed for every RFMO and vessel type.
    """
    first, last = years[0], years[-1]
    trips = logbook.national_landing_trips(landing_trips, logbook_vessels, plan, years=years).where(
        F.col("simple_type_code").isin([code for code, _ in plan.vessel_type_labels])
    )
    recorded, year, delay = F.year("recorded_at"), F.col("year"), F.col("delay")
    trips = trips.select(
        trip_rfmo("harbour_ocean_code", "harbour_name", plan).alias("rfmo"),
        F.col("simple_type_code").alias("vessel_type_code"),
        F.year("landing_date").alias("year"),
        F.greatest(recorded - F.year("landing_date"), F.lit(0)).alias("delay"),
        (recorded > last).alias("later"),
    )
    counts = []
    for d in range(last - first):
        # Years that have been watched for one year more than d.
        watched = year <= last - 1 - d
        counts += [F.count_if(watched & (delay <= d)).alias(f"at_{d}"), F.count_if(watched & (delay <= d + 1)).alias(f"after_{d}")]
    for y in years:
        counts += [F.count_if((year == y) & (delay <= last - y)).alias(f"known_{y}"), F.count_if((year == y) & F.col("later")).alias(f"later_{y}")]
    counted = trips.groupBy("rfmo", "vessel_type_code").agg(*counts)

    def growth(d: int) -> F.Column:
        return F.when(F.col(f"at_{d}") == 0, F.lit(1.0)).otherwise(F.col(f"after_{d}") / F.col(f"at_{d}"))

    def estimate(y: int) -> F.Column:
        return reduce(lambda total, d: total * growth(d), range(last - y, last - first), F.col(f"known_{y}").cast("double"))

    rows = F.array(*[
        F.struct(
            F.lit(y).alias("landing_year"),
            F.col(f"known_{y}").alias("known_trips"),
            estimate(y).alias("estimated_trips"),
            F.col(f"later_{y}").alias("later_trips"),
        )
        for y in years
    ])
    return counted.select("rfmo", "vessel_type_code", F.inline(rows))


def measured_fish(seine_lengths: DataFrame, plan: WorkPlan) -> DataFrame:
    """``(trip_id, sampling_year, specie_name, length, count)`` of the period's seine measurements with a length and a count."""
    rows = observer.seine_rows(seine_lengths, plan).select(
        "trip_id", F.year("route_date").alias("sampling_year"), F.col("species_name").alias("specie_name"),
        round_half_away("length_cm").alias("length"), F.col("count").cast("long").alias("count"),
    )
    return rows.where((F.col("length") > 0) & (F.col("count") > 0))


def length_precision(seine_lengths: DataFrame, observer_trips: DataFrame, observer_vessels: DataFrame, plan: WorkPlan) -> DataFrame:
    """Mean length per year, ocean and species with its standard error, the trip being the sampling unit.

    Fish are summed per trip before they meet the trips.  Deviations are
    taken from the finished mean, so they don't cancel out.
    """
    trips = observer.national_observer_trips(observer_trips, observer_vessels, plan).where(F.col("ocean_code").isNotNull())
    per_trip = (
        measured_fish(seine_lengths, plan)
        .groupBy("trip_id", "sampling_year", "specie_name")
        .agg(F.sum(F.col("length") * F.col("count")).alias("cm"), F.sum("count").alias("fish"))
        .join(trips, "trip_id")
    )
    key = ["sampling_year", "ocean_code", "specie_name"]
    means = per_trip.groupBy(*key).agg(
        F.count("*").alias("n_trips"), F.sum("fish").alias("n_fish"), (F.sum("cm") / F.sum("fish")).alias("mean_length")
    )
    deviation = F.col("cm") - F.col("mean_length") * F.col("fish")
    spread = per_trip.join(means.select(*key, "mean_length"), key).groupBy(*key).agg(F.sum(deviation * deviation).alias("spread"))
    n = F.col("n_trips")
    error = F.when(n > 1, F.sqrt(n / (n - 1) * F.col("spread")) / F.col("n_fish"))
    return means.join(spread, key).select(
        *key, "n_trips", "n_fish", "mean_length", error.alias("standard_error"), (100 * error / F.col("mean_length")).alias("cv_pct")
    )


def length_weight_relations(seine_lengths: DataFrame) -> DataFrame:
    """Each species' ``weight_kg = a * length_cm ** b``, fitted to the fish that were both measured and weighed.

    The line is fitted to the logarithms; a measurement that is stored twice counts once.
    """
    fish = seine_lengths.where("length_cm > 0 AND weight_kg > 0").dropDuplicates(["measure_id"]).select(
        "species_name", F.col("length_cm").cast("double").alias("cm"), F.col("weight_kg").cast("double").alias("kg")
    )
    line = (F.log("kg"), F.log("cm"))
    fitted = fish.groupBy("species_name").agg(
        F.count("*").alias("n_measures"),
        F.exp(F.regr_intercept(*line)).alias("a"),
        F.regr_slope(*line).alias("b"),
        F.when(F.min("kg") < F.max("kg"), F.regr_r2(*line)).alias("r2"),
        (F.min("cm") < F.max("cm")).alias("sloped"),
    )
    return fitted.where("sloped").drop("sloped")


def landings_at_length(
    landing_lots: DataFrame, landing_trips: DataFrame, logbook_vessels: DataFrame, port_lengths: DataFrame, seine_lengths: DataFrame,
    plan: WorkPlan,
) -> DataFrame:
    """National landings as numbers of fish per length class.

    The fish measured in port tell how the lengths are spread, and the
    length-weight relation what they weigh; they are raised so that they weigh
    what was landed.  Landings without samples, or of a species without a
    relation, keep a row without a length class.
    """
    key = ["landing_year", "ocean_code", "specie_name"]
    trips = logbook.national_landing_trips(landing_trips, logbook_vessels, plan).select(
        "trip_id", F.year("landing_date").alias("landing_year"), F.col("harbour_ocean_code").alias("ocean_code")
    )
    lots = landing_lots.groupBy("trip_id", F.col("species_name").alias("specie_name")).agg(F.sum("weight_t").alias("t"))
    landed = lots.join(trips, "trip_id").groupBy(*key).agg(F.coalesce(F.sum("t"), F.lit(0)).cast("decimal(38,4)").alias("landed_t"))
    sampled = (
        port_lengths.where("length_class > 0 AND number > 0")
        .groupBy("trip_id", F.col("species_name").alias("specie_name"), "length_class")
        .agg(F.sum("number").alias("n"))
        .join(trips.where("ocean_code IS NOT NULL"), "trip_id")
        .groupBy(*key, "length_class")
        .agg(F.sum("n").alias("n_measured"))
    )
    relations = length_weight_relations(seine_lengths).select(F.col("species_name").alias("specie_name"), "a", "b")
    weighed = sampled.join(relations, "specie_name").withColumn("unit_kg", F.col("a") * F.pow(F.col("length_class").cast("double"), F.col("b")))
    # A group has few length classes.
    sample_kg = F.sum(F.col("n_measured") * F.col("unit_kg")).over(Window.partitionBy(*key))
    shares = weighed.select(*key, "length_class", "n_measured", "unit_kg", (F.col("n_measured") / sample_kg).alias("per_kg"))
    return landed.join(shares, key, "left").select(
        *key, "length_class", "landed_t", "n_measured", "unit_kg",
        (F.col("per_kg") * 1000 * F.col("landed_t").cast("double")).alias("n_landed"),
    )
