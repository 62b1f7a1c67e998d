"""Sources held against each other: logbooks, catch statistics, observers and the filled-in plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishwork.config import WorkPlan
from fishwork.functions.expressions import null_count, ocean_rfmo, parse_number, template_species, trip_rfmo
from fishwork.operators.relational import reconcile
from fishwork.plans import controls, fleet, landings, logbook

# What names a stock in a plan of any member state.
STOCK = ("region", "rfmo", "species", "area")


def observer_coverage(assigned: DataFrame, observer_trips: DataFrame, observer_vessels: DataFrame, plan: WorkPlan) -> DataFrame:
    """National purse-seine trips per year and RFMO, and how many observed trips there are for them.

    Logbooks and observer data share no trip ids, so trips are only counted
    side by side and the share can exceed 100 %.
    """
    sailed = assigned.where(F.col("vessel_type_code") == plan.purse_seiner_type).select(
        F.col("landing_year").alias("year"), "rfmo", F.lit(False).alias("observed")
    )
    observed = fleet.observed_trips(observer_trips, observer_vessels, plan.reference_years, plan).select(
        F.year("end_date").alias("year"), ocean_rfmo("ocean_code", plan).alias("rfmo"), F.lit(True).alias("observed")
    )
    counted = sailed.unionByName(observed).groupBy("year", "rfmo").agg(
        F.count_if(~F.col("observed")).alias("fleet_trips"), F.count_if(F.col("observed")).alias("observed_trips")
    )
    return counted.withColumn("coverage_pct", landings.share_pct(F.col("observed_trips"), F.col("fleet_trips")))


def _logbook_landings(landing_lots: DataFrame, landing_trips: DataFrame, logbook_vessels: DataFrame, plan: WorkPlan) -> DataFrame:
    """Known tonnes and unknown lots per trip and species; lots are summed before they meet their trips."""
    per_trip = landing_lots.groupBy("trip_id", F.col("species_name").alias("name")).agg(
        F.sum("weight_t").alias("tonnes"), null_count("weight_t").alias("unknown")
    )
    trips = logbook.national_landing_trips(landing_trips, logbook_vessels, plan).select(
        "trip_id", F.year("landing_date").alias("year"), trip_rfmo("harbour_ocean_code", "harbour_name", plan).alias("rfmo")
    )
    # Without an RFMO there is no template to take a name from.
    name = F.when(F.col("rfmo") == plan.error_label, F.col("name")).otherwise(template_species("rfmo", "name", plan))
    return per_trip.join(trips, "trip_id").select("year", "rfmo", name.alias("species"), "tonnes", "unknown")


def landings_source_comparison(
    landing_lots: DataFrame, landing_trips: DataFrame, logbook_vessels: DataFrame, catch_statistics: DataFrame, plan: WorkPlan
) -> DataFrame:
    """National tonnes per year, RFMO and species by the logbooks and by the catch statistics.

    Unknown tonnages are counted instead of making a sum unknown.
    """
    catches = landings.eu_catches(catch_statistics, plan).where(landings.is_national(plan))
    statistics = catches.select(
        "year", "rfmo", template_species("rfmo", "species", plan).alias("species"),
        F.col("tonnes").alias("statistics_t"), F.col("tonnes").isNull().cast("long").alias("statistics_unknown"),
    )
    logbooks = _logbook_landings(landing_lots, landing_trips, logbook_vessels, plan).withColumnsRenamed(
        {"tonnes": "logbook_t", "unknown": "logbook_unknown"}
    )

    def total(name: str, kind) -> F.Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)

    return (
        logbooks.unionByName(statistics, allowMissingColumns=True)
        .groupBy("year", "rfmo", "species")
        .agg(
            total("logbook_t", landings.TONNES_SUM), total("statistics_t", landings.TONNES_SUM),
            total("logbook_unknown", "long"), total("statistics_unknown", "long"),
        )
        .select(
            "year", "rfmo", "species", "logbook_t", "statistics_t",
            (F.col("logbook_t") - F.col("statistics_t")).cast(landings.TONNES_SUM).alias("difference_t"),
            "logbook_unknown", "statistics_unknown",
        )
    )


def plan_against_data(plan_stocks: DataFrame, computed_stocks: DataFrame) -> DataFrame:
    """The figures and flags declared in a filled-in stocks sheet beside those of Table 2.1.

    Stocks of either side alone stay, with null in the comparisons.
    """
    declared = controls.drop_guidance(plan_stocks).select(
        "sheet_row", *STOCK,
        parse_number("avg_landings_t").alias("declared_t"), parse_number("eu_share_pct").alias("declared_share_pct"),
        F.col("length_covered").alias("declared_covered"), F.col("bio_selected").alias("declared_selected"),
    )
    computed = computed_stocks.select(
        "template_row", *STOCK,
        parse_number("avg_landings").alias("computed_t"), F.col("eu_share_pct").alias("computed_share_pct"),
        F.col("length_covered").alias("computed_covered"), F.col("bio_selected").alias("computed_selected"),
    )

    def differ(what: str, name: str) -> F.Column:
        same = F.col(f"declared_{what}").eqNullSafe(F.col(f"computed_{what}"))
        return F.when(F.col("in_plan") & F.col("in_data"), ~same).alias(name)

    return reconcile(declared, computed, list(STOCK), "in_plan", "in_data").select(
        "sheet_row", "template_row", *STOCK,
        "declared_t", "computed_t", "declared_share_pct", "computed_share_pct",
        "declared_covered", "computed_covered", "declared_selected", "computed_selected",
        differ("t", "landings_differ"), differ("covered", "covered_differ"), differ("selected", "selected_differ"),
    )


def sampling_achievement(variables: DataFrame, counts: DataFrame, plan: WorkPlan) -> DataFrame:
    """Individuals that the national work plans meant to sample, and those sampled at sea in each plan's own years.

    ``variables`` holds the variables sheets of many workbooks, ``counts``
    the sample counts of all years.  The yearly counts of an ocean, species
    and variable are few; each plan row adds up those of its years.
    """
    years = F.split("implementation_years", "-")
    planned = controls.drop_guidance(variables).where(
        (F.col("ms") == plan.ms)
        & F.col("rfmo").isin(list(plan.rfmos))
        & F.col("biological_variable").isNotNull()
        & F.col("implementation_years").rlike(r"^[0-9]{4}-[0-9]{4}\z")
    )
    yearly = counts.groupBy(
        ocean_rfmo("ocean_code", plan).alias("rfmo"), F.col("specie_name").alias("species"), F.col("variable").alias("biological_variable")
    ).agg(F.collect_list(F.struct("year", "n")).alias("sampled"))
    rows = planned.join(yearly, ["rfmo", "species", "biological_variable"], "left")
    in_period = F.filter("sampled", lambda s: s.year.between(years[0].cast("int"), years[1].cast("int")))
    total = F.aggregate(in_period, F.lit(0).cast("long"), lambda sum_, s: sum_ + s.n)
    return rows.withColumns(
        {"planned_n": parse_number("n_to_sample"), "sampled_n": F.when(F.col("sampled").isNull(), 0).otherwise(total)}
    ).select(
        "workbook_id", "sheet_row", "implementation_years", "rfmo", "species", "area", "biological_variable", "planned_n", "sampled_n",
        F.when(F.col("planned_n") != 0, 100 * F.col("sampled_n") / F.col("planned_n")).alias("achieved_pct"),
    )


def regional_sampling_gaps(stocks: DataFrame, plan: WorkPlan) -> DataFrame:
    """Each stock's landings and coverage over the plans of all member states, and whether it is landed in quantity but sampled by none.

    ``stocks`` holds the stocks sheets of many workbooks.  Of the workbooks
    of a member state and period, the one with the largest id counts.
    """
    stock = ["reference_period", *STOCK]
    rows = controls.drop_guidance(stocks).where(F.col("ms").isNotNull())
    by_state = rows.groupBy("workbook_id", "ms", *stock).agg(
        F.max(parse_number("avg_landings_t")).alias("landings"),
        F.coalesce(F.bool_or(F.col("length_covered") == "Y"), F.lit(False)).alias("covers"),
        F.coalesce(F.bool_or(F.col("bio_selected") == "Y"), F.lit(False)).alias("selects"),
    )
    latest = rows.groupBy("ms", F.col("reference_period").alias("period")).agg(F.max("workbook_id").alias("workbook_id"))
    current = by_state.join(latest, ["ms", "workbook_id"]).where(F.col("reference_period").eqNullSafe(F.col("period")))
    gap = (F.col("landings_t") >= plan.major_landings_tonnes) & (F.col("n_covering") == 0) & (F.col("n_selecting") == 0)
    return current.groupBy(*stock).agg(
        F.count("*").alias("n_states"),
        F.sum("landings").alias("landings_t"),
        F.count_if("covers").alias("n_covering"),
        F.count_if("selects").alias("n_selecting"),
    ).withColumn("gap", F.coalesce(gap, F.lit(False)))
