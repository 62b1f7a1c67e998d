"""At-sea observer samples: extracts, biological-variable counts and their means.

Shape of the counting plan
--------------------------
Measurements are far more numerous than trips, and one trip (or one
species) may hold a large share of them.  The counts are therefore
pre-aggregated per trip before any join: each measurement table is reduced
to one row per (trip, year, species[, source]) holding re-aggregatable parts
(partial sums, null counts, "any row qualifies" gates).  Only those small rows
meet the trip and vessel tables, and a second aggregate combines them per
year, ocean and species.  A hot trip or species collapses in the map-side
partial aggregate instead of landing whole in one join task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishwork.config import WorkPlan
from fishwork.functions.expressions import (
    finish_strict,
    in_years,
    is_measured,
    is_one_of,
    null_count,
    ocean_rfmo,
    round_half_away,
    template_species,
)

LENGTH = "Length"
SAMPLE_COLUMNS = ("sampling_year", "ocean_code", "specie_code", "specie_name", "length", "weight", "count", "sex")


# --------------------------------------------------------------------------
# National observer trips
# --------------------------------------------------------------------------

def national_observer_trips(observer_trips: DataFrame, observer_vessels: DataFrame, plan: WorkPlan) -> DataFrame:
    """Observer trips of vessels flying one of the plan's countries: trip id and ocean."""
    vessels = observer_vessels.where(F.col("fleet_country").isin(list(plan.countries))).select("vessel_id")
    return observer_trips.join(vessels, "vessel_id", "left_semi").select("trip_id", "ocean_code")


# --------------------------------------------------------------------------
# Purse seine
# --------------------------------------------------------------------------

def seine_samples(
    seine_lengths: DataFrame,
    observer_trips: DataFrame,
    observer_vessels: DataFrame,
    plan: WorkPlan,
    kind: str,
) -> DataFrame:
    """One row per seine measurement of ``kind`` ("target" or "nontarget") of national trips.

    The trip must have an ocean; lengths are rounded half away from zero.
    Repeated measurement rows stay repeated.
    """
    years = plan.seine_target_years if kind == "target" else plan.reference_years
    trips = national_observer_trips(observer_trips, observer_vessels, plan).where(F.col("ocean_code").isNotNull())
    rows = seine_lengths.where((F.col("sample_kind") == kind) & in_years("route_date", years))
    return rows.join(trips, "trip_id").select(
        F.year("route_date").alias("sampling_year"),
        F.col("ocean_code"),
        F.col("species_fao").alias("specie_code"),
        F.col("species_name").alias("specie_name"),
        round_half_away("length_cm").alias("length"),
        F.col("weight_kg").alias("weight"),
        F.col("count"),
        F.col("sex"),
    )


PART_NAMES = ("len", "wt", "sex", "mat")
VARIABLE_OF_PART = {"len": "Length", "wt": "Weight", "sex": "Sex", "mat": "Maturity"}
ZERO_VARIABLES = ("Age", "Fecundity")


def _part(gate: Column, value: Column | None, null_value: Column | None) -> tuple[Column, Column, Column]:
    """One variable's per-row part: does the row open the gate, what it adds, is that null."""
    if value is None:
        return gate, F.lit(None).cast("long"), F.lit(0).cast("long")
    return gate, value.cast("long"), F.coalesce(null_value, F.lit(False)).cast("long")


def seine_row_parts(plan: WorkPlan) -> dict[str, Column]:
    """Per-measurement parts of the seine Length, Weight and Sex counts.

    Length and Sex add the count of qualifying rows; Weight opens on a
    weighed row but adds every row's count (or only weighed rows with
    ``seine_weight_basis="measured"``).  Seine rows carry no maturity.
    """
    count = F.col("count")
    measured = is_measured(round_half_away("length_cm"))
    weighed = is_measured("weight_kg")
    sexed = is_one_of("sex", plan.sexed)
    if plan.seine_weight_basis == "measured":
        weight = _part(weighed, F.when(weighed, count), weighed & count.isNull())
    else:
        weight = _part(weighed, count, count.isNull())
    parts = {
        "len": _part(measured, F.when(measured, count), measured & count.isNull()),
        "wt": weight,
        "sex": _part(sexed, F.when(sexed, count), sexed & count.isNull()),
        "mat": _part(F.lit(False), None, None),
    }
    return _flatten(parts, plan)


def longline_row_parts(plan: WorkPlan) -> dict[str, Column]:
    """Per-catch parts of the longline counts; every gate is open.

    Length adds the catch's count (only sized catches with
    ``longline_require_size``), Weight the count once per distinct weight, Sex
    and Maturity the count of catches that record them.
    """
    count = F.col("count").cast("long")
    length_rows = F.col("has_size") if plan.longline_require_size else F.lit(True)
    parts = {
        "len": _part(F.lit(True), F.when(length_rows, count), length_rows & count.isNull()),
        "wt": _part(F.lit(True), count * F.col("n_weights"), count.isNull()),
        "sex": _part(F.lit(True), F.when(F.col("valid_sex"), count), F.col("valid_sex") & count.isNull()),
        "mat": _part(F.lit(True), F.when(F.col("has_maturity"), count), F.col("has_maturity") & count.isNull()),
    }
    return _flatten(parts, plan)


def _flatten(parts: dict[str, tuple[Column, Column, Column]], plan: WorkPlan) -> dict[str, Column]:
    """Parts as named columns; with ``skip_nulls`` no missing count is recorded."""
    out = {}
    for p, (gate, n, nulls) in parts.items():
        out[f"{p}_gate"] = gate
        out[f"{p}_n"] = n
        out[f"{p}_nulls"] = F.lit(0).cast("long") if plan.skip_nulls else nulls
    return out


def part_aggregates() -> list[Column]:
    """Combine parts of many rows; the result is again a part, so this nests.

    Written as SQL expressions: one parse each instead of a dozen small
    Column calls, which keeps building the plan quick.
    """
    aggs = []
    for p in PART_NAMES:
        aggs += [
            F.expr(f"bool_or({p}_gate) AS {p}_gate"),
            F.expr(f"sum({p}_n) AS {p}_n"),
            F.expr(f"sum({p}_nulls) AS {p}_nulls"),
        ]
    return aggs


def parts_to_rows(parts: DataFrame, keys: list[str], zero_gate: str | None = None) -> DataFrame:
    """One row per key and opened variable; n is the strict sum, 0 when no row qualified.

    ``zero_gate``, a SQL predicate, marks the groups that also report the
    variables never measured at sea (Age, Fecundity) with n = 0.
    """
    entries = [
        f"struct('{VARIABLE_OF_PART[p]}' AS variable, coalesce({p}_gate, false) AS gate, "
        f"CASE WHEN {p}_nulls > 0 THEN CAST(NULL AS BIGINT) ELSE coalesce({p}_n, 0L) END AS n)"
        for p in PART_NAMES
    ]
    if zero_gate is not None:
        entries += [f"struct('{v}' AS variable, ({zero_gate}) AS gate, 0L AS n)" for v in ZERO_VARIABLES]
    rows = F.expr(f"inline(array({', '.join(entries)}))")
    return parts.select(*keys, rows).where(F.col("gate")).drop("gate")


def seine_rows(seine_lengths: DataFrame, plan: WorkPlan) -> DataFrame:
    """Seine measurements of the period, each kind over its own years."""
    years = sorted(set(plan.reference_years) | set(plan.seine_target_years))
    return seine_lengths.where(in_years("route_date", years)).where(
        ((F.col("sample_kind") == "target") & F.year("route_date").isin(list(plan.seine_target_years)))
        | ((F.col("sample_kind") == "nontarget") & F.year("route_date").isin(list(plan.reference_years)))
    )


def seine_variable_counts(
    seine_lengths: DataFrame,
    observer_trips: DataFrame,
    observer_vessels: DataFrame,
    plan: WorkPlan,
) -> DataFrame:
    """Individuals sampled per seine source, year, ocean and species for Length, Weight and Sex.

    A variable's row exists only where one of the group's rows was measured
    for it; Weight then counts every individual of the group.
    """
    trips = national_observer_trips(observer_trips, observer_vessels, plan).where(F.col("ocean_code").isNotNull())
    parts = seine_row_parts(plan)
    per_trip = (
        seine_rows(seine_lengths, plan)
        .select(
            "trip_id",
            F.col("sample_kind").alias("source"),
            F.year("route_date").alias("sampling_year"),
            F.col("species_name").alias("specie_name"),
            *[c.alias(n) for n, c in parts.items()],
        )
        .where(F.col("specie_name").isNotNull())
        .groupBy("trip_id", "source", "sampling_year", "specie_name")
        .agg(*part_aggregates())
    )
    keys = ["source", "sampling_year", "ocean_code", "specie_name"]
    combined = per_trip.join(trips, "trip_id").groupBy(*keys).agg(*part_aggregates())
    return parts_to_rows(combined, keys).select(*keys, "variable", "n")


# --------------------------------------------------------------------------
# Longline
# --------------------------------------------------------------------------

def _national_longline(longline_catches: DataFrame, observer_trips, observer_vessels, plan: WorkPlan) -> DataFrame:
    """Longline catches of national trips hauled in the reference years, with the trip's ocean."""
    trips = national_observer_trips(observer_trips, observer_vessels, plan)
    catches = longline_catches.where(in_years("hauling_end_at", plan.reference_years, kind="timestamp"))
    return catches.join(trips, "trip_id")


def longline_samples(longline_catches: DataFrame, observer_trips, observer_vessels, plan: WorkPlan) -> DataFrame:
    """One row per catch x size entry x weight entry (an empty list gives one null entry)."""
    joined = _national_longline(longline_catches, observer_trips, observer_vessels, plan)
    return (
        joined.select(
            "catch_id", "setting_end_at", "ocean_code", "species_fao", "species_name", "count", "sex", "maturity",
            F.explode_outer("sizes").alias("__size"), "weights",
        )
        .select("*", F.explode_outer("weights").alias("__weight"))
        .select(
            "catch_id",
            F.year("setting_end_at").alias("setting_end_year"),
            "ocean_code",
            F.col("species_fao").alias("specie_code_fao"),
            F.col("species_name").alias("specie_name"),
            "count",
            F.col("__size.size_cm").alias("size"),
            F.col("__size.size_type").alias("size_type"),
            F.col("__weight.weight_kg").alias("weight"),
            F.col("__weight.weight_type").alias("weight_type"),
            "sex",
            "maturity",
        )
    )


def _profile_columns(plan: WorkPlan) -> dict[str, Column]:
    """Per-catch summary of what was recorded, computed on the catch row itself.

    Working on the nested lists avoids exploding and regrouping the size x
    weight pairing: distinct non-null weights are counted in the array.
    """
    has_size = F.exists("sizes", lambda s: s["size_cm"].isNotNull())
    weights = F.filter(F.transform("weights", lambda w: w["weight_kg"]), lambda v: v.isNotNull())
    n_weights = F.size(F.array_distinct(weights)).cast("long")
    return {
        "n_weights": n_weights,
        "has_size": F.coalesce(has_size, F.lit(False)),
        "valid_sex": is_one_of("sex", plan.sexed),
        "has_maturity": F.col("maturity").isNotNull(),
    }


def profiled_catches(catches: DataFrame, plan: WorkPlan) -> DataFrame:
    cols = _profile_columns(plan)
    return catches.select("*", *[c.alias(n) for n, c in cols.items()]).where(
        F.col("has_size") | (F.col("n_weights") > 0) | F.col("sex").isNotNull() | F.col("maturity").isNotNull()
    )


def longline_catch_profiles(longline_catches: DataFrame, observer_trips, observer_vessels, plan: WorkPlan) -> DataFrame:
    """One row per sampled longline catch with at least one size, weight, sex or maturity."""
    joined = profiled_catches(_national_longline(longline_catches, observer_trips, observer_vessels, plan), plan)
    return joined.select(
        "catch_id",
        F.year("setting_end_at").alias("setting_end_year"),
        "ocean_code",
        F.col("species_name").alias("specie_name"),
        "count",
        "n_weights",
        "has_size",
        "valid_sex",
        "has_maturity",
    )


def longline_variable_counts(longline_catches: DataFrame, observer_trips, observer_vessels, plan: WorkPlan) -> DataFrame:
    """Individuals sampled per longline setting year, ocean and species, six variables.

    Length counts every sampled catch, Weight a catch once per distinct
    weight, Sex and Maturity the catches that record them; Age and Fecundity
    are not measured at sea and are 0.
    """
    catches = longline_catches.where(in_years("hauling_end_at", plan.reference_years, kind="timestamp"))
    parts = longline_row_parts(plan)
    per_trip = (
        profiled_catches(catches, plan)
        .select(
            "trip_id",
            F.year("setting_end_at").alias("year"),
            F.col("species_name").alias("specie_name"),
            *[c.alias(n) for n, c in parts.items()],
        )
        .where(F.col("specie_name").isNotNull())
        .groupBy("trip_id", "year", "specie_name")
        .agg(*part_aggregates())
    )
    trips = national_observer_trips(observer_trips, observer_vessels, plan).where(F.col("ocean_code").isNotNull())
    keys = ["year", "ocean_code", "specie_name"]
    combined = per_trip.join(trips, "trip_id").groupBy(*keys).agg(*part_aggregates())
    return parts_to_rows(combined, keys, zero_gate="true").select(*keys, "variable", "n")


# --------------------------------------------------------------------------
# Merged counts, filling and means
# --------------------------------------------------------------------------

def sample_counts(seine_lengths, longline_catches, observer_trips, observer_vessels, plan: WorkPlan) -> DataFrame:
    """Seine and longline counts summed per year, ocean, species and variable (strict)."""
    seine = seine_variable_counts(seine_lengths, observer_trips, observer_vessels, plan).select(
        F.col("sampling_year").alias("year"), "ocean_code", "specie_name", "variable", "n"
    )
    longline = longline_variable_counts(longline_catches, observer_trips, observer_vessels, plan)
    return merge_counts(seine.unionByName(longline), plan)


def merge_counts(counts: DataFrame, plan: WorkPlan) -> DataFrame:
    """Strict sum of count rows per year, ocean, species and variable, labelled with the region."""
    return counts.groupBy("year", "ocean_code", "specie_name", "variable").agg(
        finish_strict(F.sum("n"), null_count("n"), strict=not plan.skip_nulls).alias("n")
    ).select("year", F.lit(plan.region).alias("region"), "ocean_code", "specie_name", "variable", "n")


def fill_sample_counts(counts: DataFrame, plan: WorkPlan) -> DataFrame:
    """Complete the non-Length counts with zero rows for missing years and variables.

    Every ocean and species with a non-Length row gets all the plan's
    variables.  A variable with exactly as many rows as the period has years
    is left alone; otherwise each missing reference year gets a zero row.
    The counted rows stay where they are; one aggregate per ocean and
    species records which (variable, reference year) pairs occur, and only
    the missing ones are generated from it and added.
    """
    years = sorted(set(int(y) for y in plan.reference_years))
    n_years = len(plan.reference_years)
    rows = counts.where(F.col("variable") != LENGTH).select("year", "ocean_code", "specie_name", "variable", "n")
    aggs = []
    for i, v in enumerate(plan.variables):
        is_v = F.col("variable") == v
        aggs.append(F.count_if(is_v).alias(f"__rows{i}"))
        aggs += [F.count_if(is_v & (F.col("year") == y)).alias(f"__has{i}_{y}") for y in years]
    present = rows.groupBy("ocean_code", "specie_name").agg(*aggs)
    candidates = [
        F.when(
            (F.col(f"__rows{i}") != n_years) & (F.col(f"__has{i}_{y}") == 0),
            F.struct(F.lit(y).alias("year"), F.lit(v).alias("variable")),
        )
        for i, v in enumerate(plan.variables)
        for y in years
    ]
    missing = F.filter(F.array(*candidates), lambda c: c.isNotNull())
    zeros = present.select("ocean_code", "specie_name", F.explode(missing).alias("__zero")).select(
        F.col("__zero.year").alias("year"),
        "ocean_code",
        "specie_name",
        F.col("__zero.variable").alias("variable"),
        F.lit(0).cast("long").alias("n"),
    )
    return rows.unionByName(zeros)


def variable_means(filled: DataFrame, plan: WorkPlan) -> DataFrame:
    """Mean of the filled annual counts per ocean, species and variable (null if a count is null)."""
    return filled.groupBy("ocean_code", "specie_name", "variable").agg(
        (F.avg("n") if plan.skip_nulls else F.when(F.count("n") == F.count(F.lit(1)), F.avg("n"))).alias(
            "mean_individuals"
        )
    ).select(
        "ocean_code",
        ocean_rfmo("ocean_code", plan).alias("rfmo"),
        F.col("specie_name").alias("species"),
        "variable",
        "mean_individuals",
    )


def annual_means(counts: DataFrame, plan: WorkPlan) -> DataFrame:
    """Mean individuals a year per ocean, species and non-Length variable, without zero rows.

    Equal to averaging :func:`fill_sample_counts`: a variable with exactly as
    many years as the period keeps its rows; otherwise each missing reference
    year adds a zero, so its mean is the sum over (rows + missing reference
    years), and a variable never counted for the ocean and species has mean
    0.  One grouped aggregate per ocean and species computes every
    variable's sum and row counts at once, so nothing is materialised.
    """
    n_years = len(plan.reference_years)
    rows = counts.where(F.col("variable") != LENGTH)
    in_period = F.col("year").isin(list(plan.reference_years))
    aggs = []
    for i, v in enumerate(plan.variables):
        is_v = F.col("variable") == v
        aggs += [
            F.sum(F.when(is_v, F.col("n"))).alias(f"__sum{i}"),
            F.count_if(is_v).alias(f"__rows{i}"),
            F.count(F.when(is_v, F.col("n"))).alias(f"__known{i}"),
            F.count_if(is_v & in_period).alias(f"__period{i}"),
        ]
    grouped = rows.groupBy("ocean_code", "specie_name").agg(*aggs)
    entries = []
    for i, v in enumerate(plan.variables):
        total = F.coalesce(F.col(f"__sum{i}"), F.lit(0)).cast("double")
        n_rows, known = F.col(f"__rows{i}"), F.col(f"__known{i}")
        zeros = F.when(n_rows == n_years, F.lit(0)).otherwise(F.lit(n_years) - F.col(f"__period{i}"))
        if plan.skip_nulls:
            mean = F.when(known + zeros > 0, total / (known + zeros))
        else:
            mean = F.when(known == n_rows, total / (n_rows + zeros))
        entries.append(F.struct(F.lit(v).alias("variable"), mean.alias("mean_individuals")))
    return grouped.select("ocean_code", "specie_name", F.inline(F.array(*entries))).select(
        "ocean_code",
        ocean_rfmo("ocean_code", plan).alias("rfmo"),
        F.col("specie_name").alias("species"),
        "variable",
        "mean_individuals",
    )


def covered_at_sea(counts: DataFrame, plan: WorkPlan) -> DataFrame:
    """Ocean and species with a Length row in at least ``min_coverage_years`` distinct years."""
    return (
        counts.where(F.col("variable") == LENGTH)
        .groupBy("ocean_code", "specie_name")
        .agg(F.count_distinct("year").alias("__years"))
        .where(F.col("__years") >= plan.min_coverage_years)
        .select("ocean_code", ocean_rfmo("ocean_code", plan).alias("rfmo"), F.col("specie_name").alias("species"))
    )


def maybe_alias_samples(df: DataFrame, plan: WorkPlan, rfmo_col: str = "rfmo", species_col: str = "species") -> DataFrame:
    """Apply the species renames to sample-based rows when the plan asks for it."""
    if not plan.alias_samples:
        return df
    return df.withColumn(species_col, template_species(rfmo_col, species_col, plan))
