"""The three work-plan reports and the checks that tie them together.

Table 2.1 (stocks) joins the landings figures with two flags derived from
the sampling data, Table 2.2 (biological variables) restricts the variable
means to the template stocks, and Table 2.5 (sampling frame) averages the
landing trips.  Each report is a handful of rows per template stock, so the
report files are written as a single file each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishwork.config import WorkPlan
from fishwork.functions.expressions import alias_comment, join_text, number_text, ocean_rfmo
from fishwork.plans import landings, logbook, observer


def variable_means_from(counts: DataFrame, plan: WorkPlan) -> DataFrame:
    """Variable means from the merged sample counts, missing years and variables counting as zero."""
    means = observer.annual_means(counts, plan)
    return observer.maybe_alias_samples(means, plan)


def length_coverage(counts: DataFrame, port_totals: DataFrame, plan: WorkPlan) -> DataFrame:
    """(region, rfmo, species) covered for length at sea or in port; years are not pooled."""
    at_sea = observer.covered_at_sea(counts, plan).select("rfmo", "species")
    in_port = logbook.covered_in_port(port_totals, plan).select("rfmo", "species")
    covered = observer.maybe_alias_samples(at_sea.unionByName(in_port), plan)
    return covered.select(F.lit(plan.region).alias("region"), "rfmo", "species").distinct()


def stock_flags(counts: DataFrame, port_totals: DataFrame, plan: WorkPlan) -> DataFrame:
    """Per (region, rfmo, species): covered for length (at sea or in port) and selected for biology.

    One aggregate over the sample counts yields both at-sea facts of each
    ocean and species: the distinct years with a Length row, and whether any
    other variable was counted, which is exactly when the ocean and species
    get variable means.  The sample tables are therefore scanned once for
    both flags.  Port coverage is decided on its own years; the two sources
    are not pooled.  The result has one row per RFMO and species.
    """
    at_sea = counts.groupBy("ocean_code", "specie_name").agg(
        F.count_distinct(F.when(F.col("variable") == observer.LENGTH, F.col("year"))).alias("__years"),
        F.bool_or(F.col("variable") != observer.LENGTH).alias("__bio"),
    ).select(
        ocean_rfmo("ocean_code", plan).alias("rfmo"),
        F.col("specie_name").alias("species"),
        (F.col("__years") >= plan.min_coverage_years).alias("covered"),
        F.col("__bio").alias("selected"),
    )
    in_port = logbook.covered_in_port(port_totals, plan).select(
        "rfmo", "species", F.lit(True).alias("covered"), F.lit(False).alias("selected")
    )
    both = observer.maybe_alias_samples(at_sea.unionByName(in_port), plan)
    return (
        both.groupBy("rfmo", "species")
        .agg(F.bool_or("covered").alias("covered"), F.bool_or("selected").alias("selected"))
        .select(F.lit(plan.region).alias("region"), "rfmo", "species", "covered", "selected")
    )


def _yes_no(flag: str):
    return F.when(F.coalesce(F.col(flag), F.lit(False)), F.lit("Y")).otherwise(F.lit("N"))


def sampling_flags(template: DataFrame, flags: DataFrame) -> DataFrame:
    """Add length_covered and bio_selected ("Y"/"N") to template rows, by region, RFMO and species.

    ``flags`` holds one row per key, so the left join keeps every template
    row exactly once; keys compare null-safely.
    """
    right = flags.select(
        F.col("region").alias("__region"),
        F.col("rfmo").alias("__rfmo"),
        F.col("species").alias("__species"),
        F.col("covered").alias("__covered"),
        F.col("selected").alias("__selected"),
    )
    cond = (
        template["region"].eqNullSafe(right["__region"])
        & template["rfmo"].eqNullSafe(right["__rfmo"])
        & template["species"].eqNullSafe(right["__species"])
    )
    return template.join(right, cond, "left").select(
        *[template[c] for c in template.columns],
        _yes_no("__covered").alias("length_covered"),
        _yes_no("__selected").alias("bio_selected"),
    )


def stock_sampling_flags(template: DataFrame, counts: DataFrame, port_totals: DataFrame, plan: WorkPlan) -> DataFrame:
    """Every template row with its two sampling flags."""
    flags = sampling_flags(
        template.select("template_row", "region", "rfmo", "species", "area"),
        stock_flags(counts, port_totals, plan),
    )
    return flags.select("template_row", "region", "rfmo", "species", "area", "length_covered", "bio_selected")


def stocks_table(template: DataFrame, catch_statistics: DataFrame, counts: DataFrame, port_totals: DataFrame, plan: WorkPlan) -> DataFrame:
    """Table 2.1: template stocks with landings, EU share and the two sampling flags."""
    base = landings.stock_landings(template, catch_statistics, plan)
    out = sampling_flags(base, stock_flags(counts, port_totals, plan))
    return out.select(*landings.STOCK_LANDINGS_COLUMNS, "length_covered", "bio_selected")


BIO_TABLE_COLUMNS = (
    "ms", "implementation_years", "region", "rfmo", "species", "area", "biological_variable",
    "end_user_request", "observation_type", "scheme_type", "scheme_id", "planned", "n_to_sample",
    "regional_plan", "comments", "mean_individuals", "mean_text",
)


def biological_variables_table(means: DataFrame, template: DataFrame, plan: WorkPlan) -> DataFrame:
    """Table 2.2: variable means of the template stocks reported for the whole region."""
    listed = template.where((F.col("region") == plan.region) & (F.col("area") == plan.area)).select(
        "rfmo", "species"
    ).distinct()
    kept = means.join(listed, ["rfmo", "species"], "left_semi")
    return kept.select(
        F.lit(plan.ms).alias("ms"),
        F.lit(plan.implementation_label).alias("implementation_years"),
        F.lit(plan.region).alias("region"),
        "rfmo",
        "species",
        F.lit(plan.area).alias("area"),
        F.col("variable").alias("biological_variable"),
        F.lit("").alias("end_user_request"),
        F.lit(plan.observation_type).alias("observation_type"),
        F.lit(plan.scheme_type).alias("scheme_type"),
        join_text(F.lit(plan.observation_type), F.lit(plan.scheme_type)).alias("scheme_id"),
        F.lit("").alias("planned"),
        F.lit("").alias("n_to_sample"),
        F.lit("N").alias("regional_plan"),
        alias_comment("rfmo", "species", plan).alias("comments"),
        "mean_individuals",
        number_text(F.col("mean_individuals")).alias("mean_text"),
    ).orderBy("rfmo", "species", "biological_variable", "mean_individuals")


def error_rfmo_counts(counts: DataFrame, port_totals: DataFrame, assigned_trips: DataFrame, plan: WorkPlan) -> DataFrame:
    """Rows whose ocean or harbour maps to no RFMO, per source; zero counts included."""
    mapped = [code for code, _ in plan.ocean_rfmo]

    def unmapped(df: DataFrame, source: str) -> DataFrame:
        return df.agg(F.count_if(~F.coalesce(F.col("ocean_code").isin(mapped), F.lit(False))).alias("n_error")).select(
            F.lit(source).alias("source"), "n_error"
        )

    trips = assigned_trips.agg(F.count_if(F.col("rfmo") == plan.error_label).alias("n_error")).select(
        F.lit("landing_trips").alias("source"), "n_error"
    )
    return unmapped(counts, "sample_counts").unionByName(unmapped(port_totals, "port_length_totals")).unionByName(trips)


def report_figures(template: DataFrame, counts: DataFrame, port_totals: DataFrame, assigned_trips: DataFrame, plan: WorkPlan) -> DataFrame:
    """The figures and flags of Tables 2.1, 2.2 and 2.5, one a row: ``(report, template_row, rfmo, item, variable, value)``."""
    none = F.lit(None)
    flags = stock_sampling_flags(template, counts, port_totals, plan)
    declared = F.array(*[
        F.struct(F.lit(flag).alias("variable"), (F.col(flag) == "Y").cast("double").alias("value")) for flag in ("length_covered", "bio_selected")
    ])
    variables = biological_variables_table(variable_means_from(counts, plan), template, plan)
    frame = logbook.sampling_frame_table(assigned_trips, plan)
    return (
        flags.select(F.lit("2.1").alias("report"), "template_row", "rfmo", F.col("species").alias("item"), F.inline(declared))
        .unionByName(variables.select(
            F.lit("2.2").alias("report"), none.cast("int").alias("template_row"), "rfmo", F.col("species").alias("item"),
            F.col("biological_variable").alias("variable"), F.col("mean_individuals").alias("value"),
        ))
        .unionByName(frame.select(
            F.lit("2.5").alias("report"), none.cast("int").alias("template_row"), "rfmo", F.col("vessel_type").alias("item"),
            none.cast("string").alias("variable"), F.col("avg_psu").alias("value"),
        ))
    )
