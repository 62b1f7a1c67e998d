"""National landings and their share of EU landings, from RFMO catch statistics.

All figures come from one grouped aggregate over the catches of the period:
the EU total and the national total of each RFMO and species are two
conditional sums of the same pass, so the catch table is scanned and shuffled
once (after map-side partial aggregation) whatever the number of figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fishwork.config import WorkPlan
from fishwork.functions.expressions import (
    alias_comment,
    landings_text,
    number_text,
    starts_with,
    strict_sum,
    template_species,
)

TONNES_SUM = T.DecimalType(38, 4)
CATCH_COLUMNS = ("record_id", "rfmo", "year", "fleet", "species", "tonnes")


def eu_catches(catch_statistics: DataFrame, plan: WorkPlan) -> DataFrame:
    """EU fleet catches of the reporting RFMOs in the reference years.

    The fleet test is an exact, case-sensitive prefix; all three predicates
    reach the Parquet scan.
    """
    return catch_statistics.where(
        F.col("rfmo").isin(list(plan.rfmos))
        & F.col("year").between(min(plan.reference_years), max(plan.reference_years))
        & F.col("year").isin(list(plan.reference_years))
        & starts_with("fleet", plan.eu_fleet_prefix)
    ).select(*CATCH_COLUMNS)


def is_national(plan: WorkPlan):
    """True for a catch row of the national fleet (or one of its sub-fleets)."""
    cond = None
    for rfmo, prefix in plan.national_fleets:
        c = (F.col("rfmo") == rfmo) & starts_with("fleet", prefix)
        cond = c if cond is None else cond | c
    return F.coalesce(cond, F.lit(False))


def national_label(plan: WorkPlan):
    """Fleet label of the merged national fleet, ``<prefix>_total``."""
    expr = None
    for rfmo, prefix in plan.national_fleets:
        c = F.col("rfmo") == rfmo
        expr = F.when(c, F.lit(f"{prefix}_total")) if expr is None else expr.when(c, F.lit(f"{prefix}_total"))
    return expr


def _renamed(catches: DataFrame, plan: WorkPlan) -> DataFrame:
    return catches.withColumn("species", template_species("rfmo", "species", plan))


def species_figures(catch_statistics: DataFrame, plan: WorkPlan) -> DataFrame:
    """Per RFMO and template species: EU tonnes, national tonnes, national row count.

    Sums are strict: one missing tonnage makes its sum null.
    """
    national = is_national(plan)
    return (
        _renamed(eu_catches(catch_statistics, plan), plan)
        .withColumn("__national", national)
        .groupBy("rfmo", "species")
        .agg(
            strict_sum("tonnes", strict=not plan.skip_nulls).cast(TONNES_SUM).alias("eu_tonnes"),
            strict_sum("tonnes", where=F.col("__national"), strict=not plan.skip_nulls)
            .cast(TONNES_SUM)
            .alias("national_tonnes"),
            F.count_if(F.col("__national")).alias("n_national"),
        )
    )


def eu_species_totals(catch_statistics: DataFrame, plan: WorkPlan) -> DataFrame:
    """EU and national tonnes per RFMO and species over the reference period."""
    return species_figures(catch_statistics, plan).select("rfmo", "species", "eu_tonnes", "national_tonnes")


def consolidated_fleet_landings(catch_statistics: DataFrame, plan: WorkPlan) -> DataFrame:
    """Period tonnes per RFMO, species and fleet, national sub-fleets merged."""
    return (
        _renamed(eu_catches(catch_statistics, plan), plan)
        .withColumn("fleet", F.when(is_national(plan), national_label(plan)).otherwise(F.col("fleet")))
        .groupBy("rfmo", "species", "fleet")
        .agg(strict_sum("tonnes", strict=not plan.skip_nulls).cast(TONNES_SUM).alias("tonnes"))
    )


def share_pct(part, total):
    """100 x part / total as a double; null when either is null or the total is 0."""
    p, t = part.cast("double"), total.cast("double")
    return F.when(p.isNotNull() & t.isNotNull() & (t != 0), F.lit(100.0) * p / t)


def fleet_shares(catch_statistics: DataFrame, plan: WorkPlan) -> DataFrame:
    """Each consolidated EU fleet's percentage of its species' EU tonnes."""
    fleets = consolidated_fleet_landings(catch_statistics, plan)
    per_species = Window.partitionBy("rfmo", "species")
    total = F.sum("tonnes").over(per_species)
    if not plan.skip_nulls:
        total = F.when(F.count(F.col("tonnes")).over(per_species) == F.count(F.lit(1)).over(per_species), total)
    return fleets.select("rfmo", "species", "fleet", share_pct(F.col("tonnes"), total).alias("share_pct"))


def national_share(catch_statistics: DataFrame, plan: WorkPlan) -> DataFrame:
    """National percentage of EU tonnes per RFMO and species with national catches."""
    return (
        species_figures(catch_statistics, plan)
        .where(F.col("n_national") > 0)
        .select("rfmo", "species", share_pct(F.col("national_tonnes"), F.col("eu_tonnes")).alias("share_pct"))
    )


def national_average_landings(catch_statistics: DataFrame, plan: WorkPlan) -> DataFrame:
    """Average national tonnes per reference year, whether or not each year has data."""
    return (
        species_figures(catch_statistics, plan)
        .where(F.col("n_national") > 0)
        .select(
            "rfmo",
            "species",
            (F.col("national_tonnes").cast("double") / F.lit(float(plan.n_years))).alias("avg_tonnes"),
        )
    )


def template_species_names(catch_statistics: DataFrame, plan: WorkPlan) -> DataFrame:
    """Each RFMO species name with the template name it reports under and its comment."""
    names = catch_statistics.where(F.col("rfmo").isin(list(plan.rfmos))).select("rfmo", "species").distinct()
    renamed = template_species("rfmo", "species", plan)
    return names.select(
        "rfmo",
        "species",
        renamed.alias("template_species"),
        F.when(renamed != F.col("species"), F.format_string('Identified by "%s" in our national database', F.col("species")))
        .otherwise(F.lit(""))
        .alias("comment"),
    )


STOCK_LANDINGS_COLUMNS = (
    "template_row", "ms", "reference_period", "region", "rfmo", "species", "area",
    "avg_landings", "landings_source", "eu_tac", "eu_share", "eu_share_pct", "eu_source",
    "threshold_rule", "regional_agreement", "comments",
)


def stock_landings(stock_template: DataFrame, catch_statistics: DataFrame, plan: WorkPlan) -> DataFrame:
    """Table 2.1 without its sampling flags: one row per template stock of the RFMOs.

    Figures attach by RFMO and species only, so every area of a species
    carries the same figures.  The figures are one row per RFMO and species,
    so the left join never multiplies template rows.
    """
    figures = species_figures(catch_statistics, plan).where(F.col("n_national") > 0).select(
        F.col("rfmo").alias("__rfmo"),
        F.col("species").alias("__species"),
        (F.col("national_tonnes").cast("double") / F.lit(float(plan.n_years))).alias("__avg"),
        share_pct(F.col("national_tonnes"), F.col("eu_tonnes")).alias("__share"),
    )
    stocks = stock_template.where(F.col("rfmo").isin(list(plan.rfmos)))
    joined = stocks.join(
        figures,
        (stocks["rfmo"] == figures["__rfmo"]) & (stocks["species"] == figures["__species"]),
        "left",
    )
    return joined.select(
        "template_row",
        F.lit(plan.ms).alias("ms"),
        F.lit(plan.period_label).alias("reference_period"),
        "region",
        "rfmo",
        "species",
        "area",
        landings_text(F.col("__avg"), plan.missing_text).alias("avg_landings"),
        F.lit(plan.data_source).alias("landings_source"),
        F.lit("").alias("eu_tac"),
        number_text(F.col("__share"), plan.missing_text).alias("eu_share"),
        F.col("__share").alias("eu_share_pct"),
        F.lit(plan.data_source).alias("eu_source"),
        F.lit("").alias("threshold_rule"),
        F.lit("N").alias("regional_agreement"),
        alias_comment("rfmo", "species", plan).alias("comments"),
    )


def catch_spellings(catch_statistics: DataFrame) -> DataFrame:
    """Fleet and species spellings other than their name's usual one, with the rows and tonnes that bear them.

    Spellings differ in case, white space or invisible characters only; the
    usual one is on most rows, or comes first among equals.
    """
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("spelling")) for c in ("fleet", "species")])
    spelled = catch_statistics.select("rfmo", "tonnes", F.inline(fields)).groupBy("field", "rfmo", "spelling").agg(
        F.count("*").alias("n_records"), F.coalesce(F.sum("tonnes"), F.lit(0)).cast("decimal(38,4)").alias("tonnes")
    )
    name = F.regexp_replace(F.lower("spelling"), r"(?U)[\s\p{Cf}]", "")
    spellings = spelled.groupBy("field", "spelling").agg(F.sum("n_records").alias("n"))
    usual = spellings.groupBy("field", name.alias("name")).agg(F.min(F.struct(-F.col("n"), "spelling")).getField("spelling").alias("usual_spelling"))
    return spelled.withColumn("name", name).join(usual, ["field", "name"]).where("spelling <> usual_spelling").select(
        "field", "rfmo", "spelling", "usual_spelling", "n_records", "tonnes"
    )
