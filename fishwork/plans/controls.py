"""Relinking and consistency controls of a filled-in work-plan workbook.

The workbook has a stocks sheet (Table 2.1) and a biological-variables sheet
(Table 2.2), keyed by member state, region, RFMO, species and area.  Keys
compare as exact text with a blank cell equal to another blank cell.  Each
control is a DataFrame.  With ``per``, the columns that tell stacked workbooks
apart, every workbook is checked by itself and the results carry these columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishwork.config import WorkPlan
from fishwork.functions.expressions import parse_number
from fishwork.operators.relational import (
    contingency,
    contingency_per,
    count_distinct_with_null,
    flag_exists,
    frequency,
    reconcile,
)
from fishwork.sources.schemas import STOCK_KEY, STOCKS_SHEET_COLUMNS

GUIDANCE_ROW = 1


def drop_guidance(sheet: DataFrame, row: int = GUIDANCE_ROW) -> DataFrame:
    """Drop the guidance row of a sheet, identified by its sheet row number."""
    return sheet.where(F.col("sheet_row") != row)


def relinked_stocks(stocks: DataFrame, variables: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Stocks sheet with bio_selected recomputed: "Y" if the stock key is in the variables sheet."""
    return flag_exists(stocks, variables, [*per, *STOCK_KEY], "bio_selected").select(*per, *STOCKS_SHEET_COLUMNS)


def selected_stock_consistency(relinked: DataFrame, variables: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Stocks flagged selected, with "Y" when the variables sheet lists them and null otherwise."""
    selected = relinked.where(F.col("bio_selected") == "Y").select(*per, "sheet_row", *STOCK_KEY)
    return flag_exists(selected, variables, [*per, *STOCK_KEY], "in_variables", yes="Y", no=None)


def variables_per_stock(variables: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Distinct biological variables per complete stock key; a blank variable counts once."""
    return (
        variables.dropna(how="any", subset=list(STOCK_KEY))
        .groupBy(*per, *STOCK_KEY)
        .agg(count_distinct_with_null("biological_variable").cast("long").alias("n_var"))
    )


def _landings(stocks: DataFrame) -> DataFrame:
    return stocks.withColumn("__landings", parse_number("avg_landings_t"))


def major_stocks(stocks: DataFrame, plan: WorkPlan) -> DataFrame:
    """Stocks whose declared landings read as a number of at least the major threshold."""
    return _landings(stocks).where(F.col("__landings") >= F.lit(plan.major_landings_tonnes)).drop("__landings")


def threshold_by_coverage(stocks: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Stocks counted by threshold rule and length coverage, every level pair shown."""
    if per:
        return contingency_per(stocks, "threshold_rule", "length_covered", per)
    return contingency(stocks, "threshold_rule", "length_covered")


def major_threshold_by_coverage(stocks: DataFrame, plan: WorkPlan, per: Sequence[str] = ()) -> DataFrame:
    """The same count over the stocks landing at least the major threshold."""
    return threshold_by_coverage(major_stocks(stocks, plan), per)


def is_uncovered(plan: WorkPlan) -> Column:
    """A stocks row with no threshold rule ("None") and no length coverage ("N")."""
    return (F.col("threshold_rule") == plan.missing_text) & (F.col("length_covered") == "N")


def is_missing() -> Column:
    """A reconciled row declared covered and selected for which the variables sheet lists nothing."""
    return (F.col("length_covered") == "Y") & (F.col("bio_selected") == "Y") & F.col("n_var").isNull()


def is_orphan() -> Column:
    """A reconciled row with listed variables whose landings cell is blank or absent."""
    return (F.col("n_var") >= 1) & F.col("avg_landings_t").isNull()


def uncovered_major_stocks(stocks: DataFrame, plan: WorkPlan, per: Sequence[str] = ()) -> DataFrame:
    """Major stocks with no threshold rule and no length coverage."""
    return major_stocks(stocks, plan).where(is_uncovered(plan)).select(*per, *STOCKS_SHEET_COLUMNS)


def reconcile_plan(stocks: DataFrame, variables: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Stocks rows and per-stock variable counts, full outer matched on the stock key."""
    per_stock = variables_per_stock(variables, per)
    rows = stocks.select(*per, *STOCKS_SHEET_COLUMNS)
    return reconcile(rows, per_stock, [*per, *STOCK_KEY], "in_stocks", "in_variables")


def missing_stocks(reconciled: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Stocks declared covered and selected for which the variables sheet lists nothing."""
    return reconciled.where(is_missing()).select(*per, "region", "species", "area")


def missing_stocks_by_region(reconciled: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Per region, covered stocks without listed variables that are declared selected (may be 0)."""
    return (
        reconciled.where(
            (F.col("length_covered") == "Y")
            & F.col("n_var").isNull()
            & F.col("region").isNotNull()
            & F.col("bio_selected").isNotNull()
        )
        .groupBy(*per, "region")
        .agg(F.count_if(F.col("bio_selected") == "Y").alias("n"))
    )


def orphan_stocks(reconciled: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Stocks listed in the variables sheet whose landings cell is blank or absent."""
    return reconciled.where(is_orphan()).select(*per, "region", "species", "area")


def orphan_stocks_by_region(reconciled: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Orphan stocks per non-blank region."""
    return frequency(orphan_stocks(reconciled, per), "region", per=per)


def matched_stocks_by_region(reconciled: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Per non-blank region, stocks in both sheets with a landings cell ("None" counts)."""
    matched = reconciled.where((F.col("n_var") >= 1) & F.col("avg_landings_t").isNotNull())
    return frequency(matched, "region", per=per)


# How each control is built from the two sheets (guidance rows already dropped).
CONTROLS = {
    "selected_stock_consistency": lambda s, v, plan: selected_stock_consistency(relinked_stocks(s, v), v),
    "variables_per_stock": lambda s, v, plan: variables_per_stock(v),
    "threshold_by_coverage": lambda s, v, plan: threshold_by_coverage(s),
    "major_threshold_by_coverage": lambda s, v, plan: major_threshold_by_coverage(s, plan),
    "uncovered_major_stocks": lambda s, v, plan: uncovered_major_stocks(s, plan),
    "reconcile_plan": lambda s, v, plan: reconcile_plan(s, v),
    "missing_stocks": lambda s, v, plan: missing_stocks(reconcile_plan(s, v)),
    "missing_stocks_by_region": lambda s, v, plan: missing_stocks_by_region(reconcile_plan(s, v)),
    "orphan_stocks": lambda s, v, plan: orphan_stocks(reconcile_plan(s, v)),
    "orphan_stocks_by_region": lambda s, v, plan: orphan_stocks_by_region(reconcile_plan(s, v)),
    "matched_stocks_by_region": lambda s, v, plan: matched_stocks_by_region(reconcile_plan(s, v)),
}
CONTROL_NAMES = tuple(CONTROLS)


def control(name: str, stocks_sheet: DataFrame, variables_sheet: DataFrame, plan: WorkPlan) -> DataFrame:
    """One control of a filled-in workbook, built on its own; guidance rows are dropped first."""
    return CONTROLS[name](drop_guidance(stocks_sheet), drop_guidance(variables_sheet), plan)


@dataclass
class WorkbookChecks:
    """The relinked stocks sheet and the eleven control results."""

    relinked: DataFrame
    controls: dict[str, DataFrame]


def as_is(name: str, table: DataFrame) -> DataFrame:
    """Keeps a control as the plan that computes it."""
    return table


def workbook_checks(
    stocks_sheet: DataFrame,
    variables_sheet: DataFrame,
    plan: WorkPlan,
    per: Sequence[str] = (),
    keep: Callable[[str, DataFrame], DataFrame] = as_is,
) -> WorkbookChecks:
    """Drop each guidance row once, relink the selection flag and build every control.

    ``keep`` gets a name (``relinked_stocks`` or ``controls/<control>``) with
    its rows and returns the rows to go on with; a ``keep`` that writes them
    spares later controls the same work.
    """
    stocks = drop_guidance(stocks_sheet)
    variables = drop_guidance(variables_sheet)
    relinked = keep("relinked_stocks", relinked_stocks(stocks, variables, per))
    reconciled = keep("controls/reconcile_plan", reconcile_plan(stocks, variables, per))
    controls = {
        "selected_stock_consistency": selected_stock_consistency(relinked, variables, per),
        "variables_per_stock": variables_per_stock(variables, per),
        "threshold_by_coverage": threshold_by_coverage(stocks, per),
        "major_threshold_by_coverage": major_threshold_by_coverage(stocks, plan, per),
        "uncovered_major_stocks": uncovered_major_stocks(stocks, plan, per),
        "missing_stocks": missing_stocks(reconciled, per),
        "missing_stocks_by_region": missing_stocks_by_region(reconciled, per),
        "orphan_stocks": orphan_stocks(reconciled, per),
        "orphan_stocks_by_region": orphan_stocks_by_region(reconciled, per),
        "matched_stocks_by_region": matched_stocks_by_region(reconciled, per),
    }
    kept = {name: keep(f"controls/{name}", control) for name, control in controls.items()}
    return WorkbookChecks(relinked, {"reconcile_plan": reconciled, **kept})


def checked_rows(checks: WorkbookChecks, plan: WorkPlan, per: Sequence[str] = ()) -> DataFrame:
    """Every reconciled row with its relinked flag and whether it is an uncovered major stock, missing or orphaned.

    A stocks row is found again by its sheet row, which no other row of its workbook has.
    """
    relinked = checks.relinked.select(*per, "sheet_row", F.col("bio_selected").alias("relinked"))
    rows = checks.controls["reconcile_plan"].join(relinked, [*per, "sheet_row"], "left")
    major = F.coalesce(parse_number("avg_landings_t") >= F.lit(plan.major_landings_tonnes), F.lit(False))
    flags = {"uncovered_major": major & is_uncovered(plan), "missing": is_missing(), "orphan": is_orphan()}
    return rows.select(
        *per, *STOCKS_SHEET_COLUMNS, "n_var", "in_stocks", "in_variables", "relinked",
        *[F.coalesce(flag, F.lit(False)).alias(name) for name, flag in flags.items()],
    )
