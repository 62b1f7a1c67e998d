"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

A job loads the tables it needs with their declared schemas, builds its
DataFrame with the plans in :mod:`fishwork.plans` and returns it without
collecting.  Jobs that produce files (report files, the normalised catch
table) write them below the session's shared folder, or below
``output_dir`` when one is given, and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishwork.config import DEFAULT_PLAN, WorkPlan
from fishwork.plans import comparisons as _comparisons
from fishwork.plans import controls as _controls
from fishwork.plans import estimates as _estimates
from fishwork.plans import fleet as _fleet
from fishwork.plans import landings as _landings
from fishwork.plans import linkage as _linkage
from fishwork.plans import logbook as _logbook
from fishwork.plans import observer as _observer
from fishwork.plans import reports as _reports
from fishwork.session import run_dir, shared_dir
from fishwork.sources.csv import write_report
from fishwork.sources.tables import Tables
from fishwork.sources.workbooks import decode_plan_workbooks, plan_sheet


# Rows per written Parquet file, so files stay a manageable size at any scale.
MAX_ROWS_PER_FILE = 5_000_000


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _observer_tables(t: Tables):
    return t["seine_lengths"], t["longline_catches"], t["observer_trips"], t["observer_vessels"]


def _counts(t: Tables, plan: WorkPlan) -> DataFrame:
    return _observer.sample_counts(*_observer_tables(t), plan)


def _port_totals(t: Tables, plan: WorkPlan) -> DataFrame:
    return _logbook.port_length_totals(t["port_lengths"], t["landing_trips"], t["logbook_vessels"], plan)


def _assigned_trips(t: Tables, plan: WorkPlan) -> DataFrame:
    return _logbook.trip_rfmo_assignment(
        _logbook.landing_trips_extract(t["landing_trips"], t["logbook_vessels"], plan), plan
    )


# --------------------------------------------------------------------------
# Catch statistics and landings figures
# --------------------------------------------------------------------------

def catch_statistics_ingest(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, plan: WorkPlan = DEFAULT_PLAN
) -> DataFrame:
    """Normalise RFMO catch statistics into the EU catches table of the period and write it.

    The table is written as Parquet partitioned by RFMO and year, so later
    period filters prune whole folders.  Rows are first brought together by RFMO
    and year, so that each folder gets few files; a year holding most of the
    catches is split over several tasks, and files are capped in rows.  The written table is returned.
    """
    catches = _landings.eu_catches(_t(spark, tables_dir)["catch_statistics"], plan)
    path = f"{output_dir or run_dir(spark, 'catch_statistics_ingest')}/eu_catches"
    catches.hint("rebalance", "rfmo", "year").write.mode("errorifexists").option("maxRecordsPerFile", MAX_ROWS_PER_FILE).partitionBy(
        "rfmo", "year"
    ).parquet(path)
    return spark.read.parquet(path).select(*_landings.CATCH_COLUMNS)


def eu_species_totals(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """EU and national tonnes per RFMO and species over the reference period."""
    return _landings.eu_species_totals(_t(spark, tables_dir)["catch_statistics"], plan)


def consolidated_fleet_landings(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Period tonnes per RFMO, species and fleet, with national sub-fleets merged."""
    return _landings.consolidated_fleet_landings(_t(spark, tables_dir)["catch_statistics"], plan)


def fleet_shares(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Each consolidated EU fleet's percentage of its species' EU tonnes."""
    return _landings.fleet_shares(_t(spark, tables_dir)["catch_statistics"], plan)


def national_share(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """National percentage of EU landings per RFMO and species."""
    return _landings.national_share(_t(spark, tables_dir)["catch_statistics"], plan)


def national_average_landings(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Average national tonnes per reference year, per RFMO and species."""
    return _landings.national_average_landings(_t(spark, tables_dir)["catch_statistics"], plan)


def template_species_names(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Template name and work-plan comment of every RFMO species name."""
    return _landings.template_species_names(_t(spark, tables_dir)["catch_statistics"], plan)


def catch_spellings(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Fleet and species spellings that the reports miss or split."""
    return _landings.catch_spellings(_t(spark, tables_dir)["catch_statistics"])


def stock_landings(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Table 2.1 without its sampling flags."""
    t = _t(spark, tables_dir)
    return _landings.stock_landings(t["stock_template"], t["catch_statistics"], plan)


# --------------------------------------------------------------------------
# Observer samples
# --------------------------------------------------------------------------

def seine_bycatch_samples(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Purse-seine non-target measurements of national vessels in the reference years."""
    t = _t(spark, tables_dir)
    return _observer.seine_samples(t["seine_lengths"], t["observer_trips"], t["observer_vessels"], plan, "nontarget")


def seine_target_samples(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Purse-seine target-species measurements of national vessels in the reference years."""
    t = _t(spark, tables_dir)
    return _observer.seine_samples(t["seine_lengths"], t["observer_trips"], t["observer_vessels"], plan, "target")


def longline_samples(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Longline catches with every pairing of their size and weight measures."""
    t = _t(spark, tables_dir)
    return _observer.longline_samples(t["longline_catches"], t["observer_trips"], t["observer_vessels"], plan)


def longline_catch_profiles(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """One summary row per sampled longline catch."""
    t = _t(spark, tables_dir)
    return _observer.longline_catch_profiles(t["longline_catches"], t["observer_trips"], t["observer_vessels"], plan)


def seine_variable_counts(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Individuals sampled per seine source, year, ocean and species."""
    t = _t(spark, tables_dir)
    return _observer.seine_variable_counts(t["seine_lengths"], t["observer_trips"], t["observer_vessels"], plan)


def longline_variable_counts(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Individuals sampled per longline setting year, ocean and species."""
    t = _t(spark, tables_dir)
    return _observer.longline_variable_counts(t["longline_catches"], t["observer_trips"], t["observer_vessels"], plan)


def sample_counts(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Merged at-sea sample counts per year, ocean, species and variable."""
    return _counts(_t(spark, tables_dir), plan)


def filled_sample_counts(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Non-length sample counts with zero rows for missing years and variables."""
    return _observer.fill_sample_counts(_counts(_t(spark, tables_dir), plan), plan)


def variable_means(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Mean individuals sampled a year per ocean, species and non-length variable."""
    return _reports.variable_means_from(_counts(_t(spark, tables_dir), plan), plan)


def covered_at_sea(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Ocean and species with at-sea length samples in enough years."""
    return _observer.covered_at_sea(_counts(_t(spark, tables_dir), plan), plan)


# --------------------------------------------------------------------------
# Port samples, landings and trips
# --------------------------------------------------------------------------

def port_length_samples(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Port length-frequency records of national landings in the reference years."""
    t = _t(spark, tables_dir)
    return _logbook.port_length_samples(t["port_lengths"], t["landing_trips"], t["logbook_vessels"], plan)


def port_length_totals(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Fish measured in port per landing year, ocean and species."""
    return _port_totals(_t(spark, tables_dir), plan)


def covered_in_port(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Ocean and species with port length samples in enough landing years."""
    return _logbook.covered_in_port(_port_totals(_t(spark, tables_dir), plan), plan)


def length_coverage(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Region, RFMO and species covered by length sampling at sea or in port."""
    t = _t(spark, tables_dir)
    return _reports.length_coverage(_counts(t, plan), _port_totals(t, plan), plan)


def stock_sampling_flags(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Length-coverage and biological-selection flags of every template stock."""
    t = _t(spark, tables_dir)
    return _reports.stock_sampling_flags(t["stock_template"], _counts(t, plan), _port_totals(t, plan), plan)


def stocks_table(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Table 2.1: template stocks with landings, share and sampling flags."""
    t = _t(spark, tables_dir)
    return _reports.stocks_table(t["stock_template"], t["catch_statistics"], _counts(t, plan), _port_totals(t, plan), plan)


def biological_variables_table(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Table 2.2: mean individuals sampled per template stock and variable."""
    t = _t(spark, tables_dir)
    return _reports.biological_variables_table(_reports.variable_means_from(_counts(t, plan), plan), t["stock_template"], plan)


def landings_detail(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Every national landing lot of the reference years."""
    t = _t(spark, tables_dir)
    return _logbook.landings_detail(t["landing_lots"], t["landing_trips"], t["logbook_vessels"], plan)


def landing_trips_extract(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """National landing trips of the reference years with harbour, ocean and vessel type."""
    t = _t(spark, tables_dir)
    return _logbook.landing_trips_extract(t["landing_trips"], t["logbook_vessels"], plan)


def trip_rfmo_assignment(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """RFMO of each national landing trip."""
    return _assigned_trips(_t(spark, tables_dir), plan)


def annual_trip_counts(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Trips per RFMO, vessel type and reference year, with zero years."""
    return _logbook.annual_trip_counts(_assigned_trips(_t(spark, tables_dir), plan), plan)


def sampling_frame_table(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Table 2.5: average trips a year per RFMO and vessel type."""
    return _logbook.sampling_frame_table(_assigned_trips(_t(spark, tables_dir), plan), plan)


def vessels_by_year(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Distinct landing years and names of national purse seiners."""
    t = _t(spark, tables_dir)
    return _logbook.vessels_by_year(t["landing_trips"], t["logbook_vessels"], plan)


def observed_seine_trips(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Observed purse-seine trips per end year and ocean name."""
    t = _t(spark, tables_dir)
    return _fleet.observed_seine_trips(t["observer_trips"], t["observer_vessels"], plan)


def longline_vessel_length_classes(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Length class of each observer vessel."""
    return _fleet.longline_vessel_length_classes(_t(spark, tables_dir)["observer_vessels"], plan)


def longline_fleet_activity(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Observed longline vessels and trips per end year and length class."""
    t = _t(spark, tables_dir)
    return _fleet.longline_fleet_activity(t["observer_trips"], t["observer_vessels"], plan)


def error_rfmo_counts(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Rows whose ocean or harbour maps to no RFMO, in samples and trips."""
    t = _t(spark, tables_dir)
    return _reports.error_rfmo_counts(_counts(t, plan), _port_totals(t, plan), _assigned_trips(t, plan), plan)


# --------------------------------------------------------------------------
# Sources held against each other
# --------------------------------------------------------------------------

def observer_coverage(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Share of national purse-seine trips that carried an observer, per year and RFMO."""
    t = _t(spark, tables_dir)
    return _comparisons.observer_coverage(_assigned_trips(t, plan), t["observer_trips"], t["observer_vessels"], plan)


def landings_source_comparison(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """National landings by the logbooks and by the catch statistics, per year, RFMO and species."""
    t = _t(spark, tables_dir)
    return _comparisons.landings_source_comparison(
        t["landing_lots"], t["landing_trips"], t["logbook_vessels"], t["catch_statistics"], plan
    )


def plan_against_data(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Figures and flags declared in the filled-in stocks sheet beside those computed for Table 2.1."""
    return _comparisons.plan_against_data(_t(spark, tables_dir)["workplan_stocks"], stocks_table(spark, tables_dir, plan))


# Every year that a plan can cover.
ALL_YEARS = tuple(range(1900, 2200))


def sampling_achievement(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, plan: WorkPlan = DEFAULT_PLAN
) -> DataFrame:
    """Individuals planned in the national work plans beside those sampled at sea in each plan's own years."""
    t = _t(spark, tables_dir)
    decoded = decoded_workbooks(spark, tables_dir, output_dir or run_dir(spark, "sampling_achievement"))
    counts = _counts(t, replace(plan, reference_years=ALL_YEARS, target_years=None))
    return _comparisons.sampling_achievement(plan_sheet(decoded, "variables"), counts, plan)


def regional_sampling_gaps(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, plan: WorkPlan = DEFAULT_PLAN
) -> DataFrame:
    """Stocks that the work plans of all member states land in quantity but don't sample."""
    decoded = decoded_workbooks(spark, tables_dir, output_dir or run_dir(spark, "regional_sampling_gaps"))
    return _comparisons.regional_sampling_gaps(plan_sheet(decoded, "stocks"), plan)


def linked_vessels(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Each observer vessel's counterpart in the logbooks, found by country and name."""
    t = _t(spark, tables_dir)
    return _linkage.linked_vessels(t["observer_vessels"], t["logbook_vessels"])


def observed_trip_links(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """The logbook trip that each observer trip was made on."""
    t = _t(spark, tables_dir)
    shared_dir(spark)
    return _linkage.observed_trip_links(t["observer_trips"], t["observer_vessels"], t["landing_trips"], t["logbook_vessels"])


# --------------------------------------------------------------------------
# Late records and precision
# --------------------------------------------------------------------------

def report_revisions(
    spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN, as_of_years: Sequence[int] = range(2021, 2026)
) -> DataFrame:
    """The figures of the three reports as they were known on 1 January of each of ``as_of_years``.

    Trips recorded later don't exist yet.  The measurements are summed per
    trip before they meet the trips, and Spark does that once for all dates.
    """
    t = _t(spark, tables_dir)
    known = []
    for year in as_of_years:
        day = F.make_date(F.lit(year), F.lit(1), F.lit(1))
        seen, landed = (t[name].where(F.col("recorded_at") < day.cast("timestamp_ntz")) for name in ("observer_trips", "landing_trips"))
        figures = _reports.report_figures(
            t["stock_template"],
            _observer.sample_counts(t["seine_lengths"], t["longline_catches"], seen, t["observer_vessels"], plan),
            _logbook.port_length_totals(t["port_lengths"], landed, t["logbook_vessels"], plan),
            _logbook.trip_rfmo_assignment(_logbook.landing_trips_extract(landed, t["logbook_vessels"], plan), plan),
            plan,
        )
        known.append(figures.select(day.alias("as_of"), "*"))
    return reduce(DataFrame.unionByName, known)


def late_trip_estimates(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """How many trips each landing year will have once late logbooks are in."""
    t = _t(spark, tables_dir)
    return _estimates.late_trip_estimates(t["landing_trips"], t["logbook_vessels"], plan)


def length_precision(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Mean length of each species per year and ocean, with its standard error."""
    t = _t(spark, tables_dir)
    return _estimates.length_precision(t["seine_lengths"], t["observer_trips"], t["observer_vessels"], plan)


def length_weight_relations(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """The length-weight relation of each species."""
    return _estimates.length_weight_relations(_t(spark, tables_dir)["seine_lengths"])


def landings_at_length(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Fish landed per year, ocean, species and length class."""
    t = _t(spark, tables_dir)
    return _estimates.landings_at_length(
        t["landing_lots"], t["landing_trips"], t["logbook_vessels"], t["port_lengths"], t["seine_lengths"], plan
    )


# --------------------------------------------------------------------------
# The report run
# --------------------------------------------------------------------------

@dataclass
class ReportRun:
    """Result of a report run: Table 2.1 and the paths of the three report files."""

    stocks: DataFrame
    biological_variables: DataFrame
    sampling_frame: DataFrame
    files: dict[str, str]


def build_reports(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, plan: WorkPlan = DEFAULT_PLAN
) -> ReportRun:
    """Build and write Tables 2.1, 2.2 and 2.5.

    The merged sample counts feed both Table 2.1 and Table 2.2, so they are
    checkpointed once into the shared folder; Table 2.1 is checkpointed too,
    so the written file and the returned rows are the same computation.
    """
    t = _t(spark, tables_dir)
    shared_dir(spark)
    out = output_dir or run_dir(spark, "work_plan_reports")
    counts = _counts(t, plan).checkpoint(eager=True)
    stocks = _reports.stocks_table(
        t["stock_template"], t["catch_statistics"], counts, _port_totals(t, plan), plan
    ).checkpoint(eager=True)
    bio = _reports.biological_variables_table(_reports.variable_means_from(counts, plan), t["stock_template"], plan)
    frame = _logbook.sampling_frame_table(_assigned_trips(t, plan), plan)
    files = {
        "table_2_1": write_report(stocks.orderBy("template_row"), out, "table_2_1"),
        "table_2_2": write_report(bio, out, "table_2_2"),
        "table_2_5": write_report(frame.orderBy("rfmo", "vessel_type"), out, "table_2_5"),
    }
    return ReportRun(stocks, bio, frame, files)


def work_plan_reports(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Run the whole report build and return Table 2.1."""
    return build_reports(spark, tables_dir, plan=plan).stocks


# --------------------------------------------------------------------------
# Filled-in workbook controls
# --------------------------------------------------------------------------

def _sheets(spark: SparkSession, tables_dir: str):
    t = _t(spark, tables_dir)
    return t["workplan_stocks"], t["workplan_variables"]


def _kept_in(folder: str) -> Callable[[str, DataFrame], DataFrame]:
    """Writes a table as ``folder/<name>`` and goes on with the written rows."""

    def keep(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return table.sparkSession.read.schema(table.schema).parquet(f"{folder}/{name}")

    return keep


def check_workbook(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, plan: WorkPlan = DEFAULT_PLAN
) -> tuple[_controls.WorkbookChecks, str]:
    """Relink a filled-in workbook; write the relinked stocks sheet and the result of every control.

    Each control becomes a Parquet table ``controls/<name>`` beside the sheet,
    and the returned controls read those tables.
    """
    out = output_dir or run_dir(spark, "workbook_checks")
    checks = _controls.workbook_checks(*_sheets(spark, tables_dir), plan, keep=_kept_in(out))
    return checks, write_report(checks.relinked.orderBy("sheet_row"), out, "table_2_1")


def decoded_workbooks(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """The sheets of all filled-in work plans, decoded once and written below ``out``."""
    return _kept_in(out)("sheets", decode_plan_workbooks(_t(spark, tables_dir)["plan_workbooks"]))


def workplan_workbook_checks(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, plan: WorkPlan = DEFAULT_PLAN
) -> DataFrame:
    """Check many filled-in work plans, each by itself, and return their reconciled rows with what was found.

    Below ``output_dir`` go ``relinked_stocks`` and the eleven
    ``controls/<name>``, all with ``workbook_id``, and ``quarantine``: the
    workbooks that can't be read or lack a sheet, with the reason.
    """
    out = output_dir or run_dir(spark, "workplan_workbook_checks")
    decoded = decoded_workbooks(spark, tables_dir, out)
    names = _t(spark, tables_dir)["plan_workbooks"].select("workbook_id", "file_name")
    rejected = decoded.where(F.col("problem").isNotNull()).select("workbook_id", "problem")
    _kept_in(out)("quarantine", rejected.join(names, "workbook_id"))
    per = ["workbook_id"]
    stocks, variables = plan_sheet(decoded, "stocks"), plan_sheet(decoded, "variables")
    checks = _controls.workbook_checks(stocks, variables, plan, per, keep=_kept_in(out))
    return _controls.checked_rows(checks, plan, per)


def workbook_checks(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Run the workbook checks and return the relinked stocks sheet."""
    return check_workbook(spark, tables_dir, plan=plan)[0].relinked


def _control(name: str):
    def job(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
        return _controls.control(name, *_sheets(spark, tables_dir), plan)

    job.__name__ = name
    job.__doc__ = f"Control {name.replace('_', ' ')} of a filled-in workbook."
    return job


def relinked_stocks(spark: SparkSession, tables_dir: str, plan: WorkPlan = DEFAULT_PLAN) -> DataFrame:
    """Stocks sheet with its selection flag recomputed from the variables sheet."""
    stocks, variables = _sheets(spark, tables_dir)
    return _controls.relinked_stocks(_controls.drop_guidance(stocks), _controls.drop_guidance(variables))


selected_stock_consistency = _control("selected_stock_consistency")
variables_per_stock = _control("variables_per_stock")
threshold_by_coverage = _control("threshold_by_coverage")
major_threshold_by_coverage = _control("major_threshold_by_coverage")
uncovered_major_stocks = _control("uncovered_major_stocks")
reconcile_plan = _control("reconcile_plan")
missing_stocks = _control("missing_stocks")
missing_stocks_by_region = _control("missing_stocks_by_region")
orphan_stocks = _control("orphan_stocks")
orphan_stocks_by_region = _control("orphan_stocks_by_region")
matched_stocks_by_region = _control("matched_stocks_by_region")


# Queries that return a table of their own, by name, for the command line.
QUERY_NAMES = (
    "eu_species_totals", "consolidated_fleet_landings", "fleet_shares", "national_share",
    "national_average_landings", "template_species_names", "stock_landings", "stocks_table",
    "seine_bycatch_samples", "seine_target_samples", "longline_samples", "longline_catch_profiles",
    "seine_variable_counts", "longline_variable_counts", "sample_counts", "filled_sample_counts",
    "variable_means", "covered_at_sea", "port_length_samples", "port_length_totals", "covered_in_port",
    "length_coverage", "stock_sampling_flags", "biological_variables_table", "landings_detail",
    "landing_trips_extract", "trip_rfmo_assignment", "annual_trip_counts", "sampling_frame_table",
    "vessels_by_year", "observed_seine_trips", "longline_vessel_length_classes", "longline_fleet_activity",
    "error_rfmo_counts", "relinked_stocks", "selected_stock_consistency", "variables_per_stock",
    "threshold_by_coverage", "major_threshold_by_coverage", "uncovered_major_stocks", "reconcile_plan",
    "missing_stocks", "missing_stocks_by_region", "orphan_stocks", "orphan_stocks_by_region",
    "matched_stocks_by_region", "observer_coverage", "landings_source_comparison", "plan_against_data",
    "linked_vessels", "observed_trip_links", "report_revisions", "late_trip_estimates", "length_precision",
    "catch_spellings", "length_weight_relations", "landings_at_length", "regional_sampling_gaps",
    "sampling_achievement", "workplan_workbook_checks",
)
