"""Vessels and trips linked across databases, late records, precision and workbooks checked one by one."""

import datetime as dt
import random

import pytest
from builders import table
from comparison import normalise
from pyspark.sql import functions as F
from xlsx_files import write_xlsx

from fishwork import WorkPlan, jobs
from fishwork.plans import comparisons
from fishwork.sources.schemas import SCHEMAS
from fishwork.sources.workbooks import STOCKS_SHEET, VARIABLES_SHEET


def vessels(spark, kind, names):
    country = "fleet_country" if kind == "observer_vessels" else "flag_country_code"
    return table(spark, kind, [{"vessel_id": i, country: c, "vessel_name": name} for i, c, name in names])


def test_revisions_end_at_the_reports(spark, data_root):
    tables = f"{data_root}/odd"
    figures = jobs.report_revisions(spark, tables, as_of_years=(2010, 2100)).collect()
    before = [r for r in figures if r.as_of.year == 2010]
    assert {r.report for r in before} == {"2.1"} and {r.value for r in before} == {0.0}
    final = {(r.report, r.template_row, r.rfmo, r.item, r.variable): r.value for r in figures if r.as_of.year == 2100}
    expected = {("2.5", None, r.rfmo, r.vessel_type, None): r.avg_psu for r in jobs.sampling_frame_table(spark, tables).collect()}
    for r in jobs.biological_variables_table(spark, tables).collect():
        expected["2.2", None, r.rfmo, r.species, r.biological_variable] = r.mean_individuals
    for r in jobs.stock_sampling_flags(spark, tables).collect():
        for flag in ("length_covered", "bio_selected"):
            expected["2.1", r.template_row, r.rfmo, r.species, flag] = float(r[flag] == "Y")
    assert final == pytest.approx(expected)


def workbook(sheets, tmp_path):
    write_xlsx(f"{tmp_path}/plan.xlsx", sheets)
    with open(f"{tmp_path}/plan.xlsx", "rb") as file:
        return file.read()


def test_workbooks_are_checked_each_by_itself(spark, data_root, tmp_path):
    """The same sheets in two workbooks give what the checks of a single plan give, twice."""
    tables, sheets = f"{tmp_path}/plan", {}
    for title, name in ((STOCKS_SHEET, "workplan_stocks"), (VARIABLES_SHEET, "workplan_variables")):
        sheet = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        # Cells of a workbook are read without surrounding spaces, blank ones as null.
        sheet.select("sheet_row", *[F.nullif(F.trim(c), F.lit("")).alias(c) for c in sheet.columns[1:]]).write.parquet(f"{tables}/{name}.parquet")
        rows = sheet.collect()
        headers = [f.name for f in SCHEMAS[name].fields[1:]]
        sheets[title] = {1: ["Title"], 2: headers} | {r.sheet_row + 2: list(r[1:]) for r in rows}
    whole = workbook(sheets, tmp_path)
    files = [(1, whole), (2, whole), (3, whole[:2000]), (4, None), (5, workbook({STOCKS_SHEET: sheets[STOCKS_SHEET]}, tmp_path))]
    source, out = f"{tmp_path}/tables", f"{tmp_path}/out"
    spark.createDataFrame([(i, "plan.xlsx", c) for i, c in files], SCHEMAS["plan_workbooks"]).write.parquet(f"{source}/plan_workbooks.parquet")
    found = jobs.workplan_workbook_checks(spark, source, output_dir=out)

    for name in ("reconcile_plan", "missing_stocks", "orphan_stocks_by_region", "threshold_by_coverage", "major_threshold_by_coverage",
                 "selected_stock_consistency", "relinked_stocks"):
        written = spark.read.parquet(f"{out}/{name}" if name == "relinked_stocks" else f"{out}/controls/{name}")
        single = normalise(getattr(jobs, name)(spark, tables).collect())
        for i in (1, 2):
            assert normalise(written.where(f"workbook_id = {i}").drop("workbook_id").collect()) == single, name
        assert written.where("workbook_id > 2").isEmpty()
    rows = [r for r in found.collect() if r.workbook_id == 1]
    for flag, name in (("uncovered_major", "uncovered_major_stocks"), ("missing", "missing_stocks"), ("orphan", "orphan_stocks")):
        assert sum(r[flag] for r in rows) == getattr(jobs, name)(spark, tables).count()
    assert all((r.relinked is None) == (r.sheet_row is None) for r in rows)
    problems = {r.workbook_id: r.problem for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert set(problems) == {3, 4, 5} and VARIABLES_SHEET in problems[5]


def test_each_plan_adds_up_its_own_years(spark):
    names = ["sheet_row", "ms", "implementation_years", "rfmo", "species", "biological_variable", "n_to_sample"]
    rows = [
        (1, "FRA", "2022-2024", "ICCAT", "Tuna", "Sex", "guidance"),
        (2, "FRA", "2022-2024", "ICCAT", "Tuna", "Sex", "40"),
        (3, "FRA", "2019-2021", "ICCAT", "Tuna", "Sex", "0"),
        (4, "FRA", "2022-2024", "IOTC", "Tuna", "Sex", "many"),
        (5, "FRA", "2017-2018", "ICCAT", "Tuna", "Sex", "10"),
        (6, "FRA", "2022", "ICCAT", "Tuna", "Sex", "10"),
        (7, "ESP", "2022-2024", "ICCAT", "Tuna", "Sex", "10"),
    ]
    sheet = table(spark, "workplan_variables", [dict(zip(names, r)) for r in rows]).selectExpr("7L AS workbook_id", "*")
    counted = [(2017, 1, None), (2019, 1, 5), (2022, 1, 6), (2024, 1, 4), (2025, 1, 100)]
    counts = spark.createDataFrame([(y, o, "Tuna", "Sex", n) for y, o, n in counted], "year int, ocean_code int, specie_name string, variable string, n long")
    found = comparisons.sampling_achievement(sheet, counts, WorkPlan())
    assert {r.sheet_row: (r.planned_n, r.sampled_n, r.achieved_pct) for r in found.collect()} == {
        2: (40, 10, 25), 3: (0, 5, None), 4: (None, 0, None), 5: (10, None, None)
    }


def test_gaps_count_each_states_latest_plan(spark):
    names = ["workbook_id", "sheet_row", "ms", "reference_period", "species", "avg_landings_t", "length_covered", "bio_selected"]
    rows = [
        (1, 1, "FRA", "18-20", "Cod", "9999", "N", "N"),
        (1, 2, "FRA", "18-20", "Cod", "9999", "Y", "N"),
        (2, 2, "FRA", "18-20", "Cod", "150", "N", "N"),
        (2, 3, "FRA", "18-20", "Cod", "120", "N", None),
        (3, 2, "ESP", "18-20", "Cod", " 60.5", "y", "N"),
        (3, 3, None, "18-20", "Cod", "5000", "Y", "Y"),
        (3, 4, "ESP", None, "Hake", "None", "N", "Y"),
        (4, 2, "PRT", "18-20", "Hake", "500", "Y", "N"),
    ]
    sheet = table(spark, "workplan_stocks", [dict(zip(names[1:], r[1:])) | {"comments": str(r[0])} for r in rows])
    found = comparisons.regional_sampling_gaps(sheet.withColumn("workbook_id", F.col("comments").cast("long")), WorkPlan())
    assert {(r.reference_period, r.species): (r.n_states, r.landings_t, r.n_covering, r.n_selecting, r.gap) for r in found.collect()} == {
        ("18-20", "Cod"): (2, 210.5, 0, 0, True), (None, "Hake"): (1, None, 0, 1, False), ("18-20", "Hake"): (1, 500, 1, 0, False)
    }
