"""Physical plans: no Python in the reports, no cartesian products, filters at the scan."""

import pytest

from fishwork import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["stocks_table", "biological_variables_table", "sampling_frame_table", "sample_counts", "reconcile_plan",
     "threshold_by_coverage", "longline_fleet_activity", "landings_detail", "fleet_shares"],
)
def test_reports_stay_in_the_jvm(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "Python" not in text and "ArrowEval" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def _scan_filters(text: str, column: str) -> str:
    """Pushed filters of the scan whose read schema holds ``column``."""
    scans = [line for line in text.splitlines() if "PushedFilters" in line and f"{column}:" in line]
    assert scans, f"no scan reads {column}"
    line = scans[0]
    return line[line.index("PushedFilters"):line.index("ReadSchema")]


def test_period_filters_reach_the_scans(spark, data_root):
    text = plan_text(jobs.seine_bycatch_samples(spark, f"{data_root}/sf0.001"))
    pushed = _scan_filters(text, "route_date")
    assert "GreaterThanOrEqual(route_date,2018-01-01)" in pushed and "LessThan(route_date,2021-01-01)" in pushed
    text = plan_text(jobs.longline_samples(spark, f"{data_root}/sf0.001"))
    pushed = _scan_filters(text, "hauling_end_at")
    assert "GreaterThanOrEqual(hauling_end_at" in pushed and "LessThan(hauling_end_at" in pushed
    text = plan_text(jobs.eu_species_totals(spark, f"{data_root}/sf0.001"))
    assert "StringStartsWith(fleet,EU.)" in _scan_filters(text, "fleet")


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan_text(jobs.sampling_frame_table(spark, f"{data_root}/sf0.001"))
    scan = [line for line in text.splitlines() if "landing_trips" in line and "ReadSchema" in line][0]
    assert "recorded_at" not in scan and "departure_date" not in scan


def test_results_do_not_depend_on_partitioning(spark, data_root):
    tables = f"{data_root}/odd"
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, jobs.stocks_table(spark, tables).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, jobs.stocks_table(spark, tables).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


@pytest.mark.parametrize(
    "name", ["stocks_table", "biological_variables_table", "variable_means", "filled_sample_counts", "sample_counts"]
)
def test_no_group_of_rows_is_gathered(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "collect_list" not in text and "collect_set" not in text
