"""Laws the results obey on the real tables: sums, idempotence and invariance."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from fishwork import jobs
from fishwork.config import DEFAULT_PLAN as PLAN
from fishwork.plans import controls, logbook, observer
from fishwork.sources.tables import Tables

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_fleet_shares_of_a_species_add_up_to_100(spark, data_root, dataset):
    shares = jobs.fleet_shares(spark, f"{data_root}/{dataset}")
    per_species = shares.groupBy("rfmo", "species").agg(
        F.sum("share_pct").alias("total"), F.count("share_pct").alias("known"), F.count(F.lit(1)).alias("fleets")
    )
    rows = per_species.where("known > 0").collect()
    assert rows
    for r in rows:
        assert r.known == r.fleets
        assert r.total == pytest.approx(100.0, abs=1e-9)


@pytest.mark.parametrize("dataset", DATASETS)
def test_relinking_twice_changes_nothing(spark, data_root, dataset):
    t = Tables(spark, f"{data_root}/{dataset}")
    stocks = controls.drop_guidance(t["workplan_stocks"])
    variables = controls.drop_guidance(t["workplan_variables"])
    once = controls.relinked_stocks(stocks, variables)
    twice = controls.relinked_stocks(once, variables)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


@pytest.mark.parametrize("dataset", DATASETS)
def test_repeated_measures_leave_longline_counts_unchanged(spark, data_root, dataset):
    t = Tables(spark, f"{data_root}/{dataset}")
    catches = t["longline_catches"]
    doubled = catches.withColumn("sizes", F.concat("sizes", "sizes")).withColumn("weights", F.concat("weights", "weights"))
    args = (t["observer_trips"], t["observer_vessels"], PLAN)
    once = observer.longline_variable_counts(catches, *args)
    again = observer.longline_variable_counts(doubled, *args)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


@pytest.mark.parametrize("dataset", DATASETS)
def test_filling_adds_only_zeros(spark, data_root, dataset):
    counts = jobs.sample_counts(spark, f"{data_root}/{dataset}")
    filled = observer.fill_sample_counts(counts, PLAN)
    non_length = counts.where("variable <> 'Length'")
    before = non_length.agg(F.sum("n"), F.count("n"), F.count(F.lit(1))).first()
    after = filled.agg(F.sum("n"), F.count("n"), F.count(F.lit(1))).first()
    assert after[0] == before[0]
    assert after[2] - before[2] == after[1] - before[1]
    assert filled.join(non_length, ["year", "ocean_code", "specie_name", "variable"], "left_anti").where("n <> 0").count() == 0


@pytest.mark.parametrize("dataset", DATASETS)
def test_sampling_frame_times_years_is_the_trip_count(spark, data_root, dataset):
    t = Tables(spark, f"{data_root}/{dataset}")
    assigned = logbook.trip_rfmo_assignment(logbook.landing_trips_extract(t["landing_trips"], t["logbook_vessels"], PLAN), PLAN)
    frame = logbook.sampling_frame_table(assigned, PLAN)
    total = sum(r.avg_psu for r in frame.collect()) * len(PLAN.reference_years)
    assert total == pytest.approx(assigned.where(F.col("vessel_type_code").isin(1, 2)).count())


@pytest.mark.parametrize("skip_nulls", [False, True])
@pytest.mark.parametrize("dataset", DATASETS)
def test_means_without_zero_rows_equal_filled_averages(spark, data_root, dataset, skip_nulls):
    plan = replace(PLAN, skip_nulls=skip_nulls)
    counts = jobs.sample_counts(spark, f"{data_root}/{dataset}", plan=plan)
    direct = {
        (r.ocean_code, r.species, r.variable): r.mean_individuals for r in observer.annual_means(counts, plan).collect()
    }
    filled = observer.variable_means(observer.fill_sample_counts(counts, plan), plan)
    averaged = {(r.ocean_code, r.species, r.variable): r.mean_individuals for r in filled.collect()}
    assert direct.keys() == averaged.keys()
    for key, value in averaged.items():
        assert direct[key] == (None if value is None else pytest.approx(value, rel=1e-12)), key
