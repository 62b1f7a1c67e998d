"""Hand-worked cases: small inputs whose results are worked out by hand."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from builders import table
from fishwork.config import DEFAULT_PLAN as PLAN
from fishwork.plans import controls, landings, logbook, observer, reports
from fishwork.sources.schemas import SCHEMAS


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# --------------------------------------------------------------------------
# Landings
# --------------------------------------------------------------------------

def _catches(spark, extra=()):
    base = [
        (2018, "EU.FRANCE", 100),
        (2019, "EU.FRANCE.X", 51),
        (2018, "EU.ESP", 453),
        (2018, "JPN", 999),
        (2017, "EU.FRANCE", 999),
        *extra,
    ]
    return table(
        spark,
        "catch_statistics",
        [
            {"record_id": i, "rfmo": "IOTC", "year": y, "fleet": f, "species": "Thunnus albacares", "tonnes": t}
            for i, (y, f, t) in enumerate(base)
        ],
    )


def _template(spark):
    return table(
        spark,
        "stock_template",
        [
            {"template_row": 1, "region": "Other regions", "rfmo": "IOTC", "species": "Thunnus albacares", "area": "All areas"},
            {"template_row": 2, "region": "Other regions", "rfmo": "IOTC", "species": "Xiphias gladius", "area": "All areas"},
            {"template_row": 3, "region": "Mediterranean", "rfmo": "GFCM", "species": "Thunnus albacares", "area": "GSA 7"},
        ],
    )


def test_average_and_share_of_national_landings(spark):
    out = landings.stock_landings(_template(spark), _catches(spark), PLAN)
    assert rows_of(out, "template_row", "avg_landings", "eu_share") == [(1, "50", "25"), (2, "None", "None")]
    assert out.columns == list(landings.STOCK_LANDINGS_COLUMNS)


def test_one_missing_tonnage_blanks_the_share_only(spark):
    out = landings.stock_landings(_template(spark), _catches(spark, [(2020, "EU.ESP", None)]), PLAN)
    assert rows_of(out, "template_row", "avg_landings", "eu_share", "eu_share_pct") == [
        (1, "50", "None", None),
        (2, "None", "None", None),
    ]


def test_consolidated_fleets_and_shares(spark):
    shares = landings.fleet_shares(_catches(spark), PLAN)
    got = {r["fleet"]: r["share_pct"] for r in shares.collect()}
    assert got == {"EU.FRANCE_total": pytest.approx(25.0), "EU.ESP": pytest.approx(75.0)}


def test_species_renames_and_comments(spark):
    catches = table(
        spark,
        "catch_statistics",
        [
            {"record_id": 1, "rfmo": "IOTC", "year": 2018, "fleet": "EU.FRANCE", "species": "Carcharhinus falciformis", "tonnes": 3},
            {"record_id": 2, "rfmo": "ICCAT", "year": 2018, "fleet": "EU.FRA", "species": "Carcharhinus falciformis", "tonnes": 3},
            {"record_id": 3, "rfmo": "ICCAT", "year": 2018, "fleet": "EU.FRA", "species": "Mobulidae", "tonnes": 3},
            {"record_id": 4, "rfmo": "IOTC", "year": 2018, "fleet": "EU.FRANCE", "species": "Mobulidae", "tonnes": 3},
        ],
    )
    names = rows_of(landings.template_species_names(catches, PLAN), "rfmo", "species", "template_species")
    assert names == [
        ("ICCAT", "Carcharhinus falciformis", "Carcharhinus falciformis"),
        ("ICCAT", "Mobulidae", "Mobula spp."),
        ("IOTC", "Carcharhinus falciformis", "Carcharhinus falciformes"),
        ("IOTC", "Mobulidae", "Mobulidae"),
    ]


# --------------------------------------------------------------------------
# Seine counts
# --------------------------------------------------------------------------

def _observer(spark, gear="seine", ocean=1):
    trips = table(spark, "observer_trips", [{"trip_id": 1, "gear": gear, "vessel_id": 1, "ocean_code": ocean}])
    vessels = table(spark, "observer_vessels", [{"vessel_id": 1, "fleet_country": 1, "status": 1, "vessel_code": "1"}])
    return trips, vessels


def _seine(spark, rows):
    return table(
        spark,
        "seine_lengths",
        [
            {"measure_id": i, "trip_id": 1, "route_date": "2019-05-01", "sample_kind": "nontarget",
             "species_fao": "FAL", "species_name": "Carcharhinus falciformis",
             "length_cm": length, "weight_kg": weight, "count": count, "sex": sex}
            for i, (length, weight, count, sex) in enumerate(rows)
        ],
    )


G2 = [(50, None, 2, "Male"), (0, 4.5, 3, "Unknown"), (60, 0, 5, None)]


def test_seine_gates_and_whole_group_weight(spark):
    trips, vessels = _observer(spark)
    out = observer.seine_variable_counts(_seine(spark, G2), trips, vessels, PLAN)
    assert rows_of(out, "variable", "n") == [("Length", 7), ("Sex", 2), ("Weight", 10)]
    measured = observer.seine_variable_counts(_seine(spark, G2), trips, vessels, replace(PLAN, seine_weight_basis="measured"))
    assert dict(rows_of(measured, "variable", "n"))["Weight"] == 3


def test_seine_without_a_weighed_row_has_no_weight(spark):
    trips, vessels = _observer(spark)
    out = observer.seine_variable_counts(_seine(spark, [G2[0], G2[2]]), trips, vessels, PLAN)
    assert rows_of(out, "variable", "n") == [("Length", 7), ("Sex", 2)]


def test_seine_lengths_round_half_away_from_zero(spark):
    trips, vessels = _observer(spark)
    rows = [(0.4, None, 1, None), (0.5, None, 10, None), (0.6, None, 100, None), (None, None, 1000, None)]
    out = observer.seine_variable_counts(_seine(spark, rows), trips, vessels, PLAN)
    assert rows_of(out, "variable", "n") == [("Length", 110)]
    samples = observer.seine_samples(_seine(spark, rows), trips, vessels, PLAN, "nontarget")
    assert sorted(r["length"] for r in samples.collect() if r["length"] is not None) == [0, 1, 1]


def test_seine_null_count_blanks_only_its_variables(spark):
    trips, vessels = _observer(spark)
    rows = [(50, None, 2, "Male"), (40, None, None, None), (0, 3, 4, None)]
    got = dict(rows_of(observer.seine_variable_counts(_seine(spark, rows), trips, vessels, PLAN), "variable", "n"))
    assert got == {"Length": None, "Sex": 2, "Weight": None}


def test_foreign_or_oceanless_trips_are_left_out(spark):
    trips = table(spark, "observer_trips", [
        {"trip_id": 1, "gear": "seine", "vessel_id": 1, "ocean_code": None},
        {"trip_id": 2, "gear": "seine", "vessel_id": 2, "ocean_code": 1},
    ])
    vessels = table(spark, "observer_vessels", [
        {"vessel_id": 1, "fleet_country": 1}, {"vessel_id": 2, "fleet_country": 99},
    ])
    seine = _seine(spark, G2).withColumn("trip_id", F.when(F.col("measure_id") == 0, 1).otherwise(2).cast("long"))
    assert observer.seine_variable_counts(seine, trips, vessels, PLAN).count() == 0


# --------------------------------------------------------------------------
# Longline counts
# --------------------------------------------------------------------------

def _longline(spark, sizes_a=(100, 110), weights_a=(20, 18)):
    base = {"trip_id": 1, "setting_end_at": "2019-03-01 10:00:00", "hauling_end_at": "2019-03-02 10:00:00",
            "species_fao": "SWO", "species_name": "Xiphias gladius"}
    return table(spark, "longline_catches", [
        {**base, "catch_id": 1, "count": 2, "sex": "Female",
         "sizes": [{"size_type": "FL", "size_cm": s} for s in sizes_a],
         "weights": [{"weight_type": "RWT", "weight_kg": w} for w in weights_a]},
        {**base, "catch_id": 2, "count": 2, "maturity": "Mature", "sizes": [], "weights": []},
        {**base, "catch_id": 3, "count": 7, "sizes": [], "weights": []},
    ])


def test_longline_counts(spark):
    trips, vessels = _observer(spark, gear="longline")
    out = observer.longline_variable_counts(_longline(spark), trips, vessels, PLAN)
    assert dict(rows_of(out, "variable", "n")) == {
        "Length": 4, "Weight": 4, "Sex": 2, "Maturity": 2, "Age": 0, "Fecundity": 0,
    }
    sized = observer.longline_variable_counts(_longline(spark), trips, vessels, replace(PLAN, longline_require_size=True))
    assert dict(rows_of(sized, "variable", "n"))["Length"] == 2


def test_repeating_a_measure_leaves_longline_counts_unchanged(spark):
    trips, vessels = _observer(spark, gear="longline")
    once = observer.longline_variable_counts(_longline(spark), trips, vessels, PLAN)
    twice = observer.longline_variable_counts(
        _longline(spark, sizes_a=(100, 100, 110), weights_a=(20, 20, 18)), trips, vessels, PLAN
    )
    assert rows_of(once, "variable", "n") == rows_of(twice, "variable", "n")


def test_longline_pairs_every_size_with_every_weight(spark):
    trips, vessels = _observer(spark, gear="longline")
    samples = observer.longline_samples(_longline(spark), trips, vessels, PLAN)
    assert rows_of(samples.groupBy("catch_id").count(), "catch_id", "count") == [(1, 4), (2, 1), (3, 1)]
    profiles = observer.longline_catch_profiles(_longline(spark), trips, vessels, PLAN)
    assert rows_of(profiles, "catch_id", "n_weights", "has_size", "valid_sex", "has_maturity") == [
        (1, 2, True, True, False),
        (2, 0, False, False, True),
    ]


def test_longline_filters_on_hauling_year_but_reports_setting_year(spark):
    trips, vessels = _observer(spark, gear="longline")
    catches = _longline(spark).withColumn("setting_end_at", F.lit("2017-12-31 22:00:00").cast("timestamp_ntz"))
    out = observer.longline_variable_counts(catches, trips, vessels, PLAN)
    assert {r["year"] for r in out.collect()} == {2017}


# --------------------------------------------------------------------------
# Filling and means
# --------------------------------------------------------------------------

def _counts(spark, rows):
    return spark.createDataFrame(
        [(y, 1, s, v, n) for (y, s, v, n) in rows], "year int, ocean_code int, specie_name string, variable string, n bigint"
    )


def test_means_fill_missing_years_and_variables(spark):
    counts = _counts(spark, [
        (2018, "A", "Weight", 6), (2020, "A", "Weight", 3),
        (2017, "B", "Sex", 3), (2018, "B", "Sex", 3), (2019, "B", "Sex", 3),
        (2017, "C", "Sex", 4), (2018, "C", "Sex", 4),
        (2018, "D", "Length", 9), (2019, "D", "Length", 9), (2020, "D", "Length", 9),
    ])
    means = observer.variable_means(observer.fill_sample_counts(counts, PLAN), PLAN)
    got = {(r["species"], r["variable"]): r["mean_individuals"] for r in means.collect()}
    assert got[("A", "Weight")] == 3
    assert all(got[("A", v)] == 0 for v in ("Age", "Fecundity", "Maturity", "Sex"))
    assert got[("B", "Sex")] == 3
    assert got[("C", "Sex")] == 2
    assert not any(s == "D" for s, _ in got)
    filled = observer.fill_sample_counts(counts, PLAN)
    assert filled.where("specie_name = 'C' AND variable = 'Sex'").count() == 4


def test_filling_preserves_totals(spark):
    counts = _counts(spark, [(2018, "A", "Weight", 6), (2016, "A", "Sex", 5), (2019, "B", "Maturity", 1)])
    filled = observer.fill_sample_counts(counts, PLAN)
    assert filled.agg(F.sum("n")).first()[0] == 12
    assert filled.count() == 16 + 15


# --------------------------------------------------------------------------
# Coverage
# --------------------------------------------------------------------------

def test_coverage_does_not_pool_sea_and_port_years(spark):
    counts = _counts(spark, [
        (2018, "SEA", "Length", 1), (2019, "SEA", "Length", 1), (2020, "SEA", "Length", 0),
        (2018, "MIX", "Length", 1), (2019, "MIX", "Length", 1),
    ])
    port = spark.createDataFrame(
        [(2018, 2, "PORT", 5), (2019, 2, "PORT", 5), (2020, 2, "PORT", 5), (2020, 1, "MIX", 5)],
        "landing_year int, ocean_code int, specie_name string, n_measured bigint",
    )
    got = rows_of(reports.length_coverage(counts, port, PLAN), "rfmo", "species")
    assert got == [("ICCAT", "SEA"), ("IOTC", "PORT")]


# --------------------------------------------------------------------------
# Trips and the sampling frame
# --------------------------------------------------------------------------

def test_sampling_frame(spark):
    vessels = table(spark, "logbook_vessels", [
        {"vessel_id": 1, "vessel_name": "A", "flag_country_code": 1, "simple_type_code": 1, "simple_type_label": "Senneur"},
        {"vessel_id": 2, "vessel_name": "B", "flag_country_code": 41, "simple_type_code": 2, "simple_type_label": "Canneur"},
        {"vessel_id": 3, "vessel_name": "C", "flag_country_code": 1, "simple_type_code": 3, "simple_type_label": "Palangrier"},
    ])
    trips = table(spark, "landing_trips", [
        {"trip_id": 1, "vessel_id": 1, "landing_date": "2018-02-01", "harbour_name": "KERVAL", "harbour_ocean_code": 1},
        {"trip_id": 2, "vessel_id": 1, "landing_date": "2018-06-01", "harbour_name": "KERVAL", "harbour_ocean_code": 1},
        {"trip_id": 3, "vessel_id": 1, "landing_date": "2020-06-01", "harbour_name": "KERVAL", "harbour_ocean_code": 1},
        {"trip_id": 4, "vessel_id": 2, "landing_date": "2019-06-01", "harbour_name": "DUBAI"},
        {"trip_id": 5, "vessel_id": 1, "landing_date": "2019-06-01", "harbour_name": "QUAI INCONNU"},
        {"trip_id": 6, "vessel_id": 3, "landing_date": "2019-06-01", "harbour_name": "KERVAL", "harbour_ocean_code": 1},
        {"trip_id": 7, "vessel_id": 1, "landing_date": "2021-01-01", "harbour_name": "KERVAL", "harbour_ocean_code": 1},
    ])
    assigned = logbook.trip_rfmo_assignment(logbook.landing_trips_extract(trips, vessels, PLAN), PLAN)
    frame = rows_of(logbook.sampling_frame_table(assigned, PLAN), "rfmo", "avg_psu", "vessel_type")
    assert frame == [("ICCAT", 1.0, "PS"), ("IOTC", pytest.approx(1 / 3), "BB"), ("error", pytest.approx(1 / 3), "PS")]
    annual = rows_of(logbook.annual_trip_counts(assigned, PLAN), "rfmo", "vessel_type_code", "year", "n_trips")
    assert ("ICCAT", 1, 2019, 0) in annual and ("ICCAT", 1, 2018, 2) in annual and len(annual) == 9


# --------------------------------------------------------------------------
# Workbook controls
# --------------------------------------------------------------------------

def _sheets(spark):
    stocks = [
        {"sheet_row": 1, "ms": "guidance text", "region": "guidance"},
        {"sheet_row": 2, "species": "a", "avg_landings_t": "200", "threshold_rule": "None", "length_covered": "N", "bio_selected": "N"},
        {"sheet_row": 3, "species": "b", "avg_landings_t": "50", "threshold_rule": "None", "length_covered": "Y", "bio_selected": "Y"},
        {"sheet_row": 4, "species": "c", "avg_landings_t": None, "threshold_rule": "None", "length_covered": "N", "bio_selected": "Y"},
        {"sheet_row": 5, "species": "d", "avg_landings_t": "None", "threshold_rule": "None", "length_covered": "N", "bio_selected": "N"},
    ]
    variables = [
        {"sheet_row": 1, "ms": "guidance text"},
        {"sheet_row": 2, "species": "a", "biological_variable": "Sex"},
        {"sheet_row": 3, "species": "a", "biological_variable": "Sex"},
        {"sheet_row": 4, "species": "a", "biological_variable": "Weight"},
        {"sheet_row": 5, "species": "c", "biological_variable": "Age"},
        {"sheet_row": 6, "species": "d", "biological_variable": "Age"},
        {"sheet_row": 7, "species": "e", "biological_variable": "Age"},
    ]
    key = {"ms": "FRA", "region": "R", "rfmo": "ICCAT", "area": "All areas"}
    s = table(spark, "workplan_stocks", [r if r["sheet_row"] == 1 else {**key, **r} for r in stocks])
    v = table(spark, "workplan_variables", [r if r["sheet_row"] == 1 else {**key, **r} for r in variables])
    return s, v


def test_workbook_controls(spark):
    checks = controls.workbook_checks(*_sheets(spark), PLAN)
    c = checks.controls
    assert rows_of(checks.relinked, "species", "bio_selected") == [("a", "Y"), ("b", "N"), ("c", "Y"), ("d", "Y")]
    assert dict(rows_of(c["variables_per_stock"], "species", "n_var"))["a"] == 2
    assert rows_of(c["threshold_by_coverage"], "threshold_rule", "length_covered", "n") == [("None", "N", 3), ("None", "Y", 1)]
    assert rows_of(c["major_threshold_by_coverage"], "threshold_rule", "length_covered", "n") == [("None", "N", 1)]
    assert rows_of(c["uncovered_major_stocks"], "species") == [("a",)]
    assert rows_of(c["missing_stocks"], "species") == [("b",)]
    assert rows_of(c["missing_stocks_by_region"], "region", "n") == [("R", 1)]
    assert rows_of(c["orphan_stocks"], "species") == [("c",), ("e",)]
    assert rows_of(c["orphan_stocks_by_region"], "region", "n") == [("R", 2)]
    assert rows_of(c["matched_stocks_by_region"], "region", "n") == [("R", 2)]
    assert rows_of(c["selected_stock_consistency"], "species", "in_variables") == [("a", "Y"), ("c", "Y"), ("d", "Y")]
    rec = rows_of(c["reconcile_plan"], "species", "in_stocks", "in_variables")
    assert rec == [("a", True, True), ("b", True, False), ("c", True, True), ("d", True, True), ("e", False, True)]


def test_relinking_is_idempotent(spark):
    stocks, variables = _sheets(spark)
    s, v = controls.drop_guidance(stocks), controls.drop_guidance(variables)
    once = controls.relinked_stocks(s, v)
    twice = controls.relinked_stocks(once, v)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_contingency_keeps_empty_cells_and_ignores_nulls(spark):
    df = spark.createDataFrame(
        [("x", "Y"), ("x", "Y"), ("z", None), (None, "N"), ("z", "Y")], "threshold_rule string, length_covered string"
    )
    got = rows_of(controls.threshold_by_coverage(df), "threshold_rule", "length_covered", "n")
    assert got == [("x", "N", 0), ("x", "Y", 2), ("z", "N", 0), ("z", "Y", 1)]


def test_landings_text_is_read_as_a_number(spark):
    df = table(spark, "workplan_stocks", [
        {"sheet_row": i, "avg_landings_t": t, "threshold_rule": "None", "length_covered": "N"}
        for i, t in enumerate([" 250 ", "12,5", "NaN", "None", None, "199.99", "200"], start=2)
    ])
    assert rows_of(controls.uncovered_major_stocks(df, PLAN), "sheet_row") == [(2,), (8,)]


def test_schemas_cover_every_table():
    assert set(SCHEMAS) >= {"catch_statistics", "seine_lengths", "workplan_stocks"}
