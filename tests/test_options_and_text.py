"""Plan options, selection rules and the text forms of numbers."""

import math
import random
from dataclasses import replace

import pytest

from builders import table
from fishwork.config import DEFAULT_PLAN as PLAN
from fishwork.functions.expressions import landings_text, number_text, parse_number
from fishwork.plans import landings, observer, reports


def _observer(spark):
    trips = table(spark, "observer_trips", [{"trip_id": 1, "gear": "seine", "vessel_id": 1, "ocean_code": 1}])
    vessels = table(spark, "observer_vessels", [{"vessel_id": 1, "fleet_country": 41, "status": 1, "vessel_code": "1"}])
    return trips, vessels


def _seine_by_year(spark):
    rows = [(2017, "target"), (2018, "target"), (2017, "nontarget"), (2019, "nontarget")]
    return table(spark, "seine_lengths", [
        {"measure_id": i, "trip_id": 1, "route_date": f"{y}-06-01", "sample_kind": kind, "species_fao": "YFT",
         "species_name": "Thunnus albacares", "length_cm": 50, "count": 1}
        for i, (y, kind) in enumerate(rows)
    ])


def test_target_samples_follow_the_plan_years_unless_fixed(spark):
    trips, vessels = _observer(spark)
    seine = _seine_by_year(spark)
    default = observer.seine_variable_counts(seine, trips, vessels, PLAN)
    assert sorted((r.source, r.sampling_year) for r in default.collect()) == [("nontarget", 2019), ("target", 2018)]
    fixed = observer.seine_variable_counts(seine, trips, vessels, replace(PLAN, target_years=(2017, 2018, 2019)))
    assert sorted((r.source, r.sampling_year) for r in fixed.collect()) == [
        ("nontarget", 2019), ("target", 2017), ("target", 2018)
    ]


def _counts(spark, rows):
    return spark.createDataFrame(
        [(y, "Other regions", o, s, v, n) for (y, o, s, v, n) in rows],
        "year int, region string, ocean_code int, specie_name string, variable string, n bigint",
    )


def _template(spark, rows):
    return table(spark, "stock_template", [
        {"template_row": i, "region": r, "rfmo": f, "species": s, "area": a} for i, (r, f, s, a) in enumerate(rows, 1)
    ])


NO_PORT = "landing_year int, ocean_code int, specie_name string, n_measured bigint"


def test_sample_species_names_are_renamed_only_on_request(spark):
    counts = _counts(spark, [(2019, 1, "Makaira nigricans", "Weight", 3)])
    template = _template(spark, [("Other regions", "ICCAT", "Makaira nigricans (or mazara)", "All areas")])
    port = spark.createDataFrame([], NO_PORT)
    plain = reports.biological_variables_table(reports.variable_means_from(counts, PLAN), template, PLAN)
    assert plain.count() == 0
    aliased_plan = replace(PLAN, alias_samples=True)
    aliased = reports.biological_variables_table(reports.variable_means_from(counts, aliased_plan), template, aliased_plan)
    assert sorted(r.biological_variable for r in aliased.collect()) == ["Age", "Fecundity", "Maturity", "Sex", "Weight"]
    assert {r.comments for r in aliased.collect()} == {'Identified by "Makaira nigricans" in our national database'}
    flags = reports.stock_sampling_flags(template, counts, port, aliased_plan).first()
    assert (flags.length_covered, flags.bio_selected) == ("N", "Y")


def test_flags_ignore_area_and_need_the_region(spark):
    counts = _counts(spark, [
        (2018, 1, "Xiphias gladius", "Length", 0), (2019, 1, "Xiphias gladius", "Length", 0),
        (2020, 1, "Xiphias gladius", "Length", 0),
        (2019, 2, "Thunnus obesus", "Sex", 0),
    ])
    template = _template(spark, [
        ("Other regions", "ICCAT", "Xiphias gladius", "North"),
        ("Other regions", "ICCAT", "Xiphias gladius", "South"),
        ("Mediterranean", "ICCAT", "Xiphias gladius", "All areas"),
        ("Other regions", "IOTC", "Thunnus obesus", "All areas"),
        ("Other regions", "ICCAT", "Thunnus obesus", "All areas"),
    ])
    port = spark.createDataFrame([], NO_PORT)
    got = sorted(
        (r.template_row, r.length_covered, r.bio_selected)
        for r in reports.stock_sampling_flags(template, counts, port, PLAN).collect()
    )
    # Length rows alone open no means; all-zero means still select.
    assert got == [(1, "Y", "N"), (2, "Y", "N"), (3, "N", "N"), (4, "N", "Y"), (5, "N", "N")]


def test_zero_eu_total_has_no_share(spark):
    catches = table(spark, "catch_statistics", [
        {"record_id": 1, "rfmo": "ICCAT", "year": 2019, "fleet": "EU.FRA", "species": "Sarda sarda", "tonnes": 0},
        {"record_id": 2, "rfmo": "ICCAT", "year": 2019, "fleet": "EU.ESP", "species": "Sarda sarda", "tonnes": 0},
    ])
    template = _template(spark, [("Other regions", "ICCAT", "Sarda sarda", "All areas")])
    row = landings.stock_landings(template, catches, PLAN).first()
    assert (row.avg_landings, row.eu_share, row.eu_share_pct) == ("0", "None", None)


def _python_text(x: float) -> str:
    if x == 0:
        return "0"
    text = f"{x:.15g}"
    if "e" in text:
        mantissa, exp = text.split("e")
        if "." in mantissa:
            mantissa = mantissa.rstrip("0").rstrip(".")
        return f"{mantissa}e{exp}"
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return text


def test_number_text_has_15_significant_digits_and_no_padding(spark):
    rng = random.Random(7)
    values = [0.0, -0.0, 1.0, -1.0, 25.0, 100000.0, 1 / 3, 2 / 3, 100 / 7, 123456789012.5, 0.1 + 0.2, 1e-5, 12345.678,
              99.99999999999999, 47.95554731462835, 0.00012345678901234567, 2.5e-7, 3e15, 999999999999999.9, -47.5]
    values += [rng.uniform(0, 100) for _ in range(2000)]
    values += [rng.randint(0, 10**6) / rng.randint(1, 97) for _ in range(2000)]
    values += [float(rng.randint(0, 10**9)) for _ in range(50)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = {r.i: r.t for r in df.select("i", number_text("x").alias("t")).collect()}
    for i, v in enumerate(values):
        text = got[i]
        assert float(text) == pytest.approx(v, rel=1e-14, abs=1e-300), (v, text)
        if "e" not in text and "." in text:
            assert not text.endswith("0"), text
        digits = text.split("e")[0].replace("-", "").replace(".", "").lstrip("0")
        assert len(digits) <= 15, text
        if v == 0 or 1e-4 <= abs(v) < 999999999999999.5:
            assert text == _python_text(v), (v, text)


def test_number_text_of_null_and_missing(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (80667.9,)], "x double")
    assert [r.t for r in df.select(number_text("x", "None").alias("t")).collect()] == ["None", "NaN", "80667.9"]
    assert [r.t for r in df.select(landings_text("x").alias("t")).collect()] == ["None", "None", "80667"]


def test_landings_cell_read_as_a_number(spark):
    cells = [" 250 ", "200", "199.99", "None", None, "NaN", "1,5e3", "abc", "", "2e2", "-300"]
    cells += ["250d", "250f", "0x1p9", "Infinity", "\u00a0250\u00a0", "250.", ".5"]
    df = spark.createDataFrame([(c,) for c in cells], "t string")
    got = [r.v for r in df.select(parse_number("t").alias("v")).collect()]
    assert got == [250.0, 200.0, 199.99, None, None, None, None, None, None, 200.0, -300.0] + [None] * 4 + [250.0, 250.0, 0.5]
    assert not any(isinstance(v, float) and math.isnan(v) for v in got)


def test_skip_nulls_leaves_missing_values_out(spark):
    catches = table(spark, "catch_statistics", [
        {"record_id": 1, "rfmo": "IOTC", "year": 2018, "fleet": "EU.FRANCE", "species": "Thunnus obesus", "tonnes": 100},
        {"record_id": 2, "rfmo": "IOTC", "year": 2019, "fleet": "EU.ESP", "species": "Thunnus obesus", "tonnes": None},
        {"record_id": 3, "rfmo": "IOTC", "year": 2018, "fleet": "EU.ESP", "species": "Thunnus obesus", "tonnes": 300},
    ])
    template = _template(spark, [("Other regions", "IOTC", "Thunnus obesus", "All areas")])
    loose = replace(PLAN, skip_nulls=True)
    strict_row = landings.stock_landings(template, catches, PLAN).first()
    loose_row = landings.stock_landings(template, catches, loose).first()
    assert (strict_row.avg_landings, strict_row.eu_share) == ("33", "None")
    assert (loose_row.avg_landings, loose_row.eu_share) == ("33", "25")
    shares = {r.fleet: r.share_pct for r in landings.fleet_shares(catches, loose).collect()}
    assert shares == {"EU.FRANCE_total": pytest.approx(25.0), "EU.ESP": pytest.approx(75.0)}

    trips, vessels = _observer(spark)
    seine = table(spark, "seine_lengths", [
        {"measure_id": i, "trip_id": 1, "route_date": "2019-06-01", "sample_kind": "nontarget", "species_fao": "YFT",
         "species_name": "Thunnus albacares", "length_cm": length, "count": count, "sex": sex}
        for i, (length, count, sex) in enumerate([(50, 2, "Male"), (40, None, "Female")])
    ])
    strict_counts = dict((r.variable, r.n) for r in observer.seine_variable_counts(seine, trips, vessels, PLAN).collect())
    loose_counts = dict((r.variable, r.n) for r in observer.seine_variable_counts(seine, trips, vessels, loose).collect())
    assert strict_counts == {"Length": None, "Sex": None}
    assert loose_counts == {"Length": 2, "Sex": 2}

    counts = _counts(spark, [(2018, 1, "A", "Weight", 6), (2019, 1, "A", "Weight", None), (2020, 1, "A", "Weight", 3)])

    def means(plan):
        filled = observer.fill_sample_counts(counts, plan)
        return {r.variable: r.mean_individuals for r in observer.variable_means(filled, plan).collect()}

    assert means(PLAN)["Weight"] is None
    assert means(loose)["Weight"] == pytest.approx(4.5)
