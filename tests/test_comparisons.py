"""Sources held against each other, and observed fleet activity: small inputs with results worked out by hand."""

from decimal import Decimal

from builders import table
from fishwork.config import DEFAULT_PLAN as PLAN
from fishwork.plans import comparisons, logbook


def rows_of(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def _logbook(spark):
    """National seiner 1, national longliner 2 and foreign seiner 3."""
    vessels = table(spark, "logbook_vessels", [
        {"vessel_id": 1, "vessel_name": "A", "flag_country_code": 1, "simple_type_code": 1},
        {"vessel_id": 2, "vessel_name": "B", "flag_country_code": 41, "simple_type_code": 3},
        {"vessel_id": 3, "vessel_name": "C", "flag_country_code": 7, "simple_type_code": 1},
    ])
    trips = table(spark, "landing_trips", [
        {"trip_id": 10, "vessel_id": 1, "landing_date": "2018-01-01", "harbour_ocean_code": 1, "harbour_name": "ABIDJAN"},
        {"trip_id": 11, "vessel_id": 1, "landing_date": "2018-12-31", "harbour_name": "RIBEIRA"},
        {"trip_id": 12, "vessel_id": 2, "landing_date": "2019-05-01", "harbour_ocean_code": 2, "harbour_name": "VICTORIA"},
        {"trip_id": 13, "vessel_id": 3, "landing_date": "2019-05-01", "harbour_ocean_code": 2, "harbour_name": "VICTORIA"},
        {"trip_id": 14, "vessel_id": 1, "landing_date": "2020-05-01", "harbour_name": "NOWHERE"},
        {"trip_id": 15, "vessel_id": 1, "landing_date": "2021-01-01", "harbour_ocean_code": 1, "harbour_name": "ABIDJAN"},
    ])
    return trips, vessels


def _observers(spark):
    seiner = {"vessel_type_code": "6", "status": 1, "fleet_country": 1}
    longliner = {"vessel_type_code": "7", "status": 1, "fleet_country": 1}
    vessels = table(spark, "observer_vessels", [
        {"vessel_id": 1, "vessel_code": "5", **seiner},
        {"vessel_id": 2, "vessel_code": "6", **seiner, "status": 0},
        {"vessel_id": 3, "vessel_code": "70", **longliner, "length_m": 9},
        {"vessel_id": 4, "vessel_code": "070", **longliner, "length_m": 9},
        {"vessel_id": 5, "vessel_code": "71", **longliner, "length_m": 10},
    ])
    atlantic = {"ocean_code": 1, "ocean_label": "Atlantic Ocean"}
    trips = table(spark, "observer_trips", [
        {"trip_id": 1, "gear": "seine", "vessel_id": 1, "program_code": "5", "end_date": "2018-03-01", **atlantic},
        {"trip_id": 2, "gear": "seine", "vessel_id": 1, "program_code": "5", "end_date": "2020-03-01", "ocean_code": 3},
        {"trip_id": 3, "gear": "seine", "vessel_id": 1, "program_code": "5 ", "end_date": "2018-03-01", **atlantic},
        {"trip_id": 4, "gear": "seine", "vessel_id": 2, "program_code": "5", "end_date": "2018-03-01", **atlantic},
        {"trip_id": 5, "gear": "seine", "vessel_id": 1, "program_code": "5", "end_date": "2017-12-31", **atlantic},
        {"trip_id": 6, "gear": "seine", "vessel_id": 1, "program_code": "5", "end_date": "2018-03-01"},
        *[{"trip_id": 10 + i, "gear": "longline", "vessel_id": v, "end_date": "2018-03-01"} for i, v in enumerate((3, 3, 4, 5))],
    ])
    return trips, vessels


def test_observer_coverage_counts_both_sides(spark):
    assigned = logbook.trip_rfmo_assignment(logbook.landing_trips_extract(*_logbook(spark), PLAN), PLAN)
    got = comparisons.observer_coverage(assigned, *_observers(spark), PLAN)
    assert rows_of(got, "year", "rfmo", "fleet_trips", "observed_trips", "coverage_pct") == [
        (2018, "ICCAT", 2, 1, 50.0),
        (2020, "error", 1, 1, 100.0),
    ]


def test_port_totals_are_unknown_with_one_unknown_count(spark):
    lengths = table(spark, "port_lengths", [
        {"frequency_id": i, "trip_id": trip, "species_name": name, "number": n}
        for i, (trip, name, n) in enumerate([(10, "a", 2), (10, "a", 3), (12, "a", 4), (12, "b", 1), (12, "b", None), (11, "a", 9), (13, "a", 9)])
    ])
    got = logbook.port_length_totals(lengths, *_logbook(spark), PLAN)
    assert rows_of(got, "landing_year", "ocean_code", "specie_name", "n_measured") == [
        (2018, 1, "a", 5), (2019, 2, "a", 4), (2019, 2, "b", None),
    ]


def test_landings_of_logbooks_and_statistics(spark):
    lots = table(spark, "landing_lots", [
        {"lot_id": i, "trip_id": trip, "species_name": name, "weight_t": t}
        for i, (trip, name, t) in enumerate([
            (10, "Mobulidae", 1.5), (11, "Mobulidae", 2), (11, "Mobulidae", None), (12, "Mobulidae", 4),
            (13, "Mobulidae", 8), (14, "Makaira nigricans", 3), (15, "Mobulidae", 16),
        ])
    ])
    catches = table(spark, "catch_statistics", [
        {"record_id": i, "rfmo": "ICCAT", "year": 2018, "fleet": fleet, "species": "Mobulidae", "tonnes": t}
        for i, (fleet, t) in enumerate([("EU.FRA", 10), ("EU.FRA.X", None), ("EU.ESP", 5)])
    ])
    got = comparisons.landings_source_comparison(lots, *_logbook(spark), catches, PLAN)
    cols = ("year", "rfmo", "species", "logbook_t", "statistics_t", "difference_t", "logbook_unknown", "statistics_unknown")
    assert rows_of(got, *cols) == [
        (2018, "ICCAT", "Mobula spp.", Decimal("3.5"), Decimal(10), Decimal("-6.5"), 1, 1),
        (2019, "IOTC", "Mobulidae", Decimal(4), Decimal(0), Decimal(4), 0, 0),
        (2020, "error", "Makaira nigricans", Decimal(3), Decimal(0), Decimal(3), 0, 0),
    ]


def test_plan_against_data_keeps_both_sides(spark):
    stock = {"ms": "FRA", "rfmo": "IOTC", "species": "a", "length_covered": "Y", "bio_selected": "N"}
    declared = table(spark, "workplan_stocks", [
        {"sheet_row": 1, **stock, "region": "guidance"},
        {"sheet_row": 2, **stock, "avg_landings_t": " 12 ", "eu_share_pct": "3,5"},
        {"sheet_row": 3, **stock, "area": "North", "avg_landings_t": "7"},
    ])
    computed = spark.createDataFrame(
        [(1, None, "IOTC", "a", None, "13", 4.0, "Y", "Y"), (2, None, "IOTC", "b", None, "None", None, "N", "N")],
        "template_row int, region string, rfmo string, species string, area string, avg_landings string, eu_share_pct double, "
        "length_covered string, bio_selected string",
    )
    got = comparisons.plan_against_data(declared, computed)
    cols = ("sheet_row", "template_row", "declared_t", "computed_t", "declared_share_pct", "landings_differ", "covered_differ", "selected_differ")
    assert rows_of(got, *cols) == [
        (2, 1, 12.0, 13.0, None, True, False, True),
        (3, None, 7.0, None, None, None, None, None),
        (None, 2, None, None, None, None, None, None),
    ]
