"""Declared schemas of the input tables.

Reports read only the columns listed here; anything else in a file is pruned
at the scan.  Decimals are ``decimal(18,4)`` so sums do not depend on how the
data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(18, 4)


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SIZE_ENTRY = _s(("size_type", T.StringType()), ("size_cm", DEC))
WEIGHT_ENTRY = _s(("weight_type", T.StringType()), ("weight_kg", DEC))

SCHEMAS: dict[str, T.StructType] = {
    "catch_statistics": _s(
        ("record_id", T.LongType()), ("rfmo", T.StringType()), ("year", T.IntegerType()),
        ("fleet", T.StringType()), ("species", T.StringType()), ("gear", T.StringType()),
        ("area", T.StringType()), ("tonnes", DEC),
    ),
    "stock_template": _s(
        ("template_row", T.IntegerType()), ("region", T.StringType()), ("rfmo", T.StringType()),
        ("species", T.StringType()), ("area", T.StringType()),
    ),
    "logbook_vessels": _s(
        ("vessel_id", T.LongType()), ("vessel_name", T.StringType()),
        ("flag_country_code", T.IntegerType()), ("vessel_type_code", T.IntegerType()),
        ("simple_type_code", T.IntegerType()), ("simple_type_label", T.StringType()),
    ),
    "landing_trips": _s(
        ("trip_id", T.LongType()), ("vessel_id", T.LongType()), ("departure_date", T.DateType()),
        ("landing_date", T.DateType()), ("harbour_name", T.StringType()),
        ("harbour_ocean_code", T.IntegerType()), ("recorded_at", T.TimestampNTZType()),
    ),
    "landing_lots": _s(
        ("lot_id", T.LongType()), ("trip_id", T.LongType()), ("species_code", T.StringType()),
        ("species_name", T.StringType()), ("weight_category", T.StringType()), ("weight_t", DEC),
    ),
    "port_lengths": _s(
        ("frequency_id", T.LongType()), ("sample_id", T.LongType()), ("trip_id", T.LongType()),
        ("species_code", T.StringType()), ("species_name", T.StringType()),
        ("length_class", T.IntegerType()), ("number", T.IntegerType()),
    ),
    "observer_vessels": _s(
        ("vessel_id", T.LongType()), ("vessel_code", T.StringType()), ("vessel_name", T.StringType()),
        ("length_m", DEC), ("status", T.IntegerType()), ("fleet_country", T.IntegerType()),
        ("vessel_type_code", T.StringType()),
    ),
    "observer_trips": _s(
        ("trip_id", T.LongType()), ("gear", T.StringType()), ("vessel_id", T.LongType()),
        ("program_code", T.StringType()), ("ocean_code", T.IntegerType()),
        ("ocean_label", T.StringType()), ("start_date", T.DateType()), ("end_date", T.DateType()),
        ("recorded_at", T.TimestampNTZType()),
    ),
    "seine_lengths": _s(
        ("measure_id", T.LongType()), ("trip_id", T.LongType()), ("route_date", T.DateType()),
        ("sample_kind", T.StringType()), ("species_fao", T.StringType()),
        ("species_name", T.StringType()), ("sex", T.StringType()), ("length_cm", DEC),
        ("weight_kg", DEC), ("count", T.IntegerType()),
    ),
    "longline_catches": _s(
        ("catch_id", T.LongType()), ("trip_id", T.LongType()),
        ("setting_end_at", T.TimestampNTZType()), ("hauling_end_at", T.TimestampNTZType()),
        ("species_fao", T.StringType()), ("species_name", T.StringType()),
        ("count", T.IntegerType()), ("sex", T.StringType()), ("maturity", T.StringType()),
        ("sizes", T.ArrayType(SIZE_ENTRY)), ("weights", T.ArrayType(WEIGHT_ENTRY)),
    ),
    "workplan_stocks": _s(
        ("sheet_row", T.IntegerType()), ("ms", T.StringType()), ("reference_period", T.StringType()),
        ("region", T.StringType()), ("rfmo", T.StringType()), ("species", T.StringType()),
        ("area", T.StringType()), ("avg_landings_t", T.StringType()),
        ("landings_source", T.StringType()), ("eu_tac_pct", T.StringType()),
        ("eu_share_pct", T.StringType()), ("eu_source", T.StringType()),
        ("threshold_rule", T.StringType()), ("regional_agreement", T.StringType()),
        ("length_covered", T.StringType()), ("bio_selected", T.StringType()),
        ("comments", T.StringType()),
    ),
    "workplan_variables": _s(
        ("sheet_row", T.IntegerType()), ("ms", T.StringType()),
        ("implementation_years", T.StringType()), ("region", T.StringType()),
        ("rfmo", T.StringType()), ("species", T.StringType()), ("area", T.StringType()),
        ("biological_variable", T.StringType()), ("end_user_request", T.StringType()),
        ("observation_type", T.StringType()), ("scheme_type", T.StringType()),
        ("scheme_id", T.StringType()), ("planned", T.StringType()),
        ("n_to_sample", T.StringType()), ("regional_plan", T.StringType()),
        ("comments", T.StringType()),
    ),
    "plan_workbooks": _s(
        ("workbook_id", T.LongType()), ("file_name", T.StringType()), ("content", T.BinaryType()),
    ),
}

# The stock key shared by the two sheets of a filled-in work plan.
STOCK_KEY: tuple[str, ...] = ("ms", "region", "rfmo", "species", "area")

STOCKS_SHEET_COLUMNS: tuple[str, ...] = tuple(f.name for f in SCHEMAS["workplan_stocks"].fields)
