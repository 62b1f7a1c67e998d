"""Sources and sinks: schema checks and the semicolon report dialect."""

import os

import pytest
from pyspark.sql import types as T

from fishwork.operators.relational import with_ordinal
from fishwork.session import FolderNotMounted, mounted_path
from fishwork.sources.csv import read_report, read_stock_template, report_name, write_report
from fishwork.sources.schemas import SCHEMAS
from fishwork.sources.tables import SchemaMismatch, Tables, check_schema, load_table


def test_tables_load_with_declared_schema(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    df = t["seine_lengths"]
    assert [f.name for f in df.schema.fields] == [f.name for f in SCHEMAS["seine_lengths"].fields]


def test_schema_mismatch_is_reported(spark):
    df = spark.createDataFrame([(1, "x")], "record_id string, rfmo string")
    with pytest.raises(SchemaMismatch) as err:
        check_schema(df, SCHEMAS["catch_statistics"], "catch_statistics")
    assert "record_id is string" in str(err.value) and "missing column year" in str(err.value)


def test_report_round_trip_uses_decimal_comma(spark, scratch_dir):
    schema = T.StructType([
        T.StructField("rfmo", T.StringType()),
        T.StructField("avg_psu", T.DoubleType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("note", T.StringType()),
    ])
    rows = [("ICCAT", 1 / 3, 4, 'with "quotes"; and semicolon'), ("IOTC", 2.5, None, ""), ("WCPFC", 0.0, 1, " padded ")]
    df = spark.createDataFrame(rows, schema)
    path = write_report(df, scratch_dir, "table_2_5", at=0)
    assert os.path.basename(path) == report_name("table_2_5", at=0)
    assert os.path.isfile(path)
    assert [f for f in os.listdir(scratch_dir) if not f.startswith(".")] == [os.path.basename(path)]
    text = open(path, encoding="utf-8").read()
    assert text.splitlines()[0] == "rfmo;avg_psu;n;note"
    assert "0,333333333333333" in text and "2,5" in text
    back = read_report(spark, path, schema).collect()
    got = sorted((r["rfmo"], r["avg_psu"], r["n"], r["note"]) for r in back)
    assert got[0][:3] == ("ICCAT", pytest.approx(0.333333333333333), 4)
    assert got[0][3] == 'with "quotes"; and semicolon'
    assert got[1][:3] == ("IOTC", 2.5, None)
    assert got[2] == ("WCPFC", 0.0, 1, " padded ")


def test_report_keeps_row_order_and_refuses_to_overwrite(spark, scratch_dir):
    df = spark.range(0, 1000, numPartitions=7).selectExpr("CAST(id AS INT) AS n").orderBy("n")
    path = write_report(df, scratch_dir, "ordered", at=0)
    lines = open(path, encoding="utf-8").read().splitlines()
    assert lines[0] == "n" and lines[1:] == [str(i) for i in range(1000)]
    with pytest.raises(Exception):
        write_report(df, scratch_dir, "ordered", at=0)


def test_empty_report_has_its_header(spark, scratch_dir):
    df = spark.createDataFrame([], "rfmo string, avg_psu double")
    path = write_report(df, scratch_dir, "empty", at=0)
    assert open(path, encoding="utf-8").read().splitlines()[0] == "rfmo;avg_psu"


def test_ordinal_follows_row_order_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).union(spark.range(5000, 5003, numPartitions=2))
    got = [(r.id, r.n) for r in with_ordinal(df, "n").orderBy("n").collect()]
    expected_ids = list(range(1000)) + [5000, 5001, 5002]
    assert got == list(zip(expected_ids, range(1, 1004)))


def test_stock_template_csv_numbers_rows_in_file_order(spark, scratch_dir):
    # A made-up template: the first rows name real RFMOs, the rest are numbered filler.
    rows = ["Other regions;ICCAT;Thunnus albacares;All areas", "Other regions;IOTC;Carcharhinus spp.;All areas",
            "Mediterranean;GFCM; Sarda sarda ;GSA 7", "Other regions;ICCAT;NA;North"]
    rows += [f"Other regions;ICCAT;Species {i:03d};All areas" for i in range(60)]
    path = f"{scratch_dir}/template.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("Region;RFMO;Species;Area\n" + "\n".join(rows) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
        template = read_stock_template(spark, path)
        assert template.rdd.getNumPartitions() > 1
        got = [tuple(r) for r in template.orderBy("template_row").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [r[0] for r in got] == list(range(1, len(rows) + 1))
    assert got[2] == (3, "Mediterranean", "GFCM", " Sarda sarda ", "GSA 7")
    assert got[3][3] is None
    assert [r[3] for r in got[4:]] == [f"Species {i:03d}" for i in range(60)]


def test_load_checks_the_stored_schema_every_time(spark, scratch_dir):
    good = f"{scratch_dir}/good"
    rows = [(1, "Other regions", "ICCAT", "Thunnus albacares", "All areas")]
    spark.createDataFrame(rows, "template_row int, region string, rfmo string, species string, area string").write.parquet(
        f"{good}/stock_template.parquet"
    )
    assert [tuple(r) for r in load_table(spark, good, "stock_template").collect()] == rows
    assert [tuple(r) for r in load_table(spark, good, "stock_template").collect()] == rows
    bad = f"{scratch_dir}/bad"
    spark.createDataFrame([("1", "Other regions")], "template_row string, region string").write.parquet(
        f"{bad}/stock_template.parquet"
    )
    with pytest.raises(SchemaMismatch, match="template_row is string"):
        load_table(spark, bad, "stock_template")
    # The same folder again, with a column renamed since the last read.
    spark.createDataFrame(rows, "template_row int, region string, rfmo string, name string, area string").write.mode(
        "overwrite"
    ).parquet(f"{good}/stock_template.parquet")
    with pytest.raises(SchemaMismatch, match="missing column species"):
        load_table(spark, good, "stock_template")


def test_reports_are_whole_whatever_the_session_says_about_file_sizes(spark, scratch_dir):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "10")
    try:
        path = write_report(spark.range(25), scratch_dir, "whole")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert sorted(r.id for r in read_report(spark, path, spark.range(1).schema).collect()) == list(range(25))


def test_shared_folders_are_found_in_every_spelling():
    for path in ("/data/runs", "file:/data/runs", "file:///data/runs"):
        assert mounted_path(path) == "/data/runs"
    with pytest.raises(FolderNotMounted):
        mounted_path("hdfs://cluster/data/runs")


def test_ordinal_skips_empty_partitions(spark):
    df = spark.range(0, 100, numPartitions=10).where("id < 15 OR id >= 85")
    got = [(r.id, r.n) for r in with_ordinal(df, "n", start=0).orderBy("n").collect()]
    ids = list(range(15)) + list(range(85, 100))
    assert got == list(zip(ids, range(len(ids))))


def test_semicolon_csv_reads_decimal_commas(spark, scratch_dir):
    from decimal import Decimal

    from fishwork.sources.csv import read_semicolon_csv

    path = f"{scratch_dir}/catches.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("rfmo;year;tonnes;note\nICCAT;2019;12,5;a\nIOTC; 2020 ;NA;\nICCAT;x;3;c\n")
    schema = T.StructType([
        T.StructField("rfmo", T.StringType()), T.StructField("year", T.IntegerType()),
        T.StructField("tonnes", T.DecimalType(18, 4)), T.StructField("note", T.StringType()),
    ])
    got = sorted((tuple(r) for r in read_semicolon_csv(spark, path, schema).collect()), key=str)
    assert got == [("ICCAT", 2019, Decimal("12.5000"), "a"), ("ICCAT", None, Decimal("3.0000"), "c"), ("IOTC", 2020, None, None)]


def test_contingency_of_nothing_is_empty(spark):
    from fishwork.operators.relational import contingency

    empty = spark.createDataFrame([], "threshold_rule string, length_covered string")
    assert contingency(empty, "threshold_rule", "length_covered").count() == 0
    only_nulls = spark.createDataFrame([(None, "Y"), ("x", None)], "threshold_rule string, length_covered string")
    assert [tuple(r) for r in contingency(only_nulls, "threshold_rule", "length_covered").collect()] == [("x", "Y", 0)]


def test_cluster_sessions_need_a_shared_folder():
    from types import SimpleNamespace

    from fishwork.session import SharedFolderMissing, shared_dir

    # A stand-in for a cluster session whose configuration names no shared folder.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda p: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: default))
    with pytest.raises(SharedFolderMissing):
        shared_dir(session)
    named = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: "hdfs:///shared/"))
    assert shared_dir(named) == "hdfs:///shared"
