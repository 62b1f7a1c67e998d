"""Jobs that write files: the report run and the workbook checks."""

import math
import os
import re

import pytest

from fishwork import jobs
from fishwork.session import mounted_path, shared_dir
from fishwork.sources.csv import read_report

NAME = re.compile(r"^\d{8}_\d{6}_(table_2_1|table_2_2|table_2_5)\.csv$")


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def _same(file_rows, query_rows) -> bool:
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    a, b = sorted(file_rows, key=key), sorted(query_rows, key=key)
    return len(a) == len(b) and all(all(_close(x, y) for x, y in zip(r, s)) for r, s in zip(a, b))


def test_report_run_writes_the_three_reports(spark, data_root, scratch_dir):
    tables = f"{data_root}/odd"
    run = jobs.build_reports(spark, tables, output_dir=scratch_dir)
    assert sorted(NAME.match(os.path.basename(p)).group(1) for p in run.files.values()) == [
        "table_2_1", "table_2_2", "table_2_5"
    ]
    expected = {
        "table_2_1": jobs.stocks_table(spark, tables),
        "table_2_2": jobs.biological_variables_table(spark, tables),
        "table_2_5": jobs.sampling_frame_table(spark, tables),
    }
    for report, df in expected.items():
        back = read_report(spark, run.files[report], df.schema)
        assert back.columns == df.columns
        assert _same([tuple(r) for r in back.collect()], [tuple(r) for r in df.collect()]), report
    assert sorted(map(tuple, run.stocks.collect())) == sorted(map(tuple, expected["table_2_1"].collect()))


def test_report_run_is_repeatable(spark, data_root, scratch_dir):
    tables = f"{data_root}/odd"
    first = sorted(map(tuple, jobs.build_reports(spark, tables, output_dir=f"{scratch_dir}/a").stocks.collect()))
    second = sorted(map(tuple, jobs.build_reports(spark, tables, output_dir=f"{scratch_dir}/b").stocks.collect()))
    assert first == second


def test_workbook_checks_write_the_relinked_sheet(spark, data_root, scratch_dir):
    tables = f"{data_root}/odd"
    checks, path = jobs.check_workbook(spark, tables, output_dir=scratch_dir)
    assert os.path.isfile(path)
    relinked = jobs.relinked_stocks(spark, tables)
    back = read_report(spark, path, relinked.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, relinked.collect()), key=str)
    assert len(checks.controls) == 11


def test_workbook_checks_leave_every_control_as_a_table(spark, data_root):
    tables = f"{data_root}/odd"
    runs = f"{mounted_path(shared_dir(spark))}/fishwork/workbook_checks"
    before = set(os.listdir(runs)) if os.path.isdir(runs) else set()
    jobs.workbook_checks(spark, tables)
    (run,) = set(os.listdir(runs)) - before
    controls = f"{runs}/{run}/controls"
    assert len(os.listdir(controls)) == 11
    for name in os.listdir(controls):
        found, wanted = spark.read.parquet(f"{controls}/{name}"), getattr(jobs, name)(spark, tables)
        assert found.columns == wanted.columns
        assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, wanted.collect()), key=str), name


def test_ingested_catches_lie_in_few_files(spark, data_root, scratch_dir):
    jobs.catch_statistics_ingest(spark, f"{data_root}/sf0.01", output_dir=scratch_dir)
    folders = [(d, [f for f in files if f.endswith(".parquet")]) for d, _, files in os.walk(f"{scratch_dir}/eu_catches")]
    assert max(len(files) for _, files in folders) == 1


def test_command_line_runs_both_jobs(spark, data_root, scratch_dir, capsys):
    from fishwork.__main__ import main

    tables = f"{data_root}/odd"
    assert main(["reports", "--tables", tables, "--out", f"{scratch_dir}/r"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert [line.split("\t")[0] for line in out] == ["table_2_1", "table_2_2", "table_2_5"]
    assert all(os.path.isfile(line.split("\t")[1]) for line in out)
    assert main(["checks", "--tables", tables, "--out", f"{scratch_dir}/c"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert out[0].startswith("relinked_stocks\t") and len(out) == 12


def test_command_line_writes_one_query(spark, data_root, scratch_dir, capsys):
    from fishwork.__main__ import main

    tables = f"{data_root}/odd"
    assert main(["query", "landings_detail", "--tables", tables, "--out", scratch_dir]) == 0
    name, path = capsys.readouterr().out.strip().split("\t")
    assert name == "landings_detail" and path.endswith("_landings_detail.csv")
    expected = jobs.landings_detail(spark, tables)
    back = read_report(spark, path, expected.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_command_line_arguments():
    from fishwork.__main__ import parse_args

    args = parse_args(["query", "vessels_by_year", "--tables", "t", "--years", "2019", "2020", "--skip-nulls"])
    assert (args.command, args.name, args.tables, args.years, args.skip_nulls) == (
        "query", "vessels_by_year", "t", [2019, 2020], True
    )
    with pytest.raises(SystemExit):
        parse_args(["query", "no_such_query", "--tables", "t"])
