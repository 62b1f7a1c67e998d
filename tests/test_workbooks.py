"""Workbook sheets read on the executors, and the catch and work-plan loaders built on them.

Every workbook here is made up for the test.
"""

import re

import pytest

from builders import table
from fishwork import DEFAULT_PLAN
from fishwork.plans.landings import eu_species_totals
from fishwork.sources import workbooks
from fishwork.sources.workbooks import (
    ICCAT_CATCHES,
    IOTC_CATCHES,
    STOCKS_SHEET,
    VARIABLES_SHEET,
    WorkbookError,
    column_index,
    read_catch_workbooks,
    read_sheet,
    read_workplan_workbook,
)
from xlsx_files import write_xlsx


def test_column_letters():
    assert [column_index(s) for s in ("A", "Z", "AA", "AZ", "BA", "ZZ", "AAA")] == [0, 25, 26, 51, 52, 701, 702]


@pytest.mark.parametrize("inline", [False, True])
@pytest.mark.parametrize("refs", [True, False])
def test_sheet_below_header_with_skipped_cells(spark, scratch_dir, inline, refs):
    rows = {
        1: ["Title of the sheet"],
        3: ["Year", "Fleet", "Note", "Tonnes"],
        4: [2019, "EU.FRA", "first", 12.5],
        5: [2020, "EU.ESP", None, 3],
        7: [2018, None, "gap above", 0.25],
    }
    if not refs:
        # Without references a skipped cell cannot be told apart: fill every cell.
        rows = {k: [("" if v is None else v) for v in r] for k, r in rows.items()}
    write_xlsx(f"{scratch_dir}/a.xlsx", {"Other": {1: ["x"]}, "Data": rows}, inline_strings=inline, refs=refs)
    df = read_sheet(spark, scratch_dir, "Data", {"Year": "year", "Tonnes": "tonnes", "Fleet": "fleet"}, header_row=3)
    assert df.columns == ["source_file", "sheet_row", "year", "tonnes", "fleet"]
    got = sorted((r.sheet_row, r.year, r.tonnes, r.fleet) for r in df.collect())
    fleet7 = None if refs else ""
    assert got == [(4, "2019", "12.5", "EU.FRA"), (5, "2020", "3", "EU.ESP"), (7, "2018", "0.25", fleet7)]


def test_missing_header_or_sheet_is_reported(spark, scratch_dir):
    write_xlsx(f"{scratch_dir}/b.xlsx", {"Data": {1: ["Year", "Fleet"], 2: [2019, "EU.FRA"]}})
    with pytest.raises(Exception, match="header row lacks Tonnes"):
        read_sheet(spark, scratch_dir, "Data", {"Year": "year", "Tonnes": "tonnes"}).collect()
    with pytest.raises(Exception, match="no sheet named"):
        read_sheet(spark, scratch_dir, "Nope", {"Year": "year"}).collect()
    assert issubclass(WorkbookError, ValueError)


def test_catch_workbooks_feed_the_landings_figures(spark, scratch_dir):
    iccat = {
        1: ["ICCAT nominal catches"],
        4: ["YearC", "Flag", "Fleet", "ScieName", "Qty_t"],
        5: [2018, "France", "EU.FRA", "Thunnus albacares", 100],
        6: [2019, "France", "EU.FRA.MAYOTTE", "Thunnus albacares", 50.5],
        7: [2019, "Spain", "EU.ESP", "Thunnus albacares", "n/a"],
        8: [2020, "Spain", "EU.ESP", "Mobulidae", 7],
    }
    iotc = {
        1: ["Year/An", "Fleet", "SpLat", "Catch/Capture(t)"],
        2: [2020, "EU.FRANCE", "Carcharhinus falciformis", 4],
        3: [2020, "EU.SPAIN", "Carcharhinus falciformis", 6],
    }
    write_xlsx(f"{scratch_dir}/iccat.xlsx", {ICCAT_CATCHES.sheet: iccat})
    write_xlsx(f"{scratch_dir}/iotc.xlsx", {IOTC_CATCHES.sheet: iotc})
    a = read_catch_workbooks(spark, f"{scratch_dir}/iccat.xlsx", ICCAT_CATCHES)
    b = read_catch_workbooks(spark, f"{scratch_dir}/iotc.xlsx", IOTC_CATCHES)
    catches = a.unionByName(b)
    assert catches.select("record_id").distinct().count() == 6
    got = sorted(
        (r.rfmo, r.species, None if r.eu_tonnes is None else float(r.eu_tonnes),
         None if r.national_tonnes is None else float(r.national_tonnes))
        for r in eu_species_totals(catches, DEFAULT_PLAN).collect()
    )
    assert got == [
        ("ICCAT", "Mobula spp.", 7.0, None),
        # The unreadable tonnage blanks the EU total but not the national one.
        ("ICCAT", "Thunnus albacares", None, 150.5),
        ("IOTC", "Carcharhinus falciformes", 10.0, 4.0),
    ]
    expected = table(spark, "catch_statistics", [
        {"record_id": 1, "rfmo": "ICCAT", "year": 2018, "fleet": "EU.FRA", "species": "Thunnus albacares", "tonnes": 100},
    ])
    assert a.schema.simpleString() == expected.schema.simpleString()


def test_workplan_workbook_sheets(spark, scratch_dir):
    stocks_header = [f"h{i}" for i in range(16)]
    stocks = {
        1: ["Table 2.1"],
        2: stocks_header,
        3: ["guidance"] + [None] * 15,
        4: ["FRA", "2018-2020", "Other regions", "ICCAT", "Thunnus albacares", "All areas", "80667", "RFMO statistics",
            "", "72,4", "RFMO statistics", "None", "N", "Y", "Y", ""],
    }
    variables = {
        2: [f"v{i}" for i in range(15)],
        3: ["guidance"],
        4: ["FRA", "2022-2024", "Other regions", "ICCAT", "Thunnus albacares", "All areas", "Weight"],
    }
    write_xlsx(f"{scratch_dir}/plan.xlsx", {STOCKS_SHEET: stocks, VARIABLES_SHEET: variables})
    s, v = read_workplan_workbook(spark, f"{scratch_dir}/plan.xlsx")
    assert s.columns == [f.name for f in table(spark, "workplan_stocks", []).schema.fields]
    assert v.columns == [f.name for f in table(spark, "workplan_variables", []).schema.fields]
    rows = sorted(s.collect())
    assert [r.sheet_row for r in rows] == [1, 2]
    assert rows[1].eu_share_pct == "72,4" and rows[1].length_covered == "Y" and rows[1].comments == ""
    assert sorted((r.sheet_row, r.biological_variable) for r in v.collect()) == [(1, None), (2, "Weight")]


def test_boolean_formula_and_error_cells(spark, scratch_dir):
    import zipfile

    from xlsx_files import MAIN, REL

    # A made-up sheet written by hand: a boolean, a formula with its cached text, an error value.
    sheet = (
        f'<worksheet xmlns="{MAIN}"><sheetData>'
        '<row r="1"><c r="A1" t="inlineStr"><is><t>flag</t></is></c><c r="B1" t="inlineStr"><is><t>label</t></is></c>'
        '<c r="C1" t="inlineStr"><is><t>value</t></is></c></row>'
        '<row r="2"><c r="A2" t="b"><v>1</v></c><c r="B2" t="str"><f>UPPER("x")</f><v>X</v></c>'
        '<c r="C2" t="e"><v>#N/A</v></c></row>'
        '<row r="3"><c r="A3" t="b"><v>0</v></c><c r="B3"><f>1+1</f></c></row>'
        "</sheetData></worksheet>"
    )
    with zipfile.ZipFile(f"{scratch_dir}/hand.xlsx", "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="/xl/worksheets/s.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/s.xml", sheet)
    df = read_sheet(spark, f"{scratch_dir}/hand.xlsx", "S", {"flag": "flag", "label": "label", "value": "value"})
    got = sorted((r.sheet_row, r.flag, r.label, r.value) for r in df.collect())
    assert got == [(2, "TRUE", "X", "#N/A"), (3, "FALSE", None, None)]


def test_many_workbooks_are_dealt_without_gathering_them(spark, monkeypatch):
    monkeypatch.setattr(workbooks, "_TASK_WORKBOOKS", 1)
    files = spark.range(300).coalesce(1).selectExpr("id AS workbook_id", "CAST('not a workbook' AS BINARY) AS content")
    plan = workbooks.decode_plan_workbooks(files)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(workbook_id#\d+L?, 200\)", plan), plan
