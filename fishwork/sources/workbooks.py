"""Worksheets of ``.xlsx`` workbooks as DataFrames.

Spark has no spreadsheet source, so workbooks are listed and loaded with the
``binaryFile`` source and decoded on the executors.  A workbook is a zip
archive and cannot be split: parallelism comes from the number of files, and
each file is decoded by one task, streaming its sheet XML so that memory
stays bounded by one row at a time (plus the shared-string table).

Each sheet row below the header becomes one row of text cells, tagged with
the workbook path and the sheet's own row number, so later steps can drop
guidance rows by position and keep sheet order.  Casting text to numbers is
left to the caller, with ``try_cast``, as for CSV input.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fishwork.sources.schemas import SCHEMAS

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)(\d*)$")
_BATCH_ROWS = 10_000

# The decoder runs in the executors' Python workers.  Shipping this module's
# code with each task, instead of a reference to it, lets workbook reads run
# where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class WorkbookError(ValueError):
    """A workbook lacks the requested sheet or one of the requested headers."""


def column_index(letters: str) -> int:
    """Zero-based column of a cell reference's letters: A is 0, Z is 25, AA is 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text(node) -> str:
    """All text below a node, as rich text splits a string into runs."""
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _sheet_member(archive: zipfile.ZipFile, sheet: str) -> str:
    book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    rel_id = None
    for node in book.iter(f"{_MAIN}sheet"):
        if node.get("name") == sheet:
            rel_id = node.get(f"{_REL}id")
            break
    if rel_id is None:
        raise WorkbookError(f"no sheet named {sheet!r}")
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for node in rels.iter(f"{_PKG_REL}Relationship"):
        if node.get("Id") == rel_id:
            target = node.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise WorkbookError(f"sheet {sheet!r} has no part in the archive")


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    root = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iter(f"{_MAIN}si")]


def _cell_value(cell, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        return None if node is None else _text(node)
    value = cell.find(f"{_MAIN}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind == "b":
        return "TRUE" if value.text == "1" else "FALSE"
    return value.text


def sheet_rows(data: bytes, sheet: str) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number, {column index: text}) for every non-empty row of one sheet.

    Cells may be skipped in the file; their position comes from the cell
    reference, or follows the previous cell when the reference is absent.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        member = _sheet_member(archive, sheet)
        shared = _shared_strings(archive)
        with archive.open(member) as stream:
            last_row = 0
            sheet_data = None
            for event, node in ElementTree.iterparse(stream, events=("start", "end")):
                if event == "start" and node.tag == f"{_MAIN}sheetData":
                    sheet_data = node
                if event == "start" or node.tag != f"{_MAIN}row":
                    continue
                row_number = int(node.get("r") or last_row + 1)
                last_row = row_number
                cells: dict[int, str] = {}
                col = -1
                for cell in node.iter(f"{_MAIN}c"):
                    ref = _CELL_REF.match(cell.get("r") or "")
                    col = column_index(ref.group(1)) if ref else col + 1
                    value = _cell_value(cell, shared)
                    if value is not None:
                        cells[col] = value
                # Let go of the row, and of its place in the sheet.
                sheet_data.clear()
                if cells:
                    yield row_number, cells


def _header_positions(header: dict[int, str], wanted: Mapping[str, str], path: str) -> dict[str, int]:
    by_text = {text.strip(): col for col, text in header.items()}
    missing = [h for h in wanted if h not in by_text]
    if missing:
        raise WorkbookError(f"{path}: header row lacks {', '.join(missing)}")
    return {name: by_text[h] for h, name in wanted.items()}


Columns = Mapping[str, str] | Sequence[str]


def decode_sheet(path: str, data: bytes, sheet: str, columns: Columns, header_row: int) -> Iterator[pd.DataFrame]:
    """Batches of the rows below ``header_row`` of one workbook, cells as text.

    ``columns`` maps header text to output names, or lists output names for
    the sheet's first columns in order.
    """
    by_position = not isinstance(columns, Mapping)
    positions: dict[str, int] | None = None
    batch: list[dict] = []
    for row_number, cells in sheet_rows(data, sheet):
        if row_number < header_row:
            continue
        if row_number == header_row:
            positions = (
                {name: i for i, name in enumerate(columns)} if by_position else _header_positions(cells, columns, path)
            )
            continue
        if positions is None:
            raise WorkbookError(f"{path}: no header on row {header_row} of sheet {sheet!r}")
        record = {"source_file": path, "sheet_row": row_number}
        record.update({name: cells.get(col) for name, col in positions.items()})
        batch.append(record)
        if len(batch) >= _BATCH_ROWS:
            yield pd.DataFrame(batch)
            batch = []
    if positions is None:
        raise WorkbookError(f"{path}: no header on row {header_row} of sheet {sheet!r}")
    if batch:
        yield pd.DataFrame(batch)


def read_sheet(spark: SparkSession, path: str, sheet: str, columns: Columns, header_row: int = 1) -> DataFrame:
    """One sheet of every workbook under ``path`` (a file, folder or glob), below its header row.

    ``columns`` maps header text to output column names (each named header
    must occur in the header row, other columns are ignored), or lists output
    names for the first columns in order.  The result has ``source_file``,
    ``sheet_row`` and one text column per entry of ``columns``.
    """
    names = list(columns.values()) if isinstance(columns, Mapping) else list(columns)
    schema = T.StructType(
        [T.StructField("source_file", T.StringType(), False), T.StructField("sheet_row", T.IntegerType(), False)]
        + [T.StructField(n, T.StringType(), True) for n in names]
    )
    wanted = dict(columns) if isinstance(columns, Mapping) else list(columns)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for file_path, content in zip(files["path"], files["content"]):
                for frame in decode_sheet(file_path, bytes(content), sheet, wanted, header_row):
                    yield frame.reindex(columns=["source_file", "sheet_row", *names])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    return files.select("path", "content").mapInPandas(decode, schema)


# --------------------------------------------------------------------------
# RFMO nominal-catch workbooks
# --------------------------------------------------------------------------

@dataclass(frozen=True)
class CatchLayout:
    """Where an RFMO's catch workbook keeps the catch columns."""

    rfmo: str
    sheet: str
    header_row: int
    year: str
    fleet: str
    species: str
    tonnes: str


# Sheet names and headers of the published nominal-catch workbooks: ICCAT's
# Task 1 sheet has its header on row 4; IOTC's has it on row 1.
ICCAT_CATCHES = CatchLayout("ICCAT", "dsT1NC_v1", 4, "YearC", "Fleet", "ScieName", "Qty_t")
IOTC_CATCHES = CatchLayout("IOTC", "Catches_Captures", 1, "Year/An", "Fleet", "SpLat", "Catch/Capture(t)")


def _number(col: str) -> F.Column:
    """Cell text to a number: surrounding spaces allowed, a decimal comma accepted."""
    return F.translate(F.trim(F.col(col)), ",", ".")


def read_catch_workbooks(spark: SparkSession, path: str, layout: CatchLayout) -> DataFrame:
    """Catch rows of one RFMO's workbooks, in the schema of the ``catch_statistics`` table.

    ``record_id`` is a 64-bit hash of the workbook path and sheet row, so it
    is the same on every run over the same files; cells that do not read as
    numbers become null.
    """
    sheet = read_sheet(
        spark,
        path,
        layout.sheet,
        {layout.year: "year", layout.fleet: "fleet", layout.species: "species", layout.tonnes: "tonnes"},
        header_row=layout.header_row,
    )
    declared = SCHEMAS["catch_statistics"]
    year = _number("year").try_cast("double")
    return sheet.select(
        F.xxhash64("source_file", "sheet_row").alias("record_id"),
        F.lit(layout.rfmo).alias("rfmo"),
        F.when(year == F.floor(year), year.cast("int")).alias("year"),
        F.col("fleet"),
        F.col("species"),
        F.lit(None).cast("string").alias("gear"),
        F.lit(None).cast("string").alias("area"),
        _number("tonnes").try_cast(declared["tonnes"].dataType).alias("tonnes"),
    )


def read_catch_statistics(spark: SparkSession, iccat_path: str, iotc_path: str) -> DataFrame:
    """The catch table of both RFMOs, read from their workbooks."""
    return read_catch_workbooks(spark, iccat_path, ICCAT_CATCHES).unionByName(
        read_catch_workbooks(spark, iotc_path, IOTC_CATCHES)
    )


# --------------------------------------------------------------------------
# Filled-in work-plan workbook
# --------------------------------------------------------------------------

# Sheet names of the filled-in work plan; both have their header on row 2.
STOCKS_SHEET = "Table 2.1 Stocks"
VARIABLES_SHEET = "Table 2.2 Biol variables"
WORKPLAN_HEADER_ROW = 2


def read_workplan_workbook(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The stocks and biological-variables sheets of filled-in work-plan workbooks.

    Columns are read by position in the order of the ``workplan_stocks`` and
    ``workplan_variables`` tables; ``sheet_row`` counts data rows from 1, so
    the guidance row under the header is row 1, as in those tables.
    """
    sheets = []
    for table, sheet in (("workplan_stocks", STOCKS_SHEET), ("workplan_variables", VARIABLES_SHEET)):
        names = [f.name for f in SCHEMAS[table].fields if f.name != "sheet_row"]
        df = read_sheet(spark, path, sheet, names, header_row=WORKPLAN_HEADER_ROW)
        sheets.append(
            df.select((F.col("sheet_row") - WORKPLAN_HEADER_ROW).alias("sheet_row"), *names)
        )
    return sheets[0], sheets[1]


# What a cut-off, damaged or foreign file raises while it is decoded.
_UNREADABLE = (ValueError, LookupError, EOFError, RuntimeError, zipfile.BadZipFile, zlib.error, ElementTree.ParseError)
_SHEETS = {"stocks": STOCKS_SHEET, "variables": VARIABLES_SHEET}
# Workbooks that one task decodes.
_TASK_WORKBOOKS = 64
# Rows sent to up to this many tasks go straight to disk; for more, Spark gathers them in memory first.
_STREAMED_TASKS = 200


def _plan_cells(content: bytes | None) -> Iterator[tuple[str, int, dict[int, str]]]:
    """Sheet, plan row and non-blank cells of every row of a filled-in work plan's two sheets."""
    if content is None:
        raise WorkbookError("no content")
    for sheet, title in _SHEETS.items():
        for row, cells in sheet_rows(content, title):
            filled = {column: text.strip() for column, text in cells.items() if text.strip()}
            if row > WORKPLAN_HEADER_ROW and filled:
                yield sheet, row - WORKPLAN_HEADER_ROW, filled


def decode_plan_workbooks(workbooks: DataFrame, id_col: str = "workbook_id", content_col: str = "content") -> DataFrame:
    """The rows of filled-in work plans held as ``.xlsx`` files in a binary column.

    One row per workbook, sheet (``stocks`` or ``variables``) and row with a
    value: ``(<id_col>, sheet, sheet_row, cells, problem)``.  Cells are text
    without surrounding spaces, blank ones null.  A workbook that can't be
    read whole gives a single row that names the ``problem``.
    """
    width = max(len(SCHEMAS[f"workplan_{sheet}"].fields) - 1 for sheet in _SHEETS)
    schema = f"{id_col} {dict(workbooks.dtypes)[id_col]}, sheet string, sheet_row int, cells array<string>, problem string"

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, content in zip(batch[id_col], batch[content_col]):
                try:
                    rows = [(key, s, n, [cells.get(i) for i in range(width)], None) for s, n, cells in _plan_cells(content)]
                except _UNREADABLE as error:
                    rows = [(key, None, None, None, f"{type(error).__name__}: {error}")]
                if rows:
                    yield pd.DataFrame(rows, columns=[id_col, "sheet", "sheet_row", "cells", "problem"]).astype({"sheet_row": "Int32"})

    # Decoding a workbook takes far longer than moving it, and a table's file holds many.
    # Dealt by id, as dealing in turn would sort all the contents of a file in memory.
    part = workbooks.select(F.spark_partition_id().alias("part"))
    n, parts = part.agg(F.count("*"), F.count_distinct("part")).first()
    tasks = min(-(-n // _TASK_WORKBOOKS), max(_STREAMED_TASKS, parts)) or 1
    return workbooks.select(id_col, content_col).repartition(tasks, id_col).mapInPandas(decode, schema)


def plan_sheet(decoded: DataFrame, sheet: str, id_col: str = "workbook_id") -> DataFrame:
    """One sheet of decoded work plans, with the columns of ``workplan_stocks`` or ``workplan_variables`` after the id."""
    names = [f.name for f in SCHEMAS[f"workplan_{sheet}"].fields if f.name != "sheet_row"]
    rows = decoded.where(F.col("sheet") == sheet)
    return rows.select(id_col, "sheet_row", *[F.col("cells")[i].alias(name) for i, name in enumerate(names)])
