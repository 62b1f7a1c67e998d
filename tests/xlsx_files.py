"""A minimal .xlsx writer for tests: enough of the format for the workbook reader."""

from __future__ import annotations

import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _cell(ref: str | None, value, shared: list[str], inline: bool) -> str:
    r = f' r="{ref}"' if ref else ""
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return f"<c{r}><v>{value}</v></c>"
    if inline:
        return f'<c{r} t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    if value not in shared:
        shared.append(value)
    return f'<c{r} t="s"><v>{shared.index(value)}</v></c>'


def write_xlsx(path: str, sheets: dict[str, dict[int, list]], inline_strings: bool = False, refs: bool = True) -> None:
    """Write ``sheets``: name -> {row number: cells}; a None cell is left out of the file."""
    shared: list[str] = []
    parts = {}
    for i, (name, rows) in enumerate(sheets.items(), start=1):
        xml_rows = []
        for number in sorted(rows):
            cells = []
            for col, value in enumerate(rows[number]):
                if value is None:
                    continue
                ref = f"{_letters(col)}{number}" if refs else None
                cells.append(_cell(ref, value, shared, inline_strings))
            xml_rows.append(f'<row r="{number}">{"".join(cells)}</row>')
        parts[f"xl/worksheets/sheet{i}.xml"] = (
            f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN}"><sheetData>'
            + "".join(xml_rows)
            + "</sheetData></worksheet>"
        )
    sheet_list = "".join(
        f'<sheet name="{escape(n)}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, start=1)
    )
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="{REL}/worksheet" Target="worksheets/sheet{i}.xml"/>'
        for i in range(1, len(sheets) + 1)
    )
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr("xl/workbook.xml", f'<?xml version="1.0"?><workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{sheet_list}</sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        for name, body in parts.items():
            z.writestr(name, body)
        if shared:
            # The last shared string is stored as two rich-text runs.
            items = [f"<si><t>{escape(s)}</t></si>" for s in shared[:-1]]
            last = shared[-1]
            half = len(last) // 2
            items.append(f'<si><r><t>{escape(last[:half])}</t></r><r><t xml:space="preserve">{escape(last[half:])}</t></r></si>')
            z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst xmlns="{MAIN}">{"".join(items)}</sst>')
