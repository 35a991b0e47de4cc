"""Writes a sheet table as a minimal workbook for reader tests."""

from __future__ import annotations

import re
import zipfile
from xml.sax.saxutils import escape

NUMBER = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def _letter(i: int) -> str:
    s, i = "", i + 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _header(c: str):
    if c == "basic_data_and_indicators":
        return "Basic data and indicators"
    if c.startswith("unnamed_"):
        return None
    if c in ("units", "notes"):
        return c.capitalize()
    return c[1:]


def _cell(ref, v, as_number=False):
    if v is None:
        return ""
    if as_number or NUMBER.match(str(v)):
        return f'<c r="{ref}"><v>{str(v).strip()}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(str(v))}</t></is></c>'


def write_sheet_workbook(table, path: str, sheet_name: str) -> None:
    cols = [c for c in table.columns if c != "row_no"]
    rows = [tuple(r) for r in table.orderBy("row_no").select(*cols).collect()]
    grid = [([sheet_name], False), (["Made-up title"], False), ([_header(c) for c in cols], True)]
    grid += [(list(r), False) for r in rows]
    xml_rows = []
    for i, (vals, head) in enumerate(grid, start=1):
        cells = "".join(_cell(f"{_letter(j)}{i}", v, head and v is not None and str(v).isdigit())
                        for j, v in enumerate(vals))
        xml_rows.append(f'<row r="{i}">{cells}</row>')
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>'
                                      f'<sheet name="{sheet_name}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{ns}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
