"""Workbook reading, on a small file that the test writes."""

from __future__ import annotations

import io
import zipfile

from emporia.sources.xlsx import read_workbook

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(rows: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as file:
        file.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets><sheet name="Stock" sheetId="1" r:id="a"/></sheets></workbook>')
        file.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PACKAGE}"><Relationship Id="a" Target="worksheets/sheet1.xml"/></Relationships>')
        file.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
    return out.getvalue()


def test_cells_and_rows_without_a_stated_place_follow_the_one_before():
    content = workbook("<row><c><v>1</v></c><c><v>2</v></c></row>"
                       '<row r="4"><c r="B4"><v>3</v></c><c><v>4</v></c></row>'
                       "<row><c><v>5</v></c></row>")
    assert read_workbook(content) == [("Stock", [(1, ["1", "2"]), (4, [None, "3", "4"]), (5, ["5"])])]
