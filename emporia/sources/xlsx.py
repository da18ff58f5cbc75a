"""Reading the cells of an .xlsx workbook (Office Open XML) with the standard library.

An .xlsx file is a ZIP of XML parts: ``xl/workbook.xml`` names the sheets,
``xl/_rels/workbook.xml.rels`` maps them to worksheet parts,
``xl/sharedStrings.xml`` holds shared text, and ``xl/styles.xml`` tells which
number formats are dates.  Cells become text: shared and inline strings as
written, numbers in their shortest decimal form, dates as ISO date-times.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET

import numpy as np

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}

# Built-in number formats that display dates or times (ECMA-376 part 1, 18.8.30).
BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
EXCEL_EPOCH = dt.datetime(1899, 12, 30)


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {}
    for nf in root.iter(f"{{{NS['m']}}}numFmt"):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", ""))
        custom[int(nf.get("numFmtId"))] = bool(re.search(r"[dmyhs]", code, re.I))
    dates = set()
    xfs = root.find("m:cellXfs", NS)
    for i, xf in enumerate(xfs if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        if fid in BUILTIN_DATE_FORMATS or custom.get(fid, False):
            dates.add(i)
    return dates


def _number_text(value: str, is_date: bool) -> str:
    x = float(value)
    if is_date:
        return (EXCEL_EPOCH + dt.timedelta(seconds=round(x * 86400))).isoformat()
    return np.format_float_positional(x, trim="-")


def read_workbook(content: bytes) -> list[tuple[str, list[tuple[int, list[str | None]]]]]:
    """[(sheet name, [(row number, cells...)])]; cells are positioned by column, gaps are None.

    A row or cell that does not state its place follows the one before it.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sroot = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sroot.iter(f"{{{NS['m']}}}si")]
        dates = _date_styles(zf)
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{{{NS['rel']}}}Relationship")}
        book = ET.fromstring(zf.read("xl/workbook.xml"))
        out = []
        for sheet in book.iter(f"{{{NS['m']}}}sheet"):
            target = targets[sheet.get(f"{{{NS['r']}}}id")].lstrip("/")
            part = target if target.startswith("xl/") else f"xl/{target}"
            root = ET.fromstring(zf.read(part))
            rows, number = [], 0
            for row in root.iter(f"{{{NS['m']}}}row"):
                number = int(row.get("r", number + 1))
                cells: dict[int, str | None] = {}
                column = -1
                for c in row.iter(f"{{{NS['m']}}}c"):
                    kind, style = c.get("t", "n"), int(c.get("s", "0"))
                    v = c.find("m:v", NS)
                    if kind == "s" and v is not None:
                        val = shared[int(v.text)]
                    elif kind == "inlineStr":
                        val = _text(c)
                    elif kind in ("str", "e") and v is not None:
                        val = v.text or ""
                    elif kind == "b" and v is not None:
                        val = "TRUE" if v.text == "1" else "FALSE"
                    elif v is not None and v.text is not None:
                        val = _number_text(v.text, style in dates)
                    else:
                        val = None
                    column = _col_index(c.get("r")) if c.get("r") else column + 1
                    cells[column] = val if val != "" else None
                if cells:
                    width = max(cells) + 1
                    rows.append((number, [cells.get(i) for i in range(width)]))
            out.append((sheet.get("name"), rows))
        return out
