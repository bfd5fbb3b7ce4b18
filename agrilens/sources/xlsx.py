"""A small reader and writer of one-sheet .xlsx files (Office Open XML), row by row."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape, quoteattr

MAX_SHEET_ROWS = 1_048_576

_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_NOT_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")


def column_letter(index: int) -> str:
    """0 -> A, 25 -> Z, 26 -> AA."""
    out = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _cell(ref: str, value) -> str:
    if value is None or (isinstance(value, float) and value != value):
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        if value in (float("inf"), float("-inf")):
            return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
        return f'<c r="{ref}"><v>{repr(value) if isinstance(value, float) else value}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(_NOT_XML.sub("", str(value)))}</t></is></c>'


def write_workbook(out: BinaryIO, sheet: str, header: list[str], widths: list[int], rows: Iterable[tuple]) -> int:
    """Stream one sheet, header first, into ``out``; returns the number of rows below the header."""
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml",
                   '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                   '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                   '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                   '<Default Extension="xml" ContentType="application/xml"/>'
                   '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-'
                   'officedocument.spreadsheetml.sheet.main+xml"/>'
                   '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-'
                   'officedocument.spreadsheetml.worksheet+xml"/></Types>')
        z.writestr("_rels/.rels",
                   f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{_PKG_REL_NS}">'
                   '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                   'relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        z.writestr("xl/workbook.xml",
                   f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><workbook xmlns="{_NS}" '
                   f'xmlns:r="{_REL_NS}"><sheets><sheet name={quoteattr(sheet)} sheetId="1" r:id="rId1"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{_PKG_REL_NS}">'
                   '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                   'relationships/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        with z.open("xl/worksheets/sheet1.xml", "w") as f:
            cols = "".join(f'<col min="{i}" max="{i}" width="{w}" customWidth="1"/>' for i, w in enumerate(widths, 1))
            f.write(f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><worksheet xmlns="{_NS}">'
                    f'<cols>{cols}</cols><sheetData>'.encode())
            letters = [column_letter(i) for i in range(len(header))]
            for r, values in enumerate(chain([header], rows), 1):
                if r > MAX_SHEET_ROWS:
                    raise ValueError(f"a sheet holds at most {MAX_SHEET_ROWS - 1} data rows")
                cells = "".join(_cell(f"{letter}{r}", v) for letter, v in zip(letters, values))
                f.write(f'<row r="{r}">{cells}</row>'.encode())
            f.write(b"</sheetData></worksheet>")
    return r - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS}}}t"))


def first_sheet(data: bytes) -> tuple[str, Iterator[list]]:
    """The name of a workbook's first sheet, and its rows as lists of cell values.

    Rows are parsed as they are taken. Only the shared texts, which the
    format keeps apart from the rows, are held whole.
    """
    z = zipfile.ZipFile(io.BytesIO(data))
    first = ET.fromstring(z.read("xl/workbook.xml")).find(f"{{{_NS}}}sheets/{{{_NS}}}sheet")
    links = {r.get("Id"): r.get("Target").lstrip("/") for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))}
    target = links[first.get(f"{{{_REL_NS}}}id")]
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text(si) for si in _elements(z.open("xl/sharedStrings.xml"), "si")]
    rows = _elements(z.open(target if target.startswith("xl/") else f"xl/{target}"), "row")
    return first.get("name"), (_values(row, shared) for row in rows)


def _elements(source: BinaryIO, tag: str) -> Iterator[ET.Element]:
    """The elements called ``tag``, one at a time; each is dropped when the next is taken."""
    parents = []
    for event, el in ET.iterparse(source, ("start", "end")):
        if event == "start":
            parents.append(el)
            continue
        parents.pop()
        if el.tag == f"{{{_NS}}}{tag}":
            yield el
            parents[-1].clear()


def _values(row: ET.Element, shared: list[str]) -> list:
    values = {}
    for place, c in enumerate(row.iter(f"{{{_NS}}}c")):
        ref, kind, v = re.match("[A-Z]+", c.get("r", "")), c.get("t"), c.find(f"{{{_NS}}}v")
        value = v.text if v is not None else None
        if kind == "inlineStr":
            value = _text(c)
        elif value is not None and kind == "s":
            value = shared[int(value)]
        elif value is not None and kind == "b":
            value = value == "1"
        values[column_index(ref[0]) if ref else place] = value
    return [values.get(i) for i in range(max(values, default=-1) + 1)]
