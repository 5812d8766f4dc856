"""A minimal xlsx (Office Open XML spreadsheet) codec: cell values only.

Used inside Spark tasks, one workbook at a time; no Excel library is needed.  Reading
covers shared and inline strings, numbers, booleans, sparse cells and date-styled
serial numbers of the first sheet.  Writing produces inline-string sheets.
"""

from __future__ import annotations

import datetime
import functools
import io
import itertools
import re
import zipfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG = "http://schemas.openxmlformats.org/package/2006/relationships"
NS = {"m": _MAIN, "r": _REL, "p": _PKG}
# Built-in number formats that show dates or times.
DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
EXCEL_EPOCH = datetime.datetime(1899, 12, 30)
# Characters that XML cannot hold, or that its readers change (a carriage return).
_ILLEGAL = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
# Texts with any of these are not written as they are.
_SPECIAL = re.compile("[&<>_\x00-\x08\x0b-\x1f\ufffe\uffff]")
_TAG = {name: f"{{{_MAIN}}}{name}" for name in ("c", "v", "is", "t", "r", "row", "sheetData")}

# Sheets as spreadsheet programs write them are read row by row with these patterns, several times faster than through
# an XML parser.  A row or sheet of any other form goes through the parser.
_HEAD = re.compile(rb'(?:\xef\xbb\xbf)?(?:<\?xml version="1\.0"(?: encoding="(?:UTF|utf)-8")?(?: standalone="\w+")?\s*\?>)?\s*'
                   rb'<worksheet (?:[^<>]* )?xmlns="' + re.escape(_MAIN).encode() + rb'"[^<>]*>(?:(?!<!|<\?|<sheetData).)*<sheetData>', re.S)
_UNUSUAL = re.compile(rb"<!|<\?|xmlns")
_ROW = re.compile(r'\s*<row r="(\d+)"[^<>&]*(?<!/)>')
_PLAIN = "[^<>&\x00-\x08\x0b-\x1f\ufffe\uffff]"
_CELL = re.compile(rf'''<c r="([A-Z]{{1,3}})\d+"(?: s="(\d+)")?(?:(/)>
    |[ ]t="inlineStr"><is><t(?:[ ]xml:space="preserve")?>({_PLAIN}*)</t></is></c>
    |(?:[ ]t="(s|n|b|str|e|d)")?>(?:<f(?:[ ]{_PLAIN}*)?(?:/>|>{_PLAIN}*</f>))?<v>({_PLAIN}+)</v></c>)|(.+)'''.replace("\n    ", ""), re.S)
_READ_BYTES = 1 << 18
# Longest stretch without the end of a row that is held.
_MAX_REST = 1 << 24


@functools.cache
def column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'C7'."""
    n = 0
    for ch in re.match(r"[A-Za-z]+", ref).group(0).upper():
        n = n * 26 + ord(ch) - 64
    return n - 1


@functools.cache
def column_letters(index: int) -> str:
    out, n = "", index + 1
    while n:
        n, r = divmod(n - 1, 26)
        out = chr(65 + r) + out
    return out


def _text(node) -> str:
    """Text of a string item: its own or that of its runs, without the phonetic guide."""
    runs = [t for r in node.findall(_TAG["r"]) for t in r.findall(_TAG["t"])]
    return "".join([t.text or "" for t in node.findall(_TAG["t"]) + runs])


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    try:
        root = ET.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.iterfind("m:numFmts/m:numFmt", NS)}
    dated = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", custom.get(fid, "")).lower()
        if fid in DATE_FORMAT_IDS or (fid in custom and re.search(r"[yd]", code)):
            dated.add(i)
    return dated


def _serial_text(value: str) -> str:
    moment = EXCEL_EPOCH + datetime.timedelta(days=float(value))
    return moment.date().isoformat() if moment.time() == datetime.time() else moment.isoformat(sep=" ")


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    first = book.find("m:sheets/m:sheet", NS)
    rid = first.get(f"{{{_REL}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iterfind("p:Relationship", NS) if r.get("Id") == rid)
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def _value(kind: str, style: str, text: str, shared: list[str], dated: set[int]) -> str:
    """The text of a cell's stored value."""
    if kind == "s":
        return shared[int(text)]
    if kind == "b":
        return "TRUE" if text == "1" else "FALSE"
    return _serial_text(text) if kind == "n" and int(style) in dated else text


def _unescaped(value: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), value) if "_x" in value else value


def _place(cells: list[str | None], col: int, value: str | None) -> None:
    if col >= len(cells):
        cells.extend([None] * (col + 1 - len(cells)))
    cells[col] = value


def _row_cells(row, shared: list[str], dated: set[int]) -> list[str | None]:
    cells: list[str | None] = []
    for k, c in enumerate(row.findall(_TAG["c"])):
        ref, kind, v = c.get("r"), c.get("t", "n"), c.find(_TAG["v"])
        if kind == "inlineStr":
            value = _text(c.find(_TAG["is"]))
        elif v is None or v.text is None:
            value = None
        else:
            value = _value(kind, c.get("s", "0"), v.text, shared, dated)
        _place(cells, column_index(ref.rstrip("0123456789")) if ref else k, value and _unescaped(value))
    return cells


def _plain_cells(body: str, start: int, shared: list[str], dated: set[int]) -> list[str | None] | None:
    """The cells of a row's XML from ``start`` on, or None if any has an unusual form."""
    cells: list[str | None] = []
    for ref, style, empty, text, kind, stored, other in _CELL.findall(body, start):
        if other:
            return None
        value = None if empty else _value(kind or "n", style or "0", stored, shared, dated) if stored else text
        if value and "_x" in value:
            value = _unescaped(value)
        col = column_index(ref)
        if col == len(cells):
            cells.append(value)
        else:
            _place(cells, col, value)
    return cells


def _parsed_rows(part: BinaryIO, shared: list[str], dated: set[int]) -> Iterator[tuple[int, list[str | None]]]:
    """The rows of any sheet, through the XML parser."""
    number, rows = -1, None
    for event, node in ET.iterparse(part, events=("start", "end")):
        if event == "start" and node.tag == _TAG["sheetData"]:
            rows = node
        elif event == "end" and node.tag == _TAG["row"]:
            number = int(node.get("r", number + 2)) - 1
            yield number, _row_cells(node, shared, dated)
            rows.clear()


def _usual_rows(part: BinaryIO, shared: list[str], dated: set[int]) -> Iterator[tuple[int, list[str | None]] | None]:
    """The rows of a sheet in the usual form; None, as the last item, where it leaves that form."""
    rest = part.read(_READ_BYTES)
    head = _HEAD.match(rest)
    if not head:
        yield None
        return
    rest, head, number = rest[head.end():], head[0].decode(), -1
    while True:
        more = part.read(_READ_BYTES)
        whole, end, rest = rest.rpartition(b"</row>")
        if _UNUSUAL.search(whole) or len(rest) > _MAX_REST:
            yield None
            return
        try:
            bodies = whole.decode().split("</row>") if end else []
        except UnicodeDecodeError:
            yield None
            return
        for body in bodies:
            start = _ROW.match(body)
            cells = _plain_cells(body, start.end(), shared, dated) if start else None
            if cells is not None:
                number = int(start[1]) - 1
                yield number, cells
                continue
            for row in ET.fromstring(f"{head}{body}</row></sheetData></worksheet>").find(_TAG["sheetData"]).findall(_TAG["row"]):
                number = int(row.get("r", number + 2)) - 1
                yield number, _row_cells(row, shared, dated)
        if not more:
            break
        rest += more
    # What follows the last full row, read as XML so that a sheet cut short is an error.
    for row in ET.fromstring(head.encode() + rest).find(_TAG["sheetData"]).findall(_TAG["row"]):
        number = int(row.get("r", number + 2)) - 1
        yield number, _row_cells(row, shared, dated)


def iter_first_sheet(data: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """Number and text cells of the first sheet's rows, one at a time; rows that the sheet leaves out are left out.

    Only the sheet's table of shared texts is held, never its rows.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as part:
                for _, node in ET.iterparse(part):
                    if node.tag == f"{{{_MAIN}}}si":
                        shared.append(_text(node))
                        node.clear()
        dated, path, given = _date_styles(z), _first_sheet_path(z), 0
        with z.open(path) as part:
            for row in _usual_rows(part, shared, dated):
                if row is None:
                    break
                given += 1
                yield row
            else:
                return
        with z.open(path) as part:
            yield from itertools.islice(_parsed_rows(part, shared, dated), given, None)


def read_first_sheet(data: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as text cells, row i at index i; absent rows are empty lists."""
    rows = dict(iter_first_sheet(data))
    return [rows.get(i, []) for i in range(max(rows) + 1 if rows else 0)]


def _cell(ref: str, value) -> str:
    if value is None:
        return f'<c r="{ref}"/>'
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    text = _ESCAPED.sub(lambda m: "_x005F" + m.group(0), str(value))  # text that only looks like an escape
    text = _ILLEGAL.sub(lambda m: f"_x{ord(m.group(0)):04X}_", text)
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'


def sheet_names(wanted: list[str]) -> list[str]:
    """Names as the format allows: 31 characters, none of []:*?/\\, and no two alike but for case."""
    names: list[str] = []
    for name in wanted:
        plain = re.sub(r"[\[\]:*?/\\]", "_", name)
        candidate, n = plain[:31], 1
        while candidate.lower() in {other.lower() for other in names}:
            n += 1
            candidate = f"{plain[:31 - len(f' ({n})')]} ({n})"
        names.append(candidate)
    return names


class WorkbookWriter:
    """Writes a workbook to a stream sheet by sheet, and holds no more than a few rows."""

    def __init__(self, stream: BinaryIO):
        # The quickest compression: a sheet's markup repeats so much that more effort gains little.
        self.zip = zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1)
        self.names, self.part, self.waiting = [], None, []

    def start_sheet(self, name: str) -> None:
        self._end_sheet()
        self.names.append(name)
        self.part = self.zip.open(f"xl/worksheets/sheet{len(self.names)}.xml", "w", force_zip64=True)
        self.part.write(f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><worksheet xmlns="{_MAIN}"><sheetData>'.encode())

    def _end_sheet(self) -> None:
        if self.part:
            self._write_waiting()
            self.part.write(b"</sheetData></worksheet>")
            self.part.close()
            self.part = None

    def write_row(self, number: int, cells: Iterable) -> None:
        """The row with 0-based ``number``; rows of a sheet come in order."""
        place = number + 1
        body = "".join([f'<c r="{column_letters(j)}{place}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'
                        if type(v) is str and not _SPECIAL.search(v) else _cell(f"{column_letters(j)}{place}", v)
                        for j, v in enumerate(cells)])
        self.waiting.append(f'<row r="{place}">{body}</row>')
        if len(self.waiting) == 100:
            self._write_waiting()

    def _write_waiting(self) -> None:
        self.part.write("".join(self.waiting).encode())
        self.waiting = []

    def close(self) -> None:
        self._end_sheet()
        count = range(1, len(self.names) + 1)
        overrides = "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" '
                            f'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>' for i in count)
        head = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        self.zip.writestr("[Content_Types].xml", head +
                          '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                          '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                          '<Default Extension="xml" ContentType="application/xml"/>'
                          '<Override PartName="/xl/workbook.xml" '
                          'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
                          f"{overrides}</Types>")
        self.zip.writestr("_rels/.rels", f'{head}<Relationships xmlns="{_PKG}"><Relationship Id="rId1" '
                          f'Type="{_REL}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        entries = "".join(f'<sheet name="{escape(n)}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheet_names(self.names), 1))
        self.zip.writestr("xl/workbook.xml", f'{head}<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Type="{_REL}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in count)
        self.zip.writestr("xl/_rels/workbook.xml.rels", f'{head}<Relationships xmlns="{_PKG}">{rels}</Relationships>')
        self.zip.close()


def build_workbook(sheets: list[tuple[str, dict[int, list]]]) -> bytes:
    """A workbook of named sheets; each sheet maps 0-based row numbers to lists of cell values."""
    buf = io.BytesIO()
    writer = WorkbookWriter(buf)
    for name, rows in sheets:
        writer.start_sheet(name)
        for number, cells in sorted(rows.items()):
            writer.write_row(number, cells)
    writer.close()
    return buf.getvalue()
