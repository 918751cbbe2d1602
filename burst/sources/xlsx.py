"""Minimal workbook (.xlsx, ECMA-376) encoding and decoding for Spark tasks.

Only what the reports need: one data sheet holding one named, striped
table with fitted column widths and left-aligned, vertically centred
cells, optional extra sheets, and a reader for the first sheet of a
workbook.  Text is always written as inline strings, never formulas, so
a value beginning with '=' stays text.  Output is byte-for-byte
deterministic (fixed zip timestamps), so a retried task rewrites the
same file.  It runs inside executor tasks; several can share a sheet, each
compressing a range of its rows.
"""

from __future__ import annotations

import codecs
import datetime as dt
import io
import re
import zipfile
import zlib
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import lru_cache
from itertools import islice
from typing import IO, NamedTuple
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape, unescape

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
TABLE_STYLE = "TableStyleLight13"
_FIXED_TIME = (1980, 1, 1, 0, 0, 0)
ROWS_AT_ONCE = 1000  # rows whose XML is held at once
COMPRESSION = 3
PIECE_BYTES = 1 << 20  # of a sheet's XML, read at once

# Characters that XML 1.0 cannot carry, or reads as a line feed, written as _xHHHH_ escapes.
_ILLEGAL = re.compile("[\x00-\x08\x0b-\x1f￾￿]")
_ESCAPE_LIKE = re.compile(r"_(?=x[0-9A-Fa-f]{4}_)")


def column_letter(n: int) -> str:
    """Spreadsheet column name of a 1-based column number (A, ..., Z, AA, ...)."""
    out = ""
    while n > 0:
        n, rem = divmod(n - 1, 26)
        out = chr(65 + rem) + out
    return out


_NEEDS_ESCAPE = re.compile(_ILLEGAL.pattern + r"|_x[0-9A-Fa-f]{4}_")


def _encode_text(s: str) -> str:
    # Printable text without '_x' needs no _xHHHH_ escaping; the exact check runs only otherwise.
    if ("_x" in s or not s.isprintable()) and _NEEDS_ESCAPE.search(s):
        s = _ESCAPE_LIKE.sub("_x005F_", s)
        s = _ILLEGAL.sub(lambda m: f"_x{ord(m.group(0)):04X}_", s)
    if "&" in s or "<" in s or ">" in s:
        s = escape(s)
    return s


# Dates are stored as days since this one (right from March 1900 on).
_DAY_ZERO = dt.datetime(1899, 12, 30)
_DAY_ZERO_1904 = dt.datetime(1904, 1, 1)
# Built-in number formats that show a date.
_DATE_FORMATS = {*range(14, 18), 22, *range(27, 37), *range(50, 59)}
_NOT_A_DATE_PART = re.compile(r'"[^"]*"|\\.|_.|\*.|\[[^\]]*\]')

_DECODE = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _decode_text(s: str) -> str:
    return _DECODE.sub(lambda m: chr(int(m.group(1), 16)), s) if "_x" in s else s


def _row_xml(r: int, row: Sequence, letters: Sequence[str], numbers: Sequence[bool]) -> str:
    cells = []
    for j, v in enumerate(row):
        if v is None:
            continue
        if numbers[j]:
            cells.append(f'<c r="{letters[j]}{r}" s="1"><v>{int(v) if float(v).is_integer() else v}</v></c>')
        elif isinstance(v, dt.datetime):
            days = (v - _DAY_ZERO) / dt.timedelta(days=1)
            cells.append(f'<c r="{letters[j]}{r}" s="{2 if days.is_integer() else 3}"><v>{days}</v></c>')
        else:
            text = _encode_text(v if isinstance(v, str) else str(v))
            cells.append(f'<c r="{letters[j]}{r}" s="1" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>')
    return f'<row r="{r}">{"".join(cells)}</row>'


class RowBlock(NamedTuple):
    """Some of a sheet's rows as compressed XML; blocks compressed apart join into one sheet."""

    rows: int
    deflated: bytes
    size: int  # before compression
    crc: int


def _deflate(texts: Iterable[str], rows: int = 0, last: bool = False) -> RowBlock:
    packer, packed, size, crc = zlib.compressobj(COMPRESSION, zlib.DEFLATED, -zlib.MAX_WBITS), [], 0, 0
    for text in texts:
        raw = text.encode()
        packed.append(packer.compress(raw))
        size, crc = size + len(raw), zlib.crc32(raw, crc)
    packed.append(packer.flush(zlib.Z_FINISH if last else zlib.Z_FULL_FLUSH))
    return RowBlock(rows, b"".join(packed), size, crc)


def joined_crc(blocks: Iterable[RowBlock]) -> int:
    """The checksum of the blocks' text in one piece.

    A checksum is linear: going on from an earlier one differs from a fresh
    start by what both make of as many zero bytes.
    """
    crc, zeros = 0, bytes(1 << 20)
    for block in blocks:
        fresh = 0
        for at in range(0, block.size, len(zeros)):
            some = zeros[: block.size - at]
            crc, fresh = zlib.crc32(some, crc), zlib.crc32(some, fresh)
        crc ^= fresh ^ block.crc
    return crc


def compress_rows(rows: Iterable[Sequence], columns: int, number_cols: Iterable[int] = (), first: int = 2) -> RowBlock:
    """Compress rows as they come, the first of them being the sheet's row ``first`` (the header is row 1)."""
    letters, number_cols = [column_letter(i) for i in range(1, columns + 1)], set(number_cols)
    numbers, at, rows = [j in number_cols for j in range(columns)], first, iter(rows)

    def texts():
        nonlocal at
        while some := [_row_xml(r, row, letters, numbers) for r, row in enumerate(islice(rows, ROWS_AT_ONCE), at)]:
            at += len(some)
            yield "".join(some)

    block = _deflate(texts())
    return block._replace(rows=at - first)


def _whole_sheet(headers: Sequence[str], blocks: Sequence[RowBlock], widths: Sequence[float] | None, table: bool) -> list[RowBlock]:
    """The blocks with what comes before and after a sheet's rows."""
    head = f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<worksheet xmlns="{NS}" xmlns:r="{REL_NS}">'
    if widths:
        head += "<cols>" + "".join(f'<col min="{i}" max="{i}" width="{w}" customWidth="1"/>' for i, w in enumerate(widths, start=1)) + "</cols>"
    letters = [column_letter(i) for i in range(1, len(headers) + 1)]
    head += "<sheetData>" + _row_xml(1, headers, letters, [False] * len(headers))
    end = "</sheetData>" + ('<tableParts count="1"><tablePart r:id="rId1"/></tableParts>' if table else "") + "</worksheet>"
    return [_deflate([head], rows=1), *blocks, _deflate([end], last=True)]


def table_xml(name: str, headers: Sequence[str], last_row: int) -> str:
    ref = f"A1:{column_letter(len(headers))}{max(last_row, 2)}"
    cols = "".join(f'<tableColumn id="{i}" name="{escape(h, {chr(34): "&quot;"})}"/>' for i, h in enumerate(headers, start=1))
    return (
        f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<table xmlns="{NS}" id="1" name="{name}" displayName="{name}" ref="{ref}">'
        f'<autoFilter ref="{ref}"/><tableColumns count="{len(headers)}">{cols}</tableColumns>'
        f'<tableStyleInfo name="{TABLE_STYLE}" showFirstColumn="0" showLastColumn="0" showRowStripes="1" showColumnStripes="1"/></table>'
    )


_ALIGNED = 'fontId="0" fillId="0" borderId="0" xfId="0" applyAlignment="1"><alignment horizontal="left" vertical="center"/></xf>'
# Cell styles: 0 default, 1 aligned, 2 aligned date, 3 aligned date with time.
STYLES_XML = (
    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<styleSheet xmlns="{NS}">'
    '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="2"><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill></fills>'
    '<borders count="1"><border><left/><right/><top/><bottom/><diagonal/></border></borders>'
    '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
    '<cellXfs count="4"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>'
    f'<xf numFmtId="0" {_ALIGNED}<xf numFmtId="14" applyNumberFormat="1" {_ALIGNED}<xf numFmtId="22" applyNumberFormat="1" {_ALIGNED}</cellXfs>'
    '<cellStyles count="1"><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles></styleSheet>'
)


def write_workbook(
    headers: Sequence[str],
    rows: Iterable[Sequence],
    number_cols: Iterable[int] = (),
    widths: Sequence[float] | None = None,
    sheet_name: str = "Data",
    table_name: str = "Table1",
    extra_sheets: Sequence[tuple[str, Sequence[str], Sequence[Sequence]]] = (),
) -> bytes:
    """Encode one workbook: a data sheet with one styled table, then any extra plain sheets.

    Rows are compressed as they come, so any iterable will do.
    """
    return join_workbook(headers, [compress_rows(rows, len(headers), number_cols)], widths, sheet_name, table_name, extra_sheets)


def join_workbook(
    headers: Sequence[str],
    blocks: Sequence[RowBlock],
    widths: Sequence[float] | None = None,
    sheet_name: str = "Data",
    table_name: str = "Table1",
    extra_sheets: Sequence[tuple[str, Sequence[str], Sequence[Sequence]]] = (),
) -> bytes:
    """A workbook whose data sheet holds the rows of ``blocks``, in this order."""
    out = io.BytesIO()
    write_joined(out, headers, blocks, widths, sheet_name, table_name, extra_sheets)
    return out.getvalue()


def write_joined(
    out: IO[bytes],
    headers: Sequence[str],
    blocks: Sequence[RowBlock],
    widths: Sequence[float] | None = None,
    sheet_name: str = "Data",
    table_name: str = "Table1",
    extra_sheets: Sequence[tuple[str, Sequence[str], Sequence[Sequence]]] = (),
) -> None:
    """Write such a workbook to a file open for writing at any place."""
    sheets = [(sheet_name, headers, blocks, widths, True)]
    sheets += [(n, h, [compress_rows(r, len(h))], None, False) for n, h, r in extra_sheets]
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:

        def entry(name: str) -> zipfile.ZipInfo:
            info = zipfile.ZipInfo(name, date_time=_FIXED_TIME)
            info.compress_type = zipfile.ZIP_DEFLATED
            return info

        def put(name: str, text: str) -> None:
            z.writestr(entry(name), text.encode("utf-8"), compresslevel=COMPRESSION)

        def put_compressed(name: str, parts: Sequence[RowBlock]) -> None:
            info = entry(name)
            info.CRC, info.file_size, info.compress_size = joined_crc(parts), sum(p.size for p in parts), sum(len(p.deflated) for p in parts)
            info.header_offset = z.start_dir
            z.fp.seek(z.start_dir)
            z.fp.write(info.FileHeader())
            z.fp.writelines(p.deflated for p in parts)
            z.start_dir = z.fp.tell()
            z.filelist.append(info)
            z.NameToInfo[name] = info

        overrides = [
            '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>',
            '<Override PartName="/xl/styles.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>',
            '<Override PartName="/xl/tables/table1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.table+xml"/>',
        ]
        sheet_entries, wb_rels = [], []
        for i, (name, hdr, data, wid, with_table) in enumerate(sheets, start=1):
            parts = _whole_sheet(hdr, data, wid, with_table)
            put_compressed(f"xl/worksheets/sheet{i}.xml", parts)
            overrides.append(
                f'<Override PartName="/xl/worksheets/sheet{i}.xml" '
                'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            )
            sheet_entries.append(f'<sheet name="{escape(name)}" sheetId="{i}" r:id="rId{i}"/>')
            wb_rels.append(f'<Relationship Id="rId{i}" Type="{REL_NS}/worksheet" Target="worksheets/sheet{i}.xml"/>')
            if with_table:
                put("xl/tables/table1.xml", table_xml(table_name, hdr, sum(p.rows for p in parts)))
                put(
                    f"xl/worksheets/_rels/sheet{i}.xml.rels",
                    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<Relationships xmlns="{PKG_REL_NS}">'
                    f'<Relationship Id="rId1" Type="{REL_NS}/table" Target="../tables/table1.xml"/></Relationships>',
                )
        n = len(sheets)
        wb_rels.append(f'<Relationship Id="rId{n + 1}" Type="{REL_NS}/styles" Target="styles.xml"/>')
        put(
            "[Content_Types].xml",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>' + "".join(overrides) + "</Types>",
        )
        put(
            "_rels/.rels",
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<Relationships xmlns="{PKG_REL_NS}">'
            f'<Relationship Id="rId1" Type="{REL_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        )
        put(
            "xl/workbook.xml",
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<workbook xmlns="{NS}" xmlns:r="{REL_NS}">'
            f'<sheets>{"".join(sheet_entries)}</sheets></workbook>',
        )
        put(
            "xl/_rels/workbook.xml.rels",
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<Relationships xmlns="{PKG_REL_NS}">{"".join(wb_rels)}</Relationships>',
        )
        put("xl/styles.xml", STYLES_XML)


def _q(tag: str) -> str:
    return f"{{{NS}}}{tag}"


@lru_cache(maxsize=1 << 14)
def _column_number(letters: str) -> int:
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n


def _number(text: str):
    v = float(text)
    return int(v) if v.is_integer() and "e" not in text.lower() and "." not in text else v


def _date_styles(z: zipfile.ZipFile) -> set[str]:
    """Numbers of the cell styles that show a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    styles = ET.fromstring(z.read("xl/styles.xml"))
    custom = {f.get("numFmtId"): _NOT_A_DATE_PART.sub("", f.get("formatCode", "")).lower() for f in styles.iter(_q("numFmt"))}
    shows_date = lambda n: "y" in custom[n] or "d" in custom[n] if n in custom else int(n) in _DATE_FORMATS
    formats = styles.find(_q("cellXfs"))
    return {str(k) for k, xf in enumerate(formats if formats is not None else ()) if shows_date(xf.get("numFmtId", "0"))}


def _date_text(days: float, zero: dt.datetime) -> str:
    """ISO text of a date cell, with its time if it has one."""
    moment = zero + dt.timedelta(seconds=round((days + (zero == _DAY_ZERO and days < 60)) * 86400))
    return moment.isoformat(" ") if moment.time() != dt.time() else moment.date().isoformat()


# Sheets as most programs write them: rows of numbers, inline and shared texts, with nothing else in between.
_PLAIN_START = re.compile(
    r'\ufeff?(?:<\?xml version="1\.0"(?: encoding="(?i:utf-8)")?(?: standalone="yes")?\?>\s*)?'
    rf'<worksheet xmlns="{re.escape(NS)}"[^<>]*>(?:[^<]|<(?!!|sheetData))*+<sheetData>'
)
_PLAIN_VALUE = r'(?:(?: t="[ns]")?><v>[^<]+</v>| t="inlineStr"><is><t(?: xml:space="preserve")?>[^<]*</t></is>)</c>'
_PLAIN_ROWS = re.compile(rf'(?:<row r="[0-9]+"[^<>]*>(?:<c r="[A-Z]+[0-9]+"(?: s="[0-9]+")?(?:{_PLAIN_VALUE}|/>))*+</row>)*+')
_PLAIN_CELL = re.compile(r'<c r="([A-Z]+)[0-9]+"(?: s="([0-9]+)")?(?: t="([a-zA-Z]+)")?>(?:<v>|<is><t[^>]*>)([^<]*)')
_OTHER_REFERENCE = re.compile(r"&(?!(?:amp|lt|gt|quot|apos);)")
_QUOTES = {"&quot;": '"', "&apos;": "'"}


def _plain_rows(sheet: IO[bytes], value: Callable, choose: Callable[[dict], Collection[int]] | None):
    """Rows of a plainly written sheet, found by patterns, which is several times faster than building a tree.

    Returns None at the sheet's end, or how many rows came before anything
    that only an XML parser understands.
    """
    decoder, text, read, chosen = codecs.getincrementaldecoder("utf-8")("replace"), "", 0, None
    while piece := sheet.read(PIECE_BYTES):
        text += decoder.decode(piece)
        if not read:
            start = _PLAIN_START.match(text)
            if not start:
                return 0
            text = text[start.end() :]
        end = text.rfind("</row>") + len("</row>")
        if text.startswith("</sheetData>"):
            continue
        rows, text = text[:end], text[end:]
        coded, escaped = "&" in rows, "_x" in rows
        if not rows.endswith("</row>") or "\r" in rows or "\ufffd" in rows or coded and _OTHER_REFERENCE.search(rows) or not _PLAIN_ROWS.fullmatch(rows):
            return read
        for row in rows.split("</row>")[:-1]:
            cells = {}
            for letters, style, kind, content in _PLAIN_CELL.findall(row):
                col = _column_number(letters)
                if chosen is None or col in chosen:
                    if coded and "&" in content:
                        content = unescape(content, _QUOTES)
                    if kind != "inlineStr":
                        content = value(kind or "n", style, content)
                    elif escaped:
                        content = _decode_text(content)
                    cells[col] = content
            if choose and chosen is None:
                chosen = choose(cells)
            read += 1
            yield int(row[8 : row.index('"', 8)]), cells
    return None if text.startswith("</sheetData>") else read


def _tree_rows(sheet: IO[bytes], value: Callable, choose: Callable[[dict], Collection[int]] | None):
    """Rows of any sheet."""
    row_tag, cell_tag, text_tag, value_tag, chosen = _q("row"), _q("c"), _q("t"), _q("v"), None
    for _, row in ET.iterparse(sheet):
        if row.tag != row_tag:
            continue
        cells = {}
        for c in row:
            if c.tag != cell_tag:
                continue
            col = _column_number(c.get("r", "").rstrip("0123456789"))
            if chosen is not None and col not in chosen:
                continue
            kind = c.get("t", "n")
            if kind == "inlineStr":
                cells[col] = _decode_text("".join(t.text or "" for t in c.iter(text_tag)))
                continue
            v = c.find(value_tag)
            if v is not None and v.text is not None:
                cells[col] = value(kind, c.get("s"), v.text)
        if choose and chosen is None:
            chosen = choose(cells)
        yield int(row.get("r")), cells
        row.clear()


def read_first_sheet(data: bytes, choose: Callable[[dict], Collection[int]] | None = None):
    """Decode the first sheet: yields (sheet_row, {column_number: value}) for every row with cells.

    Text comes from shared or inline strings; numbers as int or float;
    booleans as bool; dates as ISO text.  Empty cells are absent.  Given the
    first row's cells, ``choose`` names the columns to decode in all others.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        first = wb.find(_q("sheets"))[0]
        rid = first.get(f"{{{REL_NS}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels if r.get("Id") == rid)
        path = target.lstrip("/") if target.startswith("/") else "xl/" + target
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(_q("si")):
                shared.append(_decode_text("".join(t.text or "" for t in si.iter(_q("t")))))
        date_styles, settings = _date_styles(z), wb.find(_q("workbookPr"))
        zero = _DAY_ZERO_1904 if settings is not None and settings.get("date1904") in ("1", "true") else _DAY_ZERO

        def value(kind: str, style: str | None, text: str):
            if kind == "s":
                return shared[int(text)]
            if kind in ("str", "e"):
                return _decode_text(text)
            if kind == "b":
                return text == "1"
            if kind == "d":
                return text.replace("T", " ")
            return _date_text(float(text), zero) if style in date_styles else _number(text)

        with z.open(path) as sheet:
            read = yield from _plain_rows(sheet, value, choose)
        if read is not None:
            with z.open(path) as sheet:
                yield from islice(_tree_rows(sheet, value, choose), read, None)


def describe_styling(data: bytes) -> dict:
    """The styling facts of a workbook's first sheet: sheet and table names, table style and stripes,
    cell alignment and column widths."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        sheet_name = wb.find(_q("sheets"))[0].get("name")
        tables = [n for n in z.namelist() if n.startswith("xl/tables/")]
        table = ET.fromstring(z.read(tables[0])) if tables else None
        info = table.find(_q("tableStyleInfo")) if table is not None else None
        styles = ET.fromstring(z.read("xl/styles.xml"))
        xfs = styles.find(_q("cellXfs"))
        align = xfs[-1].find(_q("alignment")) if xfs is not None and len(xfs) else None
        widths = []
        with z.open("xl/worksheets/sheet1.xml") as sheet:
            for _, part in ET.iterparse(sheet):
                if part.tag == _q("col"):
                    widths.append(float(part.get("width")))
                elif part.tag == _q("row"):  # widths come before all rows
                    break
    return {
        "sheet_name": sheet_name,
        "table_name": table.get("name") if table is not None else None,
        "table_ref": table.get("ref") if table is not None else None,
        "table_style": info.get("name") if info is not None else None,
        "row_stripes": info is not None and info.get("showRowStripes") == "1",
        "column_stripes": info is not None and info.get("showColumnStripes") == "1",
        "horizontal": align.get("horizontal") if align is not None else None,
        "vertical": align.get("vertical") if align is not None else None,
        "widths": widths,
    }
