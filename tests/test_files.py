"""Workbooks and export files: exact round trips and brute-force checks."""

from __future__ import annotations

import csv
import io
import os
import re
import zipfile

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from burst.operators.clean import project_area_layout
from burst.operators.render import area_widths
from burst.plans import jobs, params, reports
from burst.schema import AREA_LAYOUT, EXPORT_COLUMNS, NUMBER_CELL_COLUMNS, SHEET_MAX_DATA_ROWS, STANDARD_EXPORT_LABELS, export_column_name
from burst.sinks import workbooks
from burst.sources import export_csv, tables, xlsx


def test_xlsx_round_trip_edge_cells():
    headers = [f"H{i}" for i in range(30)]  # more than 26 columns
    rows = [
        ["=SUM(A1)", "a&b<c>", "tab\there", "ctl\x01x", "_x0041_ literal", 12345678901234, None] + ["v"] * 23,
        [None] * 29 + ["last"],
    ]
    data = xlsx.write_workbook(headers, rows, number_cols={5})
    assert data == xlsx.write_workbook(headers, rows, number_cols={5})
    decoded = list(xlsx.read_first_sheet(data))
    assert [r for r, _ in decoded] == [1, 2, 3]
    assert [decoded[0][1][i + 1] for i in range(30)] == headers
    first = decoded[1][1]
    assert [first[i] for i in range(1, 7)] == rows[0][:6]
    assert 7 not in first
    assert decoded[2][1] == {30: "last"}
    assert xlsx.column_letter(27) == "AA" and xlsx.column_letter(703) == "AAA"


def _with_sheet(data: bytes, change) -> bytes:
    """The workbook with its first sheet's XML changed."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(data)) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            new.writestr(name, change(old.read(name).decode()) if name == "xl/worksheets/sheet1.xml" else old.read(name))
    return out.getvalue()


def test_plain_sheets_are_read_without_a_tree(monkeypatch):
    # Texts made up for the test; the sheet is read in several pieces.
    rows = [[k, f"a&b <{k}> \"ä\" &amp; _x0041_", None if k % 3 else "line\nbreak\r"] for k in range(2000)]
    data = xlsx.write_workbook(["N", "T", "X"], rows, {0})
    monkeypatch.setattr(xlsx, "PIECE_BYTES", 1000)
    expected = [{i: v for i, v in enumerate(row, 1) if v is not None} for row in [["N", "T", "X"], *rows]]
    read = lambda book: [cells for _, cells in xlsx.read_first_sheet(book)]
    # Anything that only an XML parser understands may begin anywhere; no row is lost or read twice.
    other_forms = [
        lambda xml: xml.replace('<row r="1500">', '<!-- </row> --><row r="1500">'),
        lambda xml: xml.replace(f'<c r="A1500" s="1"><v>{1498}</v></c>', "<c s='1' r='A1500'><f>1+1</f><v>1498</v></c>"),
        lambda xml: xml.replace("ä", "&#228;"),
        lambda xml: xml.replace("<worksheet xmlns=", "<m:worksheet xmlns:m=").replace("</worksheet>", "</m:worksheet>").replace("<sheetData>", f'<sheetData xmlns="{xlsx.NS}">'),
    ]
    for change in other_forms:
        book = _with_sheet(data, change)
        assert book != _with_sheet(data, str) and read(book) == expected
    monkeypatch.setattr(xlsx, "_tree_rows", None)
    assert read(data) == expected


def test_blocks_compressed_apart_make_one_sheet():
    rows = [[k, f"text {k} ä" * (k % 7), None if k % 3 else "x"] for k in range(5000)]
    whole = xlsx.write_workbook(["N", "T", "X"], rows, {0})
    cuts = [0, 1, 1, 1700, 4999, 5000]  # an empty block among them
    blocks = [xlsx.compress_rows(rows[a:b], 3, {0}, first=2 + a) for a, b in zip(cuts, cuts[1:])]
    joined = xlsx.join_workbook(["N", "T", "X"], blocks)
    with zipfile.ZipFile(io.BytesIO(whole)) as one, zipfile.ZipFile(io.BytesIO(joined)) as other:
        assert other.testzip() is None and one.namelist() == other.namelist()
        assert all(one.read(name) == other.read(name) for name in one.namelist())


def test_large_workbooks_are_shared_by_tasks(spark, small_tables_dir):
    rows = _area_rows(tables.request_lines(spark, small_tables_dir), 90)
    cells = lambda books: {b.file_name: list(xlsx.read_first_sheet(bytes(b.content))) for b in books.collect()}
    whole = cells(workbooks.burst_workbooks(rows, AREA_LAYOUT, max_rows=90))
    assert max(map(len, whole.values())) == 91
    assert cells(workbooks.burst_workbooks(rows, AREA_LAYOUT, max_rows=90, block_rows=20)) == whole


def test_compressing_a_full_block_takes_little_memory():
    rows, columns = workbooks.BLOCK_ROWS, [o for o, _, _ in AREA_LAYOUT]
    texts = pa.array([f"a made-up cell text {k}" for k in range(rows)])
    facts = {"group_key": "A", "part": 1, "block": 0, "file_names": ["a.xlsx"], "widths": [20] * len(columns)}
    table = pa.table({name: pa.array([value] * rows) for name, value in facts.items()} | {c: range(rows) if c in NUMBER_CELL_COLUMNS else texts for c in columns} | {"row_id": range(rows)})
    before, pool = pa.default_memory_pool(), pa.proxy_memory_pool(pa.default_memory_pool())
    pa.set_memory_pool(pool)
    try:
        workbooks._compressor(columns, columns, rows)(table)
    finally:
        pa.set_memory_pool(before)
    assert 0 < pool.max_memory() < 32 << 20


def test_workbooks_are_written_where_they_are_joined(spark, small_tables_dir, scratch):
    rows = _area_rows(tables.request_lines(spark, small_tables_dir))
    contents = {b.file_name: bytes(b.content) for b in workbooks.burst_workbooks(rows, AREA_LAYOUT).collect()}
    written = workbooks.burst_workbooks(rows, AREA_LAYOUT, folder=scratch)
    assert "content" not in written.columns
    assert {b.file_name: workbooks.read_file(b.path) for b in written.collect()} == contents


def _area_rows(requests, sheet_rows=SHEET_MAX_DATA_ROWS):
    messages = reports.area_report(requests, params.RUN_DATE, "", "", "", sheet_rows)
    return reports.area_workbook_rows(requests, messages)


def test_area_workbooks_read_back_exactly(spark, small_tables_dir):
    requests = tables.request_lines(spark, small_tables_dir)
    rows, widths = _area_rows(requests), area_widths(reports.area_groups(requests))
    books = workbooks.burst_workbooks(rows, AREA_LAYOUT).collect()
    expected = {}
    layout_cols = [o for o, _, _ in AREA_LAYOUT]
    for r in rows.orderBy("row_id").collect():
        expected.setdefault(r.group_key, []).append([r[c] for c in layout_cols])
    width_rows = {}
    for w in widths.collect():
        width_rows.setdefault(w.group_key, {})[w.position] = w.width
    assert {b.group_key for b in books} == set(expected)
    for b in books:
        decoded = list(xlsx.read_first_sheet(bytes(b.content)))
        header = [decoded[0][1][i + 1] for i in range(len(layout_cols))]
        assert header == [h for _, _, h in AREA_LAYOUT]
        got = [[cells.get(i + 1) for i in range(len(layout_cols))] for _, cells in decoded[1:]]
        assert got == expected[b.group_key]
        assert b.row_count == len(expected[b.group_key]) and b.byte_size > 0
        style = xlsx.describe_styling(bytes(b.content))
        assert style["table_name"] == "Table1" and style["sheet_name"] == "Data"
        assert style["table_style"] == "TableStyleLight13" and style["row_stripes"] and style["column_stripes"]
        assert (style["horizontal"], style["vertical"]) == ("left", "center")
        assert style["widths"] == [float(width_rows[b.group_key][p]) for p in range(1, len(layout_cols) + 1)]


def test_split_groups_into_parts(spark, small_tables_dir):
    requests = tables.request_lines(spark, small_tables_dir)
    rows, widths = _area_rows(requests, 50), {}
    books = workbooks.burst_workbooks(rows, AREA_LAYOUT, max_rows=50).collect()
    for w in area_widths(reports.area_groups(requests)).orderBy("position").collect():
        widths.setdefault(w.group_key, []).append(float(w.width))
    assert all(xlsx.describe_styling(bytes(b.content))["widths"] == widths[b.group_key] for b in books)
    sizes = {}
    for r in rows.groupBy("group_key").count().collect():
        sizes[r.group_key] = r["count"]
    for key, n in sizes.items():
        parts = sorted((b.part, b.row_count) for b in books if b.group_key == key)
        assert sum(c for _, c in parts) == n
        assert all(c == 50 for _, c in parts[:-1])
        assert len({b.file_name for b in books}) == len(books)


def test_widths_ignore_number_and_null_cells(spark, small_tables_dir):
    requests = tables.request_lines(spark, small_tables_dir)
    kept = reports.area_groups(requests)
    widths = {(r.group_key, r.position): r.width for r in jobs.column_widths(spark, small_tables_dir).collect()}
    layout = project_area_layout(kept, keep=("abm_code",)).collect()
    for pos, (out, _, header) in enumerate(AREA_LAYOUT, start=1):
        for key in {r.abm_code for r in layout}:
            cells = [r[out] for r in layout if r.abm_code == key]
            longest = 0 if out in ("division_code", "requested_quantity") else max([len(c) for c in cells if c is not None] or [0])
            assert widths[(key, pos)] == 2 + max(len(header), longest)


def test_only_chosen_columns_are_decoded():
    data = xlsx.write_workbook(["a", "b", "c"], [[1, "x", "y"], [None, None, "z"], [2, None, None]], {0})
    chosen = xlsx.read_first_sheet(data, lambda header: [at for at, label in header.items() if label == "c"])
    assert list(chosen) == [(1, {1: "a", 2: "b", 3: "c"}), (2, {3: "y"}), (3, {3: "z"}), (4, {})]


def _brute_force_ingest(tables_dir):
    lines = duckdb.sql(f"SELECT file_name, line_no, line FROM '{tables_dir}/export_lines.parquet'").fetchall()
    headers = {f: next(csv.reader([l])) for f, n, l in lines if n == 1}
    records, quarantine = [], []
    for f, n, line in lines:
        if n == 1:
            continue
        fields = next(csv.reader([line])) if line else None
        head = headers.get(f)
        if not line or head is None or len(fields) != len(head):
            quarantine.append((f, n, line))
            continue
        bound = {}
        for label, value in zip(head, fields):
            key = label.lower()
            if key in {x.lower() for x in STANDARD_EXPORT_LABELS} and export_column_name(key) not in bound:
                bound[export_column_name(key)] = None if value in ("", "NA", "N/A", "null", "#N/A") else value
        rec = [f, n]
        for c in EXPORT_COLUMNS:
            v = bound.get(c)
            if c in ("division_code", "requested_quantity"):
                v = int(v) if v is not None and re.fullmatch(r"[+-]?[0-9]+", v) else None
            rec.append(v)
        records.append(tuple(rec))
    return records, quarantine


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_export_ingest_matches_python_csv(spark, sf):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    recs, quar = export_csv.ingest_export_lines(tables.export_lines(spark, tables_dir))
    want_r, want_q = _brute_force_ingest(tables_dir)
    assert sorted(tuple(r) for r in recs.collect()) == sorted(want_r)
    assert sorted(tuple(r) for r in quar.collect()) == sorted(want_q)


def test_export_audit_law(spark, tables_dir):
    audit = jobs.export_file_audit(spark, tables_dir).collect()
    assert audit
    for r in audit:
        assert r.records + r.blank_lines + r.bad_lines + 1 == r.lines
    headers = jobs.rename_export_headers(spark, tables_dir)
    missing = headers.where(F.col("missing")).collect()
    present = headers.where(~F.col("missing")).collect()
    for r in missing:
        assert r.position is None and r.label in STANDARD_EXPORT_LABELS
    assert all(r.position >= 1 for r in present)


def test_rename_columns_ignores_absent_names(spark):
    from burst.operators.clean import rename_columns

    df = spark.createDataFrame([(1, "x")], "`Request Status` int, `Rto Reason` string")
    out = rename_columns(df, {"Request Status": "request_status", "Missing": "missing", "Rto Reason": "rto_reason"})
    assert out.columns == ["request_status", "rto_reason"]


def test_very_long_quoted_fields(spark):
    """The line is made up: one field of plain text and one full of doubled quotes."""
    from burst.functions.csv_fields import split_fields

    fields = ["x, " * 50_000, '"' * 50_000, "end"]
    line = ",".join('"' + f.replace('"', '""') + '"' for f in fields)
    assert spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0] == fields


def test_workbook_texts_survive_escaping():
    from xml.etree import ElementTree

    from burst.sources import xlsx

    for text in ("a\r\nb\rc", "_x0041_x0042_", "\x01x0041_", "_x005F_", "a_x00", "é & <b>\t"):
        assert xlsx._decode_text(ElementTree.fromstring(f"<t>{xlsx._encode_text(text)}</t>").text) == text
