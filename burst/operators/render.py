"""HTML bodies, nested slices, workbook column widths and part numbers.

Rendering is column expressions only: cells are escaped with built-in
string functions, rows are concatenated per group in file order by the
chunked ordered concatenation, so a manager with millions of lines is
rendered by many tasks and no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burst.functions.text import html_escape
from burst.operators.clean import project_area_layout, project_territory_layout
from burst.operators.ordering import DEFAULT_CHUNK_SPAN, chunk_of, ordered_collect, ordered_concat, ordered_rank
from burst.schema import AREA_LAYOUT, NUMBER_CELL_COLUMNS, TERRITORY_LAYOUT


def html_row(cells: Sequence[Column]) -> Column:
    """'<tr>' + one '<td>' per escaped cell (NULL as empty) + '</tr>', no whitespace between tags."""
    parts = [F.lit("<tr>")]
    for c in cells:
        parts += [F.lit("<td>"), F.coalesce(html_escape(c.cast("string")), F.lit("")), F.lit("</td>")]
    parts.append(F.lit("</tr>"))
    return F.concat(*parts)


def html_header_row(headers: Sequence[str]) -> str:
    from html import escape

    return "<tr>" + "".join(f"<th>{escape(h, quote=True)}</th>" for h in headers) + "</tr>"


def _territory_lines(requests: DataFrame, *keep: str) -> DataFrame:
    """Each line of a territory manager as a row of their digest's table (``tr``)."""
    keep = ["tbm_code", "row_id", *keep]
    cells = project_territory_layout(requests.where(F.col("tbm_code").isNotNull()), keep=keep)
    return cells.select(*keep, html_row([F.col(o) for o, _, _ in TERRITORY_LAYOUT]).alias("tr"))


def territory_table_rows(requests: DataFrame) -> DataFrame:
    """Per territory manager: the table rows of their digest in file order, and the row count."""
    return ordered_concat(_territory_lines(requests), ["tbm_code"], "tr", "table_rows", count_col="n_rows")


def territory_table_parts(requests: DataFrame, first_col: str, chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """The table rows of each territory manager's digest, cut into parts of bounded size that are numbered in file order.

    Each part has its row count, the value of the request column first_col
    on its first line, and the digests of its lines one after the other:
    those of all parts tell whether a table changed, wherever it was cut.
    """
    lines = _territory_lines(requests, first_col).withColumns({"part": chunk_of("row_id", chunk_span), "digest": F.unhex(F.md5("tr"))})
    in_order = "listagg({}) WITHIN GROUP (ORDER BY row_id)"
    return lines.groupBy("tbm_code", "part").agg(
        F.expr(in_order.format("tr")).alias("table_rows"),
        F.expr(in_order.format("digest")).alias("line_digests"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by(first_col, "row_id").alias(first_col),
    )


def nest_rows(requests: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Per non-null key: its rows as a list of structs in file order, and the list's length."""
    d = requests.where(F.col(key).isNotNull())
    item = F.struct(*[F.col(f) for f in fields])
    nested = ordered_collect(d, [key], item, "lines")
    return nested.select(key, "lines", F.size("lines").cast("bigint").alias("n"))


def column_widths(
    rows: DataFrame, group_col: str, layout: Sequence[tuple[str, str, str]] = AREA_LAYOUT
) -> DataFrame:
    """Per group and layout column: 2 + the longest text cell or header, in code points.

    rows are layout rows (output column names).  Number cells and NULL
    cells never widen a column.
    """
    longest = [F.lit(0) if out in NUMBER_CELL_COLUMNS else F.coalesce(F.max(F.char_length(out)), F.lit(0)) for out, _, _ in layout]
    per_group = rows.groupBy(F.col(group_col).alias("group_key")).agg(*(c.alias(f"longest_{i}") for i, c in enumerate(longest)))
    widths = [
        F.struct(
            F.lit(i + 1).cast("bigint").alias("position"),
            F.lit(header).alias("header"),
            (F.greatest(F.lit(len(header)), f"longest_{i}") + 2).cast("bigint").alias("width"),
        )
        for i, (_, _, header) in enumerate(layout)
    ]
    return per_group.select("group_key", F.inline(F.array(*widths)))


def area_widths(addressable: DataFrame) -> DataFrame:
    return column_widths(project_area_layout(addressable, keep=("abm_code",)), "abm_code")


def split_parts(rows: DataFrame, group_col: str, max_rows: int) -> DataFrame:
    """Number each row's part within its group: at most max_rows rows per part, in file order."""
    ranked = ordered_rank(rows, [group_col])
    return ranked.select(
        F.col(group_col).alias("group_key"),
        "row_id",
        (F.floor((F.col("rank") - 1) / max_rows) + 1).cast("bigint").alias("part"),
        F.ceil(F.col("group_size") / max_rows).cast("bigint").alias("parts"),
    )
