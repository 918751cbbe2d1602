"""Row-wise cleaning of the request export: dates, placeholders, keys, filters, layouts.

Each operator is a narrow transformation (no shuffle) expressed with
built-in column functions, so Catalyst fuses a chain of them into one
generated stage right after the Parquet scan and prunes the columns a
report does not show.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burst.functions.dates import DATE_COLUMNS, DEFAULT_FORMATS, format_display_date, parse_date_text
from burst.functions.text import decimal_text, usable_address
from burst.schema import (
    AREA_LAYOUT,
    AREA_PLACEHOLDER_COLUMNS,
    DIVISION_LAYOUT,
    DIVISION_PLACEHOLDER_COLUMNS,
    PRE_DISPATCH_STATUSES,
    TERRITORY_LAYOUT,
    TERRITORY_PLACEHOLDER_COLUMNS,
)

PLACEHOLDER = "-"


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by mapping; names the frame lacks are ignored."""
    present = set(df.columns)
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in present})


def parse_dates(df: DataFrame, columns: Mapping[str, str] = DATE_COLUMNS, formats=DEFAULT_FORMATS) -> DataFrame:
    """Add a DateType column per text date column; unparseable text becomes NULL."""
    return df.withColumns({out: parse_date_text(F.col(src), formats) for src, out in columns.items()})


def with_days(df: DataFrame) -> DataFrame:
    """Add request_day, dispatch_day and delivery_day unless already present."""
    missing = {src: out for src, out in DATE_COLUMNS.items() if out not in df.columns}
    return parse_dates(df, missing) if missing else df


def format_dates(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add display texts such as 03-Sep-2025 for date columns (NULL stays NULL)."""
    return df.withColumns({out: format_display_date(F.col(src)) for src, out in columns.items()})


def fill_placeholder(col: Column, value: str = PLACEHOLDER) -> Column:
    """Text of a value, or the placeholder where it is NULL (empty text is a value)."""
    return F.coalesce(col.cast("string"), F.lit(value))


def fill_placeholders(df: DataFrame, columns: Iterable[str], value: str = PLACEHOLDER) -> DataFrame:
    return df.withColumns({c: fill_placeholder(F.col(c), value) for c in columns})


def normalize_key(col: Column, numeric: bool = False) -> Column:
    """One text form per key value: whole numbers as plain digits, NULL kept NULL."""
    return decimal_text(col) if numeric else col.cast("string")


def blank_sentinels(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add address columns that are NULL where the source is NULL, empty or '0'."""
    return df.withColumns({out: usable_address(F.col(src)) for src, out in columns.items()})


def filter_addressable(df: DataFrame, address_col: str = "abm_email") -> DataFrame:
    """Keep rows whose address is present, not empty and not exactly '0' (rows, not managers)."""
    return df.where(usable_address(F.col(address_col)).isNotNull())


def filter_in(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Keep rows whose value equals one of values exactly; NULL never matches."""
    return df.where(F.col(column).isin(*[F.lit(v) for v in values]))


def filter_not_in(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Keep rows with a present value outside values."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*[F.lit(v) for v in values]))


def dispatched_lines(df: DataFrame) -> DataFrame:
    """Lines whose status is present and not one of the three pre-dispatch statuses."""
    return filter_not_in(df, "request_status", PRE_DISPATCH_STATUSES)


def _layout_cell(out: str, src: str, placeholders: set[str], text_numbers: bool) -> Column:
    if src.endswith("_day"):
        cell = format_display_date(F.col(src))
    elif text_numbers and src == "requested_quantity":
        cell = decimal_text(F.col(src))
    else:
        cell = F.col(src)
    if out in placeholders:
        cell = fill_placeholder(cell)
    return cell.alias(out)


def project_layout(
    df: DataFrame,
    layout: Sequence[tuple[str, str, str]],
    placeholders: Iterable[str],
    keep: Sequence[str] = ("row_id",),
    text_numbers: bool = False,
) -> DataFrame:
    """Select, order and fill a report's columns; dates become display texts."""
    ph = set(placeholders)
    src = with_days(df)
    return src.select(*[F.col(k) for k in keep], *[_layout_cell(o, s, ph, text_numbers) for o, s, _ in layout])


def project_area_layout(df: DataFrame, keep: Sequence[str] = ("row_id",)) -> DataFrame:
    return project_layout(df, AREA_LAYOUT, AREA_PLACEHOLDER_COLUMNS, keep)


def project_division_layout(df: DataFrame, keep: Sequence[str] = ("row_id",)) -> DataFrame:
    return project_layout(df, DIVISION_LAYOUT, DIVISION_PLACEHOLDER_COLUMNS, keep)


def project_territory_layout(df: DataFrame, keep: Sequence[str] = ("row_id", "tbm_code")) -> DataFrame:
    return project_layout(df, TERRITORY_LAYOUT, TERRITORY_PLACEHOLDER_COLUMNS, keep, text_numbers=True)

