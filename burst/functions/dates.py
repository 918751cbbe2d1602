"""Date parsing and display as Spark column expressions.

The export writes dates as free text in several shapes.  Each accepted
format is tried in order; the whole text must match the format's shape
(checked with a regular expression, so no partial or case-folded
matches slip through) and must be a real calendar date (checked by
Spark's strict parser).  Anything else becomes NULL.  Everything stays
inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_ABBREVIATIONS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"


@dataclass(frozen=True)
class DateFormat:
    """One accepted date format: a full-match shape and a Spark pattern."""

    shape: str
    pattern: str


# Accepted formats, tried in this order; the first match wins.
ISO_DATE = DateFormat(r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd")
ISO_DATE_TIME = DateFormat(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss")
MONTH_FIRST = DateFormat(r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy")
DAY_MONTH_NAME = DateFormat(rf"^\d{{1,2}}-({MONTH_ABBREVIATIONS})-\d{{4}}$", "d-MMM-yyyy")
DAY_FIRST = DateFormat(r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy")

DEFAULT_FORMATS = (ISO_DATE, ISO_DATE_TIME, MONTH_FIRST, DAY_MONTH_NAME)

# The three date columns of the export and the names of their parsed forms.
DATE_COLUMNS = {"request_date": "request_day", "dispatch_date": "dispatch_day", "delivery_date": "delivery_day"}

DISPLAY_PATTERN = "dd-MMM-yyyy"


def parse_date_text(text: Column, formats=DEFAULT_FORMATS) -> Column:
    """DateType column parsed from text by the first format that matches."""
    parsed = [
        F.when(text.rlike(fmt.shape), F.try_to_date(text, fmt.pattern))
        for fmt in formats
    ]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]


def format_display_date(day: Column) -> Column:
    """Display text such as 03-Sep-2025; NULL stays NULL."""
    return F.date_format(day, DISPLAY_PATTERN)


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def month_label_start(label: Column) -> Column:
    """First day of the month named by a label such as 2025-03 or Mar-25."""
    iso = F.when(label.rlike(r"^\d{4}-\d{2}$"), F.try_to_date(label, "yyyy-MM"))
    short = F.when(
        label.rlike(rf"^({MONTH_ABBREVIATIONS})-\d{{2}}$"),
        F.try_to_date(F.concat(F.substring(label, 1, 4), F.lit("20"), F.substring(label, 5, 2)), "MMM-yyyy"),
    )
    return F.coalesce(iso, short)
