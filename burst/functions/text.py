"""Text expressions used by the reports: escaping, addresses and names.

All are built-in Spark functions composed into column expressions, so
they run inside generated code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML escapes, applied in this order so that '&' is escaped first.
HTML_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")]


def html_escape(text: Column) -> Column:
    """Escape & < > and both quotes; NULL stays NULL."""
    out = text
    for raw, entity in HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def usable_address(addr: Column) -> Column:
    """The address verbatim, or NULL where it is NULL, empty or exactly '0'."""
    return F.when(addr.isNotNull() & (addr != F.lit("")) & (addr != F.lit("0")), addr)


def is_usable_address(addr: Column) -> Column:
    """True when an address is present, not empty and not the '0' placeholder."""
    return F.coalesce(addr.isNotNull() & (addr != F.lit("")) & (addr != F.lit("0")), F.lit(False))


def split_address_list(addrs: Column) -> Column:
    """Array of the ';'-separated entries, trimmed of edge spaces, empties dropped."""
    parts = F.transform(F.split(F.coalesce(addrs, F.lit("")), ";"), lambda a: F.trim(a))
    return F.filter(parts, lambda a: a != F.lit(""))


def file_safe(name: Column) -> Column:
    """A file-name-safe form: characters outside [A-Za-z0-9._-] become '_'."""
    return F.regexp_replace(F.coalesce(name, F.lit("")), r"[^A-Za-z0-9._-]", "_")


def decimal_text(value: Column) -> Column:
    """A whole number as plain decimal digits (with '-' if negative)."""
    return value.cast("bigint").cast("string")


def plausible_address(addr: Column) -> Column:
    """One '@' with text before it, a '.' after it with text on both sides, no space, tab or ';'."""
    return addr.rlike(r"^[^@ \t;]+@[^@ \t;]+\.[^@ \t;]+$")
