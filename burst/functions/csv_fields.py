"""Split CSV record text into fields with Spark's regular expressions.

Export files arrive as a table of lines, so each line is split where it
lies, on the executors, by one JVM regular expression: a field is either
a double-quoted run (doubled quotes inside) that ends at a comma or the
end of the line, or any run of characters without a comma.  Quoted
fields lose their quotes and have doubled quotes undone; unquoted fields
keep every character, edge spaces included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after a leading comma: quoted (ending at a comma or the end) or bare.
# The possessive repeats never give back what they took, so a field of any length needs no stack.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'


def raw_fields(line: Column) -> Column:
    """Array of the line's fields as written, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Field value: outer quotes removed and doubled quotes undone when quoted."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def split_fields(line: Column) -> Column:
    """Array of unquoted field values of one CSV line."""
    return F.transform(raw_fields(line), unquote)
