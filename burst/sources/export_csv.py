"""Ingest division export CSV files that arrive as a table of text lines.

Line 1 of each file is its header.  Columns are bound by header label,
ignoring case, so files may order their columns differently or add
unknown ones.  A later line is a record when it is not empty and has
exactly as many fields as its header; everything else goes to a
quarantine table with its file and line number, so nothing is dropped
silently.  Splitting, binding and typing are column expressions over
the lines; the per-file header table is joined by file name (adaptive
execution broadcasts it while it is small).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burst.functions.csv_fields import split_fields
from burst.schema import EXPORT_COLUMNS, EXPORT_LONG_COLUMNS, EXPORT_NULL_TOKENS, REQUEST_SCHEMA, STANDARD_EXPORT_LABELS, export_column_name

RECORD_COLUMNS = ["file_name", "line_no", *EXPORT_COLUMNS]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line"]


def _label_map() -> Column:
    """Map from lower-cased standard label to its column name."""
    pairs = []
    for label in STANDARD_EXPORT_LABELS:
        pairs += [F.lit(label.lower()), F.lit(export_column_name(label))]
    return F.create_map(*pairs)


def header_labels(lines: DataFrame) -> DataFrame:
    """One row per header label: file_name, position (from 1), label verbatim, column_name (NULL if unknown)."""
    heads = lines.where(F.col("line_no") == 1).select("file_name", F.posexplode(split_fields(F.col("line"))).alias("pos", "label"))
    return heads.select(
        "file_name",
        (F.col("pos") + 1).cast("bigint").alias("position"),
        "label",
        F.element_at(_label_map(), F.lower(F.col("label"))).alias("column_name"),
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its field count and, per standard column, the 1-based field position (0 if absent)."""
    heads = lines.where(F.col("line_no") == 1).select(
        "file_name", F.transform(split_fields(F.col("line")), lambda lbl: F.element_at(_label_map(), F.lower(lbl))).alias("names")
    )
    return heads.select(
        "file_name",
        F.size("names").alias("n_fields"),
        *[F.array_position(F.col("names"), F.lit(c)).cast("int").alias(f"_at_{c}") for c in EXPORT_COLUMNS],
    )


def _value(fields: Column, at: Column, column: str) -> Column:
    raw = F.when(at > 0, F.element_at(fields, at))
    value = F.when(~raw.isin(*EXPORT_NULL_TOKENS), raw)
    if column in EXPORT_LONG_COLUMNS:
        return F.when(value.rlike(r"^[+-]?\d+$"), value.try_cast("bigint"))
    return value


def classify_lines(lines: DataFrame, header_lines: DataFrame | None = None) -> DataFrame:
    """Every line after line 1 with its fields, its file's header positions and its kind.

    kind is 'record', 'blank' (the empty line) or 'bad'.  Headers come
    from header_lines when given (as when lines arrive in batches), else
    from the lines themselves.
    """
    body = lines.where(F.col("line_no") > 1).withColumn("fields", split_fields(F.col("line")))
    joined = body.join(file_headers(lines if header_lines is None else header_lines), "file_name", "left")
    kind = (
        F.when(F.col("line") == "", "blank")
        .when(F.col("n_fields").isNotNull() & (F.size("fields") == F.col("n_fields")), "record")
        .otherwise("bad")
    )
    return joined.withColumn("kind", kind)


def records_of(classified: DataFrame, keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    recs = classified.where(F.col("kind") == "record")
    return recs.select(
        *keep,
        *[_value(F.col("fields"), F.col(f"_at_{c}"), c).alias(c) for c in EXPORT_COLUMNS],
    )


def quarantine_of(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") != "record").select(*QUARANTINE_COLUMNS)


def ingest_export_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse export lines into (records, quarantine)."""
    classified = classify_lines(lines)
    return records_of(classified), quarantine_of(classified)


def export_requests(classified: DataFrame) -> DataFrame:
    """Records as rows of the request schema, numbered by their lines; columns the files don't carry are NULL."""
    records = records_of(classified, keep=("row_id",))
    value = lambda f: F.col(f.name) if f.name in records.columns else F.lit(None)
    return records.select(*[value(f).cast(f.dataType).alias(f.name) for f in REQUEST_SCHEMA.fields])


def rename_export_headers(lines: DataFrame) -> DataFrame:
    """Each file's header labels mapped to columns, plus a row per standard label the file lacks."""
    labels = header_labels(lines)
    present = labels.select("file_name", "position", "label", "column_name", F.lit(False).alias("missing"))
    standard = F.array(*[F.struct(F.lit(lbl).alias("label"), F.lit(export_column_name(lbl)).alias("column_name")) for lbl in STANDARD_EXPORT_LABELS])
    files = labels.groupBy("file_name").agg(F.collect_set(F.lower("label")).alias("_seen"))
    missing = files.select("file_name", "_seen", F.inline(standard)).where(~F.array_contains("_seen", F.lower("label")))
    return present.unionByName(
        missing.select(
            "file_name", F.lit(None).cast("bigint").alias("position"), "label", "column_name", F.lit(True).alias("missing")
        )
    )


def export_file_audit(lines: DataFrame) -> DataFrame:
    """Per file: line count, arrival time, header completeness, unknown labels and line outcomes."""
    labels = header_labels(lines).groupBy("file_name").agg(
        F.count_distinct("column_name").alias("_known"),
        F.sum(F.when(F.col("column_name").isNull(), 1).otherwise(0)).cast("bigint").alias("extra_labels"),
    )
    outcomes = classify_lines(lines).groupBy("file_name").agg(
        F.sum(F.when(F.col("kind") == "record", 1).otherwise(0)).cast("bigint").alias("records"),
        F.sum(F.when(F.col("kind") == "blank", 1).otherwise(0)).cast("bigint").alias("blank_lines"),
        F.sum(F.when(F.col("kind") == "bad", 1).otherwise(0)).cast("bigint").alias("bad_lines"),
    )
    files = lines.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).cast("bigint").alias("lines")
    )
    j = files.join(labels, "file_name", "left").join(outcomes, "file_name", "left")
    return j.select(
        "file_name",
        "received_at",
        "lines",
        (F.coalesce("_known", F.lit(0)) == len(STANDARD_EXPORT_LABELS)).alias("header_ok"),
        F.coalesce("extra_labels", F.lit(0)).cast("bigint").alias("extra_labels"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("records", "blank_lines", "bad_lines")],
    )
