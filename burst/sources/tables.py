"""Read the input tables with their declared schemas.

Tables are Parquet datasets named after the table inside a folder
(``<folder>/<name>.parquet``).  Columns are bound by name and checked
against the declared schema at plan time, so a renamed or missing
column fails before any data is read, with the missing names in the
message.  Reading stays lazy: Catalyst prunes the columns each query
uses and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burst.schema import TABLE_SCHEMAS


# Large tables whose rows are parsed or rendered one by one.
SPREAD_TABLES = {"request_lines", "export_lines"}


class SchemaMismatch(ValueError):
    """A table lacks declared columns or carries them with another type."""


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns in declared order, casting compatible types.

    Raises SchemaMismatch naming every declared column the input lacks.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"{table} lacks columns: {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if present[f.name] != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def spread(df: DataFrame) -> DataFrame:
    """Deal an input that is read in one split to all cores.

    A small file with one row group is read by one task, which would
    then do all the row-wise parsing and rendering alone.  Inputs of more
    splits pass through unchanged, so never more than one split's rows are
    shuffled; filters and column pruning still reach the scan.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism) if df.rdd.getNumPartitions() == 1 else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table from a folder, conformed to its declared schema."""
    df = spark.read.parquet(table_path(folder, name))
    schema = TABLE_SCHEMAS.get(name)
    df = conform(df, schema, name) if schema is not None else df
    return spread(df) if name in SPREAD_TABLES else df


def request_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "request_lines")


def division_directory(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "division_directory")


def cc_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cc_rules")


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines")


def sales_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sales_hierarchy")
