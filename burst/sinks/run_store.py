"""Versioned storage of report runs: readers see a run only when all of it is written.

Every run writes folders of its own and never touches those of another:

    <root>/<table>/report=<report>/run_date=<date>/run=<run>/

``<root>/published`` says which run of each report and run date is current.
Publishing a run adds one small file to it, which appears as a whole, for
all reports of the run.  A reader looks there first and then reads exactly
the folders named, so while a run is being written, or after it stopped, the
earlier run is still what everyone sees.  Folders of earlier runs stay for
readers that have already begun; ``superseded_folders`` lists them.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burst.session import path_exists

PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("run", T.StringType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
        T.StructField("published_at", T.TimestampType()),
    ]
)


def _folder(root: str, table: str, report: str, run_date, run: str) -> str:
    return os.path.join(root, table, f"report={report}", f"run_date={run_date}", f"run={run}")


class Run:
    """One run of a run date, invisible until it is published."""

    def __init__(self, spark: SparkSession, root: str, run_date):
        self.spark, self.root, self.run_date = spark, root, run_date
        self.name = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        self.stored: dict[str, list[str]] = {}

    def folder(self, table: str, report: str) -> str:
        """The folder of one table and report, published with the run."""
        self.stored.setdefault(report, []).append(table)
        return _folder(self.root, table, report, self.run_date, self.name)

    def store(self, rows: DataFrame, table: str, report: str) -> DataFrame:
        """Write rows of one table and report, and read them back."""
        folder = self.folder(table, report)
        rows.write.parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def publish(self) -> None:
        """Make everything this run stored current, in one step."""
        names = [F.struct(F.lit(report).alias("report"), F.array(*map(F.lit, tables)).alias("tables")) for report, tables in self.stored.items()]
        common = F.lit(self.run_date).cast("date").alias("run_date"), F.lit(self.name).alias("run"), F.current_timestamp().alias("published_at")
        rows = self.spark.range(1, numPartitions=1).select(F.inline(F.array(*names)), *common)
        rows.write.mode("append").parquet(os.path.join(self.root, "published"))


def _no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields))


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """An append-only table, empty before its first entry."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else _no_rows(spark, schema)


def _published(spark: SparkSession, root: str) -> DataFrame:
    return read_log(spark, os.path.join(root, "published"), PUBLISHED_SCHEMA)


def current_folders(spark: SparkSession, root: str, table: str, run_date=None, reports=None) -> dict[tuple[str, dt.date], str]:
    """The folder that holds a table now, for each report and run date that has it."""
    rows = _published(spark, root).where(F.array_contains("tables", table))
    if run_date is not None:
        rows = rows.where(F.col("run_date") == F.lit(run_date).cast("date"))
    if reports is not None:
        rows = rows.where(F.col("report").isin(*reports))
    latest = rows.groupBy("report", "run_date").agg(F.max_by("run", F.struct("published_at", "run")).alias("run"))
    return {(r.report, r.run_date): _folder(root, table, r.report, r.run_date, r.run) for r in latest.collect()}


def read_current(spark: SparkSession, root: str, table: str, schema: T.StructType, run_date=None, reports=None) -> DataFrame:
    """A table's rows of the current runs, with report and run_date; empty if none is published."""
    folders = sorted(current_folders(spark, root, table, run_date, reports).values())
    whole = T.StructType([*schema.fields, T.StructField("report", T.StringType()), T.StructField("run_date", T.DateType())])
    if not folders:
        return _no_rows(spark, whole)
    return spark.read.schema(whole).option("basePath", os.path.join(root, table)).parquet(*folders).select(*whole.names)


def superseded_folders(spark: SparkSession, root: str) -> DataFrame:
    """(folder) of published runs that a later run has replaced; whoever tidies up may remove them once no reader is left."""
    every = _published(spark, root).withColumn("table", F.explode("tables"))
    last = every.groupBy("report", "run_date", "table").agg(F.max_by("run", F.struct("published_at", "run")).alias("current"))
    parts = [F.lit(root), "table", F.concat(F.lit("report="), "report"), F.concat(F.lit("run_date="), "run_date"), F.concat(F.lit("run="), "run")]
    return every.join(last, ["report", "run_date", "table"]).where("run <> current").select(F.concat_ws("/", *parts).alias("folder")).distinct()
