"""The status history of requests, kept from one export to the next.

A row says that every export from ``first_export`` to ``last_export`` held
a request with the same statuses.  Only series that reach the newest
export can still change, so taking in an export reads these alone: it
stores the series that end and those that go on or begin in a folder of
its own, and then notes the load in a log.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burst.sinks.run_store import read_log

SERIES_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("statuses", T.ArrayType(T.StringType())),
        T.StructField("first_export", T.DateType()),
        T.StructField("last_export", T.DateType()),
        T.StructField("goes_on", T.BooleanType()),
        T.StructField("load", T.StringType()),
    ]
)
LOG_SCHEMA = T.StructType([T.StructField("export_day", T.DateType()), T.StructField("load", T.StringType())])


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_log(spark, os.path.join(root, "log"), LOG_SCHEMA)


def _newest(spark: SparkSession, root: str):
    """(export_day, load) of the newest export, or None."""
    return _log(spark, root).agg(F.max(F.struct("export_day", "load"))).first()[0]


def take_in(export: DataFrame, export_day: dt.date, root: str) -> None:
    """Add the request lines exported on a day to the history.

    The day of an export taken in before changes nothing; exports must come
    in the order of their days.  The log is written last and in one step: a
    load that stopped before leaves the earlier history.
    """
    spark, load = export.sparkSession, uuid.uuid4().hex
    newest = _newest(spark, root)
    if newest is not None and export_day <= newest.export_day:
        if _log(spark, root).where(F.col("export_day") == F.lit(export_day)).isEmpty():
            raise ValueError(f"the export of {export_day} comes after that of {newest.export_day}")
        return
    day = F.lit(export_day).cast("date")
    held = export.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(F.array_sort(F.collect_set("request_status")).alias("held"))
    series = read_log(spark, os.path.join(root, "series"), SERIES_SCHEMA)
    current = series.where(F.col("goes_on") & (F.col("load") == F.lit(newest.load if newest else None)))
    same = F.coalesce(F.col("held") == F.col("statuses"), F.lit(False))
    row = lambda statuses, first, last, goes_on: F.struct(
        statuses.alias("statuses"), first.alias("first_export"), last.alias("last_export"), F.lit(goes_on).alias("goes_on")
    )
    ended = F.when(F.col("first_export").isNotNull() & ~same, row(F.col("statuses"), F.col("first_export"), F.col("last_export"), False))
    now = F.when(F.col("held").isNotNull(), row(F.col("held"), F.when(same, F.col("first_export")).otherwise(day), day, True))
    changed = held.join(current, "request_id", "full").select("request_id", F.inline(F.array_compact(F.array(ended, now))))
    changed.write.parquet(os.path.join(root, "series", f"load={load}"))
    spark.range(1, numPartitions=1).select(day.alias("export_day"), F.lit(load).alias("load")).write.mode("append").parquet(os.path.join(root, "log"))


def status_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per request and unbroken series of exports that hold it with the same statuses."""
    newest = _newest(spark, root)
    series = read_log(spark, os.path.join(root, "series"), SERIES_SCHEMA).join(_log(spark, root).select("load"), "load", "left_semi")
    valid = series.where(~F.col("goes_on") | (F.col("load") == F.lit(newest.load if newest else None)))
    return valid.select("request_id", "statuses", "first_export", "last_export", F.col("goes_on").alias("is_current"))
