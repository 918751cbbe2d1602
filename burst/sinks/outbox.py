"""The outbox: addressed messages keyed by (report, run_date, group_key).

Each run of a report stores its messages as a table of its own; what a mail
system reads is the current run of every report and run date.

A message whose body may be very large is stored in numbered parts, each
with some of the body and of the row count; its other values are those of
the first part.  Readers who need no bodies never join them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burst.schema import OUTBOX_COLUMNS, OUTBOX_SCHEMA
from burst.sinks.run_store import read_current

KEY = ["report", "run_date", "group_key"]
PART_FIELDS = [
    T.StructField("part", T.LongType()),  # NULL: the row is a whole message
    T.StructField("body_start", T.StringType()),  # what comes before and after the parts of a body
    T.StructField("body_end", T.StringType()),
    T.StructField("line_digests", T.BinaryType()),
]
LONG_ROWS = 100_000
STORED_SCHEMA = T.StructType([*(f for f in OUTBOX_SCHEMA.fields if f.name not in ("report", "run_date")), *PART_FIELDS])


def stored_messages(messages: DataFrame) -> DataFrame:
    """Messages of one report and run date, whole or in parts, as they are stored."""
    value = lambda name: F.col(name) if name in messages.columns else F.lit(None)
    return messages.select(*[value(f.name).cast(f.dataType).alias(f.name) for f in STORED_SCHEMA.fields])


def join_parts(parts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The messages that are stored in parts, with a digest of the body that doesn't depend on where it was cut.

    ``keep`` names further columns, which are equal in all parts of a message.
    """
    in_order = lambda c: F.transform(F.array_sort(F.collect_list(F.struct("part", c))), lambda p: p[c])
    start, end = (F.min_by(c, "part") for c in ("body_start", "body_end"))
    lines = F.expr("listagg(line_digests) WITHIN GROUP (ORDER BY part)")
    joined = {
        "html_body": F.concat_ws("", start, in_order("html_body"), end),
        "row_count": F.sum("row_count"),
        "body_digest": F.sha2(F.concat(start.cast("binary"), lines, end.cast("binary")), 256),
    }
    # In their final order, so that no further step copies the bodies.
    columns = [c for c in (*OUTBOX_COLUMNS, "body_digest", *keep) if c not in KEY]
    return parts.groupBy(*KEY).agg(*(joined.get(c, F.min_by(c, "part")).alias(c) for c in columns))


def whole_messages(stored: DataFrame, keep: Sequence[str] = (), long_rows: int = LONG_ROWS) -> DataFrame:
    """Stored messages with whole bodies, one row each, and their bodies' digests.

    Messages of more than ``long_rows`` lines come last and apart from the
    others: joining such a body takes many times its size in memory, which
    tasks full of other messages would not leave free.
    """
    whole = stored.where(F.col("part").isNull()).withColumn("body_digest", F.sha2("html_body", 256))
    parts = stored.where(F.col("part").isNotNull())
    # Each stands for over long_rows lines, so their keys are few enough to be sent to every task.
    long = F.broadcast(parts.groupBy(*KEY).agg(F.sum("row_count").alias("rows")).where(F.col("rows") > long_rows).select(*KEY))
    joined = [join_parts(parts.join(long, KEY, how), keep) for how in ("left_anti", "left_semi")]
    return reduce(DataFrame.unionByName, joined, whole.select(*OUTBOX_COLUMNS, "body_digest", *keep))


def read_parts(spark: SparkSession, root: str, run_date=None, reports=None) -> DataFrame:
    """The current messages as they are stored, of one run date and of some reports if given."""
    return read_current(spark, root, "outbox", STORED_SCHEMA, run_date, reports)


def read_outbox(spark: SparkSession, root: str, run_date=None, reports=None) -> DataFrame:
    """The current messages, of one run date and of some reports if given."""
    return whole_messages(read_parts(spark, root, run_date, reports)).select(*OUTBOX_COLUMNS)
