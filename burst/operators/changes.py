"""How requests move over time: the weekly backlog, and changes between two exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burst.operators.clean import with_days
from burst.schema import PRE_DISPATCH_STATUSES


def weekly_backlog(requests: DataFrame, run_date) -> DataFrame:
    """Per division and week (its Monday): requests raised, dispatched and waiting at the week's end.

    A request counts from its earliest request day to its earliest dispatch
    day.  Without a dispatch day it waits on only if a line of it has a
    status from before dispatch.  Weeks run from the division's first
    request to the run date, quiet ones included.  Rows are cut to one per
    request and then to one per division and week before anything is
    ordered, so a division with most of the rows is no burden.
    """
    lines = with_days(requests).where(F.col("division_code").isNotNull() & F.col("request_id").isNotNull())
    per_request = lines.groupBy("division_code", "request_id").agg(
        F.trunc(F.min("request_day"), "week").alias("raised_week"),
        F.trunc(F.min("dispatch_day"), "week").alias("sent_week"),
        F.max(F.coalesce(F.col("request_status").isin(PRE_DISPATCH_STATUSES), F.lit(False))).alias("open"),
    ).where(F.col("raised_week").isNotNull())
    waits = F.coalesce(F.col("sent_week") > F.col("raised_week"), F.col("sent_week").isNull() & F.col("open")).cast("int")
    event = lambda week, raised, sent, change: F.struct(week.alias("week"), F.lit(raised).alias("raised"), F.lit(sent).alias("dispatched"), change.alias("change"))
    events = F.inline(F.array(event(F.col("raised_week"), 1, 0, waits), event(F.col("sent_week"), 0, 1, -waits)))
    last_week = F.trunc(F.lit(run_date).cast("date"), "week")
    weekly = (
        per_request.select("division_code", events)
        .where(F.col("week") <= last_week)
        .groupBy("division_code", "week")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("raised", "dispatched", "change")])
    )
    division = Window.partitionBy("division_code")
    in_order = division.orderBy("week")
    known = weekly.select(
        "*",
        F.min(F.when(F.col("raised") > 0, F.col("week"))).over(division).alias("first_week"),
        F.sum("change").over(in_order).cast("bigint").alias("waiting"),
        F.coalesce(F.date_sub(F.lead("week").over(in_order), 7), last_week).alias("until"),
    ).where(F.col("week") >= F.col("first_week"))
    # Weeks without events follow the week before them and keep its number of waiting requests.
    every_week = known.withColumn("shown", F.explode(F.sequence("week", "until", F.expr("interval 7 days"))))
    count = lambda c: F.when(F.col("shown") == F.col("week"), F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c)
    return every_week.select("division_code", F.col("shown").alias("week"), count("raised"), count("dispatched"), "waiting")


def request_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Requests that are new, gone or have other statuses in the current export than in the previous one.

    Statuses are a request's distinct texts in order, compared exactly:
    null where an export lacks the request, empty if it has none.  The
    territory manager is that of the request's first line in the current
    export, or in the previous one for a request that is gone.
    """
    columns = ["row_id", "request_id", "request_status", "tbm_code"]
    both = previous.select(*columns, F.lit(False).alias("now")).unionByName(current.select(*columns, F.lit(True).alias("now")))
    side = lambda now, value: F.when(F.col("now") == now, value)
    statuses = lambda now: F.array_sort(F.collect_set(side(now, F.col("request_status"))))
    first_line = lambda now: F.min_by("tbm_code", side(now, F.col("row_id")))
    per_request = both.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.bool_or(~F.col("now")).alias("was"),
        F.bool_or("now").alias("is"),
        statuses(False).alias("old"),
        statuses(True).alias("new"),
        first_line(False).alias("old_tbm"),
        first_line(True).alias("new_tbm"),
    )
    change = F.when(~F.col("was"), "new").when(~F.col("is"), "gone").when(F.col("old") != F.col("new"), "changed")
    return per_request.select(
        "request_id",
        change.alias("change"),
        F.when(F.col("was"), F.col("old")).alias("old_statuses"),
        F.when(F.col("is"), F.col("new")).alias("new_statuses"),
        F.when(F.col("is"), F.col("new_tbm")).otherwise(F.col("old_tbm")).alias("tbm_code"),
    ).where(F.col("change").isNotNull())


def double_requests(requests: DataFrame, days: int) -> DataFrame:
    """Products requested again for the same doctor within ``days`` days of the request before.

    A request's day is the earliest on any of its lines.  ``can_stop`` says
    whether all of the later request's lines for that doctor and product
    still wait for dispatch.
    """
    lines = with_days(requests).where(F.col("request_id").isNotNull())
    first_days = lines.groupBy("request_id").agg(F.min("request_day").alias("day")).where("day is not null")
    waiting = F.coalesce(F.col("request_status").isin(PRE_DISPATCH_STATUSES), F.lit(False))
    keys = ["doctor_code", "item_code"]
    wanted = lines.dropna(subset=keys).groupBy(*keys, "request_id").agg(F.min(waiting).alias("can_stop"))
    order = Window.partitionBy(*keys).orderBy("day", "request_id")
    before = F.lag(F.struct("request_id", "day")).over(order)
    paired = wanted.join(first_days, "request_id").withColumn("before", before).withColumn("gap_days", F.date_diff("day", "before.day").cast("bigint"))
    return paired.where(F.col("gap_days") <= days).select(*keys, "request_id", F.col("before.request_id").alias("previous_id"), "gap_days", "can_stop")
