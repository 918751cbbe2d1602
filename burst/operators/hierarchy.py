"""Who a territory manager reports to on a given day, from the dated sales hierarchy.

An assignment lasts until the manager's next one.  Of several entries for
the same day the last one made counts, as it corrects the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burst.operators.clean import with_days
from burst.schema import PRE_DISPATCH_STATUSES, STATUS_IN_TRANSIT

MANAGER_COLUMNS = ["abm_code", "abm_name", "abm_territory", "abm_email", "zbm_code", "zbm_email"]


def assignments(hierarchy: DataFrame) -> DataFrame:
    """(tbm_code, valid_from, valid_until, managers): one row per assignment; valid_until is the first day of the next, or null."""
    entries = hierarchy.where(F.col("tbm_code").isNotNull() & F.col("valid_from").isNotNull())
    last_made = entries.groupBy("tbm_code", "valid_from").agg(F.max_by(F.struct(*MANAGER_COLUMNS), "row_id").alias("managers"))
    following = F.lead("valid_from").over(Window.partitionBy("tbm_code").orderBy("valid_from"))
    return last_made.select("tbm_code", "valid_from", following.alias("valid_until"), "managers")


def with_managers(requests: DataFrame, hierarchy: DataFrame, run_date) -> DataFrame:
    """Request lines with the area and zone manager of their request day, or of the run date if they have none.

    ``assigned_from`` is the assignment's first day, null where the
    hierarchy has no assignment for that day; the manager columns are null
    then too.  A line meets one assignment at most, so none is repeated.
    """
    lines = with_days(requests).drop(*MANAGER_COLUMNS).alias("l")
    day, valid = F.coalesce("l.request_day", F.lit(run_date).cast("date")), assignments(hierarchy).alias("h")
    then = (F.col("l.tbm_code") == F.col("h.tbm_code")) & (day >= F.col("valid_from")) & (F.col("valid_until").isNull() | (day < F.col("valid_until")))
    return lines.join(valid, then, "left").select("l.*", F.col("valid_from").alias("assigned_from"), *[F.col("managers")[c].alias(c) for c in MANAGER_COLUMNS])


def managers_without_area(requests: DataFrame) -> DataFrame:
    """Territory managers with lines that no area manager gets, of the lines of ``with_managers``.

    ``unassigned`` counts lines from days without an assignment, ``vacant``
    those from days when the area manager's post was vacant.
    """
    lost = requests.where(F.col("tbm_code").isNotNull() & F.col("abm_code").isNull())
    return lost.groupBy("tbm_code").agg(
        F.count_if(F.col("assigned_from").isNull()).alias("unassigned"),
        F.count_if(F.col("assigned_from").isNotNull()).alias("vacant"),
        F.min("request_day").alias("first_day"),
        F.max("request_day").alias("last_day"),
    )


def open_requests_after_moves(requests: DataFrame, hierarchy: DataFrame, run_date) -> DataFrame:
    """Unfinished requests whose lines name another area manager than the territory manager has at the run date."""
    today = F.lit(run_date).cast("date")
    present = assignments(hierarchy).where((F.col("valid_from") <= today) & (F.col("valid_until").isNull() | (F.col("valid_until") > today)))
    present = present.select("tbm_code", F.col("managers.abm_code").alias("present_abm"), F.col("managers.abm_email").alias("present_email"))
    keys = ["request_id", "tbm_code", "abm_code"]
    unfinished = requests.where(F.col("request_status").isin(*PRE_DISPATCH_STATUSES, STATUS_IN_TRANSIT)).dropna(subset=keys)
    first_days = with_days(unfinished).groupBy(*keys).agg(F.min("request_day").alias("first_day"))
    moved = first_days.join(present, "tbm_code").where(~F.col("abm_code").eqNullSafe(F.col("present_abm")))
    return moved.select("request_id", "tbm_code", F.col("abm_code").alias("former_abm"), "present_abm", "present_email", "first_day")
