"""Addressing: who receives each report group, from the export and the routing tables.

The directory and the cc rules are small tables, but nothing here
assumes so: they are aggregated to one row per key first and joined by
key, and adaptive execution picks a broadcast join when the measured
side is small and a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burst.operators.ordering import first_by_order, ordered_collect
from burst.operators.summarize import drop_null_keys


def join_addresses(directory: DataFrame, key: str = "division_code", addr_col: str = "email", sep: str = "; ") -> DataFrame:
    """Per key: non-null addresses joined in row order (repeats kept, '' if none), with counts."""
    d = drop_null_keys(directory, [key])
    joined = ordered_collect(d, [key], F.col(addr_col), "_addrs").select(
        key, F.array_join("_addrs", sep).alias("to_addr")
    )
    counts = d.groupBy(key).agg(
        F.count(addr_col).cast("bigint").alias("n_addresses"),
        (F.count(F.lit(1)) - F.count(addr_col)).cast("bigint").alias("n_null"),
        F.min_by("division_name", "row_id").alias("directory_name"),
    )
    return joined.join(counts, key, "inner")


def lookup_recipients(requests: DataFrame, directory: DataFrame, key: str = "division_code") -> DataFrame:
    """Per key of the requests: whether the directory has it, its To line, recipient count and display name."""
    codes = requests.where(F.col(key).isNotNull()).select(key).distinct()
    entries = join_addresses(directory, key).withColumn("in_directory", F.lit(True))
    j = codes.join(entries, key, "left")
    return j.select(
        key,
        F.coalesce("in_directory", F.lit(False)).alias("in_directory"),
        F.coalesce("to_addr", F.lit("")).alias("to_addr"),
        F.coalesce("n_addresses", F.lit(0)).cast("bigint").alias("recipients"),
        "directory_name",
    )


def head_codes(requests: DataFrame) -> DataFrame:
    """Division codes that have a summary head row (a row with affiliate, code and name present)."""
    return (
        requests.where(F.col("affiliate").isNotNull() & F.col("division_code").isNotNull() & F.col("division_name").isNotNull())
        .select("division_code")
        .distinct()
    )


def detail_for_groups(requests: DataFrame) -> DataFrame:
    """All rows of every division code that receives a division report, each row once."""
    return requests.join(head_codes(requests), "division_code", "left_semi")


def route_by_rules(head_rows: DataFrame, rules: DataFrame, bcc_addr: str) -> DataFrame:
    """Per division code: the affiliate of its first head row, that affiliate's cc rule and the bcc list."""
    firsts = head_rows.groupBy("division_code").agg(F.min("affiliate").alias("affiliate"))
    return firsts.join(rules.select("affiliate", "cc_addr"), "affiliate", "left").select(
        "division_code", "affiliate", "cc_addr", F.lit(bcc_addr).alias("bcc_addr")
    )


def first_per_group(requests: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Per non-null key, the listed columns of its lowest-row_id row, NULLs kept."""
    return first_by_order(drop_null_keys(requests, [key]), [key], cols)
