"""Data-quality audits of the request export and the routing tables.

These answer the questions a team asks before trusting a run: which
rows drop out of a grouping, which texts miss a bucket by a space,
which managers or divisions are inconsistent, which addresses are not
addresses.  Each is one or two aggregations that combine partially on
the map side; wide inputs are unpivoted into (name, value) pairs first,
so one shuffle serves every column instead of one distinct aggregate
per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burst.functions.dates import DEFAULT_FORMATS, month_label_start, month_start, parse_date_text
from burst.functions.text import plausible_address, split_address_list
from burst.operators.clean import with_days
from burst.operators.ordering import prefix_max_before, top_k
from burst.operators.summarize import bucket_counts, drop_null_keys
from burst.schema import (
    RTO_INCOMPLETE_ADDRESS,
    RTO_NON_CONTACTABLE,
    RTO_REFUSED,
    STANDARD_STATUSES,
    STATUS_DELIVERED,
    STATUS_IN_TRANSIT,
    STATUS_RETURN,
    Bucket,
)


def stack_pairs(df: DataFrame, pairs: Sequence[tuple[str, Column]], name_col: str, value_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot: one output row per input row and (name, value) pair."""
    arr = F.array(*[F.struct(F.lit(n).alias("n"), v.alias("v")) for n, v in pairs])
    return df.select(*keep, F.inline(arr)).withColumnRenamed("n", name_col).withColumnRenamed("v", value_col)


def pair_conflicts(
    df: DataFrame,
    parent: str,
    child: str,
    count_name: str,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """For each parent value linked to at least two distinct child values, one row per pair.

    Columns: parent, child, lines (rows with the pair), count_name (the
    parent's distinct children), plus any extra aggregates per pair.
    """
    aggs = [F.count(F.lit(1)).cast("bigint").alias("lines")]
    aggs += [c.alias(n) for n, c in (extra or {}).items()]
    pairs = drop_null_keys(df, [parent, child]).groupBy(parent, child).agg(*aggs)
    per_parent = Window.partitionBy(parent)
    return pairs.withColumn(count_name, F.count(F.lit(1)).over(per_parent).cast("bigint")).where(F.col(count_name) >= 2)


def dropped_key_rows(requests: DataFrame, groupings: dict[str, Sequence[str]]) -> DataFrame:
    """Per grouping, rows dropped for a NULL key and rows kept (one scan, one row per grouping)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name, keys in groupings.items():
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        aggs.append(F.sum(F.when(any_null, 1).otherwise(0)).alias(f"_d_{name}"))
    totals = requests.agg(*aggs)
    pairs = [(name, F.col(f"_d_{name}")) for name in groupings]
    out = stack_pairs(totals, pairs, "grouping", "dropped", keep=["_rows"])
    return out.select(
        "grouping",
        F.coalesce(F.col("dropped"), F.lit(0)).cast("bigint").alias("dropped"),
        (F.col("_rows") - F.coalesce(F.col("dropped"), F.lit(0))).cast("bigint").alias("kept"),
    )


def distinct_values(df: DataFrame, column: str, order_col: str = "row_id") -> DataFrame:
    """Distinct non-null values with their first order value, rank of first appearance and row count."""
    firsts = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.min(order_col).alias(f"first_{order_col}"), F.count(F.lit(1)).cast("bigint").alias("rows"))
    )
    # One row per distinct value: the ranking runs over that small result.
    w = Window.orderBy(f"first_{order_col}")
    return firsts.select(column, f"first_{order_col}", F.row_number().over(w).cast("bigint").alias("rank"), "rows")


def _normalize_status(c: Column) -> Column:
    return F.lower(F.trim(F.replace(c, F.lit("&amp;"), F.lit("&"))))


def status_text_profile(requests: DataFrame) -> DataFrame:
    """Every distinct status text with line and request counts, known and near-miss flags."""
    grouped = requests.groupBy("request_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("request_id").cast("bigint").alias("requests"),
    )
    s = F.col("request_status")
    known = F.coalesce(s.isin(*STANDARD_STATUSES), F.lit(False))
    near_match = _normalize_status(s).isin(*[v.lower() for v in STANDARD_STATUSES])
    return grouped.select(
        "request_status", "lines", "requests", known.alias("known"), F.coalesce(~known & near_match, F.lit(False)).alias("near")
    )


RTO_BUCKETS = [
    ("incomplete_address", RTO_INCOMPLETE_ADDRESS),
    ("non_contactable", RTO_NON_CONTACTABLE),
    ("refused", RTO_REFUSED),
]


def rto_reason_profile(requests: DataFrame) -> DataFrame:
    """Every distinct return reason with counts, the bucket it feeds and whether it narrowly misses one."""
    grouped = requests.groupBy("rto_reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("request_id").cast("bigint").alias("requests"),
    )
    r = F.col("rto_reason")
    bucket = F.lit(None).cast("string")
    for name, literal in reversed(RTO_BUCKETS):
        bucket = F.when(r == F.lit(literal), F.lit(name)).otherwise(bucket)
    squeezed = F.lower(F.replace(r, F.lit(" "), F.lit("")))
    near = squeezed.isin(*[lit.replace(" ", "").lower() for _, lit in RTO_BUCKETS])
    return grouped.select(
        "rto_reason", "lines", "requests", bucket.alias("bucket"), F.coalesce(bucket.isNull() & near, F.lit(False)).alias("near")
    )


DATE_TEXT_COLUMNS = ["request_date", "dispatch_date", "delivery_date"]


def unparseable_dates(requests: DataFrame, formats=DEFAULT_FORMATS) -> DataFrame:
    """Per date column, non-null raw texts that no accepted format parses, with line counts."""
    pairs = stack_pairs(requests, [(c, F.col(c)) for c in DATE_TEXT_COLUMNS], "column", "raw")
    return (
        pairs.where(F.col("raw").isNotNull() & parse_date_text(F.col("raw"), formats).isNull())
        .groupBy("column", "raw")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    )


def dispatch_lead_times(requests: DataFrame) -> DataFrame:
    """Per division code: days request to dispatch and dispatch to delivery (count, mean, max)."""
    d = with_days(requests).where(F.col("division_code").isNotNull())
    to_dispatch = F.datediff("dispatch_day", "request_day")
    to_deliver = F.datediff("delivery_day", "dispatch_day")
    return d.groupBy("division_code").agg(
        F.count(to_dispatch).cast("bigint").alias("dispatch_lines"),
        F.avg(to_dispatch).cast("double").alias("avg_days_to_dispatch"),
        F.max(to_dispatch).cast("bigint").alias("max_days_to_dispatch"),
        F.count(to_deliver).cast("bigint").alias("delivery_lines"),
        F.avg(to_deliver).cast("double").alias("avg_days_to_deliver"),
        F.max(to_deliver).cast("bigint").alias("max_days_to_deliver"),
    )


def transporter_outcomes(requests: DataFrame) -> DataFrame:
    """Per transporter text: distinct shipped, delivered and returned requests, and the share returned."""
    buckets = [
        Bucket("shipped", "request_id", "any", ()),
        Bucket("delivered", "request_status", "in", (STATUS_DELIVERED,)),
        Bucket("returned", "request_status", "in", (STATUS_RETURN,)),
    ]
    counts = bucket_counts(requests, ["transporter_name"], buckets=buckets)
    share = F.when(F.col("shipped") > 0, F.col("returned") / F.col("shipped"))
    return counts.select("transporter_name", "shipped", "delivered", "returned", share.cast("double").alias("return_share"))


def doctor_reach_by_month(requests: DataFrame) -> DataFrame:
    """Per month: doctors reached, doctors reached for the first time, distinct requests."""
    d = with_days(requests).where(F.col("request_day").isNotNull() & F.col("doctor_code").isNotNull())
    d = d.withColumn("month", month_start(F.col("request_day")))
    active = d.groupBy("month").agg(
        F.count_distinct("doctor_code").cast("bigint").alias("active_doctors"),
        F.count_distinct("request_id").cast("bigint").alias("requests"),
    )
    first = d.groupBy("doctor_code").agg(F.min("month").alias("month"))
    new = first.groupBy("month").agg(F.count(F.lit(1)).cast("bigint").alias("new_doctors"))
    return active.join(new, "month", "left").select(
        "month", "active_doctors", F.coalesce("new_doctors", F.lit(0)).cast("bigint").alias("new_doctors"), "requests"
    )


def top_doctors_per_division(requests: DataFrame, k: int) -> DataFrame:
    """Per division code, the k doctors with the most distinct requests (ties by code)."""
    per = drop_null_keys(requests, ["division_code", "doctor_code", "request_id"]).groupBy("division_code", "doctor_code").agg(
        F.count_distinct("request_id").cast("bigint").alias("requests")
    )
    ranked = top_k(per, ["division_code"], [F.col("requests").desc(), F.col("doctor_code").asc()], k)
    return ranked.select("division_code", "rank", "doctor_code", "requests")


def top_items_per_division(requests: DataFrame, k: int) -> DataFrame:
    """Per division code, the k products with the largest requested quantity."""
    per = drop_null_keys(requests, ["division_code", "item_code"]).groupBy("division_code", "item_code").agg(
        F.coalesce(F.sum("requested_quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )
    order = [F.col("quantity").desc(), F.col("lines").desc(), F.col("item_code").asc()]
    return top_k(per, ["division_code"], order, k).select("division_code", "rank", "item_code", "quantity", "lines")


def largest_groups(requests: DataFrame, groupings: dict[str, Column], k: int) -> DataFrame:
    """Per grouping, the k largest groups by lines and their share of all rows (one scan)."""
    total = requests.select(F.count(F.lit(1))).scalar()
    keyed = stack_pairs(requests, list(groupings.items()), "grouping", "group_key")
    counts = keyed.where(F.col("group_key").isNotNull()).groupBy("grouping", "group_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines")
    )
    ranked = top_k(counts, ["grouping"], [F.col("lines").desc(), F.col("group_key").asc()], k)
    return ranked.select("grouping", "rank", "group_key", "lines", (F.col("lines") / total).cast("double").alias("share"))


def sample_volume_by_item_month(requests: DataFrame) -> DataFrame:
    """Requested units, lines and distinct doctors per product and month of request."""
    d = with_days(requests).where(F.col("item_code").isNotNull() & F.col("request_day").isNotNull())
    return d.groupBy("item_code", month_start(F.col("request_day")).alias("month")).agg(
        F.coalesce(F.sum("requested_quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("doctor_code").cast("bigint").alias("doctors"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: nulls, empty and blank texts, distinct values, shortest and longest text.

    All columns are unpivoted into (column, value) pairs and counted per
    distinct pair first, so one shuffle of distinct pairs serves them all.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    pairs = stack_pairs(df, [(c, F.col(c).cast("string")) for c in df.columns], "column", "value")
    per_value = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    is_text = F.col("column").isin(*[c for c, t in types.items() if t == "string"])
    v = F.col("value")
    blank = (F.length(v) > 0) & (F.length(F.replace(v, F.lit(" "), F.lit(""))) == 0)
    return per_value.groupBy("column").agg(
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(is_text & (v == ""), F.col("n")).otherwise(0)).cast("bigint").alias("empties"),
        F.sum(F.when(is_text & blank, F.col("n")).otherwise(0)).cast("bigint").alias("blanks"),
        F.count(v).cast("bigint").alias("distinct_values"),
        F.min(F.when(is_text, F.char_length(v))).cast("bigint").alias("min_length"),
        F.max(F.when(is_text, F.char_length(v))).cast("bigint").alias("max_length"),
    )


MANAGER_LEVELS = {"territory": ("tbm_code", "tbm_email"), "area": ("abm_code", "abm_email"), "zone": ("zbm_code", "zbm_email")}


def conflicting_manager_addresses(requests: DataFrame) -> DataFrame:
    """Managers whose rows carry two or more distinct addresses, with the first-row address."""
    arr = F.array(
        *[F.struct(F.lit(lvl).alias("level"), F.col(c).alias("code"), F.col(a).alias("addr")) for lvl, (c, a) in MANAGER_LEVELS.items()]
    )
    rows = requests.select("row_id", F.inline(arr)).where(F.col("code").isNotNull())
    return (
        rows.groupBy("level", "code")
        .agg(
            F.min_by("addr", "row_id").alias("first_address"),
            F.count_distinct("addr").cast("bigint").alias("addresses"),
            F.count(F.lit(1)).cast("bigint").alias("lines"),
        )
        .where(F.col("addresses") >= 2)
    )


def doctor_name_key(name: Column) -> Column:
    """Name with edge spaces removed, inner space runs made one, Unicode lower case; accents kept."""
    return F.lower(F.regexp_replace(F.trim(name), " +", " "))


def doctors_sharing_names(requests: DataFrame) -> DataFrame:
    keyed = requests.where(F.col("doctor_code").isNotNull() & F.col("doctor_name").isNotNull()).select(
        doctor_name_key(F.col("doctor_name")).alias("name_key"), "doctor_code"
    )
    return pair_conflicts(keyed, "name_key", "doctor_code", "codes").select("name_key", "doctor_code", "lines", "codes")


def sap_code_conflicts(requests: DataFrame) -> DataFrame:
    both = requests.where(F.col("doctor_code").isNotNull() & F.col("sap_customer_code").isNotNull())
    sap = pair_conflicts(both, "sap_customer_code", "doctor_code", "_n").select(
        F.lit("sap_to_doctor").alias("direction"), F.col("sap_customer_code").alias("code"), F.col("doctor_code").alias("other"), "lines"
    )
    doc = pair_conflicts(both, "doctor_code", "sap_customer_code", "_n").select(
        F.lit("doctor_to_sap").alias("direction"), F.col("doctor_code").alias("code"), F.col("sap_customer_code").alias("other"), "lines"
    )
    return sap.unionByName(doc)


def item_name_variants(requests: DataFrame) -> DataFrame:
    out = pair_conflicts(requests, "item_code", "sku", "variants", extra={"first_row_id": F.min("row_id")})
    return out.select("item_code", "sku", "lines", "first_row_id", "variants")


def shared_territories(requests: DataFrame) -> DataFrame:
    return pair_conflicts(requests, "abm_territory", "abm_code", "managers").select("abm_territory", "abm_code", "lines", "managers")


def division_affiliate_conflicts(requests: DataFrame) -> DataFrame:
    return pair_conflicts(requests, "division_code", "affiliate", "affiliates").select("division_code", "affiliate", "lines", "affiliates")


# Links of the flattened hierarchy: (child column, parent column).
HIERARCHY_LINKS = {
    "tbm_abm": ("tbm_code", "abm_code"),
    "abm_zbm": ("abm_code", "zbm_code"),
    "abm_division": ("abm_code", "division_code"),
}


def hierarchy_conflicts(requests: DataFrame) -> DataFrame:
    """Children linked to two or more parents in the flattened hierarchy, per link."""
    arr = F.array(
        *[
            F.struct(F.lit(n).alias("link"), F.col(c).cast("string").alias("child"), F.col(p).cast("string").alias("parent"))
            for n, (c, p) in HIERARCHY_LINKS.items()
        ]
    )
    links = requests.select(F.inline(arr)).where(F.col("child").isNotNull() & F.col("parent").isNotNull())
    pairs = links.groupBy("link", "child", "parent").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    w = Window.partitionBy("link", "child")
    return pairs.withColumn("parents", F.count(F.lit(1)).over(w).cast("bigint")).where(F.col("parents") >= 2)


def division_name_conflicts(requests: DataFrame, directory: DataFrame) -> DataFrame:
    names = requests.select("division_code", F.lit("requests").alias("source"), "division_name").unionByName(
        directory.select("division_code", F.lit("directory").alias("source"), "division_name")
    )
    counted = drop_null_keys(names, ["division_code", "division_name"]).groupBy("division_code", "source", "division_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    per_code = counted.groupBy("division_code").agg(F.count_distinct("division_name").alias("_names")).where(F.col("_names") >= 2)
    return counted.join(per_code.select("division_code"), "division_code", "left_semi")


def request_consistency(requests: DataFrame) -> DataFrame:
    """Requests whose rows disagree on manager, doctor or raw request date."""
    fields = ["tbm_code", "doctor_code", "request_date"]
    per = requests.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), *[F.count_distinct(f).cast("bigint").alias(f) for f in fields]
    )
    out = stack_pairs(per, [(f, F.col(f)) for f in fields], "field", "values", keep=["request_id", "lines"])
    return out.where(F.col("values") >= 2).select("request_id", "field", "values", "lines")


def mixed_status_requests(requests: DataFrame) -> DataFrame:
    per = requests.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.array_sort(F.collect_set("request_status")).alias("statuses"), F.count(F.lit(1)).cast("bigint").alias("lines")
    )
    return per.where(F.size("statuses") >= 2)


def copy_groups(requests: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Groups of rows equal in every column but order_col (NULL equals NULL), with sizes and bounds.

    Rows are dealt out before they are grouped: most have no copy, so grouping
    them where they are read would only hold all rows of a split in memory.
    """
    cols = [c for c in requests.columns if c != order_col]
    return requests.repartition(*cols).groupBy(*cols).agg(
        F.min(order_col).alias(f"first_{order_col}"),
        F.max(order_col).alias(f"last_{order_col}"),
        F.count(F.lit(1)).cast("bigint").alias("copies"),
    )


def repeated_lines(requests: DataFrame) -> DataFrame:
    return copy_groups(requests).where(F.col("copies") >= 2).select("first_row_id", "copies", "last_row_id")


def dedup_request_lines(requests: DataFrame) -> DataFrame:
    """One row per group of copies: the first row's values, its row_id and the group size."""
    cols = [c for c in requests.columns if c != "row_id"]
    return copy_groups(requests).select(F.col("first_row_id").alias("row_id"), *cols, "copies")


ADDRESS_SOURCES = ["tbm_email", "abm_email", "zbm_email"]


def invalid_addresses(requests: DataFrame, directory: DataFrame) -> DataFrame:
    vals = stack_pairs(requests, [(c, F.col(c)) for c in ADDRESS_SOURCES], "source", "value").unionByName(
        directory.select(F.lit("email").alias("source"), F.col("email").alias("value"))
    )
    return (
        vals.where(F.col("value").isNotNull() & ~plausible_address(F.col("value")))
        .groupBy("source", "value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def month_label_mismatch(requests: DataFrame) -> DataFrame:
    d = with_days(requests)
    label = month_label_start(F.col("month"))
    req = month_start(F.col("request_day"))
    return (
        d.where(label.isNotNull() & req.isNotNull() & (label != req))
        .groupBy("month", req.alias("request_month"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    )


def date_order_anomalies(requests: DataFrame, run_date) -> DataFrame:
    d = with_days(requests)
    rd = F.lit(run_date).cast("date")
    checks = [
        ("dispatch_before_request", F.col("dispatch_day") < F.col("request_day")),
        ("delivery_before_dispatch", F.col("delivery_day") < F.col("dispatch_day")),
        ("after_run_date", (F.col("request_day") > rd) | (F.col("dispatch_day") > rd) | (F.col("delivery_day") > rd)),
    ]
    flags = F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks]), lambda x: x.isNotNull()
    )
    return d.select("row_id", F.explode(flags).alias("anomaly"))


OPEN_STATUSES = ["Request Raised", "Action pending / In Process", "On hold"]


def aging_open_requests(requests: DataFrame, run_date, min_age_days: int) -> DataFrame:
    d = with_days(requests).where(F.col("request_id").isNotNull())
    is_open = F.coalesce(F.col("request_status").isin(*OPEN_STATUSES), F.lit(False))
    per = d.groupBy("request_id").agg(
        F.min_by("tbm_code", "row_id").alias("tbm_code"),
        F.sum(F.when(is_open, 1).otherwise(0)).cast("bigint").alias("open_lines"),
        F.min("request_day").alias("oldest_request_day"),
    )
    age = F.datediff(F.lit(run_date).cast("date"), F.col("oldest_request_day")).cast("bigint")
    return per.where((F.col("open_lines") > 0) & F.col("oldest_request_day").isNotNull()).select(
        "request_id", "tbm_code", "open_lines", "oldest_request_day", age.alias("age_days")
    ).where(F.col("age_days") >= min_age_days)


def stale_in_transit(requests: DataFrame, run_date, max_days: int) -> DataFrame:
    d = with_days(requests).where(F.col("request_status") == F.lit(STATUS_IN_TRANSIT))
    days = F.datediff(F.lit(run_date).cast("date"), F.col("dispatch_day")).cast("bigint")
    return d.where(F.col("dispatch_day").isNotNull() & (days > max_days)).select(
        "row_id", "request_id", "transporter_name", "docket_number", "dispatch_day", days.alias("days_in_transit")
    )


def late_arriving_lines(requests: DataFrame, lag_days: int) -> DataFrame:
    """Rows whose request date lies more than lag_days before the latest date seen earlier in file order."""
    d = with_days(requests).select("row_id", "request_day")
    seen = prefix_max_before(d, "request_day", "seen_max")
    lag = F.datediff("seen_max", "request_day").cast("bigint")
    return seen.where(F.col("request_day").isNotNull() & F.col("seen_max").isNotNull() & (lag > lag_days)).select(
        "row_id", "request_day", "seen_max", lag.alias("lag")
    )


def directory_coverage(requests: DataFrame, directory: DataFrame) -> DataFrame:
    lines = requests.where(F.col("division_code").isNotNull()).groupBy("division_code").agg(F.count(F.lit(1)).alias("lines"))
    entries = directory.where(F.col("division_code").isNotNull()).groupBy("division_code").agg(
        F.count(F.lit(1)).alias("entries"), F.count("email").alias("addresses")
    )
    j = lines.join(entries, "division_code", "full_outer")
    n_lines = F.coalesce("lines", F.lit(0))
    n_entries = F.coalesce("entries", F.lit(0))
    state = (
        F.when((n_lines > 0) & (n_entries == 0), "missing_in_directory")
        .when((n_lines > 0) & (F.coalesce("addresses", F.lit(0)) == 0), "no_address")
        .when(n_lines == 0, "no_requests")
        .otherwise("ok")
    )
    return j.select(
        "division_code",
        n_lines.cast("bigint").alias("lines"),
        F.coalesce("addresses", F.lit(0)).cast("bigint").alias("addresses"),
        state.alias("state"),
    )


def cc_rule_coverage(requests: DataFrame, rules: DataFrame) -> DataFrame:
    lines = requests.where(F.col("affiliate").isNotNull()).groupBy("affiliate").agg(F.count(F.lit(1)).alias("lines"))
    r = rules.select("affiliate", "cc_addr", F.lit(True).alias("has_rule"))
    j = lines.join(r, "affiliate", "full_outer")
    has = F.coalesce("has_rule", F.lit(False))
    return j.select(
        "affiliate",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        has.alias("has_rule"),
        "cc_addr",
        F.when(has, F.size(split_address_list(F.col("cc_addr")))).otherwise(0).cast("bigint").alias("cc_count"),
    )


