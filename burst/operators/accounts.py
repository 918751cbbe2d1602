"""Doctor codes that belong to one doctor, so that doctors reached are not counted twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burst.operators.components import smallest_reachable, stored
from burst.operators.profile import doctor_name_key


def _names_someone(value: Column) -> Column:
    """Whether a value is more than a placeholder: null, blank and '0' say nothing about a doctor."""
    return value.isNotNull() & (F.trim(value) != "") & (value != "0")


def merge_doctor_accounts(requests: DataFrame) -> DataFrame:
    """Each doctor code with its account: the smallest code that a chain of links reaches.

    Codes are linked by a shared customer code, or by a shared name key at
    the same headquarters.  Every code is linked to the smallest one with
    its value only, so a value shared by many codes gives as many links and
    not all their pairs.  ``requests`` counts the account's distinct
    requests.
    """
    lines = requests.where(F.col("doctor_code").isNotNull())
    name = doctor_name_key(F.col("doctor_name"))
    customer = F.when(_names_someone(F.col("sap_customer_code")), F.struct(F.lit("").alias("hq"), F.col("sap_customer_code").alias("value")))
    named = F.when(_names_someone(F.col("tbm_hq")) & _names_someone(name), F.struct(F.col("tbm_hq").alias("hq"), name.alias("value")))
    shared = stored(lines.select("doctor_code", F.explode(F.array(customer, named)).alias("key")).where("key is not null").distinct())
    smallest = shared.groupBy("key").agg(F.min("doctor_code").alias("b"))
    roots = smallest_reachable(shared.join(smallest, "key").select(F.col("doctor_code").alias("a"), "b"))

    asked = lines.select("doctor_code", "request_id").distinct().join(roots, F.col("doctor_code") == F.col("node"), "left")
    asked = stored(asked.select("doctor_code", "request_id", F.coalesce("root", "doctor_code").alias("account")))
    codes = asked.select("account", "doctor_code").distinct()
    sizes = codes.groupBy("account").agg(F.count("*").alias("codes"))
    raised = asked.select("account", "request_id").distinct().groupBy("account").agg(F.count("request_id").alias("requests"))
    return codes.join(sizes.join(raised, "account"), "account").select("doctor_code", "account", "codes", "requests")
