"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burst.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder and read from there on; later jobs don't compute them again."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node that isn't itself the smallest of its component.

    ``links`` holds (a, b), in any direction, repeats allowed.  Each round
    points the larger neighbours of every node, then the node and its
    smaller neighbours, at the smallest neighbour, until nothing changes;
    the number of rounds grows with the logarithm of a component's length.
    No node's neighbours are ever gathered into one value.
    """
    links, before = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        down = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        up = down.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(up.unionAll(lowest.select("a", F.col("low").alias("b"))).distinct())
