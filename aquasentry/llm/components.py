"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquasentry.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id that a link (``a``, ``b``) names.

    Each round ties every id's larger neighbours, then its smaller ones, to the
    smallest it knows of, until each component is a star around its smallest
    id.  Both steps are an aggregate and a join, so a hub with very many links
    is split like any skewed key.  The rounds grow with the logarithm of the
    ids; each starts from a written table.
    """
    ends = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = written(links.where("a <> b").select(*ends).distinct(), "components")
    while True:
        both = now.select("a", "b").union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        after = written(smaller.distinct(), "components")
        centres = after.select(F.col("b").alias("a")).distinct()
        done = after.join(centres, "a", "left_semi").isEmpty() and after.groupBy("a").count().where("count > 1").isEmpty()
        now = after
        if done:
            leaves = now.select(F.col("a").alias("id"), F.col("b").alias("component"))
            return leaves.union(leaves.select("component", "component").distinct())
