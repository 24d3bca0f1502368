"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlens.session import cut_lineage

#: Links for each task, about, so that a short list is not spread over thousands of tiny files in every round.
LINKS_PER_TASK = 250_000


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in the links ``(a, b)``; the component is its smallest id.

    Links are rewired towards the smallest neighbour, first from each id to its
    larger neighbours, then to its smaller ones, until every component is a
    star. A round moves one row per link, and a hub's links meet only its
    minimum, so that no group is gathered. Links stay on the executors.
    """
    def rewired(pairs: DataFrame, hubs: DataFrame) -> DataFrame:
        return pairs.join(hubs, "a").where("b != low").select(F.greatest("b", "low").alias("a"), F.least("b", "low").alias("b"))

    stars = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, tasks = None, stars.count() // LINKS_PER_TASK + 1
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hubs = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = rewired(both.where("b > a"), hubs).union(stars.join(hubs, "a").select("a", F.col("low").alias("b"))).coalesce(tasks).distinct().coalesce(tasks)
        hubs = large.groupBy("a").agg(F.min("b").alias("low"))
        small = rewired(large, hubs).union(hubs.select("a", F.col("low").alias("b")))
        stars = cut_lineage(small.coalesce(tasks).distinct().coalesce(tasks))
        after = stars.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first()
        if after == before:
            break
        before = after
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
