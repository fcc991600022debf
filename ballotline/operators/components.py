"""Connected components of a graph given as links between ids.

Links are rewritten in rounds until each id is linked to the smallest id it can
reach (the alternating "star" steps of Kiveris et al., 2014).  Rounds grow with
the logarithm of the ids.  An id with very many links is one row on one side of
each join, and its links are split over tasks by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotline import session


def _written(links: DataFrame) -> DataFrame:
    """The links in a table of their own, so a lost executor repeats one round at most."""
    path = session.fresh_work_dir(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Every id's neighbours (``id, near``) linked to the smallest of them and the id itself instead."""
    smallest = links.groupBy("id").agg(F.least("id", F.min("near")).alias("root"))
    return links.join(smallest, "id")


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (a, b): the smallest id it can reach.

    NULL ends link nothing.  Ids without any link aren't listed.
    """
    ends = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    # A link of an id to itself lists it, and falls away as soon as it has another.
    down = F.struct(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("near"))
    links = _written(ends.select(down.alias("l")).select("l.*").distinct())
    while True:
        both = links.unionByName(links.select(F.col("near").alias("id"), F.col("id").alias("near")))
        larger = (_towards_smallest(both).where(F.col("near") >= F.col("id"))
                  .select(F.col("near").alias("id"), F.col("root").alias("near")).distinct())
        starred = _towards_smallest(larger)
        smaller = starred.select("id", F.col("root").alias("near")).unionByName(
            starred.select(F.col("near").alias("id"), F.col("root").alias("near")))
        rewritten = _written(smaller.distinct())
        # Done when every id has one link, to an id that has no smaller one itself.
        several = rewritten.groupBy("id").count().where("count > 1")
        linked_on = rewritten.where("near < id").select(F.col("id").alias("near"))
        if several.isEmpty() and rewritten.join(linked_on, "near", "left_semi").isEmpty():
            return rewritten.select("id", F.col("near").alias("component"))
        links = rewritten
