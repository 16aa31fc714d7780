"""Connected components of a link table, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from formcast.llm.store import remove, stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's neighbours (its larger ones, or the others with itself) to their least."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    tied = edges.join(least, "a").withColumn("least", F.least("a", "least"))
    if larger:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return (tied.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a != b").distinct())


def components(links: DataFrame) -> DataFrame:
    """Label each linked node with the least node that links reach.

    ``links`` has ``a`` and ``b``. Returns ``node`` and ``component`` for nodes in a link
    between different nodes; others have no row. Each round halves the distance to the
    least node at least, and a hub's links are reduced before they are shuffled.
    """
    edges = stored(links.where("a != b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        before, edges = edges, stored(_star(_star(edges, True), False), "links")
        remove(before)
        # Done when each node has one link, and no node linked to is itself linked further.
        many = edges.groupBy("a").count().where("count > 1").select("a")
        chained = edges.select(F.col("b").alias("a")).join(edges, "a", "left_semi")
        if not many.unionByName(chained).head(1):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
