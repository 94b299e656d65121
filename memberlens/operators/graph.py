"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.sources.storage import stored


def _moves(links: DataFrame, step: int) -> DataFrame:
    """(place, next): the best connected neighbour of every node, or the node itself if that is better connected."""
    both = links.union(links.select("b", "a"))
    degrees = both.groupBy(F.col("a").alias("b")).agg(F.count("*").alias("degree"))
    preferred = lambda node, degree: F.struct((-degree).alias("order"), F.xxhash64(node, F.lit(step)).alias("draw"), F.col(node).alias("node"))
    best = both.join(degrees, "b").groupBy("a").agg(F.min(preferred("b", F.col("degree"))).alias("best"), F.count("*").alias("own"))
    return best.select(F.col("a").alias("place"), F.least("best", preferred("a", F.col("own")))["node"].alias("next"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); component is the smallest node it is tied to.

    In each step every node moves to its best connected neighbour, itself
    included, and the links are redrawn between the places moved to. Links
    within one place vanish. A star is done in one step. Ties are broken by
    random numbers drawn anew each time, so a long chain loses about half its
    nodes in a step, and pairs within a component are never formed. Every step
    is a written table.

    Nodes may be of any type that can be ordered. Links with a NULL end are
    ignored; a link from a node to itself makes it a component of its own.
    """
    links = stored(links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL").distinct(), "component-links")
    places = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("place", F.col("node"))
    links = links.where("a <> b")
    steps = 0
    while not links.isEmpty():
        moves = stored(_moves(links, steps), "component-moves")
        places = places.join(moves, "place", "left").select("node", F.coalesce("next", "place").alias("place"))
        redrawn = links.join(moves, F.col("a") == F.col("place")).select(F.col("next").alias("a"), "b")
        redrawn = redrawn.join(moves, F.col("b") == F.col("place")).select("a", F.col("next").alias("b")).where("a <> b")
        links = stored(redrawn.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "component-links")
        steps += 1
    places = stored(places, "component-places")
    smallest = places.groupBy("place").agg(F.min("node").alias("component"))
    return places.join(smallest, "place").select("node", "component")
