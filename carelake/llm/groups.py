"""Groups of rows that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import stored


def _attach(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with the smallest node ``low`` among a and all its neighbours."""
    low = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    return edges.join(low, F.col("a") == F.col("node")).select("a", "b", F.least("a", "low").alias("low"))


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: (id, component).

    ``links`` has columns a and b. In turn, every node hands its larger
    neighbours and then its smaller ones to the smallest node it knows, which
    shortens chains by half or more a round, until all ids hang on the
    smallest id of their group. A node's neighbours are never gathered in one
    place, only their minimum is.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _attach(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = _attach(larger).select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                                         .alias("edge")).select("edge.*").where("a <> b").distinct()
        edges = stored(smaller, "stars")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
