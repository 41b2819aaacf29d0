"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node it is linked to, from links ``a``, ``b``.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows.  The number of rounds grows with the
    logarithm of the longest chain, and no node's neighbours are ever gathered.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    seen = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        edges = stored(
            smaller.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(smaller.select("a", F.col("m").alias("b")))
            .where("a != b")
            .distinct(),
            "links",
        )
        state = _state(edges)
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state


def _state(edges: DataFrame) -> tuple:
    """Changes whenever the set of edges does."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
