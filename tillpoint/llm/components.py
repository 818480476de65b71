"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.sources.sinks import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``links(a, b)`` that has a link to another node.

    ``component`` is the smallest id that the node reaches.  Links are
    rewired until each component is a star around its smallest id: first
    every larger neighbour of a node moves to the node's smallest neighbour,
    then every smaller one does.  The number of links never grows, each
    pass is a map-side combined minimum and a join, and no group is gathered
    in one place.  Links with a NULL end are ignored.
    """
    a, b = F.col("a"), F.col("b")
    links = materialize(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before = _fingerprint(links)
    while before[0]:
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), a).alias("low"))
        links = both.where(b > a).join(lowest, "a").select(b.alias("a"), F.col("low").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(lowest, "a").select(b.alias("a"), F.col("low").alias("b")).where(a != b)
        links = materialize(moved.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    roots = links.select(b.alias("id"), b.alias("component")).distinct()
    return links.select(a.alias("id"), b.alias("component")).unionByName(roots)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
