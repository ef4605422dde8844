"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node it reaches: (node, component).

    ``edges`` has columns ``a`` and ``b``; direction, repeats and loops don't matter. Each pass
    hangs every node's larger neighbours, then its smaller ones, under its smallest neighbour, until
    all trees are stars. A pass is two aggregations and two joins; nothing is gathered per node, so
    a node with very many edges is dealt out like any other rows.
    """
    links = edges.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct()
    links = materialize(links, "links")
    state = _summary(links)
    while state[0]:
        both = links.union(links.select("b", "a").toDF("a", "b"))
        lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").selectExpr("b a", "low b")
        larger = larger.where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").selectExpr("b a", "low b")
        links = materialize(smaller.union(lowest).where("a <> b").distinct(), "links")
        before, state = state, _summary(links)
        if state == before:
            break
    stars = links.selectExpr("a node", "b component")
    return stars.union(links.selectExpr("b node", "b component").distinct())


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
