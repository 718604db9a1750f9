"""Connected components by alternating star contractions.

Every edge is an unordered pair of node ids.  A *large star* step moves each larger
neighbour of a node onto the smallest node around it, a *small star* step does the same
for the smaller neighbours.  Alternating them halves the distances to the smallest node
of a component again and again, so the number of rounds grows with the logarithm of the
longest chain and needs no limit.  What is left in the end is one edge from each node to
the smallest node it can reach.

A step is one grouped minimum (combined map-side) and one join, both linear in the
number of edges; a hub with very many neighbours is never gathered into one row, and
adaptive execution splits its join partition.  Each round is written to the checkpoint
folder, so a lost executor recomputes one round at most.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duka.operators.durable import freeze

log = logging.getLogger(__name__)


def _star(pairs: DataFrame, centre: str, moved: str) -> DataFrame:
    """Link every ``moved`` node to the smallest node among its ``centre`` and that one's partners."""
    nearest = pairs.groupBy(centre).agg(F.least(F.min(moved), F.col(centre)).alias("_least"))
    return pairs.join(nearest, centre)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``edges``; component is the smallest node reachable.

    Edges with a NULL end are ignored; an edge from a node to itself gives a component
    of one.  No edges give an empty result.
    """
    pairs = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = freeze(
        pairs.filter("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    )
    before, rounds = None, 0
    while True:
        both = links.select(F.explode(F.array(F.struct("hi", "lo"), F.struct(F.col("lo").alias("hi"), F.col("hi").alias("lo")))).alias("e"))
        both = both.select(F.col("e.hi").alias("u"), F.col("e.lo").alias("v"))
        large = _star(both, "u", "v").filter("v > u").select(F.col("v").alias("hi"), F.col("_least").alias("lo")).distinct()
        small = _star(large, "hi", "lo")
        moved = small.select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("_least").alias("lo"))
        links = freeze(moved.filter("hi <> lo").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        rounds += 1
        log.info("components round %d: %d links", rounds, state[0])
        if tuple(state) == before:
            break
        before = tuple(state)
    roots = links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return nodes.join(roots, "node", "left").withColumn("component", F.coalesce("component", "node"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(left, component) for every left node linked to others through shared right values.

    Each right value links its left nodes to the smallest of them, so a value shared by
    very many nodes costs one edge per node and no pairs are formed.
    """
    e = edges.select(left, right).distinct()
    centre = e.groupBy(right).agg(F.min(left).alias("_centre"))
    found = connected_components(e.join(centre, right), left, "_centre")
    return found.withColumnRenamed("node", left)
