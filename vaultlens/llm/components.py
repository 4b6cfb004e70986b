"""Connected components of a link table by alternating star contractions.

Each round hangs every node's larger neighbours on its smallest neighbour,
then does the same among the smaller ones, until only stars around the
smallest node of each component are left. Rounds grow with the logarithm of a
component's size; every step is an aggregation or a join, so neither a hub nor
a giant component is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultlens.session import materialize


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour (itself included), beside every neighbour."""
    least = links.groupBy("node").agg(F.min("other").alias("least")) \
        .select("node", F.least("node", "least").alias("least"))
    return links.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """`links` holds pairs of longs (`left`, `right`), in any order, repeats allowed.

    Returns one row per linked node that isn't the smallest of its component:
    `node` and `component`, the smallest node it is connected to. Pairs with
    a null end and links of a node to itself are ignored.
    """
    edges = materialize(links.where("left != right").select(
        F.greatest("left", "right").alias("node"), F.least("left", "right").alias("other")).distinct())
    state = None
    while True:
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("other").alias("component"))
        both = edges.union(edges.select("other", "node"))
        large = _toward_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        small = _toward_smallest(large)
        edges = materialize(small.select("node", F.col("least").alias("other"))
                            .union(small.where("other != least").select("other", "least")).distinct())
