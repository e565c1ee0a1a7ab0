"""Connected components of a table of links, as a few joins and aggregations.

Every node ends up pointing at the smallest node it can reach. Links are
rewired by alternating two steps: each node's larger neighbours are linked to
its smallest neighbour, then its smaller neighbours are. The number of rounds
grows with the logarithm of the longest path. Nothing is gathered: the hub of
a huge component is only ever a key of a partial minimum and of a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.session import checkpoint_root


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Rewire links (node, other): the larger or the smaller neighbours of each node."""
    lowest = links.groupBy("node").agg(F.min("other").alias("lowest"))
    lowest = lowest.select("node", F.least("node", "lowest").alias("lowest"))
    kept = links.filter(F.col("other") > F.col("node")) if larger else links
    moved = kept.join(lowest, "node").select(F.col("other").alias("node"), F.col("lowest").alias("other"))
    if not larger:
        moved = moved.unionByName(lowest.select("node", F.col("lowest").alias("other")))
    return moved.filter("node != other").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); ids are integers.

    A link of a node with itself, or with null, counts for nothing. Each round
    is checkpointed to the shared folder, so a lost executor costs one round.
    """
    checkpoint_root(links.sparkSession)
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    pairs = pairs.filter("node != other").distinct().checkpoint()
    before = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        pairs = _to_smallest(_to_smallest(both, larger=True), larger=False).checkpoint()
    roots = pairs.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return pairs.select("node", F.col("other").alias("component")).unionByName(roots)
