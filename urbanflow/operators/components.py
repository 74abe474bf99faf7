"""Connected components of a graph given as a table of links.

Alternating large-star and small-star steps hang every node under the smallest
node it can see until each component is one star.  A step is one aggregate and
one join over the links; the number of steps grows with the logarithm of the
longest chain.  Links are checkpointed after every step, so that a lost
executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hang(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each neighbour of a node, and the node itself, to the smallest among them."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    joined = links.join(smallest, "a")
    hung = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger_only:
        hung = (joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
                .union(smallest.select("a", F.col("m").alias("b"))))
    return hung.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``, of one ordered type).

    The component's name is its smallest node.  Repeated links and links from
    a node to itself change nothing; rows with a null end are ignored.
    """
    pairs = (links.where("a is not null and b is not null and a != b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    seen = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _hang(both, larger_only=True)
        # Every remaining link leads from a node to a smaller one.
        pairs = _hang(larger, larger_only=False).checkpoint()
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = pairs.select(F.col("b").alias("node")).distinct()
    return (pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
