"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.columns import written


def _towards_least(links: DataFrame) -> DataFrame:
    """Each node's links lead to its least neighbour instead.

    ``links`` has columns ``a`` and ``b``. The least is found by an aggregate
    that each task starts on its own rows, and joined back, so that a node with
    very many links is never gathered into one task.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns ``node`` and ``component``.

    ``links`` has two columns of node ids, in either direction and with repeats.
    ``component`` is the least node that can be reached. Alternates two steps
    that each keep the components and draw the nodes towards their least ones
    ("large star, small star"); long chains take a number of rounds that grows
    with the logarithm of their length.
    """
    a, b = links.columns
    now = written(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct())
    state = None
    while True:
        # All links of a node in both directions; larger neighbours move to its least.
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_towards_least(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        # Smaller neighbours, and the node itself, move to the least.
        small = _towards_least(large)
        now = written(small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                      .where("a != b").distinct())
        before, state = state, now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
