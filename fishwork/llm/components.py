"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishwork.llm.storage import stored, to_join


def _ordered(a: str, b: str) -> list[F.Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each pass points every node at one neighbour (or itself), the first in a
    fixed pseudorandom order, and merges the nodes that point at the same one.
    The random order makes long chains shrink by a constant factor a pass, so
    the number of passes grows with the logarithm of the longest chain.  Links
    of a node are reduced with a map-side aggregate, and every join starts from
    written tables, so a node with very many links is split over tasks.
    Links with a null end, from a node to itself, or repeated are ignored.
    """
    links = stored(links.where("a <> b").select(*_ordered("a", "b")).distinct(), "links")
    names = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min_by("b", F.xxhash64("b")).alias("b"))
        to = F.when(F.xxhash64("b") < F.xxhash64("a"), F.col("b")).otherwise(F.col("a"))
        step = to_join(stored(first.select(F.col("a").alias("node"), to.alias("to")), "steps"))
        if names is None:
            names = step.withColumnRenamed("to", "name")
        else:
            moved = step.select(F.col("node").alias("name"), "to")
            names = names.join(moved, "name", "left").select("node", F.coalesce("to", "name").alias("name"))
        ends = links.join(step.select(F.col("node").alias("a"), F.col("to").alias("ta")), "a").join(
            step.select(F.col("node").alias("b"), F.col("to").alias("tb")), "b"
        )
        links = stored(ends.where("ta <> tb").select(*_ordered("ta", "tb")).distinct(), "links")
    if names is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    names = stored(names, "components")
    smallest = to_join(stored(names.groupBy("name").agg(F.min("node").alias("component")), "components"))
    return names.join(smallest, "name").select("node", "component")
