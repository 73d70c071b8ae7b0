"""Connected components of a large graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from payforge.operators.joins import materialize


def _stars(pairs: DataFrame, both: bool) -> DataFrame:
    """Link every node's neighbours to the least of them and the node itself.

    `pairs` has a > b.  With `both`, only larger neighbours are moved, else
    only smaller ones and the node.
    """
    if both:
        pairs = pairs.union(pairs.select("b", "a"))
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
    linked = pairs.join(least, F.col("a") == F.col("u"))
    moved = linked.filter("b > a").select("b", "m") if both else linked.filter("b > m").select("b", "m").union(least.select("u", "m"))
    return moved.toDF("a", "b").distinct()


def _written(pairs: DataFrame) -> tuple[DataFrame, tuple]:
    """The pairs, computed once, with their number and the sum of their hashes."""
    seen = Observation()
    hashes = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    out = materialize(pairs.observe(seen, F.count(F.lit(1)).alias("n"), hashes.alias("hashes")))
    return out, (seen.get["n"], seen.get["hashes"])


def components(pairs: DataFrame) -> DataFrame:
    """(node, component) for every node in `pairs` (two columns of ids); a component is named by its least node.

    Alternates large-star and small-star steps, which need a number of rounds
    that grows with the logarithm of the graph's size.  Each round is written
    out, so its lineage stays short.  Pairs may repeat, point either way or
    join a node to itself; pairs with a null are left out.
    """
    a, b = pairs.columns
    pairs = pairs.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.expr(f"`{a}` is null or `{b}` is null").alias("n"))
    loops = pairs.filter("a = b and not n").select("a", "b").distinct()
    current, state = _written(pairs.filter("a > b and not n").select("a", "b").distinct())
    while state[0]:
        current, reached = _written(_stars(_stars(current, both=True), both=False))
        if reached == state:
            break
        state = reached
    named = current.union(current.select("b", "b")).union(loops)
    return named.groupBy("a").agg(F.min("b").alias("b")).toDF("node", "component")
