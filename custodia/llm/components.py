"""Connected components of a graph given as edges, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.storage import stored

#: Tasks that share the neighbours of one node.
SPLITS = 64


def _to_least(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every link (u, v) with ``low``, the least of u and all its v; and ``low`` for every u: (u, low).

    A node's neighbours are dealt over many keys, so a node that most others are linked to fills no
    task. Its least neighbour is sent only to the keys that hold neighbours of it.
    """
    dealt = links.withColumn("split", F.pmod(F.xxhash64("v"), F.lit(SPLITS)))
    least = (dealt.groupBy("u", "split").agg(F.min("v").alias("low"))
             .groupBy("u").agg(F.min("low").alias("low"), F.collect_list("split").alias("splits"))
             .select("u", F.least("u", "low").alias("low"), "splits"))
    return dealt.join(least.select("u", "low", F.explode("splits").alias("split")), ["u", "split"]), least.select("u", "low")


def components(edges: DataFrame) -> DataFrame:
    """Component of every node in ``edges`` (a, b): (node, component), the smallest node reachable.

    Each round links larger neighbours, then smaller ones, to a node's smallest neighbour. The
    rounds end when the links form stars, after a number that grows with the logarithm of the
    longest path. Only a count and a checksum of the links reach the driver.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "components")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        near, _ = _to_least(both)
        large = near.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        near, least = _to_least(large)
        small = near.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = stored(small.unionByName(least.select("u", F.col("low").alias("v"))).distinct(), "components")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
