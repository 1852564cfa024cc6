"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored


def _point_to_smallest(arcs: DataFrame) -> DataFrame:
    """For each ``node`` of the arcs (node, other): its arcs together with its smallest neighbour or itself.

    The join is a merge join: rounds that broadcast their tables would pile them up in the driver's memory.
    """
    smallest = arcs.groupBy("node").agg(F.min("other").alias("smallest"))
    return arcs.join(smallest.withColumn("smallest", F.least("smallest", "node")).hint("merge"), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` has two columns of one orderable type; direction, repeats, self links and NULL ends do not matter.
    Returns (node, component) for each node of a link between different nodes, the component's smallest node
    included; no links give an empty table. Each round hooks all neighbours of a node to the smallest one, first the
    larger and then the smaller neighbours, so the depth of the trees falls geometrically. Links are never gathered:
    a round is two aggregations and two joins whose result is written before the next round starts.
    """
    left, right = links.columns
    edges = stored(
        links.filter(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other")).distinct(), "components")
    state = None
    while True:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (_point_to_smallest(both).filter("other > node")
                  .select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct())
        pointed = _point_to_smallest(larger)
        edges = stored(
            pointed.select("node", F.col("smallest").alias("other"))
            .union(pointed.select(F.col("other").alias("node"), F.col("smallest").alias("other")))
            .filter("node != other").distinct(), "components")
        previous, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == previous:
            break
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return edges.withColumnRenamed("other", "component").union(roots)
