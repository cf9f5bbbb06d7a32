"""Connected components of large graphs, and clusters of insiders who bought together.

Components are found by contraction. In each round every node hooks onto the neighbour (or
itself) that comes first in a random order, and the links between the nodes hooked onto
form the next, smaller graph, until no link is left. The order is drawn anew each
round, which keeps the expected number of rounds logarithmic, for long chains too. A hub
never gathers its neighbours: its first neighbour is a minimum, aggregated before the
shuffle. Each round is written to the shared work folder, so a lost executor repeats
no earlier round."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotrade.sources.tables import cut_lineage


def link_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b) that has a link to another node;
    component is one node of each connected component. Null ends are ignored."""
    spark = links.sparkSession
    names = [F.col(c).alias(n) for c, n in zip(links.columns, ("a", "b"))]
    links = cut_lineage(links.select(*names).filter("a <> b").distinct(), spark, "components")
    labels, turn = None, 0
    while True:
        turn += 1
        ends = links.union(links.select("b", "a"))
        first = F.min(F.struct(F.xxhash64("b", F.lit(turn)).alias("rank"), "b")).alias("first")
        own = F.struct(F.xxhash64("a", F.lit(turn)).alias("rank"), F.col("a").alias("b"))
        hooks = ends.groupBy("a").agg(first).select(F.col("a").alias("node"), F.least("first", own)["b"].alias("hook"))
        hooks = cut_lineage(hooks, spark, "components")
        if labels is None:
            labels = hooks.select("node", F.col("hook").alias("component"))
        else:
            later = hooks.select(F.col("node").alias("component"), "hook")
            labels = labels.join(later, "component", "left").select("node", F.coalesce("hook", "component").alias("component"))
        left = hooks.select(F.col("node").alias("a"), F.col("hook").alias("hook_a"))
        right = hooks.select(F.col("node").alias("b"), F.col("hook").alias("hook_b"))
        smaller = links.join(left, "a").join(right, "b").select(F.col("hook_a").alias("a"), F.col("hook_b").alias("b"))
        links = cut_lineage(smaller.filter("a <> b").distinct(), spark, "components")
        if links.isEmpty():
            return labels


def connected_components(spark: SparkSession, memberships: DataFrame) -> DataFrame:
    """(party, component, size) for memberships (party, group_id); component is the
    smallest party of the component in binary order.

    Parties of one group are linked to the group's smallest party, not to each other, so
    there are never more links than memberships."""
    members = cut_lineage(memberships.select("party", "group_id").distinct(), spark, "components")
    heads = members.groupBy("group_id").agg(F.min("party").alias("head"))
    components = link_components(members.join(heads, "group_id").select("party", "head"))
    parties = members.select("party").distinct()
    labels = parties.join(components.withColumnRenamed("node", "party"), "party", "left")
    labels = labels.withColumn("component", F.coalesce("component", "party"))
    named = labels.groupBy("component").agg(F.min("party").alias("smallest"), F.count(F.lit(1)).alias("size"))
    return labels.join(named, "component").select("party", F.col("smallest").alias("component"), "size")
