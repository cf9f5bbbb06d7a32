"""Sets of parties who were in the same groups more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotrade.sources.tables import cut_lineage


def circles(memberships: DataFrame, keys: list[str], min_groups: int = 2, party: str = "party") -> DataFrame:
    """(parties, common): every set of two or more parties with at least min_groups common groups
    that no further party belongs to; common holds the keys of these groups, one struct each.

    Such a set is what some groups have in common, so sets are intersected with the groups' members
    until nothing new appears. Listing all sets of parties instead would take 2**n steps for n who act
    together twice. Sets that share two parties share one besides the busiest party of either, so they are
    looked up by the others; a party that is nearly everywhere pairs no groups."""
    spark = memberships.sparkSession
    members = memberships.select(*keys, F.col(party).alias("party")).dropna().distinct()
    busy = members.groupBy("party").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_groups)
    # the busiest party last, in every set
    groups = members.join(busy, "party").groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("n", "party"))).alias("set"))
    groups = cut_lineage(groups.filter(F.size("set") > 1), spark, "circles")

    def lookup(sets: DataFrame, name: str) -> DataFrame:
        return sets.select(F.col("set").alias(name), F.explode(F.slice("set", F.lit(1), F.size("set") - 1)).alias("member"))

    whole = cut_lineage(groups.select("set").distinct(), spark, "circles")
    found, latest = whole, whole
    while not latest.isEmpty():
        shared = lookup(latest, "a").join(lookup(whole, "b"), "member").select(F.array_intersect("a", "b").alias("set")).filter(F.size("set") > 1).distinct()
        latest = cut_lineage(shared.join(found, "set", "left_anti"), spark, "circles")
        found = found.unionByName(latest)

    # the groups with a set's least busy party hold all of its groups
    holders = groups.select(F.struct(*keys).alias("group"), F.col("set").alias("all"), F.explode("set").alias("member"))
    held = found.withColumn("member", F.get("set", F.lit(0))).join(holders, "member").filter(F.size(F.array_except("set", "all")) == 0)
    common = held.groupBy("set").agg(F.collect_list("group").alias("common")).filter(F.size("common") >= min_groups)
    return common.select(F.sort_array("set.party").alias("parties"), "common")
