"""Insiders who tend to buy into issuers shortly before another insider does."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotrade.operators.us import with_us_keys
from cotrade.shipping import ship_by_value
from cotrade.sources.tables import cut_lineage

ship_by_value(__name__)

#: Parties in at least so many issuers are counted against each other in blocks.
BUSY = 8
#: Parties in a block.
BLOCK = 1024

PAIR_DDL = "leader string, follower string, leads bigint, lags bigint, same_day bigint, mean_days double"


def insider_leaders(trades: DataFrame, max_days: int = 30, min_issuers: int = 2) -> DataFrame:
    """(leader, follower, leads, lags, same_day, mean_days): ordered pairs where the leader enters at
    least min_issuers issuers 1 to max_days days before the follower, and more than the other way round.

    A party enters an issuer with its first buy there. Rows without issuer, buyer or valid trade date
    are left out.

    Parties in few issuers meet the others of an issuer row by row. Those in many issuers share most of
    them with each other, so they are counted in blocks, which makes a row only for pairs in the result."""
    spark = trades.sparkSession
    keyed = with_us_keys(trades, "transaction").filter("_dir = 'buy' and issuer is not null and buyer is not null and _gdate is not null")
    entries = keyed.groupBy("issuer", F.col("_party").alias("party")).agg(F.min("_gdate").alias("day"))
    entries = entries.groupBy("party").agg(F.collect_list(F.struct(F.xxhash64("issuer").alias("key"), "issuer", F.unix_date("day").alias("day"))).alias("entered"))
    entries = cut_lineage(entries.filter(F.size("entered") >= min_issuers), spark, "entries")
    busy = F.size("entered") >= BUSY
    return pairs_by_row(entries.select("party", busy.alias("busy"), F.inline("entered")), max_days, min_issuers).unionByName(
        pairs_by_block(entries.filter(busy), max_days, min_issuers))


def pairs_by_row(entries: DataFrame, max_days: int, min_issuers: int) -> DataFrame:
    """The pairs with at least one party that is not busy."""
    # days within max_days lie in the same stretch of days or in one beside it
    stretch = F.floor(F.col("day") / max_days)
    one = entries.filter("not busy").select("issuer", F.col("party").alias("one"), F.col("day").alias("first"), F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("stretch"))
    other = entries.select("issuer", F.col("party").alias("other"), "busy", F.col("day").alias("later"), stretch.alias("stretch"))
    days = F.col("later") - F.col("first")
    met = one.join(other, ["issuer", "stretch"]).filter((F.col("busy") | (F.col("one") < F.col("other"))) & days.between(-max_days, max_days))
    counted = met.groupBy("one", "other").agg(
        F.count_if(days > 0).alias("ahead"), F.count_if(days < 0).alias("behind"), F.count_if(days == 0).alias("same_day"),
        F.avg(F.when(days > 0, days)).alias("days_ahead"), F.avg(F.when(days < 0, -days)).alias("days_behind"))
    leads = F.col("ahead") > F.col("behind")
    pick = lambda a, b: F.when(leads, F.col(a)).otherwise(F.col(b))
    return counted.filter((F.greatest("ahead", "behind") >= min_issuers) & (F.col("ahead") != F.col("behind"))).select(
        pick("one", "other").alias("leader"), pick("other", "one").alias("follower"), pick("ahead", "behind").alias("leads"),
        pick("behind", "ahead").alias("lags"), "same_day", pick("days_ahead", "days_behind").alias("mean_days"))


def pairs_by_block(parties: DataFrame, max_days: int, min_issuers: int) -> DataFrame:
    """The pairs of busy parties: each block of parties meets every block in one task."""
    blocks = max(1, -(-parties.count() // BLOCK))

    def count(key: tuple[pa.Scalar, ...], mine: pa.Table) -> pa.Table:
        return count_leads(key[0].as_py(), key[1].as_py(), mine, max_days, min_issuers)

    own = F.pmod(F.xxhash64("party"), F.lit(blocks)).cast("int")
    dealt = parties.select("party", own.alias("own"), F.col("entered.key").alias("issuers"), F.col("entered.day").alias("days"),
                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("with"))
    dealt = dealt.select(F.least("own", "with").alias("a"), F.greatest("own", "with").alias("b"), "own", "party", "issuers", "days")
    return dealt.groupBy("a", "b").applyInArrow(count, PAIR_DDL)


def count_leads(a: int, b: int, parties: pa.Table, max_days: int, min_issuers: int) -> pa.Table:
    """The pairs of a party of block `a` and one of block `b`, in the order that leads."""
    own = parties["own"].to_numpy()
    sides = []
    for block in (a, b):
        rows = parties.take(pa.array(np.flatnonzero(own == block)))
        issuers = rows["issuers"].combine_chunks()
        member = np.repeat(np.arange(rows.num_rows), issuers.value_lengths().to_numpy())
        keys = issuers.flatten().to_numpy()
        order = np.argsort(keys, kind="stable")
        found, starts = np.unique(keys[order], return_index=True)
        days = rows["days"].combine_chunks().flatten().to_numpy()[order]
        sides.append((rows["party"], found, [*zip(np.split(member[order], starts[1:]), np.split(days, starts[1:]))]))
    (names, keys, entered), (others, other_keys, other_entered) = sides
    shape = (len(names), len(others))
    ahead, behind, same = (np.zeros(shape, np.int32) for _ in range(3))
    days_ahead, days_behind = (np.zeros(shape, np.int32) for _ in range(2))
    for i, j in zip(*np.intersect1d(keys, other_keys, assume_unique=True, return_indices=True)[1:]):
        (x, first), (y, later) = entered[i], other_entered[j]
        days = later[None, :] - first[:, None]
        near, place = np.abs(days) <= max_days, np.ix_(x, y)
        up, down = near & (days > 0), near & (days < 0)
        ahead[place] += up
        behind[place] += down
        same[place] += days == 0
        days_ahead[place] += days * up
        days_behind[place] -= days * down
    out = []
    for leads, lags, total, swap in ((ahead, behind, days_ahead, False), (behind, ahead, days_behind, True))[: 1 if a == b else 2]:
        x, y = np.nonzero((leads >= min_issuers) & (leads > lags))
        pair = names.take(pa.array(x)), others.take(pa.array(y))
        n = leads[x, y].astype(np.int64)
        out.append(pa.table([*(pair[::-1] if swap else pair), n, lags[x, y].astype(np.int64), same[x, y].astype(np.int64), total[x, y] / n],
                            ["leader", "follower", "leads", "lags", "same_day", "mean_days"]))
    return pa.concat_tables(out)
