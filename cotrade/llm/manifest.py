"""A Merkle manifest of a dataset: one digest for all rows, one for each group of rows, and for
every row the short proof that it belongs to them.

The rows of a group are the leaves of a tree with a fixed fan-out, and the groups' roots are the
leaves of one more tree. Each level is one table: conditional aggregates spread the children of a
parent over columns, one for each slot. All columns together give the parent's digest; all but a
child's own give its siblings. A level has a sixteenth of the rows of the one below, and no task
ever holds a whole group."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cotrade.llm.batches import remainder
from cotrade.llm.columns import ascii_lower
from cotrade.sources.tables import cut_lineage, read_table

FANOUT = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


class Manifest(NamedTuple):
    """root: of the dataset (None without rows); groups: (group, rows, subroot); proofs: see build."""

    root: str | None
    groups: DataFrame
    proofs: DataFrame


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record: each value as its number of bytes, a colon and its text; null as '-'."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """Add the `position` of each row in its tree, from 0, and the tree's `size`.

    Rows are sorted over all tasks at once; a row's position is its place in its task and the
    number of the tree's rows in the tasks before."""
    placed = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).withColumn("_at", F.monotonically_increasing_id())
    placed = cut_lineage(placed, rows.sparkSession, "manifest").withColumn("_task", F.shiftright("_at", 33))
    parts = placed.groupBy("_task", tree).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = W.partitionBy(tree)
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_task").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("_task", tree, (before - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("size"))
    return placed.join(parts, ["_task", tree]).withColumn("position", F.col("_at") + F.col("_shift")).drop("_task", "_at", "_shift")


def slots(fanout: int) -> list[str]:
    return [f"slot{i}" for i in range(fanout)]


def climb(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels above the leaves, lowest first, and each tree's root as (tree, digest).

    nodes: (tree, position, size, digest, item); size counts the tree's nodes on this level. A row of
    a level is a parent with one column for each child."""
    levels, roots = [], nodes.filter("size = 1").select("tree", "digest")
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        slot, child = F.col("position") % fanout, F.struct("digest", "item")
        spread = [F.max(F.when(slot == i, child)).alias(name) for i, name in enumerate(slots(fanout))]
        parents = nodes.filter("size > 1").groupBy("tree", "size", F.expr(f"position div {fanout}").alias("position")).agg(*spread)
        parents = parents.withColumn("digest", F.sha2(F.concat_ws("", *[F.col(name)["digest"] for name in slots(fanout)]), 256))
        levels.append(cut_lineage(parents, nodes.sparkSession, "manifest"))
        nodes = levels[-1].select("tree", "position", F.ceil(F.col("size") / fanout).alias("size"), "digest", F.lit(None).alias("item"))
        roots = roots.union(nodes.filter("size = 1").select("tree", "digest"))
        largest = -(-largest // fanout)
    return levels, roots


def descend(levels: list[DataFrame], roots: DataFrame, leaves: DataFrame, fanout: int) -> DataFrame:
    """Every leaf's item and digest with `steps`, the way to the root: for each level from the leaf
    up, the digests of its siblings to the left and to the right. Further columns of roots, which
    is (tree, steps, ...), come along."""
    tops = roots.withColumns({"position": F.lit(0).cast("long"), "size": F.lit(1).cast("long")})
    more, nodes = [c for c in roots.columns if c not in ("tree", "steps")], tops
    sides = [[F.when(there, F.col(name)["digest"]) for there, name in zip(side, slots(fanout))]
             for side in ([F.col("slot") > i for i in range(fanout)], [F.col("slot") < i for i in range(fanout)])]
    step = F.struct(*[F.concat_ws("", *side).alias(name) for side, name in zip(sides, ("left", "right"))])
    for level in reversed(levels):
        parents = level.drop("digest").withColumnsRenamed({"size": "below"}).withColumn("size", F.ceil(F.col("below") / fanout))
        spread = parents.join(nodes, ["tree", "position", "size"]).select("*", F.posexplode(F.array(*slots(fanout))).alias("slot", "child"))
        found = spread.filter("child is not null").select(
            "tree", (F.col("position") * fanout + F.col("slot")).alias("position"), F.col("below").alias("size"),
            F.concat(F.array(step), "steps").alias("steps"), "child", *more)
        # smaller trees begin further down; sizes fall from level to level, so a root joins only once
        nodes = tops.unionByName(found.drop("child")) if level is not levels[0] else found
    alone = leaves.filter("size = 1").select("tree", F.struct("digest", "item").alias("child")).join(tops, "tree").select("child", "steps", *more)
    whole = alone if not levels else alone.unionByName(nodes.select(alone.columns))
    return whole.select("child.*", "steps", *more)


def build(docs: DataFrame, columns: tuple[str, ...] = COLUMNS, group: str = "source", order: str = "doc_id",
          fanout: int = FANOUT, **carried: Column) -> Manifest:
    """The manifest of docs, whose leaves are digests of `columns`. The leaves of a group ascend by
    `order`, groups by their name as UTF-8 bytes; nulls come first in both.

    proofs has one row for each row of docs: `order`, leaf, subroot, steps (see descend) and the
    carried columns, expressions over docs. Rows equal in `order` stand in the order of their
    digests, so the manifest doesn't depend on how docs is stored. Columns not named are ignored."""
    # '=' keeps an empty name apart from null and leaves the order as it is
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    item = F.struct(F.col(order).alias("key"), *[c.alias(name) for name, c in carried.items()])
    rows = docs.select(tree.alias("tree"), F.col(order).alias("key"), record_digest(*[F.col(c) for c in columns]).alias("digest"), item.alias("item"))
    leaves = numbered(rows, "tree", "key", "digest").drop("key")
    levels, subroots = climb(leaves, fanout)

    sizes = leaves.filter("position = 0").select("tree", "size")
    groups = subroots.join(sizes, "tree").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", F.struct(F.col("tree").alias("name"), F.col("size").alias("rows")).alias("item"))
    groups = numbered(groups, "tree", "name").drop("name")
    upper, top = climb(groups, fanout)
    root = top.first()
    none = F.array().cast("array<struct<left:string,right:string>>")
    placed = descend(upper, top.select("tree", none.alias("steps")), groups, fanout)
    placed = cut_lineage(placed.select(F.col("item.name").alias("tree"), "steps", F.col("digest").alias("subroot"), "item.rows"), docs.sparkSession, "manifest")

    proofs = descend(levels, placed.drop("rows"), leaves, fanout)
    named = F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30)).alias(group)
    return Manifest(root and root["digest"], placed.select(named, "rows", "subroot"),
                    proofs.select(F.col("item.key").alias(order), F.col("digest").alias("leaf"), "subroot", "steps", *[F.col("item")[name].alias(name) for name in carried]))


def folded(digest: Column, steps: Column) -> Column:
    """The root that a leaf's digest and its steps lead to."""
    return F.aggregate(steps, digest, lambda own, step: F.sha2(F.concat(step["left"], own, step["right"]), 256))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof against the manifest of all documents, checked after a trial change:
    a fifth of the texts is put in lower case first, which only texts without capitals survive."""
    docs = read_table(spark, tables_dir, "documents")
    changed = record_digest(*[ascii_lower(F.col(c)) if c == "text" else F.col(c) for c in COLUMNS])
    found = build(docs, claimed=F.when(remainder("doc_id", 5) == 0, changed))
    siblings = F.array_join(F.transform("steps", lambda step: F.concat(step["left"], step["right"])), "")
    root = F.lit(found.root).cast("string")
    return found.proofs.select(
        "doc_id", "leaf", "subroot", root.alias("root"), F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("claimed", "leaf"), F.col("steps")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
