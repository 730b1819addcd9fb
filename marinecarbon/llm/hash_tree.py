"""Sharding by a weighted hash tree: region, rack, shard.

A row walks down the tree. At each node every child draws ``-ln(u) / weight`` with ``u`` hashed from the
row's key and the child's name, and the smallest draw wins. A child's draw depends on nothing but the key and
its own weight, so a changed weight moves rows only into or out of the subtree it belongs to. Capacity is
added as a new region: existing subtrees keep their weights, and rows move only into the new one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marinecarbon.llm.stored import stored

ROWS_PER_SLOT_GROUP = 10_000


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: its number, where it stands, and its share of the rows (> 0)."""

    shard: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, first_regions: int = 5, racks: int = 2, base: int = 40) -> list[Shard]:
    """``shards`` shards of equal weight. The first ``base`` fill ``first_regions`` regions of ``racks`` racks;
    each further shard is a region of its own, so that growing by one moves rows into the new shard alone."""
    tree = []
    for s in range(shards):
        region = f"r{s % first_regions}" if s < base else f"r{first_regions + s - base}"
        tree.append(Shard(s, region, f"{region}/{s // first_regions % racks}" if s < base else f"{region}/0"))
    return tree


def _children(tree: Sequence[Shard]) -> Column:
    """Map from a node's name to its children (name, weight); a node weighs as much as its shards together."""
    nodes: dict[str, dict[str, float]] = {"": {}}
    for s in tree:
        if s.weight <= 0:
            raise ValueError(f"shard {s.shard} needs a weight above 0")
        for parent, child in (("", s.region), (s.region, s.rack), (s.rack, str(s.shard))):
            level = nodes.setdefault(parent, {})
            level[child] = level.get(child, 0.0) + s.weight
    return F.create_map(*[x for parent, level in nodes.items() for x in (
        F.lit(parent), F.array(*[F.struct(F.lit(c).alias("name"), F.lit(float(w)).alias("weight"))
                                 for c, w in level.items()]))])


def tree_shard(key: Column, tree: Sequence[Shard]) -> Column:
    """The shard number of each key. A NULL key is a key like any other."""
    children, node = _children(tree), F.lit("")
    for _ in range(3):
        def draw(child, node=node):
            u = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
            return F.struct((-F.log(u) / child["weight"]).alias("draw"), child["name"].alias("name"))
        node = F.array_min(F.transform(F.element_at(children, node), draw))["name"]
    return node.cast("int")


def place(docs: DataFrame, tree: Sequence[Shard], grown: Sequence[Shard], id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Each row's shard, its slot there, and its shard in the ``grown`` tree.

    Returns id_col, size (UTF-8 bytes + 16), text_crc32, law, shard, slot, grown_shard. Slots are gapless from
    0 within a shard, in no promised order. Rows are numbered in groups of about ``ROWS_PER_SLOT_GROUP`` and shifted by the
    sizes of the groups before, so no shard is sorted in one task. NULL text counts as empty; repeated rows and
    NULL ids each take a slot of their own; an empty table gives an empty result; other columns are left out.
    """
    groups = max(1, docs.count() // (len(tree) * ROWS_PER_SLOT_GROUP))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col), (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), tree_shard(F.col(id_col), tree).alias("shard"),
        tree_shard(F.col(id_col), grown).alias("grown_shard"),
        F.pmod(F.xxhash64(F.col(id_col), F.octet_length(text)), F.lit(groups)).alias("_group")))
    before = Window.partitionBy("_shard").orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(F.col("shard").alias("_shard"), F.col("_group").alias("_g"))
              .agg(F.count(F.lit(1)).alias("_n"))
              .select("_shard", "_g", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    inside = F.row_number().over(Window.partitionBy("shard", "_group").orderBy(id_col, "text_crc32")) - 1
    numbered = rows.withColumn("_inside", inside)
    return (numbered.join(starts, (numbered["shard"] == starts["_shard"]) & (numbered["_group"] == starts["_g"]))
            .select(id_col, "size", "text_crc32", "law", "shard",
                    (F.col("_start") + F.col("_inside")).cast("bigint").alias("slot"), "grown_shard"))
