"""A manifest of a data set as hash trees.

Every row is a leaf. The leaves of a group, in order, are hashed in runs of
``FANOUT`` to parents, these again, up to one hash for the group; the groups'
hashes form one more tree with the root of the data set. A row's path holds
what stood beside it on every level, so the row alone shows whether it is
the one the root was made from.

On each level, conditional aggregates spread the children of a parent into
``FANOUT`` columns. All of them joined are what the parent hashes, those
before and after a child's own column are its siblings. Several levels are
worked through within blocks of neighbouring leaves, then the blocks' hashes
are the leaves of the next step. So a group of any size is spread over many
tasks, and a path is passed down once per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metered.llm.tables import stored

FANOUT = 3
LEVELS = 6  # worked through at once, in blocks of FANOUT ** LEVELS leaves

STEP = "array<struct<before string, after string>>"


def digest(content: Column) -> Column:
    """Lower-case hexadecimal SHA-256."""
    return F.sha2(content.cast("binary"), 256)


def field(value: Column) -> Column:
    """A value that can't be mistaken for another one in a chain of fields: its length in bytes, a colon, the value; null as a dash."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(values: Sequence[Column]) -> Column:
    """The hash of a row's values."""
    return digest(F.concat(*map(field, values)))


def folded(start: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, start, lambda below, step: digest(F.concat(step["before"], below, step["after"])))


def siblings(path: Column) -> Column:
    """All hashes of a path, from the leaf's neighbours up."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _numbered(nodes: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``nodes`` with their place in their group, and the group's size.

    Rows are cut into ranges over all groups and counted per range, so no task sorts a whole group.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    ranges = stored(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "ranges")
    parts = ranges.groupBy(group, "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    of_group = Window.partitionBy(group)
    before = F.coalesce(F.sum("rows").over(of_group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select(group, "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(of_group).alias("size"))
    return (ranges.join(starts, [group, "part"])
            .select(*nodes.columns, (F.col("row") + F.col("shift")).alias("place"), "size"))


def _joined(slots: Sequence[str], wanted: Callable[[int], Column]) -> Column:
    return F.concat(*[F.when(wanted(i), F.col(slot)).otherwise("") for i, slot in enumerate(slots)])


def _paths(nodes: DataFrame, group: str, largest: int) -> DataFrame:
    """``nodes`` (group, place, size, hash and more) with the path and the hash at the top of their group."""
    span = FANOUT ** LEVELS
    nodes = nodes.withColumn("block", F.floor(F.col("place") / span)).withColumn("top", F.col("hash")).withColumn("path", F.array().cast(STEP))
    for level in range(LEVELS):
        if largest <= FANOUT ** level:
            break
        width = FANOUT ** level
        parent = Window.partitionBy(group, "block", F.floor(F.col("place") / (width * FANOUT)))
        own = F.floor(F.col("place") / width) % FANOUT
        slots = [f"slot{i}" for i in range(FANOUT)]
        nodes = nodes.withColumns({s: F.coalesce(F.max(F.when(own == i, F.col("top"))).over(parent), F.lit("")) for i, s in enumerate(slots)})
        step = F.struct(_joined(slots, lambda i: own > i).alias("before"), _joined(slots, lambda i: own < i).alias("after"))
        goes_on = F.col("size") > width  # the group has several nodes on this level
        nodes = (nodes.withColumn("path", F.when(goes_on, F.concat("path", F.array(step))).otherwise(F.col("path")))
                 .withColumn("top", F.when(goes_on, digest(F.concat(*slots))).otherwise(F.col("top"))).drop(*slots))
    if largest <= span:
        return nodes.drop("block")
    nodes = stored(nodes, "nodes")
    blocks = nodes.where(F.col("place") % span == 0).select(
        group, F.col("block").alias("place"), F.ceil(F.col("size") / span).alias("size"), F.col("top").alias("hash"))
    above = _paths(blocks, group, -(-largest // span)).select(
        group, F.col("place").alias("block"), F.col("top").alias("above"), F.col("path").alias("rest"))
    return (nodes.join(above, [group, "block"]).withColumn("top", F.col("above"))
            .withColumn("path", F.concat("path", "rest")).drop("above", "rest", "block"))


def _trees(nodes: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    numbered = stored(_numbered(nodes, group, order), "numbered")
    largest = numbered.agg(F.max("size")).first()[0] or 0
    return _paths(numbered, group, largest).drop("place", "size")


def manifest(leaves: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``leaves`` with subroot, root and path (to the root) of each row.

    ``leaves`` needs the columns ``hash``, ``group`` and ``order``; others pass
    through, but may not be called place, size, top, path, block, part or row.
    Groups come in the order of their values, null first and text by bytes.
    Nulls come first in the order of a group's leaves too, and rows that are
    equal there are ordered by their hash. A lone leaf is its group's hash.
    An empty table gives an empty manifest.
    """
    named = leaves.withColumn("tree", field(F.col(group)))
    trees = stored(_trees(named, "tree", [*order, "hash"]), "trees")
    tops = trees.groupBy("tree").agg(F.first(group).alias(group), F.first("top").alias("hash")).withColumn("all", F.lit(0))
    above = _trees(tops, "all", [group]).select("tree", F.col("top").alias("root"), F.col("path").alias("rest"))
    return (trees.join(above, "tree").withColumnRenamed("top", "subroot")
            .select(*leaves.columns, "subroot", "root", F.concat("path", "rest").alias("path")))
