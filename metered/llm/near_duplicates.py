"""Near-duplicate documents by a chosen-path set similarity join.

Every document is the set of its word shingles. A document walks several
independent trees: at each node it takes the branch named by its minwise
token for that node, so two documents stay together with a probability
equal to their similarity. Nodes are branched until they are small, and
small nodes are compared exhaustively: first on minwise tokens, then, where
those leave a chance, on the full shingle sets.

What keeps this linear in the input:

* equal shingle sets are one class from the start, whatever their number;
* only nodes with two or more classes go on, and full texts travel only to
  nodes where their document may have a partner it met in no earlier tree;
* a node that no token splits is cut into blocks that all hold the same few
  pivots. Nearly all of its documents are then linked, directly or over
  pivots, and need no comparison with each other; the others are compared
  with every block. So no pair is skipped, no task holds more than
  ``leaf_documents`` documents, and near copies of one text cost no more
  each, however many there are;
* a compared node returns a spanning forest of its links, not all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metered.llm.components import connected_components
from metered.llm.tables import stored
from metered.llm.text_arrays import (flat_text, random_words, shingle_hashes, slices, sorted_groups,
                                     word_hashes)

TREES = 12
DEPTH = 4


def _distinct_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, and the texts' offsets."""
    shingles, rows = shingle_hashes(*word_hashes(*flat_text(texts)), size=shingle_words)
    sets = [np.unique(shingles[a:b]) for a, b in zip(rows[:-1], rows[1:])]
    return (np.concatenate(sets) if sets else shingles), np.cumsum([0, *map(len, sets)])


def _profile(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    """Set size, set digest and minwise tokens of every document."""
    seeds = random_words(TREES * DEPTH, seed=3) | np.uint64(1)
    for batch in batches:
        for part in slices(batch, "text"):
            values, rows = _distinct_sets(part.column(1), shingle_words)
            sizes = np.diff(rows)
            full = np.flatnonzero(sizes)
            tokens = np.zeros((part.num_rows, len(seeds)), dtype=np.int32)
            digest = np.zeros((2, part.num_rows), dtype=np.int64)
            if len(full):
                starts = rows[:-1][full]
                for k, seed in enumerate(seeds):
                    least = np.minimum.reduceat(((values * seed) >> np.uint64(32)).astype(np.uint32), starts)
                    tokens[full, k] = least.view(np.int32)
                digest[0, full] = np.add.reduceat(values, starts).view(np.int64)
                digest[1, full] = np.add.reduceat(values * (values >> np.uint64(31)), starts).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes.astype(np.int64)), pa.array(digest[0]), pa.array(digest[1]),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, tokens.size + 1, len(seeds), dtype=np.int32)),
                                          pa.array(tokens.ravel()))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "tokens"])


def _estimate(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Documents of each small node that may have a partner not met before.

    A pair is dropped only if its share of equal minwise tokens lies five
    standard errors below the wanted similarity, or if both documents took
    the same path through an earlier tree, which compares them there.
    """
    m = TREES * DEPTH
    least_equal = similarity * m - 5 * math.sqrt(similarity * (1 - similarity) * m)
    for group in sorted_groups(batches, "leaf"):
        k = group.num_rows
        ids = group.column("doc_id").combine_chunks()
        sizes = group.column("n_shingles").to_numpy()
        tree = group.column("tree")[0].as_py()
        tokens = group.column("tokens").combine_chunks().flatten().to_numpy().reshape(k, m)
        wanted = np.zeros(k, dtype=bool)
        block = max(1, 2_000_000 // (k * m))
        for a in range(0, k, block):
            equal = tokens[a:a + block, None, :] == tokens[None, :, :]
            near = equal.sum(2) >= least_equal
            near &= np.minimum(sizes[a:a + block, None], sizes) >= similarity * np.maximum(sizes[a:a + block, None], sizes) - 1e-6
            near[np.arange(len(near)), np.arange(a, a + len(near))] = False
            if tree and near.any():
                near &= ~equal.reshape(*equal.shape[:2], TREES, DEPTH)[:, :, :tree].all(3).any(2)
            wanted[a:a + block] |= near.any(1)
        if wanted.any():
            keep = pa.array(wanted)
            ids = ids.filter(keep)
            yield pa.RecordBatch.from_arrays([group.column("leaf").combine_chunks().filter(keep), ids],
                                             names=["leaf", "doc_id"])


def _links(values: np.ndarray, rows: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links within one node, found exhaustively.

    Sets i and j are linked if 100 * intersection >= percent * union.
    """
    k = len(rows) - 1
    root = list(range(k))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    sizes = np.diff(rows)
    owner = np.repeat(np.arange(k), sizes)
    order = np.argsort(values, kind="stable")
    ordered, owners = values[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, int)
    count = np.diff(np.append(first, len(ordered)))
    group = np.empty(len(values), dtype=np.int64)
    group[order] = np.repeat(np.arange(len(first)), count)
    found = []
    for i in range(k - 1):
        mine = group[rows[i]:rows[i + 1]]
        mine = mine[count[mine] > 1]
        many = count[mine]
        at = np.repeat(first[mine] - np.cumsum(many) + many, many) + np.arange(many.sum())
        shared = np.bincount(owners[at], minlength=k)
        for j in np.flatnonzero((100 + percent) * shared >= percent * (sizes[i] + sizes)).tolist():
            if j > i and (a := find(i)) != (b := find(j)):
                root[b] = a
                found.append((i, j))
    return found


def _compare(batches: Iterator[pa.RecordBatch], shingle_words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between the documents of each small node, on their full sets."""
    u, v = [], []
    for group in sorted_groups(batches, "leaf"):
        if group.num_rows < 2:
            continue
        ids = group.column("doc_id").to_numpy()
        for i, j in _links(*_distinct_sets(group.column("text"), shingle_words), percent):
            u.append(ids[i])
            v.append(ids[j])
    yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])


def _small_nodes(sets: DataFrame, leaf_documents: int, leaf_shingles: int) -> tuple[DataFrame, DataFrame | None]:
    """(leaf, tree, doc_id, n_shingles) for all nodes small enough to compare, and the members of those that stay large."""
    token = lambda level: F.element_at("tokens", F.col("tree") * DEPTH + level + 1)
    rows = sets.select("doc_id", "n_shingles", "tokens",
                       F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    rows = rows.select("doc_id", "n_shingles", "tree", F.xxhash64("tree", token(0)).alias("leaf"),
                       *(token(level).alias(f"t{level}") for level in range(1, DEPTH)))
    leaves, large = [], None
    small = (F.col("node_documents") <= leaf_documents) & (F.col("node_shingles") <= leaf_shingles)
    for level in range(1, DEPTH + 1):
        counts = (rows.groupBy("leaf").agg(F.count("*").alias("node_documents"), F.sum("n_shingles").alias("node_shingles"))
                  .where("node_documents > 1"))
        rows = stored(rows.join(counts, "leaf"), "nodes")
        small = small | (F.col("node_documents") == 2)
        leaves.append(rows.where(small).select("leaf", "tree", "doc_id", "n_shingles"))
        rows = rows.where(~small)
        if rows.isEmpty():
            break
        if level < DEPTH:
            rows = rows.withColumn("leaf", F.xxhash64("leaf", f"t{level}")).drop("node_documents", "node_shingles")
        else:
            large = _in_blocks(rows, "node_documents", "node_shingles", leaf_documents / 2, leaf_shingles / 2, "block", "blocks")
    if large is not None:
        pivots = F.least(F.lit(leaf_documents / 4), F.col("node_documents") / F.col("node_shingles") * (leaf_shingles / 4))
        is_pivot = F.pmod(F.xxhash64(F.lit("pivot"), "doc_id"), F.col("node_documents")) < pivots
        blocks = F.when(is_pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
        leaves.append(large.withColumn("block", F.explode(blocks)).select(F.xxhash64("leaf", "block").alias("leaf"), "tree", "doc_id", "n_shingles"))
    return reduce(DataFrame.unionByName, leaves), large


def _in_blocks(rows: DataFrame, documents: str, shingles: str, most_documents: float, most_shingles: float, block: str, blocks: str) -> DataFrame:
    """``rows`` dealt out by doc_id, with the number of blocks that keeps each to so many documents and shingles."""
    n = F.greatest(F.ceil(F.col(documents) / most_documents), F.ceil(F.col(shingles) / most_shingles), F.lit(1)).cast("int")
    return rows.withColumn(blocks, n).withColumn(block, F.pmod(F.xxhash64("doc_id"), F.col(blocks)).cast("int"))


def _outside(large: DataFrame, components: DataFrame) -> DataFrame:
    """Members of large nodes that are not in their node's main component."""
    members = large.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    main = members.groupBy("leaf", "component").count().groupBy("leaf").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    return stored(members.join(main, "leaf").where("component <> main").drop("component", "main"), "others")


def _left_over(large: DataFrame, others: DataFrame, leaf_documents: int, leaf_shingles: int) -> DataFrame:
    """Nodes in which ``others`` meet all members of their large node."""
    counts = others.groupBy("leaf").agg(F.count("*").alias("other_documents"), F.sum("n_shingles").alias("other_shingles"))
    parts = lambda rows: _in_blocks(rows.join(counts, "leaf"), "other_documents", "other_shingles", leaf_documents / 4, leaf_shingles / 4, "part", "parts")
    # Everyone waits in one block for all parts of the others, which visit all blocks but their own.
    waiting = parts(large).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    visiting = parts(others).withColumn("own", F.col("block")).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("block <> own")
    return reduce(DataFrame.unionByName, [rows.select(F.xxhash64("leaf", "block", "part").alias("leaf"), "tree", "doc_id", "n_shingles")
                                          for rows in (waiting, visiting)])


def _compared(nodes: DataFrame, docs: DataFrame, sets: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """u and v: links between documents of the same node, enough to connect all that are linked."""
    chances = stored(nodes.join(sets.select("doc_id", "tokens"), "doc_id").repartition("leaf").sortWithinPartitions("leaf")
                     .select("leaf", "tree", "doc_id", "n_shingles", "tokens")
                     .mapInArrow(lambda b: _estimate(b, percent / 100), "leaf long, doc_id long"), "chances")
    # Merged at every size: which documents have a chance grows with the corpus.
    return stored(docs.join(chances.hint("merge"), "doc_id").select("leaf", "doc_id", "text").repartition("leaf").sortWithinPartitions("leaf")
                  .mapInArrow(lambda b: _compare(b, shingle_words, percent), "u long, v long"), "links")


def near_duplicates(documents: DataFrame, percent: int = 80, shingle_words: int = 5,
                    leaf_documents: int = 512, leaf_shingles: int = 2_000_000) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more.

    ``documents`` needs doc_id (unique) and text; other columns are ignored.
    Words are runs of non-space characters with A-Z lower-cased. Two
    documents are linked if 100 * intersection >= percent * union. Returns
    one row per document: doc_id, n_shingles (size of its set), component_id
    (smallest doc_id reachable over links) and kept (whether it is that
    document). Texts that are null or hold no word have an empty set and are
    linked with nothing; a null doc_id is returned alone, with a null
    component, and kept.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = stored(docs.mapInArrow(lambda b: _profile(b, shingle_words),
                                      "doc_id long, n_shingles long, set_a long, set_b long, tokens array<int>"), "profiles")
    sets = stored(profiles.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b")
                  .agg(F.min(F.struct("doc_id", "n_shingles", "tokens")).alias("s")).select("set_a", "set_b", "s.*"), "sets")

    nodes, large = _small_nodes(sets, leaf_documents, leaf_shingles)
    joined = connected_components(_compared(nodes, docs, sets, percent, shingle_words))
    others = None if large is None else _outside(large, joined)
    if others is not None and not others.isEmpty():
        links = _compared(_left_over(large, others, leaf_documents, leaf_shingles), docs, sets, percent, shingle_words)
        joined = connected_components(joined.toDF("u", "v").unionByName(links))
    joined = joined.withColumnRenamed("node", "doc_id")
    classes = (sets.join(joined, "doc_id", "left")
               .select("set_a", "set_b", F.coalesce("component", "doc_id").alias("component")))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (profiles.drop("tokens").join(classes, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
