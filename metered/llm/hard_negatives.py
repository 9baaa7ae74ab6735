"""Hard negatives: for an anchor and a row of its kind, the closest rows of other kinds that are clearly less similar.

Rows are compared as matrices: blocks of anchors meet blocks of rows, and each
meeting is one matrix product. First come each anchor's positives, the most
similar rows of its label. A positive allows negatives up to a share of its
own score, so the positives of an anchor have overlapping windows with
different upper limits. These limits cut the scores into slots that don't
overlap. Of every slot only the best few rows are kept, within each block,
then on each side of the shuffle. A window's rows are found by reading the
slots below its limit from the top, down to its lower limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metered.llm.tables import stored

SCALE = 256
LARGEST = 1 << 22  # scaled components up to this size give exact scores
ANCHORS_AT_ONCE = 256
NO_LIMIT = -(1 << 63)  # no score is as low

ROW_BLOCK = "row_ids array<long>, row_labels array<long>, rows binary"
ANCHOR_BLOCK = "anchor_ids array<long>, anchor_labels array<long>, anchors binary, limits array<long>"


def _blocks(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of a batch that have equally long vectors as one row: lists, and all vectors in one binary value."""
    for batch in batches:
        lengths = pc.list_value_length(batch.column("vector"))
        for length in lengths.unique():
            ids, labels, vectors, *limits = batch.filter(pc.equal(lengths, length)).columns
            lists = [pa.array([c.to_numpy()], pa.list_(pa.int64())) for c in (ids, labels, *(c.flatten() for c in limits))]
            lists.insert(2, pa.array([vectors.flatten().to_numpy().tobytes()], pa.binary()))
            yield pa.RecordBatch.from_arrays(lists, names=names)


def _packed(rows: DataFrame, schema: str, name: str) -> DataFrame:
    names = [column.split(" ")[0] for column in schema.split(", ")]
    return stored(rows.mapInArrow(partial(_blocks, names=names), schema), name)


def _products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where all sums stay exact, else in integers."""
    largest = int(np.abs(anchors).max(initial=0)) * int(np.abs(rows).max(initial=0)) * anchors.shape[1]
    kind = np.float64 if largest < 1 << 53 else np.int64
    return (anchors.astype(kind) @ rows.astype(kind).T).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, wanted: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and column numbers of the k highest wanted scores in each line, ties by id."""
    if k < len(ids):
        least = np.partition(np.where(wanted, scores, NO_LIMIT), -k, axis=1)[:, -k, None]
        wanted = wanted & (scores >= least)
    line, column = np.nonzero(wanted)
    order = np.lexsort((ids[column], -scores[line, column], line))
    line, column = line[order], column[order]
    first = np.arange(len(line)) - np.searchsorted(line, line) < k
    return line[first], column[first]


def _meet(batches: Iterator[pa.RecordBatch], k: int, positives: bool) -> Iterator[pa.RecordBatch]:
    """The k best rows of a block for each anchor and slot.

    Rows of the anchor's label are in slot 0, others in the slot that says how many of the anchor's limits hold.
    """
    for batch in batches:
        for number in range(batch.num_rows):
            anchor_ids, anchor_labels, anchors, limits, ids, labels, rows = (
                np.frombuffer(c[number].as_py(), np.int32) if pa.types.is_binary(c.type) else c[number].values.to_numpy() for c in batch.columns)
            anchors, limits, rows = anchors.reshape(len(anchor_ids), -1), limits.reshape(len(anchor_ids), -1), rows.reshape(len(ids), -1)
            if anchors.shape[1] != rows.shape[1]:
                continue
            for start in range(0, len(anchor_ids), ANCHORS_AT_ONCE):
                some = slice(start, start + ANCHORS_AT_ONCE)
                scores = _products(anchors[some], rows)
                same = anchor_labels[some, None] == labels
                others = anchor_ids[some, None] != ids
                held = [scores <= limit[:, None] for limit in limits[some].T] + [False]
                slots = [(0, same & others)] if positives else [(i, ~same & held[i - 1] & ~np.asarray(held[i])) for i in range(1, len(held))]
                for slot, wanted in slots:
                    line, column = _best(scores, ids, wanted, k)
                    yield pa.RecordBatch.from_pydict({"anchor_id": anchor_ids[some][line], "slot": np.full(len(line), slot, np.int32),
                                                      "row_id": ids[column], "score": scores[line, column]})


def _best_rows(anchors: DataFrame, rows: DataFrame, k: int, positives: bool) -> DataFrame:
    """anchor_id, slot, row_id, score and place (from 1) of the k best rows for each anchor and slot.

    Every block of anchors meets every block of rows: a small table of anchors is sent to all tasks, and a
    large one is read part by part.
    """
    found = anchors.crossJoin(rows).mapInArrow(partial(_meet, k=k, positives=positives), "anchor_id long, slot int, row_id long, score long")
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "row_id")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` needs vec_id, label and vector; other columns are ignored.
    Components are multiplied by ``SCALE`` and rounded down, so that scores
    (inner products) are whole numbers and don't depend on the order of
    additions. An anchor's positives are its best ``positives`` rows of the
    same label. Each gets the best ``negatives`` rows of other labels whose
    score lies between the two percentages of the positive's. Ties go by vec_id.

    Rows with a null id or label take no part, nor do those whose vector is null
    or has a component that is null, not finite or, scaled, beyond ``LARGEST``.
    Vectors of different lengths have no score. A row that stands twice counts
    twice, but a row is never its own positive, nor is one with the same id;
    anchors with the same id are one, that of the smallest label and vector.
    """
    fits = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) <= LARGEST / SCALE, F.lit(False)))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(fits, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("vector"), is_anchor.alias("anchor"))
    rows = _packed(usable.drop("anchor"), ROW_BLOCK, "rows")
    anchors = stored(usable.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("a")).select("vec_id", "a.*"), "anchors")

    unlimited = anchors.withColumn("limits", F.array().cast("array<long>"))
    close = stored(_best_rows(_packed(unlimited, ANCHOR_BLOCK, "anchor-blocks"), rows, positives, True), "positives")
    share = F.col("score") * most_percent
    upper = F.call_function("div", share - F.pmod(share, F.lit(100)), F.lit(100))
    limits = close.groupBy("anchor_id").agg(F.sort_array(F.collect_list(upper), asc=False).alias("limits"))
    padded = F.slice(F.concat("limits", F.array_repeat(F.lit(NO_LIMIT), positives)), 1, positives)
    limited = anchors.join(limits, anchors["vec_id"] == limits["anchor_id"]).select("vec_id", "label", "vector", padded.alias("limits"))

    # All slots of an anchor, from the top: what is in the slots from a positive's own on lies below its limit.
    slots = _best_rows(_packed(limited, ANCHOR_BLOCK, "anchor-blocks"), rows, negatives, False).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus_score"), "row_id", "slot"))).alias("others"))
    window = F.slice(F.filter("others", lambda o: (o["slot"] >= F.col("place")) & (o["minus_score"] * -100 >= F.col("score") * least_percent)), 1, negatives)
    return (close.join(slots, "anchor_id")
            .select("anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"), F.posexplode(window).alias("rank", "other"))
            .select("anchor_id", "positive_id", (F.col("rank") + 1).alias("rank"), F.col("other.row_id").alias("negative_id"),
                    "positive_score", (-F.col("other.minus_score")).alias("negative_score")))
