"""Mixing sources to target weights by weighted fair queueing.

Each source's documents are shuffled and queued; a document's virtual
finish time is its source's words up to it, divided by the source's target.
Half of the document itself is counted, so that the one at the cut is taken
if most of it lies before. All queues are merged by finish time and cut at
the total budget, so every source arrives at its target together. A target
above the source's size runs through its queue again, in the same order.

Everything is DataFrame work. Running sums never put a source, let alone
the corpus, into one task: words are summed per small range of the order
first, the sums are accumulated, and rows are accumulated within their range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metered.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_RANGE = 50_000


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Share the total size among sources by weight, none above its limit.

    ``sizes`` holds one row per source: source, source_size and weight. No
    target exceeds ``max_repeats`` times the source's size; what a source
    cannot take is shared among the others by weight. Adds target. Sources
    are taken by how soon they fill up: one is full if its limit over its
    weight is no more than what is left per unit of weight when all fuller
    ones have their limit.
    """
    every = Window.partitionBy(F.lit(0))
    fuller = every.orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(fuller), F.lit(0.0))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    left, share = F.col("budget") - F.col("taken_limits"), F.col("weights") - F.col("taken_weights")
    rate = F.sum(F.when(~F.col("full"), 0.0).otherwise(F.col("limit"))).over(every)
    weight_left = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(every)
    return (sizes.withColumn("weight", F.col("weight").cast("double")).withColumn("limit", limit)
            .withColumn("fill", F.col("limit") / F.col("weight"))
            .withColumn("budget", F.sum("source_size").over(every).cast("double"))
            .withColumn("weights", F.sum("weight").over(every))
            .withColumn("taken_limits", before("limit")).withColumn("taken_weights", before("weight"))
            .withColumn("full", F.col("limit") * share <= left * F.col("weight"))
            .withColumn("target", F.when(F.col("full"), F.col("limit"))
                        .otherwise((F.col("budget") - rate) * F.col("weight") / weight_left))
            .select("source", "source_size", "target"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3,
                seed: int = 42) -> DataFrame:
    """How often each document is taken into a mix as large as the input.

    ``documents`` needs doc_id, text and source; other columns are ignored.
    Sources, by code point with null last, take ``weights`` in turn. Returns
    one row per document: doc_id, size (its words), source_size, target (its
    source's words in the mix), copies and taken (copies * size). A source
    ends within one document of its target. The order depends only on
    doc_id, size and ``seed``, so reruns agree; documents without words are
    taken as often as their place in the queue says. An empty table gives an
    empty result.
    """
    queue = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                   .withColumn("place", F.xxhash64("doc_id", F.lit(seed))), "sizes")
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    totals = (queue.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn.cast("int") + 1)))
    targets = stored(source_targets(totals, max_repeats), "targets")

    # Words queued before each document: whole ranges first, then rows within a range.
    ranges = max(1, -(-queue.count() // ROWS_PER_RANGE))
    queue = queue.withColumn("range", F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * ranges))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = (queue.groupBy("source", "range").agg(F.sum("size").alias("words"))
            .withColumn("ahead", F.coalesce(F.sum("words").over(earlier), F.lit(0))))
    within = Window.partitionBy("source", "range").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    same_source = lambda a, b: a["source"].eqNullSafe(b["source"])
    queue = queue.withColumn("passed", F.sum("size").over(within))
    queue = (queue.join(sums, same_source(queue, sums) & (queue["range"] == sums["range"]))
             .select(queue["*"], (F.col("ahead") + F.col("passed") - F.col("size") / 2).alias("end")))
    queue = queue.join(targets, same_source(queue, targets)).select(
        "doc_id", "place", "size", "source_size", "target", "end")

    # One finish time per run through the queue; only runs that a target reaches count.
    finish = lambda run: F.when(F.col("target") > 0, (F.col("end") + run * F.col("source_size")) / F.col("target")).otherwise(2.0)
    runs = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    queue = stored(queue.withColumn("finish", F.transform(runs, finish)), "queue")
    entries = queue.select("place", "doc_id", "size", F.explode("finish").alias("finish"))
    budget = queue.agg(F.sum("size")).first()[0] or 0

    # The merged order is cut where the budget ends: find the range, then the row.
    steps = ranges * 64
    step = F.floor(F.least(F.col("finish"), F.lit(2.0)) * steps)
    upto = Window.partitionBy(F.lit(0)).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    cut = (entries.groupBy(step.alias("step")).agg(F.sum("size").alias("words"))
           .withColumn("upto", F.sum("words").over(upto)).where(F.col("upto") > budget).orderBy("step").limit(1)).first()
    last = (float("inf"), 0, 0)
    if cut:
        in_order = Window.partitionBy(F.lit(0)).orderBy("finish", "place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
        row = (entries.where(step == cut["step"]).withColumn("upto", F.sum("size").over(in_order))
               .where(F.col("upto") > budget - (cut["upto"] - cut["words"])).orderBy("finish", "place", "doc_id").first())
        last = (row["finish"], row["place"], row["doc_id"])
    place = F.struct(F.col("place"), F.col("doc_id"))
    cut_place = F.struct(F.lit(last[1]).cast("long"), F.lit(last[2]).cast("long"))
    taken = F.size(F.filter("finish", lambda f: (f < last[0]) | ((f == last[0]) & (place < cut_place))))
    return (queue.withColumn("copies", taken.cast("long"))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The rows of ``documents`` as the mix holds them, each as often as taken."""
    copies = mix_sources(documents, **options).where("copies > 0").select(F.col("doc_id").alias("_taken_id"), "copies")
    copies = copies.withColumnRenamed("copies", "_taken_copies")
    return (documents.join(copies, documents["doc_id"] == copies["_taken_id"])
            .withColumn("_taken_run", F.explode(F.sequence(F.lit(1), F.col("_taken_copies").cast("int"))))
            .select(*(documents[c] for c in documents.columns)))
