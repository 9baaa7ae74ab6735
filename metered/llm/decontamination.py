"""Benchmark passages in documents, also when paraphrased.

Passages are compared in a latent space: benchmark items as TF-IDF vectors,
reduced by a randomised singular value decomposition. Every window of every
document is placed in the same space, and item and window make a candidate
if the window holds enough of the item, whatever else it holds. A candidate counts if the item's words stand
in the text in order, by longest common subsequence, or if most of them do
and the item's answer does.

Documents are read twice, for word frequencies and for the search, and never
shuffled. Items are taken in blocks of bounded size.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metered.llm.text_arrays import NON_LETTERS, flat_text, slices, word_hashes

HALF_WINDOW = 16  # words; windows span two halves and overlap by one
ITEMS_PER_BLOCK = 5_000
RANK = 128
#: Share of an item's weight that a window must hold, out of what fits into it.
LEAST_HELD = 0.5
POWER_STEPS = 2

#: Words are runs of ASCII letters and digits and of other characters outside ASCII.
BREAKS = NON_LETTERS.copy()
BREAKS[48:58] = False


class Items(NamedTuple):
    ids: list[int]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray  # sorted hashes of all words


class Space(NamedTuple):
    words: np.ndarray  # latent place of each vocabulary word, weighted by rarity
    items: np.ndarray  # latent direction of each item
    least: np.ndarray  # how far a window must reach in each item's direction


def _hashes(texts: list[str]) -> list[np.ndarray]:
    words, rows = word_hashes(*flat_text(pa.array(texts, pa.string())), separators=BREAKS)
    return np.split(words, rows[1:-1]) if texts else []


def _items(rows: list) -> Items:
    """Items with at least one word; the answer is its own column or the last sentence."""
    texts = [r["text"] or "" for r in rows]
    answers = [r["answer"] or (re.split(r"(?<=[.!?])\s+", t.strip())[-1]) for r, t in zip(rows, texts)]
    words = _hashes(texts)
    full = [i for i, w in enumerate(words) if len(w)]
    told = _hashes(answers)
    return Items([rows[i]["item_id"] for i in full], [words[i] for i in full], [told[i] for i in full],
                 np.unique(np.concatenate(words)) if full else np.zeros(0, np.uint64))


def _places(vocabulary: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Index of each word in the vocabulary; its length where there is none."""
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return np.where(vocabulary[at] == words, at, len(vocabulary))


def _frequencies(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """In how many documents each vocabulary word stands, and the number of documents last."""
    n = len(vocabulary)
    total = np.zeros(n + 1, dtype=np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            words, rows = word_hashes(*flat_text(part.column(1)), separators=BREAKS)
            at = _places(vocabulary, words)
            pairs = np.unique((np.repeat(np.arange(part.num_rows), np.diff(rows)) * (n + 1) + at)[at < n])
            total[:n] += np.bincount(pairs % (n + 1), minlength=n)[:n]
            total[n] += part.num_rows
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["word", "n"])


def _vectors(items: Items, weights: np.ndarray, which: np.ndarray) -> np.ndarray:
    """TF-IDF rows for some of the items."""
    out = np.zeros((len(which), len(items.vocabulary)))
    for row, i in enumerate(which.tolist()):
        np.add.at(out[row], _places(items.vocabulary, items.words[i]), 1.0)
    return out * weights


def _latent_basis(spark, items: Items, weights: np.ndarray, rank: int = RANK) -> np.ndarray:
    """Leading right singular vectors of the items' TF-IDF matrix, one column each.

    Randomised subspace iteration: each pass multiplies the matrix and its
    transpose with a thin block, summed over tasks that hold some rows each.
    """
    n, rank = len(items.ids), min(rank, len(items.ids), len(items.vocabulary))
    basis = np.random.default_rng(0).standard_normal((len(items.vocabulary), rank))

    def multiplied(batches, block):
        total = np.zeros(block.shape)
        for batch in batches:
            which = batch.column(0).to_numpy()
            for a in range(0, len(which), 256):
                rows = _vectors(items, weights, which[a:a + 256])
                rows /= np.linalg.norm(rows, axis=1, keepdims=True) + 1e-12
                total += rows.T @ (rows @ block)
        yield pa.RecordBatch.from_pydict({"part": pa.array([total.tobytes()], pa.binary())})

    tasks = min(8, -(-n // 256))
    for _ in range(POWER_STEPS + 1):
        parts = spark.range(0, n, 1, tasks).mapInArrow(lambda b, block=basis: multiplied(b, block), "part binary").collect()
        basis, _ = np.linalg.qr(sum(np.frombuffer(p["part"]).reshape(basis.shape) for p in parts))
    return basis


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of the item."""
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item.tolist()):
        places[word] |= 1 << i
    every = (1 << len(item)) - 1
    free = every
    for word in text.tolist():
        if hit := free & places.get(word, 0):
            free = ((free + hit) | (free - hit)) & every
    return len(item) - free.bit_count()


def _search(batches: Iterator[pa.RecordBatch], items: Items, space: Space, least_share: float,
            least_share_with_answer: float) -> Iterator[pa.RecordBatch]:
    n, lengths = len(items.vocabulary), np.linalg.norm(space.words, axis=1)
    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            words, rows = word_hashes(*flat_text(part.column(1)), separators=BREAKS)
            sizes = np.diff(rows)
            halves = -(-sizes // HALF_WINDOW)
            first = np.cumsum(halves) - halves
            owner = np.repeat(np.arange(part.num_rows), halves)
            if not len(owner):
                continue
            starts = rows[owner] + (np.arange(len(owner)) - first[owner]) * HALF_WINDOW
            # No window reaches further than its words do together, which rules out most of them.
            known = _places(items.vocabulary, words)
            reach = np.add.reduceat(lengths[known], starts)
            reach[:-1] += np.where(owner[1:] == owner[:-1], reach[1:], 0)
            near = defaultdict(list)
            likely = np.flatnonzero(reach >= space.least.min())
            for a in range(0, len(likely), 512):
                which = likely[a:a + 512]
                place = starts[which][:, None] + np.arange(2 * HALF_WINDOW)
                inside = place < rows[owner[which] + 1][:, None]
                window = space.words[np.where(inside, known[np.minimum(place, len(words) - 1)], n)].sum(1)
                reach = window @ space.items.T
                for at, item in zip(*np.nonzero((reach >= space.least) & (reach > 0))):
                    near[int(owner[which[at]]), int(item)].append(int(starts[which[at]]))
            found = []
            for (row, i), places in near.items():
                item, best, answered = items.words[i], 0, False
                for start in places:
                    text = words[max(rows[row], start - len(item)):min(rows[row + 1], start + 2 * HALF_WINDOW + len(item))]
                    shared = common_words(item, text)
                    if shared > best:
                        best = shared
                        answered = common_words(items.answers[i], text) == len(items.answers[i])
                share = best / len(item)
                if share >= least_share or answered and share >= least_share_with_answer:
                    found.append((part.column(0)[row].as_py(), items.ids[i], best, len(item), share, answered))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)],
                                                 names=["doc_id", "item_id", "common_words", "item_words", "share", "has_answer"])


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, least_share: float = 0.8,
                       least_share_with_answer: float = 0.6) -> DataFrame:
    """Documents that hold benchmark items.

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text, and
    may have answer; other columns are ignored. A document holds an item if
    at least ``least_share`` of the item's words, or ``least_share_with_answer``
    of them and its whole answer, stand close together in the item's order.
    Returns doc_id, item_id, common_words, item_words, share and has_answer,
    one row per document and item held. Texts and items without words match
    nothing; neither do rows without an id.
    """
    spark = documents.sparkSession
    docs = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    benchmark = benchmark.where("item_id IS NOT NULL").select(
        F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"), answer.alias("answer"))
    blocks = max(1, -(-benchmark.count() // ITEMS_PER_BLOCK))
    schema = "doc_id long, item_id long, common_words long, item_words long, share double, has_answer boolean"
    found = spark.createDataFrame([], schema)
    for k in range(blocks):
        items = _items(benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect())
        if not items.ids:
            continue
        n = len(items.vocabulary)
        counts = np.zeros(n + 1)
        for r in (docs.mapInArrow(lambda b, v=items.vocabulary: _frequencies(b, v), "word long, n long")
                  .groupBy("word").agg(F.sum("n").alias("n")).collect()):
            counts[r["word"]] = r["n"]
        weights = np.log((counts[n] + 1) / (counts[:n] + 1)) + 0.01
        basis = _latent_basis(spark, items, weights)
        latent = np.vstack([_vectors(items, weights, np.arange(a, min(a + 256, len(items.ids)))) @ basis
                            for a in range(0, len(items.ids), 256)])
        size = np.linalg.norm(latent, axis=1)
        fits = np.minimum(1, 2 * HALF_WINDOW / np.array([len(w) for w in items.words]))
        space = Space(np.vstack([basis * weights[:, None], np.zeros(basis.shape[1])]).astype(np.float32),
                      (latent / (size[:, None] + 1e-12)).astype(np.float32), (LEAST_HELD * fits * size).astype(np.float32))
        found = found.unionByName(docs.mapInArrow(
            lambda b, i=items, s=space: _search(b, i, s, least_share, least_share_with_answer), schema))
    return found
