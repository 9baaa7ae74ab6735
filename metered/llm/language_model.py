"""Scoring texts with a hidden Markov language model.

Latent states follow the kind of text (its language, its style). Each state
emits word classes, named by the words' endings, and a word follows from its
class by its count in the whole training corpus::

    p(text) = sum over state paths of  prod p(state | last) p(class | state) p(word | class)

Baum-Welch runs over all training texts: each task sums the expected counts
of its texts, Spark sums the tasks', and the model is re-estimated from the
totals. The model's size is fixed; the word counts grow with the corpus, so
they stay distributed: each block of documents asks the word ranges for the
counts of the words it holds (see :mod:`metered.llm.packed`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metered.llm import hidden_markov as hmm
from metered.llm.packed import block_ids, cuts, range_bits
from metered.llm.tables import stored
from metered.llm.text_arrays import flat_text, slices, word_and_ending_hashes

BLOCK_TOKENS = 2_000_000
WORD_CLASSES = 4096
CLASSES = WORD_CLASSES + 1  # the last one is the end of a text
ENDING_BYTES = 4
END = np.uint64(0x2545F4914F6CDD1D)
SAMPLE_TOKENS = 300_000

_BLOCK = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("train", pa.list_(pa.bool_())),
                    ("lengths", pa.list_(pa.int32())), ("ids", pa.binary()), ("words", pa.binary()),
                    ("classes", pa.binary()), ("counts", pa.binary()), ("n_words", pa.int32())])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenise documents into blocks with a word list of their own."""
    names, parts, size = block_ids(), [], 0

    def block() -> pa.RecordBatch:
        tokens, endings, lengths = (np.concatenate(x) for x in list(zip(*parts))[2:])
        train = np.concatenate([p[1] for p in parts])
        words, first, ids = np.unique(tokens, return_index=True, return_inverse=True)
        counts = np.bincount(ids, weights=np.repeat(train, lengths), minlength=len(words))
        row = [next(names), np.concatenate([p[0] for p in parts]), train, lengths.astype(np.int32),
               ids.astype(np.uint32).tobytes(), words.tobytes(), endings[first].tobytes(),
               counts.astype(np.uint32).tobytes(), len(words)]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _BLOCK.types)], schema=_BLOCK)

    for batch in batches:
        for part in slices(batch, "text"):
            words, endings, rows = word_and_ending_hashes(*flat_text(part.column(2)), ending=ENDING_BYTES)
            ends = rows[1:]
            parts.append((part.column(0).to_pylist(), part.column(1).to_numpy(zero_copy_only=False).astype(bool),
                          np.insert(words, ends, END),
                          np.insert((endings % np.uint64(WORD_CLASSES)).astype(np.uint16), ends, WORD_CLASSES),
                          np.diff(rows) + 1))
            size += len(words)
            if size >= BLOCK_TOKENS:
                yield block()
                parts, size = [], 0
    if parts:
        yield block()


def _requests(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Each block's words and counts, one row per word range."""
    for batch in batches:
        for row in batch.to_pylist():
            words = np.frombuffer(row["words"], np.uint64)
            classes, counts = np.frombuffer(row["classes"], np.uint16), np.frombuffer(row["counts"], np.uint32)
            at = cuts(words, bits)
            full = [i for i in range(len(at) - 1) if at[i] < at[i + 1]]
            yield pa.RecordBatch.from_pydict({
                "range": pa.array(full, pa.int32()), "block": pa.array([row["block"]] * len(full), pa.int64()),
                **{name: pa.array([values[at[i]:at[i + 1]].tobytes() for i in full], pa.binary())
                   for name, values in (("words", words), ("classes", classes), ("counts", counts))}})


def _answers(group: pa.Table) -> pa.Table:
    """Corpus counts of one range's words, per block; and per class in a row without a block."""
    words = [np.frombuffer(x.as_py(), np.uint64) for x in group.column("words")]
    every, first, ids = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
    counts = np.bincount(ids, weights=np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in group.column("counts")]))
    classes = np.concatenate([np.frombuffer(x.as_py(), np.uint16) for x in group.column("classes")])[first]
    at = np.cumsum([0, *map(len, words)])
    known = np.bincount(classes[counts > 0], minlength=CLASSES)
    totals = np.bincount(classes, weights=counts, minlength=CLASSES)
    n = group.num_rows
    which = group.column("range")[0].as_py()
    return pa.table({
        "range": pa.array([which] * (n + 1), pa.int32()),
        "block": pa.array([*group.column("block").to_pylist(), None], pa.int64()),
        "counts": pa.array([*(counts[ids[a:b]].astype(np.float32).tobytes()
                              for a, b in zip(at[:-1], at[1:])), None], pa.binary()),
        "totals": pa.array([None] * n + [totals.astype(np.int64)], pa.list_(pa.int64())),
        "known": pa.array([None] * n + [known.astype(np.int64)], pa.list_(pa.int64()))})


def _sequences(row: dict, train_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Class tokens and lengths of a block's texts."""
    tokens = np.frombuffer(row["classes"], np.uint16)[np.frombuffer(row["ids"], np.uint32)]
    lengths = np.array(row["lengths"], dtype=np.int64)
    if train_only:
        train = np.array(row["train"], dtype=bool)
        tokens, lengths = tokens[np.repeat(train, lengths)], lengths[train]
    return tokens, lengths


def _expectation(batches: Iterator[pa.RecordBatch], model: hmm.Model) -> Iterator[pa.RecordBatch]:
    total = 0.0
    for batch in batches:
        for row in batch.to_pylist():
            tokens, lengths = _sequences(row, train_only=True)
            if len(lengths):
                total = total + hmm.expected_counts(model, tokens, hmm.windows(lengths))
    if np.ndim(total):
        yield pa.RecordBatch.from_pydict({"counts": pa.array([total], pa.list_(pa.float64()))})


def _scores(batches: Iterator[pa.RecordBatch], model: hmm.Model, totals: np.ndarray, known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Score every text of a block, given the corpus counts of its words."""
    n, v = totals.sum(), known.sum()
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.concatenate([np.frombuffer(r["counts"], np.float32) for r in row["answers"]]).astype(np.float64)
            ids, classes = np.frombuffer(row["ids"], np.uint32), np.frombuffer(row["classes"], np.uint16)
            tokens, lengths = _sequences(row, train_only=False)
            at = np.cumsum(lengths) - lengths
            by_text = lambda values: np.add.reduceat(values[ids], at)
            base = np.log10((counts + 0.5) / (n + 0.5 * (v + 1)))
            given_class = np.log10((counts + 0.5) / (totals[classes] + 0.5 * (known[classes] + 1)))
            path = hmm.log_likelihoods(model, tokens, lengths) / np.log(10)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "train": pa.array(row["train"], pa.bool_()),
                "n_tokens": pa.array(lengths, pa.int64()), "n_known": pa.array(by_text((counts > 0).astype(np.int64)), pa.int64()),
                "train_tokens": pa.array(np.full(len(lengths), int(n)), pa.int64()),
                "base_score": pa.array(by_text(base)), "score": pa.array(path + by_text(given_class))})


def score_texts(documents: DataFrame, rounds: int = 2) -> DataFrame:
    """Log10 probability of every whole text under a model of the training texts.

    ``documents`` needs doc_id, text and train (boolean; null is false);
    other columns are ignored. Words are runs of non-space characters with
    A-Z lower-cased; each text ends with one further token. ``rounds`` is
    the number of Baum-Welch passes over all training texts; they start from
    a model of at most ``SAMPLE_TOKENS`` tokens. Returns one row per input
    row: doc_id, train, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (under smoothed word frequencies alone) and
    score. Null and empty texts are one end token. An empty table gives an
    empty result, and without training texts all words are unseen.
    """
    blocks = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("train", F.lit(False)).alias("train"),
                                     F.col("text").cast("string").alias("text"))
                    .mapInArrow(_blocks, "block long, doc_ids array<long>, train array<boolean>, lengths array<int>, ids binary, "
                                         "words binary, classes binary, counts binary, n_words int"), "blocks")
    bits = range_bits(blocks.agg(F.sum("n_words")).first()[0] or 0)
    answers = stored(blocks.select("block", "words", "classes", "counts")
                     .mapInArrow(lambda b: _requests(b, bits), "range int, block long, words binary, classes binary, counts binary")
                     .groupBy("range").applyInArrow(_answers, "range int, block long, counts binary, totals array<long>, known array<long>"),
                     "word-counts")
    # One row per class, whatever the number of ranges.
    per_class = (answers.where("block IS NULL").select(F.posexplode(F.arrays_zip("totals", "known"))).groupBy("pos")
                 .agg(F.sum("col.totals").alias("totals"), F.sum("col.known").alias("known")).collect())
    totals, known = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in per_class:
        totals[row["pos"]], known[row["pos"]] = row["totals"], row["known"]

    sequences = blocks.select("train", "lengths", "ids", "classes")
    model = _starting_model(sequences)
    for _ in range(rounds):
        counts = (sequences.mapInArrow(lambda b, m=model: _expectation(b, m), "counts array<double>")
                  .select(F.posexplode("counts")).groupBy("pos").agg(F.sum("col").alias("n")).collect())
        if counts:
            total = np.zeros(len(counts))
            for row in counts:
                total[row["pos"]] = row["n"]
            model = hmm.maximised(total, CLASSES)

    replies = (answers.where("block IS NOT NULL").groupBy("block")
               .agg(F.sort_array(F.collect_list(F.struct("range", "counts"))).alias("answers")))
    return (blocks.drop("words", "counts").join(replies, "block")
            .mapInArrow(lambda b: _scores(b, model, totals, known),
                        "doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Class tokens of some training texts of each block, spread evenly over it."""
    for batch in batches:
        for row in batch.to_pylist():
            tokens, lengths = _sequences(row, train_only=True)
            chosen = np.arange(len(lengths)) % max(1, -(-len(tokens) // SAMPLE_TOKENS)) == 0
            ends = np.minimum(np.cumsum(lengths[chosen]), SAMPLE_TOKENS)
            sizes = np.diff(ends, prepend=0)
            yield pa.RecordBatch.from_pydict({
                "tokens": pa.array([tokens[np.repeat(chosen, lengths)][:SAMPLE_TOKENS].tobytes()], pa.binary()),
                "lengths": pa.array([sizes[sizes > 0]], pa.list_(pa.int64()))})


def _starting_model(sequences: DataFrame) -> hmm.Model:
    """A model of a small sample: part of one block's training texts."""
    rows = (sequences.where(F.exists("train", lambda t: t)).limit(1)
            .mapInArrow(_sample, "tokens binary, lengths array<long>").collect())
    tokens = np.frombuffer(rows[0]["tokens"], np.uint16) if rows else np.zeros(0, np.uint16)
    return hmm.first_model(tokens, np.array(rows[0]["lengths"] if rows else [], np.int64), CLASSES)
