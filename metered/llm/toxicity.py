"""Toxicity scores from restored text.

Insults are learnt from labelled documents as words that many toxic texts
hold and hardly any others do. A text speaks for each of its words once, by
one place where the word stands, and equal places count once, so neither
long nor copied texts teach their whole vocabulary. Words with the same
beginning count as one, which joins inflected forms. Each text is then searched for these words as written and behind disguises
(see :mod:`metered.llm.deobfuscation`), and a logistic model fitted on the
labelled documents turns the evidence, given the text's length, into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metered.llm.deobfuscation import decoded, disguised_words, letter_counts, letter_model, plain_words
from metered.llm.tables import stored
from metered.llm.text_arrays import NON_LETTERS, flat_text, slices, word_hashes

#: At most so many labelled documents are learnt from, chosen by a hash of their id.
TRAINING_DOCUMENTS = 8_000
STEM_BYTES = 6
LEAST_PLACES = 5
LEAST_Z = 3.0
LEAST_WEIGHT = 2.0
MAX_WORDS = 5_000


class Model(NamedTuple):
    words: np.ndarray  # sorted hashes of telling words
    weights: np.ndarray
    letters: np.ndarray
    curve: np.ndarray  # of the logistic model: intercept, evidence, length


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every distinct word of a labelled text, one (word before, word) it stands in."""
    for batch in batches:
        for part in slices(batch, "text"):
            words, rows = word_hashes(*flat_text(part.column(0)), separators=NON_LETTERS, first_bytes=STEM_BYTES)
            before = np.concatenate([[np.uint64(0)], words[:-1]]) if len(words) else words
            before[rows[:-1][rows[:-1] < rows[1:]]] = 0
            owner = np.repeat(np.arange(part.num_rows), np.diff(rows))
            place = before * np.uint64(0x9E3779B97F4A7C15) + words
            order = np.lexsort((place, words, owner))
            words, place, owner = words[order], place[order], owner[order]
            first = np.append(True, (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])) if len(words) else np.zeros(0, bool)
            toxic = part.column(1).to_numpy(zero_copy_only=False).astype(np.int8)[owner[first]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[first].view(np.int64)), pa.array(place[first].view(np.int64)), pa.array(toxic)],
                names=["word", "place", "toxic"])


def _letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        for part in slices(batch, "text"):
            total = total + letter_counts(flat_text(part.column(0))[0])
    if np.ndim(total):
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["code", "n"])


def _evidence(texts: pa.Array, model: Model, decode) -> np.ndarray:
    """Per text 1, the logarithms of its summed weight of telling words, plain or restored, and of its length."""
    data, offsets = flat_text(texts)
    out = np.zeros(len(texts))
    if not len(model.words):
        return np.column_stack([np.ones(len(texts)), out, out])

    def weigh(words: np.ndarray, owner: np.ndarray) -> None:
        at = np.minimum(np.searchsorted(model.words, words), len(model.words) - 1)
        hit = model.words[at] == words
        np.add.at(out, owner[hit], model.weights[at[hit]])

    words, rows = word_hashes(data, offsets, separators=NON_LETTERS, first_bytes=STEM_BYTES)
    lengths = np.diff(rows)
    weigh(words, np.repeat(np.arange(len(texts)), lengths))
    restored, owner = [], []
    for word, row in zip(*disguised_words(data, offsets)):
        plain = set(plain_words(word))
        new = [w for w in decode(word) if w not in plain]
        restored += new
        owner += [row] * len(new)
    if restored:
        words, rows = word_hashes(*flat_text(pa.array(restored)), separators=NON_LETTERS, first_bytes=STEM_BYTES)
        weigh(words, np.repeat(np.array(owner), np.diff(rows)))
    return np.column_stack([np.ones(len(texts)), np.log1p(out), np.log1p(lengths)])


def _decoder(letters: np.ndarray):
    return lru_cache(maxsize=200_000)(lambda word: plain_words(decoded(word, letters)))


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    decode = _decoder(model.letters)
    for batch in batches:
        for part in slices(batch, "text"):
            score = 1 / (1 + np.exp(-np.clip(_evidence(part.column(1), model, decode) @ model.curve, -30, 30)))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score)], names=["doc_id", "score"])


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients by Newton's method, with a weak pull towards zero."""
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta)), x.T @ (y - p) - 0.1 * beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return beta


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> Model:
    """Learn from labelled documents.

    ``labels`` holds doc_id and toxic (1 or 0; null rows are left out), at
    most ``max_documents`` of which are used, chosen by a hash of doc_id;
    ``documents`` holds doc_id and text; which letters follow each other is
    counted in all of them. Without any labelled text every document scores
    the same.
    """
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    sample = stored(documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
                    .join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled")
    places = (sample.mapInArrow(_places, "word long, place long, toxic tinyint")
              .groupBy("word", "place").agg(F.max("toxic").alias("toxic")))
    counts = places.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("places"))
    toxic_documents, all_documents = sample.agg(F.sum("toxic"), F.count("*")).first()
    toxic_documents = toxic_documents or 0
    clean = F.col("places") - F.col("toxic")
    odds = F.log((F.col("toxic") + 0.5) / (toxic_documents + 1)) - F.log((clean + 0.5) / (all_documents - toxic_documents + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (clean + 0.5))
    rows = (counts.where(F.col("toxic") >= LEAST_PLACES).withColumn("weight", odds).where((F.col("weight") > LEAST_Z * error) & (F.col("weight") > LEAST_WEIGHT))
            .orderBy(F.desc(F.col("weight") / error), "word").limit(MAX_WORDS).select("word", "weight").collect())
    rows = sorted((r["word"] % 2**64, r["weight"]) for r in rows)
    letters = np.zeros(27 ** 4, dtype=np.int64)
    runs = (documents.select(F.col("text").cast("string").alias("text")).mapInArrow(_letters, "code long, n long")
            .groupBy("code").agg(F.sum("n").alias("n")).toArrow())
    letters[runs["code"].to_numpy()] = runs["n"].to_numpy()
    model = Model(np.array([w for w, _ in rows], np.uint64), np.array([x for _, x in rows]), letter_model(letters), np.zeros(3))
    if not all_documents:
        return model

    def evidence(batches):
        decode = _decoder(model.letters)
        for batch in batches:
            for part in slices(batch, "text"):
                found = _evidence(part.column(0), model, decode)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 1]), pa.array(found[:, 2]), part.column(1)],
                                                 names=["weight", "length", "toxic"])

    seen = np.array(sample.mapInArrow(evidence, "weight double, length double, toxic int").collect(), dtype=float).reshape(-1, 3)
    return model._replace(curve=_logistic(np.column_stack([np.ones(len(seen)), seen[:, :2]]), seen[:, 2]))


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """Probability that each text is toxic: doc_id and score, one row per input row.

    ``documents`` needs doc_id and text; other columns are ignored. Null and
    empty texts score as texts without any telling word.
    """
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(lambda b: _score(b, model), "doc_id long, score double"))
