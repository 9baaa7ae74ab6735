"""Token ids of a corpus in compressed files.

A file set is a Parquet folder. Each row is a section: ids of consecutive
documents, coded in independent blocks (see :mod:`metered.llm.range_coder`),
with the documents' ids and lengths. Sections are numbered in order of
doc_id, so every document's place in the whole stream is known.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metered.llm import range_coder
from metered.llm.text_arrays import flat_text, slices

SECTION_TOKENS = 2048 * range_coder.BLOCK
CACHED_CHARACTERS = 8_000_000

SECTION = ("part int, section int, doc_ids array<long>, lengths array<long>, n_tokens long, frequencies binary, "
           "blocks array<binary>, checksums array<long>")

SIDE_BY_SIDE = 256  # words encoded in one call

#: White space outside ASCII, as the first three bytes of its UTF-8 form.
WIDE_SPACES = [int.from_bytes(c.encode().ljust(3, b"\0")) for c in map(chr, range(128, 0x3001)) if c.isspace()]

#: Marks that often end a word, and what they are cut off from: the last two bytes of ASCII letters and digits
#: and of Latin, Greek and Cyrillic letters.
MARKS = ".,;:!?"
IS_MARK = np.isin(np.arange(256), list(MARKS.encode()))
BEFORE_MARK = np.zeros((256, 256), dtype=bool)
BEFORE_MARK[:, [ord(c) for c in map(chr, range(128)) if c.isalnum()]] = True
BEFORE_MARK[tuple(zip(*(c.encode() for c in map(chr, range(128, 0x530)) if c.isalpha())))] = True


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words start in flat texts: with each text, with a space before anything but white space, with a line
    break between anything but white space, and with a mark that ends a word.

    Byte-level vocabularies start a new word there too, whatever stands around it. Without its mark, a word is more
    often one that was seen before.
    """
    ahead = np.append(data, np.zeros(3, np.uint8))
    marks = np.flatnonzero(IS_MARK[data] & (ahead[1:-2] <= 32))
    marks = marks[marks > 1]
    breaks = np.flatnonzero(data == 10)
    before = data[breaks - 1]
    breaks = breaks[(before > 32) & (before < 128)]
    spaces = np.concatenate([np.flatnonzero(data == 32), breaks])
    after = ahead[spaces + 1]
    starts = np.zeros(len(data), dtype=bool)
    starts[marks] = BEFORE_MARK[data[marks - 2], data[marks - 1]]
    starts[spaces] = after > 32
    wide = spaces[after > 127]
    code = ahead[wide + 1].astype(np.int64) << 16 | ahead[wide + 2].astype(np.int64) << 8 | ahead[wide + 3]
    starts[wide] = ~(np.isin(code, WIDE_SPACES) | np.isin(code & 0xFFFF00, WIDE_SPACES))
    full = offsets[:-1] < offsets[1:]
    starts[offsets[1:][full] - 1] = False
    starts[offsets[:-1][full]] = True
    return np.flatnonzero(starts)


class WordCachingTokenizer:
    """A byte-level tokenizer that remembers the ids of words it has seen.

    Texts are cut where a space, line break or mark starts a word, and pieces
    are encoded one by one, which gives the same ids as whole texts. Special
    tokens must not hold these or take spaces around them.
    """

    def __init__(self, content: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.vocabulary = self.tokenizer.get_vocab_size()
        if any(set(t.content) & {" ", "\n", *MARKS} or t.lstrip or t.rstrip or t.single_word for t in self.tokenizer.get_added_tokens_decoder().values()):
            raise ValueError("the tokenizer has special tokens that depend on spaces or hold marks")
        self.spaced = np.zeros(self.vocabulary, dtype=bool)
        self.spaced[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(("Ġ", "Ċ"))]] = True
        self.numbers = defaultdict(count().__next__)  # numbers words as they are first asked for
        self.ids, self.starts, self.sizes, self.characters = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        self.again = np.zeros(0, dtype=bool)  # which words were asked for again after they were learnt

    def _forget(self) -> None:
        """Keep only words that were asked for again, or none if these alone fill half of the room."""
        words = list(compress(self.numbers, self.again))
        self.characters = sum(map(len, words))
        if self.characters > CACHED_CHARACTERS // 2:
            words, self.characters, self.again = [], 0, np.zeros_like(self.again)
        self.numbers = defaultdict(count(len(words)).__next__, zip(words, count()))
        starts, self.sizes = self.starts[self.again], self.sizes[self.again]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.ids = self.ids[np.repeat(starts - self.starts, self.sizes) + np.arange(self.sizes.sum())]
        self.again = np.zeros(len(words), dtype=bool)

    def _learn(self, words: list[str]) -> None:
        """Encode new words and keep their ids.

        Words whose only white space is a space or line break at their start
        are encoded side by side, which saves a call for each; there, an id
        that starts with one of these starts a word.
        """
        plain = np.array([w[0] in " \n" and w.split() == [w[1:]] for w in words])
        joined = list(compress(words, plain))
        runs = ["".join(joined[a:a + SIDE_BY_SIDE]) for a in range(0, len(joined), SIDE_BY_SIDE)]
        others = list(compress(words, ~plain))
        found = [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(runs + others, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.int32), *found[:len(runs)]])
        starts = np.flatnonzero(self.spaced[ids])
        other_sizes = np.array([len(f) for f in found[len(runs):]], dtype=np.int64)
        sizes, places = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        sizes[plain], places[plain] = np.diff(starts, append=len(ids)), starts
        sizes[~plain], places[~plain] = other_sizes, len(ids) + np.cumsum(other_sizes) - other_sizes
        self.starts, self.sizes = np.append(self.starts, places + len(self.ids)), np.append(self.sizes, sizes)
        self.ids = np.concatenate([self.ids, ids, *found[len(runs):]])
        self.again = np.append(self.again, np.zeros(len(words), dtype=bool))
        self.characters += sum(map(len, words))

    def encode(self, texts: pa.Array | list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        if self.characters > CACHED_CHARACTERS:
            self._forget()
        data, offsets = flat_text(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
        starts = _word_starts(data, offsets)
        # Arrow finds the distinct words, so that only these become Python strings.
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)])
        words = words.dictionary_encode()
        asked = np.fromiter(map(self.numbers.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)), np.int64)
        self.again[asked[asked < len(self.again)]] = True
        numbers = asked[words.indices.to_numpy()]
        new = list(islice(reversed(self.numbers), len(self.numbers) - len(self.sizes)))[::-1]
        if new:
            self._learn(new)
        sizes = self.sizes[numbers]
        before = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(self.starts[numbers] - before[:-1], sizes) + np.arange(before[-1])
        return self.ids[places], np.diff(before[np.searchsorted(starts, offsets)])


_tokenizers: dict[int, WordCachingTokenizer] = {}


def _tokenizer(content: str) -> WordCachingTokenizer:
    """One tokenizer per Python worker, kept between tasks."""
    key = hash(content)
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = WordCachingTokenizer(content)
    return _tokenizers[key]


def _sections(batches: Iterator[pa.RecordBatch], content: str, end_id: int) -> Iterator[pa.RecordBatch]:
    tokenizer, part = _tokenizer(content), TaskContext.get().partitionId()
    doc_ids, lengths, ids, size, number = [], [], [], 0, 0

    def section() -> pa.RecordBatch:
        stream = np.concatenate(ids).astype(np.int64)
        table, blocks, sums = range_coder.encode(stream, max(tokenizer.vocabulary, end_id + 1))
        row = [part, number, doc_ids, lengths, len(stream), table, blocks, sums.tolist()]
        types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(),
                 pa.list_(pa.binary()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)],
                                          names=["part", "section", "doc_ids", "lengths", "n_tokens", "frequencies", "blocks", "checksums"])

    for batch in batches:
        for some in slices(batch, "text"):
            doc_ids += some.column(0).to_pylist()
            found, sizes = tokenizer.encode(some.column(1))
            ids.append(np.insert(found, np.cumsum(sizes), end_id))
            lengths += (sizes + 1).tolist()
            size += len(ids[-1])
            if size >= SECTION_TOKENS:
                yield section()
                doc_ids, lengths, ids, size, number = [], [], [], 0, number + 1
    if doc_ids:
        yield section()


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Tokenise all texts and write their ids to ``path`` in order of doc_id.

    ``documents`` needs doc_id and text; other columns are ignored, null
    texts are empty, and a null doc_id comes first. ``tokenizer`` is the
    content of a byte-level tokenizer's JSON file. Every document ends with
    ``end_id``, an empty one is that id alone. An empty table writes an empty
    file set.
    """
    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(lambda b: _sections(b, tokenizer, end_id), SECTION).write.parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = range_coder.decode(row["frequencies"], row["blocks"], row["checksums"], row["n_tokens"]).astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            for a in range(0, len(ends), 1000):
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"][a:a + 1000], pa.int64()), "start": pa.array(row["before"] + starts[a:a + 1000]),
                    "ids": pa.array([ids[x:y].tobytes() for x, y in zip(starts[a:a + 1000], ends[a:a + 1000])], pa.binary())})


def read_tokens(spark, path: str) -> DataFrame:
    """Documents of a file set: doc_id, start (ids before it) and ids.

    ``ids`` are little-endian unsigned 32-bit integers. A damaged block
    fails the read.
    """
    sections = spark.read.schema(SECTION).parquet(path)
    # Ids before each section: whole parts first, then sections within a part.
    sizes = sections.select("part", "section", "n_tokens")
    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = (sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", earlier(Window.partitionBy(F.lit(0)).orderBy("part")).alias("parts_before")))
    places = (sizes.withColumnRenamed("n_tokens", "n").withColumn("sections_before", earlier(Window.partitionBy("part").orderBy("section")))
              .join(parts, "part").select("part", "section", (F.col("parts_before") + F.col("sections_before")).alias("before")))
    return sections.join(places, ["part", "section"]).mapInArrow(_documents, "doc_id long, start long, ids binary")
