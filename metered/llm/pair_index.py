"""Byte-pair encoding of whole corpora, and back.

A vocabulary of byte pairs joins neighbouring symbols of a word in the order
of a list of merges. Words are not encoded one by one here: all words that a
task has not met before lie side by side in one array, and an index maps
each pair to all places where it stands. The merges that occur are applied in
ascending order, each at all its places at once, and only the entries of the
pairs around these places change. So a word of a million letters costs no
more per letter than a short one.

The tokenizers library normalises words and cuts them into pieces, as the
vocabulary's file says; the merging is done here.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metered.llm.text_arrays import slices

#: White space that separates words before and after normalisation alike.
SPACES = re.compile(r"[ \t\n\r]+")
CACHED_CHARACTERS = 8_000_000
SLICE_BYTES = 1 << 20
SYMBOLS = 1 << 20  # merged at once, at least


class PairVocabulary:
    """The merges of a tokenizer's JSON file, with the pieces it cuts words into."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        description = json.loads(content)
        model, added = description["model"], description["added_tokens"]
        if model["type"] != "BPE" or model.get("dropout") or model.get("continuing_subword_prefix") or model.get("ignore_merges"):
            raise ValueError("not a plain list of merges")
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] or SPACES.search(t["content"]) for t in added):
            raise ValueError("special tokens must stand for themselves, without spaces")
        library = Tokenizer.from_str(content)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.ids = model["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in added}
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.ranks, self.merges = {}, []
        used = set()
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            if left + right in used:
                raise ValueError("a merge stands before one that makes its parts")
            used |= {left, right}
            self.ranks[self.ids[left], self.ids[right]] = rank
            self.merges.append((self.ids[left], self.ids[right], self.ids[left + right]))

    def pieces(self, word: str) -> list[list[int]]:
        """The symbols of each piece of a word without white space; a special token is a piece of one symbol."""
        found, at = [], 0
        for special in chain(self.special_pattern.finditer(word), [None]):
            part = word[at:special.start() if special else None]
            if part and self.normalizer:
                part = self.normalizer.normalize_str(part)
            for piece, _ in self.pre_tokenizer.pre_tokenize_str(part) if part else ():
                symbols = [*piece[:-1], piece[-1] + self.word_end]
                found.append([self.ids[s] for s in symbols if s in self.ids])
            if special:
                found.append([self.special[special[0]]])
                at = special.end()
        return found

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and how many each word has."""
        ids, sizes, symbols, ends = [], [], [-1], []
        for number, word in enumerate(words, start=1):
            for piece in self.pieces(word):
                symbols += piece
                symbols.append(-1)  # no pair reaches over the end of a piece
            ends.append(len(symbols))
            if len(symbols) > SYMBOLS or number == len(words):
                self._merge(symbols)
                merged = np.array(symbols, np.int64)
                before = np.concatenate([[0], np.cumsum(merged >= 0)])
                ids.append(merged[merged >= 0].astype(np.int32))
                sizes.append(np.diff(before[[0, *ends]]))
                symbols, ends = [-1], []
        return np.concatenate(ids), np.concatenate(sizes)

    def _merge(self, symbols: list[int]) -> None:
        """Apply all merges to pieces with -1 before, between and after them; a symbol joined to its left neighbour becomes -2."""
        ranks, places = self.ranks, defaultdict(list)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        for at, rank in enumerate(map(ranks.get, zip(symbols, islice(symbols, 1, None)))):
            if rank is not None:
                places[rank].append(at)
        active = list(places)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            left, right, joined = self.merges[rank]
            for at in sorted(places.pop(rank)):
                other = after[at]
                if symbols[at] != left or symbols[other] != right:
                    continue  # an earlier merge took one of the two
                symbols[at], symbols[other] = joined, -2
                behind = after[at] = after[other]
                before[behind] = at
                for start, pair in (before[at], (symbols[before[at]], joined)), (at, (joined, symbols[behind])):
                    new = ranks.get(pair)
                    if new is not None:
                        if new not in places:
                            heapq.heappush(active, new)
                        places[new].append(start)


class CorpusEncoder:
    """Encodes texts and remembers the ids of the words it has met."""

    def __init__(self, content: str):
        self.vocabulary = PairVocabulary(content)
        self._forget()

    def _forget(self) -> None:
        self.numbers = defaultdict(count().__next__)  # numbers words as they are first asked for
        self.ids, self.ends, self.characters = np.zeros(0, np.int32), np.zeros(1, np.int64), 0

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text starts and ends."""
        if self.characters > CACHED_CHARACTERS:
            self._forget()
        split = [SPACES.split(t) for t in texts]
        words = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int64)
        new = list(islice(reversed(self.numbers), len(self.numbers) - len(self.ends) + 1))[::-1]
        if new:
            ids, sizes = self.vocabulary.encode(new)
            self.characters += sum(map(len, new))
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        sizes = self.ends[words + 1] - self.ends[words]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(self.ends[words] - starts[:-1], sizes) + np.arange(starts[-1])
        return self.ids[places], starts[np.cumsum([0, *map(len, split)])]


_encoders: dict[int, CorpusEncoder] = {}


def _encoder(content: str) -> CorpusEncoder:
    """One encoder per Python worker, kept between tasks."""
    key = hash(content)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = CorpusEncoder(content)
    return _encoders[key]


def _encoded(batches: Iterator[pa.RecordBatch], content: str) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(content)
    for batch in batches:
        for some in slices(batch, "text", SLICE_BYTES):
            ids, bounds = encoder.encode(some.column("text").to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([some.column("doc_id"), lists], names=["doc_id", "ids"])


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ids (array<int>) of every text.

    ``documents`` needs doc_id and text; other columns are ignored.
    ``tokenizer`` is the content of a byte-pair tokenizer's JSON file. The ids
    are those of the tokenizers library without special tokens around the
    text; the strings of special tokens within a text are these tokens. Null
    and empty texts have no ids; a row that stands twice is returned twice.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(lambda batches: _encoded(batches, tokenizer), "doc_id long, ids array<int>")


def _decoded(batches: Iterator[pa.RecordBatch], content: str) -> Iterator[pa.RecordBatch]:
    description = json.loads(content)
    names = {i: name for name, i in description["model"]["vocab"].items()} | {t["id"]: t["content"] for t in description["added_tokens"]}
    tokens = pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())
    for batch in batches:
        ids = batch.column("ids")
        texts = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values)), " ")
        yield batch.append_column("text", texts)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (doc_id and ids) with the text that the ids stand for: their tokens, one space between them.

    This is what the tokenizers library returns for a vocabulary that names no decoder.
    """
    if json.loads(tokenizer).get("decoder"):
        raise ValueError("the tokenizer names a decoder of its own")
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: _decoded(batches, tokenizer), "doc_id long, ids array<int>, text string")
