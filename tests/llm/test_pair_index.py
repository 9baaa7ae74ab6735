"""Byte-pair encoding against the tokenizers library. All texts are made up."""

from __future__ import annotations

import json
import random

import pytest
from tokenizers import Tokenizer

from metered.llm import pair_index
from metered.llm.queries import WORD_TOKENIZER_FILE, tokenizer_content

# Letters whose case, composition or class is special, white space of all kinds and parts of special tokens.
ODD_LETTERS = "aabbeth inÉé́ß'̈ΣσςİıKÅÅ‍ \t\r\n\x0b\x85　0١½_-.,🙂漢ᅡᄀ<|>"


@pytest.fixture(scope="module")
def content():
    return tokenizer_content(name=WORD_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    fixed = [None, "", " \n ", "<|endoftext|>", "a<|startoftext|>B <|endoftext|><|endoftext|>", "<|endof", "don't I'LL '’s", "ΑΣ ΣΑΣ",
             "x" * 3000, "aaaaaaa" * 300, "The quick brown fox. " * 400]
    return fixed + ["".join(rng.choice(ODD_LETTERS) for _ in range(rng.randrange(1, 80))) for _ in range(1500)]


def test_ids_and_texts_are_those_of_the_library(spark, content, texts):
    library = Tokenizer.from_str(content)
    documents = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(5)
    found = pair_index.decode(pair_index.encode(documents, content), content).collect()
    assert len(found) == len(texts)
    for row in found:
        expected = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == expected
        assert row["text"] == library.decode(expected, skip_special_tokens=False)


def test_words_are_encoded_alike_in_small_groups_and_after_forgetting(content, texts, monkeypatch):
    kept = [t or "" for t in texts]
    whole = pair_index.CorpusEncoder(content).encode(kept)
    monkeypatch.setattr(pair_index, "SYMBOLS", 10)
    monkeypatch.setattr(pair_index, "CACHED_CHARACTERS", 100)
    encoder = pair_index.CorpusEncoder(content)
    parts = [encoder.encode(kept[i:i + 100]) for i in range(0, len(kept), 100)]
    assert [i for ids, _ in parts for i in ids] == list(whole[0])


def test_repeated_rows_null_ids_and_an_empty_table(spark, content):
    schema = "doc_id long, text string"
    twice = pair_index.encode(spark.createDataFrame([(1, "red ant"), (1, "red ant"), (None, "red ant")], schema), content).collect()
    assert len(twice) == 3 and len({tuple(r["ids"]) for r in twice}) == 1
    assert pair_index.encode(spark.createDataFrame([], schema), content).collect() == []


def test_merges_out_of_order_are_refused(content):
    description = json.loads(content)
    description["model"]["merges"].reverse()
    with pytest.raises(ValueError):
        pair_index.PairVocabulary(json.dumps(description))
