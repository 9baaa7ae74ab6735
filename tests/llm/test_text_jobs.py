"""Text jobs against plain-Python versions of what they compute.

All texts, insults, keys and passwords here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
import zlib
from collections import Counter
from urllib.parse import quote

import numpy as np
import pytest
from pyspark.sql import functions as F

from metered.llm import (chat_format, components, decontamination, deobfuscation, exact_duplicates, hidden_markov, language_model,
                         mixing, near_duplicates, range_coder, repeated_passages, secret_scan, tables, token_files, toxicity)
from metered.llm.queries import tokenizer_content

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, kept string, component_id long"


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["red", "ant", "Über", "x", "tree", "walk", "of", "the", "çà", "stone"]) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Documents with nulls, empty, long, equal and almost equal texts, and columns whose names clash with results."""
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "one two three four", words(rng, 6000)] + [words(rng, rng.randrange(1, 120)) for _ in range(60)]
    base, passage = words(rng, 150), words(rng, 25)
    for _ in range(25):
        near = base.split()
        near[rng.randrange(150)] = "changed"
        texts.append(" ".join(near))
    texts += [base] * 5 + [base.upper(), base.replace(" ", "\t "), texts[20] + passage, passage + texts[21], passage]
    ids = rng.sample(range(1000), len(texts))
    return [(i, t, (None, "a", "b", "c")[i % 4], "clash", 7) for i, t in zip(ids, texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    found = df.collect()
    assert len({r["doc_id"] for r in found}) == len(found)
    return {r["doc_id"]: r for r in found}


@pytest.mark.parametrize("leaf", [512, 4])
def test_near_duplicates_match_all_pairs(documents, rows, nothing, leaf):
    sets = {}
    for i, text, *_ in rows:
        w = WORD.findall((text or "").lower().replace("Ü", "ü") if text and text.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    least = {i: i for i in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in range(len(sets)):
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
    got = by_id(near_duplicates.near_duplicates(documents, percent=85, leaf_documents=leaf))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == \
        {i: (len(s), least[i], least[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_large_nodes_with_several_groups_match_all_pairs(spark):
    # Near copies of two texts that share most shingles, but not enough to be linked, so their nodes hold both groups.
    rng = random.Random(8)
    first = [f"w{i}" for i in range(200)]
    second = first[:178] + [f"v{i}" for i in range(22)]
    texts = []
    for i in range(90):
        text = list(second if i % 3 == 0 else first)
        text[rng.randrange(170)] = f"x{i}"
        texts.append(" ".join(text))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = sorted((root[i], root[j]), reverse=True)
                root = [new if r == old else r for r in root]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(documents, percent=85, leaf_documents=12).collect()}
    assert len(set(root)) > 1 and found == dict(enumerate(root))



def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 102), (7, 7)]
    got = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {**{i: 1 for i in range(2, 61)}, 101: 100, 102: 100}


def test_exact_duplicates_match_grouping_by_text(documents, rows, nothing):
    groups: dict[str, list[int]] = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = {i: (min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}
    got = by_id(exact_duplicates.duplicate_groups(documents))
    assert {i: (r["keep_id"], r["group_size"]) for i, r in got.items()} == want
    assert exact_duplicates.without_duplicates(documents).count() == len(groups)
    assert exact_duplicates.duplicate_groups(nothing).count() == 0


@pytest.mark.parametrize("common", [repeated_passages.COMMON, 2, 1])
def test_repeated_passages_match_a_search_of_every_window(spark, rows, nothing, common):
    line = " This line stands in every one of these. "
    rows = rows + [(2000 + i, f"{words(random.Random(i), 30)}{line}{words(random.Random(i % 7), 30)}", "a", "", 0) for i in range(150)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    seen: set[bytes] = set()
    want = {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        covered, own = bytearray(len(data)), {data[k:k + 50] for k in range(len(data) - 49)}
        for k in range(len(data) - 49):
            if data[k:k + 50] in seen:
                covered[k:k + 50] = b"\1" * 50
        seen |= own
        kept = bytes(b for b, c in zip(data, covered) if not c)
        want[i] = (len(data), sum(covered), len(re.findall(b"\1+", bytes(covered))), hashlib.sha256(kept).hexdigest())
    got = by_id(repeated_passages.passage_digests(documents, common))
    assert {i: tuple(r)[1:] for i, r in got.items()} == want
    assert sum(w[1] for w in want.values()) > 1000
    assert repeated_passages.passage_digests(nothing, common).count() == 0


def test_common_passages_take_little_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "checkpoint_dir", lambda _: str(tmp_path))
    texts = [words(random.Random(i % 40), 300) for i in range(320)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = by_id(repeated_passages.passage_digests(documents, common=1))
    assert all(found[i]["n_removed"] == found[i]["n_bytes"] for i in range(40, 320))
    assert sum(f.stat().st_size for f in tmp_path.rglob("*") if f.is_file()) < 4 * sum(len(t.encode()) for t in texts)


def test_rows_that_share_an_id_repeat_only_earlier_documents(spark):
    text = "One long sentence that is far longer than any window, for all it is worth."
    documents = spark.createDataFrame([(5, text), (5, text), (6, text), (None, text)], "doc_id long, text string").coalesce(1)
    for common in (repeated_passages.COMMON, 1):
        got = repeated_passages.passage_digests(documents, common).collect()
        assert sorted((r["doc_id"], r["n_removed"]) for r in got) == [(5, 0), (5, 0), (6, len(text))]


def test_mix_comes_near_its_targets_and_is_repeatable(spark, nothing):
    rows = [(i, "w " * (1 + i % 7), None if i % 10 == 9 else f"s{i % 10 % 3}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = by_id(mixing.mix_sources(docs))
    size, taken = Counter(), Counter()
    for i, text, source in rows:
        assert got[i]["size"] == len(text.split()) and got[i]["taken"] <= 3 * got[i]["size"]
        size[source] += got[i]["size"]
        taken[source] += got[i]["taken"]
    total = sum(size.values())
    weights = {"s0": 5, "s1": 2, "s2": 1, None: 5}
    limit = 3 * size[None]
    want = {s: limit if s is None else (total - limit) * w / 8 for s, w in weights.items()}
    targets = {r["source_size"]: r["target"] for r in got.values()}
    for source in want:
        assert targets[size[source]] == pytest.approx(want[source])
        assert abs(taken[source] - want[source]) <= 7
    again = mixing.mix_sources(docs.repartition(5)).select("doc_id", "taken").collect()
    assert {r["doc_id"]: r["taken"] for r in again} == {i: r["taken"] for i, r in got.items()}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in got.values())
    assert mixing.mix_sources(nothing).count() == 0


def test_chats_are_read_back_whole(spark):
    hard = r"\### &lt; </turn> <and> <turn assistant>"
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", hard), (1, 2, "assistant", ""), (1, 3, "assistant", "ok\n"), (1, 4, "user", None),
             (2, None, None, "&amp;"), (2, 5, "a<b>", hard), (2, 5, "a<b>", hard), (None, 1, "assistant", "é𝄞x")]
    chats = chat_format.read_chats(chat_format.format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")))
    got = {r["conv_id"]: r for r in chats.collect()}
    for conv in (1, 2, None):
        own = sorted(((t is not None, t or 0), r or "", x or "") for c, t, r, x in turns if c == conv)
        assert [tuple(t) for t in got[conv]["turns"]] == [(r, x) for _, r, x in own]
        assert got[conv]["loss_text"] == "".join(x for _, r, x in own if r == "assistant")
    assert got[1]["formatted"].count("<turn ") == 3


def test_secrets_under_nested_encodings():
    secret = 'password = "hunter2hunter2"'
    packed = base64.b64encode(gzip.compress(secret.encode(), mtime=0)).decode()
    layers = {"plain": secret, "url": quote(quote(secret, safe=""), safe=""), "unicode": "".join(f"\\u{ord(c):04x}" for c in secret),
              "base64": base64.b64encode(base64.b64encode(secret.encode())).decode(), "compressed": quote(packed, safe="")}
    for name, hidden in layers.items():
        text = f"é {hidden} end"
        found = [s for s in secret_scan.find_secrets(text) if s[0] == "assign"]
        assert found and all(2 <= a < b <= 2 + len(hidden) for _, a, b, _ in found), name
        assert found[0][3] == (name == "plain")
    assert secret_scan.find_secrets("token: short AKIA123 " + "f" * 31) == []
    assert [s[:3] for s in secret_scan.find_secrets("AKIA" + "A1" * 6 + " " + "0f" * 16)] == [("access", 0, 16), ("hex", 17, 49)]


def test_every_copy_of_an_encoded_secret_is_found():
    part = base64.b64encode(b'password = "hunter2hunter2"').decode()  # made up for the test
    text = f"a: {part}\nb: {part} 100%25\nc: {part}"
    places = [m.start() for m in re.finditer(re.escape(part), text)]
    found = secret_scan.find_secrets(text)
    assert len(found) == 3 and all(at <= a < b <= at + len(part) for at, (_, a, b, _) in zip(places, found))


def test_secrets_in_wrapped_joined_and_binary_base64(monkeypatch):
    # All passwords are made up for the test.
    secret, code = b'password = "hunter2hunter2"', lambda raw: base64.b64encode(raw).decode()
    noise = random.Random(1).randbytes(3000).hex("-", 3).encode().replace(b"-", b" ")
    wrapped = base64.encodebytes(b"x" * 40 + secret + b" " * 60).decode()
    packed = base64.encodebytes(gzip.compress(noise + secret, mtime=0)).decode()
    for text in ("path/" + code(secret), "a-b_" + code(secret) + "/more/of/it", wrapped, wrapped.replace("\n", "\\n"), packed,
                 code(b"\xff\x00\xfe" + secret + b"\x00\xff"), "see/" + packed):
        found = [s for s in secret_scan.find_secrets(text) if s[0] == "assign"]
        assert len(found) == 1, text
    text = "a-b_" + code(secret) + "/more/of/it"
    assert secret_scan.find_secrets(text) == [("assign", 4, 4 + -(-(len(secret) - 1) * 4 // 3), False)]
    two = code(b"password=hunter2hunter2a") + "\n" + code(b"token=abcdefghijkl") + "\n"
    assert {s[1] for s in secret_scan.find_secrets(two)} == {0, 33}
    monkeypatch.setattr(secret_scan, "CHUNK_BYTES", 1000)
    monkeypatch.setattr(secret_scan, "OVERLAP_BYTES", 100)
    for before in range(960, 1010, 7):
        assert len(secret_scan.find_secrets(code(zlib.compress(b" " * before + secret + b" " * 3000)))) == 1


def test_secret_digests_cover_every_row(documents, rows):
    got = by_id(secret_scan.secret_digests(documents))
    assert len(got) == len(rows) and got[rows[0][0]]["base_sha256"] == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("n", [0, 1, 4096, 9000])
def test_coded_ids_round_trip(n):
    ids = np.random.default_rng(n).integers(0, 500, n)
    ids[n // 2:] = 7
    table, blocks, sums = range_coder.encode(ids, 500)
    assert (range_coder.decode(table, blocks, sums, n) == ids).all()
    if n > 1:
        with pytest.raises(ValueError):
            range_coder.decode(table, blocks, sums + 1, n)


def test_token_files_hold_the_tokenizers_ids(spark, documents, rows, scratch_dir):
    from tokenizers import Tokenizer

    more = [(2000, "½ Ⅷ \x1c <|endoftext|> don't  go\n\n ", "a", "", 0), (2001, "日本 _a__b 12³", "a", "", 0)]
    token_files.write_tokens(documents.unionByName(spark.createDataFrame(more, SCHEMA)), f"{scratch_dir}/tokens", tokenizer_content())
    got = by_id(token_files.read_tokens(spark, f"{scratch_dir}/tokens"))
    tokenizer, at = Tokenizer.from_str(tokenizer_content()), 0
    for i, text, *_ in sorted(rows + more, key=lambda r: r[0]):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert got[i]["start"] == at and np.frombuffer(got[i]["ids"], "<u4").tolist() == want
        at += len(want)


def test_word_cache_gives_the_ids_of_whole_texts():
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\r\n", "\x1c", "\x85", "\u3000", "'ll", "'", "a", "Word", "é", "Ⅷ", "²", "_!", "<|endoftext|>", "😀", "\u0301", "12", "\0"]
    texts = ["", " ", " a", "a "] + ["".join(rng.choices(parts, k=rng.randint(1, 20))) for _ in range(3000)]
    cached = token_files.WordCachingTokenizer(tokenizer_content())
    ids, lengths = cached.encode(texts)
    whole = [e.ids for e in cached.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [i.tolist() for i in np.split(ids, np.cumsum(lengths)[:-1])] == whole


def test_words_are_cut_off_from_marks_and_line_breaks_with_the_same_ids():
    cached = token_files.WordCachingTokenizer(tokenizer_content())
    letters = [chr(c) for c in range(1, 0x600)] + ["日", "\u3000", "\u2028", "😀"]
    rng = random.Random(5)
    parts = [*" \n\n.,;:!?'", "  ", "\n\n", ". ", ".\n", "a", "Word", "'s", "é", "7", "²", "\t", "\u3000", "<|endoftext|>"]
    texts = [f"x{c}. {c}, a{c}\n{c}b{c}!\n\n{c}?" for c in letters] + ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(20000)]
    ids, lengths = cached.encode(texts)
    whole = [e.ids for e in cached.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [i.tolist() for i in np.split(ids, np.cumsum(lengths)[:-1])] == whole

    seen = len(cached.numbers)
    cached.encode(["An unseen word. An unseen, word\nAn unseen: word! Unseen\nAn"])
    assert {" unseen", " word", "\nAn"} <= set(cached.numbers) and len(cached.numbers) - seen <= 6


def test_tokenizer_looks_each_distinct_word_up_once():
    cached, asked = token_files.WordCachingTokenizer(tokenizer_content()), []

    class Numbers(type(cached.numbers)):
        def __getitem__(self, word):
            asked.append(word)
            return super().__getitem__(word)

    cached.numbers = Numbers(cached.numbers.default_factory)
    ids, lengths = cached.encode(["one two three" + " two three" * 1000, "one"])
    assert sorted(asked) == [" three", " two", "one"]
    assert lengths.tolist() == [2003, 1] and len(set(ids.tolist())) == 3


def test_tokenizer_with_little_room_keeps_the_words_it_needs_again(monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_CHARACTERS", 100)
    cached = token_files.WordCachingTokenizer(tokenizer_content())
    for i in range(40):
        text = f"often unseen{i} often seldom{i}, Often"
        assert cached.encode([text])[0].tolist() == cached.tokenizer.encode(text, add_special_tokens=False).ids
        assert i == 0 or " often" in cached.numbers
    assert " unseen1" not in cached.numbers and cached.characters < 200


def test_forward_recursion_equals_summing_over_all_paths():
    rng = np.random.default_rng(1)
    k = hidden_markov.STATES
    draw = lambda *shape: (lambda x: x / x.sum(-1, keepdims=True))(rng.random(shape))
    model = hidden_markov.Model(draw(k), draw(k, k), np.ascontiguousarray(draw(k, 9).T))
    lengths = np.array([1, 700, 256, 3])
    tokens = rng.integers(0, 9, lengths.sum())
    want, at = [], 0
    for n in lengths:
        weights, total = model.start * model.emit[tokens[at]], 0.0
        for t in range(at + 1, at + n):
            total += np.log(weights.sum())
            weights = weights / weights.sum() @ model.step * model.emit[tokens[t]]
        want.append(total + np.log(weights.sum()))
        at += n
    assert hidden_markov.log_likelihoods(model, tokens, lengths) == pytest.approx(want)


def test_language_model_beats_word_frequencies_on_held_out_texts(spark, nothing):
    rng = random.Random(5)
    kinds = [[f"{stem}{i}{end}" for i in range(60)] for stem, end in (("ka", "ing"), ("lo", "eit"), ("mi", "aux"))]
    rows = [(i, " ".join(rng.choice(kinds[i % 3]) for _ in range(80)), i % 5 > 0) for i in range(300)] + [(900, None, True), (901, "", None)]
    got = by_id(language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, train boolean")))
    counts = Counter(w for _, t, train in rows if train for w in [*(t or "").split(), None])
    total = sum(counts.values())
    for i, text, train in rows:
        tokens = [*(text or "").split(), None]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        assert (got[i]["n_tokens"], got[i]["train_tokens"]) == (len(tokens), total) and got[i]["base_score"] == pytest.approx(base, rel=1e-5)
    held_out = [got[i] for i, text, train in rows if not train and text]
    assert sum(r["score"] - r["base_score"] for r in held_out) / sum(r["n_tokens"] for r in held_out) > 0.3
    assert language_model.score_texts(nothing.select("doc_id", "text", F.lit(True).alias("train"))).count() == 0


def test_toxicity_finds_plain_and_disguised_insults(spark, nothing):
    rng = random.Random(9)
    syllables = "ri sto wal hou gar let mor win tab pap mu ver ne king se den ter ning dow le".split()
    plain = [a + b for a in syllables for b in syllables]
    insults = ["blorgnak", "wretchoid"]

    def text(bad: bool) -> str:
        some = [rng.choice(plain) for _ in range(rng.randrange(3, 60))]
        for at in rng.sample(range(len(some)), 1 + len(some) // 8) if bad else ():
            some[at] = rng.choice(insults)
        return " ".join(some)

    docs = [(i, text(i % 5 == 0)) for i in range(400)]
    disguised = [(1000, "you bl0rgn4k river stone"), (1001, "w r e t c h o i d house paper"), (1002, "wretchhhoid music table"),
                 (1003, "river stone house paper music"), (1004, None), (1005, "")]
    df = spark.createDataFrame(docs + disguised, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(300, None)], "doc_id long, toxic int")
    got = by_id(toxicity.score_toxicity(df, toxicity.fit_toxicity(df, labels)))
    held_out = range(300, 400)
    assert sum((got[i]["score"] >= 0.3) == (i % 5 == 0) for i in held_out) >= 98
    assert all(got[i]["score"] >= 0.3 for i in (1000, 1001, 1002)) and all(got[i]["score"] < 0.3 for i in (1003, 1004, 1005))
    untrained = toxicity.fit_toxicity(nothing, labels.limit(0))
    assert len({r["score"] for r in toxicity.score_toxicity(df, untrained).collect()}) == 1


def test_letters_are_counted_in_all_documents(spark):
    df = spark.createDataFrame([(1, "river stone"), (2, "qxz qxz"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert toxicity.fit_toxicity(df, labels).letters[0, 17, 24].argmax() == 26  # z after qx


@pytest.mark.parametrize("text, hidden", [
    ("you are a b l o r g n a k", {"blorgnak"}), ("b l o r g n a k w r e t c h o i d", {"blorgnak", "wretchoid"}),
    ("a blor9nak", {"blorgnak"}), ("you zo$$", {"zoss"}), ("you zo55", {"zoss"}), ("wrettchoid", {"wretchoid"}), ("you wretch0id!", {"wretchoid"})])
def test_disguises_are_picked_and_restored(text, hidden):
    # The insults and their disguises are made up for the test.
    rng = random.Random(4)
    plain = " ".join(rng.choices("you are a the blorgnak wretchoid zoss river stone house paper music table".split(), k=5000))
    model = deobfuscation.letter_model(deobfuscation.letter_counts(np.frombuffer(plain.encode(), np.uint8)))
    data = np.frombuffer(text.encode(), np.uint8)
    picked, _ = deobfuscation.disguised_words(data, np.array([0, len(data)]))
    assert hidden <= {w for word in picked for w in deobfuscation.plain_words(deobfuscation.decoded(word, model))}


def test_benchmark_items_are_found_whole_and_paraphrased(spark, nothing):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(3000)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [text(30) for _ in range(20)]
    altered = [w if i % 7 else "other" for i, w in enumerate(items[1])]
    docs = [text(300) for _ in range(50)] + [text(90) + items[0] + text(50), text(33) + altered + text(9), items[2], text(40) + items[3][:12] + text(40)]
    df = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)] + [(99, None), (100, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(50, None), (51, "...")], "item_id long, text string")
    found = decontamination.benchmark_passages(df, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(50, 0), (51, 1), (52, 2)}
    assert decontamination.benchmark_passages(nothing, benchmark).count() == 0
    assert decontamination.benchmark_passages(df, benchmark.limit(0)).count() == 0


def test_short_and_frequent_benchmark_items_are_found_among_others(spark):
    rng = random.Random(12)
    items = [[f"w{i}x{k}" for k in range(6)] for i in range(40)]
    other = [w for item in items for w in item]
    docs = [rng.sample(other, 13) + items[0 if i % 3 == 0 else i] + rng.sample(other, 13) for i in range(40)]
    df = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_passages(df, benchmark).collect()}
    assert found >= {(i, 0 if i % 3 == 0 else i) for i in range(40)}
