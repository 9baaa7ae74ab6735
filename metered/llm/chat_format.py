"""Conversations as training text with a loss mask, and back.

A conversation is one string. Adjacent turns of one role share a header::

    <turn user>first text<and>second text</turn>
    <turn assistant>answer</turn>

``&``, ``<`` and ``>`` inside roles and texts are written as ``&amp;``,
``&lt;`` and ``&gt;``, so no text can forge a mark and every text can be
read back. The loss mask is a list of code point spans of the formatted
string: the assistant's texts and nothing else. All steps are Spark
expressions on arrays; a conversation's turns meet in one row, since its
formatted text is one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, AND, CLOSE = "<turn ", "<and>", "</turn>\n"
TRAINED_ROLE = "assistant"
BLOCK = 256  # numbers summed at once
CUT = 4096  # characters; a position in a text is found by counting from its start, so long texts are cut first


def escaped(text: Column) -> Column:
    """Text without any ``<`` or ``>``; :func:`unescaped` restores it."""
    for mark, name in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(mark), F.lit(name))
    return text


def unescaped(text: Column) -> Column:
    for mark, name in ((">", "&gt;"), ("<", "&lt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(name), F.lit(mark))
    return text


def _running_total(numbers: Column) -> Column:
    """0, then the sums of the first numbers. Every step copies the array, so long ones are summed in blocks."""
    return F.aggregate(numbers, F.array(F.lit(0)), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))


def format_chats(turns: DataFrame) -> DataFrame:
    """One formatted text and loss mask per conversation.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    Turns are ordered by turn (null first), ties by role, then text; repeated
    rows stay repeated. Null roles and texts count as empty, a null conv_id
    is a conversation of its own. Returns conv_id, formatted and loss_spans
    (start and exclusive end, in code points).
    """
    row = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                   F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    role = lambda i: F.get("turns", i)["role"]
    starts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (role(i) != role(i - 1)))
    run_texts = lambda start, k: F.slice(
        "turns", start + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - start)
    runs = F.transform("starts", lambda start, k: F.struct(
        role(start).alias("role"), F.transform(run_texts(start, k), lambda t: escaped(t["text"])).alias("texts")))
    header = lambda run: F.concat(F.lit(OPEN), escaped(run["role"]), F.lit(">"))
    # Pieces alternate between marks and texts, so their lengths place every text.
    pieces = F.flatten(F.transform("runs", lambda run: F.flatten(F.transform(run["texts"], lambda text, i: F.array(
        F.struct(F.when(i == 0, header(run)).otherwise(F.lit(AND)).alias("piece"), F.lit(False).alias("loss")),
        F.struct(text.alias("piece"), (run["role"] == TRAINED_ROLE).alias("loss")),
        F.struct(F.when(i == F.size(run["texts"]) - 1, F.lit(CLOSE)).otherwise(F.lit("")).alias("piece"),
                 F.lit(False).alias("loss")))))))
    lengths = F.transform("pieces", lambda p: F.length(p["piece"]))
    block = lambda i: F.call_function("div", i, F.lit(BLOCK)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), block(F.size("pieces") - 1)), lambda b: _running_total(F.slice("lengths", b * BLOCK + 1, BLOCK)))
    start = lambda i: F.get(F.get("blocks", block(i)), i % BLOCK) + F.get("before", block(i))
    spans = F.transform("pieces", lambda p, i: F.when(p["loss"], F.struct(start(i).alias("start"), (start(i) + F.length(p["piece"])).alias("end"))))
    return (chats.withColumn("starts", starts).withColumn("runs", runs).withColumn("pieces", pieces).withColumn("lengths", lengths)
            .withColumn("blocks", blocks).withColumn("before", _running_total(F.transform("blocks", lambda b: F.element_at(b, -1))))
            .select("conv_id", F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("formatted"),
                    F.filter(spans, lambda s: s.isNotNull()).alias("loss_spans")))


def read_chats(chats: DataFrame) -> DataFrame:
    """Adds turns (role, text) and loss_text, read back from the formatted text."""
    runs = F.filter(F.split("formatted", CLOSE), lambda run: run != "")
    head = lambda run: F.substring_index(run, ">", 1)
    role = lambda run: unescaped(F.substring(head(run), len(OPEN) + 1, 2**31 - 1))
    texts = lambda run: F.split(F.substr(run, F.length(head(run)) + 2), AND, -1)
    turns = F.flatten(F.transform(runs, lambda run: F.transform(texts(run), lambda text: F.struct(
        role(run).alias("role"), unescaped(text).alias("text")))))
    cut = lambda at: F.call_function("div", at, F.lit(CUT)).cast("int")
    around = lambda cuts, s: F.array_join(F.slice(cuts, cut(s["start"]) + 1, cut(s["end"]) - cut(s["start"]) + 1), "")
    masked = lambda cuts: F.array_join(F.transform(
        "loss_spans", lambda s: unescaped(F.substr(around(cuts, s), s["start"] % CUT + 1, s["end"] - s["start"]))), "")
    # As the only element of an array, the cut text is made once and not for every span.
    cuts = F.array(F.regexp_extract_all("formatted", F.lit(f"(?s).{{1,{CUT}}}"), F.lit(0)))
    return chats.withColumn("turns", turns).withColumn("loss_text", F.get(F.transform(cuts, masked), 0))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and report what their formatted text holds.

    Returns conv_id, n_turns, turns_sha256 (over role, line feed, text, line
    feed of every turn), loss_chars and loss_sha256 (the text under the loss
    mask) and formatted_chars.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_chats(format_chats(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
