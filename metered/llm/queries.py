"""Text jobs over a folder of tables, each as (spark, folder) -> DataFrame.

The folder holds ``documents`` (doc_id, text, source), ``labels`` (doc_id,
toxic) and ``benchmark`` (item_id, text) as Parquet.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metered.llm import (decontamination, exact_duplicates, hard_negatives, language_model, merkle, mixing, near_duplicates,
                         pair_index, repeated_passages, secret_scan, token_files, toxicity)
from metered.llm.tables import shared_path

TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
TOXIC_FROM = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(divisor: int) -> Column:
    """A fixed split of documents by their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def tokenizer_content(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A vocabulary file in ``folder``, by default the byte-level one in the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), percent=85)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learnt from four fifths of them."""
    documents = table(spark, folder, "documents").select("doc_id", "text", (id_remainder(5) != 1).alias("train"))
    return language_model.score_texts(documents).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    documents = table(spark, folder, "documents")
    model = toxicity.fit_toxicity(documents, table(spark, folder, "labels").where(id_remainder(4) != 2))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", (id_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that earlier ones hold."""
    return repeated_passages.passage_digests(table(spark, folder, "documents"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and list what the files hold."""
    path = shared_path(spark, "tokens")
    token_files.write_tokens(table(spark, folder, "documents"), path, tokenizer_content())
    return token_listing(spark, path)


def token_listing(spark: SparkSession, path: str) -> DataFrame:
    """Place, length and checksum of every document in a set of token files."""
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every text, with the text's hash."""
    documents = table(spark, folder, "documents")
    hashes = documents.select("doc_id", F.sha2(exact_duplicates.normalised(F.col("text")), 256).alias("text_sha256"))
    keep = F.coalesce("keep_id", "doc_id")
    return (hashes.join(exact_duplicates.duplicate_groups(documents), "doc_id", "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.col("doc_id") == keep).alias("kept"), "text_sha256"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, with how much of each."""
    return decontamination.benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, plain or under encodings."""
    return secret_scan.secret_digests(table(spark, folder, "documents"))


def verified_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a hash tree of all, checked against a copy in which half of the texts lost their line breaks."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = [F.regexp_replace(c, "\n", "") if c == "text" else F.col(c) for c in columns]
    leaves = table(spark, folder, "documents").select(
        "doc_id", "source", merkle.leaf([F.col(c) for c in columns]).alias("hash"),
        F.when(id_remainder(2) == 0, merkle.leaf(altered)).alias("altered"))
    found = merkle.manifest(leaves, "source", ["doc_id"])
    checked = found.withColumn("folded_root", merkle.folded(F.coalesce("altered", "hash"), F.col("path")))
    return checked.select("doc_id", F.col("hash").alias("leaf"), "subroot", "root", merkle.digest(merkle.siblings(F.col("path"))).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every text as token ids and back, as digests."""
    tokenizer = tokenizer_content(name=WORD_TOKENIZER_FILE)
    decoded = pair_index.decode(pair_index.encode(table(spark, folder, "documents"), tokenizer), tokenizer)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector, with a seventh of the labels moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, folder, "embeddings").select("vec_id", moved.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)
