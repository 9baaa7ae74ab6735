"""From raw documents to token files, in five stages.

Each stage takes (spark, docs, folder), works on all documents its
predecessor kept and returns the documents that go on; the last returns the
index of the token files it wrote. ``folder`` holds the tables documents,
labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metered.llm import decontamination, mixing, near_duplicates, queries, token_files, toxicity
from metered.llm.tables import shared_path


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``ids``."""
    return docs.join(ids.select(F.col("doc_id").alias("_dropped_id")).distinct(), F.col("doc_id") == F.col("_dropped_id"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not taken for toxic."""
    model = toxicity.fit_toxicity(docs, queries.table(spark, folder, "labels"))
    return _without(docs, toxicity.score_toxicity(docs, model).where(F.col("score") >= queries.TOXIC_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    return _without(docs, near_duplicates.near_duplicates(docs).where("NOT kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, decontamination.benchmark_passages(docs, queries.table(spark, folder, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place, length and checksum of every document in the token files."""
    path = shared_path(spark, "tokens")
    token_files.write_tokens(docs, path, queries.tokenizer_content())
    return queries.token_listing(spark, path)


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_passages", drop_benchmark_passages),
    ("mix_sources", mix),
    ("write_token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each returns."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = shared_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
