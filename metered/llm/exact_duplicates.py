"""Exact duplicates by progressive refinement.

Documents are grouped by the length of their normalised text, then by a
hash of its beginning, then by a hash of all of it. Each step looks only at
groups that still hold two or more documents, so the full hash is computed
for these alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metered.llm.tables import stored
from metered.operators.joins import broadcast_if_small

PREFIX_CHARACTERS = 256


def normalised(text: Column) -> Column:
    """Every run of white space as one space; null as empty text."""
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), runs, " ")


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """Documents that share their normalised text with another one.

    ``documents`` needs doc_id (unique) and text; other columns are ignored.
    Returns doc_id, keep_id (the group's smallest doc_id) and group_size for
    members of groups of two or more; documents without a twin, and rows
    with a null doc_id, are not returned. Null and empty texts are equal.
    """
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", normalised(F.col("text")).alias("body"))
    beginnings = stored(texts.select("doc_id", F.length("body").alias("length"),
                                     F.xxhash64(F.substring("body", 1, PREFIX_CHARACTERS)).alias("beginning")), "beginnings")
    lengths = beginnings.groupBy("length").count().where("count > 1").select("length")
    same_length = beginnings.join(lengths, "length", "left_semi")
    shared = same_length.groupBy("length", "beginning").count().where("count > 1").drop("count")
    survivors = stored(same_length.join(shared, ["length", "beginning"], "left_semi").select("doc_id"), "survivors")

    hashes = stored(texts.join(broadcast_if_small(survivors), "doc_id", "left_semi")
                    .select("doc_id", F.sha2("body", 256).alias("whole")), "hashes")
    groups = (hashes.groupBy("whole").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1"))
    return hashes.join(groups, "whole").select("doc_id", "keep_id", "group_size")


def without_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row, that of the smallest doc_id, per distinct text."""
    dropped = duplicate_groups(documents).where("doc_id <> keep_id").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti")
