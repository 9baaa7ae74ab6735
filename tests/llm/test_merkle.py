"""The hash tree manifest against a tree built in plain Python. All texts are made up."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from metered.llm import merkle

COLUMNS = ["doc_id", "source", "text"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_tree(hashes):
    """The root, and for every leaf the hashes before and after it on each level."""
    paths, places = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for i, path in enumerate(paths):
            first = places[i] // 3 * 3
            run, own = hashes[first:first + 3], places[i] - first
            path.append(("".join(run[:own]), "".join(run[own + 1:])))
            places[i] //= 3
        hashes = [digest(*hashes[i:i + 3]) for i in range(0, len(hashes), 3)]
    return hashes[0], paths


def plain_manifest(rows):
    """doc_id -> (leaf, subroot, root, path)"""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r))) for s in sources}
    trees = {s: plain_tree([plain_leaf(r) for r in groups[s]]) for s in sources}
    root, tops = plain_tree([trees[s][0] for s in sources])
    return sorted((plain_leaf(r), trees[s][0], root, tuple(path + top)) for s, top in zip(sources, tops) for r, path in zip(groups[s], trees[s][1]))


def found_manifest(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("root_of", F.lit("clash"))
    leaves = documents.select("doc_id", "source", "root_of", merkle.leaf([F.col(c) for c in COLUMNS]).alias("hash"))
    return merkle.manifest(leaves, "source", ["doc_id"])


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_every_path_leads_to_the_root(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rng = random.Random(levels)
    # One source with most rows, small ones of every size, a null source, an empty one and one that isn't ASCII.
    rows = [(i, s, rng.choice([None, "", "a\nb", "Zoë " * 50]))
            for i, s in enumerate(rng.sample(["hot"] * 120 + ["two"] * 2 + ["three"] * 3 + ["four"] * 4 + ["ten"] * 10 + [None, "", "é", "z"], 143))]
    rows += [rows[5], (None, "hot", "no id"), (None, None, None)]
    found = found_manifest(spark, rows).withColumn("again", merkle.folded(F.col("hash"), F.col("path"))).collect()
    assert sorted((r["hash"], r["subroot"], r["root"], tuple(tuple(s) for s in r["path"])) for r in found) == plain_manifest(rows)
    assert all(r["again"] == r["root"] and r["root_of"] == "clash" for r in found)


def test_a_changed_value_leads_to_another_root(spark):
    found = found_manifest(spark, [(i, "s", f"text {i}") for i in range(9)])
    changed = found.select((merkle.folded(merkle.leaf([F.col("doc_id"), F.col("source"), F.lit("other")]), F.col("path")) == F.col("root")).alias("same"))
    assert {r["same"] for r in changed.collect()} == {False}


def test_an_empty_table_has_no_leaves_and_a_lone_row_is_its_root(spark):
    assert found_manifest(spark, []).collect() == []
    row = found_manifest(spark, [(7, None, None)]).first()
    assert row["hash"] == row["subroot"] == row["root"] == plain_leaf((7, None, None)) and row["path"] == []


def test_fields_cannot_run_into_each_other(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("abc", None), ("abc", "")], "x string, y string")
    assert rows.select(merkle.leaf([F.col("x"), F.col("y")])).distinct().count() == 4
