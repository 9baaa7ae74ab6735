"""Changing stored folders in steps that a later job can finish.

A job that changes a folder first writes its new files aside, under
``_staged``, and then a list of moves, under ``_moves``. Once that list is
complete the change is decided: a job that stops midway leaves the list
behind, and the next one carries out what is left before it reads. A job that
stops earlier has changed nothing. Replaced files are moved to ``_replaced``
and never removed here, so they can be inspected, or deleted once no reader
needs them. Spark's readers pass over all folders that start with an underscore.

One job at a time may change a folder, and the file system must move a file
or folder in one step, as HDFS and local disks do.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

from metered.sources.warehouse import _file_system, list_subfolders, path_exists

MOVES, CARRIED_OUT, STAGED, REPLACED = "_moves", "_carried_out", "_staged", "_replaced"
MOVE = "place int, source string, target string"


def new_name() -> str:
    return uuid.uuid4().hex


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Files and folders that match ``pattern``, relative to ``folder``."""
    fs, found = _file_system(spark, f"{folder}/{pattern}")
    base = fs.makeQualified(_file_system(spark, folder)[1]).toUri().getPath().rstrip("/") + "/"
    return sorted(s.getPath().toUri().getPath()[len(base):] for s in fs.globStatus(found) or ())


def _rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` unless an earlier try did so."""
    if not path_exists(spark, source) or path_exists(spark, target):
        return
    fs, old = _file_system(spark, source)
    new = _file_system(spark, target)[1]
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"could not move {source} to {target}")


def _carry_out(spark: SparkSession, folder: str, name: str) -> None:
    for move in spark.read.schema(MOVE).json(f"{folder}/{MOVES}/{name}").orderBy("place").toLocalIterator():
        _rename(spark, f"{folder}/{move['source']}", f"{folder}/{move['target']}")
    _rename(spark, f"{folder}/{MOVES}/{name}", f"{folder}/{CARRIED_OUT}/{name}")


def finish_moves(spark: SparkSession, folder: str) -> None:
    """Carry out what an earlier job decided and left undone."""
    for name in list_subfolders(spark, f"{folder}/{MOVES}"):
        if path_exists(spark, f"{folder}/{MOVES}/{name}/_SUCCESS"):
            _carry_out(spark, folder, name)


def replace(spark: SparkSession, folder: str, old: Iterable[str], new: Iterable[tuple[str, str]]) -> None:
    """Move ``old`` files or folders out of the way, then ``new`` ones (source, target) into place.

    All paths are relative to ``folder``. No new source may have the path of an old one.
    """
    name = new_name()
    moves = [(path, f"{REPLACED}/{name}/{path}") for path in old] + list(new)
    rows = [(place, *move) for place, move in enumerate(moves)]
    spark.createDataFrame(rows, MOVE).coalesce(1).write.json(f"{folder}/{MOVES}/{name}")
    _carry_out(spark, folder, name)
