"""Exchange of packed arrays between blocks of documents and hash ranges.

Statistics over every word or passage of a corpus need each key's values
from all documents in one place, and the answer back where it was asked.
One row per key and document would be costly, so documents are worked on in
blocks: a block sends its distinct keys as one array per hash range, a range
answers with one array per block.
"""

from __future__ import annotations

import numpy as np
from pyspark import TaskContext

ENTRIES_PER_RANGE = 2_000_000
MIN_RANGES = 16


def block_ids():
    """Ids for the blocks a task makes, unique within a job and equal on retries."""
    start = TaskContext.get().partitionId() << 24
    while True:
        yield start
        start += 1


def range_bits(entries: int) -> int:
    """Bits of a key that name its range, so that ranges stay near a fixed size."""
    return max(MIN_RANGES, -(-entries // ENTRIES_PER_RANGE) - 1).bit_length() if entries > MIN_RANGES * ENTRIES_PER_RANGE \
        else (MIN_RANGES - 1).bit_length()


def cuts(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where sorted 64-bit keys change from one range to the next."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
