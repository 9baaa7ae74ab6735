"""Words and shingles of whole text batches as 64-bit hashes.

Texts stay in Arrow's flat UTF-8 buffer. A word is hashed from prefix sums
of a polynomial over its bytes, so a batch costs a few array operations
however many words it holds. The buffer is worked through in segments cut
between words, which bounds memory for texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 16
SLICE_BYTES = 4 << 20

WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Anything but ASCII letters and bytes of longer characters.
NON_LETTERS = np.ones(256, dtype=bool)
NON_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers."""
    start = (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(start))


BYTE_VALUES = random_words(256, seed=1)
BASE = 0x9E3779B97F4A7C15 | 1
_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            values = np.full(n, base, dtype=np.uint64)
            values[0] = 1
            _powers[name] = np.cumprod(values, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column as its UTF-8 bytes and row offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text each."""
    _, offsets = flat_text(batch.column(batch.schema.get_field_index(text)))
    at, n = 0, batch.num_rows
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITESPACE,
                first_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, in order, and each row's offsets into them.

    A word is a longest run of bytes outside ``separators`` within one row;
    A-Z are lower-cased. With ``first_bytes``, only a word's beginning counts.
    """
    words, _, rows = word_and_ending_hashes(data, offsets, 0, separators, first_bytes)
    return words, rows


def word_and_ending_hashes(data: np.ndarray, offsets: np.ndarray, ending: int, separators: np.ndarray = WHITESPACE,
                           first_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`word_hashes`, with a hash of each word's last ``ending`` bytes in between."""
    hashes, endings, starts, at, n = [], [], [], 0, len(data)
    values = BYTE_VALUES[LOWER]
    while at < n:
        end, size = min(n, at + SEGMENT_BYTES), SEGMENT_BYTES
        while end < n:
            gaps = np.flatnonzero(separators[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
                break
            size *= 2
            end = min(n, at + size)
        part = data[at:end]
        inside = ~separators[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        rows = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
        first[rows] = inside[rows]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        before = rows[rows > 0] - 1
        last[before] = inside[before]
        begin, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        if first_bytes:
            stop = np.minimum(stop, begin + first_bytes)
        up, down = powers(len(part))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(values[part] * up, out=sums[1:])
        hashes.append(mix((sums[stop] - sums[begin]) * down[begin] + (stop - begin).astype(np.uint64)))
        if ending:
            begin_ending = np.maximum(begin, stop - ending)
            endings.append(mix((sums[stop] - sums[begin_ending]) * down[begin_ending]))
        starts.append(begin + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return (np.concatenate(hashes), np.concatenate(endings) if ending else np.zeros(0, np.uint64),
            np.searchsorted(np.concatenate(starts), offsets))


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, and each row's offsets into them.

    A row with fewer words has its whole sequence as its one shingle; a row
    without words has none.
    """
    factors = random_words(size, seed=2) | np.uint64(1)
    counts = np.diff(rows)
    many = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_rows = np.concatenate([[0], np.cumsum(many)])
    at = np.repeat(rows[:-1] - out_rows[:-1], many) + np.arange(out_rows[-1])
    end = np.repeat(rows[1:], many)
    sums = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        within = at + k < end
        if not within.all():
            sums[~within] += factors[k] ^ np.uint64(0x5851F42D4C957F2D)
            sums[within] += words[at[within] + k] * factors[k]
        else:
            sums += words[at + k] * factors[k]
    return mix(sums), out_rows


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of equal ``key`` from batches that arrive sorted by it."""
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and keys[a] != held_key:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            held_key = keys[a]
    if held:
        yield pa.Table.from_batches(held)
