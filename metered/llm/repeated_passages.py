"""Passages that occur in an earlier document, byte for byte.

A byte is repeated if it lies in a string of ``WINDOW`` bytes that also
starts in a document with a smaller id. Comparing every such string would
move several times the size of a corpus. Three steps avoid that:

* every window holds one anchor, the short string in it with the least
  hash. Equal windows have equal anchors, so anchors found in one document
  only rule out most of the text, at four bytes for a dozen positions;
* the bytes around the other anchors are compared by hashes of 80 bits. Where
  an earlier document has the same surroundings, all windows in them are
  repeated, and only the first document that has them goes on;
* the windows in those are compared one by one. The suffixes that start at
  them are sorted by prefix hashes of a polynomial and verified on their bytes.

A line that stands in many documents has other surroundings in nearly each of
them. The windows around such common anchors are spread by their own hashes
instead of the anchor's, so no task holds all places of one line, and a window
costs a dozen bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metered.llm.packed import block_ids, cuts, range_bits
from metered.llm.tables import stored
from metered.llm.text_arrays import BASE, BYTE_VALUES, flat_text, mix, powers, random_words, slices

WINDOW = 50
ANCHOR = 26
OFFSETS = WINDOW - ANCHOR + 1  # places an anchor can take in a window
BEFORE, AFTER = OFFSETS - 1, WINDOW - ANCHOR
AROUND = BEFORE + ANCHOR + AFTER
BLOCK_BYTES = 8 << 20
PIECE = 1 << 16
ROWS_AT_ONCE = 1 << 11
COUNTED_AS_ONE = 32  # places of an anchor in a block
COMMON = 256  # an anchor is common from so many times COUNTED_AS_ONE places
BLOCKS_PER_TASK = 16
PLACES_AT_ONCE = 1 << 15  # common anchors whose windows a block asks about in one message
OTHER_VALUES = random_words(256, seed=3)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any substring follows."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data))[0], out=sums[1:])
    return sums


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all windows within one document.

    Of equal hashes in a window, the first counts. Long texts are worked
    through in overlapping pieces.
    """
    found, hashes = [], []
    room = np.zeros(len(data) + 1, dtype=np.int32)  # whether a window starts here and ends in the same document
    sizes = np.diff(offsets)
    long = sizes >= WINDOW
    np.add.at(room, offsets[:-1][long], 1)
    np.add.at(room, offsets[1:][long] - WINDOW + 1, -1)
    room = np.cumsum(room)[:-1] > 0
    for a in range(0, len(data) - WINDOW + 1, PIECE):
        piece = data[a:a + PIECE + WINDOW - 1]
        sums = prefix_hashes(piece)
        n = len(piece) - ANCHOR + 1
        own = (sums[ANCHOR:] - sums[:n]) * powers(len(piece))[1][:n]
        own ^= own >> np.uint64(32)
        own *= np.uint64(0xD6E8FEB86659FD93)
        # Sliding minimum over OFFSETS values, from minima over powers of two.
        least = (own & ~np.uint64((1 << 21) - 1)) | np.arange(n, dtype=np.uint64)
        width = 1
        while 2 * width <= OFFSETS:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:n - OFFSETS + 1], least[OFFSETS - width:])
        least = least[room[a:a + len(least)]]
        at = (least & np.uint64((1 << 21) - 1)).astype(np.int64)
        at = at[np.append(True, at[1:] != at[:-1])] if len(at) else at  # the minimum only moves forward
        found.append(at + a)
        hashes.append(own[at])
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at, first = np.unique(np.concatenate(found), return_index=True)
    return at, np.concatenate(hashes)[first]


def _room(offsets: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes before and after an anchor its windows can reach within the document."""
    row = np.searchsorted(offsets, at, side="right") - 1
    return np.minimum(at - offsets[row], BEFORE), np.minimum(offsets[row + 1] - at - ANCHOR, AFTER)


def _fitting(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Which of an anchor's windows fit into the document; window k starts k bytes before the anchor."""
    k = np.arange(OFFSETS)
    return (k <= before[:, None]) & (AFTER - k <= after[:, None])


def _surroundings(data: np.ndarray, at: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Bytes around anchors, zero beyond the document."""
    place, around = np.arange(AROUND) - BEFORE, np.zeros((len(at), AROUND), np.uint8)
    for a in range(0, len(at), ROWS_AT_ONCE):
        now = slice(a, a + ROWS_AT_ONCE)
        real = (place >= -before[now, None]) & (place < ANCHOR + after[now, None])
        around[now] = np.where(real, data[np.clip(at[now, None] + place, 0, len(data) - 1)], np.uint8(0))
    return around


def _string_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """80 bits that tell strings of up to ``AROUND`` bytes and their marks apart; starts ascend."""
    high, low = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint16)
    edges = np.searchsorted(starts, np.arange(0, len(data) + PIECE, PIECE))
    for piece, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        if a == b:
            continue
        text = data[piece * PIECE:(piece + 1) * PIECE + AROUND]
        (up, down), start = powers(len(text)), starts[a:b] - piece * PIECE
        for out, values, shift in ((high, BYTE_VALUES, 0), (low, OTHER_VALUES, 48)):
            sums = np.zeros(len(text) + 1, dtype=np.uint64)
            np.cumsum(values[text] * up, out=sums[1:])
            sums = (sums[start + sizes[a:b]] - sums[start]) * down[start]
            out[a:b] = mix(sums + marks[a:b].astype(np.uint64) * np.uint64(BASE)) >> np.uint64(shift)
    return high, low


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    factors = BYTE_VALUES[:rows.shape[1]] | np.uint64(1)
    parts = [(BYTE_VALUES[rows[a:a + ROWS_AT_ONCE]] * factors).sum(1, dtype=np.uint64) for a in range(0, len(rows), ROWS_AT_ONCE)]
    return mix(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def _pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).tobytes())


def _unpack(packed: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(packed)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents in ascending id, compressed, with their number of anchors."""
    names, held, size = block_ids(), [], 0

    def block() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).sort_by("doc_id")
        data, offsets = flat_text(table.column("text"))
        return pa.RecordBatch.from_pydict({
            "block": pa.array([next(names)], pa.int64()), "doc_ids": pa.array([table.column("doc_id").to_pylist()], pa.list_(pa.int64())),
            "sizes": pa.array([np.diff(offsets)], pa.list_(pa.int64())), "data": pa.array([_pack(data)], pa.binary())})

    for batch in batches:
        for part in slices(batch, "text"):
            held.append(part)
            size += len(flat_text(part.column(1))[0])
            if size >= BLOCK_BYTES:
                yield block()
                held, size = [], 0
    if held:
        yield block()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time, since each holds a block of text."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _opened(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(_unpack(row["data"]), np.uint8), np.concatenate([[0], np.cumsum(row["sizes"])]).astype(np.int64)


def _ask_anchors(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Each block's distinct anchors, and which of them it holds in two documents."""
    for row in _rows(batches):
        data, offsets = _opened(row)
        at, hashes = anchors(data, offsets)
        owner = np.searchsorted(offsets, at, side="right")
        order = np.lexsort((owner, hashes))
        hashes, owner = hashes[order], owner[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, np.int64)
        last = np.append(first[1:], len(hashes)) - 1
        # An anchor is sent again for every COUNTED_AS_ONE places, which tells common anchors.
        times = (last - first) // COUNTED_AS_ONE + 1
        shared = np.repeat(owner[first] != owner[last], times)
        keys = np.repeat(hashes[first], times)
        # Anchors shared within the block count as found twice: the top bit of the low half says so.
        short = ((keys << np.uint64(bits)) >> np.uint64(33)).astype(np.uint32) << np.uint32(1) | shared.astype(np.uint32)
        edge = cuts(keys, bits)
        full = [i for i in range(len(edge) - 1) if edge[i] < edge[i + 1]]
        yield pa.RecordBatch.from_pydict({
            "range": pa.array(full, pa.int32()), "block": pa.array([row["block"]] * len(full), pa.int64()),
            "anchors": pa.array([short[edge[i]:edge[i + 1]].tobytes() for i in full], pa.binary())})


def _shared_anchors(group: pa.Table, common: int) -> pa.Table:
    """Per block, those of its anchors that two or more documents hold; the top bit marks common ones."""
    sent = [np.frombuffer(x.as_py(), np.uint32) for x in group.column("anchors")]
    every = np.concatenate(sent)
    keys, ids = np.unique(every >> np.uint32(1), return_inverse=True)
    shared = np.bincount(ids, weights=1 + (every & np.uint32(1))) > 1
    often = np.bincount(ids) >= common
    keys |= often.astype(np.uint32) << np.uint32(31)
    at = np.cumsum([0, *map(len, sent)])
    own = [np.unique(ids[a:b]) for a, b in zip(at[:-1], at[1:])]
    return pa.table({"range": group.column("range"), "block": group.column("block"),
                     "shared": pa.array([keys[i[shared[i]]].tobytes() for i in own], pa.binary())})


class _Strings:
    """Different strings among those that start at ascending places, in the order of their hashes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, marks: np.ndarray):
        high, low = _string_hashes(data, starts, sizes, marks)
        order = np.argsort(high, kind="stable")
        high, low = high[order], low[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        self.first = order[new]  # the first place of each string
        self.which = np.empty(len(order), np.int64)  # the string at each place
        self.which[order] = np.cumsum(new) - 1
        self.high, self.low = high[new], low[new]

    def questions(self, ids: np.ndarray, block: int, piece: int, bits: int) -> pa.RecordBatch:
        """Asks each hash range whether documents before ``ids`` have these strings."""
        edge = cuts(self.high, bits)
        full = [i for i in range(len(edge) - 1) if edge[i] < edge[i + 1]]
        part = lambda values, pack: pa.array([pack(values[edge[i]:edge[i + 1]]) for i in full], pa.binary())
        return _questions(full, block, piece, high=part(self.high, np.ndarray.tobytes), low=part(self.low, np.ndarray.tobytes), ids=part(ids, _pack))


@dataclass
class _Places:
    """A block's anchors that other documents may share, and which surroundings are the same."""

    data: np.ndarray
    offsets: np.ndarray
    ids: np.ndarray  # of the block's documents
    at: np.ndarray
    anchors: np.ndarray  # their hashes
    common: np.ndarray
    before: np.ndarray
    after: np.ndarray
    strings: _Strings  # the surroundings

    def documents(self, at: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.offsets, at, side="right") - 1]


QUESTION = "range int, block long, piece int, high binary, low binary, around binary, fits binary, ids binary"
ANSWER = "range int, block long, piece int, repeated binary"
BY_ANCHOR = -1  # the piece of questions that are spread by anchors


def _questions(ranges: list[int], block: int, piece: int, **columns: pa.Array) -> pa.RecordBatch:
    nothing = pa.nulls(len(ranges), pa.binary())
    return pa.RecordBatch.from_pydict({
        "range": pa.array(ranges, pa.int32()), "block": pa.array([block] * len(ranges), pa.int64()), "piece": pa.array([piece] * len(ranges), pa.int32()),
        **{name: columns.get(name, nothing) for name in ("high", "low", "around", "fits", "ids")}})


def _unpacked(answers: list[dict] | None, piece: int) -> np.ndarray:
    return np.frombuffer(b"".join(_unpack(a["repeated"]) for a in answers or () if a["piece"] == piece), np.uint8)


def _places(row: dict, bits: int) -> _Places:
    data, offsets = _opened(row)
    at, hashes = anchors(data, offsets)
    keys = [np.zeros(0, np.uint64)]
    for answer in row["answers"] or ():
        keys.append(np.frombuffer(answer["shared"], np.uint32).astype(np.uint64) | np.uint64(answer["range"]) << np.uint64(32))
    keys, top = np.concatenate(keys), np.uint64(1 << 31)
    often = (keys & top) > 0
    own = (hashes << np.uint64(bits)) >> np.uint64(33) | (hashes >> np.uint64(64 - bits)) << np.uint64(32)
    found = np.isin(own, keys & ~top)
    at, hashes, common = at[found], hashes[found], np.isin(own[found], keys[often] & ~top)
    before, after = _room(offsets, at)
    return _Places(data, offsets, np.array(row["doc_ids"], dtype=np.int64), at, hashes, common, before, after,
                   _Strings(data, at - before, before + ANCHOR + after, before))


def _ask_surroundings(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Different surroundings of a block's shared anchors, each with its first document there."""
    for row in _rows(batches):
        places = _places(row, bits)
        yield places.strings.questions(places.documents(places.at[places.strings.first]), row["block"], 0, bits)


def _answer_strings(group: pa.Table) -> pa.Table:
    """Which strings a document with a smaller id has, as one byte each, packed."""
    joined = lambda name, kind: np.frombuffer(b"".join(group.column(name).to_pylist()), kind)
    high, low = joined("high", np.uint64), joined("low", np.uint16)
    ids = [np.frombuffer(_unpack(x.as_py()), np.int64) for x in group.column("ids")]
    at, ids = np.cumsum([0, *map(len, ids)]), np.concatenate(ids)
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    new = np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))
    least = np.minimum.reduceat(ids[order], np.flatnonzero(new))
    earlier = np.empty(len(ids), dtype=bool)
    earlier[order] = least[np.cumsum(new) - 1] < ids[order]
    return _answers(group, [earlier[a:b] for a, b in zip(at[:-1], at[1:])])


def _answers(group: pa.Table, repeated: list[np.ndarray]) -> pa.Table:
    return pa.table({**{name: group.column(name) for name in ("range", "block", "piece")}, "repeated": pa.array(map(_pack, repeated), pa.binary())})


def _first_places(places: _Places, row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Which different surroundings an earlier block has, and the first places of the others."""
    earlier = _unpacked(row["surroundings"], 0).astype(bool)
    return earlier, np.sort(places.strings.first[~earlier])


def _windows(places: _Places, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, _Strings]]:
    """Windows around common anchors, a bounded number of anchors at a time: places of the anchors, bytes before them, and the windows."""
    first = first[places.common[first]]
    for a in range(0, len(first), PLACES_AT_ONCE):
        now = first[a:a + PLACES_AT_ONCE]
        which, k = np.nonzero(_fitting(places.before[now], places.after[now]))
        starts = places.at[now][which] - k  # every window has one anchor, so no start comes twice
        order = np.argsort(starts)
        starts, place = starts[order], now[which[order]]
        yield place, k[order], _Strings(places.data, starts, np.full(len(starts), WINDOW), np.zeros(len(starts), np.int64))


def _ask_windows(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The surroundings that no earlier document has as a whole: as bytes, or window by window around common anchors."""
    for row in _rows(batches):
        places = _places(row, bits)
        _, first = _first_places(places, row)
        for piece, (place, _, windows) in enumerate(_windows(places, first)):
            yield windows.questions(places.documents(places.at[place[windows.first]]), row["block"], piece, bits)
        first = _by_anchor(places, first)
        before, after = places.before[first], places.after[first]
        around, fits = _surroundings(places.data, places.at[first], before, after), np.packbits(_fitting(before, after), axis=1)
        edge = cuts(places.anchors[first], bits)
        full = [i for i in range(len(edge) - 1) if edge[i] < edge[i + 1]]
        part = lambda values: pa.array([_pack(values[edge[i]:edge[i + 1]]) for i in full], pa.binary())
        yield _questions(full, row["block"], BY_ANCHOR, around=part(around), fits=part(fits), ids=part(places.documents(places.at[first])))


def _by_anchor(places: _Places, first: np.ndarray) -> np.ndarray:
    first = first[~places.common[first]]
    return first[np.argsort(places.anchors[first], kind="stable")]


def repeated_windows(around: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which windows of which anchor also start in a document with a smaller id.

    For each place of the anchor, the suffixes that start there are sorted
    by the hash of their first ``WINDOW`` bytes, then by document; equal
    neighbours are verified on their bytes.
    """
    out = np.zeros(fits.shape, dtype=bool)
    anchor = _row_hashes(around[:, BEFORE:BEFORE + ANCHOR])
    order = np.argsort(anchor, kind="stable")
    new = np.flatnonzero(np.append(True, anchor[order][1:] != anchor[order][:-1])) if len(order) else order
    at = 0
    while at < len(order):  # pieces that keep equal anchors together
        more = new[np.searchsorted(new, at + ROWS_AT_ONCE):]
        end = int(more[0]) if len(more) else len(order)
        piece = order[at:end]
        out[piece] = _repeated(around[piece], fits[piece], ids[piece])
        at = end
    return out


def _repeated(around: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    out, (up, down) = np.zeros(fits.shape, dtype=bool), powers(AROUND)
    sums = np.zeros((len(around), AROUND + 1), dtype=np.uint64)
    np.cumsum(BYTE_VALUES[around] * up, axis=1, out=sums[:, 1:])
    by_document = np.argsort(ids, kind="stable")
    for k in range(OFFSETS):
        rows, start = by_document[fits[by_document, k]], BEFORE - k
        if not len(rows):
            continue
        key = (sums[rows, start + WINDOW] - sums[rows, start]) * down[start]
        order = np.argsort(key, kind="stable")
        rows, key = rows[order], key[order]
        new = np.append(True, key[1:] != key[:-1])
        head = rows[np.flatnonzero(new)[np.cumsum(new) - 1]]
        later = ids[rows] > ids[head]
        rows, head = rows[later], head[later]
        out[rows, k] = (around[rows, start:start + WINDOW] == around[head, start:start + WINDOW]).all(1)
    return out


def _answer_windows(group: pa.Table) -> pa.Table:
    if group.column("around").null_count:
        return _answer_strings(group)
    unpacked = lambda name, kind: [np.frombuffer(_unpack(x.as_py()), kind) for x in group.column(name)]
    ids = unpacked("ids", np.int64)
    at = np.cumsum([0, *map(len, ids)])
    around = np.concatenate(unpacked("around", np.uint8)).reshape(-1, AROUND)
    fits = np.unpackbits(np.concatenate(unpacked("fits", np.uint8)).reshape(len(around), -1), axis=1, count=OFFSETS).astype(bool)
    found = np.packbits(repeated_windows(around, fits, np.concatenate(ids)), axis=1)
    return _answers(group, [found[a:b] for a, b in zip(at[:-1], at[1:])])


def _covered(places: _Places, row: dict) -> np.ndarray:
    """Which bytes of a block are repeated."""
    cover = np.zeros(len(places.data) + 1, dtype=np.int32)

    def add(starts: np.ndarray, ends: np.ndarray) -> None:
        np.add.at(cover, starts, 1)
        np.add.at(cover, ends, -1)

    at, strings = places.at, places.strings
    earlier, first = _first_places(places, row)
    document = places.documents(at)
    same = strings.first[strings.which]  # the first place in the block with the same surroundings
    whole = earlier[strings.which] | (document > document[same])
    add((at - places.before)[whole], (at + ANCHOR + places.after)[whole])
    # Other places in the first document have the windows of its first one.
    found = np.zeros((len(at), OFFSETS), dtype=bool)
    rows = _by_anchor(places, first)
    found[rows] = np.unpackbits(_unpacked(row["windows"], BY_ANCHOR).reshape(len(rows), -(-OFFSETS // 8)), axis=1, count=OFFSETS)
    for piece, (place, k, windows) in enumerate(_windows(places, first)):
        found[place, k] = _unpacked(row["windows"], piece).astype(bool)[windows.which] | (document[place] > document[place[windows.first]][windows.which])
    which, k = np.nonzero(found[same] & ~whole[:, None])
    add(at[which] - k, at[which] - k + WINDOW)
    return np.cumsum(cover)[:-1] > 0


def _results(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Repeated runs of every document, and the hash of what is left."""
    for row in _rows(batches):
        places = _places(row, bits)
        data, offsets, covered = places.data, places.offsets, _covered(places, row)
        starts, ends, digests = [], [], []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            edge = np.flatnonzero(np.diff(covered[a:b].astype(np.int8), prepend=0, append=0))
            starts.append(edge[::2])
            ends.append(edge[1::2])
            digests.append(sha256(data[a:b][~covered[a:b]].tobytes() if len(edge) else data[a:b].tobytes()).hexdigest())
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_bytes": pa.array(np.diff(offsets)),
            "starts": pa.array(starts, pa.list_(pa.int64())), "ends": pa.array(ends, pa.list_(pa.int64())),
            "kept_sha256": pa.array(digests, pa.string())})


def repeated_passages(documents: DataFrame, common: int = COMMON) -> DataFrame:
    """Runs of bytes that also stand in an earlier document.

    ``documents`` needs doc_id (unique) and text; other columns are ignored.
    Texts are UTF-8 bytes; null counts as empty. Returns one row per document
    with an id: doc_id, n_bytes, starts and ends (of the maximal repeated
    runs, in bytes, end exclusive) and kept_sha256 (of the other bytes). Of
    rows that share an id none counts as earlier than the other. ``common``
    only says around which anchors windows are spread by their own hashes;
    results are the same for every value.
    """
    block = "block long, doc_ids array<long>, sizes array<long>, data binary"
    blocks = stored(documents.where("doc_id IS NOT NULL")
                    .select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
                    .mapInArrow(_blocks, block), "blocks")
    total, tasks = blocks.agg(F.coalesce(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0)),
                              F.ceil(F.count("*") / BLOCKS_PER_TASK)).first()
    if tasks > int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        blocks = blocks.repartition(tasks, "block")
    bits = range_bits(4 * total * 2 // OFFSETS)  # an anchor's surroundings take the room of several keys
    shared = (blocks.mapInArrow(lambda b: _ask_anchors(b, bits), "range int, block long, anchors binary")
              .groupBy("range").applyInArrow(lambda g: _shared_anchors(g, common), "range int, block long, shared binary")
              .groupBy("block").agg(F.collect_list(F.struct("range", "shared")).alias("answers")))
    known = stored(shared, "shared-anchors")
    by_block = lambda answers, name: answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("piece", "range", "repeated"))).alias(name))
    surroundings = by_block(blocks.join(known, "block", "left").mapInArrow(lambda b: _ask_surroundings(b, bits), QUESTION)
                            .groupBy("range").applyInArrow(_answer_strings, ANSWER), "surroundings")
    known = stored(known.join(surroundings, "block", "left"), "shared-surroundings")
    with_anchors = blocks.join(known, "block", "left")
    windows = by_block(with_anchors.mapInArrow(lambda b: _ask_windows(b, bits), QUESTION)
                       .groupBy("range", F.col("piece") == BY_ANCHOR).applyInArrow(_answer_windows, ANSWER), "windows")
    return (with_anchors.join(windows, "block", "left")
            .mapInArrow(lambda b: _results(b, bits),
                        "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept_sha256 string"))


def passage_digests(documents: DataFrame, common: int = COMMON) -> DataFrame:
    """Per document, how much of it is repeated, in how many runs, and the hash of the rest."""
    total = lambda c: F.aggregate(c, F.lit(0).cast("long"), lambda a, b: a + b)
    return repeated_passages(documents, common).select(
        "doc_id", "n_bytes", (total("ends") - total("starts")).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"), "kept_sha256")
