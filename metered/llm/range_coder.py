"""Token ids as compressed, independently readable blocks.

A stream of ids is cut into blocks, and blocks are coded side by side, so
one array step handles one id of each. Every block starts from an empty
model and has a checksum. Per id, the model predicts the id that last
followed the two before it (order 2) and the one before it (order 1), and
falls back on how often each id occurs (order 0). The three are mixed by how
often the predictions held of late, and the mix drives an arithmetic coder
of the range variant of asymmetric numeral systems: a 64-bit state that
emits 32 bits at a time.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 1024
SLOTS = 1 << 9  # remembered contexts per block and order
MIX_BITS = 12
FREQUENCY_BITS = 20
TRUST = 8  # levels of trust in a prediction
LOW = np.uint64(1 << 31)

#: Share of the code space, out of 2**MIX_BITS, for a prediction that held so many times.
_FIRST = np.array([0, 300, 1200, 2000, 2600, 3000, 3300, 3500], dtype=np.int32)
#: The same for the order-1 prediction, by how often the order-2 one held.
_SECOND = np.vstack([_FIRST, np.tile([0, 150, 250, 300, 300, 300, 250, 200], (TRUST - 1, 1))]).ravel().astype(np.int32)


class _Model:
    """Predictions of all blocks at one position.

    A context's entry holds the id that followed it, times ``TRUST``, plus
    how often that held of late.
    """

    def __init__(self, blocks: int):
        self.row = np.arange(blocks) * SLOTS
        self.entries = [np.zeros(blocks * SLOTS, dtype=np.int32) for _ in range(2)]
        self.one = self.two = np.zeros(blocks, dtype=np.int32)

    def predict(self):
        """Predicted ids and their shares, order 2 first."""
        one = self.one * 40503
        self.slots = [self.row + ((one + self.two * 30011 >> 3) & SLOTS - 1), self.row + (one >> 3 & SLOTS - 1)]
        self.found = [entries.take(slots) for entries, slots in zip(self.entries, self.slots)]
        trust = [found & TRUST - 1 for found in self.found]
        ids = self.ids = [found >> 3 for found in self.found]
        return ids, _FIRST.take(trust[0]), _SECOND.take(trust[0] * TRUST + trust[1]) * (ids[0] != ids[1])

    def learn(self, actual: np.ndarray) -> None:
        fresh = actual * TRUST + 1
        for entries, slots, found, ids in zip(self.entries, self.slots, self.found, self.ids):
            trust = found & TRUST - 1
            wrong = np.where(trust > 2, found - trust + (trust >> 1), fresh)
            entries[slots] = np.where(ids == actual, found + (trust < TRUST - 1), wrong)
        self.two, self.one = self.one, actual


def frequencies(ids: np.ndarray, vocabulary: int) -> np.ndarray:
    """Share of each id, out of 2**FREQUENCY_BITS; ids that occur have at least 1."""
    counts = np.bincount(ids, minlength=vocabulary)
    seen = counts > 0
    room = (1 << FREQUENCY_BITS) - int(seen.sum())
    shares = np.where(seen, 1 + counts * room // max(1, counts.sum()), 0)
    if seen.any():
        shares[np.argmax(shares)] += (1 << FREQUENCY_BITS) - shares.sum()
    return shares.astype(np.uint32)


def _blocks(count: int) -> tuple[int, int]:
    """How many blocks ``count`` ids take, and how long each is."""
    return -(-count // BLOCK), min(BLOCK, count)


def _checksums(ids: np.ndarray) -> np.ndarray:
    raw = ids.astype("<u4")
    return np.array([zlib.crc32(raw[a:a + BLOCK]) for a in range(0, len(ids), BLOCK)], dtype=np.int64)


def encode(ids: np.ndarray, vocabulary: int) -> tuple[bytes, list[bytes], np.ndarray]:
    """The frequency table, one payload per block, and each block's crc32."""
    shares = frequencies(ids, vocabulary)
    starts = np.concatenate([[0], np.cumsum(shares, dtype=np.uint64)[:-1]]).astype(np.uint64)
    wide_shares = shares.astype(np.uint64)
    blocks, length = _blocks(len(ids))
    padded = np.full(blocks * length, ids[-1] if len(ids) else 0, dtype=np.int32)  # the last block is filled up
    padded[:len(ids)] = ids
    columns = np.ascontiguousarray(padded.reshape(blocks, length).T)

    # First pass: what part of the code space each id takes.
    model = _Model(blocks)
    start, share = (np.zeros((length, blocks), dtype=np.uint16) for _ in range(2))
    coded = np.zeros((length, blocks), dtype=bool)  # whether the id follows by its frequency
    for t in range(length):
        actual = columns[t]
        (two, one), first, second = model.predict()
        by_two = (two == actual) & (first > 0)
        by_one = (one == actual) & (second > 0)
        both = first + second
        start[t] = np.where(by_two, 0, np.where(by_one, first, both))
        share[t] = np.where(by_two, first, np.where(by_one, second, (1 << MIX_BITS) - both))
        coded[t] = ~(by_two | by_one)
        model.learn(actual)

    # Second pass, backwards: the state is a stack.
    state = np.full(blocks, LOW, dtype=np.uint64)
    words = np.zeros(blocks * (2 * length + 2), dtype=np.uint32)
    first_word = np.arange(blocks) * (2 * length + 2)
    at = first_word.copy()

    def push(now: np.ndarray, who: np.ndarray | None, start: np.ndarray, share: np.ndarray, bits: int) -> np.ndarray:
        full = np.flatnonzero(now >= share << np.uint64(63 - bits))
        out = full if who is None else who[full]
        over = now[full]
        words[at[out]] = over.astype(np.uint32)
        at[out] += 1
        now[full] = over >> np.uint64(32)
        times = now // share
        return now + times * ((np.uint64(1) << np.uint64(bits)) - share) + start

    for t in range(length - 1, -1, -1):
        by_count = np.flatnonzero(coded[t])
        token = columns[t].take(by_count)
        state[by_count] = push(state.take(by_count), by_count, starts.take(token), wide_shares.take(token), FREQUENCY_BITS)
        state = push(state, None, start[t].astype(np.uint64), share[t].astype(np.uint64), MIX_BITS)
    payloads = [int(state[b]).to_bytes(8, "little") + words[first_word[b]:at[b]][::-1].tobytes() for b in range(blocks)]
    return zlib.compress(shares.tobytes(), 1), payloads, _checksums(ids)


def decode(table: bytes, payloads: list[bytes], sums: np.ndarray, count: int) -> np.ndarray:
    """The ids that :func:`encode` was given; raises ValueError if a checksum differs."""
    shares = np.frombuffer(zlib.decompress(table), dtype=np.uint32)
    starts = np.concatenate([[0], np.cumsum(shares, dtype=np.uint64)[:-1]]).astype(np.uint64)
    owner = np.repeat(np.arange(len(shares), dtype=np.int32), shares)
    wide_shares = shares.astype(np.uint64)
    blocks, length = _blocks(count)
    state = np.array([int.from_bytes(p[:8], "little") for p in payloads], dtype=np.uint64)
    words = np.frombuffer(b"".join(p[8:] for p in payloads) + b"\0\0\0\0", dtype=np.uint32).astype(np.uint64)
    at = np.cumsum([0, *((len(p) - 8) // 4 for p in payloads)])[:-1]
    columns = np.zeros((length, blocks), dtype=np.int32)

    def pop(now: np.ndarray, who: np.ndarray | None, slot: np.ndarray, start: np.ndarray, share: np.ndarray, bits: int) -> np.ndarray:
        now = share * (now >> np.uint64(bits)) + slot - start
        low = np.flatnonzero(now < LOW)
        more = low if who is None else who[low]
        places = at[more]
        now[low] = now[low] << np.uint64(32) | words[places]
        at[more] = places + 1
        return now

    model = _Model(blocks)
    mask, frequency_mask = np.uint64((1 << MIX_BITS) - 1), np.uint64((1 << FREQUENCY_BITS) - 1)
    for t in range(length):
        (two, one), first, second = model.predict()
        slot = state & mask
        first, both = first.astype(np.uint64), (first + second).astype(np.uint64)
        by_two, by_count = slot < first, slot >= both
        start = np.where(by_two, np.uint64(0), np.where(by_count, both, first))
        end = np.where(by_two, first, np.where(by_count, np.uint64(1 << MIX_BITS), both))
        state = pop(state, None, slot, start, end - start, MIX_BITS)
        actual = np.where(by_two, two, one)
        who = np.flatnonzero(by_count)
        now = state.take(who)
        slot = now & frequency_mask
        token = owner.take(slot.astype(np.int64))
        actual[who] = token
        state[who] = pop(now, who, slot, starts.take(token), wide_shares.take(token), FREQUENCY_BITS)
        columns[t] = actual
        model.learn(actual)
    ids = np.ascontiguousarray(columns.T).reshape(-1)[:count]
    damaged = np.flatnonzero(_checksums(ids) != np.asarray(sums))
    if len(damaged):
        raise ValueError(f"block {damaged[0]} is damaged")
    return ids
