"""A compressed, checksummed block of token ids.

Ids are predicted from their context: the id that last followed the two ids
before it, the one that last followed the single id before it, and how often each
id has occurred so far. Weights that adapt to how well the predictions have done
mix the three into one interval per id, and a range coder writes it.

A block is cut into equal lanes which share the model but have a range coder
each, so that one array operation codes the next id of every lane. Nothing
outside the block is needed to read it.

Layout, little-endian: magic, number of ids, size of the vocabulary, number of
lanes, CRC-32 of the ids as 32-bit integers, CRC-32 of what follows (six 32-bit
integers); then each lane's length and all lanes' code, in 16-bit words.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = 0x31444954
HEADER = struct.Struct("<6I")
LANES, LEAST_LANE = 2048, 64

TOP, BOTTOM = np.uint64(1 << 48), np.uint64(1 << 40)
WEIGHT_BITS, LEAST_LITERAL = 12, 64
PAIR_BITS = 18
#: Ids are counted anew for the order-0 prediction after these many steps, then every ``RECOUNT`` steps.
EARLY, RECOUNT = (1, 2, 4, 8, 16), 32


#: A remembered id and, in the two highest bits, how often in a row it was right. Indexed by
#: twice that count plus whether it was right again: what to add; 0 stands for a new id.
SURE_BITS = 30
GUESS = np.uint32((1 << SURE_BITS) - 1)
CHANGE = np.array([0, 1, -1, 1, -1, 1, -2, 0], np.int64).astype(np.uint32) << np.uint32(SURE_BITS)


class _Memory:
    """Which id last followed each context."""

    def __init__(self, bits: int):
        self.after = np.zeros(1 << bits, np.uint32)

    def recall(self, slot: np.ndarray) -> None:
        self.slot = slot.astype(np.intp)
        self.entry = self.after.take(self.slot)
        self.guess = self.entry & GUESS
        self.sure = (self.entry >> np.uint32(SURE_BITS)).astype(np.intp)

    def learn(self, ids: np.ndarray) -> None:
        change = 2 * self.sure + (self.guess == ids)
        self.entry += CHANGE.take(change)
        new = np.flatnonzero(change == 0)
        self.entry[new] = ids[new]
        self.after[self.slot] = self.entry


class _Model:
    """What encoder and decoder know before a step; ``learn`` tells them the ids of the step."""

    def __init__(self, vocabulary: int, lanes: int):
        self.size, self.steps, self.seen = vocabulary, 0, []
        self.total_bits = max(10, (vocabulary - 1).bit_length() + 2)
        self.counts = np.zeros(vocabulary, np.int64)
        self.one, self.two = _Memory(16), _Memory(PAIR_BITS)
        self.last, self.before = np.zeros(lanes, np.uint32), np.zeros(lanes, np.uint32)
        self.outcomes = np.tile(np.array([1.0, 1.0, 2.0]), (32, 1))
        self._weigh()
        self._recount()

    def _weigh(self) -> None:
        """Each outcome's share of an interval: order-2 right, else order-1 right, else neither."""
        share = np.cumsum(self.outcomes, 1)
        ends = (share[:, :2] / share[:, 2:] * ((1 << WEIGHT_BITS) - LEAST_LITERAL - 2)).astype(np.int64) + [1, 2]
        edges = np.column_stack([np.zeros(32, np.int64), ends, np.full(32, 1 << WEIGHT_BITS)])
        self.edge, self.share = edges[:, :3].ravel().astype(np.uint64), np.diff(edges).ravel().astype(np.uint64)

    def _recount(self) -> None:
        if self.seen:
            self.counts += np.bincount(np.concatenate(self.seen), minlength=self.size)
            self.seen = []
        total = 1 << self.total_bits
        width = 1 + self.counts * (total - self.size) // max(1, int(self.counts.sum()))
        width[0] += total - int(width.sum())
        self.width = width.astype(np.uint64)
        self.start = (np.cumsum(width) - width).astype(np.uint64)
        self._ids = None

    def ids_at(self, point: np.ndarray) -> np.ndarray:
        if self._ids is None:
            self._ids = np.repeat(np.arange(self.size, dtype=np.uint32), self.width.astype(np.intp))
        return self._ids.take(point.astype(np.intp))

    def predict(self, n: int) -> None:
        last, before = self.last[:n], self.before[:n]
        self.one.recall(last & np.uint32(0xFFFF))
        self.two.recall((last * np.uint32(0x9E3779B1) ^ before * np.uint32(0x85EBCA6B)) * np.uint32(0xC2B2AE35) >> np.uint32(32 - PAIR_BITS))
        self.state = 3 * (8 * self.two.sure + 2 * self.one.sure + (self.one.guess == self.two.guess))

    def learn(self, ids: np.ndarray, outcome: np.ndarray) -> None:
        n = len(ids)
        self.one.learn(ids)
        self.two.learn(ids)
        self.outcomes += np.bincount(self.state + outcome, minlength=96).reshape(32, 3)
        self.before[:n], self.last[:n] = self.last[:n], ids
        self.seen.append(ids)
        self.steps += 1
        if self.steps in EARLY or self.steps % RECOUNT == 0:
            self._recount()
            self.outcomes *= 0.5
        if self.steps % 4 == 0 or self.steps < 4:
            self._weigh()


def _lanes(n: int, lanes: int) -> np.ndarray:
    """The number of ids in each lane; none is longer than the one before it."""
    step = -(-n // lanes)
    return np.clip(n - step * np.arange(lanes), 0, step)


def _narrow(model: _Model, low: np.ndarray, span: np.ndarray, ids: np.ndarray, outcome: np.ndarray) -> None:
    """Cut each lane's interval down to that of its next id."""
    unit = span >> np.uint64(WEIGHT_BITS)
    place = model.state + outcome
    low += model.edge.take(place) * unit
    np.multiply(model.share.take(place), unit, out=span)
    other = np.flatnonzero(outcome == 2)
    unit, ids = span[other] >> np.uint64(model.total_bits), ids[other].astype(np.intp)
    low[other] += unit * model.start.take(ids)
    span[other] = unit * model.width.take(ids)


def _ready(low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Lanes whose next 16 bits are settled; a narrow interval around a boundary is cut off at it."""
    settled = (low ^ (low + span)) < TOP
    narrow = span < BOTTOM
    cut = np.flatnonzero(narrow & ~settled)
    if len(cut):
        span[cut] = (~low[cut] + np.uint64(1)) & (BOTTOM - np.uint64(1))
    return np.flatnonzero(settled | narrow)


def encode(ids: np.ndarray, vocabulary: int) -> bytes:
    """A block of ids below ``vocabulary``."""
    ids = np.ascontiguousarray(ids, np.uint32)
    lanes = max(1, min(LANES, len(ids) // LEAST_LANE))
    lengths = _lanes(len(ids), lanes)
    steps = int(lengths[0])
    grid = np.zeros(lanes * steps, np.uint32)
    grid[: len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    active = np.searchsorted(-lengths, -np.arange(steps), "left")
    model = _Model(vocabulary, lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    code, at = np.zeros((lanes, 2 * steps + 16), np.uint16), np.zeros(lanes, np.int64)
    for t in range(steps):
        n = active[t]
        now = grid[t, :n]
        model.predict(n)
        missed = model.two.guess != now
        outcome = missed * (1 + (model.one.guess != now))
        _narrow(model, low[:n], span[:n], now, outcome)
        while len(out := _ready(low[:n], span[:n])):
            if at.max() + 8 > code.shape[1]:
                code = np.concatenate([code, np.zeros_like(code)], 1)
            code[out, at[out]] = low[out] >> np.uint64(48)
            at[out] += 1
            low[out] <<= np.uint64(16)
            span[out] <<= np.uint64(16)
        model.learn(now, outcome)
    for _ in range(4):
        code[np.arange(lanes), at] = low >> np.uint64(48)
        at += 1
        low <<= np.uint64(16)
    written = np.arange(code.shape[1]) < at[:, None]
    body = at.astype("<u4").tobytes() + code[written].astype("<u2").tobytes()
    return HEADER.pack(MAGIC, len(ids), vocabulary, lanes, zlib.crc32(ids.astype("<u4").tobytes()), zlib.crc32(body)) + body


def decode(block: bytes) -> np.ndarray:
    """The ids of a block; ValueError if it is damaged."""
    if len(block) < HEADER.size or HEADER.unpack_from(block)[0] != MAGIC:
        raise ValueError("not a block of token ids")
    _, count, vocabulary, lanes, ids_crc, body_crc = HEADER.unpack_from(block)
    if zlib.crc32(memoryview(block)[HEADER.size :]) != body_crc:
        raise ValueError("damaged block: its checksum differs")
    lengths = _lanes(count, lanes)
    steps = int(lengths[0])
    at = np.frombuffer(block, "<u4", lanes, HEADER.size).astype(np.int64)
    words = np.append(np.frombuffer(block, "<u2", -1, HEADER.size + 4 * lanes), np.zeros(4, np.uint16)).astype(np.uint64)
    at = np.cumsum(at) - at
    active = np.searchsorted(-lengths, -np.arange(steps), "left")
    model = _Model(vocabulary, lanes)
    low, span, value = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0)), np.zeros(lanes, np.uint64)
    for _ in range(4):
        value = value << np.uint64(16) | words[at]
        at += 1
    grid = np.zeros((steps, lanes), np.uint32)
    for t in range(steps):
        n = active[t]
        model.predict(n)
        unit, past = span[:n] >> np.uint64(WEIGHT_BITS), value[:n] - low[:n]
        one = model.edge.take(model.state + 2) * unit
        outcome = (past >= model.edge.take(model.state + 1) * unit) * (1 + (past >= one))
        now = model.two.guess.copy()
        second, other = np.flatnonzero(outcome == 1), np.flatnonzero(outcome == 2)
        now[second] = model.one.guess[second]
        literal = model.share.take(model.state[other] + 2) * unit[other] >> np.uint64(model.total_bits)
        now[other] = model.ids_at(np.minimum((past[other] - one[other]) // literal, np.uint64((1 << model.total_bits) - 1)))
        grid[t, :n] = now
        _narrow(model, low[:n], span[:n], now, outcome)
        while len(out := _ready(low[:n], span[:n])):
            value[out] = value[out] << np.uint64(16) | words[at[out]]
            at[out] += 1
            low[out] <<= np.uint64(16)
            span[out] <<= np.uint64(16)
        model.learn(now, outcome)
    ids = np.ascontiguousarray(grid.T).ravel()[:count]
    if zlib.crc32(ids.astype("<u4").tobytes()) != ids_crc:
        raise ValueError("damaged block: its ids differ from those written")
    return ids
