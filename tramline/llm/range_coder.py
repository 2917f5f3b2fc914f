"""A compressed form of token ids: independent blocks under an adaptive range coder.

Three predictions are made for every id: the id that last followed the same
two ids, the one that last followed the same id, and the id that leads a
running vote over the block. The coder is told which prediction came true, or
that none did and then the id itself; the chances it works with mix the
predictions by their success so far in the block. Every block starts afresh,
so blocks can be read alone, and carries a checksum of its ids.

Many blocks advance side by side, one id at a time: each step is a handful of
numpy operations over all of them.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048
_SLOTS = 1 << 10
_SIZES = 33
_TOTAL_BITS = 16
_TOTAL = 1 << _TOTAL_BITS
_REFRESH = 64
_U = np.uint64
_TOP, _BOTTOM = _U(1 << 48), _U(1 << 32)


class CorruptBlock(ValueError):
    """A block's ids do not match its checksum."""


class _Range:
    """The interval of each block: ``low`` and ``width``, kept at 32 bits or more."""

    def __init__(self, blocks: int):
        self.low = np.zeros(blocks, dtype=np.uint64)
        self.width = np.full(blocks, 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)

    def narrow(self, at: np.ndarray, begin: np.ndarray, size: np.ndarray, bits) -> None:
        """Keep the part [begin, begin + size) of 2**bits of the blocks ``at`` and shift out settled words."""
        step = self.width[at] >> _U(bits)
        low = self.low[at] + begin.astype(np.uint64) * step
        width = step * size.astype(np.uint64)
        live = np.arange(len(at))
        while True:
            l, w = low[live], width[live]
            settled = (l ^ (l + w)) < _TOP
            move = settled | (w < _BOTTOM)
            live = live[move]
            if not len(live):
                break
            l, w = l[move], np.where(settled[move], w[move], (_U(0) - l[move]) & (_BOTTOM - _U(1)))
            self.shift(at[live], (l >> _U(48)).astype(np.uint16))
            low[live], width[live] = l << _U(16), w << _U(16)
        self.low[at], self.width[at] = low, width


class _Writer(_Range):
    def __init__(self, blocks: int, room: int):
        super().__init__(blocks)
        self.words = np.zeros((blocks, room), dtype=np.uint16)
        self.used = np.zeros(blocks, dtype=np.int64)

    def shift(self, at: np.ndarray, words: np.ndarray) -> None:
        if self.used.max(initial=0) + 1 >= self.words.shape[1]:
            self.words = np.hstack([self.words, np.zeros_like(self.words)])
        self.words[at, self.used[at]] = words
        self.used[at] += 1

    def finish(self) -> list[bytes]:
        every = np.arange(len(self.low))
        for k in range(4):
            self.shift(every, (self.low >> _U(48 - 16 * k)).astype(np.uint16))
        return [words[:n].astype("<u2").tobytes() for words, n in zip(self.words, self.used)]


class _Reader(_Range):
    def __init__(self, payloads: list[bytes]):
        super().__init__(len(payloads))
        self.ends = np.cumsum([len(p) // 2 + 1 for p in payloads])
        self.words = np.frombuffer(b"".join(p + b"\0\0" for p in payloads), dtype="<u2").astype(np.uint64)
        self.next = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)
        self.code = np.zeros(len(payloads), dtype=np.uint64)
        for _ in range(4):
            self.shift(np.arange(len(payloads)), None)

    def shift(self, at: np.ndarray, _) -> None:
        self.code[at] = (self.code[at] << _U(16)) | self.words[self.next[at]]
        self.next[at] = np.minimum(self.next[at] + 1, self.ends[at] - 1)

    def place(self, at: np.ndarray, bits) -> np.ndarray:
        """Where in 2**bits the code of each block lies."""
        found = (self.code[at] - self.low[at]) // (self.width[at] >> _U(bits))
        return np.minimum(found, _U((1 << bits) - 1)).astype(np.int64)


class _Model:
    """Predictions and chances of each block, updated alike by the writer and the reader."""

    def __init__(self, blocks: int):
        self.after_two = np.zeros((blocks, _SLOTS), dtype=np.uint32)
        self.after_one = np.zeros((blocks, _SLOTS), dtype=np.uint32)
        self.leader = np.zeros(blocks, dtype=np.uint32)
        self.votes = np.zeros(blocks, dtype=np.int64)
        self.last = np.zeros((2, blocks), dtype=np.uint32)
        self.success = np.tile(np.array([8, 8, 4, 40]), (2 * blocks, 1))
        self.sizes = np.ones((blocks, _SIZES), dtype=np.int64)
        self.steps = 0

    def predict(self, n: int) -> np.ndarray:
        """The three predicted ids of the first ``n`` blocks; sets the chances of each outcome."""
        rows = self.rows = np.arange(n)
        one, two = self.last[0, :n].astype(np.uint64), self.last[1, :n].astype(np.uint64)
        self.slot_one = ((one * _U(0x9E3779B1)) >> _U(12)) & _U(_SLOTS - 1)
        self.slot_two = (((one * _U(0x85EBCA6B)) ^ (two * _U(0xC2B2AE35))) >> _U(13)) & _U(_SLOTS - 1)
        guesses = np.stack([self.after_two[rows, self.slot_two], self.after_one[rows, self.slot_one], self.leader[:n]])
        self.mixed = 2 * rows + (guesses[0] == guesses[1])
        weights = self.success[self.mixed]
        bounds = np.cumsum(weights, axis=1)
        self.bounds = np.zeros((n, 5), dtype=np.int64)
        self.bounds[:, 1:] = bounds * (_TOTAL - 4) // bounds[:, 3:] + np.arange(1, 5)
        if self.steps % _REFRESH == 0:
            sums = np.cumsum(self.sizes, axis=1)
            self.size_bounds = np.zeros((len(self.sizes), _SIZES + 1), dtype=np.int64)
            self.size_bounds[:, 1:] = sums * (_TOTAL - _SIZES) // sums[:, -1:] + np.arange(1, _SIZES + 1)
        self.steps += 1
        return guesses

    def learn(self, ids: np.ndarray, outcome: np.ndarray) -> None:
        n, rows = len(ids), self.rows
        self.after_two[rows, self.slot_two] = ids
        self.after_one[rows, self.slot_one] = ids
        agrees = ids == self.leader[:n]
        self.votes[:n] += np.where(agrees, 1, -1)
        fallen = self.votes[:n] < 0
        self.leader[:n][fallen] = ids[fallen]
        self.votes[:n][fallen] = 1
        self.success[self.mixed, outcome] += 24
        full = self.mixed[self.success[self.mixed, outcome] > 4000]
        self.success[full] = (self.success[full] + 1) // 2
        self.last[1, :n] = self.last[0, :n]
        self.last[0, :n] = ids


def _bit_length(ids: np.ndarray) -> np.ndarray:
    return np.frexp(ids.astype(np.float64))[1].astype(np.int64)


def encode(ids: np.ndarray) -> list[tuple[bytes, int]]:
    """Blocks of BLOCK_IDS ids each (the last may be shorter) as (payload, crc32 of the ids)."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    if not len(ids):
        return []
    blocks = -(-len(ids) // BLOCK_IDS)
    grid = np.zeros(blocks * BLOCK_IDS, dtype=np.uint32)
    grid[:len(ids)] = ids
    columns = np.ascontiguousarray(grid.reshape(blocks, BLOCK_IDS).T)
    last = len(ids) - (blocks - 1) * BLOCK_IDS
    model, out = _Model(blocks), _Writer(blocks, BLOCK_IDS + 64)
    for step in range(min(len(ids), BLOCK_IDS)):
        n = blocks if step < last else blocks - 1
        now = columns[step, :n]
        hits = model.predict(n) == now
        outcome = np.where(hits[0], 0, np.where(hits[1], 1, np.where(hits[2], 2, 3)))
        begin = model.bounds[model.rows, outcome]
        out.narrow(model.rows, begin, model.bounds[model.rows, outcome + 1] - begin, _TOTAL_BITS)
        new = np.flatnonzero(outcome == 3)
        if len(new):
            value = now[new].astype(np.int64)
            size = _bit_length(value)
            begin = model.size_bounds[new, size]
            out.narrow(new, begin, model.size_bounds[new, size + 1] - begin, _TOTAL_BITS)
            model.sizes[new, size] += 8
            rest = np.maximum(size - 1, 0)
            value -= np.where(size > 0, 1 << rest, 0)
            high = np.flatnonzero(rest > 15)
            if len(high):
                out.narrow(new[high], value[high] >> 15, np.ones(len(high)), (rest[high] - 15).astype(np.uint64))
            low = np.minimum(rest, 15)
            out.narrow(new, value & ((1 << low) - 1), np.ones(len(new)), low.astype(np.uint64))
        model.learn(now, outcome)
    return [(payload, zlib.crc32(ids[k * BLOCK_IDS:(k + 1) * BLOCK_IDS])) for k, payload in enumerate(out.finish())]


def decode(payloads: list[bytes], checksums: list[int], count: int) -> np.ndarray:
    """The ``count`` ids of consecutive blocks; raises CorruptBlock when a checksum does not match."""
    if not payloads:
        return np.zeros(0, dtype="<u4")
    blocks = len(payloads)
    columns = np.zeros((BLOCK_IDS, blocks), dtype="<u4")
    last = count - (blocks - 1) * BLOCK_IDS
    model, source = _Model(blocks), _Reader(payloads)
    for step in range(min(count, BLOCK_IDS)):
        n = blocks if step < last else blocks - 1
        guesses = model.predict(n)
        place = source.place(model.rows, _TOTAL_BITS)
        outcome = (place[:, None] >= model.bounds[:, 1:4]).sum(axis=1)
        begin = model.bounds[model.rows, outcome]
        source.narrow(model.rows, begin, model.bounds[model.rows, outcome + 1] - begin, _TOTAL_BITS)
        now = guesses[np.minimum(outcome, 2), model.rows]
        new = np.flatnonzero(outcome == 3)
        if len(new):
            place = source.place(new, _TOTAL_BITS)
            size = (place[:, None] >= model.size_bounds[new, 1:_SIZES]).sum(axis=1)
            begin = model.size_bounds[new, size]
            source.narrow(new, begin, model.size_bounds[new, size + 1] - begin, _TOTAL_BITS)
            model.sizes[new, size] += 8
            rest = np.maximum(size - 1, 0)
            value = np.where(size > 0, 1 << rest, 0)
            high = np.flatnonzero(rest > 15)
            if len(high):
                value[high] += _plain(source, new[high], rest[high] - 15) << 15
            value += _plain(source, new, np.minimum(rest, 15))
            now[new] = value
        columns[step, :n] = now
        model.learn(now, outcome)
    ids = np.ascontiguousarray(columns.T).ravel()[:count]
    for k, checksum in enumerate(checksums):
        if zlib.crc32(ids[k * BLOCK_IDS:(k + 1) * BLOCK_IDS]) != checksum:
            raise CorruptBlock(f"block {k} of {blocks} is damaged")
    return ids


def _plain(source: _Reader, at: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Read ``bits`` equally likely bits of each block."""
    bits = bits.astype(np.uint64)
    value = (source.code[at] - source.low[at]) // (source.width[at] >> bits)
    value = np.minimum(value, (_U(1) << bits) - _U(1)).astype(np.int64)
    source.narrow(at, value, np.ones(len(at)), bits)
    return value
