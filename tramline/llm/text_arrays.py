"""Words of many texts at once, as numpy arrays of 64-bit hashes.

Tasks that look at every word of a corpus read their texts through this
module: the UTF-8 bytes of a block of texts lie end to end in one array, word
borders are found for all of them together, and each word becomes one 64-bit
hash. Blocks hold about a megabyte, so memory does not follow the batch size;
a longer text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_table(separators: Sequence[int]) -> np.ndarray:
    """A 256-entry table that is 1 for bytes of words and 0 for separators."""
    table = np.ones(256, dtype=np.uint8)
    table[list(separators)] = 0
    return table


#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and return.
SPACED_WORDS = byte_table([0x20, *range(0x09, 0x0E)])
#: Words are runs of lower-case letters, digits and all characters outside ASCII.
PLAIN_WORDS = byte_table([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def _powers(base: np.ndarray, size: int) -> np.ndarray:
    steps = np.repeat(base, size)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


#: Powers of the hash base and of its inverse for one stretch, which holds a block and the spaces between
#: its texts; those beyond it are made of two factors.
_STRETCH = BLOCK_BYTES + (1 << 16)
_UP, _DOWN = (_powers(np.array([base]), _STRETCH + 1) for base in (_BASE, _INVERSE))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _sums(values: np.ndarray) -> np.ndarray:
    """The sum of values times powers before each place of a stretch, and at its end."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _UP[:len(values)], out=sums[1:], dtype=np.uint64)
    return sums


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run ``values[start:end]``, equal for equal runs wherever they stand.

    Values are added up a stretch at a time, so a long text needs memory for
    its runs, not for a sum and a power at each of its places.
    """
    if len(values) < _STRETCH:
        sums = _sums(values)
        return mix((sums[ends] - sums[starts]) * _DOWN[starts] + (ends - starts).astype(np.uint64))
    stretches = len(values) // _STRETCH + 1
    far_up, far_down = (_powers(near[_STRETCH:_STRETCH + 1], stretches) for near in (_UP, _DOWN))
    runs, total = np.zeros(len(starts), dtype=np.uint64), np.zeros(1, dtype=np.uint64)
    for k in range(stretches):
        sums = _sums(values[k * _STRETCH:(k + 1) * _STRETCH]) * far_up[k] + total
        here = np.flatnonzero(ends // _STRETCH == k)
        runs[here] += sums[ends[here] - k * _STRETCH]
        here = np.flatnonzero(starts // _STRETCH == k)
        runs[here] -= sums[starts[here] - k * _STRETCH]
        total = sums[-1:]
    runs *= _DOWN[starts % _STRETCH]
    runs *= far_down[starts // _STRETCH]
    runs += (ends - starts).astype(np.uint64)
    return mix(runs)


@dataclass
class Words:
    """The words of a block of texts.

    ``hashes``, ``starts`` and ``ends`` (byte positions in ``data``) have an
    entry for each word; the words of text ``i`` are ``first[i]:first[i + 1]``,
    and its bytes begin at ``text_start[i]``.
    """

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    text_start: np.ndarray

    def text_of_word(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def utf8(text: str | None) -> bytes:
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def blocks(texts: Sequence[str | None], size: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Split texts into runs of about ``size`` bytes: the first text's index and their bytes."""
    begin, held, total = 0, [], 0
    for i, text in enumerate(texts):
        raw = utf8(text)
        if held and total + len(raw) > size:
            yield begin, held
            begin, held, total = i, [], 0
        held.append(raw)
        total += len(raw)
    if held:
        yield begin, held


def words_of(raw: list[bytes], table: np.ndarray, lower: bool = True) -> Words:
    """Find and hash the words of some texts; ``lower`` folds A-Z first."""
    joined = b" ".join(raw) + b" "
    data = np.frombuffer(joined.lower() if lower else joined, dtype=np.uint8)
    sizes = np.fromiter((len(r) + 1 for r in raw), dtype=np.int64, count=len(raw))
    text_start = np.concatenate([[0], np.cumsum(sizes)])
    inside = np.concatenate([[0], table[data]]).astype(np.int8)
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[0::2], edges[1::2]
    return Words(data, range_hashes(data, starts, ends), starts, ends,
                 np.searchsorted(starts, text_start), text_start[:-1])


def shingles(words: Words, size: int) -> Iterator[np.ndarray]:
    """The distinct ``size``-word shingles of each text, as sorted hashes.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    first = words.first
    count = np.diff(first)
    rolling = np.zeros(max(0, len(words.hashes) - size + 1), dtype=np.uint64)
    for j in range(size):
        rolling += words.hashes[j:j + len(rolling)] * _UP[j + 1]
    rolling = mix(rolling)
    short = range_hashes(words.hashes, first[:-1], first[1:])
    for i, n in enumerate(count):
        if n == 0:
            yield rolling[:0]
        elif n < size:
            yield short[i:i + 1]
        else:
            found = np.sort(rolling[first[i]:first[i + 1] - size + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
