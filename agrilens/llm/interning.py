"""Words of whole batches of texts, and a table that gives equal n-grams one slot.

Texts are handled as bytes: a table of 256 entries lower-cases A to Z and
turns every separator into a space, so that all words of a batch lie in one
array, one space apart, and an n-gram is a range of it.

``intern`` puts the n-grams of a batch into an open-addressed table. Their
64-bit xxHash says where to look; an n-gram shares a slot only with one of
the same bytes, so two n-grams with one hash stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = 32
SHORT = 32  # n-grams of fewer bytes are hashed and compared all at once, others one by one
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (  # the primes of xxHash64
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def byte_classes(separators: bytes) -> np.ndarray:
    """What each byte becomes: separators a space, A-Z lower case, the rest itself."""
    classes = np.arange(256, dtype=np.uint8)
    classes[65:91] += 32
    classes[[*separators, SPACE]] = SPACE
    return classes


@dataclass
class Words:
    """The words of some texts: their bytes, one space apart, and where each starts and ends.

    ``first`` holds the index of every text's first word, and the end.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def words_of(column: pa.Array, classes: np.ndarray, limit: int = 1 << 21) -> Iterator[Words]:
    """The words of a column of texts, for runs of texts of up to ``limit`` bytes (or one longer text)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    total = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False) + 1)
    at = 0
    while at < len(column):
        before = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, before + limit, side="right")))
        joined = pc.binary_join_element_wise(column[at:to], pa.scalar(b"", pa.large_binary()),
                                             pa.scalar(b" ", pa.large_binary()))
        low, high = np.frombuffer(joined.buffers()[1], np.int64)[[joined.offset, joined.offset + to - at]]
        mapped = classes[np.frombuffer(joined.buffers()[2], np.uint8)[low:high]]
        inside = mapped != SPACE
        gap = ~inside
        gap[1:] &= inside[:-1]
        gap[0] = False
        first = np.concatenate([[0], np.searchsorted(np.flatnonzero(gap), total[at:to] - before)])
        data = mapped[inside | gap]
        end = np.flatnonzero(data == SPACE)
        yield Words(data, np.concatenate([[0], end[:-1] + 1]) if len(end) else end, end, first)
        at = to


def runs_of(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of ``width`` words that stay in one text: start, end, and the first run of every text (and the end)."""
    many = np.diff(words.first)
    runs = np.maximum(0, many - width + 1)
    first = np.concatenate([[0], np.cumsum(runs)])
    word = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    return words.start[word], words.end[word + width - 1], first


def _rotated(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


class _Lanes:
    """Eight bytes from any place of an array, as a little-endian number."""

    def __init__(self, data: np.ndarray):
        padded = np.zeros((len(data) + 23) // 8 * 8, np.uint8)
        padded[:len(data)] = data
        self.words = padded.view("<u8")

    def at(self, place: np.ndarray) -> np.ndarray:
        word, shift = place >> 3, ((place & 7) << 3).astype(np.uint64)
        return (self.words[word] >> shift) | ((self.words[word + 1] << (np.uint64(63) - shift)) << np.uint64(1))


def xxhashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lanes: _Lanes | None = None) -> np.ndarray:
    """The xxHash64 of the bytes from each start to its end."""
    lanes = lanes or _Lanes(data)
    size = end - start
    h = P5 + size.astype(np.uint64)
    for k in range(0, SHORT - 8, 8):
        on = np.flatnonzero((size >= k + 8) & (size < SHORT))
        if len(on):
            lane = _rotated(lanes.at(start[on] + k) * P2, 31) * P1
            h[on] = _rotated(h[on] ^ lane, 27) * P1 + P4
    on = np.flatnonzero((size & 4 > 0) & (size < SHORT))
    low = lanes.at(start[on] + (size[on] & ~7)) & np.uint64(0xFFFFFFFF)
    h[on] = _rotated(h[on] ^ (low * P1), 23) * P2 + P3
    for k in range(3):
        on = np.flatnonzero((size & 3 > k) & (size < SHORT))
        h[on] = _rotated(h[on] ^ (data[start[on] + (size[on] & ~3) + k].astype(np.uint64) * P5), 11) * P1
    h = (h ^ (h >> np.uint64(33))) * P2
    h = (h ^ (h >> np.uint64(29))) * P3
    h ^= h >> np.uint64(32)
    for i in np.flatnonzero(size >= SHORT).tolist():
        h[i] = xxhash.xxh64_intdigest(data[start[i]:end[i]])
    return h


def intern(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Give equal byte ranges one number.

    Returns the number of every range, an example range for every number,
    and the hashes of the examples.
    """
    n = len(start)
    lanes = _Lanes(data)
    keys, size = xxhashes(data, start, end, lanes), end - start
    mask = (1 << max(4, int(2 * n).bit_length())) - 1
    owner = np.full(mask + 1, -1, np.int64)  # the range that a slot belongs to
    found = np.zeros(n, np.int64)
    left, slot = np.arange(n), (keys & np.uint64(mask)).astype(np.int64)
    while len(left):
        free = owner[slot] < 0
        owner[slot[free]] = left[free]  # of several, one stays
        holder = owner[slot]
        same = _equal(data, lanes, keys, start, size, left, holder)
        found[left[same]] = holder[same]
        left, slot = left[~same], (slot[~same] + 1) & mask
    examples = np.sort(owner[owner >= 0])
    number = np.zeros(n, np.int64)
    number[examples] = np.arange(len(examples))
    return number[found], examples, keys[examples]


def _equal(data, lanes, keys, start, size, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the ranges numbered ``a`` and ``b`` hold the same bytes."""
    same = (keys[a] == keys[b]) & (size[a] == size[b])
    check = np.flatnonzero(same & (a != b))
    for k in range(0, SHORT, 8):
        on = check[(size[a[check]] > k) & (size[a[check]] < SHORT)]
        if not len(on):
            break
        unused = (np.maximum(0, k + 8 - size[a[on]]) << 3).astype(np.uint64)
        same[on] &= ((lanes.at(start[a[on]] + k) ^ lanes.at(start[b[on]] + k)) << unused) == 0
    for i in check[size[a[check]] >= SHORT].tolist():
        one, other, many = start[a[i]], start[b[i]], size[a[i]]
        same[i] = data[one:one + many].tobytes() == data[other:other + many].tobytes()
    return same
