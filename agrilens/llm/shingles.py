"""Word shingles of texts, hashed without a loop over words.

A word is a run of letters, digits, underscores and characters outside
ASCII but for spaces and punctuation, in lower case. In scripts that put no
spaces between words, such as Chinese or Thai, each character is a word. A
shingle is a run of ``width`` words; a text with fewer words is one shingle. All texts of a batch are hashed together on
their bytes: the bytes' running polynomial sum gives every word's hash.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np

from agrilens.llm.common import text_slices

BASE = 0x9E3779B97F4A7C15 | 1
MIX = np.uint64(0xD6E8FEB86659FD93)

GAP, PART, WHOLE = range(3)
#: Han, kana, Thai, Lao, Myanmar, Khmer, Tai, Balinese, Javanese and Yi characters.
UNSPACED = [
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F),
    (0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA000, 0xA4CF),
    (0xA980, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF),
]

_word_byte = np.zeros(256, bool)
_word_byte[[*b"0123456789_ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


@cache
def character_kinds() -> np.ndarray:
    """For every character outside ASCII: GAP between words, PART of a word, or WHOLE word."""
    kinds = np.full(0x110000, PART, np.uint8)
    for low, high in UNSPACED:
        kinds[low:high + 1] = WHOLE
    for code in range(128, 0x20000):  # none follow
        category = unicodedata.category(chr(code))
        if category[0] in "ZP" or category == "Cc" or code == 0x200B:
            kinds[code] = GAP
    return kinds


def word_bounds(joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of some UTF-8 bytes start and end."""
    inside = np.append(_word_byte[joined], False)
    cut = np.zeros(len(inside), bool)  # word ends here even if another follows at once
    lead = np.flatnonzero(joined >= 0xC0)
    if len(lead):
        first, *others = (joined.take(lead + k, mode="clip").astype(np.int32) for k in range(4))
        b, c, d = (x & 0x3F for x in others)
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        code = np.choose(size - 2, [(first & 0x1F) << 6 | b, (first & 0x0F) << 12 | b << 6 | c,
                                    (first & 0x07) << 18 | b << 12 | c << 6 | d])
        kind = character_kinds()[code]
        for k in range(4):
            inside[lead[(kind == GAP) & (k < size)] + k] = False
        whole = kind == WHOLE
        cut[lead[whole]] = cut[(lead + size)[whole]] = True
    before = np.append(False, inside[:-1])
    return np.flatnonzero(inside & (cut | ~before)), np.flatnonzero(before & (cut | ~inside))


def range_hashes(joined: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to its end."""
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(joined)), out=sums[1:])
    return mixed((sums[end] - sums[start]) * powers(inverse(BASE), len(joined) + 1)[start])


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and for each text the index of its first word (and the end)."""
    data = [t.lower().encode("utf-8", "replace") + b" " for t in texts]
    joined = np.frombuffer(b"".join(data), np.uint8)
    start, end = word_bounds(joined)
    return range_hashes(joined, start, end), np.concatenate([[0], np.searchsorted(start, np.cumsum([len(d) for d in data]))])


def shingle_sets(texts: list[str], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; empty where it has no word."""
    for part in text_slices(texts):
        yield from _shingle_sets(texts[part], width)


def _shingle_sets(texts: list[str], width: int) -> Iterator[np.ndarray]:
    words, first = word_hashes(texts)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs = mixed(runs + words[k:k + len(runs)])
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
        if hi - lo >= width:
            yield np.unique(runs[lo:hi - width + 1])
        elif hi > lo:
            short = np.zeros(1, np.uint64)
            for w in words[lo:hi]:
                short = mixed(short + w)
            yield short
        else:
            yield np.zeros(0, np.uint64)
