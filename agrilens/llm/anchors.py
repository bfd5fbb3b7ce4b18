"""Anchors: where equal stretches of text must meet.

Every window of ``length`` bytes belongs to the ``GRAM``-byte string inside
it that has the smallest hash (the leftmost of equals). Equal windows
belong to equal strings at equal places, whatever surrounds them, so it
suffices to compare windows whose anchors are equal. Neighbouring windows
mostly share their anchor; such a run of windows is one segment.
"""

from __future__ import annotations

import numpy as np

from agrilens.llm.shingles import BASE, inverse, mixed, powers, range_hashes, word_bounds

GRAM = 32


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:])


def segments(data: list[bytes], length: int) -> dict[str, np.ndarray]:
    """The segments of some texts: arrays of equal length.

    ``text`` is the text's index, ``first`` and ``last`` are the segment's
    first and last window starts in it, ``anchor`` and ``content`` hash the
    anchor and all bytes from the first window's start to the last one's end.
    """
    names = ("text", "first", "last", "anchor", "content")
    joined = np.frombuffer(b"".join(data), np.uint8)
    if len(joined) < length:
        return {n: np.zeros(0, np.int64) for n in names}
    sizes = np.array([len(d) for d in data])
    starts = np.cumsum(sizes) - sizes
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(joined)), out=sums[1:])
    back = powers(inverse(BASE), len(joined))
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * back[:len(joined) - GRAM + 1])
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    owner = (sliding_least(ranked, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(data)), sizes)[:len(owner)]
    whole = np.arange(len(owner)) + length <= (starts + sizes)[text]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new & whole)
    stop = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True))
    content = mixed((sums[stop + length] - sums[first]) * back[first])
    at = starts[text[first]]
    return dict(zip(names, (text[first], first - at, stop - at, grams[owner[first]].view(np.int64),
                            content.view(np.int64))))


def word_segments(data: list[bytes], words: int, length: int, gram: int = 5) -> dict[str, np.ndarray]:
    """The same for windows of ``words`` words, whose anchors are runs of ``gram`` words.

    There are far fewer of them than of byte windows. ``last`` is such that
    the last window ends ``length`` bytes after it; no window is shorter.
    """
    names = ("text", "first", "last", "anchor", "content")
    joined = np.frombuffer(b"".join(d + b" " for d in data), np.uint8)
    begins = np.cumsum([0, *(len(d) + 1 for d in data)])
    start, end = word_bounds(joined)
    if len(start) < words:
        return {n: np.zeros(0, np.int64) for n in names}
    gram = min(gram, words)
    grams = range_hashes(joined, start[:len(start) - gram + 1], end[gram - 1:])
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    owner = (sliding_least(ranked, words - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(begins, start, "right") - 1
    whole = text[:len(owner)] == text[words - 1:]
    new = np.append(True, owner[1:] != owner[:-1]) | np.append(True, ~whole[:-1])
    first = np.flatnonzero(new & whole)
    stop = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True)) + words - 1
    at = begins[text[first]]
    return dict(zip(names, (text[first], start[first] - at, end[stop] - at - length, grams[owner[first]].view(np.int64),
                            range_hashes(joined, start[first], end[stop]).view(np.int64))))
