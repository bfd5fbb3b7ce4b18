"""Repeated windows by a suffix array built in two stages.

Only the suffixes that are smaller than their successors are sorted
directly. Every other suffix is its first byte followed by a suffix that
comes earlier in the order, so one scan over the buckets of first bytes
puts them in place. Neighbours in the finished array that have ``length``
bytes in common are repeats.
"""

from __future__ import annotations

import itertools

import numpy as np


def rising(text: np.ndarray) -> np.ndarray:
    """Whether the suffix at each position is smaller than the one after it (the last position is)."""
    step = np.append(np.sign(np.diff(text.astype(np.int16))), 1)
    known = np.where(step != 0, np.arange(len(step)), len(step))
    return step[np.minimum.accumulate(known[::-1])[::-1]] > 0


def sorted_directly(data: bytes, text: np.ndarray, seeds: np.ndarray, stop: np.ndarray, rows: int = 20_000) -> np.ndarray:
    """Order the ``seeds`` by data[seed:stop].

    Their first symbols in ``text`` (9 bits each) part them into runs, so
    that only about ``rows`` strings are cut out at a time.
    """
    head = np.zeros(len(seeds), np.int64)
    for k in range(6):
        head = head << 9 | text[np.minimum(seeds + k, len(text) - 1)]
    order = np.argsort(head, kind="stable")
    seeds, stop, head = seeds[order], stop[order], head[order]
    at = 0
    while at < len(seeds):
        end = int(np.searchsorted(head, head[min(at + rows, len(head)) - 1], side="right"))
        keys = [data[a:b] for a, b in zip(seeds[at:end].tolist(), stop[at:end].tolist())]
        seeds[at:end] = seeds[at:end][sorted(range(len(keys)), key=keys.__getitem__)]
        at = end
    return seeds


def sorted_suffixes(data: bytes, sizes: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the first ``starts[i]`` suffixes of each part by their first ``length`` bytes at least.

    ``data`` joins parts of the given ``sizes``, each with one closing byte.
    Returns the order (positions in ``data``) and a mask of the positions
    that were asked for.
    """
    text = np.frombuffer(data, np.uint8).astype(np.uint16) + 1
    ends = np.cumsum(sizes) - 1
    text[ends] = 0
    begin = ends + 1 - sizes
    asked = np.zeros(len(text) + 1, np.int32)
    np.add.at(asked, begin, 1)
    np.add.at(asked, begin + starts, -1)
    asked = np.cumsum(asked[:-1]) > 0
    direct = rising(text)
    direct[ends] = True
    # A suffix that isn't sorted directly needs its successor: go on to the next direct one.
    following = np.where(direct, np.arange(len(text)), len(text))
    following = np.minimum.accumulate(following[::-1])[::-1]
    last = begin + starts - 1
    needed = np.zeros(len(text) + 1, np.int32)
    np.add.at(needed, begin, 1)
    np.add.at(needed, following[last] + 1, -1)
    needed = np.cumsum(needed[:-1]) > 0

    seeds = np.flatnonzero(needed & direct)
    seeds = sorted_directly(data, text, seeds, np.minimum(seeds + length, ends[np.searchsorted(ends, seeds)]))
    heads = text[seeds]
    waiting: dict[int, list[np.ndarray]] = {}
    order: list[np.ndarray] = []
    for byte in np.flatnonzero(np.bincount(text[needed])).tolist():
        induced = waiting.pop(byte, [])
        wave = np.concatenate(induced) if induced else np.zeros(0, np.int64)
        falling = [wave]
        while len(wave):  # runs of one byte: each suffix brings the one before it
            before = wave[wave > 0] - 1
            wave = before[needed[before] & (text[before] == byte)]
            falling.append(wave)
        bucket = np.concatenate([*falling, seeds[slice(*np.searchsorted(heads, [byte, byte + 1]))]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[needed[before] & (text[before] > byte)]
        kind = text[before]
        place = np.argsort(kind, kind="stable")
        cuts = np.flatnonzero(np.diff(kind[place])) + 1
        for group in np.split(before[place], cuts):
            if len(group):
                waiting.setdefault(int(text[group[0]]), []).append(group)
    order = np.concatenate(order) if order else np.zeros(0, np.int64)
    return order[asked[order]], asked


def repeated_windows(parts: list[bytes], starts: list[int], length: int) -> np.ndarray:
    """For the first ``starts[i]`` windows of each part, whether their ``length`` bytes also start elsewhere."""
    data = b"\0".join([*parts, b""])
    order, asked = sorted_suffixes(data, np.array([len(p) + 1 for p in parts]), np.array(starts), length)
    repeated = np.zeros(len(data), bool)
    windows = (data[p:p + length] for p in order.tolist())
    same = np.fromiter((a == b for a, b in itertools.pairwise(windows)), bool, max(0, len(order) - 1))
    repeated[order[:-1][same]] = True
    repeated[order[1:][same]] = True
    return repeated[asked]
