"""Suffix arrays by induced sorting, written for whole arrays instead of single characters.

A suffix is *larger* (L) or *smaller* (S) than the one after it.  Leftmost-smaller
positions are S positions that follow an L position.  Once the suffixes at these are
in order, one sweep up the buckets of first characters places all L suffixes, and
one sweep down places all S suffixes.
"""

from __future__ import annotations

import numpy as np


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the end counts as smallest."""
    step = np.sign(np.diff(text.astype(np.int64), append=-1))
    # Equal neighbours share the kind of the first later pair that differs.
    at = np.where(step != 0, np.arange(len(text)), len(text) - 1)
    decides = np.minimum.accumulate(at[::-1])[::-1]
    return step[decides] > 0


def _hand_out(text: np.ndarray, found: np.ndarray, waiting: list[list[np.ndarray]]) -> None:
    """Append positions to the queues of their characters, in order."""
    order = np.argsort(text[found], kind="stable")
    found = found[order]
    chars = text[found]
    cuts = np.flatnonzero(np.diff(chars)) + 1
    for part in np.split(found, cuts):
        waiting[text[part[0]]].append(part)


def _sweep(text: np.ndarray, wanted: np.ndarray, seeds: list[np.ndarray], upwards: bool) -> list[np.ndarray]:
    """Place all ``wanted`` suffixes (one kind) from those in ``seeds``; both per first character."""
    waiting: list[list[np.ndarray]] = [[] for _ in seeds]
    if upwards:  # The last suffix follows the empty one, which comes before all others.
        waiting[text[-1]].append(np.array([len(text) - 1]))
    placed = [np.empty(0, np.int64)] * len(seeds)
    for char in range(len(seeds)) if upwards else range(len(seeds) - 1, -1, -1):
        blocks, now = [], waiting[char]
        block = np.concatenate(now) if now else np.empty(0, np.int64)
        while block.size:
            blocks.append(block)
            before = block[block > 0] - 1
            before = before[wanted[before]]
            same = text[before] == char
            if not same.all():
                _hand_out(text, before[~same], waiting)
            block = before[same]
        placed[char] = np.concatenate(blocks) if blocks else placed[char]
        before = seeds[char] if upwards else seeds[char][::-1]
        before = before[before > 0] - 1
        before = before[wanted[before]]
        if before.size:
            _hand_out(text, before, waiting)
    return placed


def _induce(text: np.ndarray, smaller: np.ndarray, least: np.ndarray, size: int) -> np.ndarray:
    """All suffixes in order, from the leftmost-smaller ones in order."""
    chars = text[least]
    order = np.argsort(chars, kind="stable")
    seeds = np.split(least[order], np.searchsorted(chars[order], np.arange(1, size)))
    larger = _sweep(text, ~smaller, seeds, True)
    # Downwards, the largest come first; each bucket is turned round at the end.
    rest = _sweep(text, smaller, larger, False)
    return np.concatenate([x for c in range(size) for x in (larger[c], rest[c][::-1])])


def _sort_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of names, comparing twice as many names each time."""
    rank, width = names, 1
    while True:
        after = np.full(len(rank), 0, np.int64)
        after[:-width or None] = rank[width:] + 1 if width < len(rank) else after[:-width or None]
        pair = rank * (len(rank) + 2) + after
        order = np.argsort(pair, kind="stable")
        fresh = np.cumsum(np.diff(pair[order], prepend=pair[order[0]]) != 0)
        rank = np.empty_like(rank)
        rank[order] = fresh
        if fresh[-1] == len(rank) - 1 or width >= len(rank):
            return order
        width *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of an array of small non-negative integers, in order."""
    if len(text) < 2:
        return np.arange(len(text))
    letters, text = np.unique(text, return_inverse=True)
    smaller = _smaller(text)
    least = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    first = _induce(text, smaller, least, len(letters))
    if len(least) < 2:
        return first
    # The sweeps put leftmost-smaller substrings in order, whatever the order of the seeds.
    is_least = np.zeros(len(text), bool)
    is_least[least] = True
    sorted_least = first[is_least[first]]
    number = np.empty(len(text), np.int64)
    number[least] = np.arange(len(least))
    ends = np.append(least[1:], len(text) - 1)
    lengths = (ends - least + 1)[number[sorted_least]]
    new = np.ones(len(least), bool)
    a, b = sorted_least[:-1], sorted_least[1:]
    same = np.flatnonzero(lengths[:-1] == lengths[1:])
    for n in range(int(lengths.max())):
        if not same.size:
            break
        same = same[text[a[same] + np.minimum(n, lengths[same] - 1)] == text[b[same] + np.minimum(n, lengths[same] - 1)]]
        over = lengths[same] - 1 <= n
        new[same[over] + 1] = False
        same = same[~over]
    # The last substring runs into the end of the text and equals no other.
    at_end = int(np.flatnonzero(sorted_least == least[-1])[0])
    new[at_end] = True
    if at_end + 1 < len(new):
        new[at_end + 1] = True
    names = np.empty(len(least), np.int64)
    names[number[sorted_least]] = np.cumsum(new) - 1
    return _induce(text, smaller, least[_sort_names(names)], len(letters))


def common_prefixes(raw: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Permuted common prefixes: per position, the bytes shared with the suffix before it in ``order``.

    Counted in steps of eight bytes, up to ``limit`` (a multiple of eight), and
    only for the positions in ``order``; these have ``limit`` bytes before them.
    """
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
    shared = np.zeros(len(raw), np.int64)
    here, before = order[1:], order[:-1]
    for n in range(0, limit, 8):
        equal = (eight[here + n] == eight[before + n]).all(axis=1)
        here, before = here[equal], before[equal]
        if not here.size:
            break
        shared[here] = n + 8
    return shared
