"""Maximal repeats from an enhanced suffix array.

The suffixes of some joined texts are sorted, and neighbours get the length of their common prefix.
The common-prefix intervals of this array form a tree, which one scan with a stack walks bottom-up. An
interval whose suffixes follow different characters can't be extended to the left, so it is a maximal
repeat, and its suffixes are all the places where it occurs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class SuffixArray(NamedTuple):
    """``order`` has the suffixes' starts in sorted order, ``common`` the length of the prefix that each
    shares with the one before it."""

    order: np.ndarray
    common: np.ndarray


class Repeats(NamedTuple):
    """Repeat ``n`` has ``lengths[n]`` bytes and occurs at ``order[firsts[n]:lasts[n]]``."""

    firsts: np.ndarray
    lasts: np.ndarray
    lengths: np.ndarray


def suffix_array(joined: np.ndarray, left: np.ndarray) -> SuffixArray:
    """``left`` has for every byte how many are left in its text, itself included. Prefixes end there.

    Sorts by 8 bytes first and doubles what is sorted by until all ties are broken or the texts end.
    """
    n = len(joined)
    padded = np.append(joined, np.zeros(8, np.uint8))
    head = np.ndarray((n,), ">u8", padded.tobytes(), strides=(1,)).astype(np.uint64)
    cut = np.minimum(left, 8)
    head &= ~np.uint64(0) << (np.uint64(8) * (8 - cut).astype(np.uint64))
    ranks, size = [], 8
    order = np.lexsort((cut, head))
    new = np.append(True, (np.diff(head[order]) != 0) | (np.diff(cut[order]) != 0))
    rank = np.empty(n, np.int64)
    rank[order] = np.cumsum(new)
    ranks.append(rank)
    longest = int(left.max(initial=0))
    while size < longest and not new.all():
        follows = np.zeros(n, np.int64)
        inside = np.flatnonzero(left > size)
        follows[inside] = rank[inside + size]
        key = rank * (n + 1) + follows
        order = np.argsort(key)
        new = np.append(True, np.diff(key[order]) != 0)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        ranks.append(rank)
        size *= 2
    # The ranks of each doubling tell whether two suffixes agree in so many bytes more.
    one, two = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    ends_one, ends_two = one + left[one], two + left[two]
    for level in range(len(ranks) - 1, -1, -1):
        step = 8 << level
        for _ in range(2 if level == len(ranks) - 1 else 1):
            fits = np.flatnonzero((one + step <= ends_one) & (two + step <= ends_two))
            same = fits[ranks[level][one[fits]] == ranks[level][two[fits]]]
            one[same] += step
            two[same] += step
            common[same] += step
    for _ in range(8):
        fits = np.flatnonzero((one < ends_one) & (two < ends_two))
        same = fits[joined[one[fits]] == joined[two[fits]]]
        if not len(same):
            break
        one[same] += 1
        two[same] += 1
        common[same] += 1
    return SuffixArray(order, np.append(0, common))


def maximal_repeats(suffixes: SuffixArray, before: np.ndarray, least: int) -> Repeats:
    """All maximal repeats of ``least`` bytes or more.

    ``before`` has the byte before each position, and a number below 0 of its own where a text starts.
    """
    order, common = suffixes
    # Between two suffixes that share less than ``least`` bytes no interval goes on.
    long = np.flatnonzero(common >= least)
    follows = before[order]
    # Up to which entry the byte before stays the same tells whether an interval is diverse.
    changes = np.cumsum(np.append(0, np.diff(follows) != 0))
    found: list[tuple[int, int, int]] = []
    stack: list[tuple[int, int]] = []  # first entry and length of open intervals
    last = -2
    for at, length in zip(long.tolist(), common[long].tolist()):
        if at != last + 1:
            found += [(first, last + 1, size) for first, size in reversed(stack)]
            stack = []
        first = at - 1
        while stack and stack[-1][1] > length:
            first, size = stack.pop()
            found.append((first, at, size))
        if not stack or stack[-1][1] < length:
            stack.append((first, length))
        last = at
    found += [(first, last + 1, size) for first, size in reversed(stack)]
    firsts, lasts, lengths = np.array(found, np.int64).reshape(-1, 3).T
    diverse = changes[firsts] != changes[lasts - 1]
    return Repeats(firsts[diverse], lasts[diverse], lengths[diverse])


def join_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The joined bytes, each byte's text, how many bytes its text has left, and the byte before it."""
    joined = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts], np.int64)
    text = np.repeat(np.arange(len(texts)), lengths)
    ends = np.cumsum(lengths)
    left = ends[text] - np.arange(len(joined))
    before = np.append(-1, joined[:-1].astype(np.int64))[: len(joined)]
    starts = (ends - lengths)[lengths > 0]
    before[starts] = -1 - np.arange(len(starts))
    return joined, text, left, before


def covered_by_earlier(texts: list[bytes], turn: np.ndarray, least: int) -> np.ndarray:
    """For every joined byte, whether a repeat of ``least`` bytes or more covers it that also occurs in a
    text with a smaller ``turn``."""
    joined, text, left, before = join_texts(texts)
    edges = np.zeros(len(joined) + 1, np.int64)
    if len(joined) > 1:
        suffixes = suffix_array(joined, left)
        repeats = maximal_repeats(suffixes, before, least)
        sizes = repeats.lasts - repeats.firsts
        if len(sizes):
            repeat = np.repeat(np.arange(len(sizes)), sizes)
            begins = np.cumsum(sizes) - sizes
            places = suffixes.order[np.arange(len(repeat)) - begins[repeat] + repeats.firsts[repeat]]
            turns = turn[text[places]]
            later = turns > np.minimum.reduceat(turns, begins)[repeat]
            np.add.at(edges, places[later], 1)
            np.add.at(edges, places[later] + repeats.lengths[repeat[later]], -1)
    return np.cumsum(edges[:-1]) > 0
