"""Suffix sorting by induction, with queues that move to disk when they grow.

A suffix is of type S if it is smaller than the suffix one symbol later, else L.
Sorting only the leftmost S suffix of every run (S*) is enough: scanning all
suffixes in ascending order yields the L suffixes, each put into its queue by its
predecessor's rank, and a descending scan yields the S suffixes.  The S* suffixes
themselves are sorted by the same scans, which name the text between them, and by
sorting the string of names, recursively.

Every scan handles a whole batch of suffixes at once with numpy.  Queues hold one
first-in first-out list per symbol, so taking the smallest entry is taking the
next one of the smallest symbol; past ``QUEUE_ENTRIES`` their lists go to a
temporary file that vanishes with the queue.
"""

from __future__ import annotations

import tempfile

import numpy as np

QUEUE_ENTRIES = 8_000_000
# Strings of names up to this length are sorted directly.
DIRECT_SORT = 4_000_000


class SuffixQueue:
    """Suffixes by symbol, in the order in which they were added."""

    def __init__(self, symbols: int, memory: int = QUEUE_ENTRIES):
        self._lists: list[list[np.ndarray | tuple[int, int]]] = [[] for _ in range(symbols)]
        self._memory, self._held, self._file = memory, 0, None

    def add(self, suffixes: np.ndarray, symbols: np.ndarray) -> None:
        if not len(suffixes):
            return
        order = np.argsort(symbols, kind="stable")
        suffixes, symbols = suffixes[order], symbols[order]
        bounds = [0, *(np.flatnonzero(symbols[1:] != symbols[:-1]) + 1).tolist(), len(symbols)]
        for a, b in zip(bounds, bounds[1:]):
            self._lists[symbols[a]].append(suffixes[a:b])
        self._held += len(suffixes)
        if self._held > self._memory:
            self._spill()

    def _spill(self) -> None:
        if self._file is None:
            self._file = tempfile.TemporaryFile()
        self._file.seek(0, 2)
        for entries in self._lists:
            for k, part in enumerate(entries):
                if isinstance(part, np.ndarray):
                    entries[k] = (self._file.tell(), len(part))
                    self._file.write(part.astype(np.int64).tobytes())
        self._held = 0

    def take(self, symbol: int) -> np.ndarray:
        """All suffixes now in the symbol's list, which is empty afterwards."""
        parts, self._lists[symbol] = self._lists[symbol], []
        for k, part in enumerate(parts):
            if isinstance(part, tuple):
                self._file.seek(part[0])
                parts[k] = np.frombuffer(self._file.read(8 * part[1]), dtype=np.int64)
            else:
                self._held -= len(part)
        return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)


def _s_types(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is of type S; the last one, the end mark, is."""
    n = len(text)
    decided = np.append(text[:-1] != text[1:], True)
    smaller = np.append(text[:-1] < text[1:], True)
    # A symbol equal to its successor has the type of the first one after it that differs.
    places = np.where(decided, np.arange(n), n)
    return smaller[np.minimum.accumulate(places[::-1])[::-1]]


def _scan(text: np.ndarray, symbols: int, starts: np.ndarray) -> np.ndarray:
    """All suffixes in the order that the S* suffixes, given in theirs, induce."""
    seeds = SuffixQueue(symbols)
    seeds.add(starts, text[starts])
    queue, large = SuffixQueue(symbols), SuffixQueue(symbols)
    for symbol in range(symbols):
        while len(batch := queue.take(symbol)):
            large.add(batch, text[batch])
            before = batch[batch > 0] - 1
            before = before[text[before] >= symbol]
            queue.add(before, text[before])
        batch = seeds.take(symbol)
        before = batch[batch > 0] - 1
        before = before[text[before] > symbol]
        queue.add(before, text[before])
    done: list[np.ndarray] = []
    queue.add(np.array([len(text) - 1]), text[-1:])
    for symbol in reversed(range(symbols)):
        while len(batch := queue.take(symbol)):
            done.append(batch)
            before = batch[batch > 0] - 1
            before = before[text[before] <= symbol]
            queue.add(before, text[before])
        batch = large.take(symbol)[::-1]
        done.append(batch)
        before = batch[batch > 0] - 1
        before = before[text[before] < symbol]
        queue.add(before, text[before])
    return np.concatenate(done)[::-1]


def _direct(names: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of a short string, sorted by at least their first ``depth`` symbols."""
    rank, known, n = names.astype(np.int64), 1, len(names)
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[:n - known] = rank[known:] + 1
        key = rank * (n + 2) + after
        order = np.argsort(key)
        new = np.empty(n, dtype=np.int64)
        new[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        rank, known = new, 2 * known
        if known >= depth or rank[order[-1]] == n - 1:
            return order


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``text`` sorted by at least their first ``depth`` symbols.

    Symbols are small integers from 0; the last one is 0 and occurs nowhere else.
    """
    symbols, is_s = int(text.max()) + 1, _s_types(text)
    stars = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1
    if len(stars) < 2:
        return _scan(text, symbols, stars)
    sorted_stars = _scan(text, symbols, stars)
    is_star = np.zeros(len(text), dtype=bool)
    is_star[stars] = True
    sorted_stars = sorted_stars[is_star[sorted_stars]]

    # Equal pieces of text from one S* position to the next get equal names.
    place = np.zeros(len(text), dtype=np.int64)
    place[stars] = np.arange(len(stars))
    ends = np.append(stars[1:], len(text) - 1)[place[sorted_stars]] + 1
    lengths = ends - sorted_stars
    same = np.append(False, lengths[1:] == lengths[:-1])
    step = 0
    while len(left := np.flatnonzero(same & (lengths > step))):
        same[left] = text[sorted_stars[left] + step] == text[sorted_stars[left - 1] + step]
        step += 1
    names = np.empty(len(stars), dtype=np.int64)
    names[place[sorted_stars]] = np.cumsum(~same) - 1
    if names.max() == len(names) - 1:
        return _scan(text, symbols, sorted_stars)
    # Each name stands for at least two more symbols of text.
    fewer = depth // 2 + 1
    order = _direct(names, fewer) if len(names) <= DIRECT_SORT else suffix_order(names, fewer)
    return _scan(text, symbols, stars[order])


def equal_to_previous(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares its first ``length`` symbols with the one sorted before it."""
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    inside = order < len(windows)
    same = np.zeros(len(order), dtype=bool)
    pairs = np.flatnonzero(inside[1:] & inside[:-1]) + 1
    for a in range(0, len(pairs), 1 << 18):
        part = pairs[a:a + (1 << 18)]
        same[part] = (windows[order[part]] == windows[order[part - 1]]).all(axis=1)
    return same
