"""Suffix order with common-prefix lengths by induced sorting, in numpy.

A suffix is S if it is smaller than the next one, else L; an S suffix behind an L one is
left-most. Left-most suffixes are named by the substrings between them, and the same function
orders the text of their names; a short one is ordered by doubling prefixes instead. All other
suffixes are induced: scanning the suffixes in order puts each one's predecessor behind the last
one with its first symbol. Those buckets are a priority queue of tuples (position, prefix shared
with the tuple before it). A tuple's shared prefix is one symbol longer than the least one
scanned since its bucket last grew.

Queues over ``IN_MEMORY`` bytes live in unnamed scratch files that vanish with their task.
"""

from __future__ import annotations

import tempfile

import numpy as np

IN_MEMORY = 1 << 26
#: Tuples scanned at once.
SCANNED = 1 << 16
#: Names beyond this many are written as two digits, so that buckets hold enough tuples for numpy.
SYMBOLS = 4096
#: Texts of at most so many names are ordered by doubling instead of recursion.
SHORT = 1 << 20
_MOST = np.int32(np.iinfo(np.int32).max)


def _queue(size: int, in_memory: int) -> np.ndarray:
    """Rows for the positions and the shared prefixes of ``size`` tuples."""
    if 8 * size <= in_memory:
        return np.empty((2, size), np.int32)
    return np.memmap(tempfile.TemporaryFile(), np.int32, "w+", shape=(2, size))


def _range_least(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Least of ``values[start:end]`` for many ranges, none empty."""
    level = np.frexp(end - start)[1] - 1
    table = np.empty((level.max() + 1, len(values)), values.dtype)
    table[0] = values
    for k in range(1, len(table)):
        half = 1 << (k - 1)
        table[k] = table[k - 1]
        np.minimum(table[k - 1, :-half], table[k - 1, half:], out=table[k, :-half])
    return np.minimum(table[level, start], table[level, end - (1 << level)])


class _Induction:
    """One text's symbols, their types and runs, and the scan that fills the queues."""

    def __init__(self, text: np.ndarray, in_memory: int):
        self.text, self.in_memory = text, in_memory
        size = len(text)
        change = np.diff(text.astype(np.int32), append=0)
        ends = np.flatnonzero(change)
        lengths = np.diff(ends, prepend=-1)
        self.smaller = np.repeat(change[ends] > 0, lengths)
        #: Equal symbols from each position on.
        self.run = np.repeat(ends, lengths) - np.arange(size) + 1
        self.leftmost = np.flatnonzero(self.smaller[1:] & ~self.smaller[:-1]) + 1
        self.symbols = int(text.max()) + 1

    def order(self, seeds: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All suffixes in order, and what each shares with the one before it.

        ``seeds`` are the left-most suffixes in order, ``shared`` what each shares with its predecessor.
        """
        text, run = self.text, self.run
        counts = np.stack([np.bincount(text[kind], minlength=self.symbols) for kind in (~self.smaller, self.smaller)])
        seeded = np.searchsorted(text[seeds], np.arange(self.symbols + 1))
        larger = _queue(int(counts[0].sum()), self.in_memory)
        smaller = _queue(int(counts[1].sum()), self.in_memory)
        starts = np.cumsum(counts, axis=1) - counts
        tails = starts.copy()

        least = np.full(self.symbols, -1, np.int32)
        none = np.array([-1], np.int32)
        self._scan(np.array([len(text)], np.int32), none, larger, tails[0], least, False)
        for symbol in range(self.symbols):
            at = start = starts[0, symbol]
            while at < tails[0, symbol]:
                upto = min(tails[0, symbol], at + SCANNED)
                self._scan(larger[0, at:upto], larger[1, at:upto], larger, tails[0], least, False)
                at = upto
            first, last = seeded[symbol], seeded[symbol + 1]
            if first < last:
                common = shared[first:last].astype(np.int32)
                common[0] = min(run[larger[0, at - 1]], run[seeds[first]]) if at > start else 0
                for low in range(0, last - first, SCANNED):
                    self._scan(seeds[first + low : min(last, first + low + SCANNED)], common[low : low + SCANNED],
                               larger, tails[0], least, False)

        least = np.full(self.symbols, -1, np.int32)
        order, common = np.empty(len(text), np.int32), np.empty(len(text), np.int32)
        behind = len(text)
        for symbol in range(self.symbols - 1, -1, -1):
            at = start = starts[1, symbol]
            while at < tails[1, symbol]:
                upto = min(tails[1, symbol], at + SCANNED)
                self._scan(smaller[0, at:upto], smaller[1, at:upto], smaller, tails[1], least, True)
                at = upto
            low, high = starts[0, symbol], tails[0, symbol]
            meet = min(run[smaller[0, at - 1]], run[larger[0, high - 1]]) if at > start and high > low else 0
            # From the largest suffix down: S suffixes, then L suffixes.
            order[behind - at + start : behind] = smaller[0, start:at][::-1]
            common[behind - at + start : behind] = np.append(smaller[1, start + 1 : at], meet)[::-1][: at - start]
            behind -= at - start
            order[behind - high + low : behind] = larger[0, low:high]
            common[behind - high + low : behind] = larger[1, low:high]
            behind -= high - low
            scanned = np.append(larger[1, low + 1 : high], meet)[::-1]
            for k in range(0, high - low, SCANNED):
                upto = high - k
                self._scan(larger[0, max(low, upto - SCANNED) : upto][::-1], scanned[k : k + min(SCANNED, upto - low)],
                           smaller, tails[1], least, True)
        return order, common

    def _scan(self, places: np.ndarray, shared: np.ndarray, queue: np.ndarray, tails: np.ndarray, least: np.ndarray,
              smaller: bool) -> None:
        """Queue the predecessors of the suffixes at ``places`` that are of the wanted type.

        ``least`` holds, by symbol, the least shared prefix scanned since its bucket last grew.
        """
        before = places - 1
        at = np.flatnonzero((before >= 0) & (self.smaller[before] == smaller))
        symbol = self.text[before[at]]
        by_symbol = np.argsort(symbol, kind="stable")
        at, symbol = at[by_symbol], symbol[by_symbol]
        if not len(at):
            np.minimum(least, shared.min(), out=least)
            return
        heads = np.concatenate([[0], np.flatnonzero(symbol[1:] != symbol[:-1]) + 1])
        ends = np.concatenate([heads[1:], [len(at)]])
        grown, sizes = symbol[heads], ends - heads
        start = np.empty_like(at)
        start[1:] = at[:-1] + 1
        start[heads] = 0
        common = _range_least(shared, start, at + 1)
        common[heads] = np.minimum(common[heads], least[grown])
        slots = np.arange(len(at)) + np.repeat(tails[grown] - heads, sizes)
        queue[0, slots], queue[1, slots] = before[at], common + 1
        tails[grown] += sizes
        after = np.full(len(shared) + 1, _MOST)
        np.minimum.accumulate(shared[::-1], out=after[-2::-1])
        np.minimum(least, after[0], out=least)
        least[grown] = after[at[ends - 1] + 1]


def _by_doubling(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`suffix_order`, by ranks of prefixes whose length doubles until all differ."""
    size, ranks = len(names), [np.append(np.unique(names, return_inverse=True)[1] + 1, 0)]
    while True:
        rank, ahead = ranks[-1], 1 << (len(ranks) - 1)
        later = np.zeros(size, np.int64)
        later[: max(0, size - ahead)] = rank[ahead:size]
        key = rank[:size] * (size + 1) + later
        order = np.argsort(key, kind="stable")
        differs = np.concatenate([[True], key[order[1:]] != key[order[:-1]]])
        if differs.all():
            break
        rank = np.zeros(size + 1, np.int64)
        rank[order] = np.cumsum(differs)
        ranks.append(rank)
    common = np.zeros(size, np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        one, two = (ranks[k][np.minimum(o + common[1:], size)] for o in (order[:-1], order[1:]))
        common[1:] += ((one == two) & (one > 0)) << k
    return order, common


def suffix_order(text: np.ndarray, in_memory: int = IN_MEMORY, short: int = SHORT) -> tuple[np.ndarray, np.ndarray]:
    """Start of every suffix of ``text`` in order, and the length of its common prefix with the one before.

    ``text`` holds positive integers below 65536; its end counts as smaller than all of them.
    """
    if not len(text):
        return np.empty(0, np.int32), np.empty(0, np.int32)
    text = text.astype(np.uint16)
    induction = _Induction(text, in_memory)
    places = induction.leftmost
    if not len(places):
        return induction.order(places, places)

    # Name the substrings between left-most suffixes: seeds that share one symbol order them.
    seeds = places[np.argsort(text[places], kind="stable")]
    order, common = induction.order(seeds, np.ones(len(seeds), np.int32))
    number = np.full(len(text), -1, np.int32)
    number[places] = np.arange(len(places))
    at = np.flatnonzero(number[order] >= 0)
    found = number[order[at]]
    lengths = np.diff(places, append=len(text)) + 1
    same = np.zeros(len(places), bool)
    if len(places) > 1:
        shared = np.minimum.reduceat(common[: at[-1] + 1], at[:-1] + 1)
        same[1:] = (lengths[found[1:]] == lengths[found[:-1]]) & (shared >= lengths[found[1:]])
    names = np.empty(len(places), np.int64)
    names[found] = np.cumsum(~same)
    del order, common, number

    alike = np.zeros(len(places), np.int32)  # names shared with the left-most suffix before
    if same.any():
        digits = 1
        if len(names) <= short:
            order, common = _by_doubling(names)
        else:
            if names.max() >= SYMBOLS:
                digits, base = 2, int(np.sqrt(names.max())) + 1
                names = np.stack([names // base, names % base], axis=1).ravel() + 1
            order, common = suffix_order(names, in_memory, short)
        at = np.flatnonzero(order % digits == 0)
        found = order[at] // digits
        alike[1:] = np.minimum.reduceat(common[: at[-1] + 1], at[:-1] + 1) // digits
    # Shared names give the start of each common prefix; comparing symbols gives the rest.
    one, two = places[found[:-1]], places[found[1:]]
    shared = np.zeros(len(found), np.int32)
    shared[1:] = places[found[1:] + alike[1:]] - two
    ended = np.append(text, 0)
    open_ = np.arange(1, len(found))
    while len(open_):
        equal = ended[one[open_ - 1] + shared[open_]] == ended[two[open_ - 1] + shared[open_]]
        open_ = open_[equal]
        shared[open_] += 1
    return induction.order(places[found], shared)
