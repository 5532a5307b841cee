"""An FM-index over a shard of text: finds every place of many phrases at once, without scanning for each."""

from __future__ import annotations

import numpy as np


class Ranks:
    """A wavelet tree over small integers: how often a symbol comes before a position."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels, order = [], symbols
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            ones = (order >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(ones) - int(ones.sum())))
            order = np.concatenate([order[ones == 0], order[ones == 1]])

    def before(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """For each pair, the occurrences of the symbol before the position."""
        low = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            low = np.where(one, zeros + ones[low], low - ones[low])
            at = np.where(one, zeros + ones[at], at - ones[at])
        return at - low


class FMIndex:
    """Indexes one sequence of positive integers in which 0 ends each stretch; phrases don't run across a 0."""

    def __init__(self, symbols: np.ndarray, largest: int, every: int = 8):
        order = suffix_order(symbols)
        last = symbols[order - 1]
        self.symbols = last
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=largest + 1))])
        self.ranks = Ranks(last, largest)
        kept = (order % every == 0) | (last == 0)
        self.kept, self.kept_before, self.places = kept, np.concatenate([[0], np.cumsum(kept)]), order[kept]

    def ranges(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of `phrases`, the range of suffixes that begin with it, found from its last symbol backwards."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.symbols), np.int64)
        for symbol in phrases.T[::-1]:
            low, high = (self.first[symbol] + self.ranks.before(symbol, x) for x in (low, high))
        return low, np.maximum(low, high)

    def places_of(self, rows: np.ndarray) -> np.ndarray:
        """Where these suffixes begin: step back to the nearest sampled one and add the steps."""
        found, steps, open_ = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        while len(open_):
            at = rows[open_]
            done = self.kept[at]
            found[open_[done]] = self.places[self.kept_before[at[done]]] + steps
            open_, at, steps = open_[~done], at[~done], steps + 1
            rows[open_] = self.first[self.symbols[at]] + self.ranks.before(self.symbols[at], at)
        return found


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Begin positions of the suffixes in order. Each 0 counts as smaller than the zeros after it, so that none tie."""
    n, zero = len(symbols), symbols == 0
    rank = np.where(zero, np.cumsum(zero) - 1, symbols.astype(np.int64) + int(zero.sum()))
    width = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: max(0, n - width)] = rank[width:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if rank[order[-1]] == n - 1:
            return order
        width *= 2
