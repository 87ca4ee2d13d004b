"""Bounded-context suffix indexes of some texts, through which other texts are streamed backwards.

Suffixes are sorted by their first ``length`` symbols only, so those that begin with the same
window stand together. Two structures count a symbol before a row of the transformed text: a wavelet
matrix for large alphabets, and runs for repetitive texts of few symbols.
"""

from __future__ import annotations

import numpy as np

from topicforge.llm.texts import Hashes


def suffix_order(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places sorted by their first ``length`` symbols, and where rows begin that differ in those, and in one fewer.

    Symbols are non-negative; past the end they count as 0. Ranks of short prefixes are packed into
    one number and sorted again, which multiplies the length that they cover.
    """
    ranks, covered = symbols.astype(np.int64), 1

    def packed(offsets: list[int], width: int) -> np.ndarray:
        out = np.zeros(len(ranks), np.int64)
        for offset in offsets:
            out <<= width
            out[: len(out) - offset] |= ranks[offset:] if offset else ranks
        return out

    def cover(size: int) -> list[int]:
        return [*range(0, size - covered, covered), max(0, size - covered)]

    while len(cover(length)) * (width := max(1, int(ranks.max(initial=0)).bit_length())) > 62:
        together = packed([i * covered for i in range(62 // width)], width)
        covered *= 62 // width
        order = np.argsort(together)
        together = together[order]
        ranks[order] = np.cumsum(np.r_[True, together[1:] != together[:-1]])
    whole, shorter = packed(cover(length), width), packed(cover(length - 1), width)
    order = np.argsort(whole)
    heads = [np.r_[True, (x := part[order])[1:] != x[:-1]] for part in (whole, shorter)]
    return order, heads[0], heads[1]


class Bits:
    """A bit vector that counts its set bits before any place."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.r_[packed, np.zeros(16 - len(packed) % 8, np.uint8)].view(np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]

    def rank(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Counts any symbol before any row, one bit level after another."""

    def __init__(self, symbols: np.ndarray, largest: int) -> None:
        self.levels = []
        for level in reversed(range(max(1, largest.bit_length()))):
            bits = (symbols >> level & 1).astype(bool)
            self.levels.append((level, Bits(bits), int(len(bits) - bits.sum())))
            symbols = np.r_[symbols[~bits], symbols[bits]]
        most = 1 << len(self.levels)
        self.start = self._descend(np.arange(most), np.zeros(most, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits, zeros in self.levels:
            ones = bits.rank(at)
            at = np.where(symbol >> level & 1, zeros + ones, at - ones)
        return at

    def count(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._descend(symbol, at) - self.start[symbol]


class Runs:
    """Counts a symbol before any row from the runs of equal symbols, with their total at the end of each run."""

    def __init__(self, symbols: np.ndarray, largest: int) -> None:
        starts = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]][: len(symbols)])
        sizes = np.diff(np.r_[starts, len(symbols)])
        order = np.argsort(symbols[starts], kind="stable")
        heads = symbols[starts][order].astype(np.int64)
        self.span = len(symbols) + 1
        self.keys = np.r_[-1, heads * self.span + starts[order]]
        self.sizes = np.r_[0, sizes[order]]
        total = np.r_[0, 0, np.cumsum(sizes[order])]
        first = np.searchsorted(heads, heads)
        self.before = np.r_[0, total[1:-1] - total[1:][first]]
        self.heads = np.r_[-1, heads]

    def count(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.keys, symbol * self.span + at) - 1
        inside = np.minimum(symbol * self.span + at - self.keys[run], self.sizes[run])
        return np.where(self.heads[run] == symbol, self.before[run] + inside, 0)


class SuffixIndex:
    """Texts with an owner each, as ``symbols`` from 1 to ``largest`` with a 0 after each text."""

    def __init__(self, symbols: np.ndarray, owner_at: np.ndarray, length: int, largest: int, counter: type) -> None:
        order, heads, shorter = suffix_order(symbols, length)
        self.length, self.places = length, order
        self.first = np.minimum.reduceat(owner_at[order], np.flatnonzero(heads))
        self.group = np.cumsum(heads) - 1
        self.wider = np.maximum.accumulate(np.where(shorter, np.arange(len(order)), 0))
        self.counts = counter(symbols[order - 1], largest)
        self.below = np.r_[0, np.cumsum(np.bincount(symbols, minlength=largest + 1))]
        self.hashes = Hashes(np.r_[symbols, np.zeros(length, symbols.dtype)])
        self.shorter = self.hashes.of(order, order + length - 1)

    def rows(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """For each window of the texts at ``starts``, how many rows of the index come before it.

        A step puts one more symbol to the left of each text. Rows that agree with a window in all but its last
        symbol are no longer before it when that symbol drops out, so the count goes back to the first of them.
        ``shorter`` has the windows' hashes without that symbol.
        """
        windows = sizes - self.length + 1
        out, place = np.empty(windows.sum(), np.int64), np.cumsum(windows) - 1
        longest = np.argsort(-sizes, kind="stable")
        last, place, sizes = (starts + sizes - 1)[longest], place[longest], sizes[longest]
        row = np.zeros(len(sizes), np.int64)
        left = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), side="left").tolist()
        for step, active in enumerate(left):
            symbol = symbols[last[:active] - step]
            row = self.below[symbol] + self.counts.count(symbol, row[:active])
            if step >= self.length - 1:
                window = place[:active] - (step - self.length + 1)
                out[window] = row
                before = np.maximum(row - 1, 0)
                row = np.where(self.shorter[before] == shorter[window], self.wider[before], row)
        return out

    def matches(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each window of the texts at ``starts`` the length of its longest match, up to a whole window, and who owns that first.

        The longest match of a window stands next to where it would be sorted in. Owners of shorter matches mean nothing.
        """
        hashes = Hashes(symbols)
        windows = sizes - self.length + 1
        at = np.arange(int(windows.sum())) + np.repeat(starts - np.cumsum(windows) + windows, windows)
        row = self.rows(symbols, starts, sizes, hashes.of(at, at + self.length - 1))
        after = np.minimum(row, len(self.places) - 1)
        lengths = np.where(self.hashes.of(self.places[after], self.places[after] + self.length) == hashes.of(at, at + self.length), self.length, 0)
        part = np.flatnonzero(lengths == 0)
        for near in (after[part], np.maximum(row[part] - 1, 0)):
            lengths[part] = np.maximum(lengths[part], self._common(self.places[near], hashes, at[part]))
        return lengths, self.first[self.group[after]]

    def _common(self, places: np.ndarray, hashes: Hashes, at: np.ndarray) -> np.ndarray:
        """How many symbols, fewer than a window, agree from ``places`` here and from ``at`` there."""
        agree = np.zeros(len(at), np.int64)
        for step in (1 << i for i in reversed(range((self.length - 1).bit_length()))):
            longer = np.minimum(agree + step, self.length - 1)
            agree = np.where(self.hashes.of(places, places + longer) == hashes.of(at, at + longer), longer, agree)
        return agree
