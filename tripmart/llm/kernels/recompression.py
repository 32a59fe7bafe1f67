"""Recompression of word sequences (Jeż, "Recompression: a simple and powerful technique", 2016).

Each round first replaces every run of one symbol with a new symbol, and then every pair of a "left"
and a "right" symbol. Symbol ids and left/right assignments are content hashes, so all tasks build
the same grammar, and identical passages parse identically except near their boundaries.

To track these boundary effects, each symbol carries its *context*: the range of words inspected to
build it. Any text that contains these words has the same symbol, with the same context, at that
position. Context start and end offsets are both non-decreasing along the text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tripmart.llm.kernels.words import Words, combine_hashes, mix64


class Symbols(NamedTuple):
    """Parallel arrays of each symbol's hash (`name`), word span [start, end) and context [low, high)."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def at(self, mask: np.ndarray) -> Symbols:
        indices = np.flatnonzero(mask)
        return self._make(field[indices] for field in self)


# The symbols of the next level, and the indices of their first and last children in the level below.
Level = tuple[Symbols, np.ndarray, np.ndarray]


def find_spanning_symbols(words: Words, min_words: int, max_context: int) -> Symbols:
    """Find the lowest-level symbols that span at least `min_words` words.

    Only returns symbols whose context lies within one text and has at most `max_context` words.
    """
    word_hashes = words.names()
    start = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(word_hashes, start, start + 1, start, start + 1)
    results = []
    has_spanning_child = np.zeros(len(words), bool)
    step = 0
    while True:
        context_fits = symbols.high - symbols.low <= max_context
        is_spanning = symbols.end - symbols.start >= min_words
        results.append(symbols.at(context_fits & is_spanning & ~has_spanning_child))
        if not (context_fits & ~is_spanning).any():
            break
        level = (
            _compress_pairs(symbols, step)
            if step % 2
            else _compress_runs(symbols, word_hashes)
        )
        symbols, first, last = level
        has_spanning_child = is_spanning[first] | is_spanning[last]
        step = step + 1

    symbols = Symbols(*map(np.concatenate, zip(*results)))
    symbols = symbols.at((symbols.low >= 0) & (symbols.high <= len(words)))
    return symbols.at(words.rows[symbols.low] == words.rows[symbols.high - 1])


def hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, width: int, seed: int
) -> np.ndarray:
    """Hash the window of `width` words at each of `starts`. Each seed gives independent hashes."""
    base = int(mix64(np.array([seed], np.uint64))[0]) // 8 * 8 + 5
    powers = np.cumprod(np.full(len(word_hashes), base, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(word_hashes), pow(base, -1, 2**64), np.uint64)
    )
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(mix64(word_hashes + np.uint64(seed)) * powers, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]
    )


def _compress_runs(symbols: Symbols, word_hashes: np.ndarray) -> Level:
    # A neighbour whose nearest word differs can't be the same symbol, so only that word is needed
    # as context.
    low = np.minimum(symbols.low, symbols.start - 1)
    high = np.maximum(symbols.high, symbols.end + 1)
    first_hashes = word_hashes[symbols.start]
    last_hashes = word_hashes[symbols.end - 1]
    ambiguous = np.flatnonzero(last_hashes[:-1] == last_hashes[1:])
    low[ambiguous + 1] = symbols.low[ambiguous]
    ambiguous = np.flatnonzero(first_hashes[:-1] == first_hashes[1:])
    high[ambiguous] = symbols.high[ambiguous + 1]

    equals_next = symbols.name[:-1] == symbols.name[1:]
    merged, first, last = _merge(symbols._replace(low=low, high=high), equals_next)
    runs = np.flatnonzero(first < last)
    merged.name[runs] = combine_hashes(
        merged.name[runs], (last[runs] - first[runs]).astype(np.uint64)
    )
    return merged, first, last


def _compress_pairs(symbols: Symbols, step: int) -> Level:
    is_left = mix64(symbols.name + np.uint64(step)).view(np.int64) < 0
    # Extend a left symbol's context over the next symbol, and a right symbol's over the previous.
    prev_low = np.concatenate([symbols.low[:1] - 1, symbols.low[:-1]])
    next_high = np.concatenate([symbols.high[1:], symbols.high[-1:] + 1])
    low = prev_low + (symbols.low - prev_low) * is_left
    high = symbols.high + (next_high - symbols.high) * is_left

    merged, first, last = _merge(
        symbols._replace(low=low, high=high), is_left[:-1] & ~is_left[1:]
    )
    pairs = np.flatnonzero(first < last)
    merged.name[pairs] = combine_hashes(merged.name[pairs], symbols.name[last[pairs]])
    return merged, first, last


def _merge(symbols: Symbols, merge_with_next: np.ndarray) -> Level:
    """Merge each group of adjacent symbols into one, which keeps the first symbol's hash."""
    boundaries = np.flatnonzero(~merge_with_next)
    first = np.append(0, boundaries + 1)
    last = np.append(boundaries, len(merge_with_next))
    hashes, start, end, low, high = symbols
    return (
        Symbols(hashes[first], start[first], end[last], low[first], high[last]),
        first,
        last,
    )
