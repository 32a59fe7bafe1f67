"""A per-word token id cache for tokenizers that encode each word independently."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tripmart.llm.kernels.words import Words, combine_hashes

# Each slot takes 66 bytes. Words that exceed the byte or token id limit are never cached.
SLOTS = 2**20
WORD_BYTES, WORD_IDS = 24, 10

# The tokenizer is fastest on short texts, so cache misses are batched into lines, separated by a
# rare word.
_SEPARATOR = b" ` "
_WORDS_PER_LINE = 64


class WordCache:
    """A fixed-size, direct-mapped cache: each word maps to one slot and evicts its previous entry.

    Slots store the word's bytes, so hash collisions cannot cause false hits. Periods and commas
    are looked up separately from the preceding word, which leaves far fewer distinct keys.
    """

    def __init__(self, encode: Callable[[Sequence[bytes]], list[bytes]]) -> None:
        self._encode = encode
        self._separator_ids = _deserialize_ids(encode([_SEPARATOR]))
        self._lengths = np.zeros(SLOTS, np.uint8)
        self._spellings = np.zeros((SLOTS, WORD_BYTES // 8), np.uint64)
        self._counts = np.zeros(SLOTS, np.uint8)
        self._ids = np.zeros((SLOTS, WORD_IDS), "<u4")

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the concatenated token ids of each text's words."""
        words = Words(pa.array(texts, pa.large_binary()), stops_apart=True)
        lengths = words.ends - words.starts
        keys = np.zeros((len(words), WORD_BYTES // 8), np.uint64)
        hashes = np.zeros(len(words), np.uint64)
        for column, (indices, chunk) in enumerate(words.eights(WORD_BYTES)):
            keys[indices, column], hashes[indices] = chunk, combine_hashes(
                hashes[indices], chunk
            )
        slots = (hashes % SLOTS).view(np.int64)

        is_hit = self._lengths[slots] == lengths
        for differences in (self._spellings.take(slots, axis=0) ^ keys).T:
            is_hit &= differences == 0
        counts = self._counts[slots].astype(np.int64) * is_hit
        cached_ids = self._ids.take(_expand_ranges(slots * WORD_IDS, counts))

        misses = np.flatnonzero(~is_hit)
        new_ids, counts[misses] = self._encoded(words.spelled(misses))
        ids = np.empty(counts.sum(), "<u4")
        from_cache = np.repeat(is_hit, counts)
        ids[from_cache], ids[~from_cache] = cached_ids, new_ids
        offsets = np.append(0, np.cumsum(counts))

        misses = misses[(lengths[misses] <= WORD_BYTES) & (counts[misses] <= WORD_IDS)]
        misses = misses[np.unique(slots[misses], return_index=True)[1]]
        new_slots = slots[misses]
        new_counts = counts[misses]
        self._lengths[new_slots], self._spellings[new_slots] = (
            lengths[misses],
            keys[misses],
        )
        self._counts[new_slots] = new_counts
        self._ids.put(
            _expand_ranges(new_slots * WORD_IDS, new_counts),
            ids[_expand_ranges(offsets[misses], new_counts)],
        )
        return [
            ids[start:end].tobytes() for start, end in pairwise(offsets[words.firsts])
        ]

    def _encoded(self, word_bytes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-word token counts, encoding each distinct word only once."""
        word_bytes = word_bytes.dictionary_encode()
        distinct = word_bytes.dictionary.to_numpy(False).tolist()
        indices = word_bytes.indices.to_numpy()
        ids, counts = self._together(distinct) or self._one_by_one(distinct)
        return (
            ids[_expand_ranges((np.cumsum(counts) - counts)[indices], counts[indices])],
            counts[indices],
        )

    def _together(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray] | None:
        """Encode words batched into lines, or return None if the separator tokens are ambiguous."""
        lines = [
            _SEPARATOR.join(words[start : start + _WORDS_PER_LINE]) + _SEPARATOR
            for start in range(0, len(words), _WORDS_PER_LINE)
        ]
        ids = _deserialize_ids(self._encode(lines))
        separator_indices = np.flatnonzero(np.isin(ids, self._separator_ids))
        if len(self._separator_ids) != 1 or len(separator_indices) != len(words):
            return None
        return (
            np.delete(ids, separator_indices),
            np.diff(separator_indices, prepend=-1) - 1,
        )

    def _one_by_one(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._encode(words)
        return (
            _deserialize_ids(encoded),
            np.fromiter(map(len, encoded), np.int64) // self._ids.itemsize,
        )


def _deserialize_ids(encoded: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(encoded), "<u4")


def _expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges [start, start + count)."""
    return np.arange(counts.sum()) + np.repeat(
        starts - np.cumsum(counts) + counts, counts
    )
