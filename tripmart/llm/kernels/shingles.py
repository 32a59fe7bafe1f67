"""Word n-gram (shingle) sets for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmart.llm.kernels.words import Words, combine_hashes


def ngram_hash_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct n-gram hashes of each text, with A-Z lowercased.

    A text with fewer than `n` words is treated as a single n-gram.
    """
    words = Words(pc.ascii_lower(texts))
    word_hashes = words.names()
    remaining = words.remaining()
    ngrams = word_hashes.copy()
    for shift in range(1, n):
        extended = combine_hashes(ngrams[:-shift], word_hashes[shift:])
        np.copyto(ngrams[:-shift], extended, where=remaining[:-shift] > shift)

    ngrams = ngrams.view(np.int64)
    counts = np.minimum(words.counts, np.maximum(words.counts - n + 1, 1))
    return [
        _deduplicate_sorted(ngrams[start : start + count])
        for start, count in zip(words.firsts, counts)
    ]


def _deduplicate_sorted(ngrams: np.ndarray) -> np.ndarray:
    ngrams = np.sort(ngrams)
    return np.concatenate([ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]]])
