"""Word splitting and hashing for batches of texts, operating directly on Arrow buffers.

Words are identified by a 64-bit content hash, so they are consistent across tasks without a shared
dictionary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Small enough for a batch's working arrays to fit in the CPU cache.
BATCH_BYTES = 256 * 1024

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_MAX_SHORT_WORD_BYTES = 32
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    hashes = (hashes ^ (hashes >> 30)) * _FIRST_MULTIPLIER
    hashes = (hashes ^ (hashes >> 27)) * _SECOND_MULTIPLIER
    return hashes ^ (hashes >> 31)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * _GOLDEN_GAMMA + right)


def byte_slices(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return contiguous slices of about `target_bytes`. A slice may exceed it by up to one text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.unique(
        (np.cumsum(lengths) - lengths) // target_bytes, return_index=True
    )[1].tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each batch into smaller batches using the `byte_slices` of its `text` column."""
    for batch in batches:
        for row_slice in byte_slices(batch["text"]):
            yield batch[row_slice]


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, treating nulls as empty and replacing invalid UTF-8."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    return [text.decode(errors="replace") for text in raw.to_pylist()]


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` that is true within any span [start, end)."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the parent row index of each list element, and the flattened elements."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def unflatten_lists(
    num_lists: int, row_indices: np.ndarray, elements: np.ndarray | pa.Array
) -> pa.ListArray:
    """Rebuild `num_lists` lists from the output of `flatten_lists`. `row_indices` must be sorted."""
    offsets = np.searchsorted(row_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, elements)


class Words:
    """The words of a batch of texts, stored as offsets into one contiguous buffer.

    Word i is `data[starts[i]:ends[i]]` and belongs to text `rows[i]`. Text r has the words from
    `firsts[r]` up to `firsts[r + 1]`, and the bytes from `offsets[r]` up to `offsets[r + 1]`.
    With `stops_apart`, a period or comma that follows a letter a-z starts a new word.
    """

    def __init__(self, texts: pa.Array, stops_apart: bool = False) -> None:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

        is_word_byte = np.zeros(len(self.data) + 2, bool)
        is_word_byte[1:-1] = (self.data != 0x20) & (
            (self.data < 0x09) | (self.data > 0x0D)
        )
        continues_word = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.offsets] = False
        if stops_apart:
            punct_indices = np.flatnonzero(
                (self.data == ord(".")) | (self.data == ord(","))
            )
            continues_word[punct_indices] &= (
                self.data[punct_indices - 1] < ord("a")
            ) | (self.data[punct_indices - 1] > ord("z"))
        self.starts = np.flatnonzero(is_word_byte[1:] & ~continues_word)
        self.ends = np.flatnonzero(is_word_byte[:-1] & ~continues_word)

        self.firsts = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.firsts)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.firsts[1:][self.rows] - np.arange(len(self))

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at `indices`."""
        offsets = np.append(
            np.column_stack([self.starts[indices], self.ends[indices]]), len(self.data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        with_gaps = pa.Array.from_buffers(pa.large_binary(), 2 * len(indices), buffers)
        return with_gaps.take(2 * np.arange(len(indices)))

    def names(self) -> np.ndarray:
        """Return the 64-bit hash of each word. Short words are hashed in 8-byte chunks."""
        hashes = (self.ends - self.starts).astype(np.uint64)
        for indices, chunk in self.eights(_MAX_SHORT_WORD_BYTES):
            hashes[indices] = combine_hashes(hashes[indices], chunk)
        for i in np.flatnonzero(self.ends - self.starts > _MAX_SHORT_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def eights(self, max_bytes: int) -> Iterator[tuple[np.ndarray | slice, np.ndarray]]:
        """Iterate over the first `max_bytes` of each word in 8-byte chunks.

        Yields the indices of the words long enough to reach each chunk, and their bytes as uint64.
        """
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        for offset in range(0, max_bytes, 8):
            indices = np.flatnonzero(lengths > offset) if offset else slice(None)
            mask = _BYTE_MASKS[np.minimum(lengths[indices] - offset, 8)]
            yield indices, uint64_view[self.starts[indices] + offset] & mask
