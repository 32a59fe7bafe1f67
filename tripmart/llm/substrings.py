"""Substring deduplication: remove long passages that also occur in an earlier document.

Shuffling a hash of every window of every text would move many times the corpus size. Instead:

1. Parse texts by recompression, which produces about one high-level symbol per 14 words. Identical
   windows have identical interior symbols.
2. Group the symbols across the corpus. A symbol unique to one document proves that no window
   containing it occurs elsewhere.
3. Verify each remaining window, whose interior symbols are all shared, using a 96-bit hash of its
   words.
4. Remove the duplicate windows from the texts.

No step generates document pairs, and no task collects all documents containing a passage. The
earliest document is found by partial aggregation and joined back to the rest with a salted join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.columns import with_struct_fields
from tripmart.llm.documents import (
    KEY,
    SMALL_ARROW_BATCH_CONF,
    join_as_struct,
    select_keyed_texts,
)
from tripmart.llm.joins import salted_join
from tripmart.llm.kernels.recompression import find_spanning_symbols, hash_windows
from tripmart.llm.kernels.words import (
    Words,
    split_batches_by_bytes,
    byte_slices,
    span_mask,
    flatten_lists,
    unflatten_lists,
)
from tripmart.storage.scratch import ScratchTables

WINDOW_WORDS = 50

# Window-to-symbol length ratio at which nearly every window contains a symbol's full context.
_WINDOW_PER_SYMBOL = 6


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from `text` every run of `window` words that also occurs under a smaller `doc_id`.

    Adds `n_words` (before removal), `n_removed` and `removed_spans` ([start, end) word ranges).
    Windows are matched on the original input. Remaining text keeps its spacing and line breaks.

    Repeats within a document are kept. Rows with the same id aren't deduplicated against each
    other, and rows with a null id are excluded from matching. A text with nothing to remove is
    returned unchanged, including one that is null, empty or shorter than a window.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    with ScratchTables(SMALL_ARROW_BATCH_CONF) as scratch:
        unique_windows = scratch.store(
            _find_unique_windows(_extract_symbols(texts, window))
        )
        candidates = scratch.store(
            _find_candidate_windows(texts, unique_windows, window)
        )
        scratch.keep_only(candidates)
        first_occurrences = scratch.store(_find_first_occurrences(candidates))
        duplicates = scratch.result(
            _find_duplicate_windows(candidates, first_occurrences)
        )
    docs, match_col = join_as_struct(docs, duplicates)
    return with_struct_fields(
        docs, _remove_windows(F.col("text"), F.col(match_col)["starts"], window)
    ).drop(match_col)


def _extract_symbols(texts: DataFrame, window: int) -> DataFrame:
    """Return each high-level symbol and the windows it is interior to, packed as `first << 32 | end`."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = Words(batch["text"])
            symbols = find_spanning_symbols(words, window // _WINDOW_PER_SYMBOL, window)
            rows = words.rows[symbols.start]
            first = np.maximum(symbols.high - window - words.firsts[rows], 0)
            end = symbols.low + 1 - words.firsts[rows]
            yield _keyed(
                batch,
                rows,
                symbol=symbols.name.view(np.int64),
                windows=first << 32 | end,
            )

    schema = "doc_id bigint, variant bigint, symbol bigint, windows bigint"
    return select_keyed_texts(texts).mapInArrow(parse_batches, schema)


def _find_unique_windows(symbols: DataFrame) -> DataFrame:
    """Collect each document's window ranges that contain a globally unique symbol."""
    return (
        symbols.groupBy("symbol")
        .agg(
            F.count("*").alias("uses"),
            *(F.min(name).alias(name) for name in (*KEY, "windows")),
        )
        .filter(F.col("uses") == 1)
        .groupBy(*KEY)
        .agg(F.collect_list("windows").alias("cleared"))
    )


def _find_candidate_windows(
    texts: DataFrame, unique_windows: DataFrame, window: int
) -> DataFrame:
    """Return the `_distinct_windows` of each document, excluding those known to be unique."""

    def hash_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = Words(batch["text"])
            rows, spans = flatten_lists(batch["cleared"])
            spans = spans.to_numpy()
            row_offsets = words.firsts[rows]
            is_unique = span_mask(
                len(words),
                row_offsets + (spans >> 32),
                row_offsets + (spans & 0xFFFFFFFF),
            )
            starts = np.flatnonzero(~is_unique & (words.remaining() >= window))
            if len(starts):
                yield _distinct_windows(batch, words, starts, window)

    texts, match_col = join_as_struct(select_keyed_texts(texts), unique_windows)
    return texts.select(*KEY, "text", f"{match_col}.cleared").mapInArrow(
        hash_candidates,
        "doc_id bigint, variant bigint, name bigint, check int,"
        " start int, later_starts array<int>, beaten boolean",
    )


def _distinct_windows(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, window: int
) -> pa.RecordBatch:
    """Return one row per document and window hash (`name`, `check`).

    `beaten` flags windows that also occur under a smaller `doc_id` in this batch.
    """
    word_hashes, rows = words.names(), words.rows[starts]
    window_hash = hash_windows(word_hashes, starts, window, seed=1).view(np.int64)
    checksum = hash_windows(word_hashes, starts, window, seed=2).astype(np.int32)
    doc_id, start = batch["doc_id"].to_numpy()[rows], (
        starts - words.firsts[rows]
    ).astype(np.int32)

    order = np.lexsort((doc_id, window_hash))
    window_hash, checksum, doc_id, rows, start = (
        field[order] for field in (window_hash, checksum, doc_id, rows, start)
    )
    is_new_hash = np.append(
        True, (window_hash[1:] != window_hash[:-1]) | (checksum[1:] != checksum[:-1])
    )
    is_new_row = is_new_hash | np.append(True, rows[1:] != rows[:-1])
    is_duplicate = doc_id > doc_id[is_new_hash][np.cumsum(is_new_hash) - 1]
    later_starts = unflatten_lists(
        is_new_row.sum(), np.cumsum(is_new_row)[~is_new_row] - 1, start[~is_new_row]
    )

    # Restore text order so ids and start offsets compress well in the shuffle.
    text_order = np.argsort(order[is_new_row])
    first = np.flatnonzero(is_new_row)[text_order]
    return _keyed(
        batch,
        rows[first],
        name=window_hash[first],
        check=checksum[first],
        start=start[first],
        later_starts=later_starts.take(text_order),
        beaten=is_duplicate[first],
    )


def _find_first_occurrences(candidates: DataFrame) -> DataFrame:
    """Return the `earliest` id of each window that has multiple ids after in-batch deduplication."""
    return (
        candidates.filter(~F.col("beaten"))
        .groupBy("name", "check")
        .agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
        .filter(F.col("earliest") < F.col("latest"))
        .drop("latest")
    )


def _find_duplicate_windows(
    candidates: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Collect, per document, the `starts` of windows that also occur under a smaller `doc_id`."""
    return (
        salted_join(
            candidates.filter(~F.col("beaten")),
            first_occurrences,
            ["name", "check"],
            KEY,
        )
        .filter(F.col("doc_id") > F.col("earliest"))
        .drop("earliest")
        .unionByName(candidates.filter("beaten"))
        .withColumn("start", F.explode(F.array_append("later_starts", F.col("start"))))
        .groupBy(*KEY)
        .agg(F.collect_set("start").alias("starts"))
    )


def _remove_windows(text: Column, starts: Column, window: int) -> Column:
    result_schema = (
        "text string, n_words bigint, n_removed bigint,"
        " removed_spans array<struct<start: bigint, end: bigint>>"
    )

    @F.arrow_udf(result_schema)
    def remove_windows_udf(texts: pa.Array, window_starts: pa.Array) -> pa.Array:
        parts = [
            _remove_windows_arrow(texts[rows], window_starts[rows], window)
            for rows in byte_slices(texts)
        ]
        return pa.concat_arrays(parts)

    return remove_windows_udf(text, starts)


def _remove_windows_arrow(
    texts: pa.Array, starts: pa.ListArray, window: int
) -> pa.StructArray:
    words = Words(texts)
    rows, starts = flatten_lists(starts)
    starts = words.firsts[rows] + starts.to_numpy()
    is_removed = span_mask(len(words), starts, starts + window)

    continues_span = np.zeros(len(words) + 1, bool)
    continues_span[1:-1] = is_removed[:-1] & is_removed[1:]
    continues_span[words.firsts] = False
    first = np.flatnonzero(is_removed & ~continues_span[:-1])
    last = np.flatnonzero(is_removed & ~continues_span[1:])
    rows = words.rows[first]
    row_offsets = words.firsts[words.rows[first]]
    spans = pa.StructArray.from_arrays(
        [first - row_offsets, last + 1 - row_offsets], ["start", "end"]
    )

    cleaned_texts = _remove_word_spans(words, first, last).cast(pa.string())
    fields = {
        "text": pc.if_else(texts.is_valid(), cleaned_texts, None),
        "n_words": words.counts,
        "n_removed": np.bincount(words.rows[is_removed], minlength=len(texts)),
        "removed_spans": unflatten_lists(len(texts), rows, spans),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _remove_word_spans(words: Words, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """Remove each inclusive word span [`first`, `last`] along with one adjacent run of whitespace."""
    rows = words.rows[first]
    is_prefix = first == words.firsts[rows]
    is_suffix = last + 1 == words.firsts[rows + 1]
    next_word_start = words.starts[np.minimum(last + 1, len(words) - 1)]
    begin = np.where(is_prefix, words.offsets[rows], words.ends[first - 1])
    end = np.where(
        is_suffix,
        words.offsets[rows + 1],
        np.where(is_prefix, next_word_start, words.ends[last]),
    )

    boundaries = np.concatenate(
        [[0], np.column_stack([begin, end]).ravel(), [len(words.data)]]
    )
    data = words.data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    cum_removed_bytes = np.append(0, np.cumsum(end - begin))
    offsets = (
        words.offsets
        - cum_removed_bytes[np.searchsorted(rows, np.arange(len(words.offsets)))]
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def _keyed(
    batch: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({name: batch[name].take(rows) for name in KEY} | columns)
