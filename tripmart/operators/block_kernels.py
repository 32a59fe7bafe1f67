"""Arrow kernels that `blocks` runs inside tasks, each on a bounded chunk of rows."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 32 * 1024 * 1024
CHUNK_ROWS = 500_000
ROWS_PER_BATCH = 20_000
ENCODING_SAMPLE_ROWS = 10_000

BLOCK_SCHEMA = "partition int, side int, block binary"

Batches = Iterator[pa.RecordBatch]


def pack(batches: Batches, by: str, side: int) -> Batches:
    """Group each chunk by column `by` and yield a Parquet-encoded `BLOCK_SCHEMA` row per group."""
    for chunk in _iter_chunks(batches):
        partition_ids = chunk[by].to_numpy()
        rows = chunk.drop_columns(by)
        sort_indices = np.argsort(partition_ids, kind="stable")
        groups = np.split(
            sort_indices, np.flatnonzero(np.diff(partition_ids[sort_indices])) + 1
        )
        options = _choose_encodings(
            rows.take(max(groups, key=len)[:ENCODING_SAMPLE_ROWS])
        )
        for row_indices in groups:
            block = _encoded(rows.take(row_indices), **options).to_pybytes()
            yield pa.record_batch(
                {
                    "partition": pa.array([partition_ids[row_indices[0]]], pa.int32()),
                    "side": pa.array([side], pa.int32()),
                    "block": pa.array([block], pa.binary()),
                }
            )


def unpack(batches: Batches, others: Sequence[pa.Schema], how: str) -> Batches:
    """Decode blocks and join the last side to the deduplicated `others` on their shared columns.

    Blocks must be sorted by side. Only the build sides (`others`) are held in memory.
    """
    blocks = (
        pair
        for batch in batches
        for pair in zip(batch["side"].to_pylist(), batch["block"])
    )
    build_tables = [schema.empty_table() for schema in others]
    for side, group in groupby(blocks, itemgetter(0)):
        decoded_batches = (
            batch for _, block in group for batch in _decode_block(block.as_buffer())
        )
        if side < len(others):
            table = pa.Table.from_batches(decoded_batches)
            build_tables[side] = table.group_by(
                table.column_names, use_threads=False
            ).aggregate([])
            continue
        for chunk in _iter_chunks(decoded_batches):
            for build_table in build_tables:
                join_keys = [
                    name
                    for name in build_table.column_names
                    if name in chunk.column_names
                ]
                chunk = chunk.join(
                    build_table, join_keys, join_type=how, use_threads=False
                )
            yield from chunk.to_batches(ROWS_PER_BATCH)


def tally(batches: Batches) -> Batches:
    """Yield each chunk's distinct rows with their `count`, sorted for better compression."""
    for chunk in _iter_chunks(batches):
        groups = chunk.group_by(chunk.column_names, use_threads=False)
        counts = groups.aggregate([([], "count_all")]).select(
            [*chunk.column_names, "count_all"]
        )
        counts = counts.sort_by([(name, "ascending") for name in chunk.column_names])
        yield from counts.rename_columns({"count_all": "count"}).to_batches(
            ROWS_PER_BATCH
        )


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_bytes, num_rows = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        num_bytes = num_bytes + batch.nbytes
        num_rows = num_rows + len(batch)
        if num_bytes >= CHUNK_BYTES or num_rows >= CHUNK_ROWS:
            chunk = pa.Table.from_batches(buffer).combine_chunks()
            buffer, num_bytes, num_rows = [], 0, 0
            yield chunk
    if num_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()
    pa.default_memory_pool().release_unused()


def _choose_encodings(sample: pa.Table) -> dict:
    """Return Parquet options with each column's smallest encoding: plain, dictionary or delta."""

    def measure_sizes(**options) -> list[int]:
        row_group = pq.read_metadata(
            pa.BufferReader(_encoded(sample, **options))
        ).row_group(0)
        return [
            row_group.column(index).total_compressed_size
            for index in range(sample.num_columns)
        ]

    integer_cols = [
        field.name for field in sample.schema if pa.types.is_integer(field.type)
    ]
    delta_encodings = dict.fromkeys(integer_cols, "DELTA_BINARY_PACKED")
    sizes_by_encoding = [
        measure_sizes(use_dictionary=False),
        measure_sizes(use_dictionary=True),
        measure_sizes(use_dictionary=False, column_encoding=delta_encodings),
    ]
    best_encoding = dict(zip(sample.column_names, np.argmin(sizes_by_encoding, axis=0)))
    return {
        "use_dictionary": [name for name in best_encoding if best_encoding[name] == 1],
        "column_encoding": {
            name: delta_encodings[name]
            for name in delta_encodings
            if best_encoding[name] == 2
        },
    }


def _encoded(rows: pa.Table, **options) -> pa.Buffer:
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        write_statistics=False,
        store_schema=False,
        **options,
    )
    return sink.getvalue()


def _decode_block(block: pa.Buffer) -> list[pa.RecordBatch]:
    return pq.ParquetFile(pa.BufferReader(block)).read(use_threads=False).to_batches()
