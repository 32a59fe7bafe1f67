"""Best-fit packing of documents into training sequences, planned from a length histogram.

Best-fit decreasing only needs the number of pieces of each length. The histogram has at most as
many rows as a sequence has tokens, regardless of corpus size, so the plan is computed on the
driver and is as good as packing all pieces on a single machine. Each piece is then joined to its
planned slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.columns import hashable_columns, unique_column_name
from tripmart.llm.documents import SMALL_ARROW_BATCH_CONF
from tripmart.llm.kernels.encoders import ID_BYTES
from tripmart.llm.kernels.words import split_batches_by_bytes
from tripmart.llm.tokens import encode_parts, broadcast_encoder
from tripmart.operators.skew import detect_hot_keys, assign_salt
from tripmart.session import shuffle_partitions
from tripmart.storage.scratch import ScratchTables

SEQUENCE_TOKENS = 4096

# Plans with up to this many rows (48 bytes each) are broadcast. Larger plans are shuffled.
MAX_BROADCAST_SLOTS = 1_000_000


class SlotRange(NamedTuple):
    """Slots for the pieces of a given `length` with ranks in [`first_rank`, `end_rank`).

    Pieces are assigned to consecutive sequences starting at `first_sequence`. Each sequence holds
    `per_sequence` of them, placed contiguously from `first_offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: str, eos_token_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and split it only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (0-based), `start` (token offset in the document), `length` and `ids`
    (little-endian uint32). A null or empty text yields one piece containing only `eos_token_id`.
    All rows are encoded, including those with null or duplicate ids. Other columns are dropped.
    """
    encoder = broadcast_encoder(docs.sparkSession, vocabulary)
    eos_bytes = eos_token_id.to_bytes(ID_BYTES, "little")
    stride = capacity * ID_BYTES

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            pieces = []
            for row, parts in groupby(
                encode_parts(encoder.value, batch["text"]), itemgetter(0)
            ):
                ids = b"".join(part for _, part in parts) + eos_bytes
                pieces += [
                    (row, pos // stride, ids[pos : pos + stride])
                    for pos in range(0, len(ids), stride)
                ]
            rows, piece_indices, ids = map(list, zip(*pieces))
            columns = [
                batch["doc_id"].take(rows),
                pa.array(piece_indices, pa.int32()),
                pa.array(ids),
            ]
            yield pa.record_batch(columns, ["doc_id", "piece", "ids"])

    return (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .mapInArrow(tokenize_batches, "doc_id bigint, piece int, ids binary")
        .withColumn("start", F.col("piece").cast("bigint") * capacity)
        .withColumn("length", (F.length("ids") / ID_BYTES).cast("bigint"))
        .select("doc_id", "piece", "start", "length", "ids")
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` from 1 to `capacity`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Every row gets its own
    slot, including duplicates. Assignment is deterministic unless a row has enough duplicates to
    be salted across tasks. Rows with a null or out-of-range length get nulls.
    """
    pieces = pieces.drop("sequence_id", "offset")
    hash_col = unique_column_name(pieces, "draw")
    row_id_col = unique_column_name(pieces, "serial")
    sort_keys = {
        hash_col: F.xxhash64(*hashable_columns(pieces)),
        row_id_col: F.monotonically_increasing_id(),
    }
    with ScratchTables(SMALL_ARROW_BATCH_CONF) as scratch:
        pieces = scratch.result(pieces.withColumns(sort_keys))
    spark = pieces.sparkSession
    length = F.col("length")
    histogram = (
        pieces.filter(length.between(1, capacity)).groupBy("length").count().collect()
    )
    plan = plan_slots(dict(histogram), capacity)

    rank_col = unique_column_name(pieces, "rank")
    slot_col = unique_column_name(pieces, "slot")
    schema = pa.schema([(name, pa.int64()) for name in SlotRange._fields])
    slots = spark.createDataFrame(
        pa.Table.from_pylist([row._asdict() for row in plan], schema)
    )
    slots = slots.select(F.struct("*").alias(slot_col))
    if len(plan) <= MAX_BROADCAST_SLOTS:
        slots = F.broadcast(slots)

    slot_range = F.col(slot_col)
    index = F.col(rank_col) - F.col(slot_col)["first_rank"]
    join_condition = (
        (length == slot_range["length"])
        & (index >= 0)
        & (F.col(rank_col) < slot_range["end_rank"])
    )
    sequence_id = slot_range["first_sequence"] + F.call_function(
        "div", index, slot_range["per_sequence"]
    )
    offset = slot_range["first_offset"] + index % slot_range["per_sequence"] * length
    return (
        _with_rank_by_length(pieces, rank_col, hash_col, row_id_col)
        .join(slots, join_condition, "left")
        .withColumns({"sequence_id": sequence_id, "offset": offset})
        .drop(rank_col, slot_col, hash_col, row_id_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_into_pieces` output into one row per sequence.

    Each row has the concatenated token `ids`, plus the document id and offset of each piece.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    Sequences with the same layout are tracked as a single range. Each length splits off at most
    two ranges, and a sequence holds fewer than sqrt(2 * capacity) distinct lengths, so the plan
    size is bounded by the capacity alone.
    """
    plan = []
    # (free tokens, first sequence, sequence count), ascending. Starts with enough empty sequences.
    ranges = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            free_tokens, first_sequence, n_sequences = ranges.pop(
                bisect_left(ranges, (length,))
            )
            per_sequence = min(free_tokens // length, count - n_placed)
            n_used = min(n_sequences, (count - n_placed) // per_sequence)
            end_rank = n_placed + n_used * per_sequence
            plan.append(
                SlotRange(
                    length,
                    n_placed,
                    end_rank,
                    first_sequence,
                    per_sequence,
                    capacity - free_tokens,
                )
            )
            if n_used < n_sequences:
                insort(
                    ranges, (free_tokens, first_sequence + n_used, n_sequences - n_used)
                )
            if free_tokens > per_sequence * length:
                insort(
                    ranges,
                    (free_tokens - per_sequence * length, first_sequence, n_used),
                )
            n_placed = end_rank
    return plan


def _with_rank_by_length(
    pieces: DataFrame, rank_col: str, hash_col: str, row_id_col: str
) -> DataFrame:
    """Add each piece's 0-based rank among pieces of the same length.

    Lengths can be heavily skewed, e.g. toward full-length pieces, so each length is split into
    buckets that are ranked independently and offset by the total size of the preceding buckets.
    Pieces are bucketed by content hash (`hash_col`), and hot hashes are salted using `row_id_col`.
    """
    bucket_col = unique_column_name(pieces, "lane")
    salt = assign_salt(
        [hash_col], detect_hot_keys(pieces.select(hash_col), [hash_col]), [row_id_col]
    )
    n_buckets = shuffle_partitions(pieces.sparkSession)
    bucket_id = F.pmod(F.xxhash64(hash_col, salt), F.lit(n_buckets)).alias("number")
    pieces = pieces.withColumn(bucket_col, F.struct("length", bucket_id))

    running_total = F.sum("count").over(
        Window.partitionBy(f"{bucket_col}.length").orderBy(f"{bucket_col}.number")
    )
    offsets = (
        pieces.groupBy(bucket_col)
        .count()
        .select(bucket_col, (running_total - F.col("count")).alias(rank_col))
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy(bucket_col).orderBy(hash_col, row_id_col)
        )
        - 1
    )
    return (
        pieces.join(offsets, bucket_col)
        .withColumn(rank_col, F.col(rank_col) + local_rank)
        .drop(bucket_col)
    )
