"""Token counting and text encoding with Arrow UDFs.

Long texts are split at spaces that don't affect tokenization, and the parts are encoded in batches
of roughly equal byte size. Tokenizer memory therefore depends on the longest unsplittable span,
not on text length or rows per batch. When counting, only the counts are returned from Python.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.columns import null_to_empty
from tripmart.llm.kernels.encoders import ID_BYTES, Encoder, load_encoder

PART_BYTES = 4 * 1024
BATCH_BYTES = 256 * 1024


def with_token_counts(
    docs: DataFrame, vocabulary: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` of `text`. Both are 0 for a null or empty text.

    Rows are processed independently, with no shuffle. See `load_encoder` for `vocabulary`.
    """
    n_bytes = F.octet_length(null_to_empty("text")).cast("bigint")
    n_tokens = _token_count(
        broadcast_encoder(docs.sparkSession, vocabulary), part_bytes
    )
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})


def broadcast_encoder(spark: SparkSession, vocabulary: str) -> Broadcast[Encoder]:
    return spark.sparkContext.broadcast(_EncoderPickleWrapper(load_encoder(vocabulary)))


def encode_parts(
    encoder: Encoder, texts: pa.Array, part_bytes: int = PART_BYTES
) -> Iterator[tuple[int, bytes]]:
    """Yield (row index, token ids) for each text part, in order. Every text has at least one part."""
    rows, parts, buffered_bytes = [], [], 0
    for row, text in enumerate(texts.cast(pa.large_binary()).fill_null(b"")):
        for part in encoder.split(text.as_py(), part_bytes):
            rows.append(row)
            parts.append(part)
            buffered_bytes += len(part)
            if buffered_bytes >= BATCH_BYTES:
                yield from zip(rows, encoder.encode(parts))
                rows, parts, buffered_bytes = [], [], 0
    if parts:
        yield from zip(rows, encoder.encode(parts))


class _EncoderPickleWrapper:
    """Serializes an encoder with cloudpickle and unpickles as the encoder itself.

    A plain broadcast would pickle the encoder's class by reference only.
    """

    def __init__(self, encoder: Encoder) -> None:
        self._pickled = cloudpickle.dumps(encoder)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _token_count(encoder: Broadcast[Encoder], part_bytes: int) -> Column:
    @F.arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        token_counts = np.zeros(len(texts), np.int64)
        for row, ids in encode_parts(encoder.value, texts, part_bytes):
            token_counts[row] += len(ids) // ID_BYTES
        return pa.array(token_counts)

    return count_tokens_udf("text")
