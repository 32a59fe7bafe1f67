"""A common interface to third-party tokenizers, including safe split points for long texts.

An encoder holds the bytes of its vocabulary file, so executors need no copy of the file. The
tokenizer is loaded lazily on first use, which for a broadcast encoder is once per Python worker.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np

from tripmart.llm.kernels.word_cache import WordCache

# Returns the token ids of each text, serialized as little-endian uint32.
EncodeFn = Callable[[Sequence[bytes]], list[bytes]]
ID_BYTES = 4

# Vocabulary files are broadcast, so their size is capped.
MAX_VOCABULARY_BYTES = 64 * 1024 * 1024

_SINGLE_SPACE_PATTERN = re.compile(rb"(?<=[!-~\x80-\xff]) (?=[!-~\x80-\xff])")
# Synthetic text used to check that an encoder's split points are safe for its tokenizer.
_PROBE_TEXT = "It's  a test: 12 34 of\tthe ΟΔΟΣ,\r\nof the café 's 東京 . (x) <s> y, z.\n".encode()


def load_encoder(vocabulary: str) -> Encoder:
    """Load the encoder for a SentencePiece `.model` or a `tokenizers` `.json` file.

    Relative paths are resolved against `TOKENIZER_DIR`, if it is set.
    """
    path = Path(os.environ.get("TOKENIZER_DIR", ""), vocabulary)
    encoder_classes = {
        ".model": [SentencePieceEncoder],
        ".json": [WordEncoder, HuggingFaceEncoder],
    }.get(path.suffix)
    if not encoder_classes:
        raise ValueError(f"{path.name} is neither a .model nor a .json vocabulary")
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path.name} is too large to be sent to every executor")
    for encoder_cls in encoder_classes:
        encoder = encoder_cls(path.read_bytes())
        if encoder.splits_safely():
            return encoder
    raise ValueError(
        f"{path.name} has tokens that span words, so texts can't be split for it"
    )


class Encoder:
    """Encodes texts without BOS, EOS or other special tokens, and without truncation or padding."""

    # Whether the tokenizer prepends a space to each text, replacing the one at a split point.
    adds_space = False

    def __init__(self, model: bytes) -> None:
        self.model = model
        self._encode: EncodeFn | None = None

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        self._encode = self._encode or self.start()
        return self._encode(texts)

    def start(self) -> EncodeFn:
        return self.start_library()

    def start_library(self) -> EncodeFn:
        """Load the underlying tokenizer and return its batch encoding function."""
        raise NotImplementedError

    def split(self, text: bytes, chunk_size: int) -> Iterator[bytes]:
        """Yield chunks of about `chunk_size` bytes whose concatenated ids match the full text's."""
        start = 0
        while split_pos := _find_safe_split(text, start + chunk_size):
            yield text[start:split_pos]
            start = split_pos + self.adds_space
        yield text[start:]

    def splits_safely(self) -> bool:
        encoded_chunks = self.start()(list(self.split(_PROBE_TEXT, 1)))
        return [b"".join(encoded_chunks)] == self.start_library()([_PROBE_TEXT])


class SentencePieceEncoder(Encoder):
    adds_space = True

    def start_library(self) -> EncodeFn:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=self.model)
        return lambda texts: _serialize_ids(
            processor.encode(_decode_texts(texts), num_threads=1)
        )


class HuggingFaceEncoder(Encoder):
    def start_library(self) -> EncodeFn:
        from tokenizers import Tokenizer

        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.model)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(texts: Sequence[bytes]) -> list[bytes]:
            encodings = tokenizer.encode_batch_fast(
                _decode_texts(texts), add_special_tokens=False
            )
            return _serialize_ids([encoding.ids for encoding in encodings])

        return encode


class WordEncoder(HuggingFaceEncoder):
    """Caches token ids per word, for tokenizers that drop whitespace and split off punctuation."""

    def start(self) -> EncodeFn:
        return WordCache(self.start_library()).encode


def _find_safe_split(text: bytes, start: int) -> int | None:
    """Find the next space between normalization-stable characters. No preceding token spans it."""
    for match in _SINGLE_SPACE_PATTERN.finditer(text, start):
        pos = match.start()
        before, after = _decode_texts(
            [text[max(pos - 4, 0) : pos], text[pos + 1 : pos + 5]]
        )
        if _is_normalization_stable(before[-1]) and _is_normalization_stable(after[0]):
            return pos
    return None


def _is_normalization_stable(char: str) -> bool:
    """Return whether `char` is visible ASCII, or a Unicode letter or digit unchanged by NFKC."""
    return "!" <= char <= "~" or (
        char.isalnum() and unicodedata.is_normalized("NFKC", char)
    )


def _decode_texts(texts: Sequence[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]


def _serialize_ids(id_lists: list[list[int]]) -> list[bytes]:
    packed = np.fromiter(chain.from_iterable(id_lists), "<u4").tobytes()
    offsets = accumulate((ID_BYTES * len(ids) for ids in id_lists), initial=0)
    return [packed[start:end] for start, end in pairwise(offsets)]
