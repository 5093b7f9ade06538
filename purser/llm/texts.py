"""Executor-side text utilities: size-bounded chunking, tokenization and token hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from purser.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    find_run_offsets,
    find_true_runs,
)
from purser.models.keyed import GOLDEN_GAMMA, mix64
from purser.runtime import ship_package

CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, which also caps the number of rows per chunk.
_ROW_BYTES = 256

# Lookup tables that flag which byte values are part of a token.
NON_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
NOT_LINE_END = bytes(byte not in b"\r\n" for byte in range(256))
LETTER_OR_DIGIT = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

_SHORT_WORD_BYTES = 16
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a column into contiguous row slices of at most ``max_bytes``, excluding each slice's last row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    offsets = find_run_offsets(lengths_to_offsets(sizes)[:-1] // max_bytes).tolist()
    return (slice(start, end) for start, end in pairwise(offsets))


def map_chunks(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column,
    *other_columns: Column,
) -> Column:
    """Apply ``func`` chunk by chunk to a text column and any other columns, using an Arrow UDF."""
    ship_package(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in iter_chunk_slices(columns[0])
            ]
        )

    return F.arrow_udf(apply, result_type)(text, *other_columns)


@dataclass(frozen=True)
class TokenizedTexts:
    """Tokens for a batch of texts, stored as byte ranges in a single buffer of newline-terminated texts."""

    buffer: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, token_byte_table: bytes = NON_WHITESPACE
    ) -> TokenizedTexts:
        """Tokenize texts into maximal runs of the bytes flagged in ``token_byte_table``. Texts must be non-null."""
        terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        content, text_bounds = from_binary(terminated, np.uint8)
        buffer = b"".join([content, b"\n" * _SHORT_WORD_BYTES])
        starts, ends = find_true_runs(
            np.frombuffer(buffer.translate(token_byte_table), bool)
        )
        return cls(
            buffer, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def window_starts(self, n: int) -> np.ndarray:
        """Return the starting token index of each n-gram. N-grams do not cross text boundaries."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - n + 1, 0))

    def passages(self, first: np.ndarray, last: np.ndarray) -> list[bytes]:
        """Return the text span for each pair of ``first`` and ``last`` token indices, inclusive."""
        return [
            self.buffer[start:end]
            for start, end in zip(self.starts[first].tolist(), self.ends[last].tolist())
        ]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per token. Short tokens are read as up to two uint64 values for vectorized hashing."""
        uint64_view = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=1)
        lengths = self.ends - self.starts
        head = uint64_view[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(head + lengths.view(np.uint64) * GOLDEN_GAMMA)
        tail_idx = np.flatnonzero(lengths > 8)
        tail = uint64_view[self.starts[tail_idx] + 8] & _LOW_BYTE_MASKS.take(
            lengths[tail_idx] - 8, mode="clip"
        )
        hashes[tail_idx] = mix64(hashes[tail_idx] ^ tail)
        long_idx = tail_idx[lengths[tail_idx] > _SHORT_WORD_BYTES]
        hashes[long_idx] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.passages(long_idx, long_idx)), np.uint64
        )
        return hashes
