"""Vectorized tokenization and hashing of Arrow text batches, without a Python object per word."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Lookup table of UTF-8 word bytes: ASCII letters and digits, and all non-ASCII bytes.
WORD_BYTES = np.array([code > 127 or chr(code).isalnum() for code in range(256)])

# Odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already has a size configured.

    Each task holds several copies of a batch, and Spark's default is 64 MB. The setting is not
    restored, because it is read at execution time, not at planning time. It does not affect results.
    """
    spark.conf.set(_BATCH_BYTES_CONF, spark.conf.get(_BATCH_BYTES_CONF, "4m"))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = 1 << 19, end: bytes = b"\n"
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bytes, text offsets) in chunks of about `chunk_bytes`, never splitting a text.

    Each text is terminated by `end`. Nulls are treated as empty strings.
    """
    empty, terminator = (pa.scalar(value, pa.large_binary()) for value in (b"", end))
    binary_texts = texts.cast(pa.large_binary()).fill_null(empty)
    _, offsets, data = pc.binary_join_element_wise(
        binary_texts, empty, terminator
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    data = np.frombuffer(data, np.uint8)
    split_indices = np.searchsorted(offsets, np.arange(0, offsets[-1], chunk_bytes))
    for start, stop in pairwise(np.unique([0, *split_indices, len(texts)])):
        yield data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[
            start
        ]


def token_spans(byte_classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of bytes with the same class.

    Class 0 marks separators, and the input must end with one.
    """
    boundaries = np.concatenate(
        [[0], np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1]
    )
    is_token = byte_classes[boundaries[:-1]] != 0
    return boundaries[:-1][is_token], boundaries[1:][is_token]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span, in 8-byte blocks."""
    block_offsets = sizes_to_offsets((ends - starts + 7) // 8)
    span_ids = offsets_to_segment_ids(block_offsets)
    offset_in_span = (np.arange(block_offsets[-1]) - block_offsets[span_ids]) * 8
    positions = starts[span_ids] + offset_in_span
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))[positions]
    blocks <<= (64 - 8 * np.minimum(ends[span_ids] - positions, 8)).view(np.uint64)
    return np.add.reduceat(
        mix64(mix64(blocks) + offset_in_span.view(np.uint64)), block_offsets[:-1]
    )


def ngram_hashes(
    tokens: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and per-text offsets. A non-empty text under `n` tokens yields one."""
    sizes = np.diff(offsets)
    text_ids = offsets_to_segment_ids(offsets)
    padded = np.zeros(len(tokens) + len(sizes) * n, np.uint64)
    positions = np.arange(len(tokens)) + text_ids * n
    padded[positions] = tokens
    ngram_counts = np.maximum(sizes - n + 1, sizes > 0)
    ngram_starts = positions[
        np.arange(len(tokens)) < (offsets[:-1] + ngram_counts)[text_ids]
    ]
    hashes = np.full(len(padded) - n + 1, n, np.uint64)
    for k in range(n):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[k : k + len(hashes)]
    return mix64(hashes[ngram_starts]), sizes_to_offsets(ngram_counts)


def first_occurrence_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each value in a sorted array."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
