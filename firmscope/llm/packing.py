"""Best-fit-decreasing packing of token ids into fixed-length training sequences.

Following Ding et al. (2024), only documents longer than a sequence are split, and nothing is
truncated. Each task packs its own partition using a bounded buffer, so no shuffle is needed.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, monotonically_increasing_id

from firmscope.llm import arrays
from firmscope.llm.tokenizer import Encoder, Vocabulary

_SEQUENCES_SCHEMA = """input_ids binary, position_ids binary, cu_seqlens array<int>,
    doc_ids array<long>, doc_offsets array<long>"""


class Segment(NamedTuple):
    """A slice of a document's tokens, starting at `offset`, that is packed into one sequence."""

    doc_id: int | None
    offset: int
    tokens: np.ndarray


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = 2048,
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Pack documents into one row per sequence of `length` tokens, using every token exactly once.

    - `sequence_id` is unique but, like the packing itself, depends on the input partitioning.
    - `input_ids` and `position_ids` are binary-encoded matrix rows; see `as_matrix`. Positions
      restart at 0 in each segment. Padding uses the end-of-text id and position 0.
    - `cu_seqlens` holds the cumulative segment lengths, from 0 to the start of the padding.
    - `doc_ids` and `doc_offsets` hold each segment's source document and token offset within it.

    The end-of-text id is appended to every text, so a null or empty text yields only that token.
    Duplicate rows are packed separately, ids may be null, and equal-length segments keep their
    order. Long texts span as many sequences as needed. Other columns are not read, and empty input
    returns no rows.
    """
    if length < 1:
        raise ValueError(
            f"a sequence needs room for a token, but its length is {length}"
        )
    arrays.use_small_batches(docs.sparkSession)
    pack = partial(_pack_partition, vocabulary, length, pool_tokens)
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    packed = texts.mapInArrow(pack, _SEQUENCES_SCHEMA)
    return packed.select(monotonically_increasing_id().alias("sequence_id"), "*")


def write_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new Parquet directory, one shard per task, and read them back."""
    sequences.write.option("compression", "zstd").parquet(path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def as_matrix(rows: Sequence[bytes], length: int) -> np.ndarray:
    """Decode `input_ids` or `position_ids` values into a matrix.

    Values are stored as little-endian uint16, or as uint32 when 16 bits are not enough.
    """
    itemsize = len(rows[0]) // length if len(rows) else 2
    return np.frombuffer(b"".join(rows), f"<u{itemsize}").reshape(-1, length)


class OpenBins:
    """Bins indexed by free space, with a segment tree for logarithmic-time best-fit lookups."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, bin_id: int, free_space: int) -> None:
        self._by_room[free_space].append(bin_id)
        self._update(free_space)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the fullest bin that fits `size`. Return its id and free space, or None if none fits."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < size)
        free_space = node - self._leaves
        bin_id = self._by_room[free_space].pop()
        self._update(free_space)
        return bin_id, free_space

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._by_room[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign items, largest first, to the best-fitting bin and return each bin's item indices."""
    bins: list[list[int]] = []
    open_bins = OpenBins(capacity)
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        bin_id, free_space = open_bins.take(sizes[item]) or (len(bins), capacity)
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(item)
        open_bins.put(bin_id, free_space - sizes[item])
    return bins


def _pack_partition(
    vocabulary: Vocabulary,
    length: int,
    pool_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    eot_id = vocabulary.end_of_text
    pad_id = np.array(eot_id, "<u2" if max(eot_id, length) < 1 << 16 else "<u4")
    encode = Encoder(vocabulary, pad_id.dtype).encode
    buffer, buffered_tokens = [], 0
    for batch in batches:
        for doc_id, tokens in zip(
            batch["doc_id"].to_pylist(), encode(batch["text"]), strict=True
        ):
            for offset in range(0, len(tokens), length):
                buffer.append(Segment(doc_id, offset, tokens[offset : offset + length]))
                buffered_tokens += len(buffer[-1].tokens)
                if buffered_tokens >= pool_tokens:
                    yield _build_sequence_batch(buffer, length, pad_id)
                    buffer, buffered_tokens = [], 0
    if buffer:
        yield _build_sequence_batch(buffer, length, pad_id)


def _build_sequence_batch(
    segments: list[Segment], length: int, pad_id: np.ndarray
) -> pa.RecordBatch:
    bins = best_fit_decreasing([len(segment.tokens) for segment in segments], length)
    rows = [[segments[item] for item in items] for items in bins]
    input_ids = np.full((len(rows), length), pad_id)
    position_ids = np.zeros_like(input_ids)
    position_range = np.arange(length, dtype=input_ids.dtype)
    cu_seqlens = [
        arrays.sizes_to_offsets([len(segment.tokens) for segment in row]).tolist()
        for row in rows
    ]
    for i, row in enumerate(rows):
        for segment, start, end in zip(row, cu_seqlens[i], cu_seqlens[i][1:]):
            input_ids[i, start:end] = segment.tokens
            position_ids[i, start:end] = position_range[: end - start]
    int64_list = pa.list_(pa.int64())
    return pa.record_batch(
        {
            "input_ids": [row.tobytes() for row in input_ids],
            "position_ids": [row.tobytes() for row in position_ids],
            "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
            "doc_ids": pa.array(
                [[segment.doc_id for segment in row] for row in rows], int64_list
            ),
            "doc_offsets": pa.array(
                [[segment.offset for segment in row] for row in rows], int64_list
            ),
        }
    )
