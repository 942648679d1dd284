"""Tokenize text in Arrow batches using a published byte-pair encoding (BPE) vocabulary."""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from firmscope.llm import arrays

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes that never start a whitespace character. A space before one of them always
# starts a token, so the text can be split there and each distinct word encoded only once.
_VISIBLE = np.arange(256) > ord(" ")
_VISIBLE[[0xC2, 0xE1, 0xE2, 0xE3]] = False

_CHUNK_BYTES = 1 << 23
# BPE merging takes quadratic time, so longer words are encoded in chunks of this many characters.
_MAX_WORD_LENGTH = 10_000
_WORDS_PER_CALL = 100


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to BPE rank. The next unused ID is the end-of-text token."""

    ranks: dict[bytes, int]

    @property
    def end_of_text(self) -> int:
        return max(self.ranks.values()) + 1

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


class Encoder:
    """Per-task encoder that converts text to token IDs of the given dtype."""

    def __init__(self, vocabulary: Vocabulary, dtype: np.dtype) -> None:
        self._encoding = vocabulary.encoding()
        self._end = np.array([vocabulary.end_of_text], dtype)
        self._token_bytes = np.zeros(vocabulary.end_of_text, np.int64)
        self._token_bytes[list(vocabulary.ranks.values())] = list(
            map(len, vocabulary.ranks)
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's token IDs plus the end-of-text ID. Text must be valid UTF-8 or null."""
        for data, text_offsets in arrays.iter_text_chunks(texts, _CHUNK_BYTES, end=b""):
            words, first_word_indices = _split_words(data, text_offsets)
            ids_by_word = self._ids_of(words.dictionary)
            for start, end in pairwise(first_word_indices):
                token_ids = ids_by_word.take(words.indices[start:end]).values
                yield np.concatenate([token_ids.to_numpy(), self._end])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs, batching words that start on a known token boundary."""
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(words) + 1)
        sizes = np.diff(offsets)
        unbatched = ~_word_starts(np.frombuffer(data, np.uint8, offsets[-1]))[
            offsets[:-1]
        ]
        unbatched |= (sizes < 2) | (sizes > _MAX_WORD_LENGTH // _WORDS_PER_CALL)
        starts_batch = (
            unbatched
            | np.roll(unbatched, 1)
            | (np.arange(len(words)) % _WORDS_PER_CALL == 0)
        )

        id_chunks = [self._end[:0]]
        for start, end in pairwise([*offsets[:-1][starts_batch], offsets[-1]]):
            text = str(data[start:end], "utf-8")
            for pos in range(0, len(text), _MAX_WORD_LENGTH):
                ids = self._encoding.encode_ordinary(text[pos : pos + _MAX_WORD_LENGTH])
                id_chunks.append(np.array(ids, self._end.dtype))
        ids = np.concatenate(id_chunks)
        token_offsets = np.searchsorted(
            arrays.sizes_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a BPE rank file, defaulting to the 50,000-token vocabulary in `TOKENIZER_DIR`.

    The vocabulary is serialized with the job, so executors do not need a copy of the file.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    entries = (line.split() for line in file.read_bytes().splitlines() if line)
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in entries})


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces preceding a visible character, plus one slot for the end offset."""
    is_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_start[spaces] = _VISIBLE[data[1:][spaces]]
    return is_start


def _split_words(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words and the index of each text's first word."""
    is_start = _word_starts(data)
    is_start[text_offsets] = True
    offsets = np.flatnonzero(is_start)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(offsets, text_offsets)
