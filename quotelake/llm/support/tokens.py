"""Vectorized splitting of Arrow texts into words or lines, without a Python object per token."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quotelake.llm.support.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    list_sizes,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

WHITE_SPACE = " \t\n\v\f\r"

# Kernels use tens of bytes of memory per byte of text, so input is split into chunks of this size.
CHUNK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def build_byte_classes(separators: str, marks: str = "") -> bytes:
    """Build the byte class lookup table used for tokenizing.

    A token is a run of `marks`, or a run of bytes that are neither `marks` nor `separators`.
    """
    class_by_byte = dict.fromkeys(marks.encode(), 2) | dict.fromkeys(
        separators.encode(), 0
    )
    return bytes(class_by_byte.get(byte, 1) for byte in range(256))


WORDS = build_byte_classes(WHITE_SPACE)
WORDS_AND_PUNCTUATION = build_byte_classes(WHITE_SPACE, marks=punctuation)
WORDS_WITHOUT_PUNCTUATION = build_byte_classes(WHITE_SPACE + punctuation)


def raw_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return the slices of `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_tokens(tokens: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each token. Nearly all are short enough to read as two uint64s."""
    data, offsets = raw_bytes(tokens)
    starts, sizes = offsets[:-1], np.diff(offsets)
    uint64_view = np.ndarray(len(data) + 9, "<u8", data + bytes(16), strides=(1,))
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
    ) + sizes.view(np.uint64)
    over_8_bytes = np.flatnonzero(sizes > 8)
    second_block = uint64_view[starts[over_8_bytes] + 8] & _LOW_BYTE_MASKS.take(
        sizes[over_8_bytes] - 8, mode="clip"
    )
    hashes[over_8_bytes] = mix64(hashes[over_8_bytes] ^ second_block)
    over_16_bytes = over_8_bytes[sizes[over_8_bytes] > 16]
    hashes[over_16_bytes] = list(
        map(xxhash.xxh3_64_intdigest, tokens.take(over_16_bytes).to_pylist())
    )
    return hashes


def split_batch(
    batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield row slices with at most `chunk_bytes` of ``text`` each, not counting the first row."""
    end_offsets = np.cumsum(
        pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(batch):
        stop = int(np.searchsorted(end_offsets, end_offsets[start] + chunk_bytes))
        yield batch[start:stop]
        start = stop


@dataclass(frozen=True)
class Tokens:
    """The tokens of several texts: text ``i`` has ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, byte_classes: bytes = WORDS) -> "Tokens":
        data, text_offsets = raw_bytes(texts)
        class_ids = np.frombuffer(data.translate(byte_classes), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        token_indices = np.flatnonzero(class_ids[boundaries[:-1]])
        return cls(
            split_bytes(data, boundaries).take(token_indices),
            np.searchsorted(boundaries[token_indices], text_offsets),
        )

    @classmethod
    def lines(cls, texts: pa.Array) -> "Tokens":
        """Split texts on line feeds, keeping empty lines."""
        line_lists = pc.split_pattern(
            texts.cast(pa.large_binary()).fill_null(b""), b"\n"
        )
        return cls(line_lists.flatten(), sizes_to_offsets(list_sizes(line_lists)))

    def __len__(self) -> int:
        return len(self.values)

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each token's source text."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @cached_property
    def encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @cached_property
    def codes(self) -> np.ndarray:
        """The dictionary index of each token, comparable only within this chunk."""
        return self.encoded.indices.to_numpy().astype(np.int64)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_tokens(self.values)

    def window_counts(self, window_size: int) -> np.ndarray:
        """Return the number of sliding windows of `window_size` tokens in each text."""
        return np.maximum(self.sizes - window_size + 1, 0)

    def window_starts(self, window_size: int) -> np.ndarray:
        return concat_ranges(self.offsets[:-1], self.window_counts(window_size))

    def window_hashes(self, window_size: int) -> np.ndarray:
        """Return a 64-bit hash of each window, aligned with `window_starts`."""
        num_windows = max(len(self) - window_size + 1, 0)
        hashes = np.zeros(num_windows, np.uint64)
        for offset in range(window_size):
            hashes *= GOLDEN_GAMMA
            hashes += self.hashes[offset : offset + num_windows]
        return mix64(hashes[self.window_starts(window_size)])

    def rejoin(self) -> pa.Array:
        """Join the tokens of each text with single spaces."""
        token_lists = to_list_array(self.offsets, self.values)
        return pc.binary_join(token_lists, pa.scalar(b" ", pa.large_binary())).view(
            pa.large_string()
        )

    def join(self, indices: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Join the tokens at `indices` with single spaces, in groups of the given `sizes`."""
        return Tokens(self.values.take(indices), sizes_to_offsets(sizes)).rejoin()
