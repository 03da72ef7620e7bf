"""Encode texts as token ids, using a per-word cache to avoid repeated tokenization."""

import itertools
import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quotelake.llm.support.arrays import sizes_to_offsets
from quotelake.llm.support.tokens import split_bytes, raw_bytes

ID_DTYPE = np.dtype("<u4")

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITE_SPACE_LEAD_BYTES = {0xC2, 0xE1, 0xE2, 0xE3}

_WORDS_PER_RUN = 100
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32


class Encoder:
    """Encodes texts according to a ``tokenizers`` JSON file, without adding special tokens.

    A plain byte-level tokenizer never merges across a space that is followed by a visible
    character, so texts are split there and the ids of each word are cached. Any other tokenizer
    receives whole texts. The file is read once, in the process that constructs the encoder.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._opens_word = _build_word_start_mask(json.loads(self._definition))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        data, text_offsets = raw_bytes(texts)
        is_boundary = self._cuts(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = split_bytes(data, boundaries).dictionary_encode()
        packed_ids = self._look_up(words.dictionary)
        ids, word_offsets = raw_bytes(
            pa.array(packed_ids, pa.large_binary()).take(words.indices)
        )
        offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)] // ID_DTYPE.itemsize
        )
        return np.frombuffer(ids, ID_DTYPE), offsets

    def _look_up(self, distinct_words: pa.Array) -> list[bytes]:
        """Return the packed ids of each word, tokenizing cache misses.

        Frequent words appear early, so a full cache stops accepting entries instead of evicting.
        """
        words = distinct_words.to_numpy(zero_copy_only=False)
        packed_ids = list(map(self._known.get, words))
        cache_misses = np.array(
            [index for index, ids in enumerate(packed_ids) if ids is None], np.int64
        )
        has_capacity = len(self._known) < _MAX_CACHED_WORDS
        for index, ids in zip(
            cache_misses.tolist(), self._tokenize(distinct_words.take(cache_misses))
        ):
            packed_ids[index] = ids
            if has_capacity and len(words[index]) <= _MAX_CACHED_WORD_BYTES:
                self._known[words[index]] = ids
        return packed_ids

    def _tokenize(self, words: pa.Array) -> np.ndarray:
        """Return each word's packed ids. Words are joined into runs to reduce per-call overhead."""
        data, offsets = raw_bytes(words)
        is_run_start = ~self._cuts(data)[offsets] | (np.diff(offsets, append=0) < 2)
        is_run_start[::_WORDS_PER_RUN] = True
        runs = (
            split_bytes(data, offsets[is_run_start]).cast(pa.large_string()).to_pylist()
        )
        encodings = self._tokenizer.encode_batch_fast(runs, add_special_tokens=False)
        ids = np.fromiter(
            itertools.chain.from_iterable(encoding.ids for encoding in encodings),
            ID_DTYPE,
        )
        if len(runs) == len(words):
            id_offsets = sizes_to_offsets(np.fromiter(map(len, encodings), np.int64))
        else:
            id_offsets = np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), offsets
            )
        return split_bytes(ids.tobytes(), id_offsets * ID_DTYPE.itemsize).to_numpy(
            zero_copy_only=False
        )

    def _cuts(self, data: bytes) -> np.ndarray:
        """Return a mask of offsets where text can be split or joined without changing its ids."""
        byte_values = np.frombuffer(data, np.uint8)
        space_offsets = np.flatnonzero(byte_values[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_offsets] = self._opens_word[byte_values[space_offsets + 1]]
        return is_boundary

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Token lengths in bytes, by id. In a byte-level vocabulary, each character is one byte."""
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _build_word_start_mask(config: dict) -> np.ndarray:
    """Return, for each byte value, whether text can be split before a space followed by it."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_byte_level = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"] or " " in token["content"] for token in added_tokens
        )
    )
    unsafe_bytes = _WHITE_SPACE_LEAD_BYTES | {
        token["content"].encode()[0] for token in added_tokens
    }
    return np.array(
        [
            is_plain_byte_level and byte > 0x20 and byte not in unsafe_bytes
            for byte in range(256)
        ]
    )
