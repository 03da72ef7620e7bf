"""Test that packed sequences round-trip exactly to the tokenizer's token IDs."""

import json
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotelake.llm import queries
from quotelake.llm.packing import bucket_pieces, tokenize_into_pieces, decompose
from quotelake.llm.recipe import tokenizer_file
from quotelake.llm.token_ids import Encoder
from tests.builders import read_rows
from tests.comparison import to_multiset
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\x1c\x85\xa0 　 aZ7.éя日🙂\x00",
    "'s",
    "<|endoftext|>",
    "the",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(tokenizer_file())


def reference_chunks(doc_id, ids, max_length):
    start = 0
    while start < len(ids):
        length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
        packed = np.array(ids[start : start + length], "<u4").tobytes()
        yield doc_id, start, length, len(ids), packed
        start += length


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_cached_encoding_matches_tokenizer(encoder, plain_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_tokenizer_with_normalizer_receives_unsplit_text(tmp_path, plain_ids):
    tokenizer_config = json.loads(tokenizer_file().read_text())
    tokenizer_config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    (tmp_path / "own.json").write_text(json.dumps(tokenizer_config))
    assert Encoder(tmp_path / "own.json").encode(pa.array(["a b"]))[
        0
    ].tolist() == plain_ids("c")


def test_decomposes_lengths_into_powers_of_two():
    row_indices, lengths = decompose(np.array([2700, 1, 1024]), 1024)
    assert lengths.tolist() == [1024, 1024, 512, 128, 8, 4, 1, 1024]
    assert row_indices.tolist() == [0, 0, 0, 0, 0, 0, 1, 2]


def test_packs_each_token_once_and_assigns_consecutive_ids(spark, plain_ids, configure):
    rng = random.Random(0)
    rows = [*((n, prose(rng, n)) for n in range(150)), *make_edge_case_rows()]

    def pack(docs):
        return bucket_pieces(
            tokenize_into_pieces(docs, tokenizer_file(), 256), batch_tokens=512
        ).collect()

    packed = pack(with_conflicting_columns(documents(spark, rows)))
    assert to_multiset(row[:5] for row in packed) == to_multiset(
        chunk
        for doc_id, text in rows
        for chunk in reference_chunks(doc_id, [*plain_ids(text), 0], 256)
    )
    packed.sort(key=lambda row: row.sequence_id)
    assert [(row.sequence_id, row.offset) for row in packed] == [
        (n, 0) for n in range(len(packed))
    ]
    assert [row.length for row in packed] == sorted(
        (row.length for row in packed), reverse=True
    )
    batches = defaultdict(list)
    for row in packed:
        batches[row.batch_id].append(row.length)
    assert all(
        len(set(lengths)) == 1 and sum(lengths) <= 512 for lengths in batches.values()
    )
    bucket_counts = Counter(row.length for row in packed)
    assert sorted(batches) == list(
        range(sum(-(-n * size // 512) for size, n in bucket_counts.items()))
    )

    configure({"spark.sql.shuffle.partitions": "3"})
    assert to_multiset(pack(documents(spark, rows[::-1]))) == to_multiset(packed)


def test_handles_empty_input_and_rejects_non_power_of_two_length(spark):
    docs = documents(spark, [])
    assert bucket_pieces(tokenize_into_pieces(docs, tokenizer_file())).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        tokenize_into_pieces(docs, tokenizer_file(), 1000)


def test_sample_corpus_matches_reference(spark, sample_dir, plain_ids):
    result = queries.packed_sequences(spark, sample_dir)
    assert to_multiset(
        result.select("doc_id", "start", "length", "doc_tokens", "ids_crc32")
    ) == to_multiset(
        (*chunk_metadata, zlib.crc32(ids))
        for row in read_rows(sample_dir, "documents")
        for *chunk_metadata, ids in reference_chunks(
            row["doc_id"], [*plain_ids(row["text"]), 0], 1024
        )
    )
