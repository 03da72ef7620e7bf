"""Test the array kernels and DataFrame helpers shared by several operators."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelake.llm.support import arrays
from quotelake.llm.support.components import find_connected_components
from quotelake.llm.support.frames import (
    filter_by_ids,
    salted_join,
    select_keyed_texts,
    with_running_totals,
)
from quotelake.llm.support.sieve import HashOccurrences, find_duplicate_candidates
from quotelake.llm.support.tokens import (
    CHUNK_BYTES,
    WORDS_AND_PUNCTUATION,
    Tokens,
    split_batch,
)
from quotelake.workspace import stage
from tests.comparison import to_multiset, get_physical_plan
from tests.llm.corpora import documents, least_of_groups, prose, split_words

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
TEXTS = st.lists(
    st.none() | st.text(" \t\n\r\x0b\x0c\x1c\x85\xa0aé🙂\x00", max_size=12)
)


@deterministic_settings
@given(TEXTS)
def test_tokenizer_splits_on_ascii_whitespace(texts):
    words = Tokens.split(pa.array(["cut off", *texts], pa.string())[1:])
    joined = words.join(np.arange(len(words)), words.sizes).to_pylist()
    assert joined == [" ".join(split_words(text)) for text in texts]


def test_tokenizer_optionally_splits_punctuation():
    tokens = Tokens.split(pa.array(["Wait!! a.b", "..."]), WORDS_AND_PUNCTUATION)
    assert tokens.values.to_pylist() == [b"Wait", b"!!", b"a", b".", b"b", b"..."]


def test_split_batch_preserves_rows_and_limits_chunk_size():
    sizes = [10, 3 * CHUNK_BYTES, *[CHUNK_BYTES // 3] * 7, 0]
    chunks = list(
        split_batch(pa.record_batch([pa.array("x" * size for size in sizes)], ["text"]))
    )
    lengths = [[len(text) for text in chunk["text"].to_pylist()] for chunk in chunks]
    assert sum(lengths, []) == sizes
    assert all(sum(row_lengths[1:]) <= CHUNK_BYTES for row_lengths in lengths)


@deterministic_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_varints_round_trip(values):
    encoded, _ = arrays.encode_varints(np.array(values, np.int64))
    assert arrays.decode_varints(encoded).tolist() == values


def test_majority_bits_handles_counts_above_255():
    rng = random.Random(0)
    groups = [
        [rng.getrandbits(64) for _ in range(size)]
        for size in (0, 1, 2, 255, 0, 256, 901)
    ]
    groups.append([2**64 - 1] * 600)
    expected = [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in group) > len(group)
        )
        for group in groups
    ]
    hashes = np.array(sum(groups, []), np.uint64)
    sizes = np.array(list(map(len, groups)))
    assert arrays.majority_bits(hashes, sizes).tolist() == expected


def test_duplicate_candidates_are_exact_for_small_corpus(spark):
    texts = [prose(random.Random(seed), 200) for seed in range(40)]

    def hash_words(chunk):
        words = Tokens.split(chunk)
        return HashOccurrences(
            words.hashes, words.rows, arrays.concat_ranges(0, words.sizes)
        )

    candidates_df = find_duplicate_candidates(
        select_keyed_texts(documents(spark, enumerate(texts))), hash_words, 8000, stage
    )
    counts = Counter(" ".join(texts).split())
    assert to_multiset(
        candidates_df.select("rank", F.explode("positions"))
    ) == to_multiset(
        (doc_id, position)
        for doc_id, text in enumerate(texts)
        for position, word in enumerate(text.split())
        if counts[word] > 1
    )


@pytest.mark.parametrize("per_task", [1000, 100])
def test_connected_components_match_reference_with_one_or_many_tasks(spark, per_task):
    rng = random.Random(0)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.choices(range(200, 600), k=2) for _ in range(200)),
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), stage, per_task
    )
    roots = least_of_groups(range(-100, 600), edges)
    assert to_multiset(components_df) == to_multiset(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(1500).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(df, lookup_df, "key", F.col("id"), "left")
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", "left"))
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows if row.key == 0}) > 3


def test_hash_ordered_running_totals_match_cumulative_sum_per_group(spark, as_if_large):
    df = spark.range(2000).selectExpr(
        "id", "least(id % 7, 2) AS part", "xxhash64(id DIV 2) draw"
    )
    totals = with_running_totals(df, "part", "draw", ["id"], F.col("id")).collect()
    totals.sort(key=lambda row: (row.part, row.draw, row.id))
    for _, group in itertools.groupby(totals, lambda row: row.part):
        group = list(group)
        *prefix_sums, total = itertools.accumulate((row.id for row in group), initial=0)
        assert [(row.before, row.total) for row in group] == [
            (value, total) for value in prefix_sums
        ]


def test_filter_by_ids_broadcasts_only_up_to_threshold(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("quotelake.llm.support.frames.MAX_BROADCAST_IDS", 10)
    docs = spark.range(100).toDF("doc_id")
    for count, is_broadcast in ((10, True), (11, False)):
        filtered_df = filter_by_ids(docs, spark.range(count).toDF("doc_id"))
        assert (filtered_df.count(), "Broadcast" in get_physical_plan(filtered_df)) == (
            count,
            is_broadcast,
        )
