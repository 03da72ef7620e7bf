"""Test SimHash grouping against a brute-force pairwise Hamming distance reference."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from quotelake.llm import queries
from quotelake.llm.simhash_dedup import SimHashDedup
from tests.builders import make_dataframe, read_rows
from tests.comparison import to_multiset
from tests.llm.corpora import (
    MAX_DOC_ID,
    documents,
    replace_random_words,
    least_of_groups,
    make_edge_case_rows,
    prose,
    get_doc_rank,
    with_conflicting_columns,
    split_words,
)


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(rows):
    nodes = [
        (get_doc_rank(doc_id), reference_fingerprint(text)) for doc_id, text in rows
    ]
    edges = (
        p
        for p in itertools.combinations(nodes, 2)
        if (p[0][1] ^ p[1][1]).bit_count() <= 2
    )
    roots = least_of_groups(nodes, edges)
    for (doc_id, _), node in zip(rows, nodes):
        yield doc_id, node[1], None if roots[node][0] == MAX_DOC_ID else roots[node][0]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    original = prose(rng, 900)
    chain = itertools.accumulate(
        range(40), lambda text, _: replace_random_words(rng, text, 1), initial=original
    )
    texts = [*chain, *[original.upper()] * 30, *(prose(rng, 50) for _ in range(30))]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(), (None, prose(rng, 30))]


def test_groups_near_duplicates_transitively(spark, rows, as_if_large):
    groups = (
        SimHashDedup()
        .groups(with_conflicting_columns(documents(spark, rows)))
        .collect()
    )
    assert to_multiset(
        (doc_id, value % 2**64, group) for doc_id, value, group in groups
    ) == to_multiset(reference_groups(rows))


def test_drop_duplicates_keeps_one_row_per_group(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = SimHashDedup().drop_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df) <= to_multiset(docs.distinct())
    expected = {
        (doc_id, value)
        for doc_id, value, group in reference_groups(rows)
        if doc_id == group
    }
    assert to_multiset(
        (row.doc_id, reference_fingerprint(row.text)) for row in deduped_df.collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("distance", "max_fetch"), [(0, 999), (1, 3), (2, 999), (2, 3), (3, 9)]
)
def test_finds_all_pairs_within_distance_regardless_of_max_fetch(
    spark, distance, max_fetch
):
    rng = random.Random(distance)
    bits = [0, 1, 2, 17, 30, 31, 32, 33, 40, 62, 63]
    fingerprints = {
        base ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
        for base in (0, 2**64 - 1, rng.getrandbits(64))
        for _ in range(60)
    }
    signed_rows = (
        {"fingerprint": value - (value >> 63 << 64)} for value in fingerprints
    )
    edges_df = SimHashDedup(3, distance, max_fetch).links(
        make_dataframe(spark, signed_rows, "fingerprint long")
    )
    assert {frozenset((a % 2**64, b % 2**64)) for a, b in edges_df.collect()} == {
        frozenset((a, b))
        for a, b in itertools.combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    }


def test_empty_input_returns_no_rows(spark):
    assert SimHashDedup().drop_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert to_multiset(queries.near_duplicate_groups(spark, sample_dir)) == to_multiset(
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in reference_groups(rows)
    )
