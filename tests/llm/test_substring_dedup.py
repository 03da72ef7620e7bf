"""Test substring deduplication against a reference that indexes every sliding window."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quotelake.llm import queries, substring_dedup
from quotelake.llm.substring_dedup import SubstringDedup
from quotelake.llm.suffix_tree import PrefixPartitioner, Subtree, iter_prefix_hashes
from quotelake.llm.support.frames import attach
from quotelake.llm.support.tasks import map_groups
from quotelake.llm.support.tokens import Tokens
from tests.comparison import assert_matches_sql, to_multiset
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    prose,
    get_doc_rank,
    with_conflicting_columns,
    split_words,
)


def reference_dedup(rows, width):
    def iter_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    min_rank = {}
    for doc_id, text in sorted(rows, key=lambda row: get_doc_rank(row[0])):
        for _, window in iter_windows(split_words(text)):
            min_rank.setdefault(window, get_doc_rank(doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, window in iter_windows(words)
            if min_rank[window] < get_doc_rank(doc_id)
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        kept_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        yield doc_id, len(words), len(removed), kept_text


def assert_matches_reference(docs, rows, dedup):
    result = dedup.apply(docs).select("doc_id", "n_words", "n_removed", "kept_text")
    assert to_multiset(result) == to_multiset(reference_dedup(rows, dedup.min_words))


def test_handles_duplicates_shared_passages_and_edge_cases(spark, as_if_large):
    rng = random.Random(0)
    original = prose(rng, 150)
    passage = prose(rng, 55)
    texts = [original] * 30 + [
        replace_random_words(rng, original, 3) for _ in range(60)
    ]
    texts += [f"{prose(rng, n)} {passage}\n{prose(rng, 9)}" for n in range(60)]
    texts += [" ".join(passage.split()[5 : 5 + size]) for size in (12, 13, 14)]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert_matches_reference(
        with_conflicting_columns(documents(spark, rows)), rows, SubstringDedup()
    )


@pytest.mark.parametrize(
    "dedup",
    [SubstringDedup(5, lookahead=4, group_size=300), SubstringDedup(9, lookahead=0)],
    ids=str,
)
def test_handles_prefix_skew_from_small_vocabulary(spark, dedup):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcde", [20, 3, 2, 1, 1], k=60)) for _ in range(100)]
    rows = list(enumerate([*texts, "a " * 500]))
    assert_matches_reference(documents(spark, rows), rows, dedup)


def test_merges_spans_and_keeps_repeats_within_a_document(spark):
    rows = [(1, "a b c d a b c d"), (2, "x a b c d y b c d a z")]
    result = (
        SubstringDedup(min_words=3)
        .apply(documents(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.removed_spans)) for row in result] == [
        [],
        [(1, 5), (6, 10)],
    ]
    assert [row.kept_text for row in result] == [rows[0][1], "x y z"]


def test_expands_suffixes_only_for_text_shared_by_distinct_passages(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(2)
    copied, quoted = prose(rng, 500), prose(rng, 100)
    texts = [f"{copied} {quoted}"] * 3 + [f"x {quoted} y"]
    # These excerpts are long enough to share an anchor with the duplicates, but are below min_words.
    texts += [
        f"a{i} {' '.join(copied.split()[i : i + 12])} b{i}" for i in range(0, 400, 20)
    ]
    rows = [*enumerate(texts), (1, texts[0]), (None, texts[0]), (50, None), (51, "")]
    leaf_counts, span_counts = [], []

    def count_leaves(leaves_df, *args):
        leaf_counts.append(leaves_df.count())
        return map_groups(leaves_df, *args)

    def count_spans(docs, results, value):
        span_counts.extend(len(row.spans) for row in results.collect())
        return attach(docs, results, value)

    monkeypatch.setattr(substring_dedup, "map_groups", count_leaves)
    monkeypatch.setattr(substring_dedup, "attach", count_spans)
    assert_matches_reference(documents(spark, rows), rows, SubstringDedup())
    assert 0 < sum(leaf_counts) < 3 * len(quoted.split())
    assert set(span_counts) == {1}


def test_anchors_match_for_equal_windows_and_are_mostly_shared():
    rng = random.Random(3)
    shared_text = prose(rng, 1000)
    words = Tokens.split(
        pa.array([shared_text, None, "too short", f"{prose(rng, 7)} {shared_text}"])
    )
    anchors, hashes = substring_dedup._select_anchors(words, 13, 4)
    n_windows = words.window_counts(13)[0]
    assert hashes[:n_windows].tolist() == hashes[-n_windows:].tolist()
    assert len(set(anchors)) < len(anchors) / 2


@pytest.mark.parametrize("width", [1, 2])
def test_handles_short_windows_with_few_anchor_candidates(spark, width):
    rows = [
        (1, "a b"),
        (2, "b"),
        (2, "c a b d"),
        (3, "b d c"),
        (None, "d c e"),
        (None, "e"),
    ]
    assert_matches_reference(documents(spark, rows), rows, SubstringDedup(width))


def test_subtree_finds_internal_nodes_and_maximal_repeats():
    suffixes = ["a b c x", "a b c y", "a b z", "a q", "k l m", "k l n"]
    tree = Subtree(pa.array(suffixes))
    nodes = {
        (level.depth, frozenset(leaves.tolist()))
        for level in tree.deep_nodes(2)
        for leaves in np.split(level.leaves, level.starts[1:])
    }
    assert nodes == {
        (3, frozenset({0, 1})),
        (2, frozenset({0, 1, 2})),
        (2, frozenset({4, 5})),
    }
    # Both occurrences of "k l" follow the same word, so that repeat is not maximal.
    preceding_words = np.array([0, 1, 2, 3, 4, 4])
    assert tree.repeat_lengths(np.arange(6), preceding_words, 2, 4).tolist() == [
        0,
        3,
        2,
        0,
        0,
        0,
    ]


def test_partitioner_extends_frequent_prefixes_to_balance_groups():
    words = Tokens.split(
        pa.array([prose(random.Random(0), 8000).replace(" ", " the ")])
    )
    counts = np.array(
        [np.bincount(h % 1024, minlength=1024) for h in iter_prefix_hashes(words, 5)]
    )
    group_ids, shards = PrefixPartitioner(
        counts > 250, 16, *np.zeros((2, 0), int)
    ).assign(words)
    assert set(shards) == {1}
    assert max(Counter(group_ids.tolist()).values()) < 1.6 * len(group_ids) / 16


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_empty_input(spark, rows):
    assert_matches_reference(documents(spark, rows), rows, SubstringDedup())


def test_sample_corpus_matches_sql(spark, sample_dir):
    result = queries.repeated_passages(spark, sample_dir)
    assert_matches_sql(result, queries.REPEATED_PASSAGES_SQL, sample_dir)
