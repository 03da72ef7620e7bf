"""Test source mixing against a reference water-filling algorithm that uses exact fractions."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from quotelake.llm import queries
from quotelake.llm.mixing import apply_mix, plan_mix
from tests.builders import read_rows
from tests.comparison import to_multiset
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights, targets = (
        dict(zip(sorted_sources, itertools.cycle((5, 2, 1)))),
        {},
    )
    while uncapped_weights:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(uncapped_weights.values())
        )
        capped_sources = [
            source
            for source, weight in uncapped_weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not capped_sources:
            break
        targets |= {source: 3 * sizes[source] for source in capped_sources}
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in capped_sources
        }
    return targets | {
        source: scale * weight for source, weight in uncapped_weights.items()
    }


def assert_mix_matches_targets(plan, rows):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    targets = reference_targets(sizes)
    assert to_multiset((r.doc_id, r.size) for r in plan) == to_multiset(
        (n, len(split_words(t))) for n, t, _ in rows
    )
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))
        assert row.taken == row.copies * row.size <= 3 * row.size
        assert not row.size or abs(row.copies - row.target / row.source_size) < 1
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    counts = {"B": 2, "a": 40, "hot": 900, "é": 150, "￿": 60, "🙂": 90, "": 3, None: 30}
    sources = [source for source, count in counts.items() for _ in range(count)]
    doc_rows = [
        (doc_id, prose(rng, rng.randint(1, 30)), source)
        for doc_id, source in enumerate(sources, 2000)
    ]
    return [*doc_rows, (1, None, "void"), (2, "", "void")]


def test_meets_targets_with_multiple_capped_sources_regardless_of_partitioning(
    spark, rows, configure
):
    plan = plan_mix(documents(spark, rows), (5, 2, 1)).collect()
    assert_mix_matches_targets(plan, rows)
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert to_multiset(
        plan_mix(documents(spark, rows[::-1]), (5, 2, 1))
    ) == to_multiset(plan)
    assert to_multiset(
        plan_mix(documents(spark, rows), (5, 2, 1), seed=1)
    ) != to_multiset(plan)


def test_replicates_edge_case_rows_as_planned(spark):
    rows = [
        (doc_id, text, "long" if doc_id == 1100 else doc_id and "rest")
        for doc_id, text in make_edge_case_rows()
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    plan = plan_mix(docs, (5, 2, 1))
    assert_mix_matches_targets(plan_rows := plan.collect(), rows)
    mixed_df = apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns
    assert to_multiset(
        (row.doc_id, len(split_words(row.text)), row.copies)
        for row in mixed_df.collect()
    ) == to_multiset(
        (row.doc_id, row.size, "mine") for row in plan_rows for _ in range(row.copies)
    )


def test_named_weights_with_unreachable_budget(spark):
    docs = documents(
        spark, [(doc_id, "one two", source) for doc_id, source in enumerate("aabbcc")]
    )
    plan = plan_mix(docs, {"a": 9, "b": 1}, budget=10, max_epochs=2.5)
    totals = plan.groupBy("source", "target").sum("taken")
    assert to_multiset(totals) == to_multiset(
        [("a", 10, 10), ("b", 10, 10), ("c", 0, 0)]
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert apply_mix(docs, plan_mix(docs, (1,))).collect() == []


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = [
        (r["doc_id"], r["text"], r["source"])
        for r in read_rows(sample_dir, "documents")
    ]
    assert_mix_matches_targets(queries.source_mix(spark, sample_dir).collect(), rows)
