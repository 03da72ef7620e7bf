"""Test the quality classifier on held-out data and the quality rules against reference counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotelake.llm import queries
from quotelake.llm.network import Network, fit_temperature, sigmoid
from quotelake.llm.quality_classifier import QualityClassifier, WordVectors
from quotelake.llm.quality_rules import LikelihoodRatio, apply_quality_rules
from tests.builders import make_dataframe, read_rows
from tests.comparison import to_multiset, get_physical_plan
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, t in enumerate(trigrams)
        if trigram_counts[t] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def read_held_out_labels(data_dir):
    rows = read_rows(data_dir, "labels")
    return {row["doc_id"]: row["quality"] for row in rows if is_held_out(row["doc_id"])}


def labels(spark, pairs):
    return make_dataframe(
        spark, ({"doc_id": n, "label": v} for n, v in pairs), "doc_id long, label int"
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    true_labels = read_held_out_labels(sample_dir)
    assert all(row.held_out == is_held_out(doc_id) for doc_id, row in scores.items())
    assert all(row.predicted == (row.score >= 0.3) for row in scores.values())
    assert (
        np.mean(
            [scores[doc_id].predicted == label for doc_id, label in true_labels.items()]
        )
        >= 0.92
    )
    assert (
        np.mean(
            [
                (scores[doc_id].score - label) ** 2
                for doc_id, label in true_labels.items()
            ]
        )
        < 0.07
    )

    rows = read_rows(sample_dir, "labels")
    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])} for row in rows
    ]
    docs = [
        row | {"lang": "xx", "source": "xx"}
        for row in read_rows(sample_dir, "documents")
    ]
    for name, table in (("labels", flipped_labels), ("documents", docs[::-1])):
        pq.write_table(pa.Table.from_pylist(table), tmp_path / f"{name}.parquet")
    assert to_multiset(queries.quality_scores(spark, str(tmp_path))) == to_multiset(
        scores.values()
    )


def test_words_in_similar_contexts_have_similar_embeddings(spark):
    texts = [
        "the cat sleeps",
        "the dog sleeps",
        "my cat eats",
        "my dog eats",
        "ten plus two",
    ]
    embeddings = WordVectors.fit(documents(spark, enumerate(texts)))
    cat_vec, dog_vec, plus_vec = embeddings.pool(pa.array(["cat", "dog", "plus"]))
    assert cat_vec @ dog_vec == pytest.approx(1) and abs(cat_vec @ plus_vec) < 0.5


def test_more_slots_avoid_hash_collisions(spark):
    docs = documents(spark, enumerate(["the cat sleeps", "ten plus two"]))
    for slots, n_distinct in ((1, 1), (1 << 17, 2)):
        embeddings = QualityClassifier.fit(
            docs, labels(spark, [(0, 1), (1, 0)]), slots=slots
        ).words
        assert len(embeddings.vectors) == slots
        assert (
            len(np.unique(embeddings.pool(pa.array(["cat", "plus"])), axis=0))
            == n_distinct
        )


def test_pooling_does_not_truncate_long_text():
    embeddings = WordVectors(
        np.random.default_rng(0).normal(size=(512, 4)).astype(np.float32)
    )
    a_vec, b_vec, long_text_vec = embeddings.pool(
        pa.array(["a", "b", "a " * 4096 + "b " * 904])
    )
    np.testing.assert_allclose(
        long_text_vec[:4], (4096 * a_vec + 904 * b_vec)[:4] / 5000, atol=1e-4
    )
    np.testing.assert_allclose(
        long_text_vec[4:], abs(a_vec - b_vec)[:4] / 4999, atol=1e-7
    )


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3000, 2))
    true_labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    network = Network.fit(features[:2000], true_labels[:2000], hidden=16, seed=0)
    assert (
        (network.probabilities(features[2000:]) > 0.5) == true_labels[2000:]
    ).mean() > 0.93


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    true_labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, true_labels) == pytest.approx(3, rel=0.07)


def test_scores_all_edge_case_rows(spark):
    rng = random.Random(0)
    texts = [prose(rng, 80).replace(" ", " " if n % 2 else "!! ") for n in range(60)]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    docs = with_conflicting_columns(documents(spark, rows))
    label_rows = [
        *((n, n % 2) for n in range(40)),
        (1, 1),
        (40, None),
        (None, 1),
        (41, 7),
        (9999, 0),
    ]
    scored = (
        QualityClassifier.fit(docs, labels(spark, label_rows)).score(docs).collect()
    )
    assert to_multiset((row.doc_id, row.text) for row in scored) == to_multiset(rows)
    assert all(0 <= row.score <= 1 and row.size == "mine" for row in scored)
    assert all(
        row.predicted == row.doc_id % 2 for row in scored if row.doc_id in range(60)
    )
    assert len({row.score for row in scored if not split_words(row.text)}) == 1


@pytest.mark.parametrize(("marks", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, marks, expected):
    docs = documents(spark, [(1, "some words"), (2, None)])
    scored = QualityClassifier.fit(docs, labels(spark, marks)).score(docs)
    assert [row.score for row in scored.collect()] == [expected] * 2


def test_counts_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "é🙂 ", "\n", "\r\n", "#|> ", "\t", "a b c\n"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(1, 90))))
        for doc_id in range(300)
    ]
    rows += make_edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows))
    result = apply_quality_rules(docs, LikelihoodRatio.fit(docs, docs.limit(0)))
    assert to_multiset(
        result.select("doc_id", *COUNTS, "log_ratio", "kept", "size")
    ) == to_multiset(
        (doc_id, *(counts := reference_counts(text)), 0, not counts[-1], "mine")
        for doc_id, text in rows
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    def extract_ngrams(text):
        words = text.split()
        return [*words, *zip(words, words[1:])]

    texts = ["a b c a b", "a b d", "x x x x y", "b c"]
    raw_counts, trusted_counts = (
        Counter(sum(map(extract_ngrams, corpus), [])) for corpus in (texts, texts[:2])
    )
    size_ratio = trusted_counts.total() / raw_counts.total()
    expected = [
        np.mean(
            [
                math.log(
                    (trusted_counts[gram] + 2) / (raw_counts[gram] * size_ratio + 2)
                )
                for gram in extract_ngrams(text)
            ]
        )
        for text in texts
    ]
    docs = documents(spark, enumerate(texts))
    model = LikelihoodRatio.fit(docs, docs.filter("doc_id < 2"))
    np.testing.assert_allclose(model.score(pa.array(texts)), expected, atol=1e-5)


def test_rules_keep_high_quality_and_reject_low_quality_documents(spark, sample_dir):
    result = queries.quality_verdicts(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    assert to_multiset(
        row[: 1 + len(COUNTS)] for row in rows_by_id.values()
    ) == to_multiset(
        (row["doc_id"], *reference_counts(row["text"]))
        for row in read_rows(sample_dir, "documents")
    )
    labeled_rows = [
        (rows_by_id[doc_id], label)
        for doc_id, label in read_held_out_labels(sample_dir).items()
    ]
    assert (
        np.mean([row.kept == label for row, label in labeled_rows if row.n_words >= 50])
        >= 0.92
    )
    assert any(not row.kept and not row.base_failed for row in rows_by_id.values())


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        QualityClassifier.fit(docs, labels(spark, [(1, 1)])).score(docs).collect() == []
    )
    assert apply_quality_rules(docs, LikelihoodRatio.fit(docs, docs)).collect() == []
