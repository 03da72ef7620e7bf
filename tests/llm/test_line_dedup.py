"""Test line deduplication against a brute-force, all-pairs reference implementation."""

import cProfile
import itertools
import pstats
import random
import re
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest

from quotelake.llm import line_dedup, queries
from quotelake.llm.edit_distance import (
    DistanceBound,
    DistanceCheck,
    edit_distance,
    is_within,
)
from quotelake.llm.line_dedup import LineDedup
from quotelake.llm.line_links import spanning_links
from quotelake.llm.support.tokens import Tokens
from tests.builders import read_rows
from tests.comparison import to_multiset
from tests.llm.corpora import (
    documents,
    replace_random_words,
    least_of_groups,
    make_edge_case_rows,
    prose,
    get_doc_rank,
    with_conflicting_columns,
    split_words,
)


def normalize_line(line):
    lowered = "".join(character.lower()[0] for character in line)
    return " ".join(split_words(re.sub(f"[{re.escape(punctuation)}]", " ", lowered)))


def plain_distance(first, second):
    code_points = np.array(list(map(ord, second)))
    offsets = np.arange(len(second) + 1)
    row = offsets
    for i, character in enumerate(first, 1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(character)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def find_similar_pairs(lines, min_similarity):
    """Yield all pairs that meet the edit similarity threshold.

    N-gram filtering loses no matches because one edit changes at most n of a line's n-grams.
    """
    lines = sorted(lines, key=len)
    lengths = np.array(list(map(len, lines)))
    ngram_counts = {
        width: np.zeros((8192, len(lines)), np.int16) for width in (2, 3, 4)
    }
    for (width, counts), (i, line) in itertools.product(
        ngram_counts.items(), enumerate(lines)
    ):
        buckets = [
            hash(line[pos : pos + width]) % len(counts)
            for pos in range(len(line) - width + 1)
        ]
        np.add.at(counts[:, i], buckets, 1)
    for i, line in enumerate(lines):
        max_edits = int(len(line) * (1 - min_similarity) + 1e-9)
        start = np.searchsorted(lengths, len(line) - max_edits)
        is_candidate = True
        for width, counts in ngram_counts.items():
            bucket_counts = counts[np.flatnonzero(counts[:, i]), start : i + 1]
            is_candidate &= (
                np.maximum(bucket_counts[:, -1:] - bucket_counts[:, :-1], 0).sum(axis=0)
                <= width * max_edits
            )
        for candidate in itertools.compress(lines[start:i], is_candidate):
            # One edit changes at most one segment, and the other segments shift by a bounded offset.
            padded = "\n" * ((max_edits + len(line) - len(candidate)) // 2) + candidate
            segment_starts = range(0, len(line), 4)
            n_unmatched = sum(
                line[pos : pos + 4] not in padded[pos : pos + 4 + max_edits]
                for pos in segment_starts
            )
            if n_unmatched <= max_edits and edit_distance(line, candidate) <= max_edits:
                assert plain_distance(line, candidate) <= max_edits
                yield line, candidate


def reference_dedup(rows, dedup):
    first_seen = {}
    for doc_id, text in sorted(rows, key=lambda row: get_doc_rank(row[0])):
        for line_idx, line in enumerate((text or "").split("\n")):
            first_seen.setdefault(
                normalize_line(line), (get_doc_rank(doc_id), line_idx, line)
            )
    pairs = find_similar_pairs(set(first_seen) - {""}, dedup.min_similarity)
    edges = ((first_seen[line], first_seen[other]) for line, other in pairs)
    representatives = set(least_of_groups(first_seen.values(), edges).values())
    for doc_id, text in rows:
        doc_lines = (text or "").split("\n")
        retained_lines = [
            line
            for line_idx, line in enumerate(doc_lines)
            if not normalize_line(line)
            or (get_doc_rank(doc_id), line_idx, line) in representatives
        ]
        yield doc_id, len(doc_lines), len(doc_lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def assert_matches_reference(docs, rows, dedup):
    result = dedup.apply(docs).select("doc_id", "n_lines", "n_removed", "kept_text")
    assert to_multiset(result) == to_multiset(reference_dedup(rows, dedup))


def test_edit_distance_matches_dynamic_programming_reference():
    rng = random.Random(0)
    texts = [prose(rng, rng.randint(2, 30)) for _ in range(150)]
    pairs = [("", ""), ("", "ab"), ("🙂", ""), *zip(texts, texts[1:])]
    for first, second in [
        *pairs,
        *((text, replace_random_words(rng, text, 2)) for text in texts),
    ]:
        distance = int(plain_distance(first, second))
        assert edit_distance(first, second) == distance
        assert is_within(first, second, distance) and not is_within(
            first, second, distance - 1
        )


def test_lower_bound_never_exceeds_distance_and_prunes_unrelated_lines():
    rng = random.Random(0)
    texts = [prose(rng, rng.randint(30, 90)) for _ in range(15)]
    texts += [replace_random_words(rng, text, 3) for text in texts] + [
        "a" * 63,
        "a" * 64,
        "a" * 190,
    ]
    texts += ["".join(rng.choices("aö🙂", k=rng.randint(1, 140))) for _ in range(25)]
    first, second = np.divmod(np.arange(len(texts) ** 2), len(texts))
    distances = [edit_distance(*pair) for pair in itertools.product(texts, repeat=2)]
    bound = DistanceBound(pa.array(texts))
    for max_chars in (1, 63, 64, 100, 1000):
        assert (bound.least_edits(first, second, max_chars) <= distances).all()
    is_unrelated = (first < 15) & (second < 15) & (first != second)
    assert (bound.least_edits(first, second) > bound.lengths[first] // 5)[
        is_unrelated
    ].mean() > 0.95


def replace_random_spans(rng, text, alphabet):
    """Replace random short and long spans of the text, including at its start and end."""
    for _ in range(rng.randint(0, 1 + len(text) // 12)):
        pos = rng.choice([0, len(text), *rng.choices(range(len(text) + 1), k=4)])
        n_deleted, n_inserted = rng.choices([0, 1, 9, 70], [9, 20, 2, 1], k=2)
        text = (
            text[:pos]
            + "".join(rng.choices(alphabet, k=n_inserted))
            + text[pos + n_deleted :]
        )
    return text


@pytest.mark.parametrize(
    "letters",
    ["ab", "a ö🙂\n", "pqrstu 012345", "".join(map(chr, range(0x4E00, 0x5400)))],
    ids=["two", "mixed widths", "equal low bits", "many"],
)
def test_batched_distance_check_is_exact_at_thresholds(letters):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(letters, k=size))
        for size in [*range(140), *range(140, 900, 19)]
    ]
    edited_texts = [replace_random_spans(rng, text, letters) for text in texts]
    distances = np.array(list(map(plain_distance, texts, edited_texts)))
    first, second = np.arange(2 * len(texts)).reshape(2, -1)
    check, bound = (
        cls(pa.array(texts + edited_texts)) for cls in (DistanceCheck, DistanceBound)
    )
    for thresholds in (
        distances // 2,
        np.maximum(distances - 1, 0),
        distances,
        distances + 1,
    ):
        expected = distances <= thresholds
        assert (check.are_within(first, second, thresholds) == expected).all()
        assert (
            list(map(is_within, texts, edited_texts, thresholds.tolist()))
            == expected.tolist()
        )
        assert expected[check.are_plainly_within(first, second, thresholds)].all()
        assert (bound.least_edits(first, second, 100, thresholds) <= distances).all()


def test_spanning_links_makes_few_python_calls_per_pair():
    rng, n_pairs = random.Random(0), 2000
    texts = [prose(rng, 60) for _ in range(n_pairs)]
    texts += [replace_random_words(rng, text, 5) for text in texts]
    ids = list(range(len(texts)))
    columns = dict.fromkeys(["id", "side", "group"], ids) | {
        "length": list(map(len, texts)),
        "blocks": [[line_id % n_pairs] for line_id in ids],
        "text": texts,
    }
    profile = cProfile.Profile()
    first, second = profile.runcall(spanning_links, pa.record_batch(columns), 0.8)
    assert len(first) == n_pairs and (abs(first - second) == n_pairs).all()
    assert pstats.Stats(profile).total_calls < 20 * n_pairs


def test_candidate_filter_emits_few_rows_when_lines_share_many_keys(spark, monkeypatch):
    output_counts = []
    map_repeats = line_dedup.map_repeats

    def spy_map_repeats(*args):
        output_counts.append((result := map_repeats(*args)).count())
        return result

    monkeypatch.setattr(line_dedup, "map_repeats", spy_map_repeats)
    rng = random.Random(0)
    lines = [prose(rng, 60) for _ in range(200)]
    rows = list(
        enumerate(lines + [replace_random_words(rng, line, 1) for line in lines])
    )
    assert LineDedup().apply(documents(spark, rows)).filter(
        "n_removed = 1"
    ).count() == len(lines)
    assert 0 < sum(output_counts) < len(rows)


def lines_with_one_ending(count):
    """Generate lines whose shared suffix puts them in the same blocks; only some are near-duplicates."""
    rng = random.Random(0)
    suffix = prose(rng, 30)
    lines = [f"{prose(rng, 20)} {suffix}" for _ in range(count)]
    return list(
        enumerate(lines + [replace_random_words(rng, line, 4) for line in lines[::10]])
    )


def test_text_shuffle_scales_with_lines_not_pairs(spark, monkeypatch):
    shuffle_counts = []
    map_groups = line_dedup.map_groups

    def spy_map_groups(texts, *args):
        shuffle_counts.append(texts.count())
        return map_groups(texts, *args)

    monkeypatch.setattr(line_dedup, "map_groups", spy_map_groups)
    for rows in map(lines_with_one_ending, (200, 1000)):
        result = LineDedup().apply(documents(spark, rows))
        assert result.filter("n_removed = 1").count() == len(rows) // 11
    assert len(shuffle_counts) == 2 and shuffle_counts[1] < 7 * shuffle_counts[0]


def test_batching_and_tiling_preserve_all_matches(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(line_dedup, "_SMALLEST_WAVE", 400_000)
    rows = lines_with_one_ending(100)
    assert_matches_reference(documents(spark, rows), rows, LineDedup(tile_size=16))


def test_keeps_first_occurrence_and_lines_without_words(spark):
    words = prose(random.Random(0), 120).split()
    line, near_duplicate, reversed_line = (
        " ".join(w) for w in (words, [*words[:-1], "slip"], words[::-1])
    )
    rows = [
        (2, f"all  RIGHTS reserved!\n\n}}\n{near_duplicate}\n{reversed_line}"),
        (1, f"{line}\n}}\n"),
    ]
    rows += [(0, "All rights reserved.\nown\nAll rights reserved.")]
    result = LineDedup().apply(documents(spark, rows)).orderBy("doc_id").collect()
    expected = ["All rights reserved.\nown", f"{line}\n}}\n", f"\n}}\n{reversed_line}"]
    assert [row.kept_text for row in result] == expected


def test_deduplicates_date_variants_but_keeps_distinct_numeric_lines(spark):
    rows = [
        (1, "Copyright 2020 Lake Post\n12 34 56"),
        (2, "Copyright 2031 Lake Post\n98 76 54"),
    ]
    result = LineDedup().apply(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.kept_text for row in result] == [rows[0][1], "98 76 54"]


def test_finds_near_duplicates_regardless_of_fingerprint_distance(spark):
    rng = random.Random(0)
    lines = [prose(rng, n_words) for n_words in (8, 15, 40, 100) for _ in range(25)]
    lines += [replace_random_words(rng, line, len(line.split()) // 8) for line in lines]
    # These typos are intentional test data.
    lines += [
        "unsubscribe",
        "unsubscirbe",
        "größe",
        "grüße",
        "privacy policy",
        "privacypolicy",
    ]
    lines += ["terms and conditions apply", "term end condition aply"]
    rows = list(enumerate(lines))
    assert (
        sum(n_removed for _, _, n_removed, _ in reference_dedup(rows, LineDedup())) > 95
    )
    assert_matches_reference(documents(spark, rows), rows, LineDedup())


def test_short_near_duplicates_always_share_a_blocking_key():
    rng = random.Random(0)
    lines = sorted(
        {"".join(rng.choices("aö🙂", k=rng.randint(1, 14))) for _ in range(1000)}
    )
    key_values, line_indices, _ = LineDedup().keys(Tokens.split(pa.array(lines)))
    keys_by_line = {
        line: set(key_values[line_indices == i]) for i, line in enumerate(lines)
    }
    pairs = list(find_similar_pairs(lines, 0.8))
    assert len(pairs) > 500 and all(
        keys_by_line[line] & keys_by_line[other] for line, other in pairs
    )


def test_handles_skewed_blocks_transitive_matches_and_edge_cases(spark, as_if_large):
    rng = random.Random(0)
    common_line = prose(rng, 70)
    # The same words in a different order share all blocks but fail the edit distance check.
    reversed_line = " ".join(common_line.split()[::-1])
    chain_start = prose(rng, 50)
    chain = itertools.accumulate(
        range(40),
        lambda line, _: replace_random_words(rng, line, 1),
        initial=chain_start,
    )
    lines = [*chain, *[common_line] * 80, *(prose(rng, 12) for _ in range(80))]
    lines += [
        replace_random_words(rng, line, rng.randint(0, 3))
        for line in [common_line, reversed_line] * 50
    ]
    rng.shuffle(lines)
    rows = [
        *enumerate(map("\n".join, itertools.batched(lines, 3))),
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_matches_reference(docs, rows, LineDedup(min_similarity=0.97, tile_size=8))


@pytest.mark.parametrize(("words", "recall"), [(15, 0.15), (40, 0.65), (100, 0.93)])
def test_blocking_recall_with_one_changed_word(words, recall):
    rng = random.Random(0)
    lines = [prose(rng, words) for _ in range(500)]
    original_blocks, edited_blocks = (
        LineDedup().fingerprints(Tokens.split(pa.array(texts))).view(np.uint32)
        for texts in (lines, [replace_random_words(rng, line, 1) for line in lines])
    )
    assert (original_blocks == edited_blocks).any(axis=1).mean() >= recall
    assert not (original_blocks[1:] == original_blocks[:-1]).any()


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_matches_reference(documents(spark, rows), rows, LineDedup())


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert to_multiset(queries.deduplicated_lines(spark, sample_dir)) == to_multiset(
        reference_dedup(rows, LineDedup())
    )
