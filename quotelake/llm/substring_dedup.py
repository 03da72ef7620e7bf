"""Remove passages that occur in an earlier document, using prefix-partitioned suffix trees.

1. A prefilter drops suffixes that become unique within the minimum repeat length. The rest are
   merged into passages, which are deduplicated. This runs twice: a coarse pass over the documents,
   then a fine pass over the distinct passages, so that only shared text enters the tree.
2. Prefixes are counted and extended until each has few suffixes. Suffixes are partitioned into
   groups by prefix, so each group is a set of complete subtrees that fits in one task.
3. Each task builds its subtrees from the actual words and extracts maximal repeats from the deep
   internal nodes. Groups are processed in waves, each holding suffixes about the size of the corpus.
4. The repeats are joined back to the documents and removed from all but the first containing them.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.suffix_tree import PrefixPartitioner, Subtree, iter_prefix_hashes
from quotelake.llm.support.arrays import (
    to_list_array,
    count_covering_spans,
    mix64,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from quotelake.llm.support.frames import (
    attach,
    compute_group_count,
    salted_join,
    select_keyed_texts,
    text_or_empty,
)
from quotelake.llm.support.sieve import (
    HashOccurrences,
    find_duplicate_candidates,
    get_candidate_positions,
)
from quotelake.llm.support.tasks import (
    Columns,
    aggregate_counts,
    map_chunks,
    map_groups,
    with_computed_columns,
)
from quotelake.llm.support.tokens import CHUNK_BYTES, Tokens
from quotelake.workspace import Stage, scratch, stage

_BYTES_PER_WORD = 5
# Anchor candidates per window in the coarse prefilter. With 4, about 2 in 5 hashes are emitted.
_ANCHOR_CHOICES = 4
_SUBTREES_PER_GROUP = 4
_MIN_SUBTREE_SIZE = 16
_CELLS_PER_GROUP = 64
# Size limits for the partitioner, which is broadcast to every task. Exceeding them only makes
# prefixes longer and leaves the least frequent hot prefixes unsharded.
_MAX_CELLS = 1 << 18
_MAX_CROWDED_PREFIXES = 1 << 20

_SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class SubstringDedup:
    """Remove every run of at least `min_words` words that occurs in a document with a smaller id.

    Subtrees are built to a depth of `min_words` + `lookahead` words, and each task holds about
    `group_size` suffixes. Neither `lookahead` nor `group_size` affects the result.
    """

    min_words: int = 13
    lookahead: int = 3
    group_size: int = 100_000

    def __post_init__(self) -> None:
        if self.min_words < 1 or self.lookahead < 0 or self.group_size < 1:
            raise ValueError(
                "min_words and group_size must be positive, lookahead not negative"
            )

    @property
    def horizon(self) -> int:
        return self.min_words + self.lookahead

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text`` to every document.

        Words are split on ASCII whitespace and compared exactly. Spans are end-exclusive word
        offsets, and the remaining words are joined by a single space. Repeats are detected against
        the original input, and repeats within a single document are kept.

        A null or empty text has no words. Documents with the same id are not deduplicated against
        each other, so duplicate rows get the same result. Null ids count as one id that sorts last.
        """
        with scratch(docs.sparkSession) as store:
            spans = stage(self._find_spans(select_keyed_texts(docs), store))
        joined, spans_col = attach(docs, spans, "spans")
        schema = f"n_words long, n_removed long, removed_spans {_SPANS_TYPE}, kept_text string"
        return with_computed_columns(
            joined, _remove_spans, schema, text=text_or_empty(), spans=F.col(spans_col)
        ).drop(spans_col)

    def _find_spans(self, texts: DataFrame, store: Stage) -> DataFrame:
        """Return the duplicate ``spans`` of each document that has any."""
        corpus_words = _estimate_word_count(texts)
        coarse_occurrences = store(
            self._passages(
                texts, corpus_words, store, min(_ANCHOR_CHOICES, self.min_words)
            )
        )
        candidates = store(_deduplicate_passages(coarse_occurrences))

        # Treat each candidate as a text with the rank of the first document that contains it.
        candidate_texts = candidates.selectExpr("rank", "passage AS digest", "text")
        fine_occurrences = store(
            self._passages(
                candidate_texts,
                _estimate_word_count(candidate_texts),
                store,
                1,
                owner="digest",
            )
        )
        passages = store(_deduplicate_passages(fine_occurrences))

        candidate_spans = _map_spans_to_texts(
            fine_occurrences,
            passages,
            _merge_overlapping_spans(self._repeats(passages, corpus_words, store)),
        )
        return _map_spans_to_texts(
            coarse_occurrences,
            candidates,
            candidate_spans.withColumnRenamed("digest", "passage"),
        )

    def _passages(
        self,
        texts: DataFrame,
        expected_words: float,
        store: Stage,
        choices: int,
        **prefilter_options: str,
    ) -> DataFrame:
        """Extract the maximal passages of each text in which every window is a duplicate candidate.

        Windows are compared by anchor. A larger `choices` gives fewer hashes but shorter anchors.
        """
        window_size = self.min_words

        def hash_anchors(chunk: pa.Array) -> HashOccurrences:
            words = Tokens.split(chunk)
            anchors, hashes = _select_anchors(words, window_size, choices)
            run_starts = run_offsets(anchors)[:-1]
            rows = words.rows[anchors[run_starts]]
            return HashOccurrences(
                hashes[run_starts], rows, anchors[run_starts] - words.offsets[rows]
            )

        def extract_passages(chunk: pa.RecordBatch) -> Columns:
            words = Tokens.split(chunk["text"])
            rows, positions = get_candidate_positions(chunk, words.sizes)
            is_candidate = np.zeros(len(words), bool)
            is_candidate[words.offsets[rows] + positions] = True
            anchors, _ = _select_anchors(words, window_size, choices)
            word_indices = words.window_starts(window_size)[is_candidate[anchors]]
            # Adding the row index leaves a gap between texts, so a run of windows cannot span two.
            runs = run_offsets(
                word_indices + words.rows[word_indices] - np.arange(len(word_indices))
            )
            word_indices = word_indices[runs[:-1]]
            sizes = np.diff(runs) + window_size - 1
            rows = words.rows[word_indices]
            starts = word_indices - words.offsets[rows]
            text = words.join(concat_ranges(word_indices, sizes), sizes)
            return (
                chunk["rank"].take(rows),
                chunk["digest"].take(rows),
                starts,
                sizes,
                text,
            )

        expected_hashes = expected_words * 2 / (choices + 1)
        candidates = find_duplicate_candidates(
            texts,
            hash_anchors,
            expected_hashes,
            store,
            within_texts=False,
            **prefilter_options,
        )
        schema = "rank long, digest long, start long, size long, text string"
        content_hash = F.unhex(F.substring(F.sha2("text", 256), 1, 32))
        return map_chunks(candidates, extract_passages, schema).withColumn(
            "address", content_hash
        )

    def _repeats(
        self, passages: DataFrame, corpus_words: float, store: Stage
    ) -> DataFrame:
        """Find the spans (``start``, ``end``) each ``passage`` shares with one of a lower rank."""
        num_suffixes = (
            passages.agg(F.sum(F.col("size") - self.min_words + 1)).first()[0] or 1
        )
        partitioner = self._plan(passages, num_suffixes)
        replicated_leaves = (
            [store(self._judges(passages, partitioner))]
            if len(partitioner.crowded)
            else []
        )
        groups_per_wave = math.ceil(
            partitioner.groups / math.ceil(num_suffixes * self.horizon / corpus_words)
        )
        wave_results = []
        for first_group in range(0, partitioner.groups, groups_per_wave):
            wave = range(
                first_group, min(first_group + groups_per_wave, partitioner.groups)
            )
            leaves = reduce(
                DataFrame.union,
                replicated_leaves,
                self._leaves(passages, partitioner, wave),
            )
            wave_results.append(store(self._search(leaves, wave)))
        return reduce(DataFrame.union, wave_results)

    def _search(self, leaves: DataFrame, wave: range) -> DataFrame:
        """Build the subtrees for a wave's groups and return the repeats starting at their leaves."""

        def find_repeats(group: pa.RecordBatch) -> Columns:
            preceding_words = (
                group["before"].dictionary_encode().indices.fill_null(-1).to_numpy()
            )
            lengths = Subtree(group["suffix"]).repeat_lengths(
                group["rank"].to_numpy(), preceding_words, self.min_words, self.horizon
            )
            repeat_indices = np.flatnonzero(lengths)
            starts = group["start"].to_numpy()[repeat_indices]
            return (
                group["passage"].take(repeat_indices),
                starts,
                starts + lengths[repeat_indices],
            )

        schema = "passage long, start long, end long"
        wave_leaves = leaves.filter(F.col("group").between(wave[0], wave[-1])).drop(
            "home", "shards"
        )
        renumbered = wave_leaves.withColumn("group", F.col("group") - wave[0])
        return map_groups(renumbered, "group", len(wave), find_repeats, schema)

    def _plan(self, passages: DataFrame, num_suffixes: int) -> PrefixPartitioner:
        depth = self.min_words
        num_groups = compute_group_count(passages, num_suffixes, self.group_size)
        num_buckets = min(num_groups * _CELLS_PER_GROUP, _MAX_CELLS)

        def update_counts(counts: np.ndarray, chunk: pa.RecordBatch) -> None:
            for level_counts, hashes in zip(
                counts, iter_prefix_hashes(Tokens.split(chunk["text"]), depth)
            ):
                np.add.at(level_counts, hashes % num_buckets, 1)

        counts = aggregate_counts(
            passages.select("text"), update_counts, (depth, num_buckets)
        )
        subtree_size = max(
            num_suffixes // (num_groups * _SUBTREES_PER_GROUP), _MIN_SUBTREE_SIZE
        )
        is_frequent = counts > subtree_size
        hot_prefixes, suffix_counts = self._crowded(
            passages, is_frequent[-1], subtree_size
        )
        shard_counts = np.minimum(suffix_counts // subtree_size + 1, num_groups)
        return PrefixPartitioner(is_frequent, num_groups, hot_prefixes, shard_counts)

    def _crowded(
        self, passages: DataFrame, is_frequent: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return sorted hashes and counts of full-length prefixes with over `threshold` suffixes."""
        if not is_frequent.any():
            return np.zeros((2, 0), np.int64)

        def count_prefixes(chunk: pa.RecordBatch) -> Columns:
            *_, hashes = iter_prefix_hashes(Tokens.split(chunk["text"]), self.min_words)
            return np.unique(
                hashes[is_frequent[hashes % len(is_frequent)]], return_counts=True
            )

        hot_prefixes = (
            map_chunks(
                passages.select("text"), count_prefixes, "prefix long, suffixes long"
            )
            .groupBy("prefix")
            .agg(F.sum("suffixes").alias("suffixes"))
            .filter(F.col("suffixes") > threshold)
            .orderBy(F.desc("suffixes"))
            .limit(_MAX_CROWDED_PREFIXES)
        )
        return np.array(hot_prefixes.toArrow().sort_by("prefix").columns, np.int64)

    def _leaves(
        self, passages: DataFrame, partitioner: PrefixPartitioner, wave: range | None
    ) -> DataFrame:
        """Return the suffixes for `wave` (or for hot prefixes if None), truncated to `horizon`."""
        broadcast_partitioner = passages.sparkSession.sparkContext.broadcast(
            partitioner
        )

        def explode_suffixes(chunk: pa.RecordBatch) -> Columns:
            words = Tokens.split(chunk["text"])
            word_indices = words.window_starts(self.min_words)
            rows = words.rows[word_indices]
            ranks = chunk["rank"].to_numpy()[rows]
            starts = word_indices - words.offsets[rows]
            base_groups, shard_counts = broadcast_partitioner.value.assign(words)
            salts = (
                mix64(mix64(ranks.view(np.uint64)) + starts.view(np.uint64)) >> 1
            ).view(np.int64)
            groups = (
                base_groups + salts % shard_counts
            ) % broadcast_partitioner.value.groups
            # A repeat can be deferred to the preceding suffix only if that subtree is not sharded.
            is_boundary = (starts == 0) | (np.roll(shard_counts, 1) > 1)
            is_selected = (
                (wave[0] <= groups) & (groups <= wave[-1]) if wave else shard_counts > 1
            )
            word_indices = word_indices[is_selected]
            rows = rows[is_selected]
            sizes = np.minimum(words.offsets[rows + 1] - word_indices, self.horizon)
            return (
                *(
                    column[is_selected]
                    for column in (groups, base_groups, shard_counts, ranks, starts)
                ),
                chunk["passage"].take(rows),
                words.values.take(
                    pa.array(word_indices - 1, mask=is_boundary[is_selected])
                ),
                words.join(concat_ranges(word_indices, sizes), sizes),
            )

        schema = (
            "group int, home int, shards int, rank long, start long, passage long, "
            "before binary, suffix string"
        )
        return map_chunks(passages, explode_suffixes, schema, CHUNK_BYTES // 4)

    def _judges(self, passages: DataFrame, partitioner: PrefixPartitioner) -> DataFrame:
        """Replicate the lowest-rank leaf of each hot prefix to all shards of that prefix."""
        groups = F.expr(
            f"transform(sequence(home, home + shards - 1), g -> g % {partitioner.groups})"
        )
        return (
            self._leaves(passages, partitioner, wave=None)
            .groupBy(F.substring_index("suffix", " ", self.min_words))
            .agg(F.min_by(F.struct("*"), "rank").alias("leaf"))
            .select("leaf.*")
            .withColumn("group", F.explode(groups))
        )


def _estimate_word_count(texts: DataFrame) -> float:
    return (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / _BYTES_PER_WORD


def _select_anchors(
    words: Tokens, window_size: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of each window's anchor, selected by winnowing.

    The anchor is the one with the minimum hash among the window's `choices` n-grams. Identical
    windows have identical anchors, and adjacent windows often share one.
    """
    ngram_size = window_size - choices + 1
    hashes = np.zeros(len(words), np.uint64)
    hashes[words.window_starts(ngram_size)] = words.window_hashes(ngram_size)
    anchors = starts = words.window_starts(window_size)
    for offset in range(1, choices):
        anchors = np.where(
            hashes[starts + offset] < hashes[anchors], starts + offset, anchors
        )
    # Minimum hashes are biased towards small values, so rehash to restore a uniform distribution.
    return anchors, mix64(hashes[anchors])


def _deduplicate_passages(occurrences: DataFrame) -> DataFrame:
    """Return distinct texts with their minimum ``rank`` and a ``passage`` id (stable once staged)."""
    return (
        occurrences.groupBy("address", "size", "text")
        .agg(F.min("rank").alias("rank"))
        .withColumn("passage", F.monotonically_increasing_id())
    )


def _merge_overlapping_spans(repeats: DataFrame) -> DataFrame:
    """Merge the overlapping repeats of each passage into disjoint ``spans``."""
    # With starts and ends both sorted, a gap occurs wherever a start exceeds the previous end.
    spans_expr = """zip_with(filter(starts, (start, i) -> (start > get(ends, i - 1)) IS NOT FALSE),
                        filter(ends, (stop, i) -> (get(starts, i + 1) > stop) IS NOT FALSE),
                        (start, stop) -> named_struct('start', start, 'end', stop)) AS spans"""
    sorted_bounds = (
        F.sort_array(F.collect_list(name)).alias(f"{name}s")
        for name in ("start", "end")
    )
    return (
        repeats.groupBy("passage").agg(*sorted_bounds).selectExpr("passage", spans_expr)
    )


def _map_spans_to_texts(
    occurrences: DataFrame, passages: DataFrame, repeats: DataFrame
) -> DataFrame:
    """Map passage-level `repeats` to the ``spans`` to remove from each text.

    The first text containing a passage gets only its repeats. Later texts get the entire passage.
    """
    first_ranks = passages.selectExpr("passage", "address", "rank AS first_rank")
    passage_spans = first_ranks.join(
        repeats.select("passage", "spans"), "passage", "left"
    )
    spans_expr = F.expr(
        """if(rank > first_rank,
              array(named_struct('start', start, 'end', start + size)),
              transform(spans, r -> named_struct('start', start + r.start, 'end', start + r.end)))"""
    )
    return (
        salted_join(
            occurrences.drop("text"), passage_spans, "address", F.col("rank"), "inner"
        )
        .groupBy("rank", "digest")
        .agg(F.flatten(F.collect_set(spans_expr)).alias("spans"))
        .filter(F.size("spans") > 0)
    )


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    """Remove the ``spans`` from each ``text``, merging overlapping or adjacent spans."""
    words = Tokens.split(chunk["text"])
    spans = chunk["spans"].flatten()
    text_offsets = np.repeat(
        words.offsets[:-1], chunk["spans"].value_lengths().fill_null(0)
    )
    starts, ends = (
        text_offsets + spans.field(name).to_numpy() for name in ("start", "end")
    )
    is_removed = count_covering_spans(starts, ends, len(words)) > 0

    runs = run_offsets(2 * words.rows + is_removed)
    starts, ends = (bounds[is_removed[runs[:-1]]] for bounds in (runs[:-1], runs[1:]))
    text_offsets = words.offsets[words.rows[starts]]
    merged_spans = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], ["start", "end"]
    )
    removed_counts = segment_sums(is_removed, words.offsets)
    return (
        words.sizes,
        removed_counts,
        to_list_array(np.searchsorted(starts, words.offsets), merged_spans),
        words.join(np.flatnonzero(~is_removed), words.sizes - removed_counts),
    )
