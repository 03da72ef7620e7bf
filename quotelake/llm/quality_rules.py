"""Filter documents by heuristic quality rules and similarity to a trusted corpus.

Unigrams and bigrams of words and punctuation are hashed into a fixed number of buckets. Their
counts in the trusted and raw corpora define two multinomial distributions. A document's score is
the mean log-likelihood ratio of its n-grams: around zero or higher for text resembling the trusted
corpus, and clearly negative for text whose n-grams are underrepresented there.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.support.arrays import (
    bucket_hashes,
    count_covering_spans,
    is_repeated,
    sizes_to_offsets,
    segment_sums,
)
from quotelake.llm.support.frames import text_or_empty
from quotelake.llm.support.tasks import Columns, aggregate_counts, with_computed_columns
from quotelake.llm.support.tokens import WORDS_AND_PUNCTUATION, Tokens, raw_bytes

_SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = bytes(byte in _SYMBOLS for byte in range(256))
_REPEAT_WIDTH = 3
_NGRAM_WIDTHS = (1, 2)

# Log ratios are summed in fixed point with this resolution, so scores are independent of row order.
_LOG_UNIT = 2.0**-20


@dataclass(frozen=True)
class Thresholds:
    """Quality thresholds a document must meet to be kept. `min_log_ratio` is in nats per n-gram."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.25


@dataclass(frozen=True)
class LikelihoodRatio:
    """Trusted-to-raw log-likelihood ratios per hash bucket, in multiples of `_LOG_UNIT`."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        raw: DataFrame,
        trusted: DataFrame,
        num_buckets: int = 1 << 18,
        smoothing: float = 2.0,
    ) -> "LikelihoodRatio":
        """Estimate the ratios from n-gram counts over all raw and trusted documents.

        A bucket's ratio is its trusted count divided by the count expected under the raw
        distribution. Adding `smoothing` to both keeps rare buckets neutral. Without trusted text,
        every bucket is neutral.
        """
        observed = _count_ngrams(trusted, num_buckets)
        raw_counts = _count_ngrams(raw, num_buckets)
        expected = raw_counts * (observed.sum() / max(raw_counts.sum(), 1))
        log_ratios = np.log((observed + smoothing) / (expected + smoothing))
        return cls(np.rint(log_ratios / _LOG_UNIT).astype(np.int32))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the mean log ratio of each text's n-grams, or 0 if it has none."""
        tokens = Tokens.split(texts, WORDS_AND_PUNCTUATION)
        total = count = 0
        for width in _NGRAM_WIDTHS:
            sizes = tokens.window_counts(width)
            weights = self.log_ratios[
                bucket_hashes(tokens.window_hashes(width), len(self.log_ratios))
            ]
            total = total + segment_sums(weights, sizes_to_offsets(sizes))
            count = count + sizes
        return total * _LOG_UNIT / np.maximum(count, 1)


def apply_quality_rules(
    docs: DataFrame, model: LikelihoodRatio, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add quality metrics and flags computed from each document's full text, without a shuffle.

    - ``n_words``, ``word_chars``: count of words (split on ASCII whitespace) and their code points.
    - ``n_symbols``: count of characters in ``#*$%&|<>``.
    - ``n_dup_lines``: count of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: count of words covered by a trigram that repeats within the text.
    - ``log_ratio``: the score from `model`.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``kept``: ``base_failed`` is false and the score meets the threshold.

    Null and empty texts get 0 for every metric and fail the minimum length rule. Rows are evaluated
    independently on their text alone, so duplicates get the same result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def compute_metrics(chunk: pa.RecordBatch) -> Columns:
        texts = chunk["text"]
        words = Tokens.split(texts)
        lengths = pc.utf8_length(
            words.encoded.dictionary.view(pa.large_string())
        ).to_numpy()
        return (
            words.sizes,
            segment_sums(lengths[words.codes], words.offsets),
            _count_symbols(texts),
            _count_repeated_lines(texts),
            _count_repeated_words(words),
            broadcast_model.value.score(texts),
        )

    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "log_ratio double"
    )
    word_count = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * word_count
    )
    meets_min_ratio = F.col("log_ratio") >= thresholds.min_log_ratio
    return (
        with_computed_columns(docs, compute_metrics, schema, text=text_or_empty())
        .withColumn("base_failed", (word_count < thresholds.min_words) | is_repetitive)
        .withColumn("kept", ~F.col("base_failed") & meets_min_ratio)
    )


def _count_ngrams(docs: DataFrame, num_buckets: int) -> np.ndarray:
    def accumulate(counts: np.ndarray, chunk: pa.RecordBatch) -> None:
        tokens = Tokens.split(chunk["text"], WORDS_AND_PUNCTUATION)
        for width in _NGRAM_WIDTHS:
            np.add.at(
                counts, bucket_hashes(tokens.window_hashes(width), num_buckets), 1
            )

    return aggregate_counts(
        docs.select(text_or_empty().alias("text")), accumulate, (num_buckets,)
    )


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = raw_bytes(texts)
    symbol_positions = np.flatnonzero(np.frombuffer(data.translate(_IS_SYMBOL), bool))
    return np.diff(np.searchsorted(symbol_positions, offsets))


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines = Tokens.lines(texts)
    has_word = pc.match_substring_regex(lines.values, r"[^\x20\x09-\x0D]")
    is_duplicate = has_word.to_numpy(zero_copy_only=False, writable=True)
    is_duplicate[np.unique(lines.rows << 32 | lines.codes, return_index=True)[1]] = (
        False
    )
    return segment_sums(is_duplicate, lines.offsets)


def _count_repeated_words(words: Tokens) -> np.ndarray:
    """Count each text's words in repeated trigrams, prefiltered by hash and verified exactly."""
    starts = words.window_starts(_REPEAT_WIDTH)
    row_scoped_hashes = words.window_hashes(_REPEAT_WIDTH) + words.rows[starts].view(
        np.uint64
    )
    starts = starts[is_repeated(row_scoped_hashes)]
    group_ids = words.rows[starts]
    for offset in range(_REPEAT_WIDTH):
        group_ids = np.unique(
            group_ids << 32 | words.codes[starts + offset], return_inverse=True
        )[1]
    starts = starts[is_repeated(group_ids)]
    return segment_sums(
        count_covering_spans(starts, starts + _REPEAT_WIDTH, len(words)) > 0,
        words.offsets,
    )
