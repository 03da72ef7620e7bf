"""Train a document quality classifier from a small labelled sample.

Word vectors are built by random indexing over the whole corpus: every token has a sparse random
index vector, and its context vector is the sum of its neighbours' index vectors. Each document's
vectors are pooled and passed to a small neural network that outputs a calibrated probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.network import Network
from quotelake.llm.support.arrays import to_list_array, bucket_hashes
from quotelake.llm.support.frames import text_or_empty
from quotelake.llm.support.tasks import (
    Columns,
    aggregate_counts,
    map_chunks,
    with_computed_columns,
)
from quotelake.llm.support.tokens import WORDS_AND_PUNCTUATION, Tokens

_HASH_BUCKETS = 1 << 16
# The non-zero entries of an index vector.
_INDEX_SIGNS = (1, -1, 1, -1)
# Long texts are pooled in blocks of this many tokens.
_POOL_TOKENS = 2048


@dataclass(frozen=True)
class WordVectors:
    """Hashed embeddings for words and punctuation, with one unit vector per hash bucket."""

    vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        slots: int = _HASH_BUCKETS,
        dimensions: int = 48,
        seed: int = 0,
    ) -> "WordVectors":
        """Aggregate the context vectors of all tokens in the corpus into a fixed-size table."""
        # A token has one index vector as a left neighbour and another as a right neighbour.
        shape = (2, len(_INDEX_SIGNS), slots)
        left_index, right_index = np.random.default_rng(seed).integers(
            dimensions, size=shape, dtype="i2"
        )

        def accumulate(table: np.ndarray, chunk: pa.RecordBatch) -> None:
            tokens = Tokens.split(chunk["text"], WORDS_AND_PUNCTUATION)
            buckets = bucket_hashes(tokens.hashes, slots)
            bigram_starts = tokens.window_starts(2)
            left = buckets[bigram_starts]
            right = buckets[bigram_starts + 1]
            for word, neighbour, index in (
                (right, left, left_index),
                (left, right, right_index),
            ):
                row_offsets = word * dimensions
                for sign, positions in zip(_INDEX_SIGNS, index):
                    np.add.at(table.ravel(), row_offsets + positions[neighbour], sign)

        contexts = aggregate_counts(
            docs.select(text_or_empty().alias("text")), accumulate, (slots, dimensions)
        )
        norms = np.linalg.norm(contexts, axis=1, keepdims=True)
        return cls((contexts / np.maximum(norms, 1)).astype(np.float32))

    @property
    def pooled_width(self) -> int:
        return 2 * self.vectors.shape[1]

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean vector and the mean absolute difference of adjacent vectors.

        The mean captures vocabulary, and the differences capture token-to-token variation.
        """
        tokens = Tokens.split(texts, WORDS_AND_PUNCTUATION)
        buckets = bucket_hashes(tokens.hashes, len(self.vectors))
        sums = np.zeros((len(texts), 2, self.vectors.shape[1]))
        for row, (start, end) in enumerate(zip(tokens.offsets, tokens.offsets[1:])):
            for offset in range(start, end, _POOL_TOKENS):
                vectors = self.vectors.take(
                    buckets[offset : min(offset + _POOL_TOKENS + 1, end)], 0
                )
                sums[row, 0] += np.einsum("ij->j", vectors[:_POOL_TOKENS])
                sums[row, 1] += np.einsum("ij->j", np.abs(vectors[1:] - vectors[:-1]))
        counts = np.maximum(tokens.sizes[:, None] - (0, 1), 1)
        return (sums / counts[:, :, None]).reshape(len(texts), self.pooled_width)


@dataclass(frozen=True)
class QualityClassifier:
    """A text-only quality classifier. Training is deterministic for a given corpus and labels."""

    words: WordVectors
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        hidden: int = 32,
        seed: int = 0,
        slots: int = _HASH_BUCKETS,
    ) -> "QualityClassifier":
        """Fit word vectors on all `docs` and train the network on `labels` (``doc_id, label``).

        Training uses a seeded sample of at most `max_examples` labelled documents; only their
        pooled vectors are collected to the driver. Labels other than 0 and 1, labels with no
        matching document and documents with conflicting labels are ignored. If either class is
        missing, all scores are equal.

        Words are hashed into `slots` buckets, and colliding words share a vector. More buckets
        reduce collisions, but each costs 384 bytes in every task that aggregates contexts.
        """
        word_vectors = WordVectors.fit(docs, slots, seed=seed)
        broadcast_vectors = docs.sparkSession.sparkContext.broadcast(word_vectors)

        def extract_features(chunk: pa.RecordBatch) -> Columns:
            pooled = broadcast_vectors.value.pool(chunk["text"])
            offsets = np.arange(len(chunk) + 1) * pooled.shape[1]
            return (
                chunk["doc_id"],
                chunk["label"],
                to_list_array(offsets, pooled.ravel()),
            )

        texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        sampled_labels = (
            labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
            .filter("label IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
            .filter("label = highest")
            .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
            .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
            .limit(max_examples)
        )
        schema = "doc_id long, label int, features array<double>"
        examples = (
            map_chunks(
                texts.join(F.broadcast(sampled_labels), "doc_id"),
                extract_features,
                schema,
            )
            .groupBy("doc_id", "label")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        broadcast_vectors.destroy()
        features = examples["features"].combine_chunks().flatten().to_numpy()
        features = features.reshape(-1, word_vectors.pooled_width)
        return cls(
            word_vectors,
            Network.fit(features, examples["label"].to_numpy(), hidden, seed),
        )

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score`` (probability of label 1) and ``predicted`` (1 if score >= `threshold`).

        Each row is scored on its full text without a shuffle, so duplicates get the same score.
        Null and empty texts are scored as the zero vector.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict(chunk: pa.RecordBatch) -> Columns:
            model = broadcast_model.value
            # Round away floating-point differences that depend on the batch size.
            return [
                model.network.probabilities(model.words.pool(chunk["text"])).round(9)
            ]

        scored = with_computed_columns(
            docs, predict, "score double", text=text_or_empty()
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
