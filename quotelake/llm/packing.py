"""Pack documents into training sequences by power-of-two decomposition.

Each document is split into full-length sequences, and the remainder by binary decomposition: 2,700
tokens become 1024 + 1024 + 512 + 128 + 8 + 4. Each piece is its own sequence. Sequences are
bucketed by length, and each batch is drawn from a single bucket. There is no padding, and no
sequence spans two documents, so no cross-document attention mask is needed.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.support.arrays import sizes_to_offsets
from quotelake.llm.support.frames import text_or_empty, with_running_totals
from quotelake.llm.support.tasks import Columns, map_chunks
from quotelake.llm.support.tokens import split_bytes
from quotelake.llm.token_ids import ID_DTYPE, Encoder
from quotelake.workspace import stage


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str | Path, max_length: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Tokenize each full text, append `eos_id`, and split the ids into pieces, longest first.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length`` (a
    power of two), ``doc_tokens`` and ``ids`` (little-endian uint32). Requires no shuffle.

    Null or empty text yields one piece containing only `eos_id`. Duplicate rows are preserved, so
    upsampling in a data mix carries through to training. Null document ids stay null, and other
    columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_file))

    def tokenize_and_split(chunk: pa.RecordBatch) -> Columns:
        ids, offsets = encoder.value.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        doc_lengths = np.diff(offsets) + 1
        doc_indices, lengths = decompose(doc_lengths, max_length)
        piece_offsets = sizes_to_offsets(lengths)
        starts = piece_offsets[:-1] - sizes_to_offsets(doc_lengths)[doc_indices]
        pieces = split_bytes(ids.tobytes(), piece_offsets * ID_DTYPE.itemsize)
        return (
            chunk["doc_id"].take(doc_indices),
            starts,
            lengths,
            doc_lengths[doc_indices],
            pieces,
        )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_chunks(texts, tokenize_and_split, schema)


def decompose(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split document lengths into powers of two; return each piece's document index and length."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // powers
    counts[:, 1:] &= 1
    doc_indices = np.repeat(np.arange(len(doc_lengths)), counts.sum(axis=1))
    return doc_indices, np.repeat(np.tile(powers, len(doc_lengths)), counts.ravel())


def bucket_pieces(
    pieces: DataFrame, batch_tokens: int = 1 << 16, seed: int = 0
) -> DataFrame:
    """Bucket pieces by length and add ``sequence_id``, ``offset`` (always 0) and ``batch_id``.

    Sequence ids are consecutive from 0, ordered by descending length and then by a seeded hash.
    Each batch holds equal-length sequences totalling at most `batch_tokens` tokens, or a single
    longer sequence. Duplicate pieces get adjacent ids, so round-robin assignment spreads them
    across their bucket's batches. The ids are independent of input partitioning.
    """
    row_struct = F.struct("*")
    sort_key = F.xxhash64(row_struct, F.lit(seed))
    hashed_pieces = stage(
        pieces.select(row_struct.alias("piece"), "length", sort_key.alias("draw"))
    )
    # The unpartitioned window is small: there is only one bucket per power of two.
    length_window = "OVER (ORDER BY length DESC)"
    buckets = (
        hashed_pieces.groupBy("length")
        .agg(F.count("*").alias("size"))
        .withColumn(
            "batches", F.expr(f"ceil(size / greatest({batch_tokens} DIV length, 1))")
        )
        .selectExpr(
            "length",
            "batches",
            f"sum(size) {length_window} - size AS first_sequence",
            f"sum(batches) {length_window} - batches AS first_batch",
        )
    )
    ranked = with_running_totals(
        hashed_pieces, "length", "draw", ["piece"], F.lit(1), buckets
    )
    piece_with_ids = (
        F.col("piece")
        .withField("sequence_id", F.expr("first_sequence + before"))
        .withField("offset", F.lit(0).cast("long"))
        .withField("batch_id", F.expr("first_batch + before % batches"))
    )
    return ranked.select(piece_with_ids.alias("piece")).select("piece.*")
