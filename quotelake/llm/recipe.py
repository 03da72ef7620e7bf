"""Table readers and production settings shared by the built-in corpus queries and stages."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.line_dedup import LineDedup
from quotelake.llm.simhash_dedup import SimHashDedup
from quotelake.llm.substring_dedup import SubstringDedup
from quotelake.sources.paths import escape_glob

MIN_QUALITY_SCORE = 0.3
SUBSTRING_DEDUP = SubstringDedup(min_words=13)
LINE_DEDUP = LineDedup(min_similarity=0.8)
SIMHASH_DEDUP = SimHashDedup(shingle_words=3, max_distance=2)
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEQUENCE_LENGTH = 1024

_TOKENIZER_NAME = "byte_bpe_50k.json"
_NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def is_held_out() -> Column:
    """Flag the deterministic 20% of documents whose labels are held out for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS == 0, F.lit(False)
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and quality ``label`` for the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", F.col("quality").alias("label"))


def tokenizer_file(folder: str | None = None) -> Path:
    """Return the path of the byte-level tokenizer in `folder` (default: ``$TOKENIZER_DIR``)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], _TOKENIZER_NAME)
