"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where `sf_dir` is the directory of the ``documents`` and
``labels`` tables. All stages except the last preserve the input columns, and empty input yields
empty output. Null text is treated as empty, and a null ``doc_id`` sorts last.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import recipe
from quotelake.llm.mixing import apply_mix, plan_mix
from quotelake.llm.packing import bucket_pieces, tokenize_into_pieces
from quotelake.llm.quality_classifier import QualityClassifier
from quotelake.workspace import scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Duplicate rows get the same prediction."""
    classifier = QualityClassifier.fit(docs, recipe.read_training_labels(spark, sf_dir))
    scored = classifier.score(_nest_columns(docs), recipe.MIN_QUALITY_SCORE)
    return _unnest_columns(scored.filter("predicted = 1"), text=F.col("text"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and recompute ``n_chars``. Rows whose text becomes empty are kept."""
    cleaned = recipe.LINE_DEDUP.apply(_nest_columns(docs))
    return _unnest_columns(
        cleaned, text=F.col("kept_text"), n_chars=F.length("kept_text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each group of near duplicates. Empty texts form a single group."""
    return recipe.SIMHASH_DEDUP.drop_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Empty texts are dropped."""
    return apply_mix(
        docs, plan_mix(docs, recipe.SOURCE_WEIGHTS, max_epochs=recipe.MAX_EPOCHS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids per training sequence. Each copy of a document gets its own."""
    return bucket_pieces(
        tokenize_into_pieces(docs, recipe.tokenizer_file(), recipe.SEQUENCE_LENGTH)
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet tables."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, pack) = STAGES
    with scratch(spark) as materialize:
        for _, transform in cleaning_stages:
            docs = materialize(transform(spark, docs, sf_dir))
        # Packing materializes its own pieces, so its result stays valid after scratch cleanup.
        return pack(spark, docs, sf_dir)


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting the rest in ``row`` so result columns cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unnest_columns(nested: DataFrame, **overrides: Column) -> DataFrame:
    """Flatten the ``row`` struct, replacing the columns named in `overrides`."""
    names = nested.schema["row"].dataType.names
    return nested.select(
        [overrides.get(name, F.col("row")[name]).alias(name) for name in names]
    )
