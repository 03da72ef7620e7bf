"""Mix sources to target weights using capped water-filling.

Each source is allocated a share of the word budget proportional to its weight, capped at a maximum
number of epochs. Sources above the cap are clamped and their excess is redistributed to the others
by weight, until none exceeds it. Each target is then met by repeating the source for a whole number
of epochs and adding a seeded sample of its documents for the remainder.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.support.frames import (
    document_key,
    text_or_empty,
    unused_column_name,
    with_running_totals,
)
from quotelake.llm.support.tasks import Columns, with_computed_columns
from quotelake.llm.support.tokens import Tokens
from quotelake.operators.ranking import with_row_number
from quotelake.workspace import stage

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mix of `budget` times the corpus word count.

    `weights` maps each ``source`` to its weight, defaulting to 0. A sequence of weights is assigned
    round-robin to the sources in code point order, nulls last. If all sources reach `max_epochs`,
    the mix stays below its budget.

    Returns one row per input row: ``doc_id``, ``source``, ``digest`` (text hash), ``size`` (word
    count), the source's ``source_size`` and ``target``, ``copies``, and ``taken`` (words across all
    copies). Documents are never split, so a source misses its target by at most half a document.

    Null is treated as a regular source. Null or empty text has size 0 and no copies. Duplicate rows
    and rows without an id count as separate documents. Results are deterministic for a given seed.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_epochs) < 0:
        raise ValueError(
            "a mix needs weights, and no weight, budget or cap may be negative"
        )

    keyed_docs = docs.select(*_identity_columns(), text_or_empty().alias("text"))
    doc_sizes = with_computed_columns(
        keyed_docs, _count_words, "size long", text=F.col("text")
    )
    doc_sizes = stage(doc_sizes.drop("text"))
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = water_fill(stage(_assign_weights(sources, weights)), budget, max_epochs)

    # Wrap the source in an array to make the join key null-safe.
    key = F.array("source").alias("key")
    hashed_df = doc_sizes.select(
        "*", key, F.xxhash64("doc_id", "digest", F.lit(seed)).alias("draw")
    )
    running_totals = with_running_totals(
        hashed_df,
        "key",
        "draw",
        ["doc_id", "digest"],
        F.col("size"),
        targets.select(key, "target"),
    )
    full_epochs_sql = "floor(target / total)"
    extra_copy_sql = f"int(before + size / 2 < target - {full_epochs_sql} * total)"
    return running_totals.selectExpr(
        "doc_id",
        "source",
        "digest",
        "size",
        "total AS source_size",
        "target",
        f"if(size = 0, 0, {full_epochs_sql} + {extra_copy_sql}) AS copies",
    ).withColumn("taken", F.col("copies") * F.col("size"))


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` word count to each source based on its ``source_size`` and ``weight``.

    The level is the number of words per unit of weight. Each iteration clamps the sources that have
    reached their cap and raises the level to redistribute the excess. Only aggregates are collected
    to the driver.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_clamped = (weight > 0) & (cap <= weight * level)
        total_words, clamped_words, free_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_clamped, cap).otherwise(0)),
            F.sum(F.when(~is_clamped, weight)),
        ).first()
        if (
            not free_weight
            or (new_level := (budget * total_words - clamped_words) / free_weight)
            <= level
        ):
            return sources.withColumn("target", F.least(cap, weight * level))
        level = new_level


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document, unchanged, according to its copy count from `plan_mix`.

    Rows with the same id, source and text are deduplicated and their copy counts are summed.
    """
    key_col = unused_column_name(docs, "key")
    copies_col = unused_column_name(docs, "copies")
    copy_counts = (
        plan.filter("copies > 0")
        .groupBy(F.struct("doc_id", "source", "digest").alias(key_col))
        .agg(F.sum("copies").alias(copies_col))
    )
    return (
        docs.withColumn(key_col, F.struct(*_identity_columns()))
        .dropDuplicates([key_col])
        .join(copy_counts, key_col)
        .withColumn(copies_col, F.explode(F.sequence(F.lit(1), copies_col)))
        .drop(key_col, copies_col)
    )


def _identity_columns() -> list[Column]:
    source = F.col("source").cast("string").alias("source")
    return [F.col("doc_id"), source, document_key()["digest"].alias("digest")]


def _count_words(chunk: pa.RecordBatch) -> Columns:
    return [Tokens.split(chunk["text"]).sizes]


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        return sources.withColumn("weight", _lookup_source_weight(weights))
    weight_index = (F.col("position") - 1) % len(weights)
    return (
        with_row_number(sources, [F.asc_nulls_last("source")], "position")
        .withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_index]
        )
        .drop("position")
    )


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    weight = F.when(F.col("source").isNull(), float(weights.get(None, 0)))
    for source, value in weights.items():
        weight = weight.when(F.col("source") == source, float(value))
    return weight.otherwise(0.0)
