"""DataFrame helpers for skew-resistant joins and running totals."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_ID = 2**63 - 1

# At 8 bytes each, this many ids are safe to broadcast.
MAX_BROADCAST_IDS = 2_000_000


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def document_key() -> dict[str, Column]:
    """Return a composite document key that handles null or duplicate ids; ``rank`` sets the order."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))
    return {"rank": rank, "digest": F.xxhash64(text_or_empty())}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the `document_key` columns and ``text``."""
    key_cols = [column.alias(name) for name, column in document_key().items()]
    return docs.select(*key_cols, text_or_empty().alias("text"))


def attach(
    docs: DataFrame, results: DataFrame, value_col: str
) -> tuple[DataFrame, str]:
    """Left join `value_col` from `results` to `docs` on the document key.

    Returns the joined DataFrame and the new column's name, which is chosen to avoid collisions.
    """
    output_col = unused_column_name(docs, value_col)
    join_keys = {
        unused_column_name(docs, key): column for key, column in document_key().items()
    }
    lookup = results.select(*document_key(), value_col).toDF(*join_keys, output_col)
    condition = [column == F.col(key) for key, column in join_keys.items()]
    return docs.join(lookup, condition, "left").drop(*join_keys), output_col


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already in `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_group_count(df: DataFrame, num_items: float, items_per_group: int) -> int:
    """Return the number of task-sized groups needed, but at least the shuffle partition count."""
    return max(get_shuffle_partitions(df), math.ceil(num_items / items_per_group))


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in `ids`, broadcasting small id sets to avoid a shuffle."""
    ids = ids.select("doc_id")
    can_broadcast = ids.count() <= MAX_BROADCAST_IDS
    return docs.join(F.broadcast(ids) if can_broadcast else ids, "doc_id", "left_semi")


def salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: Column, how: str
) -> DataFrame:
    """Join `df` to a `lookup` with one row per key, salting the join key with a hash of `salt_by`.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys stay cheap.
    """
    salt_col = unused_column_name(df, "salt")
    salted = df.withColumn(
        salt_col, F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df)))
    )
    replicated_lookup = (
        salted.select(join_key, salt_col).distinct().join(lookup, join_key)
    )
    return salted.join(replicated_lookup, [join_key, salt_col], how).drop(salt_col)


def with_running_totals(
    df: DataFrame,
    group_col: str,
    hash_col: str,
    tiebreak_cols: Sequence[str],
    amount: Column,
    group_attributes: DataFrame | None = None,
) -> DataFrame:
    """Add the sum of `amount` over each row's group (``total``) and preceding rows (``before``).

    Rows are ordered by `hash_col`, a 64-bit hash, then by `tiebreak_cols`. To avoid skew, the hash's
    leading bits split each group into even slices, so a window partition holds either one slice or
    one group's slice totals. `group_attributes`, which has one row per group, is joined to the slice
    totals, which carry its columns to the rows.
    """
    slice_bits = get_shuffle_partitions(df).bit_length() + 2
    sliced = df.withColumn("slice", F.shiftright(hash_col, 64 - slice_bits))
    group_window = Window.partitionBy(group_col)
    offsets = (
        sliced.groupBy(group_col, "slice")
        .agg(F.sum(amount).alias("amount"))
        .select(
            group_col,
            "slice",
            (
                F.sum("amount").over(group_window.orderBy("slice")) - F.col("amount")
            ).alias("before"),
            F.sum("amount").over(group_window).alias("total"),
        )
    )
    if group_attributes is not None:
        offsets = offsets.join(group_attributes, group_col)
    running_window = (
        Window.partitionBy(group_col, "slice")
        .orderBy(hash_col, *tiebreak_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced.join(offsets, [group_col, "slice"])
        .withColumn(
            "before", F.col("before") + F.sum(amount).over(running_window) - amount
        )
        .drop("slice")
    )
