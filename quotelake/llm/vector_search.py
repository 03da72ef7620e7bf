"""Exact top-k search by inner product, in a forest of M-trees.

Vectors are hash-partitioned by id into shards, and each shard becomes one tree, stored as one row
per page. Queries are partitioned into blocks in the same way. Every block searches every tree, and
the per-tree results are merged, so a task holds one tree and one block regardless of table size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from quotelake.llm.mtree import NO_SCORE, Page, TopKSearch, build_pages
from quotelake.llm.support.arrays import list_sizes, run_offsets
from quotelake.llm.support.tasks import Columns, map_groups
from quotelake.workspace import stage

_PAGE_SCHEMA = (
    "shard int, page int, is_leaf boolean, targets array<long>, vectors array<double>, "
    "radii array<double>, parent_distances array<double>"
)


@dataclass(frozen=True)
class VectorIndex:
    """A sharded M-tree index. Each vector component ``x`` is quantized to ``floor(scale * x)``.

    Input tables have an integer ``vec_id`` and an ``embedding``; other columns are ignored.
    A row is skipped if either is null, or if a component is null or not finite. Shorter vectors
    are padded with zeros. Rows are deduplicated by id deterministically.
    """

    pages: DataFrame
    shards: int
    dimensions: int
    scale: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        scale: int = 1024,
        shard_size: int = 8192,
        page_size: int = 128,
    ) -> "VectorIndex":
        """Index every valid row, in trees of about `shard_size` vectors."""
        if page_size < 2:
            raise ValueError("a page must hold at least two entries")
        valid_df = _prepare_vectors(vectors, scale)
        num_vectors, max_length = valid_df.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        num_shards = max(math.ceil(num_vectors / shard_size), 1)
        dimensions = max(max_length or 0, 1)

        def build_tree(shard: pa.RecordBatch) -> Columns:
            pages = build_pages(*_to_matrix(pa.table(shard), dimensions), page_size)
            flat_pages = [page._replace(vectors=page.vectors.ravel()) for page in pages]
            shard_ids = np.full(len(pages), shard["shard"][0].as_py())
            return shard_ids, np.arange(len(pages)), *map(list, zip(*flat_pages))

        sharded_df = _assign_partitions(valid_df, "shard", num_shards)
        pages = stage(
            map_groups(sharded_df, "shard", num_shards, build_tree, _PAGE_SCHEMA)
        )
        return cls(pages, num_shards, dimensions, scale)

    def search(
        self, queries: DataFrame, k: int = 10, block_size: int = 8192
    ) -> DataFrame:
        """Find each query's top `k` vectors by inner product, or all if there are fewer.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the integer ``score``. Ties go to
        the smaller id, and a query never matches its own id. Scores beyond 64 bits saturate.
        """
        if k < 1:
            raise ValueError("k must be positive")
        valid_df = _prepare_vectors(queries, self.scale)
        dimensions = self.dimensions
        num_blocks = max(math.ceil(valid_df.count() / block_size), 1)

        def search_tree(tree: pa.Table, block: pa.Table) -> pa.Table:
            columns = [np.zeros(0, np.int64)] * 3
            if len(tree) and len(block):
                query_ids, matrix = _to_matrix(block, dimensions)
                top_k = TopKSearch(_read_pages(tree, dimensions), query_ids, matrix, k)
                hits = np.nonzero(top_k.scores != NO_SCORE)
                columns = [query_ids[hits[0]], top_k.ids[hits], top_k.scores[hits]]
            return pa.table(columns, ["query_id", "vec_id", "score"])

        def replicate_and_group(
            df: DataFrame, replica_col: str, num_replicas: int
        ) -> GroupedData:
            cogroup_key = F.col("shard").cast("long") * num_blocks + F.col("block")
            return (
                df.withColumn(
                    replica_col,
                    F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))),
                )
                .withColumn("pairing", cogroup_key)
                .groupBy("pairing")
            )

        tree_groups = replicate_and_group(self.pages, "block", num_blocks)
        query_groups = replicate_and_group(
            _assign_partitions(valid_df, "block", num_blocks), "shard", self.shards
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            tree_groups.cogroup(query_groups)
            .applyInArrow(search_tree, "query_id long, vec_id long, score long")
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(F.col("rank") <= k)
        )


def _prepare_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Scale the vector components and drop invalid rows."""
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    scaled_df = vectors.select(F.col("vec_id").cast("long"), scaled.alias("embedding"))
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return scaled_df.filter(F.col("vec_id").isNotNull() & is_finite)


def _assign_partitions(
    df: DataFrame, partition_col: str, num_partitions: int
) -> DataFrame:
    partition_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")
    return df.withColumns(
        {partition_col: partition_id, "digest": F.xxhash64("embedding")}
    )


def _to_matrix(table: pa.Table, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids and their floored vectors, padded or truncated to `dimensions`."""
    table = table.sort_by([("vec_id", "ascending"), ("digest", "ascending")])
    table = table.take(run_offsets(table["vec_id"].to_numpy())[:-1])
    vectors = table["embedding"].combine_chunks()
    sizes = list_sizes(vectors)
    matrix = np.zeros((len(table), max(dimensions, sizes.max())))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return table["vec_id"].to_numpy(), np.floor(matrix[:, :dimensions])


def _read_pages(tree: pa.Table, dimensions: int) -> list[Page]:
    tree = tree.sort_by("page")
    arrays = (
        [cell.values.to_numpy() for cell in tree[name]] for name in Page._fields[1:]
    )
    pages = map(Page, tree["is_leaf"].to_pylist(), *arrays)
    return [
        page._replace(vectors=page.vectors.reshape(-1, dimensions)) for page in pages
    ]
