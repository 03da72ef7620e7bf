"""Test the generic query operators on skewed inputs where one key holds a third of the rows."""

import random
import re
import statistics
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quotelake.operators.graph import connected_components, resolve_terminal_nodes
from quotelake.operators.joins import as_skew_join_lookup
from quotelake.operators.ranking import (
    exact_median,
    sort_with_rank,
    with_running_totals,
)
from quotelake.workspace import make_unique_path, scratch, get_shared_dir, stage
from tests.builders import day, make_dataframe
from tests.comparison import to_multiset, get_physical_plan


def make_dataframe_from_tuples(spark, schema, rows):
    names = [column.split()[0] for column in schema.split(",")]
    return make_dataframe(spark, (dict(zip(names, row)) for row in rows), schema)


def test_ranks_are_exact_and_hot_key_spans_partitions(spark, as_if_large, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    keys = [500] * 1000 + random.Random(0).choices([*range(1000), None], k=2000)
    ranked_df = sort_with_rank(
        make_dataframe_from_tuples(spark, "k int", zip(keys)), ["k"], "rank"
    )
    rows = ranked_df.withColumn("task", F.spark_partition_id()).collect()
    sorted_keys = sorted(keys, key=lambda key: (key is None, key))
    assert [(row.k, row.rank) for row in rows] == [
        (key, sorted_keys.index(key) + 1) for key in sorted_keys
    ]
    assert len({row.task for row in rows if row.k == 500}) > 1
    assert "rangepartitioning" not in re.sub(
        "Arguments: .*ExistingRDD.*", "", get_physical_plan(ranked_df)
    )


def test_running_totals_span_partitions(spark, as_if_large):
    sizes = {day(0): 1, day(1): 900, day(2): 40}
    rows = [(period, n) for period, size in sizes.items() for n in range(size)]
    totals_df = with_running_totals(
        make_dataframe_from_tuples(spark, "d date, n int", rows), "d", ["n"], ["n"]
    )
    assert to_multiset(
        totals_df.select("d", "n", "running_n", "overall_n")
    ) == to_multiset(
        (period, n, total, sum(range(size)))
        for period, size in sizes.items()
        for n, total in enumerate(accumulate(range(size)))
    )


def test_medians_are_exact(spark, as_if_large):
    rng = random.Random(0)
    groups = {
        day(size): rng.choices(range(size), k=size)
        for size in [*range(1, 12), 1000, 1001]
    }
    rows = [(period, value) for period, values in groups.items() for value in values]
    assert to_multiset(
        exact_median(
            make_dataframe_from_tuples(spark, "d date, v double", rows), "d", "v"
        )
    ) == to_multiset(
        (period, statistics.median(values)) for period, values in groups.items()
    )


def test_resolves_terminal_node_of_long_chain(spark):
    edges_df = make_dataframe_from_tuples(
        spark, "node int, target int", [(n, n + 1) for n in range(300)]
    )
    assert to_multiset(resolve_terminal_nodes(edges_df)) == to_multiset(
        (n, 300, 300 - n) for n in range(300)
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(200), 200)
    star = [(999, n) for n in range(500, 600)]
    edges = [*zip(chain, chain[1:]), *star, (-1, -2), (-2, -3), (-3, -1), (-9, -9)]
    expected = {n: 0 for n in range(1, 200)} | {n: 500 for n in [*range(501, 600), 999]}
    components_df = connected_components(
        make_dataframe_from_tuples(spark, "a int, b int", edges)
    )
    assert to_multiset(components_df) == to_multiset(
        (expected | {-1: -3, -2: -3}).items()
    )


def test_staged_lookup_is_broadcast_only_below_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10KB"})
    df = spark.range(100_000)

    def get_join_plan(lookup_size):
        lookup_df = spark.range(1).selectExpr(
            f"explode(sequence(1L, {lookup_size}L)) AS id"
        )
        return get_physical_plan(df.join(stage(lookup_df), "id"))

    assert "BroadcastHashJoin" in get_join_plan(100)
    assert "SortMergeJoin" in get_join_plan(10_000)


def test_skew_join_splits_hot_key_when_lookup_is_not_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        }
    )
    df = spark.range(100_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, id, 0) AS k"
    )
    joined_df = df.join(as_skew_join_lookup(df.groupBy("k").count()), "k", "left")
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_unique_path_is_under_configured_checkpoint_dir(spark):
    assert make_unique_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/x-"
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch(spark) as materialize:
        (file_uri,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert Path(file_uri.removeprefix("file:")).exists()
    assert not Path(file_uri.removeprefix("file:")).exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
