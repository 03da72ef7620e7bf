"""Connected components over the duplicate pairs found during deduplication."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.support.tasks import Columns, map_groups
from quotelake.operators.graph import connected_components
from quotelake.workspace import Stage

_EDGES_PER_TASK = 250_000


def find_connected_components(
    edges: DataFrame, store: Stage, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Map each 64-bit ``id`` to its component's minimum id (``group``), omitting the minimum itself.

    Each task first reduces about `edges_per_task` edges to star graphs, leaving one edge per id
    regardless of component density. Overlapping stars from different tasks are then merged by joins.
    """
    edges = store(edges.toDF("a", "b"))
    num_tasks = max(math.ceil(edges.count() / edges_per_task), 1)
    bucketed_edges = edges.withColumn(
        "task", F.expr(f"int(pmod(xxhash64(a, b), {num_tasks}))")
    )
    stars = store(
        map_groups(
            bucketed_edges, "task", num_tasks, _reduce_to_stars, "a long, b long"
        )
    )
    return (connected_components(stars) if num_tasks > 1 else stars).toDF("id", "group")


def _reduce_to_stars(edges: pa.RecordBatch) -> Columns:
    """Run union-find, attaching larger roots to smaller ones, and return (member, root) edges."""
    ids, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(ids))
    while np.diff(root_pairs := roots[endpoints.reshape(2, -1)], axis=0).any():
        np.minimum.at(roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
        while (roots != (ancestors := roots[roots])).any():
            roots = ancestors
    members = np.flatnonzero(roots != np.arange(len(ids)))
    return ids[members], ids[roots[members]]
