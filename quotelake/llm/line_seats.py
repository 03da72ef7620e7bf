"""Build one assignment per line and comparison cell before shuffling the line text.

Similar lines emit an entry for the same cell once per shared key, so entries are packed into binary
payloads for the shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotelake.llm.support.arrays import (
    to_list_array,
    bucket_hashes,
    sizes_to_offsets,
    run_offsets,
)
from quotelake.llm.support.tasks import Columns, map_groups
from quotelake.llm.support.tokens import split_bytes, raw_bytes

BLOCK_ENTRY_DTYPE = np.dtype(
    [
        ("cell", "<i8"),
        ("block", "<i8"),
        ("is_crowded", "?"),
        ("length", "<i4"),
        ("id", "<i8"),
    ]
)
PACKED_ENTRIES_SCHEMA = "task int, claims binary"


def pack_block_entries(entries: np.ndarray, num_tasks: int) -> Columns:
    """Hash-partition the entries by cell and pack them into one binary payload per task."""
    task_ids = bucket_hashes(entries["cell"].view(np.uint64), num_tasks)
    order = np.argsort(task_ids, kind="stable")
    offsets = run_offsets(task_ids[order])
    payloads = split_bytes(
        entries.take(order).tobytes(), offsets * BLOCK_ENTRY_DTYPE.itemsize
    )
    return task_ids[order[offsets[:-1]]], payloads


def build_cell_assignments(packed_entries: DataFrame, num_tasks: int) -> DataFrame:
    """Return a row per line and cell with its ``blocks``, listing oversized ones in ``crowded``."""
    schema = "cell long, id long, length int, blocks array<long>, crowded array<long>"
    return map_groups(packed_entries, "task", num_tasks, _merge_block_entries, schema)


def _merge_block_entries(packed_entries: pa.RecordBatch) -> Columns:
    entries = np.frombuffer(raw_bytes(packed_entries["claims"])[0], BLOCK_ENTRY_DTYPE)
    entries = entries.take(
        np.lexsort((entries["block"], entries["id"], entries["cell"]))
    )
    entries = entries.take(run_offsets(entries)[:-1])
    offsets = run_offsets(entries[["cell", "id"]])
    is_oversized = entries["is_crowded"]
    blocks = to_list_array(offsets, entries["block"] ^ entries["cell"])
    oversized = to_list_array(
        sizes_to_offsets(is_oversized)[offsets], entries["block"][is_oversized]
    )
    return (
        *(entries[name][offsets[:-1]] for name in ("cell", "id", "length")),
        blocks,
        oversized,
    )
