"""Tests for table file backups and directory listings."""

from pathlib import Path

from quotelake.sources.partitioning import BY_BATCH
from quotelake.sources.paths import SparkPath


def test_put_backs_up_files_from_previous_run(spark, lake):
    table = lake.table("batches", "id bigint", BY_BATCH)
    spark.range(3).write.parquet(f"{table.path}/batch_id=0")
    for value in (7, 8):
        table.put(0, spark.range(value, value + 1))
    assert table.is_complete(0) and table.read().collect() == [(8, 0)]
    (backup_dir,) = Path(f"{table.path}.replaced").glob("*/old/batch_id=0")
    assert spark.read.parquet(str(backup_dir)).count() == 3


def test_listings_preserve_special_characters_in_file_names(spark, tmp_path):
    names = ["a, b", "two\nlines", "ação 50%", "[x]", "_y"]
    folder = SparkPath(spark, str(tmp_path))
    assert folder.children() == [] and folder.names_below() == set()
    for name in names:
        (tmp_path / name).touch()
    assert folder.children() == sorted(names) and folder.names_below() == set(names)
