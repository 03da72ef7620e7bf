"""Tests for ingesting synthetic files from disk, including deliberately corrupted ones."""

import os
import re
import zipfile
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem

from quotelake import Folder, Market
from quotelake.cli import main
from quotelake.jobs.publish import write_dimensions
from quotelake.jobs.resumable import ResumableLoad
from quotelake.schema import RECORD_LAYOUT, UPDATE_SCHEMA
from quotelake.sources.delivery import open_delivery
from quotelake.sources.file_tasks import TaskFolder, measure_split
from quotelake.sources.table import Table
from tests.builders import (
    make_archive,
    make_file_table,
    make_dataframe,
    make_spot_quote,
    make_ticker_file,
    update,
)
from tests.comparison import to_multiset, get_physical_plan


@pytest.fixture
def folder(spark, tmp_path):
    """Return a factory that writes files with mtimes one minute apart and returns their Folder."""

    def make_folder(name: str, files: dict[str, bytes]) -> Folder:
        (tmp_path / name).mkdir(exist_ok=True)
        for minute, (file_name, content) in enumerate(files.items()):
            path = tmp_path / name / file_name
            path.parent.mkdir(exist_ok=True)
            path.write_bytes(content)
            os.utime(path, (1.7e9 + 60 * minute,) * 2)
        return Folder(spark, str(tmp_path / name))

    return make_folder


def sources(records_df):
    return to_multiset(records_df.select("source_file", "codneg"))


def make_field_strategy(field):
    if field.sql_type == "string":
        alphabet = st.characters(codec="latin-1", exclude_characters="\r\n")
        return st.text(alphabet, max_size=field.width).map(
            lambda text: text.strip() or None
        )
    if field.sql_type == "date":
        return st.dates(date(1677, 9, 22), date(2262, 4, 11))
    low = 1 - 10 ** (field.width - 1)
    high = 10**field.width - 1
    if field.sql_type.startswith("decimal"):
        return st.decimals(f"{low}e-2", f"{high}e-2", places=2)
    return st.integers(low, high)


QUOTES = st.fixed_dictionaries(
    {f.name: st.none() | make_field_strategy(f) for f in RECORD_LAYOUT}
)


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_line_numbers_are_preserved_across_splits(folder, ending):
    lines = [f"AÇÃO {number}".ljust(number % 90) for number in range(1, 401)]
    content = ending.join(lines).encode("latin-1")
    text_folder = folder(
        "texts", {"a.txt": content, "b.txt": content + ending.encode()}
    )
    assert to_multiset(
        replace(text_folder, split_bytes=1000).scan_texts().lines
    ) == to_multiset(
        (name, number, number == 400, line)
        for name in ("a.txt", "b.txt")
        for number, line in enumerate(lines, 1)
    )


def test_splits_align_at_any_byte_offset(tmp_path):
    content = b"a\r\n\r\nbc\r\rd\n\ne"
    (tmp_path / "a.txt").write_bytes(content)
    task_folder = TaskFolder(LocalFileSystem(), str(tmp_path))
    size = len(content)
    for offset in range(1, size):
        first, second = (
            next(
                measure_split(
                    {"file_name": "a.txt", "size": size, "start": s, "end": e},
                    task_folder,
                )
            )
            for s, e in ((0, offset), (offset, size))
        )
        assert (first["end"], first["line_count"] + second["line_count"]) == (
            second["start"],
            7,
        )


def test_large_file_is_distributed_across_partitions(spark, as_if_large):
    content = b"".join(b"%d\r\n" % (10**200 + number) for number in range(1, 30_001))
    archives = make_file_table(spark, {"a.zip": make_archive(("zipped", content))})
    lines_df = open_delivery(
        archives, make_file_table(spark, {"loose.txt": content})
    ).lines
    summary_df = (
        lines_df.selectExpr(
            "*", "spark_partition_id() AS task", "int(right(line, 6)) = line_no AS ok"
        )
        .groupBy("source_file", "is_last", "ok")
        .agg({"*": "count", "task": "variance"})
        .selectExpr(
            "source_file", "is_last", "ok", "`count(1)`", "`variance(task)` > 0"
        )
    )
    assert to_multiset(summary_df) == to_multiset(
        (name, *rest)
        for name in ("zipped.TXT", "loose.txt")
        for rest in [(False, True, 29_999, True), (True, True, 1, None)]
    )


def test_load_interrupted_mid_batch_ingests_each_file_exactly_once(
    lake, folder, monkeypatch
):
    text_folder = folder(
        "texts", {f"{n}.txt": make_ticker_file(f"T{n}", f"T{n}") for n in range(5)}
    )
    original_put = Table.put

    def interrupt_second_batch_commit(table, partition, df):
        original_put(table, partition, df)
        if (table.name, partition) == ("loaded_files", 1):
            Path(table.path, "batch_id=1", "_SUCCESS").unlink()
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "put", interrupt_second_batch_commit)
        ResumableLoad(lake, files_per_batch=2).run(text_folder)
    assert ResumableLoad(lake).records().count() == 4

    assert [ResumableLoad(lake).run(text_folder) for _ in range(2)] == [3, 0]
    assert to_multiset(ResumableLoad(lake).report()) == to_multiset(
        (f"{n}.txt", 1 if n < 2 else 2, 2, 2000) for n in range(5)
    )

    write_dimensions(lake)
    result_df = Market.open(lake.spark, lake.root).get_quotes(
        ticker_root="t", start_date="2022-01-01"
    )
    assert [row.codneg for row in result_df.collect()] == [
        f"T{n // 2}" for n in range(10)
    ]
    assert "(session_month >= 202201)" in get_physical_plan(result_df)


def test_empty_run_increments_run_number(lake, folder):
    ResumableLoad(lake).run(folder("texts", {}))
    ResumableLoad(lake).run(
        folder("texts", {"a.txt": make_ticker_file(), "b.txt": b""})
    )
    assert to_multiset(ResumableLoad(lake).report()) == to_multiset(
        [("a.txt", 2, 0, None), ("b.txt", 2, 0, None)]
    )


def test_cli_end_to_end(spark, lake, folder, tmp_path, capsys):
    assert main(["quotes", lake.root, "--tickers", "aaaa3"]) == 1
    assert "table 'quotes' is missing" in capsys.readouterr().err

    archive_folder = folder(
        "raw", {"a.zip": make_archive(("a", make_ticker_file("AAAA3", "BBBB3")))}
    )
    updates_path = str(tmp_path / "updates")
    make_dataframe(
        spark, [update(1, 0, make_spot_quote("CCCC3", 1, "12.34"))], UPDATE_SCHEMA
    ).write.parquet(updates_path)
    assert main(["rebuild", lake.root, "--archives", archive_folder.path]) == 0
    assert main(["upsert", lake.root, updates_path]) == 0
    assert main(["update", lake.root, "--updates", updates_path]) == 0
    capsys.readouterr()

    assert main(["quotes", lake.root, "--entity", "cccc3", "--columns", "preult"]) == 0
    assert main(["find", lake.root, "aaaa3"]) == 0
    stdout = capsys.readouterr().out
    assert "12.34" in stdout and "ISINAAAA3" in stdout and "BBBB3" not in stdout
