"""Compare the ingestion queries with a pure-Python reference loader on full file tables."""

import hashlib
import re
from collections import defaultdict

import pytest

from quotelake.plans import load_steps, streams
from quotelake.schema import RECORD_LAYOUT
from tests import plain_loader as plain
from tests.comparison import to_multiset


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def sum_traded_value(rows):
    return sum(values(rows, "voltot")) if values(rows, "voltot") else None


def test_stream_archive_ingest(spark, data_dir):
    groups = group_rows(
        plain.records(plain.archived_files(data_dir)), "source_file", "data_pregao"
    )
    assert to_multiset(streams.stream_archive_ingest(spark, data_dir)) == to_multiset(
        (*key, len(rows), len(set(values(rows, "codneg"))), sum_traded_value(rows))
        for key, rows in groups.items()
    )


@pytest.mark.parametrize(
    "query",
    [streams.stream_archive_ingest],
)
def test_folder_input_matches_file_table_input(spark, messy_dir, tmp_path, query):
    for table in ("raw_archives", "raw_texts"):
        (tmp_path / table).mkdir()
        for name, content in plain.read_delivered_files(messy_dir, table).items():
            (tmp_path / table / name).write_bytes(content)
    assert to_multiset(query(spark, str(tmp_path))) == to_multiset(
        query(spark, messy_dir)
    )


def test_archive_member_steps_match_reference(spark, messy_dir):
    archives = plain.read_delivered_files(messy_dir, "raw_archives", ".zip")
    members_by_archive = {
        name: plain.read_archive_members(name, content)
        for name, content in archives.items()
    }
    members = [
        member for entries in members_by_archive.values() for member in entries or []
    ]
    unreadable_archives = [
        (name, None) for name, entries in members_by_archive.items() if entries is None
    ]
    corrupt_members = [member[:2] for member in members if member.content is None]
    assert unreadable_archives and corrupt_members
    skipped_df = load_steps.bad_input_skip(spark, messy_dir).drop("error_text")
    assert to_multiset(skipped_df) == to_multiset(unreadable_archives + corrupt_members)
    assert to_multiset(
        load_steps.member_name_normalize(spark, messy_dir)
    ) == to_multiset((*member[:2], plain.text_name(member)) for member in members)


@pytest.mark.parametrize(
    ("step", "files"),
    [
        (load_steps.zip_archive_scan, plain.archived_files),
        (load_steps.text_lines_scan, plain.loose_files),
    ],
)
def test_line_scan_steps_match_reference(spark, messy_dir, step, files):
    lines_by_file = {
        name: plain.decode_lines(content) for name, content in files(messy_dir).items()
    }
    assert to_multiset(step(spark, messy_dir)) == to_multiset(
        (name, line_no, line_no == len(lines), line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    )


def test_field_parsing_steps_match_reference(spark, messy_dir):
    files = plain.loose_files(messy_dir)
    assert to_multiset(
        load_steps.header_trailer_strip(spark, messy_dir)
    ) == to_multiset(plain.iter_record_lines(files))
    assert to_multiset(load_steps.fixed_width_parse(spark, messy_dir)) == to_multiset(
        (
            name,
            line_no,
            *(plain.extract_field_text(line, field) for field in RECORD_LAYOUT),
        )
        for name, line_no, line in plain.iter_record_lines(files)
    )
    field_counts = {
        load_steps.clean_strings: 5,
        load_steps.parse_dates: 2,
        load_steps.scale_prices: 9,
        load_steps.coerce_integers: 10,
    }
    for step, field_count in field_counts.items():
        typed_df = step(spark, messy_dir)
        assert len(typed_df.columns) == 1 + field_count
        assert to_multiset(typed_df) == to_multiset(
            map(row.get, typed_df.columns) for row in plain.records(files)
        )
