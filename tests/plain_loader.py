"""Pure-Python reference loader that parses files sequentially, used to verify Spark results."""

import contextlib
import io
import re
import zipfile
from collections.abc import Iterator
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from quotelake.schema import RECORD_LAYOUT, Field
from tests.builders import read_rows


class ArchiveMember(NamedTuple):
    archive_name: str
    member_name: str
    entry_no: int
    content: bytes | None


def read_archive_members(name: str, content: bytes) -> list[ArchiveMember] | None:
    """Return the archive's members, or None if it is unreadable. Corrupt members have no content."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except Exception:
        return None
    members = []
    for entry_no, entry in enumerate(archive.infolist()):
        if not entry.is_dir():
            data = None
            with contextlib.suppress(Exception):
                data = archive.read(entry)
            members.append(ArchiveMember(name, entry.filename, entry_no, data))
    return members


def read_delivered_files(
    data_dir: str, table: str, extension: str = ""
) -> dict[str, bytes]:
    files = {row["file_name"]: row["file_bytes"] for row in read_rows(data_dir, table)}
    return {
        name: content
        for name, content in files.items()
        if name.lower().endswith(extension)
    }


def text_name(member: ArchiveMember) -> str:
    name = member.member_name.split("/")[-1]
    return name if name.lower().endswith(".txt") else f"{name}.TXT"


def extract_archives(data_dir: str) -> dict[str, ArchiveMember]:
    archives = read_delivered_files(data_dir, "raw_archives", ".zip")
    members = [
        member
        for item in archives.items()
        for member in read_archive_members(*item) or []
    ]
    valid_members = sorted(member for member in members if member.content is not None)
    return {text_name(member): member for member in valid_members}


def archived_files(data_dir: str) -> dict[str, bytes]:
    return {name: member.content for name, member in extract_archives(data_dir).items()}


def loose_files(data_dir: str) -> dict[str, bytes]:
    return read_delivered_files(data_dir, "raw_texts", ".txt")


def read_all_files(data_dir: str) -> dict[str, bytes]:
    return loose_files(data_dir) | archived_files(data_dir)


def decode_lines(content: bytes) -> list[str]:
    return [line.decode("latin-1") for line in content.splitlines()]


def iter_record_lines(files: dict[str, bytes]) -> Iterator[tuple[str, int, str]]:
    for name, content in files.items():
        for line_no, line in enumerate(decode_lines(content)[1:-1], 2):
            if line.strip():
                yield name, line_no, line


def extract_field_text(line: str, field: Field) -> str:
    return line[field.start - 1 :][: field.width].strip()


def field_value(line: str, field: Field) -> object:
    text = extract_field_text(line, field)
    if field.sql_type == "string":
        return text or None
    if field.sql_type == "date":
        if re.fullmatch("[0-9]{8}", text) and 16770922 <= int(text) <= 22620411:
            with contextlib.suppress(ValueError):
                return date.fromisoformat(text)
    elif re.fullmatch("[+-]?[0-9]+", text):
        return (
            Decimal(text) / 100 if field.sql_type.startswith("decimal") else int(text)
        )
    return None


def records(files: dict[str, bytes]) -> list[dict]:
    return [
        {
            "source_file": name,
            **{field.name: field_value(line, field) for field in RECORD_LAYOUT},
        }
        for name, _, line in iter_record_lines(files)
    ]
