"""Executor-side file operations that Spark's built-in readers do not support.

The built-in readers skip names that start with ``_`` or ``.``, provide no line numbers, and cannot
open ZIP archives. All I/O here is streamed in chunks, so files in a folder can be of any size.
"""

import contextlib
import errno
import hashlib
import io
import lzma
import struct
import sys
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import IO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.schema import RECORD_ENCODING
from quotelake.workspace import distribute_package

CHUNK_BYTES = 1 << 20

# Exceptions that `zipfile` and its codecs raise on corrupt or unreadable data.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

Opener = Callable[[dict], IO[bytes]]


class TaskFolder(NamedTuple):
    """The Arrow file system and path that executor tasks use to access a folder."""

    files: fs.FileSystem
    path: str

    def open(self, row: dict) -> pa.NativeFile:
        return self.files.open_input_file(f"{self.path}/{row['file_name']}")

    def open_archive(self, row: dict) -> IO[bytes]:
        return _SeekErrorAdapter(self.open(row))


class _SeekErrorAdapter(io.BufferedReader):
    """Raise the `OSError` that `zipfile` expects on seeking before the start of a short archive."""

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return super().seek(offset, whence)
        except ValueError as error:
            raise OSError(errno.EINVAL, str(error)) from None


def open_bytes(row: dict) -> IO[bytes]:
    return io.BytesIO(row["file_bytes"])


def run_file_tasks(
    df: DataFrame, task: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Run `task` on each row, where a row represents a file or a file split."""
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for result in (
            output for b in batches for row in b.to_pylist() for output in task(row)
        ):
            buffer.append(result)
            buffered_bytes += sum(map(sys.getsizeof, result.values()))
            if buffered_bytes >= 4 * CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def list_files(_: dict, folder: TaskFolder) -> Iterator[dict]:
    for info in folder.files.get_file_info(fs.FileSelector(folder.path)):
        if info.is_file:
            yield {
                "file_name": info.base_name,
                "modified_at": info.mtime,
                "size": info.size,
            }


def measure_split(split: dict, folder: TaskFolder) -> Iterator[dict]:
    """Align a split's start and end offsets to line boundaries and count its lines."""
    try:
        start, end = (
            _next_line_start(folder, split, split[bound]) for bound in ("start", "end")
        )
        aligned = {
            **split,
            "start": start,
            "end": end,
            "first_line_no": 1,
            "ends_file": True,
        }
        line_count = sum(
            block["text"].count("\n") for block in read_split(aligned, folder)
        )
        yield {**aligned, "line_count": line_count}
    except OSError as error:
        yield {**split, "error_text": repr(error)}


def read_split(split: dict, folder: TaskFolder) -> Iterator[dict]:
    """Read a text file split produced by `measure_split` as line-aligned blocks."""
    with folder.open(split) as file:
        if file.size() < split["end"]:
            raise OSError(errno.EIO, "the file has become shorter", split["file_name"])
        stream = file.get_stream(split["start"], split["end"] - split["start"])
        yield from _read_blocks(
            stream, split["file_name"], split["first_line_no"], split["ends_file"]
        )


def check_members(row: dict, open_archive: Opener) -> Iterator[dict]:
    """Decompress each member to verify its checksum. An unreadable archive yields one error row."""
    source = {"archive_name": row["file_name"]}
    with contextlib.ExitStack() as stack:
        try:
            archive = zipfile.ZipFile(stack.enter_context(open_archive(row)))
        except _CORRUPT_ARCHIVE_ERRORS as error:
            yield {**source, "error_text": repr(error)}
            return
        for entry_no, entry in enumerate(archive.infolist()):
            if not entry.filename.endswith("/"):
                member_info = {"entry_no": entry_no, "member_name": entry.filename}
                yield {**source, **member_info, **_check_member(archive, entry)}


def read_members(row: dict, open_archive: Opener) -> Iterator[dict]:
    """Read the selected archive members as line-aligned blocks."""
    for member_info, member in _open_selected_members(row, open_archive):
        yield from _read_blocks(
            member, member_info["text_name"], line_no=1, ends_file=True
        )


def extract_members(
    row: dict, open_archive: Opener, target: TaskFolder
) -> Iterator[dict]:
    """Extract the selected members to a folder via temporary files, renamed once fully written.

    A member whose name the target file system rejects is reported with the error.
    """
    for member_info, member in _open_selected_members(row, open_archive):
        temp_path = f"{target.path}/.{uuid.uuid4().hex}.part"
        digest, size = hashlib.sha256(), 0
        with target.files.open_output_stream(temp_path) as output:
            while chunk := member.read(CHUNK_BYTES):
                output.write(chunk)
                digest.update(chunk)
                size += len(chunk)
        try:
            target.files.move(temp_path, f"{target.path}/{member_info['text_name']}")
            result = {"byte_count": size, "sha256": digest.hexdigest()}
        except (OSError, ValueError) as error:
            target.files.delete_file(temp_path)
            result = {"error_text": repr(error)}
        yield {**member_info, "archive_name": row["file_name"], **result}


def _next_line_start(folder: TaskFolder, row: dict, offset: int) -> int:
    if offset in (0, row["size"]):
        return offset
    with folder.open(row) as file:
        file.seek(offset - 1)
        rest_of_line = io.TextIOWrapper(file, RECORD_ENCODING, newline="").readline()
    return min(max(offset - 1 + len(rest_of_line), offset), row["size"])


def _read_blocks(
    stream: IO[bytes], name: str, line_no: int, ends_file: bool
) -> Iterator[dict]:
    reader = io.TextIOWrapper(stream, RECORD_ENCODING)
    text = reader.read(CHUNK_BYTES) + reader.readline()
    while text:
        next_text = reader.read(CHUNK_BYTES) + reader.readline()
        yield {
            "source_file": name,
            "first_line_no": line_no,
            "is_last_block": ends_file and not next_text,
            "text": text if text.endswith("\n") else text + "\n",
        }
        line_no += text.count("\n")
        text = next_text


def _check_member(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> dict:
    size = 0
    try:
        with archive.open(entry) as member:
            while chunk := member.read(CHUNK_BYTES):
                size += len(chunk)
    except _CORRUPT_ARCHIVE_ERRORS as error:
        return {"error_text": repr(error)}
    return {"byte_count": size}


def _open_selected_members(
    row: dict, open_archive: Opener
) -> Iterator[tuple[dict, IO[bytes]]]:
    with open_archive(row) as stream, zipfile.ZipFile(stream) as archive:
        entries = archive.infolist()
        for member_info in row["chosen"]:
            with archive.open(entries[member_info["entry_no"]]) as member:
                yield member_info, member
