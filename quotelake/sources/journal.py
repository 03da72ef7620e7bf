"""Stage new files next to their table and commit by rename, so an interrupted run loses no rows.

Replaced files are deleted if the current run wrote them. Anything older is backed up to
``<table>.replaced``, where the table's owner can restore or delete it.
"""

import uuid
from dataclasses import dataclass
from enum import IntEnum

from quotelake.sources.paths import SparkPath

_names_written_by_this_run: set[str] = set()


class OverwriteScope(IntEnum):
    """The granularity of an overwrite. Each value is the replaced path's depth in the table."""

    TABLE = 0
    PARTITIONS = 1
    FILES = 2


@dataclass(frozen=True)
class Journal:
    """A commit staged under ``<table>.journal``. Once marked ready, any run can recover it."""

    table: SparkPath
    name: str

    @classmethod
    def begin(cls, table: SparkPath, scope: OverwriteScope) -> "Journal":
        return cls(table, f"{scope.name}-{uuid.uuid4().hex}")

    @classmethod
    def unfinished(cls, table: SparkPath) -> "Journal | None":
        journals = (
            cls(table, name) for name in table.with_suffix(".journal").children()
        )
        return next((journal for journal in journals if journal._ready.exists()), None)

    @property
    def scope(self) -> OverwriteScope:
        return OverwriteScope[self.name.partition("-")[0]]

    @property
    def folder(self) -> SparkPath:
        return self.table.with_suffix(f".journal/{self.name}")

    @property
    def new(self) -> SparkPath:
        """The staging folder for uncommitted files, with the same layout as the table."""
        return self.folder / "new"

    def commit(self) -> None:
        """Move the files that this run staged in `new` into the table."""
        _names_written_by_this_run.update(self.new.names_below())
        self._ready.touch()
        self._move_in("", self.scope)
        replaced_names = self._old.names_below()
        if replaced_names <= _names_written_by_this_run:
            self._ready.remove()
            self.folder.remove()
            _names_written_by_this_run.difference_update(
                n for n in replaced_names if "part-" in n
            )
        else:
            self._set_aside()

    def recover(self) -> None:
        """Complete the `commit` of an interrupted run."""
        self._move_in("", self.scope)
        self._set_aside()

    @property
    def _ready(self) -> SparkPath:
        return self.folder / "_READY"

    @property
    def _old(self) -> SparkPath:
        return self.folder / "old"

    def _move_in(self, subpath: str, depth: int) -> None:
        source = self.new.with_suffix(subpath)
        target = self.table.with_suffix(subpath)
        if not source.exists():
            return
        if not target.exists():
            source.move_to(target)
        elif depth == 0:
            target.move_to(self._old.with_suffix(subpath))
            source.move_to(target)
        else:
            for name in source.children():
                if not name.startswith("_"):
                    self._move_in(f"{subpath}/{name}", depth - 1)

    def _set_aside(self) -> None:
        self.folder.move_to(self.table.with_suffix(f".replaced/{self.name}"))
