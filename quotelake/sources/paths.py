"""Path operations backed by the Hadoop file system that Spark uses for each path."""

import copy
import re
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Arrow's S3 options to the corresponding Hadoop configuration keys.
_S3_SETTINGS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "role_arn": "fs.s3a.assumed.role.arn",
    "region": "fs.s3a.endpoint.region",
    "endpoint_override": "fs.s3a.endpoint",
}


class SparkPath:
    """A path on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, location: str):
        self._settings = spark._jsc.hadoopConfiguration()
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self.location, self._path = location, self._new_path(location)
        self._files = self._path.getFileSystem(self._settings)

    def __truediv__(self, name: str) -> "SparkPath":
        return self.with_suffix(f"/{name}")

    def with_suffix(self, suffix: str) -> "SparkPath":
        new_path = copy.copy(self)
        new_path.location += suffix
        new_path._path = self._new_path(new_path.location)
        return new_path

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def for_tasks(self) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system and path for Python tasks, applying Hadoop's S3 settings."""
        scheme, _, path = self.qualified().partition(":")
        if scheme not in ("s3", "s3a", "s3n"):
            return fs.FileSystem.from_uri(quote(self.qualified(), safe=":/@"))
        options = (
            (name, self._settings.get(key)) for name, key in _S3_SETTINGS.items()
        )
        return fs.S3FileSystem(
            **{name: value for name, value in options if value}
        ), path.lstrip("/")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return the folder's sorted child names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(self._names(self._files.listStatus(self._path)))

    def first_match(self, pattern: str) -> str | None:
        """Return the name of the first child that matches a glob pattern, or None."""
        return next(
            (status.getPath().getName() for status in self._matches(pattern)), None
        )

    def names_below(self) -> set[str]:
        """Return the names of all entries up to two levels below this folder."""
        return set(self._names(self._matches("{*,*/*}")))

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        self.write(b"")

    def write(self, content: bytes) -> None:
        stream = self._files.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: "SparkPath") -> None:
        """Rename this path to `target`, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.location} to {target.location}")

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths written by the current run."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like `remove`, but deferred until the application exits."""
        self._files.deleteOnExit(self._path)

    def _matches(self, pattern: str):
        glob = self._new_path(f"{escape_glob(self.location)}/{pattern}")
        return self._files.globStatus(glob) or ()

    def _names(self, statuses) -> list[str]:
        """Return entry names, fetched as a single string to avoid a JVM round trip per entry."""
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_seq = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(paths)
        return [path.rpartition("/")[2] for path in path_seq.mkString("\0").split("\0")]


def escape_glob(location: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)
