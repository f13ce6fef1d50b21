"""File operations missing from the DataFrame API, for any file system that Spark can write to."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper that resolves paths relative to a base folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_class(self.location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._own: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def modified_at(self, name: str) -> int:
        """Return the modification time in epoch milliseconds, or 0 if the path is missing or the store reports none."""
        return (
            self._files.getFileStatus(self._path(name)).getModificationTime()
            if self.exists(name)
            else 0
        )

    def size(self, name: str) -> int:
        """Return the total size of a file or folder in bytes, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._path(name)).getLength()
            if self.exists(name)
            else 0
        )

    def make(self, name: str) -> None:
        self._files.mkdirs(self._path(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._path(pattern)) or ()
        ]

    def highest_number(self, parent: str) -> int:
        """Return the highest number among subfolders named by ``numbered_subfolder``, or 0 if there are none."""
        sorted_statuses = self._files.globStatus(self._path(f"{parent}/[0-9]*"))
        return (
            int(sorted_statuses[len(sorted_statuses) - 1].getPath().getName())
            if sorted_statuses
            else 0
        )

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        with closing(self._files.create(self._path(name), False)) as stream:
            stream.write(content)

    def new_name(self, prefix: str) -> str:
        """Generate a unique folder name owned by this instance. Only owned folders and their contents can be deleted."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    def is_own(self, name: str) -> bool:
        """Check whether ``new_name`` generated this path or one of its ancestors."""
        return any(
            f"{name}/".startswith(f"{owned_name}/") for owned_name in tuple(self._own)
        )

    def discard(self, name: str) -> None:
        if not self.is_own(name):
            raise ValueError(f"{name} was not made by this run")
        self._files.delete(self._path(name), True)

    def publish(self, staging_dir: str, target_dir: str) -> bool:
        """Atomically rename a staging folder. If the target exists, delete the staging folder and return False."""
        if self.exists(target_dir) or not self._files.rename(
            self._path(staging_dir), self._path(target_dir)
        ):
            if not self.exists(target_dir):
                raise OSError(
                    f"cannot rename {self.path(staging_dir)} to {self.path(target_dir)}"
                )
            self.discard(staging_dir)
            return False
        # If a concurrent writer created the target first, the rename moves the staging folder inside it.
        nested_dir = f"{target_dir}/{staging_dir.rsplit('/', 1)[-1]}"
        if self.exists(nested_dir):
            self._own.add(nested_dir)
            self.discard(nested_dir)
            return False
        return True

    def _path(self, name: str):
        return self._path_class(self.path(name))


def numbered_subfolder(parent: str, number: int) -> str:
    """Return a subfolder path, zero-padded so that names sort in numeric order."""
    return f"{parent}/{number:012d}"
