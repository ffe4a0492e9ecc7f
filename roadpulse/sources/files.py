"""A minimal wrapper around the Hadoop Files API that resolves the file system from a path."""

from __future__ import annotations

import time
from contextlib import closing

from pyspark.sql import SparkSession


class Files:
    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the names of the files whose paths match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path(pattern)) or ()
        ]

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file, or an empty string if it does not exist."""
        if not self.exists(path):
            return ""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        with closing(self._system.create(self._path(path), True)) as stream:
            stream.write(text.encode())

    def stamp_in_order(self, directory: str) -> None:
        """Set increasing modification times on a directory's Spark part files, in partition order."""
        for name in sorted(self.names(directory), key=len):
            if name.startswith("part-"):
                time.sleep(0.001)
                self._system.setTimes(
                    self._path(f"{directory}/{name}"), time.time_ns() // 1_000_000, -1
                )

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        self._system.create(self._path(path), False).close()

    def rename(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def move_data(self, source: str, target: str) -> None:
        """Move data files from ``source`` to the same relative paths under ``target``, without overwriting."""
        for name in self.names(source):
            if name.startswith(("_", ".")):
                continue
            if not self.exists(f"{target}/{name}"):
                self.rename(f"{source}/{name}", f"{target}/{name}")
            elif not self.is_file(f"{source}/{name}"):
                self.move_data(f"{source}/{name}", f"{target}/{name}")

    def discard_own(self, directory: str) -> None:
        """Recursively delete a working directory. Only use this on a directory the caller has just written."""
        self._system.delete(self._path(directory), True)

    def discard_own_at_exit(self, directory: str) -> None:
        """Like ``discard_own``, but defer deletion until the application exits."""
        self._system.deleteOnExit(self._path(directory))
