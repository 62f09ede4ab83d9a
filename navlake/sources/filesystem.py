"""Small-file operations on whatever file system Spark is configured for (HDFS, object stores, local disk)."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


def literally(path: str) -> str:
    """Escape the glob metacharacters in ``path``."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified form of ``path``."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of the entries directly under ``folder``, or an empty list if it is missing."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted full paths under ``folder`` that match the glob ``pattern``."""
        statuses = (
            self._fs.globStatus(self._path(f"{literally(folder)}/{pattern}")) or []
        )
        return sorted(status.getPath().toString() for status in statuses)

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def align_times(self, paths: Sequence[str]) -> None:
        """Set every file's modification time to that of the first, if the file system supports it."""
        for path in paths[1:]:
            self._fs.setTimes(
                self._path(path),
                self._fs.getFileStatus(self._path(paths[0])).getModificationTime(),
                -1,
            )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temp file and renaming it."""
        temp_path = f"{path.rsplit('/', 1)[0]}/.draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, raising if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}.")
