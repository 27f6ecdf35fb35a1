"""Helpers for marker and sidecar files on any Hadoop file system that Spark writes to."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark creates this file in the output folder once a write is committed.
SUCCESS_MARKER = "_SUCCESS"

# Enable the success marker explicitly, since some clusters disable it by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class FileSystemClient:
    """Hadoop FileSystem wrapper for operations that DataFrame readers and writers don't offer."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of the path, as Spark would resolve it."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_complete(self, folder: str) -> bool:
        """Return whether the folder has the success marker of a completed Spark write."""
        return self.exists(f"{folder}/{SUCCESS_MARKER}")

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names of a folder, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def complete_folders(self, folder: str, prefix: str) -> list[str]:
        """Return the sorted paths of subfolders that match the prefix and have a success marker."""
        fs, _ = self._locate(folder)
        escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
        markers = (
            fs.globStatus(self._path(f"{escaped_folder}/{prefix}*/{SUCCESS_MARKER}"))
            or ()
        )
        return sorted(
            f"{folder}/{marker.getPath().getParent().getName()}" for marker in markers
        )

    def extent(self, path: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of a path."""
        fs, hadoop_path = self._locate(path)
        summary = fs.getContentSummary(hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def write_text(self, path: str, text: str = "") -> None:
        """Write a small text file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small text file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def _make_folder(self, prefix: str) -> str:
        folder = f"{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)
        return folder

    def temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = self._make_folder(prefix)
        fs, hadoop_path = self._locate(folder)
        fs.deleteOnExit(hadoop_path)
        return folder

    @contextmanager
    def staging_folder(self, prefix: str) -> Iterator[str]:
        """Yield a uniquely named folder, and delete it if the block exits without an error.

        The success marker is deleted first, so a partially deleted folder never looks complete.
        """
        folder = self._make_folder(prefix)
        yield folder
        fs, hadoop_path = self._locate(folder)
        fs.delete(self._path(hadoop_path, SUCCESS_MARKER), False)
        fs.delete(hadoop_path, True)
