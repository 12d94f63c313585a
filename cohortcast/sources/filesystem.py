"""Directory listing and small JSON record storage through the session's Hadoop FileSystem API."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local file system. Exposes no delete operations."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._to_path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _locate(self, name: str) -> Any:
        return self._to_path(f"{self.path}/{name}")

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry, including its file system scheme."""
        return self._files.makeQualified(self._locate(name)).toString()

    def holds(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def create(self) -> None:
        self._files.mkdirs(self._locate(""))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in this directory or `subdir`, or an empty list if it does not exist."""
        dir_path = self._locate(subdir)
        if not self._files.exists(dir_path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(dir_path)
        )

    def first_bytes(self, num_bytes: int) -> bytes:
        """Return the first `num_bytes` of one data file at or under this path or glob; empty if there is none."""
        stack = list(self._files.globStatus(self._to_path(self.path)) or [])
        while stack:
            status = stack.pop()
            if status.isDirectory():
                children = self._files.listStatus(status.getPath())
                stack += [
                    child
                    for child in children
                    if not child.getPath().getName().startswith(("_", "."))
                ]
            elif status.getLen():
                stream = self._files.open(status.getPath())
                try:
                    return bytes(stream.readNBytes(num_bytes))
                finally:
                    stream.close()
        return b""

    def read_record(self, name: str) -> dict[str, Any]:
        stream = self._files.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_record(self, name: str, record: dict[str, Any]) -> None:
        """Write a JSON file atomically. Raises `FileExistsError` if the file already exists."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._locate(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
