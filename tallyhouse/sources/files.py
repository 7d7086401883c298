"""Helpers for small files and folders on any Hadoop-compatible file system."""

import json
import os
import uuid
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self) -> str:
        """Return the fully qualified URI, which is unambiguous to readers outside Spark."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def child(self, name: str) -> str:
        """Return the full path of a child file or folder."""
        return f"{self.path}/{name}"

    def names(self, pattern: str) -> list[str]:
        """Return the base names of all paths matching a glob pattern, in ascending order."""
        return [match.getPath().getName() for match in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of ``names(pattern)``, or None, without fetching the other names from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> str:
        """Atomically create a JSON file and return its path. If two writers race, one gets FileExistsError.

        On a local or mounted file system a rename can overwrite the target, so a hard link is used instead. Any other
        file system must reject a rename onto an existing file, as HDFS does.
        """
        temp_path = self._locate(f"_pending-{uuid.uuid4().hex}")
        target_path = self._locate(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=2, default=str).encode())
        finally:
            stream.close()
        self._files.mkdirs(target_path.getParent())
        try:
            if self._files.getUri().getScheme() == "file":
                os.link(
                    *(
                        self._files.makeQualified(path).toUri().getPath()
                        for path in (temp_path, target_path)
                    )
                )
            elif self._files.exists(target_path) or not self._files.rename(
                temp_path, target_path
            ):
                raise FileExistsError(self.child(name))
        finally:
            self._files.delete(temp_path, False)
        return self.child(name)

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._files.isFile(self._hadoop_path(self.path))

    def touch(self, name: str) -> None:
        """Create an empty file, overwriting any existing one."""
        self._files.create(self._locate(name), True).close()

    def touched_at(self, name: str) -> datetime:
        """Return a file's modification time as a naive UTC datetime."""
        millis = self._files.getFileStatus(self._locate(name)).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC).replace(tzinfo=None)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subfolder."""
        return OwnFolder(self, prefix)

    def _locate(self, name: str):
        return self._hadoop_path(self.child(name))

    def _matches(self, pattern: str):
        return self._files.globStatus(self._locate(pattern)) or []


class OwnFolder(Folder):
    """A randomly named folder owned by this run. The library never deletes any other kind of folder."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, parent.child(self.name))
        self.create()

    def hand_over(self, name: str, target: str) -> None:
        """Atomically move a child file or folder to ``target``."""
        destination = self._hadoop_path(target)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._locate(name), destination):
            raise OSError(f"Could not move {self.child(name)} to {target}")

    def remove(self) -> None:
        self._files.delete(self._hadoop_path(self.path), True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._hadoop_path(self.path))
