"""Access to small metadata files through the Spark session's Hadoop file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Each `name` argument is a relative path and may contain slashes."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(location)
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        qualified_path = self._files.makeQualified(path)
        self.location: str = qualified_path.toString()
        self.path: str = qualified_path.toUri().getPath()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def create(self) -> None:
        self._files.mkdirs(self._new_path(self.location))

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self / name))

    def children(self, name: str) -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it does not exist."""
        if not self.has(name):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._new_path(self / name))
        ]

    def size(self, name: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._files.getContentSummary(self._new_path(self / name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write `text` to a new file. Raise `FileExistsError` if the path already exists."""
        target_path = self._new_path(self / name)
        temp_path = self._new_path(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(self / name)

    def remove(self, name: str) -> None:
        self._files.delete(self._new_path(self / name), True)
