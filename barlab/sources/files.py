"""File operations that Spark's readers and writers do not provide.

They use the session's Hadoop FileSystem, so they work wherever Spark can read and write.
"""

import posixpath
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible to the session. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        """Return the subfolder with the given name."""
        return Folder(self.spark, posixpath.join(self.path, name))

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._handle)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._handle)

    def uri(self) -> str:
        """Return the full URI, for tasks that open files directly. The folder must exist."""
        return self._files.resolvePath(self._handle).toUri().toASCIIString()

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._files.isFile(self._handle)

    def has(self, pattern: str) -> bool:
        """Return whether any entry matches the glob pattern."""
        return self.count(pattern) > 0

    def count(self, pattern: str) -> int:
        """Count the entries that match the glob pattern."""
        return len(self._matches(pattern))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match the glob pattern."""
        return sorted(status.getPath().getName() for status in self._matches(pattern))

    def names_by_size(self, pattern: str) -> list[str]:
        """Return the names of the files that match the glob pattern, smallest file first."""
        files = sorted(
            (status.getLen(), status.getPath().getName())
            for status in self._matches(pattern)
        )
        return [name for _, name in files]

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.create(self._entry(name)).close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in this folder."""
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def move(self, name: str, target: "Folder") -> None:
        """Move an entry to another folder on the same file system."""
        if not self._files.rename(self._entry(name), target._entry(name)):
            raise OSError(f"could not move {name} from {self.path} to {target.path}")

    def _entry(self, name: str):
        return self._handle.suffix(f"/{name}")

    def _matches(self, pattern: str):
        if not self.exists():
            return []
        glob_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        return self._files.listStatus(self._handle, glob_filter)


class ManagedFolder(Folder):
    """A uniquely named folder created by this run. The library never deletes any other folder."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(
            parent.spark, posixpath.join(parent.path, f"{prefix}-{uuid.uuid4().hex}")
        )
        self.create()

    def delete(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._handle, True)

    def delete_on_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._files.deleteOnExit(self._handle)
