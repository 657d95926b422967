"""Basic file operations using the Hadoop FileSystem configured for the Spark session."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage. Path arguments to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._new_path(self.path).getFileSystem(self._conf)

    def _at(self, name: str):
        return self._fs.makeQualified(self._new_path(f"{self.path}/{name}"))

    def uri(self) -> str:
        """Return the directory's fully qualified URI, which resolves identically on every node."""
        return self._at("").toUri().toString()

    def full_path(self, name: str) -> str:
        """Return a fully qualified path, as required by the catalog. It is not URL-encoded."""
        return self._at(name).toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def names(self, name: str) -> list[str]:
        """List the entry names in a subdirectory, or an empty list if it does not exist."""
        statuses = self._fs.listStatus(self._at(name)) if self.exists(name) else []
        return [status.getPath().getName() for status in statuses]

    def sizes(self, name: str) -> dict[str, int]:
        """Map each file name in a subdirectory to its size in bytes."""
        statuses = self._fs.listStatus(self._at(name))
        return {status.getPath().getName(): status.getLen() for status in statuses}

    def files(self) -> dict[str, int]:
        """Map each file's URI to its size in bytes. If the path is a file, return only that file."""
        statuses = (
            status for status in self._fs.listStatus(self._at("")) if status.isFile()
        )
        return {
            status.getPath().toUri().toString(): status.getLen() for status in statuses
        }

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, old_name: str, new_name: str) -> None:
        """Atomically rename a file or directory. Fails if the target already exists."""
        target = self._at(new_name)
        self._fs.mkdirs(target.getParent())
        context = self._hadoop.FileContext.getFileContext(target.toUri(), self._conf)
        no_options = getattr(self._hadoop, "Options$Rename").values()[:0]
        context.rename(self._at(old_name), target, no_options)

    def make_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its path."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"
