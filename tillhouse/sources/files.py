"""Path utilities for any file system that Spark can read."""

import os

from pyspark.sql import SparkSession

Folder = str | os.PathLike

_STAGING_SUFFIX = ".new"


def table_path(folder: Folder, name: str) -> str:
    """Return the path of a table in `folder`. It may be a single Parquet file or a directory of them."""
    return f"{os.fspath(folder).rstrip('/')}/{name}.parquet"


class SharedPath:
    """A path resolved through the session's Hadoop configuration, as Spark's own readers resolve it."""

    def __init__(self, spark: SparkSession, path: Folder):
        self._spark = spark
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop("Path")(os.fspath(path))
        self._files = self._path.getFileSystem(self._settings)

    def uri(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def holds(self, pattern: str) -> bool:
        """Return whether the directory contains an entry matching the glob `pattern`."""
        return bool(self._files.globStatus(self._path.suffix(f"/{pattern}")))

    def extent(self, child: str) -> tuple[int, int]:
        """Return the file count and total size in bytes under the directory entry `child`."""
        path = self._path.suffix(f"/{child}")
        if not self._files.exists(path):
            return 0, 0
        summary = self._files.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)

    def read_text(self) -> str:
        """Return the text written by `write_text`, or an empty string if the file does not exist.

        Falls back to the staging file, which is briefly the only copy on file systems without an atomic rename.
        """
        for path in filter(
            self._files.exists, (self._path, self._path.suffix(_STAGING_SUFFIX))
        ):
            stream = self._files.open(path)
            try:
                return bytes(stream.readAllBytes()).decode()
            finally:
                stream.close()
        return ""

    def write_text(self, text: str) -> None:
        """Overwrite a small file by staging and renaming, so a crash leaves either the old or the new contents."""
        staging_path = self._path.suffix(_STAGING_SUFFIX)
        if self._files.exists(staging_path) and not self.exists():
            self._files.rename(staging_path, self._path)
        self._write_aside(text)
        rename_enum = self._hadoop("Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop("FileContext").getFileContext(
            self._files.getUri(), self._settings
        )
        context.rename(
            self._files.makeQualified(staging_path),
            self._files.makeQualified(self._path),
            options,
        )

    def _write_aside(self, text: str) -> None:
        stream = self._files.create(self._path.suffix(_STAGING_SUFFIX), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _hadoop(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{class_name}")
