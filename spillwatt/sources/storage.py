"""Small-file operations on any file system accessible to the Spark session."""

import posixpath
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Storage:
    """Accesses listings, metadata files and header lines using the session's Hadoop configuration.

    Intended for metadata only. Table data is read and written by executors.
    """

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._java("org.apache.hadoop.fs.Path")

    def _java(self, class_name: str):
        return getattr(self._gateway.jvm, class_name)

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the absolute path with its scheme, so it resolves identically on every node."""
        filesystem, hadoop_path = self._locate(path)
        return filesystem.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        filesystem, hadoop_path = self._locate(path)
        return filesystem.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether an existing path is a folder."""
        filesystem, hadoop_path = self._locate(path)
        return filesystem.getFileStatus(hadoop_path).isDirectory()

    def names(self, pattern: str) -> list[str]:
        """Return the names of the entries that match a glob pattern."""
        filesystem, hadoop_path = self._locate(pattern)
        return [
            entry.getPath().getName()
            for entry in filesystem.globStatus(hadoop_path) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or ``None``."""
        filesystem, hadoop_path = self._locate(pattern)
        entries = filesystem.globStatus(hadoop_path)
        return entries[-1].getPath().getName() if entries else None

    def make_temporary(self, parent: str, name: str) -> str:
        """Create a temporary folder in ``parent`` that is deleted when the application exits."""
        filesystem, hadoop_path = self._locate(
            self.qualified(posixpath.join(parent, name))
        )
        if filesystem.exists(hadoop_path):
            raise FileExistsError(hadoop_path.toString())
        filesystem.mkdirs(hadoop_path)
        filesystem.deleteOnExit(hadoop_path)
        return hadoop_path.toString()

    def remove_temporary(self, path: str) -> None:
        """Delete a folder only if ``make_temporary`` created it in this application."""
        filesystem, hadoop_path = self._locate(path)
        if filesystem.cancelDeleteOnExit(hadoop_path):
            filesystem.delete(hadoop_path, True)

    def remove(self, path: str) -> None:
        """Delete a file or folder. Use only for paths that the caller created in this run."""
        filesystem, hadoop_path = self._locate(path)
        filesystem.delete(hadoop_path, True)

    def first_line(self, path: str) -> str | None:
        """Return a text file's first line without its line ending, or ``None`` for an empty file."""
        filesystem, hadoop_path = self._locate(path)
        with closing(filesystem.open(hadoop_path)) as stream:
            reader = self._java("java.io.InputStreamReader")(stream, "UTF-8")
            return self._java("java.io.BufferedReader")(reader).readLine()

    def write_text(self, path: str, text: str, replace: bool = False) -> None:
        """Write a small UTF-8 text file using ``write_bytes``."""
        self.write_bytes(path, text.encode(), replace)

    def write_bytes(self, path: str, content: bytes, replace: bool = False) -> None:
        """Write a small file atomically by renaming a hidden temporary file."""
        filesystem, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f".{uuid.uuid4().hex}.part")
        with closing(filesystem.create(temp_path, False)) as stream:
            stream.write(content)
        if not filesystem.exists(hadoop_path):
            if not filesystem.rename(temp_path, hadoop_path):
                raise OSError(f"could not create {path}")
        elif replace:
            self._rename_over(temp_path, filesystem.makeQualified(hadoop_path))
        else:
            raise FileExistsError(f"{path} was written by another run")

    def _rename_over(self, source, target) -> None:
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context_cls = self._java("org.apache.hadoop.fs.FileContext")
        context_cls.getFileContext(target.toUri(), self._settings).rename(
            source, target, options
        )
