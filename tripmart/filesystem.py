"""File listing and renaming on any Hadoop-compatible file system available to the session."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class WorkDirectory:
    """A directory created by this process, the only kind it can delete. Removed when its ``with`` block exits."""

    path: str
    remove: Callable[[], object]

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_: object) -> None:
        self.remove()


class FileSystem:
    """File metadata operations missing from the DataFrame API. Data processing is left to Spark."""

    def __init__(self, spark: SparkSession) -> None:
        hadoop = spark._jvm.org.apache.hadoop
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = hadoop.fs.Path
        self._line_reader = hadoop.util.LineReader
        self._text = hadoop.io.Text
        self._codecs = hadoop.io.compress.CompressionCodecFactory(self._configuration)

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, so a catalog does not resolve it against its own directory."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's entries."""
        fs, hadoop_path = self._locate(directory)
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).isFile()

    def parts(self, path: str) -> Iterator[str]:
        """Lazily yield the data files at or below ``path``, skipping hidden files as Spark does."""
        fs, hadoop_path = self._locate(path)
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            status = statuses.next()
            child_path = status.getPath().toString()
            if not child_path.rpartition("/")[2].startswith(("_", ".")):
                yield from [child_path] if status.isFile() else self.parts(child_path)

    def uri(self, path: str) -> str:
        """Return the path in the URI format Spark uses for ``_metadata.file_path``."""
        return self._path(self.absolute(path)).toUri().toString()

    def first_line(self, path: str) -> str | None:
        """Return the first non-blank line of a plain or compressed text file, if any."""
        fs, hadoop_path = self._locate(path)
        codec = self._codecs.getCodec(hadoop_path)
        stream = fs.open(hadoop_path)
        try:
            if codec is not None:
                stream = codec.createInputStream(stream)
            reader = self._line_reader(stream)
            line = self._text()
            while reader.readLine(line):
                text = line.toString().removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
                if text.strip(" "):
                    return text
            return None
        finally:
            stream.close()

    def ends_with(self, path: str, suffix: bytes) -> bool:
        """Check whether the file's contents end with ``suffix``."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            stream.seek(max(fs.getFileStatus(hadoop_path).getLen() - len(suffix), 0))
            return stream.readNBytes(len(suffix)) == suffix
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not exist."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")

    def move_content(self, source: str, target: str) -> None:
        """Move a folder's data files into another, by a single rename if that does not exist yet."""
        if not self.exists(target):
            self.move(source, target)
            return
        for file_path in list(self.parts(source)):
            self.move(file_path, f"{target}/{file_path.rpartition('/')[2]}")

    def work_folder(self, parent: str) -> WorkDirectory:
        """Create a uniquely named work directory under ``parent``."""
        path = f"{parent}/tripmart-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        return WorkDirectory(path, remove=lambda: fs.delete(hadoop_path, True))

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
