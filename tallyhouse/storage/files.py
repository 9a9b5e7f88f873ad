"""File system operations that Spark's writers do not provide."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_COPY_BUFFER_BYTES = 1 << 20


def list_input_files(df: DataFrame) -> list[str]:
    """Return a DataFrame's input files in the URI format used by ``_metadata.file_path``.

    Unlike ``inputFiles``, this does not call the JVM once per file.
    """
    joined_uris = df.sparkSession._jvm.scala.Predef.genericWrapArray(
        df._jdf.inputFiles()
    ).mkString(" ")
    return [uri.replace(":///", ":/", 1) for uri in joined_uris.split(" ") if uri]


class HadoopFiles:
    """File operations that use the session's Hadoop configuration, so paths resolve as they do in Spark."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI of a path, including its file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def sizes(self, path: str) -> dict[str, int]:
        """Return the size in bytes of a file or of a directory's non-hidden entries, keyed and sorted by name."""
        fs, hadoop_path = self._locate(path)
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
        sizes = sorted((entry.getPath().getName(), entry.getLen()) for entry in entries)
        return {name: size for name, size in sizes if not name.startswith(("_", "."))}

    def names(self, path: str) -> list[str]:
        return list(self.sizes(path))

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def chunks(self, path: str) -> Iterator[bytes]:
        """Yield a file's contents in buffer-sized chunks."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            while chunk := stream.readNBytes(_COPY_BUFFER_BYTES):
                yield bytes(chunk)
        finally:
            stream.close()

    def concatenate(self, part_paths: Sequence[str], path: str) -> None:
        """Stream the part files into a single new file."""
        fs, hadoop_path = self._locate(path)
        target = fs.create(hadoop_path, False)
        try:
            for part_path in part_paths:
                source = fs.open(self._path_class(part_path))
                try:
                    source.transferTo(target)
                finally:
                    source.close()
        finally:
            target.close()

    def publish_folder(self, staged_path: str, path: str) -> None:
        """Atomically rename a staged directory to ``path``, which must not exist yet."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path.getParent())
        if fs.exists(hadoop_path) or not fs.rename(
            self._path_class(staged_path), hadoop_path
        ):
            raise OSError(f"cannot publish {path}; is another run writing there?")

    def publish_file(self, staged_path: str, path: str) -> None:
        """Rename a staged file to ``path``, overwriting any existing file without exposing a partial write."""
        fs, hadoop_path = self._locate(path)
        if fs.isDirectory(hadoop_path):
            raise IsADirectoryError(path)
        if not fs.rename(self._path_class(staged_path), hadoop_path):
            options = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
            overwrite = self._jvm.java.lang.reflect.Array.newInstance(
                options.OVERWRITE.getClass(), 1
            )
            overwrite[0] = options.OVERWRITE
            file_context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
                fs.getUri(), self._conf
            )
            file_context.rename(self._path_class(staged_path), hadoop_path, overwrite)

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a new hidden directory under ``parent``, and delete it and any remaining contents on exit."""
        path = f"{parent}/_staging-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        try:
            yield path
        finally:
            fs.delete(hadoop_path, True)

    def temporary(self, parent: str) -> str:
        """Create a temporary directory under ``parent`` that is deleted when the application exits."""
        path = f"{parent}/temporary-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path
