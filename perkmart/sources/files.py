"""File operations through Hadoop's file system API, so that any Spark path works."""

from collections.abc import Iterator
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.errors import UnsupportedOperationException
from pyspark.sql import SparkSession

ARCHIVE_DIR = "_superseded"
_CHUNK_BYTES = 1 << 14

# Folders created by this process. These are the only paths the library ever deletes.
_owned_paths: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(jvm_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    return _resolve_hadoop_path(spark, path)[1].toString()


def name_of(path: str) -> str:
    return path.rpartition("/")[2]


def exists(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(jvm_path)


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, jvm_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(jvm_path) or ()
    )


def get_modification_time(spark: SparkSession, path: str) -> float | None:
    """Return a file's mtime in seconds by the file system's clock, or None if it is missing."""
    file_system, jvm_path = _resolve_hadoop_path(spark, path)
    try:
        return file_system.getFileStatus(jvm_path).getModificationTime() / 1000
    except Py4JJavaError:
        if file_system.exists(jvm_path):
            raise
        return None


def get_content_summary(spark: SparkSession, path: str) -> list[int]:
    """Return a folder's recursive file count and total size in bytes."""
    file_system, jvm_path = _resolve_hadoop_path(spark, path)
    summary = file_system.getContentSummary(jvm_path)
    return [summary.getFileCount(), summary.getLength()]


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, jvm_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(jvm_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_start(spark: SparkSession, path: str) -> Iterator[bytes]:
    """Lazily yield a file's bytes in chunks, decompressing according to its extension."""
    file_system, jvm_path = _resolve_hadoop_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(file_system.getConf()).getCodec(jvm_path)
    raw_stream = file_system.open(jvm_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        while chunk := stream.readNBytes(_CHUNK_BYTES):
            yield bytes(chunk)


def overwrite_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small file. Not atomic: concurrent readers may see an empty file."""
    file_system, jvm_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(jvm_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    file_system, target = _resolve_hadoop_path(spark, path)
    temp_path = target.suffix(".draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    if not file_system.rename(temp_path, target):
        raise OSError(f"could not create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"could not move {source} to {target}")
    if source_path.toString() in _owned_paths:
        _owned_paths.remove(source_path.toString())
        _owned_paths.add(target_path.toString())


def delete_or_archive(spark: SparkSession, path: str, archived_as: str) -> bool:
    """Delete or archive a superseded folder, returning True if it was deleted.

    Only folders created by this process are deleted. Others may contain files the library did not
    write, so they are moved to ``archived_as`` for their owner to review.
    """
    file_system, jvm_path = _resolve_hadoop_path(spark, path)
    if jvm_path.toString() in _owned_paths and file_system.delete(jvm_path, True):
        _owned_paths.remove(jvm_path.toString())
        return True
    move(spark, path, archived_as)
    return False


class OwnedFolder:
    """A folder that this process created and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._file_system, self._jvm_path = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._jvm_path):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._jvm_path)
        _owned_paths.add(self._jvm_path.toString())

    def remove(self) -> None:
        self._file_system.delete(self._jvm_path, True)
        _owned_paths.discard(self._jvm_path.toString())

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._jvm_path)

    def join_parts(self, target: str, head: str = "", tail: str = "") -> None:
        """Merge ``head``, ordered part files and ``tail`` into ``target``; delete this folder."""
        statuses = self._file_system.listStatus(self._jvm_path)
        names = (status.getPath().getName() for status in statuses if status.getLen())
        parts = sorted(
            (int(n.split("-")[1]), n) for n in names if n.startswith("part-")
        )
        overwrite_text_file(self.spark, f"{self.path}/head", head)
        overwrite_text_file(self.spark, f"{self.path}/tail", tail)
        ordered_names = ["head", *(name for _, name in parts), *["tail"] * bool(tail)]
        merged_path = self._concatenate(
            [self._jvm_path.suffix(f"/{name}") for name in ordered_names]
        )
        move(self.spark, merged_path.toString(), target)
        self.remove()

    def _concatenate(self, paths: list):
        """Concatenate files and return the path. HDFS relinks blocks; other file systems copy."""
        gateway, (first_path, *other_paths) = self.spark.sparkContext._gateway, paths
        jvm_sources = gateway.new_array(
            gateway.jvm.org.apache.hadoop.fs.Path, len(other_paths)
        )
        jvm_sources[:] = other_paths
        try:
            if other_paths:
                self._file_system.concat(first_path, jvm_sources)
            return first_path
        except UnsupportedOperationException:
            merged_path = first_path.suffix("-joined")
            with closing(self._file_system.create(merged_path, False)) as output:
                for path in paths:
                    with closing(self._file_system.open(path)) as part:
                        part.transferTo(output)
            return merged_path
