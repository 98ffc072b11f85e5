"""File listing and small-file I/O on any file system Spark supports. A job only deletes folders it created."""

import json
import tempfile
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Transfer in chunks: Py4J encodes bytes as text, which takes several times their size in memory.
_CHUNK_BYTES = 8 << 20


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, using the default file system's scheme if it has none."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the matching paths in descending order, fetching each lazily from the JVM."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return (
        status.getPath().toString()
        for status in reversed(file_system.globStatus(hadoop_path) or ())
    )


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, which must not exist yet."""
    file_system, hadoop_path = _resolve_path(spark, source)
    if exists(spark, target) or not file_system.rename(
        hadoop_path, _resolve_path(spark, target)[1]
    ):
        raise OSError(f"could not rename {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file, failing if it already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        for offset in range(0, len(content), _CHUNK_BYTES):
            stream.write(content[offset : offset + _CHUNK_BYTES])
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return b"".join(iter(lambda: stream.readNBytes(_CHUNK_BYTES), b""))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    write_bytes(spark, path, json.dumps(content, indent=2, ensure_ascii=False).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(read_bytes(spark, path))


def write_small_table(spark: SparkSession, path: str, table: pa.Table) -> None:
    """Write an in-memory table, such as model weights, as a single Parquet file."""
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer, use_dictionary=False)
    write_bytes(spark, path, buffer.getvalue().to_pybytes())


def read_small_table(spark: SparkSession, path: str) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(read_bytes(spark, path))).read()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only a local session may leave it unset."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfmark-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


class ManagedFolder:
    """A folder created and exclusively owned by this object, which can therefore safely delete it."""

    def __init__(self, spark: SparkSession, path: str):
        if exists(spark, path):
            raise FileExistsError(path)
        self.path = path
        self._file_system, self._location = _resolve_path(spark, path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)


@dataclass(frozen=True)
class ManagedSubfolders:
    """Subfolders of ``parent`` created and exclusively owned by one resumable job, which can safely delete them.

    An empty marker file of the same name is written under ``_made`` before each subfolder, so ownership survives a
    crash at any point. Markers record names rather than paths, so they cannot refer to anything outside ``parent``.
    """

    spark: SparkSession
    parent: str

    def claim(self, name: str) -> None:
        """Record ownership of a folder before writing it. The folder must not exist yet."""
        if exists(self.spark, f"{self.parent}/{name}"):
            raise FileExistsError(f"{self.parent}/{name}")
        write_bytes(self.spark, f"{self.parent}/_made/{name}", b"")

    def remove_except(self, retained_names: Collection[str], first_file: str) -> None:
        """Delete owned folders not in ``retained_names``, removing ``first_file`` from each before its other files."""
        for marker_path in glob(self.spark, f"{self.parent}/_made/*"):
            if (name := marker_path.rpartition("/")[2]) not in retained_names:
                for path in (
                    f"{self.parent}/{name}/{first_file}",
                    f"{self.parent}/{name}",
                    marker_path,
                ):
                    file_system, hadoop_path = _resolve_path(self.spark, path)
                    file_system.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder under the checkpoint directory and delete it on exit."""
    folder = ManagedFolder(spark, new_scratch_path(spark, purpose))
    try:
        yield folder.path
    finally:
        folder.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
