"""Hadoop file system helpers for folders, small files and scratch space shared by all executors."""

import hashlib
import tempfile
import threading
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_GLOB_CHARACTERS = "\\*?[]{}"

_scratch_roots: dict[tuple[str, str], str] = {}
_scratch_lock = threading.Lock()


@dataclass(frozen=True)
class FileEntry:
    """A file or folder found by :func:`list_folder`."""

    name: str
    path: str
    size: int
    is_folder: bool = False


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.isFile(jvm_path)


def list_folder(spark: SparkSession, folder: str) -> Iterator[FileEntry]:
    """Yield the direct children of a folder, or nothing if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, folder)
    if not file_system.exists(jvm_path):
        return
    for status in file_system.listStatus(jvm_path):
        path = status.getPath().toString()
        yield FileEntry(
            path.rpartition("/")[2], path, status.getLen(), status.isDirectory()
        )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the name, size and modification time of a file, or of a folder's direct children."""
    file_system, jvm_path = hadoop_path(spark, path)
    file_metadata = sorted(
        (status.getPath().getName(), status.getLen(), status.getModificationTime())
        for status in file_system.listStatus(jvm_path)
    )
    return hashlib.sha256(repr(file_metadata).encode()).hexdigest()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the full contents of a small file."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.open(jvm_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.mkdirs(jvm_path)


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file. An existing file is never overwritten."""
    file_system, jvm_path = hadoop_path(spark, path)
    _, temp_path = hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(jvm_path) or not file_system.rename(temp_path, jvm_path):
        raise FileExistsError(path)


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return "".join(f"\\{char}" if char in _GLOB_CHARACTERS else char for char in path)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="meterhouse-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, cleaned up on application exit."""
    with _scratch_lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        key = (spark.sparkContext.applicationId, checkpoint_dir)
        if key not in _scratch_roots:
            file_system, root = hadoop_path(
                spark, f"{checkpoint_dir}/meterhouse-{uuid.uuid4().hex}"
            )
            file_system.mkdirs(root)
            file_system.deleteOnExit(root)
            _scratch_roots[key] = file_system.makeQualified(root).toString()
    return f"{_scratch_roots[key]}/{prefix}-{uuid.uuid4().hex[:12]}"


def copy_to_scratch(spark: SparkSession, path: str) -> str:
    """Copy a file to scratch space, and return the copy's path."""
    dest_path = scratch_path(spark, "copy")
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_util.copy(
        *hadoop_path(spark, path), *hadoop_path(spark, dest_path), False, hadoop_conf
    )
    return dest_path


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch space and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner the
    actual size of the result, so that a join broadcasts it if and only if it is small enough.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
