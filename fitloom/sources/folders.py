"""Folder utilities and a commit log for storage shared across the cluster."""

import json
import tempfile
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
OUTPUT_DIR_KEY = "spark.fitloom.output.dir"


def resolve_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder (``spark.checkpoint.dir``), making it Spark's checkpoint directory if none is set.

    Only local sessions fall back to a temporary folder. On a cluster, a temporary folder would be
    inaccessible to other nodes and lost if its own node failed.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="fitloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path for the current job's intermediate data."""
    return f"{resolve_shared_folder(spark)}/scratch/{uuid.uuid4().hex}"


def resolve_job_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return the folder for a job's tables and models: ``output_dir``, or a unique path outside scratch space.

    Generated paths are under ``spark.fitloom.output.dir``, which defaults to ``outputs`` in the
    shared folder. Pass the same folder again to resume or extend a previous run.
    """
    if output_dir:
        return str(output_dir)
    root = (
        spark.conf.get(OUTPUT_DIR_KEY, None)
        or f"{resolve_shared_folder(spark)}/outputs"
    )
    return f"{root.rstrip('/')}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under a folder."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


class Journal:
    """A single-writer, append-only log of small, sequentially numbered JSON files.

    Entries are atomic and immutable, so an interrupted job can always recover its last completed
    step. The log stores fitted parameters and file lists, never row data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._file_system, self._folder = _get_fs_and_path(spark, path)
        self._length = 0

    def append(self, entry: dict[str, Any]) -> None:
        temp_path = self._folder.suffix(f"/_draft-{uuid.uuid4().hex}")
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(json.dumps(entry).encode())
        if not self._file_system.rename(temp_path, self._file(self._count())):
            raise OSError(
                f"Could not add an entry to {self._folder}; is another job writing there?"
            )

    def latest(self) -> dict[str, Any] | None:
        count = self._count()
        return self._read(count - 1) if count else None

    def require_latest(self) -> dict[str, Any]:
        entry = self.latest()
        if entry is None:
            raise FileNotFoundError(f"Nothing has been stored in {self._folder}.")
        return entry

    def entries(self) -> list[dict[str, Any]]:
        return [self._read(index) for index in range(self._count())]

    def _count(self) -> int:
        """Count entries by exponential search from the last known length, to avoid listing a large folder."""
        step = 1
        while step:
            if self._file_system.exists(self._file(self._length + step - 1)):
                self._length, step = self._length + step, step * 2
            else:
                step //= 2
        return self._length

    def _file(self, index: int):
        return self._folder.suffix(f"/{index:012d}.json")

    def _read(self, index: int) -> dict[str, Any]:
        with closing(self._file_system.open(self._file(index))) as stream:
            return json.loads(stream.readAllBytes())


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path, for uniform access to HDFS, object stores and local folders."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
