"""Session-level helpers: the shared work folder and Hadoop file-system access.

Jobs that write (sinks, staged tables, streaming checkpoints) put their output under
the folder named by ``spark.checkpoint.dir``. On a cluster that setting must point at
shared storage (HDFS, object store); it is read from the session and only filled in
with a fresh local folder when the session has none and runs in local mode, as in
test runs. A cluster session without the setting is refused rather than given a
folder that only one machine can see.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder; a new local folder only for an unset local session."""
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            current = jdir.get()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
        current = tempfile.mkdtemp(prefix="linkmart-work-")
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def new_run_id() -> str:
    """A sortable, unique id for one run of a job (time first, then randomness)."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{shared_dir(spark)}/{job}/run-{new_run_id()}"


def job_dir(spark: SparkSession, job: str) -> str:
    """The folder of ``job`` under the shared work folder, the same for every run: the tables
    that a run publishes there replace those of the run before."""
    return f"{shared_dir(spark)}/{job}"


class HadoopFS:
    """Small wrapper over the Hadoop FileSystem of a path, used for markers and listings."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def write_text(self, path: str, text: str) -> None:
        """Create ``path`` with ``text``; fails if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(self._path(path)))

    def rename(self, src: str, dst: str) -> None:
        if not self._fs.rename(self._path(src), self._path(dst)):
            raise OSError(f"can't rename {src} to {dst}")
