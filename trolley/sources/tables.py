"""Writing tables to shared storage.

Written tables are how jobs cut long lineages and share results: a table on
shared storage survives the loss of the executors that computed it, and a
later stage or job reads it back with column pruning and pushdown.

Jobs never delete or overwrite earlier output. Each run writes into a fresh
run folder; each table write goes to a fresh attempt folder; a small marker
file, published last, declares a run complete. Readers pick the newest
complete run, so a stop at any point leaves the previous result readable and
never a mix. Jobs that run at the same time write runs of their own. A rerun
after a stop starts anew, or, if it says what its tables depend on, takes over the
finished tables of runs that stopped with the same inputs: finished tables never
change, so it does not matter whether their job is still at work elsewhere.

File-system calls go through Hadoop's ``FileSystem`` of the session, so the
same code works on local disk, HDFS and object stores.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Callable
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

RUNS = "runs"
COMMIT_MARKER = "_COMMITTED"
#: What the tables of a run depend on.
INPUTS = "_INPUTS"
#: Names the folder of a finished table taken over from another run.
TAKEN_OVER = "_TAKEN_OVER"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Publish a small new text file; it appears under its name only when whole.

    The content goes to a hidden unique name first and is then renamed, which
    is atomic on HDFS and local disks (object stores publish one object
    atomically). An existing file is never replaced.
    """
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        raise FileExistsError(path)
    jvm = spark._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(hpath.getParent(),
                                        f".{hpath.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, hpath):
        raise IOError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or ``None`` when it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Name, size and time of change of a file, or of each file in a folder; any rewrite changes them."""
    fs, hpath = _fs(spark, path)
    return sorted(f"{s.getPath().getName()} {s.getLen()} {s.getModificationTime()}" for s in fs.listStatus(hpath))


def committed_attempt(spark: SparkSession, table_dir: str) -> str | None:
    """The attempt folder of ``table_dir`` whose write committed, if any."""
    names = list_dir(spark, table_dir)
    if TAKEN_OVER in names:
        return read_text(spark, f"{table_dir}/{TAKEN_OVER}")
    for name in reversed(names):
        if name.startswith("attempt-") and exists(spark, f"{table_dir}/{name}/_SUCCESS"):
            return f"{table_dir}/{name}"
    return None


def _stamp() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def write_attempt(df: DataFrame, table_dir: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet", **options) -> str:
    """Write ``df`` into a new attempt folder of ``table_dir``; return its path."""
    path = f"{table_dir.rstrip('/')}/attempt-{_stamp()}"
    writer = df.write.mode("errorifexists").format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


class RunFolder:
    """One run of a job that writes several tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, run_id: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id
        self.path = f"{self.root}/{RUNS}/{run_id}"
        self.stopped: list[RunFolder] = []

    @classmethod
    def open(cls, spark: SparkSession, root: str, inputs: str | None = None) -> "RunFolder":
        """Start a new run under ``root``.

        ``inputs`` describes everything that the run's tables depend on: the input
        files and all parameters. Runs with the same description that were started
        after the last complete run lend their finished tables to this one. Without
        it the run builds all tables itself.
        """
        run = cls(spark, root, _stamp())
        if inputs is not None:
            earlier = (cls(spark, root, run_id) for run_id in reversed(list_dir(spark, f"{run.root}/{RUNS}")))
            since = takewhile(lambda other: not exists(spark, f"{other.path}/{COMMIT_MARKER}"), earlier)
            run.stopped = [other for other in since if read_text(spark, f"{other.path}/{INPUTS}") == inputs]
            write_text(spark, f"{run.path}/{INPUTS}", inputs)
        return run

    def table_dir(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return committed_attempt(self.spark, self.table_dir(name)) is not None

    def read(self, name: str) -> DataFrame:
        path = committed_attempt(self.spark, self.table_dir(name))
        if path is None:
            raise FileNotFoundError(f"table {name} of run {self.run_id} is not complete")
        return self.spark.read.parquet(path)

    def table(self, name: str, build: Callable[[], DataFrame],
              partition_by: list[str] | None = None) -> DataFrame:
        """The table ``name`` of this run: reused when already written, else taken over or built and written."""
        if not self.has(name):
            found = next(filter(None, (committed_attempt(self.spark, other.table_dir(name)) for other in self.stopped)), None)
            if found:
                write_text(self.spark, f"{self.table_dir(name)}/{TAKEN_OVER}", found)
            else:
                write_attempt(build(), self.table_dir(name), partition_by)
        return self.read(name)

    def commit(self, meta: dict | None = None) -> None:
        """Publish the marker that makes this run the current result."""
        body = dict(meta or {})
        body["run_id"] = self.run_id
        write_text(self.spark, f"{self.path}/{COMMIT_MARKER}", json.dumps(body, sort_keys=True))


def latest_committed(spark: SparkSession, root: str) -> RunFolder | None:
    """The newest run under ``root`` whose commit marker was published."""
    for run_id in reversed(list_dir(spark, f"{root.rstrip('/')}/{RUNS}")):
        run = RunFolder(spark, root, run_id)
        if exists(spark, f"{run.path}/{COMMIT_MARKER}"):
            return run
    return None


def commit_meta(spark: SparkSession, run: RunFolder) -> dict:
    text = read_text(spark, f"{run.path}/{COMMIT_MARKER}")
    return json.loads(text) if text else {}


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder of the shared folder and read it back.

    This cuts the lineage like ``Dataset.checkpoint`` but stores compressed
    columns instead of serialized rows, and later reads prune columns and
    skip row groups by their statistics. Each call writes a new folder
    (``<shared>/trolley/materialized/<name>/<stamp>``), so concurrent jobs never
    share one; nothing is removed.
    """
    from trolley.session import shared_dir
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/trolley/materialized/{name}/{_stamp()}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
