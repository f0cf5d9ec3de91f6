"""Running a Structured Streaming query to completion and reading its sink.

Every streaming job here keeps its progress (source offsets) in a checkpoint
folder on shared storage, so a stopped job restarts where it left off. What a
job must remember of earlier batches it keeps in Parquet tables beside that,
not in a state store: the rows seen so far are as many as the whole stream, and
a first batch with years of history is then an ordinary distributed job. Sinks
are idempotent per micro-batch: each batch writes into its own folder, a batch
replayed after a failure finds its folder already committed and writes nothing
twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trolley.sources.tables import committed_attempt, list_dir, write_attempt

BATCH_PREFIX = "batch="


def stream_source_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where to stream table ``name`` of ``data_dir`` from.

    A table stored as a folder is streamed as that folder (new files dropped
    into it are picked up). A table stored as one file is matched with a
    pattern naming just that file, since a file source watches folders.
    """
    from trolley.sources.shop import table_path
    path = table_path(data_dir, name)
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def committed_batches(spark: SparkSession, out_dir: str) -> list[tuple[int, str]]:
    """(batch id, folder) of every committed micro-batch output, in batch order."""
    found = []
    for name in list_dir(spark, out_dir):
        if name.startswith(BATCH_PREFIX):
            path = committed_attempt(spark, f"{out_dir.rstrip('/')}/{name}")
            if path is not None:
                found.append((int(name[len(BATCH_PREFIX):]), path))
    return sorted(found)


def write_batch(spark: SparkSession, out_dir: str, batch_id: int, build: Callable[[], DataFrame]) -> DataFrame:
    """The output of a micro-batch in ``out_dir``: built and written unless it is there already."""
    target = f"{out_dir.rstrip('/')}/{BATCH_PREFIX}{batch_id:012d}"
    return spark.read.parquet(committed_attempt(spark, target) or write_attempt(build(), target))


def write_new_rows(batch: DataFrame, batch_id: int, keys: list[str], out_dir: str, deal: bool = False) -> DataFrame:
    """Write those rows of a micro-batch whose keys are new to ``out_dir``, each once, and read them back.

    Earlier batches are searched only where their first key lies in this batch's
    range, so a batch of new orders skips most files of old ones. With ``deal`` the
    rows are dealt out by their first key before repeats are dropped, not after a
    first pass over them: that pass costs more than it saves where few rows repeat.
    """
    spark = batch.sparkSession

    def build() -> DataFrame:
        new = (batch.repartition(keys[0]) if deal else batch).dropDuplicates(keys)
        earlier = [path for b, path in committed_batches(spark, out_dir) if b < batch_id]
        if not earlier:
            return new
        low, high = batch.agg(F.min(keys[0]), F.max(keys[0])).first()
        seen = (spark.read.parquet(*earlier).select(*[F.col(k).alias(f"_{k}") for k in keys])
                .filter(F.col(f"_{keys[0]}").between(low, high) | F.col(f"_{keys[0]}").isNull()))
        return new.join(seen, reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), "left_anti")

    return write_batch(spark, out_dir, batch_id, build)


def run_until_caught_up(stream: DataFrame, merge: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Pass everything available now to ``merge`` batch by batch, then stop (restartable from ``checkpoint``)."""
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(merge)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
