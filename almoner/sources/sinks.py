"""Writers: Parquet overwrite/append, JDBC publishing and streaming appends."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyarrow import parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from almoner.session import new_run_dir


def parquet_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a gold table. Spark writes new files and commits them as one job."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def parquet_append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add rows to a table without touching existing files (findings, logs).

    A partitioned append first rebalances rows by the partition columns: adaptive execution
    then packs small folders into few files and splits a skewed folder over several tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The store behind a path of the shared folder: local or mounted, or any that Arrow can open."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    for scheme in ("s3a://", "s3n://"):  # Hadoop's names for a store that Arrow calls s3
        path = path.replace(scheme, "s3://", 1) if path.startswith(scheme) else path
    return fs.FileSystem.from_uri(path)


def _folder(columns: list[str], values: list[str]) -> str:
    """The folder of a partition, named and escaped as Spark reads it back."""
    escaped = (re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", v) for v in values)
    return "/".join(f"{c}={v or '__HIVE_DEFAULT_PARTITION__'}" for c, v in zip(columns, escaped, strict=True))


def append_folders(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Add rows to a Parquet table of very many small folders, without touching existing files.

    Opening a file through Spark's writer takes far longer than writing a few hundred rows, so each task
    writes its files with Arrow: one per folder, one after another. Rows of a folder should lie together.
    A file appears under its name when it is complete, and a task that is run again replaces its own files.
    """
    run = uuid.uuid4().hex[:12]
    store, top = open_store(path)
    store.create_dir(top, recursive=True)  # so that a table without rows can be read

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}-{run}.parquet"
        folder = writer = None

        def finish() -> None:
            if writer is not None:
                writer.close()
                store.move(f"{folder}/.{name}.{task.taskAttemptId()}", f"{folder}/{name}")

        for batch in batches:
            rows, start = batch.drop_columns(["_folder"]), 0
            runs = pc.run_end_encode(batch["_folder"])
            for values, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
                target = f"{top}/{_folder(partition_by, values.split(chr(0)))}"
                if target != folder:
                    finish()
                    folder = target
                    store.create_dir(folder, recursive=True)
                    writer = pq.ParquetWriter(f"{folder}/.{name}.{task.taskAttemptId()}", rows.schema, filesystem=store)
                writer.write_batch(rows.slice(start, end - start))
                start = end
        finish()
        yield from ()

    values = F.concat_ws("\0", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in partition_by])
    (df.withColumn("_folder", values).drop(*partition_by).sortWithinPartitions("_folder")
     .mapInArrow(write, "written long").write.format("noop").mode("overwrite").save())


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    Cuts the lineage: later jobs read files that every executor reaches, whatever executors
    are lost meanwhile, and the planner knows the size of what it reads.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a table in a relational database; errors propagate so a failed publish stops the run.

    Each executor writes its partitions over its own connection; the number of partitions
    bounds the number of concurrent connections (coalesce first for a small database).
    """
    df.write.jdbc(url=url, table=table, mode="overwrite", properties=properties or {})


def stream_append(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                  every: str | None = None) -> StreamingQuery:
    """Append a stream's rows to a Parquet table; the checkpoint makes restarts exactly-once.

    ``available_now`` drains what has arrived and stops; otherwise the query keeps running,
    starting a micro-batch ``every`` interval (or as soon as the previous one ends).
    """
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def stream_quarantine(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                      every: str | None = None) -> StreamingQuery:
    """Append a stream's error rows under their own checkpoint."""
    return stream_append(df, path, checkpoint, available_now, every)
