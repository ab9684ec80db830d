"""Continuous vault loads with Structured Streaming.

A raw table arrives as files in a folder. The stream reads new files with
the source's declared schema (no inference; a missing optional column reads
as null) and hands each micro-batch to ``foreachBatch``, where the batch is
an ordinary DataFrame: the same hub, link and satellite operators as the
batch load apply, joined against the stored tables.

Exactly once: each micro-batch writes one version of its target under the
run id made of the stream's id and the batch number. Spark replays the last micro-batch after a restart
with the same id, and a version already committed for that id is skipped,
so nothing is lost or written twice. The stream's own progress lives in its
checkpoint folder, which must be on shared storage.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vaultsmith.plans.vault import INSERT_NEW, UPSERT, merge_into
from vaultsmith.sources.catalog import conform, source
from vaultsmith.sources.store import TableStore


def declared_schema(name: str) -> str:
    """The schema of a raw table's declared and optional columns, as DDL."""
    return ", ".join(f"{c} {t}" for c, t in source(name).all_columns)


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """New Parquet files of one raw table as a stream of declared columns.

    With ``recursive`` files are also found in subfolders (exports landing in
    dated folders, say).
    """
    reader = spark.readStream.schema(declared_schema(name))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def batch_run_id(batch_df: DataFrame, batch_id: int) -> str:
    """Names a micro-batch by its stream and number.

    A stream keeps its id in its checkpoint, so a batch replayed after a
    restart has the same name, and a stream with a new checkpoint has others.
    """
    stream = batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
    return f"s{stream.replace('-', '')}b{batch_id:012d}"


def now_text() -> str:
    """The load time of a micro-batch, in UTC, read once on the driver.

    To the microsecond, since several batches can load within a second.
    """
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def insert_only_writer(
    store: TableStore,
    table: str,
    source_name: str,
    key: str,
    make_batch: Callable[[DataFrame, str], DataFrame],
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds only unseen keys to a table.

    Spark picks the join with the stored keys from the sizes it measures.
    """

    def write(batch_df: DataFrame, batch_id: int) -> None:
        run = batch_run_id(batch_df, batch_id)
        merge_into(store, table, make_batch(conform(batch_df, source_name), now_text()), run, INSERT_NEW, key)

    return write


def merge_writer(
    store: TableStore,
    table: str,
    source_name: str,
    key: str,
    make_batch: Callable[[DataFrame, str], DataFrame],
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges each batch into a table on ``key``.

    Every micro-batch rewrites the slices of the table that hold its keys, so a
    trigger should gather enough files to make that worthwhile.
    """

    def write(batch_df: DataFrame, batch_id: int) -> None:
        run = batch_run_id(batch_df, batch_id)
        merge_into(store, table, make_batch(conform(batch_df, source_name), now_text()), run, UPSERT, key)

    return write


def start(
    stream: DataFrame,
    writer: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Starts a stream into a ``foreachBatch`` writer.

    With ``available_now`` the stream processes every file present and stops;
    otherwise it runs on a processing-time trigger until stopped.
    """
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()
