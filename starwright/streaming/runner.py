"""Run streaming queries so that each micro-batch is committed to the warehouse exactly once."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from starwright import schemas
from starwright.errors import ConflictError
from starwright.session import is_local
from starwright.sources import files, scratch
from starwright.sources.snapshot import Snapshot
from starwright.sources.warehouse import Warehouse

FILES_PER_BATCH = 10_000

# State grows with the number of lines seen, so keep it off-heap in RocksDB unless the session overrides this.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame (``rows``) and a callback (``write``) that writes each batch as unpublished snapshots."""

    name: str
    rows: DataFrame
    write: Callable[[DataFrame], Iterable[Snapshot]]


def create_file_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Create a streaming file reader that picks up files regardless of their age."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_staging_stream(
    warehouse: Warehouse, table: str, source: str | None, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files with a staging table's schema from ``source``, defaulting to the table's own files."""
    path = source or files.build_union_glob(
        warehouse.snapshot(table).folders or [scratch.new_folder(warehouse.spark)]
    )
    return create_file_reader(
        warehouse.spark, schemas.to_ddl(schemas.FOLDER_TABLES[table]), files_per_batch
    ).parquet(path)


def run_available_now(warehouse: Warehouse, stream: Stream) -> None:
    """Run the stream until all available input has been processed.

    Each batch ID is published atomically with its tables. If a run stops between that and Spark's own commit,
    the replayed batch is detected by its ID and not published again. Scratch space is freed after each batch.
    """
    with _state_settings(warehouse.spark):
        query = _start_query(warehouse, stream)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _start_query(warehouse: Warehouse, stream: Stream) -> StreamingQuery:
    checkpoint = f"{warehouse.root}/_streams/{stream.name}"
    if f"stream:{stream.name}" in warehouse.progress and not files.exists(
        warehouse.spark, checkpoint
    ):
        raise ConflictError(
            f"{checkpoint} is gone, so it is unknown which files the tables already hold"
        )
    return (
        stream.rows.writeStream.outputMode("update")
        .foreachBatch(partial(_apply_batch, warehouse, stream))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _apply_batch(
    warehouse: Warehouse, stream: Stream, batch: DataFrame, number: int
) -> None:
    progress_key = f"stream:{stream.name}"
    if number > warehouse.progress.get(progress_key, -1):
        with scratch.freed_afterwards(warehouse.spark):
            warehouse.publish(*stream.write(batch), progress={progress_key: number})
    else:
        # This batch is already published, but it must still be evaluated to update the state store.
        batch.write.format("noop").mode("overwrite").save()


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    settings = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has its own state store, so adaptive query execution cannot coalesce them.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
