"""Streams new input files into a stored table with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from caretally.sources.folders import Folder
from caretally.sources.keyed_table import KeyedTable
from caretally.sources.parquet import open_checked, table_path
from caretally.sources.schemas import TableSchema

# Rows may arrive arbitrarily late, so state is never evicted and must be stored off-heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Process a backlog in micro-batches of about this size, so a failure loses at most one batch.
BATCH_BYTES = 256 * 2**30


class FileStreamSource:
    """Reads an input table's files as a streaming DataFrame, ``rows``, with the declared schema.

    A file that is missing a required column fails the job before any of its rows are ingested.
    """

    def __init__(self, spark: SparkSession, data_dir: str, schema: TableSchema) -> None:
        self._check_files = partial(
            open_checked, spark, table_path(data_dir, schema.name), schema
        )
        self._check_files()
        # Use a glob so the path can match either a single file or a directory.
        glob_pattern = f"{data_dir}/{{{schema.name}.parquet}}"
        reader = spark.readStream.schema(schema.ddl).option(
            "maxBytesPerTrigger", BATCH_BYTES
        )
        self.rows = reader.parquet(glob_pattern)

    def catch_up(self, updates: DataFrame, table: KeyedTable) -> DataFrame:
        """Upsert a streaming aggregate over all available files and return the table's contents."""

        def upsert_batch(batch_id: int, batch_df: DataFrame) -> None:
            if table.has_applied(batch_id):
                # The job stopped after writing this batch but before committing its checkpoint.
                # Replay it to the noop sink to rebuild the missing state.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(batch_id, batch_df)

        self.drain(updates, upsert_batch, table.folder)
        return table.read()

    def drain(
        self,
        updates: DataFrame,
        batch_handler: Callable[[int, DataFrame], None],
        folder: Folder,
    ) -> None:
        """Call ``batch_handler`` on each micro-batch until all available files are processed.

        Delivery is at-least-once, so a batch may be replayed. Offsets and state are checkpointed
        in ``folder``, and the next call resumes from there.
        """
        # The stream lists its files on startup, and some may have arrived since the initial check.
        revalidate_once = cache(self._check_files)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            revalidate_once()
            batch_handler(batch_id, batch_df)

        writer = (
            updates.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", (folder / "progress").path)
            .trigger(availableNow=True)
        )
        with _temporary_state_store_config(updates.sparkSession):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _temporary_state_store_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily set any missing state store configs; a query copies them when it starts."""
    missing_keys = [
        key for key in STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in missing_keys:
        spark.conf.set(key, STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
