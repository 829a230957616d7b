"""Helpers for running streaming queries with the `availableNow` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cardsift.sources.outputs import JobFolder
from cardsift.sources.scratch import scratch_scope

DEFAULT_FILES_PER_BATCH = 1_000

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_available_now(writer: DataStreamWriter, folder: JobFolder) -> None:
    """Process all available data, checkpointing to the job folder's `checkpoint` directory.

    State grows with key cardinality, so it is stored off-heap in RocksDB unless the session sets another provider.
    """
    conf = folder.spark.conf
    is_provider_unset = conf.get(_STATE_STORE_SETTING, None) is None
    if is_provider_unset:
        conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        query = (
            writer.option("checkpointLocation", folder.path_of("checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
    finally:
        if is_provider_unset:
            conf.unset(_STATE_STORE_SETTING)
    query.awaitTermination()


def for_each_batch(
    stream_df: DataFrame, folder: JobFolder, handler: Callable[[DataFrame, int], None]
) -> None:
    """Call `handler` with each micro-batch's new and updated rows and its batch ID.

    After a restart, the last batch may be replayed with the same ID. To stay idempotent, handlers read
    the table versions from before that ID and commit with the ID as the new version.
    Scratch tables are released after each batch.
    """

    def handle_and_release(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(folder.spark):
            handler(batch_df, batch_id)

    run_available_now(
        stream_df.writeStream.outputMode("update").foreachBatch(handle_and_release),
        folder,
    )
