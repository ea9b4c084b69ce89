"""Micro-batch execution of Structured Streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.session import temporary_scratch
from tillhouse.sources.database import Database, Load

# Spark local property that exposes the query id to a micro-batch. The id is stable for the life of the checkpoint.
_QUERY_ID = "sql.streaming.queryId"

# Use the RocksDB state store unless the session overrides it. Spark's default keeps all state on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries with a given checkpoint and trigger.

    Attributes:
        checkpoint: checkpoint location on shared storage. Use one per job.
        interval: trigger interval, such as "1 minute". If unset, the job processes all available data
            and stops, to be restarted by a scheduler.
    """

    checkpoint: str
    interval: str | None = None

    def to_parquet(self, stream: DataFrame, location: str) -> StreamingQuery:
        """Append the rows of a stateful stream exactly once to the Parquet table at ``location``."""
        # A query copies the session config when it starts, so the settings can be reverted immediately afterwards.
        conf = stream.sparkSession.conf
        unset_keys = [key for key in _STATE_SETTINGS if conf.get(key, None) is None]
        try:
            for key in unset_keys:
                conf.set(key, _STATE_SETTINGS[key])
            return self._writer(stream).format("parquet").start(location)
        finally:
            for key in unset_keys:
                conf.unset(key)

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Run ``handler`` on every micro-batch. It must be idempotent, as batches can be replayed."""
        return self._start(stream, lambda batch, _: handler(batch))

    def once_per_batch(
        self,
        stream: DataFrame,
        database: Database,
        handler: Callable[[DataFrame, Load], None],
    ) -> StreamingQuery:
        """Run ``handler`` in one load transaction per micro-batch, skipping batches that are already committed."""

        def process_once(batch: DataFrame, batch_id: int) -> None:
            label = f"stream-{database.spark.sparkContext.getLocalProperty(_QUERY_ID)}-{batch_id}"
            if not database.has_load(label):
                with database.load(label) as transaction:
                    handler(batch, transaction)

        return self._start(stream, process_once)

    def _start(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start the query, cleaning up scratch files after each micro-batch because a job can run for months."""

        def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with temporary_scratch(stream.sparkSession):
                handler(batch, batch_id)

        return self._writer(stream).foreachBatch(process_with_cleanup).start()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )
