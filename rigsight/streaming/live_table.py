"""Base classes for live tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rigsight.sources.keyed_table import KeyedTable
from rigsight.workspace import listing_settings, session_defaults

# Uploads can arrive weeks late and must still be processed, so there is no watermark and state is
# never evicted. It is therefore stored in RocksDB rather than on the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveTable(ABC):
    """A persisted table maintained by a single streaming query.

    The folder holds both the data and the query's checkpoint. Restarting with the same folder
    resumes from the checkpoint, without losing or duplicating input.
    """

    schema: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the streaming query. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        with session_defaults(
            self.spark, _STATE_STORE_DEFAULTS | listing_settings(self.spark)
        ):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop the query, and return the table."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer, without setting its checkpoint location or trigger."""


class UpsertTable(LiveTable):
    """A live table that upserts each micro-batch by key as a single revision."""

    keys: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._rows = KeyedTable(spark, f"{folder}/rows", self.schema, self.keys)

    def read(self) -> DataFrame:
        return self._rows.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self._changes(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply)
        )

    @abstractmethod
    def _changes(self, stream: DataFrame) -> DataFrame:
        """Return the stream whose micro-batches are passed to :meth:`_apply`."""

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Must be idempotent, since a batch may be retried after a failure."""
        self._rows.upsert(batch_df, batch_id)
