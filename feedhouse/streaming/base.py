"""The landing folder source and base class shared by all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedhouse.schemas import Table
from feedhouse.session import apply_defaults
from feedhouse.sources.files import StoragePath
from feedhouse.sources.folders import ParquetFolder
from feedhouse.sources.literal import create_empty_table

DEFAULT_BATCH_BYTES = 64 * 2**30

# Use RocksDB because streaming state holds one entry per review, which is too large for the JVM heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LandingFolder(ParquetFolder):
    """A folder of append-only tables. A backlog is processed in micro-batches of about `batch_bytes` per table."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | StoragePath,
        batch_bytes: int = DEFAULT_BATCH_BYTES,
    ):
        super().__init__(spark, root)
        self.batch_bytes = batch_bytes

    def deliver(self, table: Table, df: DataFrame) -> None:
        df.select(*table.columns).write.parquet(str(self.path(table)), mode="append")

    def stream(self, table: Table) -> DataFrame:
        reader = self.spark.readStream.schema(table.ddl).option(
            "maxBytesPerTrigger", self.batch_bytes
        )
        return reader.parquet(str(self.path(table)))


class StreamingJob(ABC):
    """A streaming query and its sink. `output` holds the job's tables and checkpoint, and must not be shared."""

    output_mode = "append"

    def __init__(self, landing: LandingFolder, output: str | StoragePath):
        self.spark = landing.spark
        self.landing = landing
        self.output = StoragePath(self.spark, str(output))

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering at an `interval` such as '5 minutes' or running until caught up.

        State is stored in RocksDB unless the session configures another state store.
        """
        apply_defaults(self.spark, _STATE_STORE_DEFAULTS)
        writer = (
            self._stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", str(self.output / "_progress")
        ).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._claim_output()
        # State is committed as a batch is evaluated, so force exactly one full evaluation, even if `_store` reads
        # the batch several times or skips it as already written after a restart.
        batch_df.persist()
        try:
            batch_df.write.format("noop").mode("append").save()
            self._store(self._in_own_session(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    def _claim_output(self) -> None:
        """Bind the output to one query id. A new query's batch ids would restart at 0 and be mistaken for replays."""
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        owner_dir = self.output / "_stream"
        if not (owner_ids := owner_dir.glob("[0-9a-f]*")):
            (owner_dir / query_id).touch()
        elif owner_ids != [query_id]:
            raise ValueError(
                f"{self.output} belongs to another stream. Restore its _progress, or start a new folder."
            )

    def _in_own_session(self, batch_df: DataFrame) -> DataFrame:
        """Rebind the batch to the job's session through a union, which inherits its left DataFrame's session.

        A stateful query's session has adaptive query execution disabled, so it would not split skewed partitions.
        """
        return create_empty_table(
            self.spark, Table.of("batch", batch_df.dtypes)
        ).unionByName(batch_df)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    @abstractmethod
    def _stream(self) -> DataFrame:
        """Build the streaming DataFrame."""

    @abstractmethod
    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, since a batch may be replayed."""
