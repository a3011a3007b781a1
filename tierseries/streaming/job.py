"""Shared streaming job infrastructure: file source, checkpointing and micro-batch updates."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tierseries.filesystem import escape_glob
from tierseries.sources.partitioned import TableLayout, PartitionedTable
from tierseries.sources.warehouse import Warehouse

BYTES_PER_CORE_AND_BATCH = 128 * 2**20
BATCHES_PER_COMPACTION = 32


def read_inbox(
    spark: SparkSession, path: str, schema: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, splitting a backlog into micro-batches."""
    num_cores = spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(schema)
        .option(
            "maxBytesPerTrigger",
            max_bytes_per_batch or num_cores * BYTES_PER_CORE_AND_BATCH,
        )
        .parquet(escape_glob(path), recursiveFileLookup=True)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that maintain warehouse tables under the directory ``name``.

    Spark replays the unfinished batch after a failure, so every :meth:`update` must be idempotent.
    This also makes it tolerant of duplicate and out-of-order rows. Each table assigns its own
    sequence numbers to writes, so a batch supersedes earlier batches and its own failed attempts
    regardless of clock skew on the machine that resumes it. Updates are append-only, and the job's
    ``tables`` are compacted every ``BATCHES_PER_COMPACTION`` batches.
    """

    name: str

    # An update reads its batch more than once, but caching only pays off if it avoids reparsing.
    parses_documents = False

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.tables: list[PartitionedTable] = []

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the stateless, row-level transformations that run in the streaming query."""

    @abstractmethod
    def update(self, batch_df: DataFrame) -> None:
        """Update the tables from one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(self, *streams: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query or resume from its checkpoint, passing ``trigger_options`` to Spark."""
        for table in self.tables:
            table.recover()
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.warehouse.root}/{self.name}/progress")
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def _table(self, name: str, layout: TableLayout) -> PartitionedTable:
        self.tables.append(self.warehouse.table(f"{self.name}/{name}", layout))
        return self.tables[-1]

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.parses_documents:
            batch_df.persist()
        try:
            self.update(batch_df)
        finally:
            batch_df.unpersist()
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table in self.tables:
                table.compact()
