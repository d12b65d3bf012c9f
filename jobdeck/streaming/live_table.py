"""Base class for all streaming jobs.

Callbacks can arrive days late and all must be counted, so no watermark could safely evict Spark's operator state.
The queries are therefore stateless, and each micro-batch is merged into partitioned tables that serve as the state.
Only the partitions affected by a batch are read, and no historical state is held in memory.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobdeck.sources.tables import stream_table

FILES_PER_BATCH = 1024


class LiveTable(ABC):
    """A table updated incrementally from the source tables in ``feeds``, with all state stored under ``folder``."""

    feeds: tuple[str, ...] = ("launcher_events",)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def select(self, *streams: DataFrame) -> DataFrame:
        """Filter and project the source streams into a single stream."""

    @abstractmethod
    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of selected rows into the table. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def start(
        self,
        data_dir: str,
        trigger_interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        Poll for new files every ``trigger_interval`` if given; otherwise process the available files and stop.
        """
        streams = [
            stream_table(self.spark, data_dir, table_name, files_per_batch)
            for table_name in self.feeds
        ]
        return (
            self.select(*streams)
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )

    def catch_up(
        self, data_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Process files added since the last checkpoint, reading them in place, and return the updated table."""
        self.start(data_dir, files_per_batch=files_per_batch).awaitTermination()
        return self.read()
