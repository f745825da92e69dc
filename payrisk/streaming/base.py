"""Base class for streaming jobs that read a file source and commit one table version per micro-batch."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from payrisk.sources.stored import VersionedTable


class TableStream(ABC):
    """Incrementally updates a versioned table from a stream.

    A batch's changes depend only on the batch and on earlier table versions, and Spark replays an incomplete batch
    with the same rows and batch ID. This gives exactly-once semantics across restarts. The streaming checkpoint is
    stored next to the table because neither is usable without the other.
    """

    input_schema: StructType
    table_schema: str
    keys: Sequence[str] = ()
    bucket_by: str | None = None
    bucket_run: int = 1

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = self._stored_table("table", self.table_schema)

    def read_inbox(self, input_dir: str, files_per_batch: int = 1_000) -> DataFrame:
        """Stream Parquet files from ``input_dir``, reading at most ``files_per_batch`` per micro-batch."""
        reader = self.spark.readStream.schema(self.input_schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(input_dir)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. '1 minute'), or stopping once caught up if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, batch_id + 1)
            )
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run."""
        self.start(stream_df).awaitTermination()

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        return self.table.read()

    def _stored_table(self, name: str, schema: str) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            self.keys,
            self.bucket_by,
            self.bucket_run,
        )

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Commit the batch's changes as ``version``, reading only earlier versions."""
