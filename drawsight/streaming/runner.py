"""Read a directory of Parquet files as a stream and run streaming queries into a target table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from drawsight.sources.schema import Table


@dataclass(frozen=True)
class FileStreamSource:
    """An input directory of Parquet files, with its micro-batch size and trigger settings.

    With an ``interval`` such as ``"1 minute"``, the query keeps running on a processing-time trigger. Without one,
    it processes the available files and stops.
    """

    path: str
    files_per_batch: int = 1_000
    interval: str | None = None

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Return a streaming DataFrame with the table's declared schema."""
        reader = spark.readStream.schema(table.schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default, Spark ignores files whose timestamp is more than a week older than the newest file's.
        return reader.option("maxFileAge", "36500d").parquet(self.path)

    def append(self, stream_df: DataFrame, target: str) -> DataFrame:
        """Append a stream to a Parquet table with Spark's exactly-once file sink and return the table."""
        self._run(
            stream_df.writeStream.format("parquet").option("path", target), target
        )
        return stream_df.sparkSession.read.schema(stream_df.schema).parquet(target)

    def for_each_batch(
        self,
        stream_df: DataFrame,
        target: str,
        process_batch: Callable[[DataFrame, int], object],
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
        self._run(stream_df.writeStream.foreachBatch(process_batch), target)

    def _run(self, writer: DataStreamWriter, target: str) -> None:
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        query = writer.option("checkpointLocation", f"{target}/_checkpoint").start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
