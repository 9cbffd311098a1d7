"""Structured Streaming file source over a landing directory."""

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewtide.sources.landing import LANDING_FORMAT_OPTIONS

BYTES_PER_BATCH = 256 * 1024**3


class BatchId(NamedTuple):
    """A micro-batch identifier that is stable across restarts and replays."""

    stream_id: str
    batch_no: int


@dataclass(frozen=True)
class FileStreamSource:
    """A stream of the files under ``folder``. ``checkpoint`` tracks a single job's progress."""

    spark: SparkSession
    folder: str
    checkpoint: str
    file_format: str = "parquet"
    bytes_per_batch: int | None = BYTES_PER_BATCH

    def read(self, schema: StructType) -> DataFrame:
        """Stream unprocessed files, oldest first. A file is never split across micro-batches."""
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        if self.bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        return reader.load(
            self.folder,
            self.file_format,
            schema,
            **LANDING_FORMAT_OPTIONS[self.file_format]
        )

    def drain(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, BatchId], None]
    ) -> None:
        """Call ``process_batch`` on each micro-batch until all available files are processed."""
        stream_id_future: Future[str] = Future()

        def dispatch_batch(batch_df: DataFrame, batch_no: int) -> None:
            process_batch(batch_df, BatchId(stream_id_future.result(), batch_no))

        writer = stream_df.writeStream.foreachBatch(dispatch_batch).trigger(
            availableNow=True
        )
        query = writer.option("checkpointLocation", self.checkpoint).start()
        stream_id_future.set_result(str(query.id))
        query.awaitTermination()
