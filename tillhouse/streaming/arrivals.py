"""Stream Parquet files from a landing directory and merge each micro-batch into a table."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.sources.tables import SCHEMAS


class MergeTarget(Protocol):
    """A table stored in ``folder`` whose merges are idempotent per batch ID."""

    folder: str

    def merge(self, batch_id: str, batch_df: DataFrame, /) -> None: ...

    def read(self) -> DataFrame: ...


@dataclass(frozen=True)
class Inbox:
    """A landing directory that completed files or subdirectories are moved into. Names starting with ``_`` are ignored.

    Without a trigger ``interval`` such as ``"1 minute"``, a query processes all available files and then stops.
    """

    spark: SparkSession
    folder: str
    schema: str = SCHEMAS["raw_transactions"]
    interval: str | None = None
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        # By default, Spark ignores files modified over a week before the newest one, even if they only just arrived.
        reader = reader.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)

    def start(self, writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
        """Start a streaming query with this source's trigger, resuming from the checkpoint if one exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )


def start_merge_stream(source: Inbox, target: MergeTarget) -> StreamingQuery:
    """Start a query that merges each micro-batch into ``target`` exactly once.

    On restart, Spark replays the unfinished batch with the same ID and files, and the target skips anything
    it has already committed. The checkpoint is stored in the target's directory because batch IDs are only
    meaningful relative to that checkpoint.
    """
    writer = source.read().writeStream.foreachBatch(
        lambda df, batch_id: target.merge(f"stream {batch_id}", df)
    )
    return source.start(writer, f"{target.folder}/_stream")
