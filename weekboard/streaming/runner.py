"""Run streaming queries in micro-batches with checkpointing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from weekboard import storage
from weekboard.scratch import temporary_stages
from weekboard.session import SHUFFLE_PARTITIONS_KEY, get_state_partition_count
from weekboard.sources.tables import stream_table


@contextmanager
def _override_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily set shuffle partitions to ``get_state_partition_count``, unless already configured.

    This sets the number of state store partitions. A query copies the session config when it starts,
    so the override can be reverted immediately afterwards.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, str(get_state_partition_count(spark)))
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_PARTITIONS_KEY)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, batch size and retention settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        poll_seconds: Trigger interval. By default, the query processes the available files and stops.
        keep_versions: Number of its own latest table versions that a running query retains; 0 keeps all.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None
    keep_versions: int = 10

    def read(self, spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(spark, input_dir, table_name, self.files_per_batch)

    def read_snapshots_once(
        self, spark: SparkSession, input_dir: str, *columns: Column | str
    ) -> DataFrame:
        """Stream snapshots deduplicated by ``snapshot_id``, which must be among the selected ``columns``."""
        return (
            self.read(spark, input_dir, "sheet_snapshots")
            .select(*columns)
            .dropDuplicates(["snapshot_id"])
        )

    def run(
        self,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, str], None],
        output: str,
        name: str,
        mode: str = "append",
    ) -> None:
        """Call ``batch_handler`` with each micro-batch and its label, checkpointing under ``output``.

        After a restart, the last batch may be replayed with the same rows and the same label.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with temporary_stages(batch.sparkSession):
                batch_handler(batch, f"{name}-{batch_id:09d}")

        interval_trigger = {"processingTime": f"{self.poll_seconds} seconds"}
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", storage.join(output, "_progress", name))
            .trigger(
                **(interval_trigger if self.poll_seconds else {"availableNow": True})
            )
        )
        with _override_state_partitions(stream.sparkSession):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


DEFAULT_TRIGGER_CONFIG = TriggerConfig()
