"""An exactly-once `foreachBatch` sink that applies micro-batches to published tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from reelmart.session import default_settings
from reelmart.sources import files
from reelmart.sources.publishing import DraftVersion, OutputFolder, Version
from reelmart.sources.scratch import short_lived_scratch

ApplyBatch = Callable[[DataFrame, DraftVersion], None]

# State grows with the number of keys, so keep it on disk in RocksDB unless the session overrides it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Readers have this many micro-batches to finish with a version before its files may be deleted.
KEPT_VERSIONS = 10

_BEFORE_FIRST_BATCH = -1


class PublishingSink:
    """Publishes one version per micro-batch, labelled with the batch id.

    Spark replays a batch if the query stops after we publish but before Spark commits. The label
    identifies batches that were already applied, which makes the replay idempotent.
    """

    def __init__(self, folder: OutputFolder, apply_batch: ApplyBatch):
        self.folder = folder
        self.version = folder.current()
        self._apply_batch = apply_batch

    def seed(self, tables: Mapping[str, DataFrame]) -> None:
        """Publish the initial tables before the first batch. Does nothing on a restart.

        Each file is sorted by the table's first column, so lookups on it skip most Parquet pages.
        """
        if not self.version.number:
            sorted_tables = {
                name: df.sortWithinPartitions(df.columns[0])
                for name, df in tables.items()
            }
            self.version = self.folder.publish(
                sorted_tables, batch_id=_BEFORE_FIRST_BATCH
            )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self._last_batch:
            # Spark requires every batch to be fully consumed so that upstream state is committed.
            batch_df.write.format("noop").mode("append").save()
            return
        draft = self.folder.draft(extending=self.version)
        with short_lived_scratch(self.folder.spark):
            self._apply_batch(batch_df, draft)
        self.version = draft.publish(batch_id=batch_id)
        self.folder.retire(keep=KEPT_VERSIONS)

    def run(
        self, stream_df: DataFrame, interval: str | None, output_mode: str = "append"
    ) -> Version:
        """Process all available data, or run until stopped if a trigger `interval` is given."""
        checkpoint_path = f"{self.folder.path}/_checkpoint"
        if self._last_batch >= 0 and not files.exists(
            self.folder.spark, checkpoint_path
        ):
            raise RuntimeError(
                f"{checkpoint_path} is gone, so the stream cannot tell what is new"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream_df.writeStream.foreachBatch(self)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
        )
        with default_settings(stream_df.sparkSession, STATE_SETTINGS):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.version

    @property
    def _last_batch(self) -> int:
        return self.version.labels.get("batch_id", _BEFORE_FIRST_BATCH)
