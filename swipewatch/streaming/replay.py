"""Replay of recorded rows through a streaming job, in their original batches."""

import time
from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import Column, DataFrame

from swipewatch.functions import utc
from swipewatch.sources.files import HadoopFileSystem
from swipewatch.sources.scratch import new_scratch_path
from swipewatch.streaming.runtime import StreamJob


class ReplayStream:
    """A file stream that is fed one batch at a time.

    A single distributed write partitions the rows by the integer ``batch_col`` (by default the UTC
    day of arrival). Publishing a batch only renames its directory, and the staged data is deleted
    once the replay finishes.
    """

    def __init__(self, rows: DataFrame, batch_col: Column | None = None):
        spark = rows.sparkSession
        self._folder = new_scratch_path(spark, "replay")
        self._files = HadoopFileSystem(spark, self._folder)
        batch_number = (
            utc.slot("received_at", utc.DAY) if batch_col is None else batch_col
        )
        batched_df = rows.withColumn("delivery", batch_number)
        batched_df.write.partitionBy("delivery").parquet(f"{self._folder}/waiting")
        self.source = f"{self._folder}/released/*"
        self.stream = spark.readStream.schema(rows.schema).parquet(self.source)

    def releases(self) -> Iterator[int]:
        """Publish the pending batches in order, yielding each batch number."""
        pending_dir = f"{self._folder}/waiting"
        partitions = self._files.find(pending_dir, "delivery=*")
        for number in sorted(
            int(name.removeprefix("delivery=")) for name in partitions
        ):
            self._files.move(
                f"{pending_dir}/delivery={number}", f"{self._folder}/released/{number}"
            )
            yield number

    def play(self, job: StreamJob) -> None:
        """Run the job once per batch, so each batch is processed in full and on its own.

        State from earlier batches is restored only from the job's checkpoint.
        """
        for _ in self.releases():
            job.drain()
        self._files.remove_own(self._folder)

    def play_live(
        self, job: StreamJob, trigger_interval: timedelta, delay: timedelta
    ) -> None:
        """Publish batches ``delay`` apart while the job runs on its own ``trigger_interval``."""
        with job.running(trigger_interval) as queries:
            for _ in self.releases():
                time.sleep(delay.total_seconds())
            for query in queries:
                query.processAllAvailable()
        self._files.remove_own(self._folder)
