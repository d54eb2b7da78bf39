"""Write a stream to stored tables with ``foreachBatch``, one commit per micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rxlists.sources.store import Store, open_store


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a file stream.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        interval: Processing-time trigger interval, such as ``"5 minutes"``. By default the stream
            processes the available files and stops, which suits scheduled runs.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def run_micro_batches(
    name: str,
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, Store], None],
    out_dir: str,
    config: Pace,
    output_mode: str = "append",
) -> Store:
    """Run ``batch_handler`` on each micro-batch until the stream ends, then return store ``name``.

    A run with the same ``name`` and ``out_dir`` resumes from the last checkpoint. Spark then
    replays any interrupted batch, so ``batch_handler`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_handler(batch_df, open_store(batch_df.sparkSession, out_dir, name))

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{out_dir}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return open_store(stream.sparkSession, out_dir, name)
