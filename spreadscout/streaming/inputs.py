"""Streaming sources: new files in the landing area and rows appended to a table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spreadscout.sources import feeds, filesystem
from spreadscout.sources.intake import claim_new_files
from spreadscout.sources.landing import Landing
from spreadscout.sources.tables import Commit, Table
from spreadscout.sources.warehouse import Warehouse
from spreadscout.streaming import batches
from spreadscout.streaming.batches import Pace, get_checkpoint_dir

BatchHandler = Callable[[DataFrame, Commit], None]


def start_feed_stream(
    landing: Landing,
    feed: feeds.Feed,
    warehouse: Warehouse,
    handler: BatchHandler,
    trigger: Pace,
) -> StreamingQuery:
    """Call `handler` with each micro-batch of new valid files, and quarantine invalid files.

    Each file is processed once, whether it arrives standalone, packed with other files, or both.
    Files that Spark's file source misses are added to the next batch.
    """
    stream_name = feed.layout.name

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        landed_files = feeds.ensure_parallelism(batch).union(
            landing.overlooked(feed.layout)
        )
        new_files = claim_new_files(landed_files, warehouse, stream_name, commit)
        with feeds.screened(new_files, feed, warehouse, commit) as valid_files:
            handler(valid_files, commit)

    file_stream = landing.stream(feed.layout, trigger.files_per_batch)
    return batches.start_batches(
        file_stream, warehouse, stream_name, process_batch, trigger
    )


def read_table_stream(
    table: Table, warehouse: Warehouse, stream_name: str, trigger: Pace
) -> DataFrame:
    """Stream the snapshot of `table` as of the stream's first start, plus all later appends."""
    path = f"{get_checkpoint_dir(warehouse, stream_name)}.start"
    start_version = filesystem.read_or_create_text(
        warehouse.spark, path, str(table.version().number)
    )
    return table.stream(int(start_version), trigger.files_per_batch)
