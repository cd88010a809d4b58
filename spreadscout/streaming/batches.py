"""Exactly-once micro-batch writes from a stream to warehouse tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spreadscout.sources.tables import Commit
from spreadscout.sources.warehouse import Warehouse

_ADAPTIVE = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a stream's micro-batches.

    Attributes:
        every: The trigger interval, such as "5 minutes". If unset, the stream processes all
            available input and then stops.
        files_per_batch: The maximum number of files read from each source per micro-batch.
    """

    every: str | None = None
    files_per_batch: int | None = None


CATCH_UP = Pace()


def get_checkpoint_dir(warehouse: Warehouse, name: str) -> str:
    """Return the checkpoint location of the named stream."""
    return f"{warehouse.root}/_streams/{name}"


def start_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply: Callable[[DataFrame, Commit], None],
    pace: Pace,
) -> StreamingQuery:
    """Start a streaming query that calls `apply` on each micro-batch.

    On restart, Spark replays the unfinished batch. It gets the same commit id as before, so
    writes that were already committed are skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        own_session = batch_df.sparkSession
        # Otherwise a small cached batch is written as one tiny file per shuffle partition.
        own_session.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        # Batch ids reset with a new checkpoint, but the query id changes too, keeping commits unique.
        query_id = own_session.sparkContext.getLocalProperty("sql.streaming.queryId")
        with _inherit_aqe_conf(warehouse.spark, own_session):
            apply(batch_df, Commit(f"{name}/{query_id}", batch_id))

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", get_checkpoint_dir(warehouse, name))
        .trigger(**trigger)
        .start()
    )


@contextmanager
def _inherit_aqe_conf(
    parent: SparkSession, own_session: SparkSession
) -> Iterator[None]:
    """Temporarily apply the parent's adaptive query execution (AQE) setting to a stream's session.

    Spark disables AQE for stateful streams and then ignores `rebalance` hints, so every task
    writes a file to every table partition. The micro-batch itself is planned before this context
    is entered, so its state partitioning is unaffected.
    """
    original_value = own_session.conf.get(_ADAPTIVE)
    own_session.conf.set(_ADAPTIVE, parent.conf.get(_ADAPTIVE))
    try:
        yield
    finally:
        own_session.conf.set(_ADAPTIVE, original_value)
