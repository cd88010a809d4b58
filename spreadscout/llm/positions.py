"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadscout.llm.scratch import Store

# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def with_positions(df: DataFrame, order_by: Sequence[str], store: Store) -> DataFrame:
    """Add `position`, a consecutive zero-based row number in ascending `order_by` order.

    Tied rows get consecutive positions and may span several partitions. The rows are shuffled once
    and materialized. Only one offset per partition is broadcast.
    """
    order_by = [*order_by, "_origin"]
    sorted_df = store(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_id", F.monotonically_increasing_id())
        .drop("_origin")
    ).withColumn("_partition", F.shiftright("_id", _ROW_BITS))
    preceding_window = Window.orderBy("_partition").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = F.zeroifnull(F.sum("count").over(preceding_window)) - F.shiftleft(
        "_partition", _ROW_BITS
    )
    partition_offsets = (
        sorted_df.groupBy("_partition")
        .count()
        .select("_partition", offset.alias("_shift"))
    )
    return (
        sorted_df.join(F.broadcast(partition_offsets), "_partition")
        .withColumn("position", F.col("_id") + F.col("_shift"))
        .drop("_partition", "_id", "_shift")
    )
