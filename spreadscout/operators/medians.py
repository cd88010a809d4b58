"""Distributed exact median for groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadscout.operators.running import OrderedBlocks, running_sum
from spreadscout.operators.skew import lookup_join


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the `median` of `value_col` per group, or null if all of its values are null.

    Spark's built-in `median` holds all distinct values of a group in one task's memory. This
    locates the median using cumulative counts instead.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count(value_col).alias("n"))
    blocks = OrderedBlocks.split(counts, keys, [value_col])
    totals = blocks.rows.groupBy(*keys).agg(F.sum("n").alias("total"))
    ranked = lookup_join(
        blocks.with_running(through=running_sum("n")).rows, totals, keys
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("through") >= rank, F.col(value_col)))

    half_count = F.col("total") / 2
    median = (value_at_rank(half_count) + value_at_rank(half_count + 0.5)) / 2
    return ranked.groupBy(*keys).agg(median.alias("median"))
