"""Skew-tolerant running sums, minimums, maximums and ranks.

A window function sorts each group in a single task, which fails when one item holds a third of a
table or when the group is the whole table. This module instead range-partitions the rows into
evenly sized blocks and computes a prefix scan of each block independently. A group that spans
blocks receives a carry: its aggregate over the preceding blocks. Only the first group in a block
can start in an earlier one, so there is at most one carry per block, regardless of input size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spreadscout.session import materialize, create_empty_df

BLOCK_COL = "_block"
_GLOBAL_KEY_COL = "_whole_table"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate from the start of a group to the current row."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow

    def before(self) -> Self:
        """Return a copy whose window frame excludes the current row."""
        return replace(self, last_row=-1)


def running_sum(value: Column | str) -> RunningAggregate:
    """Return a running sum that starts at 0."""
    return RunningAggregate(
        value, F.sum, lambda carry, local: F.zeroifnull(carry) + F.zeroifnull(local)
    )


def running_count() -> RunningAggregate:
    """Return a running count, i.e. the 1-based row number within the group."""
    return running_sum(F.lit(1))


def running_max(value: Column | str) -> RunningAggregate:
    """Return a running maximum, which is null until the first non-null value."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Return a running minimum, which is null until the first non-null value."""
    return RunningAggregate(value, F.min, F.least)


@dataclass(frozen=True)
class OrderedBlocks:
    """Rows range-partitioned by `keys` and `order`, with the block ID in `BLOCK_COL`.

    Once `scanned` is true, each block has its own partition and further scans need no shuffle.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[Column | str, ...]
    n_blocks: int
    scanned: bool = False

    @classmethod
    def split(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> Self:
        """Range-partition `rows` into blocks. Ties in `order` share a block and can cause skew."""
        ranged = rows.repartitionByRange(*keys, *order).withColumn(
            BLOCK_COL, F.spark_partition_id()
        )
        # Range boundaries are sampled, so materialize to keep blocks stable across evaluations.
        materialized = materialize(ranged)
        last_row = materialized.select(BLOCK_COL).tail(1)
        return cls(
            materialized,
            tuple(keys),
            tuple(order),
            last_row[0][0] + 1 if last_row else 1,
        )

    @property
    def earlier_blocks(self) -> WindowSpec:
        """The window over a group's preceding blocks, given one summary row per group and block."""
        group_window = Window.partitionBy(*self.keys).orderBy(BLOCK_COL)
        return group_window.rowsBetween(Window.unboundedPreceding, -1)

    def with_carry(
        self, summaries: DataFrame, carry_cols: dict[str, Column]
    ) -> DataFrame:
        """Add `carry_cols`, computed over the `earlier_blocks` window of `summaries`, to the rows.

        The added columns are null for rows in a group's first block.
        """
        join_key = F.struct(BLOCK_COL, *self.keys).alias("_place")
        carries = (
            summaries.select(
                join_key,
                F.count("*").over(self.earlier_blocks).alias("_earlier"),
                *(column.alias(name) for name, column in carry_cols.items()),
            )
            .filter(F.col("_earlier") > 0)
            .drop("_earlier")
        )
        if self.n_blocks == 1:
            carries = create_empty_df(self.rows.sparkSession, carries.schema)
        keyed_rows = self.rows.select("*", join_key)
        return keyed_rows.join(F.broadcast(carries), "_place", "left").drop("_place")

    def with_running(self, **columns: RunningAggregate) -> Self:
        """Add running aggregates. Chained calls can reference columns added by earlier calls."""
        block_totals = self.rows.groupBy(BLOCK_COL, *self.keys).agg(
            *(
                agg.aggregate(agg.value).alias(f"_total_{name}")
                for name, agg in columns.items()
            )
        )
        carry_cols = {
            f"_carry_{name}": agg.aggregate(f"_total_{name}").over(self.earlier_blocks)
            for name, agg in columns.items()
        }
        block_window = Window.partitionBy(*self.keys, BLOCK_COL).orderBy(*self.order)
        results = {}
        for name, agg in columns.items():
            frame = block_window.rowsBetween(Window.unboundedPreceding, agg.last_row)
            local_value = agg.aggregate(agg.value).over(frame)
            results[name] = agg.combine(F.col(f"_carry_{name}"), local_value)
        rows = self.with_carry(block_totals, carry_cols)
        if not self.scanned:
            # Use one task per block. The window's hash partitioning could put several in one task.
            rows = rows.repartitionById(self.n_blocks, BLOCK_COL)
        return replace(
            self, rows=rows.withColumns(results).drop(*carry_cols), scanned=True
        )


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates grouped by `keys`, or over the whole table if `keys` is empty."""
    if not keys:
        rows = rows.withColumn(_GLOBAL_KEY_COL, F.lit(True))
        keys = [_GLOBAL_KEY_COL]
    blocks = OrderedBlocks.split(rows, keys, order).with_running(**columns)
    return blocks.rows.drop(BLOCK_COL, _GLOBAL_KEY_COL)


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    event_time: str,
    state_time: str,
) -> DataFrame:
    """Join each event to the latest state with the same key at or before the event time.

    `states` must have one row per key and timestamp. Events with no matching state get nulls.
    """
    value_cols = [name for name in states.columns if name not in (*keys, state_time)]
    timeline = events.select(
        "*", F.col(event_time).alias("_time"), F.xxhash64(*events.columns).alias("_tie")
    ).unionByName(
        states.select(
            *keys,
            F.col(state_time).alias("_time"),
            F.struct(state_time, *value_cols).alias("_state"),
        ),
        allowMissingColumns=True,
    )
    # States sort before events with the same timestamp. The hash lets tied events span blocks.
    order = ["_time", F.asc_nulls_first("_tie")]
    forward_filled = with_running(timeline, keys, order, _latest=running_max("_state"))
    return forward_filled.filter(F.col("_tie").isNotNull()).select(
        *events.columns, "_latest.*"
    )
