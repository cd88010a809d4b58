"""Partition ordered rows into shards, minimizing the size of the largest shard.

Rows with the same group key are never split across shards. A binary search finds the smallest
capacity at which greedily filling the shards in order fits all groups, and that greedy packing
determines the cut points.

The search only needs the group boundaries near its cut points. It starts by assuming that a cut
can fall anywhere, samples groups from each interval that contains a tentative cut, and repeats
until every cut is on a group boundary. The full list of group sizes is never collected to the
driver.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadscout.llm.expressions import (
    digest,
    search_sorted_floor,
    null_to_empty,
    text_size,
    unpack_struct,
)
from spreadscout.llm.positions import with_positions
from spreadscout.llm.scratch import keep
from spreadscout.operators.running import running_sum, with_running
from spreadscout.session import materialize


def shard_documents(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """Add `shard` and `slot` columns to documents, balancing the shards by byte size.

    Identical texts go to the same shard, so a held-out shard shares no text with the others. Texts
    are ordered by digest, which scatters adjacent documents. Null text is treated as empty.
    """
    group_key = digest(null_to_empty("text"))
    return assign_shards(
        docs, n_shards, text_size("text"), group_key, order=F.col("doc_id")
    )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    group_key: Column,
    order: Column,
    probes: int = 8192,
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the row's consecutive zero-based index in its shard.

    Rows are sorted by `group_key`, then by `order`. Ties, such as duplicate rows, get consecutive
    slots. Null keys form a single group, and a `size` that is null or below 1 is treated as 1.
    Existing `shard` and `slot` columns are replaced and all others pass through. Empty input
    returns no rows.

    A group larger than the capacity gets its own shard, so one oversized group does not inflate
    every shard. With very few groups, the trailing shards are empty. `probes` is the number of
    groups sampled per search iteration and does not affect the size of the largest shard.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    packed = df.select(
        F.struct("*").alias("row"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        group_key.alias("group"),
        order.alias("order"),
    )
    indexed = with_positions(packed, ["group", "order"], keep)
    shard_starts = _find_shard_starts(_group_extents(indexed), n_shards, probes)
    sharded = indexed.withColumn(
        "shard", search_sorted_floor(shard_starts, F.col("position"))
    )
    slot = F.col("position") - F.get(_long_array(shard_starts), F.col("shard"))
    return unpack_struct(sharded, "row", shard=F.col("shard"), slot=slot)


def _group_extents(indexed: DataFrame) -> DataFrame:
    """Return each group's cumulative size range (`start`, `end`), `first_row` and `end_row`."""
    groups = indexed.groupBy("group").agg(
        F.sum("size").alias("size"),
        F.min("position").alias("first_row"),
        (F.max("position") + 1).alias("end_row"),
    )
    extents = with_running(
        groups.drop("group"), [], ["first_row"], end=running_sum("size")
    )
    start = F.col("end") - F.col("size")
    return materialize(
        extents.select(start.alias("start"), "end", "first_row", "end_row")
    )


def _find_shard_starts(groups: DataFrame, n_shards: int, probes: int) -> list[int]:
    """Return the position of the first row of each shard."""
    total_size = groups.agg(F.max("end")).first()[0]
    if total_size is None:
        return [0]
    row_by_offset, group_starts = {0: 0}, set()
    while True:
        boundaries = sorted({*row_by_offset, total_size})
        cuts = minimax_cuts(boundaries, group_starts, n_shards)
        unresolved = sorted(
            {bisect_right(boundaries, cut) for cut in cuts if cut not in row_by_offset}
        )
        if not unresolved:
            return [0, *(row_by_offset[cut] for cut in cuts)]
        intervals = [(boundaries[index - 1], boundaries[index]) for index in unresolved]
        for start, end, first_row, end_row in _probe_groups(
            groups, intervals, probes
        ).collect():
            row_by_offset |= {start: first_row, end: end_row}
            group_starts.add(start)


def minimax_cuts(
    boundaries: Sequence[int], group_starts: set[int], n_shards: int
) -> list[int]:
    """Return the cut points between 0 and `boundaries[-1]` at the smallest feasible capacity.

    An interval that begins at a boundary in `group_starts` is a single indivisible group. Any other
    interval may be cut anywhere.
    """
    total_size = boundaries[-1]

    def find_shard_end(start: int, capacity: int) -> int:
        limit = min(start + capacity, total_size)
        index = bisect_right(boundaries, limit) - 1
        if boundaries[index] not in group_starts:
            return limit
        return boundaries[index] if boundaries[index] > start else boundaries[index + 1]

    def pack_shards(capacity: int) -> list[int]:
        ends = [find_shard_end(0, capacity)]
        while ends[-1] < total_size and len(ends) < n_shards:
            ends.append(find_shard_end(ends[-1], capacity))
        return ends

    capacity = bisect_left(
        range(total_size), True, lo=1, key=lambda c: pack_shards(c)[-1] == total_size
    )
    return pack_shards(capacity)[:-1]


def _probe_groups(
    groups: DataFrame, intervals: Sequence[tuple[int, int]], probes: int
) -> DataFrame:
    """Sample groups at evenly spaced points: `probes` in total, but at least 16 per interval."""
    n_points = max(probes // len(intervals), 16)
    lows, highs = zip(*intervals, strict=True)
    low, high = (
        F.get(_long_array(bounds), F.col("stretch")) for bounds in (lows, highs)
    )
    spacing = F.ceil((high - low) / n_points)
    start, end = F.col("start"), F.col("end")
    covers_point = start % spacing + (end - start) >= spacing
    return (
        groups.withColumn("stretch", search_sorted_floor(lows, start))
        .filter((start >= low) & (end <= high) & covers_point)
        .drop("stretch")
    )


def _long_array(values: Sequence[int]) -> Column:
    return F.lit(list(values)).cast("array<long>")
