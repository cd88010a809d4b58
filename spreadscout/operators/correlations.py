"""Find items with correlated price returns.

Items are compared only with the few most traded items (the leaders), so the cost is linear rather
than quadratic in the number of items.
"""

from collections.abc import Callable, Iterable, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscout.operators.catalog import for_top_items
from spreadscout.operators.history import latest_priced_days
from spreadscout.operators.liquidity import most_traded
from spreadscout.operators.prices import log_return
from spreadscout.session import materialize

# A variance below this fraction of the mean square is rounding error: the returns are constant.
_NOISE = 1e-12
_ITEMS_PER_MATRIX = 1024


def return_correlations(
    history: DataFrame,
    today: date,
    n_leaders: int = 100,
    leader_days: int = 30,
    min_days: int = 20,
    min_correlation: float = 0.7,
) -> DataFrame:
    """Return item-leader pairs whose daily returns are strongly correlated on overlapping dates.

    The leaders' returns, `n_leaders` values per calendar date, are broadcast as a matrix. Each task
    multiplies its items' returns by that matrix, which avoids creating a row per pair and date.
    """
    leaders = most_traded(history, today, leader_days, n_leaders).dropna(
        subset="volume_isk"
    )
    leader_returns = _daily_returns(for_top_items(history, leaders, n_leaders))
    return (
        _daily_returns(history)
        .groupBy("type_id")
        .agg(F.collect_list(F.struct("day", "value")).alias("returns"))
        .mapInArrow(
            _build_correlator(leader_returns, min_days, min_correlation),
            "type_id long, leader_id long, n_days long, correlation double",
        )
    )


def correlation_groups(pairs: DataFrame) -> DataFrame:
    """Find the connected components of `return_correlations`, labeled by their smallest item ID.

    Every edge ends at a leader, so an item affects connectivity only by linking its leaders. This
    reduces the problem to a graph of leaders, whose size is bounded regardless of data volume.
    """
    item_leaders = materialize(
        pairs.select(
            F.explode(F.array("type_id", "leader_id")).alias("type_id"), "leader_id"
        )
        .groupBy("type_id")
        .agg(
            F.min("leader_id").alias("anchor"),
            F.collect_set("leader_id").alias("leaders"),
        )
    )
    # Safe to collect: at most one row per pair of leaders.
    leader_edges = (
        item_leaders.select("anchor", F.explode("leaders")).distinct().collect()
    )
    components = _connected_components(leader_edges)
    component_labels = pairs.sparkSession.createDataFrame(
        pa.table(
            {
                "anchor": pa.array(components.keys(), pa.int64()),
                "component": pa.array(components.values(), pa.int64()),
            }
        )
    )
    # Both broadcast tables hold at most one row per leader.
    members = item_leaders.join(F.broadcast(component_labels), "anchor")
    groups = members.groupBy("component").agg(
        F.min("type_id").alias("group_id"), F.count("*").alias("group_size")
    )
    grouped_items = members.join(F.broadcast(groups), "component")
    return grouped_items.select("type_id", "group_id", "group_size")


def _daily_returns(history: DataFrame) -> DataFrame:
    return (
        latest_priced_days(history)
        .select(
            "type_id",
            F.unix_date("trade_date").alias("day"),
            log_return().alias("value"),
        )
        .filter(F.col("value").isNotNull())
    )


def _to_matrices(leader_returns: DataFrame) -> tuple[np.ndarray, ...]:
    """Collect the leader IDs, dates, date-by-leader return matrix and its observation mask."""
    table = leader_returns.toArrow()
    leader_ids, col_idx = np.unique(table["type_id"].to_numpy(), return_inverse=True)
    dates, row_idx = np.unique(table["day"].to_numpy(), return_inverse=True)
    values, mask = np.zeros((2, len(dates), len(leader_ids)))
    values[row_idx, col_idx], mask[row_idx, col_idx] = table["value"].to_numpy(), 1
    return leader_ids, dates, values, mask


def _build_correlator(
    leader_returns: DataFrame, min_days: int, min_correlation: float
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that maps items' `returns` to correlated item-leader pairs."""
    leader_broadcast = leader_returns.sparkSession.sparkContext.broadcast(
        _to_matrices(leader_returns)
    )

    # Nested functions are pickled by value, so executors do not need to import this package.
    def correlate_batch(items: pa.RecordBatch) -> pa.RecordBatch:
        leader_ids, dates, y, mask_y = leader_broadcast.value
        item_ids = items["type_id"].to_numpy()
        parent_idx = items["returns"].value_parent_indices().to_numpy()
        days, values = (
            field.to_numpy() for field in items["returns"].flatten().flatten()
        )
        is_leader_date = np.isin(days, dates)
        cell_idx = parent_idx[is_leader_date], np.searchsorted(
            dates, days[is_leader_date]
        )
        x, mask_x = np.zeros((2, len(item_ids), len(dates)))
        x[cell_idx], mask_x[cell_idx] = values[is_leader_date], 1

        # Each matrix product gives one sum in Pearson's formula, per pair over overlapping dates.
        n = mask_x @ mask_y
        sum_x, sum_y = x @ mask_y, mask_x @ y
        n_sum_sq_x = n * (x**2 @ mask_y)
        n_sum_sq_y = n * (mask_x @ y**2)
        scaled_var_x = n_sum_sq_x - sum_x**2
        scaled_var_y = n_sum_sq_y - sum_y**2
        with np.errstate(divide="ignore", invalid="ignore"):
            correlation = (n * (x @ y) - sum_x * sum_y) / np.sqrt(
                scaled_var_x * scaled_var_y
            )
        has_variance = (scaled_var_x > _NOISE * n_sum_sq_x) & (
            scaled_var_y > _NOISE * n_sum_sq_y
        )
        is_correlated = (
            has_variance & (n >= min_days) & (correlation >= min_correlation)
        )
        item_idx, leader_idx = np.nonzero(
            is_correlated & (item_ids[:, None] != leader_ids)
        )
        return pa.record_batch(
            {
                "type_id": item_ids[item_idx],
                "leader_id": leader_ids[leader_idx],
                "n_days": n[item_idx, leader_idx].astype(np.int64),
                "correlation": np.minimum(correlation[item_idx, leader_idx], 1),
            }
        )

    def correlate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ITEMS_PER_MATRIX):
                yield correlate_batch(batch.slice(start, _ITEMS_PER_MATRIX))

    return correlate_partition


def _connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node of a small graph to the smallest node in its connected component."""
    component_by_node: dict[int, frozenset[int]] = {}
    for edge in edges:
        merged = frozenset(edge).union(
            *(component_by_node.get(node, ()) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
