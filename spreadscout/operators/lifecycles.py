"""Track individual orders across snapshots.

An order has at most one observation per snapshot, so a window partition over one order's
observations or one item's snapshots is bounded by the number of captures.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spreadscout.functions.aggregates import sum_if
from spreadscout.operators.quotes import SNAPSHOT_KEY, latest_snapshot_times
from spreadscout.operators.skew import lookup_join

ORDER_KEY = ("type_id", "order_id")


def order_timeline_window() -> WindowSpec:
    """Return a window over each order's observations, oldest first."""
    return Window.partitionBy(*ORDER_KEY).orderBy("recorded")


def item_timeline_window() -> WindowSpec:
    """Return a window over each item's snapshots, oldest first."""
    return Window.partitionBy("type_id").orderBy("recorded")


def order_observations(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per order and snapshot with its minimum price and volume, and `extra_aggs`."""
    return (
        orders.filter(F.col("order_id").isNotNull())
        .groupBy(*ORDER_KEY, "recorded")
        .agg(
            F.min("price").alias("price"), F.min("volume").alias("volume"), *extra_aggs
        )
    )


def order_lifecycles(orders: DataFrame) -> DataFrame:
    """Summarize each order's lifetime, number of price changes and filled units."""
    lifecycles = (
        _with_previous_observation(orders)
        .groupBy(*ORDER_KEY)
        .agg(
            F.min("recorded").alias("first_seen"),
            F.max("recorded").alias("last_seen"),
            F.count("*").alias("n_sightings"),
            F.min_by("price", "recorded").alias("first_price"),
            F.max_by("price", "recorded").alias("last_price"),
            _count_reprices().alias("n_reprices"),
            _sum_units_filled().alias("units_filled"),
        )
    )
    return (
        lookup_join(
            lifecycles, latest_snapshot_times(orders), ["type_id"], sized_by="n_rows"
        )
        .withColumn("still_open", F.col("last_seen") == F.col("recorded"))
        .drop("recorded")
    )


def order_versions(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period of unchanged price and remaining volume.

    An order's last version ends at the first snapshot after its final observation, or has a null
    `valid_to` if there is none.
    """
    is_new_version = (
        F.col("previous_recorded").isNull()
        | ~F.col("price").eqNullSafe(F.col("previous_price"))
        | ~F.col("volume").eqNullSafe(F.col("previous_volume"))
    )
    unbounded_window = order_timeline_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    versions = (
        _with_previous_observation(orders)
        .withColumn("last_seen", F.max("recorded").over(unbounded_window))
        .filter(is_new_version)
        .withColumns(
            {
                "version_no": F.row_number().over(order_timeline_window()),
                "changed_at": F.lead("recorded").over(order_timeline_window()),
            }
        )
    )
    next_snapshots = (
        orders.groupBy(*SNAPSHOT_KEY)
        .count()
        .withColumn("gone_at", F.lead("recorded").over(item_timeline_window()))
        .withColumnRenamed("recorded", "last_seen")
    )
    return lookup_join(
        versions, next_snapshots, ["type_id", "last_seen"], sized_by="count"
    ).select(
        *ORDER_KEY,
        "version_no",
        "price",
        "volume",
        F.col("recorded").alias("valid_from"),
        F.coalesce("changed_at", "gone_at").alias("valid_to"),
    )


def snapshot_changes(orders: DataFrame) -> DataFrame:
    """Count the new, removed and repriced orders and filled units between consecutive snapshots."""
    transitions = (
        _with_previous_observation(orders)
        .groupBy(*SNAPSHOT_KEY, F.col("previous_recorded").alias("came_from"))
        .agg(
            F.count("*").alias("n_stayed"),
            _count_reprices().alias("n_repriced"),
            _sum_units_filled().alias("units_filled"),
        )
    )
    # Only orders with the latest previous observation can come from the preceding snapshot.
    metric_cols = ("n_stayed", "n_repriced", "units_filled")
    snapshot_stats = transitions.groupBy(*SNAPSHOT_KEY).agg(
        F.sum("n_stayed").alias("n_orders"),
        F.max("came_from").alias("came_from"),
        *(F.max_by(name, "came_from").alias(name) for name in metric_cols),
    )
    n_orders = F.zeroifnull("n_orders")
    n_retained = F.col("n_stayed")
    is_consecutive = F.col("came_from") == F.col("previous_recorded")
    return (
        _distinct_snapshots(orders)
        .join(snapshot_stats, list(SNAPSHOT_KEY), "left")
        .withColumns(
            {
                "previous_recorded": F.lag("recorded").over(item_timeline_window()),
                "n_before": F.lag(n_orders).over(item_timeline_window()),
            }
        )
        .filter(F.col("previous_recorded").isNotNull())
        .withColumns(
            {
                name: F.when(is_consecutive, F.col(name)).otherwise(0)
                for name in metric_cols
            }
        )
        .select(
            *SNAPSHOT_KEY,
            "previous_recorded",
            (n_orders - n_retained).alias("n_new"),
            (F.col("n_before") - n_retained).alias("n_gone"),
            *metric_cols,
        )
    )


def _distinct_snapshots(orders: DataFrame) -> DataFrame:
    return orders.select(*SNAPSHOT_KEY).distinct()


def _with_previous_observation(orders: DataFrame) -> DataFrame:
    """Return order observations with the previous observation's timestamp, price and volume."""
    return order_observations(orders).withColumns(
        {
            f"previous_{name}": F.lag(name).over(order_timeline_window())
            for name in ("recorded", "price", "volume")
        }
    )


def _count_reprices() -> Column:
    return F.count_if(F.col("price") != F.col("previous_price"))


def _sum_units_filled() -> Column:
    volume_decrease = F.col("previous_volume") - F.col("volume")
    return sum_if(volume_decrease > 0, volume_decrease)
