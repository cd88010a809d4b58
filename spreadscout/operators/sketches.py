"""Approximate statistics over the full snapshot log, using fixed-size mergeable sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadscout.operators.books import with_capture_date

# Hot keys have one sketch per input split, so merge in two stages with this first-stage fan-in.
_SKETCHES_PER_MERGE = 1000


def price_quantiles(orders: DataFrame, sketch_size: int = 1400) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per item and side.

    Results are observed prices read from KLL sketches and are exact for up to `sketch_size` prices.
    Beyond that, the rank error at the default size is within 0.2 percent with 99 percent confidence.
    """
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    merged_sketch = F.kll_merge_agg_double("prices", sketch_size)
    quantiles = F.kll_sketch_get_quantile_double(
        merged_sketch, F.lit(list(probabilities.values()))
    )
    return (
        orders.filter(F.col("price").isNotNull())
        .withColumn("branch", _merge_bucket())
        .groupBy("type_id", "buy", "branch")
        .agg(
            F.count("*").alias("n_prices"),
            F.kll_sketch_agg_double("price", sketch_size).alias("prices"),
        )
        .groupBy("type_id", "buy")
        .agg(
            F.sum("n_prices").alias("n_prices"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def approx_distinct_orders(orders: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate daily distinct orders and items, and trailing 7-day distinct orders, per station.

    The weekly count comes from the union of the daily HyperLogLog sketches, so the log is scanned
    once. The standard error is 1.04 / sqrt(2 ** precision_bits), or 0.8 percent by default.
    """
    station_window = Window.partitionBy("location_id").orderBy(
        F.unix_date("capture_date")
    )
    week_window = station_window.rangeBetween(-6, 0)
    return (
        with_capture_date(orders)
        .withColumn("branch", _merge_bucket())
        .groupBy("location_id", "capture_date", "branch")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("order_id", precision_bits).alias("orders"),
            F.hll_sketch_agg("type_id", precision_bits).alias("items"),
        )
        .groupBy("location_id", "capture_date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(F.hll_union_agg(name).alias(name) for name in ("orders", "items")),
        )
        .select(
            "location_id",
            "capture_date",
            "n_rows",
            F.hll_sketch_estimate("orders").alias("orders_day"),
            F.hll_sketch_estimate("items").alias("items_day"),
            F.hll_sketch_estimate(F.hll_union_agg("orders").over(week_window)).alias(
                "orders_week"
            ),
        )
    )


def heavy_hitter_books(orders: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the (item, station) pairs that account for at least `min_share` of the log's rows.

    Counts are exact. They are combined map-side and distributed across all reducers, so no task
    has to merge a summary from every input split. The total row count is read from file footers.
    """
    return (
        orders.groupBy("type_id", "location_id")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("total_rows", orders.agg(F.count("*")).scalar())
        .filter(F.col("n_rows") >= min_share * F.col("total_rows"))
    )


def _merge_bucket() -> Column:
    """Return the first-stage merge bucket for the current input split."""
    return F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
