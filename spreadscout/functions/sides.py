"""Order book expressions for filtering by side and location and ranking by price."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_region_bid() -> Column:
    """Match buy orders whose range covers the whole region."""
    return F.col("buy") & F.col("order_range").eqNullSafe("region")


def is_ask_at(station_id: int) -> Column:
    """Match sell orders located at the station."""
    return ~F.col("buy") & (F.col("location_id") == station_id)


def is_bid_at(station_id: int) -> Column:
    """Match buy orders that compete at the station: local bids and region-wide bids."""
    return (F.col("buy") & (F.col("location_id") == station_id)) | is_region_bid()


def is_fillable() -> Column:
    """Match orders with a positive price and positive remaining volume."""
    return (F.col("price") > 0) & (F.col("volume") > 0)


def best_price_sort_key(price_col: str = "price") -> Column:
    """Return an ascending sort key that puts the best price first: highest bid or lowest ask."""
    return F.when(F.col("buy"), -F.col(price_col)).otherwise(F.col(price_col))


def best_price(price_col: str = "price") -> Column:
    """Aggregate to the highest bid or lowest ask. Rows must be grouped by `buy`."""
    return F.when(F.col("buy"), F.max(price_col)).otherwise(F.min(price_col))
