"""Download planning based on the paths and sizes of landed files."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadscout.operators.skew import broadcast_if_small
from spreadscout.operators.watchlists import (
    ACTIVE_LIST_NAME,
    TURNOVER_LIST_NAME,
    get_watchlist_items,
)
from spreadscout.sources import layouts

# A history document of this size covers most of a year of trading days.
ACTIVE_FILE_BYTES = 40 * 1024


def active_items(
    history_files: DataFrame, region_id: int, min_bytes: int = ACTIVE_FILE_BYTES
) -> DataFrame:
    """Return the items whose history file is larger than `min_bytes`, regardless of content."""
    is_active = layouts.region_history(region_id).matches() & (
        F.col("n_bytes") > min_bytes
    )
    return history_files.filter(is_active).select(
        layouts.path_item().alias("type_id"), F.col("n_bytes").alias("file_size")
    )


def find_missing_files(
    watchlist: DataFrame,
    history_files: DataFrame,
    order_files: DataFrame,
    region_id: int,
) -> DataFrame:
    """Return each watchlist item and `feed` with no landed file. File contents are not read."""
    feeds = {
        "history": (TURNOVER_LIST_NAME, history_files, layouts.FLAT_HISTORY),
        "orders": (TURNOVER_LIST_NAME, order_files, layouts.ORDERS),
        "region_history": (
            ACTIVE_LIST_NAME,
            history_files,
            layouts.region_history(region_id),
        ),
    }
    expected, landed = [], []
    for name, (list_name, files, layout) in feeds.items():
        feed = F.lit(name).alias("feed")
        expected.append(
            watchlist.filter(F.col("list_name") == list_name).select("type_id", feed)
        )
        landed.append(files.filter(layout.matches()).select(layouts.path_item(), feed))
    expected_df, landed_df = (
        reduce(DataFrame.union, dfs).distinct() for dfs in (expected, landed)
    )
    return expected_df.subtract(landed_df)


def select_download_batch(
    watchlist: DataFrame, history_files: DataFrame, size: int
) -> DataFrame:
    """Return the first `size` active items by id, with their history path and a `landed` flag."""
    batch = (
        get_watchlist_items(watchlist, ACTIVE_LIST_NAME)
        .orderBy("type_id")
        .limit(size)
        .select(
            "type_id",
            F.row_number().over(Window.orderBy("type_id")).alias("list_position"),
            layouts.flat_history_path().alias("file_path"),
        )
    )
    landed_files = history_files.join(
        broadcast_if_small(batch, size), "file_path", "left_semi"
    )
    landed_flags = landed_files.select(
        "file_path", F.lit(True).alias("landed")
    ).distinct()
    return batch.join(
        broadcast_if_small(landed_flags, size), "file_path", "left"
    ).select(*batch.columns, F.col("landed").isNotNull().alias("landed"))
