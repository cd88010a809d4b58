"""Building and updating item watchlists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscout.functions.pricing import turnover
from spreadscout.functions.times import in_last_days
from spreadscout.operators.catalog import with_names
from spreadscout.settings import Settings

TURNOVER_LIST_NAME = "turnover"
ACTIVE_LIST_NAME = "active"

_AGG_FUNCTIONS = {"sum": F.sum, "mean": F.avg}


def get_watchlist_items(watchlist: DataFrame, list_name: str) -> DataFrame:
    """Return the distinct item IDs on the given list."""
    return (
        watchlist.filter(F.col("list_name") == list_name).select("type_id").distinct()
    )


def compute_weekly_turnover(history: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate each item's turnover from a week ago through today as `volume_isk`."""
    if settings.turnover_statistic not in _AGG_FUNCTIONS:
        raise ValueError(f"turnover_statistic must be one of {list(_AGG_FUNCTIONS)}")
    agg_func = _AGG_FUNCTIONS[settings.turnover_statistic]
    recent_history = history.filter(in_last_days(settings.today, 7))
    return recent_history.groupBy("type_id").agg(
        agg_func(turnover()).alias("volume_isk")
    )


def turnover_watchlist(
    history: DataFrame, catalog: DataFrame, settings: Settings
) -> DataFrame:
    """Return the items whose weekly turnover meets the threshold, with their catalog names."""
    weekly_turnover = compute_weekly_turnover(history, settings)
    return with_names(
        weekly_turnover.filter(F.col("volume_isk") >= settings.min_turnover), catalog
    )


def watchlist_changes(
    history: DataFrame, watchlist: DataFrame, settings: Settings
) -> DataFrame:
    """Classify items as `added` to, `kept` on or `dropped` from the turnover list."""
    existing = get_watchlist_items(watchlist, TURNOVER_LIST_NAME).withColumn(
        "listed", F.lit(True)
    )
    meets_threshold = F.col("volume_isk") >= settings.min_turnover
    outcome = (
        F.when(meets_threshold & F.col("listed"), "kept")
        .when(meets_threshold, "added")
        .when(F.col("listed"), "dropped")
    )
    return (
        compute_weekly_turnover(history, settings)
        .join(existing, "type_id", "full")
        .select("type_id", "volume_isk", outcome.alias("outcome"))
        .filter(F.col("outcome").isNotNull())
    )


def apply_changes(watchlist: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of `watchlist_changes` to the turnover list. Other lists are unchanged."""
    other_lists = watchlist.filter(F.col("list_name") != TURNOVER_LIST_NAME).select(
        "type_id", "list_name"
    )
    turnover_list = changes.filter(F.col("outcome") != "dropped").select(
        "type_id", F.lit(TURNOVER_LIST_NAME)
    )
    return other_lists.union(turnover_list)


def list_replacements(entries: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Diff replacement `entries` (`list_name`, `type_id`, `file_path`) against the watchlist.

    Each item's `outcome` is `added`, `kept` or `dropped`, and `n_files` is the number of files
    that list it. Lists with no replacement entries are unchanged.
    """
    existing = watchlist.select("list_name", "type_id", F.lit(True).alias("listed"))
    items = (
        entries.unionByName(existing, allowMissingColumns=True)
        .groupBy("list_name", "type_id")
        .agg(
            F.count_distinct("file_path").alias("n_files"),
            F.max("listed").alias("listed"),
        )
    )
    # Input files can supply at most two lists, so the collected set stays small.
    replaced_lists = entries.agg(F.collect_set("list_name")).scalar()
    is_dropped = (F.col("n_files") == 0) & F.array_contains(
        replaced_lists, F.col("list_name")
    )
    outcome = (
        F.when(F.isnull("listed"), "added")
        .when(is_dropped, "dropped")
        .otherwise("kept")
    )
    return items.select("list_name", "type_id", outcome.alias("outcome"), "n_files")
