"""The station job: compute trading features for every item at the home station.

Each stage builds the default feature set unless a custom one is provided.
"""

from pyspark.sql import DataFrame

from spreadscout.operators.books import latest_books
from spreadscout.operators.catalog import with_names
from spreadscout.operators.features import FeatureSet, Market, station_features
from spreadscout.operators.skew import lookup_join
from spreadscout.operators.watchlists import TURNOVER_LIST_NAME, get_watchlist_items
from spreadscout.plans.loading import load_market_data
from spreadscout.plans.runs import Run, stage
from spreadscout.settings import Settings

STATION_FEATURES = "station_features"
CURRENT_FEATURES = "station_features_latest"
WATCHLIST_FEATURES = "watchlist_features"

# Dropped from features built on the full order log, where they may come from different snapshots.
_BEST_QUOTE_COLUMNS = ("best_ask", "best_bid")


@stage
def station_job(run: Run, features: FeatureSet | None = None) -> None:
    """Load the landed files, then publish the station features."""
    load_market_data(run)
    _publish_from_full_log(run, features)


@stage
def publish_station_features(run: Run, features: FeatureSet | None = None) -> None:
    """Overwrite the station features table using every snapshot in the order log."""
    _publish_from_full_log(run, features)


@stage
def publish_current_features(run: Run, features: FeatureSet | None = None) -> None:
    """Overwrite the latest features table, including best quotes, using the current order books."""
    books_df = latest_books(run.warehouse.orders.read_partitioned())
    features_df = _build_features(
        books_df, run.warehouse.history.read(), run.settings, features
    )
    run.warehouse.table(CURRENT_FEATURES).replace(features_df)


@stage
def publish_watched_features(run: Run, features: FeatureSet | None = None) -> None:
    """Overwrite the table of names and features for the items on the turnover watchlist."""
    warehouse = run.warehouse
    watchlist_df = get_watchlist_items(warehouse.watchlist.read(), TURNOVER_LIST_NAME)
    orders_df, history_df = (
        lookup_join(table.read(), watchlist_df, ["type_id"], "left_semi")
        for table in (warehouse.orders, warehouse.history)
    )
    features_df = _build_features(orders_df, history_df, run.settings, features).drop(
        *_BEST_QUOTE_COLUMNS
    )
    items_df = with_names(watchlist_df, warehouse.catalog.read())
    warehouse.table(WATCHLIST_FEATURES).replace(
        items_df.join(features_df, "type_id", "left")
    )


def _publish_from_full_log(run: Run, features: FeatureSet | None) -> None:
    warehouse = run.warehouse
    features_df = _build_features(
        warehouse.orders.read(), warehouse.history.read(), run.settings, features
    )
    warehouse.table(STATION_FEATURES).replace(features_df.drop(*_BEST_QUOTE_COLUMNS))


def _build_features(
    orders_df: DataFrame,
    history_df: DataFrame,
    settings: Settings,
    features: FeatureSet | None,
) -> DataFrame:
    market = Market.at(orders_df, history_df, settings.station_id, settings.now)
    return (features or station_features(settings.now)).build(market)
