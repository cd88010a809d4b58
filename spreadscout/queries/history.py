"""Reports on daily prices and volumes."""

from pyspark.sql import DataFrame, SparkSession

from spreadscout.operators import correlations, liquidity, prices
from spreadscout.operators.history import quality_report
from spreadscout.plans import upkeep
from spreadscout.queries.trials import create_scratch_run
from spreadscout.settings import DEFAULTS, Settings
from spreadscout.sources.warehouse import Warehouse


def history_quality_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the gaps, duplicates and invalid values in each item's history."""
    history_df = Warehouse.existing(spark, data_dir).history.read()
    return quality_report(history_df, settings.today)


def multi_horizon_averages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each item's mean turnover, volume, volume split and price over several horizons."""
    history_df = Warehouse.existing(spark, data_dir).history.read()
    return liquidity.horizon_averages(history_df, settings.today, settings.horizons)


def item_liquidity_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all items by turnover over two windows, flagging those scored without an order book."""
    warehouse = Warehouse.existing(spark, data_dir)
    return liquidity.liquidity_ranking(
        warehouse.history.read(), warehouse.catalog.read(), settings
    )


def rolling_averages_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each item's 7-day and 30-day liquidity averages for every past trading day."""
    run = create_scratch_run(spark, data_dir)
    upkeep.publish_daily_features(run)
    return run.warehouse.table(upkeep.DAILY_FEATURES).read()


def daily_top_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most traded items for every past date, with each item's previous-day rank."""
    history_df = Warehouse.existing(spark, data_dir).history.read()
    return liquidity.daily_top_items(history_df, settings.score_days, settings.top_n)


def weekly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly price bars with volume-weighted prices."""
    return prices.weekly_bars(Warehouse.existing(spark, data_dir).history.read())


def filled_daily_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a daily price series for each item, with missing days forward-filled."""
    history_df = Warehouse.existing(spark, data_dir).history.read()
    return prices.forward_fill_prices(history_df, settings.today)


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's daily volatility and maximum drawdown."""
    return prices.volatility(Warehouse.existing(spark, data_dir).history.read())


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a price rose or fell sharply relative to its rolling median."""
    return prices.detect_spikes(Warehouse.existing(spark, data_dir).history.read())


def smoothed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of price per item and day."""
    return prices.smoothed_prices(Warehouse.existing(spark, data_dir).history.read())


def price_trends(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit each item's 30-day price trend and forecast the next day's price."""
    history_df = Warehouse.existing(spark, data_dir).history.read()
    return prices.fit_trends(history_df, settings.today)


def return_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each item, find the most traded items whose returns correlate with its own."""
    history_df = Warehouse.existing(spark, data_dir).history.read()
    return correlations.return_correlations(
        history_df, settings.today, settings.n_leaders
    )


def comoving_item_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group items whose returns are correlated, directly or transitively (connected components)."""
    return correlations.correlation_groups(
        return_correlations(spark, data_dir, settings)
    )
