"""Queries for watchlists and their pending downloads."""

from pyspark.sql import DataFrame, SparkSession

from spreadscout.plans import watchlists
from spreadscout.queries.trials import create_scratch_run
from spreadscout.settings import DEFAULTS, Settings
from spreadscout.sources import layouts
from spreadscout.sources.downloads import select_download_batch, find_missing_files
from spreadscout.sources.landing import Landing
from spreadscout.sources.warehouse import Warehouse


def turnover_watchlist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the items whose weekly turnover meets the threshold, with their names."""
    run = create_scratch_run(spark, data_dir, settings)
    watchlists.export_turnover_list(run)
    exported_df = run.warehouse.export(watchlists.TURNOVER_LIST).read()
    return exported_df.withColumnRenamed("typeName", "type_name")


def active_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return actively traded items, using history file size as a proxy for activity."""
    run = create_scratch_run(spark, data_dir, settings)
    watchlists.export_active_items(run)
    return run.warehouse.export(watchlists.ACTIVE_ITEMS).read()


def read_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the supplied watchlists, in all three CSV formats, into one typed DataFrame."""
    run = create_scratch_run(spark, data_dir)
    watchlists.load_supplied_lists(run)
    return run.warehouse.table(watchlists.SUPPLIED_LISTS).read()


def watchlist_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the turnover watchlist and return the items added, kept and dropped."""
    run = create_scratch_run(spark, data_dir, settings)
    watchlists.update_watchlist(run)
    return run.warehouse.table(watchlists.WATCHLIST_CHANGES).read()


def apply_watchlists(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the supplied lists and active items, and return the items added, kept and dropped."""
    run = create_scratch_run(spark, data_dir, settings)
    watchlists.apply_watchlists(run)
    return run.warehouse.table(watchlists.LIST_REPLACEMENTS).read()


def items_not_landed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the files missing for watchlist items, so an interrupted download can resume."""
    landing = Landing(spark, data_dir)
    watchlist = Warehouse.existing(spark, data_dir).watchlist.read()
    return find_missing_files(
        watchlist,
        landing.files(layouts.HISTORY),
        landing.files(layouts.ORDERS),
        settings.region_id,
    )


def history_download_batch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first `top_n` active items for history download, flagging those already landed."""
    watchlist = Warehouse.existing(spark, data_dir).watchlist.read()
    files = Landing(spark, data_dir).files(layouts.HISTORY)
    return select_download_batch(watchlist, files, settings.top_n)
