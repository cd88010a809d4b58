"""Stages that export, load and update item watchlists."""

from pyspark.sql import functions as F

from spreadscout.operators import watchlists
from spreadscout.operators.liquidity import by_turnover
from spreadscout.plans.runs import Run, stage
from spreadscout.sources import downloads, layouts, lists

ACTIVE_ITEMS = "active_items"
LIST_REPLACEMENTS = "list_replacements"
SUPPLIED_LISTS = "supplied_lists"
TURNOVER_LIST = "turnover_watchlist"
WATCHLIST_CHANGES = "watchlist_changes"


@stage
def export_turnover_list(run: Run) -> None:
    """Export the items that meet the weekly turnover threshold as CSV, highest turnover first."""
    warehouse = run.warehouse
    items_df = watchlists.turnover_watchlist(
        warehouse.history.read(), warehouse.catalog.read(), run.settings
    )
    export_df = items_df.select(
        "type_id", "volume_isk", F.col("type_name").alias("typeName")
    )
    warehouse.export(TURNOVER_LIST).replace(
        export_df.orderBy(*by_turnover()), run.commit
    )


@stage
def export_active_items(run: Run) -> None:
    """Export the active items (those with a large history file) as CSV, sorted by ascending ID."""
    items_df = downloads.active_items(
        run.landing.files(layouts.HISTORY), run.settings.region_id
    )
    # orderBy samples its input, so shuffle first to avoid reading every file twice.
    sorted_df = items_df.hint("rebalance").orderBy("type_id")
    run.warehouse.export(ACTIVE_ITEMS).replace(sorted_df, run.commit)


@stage
def load_supplied_lists(run: Run) -> None:
    """Load the supplied turnover, active and ID-only lists into one table."""
    records_df = lists.parse_csv_records(
        run.landing.files(layouts.ITEM_LISTS), layouts.ITEM_LISTS
    )
    run.warehouse.quarantine(layouts.ITEM_LISTS.name).append(
        lists.get_invalid_records(records_df), run.commit
    )
    run.warehouse.table(SUPPLIED_LISTS).replace(lists.to_list_entries(records_df))


@stage
def find_watchlist_changes(run: Run) -> None:
    """Record which items are added to, retained on or removed from the turnover watchlist."""
    warehouse = run.warehouse
    changes_df = watchlists.watchlist_changes(
        warehouse.history.read(), warehouse.watchlist.read(), run.settings
    )
    warehouse.table(WATCHLIST_CHANGES).replace(changes_df)


@stage
def update_watchlist(run: Run) -> None:
    """Compute and apply the changes to the turnover watchlist."""
    find_watchlist_changes(run)
    table = run.warehouse.watchlist
    changes_df = run.warehouse.table(WATCHLIST_CHANGES).read()
    table.replace(watchlists.apply_changes(table.read(), changes_df))


@stage
def find_list_replacements(run: Run) -> None:
    """Diff the supplied lists and active items against the watchlist and record the changes."""
    load_supplied_lists(run)
    export_active_items(run)
    warehouse = run.warehouse
    is_turnover = F.col("kind") == watchlists.TURNOVER_LIST_NAME
    list_name = F.when(is_turnover, watchlists.TURNOVER_LIST_NAME).otherwise(
        watchlists.ACTIVE_LIST_NAME
    )
    supplied_df = (
        warehouse.table(SUPPLIED_LISTS).read().withColumn("list_name", list_name)
    )
    # Each active item comes from exactly one history file, so a placeholder path is sufficient.
    active_df = warehouse.export(ACTIVE_ITEMS).read()
    entries_df = supplied_df.select("list_name", "type_id", "file_path").union(
        active_df.select(
            F.lit(watchlists.ACTIVE_LIST_NAME), "type_id", F.lit(layouts.HISTORY.folder)
        )
    )
    changes_df = watchlists.list_replacements(entries_df, warehouse.watchlist.read())
    warehouse.table(LIST_REPLACEMENTS).replace(changes_df)


@stage
def apply_watchlists(run: Run) -> None:
    """Apply the supplied lists and active items to the watchlist table."""
    find_list_replacements(run)
    changes_df = run.warehouse.table(LIST_REPLACEMENTS).read()
    watchlist_df = changes_df.filter(F.col("outcome") != "dropped")
    run.warehouse.watchlist.replace(
        watchlist_df.select("type_id", "list_name"), run.commit
    )
