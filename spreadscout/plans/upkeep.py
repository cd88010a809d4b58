"""Table maintenance stages: merges, compaction and derived table rebuilds."""

from pyspark.sql import DataFrame

from spreadscout import schemas
from spreadscout.operators import books, catalog, history, lifecycles, liquidity
from spreadscout.plans.loading import sort_by_date
from spreadscout.plans.runs import Run, stage
from spreadscout.session import cached
from spreadscout.sources import feeds, layouts, lists
from spreadscout.sources.documents import EXTRA_FIELDS_COLUMN
from spreadscout.sources.tables import Table

CATALOG_REPORT = "catalog_merge_report"
COMPACTION_REPORT = "compaction_report"
CURRENT_BOOKS = "current_books"
DAILY_FEATURES = "daily_features"
HISTORY_REPORT = "history_merge_report"
ORDER_VERSIONS = "order_versions"


@stage
def merge_history(run: Run) -> None:
    """Merge the home region's history files into the history table, retaining every existing day.

    The merge report contains the merged rows and the `outcome` for each day.
    """
    table = run.warehouse.history
    feed = feeds.HISTORY.only(layouts.home_history_layout(run.settings.region_id))
    with run.sound_files(feed) as files_df:
        updates_df = feeds.to_history_rows(files_df, "file_path", "position")
        merged_df = history.merge_history(
            table.read().select(*schemas.HISTORY.names), updates_df
        )
        _write_report_and_table(
            run, sort_by_date(history.with_turnover(merged_df)), HISTORY_REPORT, table
        )


@stage
def merge_catalog(run: Run) -> None:
    """Merge item names from the supplied catalog files into the item catalog.

    The merge report contains the merged rows and the `outcome` for each item.
    """
    records_df = lists.parse_csv_records(
        run.landing.files(layouts.CATALOGS), layouts.CATALOGS
    )
    run.warehouse.quarantine(layouts.CATALOGS.name).append(
        lists.get_invalid_records(records_df), run.commit
    )
    table = run.warehouse.catalog
    merged_df = catalog.merge_catalog(
        table.read(), lists.get_latest_catalog_updates(records_df)
    )
    _write_report_and_table(run, merged_df, CATALOG_REPORT, table)


@stage
def refresh_books(run: Run) -> None:
    """Upsert newer snapshots into the current books table, bootstrapping it from the order log."""
    table = run.warehouse.table(CURRENT_BOOKS)
    existing_df = (table if table.exists() else run.warehouse.orders).read_partitioned()
    existing_df = existing_df.select(
        *schemas.ORDERS.names, *{"capture_date"}.intersection(existing_df.columns)
    )
    with run.sound_files(feeds.ORDERS) as files_df:
        latest_files_df = feeds.filter_files_by_path(
            files_df, feeds.get_latest_file_per_item(files_df)
        )
        snapshots_df = latest_files_df.withColumnRenamed("path_item", "type_id")
        table.replace(books.upsert_books(existing_df, snapshots_df))


@stage
def compact_orders(run: Run) -> None:
    """Merge landed snapshots into the order log, deduplicate, and partition by capture date."""
    order_log = run.warehouse.orders
    existing_df = run.warehouse.orders.read()
    with run.sound_files(feeds.ORDERS.with_extras()) as files_df:
        incoming_df = feeds.to_order_rows(files_df, EXTRA_FIELDS_COLUMN)
        combined_df = existing_df.unionByName(incoming_df, allowMissingColumns=True)
        draft = order_log.draft(books.compact(combined_df))
        # The draft includes each row's copy count, which avoids rescanning the old log.
        compacted_df = order_log.read_draft(draft)
        # Write the report once, before modifying the log, so that a restart cannot change it.
        report_df = books.compaction_report(compacted_df)
        run.warehouse.table(COMPACTION_REPORT).replace(report_df, run.commit)
        # Streaming readers see appends but not rewrites, so append the new rows first.
        order_log.append(books.find_new_rows(incoming_df, compacted_df), run.commit)
        order_log.publish(order_log.version(), draft.without(books.COPY_COUNT_COL))


@stage
def compact_ledger(run: Run) -> None:
    """Compact the ledger's small files, sorting by transaction ID so loads can skip old files."""
    ledger = run.warehouse.ledger
    ledger.replace(ledger.read().orderBy("transactionid"))


@stage
def publish_order_versions(run: Run) -> None:
    """Rebuild the table of validity intervals (SCD Type 2) for each order's price and volume."""
    versions_df = lifecycles.order_versions(run.warehouse.orders.read())
    run.warehouse.table(ORDER_VERSIONS).replace(versions_df)


@stage
def publish_daily_features(run: Run) -> None:
    """Rebuild the 7-day and 30-day rolling liquidity averages for every past trading day."""
    averages_df = liquidity.rolling_averages(run.warehouse.history.read())
    run.warehouse.table(DAILY_FEATURES).replace(averages_df)


def _write_report_and_table(
    run: Run, merged_df: DataFrame, report_name: str, table: Table
) -> None:
    """Write the merge report, then overwrite the target table.

    A retried merge yields the same rows but different outcomes, so the report is written first
    and only once.
    """
    with cached(merged_df) as cached_df:
        run.warehouse.table(report_name).replace(cached_df, run.commit)
        table.replace(cached_df.drop("outcome"), run.commit)
