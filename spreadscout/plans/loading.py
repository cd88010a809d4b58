"""Jobs that load history, order books and wallet pulls from the landing area into core tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from spreadscout import schemas
from spreadscout.functions.pricing import turnover, volume_split
from spreadscout.operators import ledger, regions
from spreadscout.operators.history import DAY_KEY, DAY_VALUE_COLUMNS, with_turnover
from spreadscout.operators.skew import lookup_join
from spreadscout.plans.runs import Run, run_stages_in_parallel, stage
from spreadscout.sources import feeds, layouts, side_books
from spreadscout.sources.documents import EXTRA_FIELDS_COLUMN

ALL_HISTORY = "all_history"
REGIONAL_GAPS = "regional_price_gaps"
REJECTED_FILES = "rejected_files"
SIDE_BOOKS = "side_books"
STAGED_TRANSACTIONS = "transactions"


class RejectedFilesError(Exception):
    """Raised when strict validation finds invalid files."""


@stage
def load_market_data(run: Run) -> None:
    """Overwrite the history table and append order books and new trades."""
    run_stages_in_parallel(run, load_history, load_orders_and_trades)


@stage
def load_orders_and_trades(run: Run) -> None:
    """Append order books and new trades without modifying the history table."""
    run_stages_in_parallel(run, load_orders, load_transactions)


@stage
def load_history(run: Run) -> None:
    """Overwrite the history table from the flat-layout history files."""
    with run.sound_files(feeds.HISTORY.only(layouts.FLAT_HISTORY)) as files:
        run.warehouse.history.replace(
            sort_by_date(with_turnover(feeds.to_history_rows(files)))
        )


@stage
def load_orders(run: Run, extra_fields: Mapping[str, DataType] | None = None) -> None:
    """Append all landed order books to the snapshot log.

    Fields outside the schema are preserved as JSON. Any `extra_fields` also become typed columns.
    """
    extra_fields = extra_fields or {}
    with run.files_to_append(
        feeds.ORDERS.with_fields(extra_fields).with_extras()
    ) as files:
        run.warehouse.orders.append(
            feeds.to_order_rows(files, *extra_fields, EXTRA_FIELDS_COLUMN), run.commit
        )


@stage
def load_side_books(run: Run) -> None:
    """Overwrite the table of current order books, built from each item's buy and sell files."""
    item_names = run.warehouse.catalog.read().select(*schemas.CATALOG.names)
    with run.sound_files(feeds.SIDES) as files:
        named_books = lookup_join(
            side_books.whole_books(files), item_names, ["type_id"], "left"
        )
        run.warehouse.table(SIDE_BOOKS).replace(
            named_books.select(*side_books.BOOK_COLUMNS)
        )


@stage
def stage_transactions(run: Run, extra_attributes: Sequence[str] = ("note",)) -> None:
    """Export the trades from all wallet pulls as typed CSV.

    Undeclared attributes are preserved as JSON. Any `extra_attributes` also become string columns.
    """
    extra_fields = {name.lower(): schemas.STRING for name in extra_attributes}
    with run.sound_files(feeds.WALLET.with_fields(extra_fields).with_extras()) as files:
        trades = feeds.to_trade_rows(files, *extra_fields, EXTRA_FIELDS_COLUMN)
        run.warehouse.export(STAGED_TRANSACTIONS).replace(trades, run.commit)


@stage
def load_transactions(run: Run) -> None:
    """Append staged trades above the ledger's high-water mark, recording it and the source file."""
    stage_transactions(run)
    staged_trades = run.warehouse.export(STAGED_TRANSACTIONS).read()
    new_trades = ledger.filter_above_high_water_mark(
        staged_trades, run.warehouse.ledger.read()
    )
    run.warehouse.ledger.append(
        new_trades.select(
            *schemas.LEDGER.names, "file_path", "high_water", EXTRA_FIELDS_COLUMN
        ),
        run.commit,
    )


@stage
def sync_ledger(run: Run) -> None:
    """Append wallet trades that are missing from the ledger, including late-arriving ones."""
    with run.files_to_append(feeds.WALLET.with_extras()) as files:
        new_trades = ledger.find_new_trades(
            feeds.to_trade_rows(files, EXTRA_FIELDS_COLUMN), run.warehouse.ledger.read()
        )
        run.warehouse.ledger.append(
            new_trades.select(*schemas.LEDGER.names, EXTRA_FIELDS_COLUMN), run.commit
        )


@stage
def load_all_history(run: Run) -> None:
    """Load history files from both layouts and all regions into a single table."""
    is_flat_file = layouts.FLAT_HISTORY.matches()
    region = layouts.history_region(run.settings.region_id)
    with run.sound_files(feeds.HISTORY) as files:
        tagged_files = files.withColumns(
            {
                "layout": F.when(is_flat_file, "flat").otherwise("region"),
                "region_id": region,
            }
        )
        is_flat = F.col("layout") == "flat"
        history = feeds.to_history_rows(tagged_files, "layout", "region_id").select(
            "layout",
            "region_id",
            *DAY_KEY,
            *DAY_VALUE_COLUMNS,
            turnover().alias("volume_isk"),
            F.when(is_flat, F.col("recorded")).alias("recorded"),
            *(
                F.when(~is_flat, units).alias(name)
                for name, units in volume_split().items()
            ),
        )
        run.warehouse.table(ALL_HISTORY).replace(sort_by_date(history))


@stage
def publish_regional_gaps(run: Run) -> None:
    """Overwrite the table of cross-region price gaps per item, using all history files."""
    settings = run.settings
    with run.sound_files(feeds.HISTORY) as files:
        tagged_files = files.withColumn(
            "region_id", layouts.history_region(settings.region_id)
        )
        history = feeds.to_history_rows(
            tagged_files, "region_id", "modified_at", "file_path", "position"
        )
        gaps = regions.price_gaps(
            history, settings.today, settings.gap_days, settings.fees
        )
        run.warehouse.table(REGIONAL_GAPS).replace(gaps)


def validate_files(run: Run, strict: bool = False) -> None:
    """Record invalid JSON and XML files in one quarantine table. If `strict`, raise on any."""
    find_rejected_files(run)
    quarantine = run.warehouse.quarantine(REJECTED_FILES)
    if strict and (rejected_count := quarantine.read().count()):
        raise RejectedFilesError(
            f"{rejected_count} files were rejected; see {quarantine.path}"
        )


@stage
def find_rejected_files(run: Run) -> None:
    """Overwrite the quarantine table with the invalid files from all feeds."""
    rejected_dfs = [
        feeds.get_invalid_files(
            feeds.check_files(
                feeds.ensure_parallelism(run.landing.files(feed.layout)), feed
            ),
            feed,
        )
        for feed in (feeds.HISTORY, feeds.ORDERS, feeds.SIDES, feeds.WALLET)
    ]
    quarantine = run.warehouse.quarantine(REJECTED_FILES)
    quarantine.replace(reduce(DataFrame.union, rejected_dfs).hint("rebalance"))


def sort_by_date(history: DataFrame) -> DataFrame:
    """Sort each partition by date so Parquet readers can skip data outside a query's date range."""
    return history.sortWithinPartitions("trade_date")
