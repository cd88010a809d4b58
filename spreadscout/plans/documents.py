"""Jobs that write one JSON document per turnover list item, in the layout the load jobs expect.

These jobs need no stage marker because they resume by skipping items whose file already exists.
Both write to `target`, which defaults to the run's landing area, and return the written documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadscout.operators.watchlists import TURNOVER_LIST_NAME, get_watchlist_items
from spreadscout.plans.runs import Run
from spreadscout.session import materialize
from spreadscout.sources import exports, layouts
from spreadscout.sources.landing import Landing

MISSING_ORDER_BOOKS = "books_not_landed"


def land_history(run: Run, target: Landing | None = None) -> DataFrame:
    """Write each watchlist item's stored history as a flat-layout history file."""
    target = target or run.landing
    path = layouts.flat_history_path()
    items = _find_items_without_file(run, target.files(layouts.HISTORY), path)
    documents = materialize(
        exports.build_history_documents(run.warehouse.history.read(), items)
    )
    target.write(documents.withColumn("file_path", path))
    return documents


def land_order_books(run: Run, target: Landing | None = None) -> DataFrame:
    """Merge each watchlist item's buy and sell files into one book, using the run ID as pull name.

    Items with a missing or unreadable side are recorded in the `MISSING_ORDER_BOOKS` table instead.
    """
    target = target or run.landing
    path = layouts.order_book_path(pull=run.run_id)
    items = _find_items_without_file(run, target.files(layouts.ORDERS), path)
    results = materialize(
        exports.build_order_book_documents(run.landing.files(layouts.SIDES), items)
    )
    status_cols = ["buy_status", "sell_status"]
    failed = results.filter(F.col("body").isNull()).select("type_id", *status_cols)
    run.warehouse.table(MISSING_ORDER_BOOKS).replace(failed)
    documents = results.filter(F.col("body").isNotNull()).drop(*status_cols)
    target.write(documents.withColumn("file_path", path))
    return documents


def _find_items_without_file(
    run: Run, existing_files: DataFrame, path: Column
) -> DataFrame:
    expected_files = get_watchlist_items(
        run.warehouse.watchlist.read(), TURNOVER_LIST_NAME
    ).withColumn("file_path", path)
    return expected_files.join(existing_files, "file_path", "left_anti").select(
        "type_id"
    )
