"""Publish warehouse tables as CSV exports for downstream tools."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadscout.functions.times import timestamp_ntz_literal
from spreadscout.operators.books import latest_books
from spreadscout.plans.runs import Run, stage
from spreadscout.sources.csv_exports import CsvExport


def get_published_exports(spark: SparkSession, folder: str) -> dict[str, CsvExport]:
    """Return the exports that `publish_exports` writes to `folder`, keyed by name."""
    names = ("history", "orders", "transactions")
    return {name: CsvExport(spark, f"{folder}/{name}") for name in names}


@stage
def publish_exports(
    run: Run, folder: str | None = None, before: datetime | None = None
) -> None:
    """Export the history, current order books and ledger as CSV at fixed paths.

    Each export is written to `<folder>/<name>/current`, where `folder` defaults to `published` in
    the warehouse. If `before` is set, only rows recorded or traded before that time are included.
    """
    warehouse = run.warehouse

    def apply_cutoff(df: DataFrame, time_col: str) -> DataFrame:
        return (
            df.filter(F.col(time_col) < timestamp_ntz_literal(before)) if before else df
        )

    dfs_by_name = {
        "history": apply_cutoff(warehouse.history.read(), "recorded"),
        "orders": latest_books(
            apply_cutoff(warehouse.orders.read_partitioned(), "recorded")
        ),
        "transactions": apply_cutoff(warehouse.ledger.read(), "transactiondatetime"),
    }
    exports = get_published_exports(
        warehouse.spark, folder or f"{warehouse.root}/published"
    )
    for name, export in exports.items():
        export.replace(dfs_by_name[name], run.commit)
