"""Queries that run load jobs against a scratch warehouse and return the results."""

from dataclasses import replace
from datetime import datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadscout import schemas
from spreadscout.plans import documents, loading, publishing, scoring, upkeep
from spreadscout.queries.trials import create_scratch_run
from spreadscout.session import new_scratch_path
from spreadscout.settings import DEFAULTS, Settings
from spreadscout.sources.documents import EXTRA_FIELDS_COLUMN
from spreadscout.sources.landing import Landing
from spreadscout.sources.warehouse import Warehouse


def load_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load history, order books and wallet files, and summarize the warehouse per item."""
    run = create_scratch_run(spark, data_dir)
    loading.load_market_data(run)
    return _summarize_warehouse(run.warehouse)


def load_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the history table with the flat-layout history files and return it."""
    run = create_scratch_run(spark, data_dir)
    loading.load_history(run)
    return run.warehouse.history.read()


def load_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed order books, including the escrow field, into an empty snapshot log."""
    run = create_scratch_run(spark, data_dir, empty=True)
    loading.load_orders(run, extra_fields={"escrow": schemas.DOUBLE})
    return run.warehouse.orders.read().drop(EXTRA_FIELDS_COLUMN)


def load_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders and trades, and return the new records' fields that are not in the schema."""
    run = create_scratch_run(spark, data_dir)
    orders = run.warehouse.orders
    ledger = run.warehouse.ledger
    orders_version = orders.version()
    ledger_version = ledger.version()
    loading.load_orders_and_trades(run)
    new_orders = orders.read(since=orders_version).select(
        F.lit("orders"), "order_id", "type_id", "recorded", EXTRA_FIELDS_COLUMN
    )
    new_trades = ledger.read(since=ledger_version).select(
        F.lit("transactions"),
        "transactionid",
        "typeid",
        "transactiondatetime",
        EXTRA_FIELDS_COLUMN,
    )
    record_cols = ["table_name", "record_id", "type_id", "record_time"]
    fields = F.explode_outer(F.from_json(EXTRA_FIELDS_COLUMN, "map<string, string>"))
    appended_df = new_orders.union(new_trades).toDF(*record_cols, EXTRA_FIELDS_COLUMN)
    return appended_df.select(*record_cols, fields.alias("field_name", "field_value"))


def load_side_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order books, with item names, for items whose buy and sell files are both valid."""
    run = create_scratch_run(spark, data_dir)
    loading.load_side_books(run)
    return run.warehouse.table(loading.SIDE_BOOKS).read()


def enriched_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the home region's history, enriched with turnover and the high/low volume split."""
    run = create_scratch_run(spark, data_dir, settings)
    scoring.store_enriched_history(run)
    return run.warehouse.table(scoring.ENRICHED_HISTORY).read()


def union_history_layouts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union all history files, tagging each row with its layout and region."""
    run = create_scratch_run(spark, data_dir, settings)
    loading.load_all_history(run)
    return run.warehouse.table(loading.ALL_HISTORY).read()


def regional_price_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the arbitrage profit from buying each item in one region and selling in another."""
    run = create_scratch_run(spark, data_dir, settings)
    loading.publish_regional_gaps(run)
    return run.warehouse.table(loading.REGIONAL_GAPS).read()


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed JSON and XML files that fail validation, with the rejection reason."""
    run = create_scratch_run(spark, data_dir)
    loading.validate_files(run)
    return run.warehouse.quarantine(loading.REJECTED_FILES).read().drop("body")


def upsert_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the landed history files and return the table with each row's merge outcome."""
    run = create_scratch_run(spark, data_dir, settings)
    upkeep.merge_history(run)
    return run.warehouse.table(upkeep.HISTORY_REPORT).read().drop("volume_isk")


def upsert_item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the supplied catalog files and return the catalog with each item's merge outcome."""
    run = create_scratch_run(spark, data_dir)
    upkeep.merge_catalog(run)
    return run.warehouse.table(upkeep.CATALOG_REPORT).read()


def refresh_current_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current order books, replacing any that have a newer file, even an empty one."""
    run = create_scratch_run(spark, data_dir)
    upkeep.refresh_books(run)
    return run.warehouse.table(upkeep.CURRENT_BOOKS).read()


def compact_order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order log and landed books, and return compaction stats per item and date."""
    run = create_scratch_run(spark, data_dir)
    upkeep.compact_orders(run)
    return run.warehouse.table(upkeep.COMPACTION_REPORT).read()


def land_history_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and return a history document for each turnover watchlist item."""
    target = Landing(spark, new_scratch_path(spark))
    return documents.land_history(create_scratch_run(spark, data_dir), target)


def land_order_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and return an order book document, buy orders first, per turnover watchlist item."""
    target = Landing(spark, new_scratch_path(spark))
    return documents.land_order_books(create_scratch_run(spark, data_dir), target)


def publish_exports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish CSV exports as of three days ago and now, and summarize each edition per item."""
    run = create_scratch_run(spark, data_dir, settings)
    export_dir = new_scratch_path(spark)
    cutoff = datetime.combine(settings.today - timedelta(days=3), time.min)
    publishing.publish_exports(
        replace(run, run_id="earlier"), export_dir, before=cutoff
    )
    publishing.publish_exports(run, export_dir)
    editions = []
    for name, export in publishing.get_published_exports(spark, export_dir).items():
        superseded = export.superseded()
        editions += [
            _edition(name, version, False, export.read(version))
            for version in superseded
        ]
        editions.append(_edition(name, len(superseded) + 1, True, export.read()))
    return (
        reduce(DataFrame.union, editions)
        .groupBy("export_name", "edition", "type_id", "is_current")
        .agg(
            F.count("*").alias("n_rows"),
            F.zeroifnull(F.sum("units")).alias("units"),
            F.zeroifnull(F.sum(F.col("price") * F.col("units"))).alias("value_isk"),
            F.zeroifnull(F.sum(F.octet_length("name"))).alias("name_bytes"),
        )
    )


def _edition(
    export_name: str, version: int, is_current: bool, rows: DataFrame
) -> DataFrame:
    """Project one export edition onto the schema shared by all three exports."""
    columns = {
        "history": ["type_id", "volume", "avg_price", F.lit("")],
        "orders": ["type_id", "volume", "price", "type_name"],
        "transactions": ["typeid", "quantity", "price", "clientname"],
    }
    tagged_df = rows.select(
        *map(F.lit, (export_name, version, is_current)), *columns[export_name]
    )
    metadata_cols = ["export_name", "edition", "is_current"]
    return tagged_df.toDF(*metadata_cols, "type_id", "units", "price", "name")


def _summarize_warehouse(warehouse: Warehouse) -> DataFrame:
    """Aggregate row count, units, value and latest timestamp per table and item."""
    history = warehouse.history.read().select(
        "type_id", "volume", "avg_price", "recorded"
    )
    orders = warehouse.orders.read().select("type_id", "volume", "price", "recorded")
    ledger = warehouse.ledger.read().select(
        "typeid", "quantity", "price", "transactiondatetime"
    )
    tables = [
        df.toDF("type_id", "units", "price", "time").withColumn(
            "table_name", F.lit(name)
        )
        for name, df in {
            "history": history,
            "orders": orders,
            "transactions": ledger,
        }.items()
    ]
    return (
        reduce(DataFrame.union, tables)
        .groupBy("table_name", "type_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("units").alias("units"),
            F.sum(F.col("price") * F.col("units")).alias("value_isk"),
            F.max("time").alias("newest"),
        )
    )
