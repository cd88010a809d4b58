"""Command-line interface for running batch jobs, streams and queries, and inspecting tables."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spreadscout.plans import (
    documents,
    learning,
    loading,
    publishing,
    scoring,
    station,
    upkeep,
    watchlists,
)
from spreadscout.plans.runs import Run
from spreadscout.queries import QUERIES
from spreadscout.session import build_session
from spreadscout.settings import DEFAULTS, Fees, Settings
from spreadscout.sources.landing import Landing
from spreadscout.sources.warehouse import Warehouse
from spreadscout.streaming import files, orders, trades
from spreadscout.streaming.batches import Pace, get_checkpoint_dir

JOBS = {
    job.__name__: job
    for job in (
        station.station_job,
        station.publish_station_features,
        station.publish_current_features,
        station.publish_watched_features,
        scoring.scoring_job,
        scoring.export_enriched_history,
        scoring.store_enriched_history,
        scoring.export_top_books,
        scoring.store_top_books,
        scoring.publish_opportunities,
        loading.load_market_data,
        loading.load_orders_and_trades,
        loading.load_history,
        loading.load_orders,
        loading.load_side_books,
        loading.stage_transactions,
        loading.load_transactions,
        loading.sync_ledger,
        loading.load_all_history,
        loading.publish_regional_gaps,
        loading.validate_files,
        publishing.publish_exports,
        upkeep.merge_history,
        upkeep.merge_catalog,
        upkeep.refresh_books,
        upkeep.compact_orders,
        upkeep.compact_ledger,
        upkeep.publish_order_versions,
        upkeep.publish_daily_features,
        watchlists.export_turnover_list,
        watchlists.export_active_items,
        watchlists.load_supplied_lists,
        watchlists.update_watchlist,
        watchlists.apply_watchlists,
        documents.land_history,
        documents.land_order_books,
        learning.forecast_volume,
        learning.predict_fills,
        learning.segment_items,
        learning.score_manipulation,
    )
}

# Stream name -> (job, source table). Streams with no source table read from the landing zone.
STREAMS = {
    "order_files": (files.follow_order_files, None),
    "wallet_files": (files.follow_wallet_files, None),
    "history_files": (files.follow_history_files, None),
    "hub_margins": (orders.follow_hub_margins, "market_orders"),
    "undercuts": (orders.follow_undercuts, "market_orders"),
    "hourly_bars": (trades.follow_hourly_bars, "wallet_ledger"),
    "sessions": (trades.follow_sessions, "wallet_ledger"),
}

LIVE_TABLES = {
    table.__name__: table
    for table in (
        files.live_volume_features,
        orders.live_hub_margins,
        orders.live_station_totals,
        orders.home_quotes,
        orders.undercut_alerts,
        trades.hourly_bars,
        trades.trading_sessions,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv`) and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spreadscout").setLevel(logging.INFO)
    arguments.command(build_session(), arguments)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job, options = JOBS[arguments.name], {}
    landing = Landing.existing(spark, arguments.landing)
    run = Run.resumed(
        arguments.run_id,
        landing,
        Warehouse(spark, arguments.warehouse),
        _default_settings(),
    )
    settings = _apply_setting_overrides(arguments, run.settings)
    if arguments.export_to:
        options["folder"] = arguments.export_to
    if arguments.strict:
        options["strict"] = True
    if arguments.features:
        options["features"] = pkgutil.resolve_name(arguments.features)(settings)
    if arguments.extra_fields:
        extra_schema = StructType.fromDDL(arguments.extra_fields)
        options["extra_fields"] = {field.name: field.dataType for field in extra_schema}
    if arguments.extra_attributes:
        options["extra_attributes"] = arguments.extra_attributes
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{arguments.name} has no option for {', '.join(sorted(unknown))}"
        )
    job(replace(run, settings=settings), **options)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    start_stream, table = STREAMS[arguments.name]
    if not table and not arguments.landing:
        raise SystemExit(f"{arguments.name} needs --landing")
    warehouse = Warehouse(spark, arguments.warehouse)
    source = (
        warehouse.table(table) if table else Landing.existing(spark, arguments.landing)
    )
    stored = warehouse.stored_settings(get_checkpoint_dir(warehouse, arguments.name))
    start_stream = _bind_settings(
        start_stream, _apply_setting_overrides(arguments, stored or _default_settings())
    )
    trigger = Pace(arguments.every, arguments.files_per_batch)
    start_stream(source, warehouse, pace=trigger).awaitTermination()


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = _bind_settings(
        QUERIES[arguments.name],
        _apply_setting_overrides(arguments, _default_settings()),
    )
    _write_or_show(query(spark, arguments.data), arguments)


def _show(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse.existing(spark, arguments.warehouse)
    name = arguments.name
    if name in LIVE_TABLES:
        table = LIVE_TABLES[name](warehouse)
    elif name.startswith("exports/"):
        table = warehouse.export(name.removeprefix("exports/"))
    else:
        table = warehouse.table(name)
    _write_or_show(table.read(), arguments)


def _write_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.rows, truncate=80)


def _default_settings() -> Settings:
    return Settings(now=datetime.now(UTC).replace(tzinfo=None))


def _apply_setting_overrides(arguments: argparse.Namespace, base: Settings) -> Settings:
    """Return the `base` settings with command-line overrides applied."""
    overrides = vars(arguments)
    fees = Fees(
        overrides.get("broker_fee", base.fees.broker),
        overrides.get("sales_tax", base.fees.tax),
    )
    names = overrides.keys() & {field.name for field in fields(Settings)}
    return replace(base, fees=fees, **{name: overrides[name] for name in names})


def _bind_settings(func: Callable, settings: Settings) -> Callable:
    """Bind `settings` to `func` if it has a `settings` parameter."""
    if "settings" in inspect.signature(func).parameters:
        return partial(func, settings=settings)
    return func


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spreadscout", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        handler: Callable, summary: str, choices: Mapping[str, Callable]
    ) -> argparse.ArgumentParser:
        entries = (
            f"  {name}\n      {job.__doc__.splitlines()[0]}"
            for name, job in choices.items()
        )
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=summary,
            epilog="\n".join(["names:", *entries]),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "name", choices=choices, metavar="name", help="one of those below"
        )
        _add_settings_arguments(subparser)
        return subparser

    run = add_command(_run, "run a batch job, after the stages that it needs", JOBS)
    run.add_argument(
        "--run-id", required=True, help="give the same id again to resume a run"
    )
    run.add_argument(
        "--strict", action="store_true", help="make validate_files fail on rejects"
    )
    run.add_argument("--export-to", help="folder that publish_exports writes to")
    run.add_argument(
        "--features", help="module:function that turns Settings into a FeatureSet"
    )
    run.add_argument(
        "--extra-fields", help="more fields for load_orders, as in 'escrow double'"
    )
    run.add_argument(
        "--extra-attributes", nargs="+", help="more text for stage_transactions"
    )

    stream_jobs = {name: job for name, (job, _) in STREAMS.items()}
    stream = add_command(_stream, "keep tables current as data lands", stream_jobs)
    stream.add_argument(
        "--every", help="as in '5 minutes'; without it, stop once caught up"
    )
    stream.add_argument("--files-per-batch", type=int)

    for command in (run, stream):
        command.add_argument(
            "--landing", required=command is run, help="folder of landed files"
        )
        command.add_argument("--warehouse", required=True, help="folder of tables")

    query = add_command(_query, "show or save the result of a query", QUERIES)
    query.add_argument(
        "--data", required=True, help="folder of tables; it is not changed"
    )

    show = subparsers.add_parser("show", help="show or save a table of the warehouse")
    show.set_defaults(command=_show)
    show.add_argument("name", help="as in station_features or quarantine/order_files")
    show.add_argument("--warehouse", required=True, help="folder of tables")

    for command in (query, show):
        command.add_argument(
            "--output", help="new folder to save all rows in, as Parquet"
        )
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
    return parser


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "settings",
        "A resumed run keeps the settings that it was started with.",
        argument_default=argparse.SUPPRESS,
    )
    group.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="UTC time that windows and ages are measured from (default: the present)",
    )
    group.add_argument("--horizons", type=_day_counts, help="as in 7,30")
    group.add_argument(
        "--new-files-only", action="store_true", help="skip files taken before"
    )
    defaults = {field.name: getattr(DEFAULTS, field.name) for field in fields(Settings)}
    defaults |= {"broker_fee": DEFAULTS.fees.broker, "sales_tax": DEFAULTS.fees.tax}
    for name, default in defaults.items():
        if type(default) in (int, float, str):
            flag = f"--{name.replace('_', '-')}"
            group.add_argument(flag, type=type(default), help=f"({default})")


def _day_counts(text: str) -> tuple[int, ...]:
    return tuple(map(int, text.split(",")))
