"""Tests for the physical plan properties that the queries rely on to scale."""

import re
from types import SimpleNamespace

import pytest

from spreadscout import Landing, Warehouse
from spreadscout.operators import features, lifecycles, sessions
from spreadscout.operators.books import compact
from spreadscout.operators.trades import filter_well_formed_trades
from spreadscout.plans import upkeep
from spreadscout.queries import QUERIES
from spreadscout.session import get_shared_dir
from spreadscout.sources import feeds, layouts
from spreadscout.sources.tables import Table
from spreadscout.streaming import trades
from tests.samples import (
    HOME_STATION_ID,
    NOW,
    ask,
    at,
    make_order_book_json,
    write_landing_file,
    create_ledger_df,
    make_order_record,
    create_orders_df,
    trade,
)
from tests.support import session_conf, collect_sorted_values


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query):
        data_dir = str(data_root / "sf0.001")
        df = QUERIES[query](spark, data_dir) if isinstance(query, str) else query
        with session_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_multi_horizon_averages_use_one_filtered_scan_and_one_shuffle(plan_of):
    plan = plan_of("multi_horizon_averages")
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "GreaterThanOrEqual(trade_date,2024-01-01)" in plan


@pytest.fixture
def all_plans_of(spark, plan_of, monkeypatch):
    """Return a function that concatenates a query's checkpoint plans and its final plan."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        plans.append(plan_of(df))
        return original_checkpoint(df)

    def explain(query):
        final_plan = plan_of(query() if callable(query) else query)
        return "".join([*plans, final_plan])

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    return explain


@pytest.mark.parametrize(
    ("name", "n_scans"), [("hub_margins", 1), ("order_lifecycles", 2), ("fill_cost", 2)]
)
def test_large_inputs_do_not_add_scans(as_if_large, all_plans_of, name, n_scans):
    plans = all_plans_of(name)
    assert plans.count("FileScan") == n_scans
    assert ":string" not in plans


def test_order_versions_scan_a_large_log_twice(
    spark, data_root, as_if_large, all_plans_of
):
    orders_df = Warehouse(spark, data_root / "sf0.001").orders.read()
    plans = all_plans_of(lambda: lifecycles.order_versions(orders_df))
    assert "_salt" in plans and plans.count("FileScan") == 2


def test_station_features_scan_each_table_once(spark, data_root, plan_of):
    warehouse = Warehouse(spark, data_root / "sf0.001")
    market = features.Market.at(
        warehouse.orders.read(), warehouse.history.read(), HOME_STATION_ID, NOW
    )
    assert plan_of(features.station_features(NOW).build(market)).count("FileScan") == 2


def test_current_books_shuffle_only_recent_partitions(
    spark, run, warehouse, as_if_large, plan_of
):
    def append_snapshot(day, type_ids):
        rows = [
            ask(1, 5.0, type_id=type_id, recorded=at(f"{day} 06:00"))
            for type_id in type_ids
        ]
        warehouse.orders.append(create_orders_df(spark, rows))

    append_snapshot(20, range(100))
    append_snapshot(25, range(1, 100))
    upkeep.compact_orders(run)
    append_snapshot(31, range(1, 100))
    books_df = QUERIES["current_order_books"](spark, warehouse.root)
    broadcast_plan, shuffle_plan = plan_of(books_df).split("SortMergeJoin")
    assert "Exchange hashpartitioning" not in broadcast_plan
    for plan, day in [(broadcast_plan, 20), (shuffle_plan, 31)]:
        assert re.findall(r"PartitionFilters: \[[^]]* = 2024-01-(\d+)", plan) == [
            str(day)
        ]
    assert (
        collect_sorted_values(books_df, "recorded")
        == [at("20 06:00")] + [at("31 06:00")] * 99
    )


@pytest.fixture
def written_plans(plan_of, monkeypatch):
    """Return a list that captures the physical plan of every table write."""
    original_draft, plans = Table.draft, []

    def explain_and_draft(table, df):
        plans.append(plan_of(df))
        return original_draft(table, df)

    monkeypatch.setattr(Table, "draft", explain_and_draft)
    return plans


def test_compaction_scans_existing_log_once(
    spark, run, warehouse, landing_dir, written_plans
):
    warehouse.orders.replace(create_orders_df(spark, [ask(1, 5.0)]))
    write_landing_file(
        landing_dir,
        "market_orders/a/orders_1.json",
        make_order_book_json(make_order_record(2)),
    )
    upkeep.compact_orders(run)
    scans = [
        line
        for line in "".join(written_plans).splitlines()
        if "FileScan parquet" in line
    ]
    assert len([scan for scan in scans if "market_orders/data-" in scan]) == 1
    report_scan, new_rows_scan = (
        scan for scan in scans if "market_orders/draft-" in scan
    )
    assert ":string" not in report_scan
    assert re.search(r"PartitionFilters: \[[^]]*capture_date#\d+ >=", new_rows_scan)
    assert "GreaterThan(_copies,1)" in new_rows_scan


def test_compaction_pre_aggregates_duplicates_by_item_before_shuffle(spark, plan_of):
    orders_df = create_orders_df(spark, [ask(1, 5.0)]).selectExpr(
        "*", "'{}' AS extra_fields"
    )
    assert re.search(
        r"SortAggregate\(key=\[type_id#.*partial_count", plan_of(compact(orders_df))
    )


def test_bars_are_pre_aggregated_in_time_order_before_shuffle(spark, plan_of):
    bars_df = sessions.hourly_bars(
        filter_well_formed_trades(create_ledger_df(spark, [trade(1, "buy", 1, 5.0)]))
    )
    assert re.search(r"SortAggregate\(key=\[hour_start#.*partial_sum", plan_of(bars_df))
    assert tuple(bars_df.columns[:3]) == sessions.BAR_KEY


def test_bars_are_cached_only_when_looking_up_existing_bars(
    spark, warehouse, written_plans
):
    for minute, is_cached in [(1, False), (2, True)]:
        warehouse.ledger.append(create_ledger_df(spark, [trade(minute, "buy", 1, 5.0)]))
        trades.follow_hourly_bars(warehouse.ledger, warehouse).awaitTermination()
        assert ("InMemoryTableScan" in written_plans[-1]) == is_cached
    assert collect_sorted_values(trades.hourly_bars(warehouse).read(), "n_trades") == [
        2
    ]


def test_path_filter_is_pushed_down_to_side_file_scan(spark, data_root, plan_of):
    files_df = Landing(spark, data_root / "sf0.001").files(
        layouts.SIDES, layouts.side_paths(7)
    )
    assert "PushedFilters: [In(file_path, [market_sides/buy/7.json," in plan_of(
        files_df
    )


@pytest.mark.parametrize("name", ["items_not_landed", "history_download_batch"])
def test_download_planning_prunes_body_column(plan_of, name):
    assert "body" not in plan_of(name)


@pytest.mark.parametrize("name", ["daily_top_items", "top_counterparties"])
def test_top_n_queries_apply_partial_limit_before_shuffle(plan_of, name):
    limits = [line for line in plan_of(name).splitlines() if "WindowGroupLimit" in line]
    assert any(line.endswith("Partial") for line in limits)


def test_filtering_on_validation_result_does_not_reparse_json(
    spark, data_root, plan_of
):
    files_df = Landing(spark, data_root / "sf0.001").files(layouts.ORDERS)
    validated_df = feeds.check_files(files_df, feeds.ORDERS)
    plan = plan_of(
        feeds.to_order_rows(feeds.sound_files(validated_df)).filter("price > 0")
    )
    assert plan.count("from_json") == plan_of(validated_df).count("from_json") == 3
    assert "Exchange" not in plan and "Python" not in plan


def test_shared_dir_uses_configured_checkpoint_dir(spark, tmp_path):
    conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with session_conf(spark, conf):
        assert get_shared_dir(spark) == str(tmp_path)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
