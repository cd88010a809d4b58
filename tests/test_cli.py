"""Tests for the command-line interface, using a few synthetic input files."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spreadscout import cli
from spreadscout.operators.features import station_features
from tests.samples import (
    make_order_book_json,
    make_history_record,
    make_items_json,
    write_landing_file,
    make_order_record,
)
from tests.support import collect_rows


def build_features_with_ask_units(settings):
    return station_features(settings.now).aggregate("AskUnits", "asks", F.sum("volume"))


@pytest.fixture
def folders(spark, monkeypatch, landing_dir, warehouse):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    write_landing_file(
        landing_dir,
        "market_orders/p/orders_1.json",
        make_order_book_json(make_order_record(1, escrow=2.5)),
    )
    write_landing_file(
        landing_dir, "market_history/77/1.json", make_items_json(make_history_record())
    )
    return [
        "--landing",
        str(landing_dir),
        "--warehouse",
        warehouse.root,
        "--now=2024-01-31T10:00",
    ]


def test_rejects_option_not_supported_by_job(folders):
    with pytest.raises(SystemExit, match="strict"):
        cli.main(["run", "load_orders", "--run-id=a", "--strict", *folders])


def test_query_reads_data_loaded_by_stream(spark, folders, warehouse, tmp_path):
    cli.main(["stream", "order_files", *folders])
    cli.main(
        [
            "query",
            "hub_margins",
            "--data",
            warehouse.root,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "out")), "min_sell") == [
        (12,)
    ]


def test_show_supports_all_table_types(folders, warehouse, capsys):
    cli.main(
        ["run", "store_enriched_history", "--run-id=a", "--region-id=77", *folders]
    )
    cli.main(["stream", "history_files", "--region-id=77", *folders])
    for table_name in (
        "enriched_history",
        "exports/enriched_history",
        "live_volume_features",
    ):
        cli.main(["show", table_name, "--warehouse", warehouse.root])
        assert "1250.0" in capsys.readouterr().out


def test_missing_landing_dir_raises_instead_of_truncating_history(folders, tmp_path):
    with pytest.raises(FileNotFoundError):
        cli.main(
            [
                "run",
                "load_history",
                "--run-id=a",
                *folders,
                f"--landing={tmp_path}/typo",
            ]
        )


@pytest.mark.parametrize("command", ["run", "stream", "query"])
def test_help_lists_all_registered_names(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    names = {"run": cli.JOBS, "stream": cli.STREAMS, "query": cli.QUERIES}[command]
    help_text = capsys.readouterr().out
    assert all(f"  {name}\n" in help_text for name in names)


@pytest.mark.parametrize(
    ("page", "names"),
    [
        ("jobs.md", [*cli.JOBS, *cli.STREAMS, *cli.LIVE_TABLES]),
        ("queries.md", cli.QUERIES),
    ],
)
def test_docs_list_all_registered_names(page, names):
    text = (Path(__file__).parents[1] / "docs" / page).read_text()
    assert [name for name in names if f"`{name}`" not in text] == []
