"""Tests for warehouse tables: atomic and idempotent writes, CSV round trips and upserts."""

import random
import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spreadscout import Warehouse, schemas
from spreadscout.sources import filesystem, keyed_tables
from spreadscout.sources.tables import Commit
from tests.samples import NOW, ask, bid, create_ledger_df, create_orders_df, trade
from tests.support import Stopped, assert_same_rows, collect_rows, collect_sorted_values


def test_missing_core_table_is_empty_but_missing_result_table_raises(warehouse):
    assert warehouse.orders.read().schema == schemas.ORDERS
    assert warehouse.orders.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        warehouse.table("scores").read()
    with pytest.raises(FileNotFoundError):
        Warehouse.existing(warehouse.spark, warehouse.root)


def test_append_is_idempotent_per_commit_id(spark, warehouse):
    table = warehouse.table("numbers")
    commit_ids = [
        Commit("a", 0),
        Commit("a", 0),
        Commit("b", 0),
        Commit("a", 1),
        Commit("a", 0),
    ]
    for i, commit_id in enumerate(commit_ids):
        table.append(spark.range(i, i + 1), commit_id)
    assert collect_sorted_values(table.read(), "id") == [0, 2, 3]
    assert table.version().number == 3


def test_overwriting_table_from_itself_preserves_reader_snapshots(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(3), Commit("a"))
    snapshot_df = table.read()
    table.replace(table.read().filter("id > 0"))
    table.append(spark.range(3), Commit("a"))
    assert collect_sorted_values(table.read(), "id") == [1, 2]
    assert collect_sorted_values(snapshot_df, "id") == [0, 1, 2]


def test_interrupted_write_leaves_table_unchanged(spark, warehouse, stop_before):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    stop_before("numbers/")
    with pytest.raises(Stopped):
        table.replace(spark.range(5))
    assert collect_sorted_values(table.read(), "id") == [0, 1]


def test_overlay_warehouse_extends_base_without_modifying_it(spark, tmp_path):
    base_df = create_orders_df(spark, [ask(1, 5.0), bid(2, 4.0)])
    base_df.write.partitionBy("buy").parquet(
        str(tmp_path / "origin" / "market_orders.parquet")
    )
    base_warehouse = Warehouse(spark, tmp_path / "origin")
    overlay_warehouse = Warehouse(spark, tmp_path / "trial", base_warehouse)
    overlay_warehouse.orders.append(
        create_orders_df(spark, [ask(3, 6.0)]).withColumn("escrow", F.lit(1.5))
    )
    assert_same_rows(
        overlay_warehouse.orders.read().select("order_id", "buy", "escrow"),
        [(1, False, None), (2, True, None), (3, False, 1.5)],
    )
    assert_same_rows(base_warehouse.orders.read(), base_df)


def test_copied_warehouse_reads_its_own_files(spark, warehouse, tmp_path):
    warehouse.table("numbers").replace(spark.range(2))
    shutil.copytree(warehouse.root, tmp_path / "copy")
    copied_df = Warehouse(spark, tmp_path / "copy").table("numbers").read()
    assert copied_df.count() == 2
    assert all("/copy/" in file for file in copied_df.inputFiles())


def test_csv_export_round_trip_is_lossless(spark, warehouse):
    rng = random.Random(1)
    texts = [None, "", " ", "null", "\\N", "#", "transactionfor"] + [
        "".join(rng.choices("a,\"'\\ \t\r\n#é试 😀", k=rng.randint(1, 6)))
        for _ in range(400)
    ]
    rows = [
        trade(
            i,
            text,
            rng.getrandbits(63),
            rng.random() * 10.0 ** rng.randint(-20, 20),
            transactionfor=text,
            transactiondatetime=NOW - timedelta(microseconds=rng.getrandbits(45)),
        )
        for i, text in enumerate(texts)
    ]
    ledger_df = create_ledger_df(spark, rows)
    warehouse.export("trades").replace(ledger_df)
    assert sorted(collect_rows(warehouse.export("trades").read())) == sorted(
        collect_rows(ledger_df)
    )


@pytest.fixture
def keyed(warehouse):
    return warehouse.keyed_table("groups", "type_id long, value long", ["type_id"])


@pytest.fixture
def rows(spark):
    def create_df(keys, value):
        return spark.createDataFrame(
            pa.table({"type_id": keys, "value": [value] * len(keys)})
        )

    return create_df


def test_upsert_replaces_and_deletes_by_key_across_compactions(
    keyed, rows, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "_MAX_WRITES", 2)
    keyed.upsert(rows([1, 1, 2, 3], 10), Commit("stream", 0))
    keyed.upsert(rows([1], 11), Commit("stream", 1), clearing=rows([1, 2], 0))
    keyed.upsert(rows([4, 4], 12), Commit("stream", 2))
    keyed.upsert(rows([4], 99), Commit("stream", 2))
    keyed.upsert(rows([3], 13), Commit("stream", 3))
    assert_same_rows(keyed.read(), [(1, 11), (3, 13), (4, 12), (4, 12)])
    assert_same_rows(keyed.read(matching=rows([2, 3], 0)), [(3, 13)])
    assert collect_sorted_values(
        keyed.log.read().filter("type_id = 1 AND NOT _deleted"), "value"
    ) == [11]


def test_empty_upsert_leaves_keyed_table_empty(keyed, rows):
    keyed.upsert(rows([1], 0).limit(0))
    assert collect_rows(keyed.read()) == []


def test_single_key_upsert_reads_and_compacts_only_its_partition(
    keyed, rows, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "_MAX_WRITES", 2)
    keyed.upsert(rows(list(range(200)), 0))
    (target_bucket,) = collect_sorted_values(
        keyed.log.read_partitioned().filter("type_id = 7"), "item_bucket"
    )

    def get_other_partition_files():
        return {
            file
            for file in keyed.log.read().inputFiles()
            if f"={target_bucket}/" not in file
        }

    other_files = get_other_partition_files()
    # Corrupt the other partitions' files so that reading any of them fails the test.
    for file in other_files:
        Path(file.removeprefix("file:")).write_text("not Parquet")
    for value in (1, 2, 3):
        keyed.upsert(rows([7], value))
        assert collect_rows(keyed.read(matching=rows([7], 0))) == [(7, value)]
    assert get_other_partition_files() == other_files and len(other_files) > 20
    assert len(keyed.log.read().inputFiles()) == len(other_files) + 2


def test_write_interrupted_after_manifest_commit_is_recovered(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("numbers")
    with monkeypatch.context() as patch:
        patch.setattr(filesystem, "rename", lambda *_: None)
        table.append(spark.range(2))
    assert collect_sorted_values(table.read(), "id") == [0, 1]
