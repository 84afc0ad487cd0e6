"""Tests for snapshots, publishing, warehouses and keyed tables."""

import math
import re

import pytest
from pyspark.errors import PySparkException

from hearthmart.runtime.filesystem import FileSystem
from hearthmart.sinks.keyed import KeyedTable, keep_latest
from hearthmart.sinks.snapshots import SnapshotTable
from hearthmart.sinks.warehouse import CatalogWarehouse, FolderWarehouse, load_snapshots
from tests.comparison import rows_of
from tests.tables import make_failing_df, make_df, prices


@pytest.fixture
def table(spark, tmp_path):
    return SnapshotTable(spark, (tmp_path / "tables").as_uri(), "facts/prices")


@pytest.fixture
def warehouse(spark, tmp_path):
    return FolderWarehouse(spark, str(tmp_path / "warehouse"))


def test_saving_existing_label_overwrites_only_that_snapshot(spark, table):
    table.save(prices(spark, (1, 1.0)), "007")
    table.save(prices(spark, (2, 2.0)), "008")
    table.save(prices(spark, (3, 3.0), (3, 3.0)), "008")
    assert rows_of(table.read_all()) == [
        ("007", 1, 1.0),
        ("008", 3, 3.0),
        ("008", 3, 3.0),
    ]
    assert rows_of(spark.read.parquet(table.path), "zip") == [(1,), (3,), (3,)]
    table.save(prices(spark), "008")
    assert rows_of(table.read("008")) == []
    assert rows_of(table.read("007")) == [(1, 1.0)]


def test_label_defaults_to_timestamp_and_rejects_path_traversal(spark, table):
    assert re.fullmatch(r"\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d", table.save(prices(spark)))
    with pytest.raises(ValueError, match="label"):
        table.save(prices(spark), "../elsewhere")
    with pytest.raises(FileNotFoundError):
        table.read("never")


def test_failed_save_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.save(prices(spark, (1, 1.0)), "a")
    for label in ("a", "b"):
        with pytest.raises(PySparkException):
            table.save(make_failing_df(prices(spark, (2, 2.0))), label)
    assert rows_of(table.read_all()) == [("a", 1, 1.0)]
    table.save(prices(spark, (2, 2.0)), "b")
    assert table.labels() == ["a", "b"]


def test_reads_ignore_uncommitted_files(spark, table):
    table.save(prices(spark, (1, 1.0)), "a")
    prices(spark, (9, 9.0)).write.parquet(table.folder_of("b"))
    assert rows_of(table.read_all()) == [("a", 1, 1.0)]
    table.save(prices(spark, (2, 2.0)), "b")
    assert rows_of(table.read("b")) == [(2, 2.0)]


def test_rewrite_can_be_retried_after_failure_between_moves(spark, table, monkeypatch):
    def double_prices(df):
        return df.selectExpr("zip", "2 * price AS price")

    def fail_on_pending_move(fs, source, target, original_move=FileSystem.move):
        if "_pending" in source:
            raise OSError("the storage is gone")
        original_move(fs, source, target)

    table.save(prices(spark, (1, 1.0)), "a")
    table.rewrite("a", double_prices)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="gone"):
        patch.setattr(FileSystem, "move", fail_on_pending_move)
        table.rewrite("a", double_prices)
    table.rewrite("a", double_prices)
    assert rows_of(table.read_all()) == [("a", 1, 4.0)]


def test_publish_copies_only_new_and_replaced_snapshots(spark, table, tmp_path):
    def get_file_mtimes(folder):
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / folder).rglob("*.parquet")
        }

    bucket = str(tmp_path / "bucket")
    table.save(prices(spark, (1, None), (1, None)), "a")
    table.publish(bucket)
    published_mtimes = get_file_mtimes("bucket/facts/prices/snapshot=a")
    table.save(prices(spark, (2, 2.0)), "b")
    table.publish(bucket)
    table.save(prices(spark, (3, 3.0)), "b")
    source_mtimes = get_file_mtimes("tables")

    assert rows_of(table.publish(bucket).read_all()) == [
        ("a", 1, None),
        ("a", 1, None),
        ("b", 3, 3.0),
    ]
    assert (
        published_mtimes
        and get_file_mtimes("bucket/facts/prices/snapshot=a") == published_mtimes
    )
    assert get_file_mtimes("tables") == source_mtimes


@pytest.mark.parametrize("unique_key", [[], ["zip"]])
def test_each_load_appends_distinct_rows_from_all_snapshots(
    spark, table, warehouse, unique_key
):
    table.save(prices(spark, (1, 0.3), (2, None), (3, 5.0)), "a")
    load_snapshots(table, warehouse, "a", unique_key=unique_key)
    table.save(prices(spark, (1, 0.1 + 0.2), (2, None), (3, 5.00000001)), "b")
    for _ in range(2):
        load_snapshots(table, warehouse, "b", unique_key=unique_key)
    assert rows_of(warehouse.read("prices")) == [(1, 0.3)] * 2 + [(2, None)] * 2 + [
        (3, 5.0)
    ] * 2 + [(3, 5.00000001)]


def test_deduplication_with_ignored_columns_keeps_earliest_snapshot_and_lowest_key(
    spark, table, warehouse
):
    table.save(
        prices(spark, (7, 1.0), (5, 1.0), (6, 0.0), (8, None), (9, math.inf)), "a"
    )
    table.save(prices(spark, (1, 1.0), (2, -0.0), (3, -1.0)), "b")
    load_snapshots(table, warehouse, ignore=["zip"], unique_key=["zip"])
    assert rows_of(warehouse.read("prices")) == [
        (3, -1.0),
        (5, 1.0),
        (6, 0.0),
        (8, None),
        (9, math.inf),
    ]


def test_catalog_warehouse_creates_table_and_loads_idempotently(spark, tmp_path):
    spark.sql(f"CREATE DATABASE loads LOCATION '{tmp_path / 'database'}'")
    warehouse = CatalogWarehouse(spark, "loads")
    for load_id in ("a", "b", "a"):
        warehouse.append("prices", prices(spark, (1, 1.0)), load_id)
    assert rows_of(warehouse.read("prices")) == [(1, 1.0)] * 2
    warehouse.replace("prices", prices(spark, (2, 2.0)), "c")
    assert rows_of(warehouse.read("prices")) == [(2, 2.0)]


def test_keyed_table_skips_replayed_batches_after_compaction(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), "prices", keep_latest(["zip"]), compact_every=2
        )

    for batch_id in (9, 10, 11, 2):
        open_table().apply(
            batch_id, prices(spark, (0, float(batch_id)), (batch_id, None))
        )
    open_table().apply(9, prices(spark, (0, -1.0)))

    assert rows_of(open_table().read()) == [
        (0, 2.0),
        (2, None),
        (9, None),
        (10, None),
        (11, None),
    ]
    assert len(open_table().obsolete_folders()) == 3


def test_keyed_table_rewrites_base_only_when_deltas_reach_its_row_count(
    spark, tmp_path
):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), "prices", keep_latest(["zip"]), compact_every=2
        )

    def is_base_rewritten():
        return any(
            folder.endswith("batch-load") for folder in open_table().obsolete_folders()
        )

    open_table().apply("load", prices(spark, *((n, 0.0) for n in range(20))))
    for batch_id in range(1, 4):
        open_table().apply(
            batch_id, prices(spark, (0, float(batch_id)), (batch_id, None))
        )
    current_rows = [
        (0, 3.0),
        (1, None),
        (2, None),
        (3, None),
        *((n, 0.0) for n in range(4, 20)),
    ]
    assert rows_of(open_table().read()) == current_rows and not is_base_rewritten()

    new_rows = [(n, 1.0) for n in range(20, 36)]
    open_table().apply("growth", prices(spark, *new_rows))
    assert (
        rows_of(open_table().read()) == current_rows + new_rows and is_base_rewritten()
    )


@pytest.mark.parametrize("fatal_move", range(3))
def test_overwrite_failure_at_any_step_preserves_existing_rows(
    spark, table, monkeypatch, fatal_move
):
    move_indices = iter(range(3))

    def move_or_fail(fs, source, target, original_move=FileSystem.move):
        if next(move_indices) == fatal_move:
            raise OSError("the storage is gone")
        original_move(fs, source, target)

    table.save(prices(spark, (1, 1.0)), "a")
    table.save(prices(spark, (2, 2.0)), "b")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="gone"):
        patch.setattr(FileSystem, "move", move_or_fail)
        table.save(prices(spark, (3, 3.0)), "b")
    reopened_table = SnapshotTable(spark, *table.path.rsplit("/", 1))
    assert rows_of(reopened_table.read_all()) == [("a", 1, 1.0), ("b", 2, 2.0)]
    reopened_table.save(prices(spark, (3, 3.0)), "b")
    assert rows_of(table.read_all()) == [("a", 1, 1.0), ("b", 3, 3.0)]


def test_read_all_merges_snapshot_schemas(spark, table):
    table.save(prices(spark, (1, 1.0)), "a")
    table.save(prices(spark, (2, 2.0)).withColumnRenamed("price", "rent"), "b")
    assert rows_of(table.read_all(), "zip", "rent", "price") == [
        (1, None, 1.0),
        (2, 2.0, None),
    ]


def test_replace_is_idempotent_and_supersedes_earlier_loads(spark, warehouse, tmp_path):
    warehouse.append("prices", prices(spark, (1, 1.0)), "a")
    warehouse.replace("prices", prices(spark, (2, 2.0)), "b")
    warehouse.append("prices", prices(spark, (3, 3.0)), "c")
    warehouse.append("prices", prices(spark, (1, 1.0)), "a")
    warehouse.replace("prices", prices(spark, (2, 2.0)), "b")
    assert rows_of(warehouse.read("prices")) == [(2, 2.0), (3, 3.0)]
    assert spark.read.parquet(str(tmp_path / "warehouse/prices")).count() == 2


@pytest.mark.parametrize("unique_key", [[], ["zip"]])
def test_deduplication_tolerates_float_noise_across_multiple_rounding_boundaries(
    spark, table, warehouse, unique_key
):
    boundaries = [scale * (1 + 2.0**-33) for scale in (math.pi, math.e, 4 * math.pi)]
    for label, noise in (("a", 1e-15), ("b", -1e-15)):
        row = (
            1,
            *(
                boundary * (1 + noise * (-1) ** index)
                for index, boundary in enumerate(boundaries)
            ),
        )
        table.save(
            make_df(spark, "zip bigint, x double, y double, z double", [row]), label
        )
    load_snapshots(table, warehouse, unique_key=unique_key)
    assert warehouse.read("prices").count() == 1


def test_exact_deduplication_compares_doubles_without_tolerance(
    spark, table, warehouse
):
    table.save(
        prices(spark, (1, 40.1234567891), (1, 40.1234567892), (1, 40.1234567892)), "a"
    )
    load_snapshots(table, warehouse, exact=True)
    assert rows_of(warehouse.read("prices")) == [(1, 40.1234567891), (1, 40.1234567892)]
