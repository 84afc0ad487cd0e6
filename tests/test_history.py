"""Tests for snapshot diffs, upserts, version history and incremental tables."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from hearthmart.history.changes import CurrentTable, diff_snapshots
from hearthmart.history.refresh import LatestSalesTable, YearlySalesTable
from hearthmart.history.versions import build_sales_versions, get_snapshot_as_of
from hearthmart.plans.sales import read_sales, yearly_sales
from hearthmart.sources.tables import read_table
from hearthmart.specs import spec_sql
from tests.comparison import assert_same_table, rows_of, run_sql
from tests.tables import make_failing_df, prices, sale, make_source_df


def test_diff_excludes_unchanged_values_and_floating_point_error(spark):
    old_df = prices(spark, (1, 0.3), (2, 5.0), (3, None), (4, 4.0), (5, None), (6, 6.0))
    new_df = prices(
        spark,
        (1, 0.1 + 0.2),
        (2, 5.5),
        (3, 3.0),
        (5, None),
        (6, None),
        (7, 7.0),
        (8, None),
    )
    assert rows_of(diff_snapshots(old_df, new_df, ["zip"])) == [
        (2, "price", "revised", 5.0, 5.5),
        (3, "price", "revised", None, 3.0),
        (4, "price", "removed", 4.0, None),
        (6, "price", "revised", 6.0, None),
        (7, "price", "added", None, 7.0),
    ]


def test_merge_is_atomic_and_upserts_only_new_and_changed_rows(spark, tmp_path):
    table = CurrentTable(spark, str(tmp_path), "prices", ["zip"])
    table.merge(prices(spark, (1, 0.3), (2, 2.0), (3, 3.0)), "old")
    updates_df = prices(spark, (1, 0.1 + 0.2), (2, None), (4, None))

    with pytest.raises(PySparkException):
        table.merge(make_failing_df(updates_df), "new")
    assert rows_of(table.read()) == [(1, 0.3, "old"), (2, 2.0, "old"), (3, 3.0, "old")]

    for label in ("new", "new", "again"):
        table.merge(updates_df, label)
    assert rows_of(table.read()) == [
        (1, 0.3, "old"),
        (2, None, "new"),
        (3, 3.0, "old"),
        (4, None, "new"),
    ]


@pytest.mark.parametrize(
    ("day", "snapshot"),
    [(date(2021, 6, 30), "2021-04-01"), (date(2022, 1, 1), "2022-01-01")],
)
def test_as_of_snapshot_matches_point_in_time_rebuild(spark, odd_dir, day, snapshot):
    sales_df = read_sales(spark, odd_dir)
    as_of_df = get_snapshot_as_of(build_sales_versions(sales_df), day)
    rebuilt_df = yearly_sales(
        sales_df.filter(f"received_at < TIMESTAMP '{snapshot} 00:00:00Z'")
    )
    assert_same_table(as_of_df, rebuilt_df.select(as_of_df.columns))


def test_incremental_refresh_matches_full_rebuild(spark, odd_dir, tmp_path):
    raw_df = read_table(spark, odd_dir, "zip_sales")
    for batch_id in (0, 1, 1, 2, 0):
        YearlySalesTable(spark, str(tmp_path)).refresh(
            batch_id, raw_df.filter(f"pmod(hash(*), 3) = {batch_id}")
        )
    stored_df = YearlySalesTable(spark, str(tmp_path)).read()
    assert_same_table(
        stored_df.drop("last_batch"), run_sql(spec_sql("sales_zip_year"), odd_dir)
    )


def test_late_arriving_row_is_weighted_equally_and_updates_last_batch(spark, tmp_path):
    table = YearlySalesTable(spark, str(tmp_path))
    table.refresh(
        1,
        make_source_df(
            spark,
            "zip_sales",
            [sale(1, "2020-01-31", 10)] * 3 + [sale(2, "2020-01-31")],
        ),
    )
    table.refresh(2, make_source_df(spark, "zip_sales", [sale(1, "2020-02-29", 50)]))
    aggregates = rows_of(
        table.read(), "zip", "median_sale_price", "homes_sold", "last_batch"
    )
    assert aggregates == [(1, 20, 0, 2), (2, None, 0, 1)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 2, 1)])
def test_merge_keeps_latest_version_regardless_of_batch_order(
    spark, odd_dir, tmp_path, order
):
    raw_df = read_table(spark, odd_dir, "zip_sales")
    table = LatestSalesTable(spark, str(tmp_path))
    for batch_id in order:
        table.merge(batch_id, raw_df.filter(f"pmod(hash(*), 3) = {batch_id}"))
    assert_same_table(table.read(), run_sql(spec_sql("latest_sales"), odd_dir))
