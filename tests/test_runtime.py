"""Test shared scratch space and concurrent actions."""

import time
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from hearthmart.runtime.concurrency import run_concurrently
from hearthmart.runtime.filesystem import TemporaryFolder
from hearthmart.runtime.limits import BROADCAST_LIMIT_SETTING
from hearthmart.runtime.settings import session_settings
from hearthmart.runtime.workspace import eager_shuffle_cleanup, new_scratch_path, stage


def test_stage_writes_under_checkpoint_dir_and_collects_metrics(spark):
    staged = stage(spark.range(10), largest="max(id)")
    assert (staged.count, staged.metrics) == (10, {"largest": 9})
    files = [Path(urlparse(uri).path) for uri in staged.rows.inputFiles()]
    assert files and all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for path in files
    )
    staged.discard()
    assert not any(path.exists() for path in files)


def test_stage_supports_special_characters_in_column_names(spark):
    df = spark.range(1).selectExpr(
        "'x' AS `a``b`", "array(named_struct('c`.d', 'y')) AS `e.f g`"
    )
    staged = stage(df)
    assert staged.rows.dtypes == df.dtypes and staged.rows.collect() == df.collect()
    assert staged.fits_broadcast


def test_staged_table_is_readable_after_shuffle_cleanup(spark):
    with eager_shuffle_cleanup(spark):
        staged = stage(
            spark.range(9).selectExpr("id % 3 AS key").groupBy("key").count()
        )
    assert sorted(staged.rows.collect()) == [(0, 3), (1, 3), (2, 3)]


def test_checkpoint_dir_is_required_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        new_scratch_path(session, "anything")


def test_broadcast_eligibility_uses_byte_size_not_row_count(spark):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert stage(spark.range(10).selectExpr("'short' AS text")).fits_broadcast
        assert not stage(
            spark.range(10).selectExpr("struct(repeat('long', 50) AS text) AS nested")
        ).fits_broadcast
        assert not stage(
            spark.range(1).selectExpr("map(id, id) AS unmeasured")
        ).fits_broadcast
        assert stage(
            spark.range(1).selectExpr("array(struct(id, string(id))) AS few")
        ).fits_broadcast
        assert not stage(
            spark.range(1).selectExpr("array(struct(id, repeat(id, 100000))) AS long")
        ).fits_broadcast


def test_temporary_folder_releases_only_its_own_child_paths(spark, tmp_path):
    with pytest.raises(KeyError):
        TemporaryFolder(spark.sparkContext, str(tmp_path)).release(str(tmp_path))
    assert tmp_path.exists()


def test_session_settings_are_restored(spark):
    original_conf = spark.conf.getAll
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", BROADCAST_LIMIT_SETTING: "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: finished.append(time.sleep(0.2)))
    assert finished
