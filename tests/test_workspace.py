from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from covermill import workspace
from covermill.session import build_session, run_concurrently, get_size_setting_bytes
from tests.helpers import session_settings


def _get_input_files(df):
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_scratch_tables_and_checkpoints_use_shared_folder(spark):
    shared_dir = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    assert all(
        file.is_relative_to(shared_dir)
        for file in _get_input_files(workspace.materialize(spark.range(3)))
    )
    assert workspace.checkpoint(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_missing_shared_folder_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def write_scratch_table():
        return _get_input_files(workspace.materialize(spark.range(3)))

    existing_files = write_scratch_table()
    with workspace.scratch_scope():
        scoped_files = (
            write_scratch_table() + run_concurrently(spark, write_scratch_table)[0]
        )
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert all(file.exists() for file in existing_files + write_scratch_table())


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_tuning_defaults_do_not_override_explicit_config(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    ):
        assert (
            build_session().conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
            == "false"
        )


@pytest.mark.parametrize(
    ("text", "size"),
    [("500", 500), ("-1", -1), ("10b", 10), ("64m", 2**26), ("2GB", 2**31)],
)
def test_parses_spark_size_strings_to_bytes(spark, text, size):
    with session_settings(spark, {"spark.example.size": text}):
        assert get_size_setting_bytes(spark, "spark.example.size") == size
