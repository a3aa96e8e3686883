"""Tests for intermediate table storage, cleanup, and restoring the session configuration."""

from contextlib import ExitStack
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from storepulse import schemas, session
from storepulse.queries import predictions
from storepulse.sources import jdbc
from tests.building import at, settings, table
from tests.stopping import Stop


@pytest.fixture
def shared_folder(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {session.CHECKPOINT_DIR_KEY: str(tmp_path)}):
            yield tmp_path


def test_intermediate_tables_are_written_to_shared_dir(spark, shared_folder):
    assert session.written(spark.range(3), "numbers").count() == 3
    assert list(shared_folder.glob("storepulse/numbers-*/*.parquet"))


def test_staged_table_cleans_up_only_its_own_files_on_error(spark, shared_folder):
    source_df = session.written(spark.range(3), "staged")
    paths_before = sorted(shared_folder.rglob("*"))
    with pytest.raises(Stop), session.staged(source_df) as staged_df:
        assert staged_df.count() == 3
        raise Stop
    assert sorted(shared_folder.rglob("*")) == paths_before


def test_scratch_scope_cleans_up_its_tables_across_threads(spark, shared_folder):
    source_df = session.written(spark.range(3), "numbers")
    paths_before = sorted(shared_folder.rglob("*"))
    with session.scratch_scope():
        (copy_df,) = session.run_concurrently(
            spark, lambda: session.written(source_df, "copy")
        )
        assert session.written(copy_df, "copy").count() == 3
    assert sorted(shared_folder.rglob("*")) == paths_before


def test_model_cleans_up_all_tables_except_predictions(
    spark, awkward_dir, shared_folder
):
    assert not predictions.predict_poll_inactive(spark, awkward_dir).isEmpty()
    (remaining_dir,) = (shared_folder / "storepulse").iterdir()
    assert remaining_dir.name.startswith("predict_poll_inactive")


def test_cluster_requires_checkpoint_dir_and_database_url():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(conf={}, sparkContext=mock_context)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.new_scratch_path(mock_spark, "anything")
    with pytest.raises(RuntimeError, match=jdbc.DATABASE_URL):
        jdbc.open_database(mock_spark)


def test_write_parquet_records_timestamp_statistics_and_preserves_conf(spark, tmp_path):
    conf_before = spark.conf.getAll
    noon = at("2023-01-25 12:00")
    session.write_parquet(
        table(spark, schemas.POLLS, [(1, "", noon)]), f"{tmp_path}/polls"
    )
    (file,) = tmp_path.glob("polls/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(2).statistics.max == noon
    assert spark.conf.getAll == conf_before


def test_conf_default_persists_until_last_context_exits_and_never_overrides(spark):
    key = "spark.storepulse.example"
    first_context, second_context = (
        session.unless_set(spark, key, "default") for _ in range(2)
    )
    with ExitStack() as stack:
        with first_context:
            stack.enter_context(second_context)
        assert spark.conf.get(key) == "default"
    assert spark.conf.get(key, None) is None

    with settings(spark, {key: "own"}):
        with session.unless_set(spark, key, "default"):
            assert spark.conf.get(key) == "own"
        assert spark.conf.get(key) == "own"
