from types import SimpleNamespace

import pytest

from tests.support import values
from tierline.runtime import RetryPolicy, run_concurrently, materialize, scratch_path


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "ids")
    assert values(materialized_df, "id") == [0, 1, 2]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "anything")


def test_retry_stops_after_three_attempts_and_omits_exception_message_from_logs(caplog):
    attempts = []

    def connect():
        attempts.append(1)
        # Dummy password, used only in this test.
        raise ConnectionError("password=hunter2")

    with pytest.raises(ConnectionError):
        RetryPolicy(wait_seconds=0).run(connect, "the load")
    assert len(attempts) == 3
    assert "ConnectionError" in caplog.text and "hunter2" not in caplog.text


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
