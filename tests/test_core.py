"""Tests for shared storage, size checks and concurrent Spark actions."""

from __future__ import annotations

import time
from unittest.mock import Mock

import pytest

from foldcast.core.execution import (
    TooManyRowsError,
    collect_bounded,
    run_concurrently,
    pin,
    repartition_small_input,
)
from foldcast.core.storage import get_shared_folder, write_result


def test_write_result_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_result(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("name", ["notes.txt", "part-time.txt", "kind=0/notes.txt"])
def test_write_result_preserves_unrelated_files_in_existing_output(
    spark, tmp_path, name
):
    df = spark.range(2).selectExpr("id", "id AS kind")
    for _ in range(2):
        write_result(df, str(tmp_path), partition_by=["kind"])
    (tmp_path / name).write_text("keep")
    with pytest.raises(FileExistsError, match=name):
        write_result(df, str(tmp_path))
    assert (tmp_path / name).read_text() == "keep"


def session(master, conf):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, conf=conf)


def test_cluster_session_requires_checkpoint_dir():
    assert (
        get_shared_folder(session("yarn", {"spark.checkpoint.dir": "hdfs:///x"}))
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session("yarn", {}))


def test_local_session_defaults_to_temporary_checkpoint_dir():
    local_session = session("local[2]", {})
    checkpoint_dir = get_shared_folder(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


@pytest.mark.parametrize("fetch", [collect_bounded, pin])
def test_exceeding_row_limit_raises_instead_of_truncating(spark, fetch):
    fetch(spark.range(5), 5, "things")
    with pytest.raises(TooManyRowsError, match="at most 5 things"):
        fetch(spark.range(6), 5, "things")


def test_only_small_inputs_are_repartitioned(spark):
    small_df = spark.range(0, 100, 1, 1)
    large_df = spark.range(10**12)
    assert (
        repartition_small_input(small_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_small_input(large_df) is large_df


def test_run_concurrently_preserves_result_order(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (10**7, 2, 0)]) == [
        10**7,
        2,
        0,
    ]


def test_failed_action_cancels_concurrent_actions(spark):
    def fail():
        time.sleep(0.5)
        raise ZeroDivisionError

    slow_df = spark.range(0, 600, 1, 1).selectExpr(
        "reflect('java.lang.Thread', 'sleep', 100L)"
    )
    start = time.monotonic()
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [slow_df.collect, fail])
    assert time.monotonic() - start < 45
