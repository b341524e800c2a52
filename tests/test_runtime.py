"""Tests for intermediate result storage and the side effects of jobs on the Spark session."""

from contextlib import ExitStack
from unittest.mock import Mock

import pytest

from cabinmart import runtime


def test_materialize_writes_to_checkpoint_dir(spark):
    files = runtime.materialize(spark.range(10)).inputFiles()

    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_cluster_does_not_fall_back_to_local_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(cluster_session)


def test_sql_defaults_do_not_override_explicit_config(spark, set_sql):
    explicit_key = "spark.sql.files.maxPartitionBytes"
    unset_key = "spark.sql.files.openCostInBytes"
    set_sql({explicit_key: "1m"})

    with runtime.sql_defaults(spark, {explicit_key: "2m", unset_key: "3m"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("1m", "3m")

    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key, None)) == (
        "1m",
        None,
    )


def test_sql_defaults_apply_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.openCostInBytes"
    with ExitStack() as stack:
        with runtime.sql_defaults(spark, {key: "3m"}):
            stack.enter_context(runtime.sql_defaults(spark, {key: "3m"}))
        assert spark.conf.get(key, None) == "3m"
    assert spark.conf.get(key, None) is None


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    results = []

    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda divisor: results.append(6 // divisor), [1, 0, 2]
        )

    assert sorted(results) == [3, 6]
