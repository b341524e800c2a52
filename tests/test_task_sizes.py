"""Jobs on large tables scale task count rather than task size and avoid repeated shuffles."""

import uuid
from unittest.mock import patch

import pytest

from cabinmart import runtime
from cabinmart.analytics import queries as analytics
from cabinmart.learning.behaviour import customer_traits
from cabinmart.models.star import Star
from cabinmart.monitoring.queries import referential_integrity_alerts
from cabinmart.operators import merge
from cabinmart.plans import clustering
from cabinmart.quality.queries import orders_missing_customer
from cabinmart.sources.inputs import Inputs
from cabinmart.sources.tables import Table
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.market import parse_timestamp, make_customer, order, make_trip, write_tables

SESSION_PARTITIONS = 2
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write a dataset with orders on two trip dates, some referencing unknown customers and trips."""
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        raw_orders=[order(i, i % 1009, i % 503) for i in range(4000)],
        raw_trips=[
            make_trip(i, f"2025-0{6 + i % 2}-01 08:00:00", aircraft=1)
            for i in range(500)
        ],
        raw_customers=[make_customer(i) for i in range(1000)],
        raw_aeroplanes=[(1, "Avia", "Duo", parse_timestamp("2025-01-01"))],
    )


@pytest.fixture
def tables_are_large(set_sql, monkeypatch):
    """Simulate large tables by disabling auto-broadcast joins and lowering partition size thresholds."""
    monkeypatch.setattr(runtime, "_LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(runtime, "_BYTES_PER_PARTITION", 2048)
    set_sql(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": str(SESSION_PARTITIONS),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


@pytest.fixture
def widest_stage(spark):
    """Yield a function that returns the maximum task count of any stage the test has run so far."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)

    def get_max_task_count():
        tracker = sc.statusTracker()
        jobs = filter(
            None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        )
        stages = filter(
            None,
            (
                tracker.getStageInfo(stage_id)
                for job in jobs
                for stage_id in job.stageIds
            ),
        )
        return max(stage.numTasks for stage in stages)

    yield get_max_task_count
    sc.setLocalProperty("spark.jobGroup.id", None)


def test_large_table_write_scales_task_count(
    spark, busy_dir, output_dir, tables_are_large, widest_stage
):
    Table(spark, output_dir).replace(
        Inputs.open(spark, busy_dir)["raw_orders"].distinct()
    )

    assert widest_stage() > 4 * SESSION_PARTITIONS
    assert spark.conf.get(INITIAL_PARTITION_NUM_KEY, None) is None


def test_partition_sizing_respects_user_config(
    spark, busy_dir, tables_are_large, set_sql
):
    set_sql({INITIAL_PARTITION_NUM_KEY: "3"})

    with runtime.sized_for(Inputs.open(spark, busy_dir)["raw_orders"]):
        assert spark.conf.get(INITIAL_PARTITION_NUM_KEY) == "3"


def test_active_customers_scales_task_count(
    spark, busy_dir, tables_are_large, widest_stage
):
    result = analytics.active_customers_weekly_monthly(spark, busy_dir)

    assert_same_rows(
        result, fetch_sql_rows("active_customers_weekly_monthly", busy_dir)
    )
    assert widest_stage() > 4 * SESSION_PARTITIONS


@pytest.mark.parametrize("broadcast_bytes", ["3k", "-1"])
def test_orders_missing_customer_result_plan_has_no_hash_shuffle(
    spark, tmp_path, tables_are_large, set_sql, capsys, broadcast_bytes
):
    orders = [
        order(i, customer_id, 1)
        for i, customer_id in enumerate([1, 1, 2, -1, -1, None])
    ] * 2
    customers = [
        make_customer(customer_id) for customer_id in (None, 1, *range(20_000))
    ]
    data_dir = write_tables(tmp_path, raw_orders=orders, raw_customers=customers)
    set_sql({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})

    result = orders_missing_customer(spark, data_dir)

    result.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning" not in plan
    assert ("BroadcastHashJoin" in plan) == (broadcast_bytes != "-1")
    assert_same_rows(result, fetch_sql_rows("orders_missing_customer", data_dir))


@pytest.mark.parametrize("rows_per_task", [5, 1000])
def test_large_merge_uses_single_shuffle(
    spark, output_dir, tables_are_large, monkeypatch, capsys, rows_per_task
):
    monkeypatch.setattr(merge, "_ROWS_PER_TASK", rows_per_task)
    schema = "id bigint, day string, state string"
    unchanged_rows = [
        (i, day, "old") for i in range(10, 20) for day in ("a", "a", "e", None)
    ]
    stale_rows = [
        (1, "a", "old"),
        (1, "b", "old"),
        (2, None, "old"),
        (3, "a", "old"),
        (3, "a", "old"),
        (None, "c", "old"),
    ]
    update_rows = [
        (1, "d", "new"),
        (1, "d", "new"),
        (2, "a", "new"),
        (3, "a", None),
        (4, None, "new"),
    ]
    table = Table(spark, output_dir, ["day"]).replace(
        spark.createDataFrame(unchanged_rows + stale_rows, schema)
    )
    unaffected_folders = (
        table.current().only(lambda partition: partition == ("e",)).folders
    )

    with patch.object(table, "_write", wraps=table._write) as write_spy:
        merge.merge_into_partitions(
            table, spark.createDataFrame(update_rows, schema), "id"
        )

    written_df, is_prepartitioned = write_spy.call_args.args
    written_df.explain()
    assert is_prepartitioned and capsys.readouterr().out.count("Exchange") == 1
    assert_same_rows(
        table.read(), spark.createDataFrame(unchanged_rows + update_rows, schema)
    )
    assert set(unaffected_folders) < set(table.current().folders)


def test_growth_by_customer_segment_scales_task_count(
    spark, busy_dir, tables_are_large, widest_stage
):
    result = analytics.growth_by_customer_segment(spark, busy_dir)

    assert_same_rows(result, fetch_sql_rows("growth_by_customer_segment", busy_dir))
    assert widest_stage() > 4 * SESSION_PARTITIONS


def test_growth_cube_scales_task_count(spark, busy_dir, tables_are_large, widest_stage):
    result = analytics.growth_cube(spark, busy_dir)

    assert_same_rows(result, fetch_sql_rows("growth_cube", busy_dir))
    assert widest_stage() > 4 * SESSION_PARTITIONS


def test_build_customer_features_scales_task_count(
    spark, busy_dir, tables_are_large, widest_stage
):
    features_df = customer_traits(Star.from_raw(spark, busy_dir)["fct_orders"])

    assert sum(row.orders for row in features_df.collect()) == sum(
        i % 503 < 500 for i in range(4000)
    )
    assert widest_stage() > 4 * SESSION_PARTITIONS


def test_referential_integrity_alerts_scales_task_count(
    spark, busy_dir, tables_are_large, widest_stage
):
    result = referential_integrity_alerts(spark, busy_dir)

    assert_same_rows(result, fetch_sql_rows("referential_integrity_alerts", busy_dir))
    assert widest_stage() > 4 * SESSION_PARTITIONS


def test_clustering_scales_sort_tasks_without_adding_files(
    spark, output_dir, monkeypatch
):
    num_days = 4 * spark.sparkContext.defaultParallelism
    df = spark.range(100 * num_days).selectExpr(
        "id", f"date_add(DATE '2025-01-01', int(id % {num_days})) AS day"
    )
    fact_table = Table(spark, output_dir, ["day"]).replace(df)
    monkeypatch.setattr(clustering, "_BYTES_PER_SORT", min(fact_table.sizes().values()))

    clustering.cluster_table(fact_table, ["id"], 128 << 20)

    writer_task_ids = [
        path.rsplit("/part-", 1)[1][:5] for path in fact_table.read().inputFiles()
    ]
    assert (
        len(writer_task_ids) == num_days and len(set(writer_task_ids)) > num_days // 2
    )
    assert_same_rows(fact_table.read(), df)
