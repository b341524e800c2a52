"""Table writes are atomic and merges by key are idempotent."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cabinmart.operators.merge import apply_updates, merge_into, merge_into_partitions
from cabinmart.sources.lake import Lake
from cabinmart.sources.tables import Table
from tests.compare import to_sorted_tuples

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 7, day) for day in (7, 8, 9))


@pytest.fixture
def days(spark):
    return lambda *rows: spark.createDataFrame(rows, "id bigint, day date").coalesce(1)


@pytest.fixture
def table(spark, output_dir):
    return Table(spark, output_dir, ["day"])


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reads_have_snapshot_isolation(table, days):
    snapshot_df = table.replace(days((1, MONDAY), (2, None))).read()

    table.replace(days((3, TUESDAY)))

    assert to_sorted_tuples(snapshot_df) == [(1, MONDAY), (2, None)]
    assert to_sorted_tuples(table.read()) == [(3, TUESDAY)]


def test_failed_write_leaves_table_unchanged(table, days):
    table.replace(days((1, MONDAY)))

    with pytest.raises(Exception, match="task lost"):
        table.replace(
            days((2, TUESDAY)).withColumn(
                "id", F.raise_error("task lost").cast("bigint")
            )
        )

    assert to_sorted_tuples(table.read()) == [(1, MONDAY)]


def test_publish_rejects_stale_draft_after_concurrent_write(spark, table, days):
    stale_draft = table.draft(days((1, MONDAY)))
    Table(spark, table.path, ["day"]).replace(days((2, TUESDAY)))

    with pytest.raises(FileExistsError):
        table.publish(stale_draft)

    assert to_sorted_tuples(table.read()) == [(2, TUESDAY)]


def test_empty_table_preserves_schema(table, days):
    stored_df = table.replace(days()).read()

    assert stored_df.dtypes == days().dtypes
    assert stored_df.isEmpty()


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(
    spark, table, days
):
    table.overwrite_partitions(days((1, MONDAY)))
    table.overwrite_partitions(days((2, TUESDAY)).withColumn("channel", F.lit("web")))
    table.overwrite_partitions(days().withColumn("unused", F.lit(1)))

    assert to_sorted_tuples(table.read()) == [
        (1, MONDAY, None, None),
        (2, TUESDAY, "web", None),
    ]
    assert to_sorted_tuples(spark.sql(table.as_sql())) == to_sorted_tuples(table.read())
    with pytest.raises(ValueError, match="Column channel is string"):
        table.overwrite_partitions(days((3, MONDAY)).withColumn("channel", F.lit(7)))


def test_overwrite_partitions_does_not_duplicate_rows(table, days):
    table.overwrite_partitions(days((1, MONDAY))).overwrite_partitions(
        days((1, MONDAY), (2, TUESDAY))
    )

    assert to_sorted_tuples(table.read()) == [(1, MONDAY), (2, TUESDAY)]


def test_replace_partitions_clears_matching_partitions_without_new_rows(table, days):
    def is_after_monday(partition):
        return (partition[0] or "") > MONDAY.isoformat()

    table.replace(days((1, MONDAY), (2, TUESDAY), (3, None))).replace_partitions(
        days((4, WEDNESDAY)), is_after_monday
    )

    assert to_sorted_tuples(table.read()) == [(1, MONDAY), (3, None), (4, WEDNESDAY)]
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions(days((5, MONDAY)), is_after_monday)


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, table, days):
    table.replace(days((1, MONDAY))).replace(days((2, MONDAY)))

    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.path)


def test_catalog_table_tracks_latest_published_version(
    spark, output_dir, days, stop_before_publishing
):
    Lake(spark, output_dir).name("shop")
    table = (
        Lake(spark, output_dir)
        .table("marts", "visits", "day")
        .replace(days((1, MONDAY)))
    )
    with stop_before_publishing("visits"):
        table.replace(days((2, MONDAY)))
    assert to_sorted_tuples(spark.table("shop_marts.visits")) == [(1, MONDAY)]

    merge_into_partitions(table, days((3, TUESDAY)), "id")

    assert to_sorted_tuples(spark.table("shop_marts.visits")) == [
        (1, MONDAY),
        (3, TUESDAY),
    ]
    with pytest.raises(ValueError, match="already published under the prefix shop"):
        Lake(spark, output_dir).name("other")


def test_merge_upserts_rows_idempotently(spark, output_dir, days):
    table = Table(spark, output_dir).replace(
        days((1, MONDAY), (2, MONDAY), (2, TUESDAY), (None, MONDAY))
    )

    for _ in range(2):
        merge_into(table, days((2, None), (3, TUESDAY), (None, TUESDAY)), ["id"])
        assert to_sorted_tuples(table.read()) == [
            (None, TUESDAY),
            (1, MONDAY),
            (2, None),
            (3, TUESDAY),
        ]


def test_merge_moves_rows_and_rewrites_only_affected_partitions(table, days):
    folders_before = (
        table.replace(days((1, MONDAY), (2, TUESDAY), (3, None), (4, None)))
        .current()
        .folders
    )

    merge_into_partitions(table, days((2, WEDNESDAY), (3, WEDNESDAY)), "id")

    assert to_sorted_tuples(table.read()) == [
        (1, MONDAY),
        (2, WEDNESDAY),
        (3, WEDNESDAY),
        (4, None),
    ]
    assert [
        folder.split("/")[1]
        for folder in table.current().folders
        if folder in folders_before
    ] == [f"day={MONDAY}"]


def test_highest_update_id_replaces_all_rows_for_key(spark, days):
    update_rows = [(9, 1, None), (9, 1, None), (5, 1, WEDNESDAY), (7, 3, TUESDAY)]
    updates_df = spark.createDataFrame(
        update_rows, "update_id bigint, id bigint, day date"
    )

    result = apply_updates(
        days((1, MONDAY), (1, TUESDAY), (2, MONDAY), (2, MONDAY), (None, MONDAY)),
        updates_df,
        "id",
    )

    assert to_sorted_tuples(result) == [
        (None, MONDAY),
        (1, None),
        (2, MONDAY),
        (2, MONDAY),
        (3, TUESDAY),
    ]
