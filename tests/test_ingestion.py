"""Tests for landing, validating and loading extract files. All file contents are synthetic."""

import csv
import io
import random
import re
from datetime import date
from pathlib import Path

import pytest

from cabinmart.plans.queries import (
    ingest_daily_extracts,
    load_order_extracts,
    release_held_runs,
)
from cabinmart.sources.lake import Lake
from cabinmart.sources.landing import LandingZone, read_records
from cabinmart.sources.schemas import AEROPLANE_MODELS
from tests.compare import assert_same_rows, collect_by_key, to_sorted_tuples
from tests.market import (
    add_file,
    parse_timestamp,
    build_dirty_tables,
    expected_columns,
    make_extract,
    write_tables,
)


@pytest.fixture(scope="module")
def ingested(spark, awkward_dir, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("ingested")))
    ingest_daily_extracts(spark, awkward_dir, lake.root)
    return lake


def read_landing_files(root):
    return {
        path: path.read_bytes()
        for path in Path(root).glob(
            "landing/source=*/ingestion_date=*/run_id=*/*.parquet"
        )
    }


def test_every_file_is_landed_once_and_unchanged(spark, ingested):
    landed_df = LandingZone(spark, ingested.path("landing")).read()

    expected = {
        file_id: (run_id, text)
        for file_id, _, _, run_id, _, text in build_dirty_tables()["extract_files"]
    }
    assert collect_by_key(landed_df, "file_id", "run_id", "csv_text") == expected
    assert Path(
        ingested.path("landing/source=order/ingestion_date=2025-08-01/run_id=broken")
    ).is_dir()
    assert list(
        Path(ingested.root).glob(
            "landing/*/*/run_id=manual__2025-08-02T06%3A00%3A00+00%3A00"
        )
    )


def test_invalid_file_blocks_only_its_own_run(ingested):
    runs_df = ingested.table("logs", "runs").read().where("source_name = 'order'")

    assert collect_by_key(
        runs_df,
        "run_id",
        "status",
        "file_count",
        "blocking_files",
        "record_count",
        "loaded_rows",
    ) == {
        "daily": ("loaded", 2, 0, 3, 3),
        "manual__2025-08-02T06:00:00+00:00": ("loaded", 1, 0, 1, 1),
        "broken": ("failed", 2, 1, 2, 0),
        "": ("held", 1, 1, 1, 0),
        "../up": ("failed", 1, 1, 1, 0),
    }


def test_all_schema_changes_are_logged(ingested):
    assert to_sorted_tuples(
        ingested.table("logs", "schema_changes").read()[
            "file_id", "column_name", "finding", "action"
        ]
    ) == [
        (8, "Sales Channel", "new_nullable_column", "allow"),
        (10, "Status", "missing_column", "fail"),
        (10, "status", "new_nullable_column", "allow"),
        (11, "Tax", "new_required_column", "hold"),
        (12, "Order ID", "type_change", "fail"),
        (13, None, "unknown_source", "fail"),
    ]


def test_fields_are_mapped_by_header_name(ingested):
    orders_df = ingested.table("raw", "raw_orders").read()

    assert to_sorted_tuples(orders_df.select(orders_df.columns[:7])) == [
        (1, 1, 1, "100", "1A", "Booked", None),
        (1, 1, 1, "100", "1A", "Booked", None),
        (2, None, 9, "n/a", None, None, None),
        (3, 1, 1, "12,50", '1"B', " Cancelled ", "web"),
    ]


def test_records_round_trip_through_standard_csv(spark):
    rng = random.Random(1)
    headers = [field.header for field in AEROPLANE_MODELS.expected]
    files, expected = [], []
    for _ in range(40):
        records = [
            {
                name: "".join(rng.choices(' ,"\\\tä;x', k=rng.randrange(5)))
                for name in headers
            }
            for _ in "abc"
        ]
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            rng.sample(headers, len(headers)),
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writeheader()
        writer.writerows(records)
        files.append(
            (
                (
                    buffer.getvalue().rstrip("\r\n")
                    if rng.random() < 0.5
                    else buffer.getvalue()
                ),
            )
        )
        expected += [
            tuple(record[name] or None for name in headers) for record in records
        ]

    assert_same_rows(
        read_records(spark.createDataFrame(files, "csv_text string"), AEROPLANE_MODELS),
        expected,
    )


def test_long_quoted_field_is_not_truncated(spark):
    escaped_name = 'a ""long"", name' * 20_000
    files_df = spark.createDataFrame(
        [(f'aircraft_model,max_seats\n"{escaped_name}",7',)], "csv_text string"
    )

    record = read_records(files_df, AEROPLANE_MODELS).first()

    assert (record.aircraft_model, record.max_seats) == (
        escaped_name.replace('""', '"'),
        "7",
    )


def test_landed_run_is_immutable(spark, tmp_path, output_dir, caplog):
    initial_file = make_extract(1, "order", "1,1,1,10,1A,Booked")
    load_order_extracts(
        spark,
        write_tables(tmp_path / "first", extract_files=[initial_file]),
        output_dir,
    )
    landed_files = read_landing_files(output_dir)

    late_file = make_extract(2, "order", "2,1,1,10,1B,Booked")
    redelivery_dir = write_tables(
        tmp_path / "second", extract_files=[initial_file, late_file]
    )
    orders_df = load_order_extracts(spark, redelivery_dir, output_dir)

    assert read_landing_files(output_dir) == landed_files
    assert collect_by_key(orders_df, "order_id", "file_id") == {1: 1}
    assert "1 files came after their run was landed" in caplog.text
    late_files_df = Lake(spark, output_dir).table("logs", "late_files").read()
    assert collect_by_key(late_files_df, "file_id", "run_id", "csv_text") == {
        2: ("daily", late_file[-1])
    }


def test_ingesting_one_date_does_not_read_other_partitions(spark, tmp_path, output_dir):
    files = [
        make_extract(day, "order", f"{day},1,1,10,1A,Booked", day=f"2025-08-0{day}")
        for day in (1, 2)
    ]
    data_dir = write_tables(tmp_path / "in", extract_files=files)
    ingest_daily_extracts(spark, data_dir, output_dir, last_date=date(2025, 8, 1))
    for file in Path(output_dir).glob("**/ingestion_date=2025-08-01/*/*.parquet"):
        file.write_text("damaged for the test")

    runs_df = ingest_daily_extracts(
        spark, data_dir, output_dir, first_date=date(2025, 8, 2)
    )

    assert collect_by_key(runs_df, "ingestion_date", "loaded_rows") == {
        date(2025, 8, 2): 1
    }


def test_approval_releases_held_runs_and_backfills_earlier_rows(
    spark, tmp_path, output_dir, stop_before_publishing
):
    def make_customer_extract(customer_id, extra_values, *extra_columns):
        declared = [
            *expected_columns("customer"),
            *((name, "string", nullable) for name, nullable in extra_columns),
        ]
        header = ",".join(name for name, *_ in declared)
        return make_extract(
            customer_id,
            "customer",
            f"{customer_id},,,,{extra_values}",
            run=f"r{customer_id}",
            header=header,
            declared=declared,
        )

    consent_column = ("Consent Flag", False)
    files = [
        make_customer_extract(1, ", a@b.example", ("EMAIL", True)),
        make_customer_extract(2, ",unknown", consent_column),
        make_customer_extract(3, ",yes,19", consent_column, ("Tax", False)),
    ]
    job_args = (spark, write_tables(tmp_path / "in", extract_files=files), output_dir)
    with stop_before_publishing("runs", after_publications=1):
        release_held_runs(*job_args)

    assert to_sorted_tuples(release_held_runs(*job_args)) == [
        ("customer", 1, "loaded", 1, "Consent Flag", "unknown", True),
        ("customer", 1, "loaded", 1, "EMAIL", " a@b.example", False),
        ("customer", 2, "released", 2, "Consent Flag", "unknown", False),
        ("customer", 2, "released", 2, "EMAIL", None, False),
    ]
    add_file(
        job_args[1], "extract_files", [make_customer_extract(4, ",no", consent_column)]
    )
    assert collect_by_key(
        ingest_daily_extracts(*job_args).where("status != 'loaded'"), "run_id", "status"
    ) == {"r3": "held"}
    customers_df = Lake(spark, output_dir).table("raw", "raw_customers").read()
    assert collect_by_key(customers_df, "customer_id", "consent_flag") == {
        1: "unknown",
        2: "unknown",
        4: "no",
    }


def test_ingests_single_date_or_catches_up_date_range(spark, tmp_path, output_dir):
    files = [
        make_extract(
            day, "order", f"{day},1,1,10,1A,Booked", day=f"2025-08-0{day}", run="007"
        )
        for day in (1, 2, 4)
    ]
    files.append(
        make_extract(
            3,
            "order",
            "3,1,1,10,1A",
            day="2025-08-03",
            declared=expected_columns("order")[:-1],
        )
    )
    data_dir = write_tables(tmp_path, extract_files=files)

    def ingest(first_day, last_day):
        date_range = {
            "first_date": date(2025, 8, first_day),
            "last_date": date(2025, 8, last_day),
        }
        runs_df = ingest_daily_extracts(spark, data_dir, output_dir, **date_range)
        return {
            day.day: row_count
            for day, row_count in collect_by_key(
                runs_df, "ingestion_date", "loaded_rows"
            ).items()
        }

    assert ingest(2, 2) == {2: 1}
    assert ingest(1, 3) == {1: 1, 2: 1, 3: 0}
    orders_df = Lake(spark, output_dir).table("raw", "raw_orders").read()
    assert collect_by_key(orders_df, "order_id", "run_id") == {1: "007", 2: "007"}


def parse_raw_value(text, raw_type):
    if raw_type == "bigint":
        return int(text) if re.fullmatch(r" *[+-]?[0-9]+ *", text or "") else None
    return text or None
