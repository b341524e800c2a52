"""Small input tables for tests. All names, addresses, numbers and malformed values are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cabinmart.sources.schemas import SOURCES

SOURCE_BY_NAME = {source.name: source for source in SOURCES}

_TIMESTAMP_TYPE = pa.timestamp("us")
_RAW_TABLE_FIELDS = {
    source.table: [
        *(
            (field.column, pa.int64() if field.raw_type == "bigint" else pa.string())
            for field in source.expected
        ),
        ("ingested_at", _TIMESTAMP_TYPE),
    ]
    for source in SOURCES
}
_DECLARED_COLUMN_TYPE = pa.struct(
    [
        ("column_name", pa.string()),
        ("data_type", pa.string()),
        ("is_nullable", pa.bool_()),
    ]
)
_INPUT_TABLE_FIELDS = {
    **_RAW_TABLE_FIELDS,
    "order_updates": [("update_id", pa.int64()), *_RAW_TABLE_FIELDS["raw_orders"]],
    "trip_updates": [("update_id", pa.int64()), *_RAW_TABLE_FIELDS["raw_trips"]],
    "model_documents": [
        ("document_id", pa.int64()),
        ("json_text", pa.string()),
        ("received_at", _TIMESTAMP_TYPE),
    ],
    "extract_files": [
        ("file_id", pa.int64()),
        ("source_name", pa.string()),
        ("ingestion_date", pa.date32()),
        ("run_id", pa.string()),
        ("declared_columns", pa.list_(_DECLARED_COLUMN_TYPE)),
        ("csv_text", pa.string()),
    ],
    "cities": [
        *(
            (name, pa.string())
            for name in ("city_name", "country_name", "region_name", "time_zone")
        ),
        ("latitude", pa.float64()),
        ("longitude", pa.float64()),
    ],
}


def add_file(data_dir, table_name, rows):
    """Simulate a load by appending one Parquet file to an input table, and return the file path."""
    schema = pa.schema(_INPUT_TABLE_FIELDS[table_name])
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(arrow_table, path)
    return path


def write_tables(data_dir, **rows_by_table):
    """Write all input tables and return the data directory. Unspecified tables are written empty."""
    for table_name in _INPUT_TABLE_FIELDS:
        add_file(data_dir, table_name, rows_by_table.pop(table_name, []))
    assert not rows_by_table, f"Unknown tables: {list(rows_by_table)}"
    return str(data_dir)


def parse_timestamp(text):
    return datetime.fromisoformat(text)


def order(
    order_id,
    customer_id,
    trip_id,
    price="100",
    status="Finished",
    seat="1A",
    loaded="2025-06-01 02:00",
):
    return order_id, customer_id, trip_id, price, seat, status, parse_timestamp(loaded)


def make_trip(
    trip_id,
    start,
    end=None,
    cities=("Tallinn", "London"),
    aircraft=1,
    loaded="2025-06-01 01:00",
):
    return trip_id, *cities, aircraft, start, end, parse_timestamp(loaded)


def make_customer(
    customer_id,
    group=None,
    email=None,
    phone=None,
    name="Sam Example",
    loaded="2025-07-31 03:00",
):
    return customer_id, name, group, email, phone, parse_timestamp(loaded)


def model(name, seats, distance="5000", maker="Avia", loaded="2025-01-01"):
    return maker, name, seats, "9000", distance, " Jet ", parse_timestamp(loaded)


def make_extract(
    file_id,
    source_name,
    *records,
    run="daily",
    day="2025-08-01",
    header=None,
    declared=None,
):
    """Build an extract_files row. The header and declared columns default to the source's expected schema."""
    fields = (
        SOURCE_BY_NAME[source_name].expected if source_name in SOURCE_BY_NAME else ()
    )
    header = ",".join(field.header for field in fields) if header is None else header
    declared = expected_columns(source_name) if declared is None else declared
    return (
        file_id,
        source_name,
        date.fromisoformat(day),
        run,
        declared,
        "\n".join([header, *records]) + "\n",
    )


def expected_columns(source_name):
    return [
        (field.header, field.declared_type, True)
        for field in SOURCE_BY_NAME[source_name].expected
    ]


CITIES = [
    ("Tallinn", "Estonia", "Europe", "Europe/Tallinn", 59.44, 24.75),
    ("London", "United Kingdom", "Europe", "Europe/London", 51.51, -0.13),
    ("New York", "United States", "Americas", "America/New_York", 40.71, -74.01),
    ("São Paulo", "Brazil", "Americas", "America/Sao_Paulo", -23.55, -46.63),
    ("Typo Town", "Nowhere", None, "europe/london", 10.0, None),
    ("Zoneless", None, "Asia", None, 1.35, 103.82),
]


def build_valid_tables():
    """Build raw tables that pass every data test with severity 'error'. One overbooked trip triggers only a warning."""
    ingested_at = parse_timestamp("2025-07-31 03:00")
    return {
        "raw_customer_groups": [(1, "Company", "Acme", "R1", ingested_at)],
        "raw_customers": [
            make_customer(1, group=1),
            make_customer(2),
            make_customer(3),
        ],
        "raw_aeroplane_models": [model("Duo", "2", loaded="2025-07-31 03:00")],
        "raw_aeroplanes": [(1, "Avia", "Duo", ingested_at)],
        "raw_trips": [
            make_trip(1, "2025-07-10 08:00:00", "2025-07-10 09:00:00"),
            make_trip(2, "2025-07-30 08:00:00", "2025-07-30 09:00:00"),
        ],
        "raw_orders": [
            order(1, 1, 1, "100"),
            order(2, 2, 1, "50", "Cancelled"),
            *(
                order(order_id, order_id - 2, 2, "10", "Booked", f"{order_id}A")
                for order_id in (3, 4, 5)
            ),
        ],
    }


def build_dirty_tables():
    """Build all input tables with dirty data: nulls, duplicate rows, conflicting keys and unparseable values."""
    return {
        **_build_dirty_master_data(),
        "raw_trips": _build_dirty_trips(),
        "raw_orders": _build_dirty_orders(),
        **_build_dirty_updates(),
        "extract_files": _build_dirty_extracts(),
        "model_documents": _build_dirty_documents(),
        "cities": CITIES,
    }


def _build_dirty_master_data():
    ingested_at = parse_timestamp("2025-07-30 12:00")
    return {
        "raw_customer_groups": [
            (1, " Company ", " Acme ", " R1 ", ingested_at),
            (2, "Private Group", "Choir", None, ingested_at),
            (2, "Organisation", "Choir", "", ingested_at),
            (3, None, "Untyped", "R3", ingested_at),
            (4, "company", "No members", "R4", ingested_at),
            (None, "Company\t", None, None, ingested_at),
        ],
        "raw_customers": [
            make_customer(1, 1, " ÄNNE@Example.COM ", "+000 1", name=" Änne\t"),
            make_customer(2, 2, "änne@example.com", " +000 2 "),
            make_customer(3, None, "", "+000 2"),
            *[make_customer(4, 99, "  ", None, name=None)] * 2,
            make_customer(5, 3, "+000 1"),
            make_customer(6, 1, "six@example.com"),
            make_customer(6, 2, "seven@example.com"),
            make_customer(7, None, "seven@example.com"),
            make_customer(None, 98, "six@example.com", "+000 1"),
        ],
        "raw_aeroplane_models": [
            model("Duo", " 2 ", "1000"),
            model("Twenty", "+20"),
            model("Twice", "21"),
            model("Twice", "221", "9000"),
            model("Vague", "19.0", "9000 km"),
            model("Hollow", "0", "-5"),
            model("Minus", "-3", "3000000000"),
            model("Anonymous", "100", maker=None),
        ],
        "raw_aeroplanes": [
            (1, " Avia ", "Duo ", ingested_at),
            *[(2, "Avia", "Twenty", ingested_at)] * 2,
            (3, "Avia", "Twice", ingested_at),
            (4, "Avia", "Vague", ingested_at),
            (5, "Avia", "Hollow", ingested_at),
            (5, "Avia", "Minus", ingested_at),
            (6, "avia", "Duo", ingested_at),
            (None, None, "Anonymous", ingested_at),
        ],
    }


def _build_dirty_trips():
    departure_dates = [date(2025, 4, 1) + timedelta(offset) for offset in range(32)]
    return [
        *(
            make_trip(100 + i, f"{day} 08:00:00", f"{day} 09:00:00", aircraft=2)
            for i, day in enumerate(departure_dates)
        ),
        # Year boundary, followed by London's DST gap and overlap.
        make_trip(
            1, "2024-12-31 23:30:00", "2025-01-01 03:00:00", ("London", "New York"), 3
        ),
        make_trip(
            2, "2025-03-30T01:30:00", "2025-03-30T08:00:00", (" London ", "Tallinn")
        ),
        make_trip(
            3,
            " 2024-10-27 01:30:00 ",
            "2024-10-27 12:00:00",
            ("London", "São Paulo"),
            3,
        ),
        # An exact duplicate, followed by two conflicting rows with the same ID.
        *[make_trip(4, "2025-06-10 10:00:00", "2025-06-10 09:30:00")] * 2,
        make_trip(
            5, "2025-06-10 09:00:00", "2025-06-10 15:00:00", ("London", "New York")
        ),
        make_trip(
            5,
            "2025-07-24 00:00:00",
            "2025-08-20 15:00:00",
            ("New York", "São Paulo"),
            loaded="2025-07-29 01:00",
        ),
        make_trip(6, "TBD", "", ("São Paulo", "Zoneless"), 4),
        make_trip(
            7, "2025-02-30 10:00:00", "2025-03-01 10:00:00", (None, "London"), None
        ),
        make_trip(
            8, "2025-07-23 23:59:59", "2025-07-23 23:59:59", ("Typo Town", "london"), 5
        ),
        make_trip(
            9,
            "2025-08-05 10:00:00",
            "2025-08-05 12:00:00",
            ("London", "London"),
            loaded="2025-07-30 01:00",
        ),
        make_trip(10, "2025-06-26 10:00:00", None, ("A -> B", "C"), 77),
        make_trip(11, "2025-06-25 10:00:00", None, ("A", "B -> C"), 6),
        make_trip(None, "2025-07-25 10:00:00", "2025-07-25 11:00:00"),
    ]


def _build_dirty_orders():
    return [
        *(order(100 + i, 1 + i % 3, 100 + i, f"{200 + i % 5}") for i in range(32)),
        order(1, 1, 1, "1.005", " finished ", " 2b "),
        order(2, 2, 1, "-1.005", "BOOKED", "2B"),
        order(3, None, 1, "9999999999999999.99", "Cancelled", "2B"),
        *[order(4, 4, 2, "250", "Booked")] * 3,
        order(5, 5, 3, "n/a"),
        order(5, 6, 3, "2500.00", seat=""),
        order(6, 6, 4, "120,50", "Canceled", None),
        order(7, 404, 4, " 499.99\t", loaded="2025-07-01 00:00"),
        order(8, 1, 5, "1000", loaded="2025-06-18 02:00"),
        order(9, 2, 5, "0", "Cancelled", loaded="2025-07-28 00:00"),
        order(10, 3, 6, "10000000000000000", "Booked"),
        order(11, 3, 7, "", None),
        order(12, 1, 8, "75", loaded="2025-07-29 00:00"),
        order(13, 2, 9, "80", "Booked", loaded="2025-07-27 02:00"),
        order(14, 3, 9, None, "Refunded", loaded="2025-07-29 01:00"),
        order(15, 1, 404, "EUR 120", "Booked\t", loaded="2025-07-30 13:30"),
        order(16, 2, None, "60", "Cancelled"),
        order(17, None, 11, "30", loaded="2025-07-02 02:00"),
        *[order(None, 5, 2, "40", seat="9F")] * 2,
        order(None, None, None, None, None, None),
    ]


def _build_dirty_updates():
    return {
        "order_updates": [
            (3, *order(4, 4, 9, "300", "Booked", loaded="2025-08-02")),
            (1, *order(4, 4, 2, "250", "Cancelled", loaded="2025-08-05")),
            *[(4, *order(1, 1, 1, "1.005", "Cancelled", loaded="2025-08-02"))] * 2,
            (5, *order(5, None, None, None, None, None, loaded="2025-08-03")),
            (6, *order(50, 7, 12, "90", "Booked", loaded="2025-08-03")),
            (7, *order(12, 1, 8, "75.00", loaded="2025-08-04")),
        ],
        "trip_updates": [
            (2, *make_trip(5, "2025-08-10 10:00:00", aircraft=3, loaded="2025-08-02")),
            (1, *make_trip(5, "2025-08-09 10:00:00", loaded="2025-08-04")),
            *[(3, *make_trip(404, "2025-08-11 10:00:00", loaded="2025-08-03"))] * 2,
            (4, *make_trip(11, "TBD", loaded="2025-08-03")),
        ],
    }


def _build_dirty_extracts():
    order_columns = expected_columns("order")
    return [
        make_extract(
            1, "customer", '1,"Example, Sam",1,sam@example.com,', "x,No Id,,,"
        ),
        make_extract(2, "customer_group", "1,Company,Acme,R1"),
        make_extract(3, "aeroplane", "1,Avia,Duo"),
        make_extract(4, "aeroplane_model", "Avia,Duo,2,900,1000,Piston"),
        make_extract(
            5,
            "trip",
            "1,Tallinn,London,1,2025-08-03 08:00:00,2025-08-03 09:00:00",
            "2,London,Tallinn,1,TBD,",
        ),
        *[
            make_extract(
                6,
                "order",
                "1,1,1,100,1A,Booked",
                "1,1,1,100,1A,Booked",
                "",
                " +2 ,1.0,9,n/a",
            )
        ]
        * 2,
        make_extract(7, "order"),
        make_extract(
            8,
            "order",
            'web," Cancelled ",3,"12,50",1,1,"1""B"\r',
            day="2025-08-02",
            run="manual__2025-08-02T06:00:00+00:00",
            header='Sales Channel,Status,Order ID,"Price (EUR)",Trip ID,Customer ID,Seat No\r',
            declared=[
                *reversed(order_columns),
                ("Sales Channel", "string", True),
                (None, "string", False),
            ],
        ),
        make_extract(9, "order", "4,1,1,10,2A,Booked", run="broken"),
        make_extract(
            10,
            "order",
            "5,1,1,10,2B",
            run="broken",
            declared=[*order_columns[:-1], ("status", "string", True)],
        ),
        make_extract(
            11,
            "order",
            "6,1,1,10,2C,Booked",
            run="",
            declared=[*order_columns, ("Tax", "int", None)],
        ),
        make_extract(
            12,
            "order",
            "7,1,1,10,2D,Booked",
            run="../up",
            declared=[("Order ID", None, True), *order_columns[1:]],
        ),
        make_extract(
            13,
            "baggage",
            "1,20",
            header="ID,Weight",
            declared=[("ID", "bigint", False)],
        ),
    ]


def _build_dirty_documents():
    return [
        (
            1,
            json.dumps(
                {"Avia": {"Duo": {"max_seats": 2, "engine_type": "Piston"}}, "Idle": {}}
            ),
            parse_timestamp("2025-01-01"),
        ),
        (
            2,
            json.dumps(
                {" Avia": {"Duo": {"max_seats": 19.0}, "Trio": {"max_seats": "3"}}}
            ),
            parse_timestamp("2025-02-01"),
        ),
        (3, '{"Avia": {"Duo": {"max_seats": 4', parse_timestamp("2025-03-01")),
    ]
