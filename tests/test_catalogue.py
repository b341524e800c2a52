"""Test flattening nested JSON into the typed aircraft catalogue. The malformed documents are synthetic."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from cabinmart.plans import queries
from cabinmart.sources.catalogues import read_models_csv, write_models_csv
from cabinmart.sources.lake import Lake
from tests.compare import (
    assert_same_rows,
    collect_by_key,
    to_sorted_tuples,
    fetch_sql_rows,
)
from tests.market import parse_timestamp, write_tables

ATTRIBUTES = ["max_seats", "max_weight", "max_distance", "engine_type"]
FLAT_COLUMNS = ["manufacturer", "aircraft_model", *ATTRIBUTES]


def write_model_documents(data_dir, *json_texts):
    return write_tables(
        data_dir,
        model_documents=[
            (document_id, text, parse_timestamp("2025-01-01"))
            for document_id, text in enumerate(json_texts)
        ],
    )


def test_flatten_preserves_raw_values(spark, tmp_path):
    json_text = r"""{
        " Écho ": {"a\"b": {"max_seats": 19.50, "max_weight": 1E3, "max_distance": " 7 ", "colour": "red"}},
        "Avia": {
            "Odd": {"max_seats": [1, 2.0], "max_weight": {"kg": "ä"}, "max_distance": true, "engine_type": null},
            "Bare": {"specs": {"max_seats": 4}}
        },
        "Idle": {}
    }"""

    assert to_sorted_tuples(
        queries.flatten_model_documents(
            spark, write_model_documents(tmp_path, json_text)
        )
    ) == [
        (0, " Écho ", 'a"b', "19.50", "1E3", " 7 ", None),
        (0, "Avia", "Bare", None, None, None, None),
        (0, "Avia", "Odd", "[1,2.0]", '{"kg":"ä"}', "true", None),
    ]


def test_duplicate_json_key_overwrites_earlier_value(spark, tmp_path):
    data_dir = write_model_documents(
        tmp_path,
        '{"A": {"old": {}}, "A": 7, "A": {"new": {"max_seats": 1}}}',
        '{"A": {"m": {"max_weight": 5}, "m": {"max_seats": 1, "max_seats": 2}}}',
    )

    assert to_sorted_tuples(queries.flatten_model_documents(spark, data_dir)) == [
        (0, "A", "new", "1", None, None, None),
        (1, "A", "m", "2", None, None, None),
    ]


def test_malformed_documents_are_rejected_and_reported(
    spark, tmp_path, output_dir, caplog
):
    valid_docs = ['{"A": {"m": {}}}', "{}"]
    malformed_docs = [
        "",
        "[]",
        "null",
        '{"A": {"m": {}}',
        '{"A": {"m": {}}} junk',
        "{'A': {'m': {}}}",
        '{"A": {"m": {"max_seats": NaN}}}',
        '{"A": {"m": {}}, "B": null}',
        '{"A": {"m": {}, "n": "{}"}}',
    ]
    data_dir = write_model_documents(tmp_path, *valid_docs, *malformed_docs)

    with caplog.at_level("INFO", "cabinmart"):
        models_df = queries.flatten_model_documents(spark, data_dir, output_dir)

    assert collect_by_key(models_df, "document_id", "aircraft_model") == {0: "m"}
    rejected_df = Lake(spark, output_dir).report("rejected_documents").read()
    assert sorted(collect_by_key(rejected_df, "document_id", "rejection")) == list(
        range(len(valid_docs), len(valid_docs) + len(malformed_docs))
    )
    assert_same_rows(queries.rejected_model_documents(spark, data_dir), rejected_df)
    assert "Wrote 1 aircraft model rows" in caplog.text


def test_csv_round_trip_preserves_text(spark, output_dir):
    texts = [
        "a,b",
        'say "hi"',
        '"',
        "  padded\t",
        "Žluťoučký 飛行機",
        "back\\slash\\",
        "#1",
        "two\nlines",
        "a\r\nb",
        None,
    ]
    rows = [
        (document_id, *[text] * len(FLAT_COLUMNS))
        for document_id, text in enumerate(texts)
    ]
    schema = ", ".join(
        ["document_id bigint", *(f"{name} string" for name in FLAT_COLUMNS)]
    )

    write_models_csv(
        spark.createDataFrame([*rows, (99, *[""] * len(FLAT_COLUMNS))], schema),
        output_dir,
    )

    assert to_sorted_tuples(read_models_csv(spark, output_dir)) == [
        *rows,
        (99, *[None] * len(FLAT_COLUMNS)),
    ]


def test_converts_json_files_to_standard_csv(spark, tmp_path):
    json_path = tmp_path / "models.json"
    csv_dir = tmp_path / "new" / "folder"
    json_path.write_text(
        json.dumps(
            {"Avia, Inc.": {"Duo": {"max_seats": 2, "engine_type": "Piston"}}}, indent=2
        )
    )

    queries.flatten_model_files(spark, str(json_path), csv_dir=str(csv_dir))

    (record,) = (
        row
        for file in csv_dir.glob("*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    )
    assert [record[name] for name in FLAT_COLUMNS] == [
        "Avia, Inc.",
        "Duo",
        "2",
        "",
        "",
        "Piston",
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        queries.flatten_model_files(spark, str(json_path), csv_dir=str(csv_dir))


def test_reads_external_csv_without_document_ids(spark, tmp_path):
    csv_path = tmp_path / "models.csv"
    csv_path.write_text(",".join(FLAT_COLUMNS) + "\r\nAvia,Duo,2,900,1000,Piston\r\n")

    models_df = read_models_csv(spark, str(csv_path), with_document_id=False)

    assert to_sorted_tuples(models_df) == [
        ("Avia", "Duo", "2", "900", "1000", "Piston")
    ]


def test_refresh_uses_latest_document_for_each_model(spark, tmp_path):
    def make_document(document_id, received_at, **models):
        return document_id, json.dumps({"Avia": models}), parse_timestamp(received_at)

    duplicate_models = {"Twin": {"max_seats": 7}, " Twin ": {"max_seats": 8}}
    data_dir = write_tables(
        tmp_path,
        model_documents=[
            make_document(
                9,
                "2025-01-01",
                Old={"max_seats": 1},
                Duo={"max_seats": 2, "engine_type": "Piston"},
            ),
            make_document(1, "2025-02-01", Duo={"max_seats": 3}),
            make_document(
                2,
                "2025-02-01",
                Duo={"max_seats": 4.0, "engine_type": ""},
                **duplicate_models,
                **{"": {}},
            ),
        ],
    )

    catalogue_df = queries.model_catalog_refresh(spark, data_dir)

    assert to_sorted_tuples(
        catalogue_df["aircraft_model_key", "max_seats", "engine_type", "document_id"]
    ) == [
        ("Avia||Duo", None, None, 2),
        ("Avia||Old", 1, None, 9),
        ("Avia||Twin", 7, None, 2),
        ("Avia||Twin", 8, None, 2),
    ]


def test_flatten_and_refresh_match_python_reference(spark, medium_dir, tmp_path):
    flattened_rows, latest_by_model = [], {}
    documents = pq.read_table(Path(medium_dir) / "model_documents.parquet").to_pylist()
    for document in sorted(
        documents, key=lambda row: (row["received_at"], row["document_id"])
    ):
        try:
            entries = [
                (
                    manufacturer,
                    name,
                    *(attributes.get(attribute) for attribute in ATTRIBUTES),
                )
                for manufacturer, models in json.loads(
                    document["json_text"], parse_int=str, parse_float=str
                ).items()
                for name, attributes in models.items()
            ]
        except (ValueError, AttributeError):
            continue
        flattened_rows += [(document["document_id"], *entry) for entry in entries]
        rows_by_model = {}
        for entry in (entry for entry in entries if entry[0] and entry[1]):
            row = (*(value or None for value in entry), document["received_at"])
            rows_by_model.setdefault(
                (entry[0].strip(" "), entry[1].strip(" ")), []
            ).append(row)
        latest_by_model.update(rows_by_model)
    expected_dir = write_tables(
        tmp_path,
        raw_aeroplane_models=[row for rows in latest_by_model.values() for row in rows],
    )

    assert_same_rows(queries.flatten_model_documents(spark, medium_dir), flattened_rows)
    catalogue_df = queries.model_catalog_refresh(spark, medium_dir).drop(
        "document_id", "received_at"
    )
    assert_same_rows(catalogue_df, fetch_sql_rows("stg_aeroplane_models", expected_dir))


def test_refresh_handles_empty_input(spark, empty_dir):
    assert queries.model_catalog_refresh(spark, empty_dir).isEmpty()
