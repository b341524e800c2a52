"""Parse JSON catalogues of aircraft models, nested as manufacturer -> model -> attributes.

Parsing uses an Arrow UDF because Spark's `from_json` would alter values or accept invalid documents: it
normalizes numbers (19.50 becomes 19.5), can't distinguish the string "{}" from an object, and allows trailing data.
"""

from __future__ import annotations

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ATTRIBUTES = ("max_seats", "max_weight", "max_distance", "engine_type")
MODEL_COLUMNS = ("manufacturer", "aircraft_model", *ATTRIBUTES)

_MODELS_TYPE = pa.list_(pa.struct([(name, pa.string()) for name in MODEL_COLUMNS]))
_PARSE_RESULT_TYPE = pa.struct([("models", _MODELS_TYPE), ("rejection", pa.string())])


def parse_catalogue(json_text: Column) -> Column:
    """Parse a catalogue into a struct of `models` (all string fields) and a `rejection` reason if it is invalid."""

    @F.arrow_udf(from_arrow_type(_PARSE_RESULT_TYPE))
    def read_catalogues(texts: pa.Array) -> pa.Array:
        return pa.array(
            (read_catalogue(text.as_py()) for text in texts),
            _PARSE_RESULT_TYPE,
            size=len(texts),
        )

    return read_catalogues(json_text)


def read_catalogue(text: str) -> tuple[list[tuple], str | None]:
    """Return `(model_rows, None)`, or `([], reason)` for an invalid document. Duplicate keys keep the last value."""
    try:
        # Parse numbers as bytes to preserve their original formatting.
        catalogue = json.loads(
            text,
            parse_int=str.encode,
            parse_float=str.encode,
            parse_constant=_reject_json_constant,
        )
        return [
            tuple(
                map(
                    _encode_utf8,
                    (
                        manufacturer,
                        model,
                        *map(_require_object(attributes).get, ATTRIBUTES),
                    ),
                )
            )
            for manufacturer, models in _require_object(catalogue).items()
            for model, attributes in _require_object(models).items()
        ], None
    except (ValueError, RecursionError) as error:
        return [], str(error)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _require_object(value: object) -> dict:
    if not isinstance(value, dict):
        raise ValueError(
            "The catalogue, each manufacturer and each model must be objects"
        )
    return value


def _encode_utf8(value: object) -> bytes | None:
    if value is None or isinstance(value, bytes):
        return value
    # A JSON escape can produce a lone surrogate, which can't be encoded as UTF-8.
    return (value if isinstance(value, str) else _serialize_json(value)).encode(
        errors="replace"
    )


def _serialize_json(value: object) -> str:
    if isinstance(value, bytes):
        return value.decode()
    if isinstance(value, list):
        return "[" + ",".join(map(_serialize_json, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_serialize_json(key)}:{_serialize_json(member)}"
                for key, member in value.items()
            )
            + "}"
        )
    return json.dumps(value, ensure_ascii=False)
