"""Strict JSON parsing for a service that sometimes returns errors, HTML or truncated responses.

``from_json`` alone is lenient: it accepts single quotes, ignores trailing content after the first value, and
reads an object as a single-element array. These functions return null in all those cases. Values are
returned as strings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.binding import ColumnOrName, let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: ColumnOrName, keys: Iterable[str]) -> Column:
    """Parse a single well-formed JSON object into a struct with the given keys."""
    return _parse_strict(
        text, f"struct<{', '.join(f'`{key}`: string' for key in keys)}>"
    )


def parse_json_array(text: ColumnOrName) -> Column:
    """Parse a single well-formed JSON array into JSON strings, so that a bad element does not affect the others."""
    return _parse_strict(text, "array<string>")


def _parse_strict(text: ColumnOrName, data_type: str) -> Column:
    # Trailing content may be valid inside an object or inside an array, but never both, so check both wrappers.
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"is_whole":true}'))
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    parsed = F.from_json(
        wrapped, f"value {data_type}, is_whole boolean", _STRICT_JSON_OPTIONS
    )
    return let(
        parsed,
        lambda result: F.when(result["is_whole"] & is_single_value, result["value"]),
    )
