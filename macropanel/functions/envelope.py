"""Parsing of the service's response envelope, the JSON array ``[metadata, records]``.

The two elements have different types, so each body is parsed once into a variant, and the records
are then cast to their declared schema. A field that does not match the schema becomes null without
affecting the rest of the body.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_SCHEMA = """struct<
    indicator: struct<id: string, value: string>,
    country: struct<id: string, value: string>,
    countryiso3code: string,
    date: string,
    value: variant>"""

_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_FOUR_DIGITS = r"\A[0-9]{4}\z"
_JSON_ARRAY_START = r"\A[ \t\r\n]*\["
_END_SENTINEL = "macropanel: end of body"


def parse_envelope(body: Column) -> Column:
    """Parse a response body into the variant used by the other functions in this module.

    Spark stops parsing after the first JSON value. To detect trailing content, the body is wrapped as
    ``[body, sentinel]``, which parses to that structure only if nothing follows the body's array.
    """
    wrapped_body = F.concat(F.lit("["), body, F.lit(f',"{_END_SENTINEL}"]'))
    return F.try_parse_json(F.when(body.rlike(_JSON_ARRAY_START), wrapped_body))


def is_well_formed(envelope: Column) -> Column:
    """Return true if the body was exactly one JSON array."""
    return F.try_variant_get(envelope, "$[1]", "string").eqNullSafe(_END_SENTINEL)


def get_metadata_integer(envelope: Column, field: str) -> Column:
    """Return a metadata field, or null if it is not a JSON integer."""
    return F.to_json(
        F.try_variant_get(envelope, f"$[0][0].{field}", "variant")
    ).try_cast("int")


def extract_records(envelope: Column) -> Column:
    """Return the records, or null if the body's second element is missing or not an array."""
    return F.try_variant_get(envelope, "$[0][1]", f"array<{RECORD_SCHEMA}>")


def count_records(envelope: Column) -> Column:
    """Count the records without reading their fields."""
    return F.coalesce(
        F.array_size(F.try_variant_get(envelope, "$[0][1]", "array<struct<>>")),
        F.lit(0),
    )


def parse_number(value: Column, value_str: Column) -> Column:
    """Parse a record's value as a double. Returns null unless it is a JSON number, quoted or not, or 'NaN'."""
    # An unquoted number that overflows a double reads as 'Infinity'; only its type distinguishes it from that string.
    is_parseable = (
        value_str.rlike(_JSON_NUMBER)
        | (value_str == "NaN")
        | (F.schema_of_variant(value) == "DOUBLE")
    )
    return F.when(is_parseable, value_str.try_cast("double"))


def parse_year(date: Column) -> Column:
    """Parse a record's date as a four-digit year. Returns null for other formats, such as quarters and months."""
    return F.when(date.rlike(_FOUR_DIGITS), date.try_cast("int"))
