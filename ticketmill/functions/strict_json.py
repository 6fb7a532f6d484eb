"""Strict JSON parsing into Spark VARIANT values, which preserve each field's JSON type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketmill.functions.columns import ColumnOrName


def get_json_field(text: ColumnOrName) -> Column:
    """Parse the entire text as a single JSON value, returning null if it is invalid.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text is
    wrapped in an array with its own hash appended as a sentinel. The sentinel is only parsed as the
    second element if nothing but whitespace follows the value.
    """
    sentinel = F.xxhash64(text)
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    is_valid = (F.try_variant_get(parsed_array, "$[1]", "bigint") == sentinel) & member(
        parsed_array, "$[2]"
    ).isNull()
    return F.when(is_valid, member(parsed_array, "$[0]"))


def member(value: ColumnOrName, path: str, data_type: str = "variant") -> Column:
    """Extract the value at a JSON path, or null if it is missing or can't be cast to `data_type`."""
    return F.try_variant_get(value, path, data_type)


def is_object(value: ColumnOrName) -> Column:
    return member(value, "$", "struct<>").isNotNull()


def is_string(value: ColumnOrName) -> Column:
    return F.schema_of_variant(value) == "STRING"
