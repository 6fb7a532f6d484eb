"""Helpers for building column expressions."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal. Unlike with `lit`, the number of JVM calls doesn't grow with the element count."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def lookup(
    mapping: Mapping[str, object], key: ColumnOrName, value_type: str = "string"
) -> Column:
    """Look up `key` in a small Python mapping, returning null if it is missing."""
    return F.try_element_at(
        nested_literal(dict(mapping), f"map<string, {value_type}>"), as_column(key)
    )


def zero_if_null(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def share(condition: ColumnOrName) -> Column:
    """Aggregate function: return the fraction of rows where the condition is true, ignoring nulls."""
    return F.avg(as_column(condition).cast("int"))


def sum_if(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Aggregate function: sum `value` over rows matching the condition, returning 0 if none match."""
    return zero_if_null(F.sum(F.when(as_column(condition), as_column(value))))


def most_frequent_label(label: ColumnOrName, count: ColumnOrName) -> Column:
    """Aggregate function: given one row per label, return the most frequent label (the smallest on a tie)."""
    return F.min_by(label, F.struct(-as_column(count), label))


def bucket_index(fraction: ColumnOrName, num_buckets: int) -> Column:
    """Return the largest k such that k / num_buckets <= fraction, clamped to [-1, num_buckets].

    `floor(fraction * num_buckets)` would misassign values near a boundary due to floating-point rounding.
    """
    clamped = F.least(F.greatest(fraction, F.lit(-1 / num_buckets)), F.lit(1.0))
    nearest_index = F.rint(clamped * num_buckets)
    index = nearest_index - (clamped < nearest_index / num_buckets).cast("int")
    return F.when(as_column(fraction).isNotNull(), index.cast("int"))
