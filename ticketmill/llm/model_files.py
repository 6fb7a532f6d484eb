"""Persistence for fitted classifiers, so that later batches of a corpus are scored by the same model.

A model is a dataclass of numpy arrays or of nested model dataclasses. Its size doesn't depend on the corpus.
It is stored as a Parquet table with one row per array, so loading it never executes code from the file.
"""

from collections.abc import Iterator, Mapping
from dataclasses import fields, is_dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from ticketmill.errors import Refused
from ticketmill.sources.files import escape_wildcards


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write a fitted toxicity or quality model to `path`, a directory that must not exist yet."""
    spark.createDataFrame(pa.Table.from_pylist(list(_to_rows(model)))).coalesce(
        1
    ).write.parquet(path)


def load_model[Model](
    spark: SparkSession, model_class: type[Model], path: str
) -> Model:
    """Load a model written by `save_model`. Raise `Refused` if it lacks a field of `model_class`."""
    arrays_df = spark.read.schema("name string, array binary").parquet(
        escape_wildcards(path)
    )
    try:
        return _from_rows(model_class, dict(arrays_df.dropna().collect()))
    except KeyError as missing_key:
        raise Refused(
            f"{path} holds no {model_class.__name__}: it lacks {missing_key}."
        ) from None


def _to_rows(model: object, prefix: str = "") -> Iterator[dict]:
    for field in fields(model):
        name = prefix + field.name
        value = getattr(model, field.name)
        if is_dataclass(value):
            yield from _to_rows(value, f"{name}.")
        else:
            np.save(buffer := BytesIO(), value, allow_pickle=False)
            yield {"name": name, "array": buffer.getvalue()}


def _from_rows[Model](
    model_class: type[Model], arrays: Mapping[str, bytes], prefix: str = ""
) -> Model:
    def load_field(name: str, field_type: type) -> object:
        if is_dataclass(field_type):
            return _from_rows(field_type, arrays, f"{name}.")
        return np.load(BytesIO(arrays[name]), allow_pickle=False)

    return model_class(
        *(load_field(prefix + field.name, field.type) for field in fields(model_class))
    )
