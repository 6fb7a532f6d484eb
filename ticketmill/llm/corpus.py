"""Spark helpers shared by the operators: document keys, text UDFs, skew-safe aggregation and scratch space."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ticketmill.llm.texts import CHUNK_BYTES, pieces
from ticketmill.operators.numbering import number_rows
from ticketmill.session import register_pickle_by_value
from ticketmill.sources import scratch
from ticketmill.sources.files import write_parquet

ASCII_WHITESPACE = " \t\n\v\f\r"

_MIN_SALT_BUCKETS = 256
_BITMAP_WORDS = 2**20
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of previous cleanup settings, with one entry for each open workspace.
_saved_cleanup_settings: dict[SparkSession, list[str]] = {}
_cleanup_lock = threading.Lock()


class Corpus:
    """A table of documents, each with a unique integer `key` that preserves `doc_id` order.

    The key is usually `doc_id` itself. If any ids are null or duplicated, the table is rewritten once with row
    numbers as surrogate keys. Rows with the same id and text are then deduplicated. Rows with the same id but
    different texts are distinct documents, ordered by text digest. Null ids sort last.

    Input columns are renamed to positional names to avoid collisions with an operator's own columns.
    """

    def __init__(self, docs: DataFrame):
        self._names = docs.columns
        df = docs.toDF(*positional_names(docs.columns))
        self.doc_id = self.column("doc_id").cast("bigint")
        self.text = F.coalesce(self.column("text").cast("string"), F.lit(""))
        n_rows, n_ids = df.agg(F.count("*"), F.count_distinct(self.doc_id)).first()
        self.rows = (
            df.withColumn("key", self.doc_id) if n_ids == n_rows else self._ranked(df)
        )

    def _ranked(self, df: DataFrame) -> DataFrame:
        dedup_window = Window.partitionBy("id", "digest").orderBy("row_hash")
        dedup_cols = {
            "id": self.doc_id,
            "digest": F.sha2(self.text, 256),
            "row_hash": F.xxhash64(F.to_json(F.struct("*"))),
        }
        deduplicated = (
            df.withColumns(dedup_cols)
            .withColumn("delivery", F.row_number().over(dedup_window))
            .where("delivery = 1")
        )
        return number_rows(
            deduplicated, "key", [F.asc_nulls_last("id"), "digest"]
        ).select(*df.columns, "key")

    def column(self, name: str) -> Column:
        """Resolve an input column name to its positional column in `rows`."""
        return F.col(
            f"_{[input_name.lower() for input_name in self._names].index(name.lower())}"
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def texts(self) -> DataFrame:
        return self.rows.select("key", self.text.alias("text"))

    def attach(self, results: DataFrame, how: str = "left") -> DataFrame:
        """Join `results` on `key`, appending its columns to the input's. A hash join avoids sorting the texts."""
        result_cols = [name for name in results.columns if name != "key"]
        return self.rows.join(results.hint("shuffle_hash"), "key", how).select(
            *_restore_column_names(self._names, result_cols), *result_cols
        )


def positional_names(names: Sequence[str]) -> list[str]:
    return [f"_{index}" for index in range(len(names))]


def _restore_column_names(names: Sequence[str], exclude: Sequence[str]) -> list[Column]:
    return [
        F.col(positional).alias(name)
        for positional, name in zip(positional_names(names), names)
        if name.lower() not in exclude
    ]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def map_texts(
    docs: DataFrame,
    func: Callable[..., Mapping[str, np.ndarray | pa.Array]],
    schema: str,
    *args: Column,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `func(texts, *args)` to small batches of whole texts."""
    register_pickle_by_value()
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        parts = [pa.array([], arrow_type)]
        for row_slice, texts in pieces(columns[0], piece_bytes):
            results = pa.record_batch(
                dict(func(texts, *(column[row_slice] for column in columns[1:])))
            )
            parts.append(
                results.select(arrow_type.names).to_struct_array().cast(arrow_type)
            )
        return pa.concat_arrays(parts)

    result_struct = F.arrow_udf(compute_batch, spark_type)(text_or_empty(), *args)
    # `inline` blocks predicate pushdown, so filtering on the results doesn't evaluate the UDF twice.
    with_results = docs.select("*", F.inline(F.array(result_struct)))
    renamed = with_results.toDF(*positional_names(docs.columns), *spark_type.names)
    return renamed.select(
        *_restore_column_names(docs.columns, spark_type.names), *spark_type.names
    )


def with_group_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    min_expr: Column | None = None,
    **sums: Column,
) -> DataFrame:
    """Add `group_size`, and optionally the group's minimum of `min_expr` (as `lowest`) and `sums`, to each row.

    The aggregation and the join back are salted on the required `key` column, which spreads skewed groups over many
    tasks. There are about as many salts as tasks, since a group's partial aggregates are combined in a single task.
    """
    n_salts = max(
        _MIN_SALT_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    salted = df.withColumn("salt", F.pmod(F.xxhash64("key"), F.lit(n_salts)))
    group_window = Window.partitionBy(*group_cols)
    sums = {"group_size": F.lit(1), **sums}
    partial_aggs = [F.sum(expr).alias(name) for name, expr in sums.items()]
    final_aggs = {name: F.sum(name).over(group_window) for name in sums}
    if min_expr is not None:
        partial_aggs.append(F.min(min_expr).alias("lowest"))
        final_aggs["lowest"] = F.min("lowest").over(group_window)
    group_totals = (
        salted.groupBy(*group_cols, "salt").agg(*partial_aggs).withColumns(final_aggs)
    )
    return salted.join(group_totals, [*group_cols, "salt"]).drop("salt")


def prefilter_by_bitmap(df: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Return all rows whose `key` is in `filter_keys`, plus some false positives, without shuffling `df`.

    The keys are hashed into a broadcast bitmap. Its size is capped at 2**20 rows of two integers, so more
    keys only increase the false-positive rate. The caller must follow up with an exact join.
    """
    word_index = F.pmod(F.xxhash64("key"), F.lit(_BITMAP_WORDS))
    bit_mask = F.expr("shiftleft(1L, pmod(hash(key), 64))")
    bitmap = filter_keys.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(bit_mask).alias("sieve_bits")
    )
    is_set = (word_index == F.col("sieve_word")) & (
        bit_mask.bitwiseAND(F.col("sieve_bits")) != 0
    )
    return df.join(F.broadcast(bitmap), is_set, "left_semi")


@contextmanager
def workspace(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope and yield a function that saves the one result table that outlives it.

    All other scratch tables are deleted on exit, and shuffle files as soon as their job has written its table.
    """
    output_location = scratch.new_scratch_location(spark, purpose)
    register_pickle_by_value()
    with _eager_shuffle_cleanup(spark), scratch.scope():
        yield lambda df: write_parquet(df, output_location)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. Threads may exit in any order; the last one restores the original setting."""
    with _cleanup_lock:
        _saved_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _saved_cleanup_settings[spark].pop())
