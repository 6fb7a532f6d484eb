"""Size guards, partitioning and join helpers for data of unknown size or skew."""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ticketmill.errors import Refused
from ticketmill.sources.files import observe_metrics, write_parquet
from ticketmill.sources.scratch import new_scratch_location

_MAX_BROADCAST_ROWS = 100_000
_MAX_BROADCAST_FILE_BYTES = 8 * 2**20

_MAX_KEY_RANGES = 64

# Keys with at least this fraction of the rows are salted. Adaptive query execution (AQE) handles milder skew.
_HOT_KEY_FRACTION = 0.02

# Sorting this many rows of ids and labels takes a few tens of MB.
_ROWS_PER_PARTITION = 200_000
_MAX_HOT_KEYS = 10_000


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame. Raise `Refused` rather than truncate if it has more than `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise Refused(f"Found more than {limit:,} {description}.")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int = _MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if its row count and file size are within the limits."""
    folder = new_scratch_location(df.sparkSession, "side")
    observed_df, metrics = observe_metrics(df, count=F.count("*"))
    materialized_df = write_parquet(observed_df, folder)
    is_small = (
        metrics.get["count"] <= max_rows and folder.size() <= _MAX_BROADCAST_FILE_BYTES
    )
    return F.broadcast(materialized_df) if is_small else materialized_df


def join_ticket_texts(df: DataFrame, tickets: DataFrame, id_column: str) -> DataFrame:
    """Join each ticket's `text` onto `df`, using `id_column` as the join key.

    A small `df` is broadcast to avoid shuffling the texts. A join hint prevents broadcasting the texts,
    which Spark might otherwise do because its size estimates assume that strings are short.
    """
    texts = tickets.select(F.col("id").alias(id_column), "text").hint("shuffle_merge")
    return broadcast_if_small(df).join(texts, id_column)


def ensure_min_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan before expensive parsing if it has fewer input files than the cluster has cores.

    A Parquet file with a single row group is read by one task regardless of size. Tables with enough files
    are returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores, key) if len(df.inputFiles()) < num_cores else df


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a single-file scratch table to one partition so that grouping and sorting need no shuffle."""
    return df.coalesce(1) if len(df.inputFiles()) == 1 else df


def coalesce_for_aggregation(df: DataFrame) -> DataFrame:
    """Coalesce partitions, without a shuffle, before an aggregation with few groups and large buffers.

    Every task sends its own partial aggregate, such as a sketch or a vector, to the few final aggregation
    tasks. Coalescing makes the number of partial aggregates scale with cluster size rather than data size.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(spark.sparkContext.defaultParallelism, _shuffle_partitions(spark))
    )


class KeySet:
    """The distinct keys of a small batch, used to look up matching rows in large stored tables.

    The key ranges are pushed down to the Parquet scan for data skipping. Since new rows tend to have new
    ids, a batch usually reads only the most recent part of a table, and a late-arriving id adds only its
    own range. The batch is evaluated more than once, so it should be cheap to read.
    """

    def __init__(self, batch: DataFrame, column: str):
        keys = batch.select(F.col(column).alias("_key")).dropna()
        self._values = keys.distinct()
        # Both bucketing schemes yield at most tens of thousands of buckets, regardless of the keys.
        if isinstance(batch.schema[column].dataType, IntegralType):
            bucket = F.floor(256 * F.asinh("_key"))
        else:
            bucket = F.substring(F.col("_key").cast("binary"), 1, 2)
        bucket_bounds = keys.groupBy(bucket).agg(F.min("_key"), F.max("_key")).collect()
        self.ranges = _merge_nearby_ranges(
            sorted((low, high) for _, low, high in bucket_bounds)
        )

    def find(self, stored_df: DataFrame, column: str) -> DataFrame:
        in_ranges = reduce(
            or_,
            (F.col(column).between(*bounds) for bounds in self.ranges),
            F.lit(False),
        )
        return stored_df.filter(in_ranges).join(
            self._values, F.col(column) == F.col("_key"), "left_semi"
        )


def _merge_nearby_ranges(ranges: list[tuple]) -> list[tuple]:
    """Cap the number of sorted ranges by merging across gaps of at most 1 / `_MAX_KEY_RANGES` of the total span."""

    def to_ordinal(key: int | str | bytes) -> int:
        if isinstance(key, int):
            return key
        return int.from_bytes(
            (key.encode() if isinstance(key, str) else key)[:8].ljust(8, b"\0")
        )

    merged = ranges[:1]
    for low, high in ranges[1:]:
        if (
            to_ordinal(low) - to_ordinal(merged[-1][1]) - 1
        ) * _MAX_KEY_RANGES > to_ordinal(ranges[-1][1]) - to_ordinal(ranges[0][0]):
            merged.append((low, high))
        else:
            merged[-1] = (merged[-1][0], high)
    return merged


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to distribute their fact rows across tasks.

    The first join key must be an integer column. One pass over it finds up to 50 hot keys. Their lookup
    rows are replicated once per salt value, and their fact rows are salted by hashing `spread_by`.
    All other rows join as usual.
    """
    keys = coalesce_for_aggregation(facts.select(on[0]).dropna())
    hot_keys = keys.stat.freqItems([on[0]], _HOT_KEY_FRACTION).first()[0]
    if not hot_keys:
        return facts.join(lookup, list(on), how)

    num_salts = _shuffle_partitions(facts.sparkSession)
    is_hot = F.expr(f"`{on[0]}` IN ({', '.join(map(str, hot_keys))})")
    fact_salt = F.when(is_hot, F.pmod(F.hash(spread_by), F.lit(num_salts))).otherwise(0)
    lookup_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted_facts = facts.withColumn("_salt", fact_salt)
    return salted_facts.join(
        lookup.withColumn("_salt", lookup_salt), [*on, "_salt"], how
    ).drop("_salt")


def repartition_skewed(
    df: DataFrame, key: str, shrink: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition narrow rows by an integer key, pre-aggregating hot keys with `shrink`.

    One pass counts the rows and finds keys that would each fill more than a tenth of a partition. Key
    frequencies are approximate, so the caller's result must not depend on which keys are pre-aggregated.
    The partition count is based on the row count, because AQE uses compressed size and would overload tasks.
    """
    top_keys = F.expr(f"approx_top_k(`{key}`, {_MAX_HOT_KEYS}, {_MAX_HOT_KEYS})")
    row_count, key_counts = (
        coalesce_for_aggregation(df.select(key)).agg(F.count("*"), top_keys).first()
    )
    num_partitions = max(
        _shuffle_partitions(df.sparkSession), math.ceil(row_count / _ROWS_PER_PARTITION)
    )
    hot_keys = [
        value for value, count in key_counts if count > row_count / num_partitions / 10
    ]
    if hot_keys:
        is_hot = F.col(key).isNull() | F.col(key).isin(
            [value for value in hot_keys if value is not None]
        )
        df = df.filter(~is_hot).unionByName(shrink(df.filter(is_hot)))
    return df.repartition(num_partitions, key)


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
