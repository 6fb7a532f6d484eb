"""Scalable row numbering and running totals.

A global window runs in one task, and a window over a few large groups in only a few. Instead, rows are
range-partitioned into balanced, sorted partitions and materialized, which keeps partition assignments stable
even if executors are lost. Each partition's starting offset is then computed from per-partition totals.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.functions.columns import ColumnOrName, nested_literal
from ticketmill.sizing import broadcast_if_small
from ticketmill.sources.files import observe_metrics
from ticketmill.sources.scratch import materialize

# Number of low bits in which `monotonically_increasing_id` stores a row's position within its partition.
_POSITION_BITS = 33


def highest_id(df: DataFrame) -> int:
    """Return the maximum `id`, or 0 if the DataFrame is empty."""
    return df.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName] = (),
    within: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers as `output_col`, sorted by `order_by` and counting from `start` per `within` group.

    The `within` columns must not be null. Without ordering or grouping, rows are numbered in input order,
    with a single evaluation of `df` and no shuffle.
    """
    indexed_df = _materialize_with_positions(df, [*within, *order_by])
    offsets = _compute_partition_offsets(indexed_df, F.count("*"))
    numbered_df = indexed_df.withColumn(
        output_col, _lookup_partition_offset(offsets) + F.col("_position")
    )
    if within:
        numbered_df = _reset_per_group(
            numbered_df, output_col, within, F.min(output_col)
        )
    return numbered_df.withColumn(output_col, F.col(output_col) + start).drop(
        "_partition", "_position"
    )


def add_unique_ids(df: DataFrame, output_col: str) -> DataFrame:
    """Add unique positive ids, possibly with gaps, as `output_col`. Runs one job, which materializes the rows."""
    observed_df, observation = observe_metrics(
        _add_partition_positions(df), last=F.max("_partition")
    )
    indexed_df = materialize(observed_df, "numbered")
    unique_id = (
        F.col("_position") * ((observation.get["last"] or 0) + 1)
        + F.col("_partition")
        + 1
    )
    return indexed_df.withColumn(output_col, unique_id).drop("_partition", "_position")


def top_n_per_group(
    df: DataFrame,
    output_col: str,
    limit: int,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str],
) -> DataFrame:
    """Return the first `limit` rows of each `within` group, numbered from 1 in `output_col`.

    For small limits a plain window is enough, as Spark applies the group limit in each task before the shuffle.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*within).orderBy(*order_by)),
        )
    else:
        ranked_df = number_rows(df, output_col, order_by, within)
    return ranked_df.filter(F.col(output_col) <= limit).withColumn(
        output_col, F.col(output_col).cast("bigint")
    )


def add_running_total(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum of the integer `value_col` as `output_col`, sorted by `order_by`.

    The sum resets for each `within` group. Neither `value_col` nor the `within` columns may be null.
    """
    indexed_df = _materialize_with_positions(df, [*within, *order_by])
    offsets = _compute_partition_offsets(indexed_df, F.sum(value_col))
    window = (
        Window.partitionBy("_partition")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = indexed_df.repartitionById(len(offsets), "_partition").withColumn(
        output_col, _lookup_partition_offset(offsets) + F.sum(value_col).over(window)
    )
    if within:
        group_offset = F.min_by(
            F.col(output_col) - F.col(value_col), F.struct("_partition", "_position")
        )
        cumulative_df = _reset_per_group(
            cumulative_df, output_col, within, group_offset
        )
    return cumulative_df.drop("_partition", "_position")


def _materialize_with_positions(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    return materialize(
        _add_partition_positions(df.orderBy(*order_by) if order_by else df), "numbered"
    )


def _add_partition_positions(df: DataFrame) -> DataFrame:
    position = F.monotonically_increasing_id().bitwiseAND(2**_POSITION_BITS - 1)
    return df.withColumns({"_partition": F.spark_partition_id(), "_position": position})


def _compute_partition_offsets(indexed_df: DataFrame, agg_expr: Column) -> list[int]:
    """Return each partition's offset: the sum of `agg_expr` over all preceding partitions."""
    totals = dict(indexed_df.groupBy("_partition").agg(agg_expr).collect())
    return list(
        accumulate(
            (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
        )
    )


def _lookup_partition_offset(offsets: list[int]) -> Column:
    return F.get(nested_literal(offsets, "array<bigint>"), "_partition")


def _reset_per_group(
    df: DataFrame, output_col: str, within: Sequence[str], group_offset: Column
) -> DataFrame:
    offsets_df = broadcast_if_small(
        df.groupBy(*within).agg(group_offset.alias("_base"))
    )
    reset_df = df.join(offsets_df, list(within)).withColumn(
        output_col, F.col(output_col) - F.col("_base")
    )
    return reset_df.select(*df.columns)
