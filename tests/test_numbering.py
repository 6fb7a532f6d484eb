from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.rows import collect_sorted_tuples
from ticketmill.errors import Refused
from ticketmill.operators.numbering import (
    top_n_per_group,
    number_rows,
    add_running_total,
)
from ticketmill.sizing import broadcast_if_small, collect_at_most, salted_join

pytestmark = pytest.mark.usefixtures("as_if_large")

_random = Random(3)
ROWS = [
    {"key": key, "group": _random.choice("aaaaabbc"), "amount": _random.randint(-5, 9)}
    for key in _random.sample(range(-(10**15), 10**15), 2_000)
]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(pa.Table.from_pylist(ROWS)).repartition(5)


def compute_expected_totals(get_amount, get_group_key) -> list[tuple]:
    running_totals, expected = Counter(), []
    for row in sorted(ROWS, key=lambda row: row["key"]):
        running_totals[get_group_key(row)] += get_amount(row)
        expected.append((row["key"], running_totals[get_group_key(row)]))
    return expected


def test_row_numbers_follow_sort_order_across_partitions(rows):
    expected = [
        (key, row_number + 9)
        for key, row_number in compute_expected_totals(lambda row: 1, lambda row: None)
    ]
    assert (
        collect_sorted_tuples(number_rows(rows, "n", ["key"], start=10), "key", "n")
        == expected
    )


def test_row_numbers_restart_per_group_across_partitions(rows):
    numbered_df = number_rows(rows, "n", ["key"], within=["group"])
    assert collect_sorted_tuples(numbered_df, "key", "n") == compute_expected_totals(
        lambda row: 1, lambda row: row["group"]
    )


def test_unordered_row_numbers_are_consecutive_with_empty_partitions(rows):
    numbered_df = number_rows(rows.repartition(20, "group"), "n")
    assert collect_sorted_tuples(numbered_df, "n") == [
        (n,) for n in range(1, len(ROWS) + 1)
    ]


@pytest.mark.parametrize("within", [[], ["group"]])
def test_running_total_matches_python_reference(rows, within):
    expected = compute_expected_totals(
        lambda row: row["amount"], lambda row: tuple(row[name] for name in within)
    )
    assert (
        collect_sorted_tuples(
            add_running_total(rows, "total", "amount", ["key"], within), "key", "total"
        )
        == expected
    )


@pytest.mark.parametrize("limit", [7, 1_001])
def test_returns_top_n_rows_per_group(rows, limit):
    row_numbers = compute_expected_totals(lambda row: 1, lambda row: row["group"])
    assert collect_sorted_tuples(
        top_n_per_group(rows, "n", limit, ["key"], ["group"]), "key", "n"
    ) == [(key, row_number) for key, row_number in row_numbers if row_number <= limit]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_splits_hot_key(spark, how):
    facts_df = spark.range(6_000).withColumn(
        "key", F.when(F.col("id") < 3_000, 7).when(F.col("id") < 5_990, F.col("id"))
    )
    lookup_df = spark.range(5_000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = salted_join(facts_df, lookup_df, ["key"], spread_by="id", how=how)

    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        facts_df.join(lookup_df, "key", how)
    )
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 2_000
    )


def test_broadcasts_only_within_row_limit(spark, rows):
    def get_join_plan(right_df) -> str:
        return (
            rows.join(right_df, "key")._jdf.queryExecution().executedPlan().toString()
        )

    assert "BroadcastHashJoin" in get_join_plan(
        broadcast_if_small(rows, max_rows=len(ROWS))
    )
    oversized_df = broadcast_if_small(rows, max_rows=len(ROWS) - 1)
    assert "BroadcastHashJoin" not in get_join_plan(oversized_df)
    assert oversized_df.count() == len(ROWS)


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(5), 5, "rows")) == 5
    with pytest.raises(Refused, match="more than 4 rows"):
        collect_at_most(spark.range(5), 4, "rows")
