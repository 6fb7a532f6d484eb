"""Tests for selecting the latest answer per run key with a single shuffle by ticket. All rows are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    create_df,
    read_rows,
    result,
    ticket,
    collect_sorted_tuples,
    write_snapshot,
)
from tests.sql_check import assert_matches_sql
from ticketmill.evaluation.scoring import partition_by_ticket, get_latest_answers
from ticketmill.queries import analysis, analysis_sql
from ticketmill.sizing import repartition_skewed
from ticketmill.sources.tables import RESULTS
from ticketmill.vocabulary import CATEGORIES, PRIORITIES, VARIANTS

pytestmark = pytest.mark.usefixtures("as_if_large")

EXPECTED_TABLE_COUNTS = {
    "escalation_threshold_sweep": 2,
    "priority_errors": 2,
    "experiment_agreement": 1,
}

TICKET_IDS = range(1_000)


def make_typical_results() -> list[dict]:
    return [
        result(
            2 * ticket_id + k,
            ticket_id,
            variant=variant,
            pred_category=CATEGORIES[ticket_id % (k + 2)],
            pred_priority=PRIORITIES[k],
        )
        for ticket_id in TICKET_IDS
        for k, variant in enumerate(VARIANTS)
    ]


def repeats(first_id: int, ticket_id: int | None) -> list[dict]:
    return [
        result(
            first_id + k, ticket_id, confidence=k / 500, pred_priority=PRIORITIES[k % 4]
        )
        for k in range(500)
    ]


def make_edge_case_results(first_id: int, ticket_id: int | None) -> list[dict]:
    edge_cases = [
        {
            "provider": "unknown",
            "model": None,
            "pred_category": "Billing inquiry",
            "pred_priority": "Low",
        },
        {
            "provider": None,
            "model": "unknown",
            "pred_category": "REFUND REQUEST",
            "pred_priority": "HIGH",
        },
        {"model": "withdrawn", "pred_priority": "Low"},
        {
            "model": "withdrawn",
            "pred_category": None,
            "pred_priority": None,
            "confidence": None,
        },
        {"model": "", "pred_category": "", "pred_priority": "", "confidence": -1.0},
        {
            "model": "padded",
            "pred_category": " Refund request",
            "pred_priority": "Low ",
            "confidence": 7.0,
        },
    ]
    return [
        result(first_id + k, ticket_id, **overrides)
        for k, overrides in enumerate(edge_cases)
    ][::-1]


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory) -> str:
    """Write a snapshot with hot ticket ids (1 and null), duplicate tickets (1 and 2) and a missing ticket (-1)."""
    results = [*make_typical_results(), *repeats(10_000, 1), *repeats(11_000, None)]
    for k, ticket_id in enumerate([1, 2, 3, -1, None]):
        results += make_edge_case_results(20_000 + 10 * k, ticket_id)
    tickets = [
        ticket(key, true_priority=[None, "Low", "medium", "CRITICAL", ""][key % 5])
        for key in TICKET_IDS
    ]
    tickets += [ticket(1), ticket(2, true_category=None), ticket(None)]
    return write_snapshot(
        tmp_path_factory.mktemp("odd"), tickets=tickets, triage_results=results
    )


@pytest.mark.parametrize("name", EXPECTED_TABLE_COUNTS)
def test_each_table_is_shuffled_by_ticket_once(spark, tmp_path, name):
    snapshot_dir = write_snapshot(
        tmp_path,
        tickets=list(map(ticket, TICKET_IDS)),
        triage_results=make_typical_results(),
    )
    plan = (
        getattr(analysis, name)(spark, snapshot_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.count("hashpartitioning(ticket_id")
        == plan.count("FileScan")
        == EXPECTED_TABLE_COUNTS[name]
    )


@pytest.mark.parametrize("name", EXPECTED_TABLE_COUNTS)
def test_text_and_draft_columns_are_pruned_with_hot_keys(spark, odd, name):
    plan = (
        getattr(analysis, name)(spark, odd)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search(r"\b(text|draft_response)#", plan)


@pytest.mark.parametrize("name", EXPECTED_TABLE_COUNTS)
def test_query_matches_sql_with_hot_keys_nulls_and_duplicate_ids(
    spark, odd, tmp_path_factory, name
):
    """Check that results are deduplicated and all null ticket ids are treated as one missing ticket.

    The reference SQL handles neither case, so its input has no duplicate results and uses an unmatched ticket id for null.
    """
    tickets = read_rows(odd, "tickets")
    results = read_rows(odd, "triage_results")
    filled_results = [
        row | {"ticket_id": -2} if row["ticket_id"] is None else row for row in results
    ]
    duplicated_dir = write_snapshot(
        tmp_path_factory.mktemp("twice"), tickets=tickets, triage_results=2 * results
    )
    reference_dir = write_snapshot(
        tmp_path_factory.mktemp("plain"), tickets=tickets, triage_results=filled_results
    )
    actual = getattr(analysis, name)(spark, duplicated_dir).toArrow()
    assert actual.num_rows > 0
    assert_matches_sql(actual, getattr(analysis_sql, name.upper()), reference_dir)


@pytest.mark.parametrize("hot", [[], [1], [None], [1, None]])
def test_partition_by_ticket_preserves_latest_answers(spark, hot):
    rows = make_typical_results()
    for k, ticket_id in enumerate(hot):
        rows += repeats(10_000 + 1_000 * k, ticket_id)
    for k, ticket_id in enumerate([1, 2, None]):
        rows += make_edge_case_results(20_000 + 10 * k, ticket_id)
        rows += [
            result(30_000 + k, ticket_id, variant=None),
            result(None, ticket_id, model="unnumbered"),
        ]
    results_df = create_df(spark, RESULTS, rows)
    columns = ("id", "pred_category", "confidence")
    assert collect_sorted_tuples(
        get_latest_answers(partition_by_ticket(results_df), *columns)
    ) == collect_sorted_tuples(get_latest_answers(results_df, *columns))


def test_hot_run_key_does_not_skew_partitions(spark):
    results_df = create_df(
        spark, RESULTS, [*make_typical_results(), *repeats(10_000, 1)]
    )
    partition_sizes = [
        size
        for _, size in partition_by_ticket(results_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / len(partition_sizes)


def test_partition_count_scales_with_row_count(spark):
    partition_counts = [
        repartition_skewed(
            spark.range(row_count), "id", shrink=lambda hot_df: hot_df
        ).rdd.getNumPartitions()
        for row_count in (2_000_000, 4_000_000)
    ]
    assert partition_counts[1] == 2 * partition_counts[0]
