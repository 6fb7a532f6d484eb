"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from tests.rows import EXPERIMENTS, append_rows, create_df, result, ticket
from ticketmill.operators.backlog import pending_work
from ticketmill.queries import get_query_catalog
from ticketmill.sizing import KeySet
from ticketmill.sources.tables import RESULTS, TICKETS

pytestmark = pytest.mark.usefixtures("as_if_large")

QUERIES = get_query_catalog()


def explain_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    "name",
    [
        "variant_metrics",
        "read_export_files",
        "render_prompts",
        "build_chat_requests",
        "parse_answers",
        "experiment_progress",
        "experiment_agreement",
        "escalation_threshold_sweep",
        "cost_accuracy_frontier",
        "escalation_queue",
        "peak_call_rate",
    ],
)
def test_plan_has_no_python_udf_broadcast_cross_join_or_single_partition(
    spark, small, name
):
    plan = explain_plan(QUERIES[name](spark, small))
    assert not re.search(
        "Python|InArrow|InPandas|Broadcast|Cartesian|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "name", ["variant_metrics", "confusion_matrix", "paired_variant_test", "next_batch"]
)
def test_metrics_prune_ticket_text_and_draft_columns(spark, small, name):
    scanned_columns = get_scanned_columns(explain_plan(QUERIES[name](spark, small)))
    assert "ticket_id" in scanned_columns
    assert not scanned_columns & {"text", "draft_response"}


def test_pending_work_shuffles_each_table_once_and_pushes_down_filters(spark, small):
    plan = explain_plan(QUERIES["build_chat_requests"](spark, small))
    assert plan.count("hashpartitioning") == 2
    assert re.search(r"PushedFilters: .*EqualTo\(provider,groq\)", plan)


@pytest.mark.parametrize("name", ["read_export_files", "parse_answers"])
def test_filters_do_not_reevaluate_parsing_expressions(spark, small, name):
    assert not re.search(
        r"Condition : .*(regexp_extract|parseJson)",
        explain_plan(QUERIES[name](spark, small)),
    )


def test_blank_record_filter_does_not_reevaluate_cleaning_expression(spark, small):
    assert (
        explain_plan(QUERIES["dedup_export_rows"](spark, small)).count("regexp_replace")
        == 1
    )


def test_pending_work_prunes_partitions_of_other_experiments(store):
    append_rows(store, TICKETS, [ticket(1), ticket(2)])
    append_rows(store, RESULTS, [result(1, 1), result(2, 2, model="other")])
    pending_df = pending_work(store.read(TICKETS), store.read(RESULTS), EXPERIMENTS[:1])
    assert re.search(
        r"PartitionFilters: .*groq.*tiny.*zero_shot", explain_plan(pending_df)
    )
    assert [row.ticket_id for row in pending_df.collect()] == [2]


def test_key_set_pushes_down_id_ranges_without_widening_for_outliers(spark, store):
    append_rows(store, TICKETS, map(ticket, range(1_000)))
    keys = KeySet(
        create_df(spark, TICKETS, map(ticket, [3, 990, 999, 999, None])), "id"
    )
    matched_df = keys.find(store.read(TICKETS), "id")
    assert keys.ranges == [(3, 3), (990, 999)]
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(id,3\).*GreaterThanOrEqual\(id,990\)",
        explain_plan(matched_df),
    )
    assert matched_df.count() == 3


@pytest.mark.parametrize(
    "key", ["xxhash64(id)", "unhex(md5(string(id)))", "string(id)"]
)
def test_key_set_matches_sparse_keys_of_any_type_with_bounded_range_count(spark, key):
    stored_df = spark.range(3_000).selectExpr("id", f"{key} AS key")
    keys = KeySet(stored_df.where("id % 30 = 0"), "key")
    assert len(keys.ranges) <= 64
    assert keys.find(stored_df, "key").count() == 100
