from datetime import date

import pytest

from tests.rows import (
    PROFILE,
    make_timestamp,
    append_rows,
    create_df,
    result,
    ticket,
    collect_sorted_tuples,
)
from ticketmill.monitoring import usage
from ticketmill.operators import constraints
from ticketmill.plans import upkeep
from ticketmill.plans.setup import set_up_store
from ticketmill.sources.store import Store
from ticketmill.sources.tables import LEGACY_RESULTS, RESULTS, TICKETS


@pytest.fixture(params=[0, 16], ids=["searching files", "rewriting all"])
def store(spark, tmp_path, request) -> Store:
    return Store(spark, str(tmp_path / "store"), few_files=request.param)


def test_setup_creates_tables_and_is_idempotent(spark, tmp_path):
    store = set_up_store(spark, str(tmp_path))
    assert store.latest().paths.keys() == {TICKETS.name, RESULTS.name}
    append_rows(store, RESULTS, [result(1, 1, model="3.10")])
    legacy_df = create_df(spark, LEGACY_RESULTS, [result(1, 7), result(2, 7)])
    for _ in range(2):
        stored_df = set_up_store(spark, str(tmp_path), legacy_df).read(RESULTS)
        assert collect_sorted_tuples(stored_df, "id", "ticket_id", "model") == [
            (1, 1, "3.10"),
            (2, 7, None),
        ]


def test_processed_status_requires_both_variants_and_never_reverts(store):
    append_rows(
        store,
        TICKETS,
        [ticket(1, status=None), ticket(2), ticket(3, status="processed")],
    )
    append_rows(
        store,
        RESULTS,
        [
            result(1, 1),
            result(2, 1, variant="few_shot", model=None),
            result(3, 2),
            result(4, 2),
        ],
    )
    original_rows = collect_sorted_tuples(store.read(TICKETS).drop("status"))

    assert collect_sorted_tuples(upkeep.mark_processed(store)) == [(1,)]
    assert collect_sorted_tuples(upkeep.mark_processed(store)) == []
    assert collect_sorted_tuples(store.read(TICKETS), "id", "status") == [
        (1, "processed"),
        (2, "pending"),
        (3, "processed"),
    ]
    assert collect_sorted_tuples(store.read(TICKETS).drop("status")) == original_rows


def test_reapply_threshold_updates_only_escalation_flags(store):
    append_rows(
        store,
        RESULTS,
        [
            result(1, 1, confidence=0.7, escalated=None),
            result(2, 1, confidence=None),
            result(3, 1),
        ],
    )
    original_rows = collect_sorted_tuples(store.read(RESULTS).drop("escalated"))

    assert collect_sorted_tuples(upkeep.reapply_threshold(store), "id") == [(1,), (2,)]
    assert upkeep.reapply_threshold(store).isEmpty()
    assert collect_sorted_tuples(store.read(RESULTS), "id", "escalated") == [
        (1, 0),
        (2, 1),
        (3, 0),
    ]
    assert collect_sorted_tuples(store.read(RESULTS).drop("escalated")) == original_rows


def test_merge_latest_results_is_order_independent_and_idempotent(spark, store):
    current_df = create_df(
        spark,
        RESULTS,
        [
            result(n, n, provider=None, model=None, pred_category="new")
            for n in (1, 2, 3)
        ],
    )
    legacy_results = [
        result(1, 1),
        result(9, 2, created_at=None),
        result(0, 3, created_at=make_timestamp(days=1)),
    ]
    legacy_results = create_df(
        spark,
        LEGACY_RESULTS,
        [row | {"pred_category": "old"} for row in legacy_results],
    )

    upkeep.merge_latest_results(store, current_df)
    for _ in range(2):
        upkeep.merge_latest_results(store, legacy_results, is_legacy=True)
        stored_df = store.read(upkeep.LATEST_RESULTS)
        assert collect_sorted_tuples(stored_df, "ticket_id", "pred_category") == [
            (1, "new"),
            (2, "new"),
            (3, "old"),
        ]


def test_spend_and_coverage_include_late_data_and_ignore_replays(spark, store):
    initial_rows = [
        result(1, 1, prompt_tokens=4_000),
        result(2, 2, completion_tokens=2_000, created_at=make_timestamp(days=7)),
    ]
    late_rows = [
        result(3, 2, prompt_tokens=4_000),
        result(4, 1, prompt_tokens=9, created_at=None),
    ]
    for batch in (initial_rows, initial_rows, initial_rows + late_rows, late_rows):
        upkeep.refresh_daily_spend(store, create_df(spark, RESULTS, batch))
        upkeep.refresh_weekly_coverage(store, create_df(spark, RESULTS, batch))

    assert collect_sorted_tuples(
        upkeep.daily_spend(store, PROFILE).drop("provider", "model")
    ) == [
        (date(2025, 3, 3), 2, 8_000, 2.0, 2.0),
        (date(2025, 3, 10), 1, 2_000, 2.0, 4.0),
    ]
    assert collect_sorted_tuples(
        usage.ticket_coverage(store.read(usage.WEEKLY_COVERAGE)).drop(
            "provider", "model"
        )
    ) == [
        (date(2025, 3, 3), 2, 2, 2),
        (date(2025, 3, 10), 1, 1, 2),
    ]


def test_compaction_preserves_rows_and_reduces_file_count(store):
    for ticket_id in (3, 1, 2):
        append_rows(store, TICKETS, [ticket(ticket_id)])
    upkeep.compact(store, TICKETS)
    assert collect_sorted_tuples(store.read(TICKETS), "id") == [(1,), (2,), (3,)]
    assert len(store.read(TICKETS).inputFiles()) == 1


def test_all_constraint_violations_are_counted(spark):
    tickets_df = create_df(
        spark,
        TICKETS,
        [ticket(1), ticket(1, text=None, status="Open"), ticket(None, status=None)],
    )
    rows = [
        result(1, 1),
        result(1, 1, escalated=2),
        result(2, None),
        result(3, 9, variant="one_shot"),
        result(4, 9),
    ]
    violations_df = constraints.ticket_violations(tickets_df, "t").union(
        constraints.result_violations(create_df(spark, RESULTS, rows), tickets_df, "r")
    )
    assert collect_sorted_tuples(violations_df) == [
        ("r", "escalated", 1),
        ("r", "foreign_key", 2),
        ("r", "not_null", 1),
        ("r", "unique_id", 1),
        ("r", "unique_run_key", 1),
        ("r", "variant", 1),
        ("t", "not_null", 1),
        ("t", "status", 1),
        ("t", "unique_id", 1),
    ]
