import os
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.rows import (
    PROFILE,
    arrow,
    make_timestamp,
    call,
    append_rows,
    create_df,
    result,
    ticket,
    collect_sorted_tuples,
)
from tests.sql_check import assert_matches_sql
from ticketmill.plans.load import (
    REFUSED_EXPORTS,
    REJECTED_MESSAGES,
    LoadOptions,
    load_tickets,
    screen_rows,
)
from ticketmill.queries import streams, streams_sql
from ticketmill.sources.exports import HEADERS
from ticketmill.sources.store import Store
from ticketmill.sources.tables import (
    EXPORT_ROWS,
    MODEL_CALLS,
    RESULTS,
    TICKET_FEED,
    TICKETS,
    Table,
)
from ticketmill.streaming import monitors, tickets
from ticketmill.streaming.runner import Inbox


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Return a store that always uses file pruning, as a large store would."""
    return Store(spark, str(tmp_path / "store"), few_files=0)


@pytest.fixture
def inbox(tmp_path) -> Inbox:
    (tmp_path / "inbox").mkdir()
    return Inbox(str(tmp_path / "inbox"), poll_seconds=None)


def write_to_inbox(inbox: Inbox, table: Table, *rows: dict) -> None:
    staging_path = Path(inbox.folder).parent / "draft"
    pq.write_table(arrow(table, rows), staging_path)
    staging_path.rename(Path(inbox.folder) / f"{uuid.uuid4().hex}.parquet")


def simulate_crash_before_checkpoint(store: Store) -> None:
    """Simulate a crash after the store commits but before Spark records the batch in its commit log."""
    (commits_dir,) = Path(store.root.path).glob("streams/*/commits")
    latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    latest_commit.unlink()
    (commits_dir / f".{latest_commit.name}.crc").unlink()


@pytest.mark.parametrize("snapshot", ["small", "awkward"])
def test_ingested_exports_match_reference_sql_and_get_consecutive_ids(
    spark, request, snapshot
):
    snapshot_dir = request.getfixturevalue(snapshot)
    actual = streams.stream_export_ingest(spark, snapshot_dir).toArrow()
    assert_matches_sql(
        actual.drop_columns("id"), streams_sql.INGESTED_CONTENT, snapshot_dir
    )
    assert sorted(actual["id"].to_pylist()) == list(range(1, actual.num_rows + 1))


def test_exports_load_once_regardless_of_age_and_invalid_files_are_rejected(
    store, inbox
):
    csv_text = ",".join(HEADERS.values()) + "\nsame,,a\nsame,,a\n"
    Path(inbox.folder, "first.csv").write_text(csv_text)
    Path(inbox.folder, "bad.csv").write_text("a;b\n1;2\n")
    Path(inbox.folder, "empty.csv").touch()
    Path(inbox.folder, "_week.csv").write_text(csv_text)
    tickets.ingest_exports(store, inbox).awaitTermination()
    simulate_crash_before_checkpoint(store)
    Path(inbox.folder, "old.csv").write_text(csv_text)
    os.utime(Path(inbox.folder, "old.csv"), (10**9, 10**9))
    tickets.ingest_exports(store, inbox).awaitTermination()

    assert collect_sorted_tuples(store.read(TICKETS), "id", "text") == [
        (1, "same"),
        (2, "same"),
    ]
    rejected = [
        (Path(path).name, reason.partition(":")[0])
        for path, reason in collect_sorted_tuples(store.read(REFUSED_EXPORTS))
    ]
    assert sorted(rejected) == [
        ("_week.csv", "hidden name"),
        ("bad.csv", "missing columns"),
        ("empty.csv", "missing columns"),
    ]


def test_late_duplicate_is_dropped_and_unresolved_placeholder_is_quarantined(
    store, inbox
):
    record = {"description": "same", "category": "a"}
    placeholder_record = {
        "row_id": 7,
        "description": "{product_purchased}",
        "product": "{product_purchased}",
        "category": "a",
    }
    for rows in (
        [record, placeholder_record],
        [record | {"description": " same\n"}, record | {"priority": ""}],
    ):
        write_to_inbox(inbox, EXPORT_ROWS, *rows)
        tickets.ingest_distinct_records(store, inbox).awaitTermination()
    assert collect_sorted_tuples(
        store.read(TICKETS), "id", "text", "true_priority"
    ) == [(1, "same", None), (2, "same", "")]
    assert collect_sorted_tuples(store.read(tickets.QUARANTINED_RECORDS), "row_id") == [
        (7,)
    ]


def test_out_of_order_message_does_not_overwrite_newer_ticket(store, inbox):
    message = {"ticket_id": 1, "true_category": "a"}
    write_to_inbox(
        inbox,
        TICKET_FEED,
        message | {"message_id": 1, "text": "newer", "sent_at": make_timestamp(days=1)},
    )
    tickets.follow_feed(store, inbox).awaitTermination()
    write_to_inbox(
        inbox,
        TICKET_FEED,
        message | {"message_id": 2, "text": "older", "sent_at": make_timestamp()},
        {"message_id": 3},
    )
    tickets.follow_feed(store, inbox).awaitTermination()
    assert collect_sorted_tuples(store.read(TICKETS), "id", "text", "status") == [
        (1, "newer", "pending")
    ]
    assert collect_sorted_tuples(
        store.read(REJECTED_MESSAGES), "message_id", "reason"
    ) == [(3, "null_ticket_id")]


def test_batch_replayed_after_crash_is_counted_once(store, inbox):
    append_rows(store, TICKETS, [ticket(1)])
    for result_id, label in enumerate(["Refund request", "Other"]):
        write_to_inbox(inbox, RESULTS, result(result_id, 1, pred_category=label))
        monitors.track_variant_metrics(store, inbox, PROFILE).awaitTermination()
        simulate_crash_before_checkpoint(store)
    assert collect_sorted_tuples(
        store.read(monitors.VARIANT_METRICS), "tickets", "category_accuracy"
    ) == [(2, 0.5)]


def test_newer_result_resolves_disagreement_after_crash(store, inbox):
    write_to_inbox(
        inbox,
        RESULTS,
        result(1, 1),
        result(2, 1, variant="few_shot", pred_category=None),
    )
    monitors.track_disagreements(store, inbox).awaitTermination()
    assert collect_sorted_tuples(
        store.read(monitors.DISAGREEMENTS), "zero_shot_id", "few_shot_id"
    ) == [(1, 2)]
    simulate_crash_before_checkpoint(store)
    write_to_inbox(
        inbox, RESULTS, result(3, 1, variant="few_shot", pred_category="REFUND REQUEST")
    )
    monitors.track_disagreements(store, inbox).awaitTermination()
    assert store.read(monitors.DISAGREEMENTS).isEmpty()


@pytest.mark.parametrize(
    ("track", "table", "column", "expected"),
    [
        (monitors.track_disagreements, monitors.DISAGREEMENTS, "few_shot_id", []),
        (
            monitors.track_escalations,
            monitors.ESCALATION_WINDOWS,
            "results",
            [(1,)] * 8,
        ),
    ],
)
def test_overwrite_load_clears_stale_results_from_monitors(
    spark, store, inbox, track, table, column, expected
):
    write_to_inbox(
        inbox,
        RESULTS,
        result(49, 1),
        result(50, 1, variant="few_shot", pred_category="Other"),
    )
    track(store, inbox).awaitTermination()
    assert not store.read(table).isEmpty()
    simulate_crash_before_checkpoint(store)
    records_df = create_df(
        spark, EXPORT_ROWS, [{"export_id": 1, "description": "new", "category": "a"}]
    )
    load_tickets(store, screen_rows(records_df), LoadOptions(sample_size=0))

    write_to_inbox(inbox, RESULTS, result(1, 1), result(2, 1, variant="few_shot"))
    track(store, inbox).awaitTermination()
    assert collect_sorted_tuples(store.read(table), column) == expected


def test_polling_stream_limits_batch_size_and_updates_past_hours(store, inbox):
    write_to_inbox(inbox, MODEL_CALLS, call(1, 1))
    write_to_inbox(inbox, MODEL_CALLS, call(2, 1, started_at=make_timestamp(days=30)))
    query = monitors.track_call_health(
        store, Inbox(inbox.folder, poll_seconds=0.2, bytes_per_batch=1)
    )
    try:
        query.processAllAvailable()
        write_to_inbox(
            inbox,
            MODEL_CALLS,
            call(1, 1),
            call(3, 1, started_at=make_timestamp(minutes=59), replies=None),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert store.latest().version == 3
    health_rows = collect_sorted_tuples(
        store.read(monitors.CALL_HEALTH), "hour_start", "calls", "failed_calls"
    )
    assert health_rows == [(make_timestamp(), 2, 1), (make_timestamp(days=30), 1, 0)]
