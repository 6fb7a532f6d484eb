from dataclasses import replace
from functools import partial

import pytest
from pyspark import cloudpickle

from tests import fake_http
from tests.fake_http import MADE_UP_KEY, EchoSession, FakeClock, read_sent_prompts
from tests.rows import (
    EXPERIMENTS,
    PROVIDER,
    make_timestamp,
    call,
    collect_dicts,
    envelope,
    append_rows,
    create_df,
    read_rows,
    reply,
    result,
    ticket,
    collect_sorted_tuples,
    write_snapshot,
)
from tests.sql_check import assert_matches_sql, run_sql
from ticketmill.errors import Refused
from ticketmill.inference.http import HttpEndpoint
from ticketmill.inference.policy import CallPolicy
from ticketmill.inference.recorded import RecordedEndpoint
from ticketmill.plans import experiment
from ticketmill.plans.experiment import (
    CALL_LOG,
    REQUEST_LOG,
    Run,
    RunOptions,
    run_experiment,
)
from ticketmill.queries import experiments, experiments_sql, prompting_sql
from ticketmill.settings import Settings
from ticketmill.sources.store import Store, Transaction
from ticketmill.sources.tables import BATCH_REQUESTS, MODEL_CALLS, RESULTS, TICKETS
from ticketmill.streaming.polling import PollRequest, poll_backlog
from ticketmill.streaming.replay import replay_rows
from ticketmill.streaming.triage import REJECTED_TICKETS, start_triage_stream

ZERO_SHOT_ONLY = EXPERIMENTS[:1]
CONCURRENT_RUN_OPTIONS = RunOptions(CallPolicy(concurrency=2))


@pytest.fixture
def sent(tmp_path):
    """Create the directory where the fake provider logs the requests it receives."""
    log_dir = tmp_path / "sent"
    log_dir.mkdir()
    return log_dir


@pytest.fixture
def live(sent) -> HttpEndpoint:
    cloudpickle.register_pickle_by_value(fake_http)
    return HttpEndpoint(
        connect=partial(EchoSession, sent), find_key={PROVIDER.key_env: MADE_UP_KEY}.get
    )


@pytest.mark.parametrize("snapshot", ["small", "awkward"])
def test_run_stores_recorded_results_with_new_ids(spark, request, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    stored_results = experiments.run_experiment(spark, snapshot_dir).toArrow()
    assert_matches_sql(
        stored_results.drop_columns("id"),
        experiments_sql.RESULTS_OF_DEFAULT_RUN,
        snapshot_dir,
    )
    ids = stored_results["id"].to_pylist()
    assert len(set(ids)) == len(ids)
    assert min(ids) > max(
        row["id"] for row in read_rows(snapshot_dir, "triage_results")
    )


def test_live_run_sends_pending_items_once_and_rerun_retries_only_failures(
    store, live, sent
):
    append_rows(
        store,
        TICKETS,
        [
            ticket(1, text="a 😀"),
            ticket(2, text="b", status=None),
            ticket(3, text="broken"),
        ],
    )
    append_rows(
        store, RESULTS, [result(8, 1), result(9, 2, model=None, variant="few_shot")]
    )

    run = Run(store, live, ZERO_SHOT_ONLY, CONCURRENT_RUN_OPTIONS)
    run_experiment(run)
    assert read_sent_prompts(sent) == ["Sort: b", "Sort: broken"]
    assert collect_sorted_tuples(
        run.results, "ticket_id", "draft_response", "escalated", "prompt_tokens"
    ) == [(2, "Sort: b", 1, 0)]
    assert run.results.filter("created_at IS NULL").isEmpty()
    assert collect_sorted_tuples(store.read(TICKETS), "id", "status") == [
        (1, "pending"),
        (2, "processed"),
        (3, "pending"),
    ]

    run_experiment(Run(store, live, ZERO_SHOT_ONLY, CONCURRENT_RUN_OPTIONS))
    assert read_sent_prompts(sent) == ["Sort: b", "Sort: broken", "Sort: broken"]
    assert store.read(RESULTS).count() == 3


def test_failed_call_counts_toward_limit(store, live, sent):
    append_rows(
        store, TICKETS, [ticket(9), ticket(5), ticket(2, text="broken"), ticket(7)]
    )
    run = Run(store, live, ZERO_SHOT_ONLY, CONCURRENT_RUN_OPTIONS)
    with pytest.raises(Refused):
        run_experiment(run, limit=-1)
    run_experiment(run, limit=2)
    assert read_sent_prompts(sent) == ["Sort: broken", "Sort: ticket 5"]


def test_stopped_run_resumes_without_duplicate_calls(spark, store, live, sent):
    append_rows(store, TICKETS, map(ticket, range(6)))
    assert not run_experiment(
        Run(store, live, EXPERIMENTS, RunOptions(chunk_size=5)),
        should_stop=lambda: True,
    )
    assert 0 < store.read(RESULTS).count() <= 5
    assert collect_sorted_tuples(store.read(TICKETS), "status") == [("pending",)] * 6

    assert run_experiment(
        Run(Store(spark, store.root.path), live, EXPERIMENTS, CONCURRENT_RUN_OPTIONS)
    )
    assert len(read_sent_prompts(sent)) == len(set(read_sent_prompts(sent))) == 12
    assert (
        store.read(RESULTS).count()
        == store.read(RESULTS).select("id").distinct().count()
        == 12
    )
    assert collect_sorted_tuples(store.read(TICKETS), "status") == [("processed",)] * 6


def test_run_recovers_from_write_conflict_without_repeating_calls(
    spark, store, live, sent, monkeypatch
):
    append_rows(store, TICKETS, [ticket(1), ticket(2)])
    concurrent_writes = [[result(50, 2, draft_response="rival")]]
    original_highest_id = Transaction.highest_id

    def inject_concurrent_commit(txn, table):
        if concurrent_writes:
            append_rows(Store(spark, store.root.path), RESULTS, concurrent_writes.pop())
        return original_highest_id(txn, table)

    monkeypatch.setattr(Transaction, "highest_id", inject_concurrent_commit)
    run_experiment(Run(store, live, ZERO_SHOT_ONLY, CONCURRENT_RUN_OPTIONS))
    assert read_sent_prompts(sent) == ["Sort: ticket 1", "Sort: ticket 2"]
    assert collect_sorted_tuples(
        store.read(RESULTS), "ticket_id", "draft_response"
    ) == [(1, "Sort: ticket 1"), (2, "rival")]
    assert collect_sorted_tuples(
        store.read(RESULTS).filter("id > 50"), "ticket_id"
    ) == [(1,)]


def test_results_are_rejected_if_tickets_are_reloaded_mid_run(spark, store):
    append_rows(store, TICKETS, [ticket(1)])
    run = Run(
        store,
        RecordedEndpoint(create_df(spark, MODEL_CALLS, [call(1, 1)])),
        ZERO_SHOT_ONLY,
    )
    pending_work = run.pending()
    with store.transaction() as txn:
        txn.clear_all()
        txn.append(
            TICKETS, create_df(spark, TICKETS, [ticket(1, text="another matter")])
        )
    with pytest.raises(Refused, match="replaced"):
        run.answer(pending_work)
    assert store.read(RESULTS).isEmpty()


def test_failures_are_logged_with_their_reason(spark, store):
    append_rows(store, TICKETS, map(ticket, range(1, 6)))
    calls = [
        call(1, 1),
        call(2, 2, reply(500, body="down")),
        call(3, 2),
        call(4, 3, reply(body="<html>")),
        call(5, 4, reply(body=envelope("no"))),
    ]
    endpoint = RecordedEndpoint(create_df(spark, MODEL_CALLS, calls))
    run_experiment(Run(store, endpoint, ZERO_SHOT_ONLY, RunOptions(threshold=0.95)))

    assert collect_sorted_tuples(store.read(RESULTS), "ticket_id", "escalated") == [
        (1, 1)
    ]
    assert collect_sorted_tuples(
        store.read(CALL_LOG), "ticket_id", "outcome", "body"
    ) == [
        (1, "answered", None),
        (2, "http_error", "down"),
        (3, "unreadable_response", "<html>"),
        (4, "invalid_answer", envelope("no")),
        (5, "no_reply", None),
    ]


def test_live_drain_retries_until_no_progress(store, live, sent):
    append_rows(
        store,
        TICKETS,
        [ticket(1, text="easy"), ticket(2, text="flaky"), ticket(3, text="broken")],
    )
    experiment.drain_backlog(Run(store, live, ZERO_SHOT_ONLY, CONCURRENT_RUN_OPTIONS))
    assert collect_sorted_tuples(store.read(RESULTS), "ticket_id") == [(1,), (2,)]
    assert (
        read_sent_prompts(sent)
        == ["Sort: broken"] * 3 + ["Sort: easy"] + ["Sort: flaky"] * 2
    )


def test_requests_are_logged_and_served_only_once(spark, store):
    append_rows(store, TICKETS, map(ticket, range(1, 6)))
    endpoint = RecordedEndpoint(
        create_df(spark, MODEL_CALLS, [call(i, i) for i in range(1, 6)])
    )
    rows = [
        {"request_id": 1, "ticket_limit": 1},
        {
            "request_id": 2,
            "ticket_limit": 2,
            "provider": "GROQ",
            "received_at": make_timestamp(),
        },
        {"request_id": 3, "provider": "inhouse"},
        {"request_id": 4, "variant": "Both"},
        {"request_id": 5, "ticket_limit": 0},
    ]
    requests_df = create_df(spark, BATCH_REQUESTS, rows)

    assignments_df = experiment.serve_requests(
        Run(store, endpoint, EXPERIMENTS), requests_df
    )
    assert collect_sorted_tuples(assignments_df, "ticket_id", "request_id") == [
        (1, 2),
        (2, 2),
        (3, 1),
    ]
    assert experiment.serve_requests(
        Run(store, endpoint, EXPERIMENTS), requests_df
    ).isEmpty()
    assert collect_sorted_tuples(
        store.read(REQUEST_LOG), "request_id", "rejection"
    ) == [
        (1, None),
        (2, None),
        (3, "unknown_provider"),
        (4, "unknown_variant"),
        (5, "limit_below_one"),
    ]


def test_live_stream_deduplicates_redelivered_tickets(spark, store, live, sent):
    append_rows(store, TICKETS, [ticket(2, text="as stored")])
    append_rows(store, RESULTS, [result(1, 0), result(2, 1, variant="few_shot")])
    incoming_df = create_df(
        spark, TICKETS, [ticket(9, text=None), *(ticket(i % 3) for i in range(30))]
    )
    replay_rows(
        incoming_df,
        lambda inbox: start_triage_stream(
            store, inbox, live, ZERO_SHOT_ONLY, CONCURRENT_RUN_OPTIONS
        ),
        deliveries=2,
    )
    assert read_sent_prompts(sent) == ["Sort: as stored", "Sort: ticket 1"]
    assert collect_sorted_tuples(store.read(TICKETS), "id", "status") == [
        (0, "pending"),
        (1, "processed"),
        (2, "pending"),
    ]
    assert collect_sorted_tuples(store.read(REJECTED_TICKETS), "id", "reason") == [
        (9, "null_text")
    ]


def test_throttled_run_pauses_between_calls(spark, tmp_path):
    snapshot_dir = write_snapshot(
        tmp_path, tickets=[ticket(i) for i in range(50)], model_calls=[call(1, 1)]
    )
    calls = collect_dicts(experiments.paced_inference(spark, snapshot_dir, pause=0.01))
    sent_times = sorted(row["sent_at"] for row in calls)
    assert [row["outcome"] for row in calls].count("answered") == 1
    assert len(sent_times) == 200
    assert (sent_times[-1] - sent_times[0]).total_seconds() >= 0.01 * (
        200 - spark.sparkContext.defaultParallelism
    ) - 0.01


def test_live_query_reports_missing_api_keys_without_sending_requests(spark, awkward):
    n_pending = run_sql(prompting_sql.PENDING_WORK, awkward).num_rows
    outcomes = collect_sorted_tuples(
        experiments.live_model_inference(spark, awkward),
        "outcome",
        "attempts",
        "pred_category",
    )
    assert outcomes == [("missing_key", 0, None)] * n_pending


def test_throttled_and_unthrottled_runs_match_on_recorded_calls(spark, awkward):
    throttled_df, unthrottled_df = (
        experiments.paced_inference(spark, awkward, pause).drop("sent_at")
        for pause in (1e-6, 0)
    )
    assert collect_sorted_tuples(throttled_df) == collect_sorted_tuples(unthrottled_df)


def test_live_query_persists_results_and_resumes(spark, store, live, sent, tmp_path):
    (tmp_path / "tables").mkdir()
    snapshot_dir = write_snapshot(tmp_path / "tables", tickets=[ticket(1), ticket(2)])
    outcomes = experiments.live_model_inference(
        spark, snapshot_dir, store.root.path, replace(live, chunk_size=2)
    )
    assert (
        collect_sorted_tuples(outcomes, "provider", "outcome")
        == [("groq", "answered")] * 4 + [("openai", "missing_key")] * 4
    )
    assert len(store.latest().paths[CALL_LOG.name]) == 2
    stored_results = collect_dicts(store.read(RESULTS))
    assert sorted(row["draft_response"] for row in stored_results) == read_sent_prompts(
        sent
    )
    assert all(
        row["completion_tokens"] == len(row["draft_response"])
        and row["latency_ms"] >= 0
        for row in stored_results
    )

    experiments.live_model_inference(spark, snapshot_dir, store.root.path, live)
    assert len(read_sent_prompts(sent)) == 4


def test_run_fails_fast_on_missing_api_key(store):
    with pytest.raises(Refused, match=PROVIDER.key_env):
        Run(store, HttpEndpoint(), EXPERIMENTS)


def test_later_polls_process_new_and_failed_tickets_with_updated_prompt(
    spark, store, live, sent, tmp_path
):
    (tmp_path / "settings").mkdir()
    read_settings = partial(Settings, spark, write_snapshot(tmp_path / "settings"))
    prompt_path = tmp_path / "settings" / "zero_shot.txt"
    clock = FakeClock()
    requests = [
        PollRequest(limit=1, options=CONCURRENT_RUN_OPTIONS),
        *[PollRequest(options=CONCURRENT_RUN_OPTIONS)] * 2,
        PollRequest("inhouse"),
    ]
    polls = poll_backlog(store, live, read_settings, requests, clock=clock)

    prompt_path.write_text("Old: {{ticket_text}}")
    append_rows(store, TICKETS, [ticket(1, text="flaky"), ticket(2, text="waiting")])
    assert next(polls).results.isEmpty()
    prompt_path.write_text("New: {{ticket_text}}")
    append_rows(Store(spark, store.root.path), TICKETS, [ticket(3, text="loaded")])
    assert collect_sorted_tuples(next(polls).results, "ticket_id") == [(2,), (3,)]
    assert collect_sorted_tuples(next(polls).results, "ticket_id") == [(1,)]
    assert read_sent_prompts(sent) == [
        "New: flaky",
        "New: flaky",
        "New: loaded",
        "New: waiting",
        "Old: flaky",
    ]
    assert clock.now == 2 * 30
    with pytest.raises(Refused, match="inhouse"):
        next(polls)

    prompt_path.write_text("No place for the ticket")
    with pytest.raises(Refused, match="lacks the slot"):
        read_settings().experiments()
    with pytest.raises(Refused):
        PollRequest(limit=0)
