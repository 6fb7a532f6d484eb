import pytest

from tests.rows import call, result, ticket, collect_sorted_tuples, write_snapshot
from ticketmill.cli import main
from ticketmill.sources.exports import HEADERS
from ticketmill.sources.tables import RESULTS, TICKETS
from ticketmill.streaming.monitors import VARIANT_METRICS


@pytest.fixture
def run(store, configure):
    """Return a CLI runner for the test store. Commands set the session time zone, so it is restored on teardown."""
    configure({"spark.sql.session.timeZone": "UTC"})
    return lambda *args: main([*map(str, args), "--store", store.root.path])


@pytest.fixture
def inputs(tmp_path):
    input_dir = tmp_path / "inputs"
    input_dir.mkdir()
    write_snapshot(
        input_dir,
        model_calls=[
            call(1, 1),
            call(2, 1, variant="few_shot"),
            call(3, 2),
            call(4, 2, model="next"),
        ],
        legacy_results=[result(1, 2)],
        tickets=[ticket(5), ticket(6)],
        triage_results=[result(1, 1)],
        ticket_feed=[{"message_id": 1, "text": "hi", "true_category": "a"}],
        batch_requests=[{"request_id": 1, "ticket_limit": 1}],
    )
    (input_dir / "export.csv").write_text(
        ",".join(HEADERS.values()) + "\none,,Refund request\ntwo,,Other\n"
    )
    return input_dir


@pytest.fixture
def recorded(inputs) -> list:
    return ["--settings", inputs, "--recorded", inputs / "model_calls.parquet"]


def test_csv_export_to_report_end_to_end(
    run, store, inputs, recorded, tmp_path, monkeypatch, capsys
):
    report_path = tmp_path / "report.md"
    assert run("run", *recorded) == 1
    assert run("setup") == 0
    assert run("load", "--csv", inputs / "absent.csv") == 1
    assert run("run", "--recorded", inputs / "tickets.parquet") == 1
    assert run("report", "--output", report_path) == 1
    assert run("load", "--csv", inputs / "export.csv") == 1
    assert run("load", "--csv", inputs / "export.csv", "--sample-size", 2) == 0
    assert run("run", "--provider", "inhouse", *recorded) == 1
    assert run("run", "--provider", "Groq", *recorded) == 0
    assert run("run", "--provider", "openai", *recorded) == 3
    monkeypatch.setenv("GROQ_MODEL", "next")
    assert run("run", "--variant", "zero_shot", *recorded) == 0
    assert run("upkeep", "threshold", "--threshold", 0.95) == 0
    assert run("report", "--output", report_path, "--cost-profile", "groq") == 0

    assert collect_sorted_tuples(store.read(TICKETS), "id", "status") == [
        (1, "processed"),
        (2, "pending"),
    ]
    assert (
        collect_sorted_tuples(store.read(RESULTS), "model", "escalated")
        == [("next", 1)] + [("tiny", 1)] * 3
    )
    assert "| groq | tiny | zero_shot | 2 | 50.0% |" in report_path.read_text()
    capsys.readouterr()
    assert run("query", "confusion_matrix") == 0
    assert "Refund request" in capsys.readouterr().out
    assert run("table", "call_log") == 0
    assert "no_reply" in capsys.readouterr().out
    assert run("query", "no_such_query") == run("table", "no_such_table") == 1


@pytest.mark.parametrize(
    "task",
    ["status", "latest", "spend", "coverage", "baseline", "compact", "list-obsolete"],
)
def test_maintenance_on_store_initialized_from_existing_tables(
    run, store, inputs, task
):
    assert (
        run("setup", "--start-from", inputs)
        == run("setup", "--start-from", inputs)
        == 0
    )
    assert run("upkeep", task) == 0
    assert (store.read(TICKETS).count(), store.read(RESULTS).count()) == (2, 1)


def test_parquet_ingestion_and_study_end_to_end(run, store, inputs, recorded, tmp_path):
    mapping_args = ["--map", "text", "text", "--map", "true_category", "source"]
    assert run("setup") == 0
    assert (
        run(
            "load-table",
            "--source",
            inputs / "tickets.parquet",
            *mapping_args,
            "--order-by",
            "id"
        )
        == 0
    )
    assert run("insert-feed", "--messages", inputs / "ticket_feed.parquet") == 0
    assert run("setup", "--legacy-results", inputs / "legacy_results.parquet") == 0
    assert (
        run(
            "serve-requests", "--requests", inputs / "batch_requests.parquet", *recorded
        )
        == 0
    )
    assert store.read(RESULTS).count() == 2
    assert run("study", "--output", tmp_path / "report.md", *recorded) == 0
    assert collect_sorted_tuples(store.read(TICKETS), "id", "true_category") == [
        (1, "Chat"),
        (2, "Chat"),
        (3, "a"),
    ]
    assert store.read(RESULTS).count() == 4

    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "results.parquet").write_bytes(
        (inputs / "triage_results.parquet").read_bytes()
    )
    assert run("watch", "metrics", "--inbox", tmp_path / "inbox", "--once") == 0
    assert collect_sorted_tuples(store.read(VARIANT_METRICS), "tickets") == [(1,)]


def test_poll_reads_prompts_from_text_files(run, store, inputs, recorded, capsys):
    assert (
        run("setup")
        == run("load", "--csv", inputs / "export.csv", "--sample-size", 0)
        == 0
    )
    (inputs / "zero_shot.txt").write_text("Label this: {{ticket_text}}")
    (inputs / "few_shot.txt").write_text("This one forgot the ticket")
    assert run("poll", "--drain", "--variant", "both", *recorded) == 1
    (inputs / "few_shot.txt").write_text("As before: {{ticket_text}}")
    assert run("poll", "--drain", "--variant", "both", *recorded) == 0
    assert collect_sorted_tuples(store.read(TICKETS), "id", "status") == [
        (1, "processed"),
        (2, "pending"),
    ]
    assert run("table", "triage_results") == 0
    assert " tiny|" in capsys.readouterr().out
