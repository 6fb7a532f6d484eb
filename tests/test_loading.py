from collections import Counter
from pathlib import Path
from statistics import mean

import pytest

from tests.rows import (
    collect_dicts,
    append_rows,
    create_df,
    read_rows,
    result,
    ticket,
    collect_sorted_tuples,
)
from tests.sql_check import assert_matches_sql, assert_same_rows, run_sql
from ticketmill.errors import Refused
from ticketmill.operators import cleaning, sampling
from ticketmill.plans import load
from ticketmill.queries import intake, intake_sql
from ticketmill.sources.exports import HEADERS, Exports
from ticketmill.sources.tables import (
    EXPORT_FILES,
    EXPORT_ROWS,
    RESULTS,
    TICKET_FEED,
    TICKETS,
)
from ticketmill.sources.ticket_csv import read_ticket_csv
from ticketmill.vocabulary import TICKET_CONTENT


def records(**category_counts: int) -> list[dict]:
    return [
        {"export_id": 1, "description": f"text {i}", "category": category}
        for category, count in category_counts.items()
        for i in range(count)
    ]


def validate_export_rows(
    spark, rows: list[dict], num_partitions: int = 2
) -> load.ValidatedExports:
    return load.screen_rows(
        create_df(spark, EXPORT_ROWS, rows).repartition(num_partitions)
    )


def test_product_substitution_is_literal_and_non_recursive(spark):
    cases = {
        ("My {Product_Purchased} and {product_purchased}", "TV"): "My TV and TV",
        ("{product_purchased} {order_id}", "$5 \\1 kit"): "$5 \\1 kit {order_id}",
        ("\u00a0a{product_purchased}b\x1f", " x "): "a x b",
        ("{product_purchased}", None): "",
        ("{product_purchased}!", "{product_purchased}"): "{product_purchased}!",
    }
    raw_df = create_df(
        spark,
        EXPORT_ROWS,
        [{"description": text, "product": product} for text, product in cases],
    )
    cleaned_df = cleaning.clean_records(raw_df, "description", "product")
    assert {
        (row["description"], row["product"]): row["text"]
        for row in collect_dicts(cleaned_df)
    } == cases


def test_sample_has_exact_size_and_is_independent_of_partitioning(spark, store):
    def load_sample(
        rows: list[dict], num_partitions: int, seed: int = 42
    ) -> list[tuple]:
        report = load.load_tickets(
            store,
            validate_export_rows(spark, rows, num_partitions),
            load.LoadOptions(12, seed),
        )
        assert collect_sorted_tuples(report.class_counts) == [
            (False, "a", 4),
            (False, "b", 4),
            (False, "c", 4),
            (True, None, 12),
        ]
        return collect_sorted_tuples(store.read(TICKETS))

    rows = records(a=4, b=30, c=200)
    first_sample = load_sample(rows, 1)
    assert [row[0] for row in first_sample] == list(range(1, 13))
    assert load_sample(rows[::-1] + rows, 7) == first_sample
    assert load_sample(rows, 1, seed=43) != first_sample


@pytest.mark.parametrize(
    ("size", "reason"), [(7, "shared equally by 2"), (6, "'a' has 2")]
)
def test_rejected_sample_has_no_side_effects(spark, store, tmp_path, size, reason):
    append_rows(store, TICKETS, [ticket(1)])
    options = load.LoadOptions(size, csv_folder=str(tmp_path / "csv"))
    with pytest.raises(Refused, match=reason):
        load.load_tickets(
            store, validate_export_rows(spark, records(a=2, b=9) * 2), options
        )
    assert store.latest().version == 1
    assert not (tmp_path / "csv").exists()


def test_only_valid_export_can_truncate_store(spark, store, tmp_path):
    def load_exports() -> load.LoadReport:
        return load.load_tickets(
            store,
            load.validate_export_files(Exports.from_path(spark, str(export_dir))),
            load.LoadOptions(0),
        )

    append_rows(store, TICKETS, [ticket(1)])
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    with pytest.raises(Refused, match="No export was found"):
        load_exports()
    (export_dir / "empty.csv").touch()
    with pytest.raises(Refused, match="All exports were refused.*empty.csv"):
        load_exports()
    assert store.read(TICKETS).count() == 1

    for name in ("bare.csv", "_week.csv"):
        (export_dir / name).write_text(",".join(HEADERS.values()))
    assert sorted(
        Path(export).name for export, _ in collect_sorted_tuples(load_exports().refused)
    ) == ["_week.csv", "empty.csv"]
    assert store.read(TICKETS).isEmpty()
    assert collect_sorted_tuples(store.read(load.LOAD_COUNTS)) == [(1, True, None, 0)]


@pytest.mark.parametrize(
    ("append", "ids", "results"), [(False, [1, 2], 0), (True, [7, 8, 9], 1)]
)
def test_overwrite_drops_results_and_append_preserves_them(
    spark, store, tmp_path, append, ids, results
):
    append_rows(store, TICKETS, [ticket(7)])
    append_rows(store, RESULTS, [result(1, 7)])
    options = load.LoadOptions(
        sample_size=0, append=append, csv_folder=str(tmp_path / "csv")
    )
    load.load_tickets(store, validate_export_rows(spark, records(a=2)), options)

    assert store.latest().version == 3
    assert collect_sorted_tuples(store.read(TICKETS), "id") == [
        (ticket_id,) for ticket_id in ids
    ]
    assert store.read(RESULTS).count() == results
    assert collect_sorted_tuples(
        read_ticket_csv(spark, options.csv_folder), "text"
    ) == [("text 0",), ("text 1",)]


def test_rejected_files_are_recorded_with_reason(spark, store):
    header = ",".join(HEADERS.values())
    contents = [
        f"{header}\nok,,a",
        f"{header}\nfine,,a\n{{product_purchased}},{{product_purchased}},",
        "Ticket Type,x",
    ]
    files_df = create_df(
        spark,
        EXPORT_FILES,
        [{"file_id": n, "content": text} for n, text in enumerate(contents)],
    )
    load.load_tickets(
        store,
        load.validate_export_files(Exports.from_contents(files_df)),
        load.LoadOptions(sample_size=0),
    )

    assert collect_sorted_tuples(store.read(TICKETS), "text") == [("ok",)]
    reasons = dict(collect_sorted_tuples(store.read(load.REFUSED_EXPORTS)))
    assert reasons.keys() == {"1", "2"}
    assert "placeholder" in reasons["1"]
    assert "Ticket Channel (available: Ticket Type, x)" in reasons["2"]


@pytest.mark.parametrize("snapshot", ["small", "awkward"])
def test_full_load_stores_all_distinct_tickets_with_consecutive_ids(
    spark, request, snapshot
):
    snapshot_dir = request.getfixturevalue(snapshot)
    stored_tickets = intake.load_all_tickets(spark, snapshot_dir).toArrow()
    assert_matches_sql(
        stored_tickets.select(TICKET_CONTENT),
        intake_sql.LOADABLE_FILE_CONTENT,
        snapshot_dir,
    )
    assert sorted(stored_tickets["id"].to_pylist()) == list(
        range(1, stored_tickets.num_rows + 1)
    )
    assert set(stored_tickets["status"].to_pylist()) == {"pending"}


def test_default_sample_is_shuffled_with_40_tickets_per_category(spark, medium):
    stored_tickets = collect_dicts(
        intake.load_ticket_sample(spark, medium).orderBy("id")
    )
    loadable_rows = {
        tuple(row.values())
        for row in run_sql(intake_sql.LOADABLE_FILE_CONTENT, medium).to_pylist()
    }
    assert (
        len(
            {tuple(row[name] for name in TICKET_CONTENT) for row in stored_tickets}
            & loadable_rows
        )
        == 200
    )
    assert (
        list(Counter(row["true_category"] for row in stored_tickets).values())
        == [40] * 5
    )
    assert len({row["true_category"] for row in stored_tickets[:40]}) == 5


@pytest.mark.parametrize("snapshot", ["small", "awkward"])
def test_appended_ticket_ids_continue_from_max_existing_id(spark, request, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    stored_df = intake.append_tickets(spark, snapshot_dir)
    existing_tickets = read_rows(snapshot_dir, "tickets")
    new_tickets = stored_df.filter("is_new").toArrow()

    assert_same_rows(
        collect_dicts(stored_df.filter("NOT is_new").drop("is_new")), existing_tickets
    )
    assert_matches_sql(
        new_tickets.select(TICKET_CONTENT),
        intake_sql.LOADABLE_ROW_CONTENT,
        snapshot_dir,
    )
    first_id = max(row["id"] for row in existing_tickets) + 1
    assert sorted(new_tickets["id"].to_pylist()) == list(
        range(first_id, first_id + new_tickets.num_rows)
    )


def test_balanced_sample_is_unbiased_and_independent_of_window_group_limit(
    spark, configure
):
    rows = [
        ticket(i, true_category="rare" if i % 11 == 0 else "usual")
        for i in range(2_200)
    ]
    tickets_df = create_df(spark, TICKETS, rows)
    sample = collect_sorted_tuples(sampling.balanced_sample(tickets_df))

    assert [row[:2] for row in sample] == [
        (category, rank) for category in ("rare", "usual") for rank in range(1, 201)
    ]
    assert len({row[2] for row in sample}) == 400
    assert all(text == f"ticket {ticket_id}" for *_, ticket_id, text in sample)
    assert mean(row[2] for row in sample if row[0] == "usual") == pytest.approx(
        1_100, abs=150
    )
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": 10})
    assert (
        collect_sorted_tuples(sampling.balanced_sample(tickets_df.repartition(5)))
        == sample
    )


def test_stored_tickets_can_be_sampled_and_shuffled(spark, small):
    sample = collect_dicts(intake.stratified_sample(spark, small))
    stored_tickets = read_rows(small, "tickets")
    assert list(Counter(row["true_category"] for row in sample).values()) == [20] * 5
    assert all(row in stored_tickets for row in sample)

    positions = [
        position
        for _, position in collect_sorted_tuples(
            intake.seeded_shuffle(spark, small), "id", "position"
        )
    ]
    assert positions != sorted(positions) == list(range(1, len(stored_tickets) + 1))


@pytest.mark.parametrize(
    ("mapping", "reason"),
    [
        ({"text": "body", "true_category": "category"}, "lacks body; it has row_id"),
        ({"text": "description"}, "must cover"),
        (
            {"text": "description", "true_category": "category", "mood": "channel"},
            "no column mood",
        ),
    ],
)
def test_rejects_invalid_column_mapping(spark, store, mapping, reason):
    with pytest.raises(Refused, match=reason):
        load.load_mapped(store, EXPORT_ROWS.empty(spark), mapping, order_by="row_id")


def test_feed_messages_are_inserted_or_quarantined(spark, store):
    append_rows(store, TICKETS, [ticket(5)])
    messages = [
        {"ticket_id": None},
        {"ticket_id": 9, "text": None},
        {"ticket_id": 9, "text": "", "status": "processed"},
        {"ticket_id": 9},
        {"ticket_id": 5},
        {"ticket_id": 50, "status": "open"},
    ]
    rows = [
        {"message_id": n, "text": "hi", "true_category": "a"} | message
        for n, message in enumerate(messages)
    ]
    load.insert_messages(store, create_df(spark, TICKET_FEED, rows * 2))

    assert collect_sorted_tuples(store.read(TICKETS), "id", "text", "status") == [
        (5, "ticket 5", "pending"),
        (9, "", "processed"),
        (10, "hi", "pending"),
    ]
    assert collect_sorted_tuples(
        store.read(load.REJECTED_MESSAGES), "message_id", "reason"
    ) == [
        (1, "null_text"),
        (3, "id_taken"),
        (4, "id_taken"),
        (5, "bad_status"),
    ]
