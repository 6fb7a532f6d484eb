from collections import defaultdict
from itertools import product
from statistics import mean
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    collect_dicts,
    get_experiment_key,
    create_df,
    read_latest_labels,
    result,
    ticket,
    collect_sorted_tuples,
)
from ticketmill.learning import baselines, themes
from ticketmill.learning.error_risk import predict_error_risk
from ticketmill.learning.text_model import is_held_out
from ticketmill.queries import learned
from ticketmill.sources.snapshot import Snapshot
from ticketmill.sources.tables import RESULTS, TICKETS
from ticketmill.vocabulary import DEFAULT_SEED


def corrupt_held_out_labels(tickets_df, split_col: str):
    """Overwrite the category labels of held-out tickets and repartition the DataFrame."""
    label = F.when(is_held_out(split_col, DEFAULT_SEED), "spoilt").otherwise(
        F.col("true_category")
    )
    return tickets_df.withColumn("true_category", label).repartition(3)


def test_category_baseline_beats_majority_class_on_held_out_texts(spark, medium, store):
    predictions_df = learned.learned_category_baseline(spark, medium, store.root.path)
    rows = collect_dicts(predictions_df)
    held_out = [row for row in rows if row["held_out"]]
    accuracy = mean(row["pred_category"] == row["true_category"] for row in held_out)

    assert 0.15 <= len(held_out) / len(rows) <= 0.25
    assert accuracy >= 0.7
    assert all(0 <= row["confidence"] <= 1 for row in rows)
    assert collect_dicts(store.read(baselines.BASELINE_SCORE)) == [
        {
            "held_out_tickets": len(held_out),
            "accuracy": pytest.approx(accuracy),
            "majority_label": "Technical issue",
            "majority_accuracy": pytest.approx(
                mean(row["true_category"] == "Technical issue" for row in held_out)
            ),
        }
    ]


def test_experiments_and_baseline_are_compared_on_same_tickets(spark, awkward):
    held_out = {
        row["id"]: row
        for row in collect_dicts(learned.learned_category_baseline(spark, awkward))
        if row["held_out"]
    }
    correct_flags = defaultdict(list)
    for ticket_id, labels in read_latest_labels(awkward).items():
        if row := held_out.get(ticket_id):
            true_label = row["true_category"].casefold()
            for experiment, label in labels.items():
                correct_flags[experiment].append(
                    (label == true_label, row["pred_category"].casefold() == true_label)
                )

    rows = collect_dicts(learned.gain_over_baseline(spark, awkward))
    assert len(rows) == len(correct_flags) > 0
    for row in rows:
        experiment_correct, baseline_correct = zip(
            *correct_flags[get_experiment_key(row)]
        )
        assert list(row.values())[3:] == pytest.approx(
            [
                len(experiment_correct),
                mean(experiment_correct),
                mean(baseline_correct),
                100 * (mean(experiment_correct) - mean(baseline_correct)),
            ]
        )


def test_priority_baseline_meets_minimum_accuracy_and_predicts_missing_labels(
    spark, medium
):
    rows = collect_dicts(learned.learned_priority_baseline(spark, medium))
    assert (
        mean(
            row["pred_priority"] == row["label"]
            for row in rows
            if row["held_out"] and row["label"]
        )
        >= 0.6
    )
    assert {row["pred_priority"] for row in rows if row["label"] is None} == {
        "low",
        "medium",
        "high",
        "critical",
    }


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, awkward
):
    tickets_df = Snapshot(spark, awkward).tickets
    expected_df = baselines.predict_categories(tickets_df).drop("true_category")
    actual_df = baselines.predict_categories(
        corrupt_held_out_labels(tickets_df, "text")
    ).drop("true_category")
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)
    text_predictions_df = (
        expected_df.join(tickets_df.select("id", "text"), "id").drop("id").distinct()
    )
    assert text_predictions_df.count() == tickets_df.select("text").distinct().count()


def test_single_class_gives_full_confidence_and_no_labels_give_null(spark):
    tickets_df = create_df(
        spark,
        TICKETS,
        [ticket(ticket_id, true_priority=None) for ticket_id in range(20)],
    )
    categories_df = baselines.predict_categories(tickets_df)
    assert set(collect_sorted_tuples(categories_df, "pred_category", "confidence")) == {
        ("Refund request", 1.0)
    }
    assert set(
        collect_sorted_tuples(baselines.predict_priorities(tickets_df), "pred_priority")
    ) == {(None,)}


def test_error_risk_beats_base_rate_on_held_out_tickets(spark, medium):
    rows = collect_dicts(learned.learned_error_risk(spark, medium))
    held_out = [row for row in rows if row["held_out"]]
    base_rate = mean(row["wrong"] for row in rows if not row["held_out"])

    assert (
        0.15
        <= len({row["ticket_id"] for row in held_out})
        / len({row["ticket_id"] for row in rows})
        <= 0.25
    )
    brier_score = mean((row["risk"] - row["wrong"]) ** 2 for row in held_out)
    assert brier_score <= 0.9 * mean(
        (base_rate - row["wrong"]) ** 2 for row in held_out
    )


def test_error_risk_covers_every_answer_and_ignores_held_out_labels(spark, awkward):
    snapshot = Snapshot(spark, awkward)
    risks = collect_sorted_tuples(
        predict_error_risk(snapshot.results, snapshot.tickets), "result_id", "risk"
    )
    ticket_ids = {row["id"] for row in collect_dicts(snapshot.tickets)}
    latest_ids_df = (
        snapshot.results.fillna("unknown")
        .groupBy("ticket_id", "provider", "model", "variant")
        .max("id")
    )

    assert [result_id for result_id, _ in risks] == sorted(
        row[-1] for row in collect_sorted_tuples(latest_ids_df) if row[0] in ticket_ids
    )
    assert all(0 <= risk <= 1 for _, risk in risks)
    corrupted_df = corrupt_held_out_labels(snapshot.tickets, "id")
    assert (
        collect_sorted_tuples(
            predict_error_risk(snapshot.results, corrupted_df), "result_id", "risk"
        )
        == risks
    )


def test_themes_recover_synthetic_topics(spark):
    topics = {
        "Refund request": "repay my money",
        "Billing inquiry": "explain this invoice",
        "Cancellation request": "end our plan",
    }
    texts = [
        (category, f"Hello, {text} {i}")
        for category, text in topics.items()
        for i in range(10)
    ]
    tickets = [
        ticket(ticket_id, true_category=category, text=text)
        for ticket_id, (category, text) in enumerate(texts)
    ]
    results = [
        result(row["id"], row["id"], pred_category="Technical issue") for row in tickets
    ]
    misrouted_df = themes.find_misrouted_tickets(
        create_df(spark, RESULTS, [*results, result(99, 99)]),
        create_df(spark, TICKETS, [*tickets, ticket(99)]),
    )

    theme_rows = collect_dicts(themes.find_themes(misrouted_df, themes=3))
    assert len(theme_rows) == 3
    for theme in theme_rows:
        assert (theme["tickets"], theme["mistaken_for"], theme["mistake_share"]) == (
            10,
            "technical issue",
            1.0,
        )
        assert set(theme["keywords"].split(", ")) == set(
            topics[theme["true_category"]].split()
        )
        assert topics[theme["true_category"]] in theme["example_text"]


def test_every_misrouted_ticket_is_assigned_a_theme(spark, awkward):
    snapshot = Snapshot(spark, awkward)
    misrouted_count = themes.find_misrouted_tickets(
        snapshot.results, snapshot.tickets
    ).count()
    assert (
        sum(
            row["tickets"]
            for row in collect_dicts(learned.misrouted_ticket_themes(spark, awkward))
        )
        == misrouted_count
        > 0
    )


def test_finds_rare_word_themes_in_large_vocabulary(spark):
    common_words = [
        "".join(letters) for letters in product(ascii_lowercase[:20], repeat=3)
    ]
    texts = [" ".join(common_words[:4_000]), " ".join(common_words[4_000:])] * 12 + [
        "zither tuning",
        "yacht mooring",
    ] * 5
    tickets_df = create_df(
        spark,
        TICKETS,
        [ticket(ticket_id, text=text) for ticket_id, text in enumerate(texts)],
    )
    themes_df = themes.find_themes(
        tickets_df.withColumn("mistaken_for", F.lit("other")), themes=4
    )
    assert collect_sorted_tuples(themes_df.filter("tickets = 5"), "keywords") == [
        ("mooring, yacht",),
        ("tuning, zither",),
    ]
