"""Compare fitted and approximate results against plain Python reference implementations."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pytest

from tests.rows import collect_dicts, get_experiment_key, read_latest_labels, read_rows
from tests.sql_check import run_sql
from ticketmill.queries import analysis, analysis_sql, oversight


@pytest.fixture(params=["medium", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_bradley_terry_expected_wins_match_observed_wins(spark, folder):
    labels = read_latest_labels(folder)
    wins = Counter()
    for ticket in read_rows(folder, "tickets"):
        correct_experiments = {
            key
            for key, label in labels[ticket["id"]].items()
            if label == ticket["true_category"].casefold()
        }
        wins.update(
            product(
                correct_experiments, labels[ticket["id"]].keys() - correct_experiments
            )
        )

    rows = {
        get_experiment_key(row): row
        for row in collect_dicts(analysis.experiment_strengths(spark, folder))
    }
    assert sum(row["strength"] for row in rows.values()) == pytest.approx(1)
    for a, row in rows.items():
        assert (row["wins"], row["losses"]) == (
            sum(wins[a, b] for b in rows),
            sum(wins[b, a] for b in rows),
        )
        expected_wins = sum(
            (wins[a, b] + wins[b, a] + 2)
            * row["strength"]
            / (row["strength"] + rows[b]["strength"])
            for b in rows.keys() - {a}
        )
        assert expected_wins == pytest.approx(row["wins"] + len(rows) - 1, rel=1e-9)


def test_bootstrap_interval_matches_paired_resampling(spark, folder):
    intervals = collect_dicts(
        analysis.bootstrap_ab_interval(spark, folder).orderBy("provider", "model")
    )
    pair_counts = run_sql(
        f"FROM ({analysis_sql.PAIRED_VARIANT_TEST}) ORDER BY provider, model", folder
    ).to_pylist()
    for interval, counts in zip(intervals, pair_counts, strict=True):
        n_pairs = counts["pairs"]
        n_improved = counts["only_few_shot"]
        n_regressed = counts["only_zero_shot"]
        deltas = np.repeat(
            [100, -100, 0],
            [n_improved, n_regressed, n_pairs - n_improved - n_regressed],
        )
        means = np.random.default_rng(1).choice(deltas, (4_000, n_pairs)).mean(axis=1)
        assert (interval["pairs"], interval["delta_points"]) == (
            n_pairs,
            pytest.approx(deltas.mean()),
        )
        assert [interval["low_points"], interval["high_points"]] == pytest.approx(
            np.percentile(means, [2.5, 97.5]), abs=0.4 * means.std() + 100 / n_pairs
        )
    assert (
        collect_dicts(
            analysis.bootstrap_ab_interval(spark, folder).orderBy("provider", "model")
        )
        == intervals
    )


def test_approx_latency_percentiles_are_within_rank_tolerance(spark, folder):
    latencies = defaultdict(list)
    for row in read_rows(folder, "triage_results"):
        if row["latency_ms"] is not None:
            latencies[get_experiment_key(row)].append(row["latency_ms"])

    rows = collect_dicts(oversight.approx_latency_percentiles(spark, folder))
    assert len(rows) == len(latencies)
    for row in rows:
        values = sorted(latencies[get_experiment_key(row)])
        assert (row["results"], row["max_ms"]) == (len(values), values[-1])
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_ms"]
            tolerance = 0.001 * len(values) + 1
            assert estimate in values
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(values)
                <= max_rank + tolerance
            )


def test_approx_coverage_is_close_to_exact_distinct_counts(spark, folder):
    weekly_ticket_ids = defaultdict(list)
    for row in read_rows(folder, "triage_results"):
        if created_at := row["created_at"]:
            weekly_ticket_ids[
                *get_experiment_key(row)[:2],
                created_at.date() - timedelta(created_at.weekday()),
            ].append(row["ticket_id"])

    rows = collect_dicts(
        oversight.approx_ticket_coverage(spark, folder).orderBy("week_start")
    )
    assert len(rows) == len(weekly_ticket_ids)
    cumulative_ids = defaultdict(set)
    for row in rows:
        model_key = row["provider"], row["model"]
        ids = weekly_ticket_ids[*model_key, row["week_start"]]
        cumulative_ids[model_key].update(ids)
        assert row["results"] == len(ids)
        assert row["week_tickets"] == pytest.approx(len(set(ids)), rel=0.05, abs=2)
        assert row["tickets_to_date"] == pytest.approx(
            len(cumulative_ids[model_key]), rel=0.05, abs=2
        )
