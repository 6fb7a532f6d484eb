from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from tests.rows import (
    PROFILE,
    collect_dicts,
    append_rows,
    result,
    ticket,
    collect_sorted_tuples,
)
from tests.sql_check import run_sql
from ticketmill.errors import Refused
from ticketmill.evaluation.report import NO_FINDING, headline_findings
from ticketmill.plans.publish import publish_report, aggregate_stored_results
from ticketmill.queries import reporting, reporting_sql
from ticketmill.sources.tables import RESULTS, TICKETS

# A study whose predictions collapsed to two classes. Values are the (few-shot, zero-shot) counts of tickets
# predicted as "Technical issue", out of 40 per category; the rest were predicted as "Product inquiry".
PREDICTED_TECHNICAL_COUNTS = {
    "Billing inquiry": (34, 35),
    "Cancellation request": (37, 39),
    "Product inquiry": (34, 36),
    "Refund request": (33, 38),
    "Technical issue": (30, 37),
}


def format_cell(column: str, value: object) -> str:
    def format_decimal(places: int, scale: int = 1) -> str:
        if value is None:
            return "nan"
        return str(
            Decimal(f"{value * scale:.9f}").quantize(
                Decimal(10) ** -places, ROUND_HALF_EVEN
            )
        )

    if column.endswith(("accuracy", "rate", "share")):
        return format_decimal(1, scale=100) + "%"
    if column.endswith("usd"):
        return "$" + format_decimal(4)
    if column.startswith("avg"):
        return format_decimal(2 if column == "avg_confidence" else 0)
    return str(value).replace("\r", " ").replace("\n", " ")


def test_report_shows_expected_metrics_for_collapsed_predictions(store, tmp_path):
    tickets, results = [], []
    for category, counts in PREDICTED_TECHNICAL_COUNTS.items():
        for index in range(40):
            tickets.append(ticket(len(tickets), true_category=category))
            for variant, technical_count, tokens in zip(
                ("few_shot", "zero_shot"), counts, (928, 540)
            ):
                label = (
                    "Technical issue" if index < technical_count else "Product inquiry"
                )
                overrides = {
                    "variant": variant,
                    "pred_category": label,
                    "prompt_tokens": tokens,
                }
                results.append(result(len(results), tickets[-1]["id"], **overrides))
    append_rows(store, TICKETS, tickets)
    append_rows(store, RESULTS, results)
    output_path = tmp_path / "report.md"
    output_path.write_text("an earlier report " * 5_000)

    publish_report(aggregate_stored_results(store), str(output_path), PROFILE)
    report = output_path.read_text()
    expected_in_order = [
        "groq:tiny",
        "by -2.5 points and its tokens per answer by 388.",
        "Billing inquiry would be right 20.0%",
        PROFILE.name,
        "| groq | tiny | few_shot | 200 | 18.0% | 0.0% | 0.90 | 0.0% | nan | 928 | $46.4000 |",
        "| zero_shot | 200 | 20.5% |",
        "| Product inquiry | few_shot | 40 | 15.0% |",
        "| Product inquiry | zero_shot | 40 | 10.0% |",
        "| Technical issue | few_shot | 40 | 75.0% |",
        "| Technical issue | zero_shot | 40 | 92.5% |",
        "| few_shot | Technical issue | 168 | 84.0% |",
        "| few_shot | Product inquiry | 32 | 16.0% |",
        "| zero_shot | Technical issue | 185 | 92.5% |",
        "| zero_shot | Product inquiry | 15 | 7.5% |",
        "| few_shot | Billing inquiry | Technical issue | 34 |",
    ]
    positions = [report.index(text) for text in expected_in_order]
    assert positions == sorted(positions)
    assert "earlier" not in report


def test_publish_fails_without_scored_results(store, tmp_path):
    append_rows(store, RESULTS, [result(1, 1)])
    with pytest.raises(Refused):
        publish_report(
            aggregate_stored_results(store), str(tmp_path / "report.md"), PROFILE
        )
    assert not (tmp_path / "report.md").exists()


def test_prediction_tables_are_header_only_without_predictions(store, tmp_path):
    append_rows(store, TICKETS, [ticket(1)])
    append_rows(store, RESULTS, [result(1, 1, pred_category=None)])
    publish_report(
        aggregate_stored_results(store), str(tmp_path / "report.md"), PROFILE
    )
    tables = (tmp_path / "report.md").read_text().split("\n## ")[1:5]
    assert [
        (table.count("| provider |"), table.count("| groq |")) for table in tables
    ] == [(1, 1)] * 2 + [(1, 0)] * 2


def test_single_variant_has_no_comparison_and_pipes_are_escaped(store, tmp_path):
    append_rows(store, TICKETS, [ticket(1)])
    append_rows(store, RESULTS, [result(1, 1, pred_category="a|b\nc")])
    aggregated_df = aggregate_stored_results(store)
    assert collect_sorted_tuples(headline_findings(aggregated_df))[0] == (
        "ab_delta",
        None,
        None,
        None,
        NO_FINDING,
    )
    publish_report(aggregated_df, str(tmp_path / "new" / "report.md"), PROFILE)
    assert "| a\\|b c | 1 | 100.0% |" in (tmp_path / "new" / "report.md").read_text()


@pytest.mark.parametrize("snapshot", ["small", "awkward"])
def test_report_lines_match_formatted_metric_tables(spark, request, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    sort_keys_by_section = {
        "variant_metrics": "provider, model, variant",
        "category_metrics": "provider, model, true_category, variant",
        "prediction_distribution": "provider, model, variant, pred_rank",
        "confusion_matrix": "provider, model, variant, true_category, pred_rank",
    }
    expected = []
    for section, sort_keys in sort_keys_by_section.items():
        rows = run_sql(
            f"FROM ({getattr(reporting_sql, section.upper())}) ORDER BY {sort_keys}",
            snapshot_dir,
        ).to_pylist()
        for line_no, row in enumerate(rows, start=1):
            row.pop("pred_rank", None)
            expected.append(
                (
                    section,
                    line_no,
                    " | ".join(format_cell(*cell) for cell in row.items()),
                )
            )

    assert collect_sorted_tuples(
        reporting.publish_metrics_report(spark, snapshot_dir)
    ) == sorted(expected)
    assert sorted(
        map(
            " | ".join,
            collect_sorted_tuples(reporting.format_metrics(spark, snapshot_dir)),
        )
    ) == sorted(line for section, _, line in expected if section == "variant_metrics")


def test_findings_report_first_model_and_majority_baseline(spark, small):
    comparison, baseline = collect_dicts(
        reporting.headline_findings(spark, small).orderBy("finding")
    )
    expected_delta = run_sql(
        f"FROM ({reporting_sql.AB_DELTA}) ORDER BY provider, model", small
    ).to_pylist()[0]
    (expected_baseline,) = run_sql(reporting_sql.MAJORITY_BASELINE, small).to_pylist()

    assert (
        comparison["subject"]
        == f"{expected_delta['provider']}:{expected_delta['model']}"
    )
    assert comparison["points"] == pytest.approx(
        expected_delta["accuracy_delta_points"]
    )
    assert comparison["token_delta"] == pytest.approx(expected_delta["token_delta"])
    assert (baseline["subject"], baseline["token_delta"]) == (
        expected_baseline["true_category"],
        None,
    )
    assert baseline["points"] == pytest.approx(
        100 * expected_baseline["baseline_accuracy"]
    )
    for finding in (comparison, baseline):
        assert finding["subject"] in finding["sentence"]
        assert f"{finding['points']:.1f}" in finding["sentence"]
