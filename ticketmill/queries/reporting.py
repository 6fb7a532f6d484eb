"""Queries for the metrics report and its sections. All stored results are included, without deduplication."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.errors import refusal_logged
from ticketmill.evaluation import metrics, report
from ticketmill.evaluation.scoring import join_true_labels, score_results
from ticketmill.plans.publish import publish_report, aggregate_stored_results
from ticketmill.sources.scratch import materialize
from ticketmill.sources.snapshot import Snapshot
from ticketmill.sources.tables import RESULTS, TICKETS


def labeled_results(spark: SparkSession, folder: str) -> DataFrame:
    """Join stored results to their ground-truth labels, dropping results with no matching ticket."""
    snapshot = Snapshot(spark, folder)
    return join_true_labels(
        snapshot.results.drop("draft_response", "created_at"), snapshot.tickets
    )


def scored_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored results with their experiment name, label correctness flags and estimated cost."""
    snapshot = Snapshot(spark, folder)
    return score_results(
        join_true_labels(snapshot.results, snapshot.tickets),
        snapshot.settings.cost_profile(),
    )


def variant_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy, confidence, escalation, latency, token and cost metrics per experiment."""
    snapshot = Snapshot(spark, folder)
    return metrics.variant_metrics(
        _aggregate_results(snapshot), snapshot.settings.cost_profile()
    )


def format_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Format the variant metrics for display as percentages, whole milliseconds and dollars."""
    metrics_df = variant_metrics(spark, folder)
    return metrics_df.select(*map(report.formatted, metrics_df.columns))


def category_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy and average confidence per experiment and true category."""
    return metrics.category_metrics(_aggregate_results(Snapshot(spark, folder)))


def prediction_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return each experiment's predicted label distribution, to detect collapse toward a single class."""
    return metrics.prediction_distribution(_aggregate_results(Snapshot(spark, folder)))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count each experiment's results by true and predicted category."""
    return metrics.confusion_matrix(_aggregate_results(Snapshot(spark, folder)))


def ab_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's change in accuracy and token usage from zero-shot to few-shot."""
    return metrics.ab_delta(_aggregate_results(Snapshot(spark, folder)))


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the baseline accuracy of always predicting the most frequent true category."""
    return metrics.majority_baseline(_aggregate_results(Snapshot(spark, folder)))


def headline_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report's two headline findings as numeric values and summary text."""
    return report.headline_findings(
        materialize(_aggregate_results(Snapshot(spark, folder)), "tally")
    )


def publish_metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the Markdown report and return its table rows, or an empty DataFrame if there is nothing to report."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.trial_store(TICKETS, RESULTS)
    aggregated_df = aggregate_stored_results(store)
    cost_profile = snapshot.settings.cost_profile()
    with refusal_logged():
        return publish_report(
            aggregated_df, (store.root / "report.md").path, cost_profile
        )
    return spark.createDataFrame([], "section string, line_no bigint, line string")


def _aggregate_results(snapshot: Snapshot) -> DataFrame:
    return metrics.aggregate_results(snapshot.results, snapshot.tickets)
