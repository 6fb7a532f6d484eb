"""Predictions from lightweight ML models trained on the snapshot."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.learning import baselines, error_risk, forecast, themes
from ticketmill.sizing import ensure_min_parallelism
from ticketmill.sources.snapshot import Snapshot
from ticketmill.sources.store import Store


def learned_category_baseline(
    spark: SparkSession, folder: str, store_location: str | None = None
) -> DataFrame:
    """Predict each ticket's category with a baseline text classifier.

    Holdout accuracy for the classifier and the majority-class baseline is written to the store at
    `store_location`, or to a temporary store by default.
    """
    snapshot = Snapshot(spark, folder)
    store = Store(spark, store_location) if store_location else snapshot.trial_store()
    baselines.store_category_baseline(
        store, ensure_min_parallelism(snapshot.tickets, "id")
    )
    return store.read(baselines.BASELINE_PREDICTIONS)


def gain_over_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each experiment with the baseline category classifier on held-out tickets."""
    snapshot = Snapshot(spark, folder)
    predictions = baselines.predict_categories(
        ensure_min_parallelism(snapshot.tickets, "id")
    )
    return baselines.compare_with_experiments(predictions, snapshot.results)


def learned_priority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the priority of every ticket, including unlabeled ones, with a baseline text classifier."""
    return baselines.predict_priorities(
        ensure_min_parallelism(Snapshot(spark, folder).tickets, "id")
    )


def learned_error_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the misclassification probability for each of the latest results."""
    snapshot = Snapshot(spark, folder)
    return error_risk.predict_error_risk(
        snapshot.results, ensure_min_parallelism(snapshot.tickets, "id")
    )


def forecast_pending_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the token usage and cost of completing each configured experiment."""
    snapshot = Snapshot(spark, folder)
    settings = snapshot.settings
    return forecast.forecast_pending_cost(
        snapshot.tickets,
        snapshot.results,
        settings.experiments(),
        settings.cost_profile(),
    )


def misrouted_ticket_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Find themes in tickets that most experiments misclassify, to identify gaps in the prompts."""
    snapshot = Snapshot(spark, folder)
    return themes.find_themes(
        themes.find_misrouted_tickets(snapshot.results, snapshot.tickets)
    )
