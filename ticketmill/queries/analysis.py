"""Experiment analysis queries. Each uses only the latest answer per ticket and experiment."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.evaluation import comparison, confidence, consensus, diagnostics, panel
from ticketmill.evaluation.scoring import score_latest_answers
from ticketmill.sources.snapshot import Snapshot
from ticketmill.sources.tables import TICKET_FEED


def category_precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 per experiment and category."""
    snapshot = Snapshot(spark, folder)
    return diagnostics.compute_precision_recall(snapshot.results, snapshot.tickets)


def priority_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Count under- and overestimated priorities per experiment and true priority."""
    snapshot = Snapshot(spark, folder)
    return diagnostics.priority_errors(snapshot.results, snapshot.tickets)


def accuracy_by_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each experiment's accuracy and escalation rate by channel, by text length, by both and overall."""
    snapshot = Snapshot(spark, folder)
    return diagnostics.compute_accuracy_by_slice(snapshot.results, snapshot.tickets)


def relabel_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each experiment's accuracy before and after the feed's category corrections."""
    snapshot = Snapshot(spark, folder)
    return diagnostics.compute_relabel_impact(
        snapshot.results, snapshot.tickets, snapshot.read(TICKET_FEED)
    )


def weekly_prediction_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute prediction drift and the most frequent label's share per experiment and week."""
    snapshot = Snapshot(spark, folder)
    return diagnostics.compute_weekly_drift(snapshot.results, snapshot.tickets)


def boilerplate_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Find boilerplate sentences and measure how much each biases predictions toward the technical category."""
    snapshot = Snapshot(spark, folder)
    return diagnostics.compute_boilerplate_effect(snapshot.results, snapshot.tickets)


def paired_variant_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run McNemar's test of few-shot against zero-shot on tickets answered under both variants."""
    snapshot = Snapshot(spark, folder)
    return comparison.mcnemar_test(
        comparison.count_paired_outcomes(snapshot.results, snapshot.tickets)
    )


def bootstrap_ab_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's few-shot accuracy gain."""
    snapshot = Snapshot(spark, folder)
    return comparison.bootstrap_interval(
        comparison.count_paired_outcomes(snapshot.results, snapshot.tickets)
    )


def cascade_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the accuracy and cost of falling back from zero-shot to few-shot to a human on low confidence."""
    snapshot = Snapshot(spark, folder)
    return comparison.evaluate_cascade(snapshot.results, snapshot.tickets)


def cost_accuracy_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Price each experiment under every cost profile and flag those on the cost-accuracy Pareto frontier."""
    snapshot = Snapshot(spark, folder)
    profiles = list(snapshot.settings.cost_profiles.values())
    return comparison.compute_cost_frontier(
        snapshot.results, snapshot.tickets, profiles
    )


def confidence_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare reported confidence with observed accuracy in ten bins per experiment."""
    return confidence.calibration(
        _latest_scored_with_confidence(Snapshot(spark, folder))
    )


def confidence_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each experiment's ROC AUC for confidence as a predictor of correctness."""
    return confidence.compute_roc_auc(
        _latest_scored_with_confidence(Snapshot(spark, folder))
    )


def escalation_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the escalation rate and the accuracy of non-escalated results at each candidate threshold."""
    return confidence.sweep_thresholds(
        _latest_scored_with_confidence(Snapshot(spark, folder))
    )


def majority_vote_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Categorize each ticket by majority vote of the experiments, flagging human labels they unanimously contradict."""
    snapshot = Snapshot(spark, folder)
    return panel.majority_vote(snapshot.results, snapshot.tickets)


def experiment_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute chance-corrected category agreement (Cohen's kappa) for each pair of experiments."""
    return panel.pairwise_agreement(Snapshot(spark, folder).results)


def experiment_strengths(spark: SparkSession, folder: str) -> DataFrame:
    """Rate all experiments on a common scale from their pairwise wins on shared tickets."""
    snapshot = Snapshot(spark, folder)
    return panel.experiment_strengths(snapshot.results, snapshot.tickets)


def consensus_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each ticket's most likely category from predictions alone, weighting experiments by confusion matrix."""
    return consensus.consensus_labels(Snapshot(spark, folder).results)


def _latest_scored_with_confidence(snapshot: Snapshot) -> DataFrame:
    return score_latest_answers(snapshot.results, snapshot.tickets, "confidence")
