"""Metrics report content: two headline findings and four formatted tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.evaluation import metrics
from ticketmill.functions.formats import dollars, fixed, one_line, percent
from ticketmill.settings import CostProfile
from ticketmill.vocabulary import EXPERIMENT_KEY, MODEL_KEY

NO_FINDING = "Not enough data"

_FORMATS = {
    "category_accuracy": percent,
    "priority_accuracy": percent,
    "escalation_rate": percent,
    "share": percent,
    "avg_confidence": partial(fixed, places=2),
    "avg_latency_ms": partial(fixed, places=0),
    "avg_tokens": partial(fixed, places=0),
    "total_estimated_cost_usd": dollars,
}


@dataclass(frozen=True)
class Section:
    """A report table. Rendered rows are sorted by the `order` columns, then by `pred_rank` if present."""

    name: str
    title: str
    rows: DataFrame
    order: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [name for name in self.rows.columns if name != "pred_rank"]


def build_sections(aggregates: DataFrame, profile: CostProfile) -> list[Section]:
    """Build the report sections in display order."""
    return [
        Section(
            "variant_metrics",
            "Experiments",
            metrics.variant_metrics(aggregates, profile),
            EXPERIMENT_KEY,
        ),
        Section(
            "category_metrics",
            "Accuracy by true category",
            metrics.category_metrics(aggregates),
            (*MODEL_KEY, "true_category", "variant"),
        ),
        Section(
            "prediction_distribution",
            "Predicted categories",
            metrics.prediction_distribution(aggregates),
            EXPERIMENT_KEY,
        ),
        Section(
            "confusion_matrix",
            "True against predicted category",
            metrics.confusion_matrix(aggregates),
            (*EXPERIMENT_KEY, "true_category"),
        ),
    ]


def formatted(column: str) -> Column:
    """Format a metric column for display in the report."""
    return _FORMATS.get(column, one_line)(column).alias(column)


def headline_findings(aggregates: DataFrame) -> DataFrame:
    """Return exactly two rows: the few-shot delta for the first model by name, and the majority-class baseline."""
    comparison = (
        metrics.ab_delta(aggregates)
        .orderBy(*MODEL_KEY)
        .limit(1)
        .select(
            F.concat_ws(":", *MODEL_KEY).alias("subject"),
            F.col("accuracy_delta_points").alias("points"),
            "token_delta",
        )
    )
    baseline = metrics.majority_baseline(aggregates).select(
        F.col("true_category").alias("subject"),
        (100 * F.col("baseline_accuracy")).alias("points"),
        F.lit(None).cast("double").alias("token_delta"),
    )
    comparison_sentence = F.format_string(
        "Giving %s worked examples moved its category accuracy by %s points and its tokens per answer by %s.",
        "subject",
        fixed("points", 1),
        fixed("token_delta", 0),
    )
    baseline_sentence = F.format_string(
        "Always answering %s would be right %s%% of the time.",
        "subject",
        fixed("points", 1),
    )
    return _build_finding("ab_delta", comparison, comparison_sentence).union(
        _build_finding("majority_baseline", baseline, baseline_sentence)
    )


def _build_finding(name: str, summary: DataFrame, sentence: Column) -> DataFrame:
    with_sentence = summary.withColumn(
        "sentence", sentence
    )  # `summary` must have at most one row.
    finding = with_sentence.agg(
        F.lit(name).alias("finding"),
        *(F.first(column).alias(column) for column in with_sentence.columns)
    )
    return finding.fillna(NO_FINDING, subset=["sentence"])
