"""Metrics for the evaluation report.

All metrics derive from one aggregate table of sums and counts per experiment, true category and predicted
category. The table is small, is built in a single pass over the results, and can be updated incrementally.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.evaluation.scoring import compare_labels, select_ticket_columns
from ticketmill.functions.columns import most_frequent_label, zero_if_null, sum_if
from ticketmill.settings import CostProfile
from ticketmill.sources.tables import EXPERIMENT_COLUMNS, Table
from ticketmill.vocabulary import EXPERIMENT_KEY, MODEL_KEY, VARIANTS

_CONFUSION_KEYS = (*EXPERIMENT_KEY, "true_category", "pred_category")

# Nulls are excluded from the means of these columns, so each needs its own non-null count.
_MEAN_COLUMNS = ("confidence", "escalated", "latency_ms")

METRIC_AGGREGATES = Table(
    "metric_tally",
    {
        **EXPERIMENT_COLUMNS,
        "true_category": "string",
        "pred_category": "string",
        "tickets": "bigint",
        "category_hits": "bigint",
        "priority_hits": "bigint",
        "prompt_tokens": "bigint",
        "completion_tokens": "bigint",
        **{f"{name}_sum": "double" for name in _MEAN_COLUMNS},
        **{f"{name}_count": "bigint" for name in _MEAN_COLUMNS},
    },
    key=_CONFUSION_KEYS,
)


def aggregate_results(results: DataFrame, tickets: DataFrame) -> DataFrame:
    """Build the metric aggregates from results that have a matching ticket.

    Identical predictions are pre-aggregated per ticket before the join, so hot ticket ids don't cause skew.
    """
    agg_exprs = {
        "tickets": F.count("*"),
        **{
            name: F.sum(zero_if_null(name))
            for name in ("prompt_tokens", "completion_tokens")
        },
        **{f"{name}_sum": F.sum(F.col(name).cast("double")) for name in _MEAN_COLUMNS},
        **{f"{name}_count": F.count(name) for name in _MEAN_COLUMNS},
    }
    pre_aggregated = results.groupBy(
        "ticket_id", *EXPERIMENT_KEY, "pred_category", "pred_priority"
    ).agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    grouped = compare_labels(
        pre_aggregated.join(select_ticket_columns(tickets), "ticket_id")
    ).groupBy(*_CONFUSION_KEYS)
    correct_counts = (
        sum_if(f"{label}_correct", "tickets").alias(f"{label}_hits")
        for label in ("category", "priority")
    )
    return grouped.agg(
        *correct_counts, *(F.sum(name).alias(name) for name in agg_exprs)
    )


def sum_aggregates(aggregates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up the aggregate sums and counts by `keys`."""
    measures = (
        name for name in METRIC_AGGREGATES.columns if name not in _CONFUSION_KEYS
    )
    return aggregates.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def variant_metrics(aggregates: DataFrame, profile: CostProfile) -> DataFrame:
    """Compute accuracy, confidence, escalation rate, latency, token usage and cost per experiment."""
    return sum_aggregates(aggregates, EXPERIMENT_KEY).select(
        *EXPERIMENT_KEY,
        "tickets",
        _mean_per_result(F.col("category_hits")).alias("category_accuracy"),
        _mean_per_result(F.col("priority_hits")).alias("priority_accuracy"),
        _mean("confidence").alias("avg_confidence"),
        _mean("escalated").alias("escalation_rate"),
        _mean("latency_ms").alias("avg_latency_ms"),
        _mean_per_result(F.col("prompt_tokens") + F.col("completion_tokens")).alias(
            "avg_tokens"
        ),
        profile.cost().alias("total_estimated_cost_usd"),
    )


def category_metrics(aggregates: DataFrame) -> DataFrame:
    """Compute accuracy and mean confidence per experiment and true category."""
    keys = (*MODEL_KEY, "true_category", "variant")
    return sum_aggregates(aggregates, keys).select(
        *keys,
        "tickets",
        _mean_per_result(F.col("category_hits")).alias("category_accuracy"),
        _mean("confidence").alias("avg_confidence"),
    )


def prediction_distribution(aggregates: DataFrame) -> DataFrame:
    """Compute each experiment's distribution of predicted categories, without normalizing labels."""
    counts = sum_aggregates(
        _drop_null_predictions(aggregates), (*EXPERIMENT_KEY, "pred_category")
    )
    share = F.col("tickets") / F.sum("tickets").over(
        Window.partitionBy(*EXPERIMENT_KEY)
    )
    return counts.select(
        *EXPERIMENT_KEY,
        "pred_category",
        "tickets",
        share.alias("share"),
        _prediction_rank(*EXPERIMENT_KEY),
    )


def confusion_matrix(aggregates: DataFrame) -> DataFrame:
    """Return the non-empty cells of each experiment's confusion matrix, without normalizing labels."""
    return _drop_null_predictions(aggregates).select(
        *_CONFUSION_KEYS, "tickets", _prediction_rank(*EXPERIMENT_KEY, "true_category")
    )


def ab_delta(aggregates: DataFrame) -> DataFrame:
    """Compare few-shot with zero-shot for each model that has both. The variants may cover different tickets."""
    experiment_metrics = sum_aggregates(aggregates, EXPERIMENT_KEY).select(
        *EXPERIMENT_KEY,
        _mean_per_result(F.col("category_hits")).alias("accuracy"),
        _mean_per_result(F.col("prompt_tokens") + F.col("completion_tokens")).alias(
            "tokens"
        ),
    )
    pivoted = experiment_metrics.groupBy(*MODEL_KEY).agg(
        *(
            F.max(F.when(F.col("variant") == variant, F.col(metric))).alias(
                f"{variant}_{metric}"
            )
            for metric in ("accuracy", "tokens")
            for variant in VARIANTS
        )
    )
    return pivoted.dropna().withColumns(
        {
            "accuracy_delta_points": 100
            * (F.col("few_shot_accuracy") - F.col("zero_shot_accuracy")),
            "token_delta": F.col("few_shot_tokens") - F.col("zero_shot_tokens"),
        }
    )


def majority_baseline(aggregates: DataFrame) -> DataFrame:
    """Compute the majority-class baseline accuracy over all answers with a non-null prediction."""
    majority_class = sum_aggregates(
        _drop_null_predictions(aggregates), ["true_category"]
    ).agg(
        most_frequent_label("true_category", "tickets").alias("true_category"),
        F.max("tickets").alias("category_results"),
        F.sum("tickets").alias("all_results"),
    )
    return majority_class.dropna().withColumn(
        "baseline_accuracy", F.col("category_results") / F.col("all_results")
    )


def _drop_null_predictions(aggregates: DataFrame) -> DataFrame:
    return aggregates.filter(F.col("pred_category").isNotNull())


def _mean_per_result(total: Column) -> Column:
    return total / F.col("tickets")


def _mean(name: str) -> Column:
    return F.try_divide(f"{name}_sum", f"{name}_count")


def _prediction_rank(*keys: str) -> Column:
    frequency_window = Window.partitionBy(*keys).orderBy(
        F.desc("tickets"), "pred_category"
    )
    return F.row_number().over(frequency_window).alias("pred_rank")
