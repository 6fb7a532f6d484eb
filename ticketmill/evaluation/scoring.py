"""Join answers to ground-truth labels and score them.

The report uses every stored answer, including repeats. The diagnostics deduplicate to the latest answer
per ticket and experiment, so that frequently reprocessed tickets don't dominate the metrics.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.columns import zero_if_null
from ticketmill.functions.text import same_label
from ticketmill.settings import CostProfile
from ticketmill.sizing import repartition_skewed, salted_join
from ticketmill.vocabulary import (
    EXPERIMENT_KEY,
    FEW_SHOT,
    MODEL_KEY,
    RUN_KEY,
    UNKNOWN,
    VARIANTS,
    ZERO_SHOT,
)


def fill_unknown_models(results: DataFrame) -> DataFrame:
    return results.fillna(UNKNOWN, subset=list(MODEL_KEY))


def experiment_name() -> Column:
    return F.concat_ws(":", *EXPERIMENT_KEY)


def total_tokens() -> Column:
    return zero_if_null("prompt_tokens") + zero_if_null("completion_tokens")


def select_ticket_columns(tickets: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the `ticket_id` join key, the ground-truth labels and the given columns."""
    return tickets.select(
        F.col("id").alias("ticket_id"), "true_category", "true_priority", *columns
    )


def join_true_labels(results: DataFrame, tickets: DataFrame) -> DataFrame:
    """Inner join results to their tickets' ground-truth labels, adding `category_correct` and `priority_correct`."""
    return compare_labels(
        salted_join(
            results, select_ticket_columns(tickets), ["ticket_id"], spread_by="id"
        )
    )


def compare_labels(labeled_results: DataFrame) -> DataFrame:
    return fill_unknown_models(labeled_results).withColumns(
        {
            "category_correct": same_label("pred_category", "true_category"),
            "priority_correct": same_label(
                "pred_priority", F.coalesce("true_priority", F.lit(""))
            ),
        }
    )


def score_results(labeled_results: DataFrame, profile: CostProfile) -> DataFrame:
    return labeled_results.select(
        F.col("id").alias("result_id"),
        "ticket_id",
        experiment_name().alias("experiment"),
        "category_correct",
        "priority_correct",
        total_tokens().alias("total_tokens"),
        profile.cost().alias("estimated_cost_usd"),
    )


def partition_by_ticket(results: DataFrame) -> DataFrame:
    """Repartition results so that `get_latest_answers` and a join or aggregation by ticket share one shuffle.

    Hot tickets are first deduplicated to their latest results, since all of a ticket's rows go to one task.
    """
    # Aggregating each column separately, rather than as one struct, lets Spark prune unused columns.
    latest_exprs = [
        F.max_by(name, "id").alias(name)
        for name in results.columns
        if name not in RUN_KEY
    ]
    return repartition_skewed(
        results,
        "ticket_id",
        shrink=lambda skewed: skewed.groupBy(*RUN_KEY).agg(*latest_exprs),
    )


def get_latest_answers(results: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each run key with the given columns from its latest result (highest id)."""
    latest_expr = F.max_by(F.struct(*columns), "id").alias("latest")
    return (
        fill_unknown_models(results)
        .groupBy(*RUN_KEY)
        .agg(latest_expr)
        .select(*RUN_KEY, "latest.*")
    )


def score_latest_answers(
    results: DataFrame,
    tickets: DataFrame,
    *columns: Column | str,
    one_shuffle: bool = True,
) -> DataFrame:
    """Inner join the latest answers to their tickets and add a `correct` flag for the predicted category.

    With `one_shuffle=False`, deduplication runs in a separate stage, reducing the load on the join tasks.
    """
    answers = get_latest_answers(
        partition_by_ticket(results) if one_shuffle else results,
        "pred_category",
        *columns,
    )
    labeled_answers = answers.join(
        tickets.withColumnRenamed("id", "ticket_id"), "ticket_id"
    )
    return labeled_answers.withColumn(
        "correct", same_label("pred_category", "true_category")
    )


def get_latest_pairs(results: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each variant's latest answer per ticket and model as a struct of `columns`, or null if missing."""
    latest_exprs = [
        F.max_by(
            F.struct(*columns), F.when(F.col("variant") == variant, F.col("id"))
        ).alias(variant)
        for variant in VARIANTS
    ]
    return (
        fill_unknown_models(results).groupBy("ticket_id", *MODEL_KEY).agg(*latest_exprs)
    )


def score_latest_pairs(
    results: DataFrame, tickets: DataFrame, *columns: Column | str
) -> DataFrame:
    """Inner join the latest pairs to their tickets and add `zero_shot_correct` and `few_shot_correct`."""
    pairs = get_latest_pairs(results, "pred_category", *columns).join(
        select_ticket_columns(tickets), "ticket_id"
    )
    return pairs.withColumns(
        {
            f"{variant}_correct": same_label(
                f"{variant}.pred_category", "true_category"
            )
            for variant in VARIANTS
        }
    )


def has_both_variants() -> Column:
    return F.col(ZERO_SHOT).isNotNull() & F.col(FEW_SHOT).isNotNull()
