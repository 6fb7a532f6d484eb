"""Accuracy and token cost comparisons of zero-shot and few-shot prompts, paired by ticket and model."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.evaluation.scoring import (
    has_both_variants,
    score_latest_answers,
    score_latest_pairs,
    total_tokens,
)
from ticketmill.functions.columns import zero_if_null, share
from ticketmill.settings import CostProfile
from ticketmill.vocabulary import (
    DEFAULT_SEED,
    ESCALATION_THRESHOLD,
    EXPERIMENT_KEY,
    FEW_SHOT,
    MODEL_KEY,
    ZERO_SHOT,
)

# The 95th percentile of the chi-square distribution with one degree of freedom.
_CHI_SQUARE_95 = 3.841459


def count_paired_outcomes(results: DataFrame, tickets: DataFrame) -> DataFrame:
    """Count each model's pairs by which variant was correct, and add the few-shot delta in percentage points."""
    zero_shot_correct = F.col("zero_shot_correct")
    few_shot_correct = F.col("few_shot_correct")
    counts = (
        score_latest_pairs(results, tickets)
        .where(has_both_variants())
        .groupBy(*MODEL_KEY)
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(zero_shot_correct & few_shot_correct).alias("both_correct"),
            F.count_if(zero_shot_correct & ~few_shot_correct).alias("only_zero_shot"),
            F.count_if(~zero_shot_correct & few_shot_correct).alias("only_few_shot"),
        )
    )
    net_gain = F.col("only_few_shot") - F.col("only_zero_shot")
    return counts.withColumn("delta_points", 100 * net_gain / F.col("pairs"))


def mcnemar_test(counts: DataFrame) -> DataFrame:
    """Add McNemar's `chi_square` and a `significant` flag (5% level) to the output of `count_paired_outcomes`."""
    only_few_shot = F.col("only_few_shot")
    only_zero_shot = F.col("only_zero_shot")
    chi_square = F.try_divide(
        F.pow(only_few_shot - only_zero_shot, 2), only_few_shot + only_zero_shot
    )
    return counts.withColumns(
        {
            "chi_square": chi_square,
            "significant": zero_if_null(chi_square) > _CHI_SQUARE_95,
        }
    )


def bootstrap_interval(
    counts: DataFrame, num_resamples: int = 1_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute a 95% percentile bootstrap interval for the accuracy delta from `count_paired_outcomes`.

    Each pair is a few-shot win, loss or tie, so sampling pairs with replacement is a multinomial draw over
    those outcomes. This is equivalent to resampling the rows, but its cost is independent of the row count.
    """

    @F.pandas_udf("low double, high double")
    def compute_interval(
        pair_counts: pd.Series, win_counts: pd.Series, loss_counts: pd.Series
    ) -> pd.DataFrame:
        bounds = []
        for num_pairs, wins, losses in zip(pair_counts, win_counts, loss_counts):
            probabilities = (
                np.array([wins, losses, num_pairs - wins - losses]) / num_pairs
            )
            samples = np.random.default_rng(seed).multinomial(
                num_pairs, probabilities, num_resamples
            )
            bounds.append(
                np.percentile(
                    100 * (samples[:, 0] - samples[:, 1]) / num_pairs, [2.5, 97.5]
                )
            )
        return pd.DataFrame(bounds, columns=["low", "high"])

    return counts.withColumn(
        "interval", compute_interval("pairs", "only_few_shot", "only_zero_shot")
    ).select(
        *MODEL_KEY,
        "pairs",
        "delta_points",
        F.col("interval.low").alias("low_points"),
        F.col("interval.high").alias("high_points"),
    )


def evaluate_cascade(
    results: DataFrame, tickets: DataFrame, threshold: float = ESCALATION_THRESHOLD
) -> DataFrame:
    """Compute accuracy and token usage per route of a confidence-based cascade: zero-shot, few-shot, then human."""
    pairs = score_latest_pairs(
        results, tickets, "confidence", total_tokens().alias("tokens")
    )
    accept_zero_shot = F.col("zero_shot.confidence") >= threshold
    accept_few_shot = F.col("few_shot.confidence") >= threshold
    route = (
        F.when(accept_zero_shot, ZERO_SHOT)
        .when(accept_few_shot, FEW_SHOT)
        .otherwise("human")
    )
    is_correct = F.when(accept_zero_shot, F.col("zero_shot_correct")).when(
        accept_few_shot, F.col("few_shot_correct")
    )
    tokens = F.col("zero_shot.tokens") + F.when(accept_zero_shot, 0).otherwise(
        zero_if_null("few_shot.tokens")
    )
    return (
        pairs.where(F.col(ZERO_SHOT).isNotNull())
        .groupBy(*MODEL_KEY, route.alias("route"))
        .agg(
            F.count("*").alias("tickets"),
            share(is_correct).alias("accuracy"),
            F.sum(tokens).alias("tokens"),
        )
    )


def compute_cost_frontier(
    results: DataFrame, tickets: DataFrame, profiles: list[CostProfile]
) -> DataFrame:
    """Compute accuracy and cost per experiment and cost profile, flagging experiments on the Pareto frontier."""
    experiment_metrics = (
        score_latest_answers(results, tickets, "prompt_tokens", "completion_tokens")
        .groupBy(*EXPERIMENT_KEY)
        .agg(
            share("correct").alias("accuracy"),
            F.avg(zero_if_null("prompt_tokens")).alias("prompt_tokens"),
            F.avg(zero_if_null("completion_tokens")).alias("completion_tokens"),
        )
    )
    costs = [
        F.struct(
            F.lit(profile.name).alias("profile"), profile.cost().alias("avg_cost_usd")
        )
        for profile in profiles
    ]

    # An experiment is Pareto-optimal if none at the same or lower cost has a higher (accuracy, -cost).
    rank_key = F.struct("accuracy", (-F.col("avg_cost_usd")).alias("thrift"))
    cost_window = Window.partitionBy("profile").orderBy("avg_cost_usd")
    return experiment_metrics.select("*", F.inline(F.array(*costs))).select(
        "profile",
        *EXPERIMENT_KEY,
        "accuracy",
        "avg_cost_usd",
        F.try_divide("avg_cost_usd", "accuracy").alias("cost_per_correct_usd"),
        (F.max(rank_key).over(cost_window) == rank_key).alias("on_frontier"),
    )
