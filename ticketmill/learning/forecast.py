"""Forecast the cost of completing the experiments."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.columns import zero_if_null, sum_if
from ticketmill.operators.backlog import explode_by_experiment, summarize_per_ticket
from ticketmill.settings import CostProfile, Experiment
from ticketmill.vocabulary import EXPERIMENT_KEY


def forecast_pending_cost(
    tickets: DataFrame,
    results: DataFrame,
    experiments: Sequence[Experiment],
    profile: CostProfile,
) -> DataFrame:
    """Forecast token usage and cost for each experiment's pending tickets; null if it has no training data.

    Prompt tokens are estimated by linear regression on text length, and completion tokens by their mean. The
    predicted total depends only on the pending tickets' count and total length, so a single pass is enough.
    """
    tokens = F.struct("prompt_tokens", "completion_tokens")
    usage = summarize_per_ticket(
        results,
        experiments,
        "used",
        lambda in_experiment: F.max_by(tokens, F.when(in_experiment, F.col("id"))),
    )
    ticket_experiments = explode_by_experiment(
        tickets.select("id", F.length("text").alias("length")), experiments, usage
    )

    is_pending = F.col("used").isNull()
    has_usage = (F.col("used.prompt_tokens") > 0) & (
        F.col("used.completion_tokens") > 0
    )
    prompt_tokens = F.when(has_usage, F.col("used.prompt_tokens"))
    slope = zero_if_null(F.regr_slope(prompt_tokens, "length"))
    intercept = F.regr_avgy(prompt_tokens, "length") - slope * F.regr_avgx(
        prompt_tokens, "length"
    )
    forecasts = ticket_experiments.groupBy(*EXPERIMENT_KEY).agg(
        F.count(prompt_tokens).alias("trained_on"),
        F.count_if(is_pending).alias("pending"),
        (
            intercept * F.count_if(is_pending) + slope * sum_if(is_pending, "length")
        ).alias("prompt_tokens"),
        (
            F.avg(F.when(has_usage, F.col("used.completion_tokens")))
            * F.count_if(is_pending)
        ).alias("completion_tokens"),
    )

    experiment_keys = tickets.sparkSession.createDataFrame(
        pa.Table.from_pylist([experiment.key for experiment in experiments])
    )
    all_forecasts = experiment_keys.join(
        forecasts, list(EXPERIMENT_KEY), "left"
    ).fillna(0, subset=["trained_on", "pending"])
    return all_forecasts.withColumn(
        "cost_usd", F.when(F.col("trained_on") > 0, profile.cost())
    )
