"""Confidence calibration, ROC AUC and escalation threshold analysis.

Each function takes the latest scored answers, including their `confidence` column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.columns import zero_if_null, share, bucket_index, sum_if
from ticketmill.operators.numbering import add_running_total
from ticketmill.vocabulary import EXPERIMENT_KEY

_NUM_BINS = 10
_THRESHOLD_STEP_PCT = 5


def calibration(scored_answers: DataFrame) -> DataFrame:
    """Compute observed accuracy in ten confidence bins. Bin -1 holds null and out-of-range values."""
    in_range = F.col("confidence").between(0, 1)
    bin_index = F.when(
        in_range, F.least(bucket_index("confidence", _NUM_BINS), F.lit(_NUM_BINS - 1))
    ).otherwise(-1)
    return scored_answers.groupBy(*EXPERIMENT_KEY, bin_index.alias("band")).agg(
        F.count("*").alias("results"),
        share("correct").alias("accuracy"),
        F.avg(F.when(in_range, F.col("confidence"))).alias("avg_confidence"),
    )


def compute_roc_auc(scored_answers: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability that a correct answer has higher confidence than an incorrect one.

    Ties count as 0.5. A running total of incorrect answers, ordered by confidence, avoids a pairwise join.
    """
    confidence_counts = (
        scored_answers.filter(F.col("confidence").isNotNull())
        .groupBy(*EXPERIMENT_KEY, "confidence")
        .agg(
            F.count_if("correct").alias("hits"),
            F.count_if(~F.col("correct")).alias("misses"),
        )
    )
    running_counts = add_running_total(
        confidence_counts,
        "misses_so_far",
        "misses",
        ["confidence"],
        within=EXPERIMENT_KEY,
    )
    u_statistic = F.sum(F.col("hits") * (F.col("misses_so_far") - F.col("misses") / 2))
    return running_counts.groupBy(*EXPERIMENT_KEY).agg(
        F.sum("hits").alias("correct"),
        F.sum("misses").alias("wrong"),
        F.try_divide(u_statistic, F.sum("hits").cast("double") * F.sum("misses")).alias(
            "auc"
        ),
    )


def sweep_thresholds(scored_answers: DataFrame) -> DataFrame:
    """Compute escalations and the accuracy of non-escalated answers at each threshold from 0% to 100%.

    Answers are pre-aggregated by the highest threshold they meet, so only the bucket counts are exploded.
    """
    max_threshold_met = (
        bucket_index(zero_if_null("confidence"), 100 // _THRESHOLD_STEP_PCT)
        * _THRESHOLD_STEP_PCT
    )
    buckets = scored_answers.groupBy(
        *EXPERIMENT_KEY, max_threshold_met.alias("highest_kept")
    ).agg(F.count("*").alias("answers"), F.count_if("correct").alias("hits"))
    exploded = buckets.withColumn(
        "threshold_pct",
        F.explode(F.sequence(F.lit(0), F.lit(100), F.lit(_THRESHOLD_STEP_PCT))),
    )
    is_escalated = F.col("highest_kept") < F.col("threshold_pct")
    error_count = F.col("answers") - F.col("hits")
    return exploded.groupBy(*EXPERIMENT_KEY, "threshold_pct").agg(
        sum_if(is_escalated, "answers").alias("escalations"),
        (sum_if(is_escalated, "answers") / F.sum("answers")).alias("escalation_rate"),
        F.try_divide(
            sum_if(~is_escalated, "hits"), sum_if(~is_escalated, "answers")
        ).alias("kept_accuracy"),
        F.try_divide(sum_if(is_escalated, error_count), F.sum(error_count)).alias(
            "errors_caught"
        ),
    )
