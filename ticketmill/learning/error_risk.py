"""Estimate the probability that an answer is wrong, for use as an escalation signal.

Two stages are fitted on the answers that aren't held out. A text classifier, trained on correctly answered
tickets, scores how strongly a ticket's text supports an answer. That score is then calibrated to a
probability using error rates grouped by support level, confidence, experiment and label.

The classifier is fitted on one half of the training tickets and the error rates on the other, to avoid
data leakage between the stages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.evaluation.scoring import score_latest_answers
from ticketmill.functions.columns import bucket_index
from ticketmill.functions.hashing import random_fraction
from ticketmill.functions.text import casefold
from ticketmill.learning.text_model import ModelSize, classify, is_held_out, with_terms
from ticketmill.sizing import broadcast_if_small
from ticketmill.sources.scratch import materialize
from ticketmill.vocabulary import CATEGORIES, DEFAULT_SEED, EXPERIMENT_KEY

# Grouping levels, from coarse to fine. Each group's error rate is smoothed toward its parent group's.
_FEATURE_HIERARCHY = (
    ("backing",),
    ("confidence_band",),
    EXPERIMENT_KEY,
    ("usual_label",),
)
_FEATURE_COLUMNS = [name for level in _FEATURE_HIERARCHY for name in level]

# Smoothing strength, expressed as a number of answers.
_PRIOR_PSEUDOCOUNT = 20


def predict_error_risk(
    results: DataFrame,
    tickets: DataFrame,
    seed: int = DEFAULT_SEED,
    size: ModelSize = ModelSize(),
) -> DataFrame:
    """Return the predicted `risk` and actual `wrong` flag for each latest answer with a matching ticket."""
    answers = score_latest_answers(
        results, tickets, F.col("id").alias("result_id"), "confidence"
    ).select(
        "result_id",
        "ticket_id",
        *EXPERIMENT_KEY,
        (~F.col("correct")).alias("wrong"),
        casefold("pred_category").alias("label"),
        F.coalesce(bucket_index("confidence", 10), F.lit(-1)).alias("confidence_band"),
    )
    answers = materialize(answers, "answers")

    held_out = is_held_out("ticket_id", seed)
    in_classifier_split = random_fraction(seed, "half", "ticket_id") < 0.5
    text_predictions = _predict_labels_from_text(
        tickets, answers.filter(~held_out & in_classifier_split), size
    )
    is_known_category = F.col("label").isin([name.casefold() for name in CATEGORIES])
    features = answers.join(text_predictions, "ticket_id").withColumns(
        {
            "backing": _label_support_level(),
            "usual_label": F.when(is_known_category, F.col("label")).otherwise("other"),
        }
    )
    features = materialize(
        features.select("result_id", "ticket_id", "wrong", *_FEATURE_COLUMNS),
        "described",
    )
    error_rates = broadcast_if_small(
        _estimate_error_rates(features, counts=~held_out & ~in_classifier_split)
    )
    return features.join(error_rates, _FEATURE_COLUMNS).select(
        "result_id", "ticket_id", "wrong", held_out.alias("held_out"), "risk"
    )


def _predict_labels_from_text(
    tickets: DataFrame, training_answers: DataFrame, size: ModelSize
) -> DataFrame:
    """Predict each ticket's label from its text, using only the correct training answers as labels."""
    correct_labels = (
        training_answers.filter(~F.col("wrong")).select("ticket_id", "label").distinct()
    )
    texts = tickets.select(F.col("id").alias("ticket_id"), "text").join(
        correct_labels, "ticket_id", "left"
    )
    return classify(with_terms(texts), F.col("label"), size).select(
        "ticket_id", "predicted", "probability"
    )


def _label_support_level() -> Column:
    """Score the classifier's support for the answer's label, from -4 (strongly disagrees) to 4 (strongly agrees)."""
    neg_log_error = -F.log10(F.greatest(1 - F.col("probability"), F.lit(1e-7)))
    confidence_level = 1 + F.floor(neg_log_error / 2)
    return F.when(F.col("label") == F.col("predicted"), confidence_level).otherwise(
        -confidence_level
    )


def _estimate_error_rates(features: DataFrame, counts: Column) -> DataFrame:
    """Estimate a smoothed `risk` per observed feature combination from the rows matching the `counts` predicate."""
    group_counts = features.groupBy(*_FEATURE_COLUMNS).agg(
        F.count_if(counts).alias("answers"),
        F.count_if(counts & F.col("wrong")).alias("errors"),
    )
    risk, partition_keys = F.lit(0.5), []
    for level in _FEATURE_HIERARCHY:
        partition_keys += level
        window = Window.partitionBy(*partition_keys)
        risk = (F.sum("errors").over(window) + _PRIOR_PSEUDOCOUNT * risk) / (
            F.sum("answers").over(window) + _PRIOR_PSEUDOCOUNT
        )
    return group_counts.select(*_FEATURE_COLUMNS, risk.alias("risk"))
