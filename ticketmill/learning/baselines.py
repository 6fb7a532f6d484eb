"""Baseline ticket classifiers. A prompt should outperform them to justify its cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.evaluation.scoring import score_latest_answers
from ticketmill.functions.columns import most_frequent_label, share
from ticketmill.functions.text import casefold, same_label
from ticketmill.learning.text_model import ModelSize, classify, is_held_out, with_terms
from ticketmill.sources.store import Store
from ticketmill.sources.tables import Table
from ticketmill.vocabulary import DEFAULT_SEED, EXPERIMENT_KEY, PRIORITIES

BASELINE_PREDICTIONS = Table(
    "baseline_predictions",
    {
        "id": "bigint",
        "true_category": "string",
        "held_out": "boolean",
        "pred_category": "string",
        "confidence": "double",
    },
)
BASELINE_SCORE = Table(
    "baseline_score",
    {
        "held_out_tickets": "bigint",
        "accuracy": "double",
        "majority_label": "string",
        "majority_accuracy": "double",
    },
)


def store_category_baseline(
    store: Store, tickets: DataFrame, size: ModelSize = ModelSize()
) -> None:
    """Overwrite the stored baseline category predictions and their held-out accuracy in one transaction."""
    with store.transaction() as txn:
        predictions = txn.replace(
            BASELINE_PREDICTIONS, predict_categories(tickets, size=size)
        )
        txn.replace(
            BASELINE_SCORE,
            compute_held_out_accuracy(predictions, "true_category", "pred_category"),
        )


def predict_categories(
    tickets: DataFrame, seed: int = DEFAULT_SEED, size: ModelSize = ModelSize()
) -> DataFrame:
    """Predict a category for every ticket, training on those that aren't `held_out`."""
    return _predict(tickets, "true_category", seed, size).select(
        "id",
        "true_category",
        "held_out",
        F.col("predicted").alias("pred_category"),
        F.col("probability").alias("confidence"),
    )


def predict_priorities(
    tickets: DataFrame, seed: int = DEFAULT_SEED, size: ModelSize = ModelSize()
) -> DataFrame:
    """Predict a priority for every ticket, including those whose ground-truth `label` is missing or invalid."""
    priority = casefold("true_priority")
    labelled = tickets.withColumn(
        "label",
        F.when(priority.isin([name.casefold() for name in PRIORITIES]), priority),
    )
    predictions = _predict(labelled, "label", seed, size)
    return predictions.select(
        "id", "label", "held_out", F.col("predicted").alias("pred_priority")
    )


def compute_held_out_accuracy(
    predictions: DataFrame, label_column: str, prediction_column: str
) -> DataFrame:
    """Return one row with the held-out accuracy of the model and of always predicting the majority training label."""
    held_out = F.col("held_out")
    label_counts = (
        predictions.filter(F.col(label_column).isNotNull())
        .groupBy(label_column)
        .agg(
            F.count_if(~held_out).alias("trained"),
            F.count_if(held_out).alias("tested"),
            F.count_if(
                held_out & (F.col(label_column) == F.col(prediction_column))
            ).alias("hits"),
        )
    )
    majority_class = most_frequent_label(F.struct(label_column, "tested"), "trained")
    return label_counts.agg(
        F.sum("tested").alias("held_out_tickets"),
        F.try_divide(F.sum("hits"), F.sum("tested")).alias("accuracy"),
        majority_class[label_column].alias("majority_label"),
        F.try_divide(majority_class["tested"], F.sum("tested")).alias(
            "majority_accuracy"
        ),
    )


def compare_with_experiments(predictions: DataFrame, results: DataFrame) -> DataFrame:
    """Compare each experiment's accuracy with the `predict_categories` baseline on the held-out tickets it answered."""
    baseline_correct = same_label("pred_category", "true_category").alias(
        "baseline_correct"
    )
    held_out = predictions.filter("held_out").select(
        "id", "true_category", baseline_correct
    )
    return (
        score_latest_answers(results, held_out)
        .groupBy(*EXPERIMENT_KEY)
        .agg(
            F.count("*").alias("tickets"),
            share("correct").alias("accuracy"),
            share("baseline_correct").alias("baseline_accuracy"),
            (100 * (share("correct") - share("baseline_correct"))).alias("gain_points"),
        )
    )


def _predict(
    tickets: DataFrame, label_column: str, seed: int, size: ModelSize
) -> DataFrame:
    split = tickets.withColumn("held_out", is_held_out("text", seed))
    return classify(
        with_terms(split), F.when(~F.col("held_out"), F.col(label_column)), size
    )
