"""A naive Bayes classifier over hashed unigrams and bigrams.

Training only aggregates counts, so it takes a single scan of the texts and, unlike an iterative fit,
produces exactly the same model regardless of partitioning.
"""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.columns import ColumnOrName, nested_literal
from ticketmill.functions.hashing import random_fraction
from ticketmill.sizing import collect_at_most, coalesce_for_aggregation

HELD_OUT_FRACTION = 0.2


@dataclass(frozen=True)
class ModelSize:
    """Model size limits. Terms are hashed into `features` buckets, regardless of the number of labels.

    The model stores one 8-byte weight per label and feature. Input with more than `max_labels` labels is
    rejected so that a free-text column can't exhaust memory; increase the limit if memory allows.
    """

    features: int = 2**16
    max_labels: int = 1_000


def is_held_out(split_key: ColumnOrName, seed: int) -> Column:
    """Flag a random 20% of distinct `split_key` values as held out. Rows with the same key share a split."""
    return random_fraction(seed, "held out", split_key) < HELD_OUT_FRACTION


def words(text: ColumnOrName) -> Column:
    """Tokenize the full text into lowercase words. Numbers are dropped, as they are mostly order ids and amounts."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]++"), 0)


def with_terms(df: DataFrame) -> DataFrame:
    """Add a `terms` column containing the hashed unigrams and bigrams of `text`."""
    next_terms = F.slice("terms", 2, F.size("terms"))
    bigrams = F.zip_with(
        "terms", next_terms, lambda word, next_word: F.hash(word, next_word)
    )
    unigrams = F.transform(words("text"), lambda word: F.hash(word))
    return df.withColumn("terms", unigrams).withColumn(
        "terms", F.concat("terms", bigrams)
    )


def classify(df: DataFrame, label: Column, size: ModelSize = ModelSize()) -> DataFrame:
    """Train on the `terms` of rows with a non-null string `label`, then predict the label for all rows.

    Adds `predicted` and its `probability`. Both are null if no row has a label.
    """
    labelled = df.withColumn("_label", label)
    distinct_labels = labelled.select("_label").dropna().distinct()
    labels = sorted(
        row[0] for row in collect_at_most(distinct_labels, size.max_labels, "labels")
    )
    if len(labels) < 2:
        constant_label = F.lit(labels[0] if labels else None).cast("string")
        return df.withColumns(
            {
                "predicted": constant_label,
                "probability": F.when(constant_label.isNotNull(), 1.0),
            }
        )

    label_array = nested_literal(labels, "array<string>")
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="_features", numFeatures=size.features, binary=True
    )
    featurized = hashing_tf.transform(labelled)
    training = coalesce_for_aggregation(featurized.filter(F.col("_label").isNotNull()))
    model = NaiveBayes(
        featuresCol="_features",
        labelCol="_index",
        probabilityCol="_probabilities",
        predictionCol="",
        rawPredictionCol="",
        smoothing=0.1,
    ).fit(
        training.withColumn(
            "_index", F.array_position(label_array, F.col("_label")) - 1
        )
    )

    scored = model.transform(featurized).withColumn(
        "_probabilities", vector_to_array("_probabilities")
    )
    max_probability = F.array_max("_probabilities")
    predicted = F.get(
        label_array, F.array_position("_probabilities", max_probability) - 1
    )
    return scored.select(
        *df.columns, predicted.alias("predicted"), max_probability.alias("probability")
    )
