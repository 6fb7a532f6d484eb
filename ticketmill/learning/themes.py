"""Cluster misclassified tickets into themes based on their text."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.evaluation.scoring import score_latest_answers
from ticketmill.functions.columns import most_frequent_label, nested_literal
from ticketmill.functions.text import casefold
from ticketmill.learning.text_model import words
from ticketmill.operators.numbering import top_n_per_group
from ticketmill.sources.scratch import materialize
from ticketmill.vocabulary import DEFAULT_SEED

_NUM_KEYWORDS = 8

# Words that occur in more than this fraction of tickets are too common to distinguish themes.
_MAX_DOC_FREQUENCY = 0.4


def find_misrouted_tickets(results: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return tickets misclassified by most experiments, with the most frequent wrong label as `mistaken_for`."""
    wrong_label = F.when(~F.col("correct"), casefold("pred_category"))
    # The join tasks already sort the ticket texts. Selecting the latest answers there too would increase memory use.
    majority_votes = (
        score_latest_answers(results, tickets, one_shuffle=False)
        .groupBy(F.col("ticket_id").alias("id"), wrong_label.alias("label"))
        .agg(
            F.count("*").alias("answers"), F.count_if(~F.col("correct")).alias("errors")
        )
        .groupBy("id")
        .agg(
            (2 * F.sum("errors") > F.sum("answers")).alias("misrouted"),
            most_frequent_label(
                "label", F.when(F.col("label").isNull(), 0).otherwise(F.col("errors"))
            ).alias("mistaken_for"),
        )
    )
    return tickets.join(majority_votes.filter("misrouted"), "id").select(
        "id", "text", "true_category", "mistaken_for"
    )


def find_themes(
    misrouted: DataFrame,
    themes: int = 12,
    seed: int = DEFAULT_SEED,
    num_features: int = 2**16,
) -> DataFrame:
    """Assign each ticket from `find_misrouted_tickets` to one theme using k-means over TF-IDF vectors.

    Returns one row per theme: its size, keywords, most frequent misclassification, and the shortest ticket with
    the most keywords, a candidate few-shot example. All words are used, hashed into `num_features` buckets.
    """
    tokenized = materialize(
        misrouted.withColumn("words", F.array_distinct(words("text"))), "misrouted"
    )
    num_tickets = tokenized.count()
    clustered = (
        _cluster_tickets(tokenized, themes, seed, num_features)
        if num_tickets
        else tokenized.withColumn("theme", F.lit(0))
    )
    keywords = _extract_keywords(clustered, themes, num_tickets)

    theme_keywords = F.get(nested_literal(keywords, "array<array<string>>"), "theme")
    sort_key = F.struct(
        (-F.size(F.array_intersect("words", theme_keywords))).alias("misses"),
        F.length("text"),
        "id",
        "text",
    )
    return (
        clustered.groupBy(
            "theme", F.struct("true_category", "mistaken_for").alias("mistake")
        )
        .agg(F.count("*").alias("tickets"), F.min(sort_key).alias("example"))
        .groupBy("theme")
        .agg(
            F.sum("tickets").alias("tickets"),
            most_frequent_label("mistake", "tickets").alias("mistake"),
            (F.max("tickets") / F.sum("tickets")).alias("mistake_share"),
            F.min("example").alias("example"),
        )
        .select(
            "theme",
            "tickets",
            F.array_join(theme_keywords, ", ").alias("keywords"),
            "mistake.*",
            "mistake_share",
            F.col("example.id").alias("example_id"),
            F.col("example.text").alias("example_text"),
        )
    )


def _cluster_tickets(
    tokenized: DataFrame, themes: int, seed: int, num_features: int
) -> DataFrame:
    """Add each ticket's cluster as `theme`. Features unique to one ticket carry no similarity and get zero weight."""
    stages = [
        HashingTF(
            inputCol="words", outputCol="slots", numFeatures=num_features, binary=True
        ),
        IDF(minDocFreq=2, inputCol="slots", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
        # The block solver fails when there are fewer distinct tickets than clusters.
        KMeans(k=themes, seed=seed, maxIter=15, solver="row", predictionCol="theme"),
    ]
    # Seeded initialization samples rows by position, so repartition and sort to make it deterministic.
    num_partitions = tokenized.sparkSession.sparkContext.defaultParallelism
    training = (
        tokenized.select("id", "words")
        .repartition(num_partitions, "id")
        .sortWithinPartitions("id")
    )
    clustered = Pipeline(stages=stages).fit(training).transform(tokenized)
    return materialize(clustered.select(*tokenized.columns, "theme"), "themes")


def _extract_keywords(
    clustered: DataFrame, themes: int, num_tickets: int
) -> list[list[str]]:
    """Return the top keywords for each theme, ranked by TF-IDF."""
    word_counts = (
        clustered.select("theme", F.explode("words").alias("word"))
        .groupBy("theme", "word")
        .count()
    )
    doc_freqs = word_counts.groupBy("word").agg(F.sum("count").alias("total"))
    candidates = word_counts.join(
        doc_freqs.filter(F.col("total").between(2, _MAX_DOC_FREQUENCY * num_tickets)),
        "word",
    )
    tf_idf = F.col("count") * F.log(num_tickets / F.col("total"))
    top_keywords = top_n_per_group(
        candidates, "place", _NUM_KEYWORDS, [tf_idf.desc(), "word"], ["theme"]
    )
    ranked = sorted(top_keywords.select("theme", "place", "word").collect())
    return [
        [row.word for row in ranked if row.theme == theme] for theme in range(themes)
    ]
