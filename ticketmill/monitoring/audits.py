"""Data quality checks for labels and drafts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.evaluation.scoring import fill_unknown_models, total_tokens
from ticketmill.functions.columns import most_frequent_label, is_true, lookup
from ticketmill.functions.hashing import digest
from ticketmill.functions.text import casefold, is_empty, strip
from ticketmill.sizing import broadcast_if_small, join_ticket_texts
from ticketmill.sources.scratch import materialize
from ticketmill.vocabulary import (
    CATEGORIES,
    EXPERIMENT_KEY,
    PRIORITIES,
    RUN_KEY,
    SENTIMENTS,
)

_ALLOWED_LABELS = {
    "category": CATEGORIES,
    "priority": PRIORITIES,
    "sentiment": SENTIMENTS,
}

# Matches a placeholder that the model left unfilled, such as [Customer Name] or {order_id}.
_UNFILLED_PLACEHOLDER_PATTERN = r"\{[A-Za-z_ ]++\}|\[[A-Za-z_ ]++\]"


def vocabulary_violations(results: DataFrame) -> DataFrame:
    """Count invalid labels per experiment and field, classified as missing, spelling (case or whitespace) or unknown."""
    labels = [
        F.struct(
            F.lit(field).alias("field"),
            F.col(f"pred_{field}").alias("label"),
            is_true(F.col(f"pred_{field}").isin(*allowed)).alias("allowed"),
        )
        for field, allowed in _ALLOWED_LABELS.items()
    ]
    counts = (
        fill_unknown_models(results)
        .select(*EXPERIMENT_KEY, F.inline(F.array(*labels)))
        .filter(~F.col("allowed"))
        .groupBy(*EXPERIMENT_KEY, "field", "label")
        .agg(F.count("*").alias("results"))
    )
    normalized_labels = {
        field: [label.casefold() for label in allowed]
        for field, allowed in _ALLOWED_LABELS.items()
    }
    is_spelling_variant = F.array_contains(
        lookup(normalized_labels, "field", "array<string>"), casefold(strip("label"))
    )
    violation_kind = (
        F.when(is_empty(strip("label")), "missing")
        .when(is_spelling_variant, "spelling")
        .otherwise("unknown")
    )
    return counts.select(
        *EXPERIMENT_KEY, "field", "label", violation_kind.alias("kind"), "results"
    )


def conflicting_labels(tickets: DataFrame) -> DataFrame:
    """Find texts labelled with multiple categories, with the minimum error count for any text-only classifier.

    Groups by digest instead of the full text, then joins the texts back for the conflicts only.
    """
    conflicts = (
        tickets.groupBy(
            digest("text").alias("digest"), casefold("true_category").alias("category")
        )
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .groupBy("digest")
        .agg(
            F.min("first_id").alias("first_id"),
            F.sum("copies").alias("tickets"),
            F.count("*").alias("categories"),
            most_frequent_label("category", "copies").alias("top_category"),
            (F.sum("copies") - F.max("copies")).alias("unavoidable_errors"),
        )
        .filter(F.col("categories") > 1)
        .drop("digest")
    )
    with_texts = join_ticket_texts(
        materialize(conflicts, "conflicts"), tickets, "first_id"
    )
    return with_texts.select(
        "first_id",
        "text",
        "tickets",
        "categories",
        "top_category",
        "unavoidable_errors",
    )


def audit_drafts(results: DataFrame) -> DataFrame:
    """Per experiment, count drafts that are missing or have unfilled placeholders, and summarize non-missing lengths."""
    is_missing = is_empty(strip("draft_response"))
    length = F.when(~is_missing, F.length("draft_response").cast("bigint"))
    return (
        fill_unknown_models(results)
        .groupBy(*EXPERIMENT_KEY)
        .agg(
            F.count("*").alias("results"),
            F.count_if(is_missing).alias("missing"),
            F.count_if(
                F.col("draft_response").rlike(_UNFILLED_PLACEHOLDER_PATTERN)
            ).alias("with_placeholder"),
            F.avg(length).alias("avg_chars"),
            F.max(length).alias("max_chars"),
        )
    )


def frequent_drafts(results: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the drafts that make up at least `min_percent` of an experiment's drafts.

    The first pass shuffles only hashes to find frequent candidates. The second counts the texts with
    those hashes, so the counts are exact and the long tail of unique drafts is never shuffled.
    """
    drafts = fill_unknown_models(results).filter(F.col("draft_response") != "")
    hashed = drafts.withColumn("hash", F.xxhash64("draft_response"))
    counts = materialize(
        hashed.groupBy(*EXPERIMENT_KEY, "hash").agg(F.count("*").alias("est_results")),
        "hashes",
    )
    totals = broadcast_if_small(
        counts.groupBy(*EXPERIMENT_KEY).agg(F.sum("est_results").alias("drafts"))
    )
    is_frequent = 100 * F.col("est_results") >= min_percent * F.col("drafts")
    candidates = (
        counts.join(totals, list(EXPERIMENT_KEY))
        .filter(is_frequent)
        .drop("est_results")
    )
    return (
        hashed.join(broadcast_if_small(candidates), [*EXPERIMENT_KEY, "hash"])
        .groupBy(*EXPERIMENT_KEY, "draft_response")
        .agg(F.count("*").alias("est_results"), F.max("drafts").alias("drafts"))
        .filter(is_frequent)
    )


def repeat_stability(results: DataFrame) -> DataFrame:
    """For run keys with multiple answers, compute pairwise agreement and the tokens spent after the first answer.

    Agreeing pairs are derived from per-label counts rather than enumerated.
    """
    tokens = total_tokens()
    label_stats = (
        fill_unknown_models(results)
        .groupBy(*RUN_KEY, casefold("pred_category"))
        .agg(
            F.count("*").alias("answers"),
            F.min("confidence").alias("min_confidence"),
            F.max("confidence").alias("max_confidence"),
            F.sum(tokens).alias("tokens"),
            F.min("id").alias("first_id"),
            F.min_by(tokens, "id").alias("first_tokens"),
        )
    )
    label_count = F.col("answers")
    total_count = F.sum("answers")
    run_key_stats = label_stats.groupBy(*RUN_KEY).agg(
        total_count.alias("answers"),
        F.try_divide(
            F.sum(label_count * (label_count - 1.0)), total_count * (total_count - 1.0)
        ).alias("pair_agreement"),
        F.min("min_confidence").alias("min_confidence"),
        F.max("max_confidence").alias("max_confidence"),
        (F.sum("tokens") - F.min_by("first_tokens", "first_id")).alias("wasted_tokens"),
    )
    return run_key_stats.filter(F.col("answers") > 1)
