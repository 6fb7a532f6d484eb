"""Error analysis by category, priority, channel, text length, week and boilerplate sentence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.evaluation.scoring import (
    partition_by_ticket,
    get_latest_answers,
    score_latest_answers,
    select_ticket_columns,
)
from ticketmill.functions.columns import (
    most_frequent_label,
    lookup,
    zero_if_null,
    share,
    sum_if,
)
from ticketmill.functions.dates import utc_monday
from ticketmill.functions.text import casefold, same_label, strip
from ticketmill.operators.feed import get_latest_per_ticket
from ticketmill.vocabulary import EXPERIMENT_KEY, PRIORITIES


def compute_precision_recall(results: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per experiment and case-folded true category."""
    confusion_counts = (
        score_latest_answers(results, tickets)
        .groupBy(*EXPERIMENT_KEY, "true_category", "pred_category", "correct")
        .agg(F.count("*").alias("answers"))
    )
    unpivoted_labels = F.stack(
        F.lit(2),
        F.lit(True),
        casefold("true_category"),
        F.lit(False),
        casefold("pred_category"),
    )
    is_true_label = F.col("is_truth")
    category_counts = (
        confusion_counts.select("*", unpivoted_labels.alias("is_truth", "category"))
        .groupBy(*EXPERIMENT_KEY, "category")
        .agg(
            sum_if(is_true_label, "answers").alias("actual"),
            sum_if(~is_true_label, "answers").alias("predicted"),
            sum_if(is_true_label & F.col("correct"), "answers").alias("hits"),
        )
    )
    return category_counts.filter(F.col("actual") > 0).withColumns(
        {
            "category_precision": F.try_divide("hits", "predicted"),
            "category_recall": F.col("hits") / F.col("actual"),
            "f1": 2 * F.col("hits") / (F.col("actual") + F.col("predicted")),
        }
    )


def priority_level(priority_col: str) -> Column:
    """Map a priority label to 0 (low) through 3 (critical), ignoring case. Return null for unknown labels."""
    return lookup(
        {name.casefold(): level for level, name in enumerate(PRIORITIES)},
        casefold(priority_col),
        "int",
    )


def priority_errors(results: DataFrame, tickets: DataFrame) -> DataFrame:
    """Count correct, too low, too high and invalid priority predictions per experiment and true priority."""
    labeled_tickets = tickets.filter(priority_level("true_priority").isNotNull())
    predictions = results.withColumn("pred_level", priority_level("pred_priority"))
    answers = get_latest_answers(partition_by_ticket(predictions), "pred_level").join(
        select_ticket_columns(labeled_tickets), "ticket_id"
    )
    error = F.col("error")
    return (
        answers.withColumn(
            "error", F.col("pred_level") - priority_level("true_priority")
        )
        .groupBy(*EXPERIMENT_KEY, casefold("true_priority").alias("true_priority"))
        .agg(
            F.count("*").alias("results"),
            F.count_if(error == 0).alias("matched"),
            F.count_if(error < 0).alias("too_low"),
            F.count_if(error > 0).alias("too_high"),
            F.count_if(error.isNull()).alias("unreadable"),
        )
    )


def compute_accuracy_by_slice(results: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compute each experiment's accuracy and escalation rate overall, by channel, by text length, and by both."""
    text_length = F.length("text")
    length_band = (
        F.when(text_length < 100, "short")
        .when(text_length < 300, "medium")
        .otherwise("long")
    )
    slice_counts = (
        score_latest_answers(
            results, tickets.withColumn("length_band", length_band), "escalated"
        )
        .groupBy(*EXPERIMENT_KEY, "source", "length_band")
        .agg(
            F.count("*").alias("answers"),
            F.count_if("correct").alias("hits"),
            F.sum("escalated").alias("escalations"),
            F.count("escalated").alias("flags"),
        )
    )
    grouping_sets = [
        [*EXPERIMENT_KEY, *keys]
        for keys in ([], ["source"], ["length_band"], ["source", "length_band"])
    ]
    by_source = F.grouping("source") == 0
    by_length = F.grouping("length_band") == 0
    slice_name = (
        F.when(by_source & by_length, "source_length")
        .when(by_source, "source")
        .when(by_length, "length")
    )
    return (
        slice_counts.groupingSets(
            grouping_sets, *EXPERIMENT_KEY, "source", "length_band"
        )
        .agg(
            slice_name.otherwise("all").alias("slice"),
            F.sum("answers").alias("results"),
            (F.sum("hits") / F.sum("answers")).alias("accuracy"),
            F.try_divide(F.sum("escalations"), F.sum("flags")).alias("escalation_rate"),
        )
        .select(
            *EXPERIMENT_KEY,
            "slice",
            "source",
            "length_band",
            "results",
            "accuracy",
            "escalation_rate"
        )
    )


def compute_relabel_impact(
    results: DataFrame, tickets: DataFrame, messages: DataFrame
) -> DataFrame:
    """Compute each experiment's accuracy before and after applying category corrections from feed messages."""
    corrections = get_latest_per_ticket(
        messages.filter(F.col("true_category").isNotNull()), "true_category"
    )
    corrected_category = F.coalesce("correction", "true_category")
    return (
        score_latest_answers(results, tickets)
        .join(
            corrections.withColumnRenamed("true_category", "correction"),
            "ticket_id",
            "left",
        )
        .groupBy(*EXPERIMENT_KEY)
        .agg(
            F.count("*").alias("results"),
            F.count_if(~same_label(corrected_category, "true_category")).alias(
                "relabelled"
            ),
            share("correct").alias("accuracy_before"),
            share(same_label("pred_category", corrected_category)).alias(
                "accuracy_after"
            ),
        )
    )


def compute_weekly_drift(results: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compute each experiment's weekly top label and total variation distance from its previous observed week."""
    label_counts = (
        score_latest_answers(results, tickets, "created_at")
        .dropna(subset=["created_at", "pred_category"])
        .groupBy(
            *EXPERIMENT_KEY,
            utc_monday("created_at").alias("week_start"),
            casefold("pred_category").alias("label")
        )
        .agg(F.count("*").alias("answers"))
    )
    week_window = Window.partitionBy(*EXPERIMENT_KEY).orderBy("week_start")
    weekly_totals = (
        label_counts.groupBy(*EXPERIMENT_KEY, "week_start")
        .agg(
            F.sum("answers").alias("results"),
            most_frequent_label("label", "answers").alias("top_category"),
        )
        .withColumns(
            {
                "last_week": F.lag("week_start").over(week_window),
                "last_results": F.lag("results").over(week_window),
            }
        )
    )
    label_window = Window.partitionBy(*EXPERIMENT_KEY, "label").orderBy("week_start")
    lagged_counts = label_counts.withColumn(
        "seen", F.lag(F.struct("week_start", "answers")).over(label_window)
    )

    previous_count = F.when(
        F.col("seen.week_start") == F.col("last_week"), F.col("seen.answers")
    ).otherwise(0)
    abs_share_change = F.sum(
        F.abs(
            F.col("answers") / F.col("results") - previous_count / F.col("last_results")
        )
    )
    missing_label_share = (F.max("last_results") - F.sum(previous_count)) / F.max(
        "last_results"
    )
    return (
        lagged_counts.join(weekly_totals, [*EXPERIMENT_KEY, "week_start"])
        .groupBy(*EXPERIMENT_KEY, "week_start", "results", "top_category")
        .agg(
            (F.max("answers") / F.col("results")).alias("top_share"),
            ((abs_share_change + missing_label_share) / 2).alias("drift"),
        )
    )


def distinct_sentences(text_col: str) -> Column:
    """Split a text column into an array of distinct, trimmed, non-empty sentences."""
    return F.array_remove(
        F.array_distinct(F.transform(F.split(text_col, r"[.!?\r\n]+"), strip)), ""
    )


def compute_boilerplate_effect(
    results: DataFrame, tickets: DataFrame, min_percent: int = 1
) -> DataFrame:
    """Sentences that many tickets share, with how often those are taken for technical issues, and are."""
    technical_label = F.lit("Technical issue")
    answer_counts = (
        get_latest_answers(results, "pred_category")
        .groupBy(F.col("ticket_id").alias("id"))
        .agg(
            F.count("*").alias("answers"),
            F.count_if(same_label("pred_category", technical_label)).alias("pulled"),
        )
    )
    ticket_stats = tickets.join(answer_counts, "id", "left").withColumn(
        "is_technical", same_label("true_category", technical_label)
    )
    sentence_stats = (
        ticket_stats.select(
            F.explode(distinct_sentences("text")).alias("sentence"),
            "answers",
            "pulled",
            "is_technical",
        )
        .groupBy("sentence")
        .agg(
            F.count("*").alias("tickets"),
            zero_if_null(F.sum("answers")).alias("results"),
            F.try_divide(F.sum("pulled"), F.sum("answers")).alias(
                "predicted_technical"
            ),
            F.try_divide(sum_if("is_technical", "answers"), F.sum("answers")).alias(
                "truly_technical"
            ),
        )
    )
    total_tickets = tickets.agg(F.count("*")).scalar()
    return sentence_stats.filter(
        (F.col("tickets") >= 2)
        & (100 * F.col("tickets") >= min_percent * total_tickets)
    )
