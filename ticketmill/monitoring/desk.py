"""Help desk views built from each ticket's latest answer across all experiments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.evaluation.diagnostics import priority_level
from ticketmill.evaluation.scoring import select_ticket_columns
from ticketmill.functions.text import casefold
from ticketmill.operators.numbering import number_rows

_DISPLAY_COLUMNS = ("pred_category", "pred_priority", "confidence", "draft_response")


def escalation_queue(results: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the tickets whose latest answer was escalated, ranked by highest priority and then oldest first."""
    answer = F.struct(F.col("id").alias("result_id"), *_DISPLAY_COLUMNS, "created_at")
    escalated = (
        results.groupBy("ticket_id")
        .agg(F.max_by(F.when(F.col("escalated") == 1, answer), "id").alias("answer"))
        .filter(F.col("answer").isNotNull())
        .join(select_ticket_columns(tickets), "ticket_id")
        .select("ticket_id", "answer.*")
    )
    sort_order = [
        priority_level("pred_priority").desc_nulls_last(),
        F.col("created_at").asc_nulls_last(),
        "ticket_id",
    ]
    return number_rows(escalated, "queue_position", sort_order).select(
        "ticket_id", "queue_position", "result_id", *_DISPLAY_COLUMNS
    )


def sentiment_mix(results: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the sentiment distribution per category and source, using each ticket's latest non-null prediction."""
    latest_sentiments = (
        results.filter(F.col("pred_sentiment").isNotNull())
        .groupBy("ticket_id")
        .agg(casefold(F.max_by("pred_sentiment", "id")).alias("sentiment"))
    )
    counts = (
        latest_sentiments.join(select_ticket_columns(tickets, "source"), "ticket_id")
        .groupBy("true_category", "source", "sentiment")
        .agg(F.count("*").alias("tickets"))
    )
    total = F.sum("tickets").over(Window.partitionBy("true_category", "source"))
    return counts.withColumn("share", F.col("tickets") / total)
