"""Resolve live ticket feed messages against the stored tickets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.operators.constraints import first_ticket_violation
from ticketmill.operators.numbering import highest_id, number_rows
from ticketmill.sources.scratch import materialize
from ticketmill.vocabulary import PENDING

INSERTED = "inserted"


def message_order() -> Column:
    """Return the oldest-first sort key for messages: sender timestamp (nulls first), then message id."""
    return F.struct("sent_at", "message_id")


def status_or_pending() -> Column:
    return F.coalesce("status", F.lit(PENDING))


def get_latest_per_ticket(messages: DataFrame, *columns: str) -> DataFrame:
    """Return `ticket_id` and the given columns from the latest message for each ticket."""
    latest = F.max_by(F.struct(*columns), message_order()).alias("newest")
    keyed_df = messages.filter(F.col("ticket_id").isNotNull())
    return keyed_df.groupBy("ticket_id").agg(latest).select("ticket_id", "newest.*")


def resolve_insert_outcomes(messages: DataFrame, tickets: DataFrame) -> DataFrame:
    """Deduplicate messages and add the `outcome` and `stored_id` from inserting them in `message_id` order.

    A requested id is assigned to the first valid message that specifies it, unless a stored ticket already
    has it. Valid messages without a ticket id get generated ids above all stored and assigned ones.
    """
    validated_df = messages.withColumn("fault", first_ticket_violation())
    explicit_ids = (
        validated_df.filter(F.col("fault").isNull() & F.col("ticket_id").isNotNull())
        .groupBy(F.col("ticket_id").alias("id"))
        .agg(F.min("message_id").alias("message_id"))
        .join(tickets, "id", "left_anti")
    )
    explicit_ids = materialize(explicit_ids, "granted-ids")
    missing_id_df = validated_df.filter(
        F.col("fault").isNull() & F.col("ticket_id").isNull()
    ).select("message_id")
    next_id = highest_id(tickets.select("id").union(explicit_ids.select("id"))) + 1
    generated_ids = number_rows(
        missing_id_df.distinct(), "id", ["message_id"], start=next_id
    )

    assigned_ids = explicit_ids.unionByName(generated_ids).withColumnRenamed(
        "id", "stored_id"
    )
    outcome = F.coalesce(
        "fault", F.when(F.col("stored_id").isNull(), "id_taken").otherwise(INSERTED)
    )
    deduped_df = validated_df.dropDuplicates(["message_id"])
    return (
        deduped_df.join(assigned_ids, "message_id", "left")
        .withColumn("outcome", outcome)
        .drop("fault")
    )
