"""Constraint checks for stored tables, since Parquet does not enforce constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.columns import zero_if_null, sum_if
from ticketmill.vocabulary import RUN_KEY, STATUSES, VARIANTS


def first_ticket_violation() -> Column:
    """Return the first constraint that a candidate ticket violates, or null if it is valid."""
    return (
        F.when(F.col("text").isNull(), "null_text")
        .when(F.col("true_category").isNull(), "null_category")
        .when(~F.col("status").isin(*STATUSES), "bad_status")
    )


def ticket_violations(
    tickets: DataFrame, table_name: str, id_col: str = "id"
) -> DataFrame:
    """Count violations per constraint in a table with the ticket schema."""
    counts = tickets.agg(
        F.count_if(F.col("text").isNull() | F.col("true_category").isNull()).alias(
            "not_null"
        ),
        _count_duplicates(id_col).alias("unique_id"),
        F.count_if(~F.col("status").isin(*STATUSES)).alias("status"),
    )
    return _unpivot_rule_counts(counts, table_name)


def result_violations(
    results: DataFrame, tickets: DataFrame, table_name: str
) -> DataFrame:
    """Count violations per constraint in the results, including orphaned rows and duplicate run keys."""
    row_violations = results.agg(
        F.count_if(F.col("ticket_id").isNull() | F.col("variant").isNull()).alias(
            "not_null"
        ),
        _count_duplicates("id").alias("unique_id"),
        F.count_if(~F.col("variant").isin(*VARIANTS)).alias("variant"),
        F.count_if(~F.col("escalated").isin(0, 1)).alias("escalated"),
    )
    run_key_counts = results.groupBy(*RUN_KEY).agg(F.count("*").alias("answers"))
    fk_violations = run_key_counts.join(
        tickets.select("id"), F.col("ticket_id") == F.col("id"), "left_anti"
    ).agg(sum_if(F.col("ticket_id").isNotNull(), "answers").alias("foreign_key"))
    run_key_violations = run_key_counts.agg(
        zero_if_null(F.sum(F.col("answers") - 1)).alias("unique_run_key")
    )
    return (
        _unpivot_rule_counts(row_violations, table_name)
        .union(_unpivot_rule_counts(fk_violations, table_name))
        .union(_unpivot_rule_counts(run_key_violations, table_name))
    )


def _count_duplicates(column: str) -> Column:
    return F.count(column) - F.count_distinct(column)


def _unpivot_rule_counts(counts: DataFrame, table_name: str) -> DataFrame:
    table_counts = counts.withColumn("table_name", F.lit(table_name))
    return table_counts.unpivot("table_name", counts.columns, "rule", "violations")
