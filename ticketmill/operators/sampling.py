"""Reproducible random ordering and exact stratified sampling of tickets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.errors import Refused
from ticketmill.functions.columns import zero_if_null
from ticketmill.functions.hashing import random_order
from ticketmill.operators.numbering import top_n_per_group, number_rows
from ticketmill.sizing import join_ticket_texts
from ticketmill.vocabulary import DEFAULT_SEED, TICKET_CONTENT


def count_by_category(tickets: DataFrame) -> DataFrame:
    return tickets.groupBy("true_category").agg(F.count("*").alias("tickets"))


def class_counts(tickets: DataFrame) -> DataFrame:
    """Count tickets per category and add a total row, which is present even for an empty table."""
    counts = count_by_category(tickets)
    total_df = counts.agg(
        F.lit(True).alias("is_total"), zero_if_null(F.sum("tickets")).alias("tickets")
    )
    return counts.select(F.lit(False).alias("is_total"), "*").unionByName(
        total_df, allowMissingColumns=True
    )


def number_rows_randomly(
    df: DataFrame,
    output_col: str,
    identity: Sequence[str] = TICKET_CONTENT,
    seed: int = DEFAULT_SEED,
    start: int = 1,
) -> DataFrame:
    """Number rows from `start` in seeded random order. The `identity` columns must uniquely identify a row."""
    return number_rows(
        df, output_col, random_order(seed, "shuffle", *identity), start=start
    )


def sample_per_category(
    tickets: DataFrame, quota: int, identity: Sequence[str], seed: int
) -> DataFrame:
    """Sample up to `quota` tickets per category without replacement, numbered in `draw_no`."""
    return top_n_per_group(
        tickets,
        "draw_no",
        quota,
        random_order(seed, "draw", *identity),
        within=["true_category"],
    )


def stratified_sample(
    tickets: DataFrame,
    size: int,
    identity: Sequence[str] = TICKET_CONTENT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly `size` tickets, split evenly across categories. Raises `Refused` if that is not possible."""
    num_categories, smallest = (
        count_by_category(tickets)
        .agg(F.count("*"), F.min(F.struct("tickets", "true_category")))
        .first()
    )
    if num_categories == 0:
        raise Refused("There are no tickets to sample.")
    quota, remainder = divmod(size, num_categories)
    if remainder:
        raise Refused(
            f"A sample of {size} can't be shared equally by {num_categories} categories."
        )
    if smallest.tickets < quota:
        raise Refused(
            f"The sample takes {quota} per category; {smallest.true_category!r} has {smallest.tickets}."
        )
    return sample_per_category(tickets, quota, identity, seed).drop("draw_no")


def balanced_sample(tickets: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Downsample the stored tickets so that every category is the size of the smallest one.

    Sampling runs on ids only; the text is joined back for the sampled rows.
    """
    quota = count_by_category(tickets).agg(zero_if_null(F.min("tickets"))).first()[0]
    sampled_df = sample_per_category(
        tickets.select("id", "true_category"), quota, ["id"], seed
    )
    return join_ticket_texts(sampled_df, tickets, "id").select(
        "true_category", "draw_no", "id", "text"
    )
