"""Tracking of answered and pending tickets for each experiment.

Results are aggregated to one row per ticket before they are joined to the tickets. This avoids skew from
tickets with many results, and the tickets are shuffled only once regardless of the number of experiments.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.columns import nested_literal, is_true
from ticketmill.operators.numbering import top_n_per_group, number_rows
from ticketmill.settings import Experiment, in_experiments
from ticketmill.vocabulary import EXPERIMENT_KEY, VARIANTS


def summarize_per_ticket(
    df: DataFrame,
    experiments: Sequence[Experiment],
    output_column: str,
    agg_func: Callable[[Column], Column] = F.bool_or,
) -> DataFrame:
    """Aggregate by `ticket_id` into an array `output_column` with `agg_func(experiment.owns_row())` for each experiment."""
    summaries = F.array(
        *(agg_func(experiment.owns_row()) for experiment in experiments)
    )
    return (
        df.filter(in_experiments(experiments))
        .groupBy("ticket_id")
        .agg(summaries.alias(output_column))
    )


def explode_by_experiment(
    tickets: DataFrame,
    experiments: Sequence[Experiment],
    *summaries: DataFrame,
    per_experiment: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ticket and experiment, with that experiment's entry from each of the `summaries`.

    `per_experiment` lists any per-experiment array columns already present in `tickets`.
    """
    joined = tickets.withColumnRenamed("id", "ticket_id")
    for summary in summaries:
        joined = joined.join(summary, "ticket_id", "left")
    experiment_keys = nested_literal(
        [
            {"_entry": index, **experiment.key}
            for index, experiment in enumerate(experiments)
        ],
        "array<struct<_entry: int, provider: string, model: string, variant: string>>",
    )
    array_columns = [*per_experiment, *(summary.columns[-1] for summary in summaries)]
    entries = {name: F.get(name, "_entry") for name in array_columns}
    return (
        joined.select("*", F.inline(experiment_keys))
        .withColumns(entries)
        .drop("_entry")
    )


def pending_work(
    tickets: DataFrame, results: DataFrame, experiments: Sequence[Experiment]
) -> DataFrame:
    """Return the run key and `text` for every ticket and experiment pair without a result.

    Results are the source of truth. A ticket's status is informational and may be stale.
    """
    work_items = explode_by_experiment(
        tickets, experiments, summarize_per_ticket(results, experiments, "answered")
    )
    return work_items.filter(~is_true("answered")).select(
        "ticket_id", *EXPERIMENT_KEY, "text"
    )


def queue_positions(work_items: DataFrame) -> DataFrame:
    """Return each work item's run key and `queue_position`, ordered by ticket id within each experiment."""
    return number_rows(
        work_items.select(*EXPERIMENT_KEY, "ticket_id"),
        "queue_position",
        ["ticket_id"],
        within=EXPERIMENT_KEY,
    )


def next_batch(work_items: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` rows of `queue_positions` for each experiment."""
    run_keys = work_items.select(*EXPERIMENT_KEY, "ticket_id")
    return top_n_per_group(
        run_keys, "queue_position", limit, ["ticket_id"], within=EXPERIMENT_KEY
    )


def summarize_progress(
    tickets: DataFrame,
    results: DataFrame,
    calls: DataFrame,
    experiments: Sequence[Experiment],
) -> DataFrame:
    """Per experiment and category, count the tickets that are answered, called without a result, or not yet attempted."""
    work_items = explode_by_experiment(
        tickets.select("id", "true_category"),
        experiments,
        summarize_per_ticket(results, experiments, "has_result"),
        summarize_per_ticket(calls, experiments, "has_call"),
    )
    has_result = is_true("has_result")
    has_call = is_true("has_call")
    counts = work_items.groupBy(*EXPERIMENT_KEY, "true_category").agg(
        F.count("*").alias("tickets"),
        F.count_if(has_result).alias("answered"),
        F.count_if(~has_result & has_call).alias("called"),
        F.count_if(~has_result & ~has_call).alias("untouched"),
    )
    return counts.withColumn("coverage", F.col("answered") / F.col("tickets"))


def count_answered_variants(results: DataFrame) -> DataFrame:
    """Count the prompt `variants` answered by any model for each ticket `id`."""
    variant_count = sum(
        F.bool_or(F.col("variant") == variant).cast("int") for variant in VARIANTS
    )
    return results.groupBy(F.col("ticket_id").alias("id")).agg(
        variant_count.alias("variants")
    )


def completed_tickets(results: DataFrame) -> DataFrame:
    """Return the `id` of every ticket with results for both variants."""
    return (
        count_answered_variants(results)
        .filter(F.col("variants") == len(VARIANTS))
        .select("id")
    )
