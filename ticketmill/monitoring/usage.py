"""Usage and performance metrics for runs and endpoints over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.evaluation.scoring import fill_unknown_models, total_tokens
from ticketmill.functions.dates import MINUTE, floor_time, utc_date, utc_monday
from ticketmill.inference.answers import parse_exchanges
from ticketmill.inference.policy import TOO_MANY_REQUESTS, CallPolicy
from ticketmill.operators.numbering import add_running_total
from ticketmill.sizing import broadcast_if_small, coalesce_for_aggregation
from ticketmill.sources.tables import MODEL_COLUMNS, Table
from ticketmill.vocabulary import EXPERIMENT_KEY, MODEL_KEY

WEEKLY_COVERAGE = Table(
    "weekly_coverage",
    {**MODEL_COLUMNS, "week_start": "date", "results": "bigint", "sketch": "binary"},
    key=(*MODEL_KEY, "week_start"),
)

# 2^14 registers: a standard error of 0.8% in at most 16 KB.
_SKETCH_PRECISION = 14

_PERCENTILES = {"p50_ms": 0.50, "p95_ms": 0.95, "p99_ms": 0.99}

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5_000


def latency_percentiles(results: DataFrame) -> DataFrame:
    """Return the approximate p50, p95 and p99 latency and the maximum latency for each experiment."""
    estimates = F.percentile_approx(
        "latency_ms", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        fill_unknown_models(
            coalesce_for_aggregation(results).filter(F.col("latency_ms").isNotNull())
        )
        .groupBy(*EXPERIMENT_KEY)
        .agg(
            F.count("*").alias("results"),
            *(estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)),
            F.max("latency_ms").alias("max_ms"),
        )
    )


def sketch_weeks(results: DataFrame) -> DataFrame:
    """Return the result count and a HyperLogLog sketch of ticket ids per model and week."""
    return (
        _filter_timestamped_results(coalesce_for_aggregation(results))
        .groupBy(*MODEL_KEY, utc_monday("created_at").alias("week_start"))
        .agg(
            F.count("*").alias("results"),
            F.hll_sketch_agg("ticket_id", _SKETCH_PRECISION).alias("sketch"),
        )
    )


def combine_weeks(weeks: DataFrame) -> DataFrame:
    """Merge the counts and sketches of `sketch_weeks` rows with the same model and week."""
    grouped = weeks.groupBy(*WEEKLY_COVERAGE.key)
    return grouped.agg(
        F.sum("results").alias("results"), F.hll_union_agg("sketch").alias("sketch")
    )


def ticket_coverage(weeks: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct ticket counts using only the output of `sketch_weeks`."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy(*MODEL_KEY).orderBy("week_start")
    )
    return weeks.withColumns(
        {
            "week_tickets": F.hll_sketch_estimate("sketch"),
            "tickets_to_date": F.hll_sketch_estimate(cumulative_sketch),
        }
    ).drop("sketch")


def run_sessions(results: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessionize each experiment's results into runs, splitting on gaps longer than `gap_minutes`.

    Results are grouped into time slots of that length, so such gaps can only occur between slots. The window
    therefore processes one row per slot, regardless of the number of results.
    """
    max_gap = gap_minutes * MINUTE
    slotted_results = _filter_timestamped_results(results).withColumn(
        "slot", floor_time("created_at", max_gap)
    )
    first_at = F.min("created_at").alias("first_at")
    last_at = F.max("created_at").alias("last_at")
    slot_window = Window.partitionBy(*EXPERIMENT_KEY).orderBy("slot")
    gap = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(slot_window))
    slots = (
        slotted_results.groupBy(*EXPERIMENT_KEY, "slot")
        .agg(first_at, last_at)
        .withColumn("starts_run", F.when(gap <= max_gap, 0).otherwise(1))
        .select(
            *EXPERIMENT_KEY,
            "slot",
            F.sum("starts_run").over(slot_window).alias("run_no"),
        )
    )
    runs = (
        slotted_results.join(broadcast_if_small(slots), [*EXPERIMENT_KEY, "slot"])
        .groupBy(*EXPERIMENT_KEY, "run_no")
        .agg(
            first_at,
            last_at,
            F.count("*").alias("results"),
            F.count_distinct("ticket_id").alias("tickets"),
        )
    )
    duration_minutes = (F.unix_micros("last_at") - F.unix_micros("first_at")) / MINUTE
    return runs.withColumn(
        "results_per_minute", F.try_divide("results", duration_minutes)
    )


def peak_call_rate(calls: DataFrame) -> DataFrame:
    """Per model and day, return the peak number of calls started in a sliding 60-second window and when it first occurred.

    Each call emits a +1 event when it starts and a -1 event a minute later; the load is their running total.
    The total returns to zero after each model's last event, so it doesn't need to be partitioned by model.
    """
    was_throttled = F.array_contains("replies.status", TOO_MANY_REQUESTS)
    distinct_calls = (
        calls.filter(F.col("started_at").isNotNull())
        .select(
            "call_id",
            *MODEL_KEY,
            F.unix_micros("started_at").alias("start"),
            was_throttled.alias("throttled"),
        )
        .distinct()
    )
    is_start = F.col("step") == 1
    event_time = F.timestamp_micros(
        F.col("start") + F.when(is_start, 0).otherwise(MINUTE)
    )
    load_changes = (
        distinct_calls.withColumn("step", F.explode(F.lit([1, -1])))
        .groupBy(*MODEL_KEY, event_time.alias("moment"))
        .agg(
            F.sum("step").alias("change"),
            F.count_if(is_start).alias("calls"),
            F.count_if(is_start & F.col("throttled")).alias("throttled_calls"),
        )
    )
    return (
        add_running_total(load_changes, "load", "change", [*MODEL_KEY, "moment"])
        .filter(F.col("calls") > 0)
        .groupBy(*MODEL_KEY, utc_date("moment").alias("call_date"))
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("throttled_calls").alias("throttled_calls"),
            F.max("load").alias("peak_load"),
            F.min_by("moment", F.struct(-F.col("load"), "moment")).alias("peak_at"),
        )
    )


def call_outcomes(calls: DataFrame, policy: CallPolicy) -> DataFrame:
    """Return the distinct call count, share of calls, total tokens and total latency per experiment and outcome."""
    exchanges = calls.withColumn("withheld", F.lit(None).cast("string"))
    counts = (
        parse_exchanges(exchanges, policy)
        .select(
            "call_id",
            *EXPERIMENT_KEY,
            "outcome",
            total_tokens().alias("tokens"),
            "latency_ms",
        )
        .distinct()
        .groupBy(*EXPERIMENT_KEY, "outcome")
        .agg(
            F.count("*").alias("calls"),
            F.sum("tokens").alias("tokens"),
            F.sum("latency_ms").alias("time_ms"),
        )
    )
    return counts.withColumn(
        "share",
        F.col("calls") / F.sum("calls").over(Window.partitionBy(*EXPERIMENT_KEY)),
    )


def _filter_timestamped_results(results: DataFrame) -> DataFrame:
    return fill_unknown_models(results.filter(F.col("created_at").isNotNull()))
