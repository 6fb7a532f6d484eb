"""End-to-end pipeline from store setup to a published provider comparison."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ticketmill.errors import refusal_logged
from ticketmill.inference.endpoint import Endpoint
from ticketmill.plans.experiment import Run, RunOptions, run_experiment
from ticketmill.plans.publish import publish_report, aggregate_stored_results
from ticketmill.plans.setup import set_up_store
from ticketmill.settings import Settings
from ticketmill.vocabulary import DEFAULT_COST_PROFILE


@dataclass(frozen=True)
class Study:
    new_results: DataFrame
    tally: DataFrame


def run_study(
    spark: SparkSession,
    store_location: str,
    *,
    settings: Settings,
    endpoint: Endpoint,
    providers: Sequence[str],
    output: str,
    cost_profile: str = DEFAULT_COST_PROFILE,
    legacy_results: DataFrame | None = None,
    options: RunOptions = RunOptions(),
) -> Study:
    """Set up the store, run each provider with both prompt variants, and publish the report.

    Provider and cost profile names are validated first, so a typo fails before any work is done. Results are
    tracked per provider, so all providers can share one run and the tickets are read only once.
    """
    profile = settings.cost_profile(cost_profile)
    experiments = list(
        dict.fromkeys(
            exp for provider in providers for exp in settings.experiments(provider)
        )
    )

    store = set_up_store(spark, store_location, legacy_results)
    run = Run(store, endpoint, experiments, options)
    run_experiment(run)
    aggregates = aggregate_stored_results(store)
    with refusal_logged():
        publish_report(aggregates, output, profile)
    return Study(run.results, aggregates)
