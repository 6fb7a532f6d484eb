"""CLI subcommand and argument definitions."""

import argparse
import math
import os
from collections.abc import Callable

from ticketmill.cli import commands
from ticketmill.inference.policy import CallPolicy
from ticketmill.plans.load import LoadOptions
from ticketmill.streaming.polling import POLL_SECONDS
from ticketmill.streaming.runner import Inbox
from ticketmill.vocabulary import (
    BOTH_VARIANTS,
    DEFAULT_COST_PROFILE,
    DEFAULT_PROVIDER,
    ESCALATION_THRESHOLD,
    VARIANTS,
    ZERO_SHOT,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ticketmill", description="Triage support tickets and compare prompts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *option_groups: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--store", required=True, help="the store's folder")
        for add_options in option_groups:
            add_options(subparser.add_argument)
        return subparser.add_argument

    option = add_command("setup", commands.setup, _add_legacy_option)
    option(
        "--start-from",
        help="a folder with tickets.parquet and triage_results.parquet to use in place",
    )

    option = add_command("load", commands.load_exports, _add_append_option)
    option("--csv", required=True, help="a CSV export, or a folder of them")
    option(
        "--sample-size",
        type=int,
        default=LoadOptions.sample_size,
        help="0 loads every ticket",
    )
    option("--seed", type=int, default=LoadOptions.seed)
    option(
        "--sample-csv", help="a folder in which to publish the loaded tickets as CSV"
    )

    option = add_command("load-table", commands.load_table, _add_append_option)
    option("--source", required=True, help="a Parquet table")
    option(
        "--map",
        required=True,
        action="append",
        nargs=2,
        metavar=("TICKET_COLUMN", "SOURCE_COLUMN"),
    )
    option(
        "--order-by",
        required=True,
        help="a unique column of the source that orders the ids",
    )

    option = add_command("insert-feed", commands.insert_feed)
    option("--messages", required=True, help="a Parquet table of feed messages")

    option = add_command(
        "run",
        commands.run_provider,
        _add_settings_option,
        _add_provider_option,
        _add_call_options,
    )
    option("--variant", choices=[*VARIANTS, BOTH_VARIANTS], default=BOTH_VARIANTS)
    option(
        "--limit",
        type=int,
        help="try only this many of the lowest pending tickets per variant",
    )
    option(
        "--stop-after",
        type=float,
        default=math.inf,
        metavar="MINUTES",
        help="stop between two chunks",
    )
    option(
        "--drain",
        action="store_true",
        help="retry all that is pending until nothing more gets answered",
    )

    option = add_command(
        "serve-requests",
        commands.serve_requests,
        _add_settings_option,
        _add_call_options,
    )
    option("--requests", required=True, help="a Parquet table of batch requests")

    option = add_command(
        "report", commands.report, _add_settings_option, _add_cost_option
    )
    option("--output", required=True, help="the Markdown file to write")

    option = add_command(
        "study",
        commands.study,
        _add_settings_option,
        _add_legacy_option,
        _add_call_options,
        _add_cost_option,
    )
    option("--providers", nargs="+", help="all configured providers if left out")
    option("--output", required=True, help="the Markdown file to write")

    option = add_command(
        "triage",
        commands.triage,
        _add_settings_option,
        _add_provider_option,
        _add_call_options,
        _add_inbox_options,
    )
    option("--variant", choices=[*VARIANTS, BOTH_VARIANTS], default=ZERO_SHOT)

    option = add_command(
        "poll",
        commands.poll,
        _add_settings_option,
        _add_provider_option,
        _add_call_options,
    )
    option("--variant", choices=[*VARIANTS, BOTH_VARIANTS], default=ZERO_SHOT)
    option(
        "--limit",
        type=int,
        help="try only this many of the lowest pending tickets per variant and poll",
    )
    option("--poll", type=float, default=POLL_SECONDS, metavar="SECONDS")
    option(
        "--drain",
        action="store_true",
        help="go on until nothing more gets answered, and then end",
    )

    option = add_command(
        "watch",
        commands.watch,
        _add_settings_option,
        _add_cost_option,
        _add_inbox_options,
    )
    option("job", choices=[*commands.STREAMING_JOBS, "metrics"])

    option = add_command(
        "upkeep",
        commands.do_upkeep,
        _add_settings_option,
        _add_cost_option,
        _add_threshold_option,
    )
    tasks = [
        "status",
        "threshold",
        "latest",
        "spend",
        "coverage",
        "baseline",
        "compact",
        "list-obsolete",
    ]
    option("task", choices=tasks)

    option = add_command("query", commands.run_query, _add_output_option)
    option("name", help="a function of ticketmill.queries, such as confusion_matrix")

    option = add_command("table", commands.show_table, _add_output_option)
    option("name", help="such as tickets or call_log")
    return parser


def _add_output_option(option: Callable) -> None:
    option(
        "--output",
        help="a new folder for the rows as Parquet; else the first of them are shown",
    )


def _add_legacy_option(option: Callable) -> None:
    option(
        "--legacy-results", help="a Parquet table of results without provider and model"
    )


def _add_append_option(option: Callable) -> None:
    option(
        "--append",
        action="store_true",
        help="keep what is stored; otherwise the store is emptied first",
    )


def _add_settings_option(option: Callable) -> None:
    option(
        "--settings",
        help="a folder with zero_shot.txt, few_shot.txt, or settings tables as <name>.parquet",
    )


def _add_provider_option(option: Callable) -> None:
    option("--provider", default=os.getenv("LLM_PROVIDER", DEFAULT_PROVIDER))


def _add_cost_option(option: Callable) -> None:
    option("--cost-profile", default=DEFAULT_COST_PROFILE)


def _add_threshold_option(option: Callable) -> None:
    default = os.getenv("CONFIDENCE_THRESHOLD", ESCALATION_THRESHOLD)
    option(
        "--threshold",
        type=float,
        default=default,
        help="escalate below this confidence",
    )


def _add_call_options(option: Callable) -> None:
    _add_threshold_option(option)
    option(
        "--recorded",
        help="answer from this Parquet table of recorded calls, and call no provider",
    )
    option("--timeout", type=float, default=CallPolicy.timeout, metavar="SECONDS")
    option(
        "--max-retries",
        type=int,
        default=CallPolicy.max_retries,
        help="after a rate limit",
    )
    option(
        "--max-retry-wait",
        type=int,
        default=CallPolicy.max_retry_wait,
        metavar="SECONDS",
    )
    option(
        "--pause",
        type=float,
        default=CallPolicy.pause,
        metavar="SECONDS",
        help="between calls, cluster-wide",
    )
    option(
        "--concurrency",
        type=int,
        default=CallPolicy.concurrency,
        help="calls under way at once",
    )
    option("--chunk-size", type=int, help="store the answers after this many requests")


def _add_inbox_options(option: Callable) -> None:
    option("--inbox", required=True, help="the folder in which files arrive")
    option("--poll", type=float, default=Inbox.poll_seconds, metavar="SECONDS")
    option("--once", action="store_true", help="take in what is there and end")
    option("--bytes-per-batch", type=int, default=Inbox.bytes_per_batch)
