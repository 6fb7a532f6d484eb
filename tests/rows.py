"""Builders for small test tables. All tickets, answers, URLs and keys here are synthetic."""

import json
from collections import defaultdict
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketmill.settings import CostProfile, Experiment, Provider
from ticketmill.sources import tables
from ticketmill.sources.store import Store
from ticketmill.sources.tables import Table

MONDAY = datetime(2025, 3, 3, tzinfo=UTC)

PROVIDER = Provider(
    "groq", "https://fast.invalid/v1//", "tiny", "TICKETMILL_TEST_FAST_KEY"
)
OTHER_PROVIDER = Provider(
    "openai", "https://wide.invalid", "3.10", "TICKETMILL_TEST_WIDE_KEY"
)
TEMPLATES = {
    "zero_shot": "Sort: {{ticket_text}}",
    "few_shot": "$1 \\ {{ticket_text}} / {{ticket_text}} …",
}
EXPERIMENTS = [
    Experiment(PROVIDER, variant, template) for variant, template in TEMPLATES.items()
]
PROFILE = CostProfile("openai_gpt_4o_mini", 0.25, 1.0)

_DOCUMENTS = Table(
    "documents",
    {"doc_id": "bigint", "text": "string", "lang": "string", "source": "string"},
)
_TABLES = [
    _DOCUMENTS,
    *(table for table in vars(tables).values() if isinstance(table, Table)),
]

_SETTINGS = {
    "providers": [
        {"provider": provider.name, **vars(provider)}
        for provider in (PROVIDER, OTHER_PROVIDER)
    ],
    "prompt_templates": [
        {"variant": name, "template": text} for name, text in TEMPLATES.items()
    ],
    "cost_profiles": [
        {"profile": profile.name, **vars(profile)}
        for profile in (PROFILE, CostProfile("groq", 0.0, 0.0))
    ],
}


def make_timestamp(**offset: float) -> datetime:
    return MONDAY + timedelta(**offset)


def ticket(ticket_id: int, **values) -> dict:
    defaults = {
        "text": f"ticket {ticket_id}",
        "true_category": "Refund request",
        "status": "pending",
    }
    return {
        "id": ticket_id,
        "true_priority": "Low",
        "source": "Chat",
        **defaults,
        **values,
    }


def make_run_key(ticket_id: int) -> dict:
    return {
        "ticket_id": ticket_id,
        "provider": PROVIDER.name,
        "model": PROVIDER.model,
        "variant": "zero_shot",
    }


def result(result_id: int, ticket_id: int, **values) -> dict:
    defaults = {
        "pred_category": "Refund request",
        "confidence": 0.9,
        "escalated": 0,
        "created_at": MONDAY,
    }
    return {"id": result_id, **make_run_key(ticket_id), **defaults, **values}


def answer(**members) -> str:
    return json.dumps(
        {"category": "Refund request", "priority": "Low", "confidence": 0.9, **members}
    )


def envelope(content: object, **members) -> str:
    usage = {"prompt_tokens": 30, "completion_tokens": 7}
    return json.dumps(
        {"choices": [{"message": {"content": content}}], "usage": usage, **members}
    )


def reply(status: int | None = 200, **values) -> dict:
    return {
        "status": status,
        "retry_after": None,
        "elapsed_ms": 250,
        "body": envelope(answer()),
        **values,
    }


def call(call_id: int, ticket_id: int, *replies: dict | None, **values) -> dict:
    defaults = {"started_at": MONDAY, "replies": list(replies) or [reply()]}
    return {"call_id": call_id, **make_run_key(ticket_id), **defaults, **values}


def arrow(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(table.schema))
    )


def create_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow(table, rows))


def append_rows(store: Store, table: Table, rows: Iterable[dict]) -> None:
    """Append the rows to the table as one file."""
    with store.transaction() as txn:
        txn.append(table, create_df(store.spark, table, rows).coalesce(1))


def write_snapshot(folder: Path, **rows: list[dict]) -> str:
    """Write a snapshot with the given rows and the test settings, and return its path. All other tables are empty."""
    for table in _TABLES:
        pq.write_table(
            arrow(table, (_SETTINGS | rows).get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def get_experiment_key(row: dict) -> tuple:
    return tuple(
        "unknown" if row[column] is None else row[column]
        for column in ("provider", "model", "variant")
    )


def read_latest_labels(folder: str) -> dict[int, dict[tuple, str | None]]:
    """Return the case-folded category of the latest result (highest id) for each ticket and experiment."""
    labels = defaultdict(dict)
    for row in sorted(read_rows(folder, "triage_results"), key=lambda row: row["id"]):
        labels[row["ticket_id"]][get_experiment_key(row)] = (
            row["pred_category"] and row["pred_category"].casefold()
        )
    return labels


def collect_dicts(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    values = (
        tuple(row.values())
        for row in collect_dicts(rows.select(*columns) if columns else rows)
    )
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])
