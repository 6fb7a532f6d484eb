"""Input table schemas. Derived tables are declared alongside the jobs that produce them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.sources.files import Location, uri_pattern

# Directory prefix for partitioned writes, so that Spark can read multiple writes as one table.
_PARTITIONED_WRITE = "write="


@dataclass(frozen=True)
class Table:
    """A table's schema and layout: partitioned by `partition_by`, with each file sorted by `sort_by`.

    Filters on these columns benefit from partition pruning and data skipping.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select this table's columns from `rows` in schema order and cast them to the declared types."""
        casts = (
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in self.columns.items()
        )
        return rows.selectExpr(*casts)

    def sum_by_key(self, rows: DataFrame) -> DataFrame:
        """Group by this table's key and sum each of its non-key columns."""
        return rows.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in self.columns if name not in self.key)
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.conform(
            spark.range(1).selectExpr(*(f"NULL AS `{name}`" for name in self.columns))
        ).limit(0)

    def folder_prefix(self, version: int) -> str:
        return f"{_PARTITIONED_WRITE if self.partition_by else ''}{version:010d}"

    def write(self, rows: DataFrame, folder: Location) -> None:
        """Write Parquet. Partition values get a `v` prefix, or Spark would read '' as null and '3.10' as a number."""
        encoded_df = rows.withColumns(
            {
                name: F.concat(F.lit("v"), F.url_encode(name))
                for name in self.partition_by
            }
        )
        sorted_df = (
            encoded_df.sortWithinPartitions(*self.partition_by, *self.sort_by)
            if self.sort_by
            else encoded_df
        )
        sorted_df.write.partitionBy(*self.partition_by).parquet(folder.path)

    def read(self, spark: SparkSession, uris: Sequence[str], *extra: str) -> DataFrame:
        """Read files and directories of `write` output or plain Parquet, adding the `extra` SQL expressions."""

        def get_base_path(uri: str) -> str:
            return (
                uri.rpartition(f"/{_PARTITIONED_WRITE}")[0] if self.partition_by else ""
            )

        dfs = []
        for base_path, group in groupby(sorted(uris, key=get_base_path), get_base_path):
            reader = (
                spark.read.option("basePath", unquote(base_path))
                if base_path
                else spark.read
            )
            decoded = {
                name: f"url_decode(substr(`{name}`, 2)) AS `{name}`"
                for name in self.partition_by
                if base_path
            }
            exprs = (decoded.get(name, f"`{name}`") for name in self.columns)
            dfs.append(
                reader.schema(self.schema)
                .parquet(*map(uri_pattern, group))
                .selectExpr(*exprs, *extra)
            )
        return reduce(DataFrame.union, dfs) if dfs else self.empty(spark)


MODEL_COLUMNS = {"provider": "string", "model": "string"}
EXPERIMENT_COLUMNS = {**MODEL_COLUMNS, "variant": "string"}
RUN_KEY_COLUMNS = {"ticket_id": "bigint", **EXPERIMENT_COLUMNS}
CONTENT_COLUMNS = {
    "text": "string",
    "true_category": "string",
    "true_priority": "string",
    "source": "string",
}

TICKETS = Table(
    "tickets", {"id": "bigint", **CONTENT_COLUMNS, "status": "string"}, key=("id",)
)

RESULTS = Table(
    "triage_results",
    {
        "id": "bigint",
        "ticket_id": "bigint",
        "variant": "string",
        "provider": "string",
        "model": "string",
        "pred_category": "string",
        "pred_priority": "string",
        "pred_sentiment": "string",
        "draft_response": "string",
        "confidence": "double",
        "escalated": "int",
        "latency_ms": "bigint",
        "prompt_tokens": "bigint",
        "completion_tokens": "bigint",
        "created_at": "timestamp",
    },
    key=("id",),
    partition_by=tuple(EXPERIMENT_COLUMNS),
    sort_by=("ticket_id",),
)

LEGACY_RESULTS = Table(
    "legacy_results",
    {
        name: data_type
        for name, data_type in RESULTS.columns.items()
        if name not in MODEL_COLUMNS
    },
)

EXPORT_FILES = Table(
    "export_files", {"file_id": "bigint", "file_name": "string", "content": "string"}
)

EXPORT_ROWS = Table(
    "export_rows",
    {
        "row_id": "bigint",
        "export_id": "bigint",
        "description": "string",
        "product": "string",
        "category": "string",
        "priority": "string",
        "channel": "string",
    },
)

TICKET_FEED = Table(
    "ticket_feed",
    {
        "message_id": "bigint",
        "ticket_id": "bigint",
        **CONTENT_COLUMNS,
        "status": "string",
        "sent_at": "timestamp",
    },
)

# One element per attempt. The status is null if the attempt timed out.
REPLIES_TYPE = (
    "array<struct<status: int, retry_after: string, elapsed_ms: bigint, body: string>>"
)

MODEL_CALLS = Table(
    "model_calls",
    {
        "call_id": "bigint",
        **RUN_KEY_COLUMNS,
        "started_at": "timestamp",
        "replies": REPLIES_TYPE,
    },
)

BATCH_REQUESTS = Table(
    "batch_requests",
    {
        "request_id": "bigint",
        "received_at": "timestamp",
        "provider": "string",
        "variant": "string",
        "ticket_limit": "int",
    },
)

PROVIDERS = Table(
    "providers",
    {
        "provider": "string",
        "base_url": "string",
        "model": "string",
        "key_env": "string",
    },
)
PROMPT_TEMPLATES = Table(
    "prompt_templates", {"variant": "string", "template": "string"}
)
COST_PROFILES = Table(
    "cost_profiles",
    {"profile": "string", "prompt_rate": "double", "completion_rate": "double"},
)
