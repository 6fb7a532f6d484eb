"""Publish the metrics report as a single Markdown file."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.errors import Refused
from ticketmill.evaluation import report
from ticketmill.evaluation.metrics import aggregate_results
from ticketmill.functions.columns import nested_literal
from ticketmill.operators.numbering import number_rows
from ticketmill.settings import CostProfile
from ticketmill.sizing import coalesce_if_small
from ticketmill.sources.files import Location
from ticketmill.sources.scratch import materialize
from ticketmill.sources.store import Store
from ticketmill.sources.tables import RESULTS, TICKETS

_READING_GUIDE = """
## How to read this

- Every stored answer counts, repeats included. An answer is right if its label equals the human one in any
  letter case; a missing label is wrong.
- An answer counts as escalated by the flag that is stored with it.
- One cost profile prices the tokens of all providers."""


def aggregate_stored_results(store: Store) -> DataFrame:
    """Aggregate the stored results and materialize them for reuse by all downstream tables."""
    return materialize(
        aggregate_results(store.read(RESULTS), store.read(TICKETS)), "tally"
    )


def publish_report(
    aggregates: DataFrame, output_path: str, profile: CostProfile
) -> DataFrame:
    """Write the report to `output_path` and return its table rows as `section`, `line_no` and `line`.

    Raises `Refused` and leaves any existing report unchanged if no result matches a ticket. Predicted labels
    are free text, so the tables can be large. Lines are built and numbered in parallel; only the final write
    runs as a single task.
    """
    if aggregates.isEmpty():
        raise Refused("No stored result has a ticket; run an experiment first.")
    spark = aggregates.sparkSession
    aggregates = coalesce_if_small(aggregates)
    sections = report.build_sections(aggregates, profile)
    rows = reduce(
        DataFrame.union,
        (
            _build_table_rows(section, part)
            for part, section in enumerate(sections, start=2)
        ),
    )
    rows = number_rows(rows, "line_no", ["group", "rank"], within=["part"])

    static_text = [
        "# Triage metrics\n",
        f"- Costs follow the profile `{profile.name}`.",
        *map(_format_table_header, sections),
        _READING_GUIDE,
    ]
    static_lines = spark.tvf.posexplode(
        nested_literal(static_text, "array<string>")
    ).select("pos", F.lit(0), "col")
    findings = report.headline_findings(aggregates).select(
        F.lit(0),
        F.when(F.col("finding") == "ab_delta", 1).otherwise(2),
        F.concat(F.lit("- "), "sentence"),
    )
    lines = (
        rows.select("part", "line_no", _format_table_row(F.col("cells")).alias("text"))
        .union(static_lines)
        .union(findings)
    )
    Location(spark, output_path).replace_text(
        lines.repartition(1).sortWithinPartitions("part", "line_no").select("text")
    )
    return rows.select("section", "line_no", F.array_join("cells", " | ").alias("line"))


def _build_table_rows(section: report.Section, part: int) -> DataFrame:
    rank = F.col("pred_rank") if "pred_rank" in section.rows.columns else F.lit(1)
    return section.rows.select(
        F.lit(part).alias("part"),
        F.lit(section.name).alias("section"),
        F.array(*section.order).alias("group"),
        rank.alias("rank"),
        F.array(*map(report.formatted, section.columns)).alias("cells"),
    )


def _format_table_header(section: report.Section) -> str:
    return f"\n## {section.title}\n\n| {' | '.join(section.columns)} |\n|{' --- |' * len(section.columns)}"


def _format_table_row(cells: Column) -> Column:
    escaped = F.transform(cells, lambda cell: F.replace(cell, F.lit("|"), F.lit(r"\|")))
    return F.concat(F.lit("| "), F.array_join(escaped, " | "), F.lit(" |"))
