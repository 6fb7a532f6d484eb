"""Clean raw export records into ticket content."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.errors import Refused
from ticketmill.functions.columns import ColumnOrName, as_column, is_true
from ticketmill.functions.text import is_empty, replace_matches, strip
from ticketmill.vocabulary import TICKET_CONTENT

# Case-insensitive placeholder that the help desk leaves in place of the customer's product name.
PLACEHOLDER_PATTERN = r"(?iu)\{product_purchased\}"

KEPT = "kept"


def has_placeholder(text: ColumnOrName) -> Column:
    return is_true(as_column(text).rlike(PLACEHOLDER_PATTERN))


def filled_description() -> Column:
    return replace_matches(
        "description", PLACEHOLDER_PATTERN, F.coalesce("product", F.lit(""))
    )


def verdict() -> Column:
    """Return the rejection reason for a cleaned record, or 'kept' if it is valid."""
    return (
        F.when(is_empty("text"), "blank_text")
        .when(is_empty("true_category"), "blank_category")
        .otherwise(KEPT)
    )


def clean_records(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select `passthrough_cols` and the trimmed ticket content of every export record, including blank ones."""
    content_cols = (filled_description(), "category", "priority", "channel")
    return records.select(
        *passthrough_cols,
        *(strip(col).alias(name) for name, col in zip(TICKET_CONTENT, content_cols)),
    )


def map_columns(
    df: DataFrame, mapping: Mapping[str, str], *passthrough_cols: ColumnOrName
) -> DataFrame:
    """Select trimmed ticket content from any table. `mapping` maps each ticket column to its source column."""
    if unknown := sorted(set(mapping) - set(TICKET_CONTENT)):
        raise Refused(f"Tickets have no column {', '.join(unknown)}.")
    if not {"text", "true_category"} <= set(mapping):
        raise Refused("The mapping must cover text and true_category.")
    require_columns(df, *mapping.values())
    content_cols = {
        name: df[f"`{mapping[name]}`"] if name in mapping else F.lit(None)
        for name in TICKET_CONTENT
    }
    return df.select(
        *passthrough_cols,
        *(strip(col.cast("string")).alias(name) for name, col in content_cols.items()),
    )


def require_columns(df: DataFrame, *names: str) -> None:
    if missing := [name for name in names if name not in df.columns]:
        raise Refused(
            f"The source lacks {', '.join(missing)}; it has {', '.join(df.columns)}."
        )


def drop_blank(cleaned_df: DataFrame) -> DataFrame:
    """Drop rows with a blank text or category.

    Uses `explode` to block predicate pushdown, which would re-evaluate the cleaning for each reference to the text.
    """
    return cleaned_df.withColumn(
        "_kept", F.explode(F.when(verdict() == KEPT, F.array(F.lit(True))))
    ).drop("_kept")


def deduplicate_content(cleaned_df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate on ticket content, adding each group's lowest id (`first_row_id`) and row count (`copies`)."""
    groups = cleaned_df.groupBy(*TICKET_CONTENT).agg(
        F.min(id_col).alias("first_row_id"), F.count("*").alias("copies")
    )
    return groups.select("first_row_id", *TICKET_CONTENT, "copies")


def audit_placeholders(records: DataFrame, export_col: str) -> DataFrame:
    """Count the records in each export that contain the placeholder before and after substitution."""
    uses_placeholder = has_placeholder("description")
    counts = records.groupBy(export_col).agg(
        F.count("*").alias("records"),
        F.count_if(uses_placeholder).alias("with_placeholder"),
        F.count_if(uses_placeholder & is_empty("product")).alias("without_product"),
        F.count_if(uses_placeholder & has_placeholder(filled_description())).alias(
            "leftover"
        ),
    )
    return counts.withColumn("passed", F.col("leftover") == 0)
