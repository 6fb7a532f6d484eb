"""Render prompts and build chat completion requests."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.columns import nested_literal, lookup
from ticketmill.settings import Experiment
from ticketmill.sizing import collect_at_most, join_ticket_texts
from ticketmill.vocabulary import ESCALATION_THRESHOLD, EXPERIMENT_KEY, TEXT_PLACEHOLDER

TEMPERATURE = 0.1

_REQUEST_TEMPLATE_TYPE = (
    "struct<url: string, key_env: string, fixed_chars: bigint, pieces: array<string>>"
)


def render_template(segments: Column, text: Column) -> Column:
    """Insert `text` verbatim between the segments of a template that was split on its placeholders."""
    return F.call_function("concat_ws", text, segments)


def render_prompts(tickets: DataFrame, templates: Mapping[str, str]) -> DataFrame:
    """Render one prompt per ticket and variant."""
    split_templates = [
        {"variant": variant, "pieces": template.split(TEXT_PLACEHOLDER)}
        for variant, template in templates.items()
    ]
    variants = F.inline(
        nested_literal(
            split_templates, "array<struct<variant: string, pieces: array<string>>>"
        )
    )
    return tickets.select("id", "text", variants).select(
        F.col("id").alias("ticket_id"),
        "variant",
        render_template(F.col("pieces"), F.col("text")).alias("prompt"),
    )


def chat_requests(
    work_items: DataFrame, experiments: Sequence[Experiment]
) -> DataFrame:
    """Replace each work item's `text` with request columns: `url`, `key_env`, `prompt_chars` and the JSON `body`.

    Most of the body is the same for every ticket, so it is serialized once and only the text is encoded per row.
    Requests hold only the name of the API key's environment variable; the key itself stays on the executors.
    """
    templates = {
        ":".join(experiment.key.values()): _build_request_template(experiment)
        for experiment in experiments
    }
    template = lookup(
        templates, F.concat_ws(":", *EXPERIMENT_KEY), _REQUEST_TEMPLATE_TYPE
    )
    # `to_json` does not accept a plain string, so wrap the text in an array and strip the surrounding [" and "].
    text_json = F.to_json(F.array("text"))
    escaped_text = F.col("_json").substr(F.lit(3), F.length("_json") - 4)
    request_cols = {
        "url": F.col("_form.url"),
        "key_env": F.col("_form.key_env"),
        "prompt_chars": F.col("_form.fixed_chars")
        + (F.size("_form.pieces") - 1) * F.length("text").cast("bigint"),
        "body": render_template(F.col("_form.pieces"), escaped_text),
    }
    return (
        work_items.withColumns({"_form": template, "_json": text_json})
        .withColumns(request_cols)
        .drop("text", "_form", "_json")
    )


def _build_request_template(experiment: Experiment) -> dict:
    # Chat completion request body that asks for a single JSON object as the response.
    body = {
        "model": experiment.provider.model,
        "messages": [{"role": "user", "content": experiment.template}],
        "temperature": TEMPERATURE,
        "response_format": {"type": "json_object"},
    }
    return {
        "url": experiment.provider.url,
        "key_env": experiment.provider.key_env,
        "fixed_chars": len(experiment.template.replace(TEXT_PLACEHOLDER, "")),
        "pieces": json.dumps(body, ensure_ascii=False).split(TEXT_PLACEHOLDER),
    }


def select_best_examples(
    tickets: DataFrame, results: DataFrame, min_confidence: float = ESCALATION_THRESHOLD
) -> DataFrame:
    """Return the correctly classified `text` with the highest confidence per category, the shortest on ties."""
    confident_df = (
        results.filter(F.col("confidence").between(min_confidence, 1))
        .groupBy(
            F.col("ticket_id").alias("id"),
            F.col("pred_category").alias("true_category"),
        )
        .agg(F.max("confidence").alias("confidence"))
    )
    candidates = confident_df.join(
        tickets.withColumn("length", F.length("text")), ["id", "true_category"]
    )
    best_id = F.min_by("id", F.struct(-F.col("confidence"), "length", "id"))
    return join_ticket_texts(
        candidates.groupBy("true_category").agg(best_id.alias("id")), tickets, "id"
    )


def build_few_shot_prompts(
    tickets: DataFrame, examples: DataFrame, template: str, max_examples: int = 10_000
) -> DataFrame:
    """Build a prompt prefixed with the labelled `examples` for every ticket that is not itself an example.

    Raises `Refused` if there are more than `max_examples`, since every prompt includes all of them.
    """
    example_rows = sorted(
        collect_at_most(
            examples.select("true_category", "text"), max_examples, "examples"
        )
    )
    prefix = "".join(
        f"Message: {text}\nCategory: {category}\n\n" for category, text in example_rows
    )
    first_segment, *other_segments = template.split(TEXT_PLACEHOLDER)
    segments = nested_literal(
        [prefix + first_segment, *other_segments], "array<string>"
    )
    return tickets.filter(
        ~F.col("text").isin([example.text for example in example_rows])
    ).select(
        F.col("id").alias("ticket_id"),
        F.lit(len(example_rows)).alias("examples"),
        render_template(segments, F.col("text")).alias("prompt"),
    )
