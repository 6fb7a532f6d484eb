"""Parse raw response bodies into labels, a draft response and a confidence score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.columns import ColumnOrName, is_true, zero_if_null
from ticketmill.functions.strict_json import (
    is_object,
    is_string,
    member,
    get_json_field,
)
from ticketmill.functions.text import strip
from ticketmill.inference.policy import (
    FIRST_ERROR_STATUS,
    OK,
    CallPolicy,
    resolve_call_outcomes,
)
from ticketmill.vocabulary import ESCALATION_THRESHOLD

ANSWERED = "answered"

# Maps each result column to its source field in the model's JSON answer.
_TEXT_FIELDS = {
    "pred_category": "category",
    "pred_priority": "priority",
    "pred_sentiment": "sentiment",
    "draft_response": "draft_response",
}
ANSWER_COLUMNS = (*_TEXT_FIELDS, "confidence", "escalated")
TOKEN_COLUMNS = ("prompt_tokens", "completion_tokens")

_DECIMAL_NUMBER = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def escalation_flag(
    confidence: ColumnOrName, threshold: float = ESCALATION_THRESHOLD
) -> Column:
    """Return 1 if the confidence is missing or strictly below the threshold, otherwise 0."""
    return (zero_if_null(confidence) < threshold).cast("int")


def get_successful_replies(calls: DataFrame) -> DataFrame:
    """Return the `call_id`, `attempt` and `body` of each reply with a non-error status."""
    replies = calls.select(
        "call_id", F.posexplode("replies").alias("position", "reply")
    )
    successful = replies.filter(F.col("reply.status") < FIRST_ERROR_STATUS)
    return successful.select(
        "call_id", (F.col("position") + 1).alias("attempt"), "reply.body"
    )


def parse_response_bodies(replies: DataFrame) -> DataFrame:
    """Parse `body`, adding a `readable` flag and, if readable, the first choice's `content` and the token counts."""
    content = member("_response", "$.choices[0].message.content")
    parsed = replies.withColumn("_response", get_json_field("body"))
    validated = parsed.withColumn("readable", is_true(is_string(content)))
    columns = {
        "content": content.try_cast("string"),
        **{
            name: zero_if_null(member("_response", f"$.usage.{name}", "bigint"))
            for name in TOKEN_COLUMNS
        },
    }
    return validated.withColumns(_null_unless("readable", columns)).drop("_response")


def parse_contents(
    replies: DataFrame, threshold: float = ESCALATION_THRESHOLD
) -> DataFrame:
    """Parse `content`, adding a `valid` flag and the answer columns, which are null for invalid content.

    Valid content is exactly one JSON object, optionally in a code fence, with a usable confidence. Labels are
    not normalized, so that unexpected model output shows up in the metrics.
    """
    parsed = (
        replies.withColumn("_json", _strip_code_fence(strip("content")))
        .withColumn("_answer", get_json_field("_json"))
        .withColumn("_confidence", _confidence(member("_answer", "$.confidence")))
        .withColumn(
            "valid",
            is_true(is_object("_answer") & (F.abs("_confidence") < float("inf"))),
        )
    )
    columns = {
        **{
            name: member("_answer", f"$.{field}", "string")
            for name, field in _TEXT_FIELDS.items()
        },
        "confidence": F.col("_confidence"),
        "escalated": escalation_flag("_confidence", threshold),
    }
    return parsed.withColumns(_null_unless("valid", columns)).drop(
        "_json", "_answer", "_confidence"
    )


def parse_exchanges(
    exchanges: DataFrame, policy: CallPolicy, threshold: float = ESCALATION_THRESHOLD
) -> DataFrame:
    """Parse the rows returned by an endpoint into answers.

    `outcome` is 'answered' or the failure reason. Failed rows retain the last reply's `body`, since
    it may have been billed and is useful for debugging.
    """
    resolved = resolve_call_outcomes(exchanges, policy).withColumn(
        "last_body", F.get("replies", F.col("attempts") - 1)["body"]
    )
    responses = resolved.withColumn(
        "body", F.when(F.col("outcome") == OK, F.col("last_body"))
    )
    outcome = (
        F.when(F.col("withheld").isNotNull(), F.col("withheld"))
        .when(F.col("outcome") != OK, F.col("outcome"))
        .when(~F.col("readable"), "unreadable_response")
        .when(~F.col("valid"), "invalid_answer")
        .otherwise(ANSWERED)
    )
    return (
        parse_contents(parse_response_bodies(responses), threshold)
        .withColumn("outcome", outcome)
        .withColumn("body", F.when(F.col("outcome") != ANSWERED, F.col("last_body")))
        .drop("replies", "last_body", "withheld", "readable", "content", "valid")
    )


def _null_unless(flag_column: str, columns: dict[str, Column]) -> dict[str, Column]:
    return {name: F.when(F.col(flag_column), value) for name, value in columns.items()}


def _strip_code_fence(text: Column) -> Column:
    unfenced = F.regexp_replace(F.btrim(text, F.lit("`")), r"\Ajson", "")
    return F.when(text.startswith("```"), strip(unfenced)).otherwise(text)


def _confidence(value: Column) -> Column:
    """Cast a number, boolean or numeric string to double. Return 0 if missing or empty, and null if invalid."""
    text = value.try_cast("string")
    return (
        F.when(text.isNull() | (text == ""), 0.0)
        .when(~is_string(value), value.try_cast("double"))
        .when(strip(text).rlike(_DECIMAL_NUMBER), strip(text).try_cast("double"))
    )
