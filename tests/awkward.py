"""A small snapshot consisting mostly of edge cases. All text is synthetic, and much is deliberately malformed."""

import csv
import io
from random import Random

from tests.rows import OTHER_PROVIDER, PROVIDER, answer, make_timestamp, envelope
from ticketmill.sources.exports import HEADERS
from ticketmill.vocabulary import CATEGORIES, VARIANTS

_EDGE_CASE_TEXTS = [
    "",
    " ",
    "Help. Help! help?",
    "Help.\r\nIt broke.",
    "\u00a0It broke\u001f.",
    'a "quote", a \\ and $1',
    "NA",
    "{{ticket_text}}",
    "#hash",
    "ends in CR\r",
    "😀" * 99,
    "😀" * 100,
    "é" * 300,
    "null",
    "\n",
    '"',
]
_TRUE_CATEGORIES = [
    *CATEGORIES,
    "technical ISSUE",
    "Straße",
    "ΟΔΟΣ",
    "",
    "a|b\nc",
    "\uff21",
    "😀",
]
_PREDICTIONS = [
    *_TRUE_CATEGORIES,
    *CATEGORIES,
    None,
    "STRASSE",
    "οδος",
    " Refund request",
    "\u2003",
]
_PRIORITIES = ["Low", "Medium", "HIGH", "critical", " High", "", "nan", None]
_CONFIDENCES = [
    None,
    0.0,
    -0.0,
    0.1,
    0.3,
    0.35,
    0.6999999999999999,
    0.7,
    0.7,
    0.8999999999999999,
    1.0,
    -1.0,
    85.0,
]
_TIMESTAMPS = [
    None,
    make_timestamp(),
    make_timestamp(),
    make_timestamp(microseconds=-1),
    make_timestamp(seconds=59),
    make_timestamp(seconds=60),
    make_timestamp(minutes=30),
    make_timestamp(minutes=60, seconds=1),
    make_timestamp(hours=6),
    make_timestamp(days=1),
    make_timestamp(days=7),
    make_timestamp(days=28),
    make_timestamp(days=-20_200),
]
_MODELS = [
    *[(PROVIDER.name, PROVIDER.model)] * 2,
    (OTHER_PROVIDER.name, OTHER_PROVIDER.model),
    (None, None),
    ("unknown", "unknown"),
    (PROVIDER.name, None),
    ("Groq", PROVIDER.model),
]
_MESSAGE_CONTENTS = [
    *[answer()] * 6,
    answer(confidence=0.7),
    answer(confidence=" .5 "),
    answer(confidence=True),
    "{}",
    answer(confidence=""),
    answer(confidence=" "),
    answer(confidence="true"),
    answer(confidence=[1]),
    answer(confidence="NaN"),
    answer(category=None, draft_response="a\nb 😀"),
    f"```json\n{answer()}\n```",
    f"```JSON{answer()}```",
    f"\u00a0{answer()}\u001c",
    answer() + " thanks",
    answer() * 2,
    f"[{answer()}]",
    "",
    None,
    5,
]
_RESPONSE_BODIES = [
    *map(envelope, _MESSAGE_CONTENTS),
    envelope(answer(), usage=None),
    envelope(answer(), choices=[]),
    None,
    "<html>",
    envelope(answer()) + "x",
    f"[{envelope(answer())}]",
]
_DESCRIPTIONS = [
    *_EDGE_CASE_TEXTS,
    None,
    "{product_purchased}",
    " My {PRODUCT_purchased} and {product_purchased} {id}",
]
_PRODUCTS = ["TV", " TV ", "$5 kit", "C:\\new\\1", "", None]


def build_edge_case_tables() -> dict[str, list[dict]]:
    choice = Random(7).choice
    stored_ids = [-3, 0, *range(2, 120, 2), 2**40]
    candidate_ids = [*stored_ids, *[2] * 30, 1, 3]

    def make_ticket_fields() -> dict:
        return {
            "text": choice(_EDGE_CASE_TEXTS),
            "true_category": choice(_TRUE_CATEGORIES),
            "true_priority": choice(_PRIORITIES),
            "source": choice(["Chat", "", None]),
            "status": choice(["pending", "processed", None]),
        }

    def make_run_key(models: list[tuple]) -> dict:
        provider, model = choice(models)
        return {
            "ticket_id": choice(candidate_ids),
            "provider": provider,
            "model": model,
            "variant": choice(VARIANTS),
        }

    def make_result(result_id: int) -> dict:
        return make_run_key(_MODELS) | {
            "id": result_id,
            "pred_category": choice(_PREDICTIONS),
            "pred_priority": choice(_PRIORITIES),
            "pred_sentiment": choice(["Calm", "CALM", "Verärgert", "", None]),
            "draft_response": choice(
                [
                    None,
                    "",
                    "\u3000",
                    "Dear [Customer Name]",
                    "{a1}",
                    "{ }",
                    "[x}",
                    "Hi 😀",
                ]
            ),
            "confidence": choice(_CONFIDENCES),
            "escalated": choice([0, 1, None]),
            "latency_ms": choice([None, 0, 900, 2**40]),
            "prompt_tokens": choice([None, 0, 280, 655]),
            "completion_tokens": choice([None, 0, 41, 60]),
            "created_at": choice(_TIMESTAMPS),
        }

    def make_reply() -> dict:
        return {
            "status": choice([200, 200, 200, 200, 302, 429, 429, 429, 500, None]),
            "retry_after": choice(
                [None, "", "0", "007", "1.5", "5\n", "٣", "120", "121", "9" * 30]
            ),
            "elapsed_ms": choice([None, 40]),
            "body": choice(_RESPONSE_BODIES),
        }

    def make_call(call_id: int) -> dict:
        throttled = [make_reply() | {"status": 429, "retry_after": None}] * choice(
            [0, 0, 0, 0, 4, 5]
        )
        replies = choice(
            [None, [], [None], *[throttled + [make_reply(), make_reply()]] * 12]
        )
        return make_run_key(_MODELS[:3]) | {
            "call_id": call_id,
            "started_at": choice(_TIMESTAMPS),
            "replies": replies,
        }

    def make_export_row() -> dict:
        return {
            "description": choice(_DESCRIPTIONS),
            "product": choice(_PRODUCTS),
            "category": choice(
                ["Refund request", " Refund request\t", "Straße", "\u00a0", None]
            ),
            "priority": choice(["Low", "", " ", None]),
            "channel": choice(["Low", "Chat\r", None]),
        }

    def make_export_file(
        file_id: int,
        fields: list[str],
        line_end: str,
        prefix: str = "",
        *extra_rows: dict,
    ) -> dict:
        lines = [[HEADERS.get(name, name) for name in fields]]
        lines += [
            [row.get(name) for name in fields]
            for row in [*(make_export_row() for _ in range(40)), *extra_rows]
        ]
        text = prefix + "".join(
            _format_csv_line(line) + choice([line_end, line_end * 2]) for line in lines
        )
        return {
            "file_id": file_id,
            "file_name": "week.csv",
            "content": text + "short,record",
        }

    placeholder_row = {
        "description": "{product_purchased}",
        "product": "{Product_Purchased}",
        "category": "Straße",
    }
    calls = [make_call(call_id) for call_id in range(600)]
    messages = [
        make_ticket_fields()
        | {
            "message_id": i,
            "ticket_id": choice([None, None, 2, 4, 5, 7, 2**41]),
            "sent_at": choice(_TIMESTAMPS),
        }
        | choice(
            [{}, {}, {}, {"text": None}, {"true_category": None}, {"status": "Pending"}]
        )
        for i in range(80)
    ]
    return {
        "tickets": [
            make_ticket_fields() | {"id": ticket_id} for ticket_id in stored_ids
        ],
        "triage_results": [make_result(result_id) for result_id in range(-4, 900, 2)],
        "legacy_results": [make_result(result_id) for result_id in range(-9, 150, 3)],
        "model_calls": calls + calls[::7],
        "ticket_feed": messages + messages[::5],
        "export_rows": [
            *(
                make_export_row() | {"row_id": i, "export_id": i % 5}
                for i in range(300)
            ),
            placeholder_row | {"row_id": 300, "export_id": 4},
        ],
        "export_files": [
            make_export_file(-1, list(HEADERS), "\n"),
            make_export_file(2, ["Desk, floor", *reversed(HEADERS)], "\r\n", "\ufeff"),
            make_export_file(3, [*HEADERS, "Ticket Type"], "\r\n", "\ufeff\r\n\n"),
            make_export_file(4, list(HEADERS), "\n", "", placeholder_row),
            make_export_file(5, ["description", "Ticket Type ", ""], "\n"),
            {"file_id": 6, "file_name": "empty.csv", "content": ""},
            {
                "file_id": 7,
                "file_name": "bare.csv",
                "content": ",".join(HEADERS.values()),
            },
            {"file_id": 8, "file_name": "mark.csv", "content": "\ufeff"},
        ],
        "batch_requests": [
            {
                "request_id": i,
                "received_at": choice(_TIMESTAMPS),
                "provider": choice([None, "OpenAI", "groq", " groq", ""]),
                "variant": choice([None, "both", "few_shot", "Both"]),
                "ticket_limit": choice([None, 1, 2, 3, 0, -1]) if i else 2**31 - 1,
            }
            for i in range(50)
        ],
        "documents": [
            {
                "doc_id": 100 - i,
                "text": choice(_DESCRIPTIONS),
                "lang": choice(["en", " en", "", None]),
                "source": choice(["web", "", None]),
            }
            for i in range(120)
        ],
    }


def _format_csv_line(fields: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")
