"""Tests for requests, retries, rate limiting and answer parsing. All model output is synthetic."""

import json

import pyarrow as pa
import pytest

from tests.fake_http import MADE_UP_KEY, FakeClock, ScriptedSession
from tests.rows import (
    OTHER_PROVIDER,
    PROVIDER,
    TEMPLATES,
    answer,
    call,
    collect_dicts,
    create_df,
    read_rows,
    reply,
    collect_sorted_tuples,
)
from tests.sql_check import run_sql
from ticketmill.errors import Refused
from ticketmill.inference.answers import parse_contents
from ticketmill.inference.http import HttpWorker
from ticketmill.inference.pacing import RateLimiter
from ticketmill.inference.policy import CallPolicy, resolve_call_outcomes
from ticketmill.queries import prompting, prompting_sql
from ticketmill.settings import Settings
from ticketmill.sources.tables import MODEL_CALLS
from ticketmill.vocabulary import CATEGORIES

REQUEST = {"url": PROVIDER.url, "key_env": PROVIDER.key_env, "body": '{"é": 1}'}

# Each case is (responses, expected outcome, expected retry delays in seconds) under the default policy.
RETRY_CASES = [
    ([reply(200), reply(500)], "ok", []),
    ([reply(429), reply(429), reply(200)], "ok", [1, 2]),
    (
        [reply(429, retry_after="007"), reply(429, retry_after="120"), reply(302)],
        "ok",
        [7, 120],
    ),
    (
        [reply(429, retry_after=malformed) for malformed in ("1.5", "-3", "٣", "5\n")]
        + [reply(200)],
        "ok",
        [1, 2, 4, 8],
    ),
    ([reply(429, retry_after="121"), reply(200)], "wait_too_long", []),
    ([reply(429, retry_after="9" * 400), reply(200)], "wait_too_long", []),
    ([reply(429)] * 5 + [reply(200)], "rate_limited", [1, 2, 4, 8]),
    ([reply(429), reply(503, retry_after="5"), reply(200)], "http_error", [1]),
    ([reply(None), reply(200)], "timeout", []),
]


def make_http_worker(
    responses: list[dict],
    policy: CallPolicy = CallPolicy(),
    key: str | None = MADE_UP_KEY,
):
    session = ScriptedSession(responses, FakeClock())
    return (
        HttpWorker(
            session,
            {PROVIDER.key_env: key}.get,
            policy,
            RateLimiter(policy, 0, session.clock),
        ),
        session,
    )


def test_live_and_recorded_calls_follow_the_same_retry_policy(spark):
    recorded, live, expected = [], [], []
    for call_id, (responses, outcome, delays) in enumerate(RETRY_CASES):
        worker, session = make_http_worker(responses)
        live.append(call(call_id, 1, *worker(REQUEST)["replies"]))
        recorded.append(call(call_id, 1, *responses))
        attempts = len(delays) + 1
        assert (session.clock.sleeps, len(session.posts)) == (delays, attempts)
        expected.append(
            (
                call_id,
                outcome,
                attempts,
                sum(delays),
                250 * attempts + 1000 * sum(delays),
            )
        )

    for calls in (recorded, live):
        outcomes_df = resolve_call_outcomes(
            create_df(spark, MODEL_CALLS, calls), CallPolicy()
        )
        assert (
            collect_sorted_tuples(
                outcomes_df,
                "call_id",
                "outcome",
                "attempts",
                "waited_seconds",
                "latency_ms",
            )
            == expected
        )


def test_backoff_is_capped_at_60_seconds(spark):
    policy = CallPolicy(max_retries=8)
    worker, session = make_http_worker([reply(429)] * 9, policy)
    outcomes_df = resolve_call_outcomes(
        create_df(spark, MODEL_CALLS, [call(1, 1, *worker(REQUEST)["replies"])]), policy
    )
    assert session.clock.sleeps == [1, 2, 4, 8, 16, 32, 60, 60]
    assert collect_sorted_tuples(outcomes_df, "outcome", "waited_seconds") == [
        ("rate_limited", 183)
    ]


def test_api_key_appears_only_in_authorization_header():
    worker, session = make_http_worker([reply(None)], CallPolicy(timeout=9))
    assert MADE_UP_KEY not in str(worker(REQUEST))
    assert session.posts == [
        {
            "url": "https://fast.invalid/v1/chat/completions",
            "data": REQUEST["body"].encode(),
            "headers": {
                "Authorization": f"Bearer {MADE_UP_KEY}",
                "Content-Type": "application/json",
            },
            "timeout": 9,
        }
    ]


def test_skips_request_when_api_key_is_missing():
    worker, session = make_http_worker([reply()], key=None)
    assert (worker(REQUEST), session.posts) == ({"withheld": "missing_key"}, [])


def test_skips_provider_until_long_retry_after_expires():
    worker, session = make_http_worker([reply(429, retry_after="600"), reply()])
    worker(REQUEST)
    assert worker(REQUEST) == {"withheld": "provider_busy"}
    session.clock.now += 600
    assert worker(REQUEST)["replies"][0]["status"] == 200


def test_workers_share_rate_limit_without_initial_delay():
    call_times = []
    for worker_index in range(3):
        limiter = RateLimiter(
            CallPolicy(pause=2, concurrency=3), worker_index, FakeClock()
        )
        for _ in range(4):
            limiter.take_turn()
            call_times.append(limiter.clock.now)
            limiter.clock.now += 0.5
    assert sorted(call_times) == list(range(0, 24, 2))


def test_delayed_worker_does_not_burst():
    limiter = RateLimiter(CallPolicy(pause=1, concurrency=2), 0, FakeClock())
    limiter.take_turn()
    limiter.clock.now = 100
    limiter.take_turn()
    limiter.take_turn()
    assert limiter.clock.sleeps == [2]


@pytest.mark.parametrize(
    "option", [{"timeout": 0}, {"max_retries": -1}, {"pause": -0.1}, {"concurrency": 0}]
)
def test_rejects_invalid_policy(option):
    with pytest.raises(Refused):
        CallPolicy(**option)


def test_confidence_and_escalation_for_edge_case_answers(spark):
    invalid = (False, None, None)
    cases = {
        "{}": (True, 0.0, 1),
        f"\u00a0```json\n{answer()}\n````\n": (True, 0.9, 0),
        f"```{answer()}": (True, 0.9, 0),
        **{answer(confidence=value): (True, 0.0, 1) for value in (None, False, "", 0)},
        **{
            answer(confidence=value): (True, float(value), 0)
            for value in (0.7, " 0.8\n", True, 85, "1e0")
        },
        answer(confidence=0.6999999999999999): (True, 0.6999999999999999, 1),
        **{
            answer(confidence=value): invalid
            for value in ("high", "true", " ", "0,8", "1d", "inf", [0.9], {})
        },
        '{"confidence": 1e999}': invalid,
        **dict.fromkeys(
            [
                f"```JSON{answer()}```",
                f"Sure: {answer()}",
                f"{answer()} Bye",
                "[{}]",
                "",
                None,
            ],
            invalid,
        ),
    }
    parsed_df = parse_contents(
        spark.createDataFrame(pa.table({"content": list(cases)}))
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            parsed_df, "content", "valid", "confidence", "escalated"
        )
    } == cases


def test_builds_request_with_exact_prompt_for_each_pending_item(spark, awkward):
    texts = {row["id"]: row["text"] for row in read_rows(awkward, "tickets")}
    providers = {provider.name: provider for provider in (PROVIDER, OTHER_PROVIDER)}
    requests = collect_dicts(prompting.build_chat_requests(spark, awkward))

    def get_sorted_keys(rows: list[dict]) -> list[tuple]:
        return sorted(
            (row["ticket_id"], row["provider"], row["variant"]) for row in rows
        )

    assert get_sorted_keys(requests) == get_sorted_keys(
        run_sql(prompting_sql.PENDING_WORK, awkward).to_pylist()
    )
    for request in requests:
        provider = providers[request["provider"]]
        prompt = TEMPLATES[request["variant"]].replace(
            "{{ticket_text}}", texts[request["ticket_id"]]
        )
        assert (request["url"], request["key_env"]) == (provider.url, provider.key_env)
        assert request["prompt_chars"] == len(prompt)
        assert json.loads(request["body"]) == {
            "model": provider.model,
            "messages": [{"role": "user", "content": prompt}],
            "temperature": 0.1,
            "response_format": {"type": "json_object"},
        }


def test_default_settings_are_complete_and_unknown_names_are_rejected(spark, tmp_path):
    settings = Settings(spark)
    zero_shot, few_shot = settings.experiments("OpenAI")
    assert zero_shot.provider.name == "openai"
    assert (
        zero_shot.template.count("{{ticket_text}}")
        == few_shot.template.count("{{ticket_text}}")
        == 1
    )
    assert all(
        few_shot.template.count(f'"category": "{name}"') == 1 for name in CATEGORIES
    )
    for invalid_lookup in (
        lambda: settings.experiments("inhouse"),
        lambda: settings.experiments("groq", "one_shot"),
        lambda: settings.cost_profile("free"),
        lambda: Settings(spark, str(tmp_path / "absent")).providers,
    ):
        with pytest.raises(Refused):
            invalid_lookup()
