"""Test doubles for a provider's HTTP session and the clock. They use no network; the API key and responses are fake."""

import json
import uuid
from dataclasses import dataclass, field
from pathlib import Path
from types import SimpleNamespace

from requests import Timeout

MADE_UP_KEY = "made-up-test-key"


@dataclass
class FakeClock:
    now: float = 0.0
    sleeps: list[float] = field(default_factory=list)

    def monotonic(self) -> float:
        return self.now

    def sleep(self, seconds: float) -> None:
        self.sleeps.append(seconds)
        self.now += seconds


@dataclass
class ScriptedSession:
    """Fake HTTP session that returns predefined responses in order."""

    replies: list[dict]
    clock: FakeClock
    posts: list[dict] = field(default_factory=list)

    def post(self, url: str, **options) -> SimpleNamespace:
        reply = self.replies[len(self.posts)]
        self.posts.append({"url": url, **options})
        self.clock.now += reply["elapsed_ms"] / 1000
        if reply["status"] is None:
            raise Timeout(f"gave up with {MADE_UP_KEY}")
        headers = {"Retry-After": reply["retry_after"]}
        return SimpleNamespace(
            status_code=reply["status"], headers=headers, content=reply["body"].encode()
        )


@dataclass
class EchoSession:
    """Fake HTTP session that echoes the prompt as the draft response and records each call as a file in `folder`.

    Prompts containing 'broken' always fail; prompts containing 'flaky' fail on the first attempt.
    """

    folder: Path

    def post(self, url: str, data: bytes, **options) -> SimpleNamespace:
        prompt = json.loads(data)["messages"][0]["content"]
        is_first_attempt = prompt not in read_sent_prompts(self.folder)
        (self.folder / uuid.uuid4().hex).write_bytes(prompt.encode())
        content = json.dumps(
            {"category": "Refund request", "confidence": 0.5, "draft_response": prompt}
        )
        usage = {"completion_tokens": len(prompt)}
        body = json.dumps(
            {"choices": [{"message": {"content": content}}], "usage": usage},
            ensure_ascii=False,
        )
        should_fail = "broken" in prompt or ("flaky" in prompt and is_first_attempt)
        return SimpleNamespace(
            status_code=503 if should_fail else 200, headers={}, content=body.encode()
        )


def read_sent_prompts(folder: Path) -> list[str]:
    return sorted(file.read_bytes().decode() for file in folder.iterdir())
