"""Long-running job that polls a store and triages its pending tickets.

Because it queries the store instead of watching a directory, it picks up tickets added or replaced by any job,
retries failed ones, and has no state of its own to lose on shutdown.
"""

import logging
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from ticketmill.errors import Refused, TicketsReloadedError, WriteConflictError
from ticketmill.inference.endpoint import Endpoint
from ticketmill.plans.experiment import Run, RunOptions, drain_backlog, run_experiment
from ticketmill.settings import Settings
from ticketmill.sources import scratch
from ticketmill.sources.store import Store
from ticketmill.vocabulary import DEFAULT_PROVIDER, ZERO_SHOT

log = logging.getLogger(__name__)

POLL_SECONDS = 30


@dataclass(frozen=True)
class PollRequest:
    """Parameters for one poll, which attempts every pending ticket once, or the `limit` lowest IDs per variant.

    With `until_drained`, it repeats until no more results are produced. `options` sets timeout, retries and delay.
    """

    provider: str = DEFAULT_PROVIDER
    variant: str = ZERO_SHOT
    limit: int | None = None
    until_drained: bool = False
    options: RunOptions = RunOptions()

    def __post_init__(self) -> None:
        if self.limit is not None and (self.limit < 1 or self.until_drained):
            raise Refused(
                "A limit must be at least 1, and can't go with draining everything."
            )


def poll_backlog(
    store: Store,
    endpoint: Endpoint,
    read_settings: Callable[[], Settings],
    requests: Iterable[PollRequest],
    poll_seconds: float = POLL_SECONDS,
    clock=time,
) -> Iterator[Run]:
    """Run one poll per request, starting one every `poll_seconds`, and yield each finished run.

    Settings are reloaded each time, so prompt file edits take effect on the next poll. A poll that conflicts
    with another writer defers its work to the next one. After a poll finds no work, further polls for the same
    experiments launch no Spark jobs on the store's tables until the store changes.
    """
    next_poll_at = clock.monotonic()
    last_polled_state = None
    for request in requests:
        clock.sleep(max(0, next_poll_at - clock.monotonic()))
        next_poll_at = clock.monotonic() + poll_seconds
        run = Run(
            store,
            endpoint,
            read_settings().experiments(request.provider, request.variant),
            request.options,
        )
        if (state := (store.latest().version, run.experiments)) != last_polled_state:
            _run_poll(run, request)
            last_polled_state = state
        yield run


def _run_poll(run: Run, request: PollRequest) -> None:
    try:
        with scratch.scope():
            if request.until_drained:
                drain_backlog(run)
            else:
                run_experiment(run, request.limit)
    except (TicketsReloadedError, WriteConflictError) as exc:
        log.warning("The poll was cut short: %s", exc)
