"""Errors that callers are expected to handle."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager


class Refused(ValueError):
    """A job rejected its input or options before making any changes."""


class TicketsReloadedError(Refused):
    """The tickets were replaced while a job was processing them."""


class WriteConflictError(RuntimeError):
    """A concurrent job modified the same table first. Nothing was committed, so it is safe to retry."""


@contextmanager
def refusal_logged() -> Iterator[None]:
    """Suppress a `Refused` error raised in the block and log it as a warning."""
    try:
        yield
    except Refused as exc:
        logging.getLogger("ticketmill").warning("Refused: %s", exc)
