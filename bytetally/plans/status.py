"""Exit status reporting, which lets a plan signal a partial failure while still returning its rows."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass


@dataclass
class RunStatus:
    """Exit status for a scheduler: 0 on success, or 1 if anything failed."""

    exit_code: int = 0


_current: ContextVar[RunStatus | None] = ContextVar("status", default=None)


@contextmanager
def run_status() -> Iterator[RunStatus]:
    """Capture the exit status reported by plans called within this context."""
    token = _current.set(status := RunStatus())
    try:
        yield status
    finally:
        _current.reset(token)


def report_status(exit_code: int) -> None:
    """Report a job's exit code to the enclosing ``run_status`` context, if there is one."""
    if status := _current.get():
        status.exit_code = max(status.exit_code, exit_code)
