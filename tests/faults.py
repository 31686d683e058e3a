"""Fault injection for simulating a node failure partway through a job."""

from contextlib import contextmanager
from unittest import mock

import pytest

from bytetally.sources.files import Folder


@contextmanager
def stop_before_move(target_part: str, skip: int = 0):
    """Inject a failure just before a move to a path containing ``target_part`` and assert that the job raises it.

    The first ``skip`` matching moves are allowed to succeed.
    """
    original_move, matched_paths = Folder.move, []

    def failing_move(folder: Folder, name: str, target_path: str) -> None:
        if target_part in target_path:
            matched_paths.append(target_path)
            if len(matched_paths) > skip:
                raise OSError("stopped on purpose")
        original_move(folder, name, target_path)

    with mock.patch.object(Folder, "move", failing_move), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
